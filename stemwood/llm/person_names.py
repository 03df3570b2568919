"""Detect person names by scoring runs of capitalised words on their shape and context.

A run of any length is a name if its score reaches `NAME_SCORE_THRESHOLD`. Its words are then
matched case-insensitively throughout the text as mentions of the same person.
"""

# Postpone annotation evaluation, because `regex` types cannot be serialised to executors.
from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import regex

from stemwood.llm import name_lists
from stemwood.llm.name_lists import FEMALE, GIVEN_NAMES, MALE, SURNAME_ENDINGS, TITLES

NAME_SCORE_THRESHOLD = 3


def folded(text: str) -> str:
    """Case-fold the text, preserving character offsets."""
    return text.replace("İ", "i").lower().replace("ς", "σ")


def _compile_lookbehind(alternatives: str, separator: str = " ") -> regex.Pattern:
    """Compile a pattern that matches backwards from the start of a candidate name."""
    return regex.compile(
        rf"(?r)\b(?:{regex.sub(r'\n *', '', alternatives)}){separator}", regex.I
    )


_GIVEN_NAME_GENDERS = {
    folded(name): gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_SURNAMES = frozenset(map(folded, name_lists.SURNAMES))
_TITLE_GENDERS = {folded(title).rstrip("."): gender for title, gender in TITLES.items()}
_NON_PERSON_WORDS = frozenset(name_lists.NON_PERSON_WORDS)
_NAME_STOP_WORDS = {
    *_TITLE_GENDERS,
    *name_lists.FUNCTION_WORDS,
    *name_lists.PLACE_PREPOSITIONS,
}
_NAME_STOP_WORDS |= {
    *name_lists.ARTICLES,
    *regex.findall(r"\w+", name_lists.PERSON_PREFIX_CUES),
}
_NAME_STOP_WORDS -= _NON_PERSON_WORDS

_TITLE = "|".join(regex.escape(title) + r"\.?" for title in TITLES)
_PARTICLES = rf"(?:(?:{'|'.join(name_lists.PARTICLES)}) )*"
_LETTERS = r"(?:[\p{L}\p{M}]|['’-](?=\p{Lu}))*+(?!\w)"
_CAPITALISED = regex.compile(rf"(?<!\w)\p{{Lu}}(?:\.(?= ?\p{{Lu}})|{_LETTERS})")
_WORD = regex.compile(rf"(?<!\w)\p{{L}}{_LETTERS}")
_NAME_SEPARATOR = regex.compile(rf"(?:[ \xa0]{_PARTICLES})?")
_CUE = _compile_lookbehind(
    rf"(?:(?P<title>{_TITLE}) )+|(?:{name_lists.INTRODUCTIONS}) ", ""
)
_PERSON_PREFIX = _compile_lookbehind(name_lists.PERSON_PREFIX_CUES, r"[,:]?\s")
_ARTICLE = _compile_lookbehind("|".join(name_lists.ARTICLES))
_PLACE_PREFIX = _compile_lookbehind("|".join(name_lists.PLACE_PREPOSITIONS))
_MID_SENTENCE = regex.compile(r"(?r)\p{Ll}[,:;]? ")
_PERSON_SUFFIX = regex.compile(
    rf"(?:,? (?:{regex.sub(r'\n *', '', name_lists.PERSON_SUFFIX_CUES)})\b|, \d\d,| [<(][\w.]+@)"
)
_GIVEN_NAME_PATTERN = "|".join(
    f"{name[0]}(?i:{name[1:]})" for name in chain(*GIVEN_NAMES.values())
)

# Cheap line prefilter: a name requires two capitalised words, one after a title or introduction,
# or a known given name.
MAY_NAME_A_PERSON = "|".join(
    [
        rf"\p{{Lu}}(?:[\p{{L}}\p{{M}}]*[ \xa0]|\.[ \xa0]?){_PARTICLES}\p{{Lu}}",
        rf"(?:^|\PL)(?i:{_TITLE}|{name_lists.INTRODUCTIONS}) \p{{Lu}}",
        rf"(?:{_GIVEN_NAME_PATTERN})(?:\PL|$)",
    ]
)


class NamePart(NamedTuple):
    """A ``given_name`` or ``surname`` span, with the gender inferred from context, if any."""

    start: int
    end: int
    kind: str
    value: str
    gender: int


def infer_gender(given_name: str) -> int:
    """Look up the gender of a case-folded given name, falling back to its suffix."""
    suffix_gender = (
        FEMALE if given_name.endswith(name_lists.FEMALE_GIVEN_ENDINGS) else MALE
    )
    return _GIVEN_NAME_GENDERS.get(given_name, suffix_gender)


def find_names(text: str, line_spans: Iterable[tuple[int, int]]) -> list[NamePart]:
    """Return the name parts in the given lines, plus their other mentions anywhere in the text.

    A lowercase match may be a common word, so it counts only when adjacent to another name part.
    """
    text_tokens = set(text.replace(", ", " ").replace(". ", " ").rstrip(".").split())
    parts, non_person_offsets = {}, set()
    for run in chain.from_iterable(
        _iter_name_candidates(text, *span) for span in line_spans
    ):
        if _score_candidate(text, run, text_tokens) >= NAME_SCORE_THRESHOLD:
            parts |= {part.start: part for part in _split_name_parts(text, run)}
        elif any(folded(word[0]) in _NON_PERSON_WORDS for word in run):
            non_person_offsets |= {word.start() for word in run}
    if not parts:
        return []
    kind_by_value = {part.value: part.kind for part in reversed(parts.values())}
    mentions = [
        NamePart(*word.span(), kind_by_value[value], value, 0)
        for word in _WORD.finditer(text)
        if (value := folded(word[0])) in kind_by_value
        and word.start() not in non_person_offsets
    ]
    adjacent_offsets = {
        part.start
        for pair in pairwise(mentions)
        if _NAME_SEPARATOR.fullmatch(text, pair[0].end, pair[1].start)
        for part in pair
    }
    linked_parts = {
        m.start: m
        for m in mentions
        if text[m.start].isupper() or m.start in adjacent_offsets
    }
    return list((linked_parts | parts).values())


def _iter_name_candidates(
    text: str, start: int, end: int
) -> Iterator[list[regex.Match]]:
    """Iterate over runs of capitalised words and initials, optionally joined by name particles."""
    runs: list[list[regex.Match]] = []
    for word in _CAPITALISED.finditer(text, start, end):
        if folded(word[0]) in _NAME_STOP_WORDS:
            continue
        if runs and _NAME_SEPARATOR.fullmatch(text, runs[-1][-1].end(), word.start()):
            runs[-1].append(word)
        else:
            runs.append([word])
    return filter(_drop_initials, runs)


def _drop_initials(run: list[regex.Match]) -> list[regex.Match]:
    return [word for word in run if len(word[0].rstrip(".")) > 1]


def _score_candidate(text: str, run: list[regex.Match], text_tokens: set[str]) -> int:
    start, end = run[0].start(), run[-1].end()
    words = [folded(word[0]) for word in _drop_initials(run)]
    has_given_name = words[0] in _GIVEN_NAME_GENDERS
    is_multiword = len(words) > 1
    has_title_or_intro = bool(_CUE.match(text, 0, start))
    if not (has_title_or_intro or has_given_name or len(run) > 1):
        return 0
    has_surname = words[-1] in _SURNAMES or words[-1].endswith(tuple(SURNAME_ENDINGS))
    has_common_word = any(
        word in text_tokens or word.endswith(name_lists.COMMON_NOUN_ENDINGS)
        for word in words
    )

    def is_preceded_by(pattern: regex.Pattern) -> bool:
        return bool(pattern.match(text, 0, start))

    weighted_features = (
        (20, has_title_or_intro),
        (2, 2 <= len(words) <= 4),
        (1, any(word[0].endswith(".") for word in run)),
        (1 + 2 * is_multiword, has_given_name),
        (1, has_surname and len(run) > 1),
        (1, is_preceded_by(_MID_SENTENCE)),
        (2, is_preceded_by(_PERSON_PREFIX) or bool(_PERSON_SUFFIX.match(text, end))),
        (-1, text[start:end].isupper()),
        (-1, is_preceded_by(_PLACE_PREFIX)),
        (-2, is_preceded_by(_ARTICLE)),
        (-2, has_common_word and not has_given_name),
        (-5, not _NON_PERSON_WORDS.isdisjoint(words)),
    )
    return sum(weight for weight, is_present in weighted_features if is_present)


def _split_name_parts(text: str, run: list[regex.Match]) -> Iterator[NamePart]:
    """Split a name into leading given names and trailing surnames.

    A single word is treated as a surname unless it is a known given name.
    """
    words = _drop_initials(run)
    cue = _CUE.match(text, 0, run[0].start())
    titles = cue.captures("title") if cue else []
    gender_hints = [_TITLE_GENDERS.get(folded(title).rstrip(".")) for title in titles]
    last_word = folded(words[-1][0])
    gender_hints += [
        gender
        for suffix, gender in SURNAME_ENDINGS.items()
        if last_word.endswith(suffix)
    ]
    gender = next(filter(None, gender_hints), 0) * (len(words) > 1)
    is_given_name = True
    for index, word in enumerate(words):
        value = folded(word[0])
        if index == 0:
            is_given_name = len(words) > 1 or value in _GIVEN_NAME_GENDERS
        else:
            is_given_name &= value in _GIVEN_NAME_GENDERS and index < len(words) - 1
        kind = "given_name" if is_given_name else "surname"
        yield NamePart(*word.span(), kind, value, gender * is_given_name)
