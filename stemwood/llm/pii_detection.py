"""Detect PII mentions in text, each with a normalised value that identifies its entity."""

import ipaddress
from collections.abc import Iterable, Iterator
from itertools import accumulate, compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from stemwood.llm.arrays import counts_to_offsets
from stemwood.llm.person_names import MAY_NAME_A_PERSON, find_names, folded

_CREDENTIAL = r"(?i:token|secret|password|passwd|(?:api|access|private|secret)[_-]?key)"
_PHONE_LABEL = r"(?i:fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone)"
_STREET = r"(?:Avenue|Boulevard|Lane|Road|Street)\b|(?:Ave|Blvd|Rd)\."
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# Each named group captures the span to replace; anything outside it, such as a country code, is
# preserved. Matches never contain a line break, so lines can be searched independently.
_STRUCTURED_PII_PATTERN = regex.compile(
    rf"""(?<![\w.%+-])\.*+(?P<email>[\w.%+-]++@(?:[\w-]++\.)+\p{{L}}{{2,}})
    | {_CREDENTIAL}["']?\ ?[:=]\ ?
        (?:["'](?P<secret>[^\s"']{{6,}}+) | (?=[^\s0-9]{{0,64}}[0-9])(?P<secret>[\w+/=-]{{8,}}+))
    | \b(?:AKIA(?=[0-9A-Z]{{16}}\b)|gh[pousr]_|xox[abp]-|sk_live_)(?P<secret>[A-Za-z0-9-]{{16,}}+)
    | \bBearer\ (?=[^\s0-9]{{0,64}}[0-9])(?P<secret>[\w+/=-]{{16,}}+(?:\.[\w+/=-]++)*+)
    | ://[\w.%+-]++:(?P<secret>[^\s/@]++)@
    | (?<![\w:-])(?P<mac>[0-9A-Fa-f]{{2}}(?:[:-][0-9A-Fa-f]{{2}}){{5}})(?![\w:-])
    | \b(?P<iban>[A-Z]{{2}}[0-9]{{2}}(?:\ ?[A-Z0-9]{{4}}){{3,7}}(?:\ ?[0-9]{{1,3}})?)\b
    | (?<![\w:])(?P<ipv6>[0-9A-Fa-f]{{4}}(?:::?[0-9A-Fa-f]{{1,4}}){{2,7}})(?![\w:])
    | (?<![0-9])(?<![0-9]\.)(?:
        (?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})
        | (?:\+1[ .-]?)?(?P<phone>(?:\([0-9]{{3}}\)\ ?|[0-9]{{3}}[.-])[0-9]{{3}}[ .-][0-9]{{4}})
        | \+(?:[17][ .-]?|[0-9]{{2,3}}[ .-]|[0-9]{{2}})(?P<phone>\(?[0-9](?:\)?[ .-]?[0-9]){{6,10}})
        | (?=[0-9(])(?<=\b{_PHONE_LABEL}\.?:?\ )(?P<phone>\(?[0-9](?:\)?[ ./-]?[0-9]){{6,11}})
        | \b(?P<address>[1-9][0-9]{{0,4}}(?:\ \p{{Lu}}\p{{Ll}}++){{1,3}})\ (?:{_STREET})
        | (?P<ssn>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})
        | (?P<card>[0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}
            |[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}})
    )(?!\.?[0-9])""",
    regex.VERBOSE,
)

# PII kinds for which separators and letter case are only formatting.
IDENTIFIER_KINDS = ("card", "iban", "mac", "phone", "ssn")

# Cheap prefilter, vectorised over a batch of lines. A match with no digit or at sign must be a
# quoted or prefixed secret, or a MAC or IPv6 address made up of hexadecimal letters.
_MAY_BE_FORMATTED = r"""[0-9@]|[:=] ?["']|AKIA|gh[pousr]_|xox[abp]-|sk_live_|[A-Fa-f]{2}(?:::?|-)[A-Fa-f]"""


class Mention(NamedTuple):
    """A character span from ``start`` to ``end``. Mentions of the same entity share a ``value``.

    ``gender`` is inferred for a given name from its title or surname, and is 0 otherwise.
    """

    start: int
    end: int
    kind: str
    value: str
    gender: int = 0


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the index, text and sorted, non-overlapping mentions of each text that contains PII."""
    lines = pc.split_pattern(texts, "\n")
    line_offsets = lines.offsets.to_numpy()
    structured_mask, name_mask = (
        np.asarray(pc.match_substring_regex(lines.values, prefilter))
        for prefilter in (_MAY_BE_FORMATTED, MAY_NAME_A_PERSON)
    )
    for index in np.flatnonzero(
        np.diff(counts_to_offsets(structured_mask | name_mask)[line_offsets])
    ).tolist():
        text, line_slice = texts[index].as_py(), slice(*line_offsets[index : index + 2])
        spans = list(
            pairwise(
                accumulate((len(line) + 1 for line in text.split("\n")), initial=0)
            )
        )
        candidates = list(
            _find_structured_mentions(
                text, compress(spans, structured_mask[line_slice])
            )
        )
        if name_mask[line_slice].any():
            candidates += map(
                Mention._make, find_names(text, compress(spans, name_mask[line_slice]))
            )
        mentions: list[Mention] = []
        for mention in sorted(
            candidates, key=lambda mention: (mention.start, -mention.end)
        ):
            if not mentions or mention.start >= mentions[-1].end:
                mentions.append(mention)
        if mentions:
            yield index, text, mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    weighted = (
        int(digit) << (position & 1) for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_structured_mentions(
    text: str, line_spans: Iterable[tuple[int, int]]
) -> Iterator[Mention]:
    for match in (
        match
        for span in line_spans
        for match in _STRUCTURED_PII_PATTERN.finditer(text, *span)
    ):
        kind = match.lastgroup
        value = match[kind] if kind == "secret" else folded(match[kind])
        if kind in IDENTIFIER_KINDS:
            value = "".join(filter(str.isalnum, value))
        if _is_valid_match(kind, value):
            yield Mention(*match.span(kind), kind, value)


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "card":
        # A mistyped card number is still sensitive, so 16-digit values skip the Luhn check.
        return len(value) == 16 or (value[0] in "3456" and luhn_remainder(value) == 0)
    if kind == "mac":
        # Six pairs of decimal digits are far more likely to be a timestamp.
        return not value.isdigit()
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return (
        iban_remainder(value) == 1 if kind == "iban" else any(map(str.isalnum, value))
    )
