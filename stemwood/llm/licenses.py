"""License detection using templates with optional parts and wildcards, compiled to a word NFA.

Each task looks up the words of its texts in bulk, then runs the automaton from all candidate start
positions simultaneously. No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stemwood.llm.arrays import to_list_array, counts_to_offsets, concat_ranges
from stemwood.llm.documents import map_texts, with_struct_fields
from stemwood.llm.license_templates import FRAGMENT, TEMPLATES
from stemwood.llm.words import Words, split_words

_MARKUP = re.compile(r"[\[\]()|]|\{\w+:\d+\}|[^\[\]()|{}]+|[{}]")
_CLOSING_BRACKETS = {"[": "]", "(": ")", "": ""}
_ANY_WORD = ""
_MATCH_FIELDS = ["label", "first_word", "n_words", "n_exact"]
_RESULT_SCHEMA = """n_words long,
    licenses array<struct<label string, first_word long, n_words long, n_exact long>>"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and ``licenses`` columns with each text's word count and template matches.

    See `stemwood.llm.license_templates` for the syntax. Each match has a ``label``, a zero-based
    ``first_word`` index, a length ``n_words``, and ``n_exact``, the number of non-wildcard words.
    Matches are ordered by position. Matches nested in another with the same label are dropped, as
    are fragments that start a full license match.

    Null or empty texts have no matches, and long texts are scanned in full. All rows are
    preserved, and existing columns with these names are overwritten.
    """
    automaton = TemplateAutomaton(templates)
    scan_result = map_texts(lambda chunks: map(automaton.scan, chunks), _RESULT_SCHEMA)
    return with_struct_fields(docs, scan_result, "n_words", "licenses")


class TemplateAutomaton:
    """A position (Glushkov) automaton with start state 0 and one state per template word."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self._reads = [_ANY_WORD]
        self._follows: dict[int, set[int]] = defaultdict(set)
        self._labels = sorted({label for label, _ in templates})
        accepting = {}
        for label, markup in templates:
            end_states = self._compile(iter(_MARKUP.findall(markup)), {0}, "")
            if 0 in end_states or any(
                self._reads[state] == _ANY_WORD for state in self._follows[0]
            ):
                raise ValueError(
                    f"The template for {label} must begin with fixed words"
                )
            accepting |= dict.fromkeys(end_states, self._labels.index(label))
        self._label_at = np.array(
            [accepting.get(state, -1) for state in range(len(self._reads))]
        )

        # Symbol 0 is the wildcard. Edges are sorted by source state, then by symbol.
        self._symbols = pa.array(sorted(set(self._reads)), pa.string())
        self._symbol_at = pc.index_in(pa.array(self._reads), self._symbols).to_numpy()
        self._known_hashes = np.zeros(1 << 16, bool)
        self._known_hashes[Words(self._symbols).hashes.astype(np.uint16)] = True
        edges = sorted(
            (state * len(self._symbols) + self._symbol_at[target], target)
            for state, targets in self._follows.items()
            for target in targets
        )
        keys, self._targets = np.array(edges, np.int64).reshape(-1, 2).T
        self._edge_keys, counts = np.unique(keys, return_counts=True)
        self._edge_offsets = counts_to_offsets(counts)

    def _compile(
        self, tokens: Iterator[str], entry_states: set[int], open_bracket: str
    ) -> set[int]:
        """Compile a template group starting from ``entry_states`` and return its end states."""
        end_states = set(entry_states) if open_bracket == "[" else set()
        current_states = entry_states
        while (token := next(tokens, "")) != _CLOSING_BRACKETS[open_bracket]:
            if token in ("", "]", ")", "{", "}"):
                raise ValueError(
                    f"Unbalanced {token or open_bracket} in a license template"
                )
            if token == "|":
                end_states = end_states | current_states
                current_states = entry_states
            elif token in _CLOSING_BRACKETS:
                current_states = self._compile(tokens, current_states, token)
            elif token.startswith("{"):
                max_words = int(token[:-1].partition(":")[2])
                current_states = set(
                    self._chain(current_states, [_ANY_WORD] * max_words)
                )
            elif words := split_words(token):
                current_states = {self._chain(current_states, words)[-1]}
        return end_states | current_states

    def _chain(self, entry_states: set[int], words: list[str]) -> range:
        states = range(len(self._reads), len(self._reads) + len(words))
        self._reads += words
        for state in states:
            for entry_state in entry_states:
                self._follows[entry_state].add(state)
            entry_states = {state}
        return states

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count and license matches for each text."""
        words = Words(texts)
        candidates = _drop_nested_matches(self._run(words))
        is_full_match = ~np.char.endswith(self._labels, FRAGMENT)[candidates[0]]
        keep_mask = is_full_match | ~np.isin(
            candidates[1], candidates[1, is_full_match]
        )
        label, start, end, n_exact = (row[keep_mask] for row in candidates)
        first_word = start - words.offsets[words.text_of[start]]
        labels = pa.array(self._labels, pa.string()).take(label)
        fields = [labels, first_word, end - start, n_exact]
        matches = pa.StructArray.from_arrays(fields, _MATCH_FIELDS)
        licenses = to_list_array(matches, np.searchsorted(start, words.offsets))
        return pa.StructArray.from_arrays(
            [words.counts, licenses], ["n_words", "licenses"]
        )

    def _run(self, words: Words) -> np.ndarray:
        """Return all matches as a four-row array: label, start, end and exact word count."""
        symbols = np.zeros(len(words.hashes), np.int64)
        candidates = np.flatnonzero(self._known_hashes[words.hashes.astype(np.uint16)])
        symbols[candidates] = (
            pc.index_in(words.spelled(candidates), self._symbols)
            .fill_null(0)
            .to_numpy()
        )
        start = candidates[
            np.isin(symbols[candidates], self._symbol_at[list(self._follows[0])])
        ]
        state = n_exact = np.zeros_like(start)
        accepted = [np.zeros((4, 0), np.int64)]
        n_consumed = 0
        while len(start):
            run_indices, state = self._step(state, symbols[start + n_consumed])
            start = start[run_indices]
            n_exact = n_exact[run_indices] + (self._symbol_at[state] > 0)
            n_consumed += 1
            label = self._label_at[state]
            accepted.append(
                np.stack([label, start, start + n_consumed, n_exact])[:, label >= 0]
            )
            active = np.flatnonzero(
                start + n_consumed < words.offsets[words.text_of[start] + 1]
            )
            active = active[np.argsort(-n_exact[active], kind="stable")]
            _, best = np.unique(
                start[active] * len(self._reads) + state[active], return_index=True
            )
            start = start[active[best]]
            state = state[active[best]]
            n_exact = n_exact[active[best]]
        return np.concatenate(accepted, axis=1)

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the run index and target state of every transition on the given symbols."""
        literal_indices = np.flatnonzero(symbols)
        run_indices = np.concatenate([np.arange(len(states)), literal_indices])
        keys = states[run_indices] * len(self._symbols)
        keys[len(states) :] += symbols[literal_indices]
        edge_starts = self._edge_offsets[np.searchsorted(self._edge_keys, keys)]
        counts = (
            self._edge_offsets[np.searchsorted(self._edge_keys, keys, "right")]
            - edge_starts
        )
        return (
            np.repeat(run_indices, counts),
            self._targets[concat_ranges(edge_starts, counts)],
        )


def _drop_nested_matches(matches: np.ndarray) -> np.ndarray:
    """Drop matches nested in another with the same label, and sort the rest by start and label."""
    label, start, end, n_exact = matches
    matches = matches[:, np.lexsort((-n_exact, -end, start, label))]
    label_end_keys = matches[0] * (end.max(initial=0) + 1) + matches[2]
    matches = matches[:, np.diff(np.maximum.accumulate(label_end_keys), prepend=0) > 0]
    return matches[:, np.lexsort((matches[0], matches[1]))].copy(order="C")
