"""Dense text features for the toxicity classifier."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stemwood.llm.arrays import flatten_bytes
from stemwood.llm.words import Words

# Common insults in English, Spanish, French and German. All other terms are learned from labels.
INSULTS = """asshole bastard bitch cretin disgusting dumb dumbass fuck fucking idiot idiots imbecile
    jerk loser losers moron morons pathetic scum scumbag shit stupid trash worthless
    cabrón estúpida estúpido gilipollas idiota imbécil mierda pendejo
    abruti connard connasse crétin imbécile merde salaud
    abschaum arschloch dummkopf scheiße trottel vollidiot""".split()
SECOND_PERSON = (
    """you your yours yourself yourselves ur tú tus usted ustedes vosotros toi vous
    votre dich dir dein deine euch""".split()
)
# Digits substituted for letters to evade word filters.
_LEET_SUBSTITUTIONS = {"a": "4", "e": "3", "i": "1", "o": "0", "s": "5", "t": "7"}

_STEM_BYTES = (5, 6, 7)
# A term's weight approximates the fraction of its occurrences that are in toxic texts.
WEIGHT_TIERS = (0.5, 0.7, 0.85, 0.95)
_PROXIMITY_WINDOW_WORDS = 5
_PASSAGE_WORDS = 50
_FILTER_MASK = np.uint64((1 << 20) - 1)

_LETTER, _CAPITAL, _SHOUT, _PUNCTUATION, _MASKING = (1 << bit for bit in range(5))
_BYTE_CLASS_FLAGS = bytes(
    _LETTER * char.isalpha()
    | _CAPITAL * char.isupper()
    | _SHOUT * (char in "!?")
    | _PUNCTUATION * (char in punctuation)
    | _MASKING * (char in "013457!#$*@")
    for char in map(chr, range(128))
) + bytes([_LETTER] * 128)


@dataclass(frozen=True)
class Lexicon:
    """Term hashes in ascending order, with their weights."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the weight of each hash, returning 0 for unknown terms."""
        prefilter = np.zeros(_FILTER_MASK + 1, bool)
        prefilter[self.terms & _FILTER_MASK] = True
        candidates = np.flatnonzero(prefilter[(hashes & _FILTER_MASK).view(np.int64)])
        term_idx = np.searchsorted(self.terms, hashes[candidates], "right") - 1
        weights = np.zeros(len(hashes), np.float32)
        weights[candidates] = self.weights[term_idx] * (
            self.terms[term_idx] == hashes[candidates]
        )
        return weights


def _build_lexicon(words: Iterable[str]) -> Lexicon:
    terms = np.unique(Words(pa.array(words)).hashes)
    return Lexicon(terms, np.ones(len(terms)))


_INSULT_LEXICON = _build_lexicon(
    "".join(spelling)
    for word in INSULTS
    for spelling in product(
        *(letter + _LEET_SUBSTITUTIONS.get(letter, "") for letter in word)
    )
)
_SECOND_PERSON_LEXICON = _build_lexicon(SECOND_PERSON)


def hash_terms(words: Words) -> Iterator[np.ndarray]:
    """Yield the full-word hashes, followed by the stem hashes for each stem length."""
    yield words.hashes
    for n_bytes in _STEM_BYTES:
        yield words.prefix_hashes(n_bytes) + np.uint64(n_bytes)


def extract_toxicity_features(
    texts: pa.Array, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Return the features of each text, keyed by name. All features are 0 for an empty text."""
    words = Words(pc.utf8_lower(texts))
    features = {"n_words": words.counts}

    def add_density(name: str, positions: np.ndarray) -> None:
        # Smooth the denominator so that one chance match cannot dominate a very short text.
        counts = np.diff(np.searchsorted(positions, words.offsets))
        features[name] = counts / (words.counts + _PASSAGE_WORDS)

    word_weights, *stem_weights = map(lexicon.weigh, hash_terms(words))
    insult_weights = _INSULT_LEXICON.weigh(words.hashes)
    max_weights = np.maximum.reduce([insult_weights, word_weights, *stem_weights])
    add_density("insult", np.flatnonzero(insult_weights))
    for name, weights in (("word", word_weights), ("term", max_weights)):
        for tier in WEIGHT_TIERS:
            add_density(f"{name}_{tier}", np.flatnonzero(weights >= tier))

    hits = np.flatnonzero(max_weights >= WEIGHT_TIERS[-2])
    pronoun_hits = np.flatnonzero(_SECOND_PERSON_LEXICON.weigh(words.hashes))
    add_density("second_person", pronoun_hits)
    add_density(
        "aimed",
        hits[
            _count_nearby_words(words, hits, pronoun_hits, _PROXIMITY_WINDOW_WORDS) > 0
        ],
    )
    features["worst_passage"] = np.zeros(len(texts), np.int64)
    n_nearby_hits = _count_nearby_words(words, hits, hits, _PASSAGE_WORDS // 2)
    np.maximum.at(features["worst_passage"], words.text_of[hits], n_nearby_hits)
    return features | _compute_character_rates(texts)


def _count_nearby_words(
    words: Words, positions: np.ndarray, targets: np.ndarray, radius: int
) -> np.ndarray:
    """Count the ``targets`` within ``radius`` words of each position, in the same text."""
    text_idx = words.text_of[positions]
    start = np.maximum(positions - radius, words.offsets[text_idx])
    end = np.minimum(positions + radius + 1, words.offsets[text_idx + 1])
    return np.searchsorted(targets, end) - np.searchsorted(targets, start)


def _compute_character_rates(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return per-byte rates of capitals, punctuation, masked letters (``id*ot``) and repeats."""
    data, offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_FLAGS), np.uint8)
    starts, ends = offsets[:-1], offsets[1:]

    def compute_rate(flags: np.ndarray, n_bytes: int = 1) -> np.ndarray:
        positions = np.flatnonzero(flags)
        stops = np.maximum(starts, ends - n_bytes + 1)
        counts = np.searchsorted(positions, stops) - np.searchsorted(positions, starts)
        return counts / np.maximum(ends - starts, 1)

    is_letter = byte_classes & _LETTER > 0
    return {
        "capitals": compute_rate(byte_classes & _CAPITAL > 0),
        "shouting": compute_rate(byte_classes & _SHOUT > 0),
        "punctuation": compute_rate(byte_classes & _PUNCTUATION > 0),
        "masked": compute_rate(
            is_letter[:-2] & (byte_classes[1:-1] & _MASKING > 0) & is_letter[2:], 3
        ),
        "drawn_out": compute_rate(
            is_letter[2:] & (data[:-2] == data[2:]) & (data[1:-1] == data[2:]), 3
        ),
    }
