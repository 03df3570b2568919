import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stemwood.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from stemwood.llm.golomb import decode_sorted, encode_sorted
from tests.llm.corpora import collect_by_id, documents, prose


@given(st.lists(st.integers(0, 2**50), max_size=200))
def test_golomb_code_round_trip(values):
    values = np.array(sorted(values), np.int64)
    assert decode_sorted(encode_sorted(values), len(values)).tolist() == values.tolist()


def test_golomb_code_size_is_near_gap_entropy():
    values = np.sort(np.random.default_rng(0).integers(10_000 << 10, size=10_000))
    assert 8 * len(encode_sorted(values)) / len(values) < 11.8


@pytest.mark.parametrize("spare_bits", [10, 0], ids=["usual", "colliding fingerprints"])
def test_groups_only_texts_equal_after_whitespace_normalization(spark, spare_bits):
    rng = random.Random(5)
    long_text = prose(rng, 200_000)
    groups = [
        [None, ""],
        [" ", "\t\r\n", "\x0b\x0c "],
        ["a b", "a  b", "a\nb", "a \t b"],
        ["a\u00a0b"],
        ["A b"],
        ["a b "],
        [long_text, long_text.replace(" ", "\n")],
        [long_text + "."],
        ["a third of all rows"] * 150,
        *([f"text {number}"] for number in range(300)),
    ]
    ids = iter(rng.sample(range(-100, 10**6), sum(map(len, groups))))
    rows, expected = [], {}
    for group in groups:
        doc_ids = [next(ids) for _ in group]
        digest = hashlib.sha256((group[0] or "").encode()).hexdigest()
        rows += zip(doc_ids, group)
        expected |= {
            i: (min(doc_ids), len(group), i == min(doc_ids), digest) for i in doc_ids
        }
    rng.shuffle(rows)
    actual = find_exact_duplicates(documents(spark, rows), spare_bits)
    assert (
        collect_by_id(actual, "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )


def test_drops_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, "a"), (None, "b"), (3, "b"), (3, "c")]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_by_id(deduplicated, "text", "kept") == {
        1: ("a", "extra"),
        3: ("c", "extra"),
    }


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
