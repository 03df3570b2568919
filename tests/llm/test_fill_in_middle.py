import hashlib
import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stemwood.llm.arrays import flatten_bytes
from stemwood.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text
from stemwood.llm.swar import TextUnits, as_words
from tests.llm.corpora import collect_by_id, documents

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S*\s+|\S+",
    "char": r"(?s).",
}
# In UTF-8, U+008A and U+010A contain a byte that differs from a line feed only in its high bit.
EDGE_CASE_CHARS = "\n\n\r\t\v \x00\x08\x0e\x8aĊa<PS>ñ語🌲"
COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output", "restored"]


def reference_example(
    doc_id, text, unit="line", seed=7, fim_percent=100, spm_percent=50
):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= fim_percent:
        return len(units), "plain", None, None, text, text
    lo, hi = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:lo], units[lo:hi], units[hi:]))
    form = "spm" if draws[3] % 100 < spm_percent else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return len(units), form, len(prefix), len(middle), f"{context}<M>{middle}", text


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
@given(texts=st.lists(st.text(EDGE_CASE_CHARS, max_size=40), min_size=1, max_size=6))
def test_rank_and_select_find_all_unit_boundaries(unit, texts):
    data, offsets = flatten_bytes(pa.array(texts))
    units = TextUnits(as_words(data), offsets, unit)
    expected_units = [
        part for text in texts for part in re.findall(UNIT_PATTERNS[unit], text)
    ]
    ends = list(accumulate((len(part.encode()) for part in expected_units), initial=0))
    positions = np.arange(len(data) + 1)
    assert units.select(np.arange(len(ends))).tolist() == ends
    assert (
        units.rank(positions).tolist()
        == (np.searchsorted(ends, positions, "right") - 1).tolist()
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"unit": "word", "seed": 3, "fim_percent": 60},
        {"unit": "char", "spm_percent": 20},
    ],
)
def test_examples_match_reference_and_round_trip(spark, options):
    rng = random.Random(11)
    texts = [None, "", "\n", "no break", "a <M> b\nc", "<P\n>", "línea 🌲\n" * 300_000]
    texts += [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(80))) for _ in range(400)
    ]
    rows = list(enumerate(texts, -3))
    actual = collect_by_id(
        restore_text(fill_in_middle(documents(spark, rows), **options)), *COLUMNS
    )
    assert actual == {
        doc_id: reference_example(doc_id, text, **options) for doc_id, text in rows
    }


def test_preserves_duplicate_and_null_ids_and_overwrites_conflicting_columns(spark):
    docs = documents(spark, [(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb")])
    conflicting_df = docs.selectExpr("*", *(f"array(1) AS {name}" for name in COLUMNS))
    result = restore_text(fill_in_middle(conflicting_df))
    assert result.columns == conflicting_df.columns
    assert list(map(tuple, result.select(*COLUMNS).collect())) == [
        *[reference_example(1, "a\nb\nc")] * 2,
        (2, "plain", None, None, "a\nb", "a\nb"),
    ]
    assert restore_text(fill_in_middle(documents(spark, []))).collect() == []


def test_accepts_custom_sentinels_unless_they_overlap(spark):
    sentinels = Sentinels("<|antes|>", "<|después|>", "<|medio|>")
    docs = documents(
        spark, [(doc_id, "uno <P>\ndos\ntres <|antes|") for doc_id in range(30)]
    )
    examples = restore_text(fill_in_middle(docs, sentinels=sentinels), sentinels)
    assert examples.filter("form = 'plain' OR restored <> text").isEmpty()
    for markers in (("@@", "<S>", "<M>"), ("<P>", "<P>x", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError, match="overlap"):
            Sentinels(*markers)
