import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stemwood.llm import queries
from stemwood.llm.suffix_dedup import remove_repeated_passages
from stemwood.llm.suffix_runs import (
    Suffixes,
    front_encode,
    front_decode,
    merge_runs,
    sort_suffixes,
)
from stemwood.llm.suffix_windows import anchored_suffixes
from tests.llm.corpora import collect_by_id, documents, apply_random_edits, prose


def brute_force(rows, window):
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[offset : offset + window] for offset in range(len(data) - window + 1)
        ]
        spans = []
        for offset in (
            offset for offset, substring in enumerate(windows) if substring in seen
        ):
            start = spans.pop()[0] if spans and offset <= spans[-1][1] else offset
            spans.append((start, offset + window))
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        retained = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        expected[doc_id] = (len(data), spans, retained)
        seen.update(windows)
    return expected


def collect_removals(spark, rows, **options):
    result_df = remove_repeated_passages(documents(spark, rows), **options)
    return collect_by_id(result_df, "n_bytes", "removed", "kept")


def edge_case_corpus():
    rng = random.Random(1)
    passage, line = prose(rng, 60), prose(rng, 9)
    texts = [
        None,
        "",
        "short",
        "a" * 49,
        "a" * 50,
        "a" * 3000,
        "ab" * 900,
        "\0" * 70,
        "\0" * 90,
    ]
    texts += [f"{prose(rng, 8)} {line} {prose(rng, 8)}" for _ in range(150)]
    texts += [apply_random_edits(rng, passage, rng.randrange(4)) for _ in range(40)]
    texts += ["".join(rng.choices("aaaaaaab", k=300)) for _ in range(25)]
    texts += [
        f"{prose(rng, 20)} " * 4,
        f"{passage} | {passage}",
        passage[:30],
        passage[30:60],
    ]
    return list(zip(rng.sample(range(-500, 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    "options",
    [
        {"window": 50},
        {"window": 50, "run_size": 200, "fan_out": 3},
        {"window": 21, "run_size": 2000},
    ],
    ids=["one range", "several levels", "short windows"],
)
def test_removals_match_brute_force(spark, options):
    rows = edge_case_corpus()
    assert collect_removals(spark, rows, **options) == brute_force(
        rows, options["window"]
    )


def test_handles_long_texts_and_null_or_duplicate_ids(spark):
    rng = random.Random(2)
    long_text = prose(rng, 60_000)
    rows = [
        (3, long_text),
        (7, apply_random_edits(rng, long_text, 50)),
        (8, "z" * 60),
        (9, "z" * 500_000),
        (-1, None),
    ]
    invalid_rows = [
        (None, long_text),
        (8, "z" * 60),
        (8, "a lesser text under the same id"),
    ]
    assert collect_removals(spark, rows + invalid_rows) == brute_force(rows, 50)


def test_empty_table(spark):
    assert collect_removals(spark, []) == {}


@pytest.mark.parametrize("one_in", [50, 3_000])
def test_suffix_sample_size_matches_sampling_rate(one_in):
    texts = [random.Random(seed).randbytes(30_000).hex() for seed in range(200)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    n_total, n_sampled = (
        sum(map(len, anchored_suffixes([batch], 50, n))) for n in (1, one_in)
    )
    assert n_sampled == pytest.approx(n_total / one_in, rel=0.35)


def build_sorted_run(doc_id, text):
    batch = pa.record_batch({"doc_id": [doc_id], "text": [text + "." * 20]})
    return sort_suffixes(Suffixes.concatenate(list(anchored_suffixes([batch], 20))))


def to_sorted_tuples(run):
    return sorted(zip(map(bytes, run.keys), run.lengths, run.doc_ids, run.starts))


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("ab\0é", max_size=150), min_size=1, max_size=9))
def test_loser_trees_merge_front_coded_runs(texts):
    runs = [build_sorted_run(doc_id, text) for doc_id, text in enumerate(texts)]
    decoded = Suffixes.concatenate([front_decode(front_encode(run)) for run in runs])
    merged = merge_runs(decoded, [len(run) for run in runs])
    keys = [bytes(key) for key in merged.keys]
    assert keys == sorted(keys) and to_sorted_tuples(merged) == to_sorted_tuples(
        Suffixes.concatenate(runs)
    )
    assert merged.lcps[1:].tolist() == [
        len(os.path.commonprefix(p)) for p in zip(keys, keys[1:])
    ]


def test_report_matches_brute_force(spark, data_dir):
    rows = collect_by_id(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "text"
    ).items()
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained) in brute_force(rows, 50).items()
    }
    report = queries.suffix_dedup(spark, data_dir)
    assert (
        collect_by_id(report, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
