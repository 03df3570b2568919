import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stemwood.llm import queries, simhash
from stemwood.llm.bit_slices import find_pairs_within_radius
from stemwood.llm.simhash import drop_simhash_duplicates, find_simhash_duplicates
from stemwood.llm.xxh64 import hash_slices
from stemwood.operators.frames import union_all
from tests.llm.corpora import (
    collect_by_id,
    find_connected_components,
    documents,
    apply_random_edits,
    prose,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_clusters(fingerprints, radius=2):
    ids = list(fingerprints)
    values = np.array(list(fingerprints.values()), np.uint64)
    neighbor_pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)
    return find_connected_components(ids, ((ids[i], ids[j]) for i, j in neighbor_pairs))


def generate_nearby_fingerprints(rng, n_values, max_flips, bits=range(64)):
    """Generate fingerprints by flipping up to ``max_flips`` of the given bits in a shared base."""
    base = rng.getrandbits(64)
    flips = (rng.sample(bits, rng.randint(0, max_flips)) for _ in range(n_values))
    return [base ^ sum(1 << bit for bit in flipped_bits) for flipped_bits in flips]


def stored(spark, fingerprints):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return spark.createDataFrame(
        list(enumerate(signed)), "doc_id long, fingerprint long"
    )


@pytest.mark.parametrize("radius", range(8))
def test_bit_slices_find_exactly_the_pairs_within_radius(radius):
    rng = random.Random(radius)
    values = [
        *generate_nearby_fingerprints(rng, 200, 5),
        *generate_nearby_fingerprints(rng, 57, 2),
        0,
        2**64 - 1,
    ]
    buckets = np.sort([rng.choice([0, 0, 0, 1, rng.randrange(40)]) for _ in values])
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    pair_batches = find_pairs_within_radius(
        np.array(values, np.uint64), bucket_ends, radius
    )
    assert sorted(
        pair for batch in pair_batches for pair in zip(*batch, strict=True)
    ) == [
        (i, j)
        for i, j in combinations(range(len(values)), 2)
        if buckets[i] == buckets[j] and (values[i] ^ values[j]).bit_count() <= radius
    ]


def test_fingerprints_and_clusters_match_brute_force(spark):
    rng = random.Random(12)
    originals = [prose(rng, rng.randint(1, 600)) for _ in range(60)]
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE",
        "Él\x0btwo",
        "a b c d",
        "a\xa0b\x1fc",
        "x" * 100_000,
    ]
    texts += [
        *originals,
        *(apply_random_edits(rng, text, 1) for text in originals * 3),
        prose(rng, 300_000),
    ]
    rows = list(enumerate(texts))
    docs = documents(spark, [*rows, rows[12], (None, "no id")])
    actual = collect_by_id(find_simhash_duplicates(docs), "fingerprint", "component_id")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    clusters = reference_clusters(fingerprints)
    assert {
        doc_id: value % 2**64 for doc_id, (value, _) in actual.items()
    } == fingerprints
    assert {
        doc_id: component_id for doc_id, (_, component_id) in actual.items()
    } == clusters
    deduped_df = drop_simhash_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(
        collect_by_id(deduped_df, "text")
    ) == set(clusters.values())


def test_hash_slices_matches_xxhash_across_lengths():
    data = random.Random(25).randbytes(300)
    lengths = np.arange(100)
    expected = [
        xxhash.xxh64_intdigest(data[length : 2 * length], 7) for length in lengths
    ]
    assert hash_slices(data, lengths, lengths, 7).tolist() == expected


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    docs = documents(spark, enumerate(["a", "dos árboles", f"one two {'three' * 30}"]))
    assert docs.filter(simhash.simhash() != F.xxhash64("text")).isEmpty()


@pytest.mark.parametrize(("radius", "max_bucket"), [(0, 2), (1, 16), (2, 40), (3, 200)])
def test_splitting_oversized_buckets_preserves_clusters(spark, radius, max_bucket):
    rng = random.Random(13)
    values = [
        *generate_nearby_fingerprints(rng, 700, 6),
        *generate_nearby_fingerprints(rng, 300, 8, range(0, 64, 4)),
    ]
    result_df = simhash.assign_hamming_components(
        stored(spark, values), radius, max_bucket
    )
    assert collect_by_id(result_df, "component_id") == reference_clusters(
        dict(enumerate(values)), radius
    )


def test_buckets_do_not_exceed_max_size(spark):
    fingerprints_df = stored(
        spark, list(set(generate_nearby_fingerprints(random.Random(14), 2_000, 4)))
    )
    bucket_sizes_df = (
        union_all(simhash._split_into_bounded_buckets(fingerprints_df, 2, 64))
        .groupBy("bucket")
        .count()
    )
    assert 1 < bucket_sizes_df.agg(F.max("count")).first()[0] <= 64


def test_empty_table_returns_no_rows(spark):
    result_df = find_simhash_duplicates(documents(spark, []))
    assert (
        result_df.columns == ["doc_id", "fingerprint", "component_id"]
        and result_df.isEmpty()
    )


def test_report_matches_brute_force(spark, data_dir):
    texts = collect_by_id(spark.read.parquet(f"{data_dir}/documents.parquet"), "text")
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    clusters = reference_clusters(fingerprints)
    actual = collect_by_id(
        queries.simhash_duplicates(spark, data_dir), "fingerprint", "component_id"
    )
    assert actual == {
        key: (f"{value:016x}", clusters[key]) for key, value in fingerprints.items()
    }
