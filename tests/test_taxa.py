"""Tests for fuzzy name matching against a brute-force baseline, and for synonym resolution."""

import random

import pytest

from stemwood.operators.taxa import match_spellings, resolve_synonyms
from tests.builders import create_df
from tests.comparing import assert_same_rows


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_match_finds_nearest_name_within_max_edits(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "abß木\N{EVERGREEN TREE}"

    def generate_names(count):
        return sorted(
            {"".join(rng.choices(alphabet, k=rng.randrange(10))) for _ in range(count)}
        )

    reference_names = generate_names(80)
    input_names = generate_names(900)
    expected = []
    for name in input_names:
        distance, nearest = min(
            (edit_distance(name, other), other) for other in reference_names
        )
        expected.append(
            (name, nearest, distance) if distance <= max_edits else (name, None, None)
        )
    matches_df = match_spellings(
        create_df(spark, "written_name string", zip(input_names)),
        create_df(spark, "taxon string", zip(reference_names)),
        max_edits,
    )
    assert_same_rows(matches_df, expected)


def test_resolve_synonyms_handles_long_chains_cycles_and_dangling_references(spark):
    def build_chain(prefix, length, end):
        names = [f"{prefix}{n}" for n in range(length)]
        return list(zip(names, [end, *names], strict=False))

    dangling = build_chain("d", 33, "unlisted")
    cycles = [*build_chain("r", 9, "r3"), ("me", "me")]
    edges = build_chain("s", 70, None) + dangling + cycles
    names_df = create_df(spark, "taxon string, replaced_by string", edges)
    expected = [
        ("s0", "accepted", "s0", 0),
        *((f"s{n}", "synonym", "s0", n) for n in range(1, 70)),
    ]
    expected += [(name, "dangling", None, None) for name, _ in dangling]
    expected += [(name, "loop", None, None) for name, _ in cycles]
    assert_same_rows(resolve_synonyms(names_df), expected)
