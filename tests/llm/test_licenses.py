import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stemwood.llm.license_templates import LICENSE_TEXTS, TEMPLATES
from stemwood.llm.licenses import TemplateAutomaton, scan_licenses
from tests.llm.corpora import collect_by_id, documents

GRANT = (
    "grant",
    "Permission is [hereby] granted to {holder:3} (free of charge|for a fee)",
)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("PERMISSION is hereby granted to Acme, free of charge.", [(0, 9, 8)]),
        ("Note: permission is granted to the Acme company for a fee", [(1, 10, 7)]),
        ("Permission is granted to a very large company for a fee", []),
        ("Permission is granted to for a fee", []),
        ("Permission is not granted to Acme for a fee", []),
        ("Permission is granted to Acme free of", []),
    ],
)
def test_only_marked_template_regions_may_vary(text, expected):
    matches = (
        TemplateAutomaton([GRANT])
        .scan(pa.array([text, "charge"]))[0]["licenses"]
        .as_py()
    )
    assert [(m["first_word"], m["n_words"], m["n_exact"]) for m in matches] == expected


@pytest.mark.parametrize(
    "markup", ["[all optional]", "{name:2} first", "open (a|b", "a ] b"]
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([("bad", markup)])


def test_labels_license_names_and_notices(spark):
    expected = {
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0", "cc-by"],
        "See the mit license and the Apache\nLicense": ["mit", "apache"],
        "Copyright 2020 Acme Ltd. All rights reserved.": ["all-rights-reserved"],
        "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
        """Foo is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation; either version 2""": [
            "gpl-2.0",
            "gpl",
        ],
        "submit license, Apache Licenses, écc by": [],
    }
    actual = collect_by_id(
        scan_licenses(documents(spark, enumerate(expected))), "licenses.label"
    )
    assert actual == dict(enumerate(expected.values()))


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def fill_license_template(label):
    template = re.sub(r"\((\w+)\|.*?\)", r"\1", dict(LICENSE_TEXTS)[label])
    return re.sub(r"\{.*?\}", "Acme", template)


@pytest.mark.parametrize(
    ("label", "text", "place"),
    [
        ("mit-text", MIT, "including without"),
        ("mit-text", MIT, "THE SOFTWARE IS"),
        ("bsd-2-clause", fill_license_template("bsd-2-clause"), "This software is"),
        ("bsd-3-clause", fill_license_template("bsd-3-clause"), "This software is"),
        ("isc", fill_license_template("isc"), "The software is"),
        ("unlicense", fill_license_template("unlicense"), "In jurisdictions"),
    ],
    ids="mit_grant mit_conditions bsd_2 bsd_3 isc unlicense".split(),
)
def test_labels_modified_or_truncated_license_as_fragment(label, text, place):
    modified = [
        text.replace(place, f"{clause}. {place}")
        for clause in ("No commercial use", "Never")
    ]
    results = (
        TemplateAutomaton(TEMPLATES)
        .scan(pa.array([text, *modified, text[:-60]]))
        .to_pylist()
    )
    fragment_label = f"{label.partition('-')[0]}-fragment"
    labels = [[match["label"] for match in result["licenses"]] for result in results]
    assert labels == [[label], *[[fragment_label]] * 3]


# A region is a literal word, a placeholder's maximum word count, or (brackets, alternatives).
REGIONS = st.recursive(
    st.sampled_from(["a", "b", "c", 1, 3]),
    lambda inner: st.tuples(
        st.sampled_from(["[]", "()"]),
        st.lists(st.lists(inner, max_size=3), min_size=1, max_size=3),
    ),
    max_leaves=6,
)


def markup_of(regions):
    def render_region(region):
        if isinstance(region, tuple):
            return "|".join(map(markup_of, region[1])).join(region[0])
        return region if isinstance(region, str) else f"{{name:{region}}}"

    return " ".join(map(render_region, regions))


def match_by_backtracking(regions, words):
    """Yield (length, exact word count) for every match of `regions` to a prefix of `words`."""
    if not regions:
        yield 0, 0
    elif isinstance(first := regions[0], tuple):
        for alternative in [*first[1], *[[]] * (first[0] == "[]")]:
            yield from match_by_backtracking([*alternative, *regions[1:]], words)
    else:
        is_literal = isinstance(first, str)
        max_words = words[:1] == [first] if is_literal else min(first, len(words))
        for n_consumed in range(1, max_words + 1):
            for length, n_exact in match_by_backtracking(
                regions[1:], words[n_consumed:]
            ):
                yield length + n_consumed, n_exact + is_literal


@given(st.lists(REGIONS, max_size=4), st.lists(st.sampled_from("aabcd"), max_size=14))
def test_automaton_matches_backtracking_reference(regions, words):
    regions = ["a", *regions]
    expected = []
    max_end = 0
    for start in range(len(words)):
        length, n_exact = max(
            match_by_backtracking(regions, words[start:]), default=(0, 0)
        )
        if length and start + length > max_end:
            expected.append(("made-up", start, length, n_exact))
            max_end = start + length
    automaton = TemplateAutomaton([("made-up", markup_of(regions))])
    (result,) = automaton.scan(pa.array([" ".join(words)])).to_pylist()
    assert [tuple(match.values()) for match in result["licenses"]] == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "cc by"),
        (3, "cc cc by " * 200_000),
        (4, "cc"),
        (4, "by"),
    ]
    docs = documents(spark, rows)
    scanned_df = scan_licenses(docs)
    assert scanned_df.columns == [*docs.columns, "licenses"]
    counts = scanned_df.selectExpr("n_words", "size(licenses)").collect()
    assert counts == [(0, 0), (0, 0), (2, 1), (600_000, 200_000), (1, 0), (1, 0)]
    assert scan_licenses(documents(spark, [])).collect() == []
