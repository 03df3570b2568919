"""Test PII detection and replacement on synthetic names, addresses, numbers and credentials."""

import ipaddress
import random
import re

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from stemwood.llm import pii_detection
from stemwood.llm.name_lists import FEMALE, GIVEN_NAMES, MALE
from stemwood.llm.pii import assign_surrogates, replace_pii
from stemwood.llm.pii_detection import find_mentions, iban_remainder, luhn_remainder
from stemwood.llm.surrogates import generate_surrogate, match_original_style
from tests.llm.corpora import collect_by_id, documents, prose

KEY = b"a key for the tests"


def detect_mentions(text):
    return [
        mention
        for _, _, mentions in find_mentions(pa.array([text]))
        for mention in mentions
    ]


def collect_surrogates(spark, texts, key=KEY):
    results = collect_by_id(
        replace_pii(documents(spark, enumerate(texts)), key), "text", "entities"
    )
    return [
        [results[i][0][e.start : e.end] for e in results[i][1]]
        for i in range(len(texts))
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("to ñu.34@Mail7.example.com!!", [("email", "ñu.34@Mail7.example.com")]),
        ("call +1 (017) 555-7713.", [("phone", "(017) 555-7713")]),
        ("or +49 30 5550123", [("phone", "30 5550123")]),
        (
            "at 192.0.2.17, 2001:db8::1",
            [("ipv4", "192.0.2.17"), ("ipv6", "2001:db8::1")],
        ),
        ("4111 1111 1111 1111", [("card", "4111 1111 1111 1111")]),
        ("no. 000-12-3456", [("ssn", "000-12-3456")]),
        ('TOKEN = "00FF00FF00FF"', [("secret", "00FF00FF00FF")]),
        (
            "pay GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("ask Dr. O'Neil", [("surname", "O'Neil")]),
        (
            "é\n\n192.0.2.1\nno hint\na@b.org\n",
            [("ipv4", "192.0.2.1"), ("email", "a@b.org")],
        ),
        ("my name is Mensah.", [("surname", "Mensah")]),
        ("at 42 Old Maple Street", [("address", "42 Old Maple")]),
        ("Tel. 030/555 0123", [("phone", "030/555 0123")]),
        ("on 00:00:5E:00:53:AF", [("mac", "00:00:5E:00:53:AF")]),
        ("mac aa:bb:cc:dd:ee:ff", [("mac", "aa:bb:cc:dd:ee:ff")]),
        ("https://bob:madeup22@example.org/x", [("secret", "madeup22")]),
        (
            "Bearer made0up0for0the0test.part2.",
            [("secret", "made0up0for0the0test.part2")],
        ),
        ("The Bearer internationalization, 24-01-15-10-30-00, the hotel 1234567", []),
        (
            "Version 2.0 of 2024-01-15, 1.2.3.4.5, 300.1.1.1, 3.1415926535897932, token: none",
            [],
        ),
        ("The Apache License. Maria sings. At 1700000000000 ms", []),
    ],
)
def test_detects_pii_mentions(text, expected):
    assert [(m.kind, text[m.start : m.end]) for m in detect_mentions(text)] == expected


def test_surrogates_preserve_format_script_gender_and_coreference(spark):
    texts = [
        "Maria Lopez wrote to ana@example.org. Lopez has 4111-1111-1111-1111 and (202) 555-0101.",
        "Ms. Lopez: ANA@EXAMPLE.ORG, 4111111111111111, +1 202-555-0101",
        "Ольга Иванова и Иван Петров, 192.0.2.17, GB82 WEST 1234 5698 7654 32",
    ]
    first, second, third = collect_surrogates(spark, texts)
    given_name, surname, email, repeated_surname, card, phone = first
    assert given_name != "Maria" and given_name in GIVEN_NAMES["latin", FEMALE]
    assert "Lopez" != surname == repeated_surname and re.fullmatch(
        "[A-Z][a-z]{4}", surname
    )
    assert re.fullmatch(r"[a-z]{3}@[a-z]{7}\.org", email) and email != "ana@example.org"
    assert re.fullmatch(r"4\d{3}(-\d{4}){3}", card) and luhn_remainder(second[2]) == 0
    assert second == [
        surname,
        email.upper(),
        card.replace("-", ""),
        phone[1:].replace(") ", "-"),
    ]
    assert third[0] in GIVEN_NAMES["cyrillic", FEMALE]
    assert third[2] in GIVEN_NAMES["cyrillic", MALE]
    assert regex.fullmatch(
        r"\p{Cyrillic}{4}ова \p{Cyrillic}{4}ов", f"{third[1]} {third[3]}"
    )
    assert (
        ipaddress.ip_address(third[4])
        and iban_remainder(third[5].replace(" ", "")) == 1
    )
    assert (
        collect_surrogates(spark, texts[1:2])
        == [second]
        != collect_surrogates(spark, texts[1:2], b"other")
    )


def test_street_and_mac_address_surrogates_preserve_format(spark):
    ((street, upper_mac, lower_mac),) = collect_surrogates(
        spark, ["42 Maple Street has 00:00:5E:00:53:AF, or 00-00-5e-00-53-af"]
    )
    assert re.fullmatch("[1-9][0-9] [A-Z][a-z]{4}", street) and street != "42 Maple"
    assert (
        re.fullmatch("([0-9A-F]{2}:){5}[0-9A-F]{2}", upper_mac)
        and upper_mac != "00:00:5E:00:53:AF"
    )
    assert lower_mac == upper_mac.lower().replace(":", "-")


def test_surrogates_in_dense_value_space_are_unique_and_disjoint_from_originals(spark):
    addresses = [".".join(str(number)) for number in range(1111, 1500)]
    surrogates, subset = collect_surrogates(
        spark, [" ".join(addresses), " ".join(addresses[::7])]
    )
    assert len(set(surrogates)) == len(addresses) and not set(surrogates) & set(
        addresses
    )
    assert subset == surrogates[::7] and all(map(ipaddress.IPv4Address, surrogates))


@pytest.mark.parametrize(
    "text",
    [
        *(
            "192.0.2.1",
            "2001:db8::1",
            "000-12-3456",
            "(202) 555-0101",
            "4111 1111 1111 1111",
        ),
        *("GB82 WEST 1234 5698 7654 32", "a@b.org", "1 Elm Road", "password='made-up'"),
    ],
)
def test_surrogate_preserves_pii_kind_across_collision_retries(text):
    ((start, end, kind, value, _),) = detect_mentions(text)
    for attempt in (*range(40), 1_000, 10**9):
        surrogate = match_original_style(
            text[start:end], kind, generate_surrogate(KEY, kind, value, attempt)
        )
        (mention,) = detect_mentions(text[:start] + surrogate + text[end:])
        assert (mention.kind, mention.end - mention.start) == (kind, len(surrogate))


def test_assignment_exhausts_half_full_value_space_and_raises_above_half(spark):
    def assign_phone_surrogates(n_numbers):
        numbers = spark.range(n_numbers).selectExpr("lpad(id, 2, '0') AS value")
        return assign_surrogates(
            numbers.selectExpr("'phone' kind", "value", "0 gender"), KEY
        )

    assert sorted(row.surrogate for row in assign_phone_surrogates(50).collect()) == [
        *map(str, range(50, 100))
    ]
    with pytest.raises(ValueError, match="51 of the 100 values of a phone format"):
        assign_phone_surrogates(51)


FRAGMENTS = """aa bb: cc- ff:ee:dd: aa-bb-cc- abcd:: beef:cafe : = " ' token Password AKIA ghp_ Bearer
    ABCDEFGHIJKLMNOP a@b.org :// 7 . Dr. MRS Sra. de J. Ana ANA Okafor Иван said Dear
    llamo""".split()


@given(
    st.lists(st.sampled_from([*FRAGMENTS, "me ", "\n", *" " * 12]), max_size=12).map(
        "".join
    )
)
@settings(max_examples=1_500, deadline=None)
def test_prefilters_do_not_drop_mentions(text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pii_detection, "_MAY_BE_FORMATTED", "")
        patch.setattr(pii_detection, "MAY_NAME_A_PERSON", "")
        expected = detect_mentions(text)
    assert not expected or detect_mentions(text) == expected


def test_replaces_full_names_case_insensitively_and_infers_gender_from_titles(spark):
    long_name, cased, couple, untitled, surname_only = collect_surrogates(
        spark,
        [
            "La Sra. Ana Lucía Torres Quiroga de Anzaldo firmó.",
            "MARIA LOPEZ signed. Maria Lopez too, as maria lopez.",
            "Mrs. Siobhan Stone and Mr. Luca Stone sat on a stone.",
            "We met Siobhan Stone.",
            "Ask Dr. Smith The end is near. The San Francisco Bay is wide.",
        ],
    )
    assert len(long_name) == 5 and set(long_name[:2]) <= set(
        GIVEN_NAMES["latin", FEMALE]
    )
    assert cased == [
        style(name) for style in (str.upper, str, str.lower) for name in cased[2:4]
    ]
    assert (
        couple[0] in GIVEN_NAMES["latin", FEMALE]
        and couple[2] in GIVEN_NAMES["latin", MALE]
    )
    assert (
        couple[1] == couple[3]
        and untitled == couple[:2]
        and (len(couple), len(surname_only)) == (4, 1)
    )


def test_entity_to_surrogate_mapping_is_globally_one_to_one(spark):
    rng = random.Random(18)

    def generate_person():
        given_name, surname = (prose(rng, 1)[:4].title() for _ in range(2))
        return f"Mrs. {given_name} {surname} at {'.'.join(rng.choices('12345', k=4))}"

    texts = [", ".join(generate_person() for _ in range(8)) for _ in range(60)]
    pairs = {
        ((mention.kind, mention.value), (mention.kind, surrogate.lower()))
        for text, doc_surrogates in zip(
            texts, collect_surrogates(spark, texts), strict=True
        )
        for mention, surrogate in zip(
            detect_mentions(text), doc_surrogates, strict=True
        )
    }
    entities, surrogates = map(set, zip(*pairs, strict=True))
    assert len(entities) == len(surrogates) == len(pairs) > 500
    assert {kind for kind, _ in entities & surrogates} <= {"given_name"}


def test_handles_edge_case_rows(spark):
    long_text = "a" * 1_000_000 + " 1" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "clean 42"),
        (4, long_text),
        *[(None, "a@example.org")] * 2,
    ]
    docs = documents(spark, rows)
    result = replace_pii(docs)
    assert result.columns == docs.columns
    actual = sorted(result.collect(), key=lambda row: row.doc_id or 5)
    assert [(row.doc_id, row.text) for row in actual[:4] if not row.entities] == rows[
        :4
    ]
    assert actual[4] == actual[5] and actual[4].text != "a@example.org"
    assert replace_pii(documents(spark, [])).collect() == []
