"""All personal data and keys here are made up for the tests."""

import random
import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest

from respframe.llm import queries
from respframe.llm.feistel import Permuter
from respframe.llm.pii import derive_corpus_key, pseudonymise
from tests.llm.helpers import LONG_TEXT, rows_of

KEY = b"a key for the tests"
VALID_PII = [
    ("card", "4111111111111111"),
    ("card", "4111-1111-1111-1111"),
    ("card", "3782 822463 10005"),
    ("phone", "+1 (523) 555-6688"),
    ("phone", "523.555.6688"),
    ("phone", "+49 30 901820"),
    ("date", "2020-02-29"),
    ("date", "29.02.2020"),
    ("date", "02/29/2020"),
    ("email", "Jo.Doe+1@mail8.example.com"),
    ("email", "other@MAIL8.example.com"),
    ("ip", "203.0.113.77"),
    ("ssn", "078-05-1120"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("phone", "+1 (017) 555-0100"),
    ("phone", "523 555 6688"),
    ("phone", "+44 (0)20 7946 0958"),
    ("phone", "+49 (30) 901820"),
    ("email", "José.Ñu@bücher.example.com"),
    ("iban", "SC18 SSCB 1101 0000 0000 0000 1497 USD"),
    ("card", "2223 0031 2200 3222"),
]
INVALID_PII = "4111111111111112 123-555-6688 2021-02-29 300.1.1.1 1.2.3.4.5 000-12-3456 GB83WEST12345698765432 v2.0 a@b"


def fails_luhn_check(value):
    doubled = (
        str(int(digit) << position % 2) for position, digit in enumerate(value[::-1])
    )
    return value.isdigit() and sum(map(int, "".join(doubled))) % 10 != 0


def pseudonymise_texts(frame, texts, key=KEY, **options):
    return (
        pseudonymise(
            frame("doc_id long, text string", enumerate(texts)), key, **options
        )
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("size", [2, 3, 10, 257, 1000])
def test_numbers_are_permuted_without_fixed_points(size):
    outputs = [Permuter(KEY).number(value, size, "test") for value in range(size)]
    assert sorted(outputs) == list(range(size)) and all(
        output != value for value, output in enumerate(outputs)
    )
    assert [
        Permuter(KEY, backwards=True).number(output, size, "test") for output in outputs
    ] == list(range(size))


def test_pseudonyms_preserve_format_validity_and_referential_integrity(frame):
    texts = [f"é😀 see {value}.\nAnd {value}" for _, value in VALID_PII]
    rows = pseudonymise_texts(frame, texts)
    pseudonyms = []
    for (kind, value), row in zip(VALID_PII, rows, strict=True):
        assert row.pii == [
            (kind, 7, 7 + len(value)),
            (kind, 13 + len(value), 13 + 2 * len(value)),
        ]
        pseudonym = row.text[7 : 7 + len(value)]
        assert (
            pseudonym != value and row.text == f"é😀 see {pseudonym}.\nAnd {pseudonym}"
        )
        assert [(c.isdigit(), c.isupper(), c.isalnum() or c) for c in pseudonym] == [
            (c.isdigit(), c.isupper(), c.isalnum() or c) for c in value
        ]
        pseudonyms.append(pseudonym)
    digits = [re.sub(r"\D", "", pseudonym) for pseudonym in pseudonyms]
    assert not fails_luhn_check(digits[0]) and not fails_luhn_check(digits[2])
    assert digits[0] == digits[1] and digits[3] == "1" + digits[4]
    assert pseudonyms[6].split("-") == pseudonyms[7].split(".")[::-1]
    assert pseudonyms[9].split("@")[1] == pseudonyms[10].split("@")[1].lower()
    assert [
        row.text
        for row in pseudonymise_texts(frame, [row.text for row in rows], restore=True)
    ] == texts
    assert all(
        a.text != b.text
        for a, b in zip(
            rows, pseudonymise_texts(frame, texts, b"another key for the tests")
        )
    )


@pytest.mark.parametrize(
    "setting, value",
    [
        ("{} 2021 paid", "BE68 5390 0754 7034"),
        ("{} 50 EUR", "BE68 5390 0754 7034"),
        ("order 2024 {}", "4111 1111 1111 1111"),
        ("{} 1226", "2223 0031 2200 3222"),
        ("ref 5012 {}", "4111 1111 1111 1111"),
        ("ref 4012 5113 {}", "4111 1111 1111 1111"),
    ],
)
def test_detects_pii_adjacent_to_numbers(frame, setting, value):
    standalone, embedded = pseudonymise_texts(frame, [value, setting.format(value)])
    assert standalone.text != value and embedded.text == setting.format(standalone.text)
    assert pseudonymise_texts(frame, [embedded.text], restore=True)[
        0
    ].text == setting.format(value)


def test_adjacent_values_are_pseudonymised_independently(frame):
    values = [value for _, value in VALID_PII[:15]] + ["4111 1111 1111 1111"]
    pseudonyms = [row.text for row in pseudonymise_texts(frame, values)]
    pair_rows = pseudonymise_texts(
        frame, [f"{first} {second}" for first in values for second in values]
    )
    assert [row.text for row in pair_rows] == [
        f"{first} {second}" for first in pseudonyms for second in pseudonyms
    ]


def test_pseudonym_is_unaffected_by_surrounding_numbers(frame):
    numbers = ["7", "42", "318", "1999", "9021", "77015", "123456789"]
    pseudonyms = {
        value: row.text
        for (_, value), row in zip(
            VALID_PII, pseudonymise_texts(frame, [value for _, value in VALID_PII])
        )
    }
    cases = [
        (prefix, value, suffix)
        for prefix in numbers
        for value in pseudonyms
        for suffix in numbers
    ]
    for (prefix, value, _), row in zip(
        cases, pseudonymise_texts(frame, map(" ".join, cases)), strict=True
    ):
        assert row.text[len(prefix) + 1 :].startswith(f"{pseudonyms[value]} "), row.text


def test_replaces_exactly_the_values_accepted_by_reference_validators(frame):
    def make_validator(parse):
        def is_valid(value):
            try:
                return bool(parse(value))
            except ValueError:
                return False

        return is_valid

    validators = {
        "################": lambda value: not fails_luhn_check(value),
        "DE5###################": lambda value: int(f"{value[4:]}1314{value[2:4]}") % 97
        == 1,
        "2##.1#.#.2##": make_validator(ip_address),
        "20##-0#-3#": make_validator(date.fromisoformat),
        "###-0#-####": re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)....").fullmatch,
        "###-###-####": re.compile(r"[2-9]..-[2-9]..-....").fullmatch,
    }
    rng = random.Random(0)
    cases = [
        (fmt, re.sub("#", lambda _: str(rng.randrange(10)), fmt))
        for fmt in validators
        for _ in range(600)
    ]
    outcomes = set()
    for (fmt, value), row in zip(
        cases, pseudonymise_texts(frame, [value for _, value in cases]), strict=True
    ):
        assert (
            (row.text != value)
            == bool(validators[fmt](value))
            == bool(validators[fmt](row.text))
        ), value
        outcomes.add((fmt, row.text != value))
    assert len(outcomes) == 2 * len(validators)


def test_detects_pii_at_end_of_long_text(frame):
    embedded, standalone = pseudonymise_texts(
        frame, [f"{LONG_TEXT} 203.0.113.77", "203.0.113.77"]
    )
    assert standalone.pii and embedded.text == f"{LONG_TEXT} {standalone.text}"


def test_corpus_key_depends_on_all_texts_and_ignores_order(frame, no_docs):
    keys = [
        derive_corpus_key(frame("text string", zip(texts)))
        for texts in ("ab", "ba", "ac", "abcc")
    ]
    assert keys[0] == keys[1] and len({*keys, derive_corpus_key(no_docs)}) == 4


def test_date_pseudonyms_are_consistent_across_formats(frame):
    formats = [
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%-d.%-m.%Y",
        "%-d %B %Y",
        "%B %-d, %Y",
        "%d/%b/%Y",
    ]

    def parse_dates(row):
        date_strings = [
            re.sub(r"(?<=[A-Z][a-z]{2})[a-z]+", "", row.text[start:end])
            for _, start, end in row.pii
        ]
        parse_formats = [fmt.replace("%-", "%").replace("%B", "%b") for fmt in formats]
        return {
            datetime.strptime(*pair).date()
            for pair in zip(date_strings, parse_formats, strict=True)
        }

    days = [date(1999, 1, 1) + timedelta(offset) for offset in range(731)]
    rows = pseudonymise_texts(
        frame, [" or ".join(map(day.strftime, formats)) for day in days]
    )
    pseudonyms = [pseudonym for (pseudonym,) in map(parse_dates, rows)]
    assert len(set(pseudonyms)) == len(days) and all(
        pseudonym != day for pseudonym, day in zip(pseudonyms, days)
    )
    restored = pseudonymise_texts(frame, [row.text for row in rows], restore=True)
    assert list(map(parse_dates, restored)) == [{day} for day in days]


@pytest.mark.parametrize("day_first", [False, True])
def test_unambiguous_dates_parse_regardless_of_day_first(frame, day_first):
    texts = ["25/12/2020", "12/25/2020", "12-25-2020", "25th of December, 2020"]
    pseudonyms = [
        row.text for row in pseudonymise_texts(frame, texts, day_first=day_first)
    ]
    day = datetime.strptime(pseudonyms[0], "%d/%m/%Y")
    assert day != datetime(2020, 12, 25) and pseudonyms[1:3] == [
        f"{day:%m/%d/%Y}",
        f"{day:%m-%d-%Y}",
    ]
    assert re.fullmatch(rf"{day.day}(st|nd|rd|th) of {day:%B, %Y}", pseudonyms[3])
    assert [
        row.text
        for row in pseudonymise_texts(
            frame, pseudonyms, day_first=day_first, restore=True
        )
    ] == texts


def test_ipv6_and_phone_pseudonyms_are_consistent_across_formats(frame):
    addresses = ["2001:db8::8a2e:370:7334", "2001:0DB8:0000:0000:0000:8A2E:0370:7334"]
    texts = [*addresses, "+44 (0)20 7946 0958", "+44 20 7946 0958"]
    compressed, expanded, with_trunk, no_trunk = pseudonyms = [
        row.text for row in pseudonymise_texts(frame, texts)
    ]
    assert ip_address(compressed) == ip_address(expanded) != ip_address(addresses[0])
    assert with_trunk.replace("(0)", "") == no_trunk != texts[3] and list(
        map(len, pseudonyms)
    ) == list(map(len, texts))
    assert [
        row.text for row in pseudonymise_texts(frame, pseudonyms, restore=True)
    ] == texts


def test_code_times_and_invalid_dates_are_unchanged(frame):
    text = "a[2000::2] std::vector 2020:12:30 12:30:45 20:1a:2b:3c:4d:5e 31 April 2020 13/13/2020 May 2020 1.2.1800"
    assert pseudonymise_texts(frame, [text]) == [(0, text, [])]


def test_invalid_pii_is_unchanged(frame):
    assert pseudonymise_texts(
        frame, [INVALID_PII, "1" * 50_000 + "@" * 50_000 + "a." * 50_000]
    )[0] == (0, INVALID_PII, [])


def test_query_replaces_all_pii_and_preserves_other_text(
    spark, learnable_dir, documents
):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    rows_by_id = {
        row.doc_id: row
        for row in queries.pseudonymised_documents(spark, learnable_dir).collect()
    }
    assert (
        len(rows_by_id) == len(documents)
        and sum(row.n_pii for row in rows_by_id.values()) > 20
    )
    for doc in documents:
        row, values = rows_by_id[doc["doc_id"]], pii_pattern.findall(doc["text"])
        assert [value in row.text for value in values] == [
            fails_luhn_check(value) for value in values
        ]
        assert row.n_pii == sum(value not in row.text for value in values)
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", doc["text"])


def test_edge_case_rows_empty_input_and_short_key(awkward_docs, no_docs):
    assert rows_of(pseudonymise(awkward_docs, KEY).drop("pii")) == rows_of(
        awkward_docs.drop("pii")
    )
    assert pseudonymise(no_docs, KEY).collect() == []
    with pytest.raises(ValueError):
        pseudonymise(no_docs, b"short")
