"""Tests for keyed permutations and PII pseudonymisation. All personal data is synthetic."""

import re
from contextlib import suppress
from datetime import date, datetime, timedelta
from ipaddress import ip_address
from itertools import chain
from random import Random

import pytest

from gleanery.llm.corpus import KEY_SETTING, get_pseudonym_key
from gleanery.llm.feistel import KeyedPermutation
from gleanery.llm.pseudonyms import (
    PII_KINDS,
    rewrite_pii,
    depseudonymise,
    with_pseudonyms,
)
from gleanery.session import overridden
from tests.llm.examples import documents, edge_case_documents
from tests.support import rows_of, values

THERE = KeyedPermutation(b"made up")
BACK = KeyedPermutation(b"made up", step=-1)
PII_SAMPLES = {
    "email": [
        "Ann.Lee+7@mail3.example.com",
        "x@y.org",
        "josé.garcía@example.com",
        "Иван@пример.рф",
    ],
    "iban": [
        "DE89370400440532013000",
        "GB82 WEST 1234 5698 7654 32",
        "BE68 5390 0754 7034",
    ],
    "card": ["4111111111111111", "5500-0055-5555-5559", "3782 822463 10005"],
    "phone": [
        "+1 (212) 555-0147",
        "+1 (012) 155-0147",
        "212.555.0147",
        "+44 20 7946 0958",
    ],
    "ssn": ["123-45-6789"],
    "ip_address": [
        "192.0.2.17",
        "8.8.255.100",
        "2001:db8::8a2e:370:7334",
        "fe80:0000:0:0:0202:b3ff:fe1e:8329",
    ],
    "date": ["2024-02-29", "31.12.1999", "12/31/1999", "07-Jan-1984"],
}
PII_SAMPLES["iban"] += ["ES91 2100 0418 4502 0005 1332"]
PII_SAMPLES["phone"] += [
    "020 7946 0958",
    "+44 (0)20 7946 0958",
    "+33 1 99 00 12 34",
    "+39 06 6982 1234",
    "+351 212345678",
]
# Dates whose pseudonym may differ in length or use the default field order.
NON_ISO_DATES = [
    "31/12/1999",
    "1.2.2003",
    "5 March 1990",
    "May 17, 2001",
    "Sep. 3, 1975",
    "September 30 1962",
]
NON_ISO_DATES += ["March 5th, 1990", "22nd of June 1941"]
NON_PII_SAMPLES = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-45-6789",
    "192.0.2.256",
    "1.2.3.4.5",
    "2023-02-29",
]
NON_PII_SAMPLES += [
    "version 2.0",
    "1492-10-12",
    "123 456 7890",
    "a4111111111111111",
    "3.4111111111111111",
    "a @ b.org",
]
NON_PII_SAMPLES += [
    "31 April 1990",
    "October 12, 1492",
    "March 1990",
    "May 5",
    "Marching 5, 1990",
]


def disguised(text):
    return rewrite_pii(text, THERE)[0]


def format_mask(text):
    digit_chars = "0123456789abcdef" if ":" in text else "0123456789"
    return "".join(
        "9" if c in digit_chars else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


@pytest.mark.parametrize("bound", [1, 2, 3, 10, 101, 1000])
def test_permutation_is_single_cycle_and_invertible(bound):
    cycle = [0]
    for _ in range(bound):
        cycle.append(THERE(cycle[-1], bound, "test"))
    assert sorted(cycle[1:]) == list(range(bound)) and cycle[-1] == 0
    assert [BACK(value, bound, "test") for value in cycle[1:]] == cycle[:-1]


def test_permutation_depends_on_key_and_tweak():
    assert (
        len(
            {
                permute(5, 10**30, tweak)
                for permute in (THERE, KeyedPermutation(b"other"))
                for tweak in "ab"
            }
        )
        == 4
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [(kind, value) for kind in PII_KINDS for value in PII_SAMPLES[kind]],
)
def test_pseudonym_preserves_format_and_round_trips(kind, value):
    expected_counts = [int(pii_kind == kind) for pii_kind in PII_KINDS]
    for _ in range(30):
        text, counts = rewrite_pii(f"é ({value}), or", THERE)
        assert (
            counts == expected_counts
            and value not in text
            and format_mask(text) == format_mask(f"é ({value}), or")
        )
        assert rewrite_pii(text, BACK) == (f"é ({value}), or", expected_counts)
        value = text[3:-5]


def test_pseudonyms_pass_independent_validation():
    card = [int(digit) for digit in disguised("4111111111111111")]
    assert (
        card[0] == 4
        and (sum(card[1::2]) + sum(2 * digit - 9 * (digit > 4) for digit in card[::2]))
        % 10
        == 0
    )
    iban = disguised("DE89370400440532013000")
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
    assert date.fromisoformat(disguised("2024-02-29")) and ip_address(
        disguised("8.8.255.100")
    )
    assert datetime.strptime(disguised("February 29, 2024"), "%B %d, %Y")


def test_pseudonyms_are_consistent_across_formats():
    def pseudonym_digits(text):
        return re.sub(r"\D", "", disguised(text))

    assert pseudonym_digits("4111 1111 1111 1111") == pseudonym_digits(
        "4111111111111111"
    )
    assert pseudonym_digits("+1 (212) 555-0147") == "1" + pseudonym_digits(
        "212-555-0147"
    )
    assert (
        disguised("1999-12-31T08:30").split("T")[0].split("-")
        == disguised("31.12.1999").split(".")[::-1]
    )
    assert datetime.strptime(
        disguised("31 Dec 1999"), "%d %b %Y"
    ) == datetime.fromisoformat(disguised("1999-12-31"))
    assert sorted(disguised("5 March 1990").split()) == sorted(
        disguised("March 5 1990").split()
    )
    assert disguised("ANN@EXAMPLE.COM").lower() == disguised("ann@example.com")
    assert disguised("JOSÉ@EXAMPLE.COM").lower() == disguised("josé@example.com")
    assert (
        pseudonym_digits("+44 20 7946 0958")
        == pseudonym_digits("+442079460958")
        == "44" + pseudonym_digits("020 7946 0958")[1:]
    )
    assert ip_address(disguised("2001:DB8::7:1")) == ip_address(
        disguised("2001:0db8:0:0:0:0000:0007:1")
    )


def test_date_pseudonyms_match_across_formats_and_round_trip_for_full_year():
    def parse_date(text, *formats):
        for fmt in formats:
            with suppress(ValueError):
                return datetime.strptime(
                    re.sub(r"(?<=\d)(st|nd|rd|th)", "", text), fmt
                ).date()

    for day in (date(1990, 1, 1) + timedelta(offset) for offset in range(365)):
        formats_by_text = {
            f"{day:%d.%m.%Y}": ["%d.%m.%Y"],
            f"{day.month}/{day.day}/{day.year}": ["%m/%d/%Y"],
            f"{day:%d/%m/%Y}" if day.day > 12 else f"{day:%m/%d/%Y}": [
                "%m/%d/%Y",
                "%d/%m/%Y",
            ],
            f"{day.day} {day:%B %Y}": ["%d %B %Y"],
            f"{day:%d %B %Y}": ["%d %B %Y"],
            f"{day:%b. %d, %Y}": ["%b. %d, %Y"],
            f"{day:%B} {day.day}th, {day.year}": ["%B %d, %Y"],
        }
        pseudonym_date = date.fromisoformat(disguised(day.isoformat()))
        for text, formats in formats_by_text.items():
            assert parse_date(disguised(text), *formats) == pseudonym_date != day
            assert parse_date(rewrite_pii(disguised(text), BACK)[0], *formats) == day


@pytest.mark.parametrize(
    "following", [" 24 hours", " EUR", " BIC CAIXESBB", "-7", ", 12", " 1990-03-05"]
)
def test_trailing_text_does_not_affect_detection_or_pseudonym(following):
    for value in chain(*PII_SAMPLES.values(), NON_ISO_DATES):
        assert disguised(value + following) == disguised(value) + disguised(following)
        assert value not in disguised(value + following)
    assert not {"josé", "garcía"} & set(
        re.split(r"\W", disguised(f"josé.garcía@example.com{following}"))
    )


def test_invalid_values_are_unchanged():
    assert [disguised(text) for text in NON_PII_SAMPLES] == NON_PII_SAMPLES


def test_adjacent_values_are_replaced_independently():
    rng = Random(20)
    all_samples = list(chain(*PII_SAMPLES.values(), NON_ISO_DATES))
    for _ in range(300):
        samples = rng.choices(all_samples, k=3)
        assert disguised(" ".join(samples)) == " ".join(map(disguised, samples))


def test_with_pseudonyms_matches_rewrite_pii_and_round_trips(spark):
    texts = [
        None,
        "plain",
        "mail x@y.org or x@y.org",
        "word " * 100_000 + "192.0.2.17 x@y.org",
    ]
    pseudonymised_df = with_pseudonyms(documents(spark, texts), "made up")
    assert values(pseudonymised_df, "doc_id", "text", "n_email", "n_ip_address") == [
        (0, None, 0, 0),
        (1, "plain", 0, 0),
        (2, disguised(texts[2]), 2, 0),
        (3, disguised(texts[3]), 1, 1),
    ]
    assert values(
        depseudonymise(pseudonymised_df, "made up"), "doc_id", "text"
    ) == list(enumerate(texts))


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = edge_case_documents(spark, "n_card")
    pseudonymised_df = with_pseudonyms(docs_df, "made up")
    assert values(pseudonymised_df, "doc_id", "text", "row") == values(
        docs_df, "doc_id", "text", "row"
    )
    assert (
        set(values(pseudonymised_df, "n_card")) == {0}
        and rows_of(with_pseudonyms(documents(spark, []), "made up")) == []
    )


def test_empty_key_raises_and_default_key_warns(spark):
    with pytest.raises(ValueError, match="key"):
        with_pseudonyms(documents(spark, []), "")
    with pytest.warns(UserWarning, match="anyone can undo"):
        get_pseudonym_key(spark)
    with overridden(spark, {KEY_SETTING: "made up"}):
        assert get_pseudonym_key(spark) == "made up"
