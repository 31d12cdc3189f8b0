"""Check column expressions against hand-computed expected values."""

from datetime import UTC, date, datetime, timedelta, timezone
from itertools import product
from urllib.parse import urljoin

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleanery.functions import dates, numbers, text, urls
from gleanery.functions.json_objects import parse_json_map, member
from gleanery.functions.similarity import fuzzy_score
from gleanery.operators.cards.notes import repair_gaps
from gleanery.operators.catalog.labels import clean_label
from gleanery.session import overridden
from tests.support import evaluate_expression

CASES = {
    "integer": (
        numbers.parse_int,
        {
            "185.000 €": 185000,
            "85,5 m²": 855,
            "da 3 a 4": 3,
            "n.d.": 0,
            "٣": 0,
            "9" * 19: 0,
            None: 0,
        },
    ),
    "decimal": (
        numbers.parse_decimal,
        {"1.234,5": 1234.5, "1.234": 1.234, "1,2,3": None, "": None, None: None},
    ),
    "grams": (
        lambda col: numbers.extract_quantity(col, "g"),
        {"<0,5 g": 0.5, "120 mg": None, "7\xa0Grammi": 7.0, "tracce": None},
    ),
    "energy": (
        lambda col: numbers.extract_quantity(col, "kcal"),
        {"1500 kJ / 358 KCAL": 358.0, "1500 kJ": None},
    ),
    "shelf price": (
        numbers.price_per_kg,
        {
            "3,49 € / kg": 3.49,
            "1,20 €/l": 1.2,
            "0,25 € / g": 250.0,
            "3 € / kg": None,
            "1.234,56 € / kg": 234.56,
        },
    ),
    "trim": (
        text.trim_to_null,
        {"\xa0 a b\r\n": "a b", "\u3000\t": None, "\u200b": "\u200b"},
    ),
    "word count": (text.word_count, {"a\xa0b\nc ": 3, " ": 0}),
    "terms": (
        lambda col: text.contains_any(col, ["asta", "a.b", "à", "]^"]),
        {
            "catasta": True,
            "axb": False,
            "a.b": True,
            "città": True,
            "]^": True,
            "Asta": False,
        },
    ),
    "short label": (
        text.short_label,
        {"x" * 35: "x" * 35, "🏠" * 36: "🏠" * 35 + "…", None: None},
    ),
    "file tag": (
        lambda col: text.slugify(text.file_stem(col), " -"),
        {
            "/x/My Notes-1.pdf": "my_notes_1",
            "a.b/c": "c",
            "..pdf": "..pdf",
            ".a.b": ".a",
        },
    ),
    "template": (
        lambda col: text.fill_template("{{a}} {text}", col),
        {"$1 \\ {text}": "{{a}} $1 \\ {text}"},
    ),
    "canonical link": (
        lambda col: urls.canonical_url(col, "prodotto"),
        {
            "/prodotto/07/x/prodotto/8/": "/prodotto/07/",
            "/prodotto/7": None,
            "/Prodotto/7/": None,
        },
    ),
    "browser quirks": (
        lambda col: urls.resolve_url(F.lit("https://a.example/b/c"), col),
        {
            "HTTPS://A.example:443/x": "https://a.example/x",
            " \\d\\e\n": "https://a.example/d/e",
        },
    ),
    "member of one whole object": (
        lambda col: member(parse_json_map(col), "a"),
        {
            '{"a": 1, "a": "2"}': "2",
            '{"a": 1} x': None,
            '{"a": 1},{}': None,
            '[{"a": 1}]': None,
            "{'a': 1}": None,
        },
    ),
    "label": (
        clean_label,
        {"Umidità (%)": "umidit ", "- Fibre": " fibre", " A\xa0\tB ": "a b", None: ""},
    ),
    "gaps": (
        repair_gaps,
        {
            "{c1::a}": "{{c1::a}}",
            "{{c1::a}}": "{{c1::a}}",
            "{{{c12::}": "{{c12::}}",
            "{C1::a}": "{C1::a}",
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression_returns_expected_values(spark, name):
    expression, cases = CASES[name]
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_round_half_up_handles_ties_and_large_values(spark):
    rounded = evaluate_expression(
        spark,
        lambda col: numbers.round_half_up(col, 2),
        [0.125, -0.125, 0.004, 1e30],
        "double",
    )
    assert rounded == [0.13, -0.12, 0.0, 1e30]


def test_euro_text_truncates_to_whole_euros(spark):
    assert evaluate_expression(
        spark, numbers.euro_text, [150000.99, -1234.5], "double"
    ) == ["€150,000", "€-1,234"]


def test_fill_template_requires_placeholder(spark):
    with pytest.raises(ValueError, match="no {text}"):
        evaluate_expression(
            spark, lambda col: text.fill_template("nothing to fill", col), ["a"]
        )


def test_resolve_url_matches_urljoin(spark):
    base_urls = [
        "https://a.example",
        "https://a.example/",
        "https://a.example/b/c/d?e=/f/#g",
        "http://a.example/b/c/",
    ]
    paths = [
        "".join(segments) for segments in product(["", "../", "./", "x/"], repeat=3)
    ]
    links = [
        prefix + path + suffix
        for prefix in ("", "/")
        for path in paths
        for suffix in ("y", "..", "y?z=../1")
    ]
    pairs = list(
        product(
            base_urls, [*links, "?q", "#top", "//b.example/x", "mailto:a@b.example"]
        )
    )
    resolved = evaluate_expression(
        spark, lambda pair: urls.resolve_url(pair[0], pair[1]), pairs, "array<string>"
    )
    # Browsers normalize an empty path to "/"; urljoin does not, so pass it the normalized base URL.
    assert resolved == [
        urljoin(base_urls[1] if base_url == base_urls[0] else base_url, link)
        for base_url, link in pairs
    ]


def test_resolve_url_matches_browser_behavior_for_malformed_links(spark):
    expected = {
        "https:/store/prodotto/1/x": "https://shop.example/store/prodotto/1/x",
        "HTTPS:prodotto/2/x": "https://shop.example/store/prodotto/2/x",
        "///shop.example/store/prodotto/3/x": "https://shop.example/store/prodotto/3/x",
        "/a/%2e%2e/store/prodotto/4/x": "https://shop.example/store/prodotto/4/x",
        "a/.%2E/%2e/b%2e/%2e%2e%2e": "https://shop.example/store/b%2e/%2e%2e%2e",
        "https:////b.example/x": "https://b.example/x",
        "http:b.example/x": "http://b.example/x",
        "https:a:b": "https://shop.example/store/a:b",
    }
    pairs = [("https://shop.example/store/menu", link) for link in expected]
    resolved = evaluate_expression(
        spark, lambda pair: urls.resolve_url(pair[0], pair[1]), pairs, "array<string>"
    )
    assert resolved == list(expected.values())


def test_dates_and_hours_use_utc_regardless_of_session_timezone(spark):
    timestamp = datetime(2025, 3, 31, 23, 45, tzinfo=UTC)
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert evaluate_expression(spark, dates.utc_date, [timestamp], "timestamp") == [
            date(2025, 3, 31)
        ]
        assert evaluate_expression(spark, dates.utc_hour, [timestamp], "timestamp") == [
            timestamp.replace(minute=0)
        ]
    assert (
        dates.format_run_time(
            timestamp.astimezone(timezone(timedelta(hours=2))),
            dates.EXPORT_TIMESTAMP_FORMAT,
        )
        == "20250331_234500"
    )


def test_fuzzy_score_handles_reordered_words_and_partial_matches():
    assert fuzzy_score("proteine", "proteine") == 100
    assert fuzzy_score("saturi grassi", "grassi saturi") == 95
    assert fuzzy_score("contenuto in proteine", "proteine") == 90
    assert fuzzy_score("protene", "proteine") == pytest.approx(100 * 14 / 15)
    assert fuzzy_score("amido", "proteine") < 50


@given(st.text("abc ", max_size=12), st.text("abc ", max_size=30))
def test_fuzzy_score_is_between_0_and_100(first, second):
    assert 0 <= fuzzy_score(first, second) <= 100
