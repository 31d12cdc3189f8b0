"""Parse crawled result pages into typed listings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.dates import utc_date
from gleanery.functions.html_pages import Selector, select_elements
from gleanery.functions.numbers import parse_int, round_half_up
from gleanery.functions.text import trim
from gleanery.functions.urls import build_entity_url
from gleanery.operators.joins import lookup_join
from gleanery.operators.keyed import first_per_key
from gleanery.operators.listings.valuation import LISTING_KEY
from gleanery.operators.listings.zones import invalid_zone_reason
from gleanery.session import limit_arrow_batch_size

LISTING_URL_TEMPLATE = "https://homes.example/immobile/{id}/"

# HTML selectors for an advert card and its fields.
CARD_SELECTOR = Selector("article", "item")
CARD_ID_ATTRIBUTE = "data-element-id"
CARD_FIELD_SELECTORS = {
    "links": Selector("a", "item-link"),
    "prices": Selector("span", "item-price"),
    "unit_prices": Selector("span", "item-price-by-area"),
    "details": Selector("span", "item-detail"),
}
# Substrings that identify a card detail as an area or a room count, and Italian flat types mapped to room counts.
AREA_MARKER = "m²"
ROOM_MARKER = "local"
ROOM_WORDS = {"bilocale": 2, "trilocale": 3, "quadrilocale": 4}

# Maximum number of pages per market in a routine crawl.
PAGE_LIMITS = {"premium": 2}
DEFAULT_PAGE_LIMIT = 3

CARD_FIELDS = ["title", "price", "price_sqm", "rooms", "area", "url"]


def parse_pages(pages: DataFrame, listing_url: str = LISTING_URL_TEMPLATE) -> DataFrame:
    """Parse pages into one row per advert card, without a shuffle. A page with no cards yields one null-``id`` row.

    ``articles`` counts the page's card elements, with or without an id; ``position`` numbers those that have one.
    """
    limit_arrow_batch_size(pages.sparkSession)
    page_cols = ["crawl_id", "page_no", "market", "fetched_at"]
    elements = pages.select(
        *page_cols,
        select_elements(
            "html", [CARD_SELECTOR], CARD_ID_ATTRIBUTE, **CARD_FIELD_SELECTORS
        ).alias("found"),
    )
    cards = elements.selectExpr(
        *page_cols,
        "size(found) as articles",
        "posexplode_outer(filter(found, card -> card.attribute != '')) as (n, card)",
    )

    def get_first_text(field: str) -> Column:
        return F.expr(f"array_join(get(card.{field}, 0), '')")

    typed_cards = cards.select(
        *page_cols,
        "articles",
        (F.col("n") + 1).alias("position"),
        F.col("card.attribute").alias("id"),
        F.coalesce(trim(get_first_text("links")), F.lit("N/A")).alias("title"),
        parse_int(get_first_text("prices")).alias("price"),
        parse_int(get_first_text("unit_prices")).cast("double").alias("price_sqm"),
        F.expr("transform(card.details, pieces -> array_join(pieces, ''))").alias(
            "details"
        ),
    )
    return fill_unit_price(parse_listing_attributes(typed_cards)).withColumn(
        "url", build_entity_url(listing_url, "id")
    )


def parse_listing_attributes(cards: DataFrame) -> DataFrame:
    """Parse ``rooms`` and ``area`` from the ``details`` array, using the last match for each and defaulting to 0."""

    def last_match_sql(condition: str) -> str:
        return f"try_element_at(filter(details, text -> {condition}), -1)"

    matches = cards.withColumn(
        "details", F.expr("transform(details, text -> lower(text))")
    ).selectExpr(
        "* except (details)",
        last_match_sql(
            f"contains(text, '{ROOM_MARKER}') and not contains(text, '{AREA_MARKER}')"
        )
        + " as rooms",
        last_match_sql(f"contains(text, '{AREA_MARKER}')") + " as area",
    )
    rooms_from_words = (
        F.expr(f"if(contains(rooms, '{word}'), {count}, null)")
        for word, count in ROOM_WORDS.items()
    )
    return matches.withColumns(
        {
            "rooms": F.coalesce(*rooms_from_words, parse_int("rooms")),
            "area": parse_int("area"),
        }
    )


def fill_unit_price(cards: DataFrame) -> DataFrame:
    """Derive a missing price per square metre from price and area, rounded to the cent."""
    is_missing = F.expr("price_sqm = 0 and area > 0")
    derived_price = round_half_up(F.try_divide("price", "area"), 2)
    return cards.withColumn(
        "price_sqm", F.when(is_missing, derived_price).otherwise(F.col("price_sqm"))
    )


def select_cards(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.filter("id is not null")


def select_distinct_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per page, deduplicating redelivered pages."""
    return parsed_pages.select("crawl_id", "page_no", "market", "articles").distinct()


def mark_crawl_end(pages: DataFrame) -> DataFrame:
    """Add ``before_end``: whether the page precedes its crawl's first page without articles. Scans ``pages`` twice."""
    crawl_ends = (
        pages.filter("articles = 0")
        .groupBy("crawl_id")
        .agg(F.min("page_no").alias("_end"))
    )
    joined = lookup_join(pages, crawl_ends, ["crawl_id"], "page_no", "left")
    return joined.withColumn(
        "before_end", F.expr("_end is null or page_no < _end")
    ).drop("_end")


def within_page_limit(
    limits: Mapping[str, int] = PAGE_LIMITS, default: int = DEFAULT_PAGE_LIMIT
) -> Column:
    """Return whether ``page_no`` is within the page limit for the row's ``market``."""
    limit = F.coalesce(
        *(F.when(F.col("market") == market, n) for market, n in limits.items()),
        F.lit(default),
    )
    return F.col("page_no").between(1, limit)


def deduplicate_adverts(cards: DataFrame) -> DataFrame:
    """Keep the earliest card per advert and market, adding its ``first_seen`` date and a count of ``cards``."""
    order_cols = ["fetched_at", "crawl_id", "page_no", "position"]
    cards = cards.select(*LISTING_KEY, *order_cols, *CARD_FIELDS)
    first_cards = first_per_key(
        cards, LISTING_KEY, F.struct(*order_cols), F.count("*").alias("cards")
    )
    return first_cards.withColumn("first_seen", utc_date("fetched_at"))


def compute_crawl_stats(marked_pages: DataFrame, new_listings: DataFrame) -> DataFrame:
    """Count each crawl's pages, pages and cards before its end, new listings, and new listings without a zone."""
    pages = marked_pages.groupBy("crawl_id", "page_no", "before_end").agg(
        F.max("position").alias("cards")
    )
    page_stats = pages.groupBy("crawl_id").agg(
        F.count("*").alias("pages"),
        F.count_if("before_end").alias("pages_used"),
        F.sum(F.when(F.col("before_end"), F.col("cards"))).alias("cards"),
    )
    listing_stats = new_listings.groupBy("crawl_id").agg(
        F.count("*").alias("added"),
        F.count(invalid_zone_reason(F.col("zone"))).alias("added_without_zone"),
    )
    return page_stats.join(listing_stats, "crawl_id", "left").fillna(0)
