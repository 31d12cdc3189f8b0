"""Reference implementations for listing card parsing, zone lookups and page ingestion."""

import json
import math
import re

from tests.brute_force import group_rows, sort_and_deduplicate, pick
from tests.brute_force.markup import parse

CARD_COLUMNS = "market id title price price_sqm rooms area url"
UNRESOLVED_ZONES = (
    None,
    "PENDING",
    "TIMEOUT",
    "N/A",
    "TIMEOUT_OR_PARSE_FAIL",
    "CHALLENGE_BLOCKED",
    "CRITICAL_WORKER_ERROR",
)


def is_zone(zone):
    return zone not in UNRESOLVED_ZONES and not zone.startswith("ERROR")


def _parse_int(text):
    digits = re.search("[0-9]+", re.sub("[.,]", "", text))
    return int(digits[0]) if digits and int(digits[0]) < 2**63 else 0


def _parse_rooms(detail):
    room_counts = [
        n
        for n, word in enumerate(["bilocale", "trilocale", "quadrilocale"], 2)
        if word in detail
    ]
    return room_counts[0] if room_counts else _parse_int(detail)


def _parse_card(article):
    def find_texts(tag, css_class):
        return [element.text() for element in article.find(tag, css_class)]

    details = [text.lower() for text in find_texts("span", "item-detail")]
    area = [0, *(_parse_int(text) for text in details if "m²" in text)][-1]
    price, listed_price_sqm = (
        _parse_int([*find_texts("span", name), ""][0])
        for name in ("item-price", "item-price-by-area")
    )
    return {
        "id": article.attributes["data-element-id"],
        "title": [*find_texts("a", "item-link"), "N/A"][0].strip(),
        "price": price,
        "price_sqm": (
            math.floor(100 * (price / area) + 0.5) / 100
            if area and not listed_price_sqm
            else float(listed_price_sqm)
        ),
        "rooms": [
            0,
            *(
                _parse_rooms(text)
                for text in details
                if "local" in text and "m²" not in text
            ),
        ][-1],
        "area": area,
        "url": f"https://homes.example/immobile/{article.attributes['data-element-id']}/",
    }


def _parse_pages(tables):
    ended_crawls = set()
    for page in sort_and_deduplicate(tables["listing_pages"], "crawl_id", "page_no"):
        articles = parse(page["html"]).find("article", "item")
        if not articles:
            ended_crawls.add(page["crawl_id"])
        articles_with_id = [
            article for article in articles if article.attributes.get("data-element-id")
        ]
        cards = [
            page | _parse_card(article) | {"position": n}
            for n, article in enumerate(articles_with_id, 1)
        ]
        yield page | {
            "articles": len(articles),
            "before_end": page["crawl_id"] not in ended_crawls,
            "cards": cards,
        }


def listing_cards(tables):
    return [
        pick(card, f"crawl_id page_no position {CARD_COLUMNS}")
        for page in _parse_pages(tables)
        for card in page["cards"]
    ]


def crawl_page_cutoff(tables):
    return [
        pick(page, "crawl_id page_no market articles before_end")
        | {
            "kept": page["before_end"]
            and 1 <= page["page_no"] <= (2 if page["market"] == "premium" else 3)
        }
        for page in _parse_pages(tables)
    ]


def _parse_zone(response):
    if response["error"] is not None or response["status"] is None:
        return (
            "CRITICAL_WORKER_ERROR"
            if response["error"] == "worker_crash"
            else "TIMEOUT_OR_PARSE_FAIL"
        )
    if response["status"] != 200:
        return f"ERROR_{response['status']}"
    if "application/json" not in (response["content_type"] or ""):
        return "CHALLENGE_BLOCKED"
    try:
        return json.loads(response["body"] or "", parse_int=str, parse_float=str).get(
            "geoLocationId", "N/A"
        )
    except (ValueError, AttributeError):
        return "TIMEOUT_OR_PARSE_FAIL"


def zone_resolution(tables):
    responses_by_id = group_rows(
        sort_and_deduplicate(tables["zone_responses"], "seq"), "id"
    )
    return [
        {"id": listing_id, "zone": _parse_zone(rows[0]), "responses": len(rows)}
        for listing_id, rows in responses_by_id.items()
    ]


def zone_recovery(tables):
    rows = []
    for listing_id, responses in group_rows(
        sort_and_deduplicate(tables["zone_responses"], "seq"), "id"
    ).items():
        stored_zone = _parse_zone(responses[0])
        recovered_zone = next(filter(is_zone, map(_parse_zone, responses)), None)
        if not is_zone(stored_zone):
            rows.append(
                {
                    "id": listing_id,
                    "stored_zone": stored_zone,
                    "recovered_zone": recovered_zone,
                    "needs_retry": recovered_zone is None,
                }
            )
    return rows


def _stored_masters(tables):
    return {
        key: rows[0]
        for key, rows in group_rows(
            sort_and_deduplicate(tables["listings"], "seq"), "market", "id"
        ).items()
    }


def _masters_after_ingest(tables):
    masters = _stored_masters(tables)
    zones = {row["id"]: row["zone"] for row in zone_resolution(tables)}
    cards = [
        card
        for page in _parse_pages(tables)
        if page["before_end"]
        for card in page["cards"]
    ]
    for card in sort_and_deduplicate(
        cards, "fetched_at", "crawl_id", "page_no", "position"
    ):
        derived_fields = {
            "first_seen": card["fetched_at"].date(),
            "zone": zones.get(card["id"], "PENDING"),
        }
        masters.setdefault((card["market"], card["id"]), card | derived_fields)
    return list(masters.values())


def listing_ingest(tables):
    columns = "market id first_seen title price price_sqm rooms area url zone"
    return [
        pick(row, columns, is_new="crawl_id" in row)
        for row in _masters_after_ingest(tables)
    ]


def crawl_run_counts(tables):
    added_by_crawl = group_rows(
        [row for row in _masters_after_ingest(tables) if "crawl_id" in row], "crawl_id"
    )
    return [
        {
            "crawl_id": crawl_id,
            "pages": len(pages),
            "pages_used": sum(page["before_end"] for page in pages),
            "cards": sum(len(page["cards"]) for page in pages if page["before_end"]),
            "added": len(added_by_crawl[crawl_id]),
            "added_without_zone": sum(
                not is_zone(row["zone"]) for row in added_by_crawl[crawl_id]
            ),
        }
        for crawl_id, pages in group_rows(_parse_pages(tables), "crawl_id").items()
    ]


def stream_zone_enrichment(tables):
    responses_by_id = group_rows(
        sort_and_deduplicate(tables["zone_responses"], "seq"), "id"
    )
    return [
        pick(card, "crawl_id page_no position", response_seq=response["seq"])
        | {"id": card["id"], "zone": _parse_zone(response), "delay_seconds": int(delay)}
        for page in _parse_pages(tables)
        for card in page["cards"]
        for response in responses_by_id[card["id"]]
        if 0
        <= (delay := (response["fetched_at"] - card["fetched_at"]).total_seconds())
        <= 3600
    ]
