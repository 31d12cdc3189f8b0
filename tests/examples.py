"""Synthetic test inputs, small enough that the expected results can be computed by hand."""

import json
from datetime import UTC, date, datetime

NOW = datetime(2025, 7, 1, 8, 30, tzinfo=UTC)
ZONE = "0-EU-IT-FI-01"


def home(listing_id, price_sqm, area=100, title="Casa", **overrides):
    """Build a listing row in ``ZONE``. IDs that start with ``p`` belong to the premium market."""
    market = "premium" if listing_id.startswith("p") else "flipping"
    numeric_fields = {"price": price_sqm * area, "price_sqm": price_sqm, "area": area}
    listing = {
        "seq": 1,
        "id": listing_id,
        "market": market,
        "first_seen": date(2025, 6, 30),
        "title": title,
    }
    return (
        listing
        | numeric_fields
        | {"url": f"https://homes.example/immobile/{listing_id}/", "zone": ZONE}
        | overrides
    )


# The premium median is 4,500 and the peer median is 2,000. f1 and f4 are deals, though f4's title contains "asta";
# f2 and f5 are priced above the peer median, and f3 is too small.
HOMES = [
    home("p1", 4000),
    home("p2", 5000),
    home("f1", 2000, 100, "Casa in centro"),
    home("f2", 3000, 80),
    home("f3", 1000, 35),
    home("f4", 1500, 60, "Casale a Castagneto"),
    home("f5", 2500, 50),
]


def result_page(page_no, listing_ids, market="flipping", fetched_at=NOW):
    body = (
        '<span class="item-price">90.000</span><span class="item-detail">90 m²</span>'
    )
    html = "".join(
        f'<article class="item" data-element-id="{listing_id}">{body}</article>'
        for listing_id in listing_ids
    )
    return {
        "crawl_id": len(market),
        "page_no": page_no,
        "market": market,
        "fetched_at": fetched_at,
        "html": html,
    }


def zone_response(seq, listing_id, fetched_at=NOW):
    response = {
        "status": 200,
        "content_type": "application/json",
        "body": json.dumps({"geoLocationId": ZONE}),
    }
    return {"seq": seq, "id": listing_id, "fetched_at": fetched_at} | response


def sitemap(*paths):
    entries = "".join(
        f"<url><loc>https://shop.example/{path}/</loc></url>" for path in paths
    )
    return {
        "sitemap_id": 1,
        "xml": f'<urlset xmlns="http://maps.example/schemas/sitemap/0.9">{entries}</urlset>',
    }


def payload(seq, code, cells=None, /, **product_overrides):
    cells = {"Proteine": ["7,5 g"]} if cells is None else cells
    body = {
        "displayableProduct": {
            "code": code,
            "description": "Uova",
            "label": "4,50 € / kg",
        }
        | product_overrides,
        "informations": [{"type": "SPM_VALORI_NUTRIZIONALI", "cells": cells}],
    }
    return {
        "seq": seq,
        "code": code,
        "attempt": 1,
        "fetched_at": NOW,
        "status": 200,
        "body": json.dumps(body),
    }


def category_page(seq, category, *codes):
    links = "".join(
        f'<a class="el-link" href="/store/prodotto/{code}/x">' for code in codes
    )
    html = f'<div class="product"><h3>{links}</h3></div>'
    return {
        "seq": seq,
        "category": category,
        "url": "https://shop.example/",
        "html": html,
    }


def snapshot(pass_no, titles, feed_id=1):
    html = "".join(
        f'<div data-testid="titleItem" data-title="{title}"></div>' for title in titles
    )
    return {
        "feed_id": feed_id,
        "pass_no": pass_no,
        "channel": "film",
        "captured_at": NOW,
        "html": html,
    }


def document(doc_id, *topics):
    """Build a document row with one eleven-word paragraph per topic."""
    text = "\n\n".join(
        f"{topic} uno due tre quattro cinque sei sette otto nove dieci"
        for topic in topics
    )
    return {"doc_id": doc_id, "page_no": 1, "path": "/x/My Notes-1.pdf", "text": text}
