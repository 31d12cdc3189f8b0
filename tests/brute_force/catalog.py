"""Reference implementations for sitemaps, product payloads, nutrient labels, categories and the catalogue build."""

import json
import re
from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime
from functools import cache
from itertools import groupby
from statistics import fmean
from urllib.parse import urljoin
from xml.etree import ElementTree

from gleanery.operators.catalog.labels import (
    EXACT_LABELS,
    IGNORED_FRAGMENTS,
    LABEL_FRAGMENTS,
    STANDARD_NAMES,
)
from tests.brute_force import group_rows, sort_and_deduplicate, pick
from tests.brute_force.markup import parse

NUTRIENTS = " ".join(STANDARD_NAMES)
NO_CATEGORY = (None, "", "N/A", "Nessuna")


def _parse_locations(xml):
    """Return the text of each ``loc`` element before the first parse error, and whether the XML is well formed."""
    parser, texts = ElementTree.XMLPullParser(), []
    parser.feed(xml or "")
    try:
        for _, element in parser.read_events():
            texts += (
                ["".join(element.itertext())]
                if element.tag.split("}")[-1] == "loc"
                else []
            )
        parser.close()
    except ElementTree.ParseError:
        return texts, False
    return texts, True


def _extract_section_ids(texts, section):
    return [
        section_id
        for text in texts
        for section_id in re.findall(f"/{section}/([0-9]+)/", text)[:1]
    ]


def sitemap_product_codes(tables):
    return [
        pick(sitemap, "sitemap_id", code=code)
        for sitemap in tables["sitemaps"]
        for code in _extract_section_ids(
            _parse_locations(sitemap["xml"])[0], "prodotto"
        )
    ]


def sitemap_health(tables):
    return [
        pick(sitemap, "sitemap_id", well_formed=well_formed, locations=len(texts))
        | {
            "products": len(_extract_section_ids(texts, "prodotto")),
            "categories": len(_extract_section_ids(texts, "menu")),
        }
        for sitemap in tables["sitemaps"]
        for texts, well_formed in [_parse_locations(sitemap["xml"])]
    ]


def category_url_export(tables):
    def find_children(element, name):
        return [
            child
            for child in element
            if child.tag.endswith("/schemas/sitemap/0.9}" + name)
        ]

    rows = []
    for sitemap in tables["sitemaps"]:
        with suppress(ElementTree.ParseError):
            entries = find_children(ElementTree.fromstring(sitemap["xml"] or ""), "url")
            for url in [
                "".join(loc.itertext())
                for entry in entries
                for loc in find_children(entry, "loc")[:1]
            ]:
                category_ids = map(int, _extract_section_ids([url], "menu"))
                rows += [
                    pick(sitemap, "sitemap_id", category_id=n, url=url)
                    for n in category_ids
                    if n < 2**63
                ]
    return rows


def pending_codes(tables):
    return {row["code"] for row in sitemap_product_codes(tables)} - {
        row["id"] for row in tables["products"]
    }


def catalog_coverage(tables):
    listed = Counter(row["code"] for row in sitemap_product_codes(tables))
    stores = Counter(
        code
        for code, _ in group_rows(tables["products"], "id", "store_id")
        if code is not None
    )
    requests = Counter(
        row["code"] for row in sort_and_deduplicate(tables["fetch_log"], "seq")
    )

    def get_state(code):
        if not listed[code]:
            return "delisted" if stores[code] else "unlisted"
        return (
            "stored"
            if stores[code]
            else "pending_tried" if requests[code] else "pending_new"
        )

    return [
        {
            "code": code,
            "listed": listed[code],
            "stores": stores[code],
            "requests": requests[code],
            "state": get_state(code),
        }
        for code in {*listed, *stores, *requests}
    ]


def _successful_fetches(tables):
    return [
        row
        for row in sort_and_deduplicate(tables["fetch_log"], "seq")
        if row["status"] == 200
    ]


def _content(body):
    """Return the parsed JSON payload, or a rejection reason if it contains no product."""
    try:
        payload = json.loads(
            body if body and body.strip() else "{}", parse_int=str, parse_float=str
        )
    except ValueError:
        return "invalid_json"
    match payload:
        case {"error": _}:
            return "error_key"
        case {"displayableProduct": {**fields}} if fields:
            return payload
        case {}:
            return "no_product" if payload else "empty"
    return "invalid_json"


def _opened(tables):
    return [
        (row, payload)
        for row in _successful_fetches(tables)
        if isinstance(payload := _content(row["body"]), dict)
    ]


def _typed_or_empty(kind, value):
    return value if isinstance(value, kind) else kind()


def _parse_price(label):
    prices = [
        float(number.replace(",", ".")) * factor
        for unit, factor in (("(?:kg|l)", 1), ("g", 1000))
        for number in re.findall(rf"([0-9]+[.,][0-9]+)\s*€\s*/\s*{unit}", label or "")
    ]
    return prices[0] if prices else None


def product_headers(tables):
    return [
        pick(row, "seq code", id=product.get("code"), name=product.get("description"))
        | {"price_kg": _parse_price(product.get("label"))}
        | {"leaf_id": [None, *_typed_or_empty(list, product.get("menuItemPath"))][-1]}
        for row, payload in _opened(tables)
        for product in [payload["displayableProduct"]]
    ]


def _extract_cells(tables, field, field_value, parse_entry):
    rows = []
    for row, payload in _opened(tables):
        entries = [
            e
            for e in _typed_or_empty(list, payload.get("informations"))
            if _typed_or_empty(dict, e).get(field) == field_value
        ]
        for position, (label, value) in enumerate(
            parse_entry(entries[0]) if entries else [], 1
        ):
            rows.append(pick(row, "seq", position=position, label=label, value=value))
    return rows


def nutrient_cells_json(tables):
    def parse_entry(entry):
        cells = _typed_or_empty(dict, entry.get("cells"))
        return [
            (label, texts[0])
            for label, texts in cells.items()
            if _typed_or_empty(list, texts)
        ]

    return _extract_cells(tables, "type", "SPM_VALORI_NUTRIZIONALI", parse_entry)


def nutrient_cells_html(tables):
    def parse_entry(entry):
        table_rows = [tr.find("td") for tr in parse(entry.get("value")).find("tr")]
        return [
            (
                " ".join(filter(None, map(str.strip, cells[0].pieces()))),
                cells[1].text().strip(),
            )
            for cells in table_rows
            if len(cells) > 1 and re.search("[0-9]", cells[1].text())
        ]

    return _extract_cells(tables, "label", "Valori nutrizionali", parse_entry)


def _count_labels(tables):
    return Counter(
        cell["label"]
        for cell in nutrient_cells_json(tables) + nutrient_cells_html(tables)
    )


def _normalize_label(label):
    cleaned = "".join(
        c for c in label.lower().strip() if c.isspace() or c.isascii() and c.isalnum()
    )
    return re.sub(r"\s+", " ", cleaned)


def label_cleaning(tables):
    return [
        {
            "label": label,
            "cleaned": _normalize_label(label),
            "ignored": _classify_label(label)[1] == "ignored",
        }
        for label in _count_labels(tables)
    ]


@cache
def _edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        _edit_distance(a[1:], b) + 1,
        _edit_distance(a, b[1:]) + 1,
        _edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def _closest(text):
    lengths = {
        nutrient: max(len(text), len(name)) for nutrient, name in STANDARD_NAMES.items()
    }
    scores = {
        nutrient: 100 * (n - _edit_distance(text, STANDARD_NAMES[nutrient])) / n
        for nutrient, n in lengths.items()
    }
    best = max(scores, key=scores.get)
    return {
        "cleaned": text,
        "nutrient": best,
        "score": scores[best],
        "accepted": scores[best] >= 85,
    }


def label_fuzzy_match(tables):
    return [
        _closest(text)
        for text in set(map(_normalize_label, _count_labels(tables))) - {""}
    ]


@cache
def _classify_label(label):
    text = _normalize_label(label)
    matches = [
        *((None, "blank") for _ in [text] if not text),
        *((None, "ignored") for term in IGNORED_FRAGMENTS if term in text),
        *(
            (nutrient, "exact")
            for nutrient, labels in EXACT_LABELS.items()
            if text in labels
        ),
        *(
            (nutrient, "pattern")
            for nutrient, terms in LABEL_FRAGMENTS.items()
            for term in terms
            if term in text
        ),
        *(
            (match["nutrient"], "fuzzy")
            for match in [_closest(text)]
            if match["accepted"]
        ),
        (None, "unrecognised"),
    ]
    return matches[0]


def label_normalization(tables):
    return [
        {
            "label": label,
            "nutrient": _classify_label(label)[0],
            "method": _classify_label(label)[1],
            "cells": cell_count,
        }
        for label, cell_count in _count_labels(tables).items()
    ]


def _parse_amount(nutrient, value):
    matches = re.findall(
        r"([0-9.,]+)\s*" + ("kcal" if nutrient == "energy" else "g"),
        (value or "").lower(),
    )
    if nutrient and matches:
        with suppress(ValueError):
            return float(
                matches[0].translate({44: ".", 46: None})
                if "," in matches[0]
                else matches[0]
            )
    return None


def nutrient_readings(tables):
    rows = []
    for source, cells in (
        ("json", nutrient_cells_json(tables)),
        ("html", nutrient_cells_html(tables)),
    ):
        for table in group_rows(cells, "seq").values():
            nutrients = [_classify_label(cell["label"])[0] for cell in table]
            for n, cell in enumerate(table):
                forward_filled = (
                    source == "html"
                    and cell["label"] == ""
                    and list(filter(None, nutrients[:n]))[-1:] == ["energy"]
                )
                nutrient = "energy" if forward_filled else nutrients[n]
                reading = {
                    "nutrient": nutrient,
                    "amount": _parse_amount(nutrient, cell["value"]),
                    "carried": forward_filled,
                }
                rows.append(pick(cell, "seq", source=source, position=n + 1) | reading)
    return rows


def product_nutrition(tables):
    readings = group_rows(
        [row for row in nutrient_readings(tables) if row["amount"] is not None],
        "seq",
        "source",
    )
    rows = []
    for fetch in _successful_fetches(tables):
        if selected := readings[fetch["seq"], "json"] or readings[fetch["seq"], "html"]:
            lowest_priority_first = [
                *reversed(selected),
                *(row for row in selected if row["carried"]),
            ]
            amounts = dict.fromkeys(STANDARD_NAMES) | {
                row["nutrient"]: row["amount"] for row in lowest_priority_first
            }
            rows.append(pick(fetch, "seq code", source=selected[0]["source"]) | amounts)
    return rows


def payload_quarantine(tables):
    valid_seqs = {row["seq"] for row in product_nutrition(tables)}
    return [
        pick(
            row,
            "seq code",
            reason=_typed_or_empty(str, _content(row["body"])) or "no_nutrients",
            body=row["body"],
        )
        for row in _successful_fetches(tables)
        if row["seq"] not in valid_seqs
    ]


def fetch_outcomes(tables):
    valid_seqs = {row["seq"] for row in product_nutrition(tables)}

    def classify_outcome(row):
        return {
            200: "success" if row["seq"] in valid_seqs else "parse_failure",
            404: "not_found",
            429: "rate_limited" if row["attempt"] >= 5 else "interrupted",
            None: "timeout" if row["error"] == "timeout" else "other_error",
        }.get(row["status"], "other_error")

    return [
        {
            "code": code,
            "last_seq": rows[-1]["seq"],
            "outcome": classify_outcome(rows[-1]),
        }
        | {
            "requests": len(rows),
            "throttled": sum(row["status"] == 429 for row in rows),
        }
        for code, rows in group_rows(
            sort_and_deduplicate(tables["fetch_log"], "seq"), "code"
        ).items()
    ]


def _build_ancestor_chains(tables):
    """Yield each category node with its ancestor ``chain``, ordered from the root to the node itself."""
    nodes = {
        node["id"]: node
        for node in sort_and_deduplicate(tables["category_nodes"], "seq")
    }
    for node in nodes.values():
        ids = [node["id"]]
        while (parent := nodes[ids[0]]["parent_id"]) in nodes and parent not in ids:
            ids.insert(0, parent)
        yield node | {
            "chain": ids,
            "labels": [nodes[key]["label"] or "" for key in ids],
        }


def _build_category_paths(tables):
    paths = {}
    for nodes in group_rows(_build_ancestor_chains(tables), "menu_id").values():
        start_depth = int(len({node["labels"][0] for node in nodes}) == 1)
        paths |= {
            str(node["id"]): " -> ".join(node["labels"][start_depth:]) for node in nodes
        }
    return paths


def category_subtree_totals(tables):
    products = group_rows(
        [rows[0] for rows in group_rows(product_headers(tables), "code").values()],
        "leaf_id",
    )
    subtrees = group_rows(
        [
            {"top": root_id, "id": node["id"]}
            for node in _build_ancestor_chains(tables)
            for root_id in node["chain"]
        ],
        "top",
    )
    rows = []
    for root_id, nodes in subtrees.items():
        subtree_products = [
            product for node in nodes for product in products[str(node["id"])]
        ]
        prices = [
            product["price_kg"] for product in subtree_products if product["price_kg"]
        ]
        counts = {
            "subtree_nodes": len(nodes),
            "own_products": len(products[str(root_id)]),
            "subtree_products": len(subtree_products),
        }
        price_stats = {
            "min_price_kg": min(prices, default=None),
            "mean_price_kg": fmean(prices) if prices else None,
        }
        rows.append({"category_id": root_id} | counts | price_stats)
    return rows


def stream_catalog_append(tables):
    paths = _build_category_paths(tables)
    headers = group_rows(product_headers(tables), "seq")
    existing_ids = {row["id"] for row in tables["products"]}
    rows = []
    for code, (first, *_) in group_rows(product_nutrition(tables), "code").items():
        (header,) = headers[first["seq"]]
        product_id = code if header["id"] is None else header["id"]
        leaf_id = header["leaf_id"]
        row = pick(first, "code seq", id=product_id) | pick(header, "name price_kg")
        row["category"] = (
            "N/A" if leaf_id is None else paths.get(leaf_id, "Unknown_ID_" + leaf_id)
        )
        row["url"] = f"https://shop.example/store/prodotto/{product_id}/"
        if code not in existing_ids:
            rows.append(row | pick(first, NUTRIENTS))
    return rows


def catalog_build(tables):
    pending = pending_codes(tables)
    columns = f"code id name price_kg category url {NUTRIENTS}"
    return [
        pick(row, columns)
        for row in stream_catalog_append(tables)
        if row["code"] in pending
    ]


def catalog_resume(tables):
    cutoff_time = datetime(2025, 4, 1, tzinfo=UTC)
    timeout_seqs = [
        row["seq"]
        for row in tables["fetch_log"]
        if row["error"] == "timeout" and row["fetched_at"] >= cutoff_time
    ]
    resume_seq, pending, rows = (
        min(timeout_seqs, default=2**63),
        pending_codes(tables),
        [],
    )
    for run_no in (1, 2):
        attempted, appended = (
            pending
            & {
                row["code"]
                for row in records
                if (row["seq"] < resume_seq) == (run_no == 1)
            }
            for records in (_successful_fetches(tables), product_nutrition(tables))
        )
        counts = {
            "appended": len(appended),
            "failed": len(attempted - appended),
            "pending_after": len(pending - appended),
        }
        rows.append({"run_no": run_no, "pending_before": len(pending)} | counts)
        pending -= appended
    return rows


def product_history(tables):
    headers = {
        row["seq"]: pick(row, "name price_kg") for row in product_headers(tables)
    }
    fetch_times = {
        row["seq"]: row["fetched_at"].replace(tzinfo=UTC) for row in tables["fetch_log"]
    }
    observations = [
        row | headers[row["seq"]] | {"time": fetch_times[row["seq"]]}
        for row in product_nutrition(tables)
    ]
    tracked_columns = f"name price_kg {NUTRIENTS}"
    rows = []

    def round_tracked_values(row):
        return [
            round(value, 6) if isinstance(value, float) else value
            for value in pick(row, tracked_columns).values()
        ]

    for code, product_rows in group_rows(
        sort_and_deduplicate(observations, "time", "seq"), "code"
    ).items():
        runs = [list(run) for _, run in groupby(product_rows, round_tracked_values)]
        end_times = [run[0]["time"] for run in runs[1:]] + [None]
        for version_no, (run, valid_to) in enumerate(zip(runs, end_times), start=1):
            version = {
                "code": code,
                "version_no": version_no,
                "valid_from": run[0]["time"],
                "valid_to": valid_to,
            }
            rows.append(
                version | {"observations": len(run)} | pick(run[0], tracked_columns)
            )
    return rows


def category_product_links(tables):
    rows = []
    for page in sort_and_deduplicate(tables["category_pages"], "seq"):
        tiles = parse(page["html"]).find("div", "product")
        anchors = [
            a
            for tile in tiles
            for heading in tile.find("h3")
            for a in heading.find("a", "el-link")
        ]
        targets = [
            urljoin(page["url"], a.attributes["href"].strip())
            for a in anchors
            if "href" in a.attributes
        ]
        product_urls = {
            url
            for target in targets
            for url in re.findall("^.*?/prodotto/[0-9]+/", target)
        }
        rows += [
            pick(page, "seq", url=url, category=page["category"])
            for url in product_urls
        ]
    return [row for row in rows if row["url"].startswith("https://shop.example/")]


def _first_category_by_url(tables):
    return {
        url: rows[0]["category"]
        for url, rows in group_rows(category_product_links(tables), "url").items()
    }


def category_backfill(tables):
    category_by_url = _first_category_by_url(tables)
    return [
        pick(
            row,
            "seq store_id id url",
            category=(
                category_by_url[row["url"]] if should_backfill else row["category"]
            ),
            backfilled=should_backfill,
        )
        for row in tables["products"]
        for should_backfill in [
            row["category"] in NO_CATEGORY and row["url"] in category_by_url
        ]
    ]


def category_link_counts(tables):
    linked = Counter(
        category
        for category, _ in group_rows(category_product_links(tables), "category", "url")
    )
    assigned = Counter(_first_category_by_url(tables).values())
    backfilled = Counter(
        row["category"] for row in category_backfill(tables) if row["backfilled"]
    )
    return [
        {
            "category": name,
            "pages": n,
            "linked": linked[name],
            "claimed": assigned[name],
            "backfilled": backfilled[name],
        }
        for name, n in Counter(
            page["category"] for page in tables["category_pages"]
        ).items()
    ]
