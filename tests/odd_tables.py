"""Generators for small landed tables of mostly edge cases. All content, including malformed markup, is synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from random import Random

START = datetime(2025, 3, 30, 23, 30, tzinfo=UTC)
ZONES = [
    "0-EU-IT-FI-01-001-1",
    "0-EU-IT-FI-02-001-1",
    "0-EU-IT-LU-01-001-1",
    "0-EU-IT-RM-01",
    "0-EU",
    "",
    "pending",
]
UNRESOLVED_ZONES = [None, "PENDING", "N/A", "ERROR_403", "TIMEOUT", "CHALLENGE_BLOCKED"]
TEXTS = [
    None,
    "",
    "N/A",
    " padded\t",
    'say "hi", twice; \\',
    "two\nlines",
    "dos\r\nlines",
]
TEXTS += ["\ufeffmark", "#1", "%s $1 {x}"]
CODES = ["7", "07", *map(str, range(100, 160))]
NODE_IDS = range(470000000000001, 470000000000041)

# Price per kilogram, then energy, protein, fat, carbs, fibre, sugars and salt per 100 g.
FOODS = {
    "Verdura Fresca": (3, 30, 2, 0.5, 4, 3, 2, 0.05),
    "Frutta Fresca": (3, 55, 0.7, 0.3, 11, 2, 10, 0),
    "Olio Extra Vergine": (11, 850, 0, 95, 0, 0, 0, 0),
    "Pollo E Tacchino": (11, 115, 22, 3, 0.3, 0, 0.1, 0.2),
    "Uova": (6, 125, 12, 8, 0.6, 0, 0.5, 0.3),
    "Legumi Secchi": (4.5, 325, 23, 2, 46, 16, 2, 0.03),
    "Pasta": (2, 355, 12, 1.7, 70, 3, 3, 0.01),
    "Formaggi": (19, 380, 29, 29, 0.6, 0, 0.3, 1.6),
}


def make_edge_case_tables(seed=1):
    factories = [listings, listing_pages, zone_responses, sitemaps, fetch_log, products]
    factories += [
        category_nodes,
        category_pages,
        scenarios,
        feed_snapshots,
        doc_pages,
        card_drafts,
        menu_responses,
    ]
    return {factory.__name__: factory(Random(seed)) for factory in factories}


def _with_redeliveries(dice, rows):
    rows = rows + dice.choices(rows, k=len(rows) // 4)
    return dice.sample(rows, len(rows))


def _join_random_choices(dice, choices, max_count, separator=""):
    return separator.join(dice.choices(choices, k=dice.randint(0, max_count)))


def listings(dice):
    def make_listing(seq):
        market = dice.choice(["premium", "flipping", "flipping"])
        price_sqm = (
            dice.randrange(4000, 6000, 250)
            if market == "premium"
            else dice.randrange(1000, 3000, 125)
        )
        area = dice.choice([None, 0, 39, 40, 40, 80, 80, 80, 120])
        titles = [
            *TEXTS,
            "Casa",
            "CASA",
            "Catasta",
            "NUDA PROPRIETÀ",
            "🏠" * 36,
            "é" * 35,
            f"Villa {seq}",
        ]
        return {
            "seq": seq * 3,
            "id": dice.choice(["", "0"]) + str(dice.randrange(150)),
            "market": market,
            "first_seen": date(
                2025, dice.choice([1, 3, 4, 6]), dice.choice([1, 2, 30])
            ),
            "title": dice.choice(titles),
            "price": dice.choice([None, 0, *[price_sqm * (area or 1)] * 10]),
            "price_sqm": dice.choice(
                [None, 0.0, -1.0, price_sqm * 10.0, *[price_sqm + 0.25] * 16]
            ),
            "rooms": dice.choice([None, 0, 2, 3]),
            "area": area,
            "url": f"https://homes.example/immobile/{seq}/",
            "zone": dice.choice(ZONES * 4 + UNRESOLVED_ZONES),
        }

    return _with_redeliveries(dice, [make_listing(seq) for seq in range(500)])


def listing_pages(dice):
    fragments = [
        '<a class="item-link x">\n Casa <b>in</b> citt&agrave;&nbsp;</a>',
        "<A CLASS=item-link></A>",
        '<a class="item-link-more">no title</a>',
        '<span class="item-price">185.000<span class="unit">&euro;</span></span>',
        "<span class='item-price'>n.d.</span>",
        '<span class="item-price">99999999999999999999</span>',
        '<span class="item-price-by-area">2.055 €/m²</span>',
        '<span class="item-detail">85,5 <small>M&sup2;</small></span>',
        '<span class="item-detail">locale di 70 m²</span>',
        '<span class="item-detail">3 locali</span>',
        '<span class="item-detail">Quadrilocale</span>',
        '<!-- <span class="item-detail">9 locali</span> --><br><img alt="a > b"><p>open',
    ]

    def make_card():
        id_attr = f'data-element-id="{dice.randrange(140, 175)}"'
        attrs = dice.choice(
            [
                *[f'class="wide item" {id_attr}'] * 6,
                f'class="item-promo" {id_attr}',
                "class=item",
            ]
        )
        return f"<ARTICLE {attrs}><div>{_join_random_choices(dice, fragments, 8)}</div></article>"

    def make_page(crawl_id, page_no):
        cards = "".join(make_card() for _ in range(dice.randint(1, 5)))
        empty_pages = [
            None,
            "",
            f"<script>'{cards}'</script>",
            '<article class="item" data-element-id=""></article>',
        ]
        return {
            "crawl_id": crawl_id,
            "page_no": page_no,
            "market": ["premium", "flipping"][crawl_id % 2],
            "fetched_at": START + timedelta(minutes=30 * dice.randrange(8)),
            "html": dice.choice(empty_pages + [cards] * 14),
        }

    return _with_redeliveries(
        dice,
        [
            make_page(crawl_id, n)
            for crawl_id in range(10)
            for n in dice.sample(range(1, 7), 4)
        ],
    )


def zone_responses(dice):
    bodies = [
        None,
        "",
        "[]",
        "null",
        "{}",
        '{"geoLocationId": "cut',
        '{"geoLocationId": "a"} tail',
    ]
    bodies += ["{'geoLocationId': 1}"]
    bodies += [
        '{"geoLocationId": null}',
        '{"geoLocationId": 12}',
        '{"ad": {"geoLocationId": "inner"}}',
        "{} {}",
    ]
    bodies += [
        '{"geoLocationId": "a", "geoLocationId": " b "}',
        *(json.dumps({"geoLocationId": z}) for z in ZONES * 3),
    ]
    rows = [
        {
            "seq": seq,
            "id": str(dice.randrange(145, 180)),
            "fetched_at": START
            + timedelta(
                minutes=30 * dice.randrange(10), microseconds=dice.choice([-1, 0, 0, 1])
            ),
            "status": dice.choice([None, 403, *[200] * 12]),
            "content_type": dice.choice(
                [None, "text/html", "Application/JSON", *["application/json; v=1"] * 15]
            ),
            "body": dice.choice(bodies),
            "error": dice.choice(["worker_crash", "timeout", *[None] * 20]),
        }
        for seq in range(150)
    ]
    return _with_redeliveries(dice, rows)


def sitemaps(dice):
    def make_entry():
        url = f"https://shop.example/{dice.choice(['prodotto', 'prodotto', 'menu'])}/{dice.choice(CODES)}/"
        edge_case_urls = [
            f"<![CDATA[ {url} ]]>",
            f"{url}?a=1&amp;b={url}",
            url[:-1],
            url.upper(),
            f"/menu/{2**63}/",
            "",
        ]
        templates = [
            "<!-- <url>{0}</url> -->",
            "<url>{0}{0}</url>",
            "<url><image>{0}</image></url>",
            "{0}",
        ]
        templates += ['<url xmlns="urn:other">{0}</url>', *["<url>{0}</url>"] * 10]
        return dice.choice(templates).format(
            f"<loc>{dice.choice(edge_case_urls + [url] * 8)}</loc>"
        )

    def make_sitemap():
        entries = "".join(make_entry() for _ in range(30))
        return f'<?xml version="1.0"?><urlset xmlns="http://maps.example/schemas/sitemap/0.9">{entries}</urlset>'

    prefixed_xml = make_sitemap().replace("xmlns=", "xmlns:s=")
    for tag in ("<url", "</url", "<loc", "</loc"):
        prefixed_xml = prefixed_xml.replace(tag, f"{tag[:-3]}s:{tag[-3:]}")
    xml_docs = [
        None,
        "",
        "<html><br>busy",
        make_sitemap()[:900],
        make_sitemap() + "<extra/>",
        " " + make_sitemap(),
        prefixed_xml,
    ]
    xml_docs += [
        make_sitemap().replace("xmlns=", "lang="),
        make_sitemap().replace("&amp;", "&"),
        make_sitemap(),
        make_sitemap(),
    ]
    return [
        {"sitemap_id": n, "fetched_at": START, "xml": xml}
        for n, xml in enumerate(xml_docs)
    ]


def fetch_log(dice):
    labels = [
        "Energia",
        "Valore energetico",
        "",
        "\xa0",
        "(%)",
        "Grassi",
        "GRASSI monoinsaturi",
        "- Fibre",
        "Sodio",
    ]
    labels += [
        "Cloruro di sodio",
        "Protene",
        "Amido",
        "Umidità (%)",
        "di\u2003cui  zuccheri",
        "Carboidratti",
        "kJ",
    ]
    amounts = [
        "358 kcal",
        "1.500 kJ / 1.234,5 KCAL",
        "1500 kJ",
        "0 g",
        "0,5\xa0g",
        "1.234 g",
        "120 mg",
    ]
    amounts += ["1,2,3 g", "tracce", ". g 3 g", "5. g", ",5G"]
    prices = [
        None,
        "3,49 € / kg",
        "1,20\xa0€/l",
        "0,25 € / g",
        "3 €/kg",
        "1.234,56 €/kg",
    ]
    prices += ["0,01 €/g 2.50 €/kg", "1,0 €/KG"]
    invalid_bodies = [
        None,
        "",
        " \xa0",
        "{}",
        "[]",
        "null",
        '{"displayableProduct": {"code',
        '{"displayableProduct": {}}',
    ]
    invalid_bodies += [
        '{"displayableProduct": [{"code": "1"}]}',
        '{"error": null, "displayableProduct": {"code": "1"}}',
    ]
    invalid_bodies += [
        '{"displayableProduct": "{\\"code\\": \\"1\\"}"}',
        '{"displayableProduct": {"code": "1"}}}',
    ]

    def make_structured_entry():
        cell_values = [
            None,
            [],
            [None],
            "5 g",
            *([amount, "9 g"] for amount in amounts * 2),
        ]
        cells = [
            f"{json.dumps(dice.choice(labels))}: {json.dumps(dice.choice(cell_values))}"
            for _ in range(9)
        ]
        return (
            '{"type": "SPM_VALORI_NUTRIZIONALI", "cells": {'
            + _join_random_choices(dice, cells, 7, ", ")
            + "}}"
        )

    def make_table_entry():
        templates = ["<tr><th>{}</th><td>{}</td></tr>"]
        templates += [
            "<TR><TD> <b>{}</b><br>&nbsp;*</TD><td>&lt;{}</td><td>7%</td></TR>"
        ]
        templates += ["<tr><td>{}</td><td> {} </td></tr>"] * 4
        row_labels = labels + ["Energia", "", ""] * 3
        html_rows = [
            dice.choice(templates).format(dice.choice(row_labels), dice.choice(amounts))
            for _ in range(12)
        ]
        return json.dumps(
            {
                "label": "Valori nutrizionali",
                "value": f"<table>{_join_random_choices(dice, html_rows, 12)}</table>",
            }
        )

    def make_body(code):
        node_id = dice.choice(NODE_IDS)
        product = {
            "code": dice.choice([None, "other", int(code), code, code, code]),
            "description": dice.choice(TEXTS),
            "label": dice.choice(prices),
            "menuItemPath": dice.choice(
                [
                    None,
                    [],
                    [None],
                    [1, node_id],
                    [str(node_id)],
                    [node_id],
                    [f"0{node_id}"],
                    [5],
                ]
            ),
        }
        entries = [
            make_structured_entry(),
            make_structured_entry(),
            make_table_entry(),
            make_table_entry(),
            "null",
            "7",
            '{"label": "Valori nutrizionali"}',
        ]
        return f'{{"displayableProduct": {json.dumps(product)}, "informations": [{_join_random_choices(dice, entries, 4, ",")}]}}'

    def make_log_record(seq):
        code = dice.choice(CODES)
        status = dice.choice([None, None, 404, 429, 429, 500, *[200] * 18])
        return {
            "seq": seq * 2,
            "code": code,
            "attempt": dice.choice([1, 4, 5]),
            "fetched_at": START
            + timedelta(minutes=15 * seq - dice.choice([0, 0, 0, 3000])),
            "status": status,
            "body": (
                dice.choice(invalid_bodies) if dice.random() < 0.25 else make_body(code)
            ),
            "error": (
                dice.choice([None, "timeout", "connection"]) if status is None else None
            ),
        }

    return _with_redeliveries(dice, [make_log_record(seq) for seq in range(260)])


def make_food_product(dice, category):
    """Return a product row with price and nutrients within 20% of the category's typical values."""
    columns = [
        "price_kg",
        "energy",
        "protein",
        "fat",
        "carbs",
        "fibre",
        "sugars",
        "salt",
    ]
    measures = {
        column: round(value * dice.uniform(0.8, 1.2), 2)
        for column, value in zip(columns, FOODS[category])
    }
    return measures | {"name": category, "category": category}


def products(dice):
    def make_product(seq, store_id, category):
        code = dice.choice([None, *CODES[1:25]])
        row = make_food_product(dice, category)
        row |= {
            "seq": seq,
            "store_id": store_id,
            "id": code,
            "name": f"{category} {seq % 5}",
            "saturated_fat": 0.4,
        }
        row |= {"category": dice.choice([category, f"Shop -> {category}"])}
        row |= {"url": code and f"https://shop.example/store/prodotto/{code}/"}
        edge_cases = [
            {"category": text}
            for text in (None, "", "N/A", "Nessuna", "nessuna", "Unknown_ID_7", "a -> ")
        ]
        edge_cases += [{"name": text} for text in TEXTS]
        edge_cases += [{"price_kg": 0.0}, {"price_kg": None}, {"fibre": None}]
        edge_cases += [{"fat": 1e21}, {"salt": 1e-7}, {"carbs": -1.0}]
        return row | dice.choice(edge_cases) if store_id > 2 else row

    store_categories = [
        (store_id, category)
        for store_id in (1, 2, *[3, 4, 5, 6] * 2)
        for category in FOODS
    ] + [(7, "Pasta"), (1, "Uova")]
    rows = [
        make_product(seq, store_id, category)
        for seq, (store_id, category) in enumerate(store_categories)
    ]
    return [*rows, rows[11] | {"seq": 900}, {"seq": 901, "store_id": 8}]


def category_nodes(dice):
    def make_node(seq, node_id):
        n = node_id - NODE_IDS[0]
        parent_candidates = [
            None,
            5,
            dice.choice(NODE_IDS[20:]),
            dice.choice(NODE_IDS[20:]),
            dice.choice(NODE_IDS),
        ]
        parent_id = (
            dice.choice(parent_candidates) if n >= 20 else node_id - 1 if n else None
        )
        label = dice.choice([*TEXTS, "a -> b", *FOODS])
        return {
            "seq": seq,
            "menu_id": max(n // 5, 3),
            "id": node_id,
            "label": label,
            "parent_id": parent_id,
        }

    rows = [
        make_node(seq, node_id)
        for seq, node_id in enumerate([*NODE_IDS, *dice.choices(NODE_IDS, k=10)])
    ]
    cyclic_edges = [(11, 12), (12, 13), (13, 11), (14, 11), (15, 15)]
    return rows + [
        {
            "seq": 100 + node_id,
            "menu_id": 9,
            "id": node_id,
            "label": str(node_id),
            "parent_id": parent_id,
        }
        for node_id, parent_id in cyclic_edges
    ]


def category_pages(dice):
    def make_tile():
        url_prefixes = [
            "/store/",
            "../../",
            "//shop.example/store/",
            " https://shop.example/store/",
        ]
        url_prefixes += ["./../.././", "", "/a/../"]
        url_prefixes += [
            "https://other.example/",
            "http://shop.example/store/",
            "?next=/",
            "../../../../../",
        ]
        href = f"{dice.choice(url_prefixes)}prodotto/{dice.choice(CODES[:25])}{dice.choice(['', '/', '/x?a=1&amp;b#c'])}"
        templates = [
            '<div class="product-x"><h3>{}</h3></div>',
            '<h3><div class="product">{}</div></h3>',
            "<!--{}-->",
        ]
        templates += [
            '<div class="a product"><div><H3><b>{}</b><a class="el-link">no target</a></H3></div></div>'
        ] * 6
        return dice.choice(templates).format(f'<a class="el-link" href="{href}">x</a>')

    return [
        {
            "seq": seq,
            "category": dice.choice(["Uova", "uova", "Pasta", "Nessuna", str(seq)]),
            "url": "https://shop.example/store/menu/1/uova?page=2/3",
            "html": dice.choice(
                [None, "", *["".join(make_tile() for _ in range(12))] * 6]
            ),
        }
        for seq in dice.sample(range(100), 20)
    ]


def scenarios(dice):
    targets = [
        None,
        ("energy", 1500, 1900),
        ("energy", None, 1800),
        ("protein", 90, None),
        ("protein", 900, None),
    ]
    targets += [
        ("fat", 30, 60),
        ("salt", 0, 0),
        ("sugars", None, None),
        ("Fibre", 999, None),
        ("fibre", 25, None),
    ]
    targets += [
        (None, 1, 2),
        ("saturated_fat", 50, None),
        ("carbs", 150, 250),
        ("energy", 1500, 1900),
    ]
    rules = [
        None,
        ("a", ["Uova", "Uova", None], 0.6),
        ("b", ["Unsold"], 9),
        ("c", None, 1),
        ("d", ["Pasta"], None),
    ]
    rules += [
        ("e", ["Verdura Fresca", "Frutta Fresca"], 0.3),
        ("f", ["Olio Extra Vergine"], 0.02),
        ("g", ["Uova"], 0),
    ]

    def make_scenario(scenario_id):
        min_items, max_items = dice.choice(
            [
                (None, None),
                (1, 2),
                (2, 4),
                (3, 3),
                (7, 8),
                (0, 0),
                (5, 4),
                (None, 3),
                (20, None),
            ]
        )
        return {
            "scenario_id": scenario_id,
            "store_id": dice.choice([1, 1, 1, 2, 2, 2, 7, 8, 99]),
            "diet": dice.choice(["light", "Light", "heavy"]),
            "min_items": min_items,
            "max_items": max_items,
            "targets": dice.choice([None, [], *[dice.choices(targets, k=4)] * 8]),
            "category_rules": dice.choice([None, [], *[dice.choices(rules, k=2)] * 4]),
        }

    rows = [make_scenario(scenario_id) for scenario_id in range(60)]
    return [
        *rows,
        rows[0] | {"scenario_id": 100},
        rows[1] | {"scenario_id": 101, "store_id": 99, "diet": "nowhere"},
    ]


def feed_snapshots(dice):
    titles = [
        "A",
        "a",
        " A&nbsp;",
        "É",
        "Ｚ",
        "🎬",
        "1 &lt; 2",
        "a > b",
        "two\nlines",
        "",
        " ",
        "&amp;amp;",
        "it&#x27;s",
    ]
    tiles = [
        f'<div data-testid="titleItem" data-title="{title}"></div>' for title in titles
    ]
    tiles += [
        "<DIV DATA-TITLE=Bare data-testid='titleItem'></DIV>",
        "<div data-testid=titleItem></div>",
    ]
    non_matching_tiles = [
        '<div data-testid="titleitem" data-title="no"></div>',
        '<p data-testid="titleItem" data-title="no"></p>',
    ]
    non_matching_tiles += [
        f"<!-- {tiles[0]} -->",
        f"<script>'{tiles[1]}'</script>",
        f"<img alt='{tiles[3]}'>",
    ]

    def make_numbered_tiles(start, count):
        return "".join(
            f'<div data-testid="titleItem" data-title="t{n}"></div>'
            for n in range(start, start + count)
        )

    feeds = [
        [
            dice.choice(
                [None, *[_join_random_choices(dice, tiles + non_matching_tiles, 4)] * 4]
            )
            for _ in range(18)
        ]
        for _ in range(8)
    ]
    feeds += [
        [None],
        [None, "", tiles[0]],
        ["", tiles[-1], tiles[-1], "", tiles[0]],
        [tiles[0]] * 6 + [tiles[1]],
    ]
    feeds += [
        [make_numbered_tiles(n, 1) for n in range(165)],
        [make_numbered_tiles(n * 500, 600) for n in range(4)],
    ]
    rows = [
        {
            "feed_id": feed_id,
            "pass_no": 2 * n + dice.randint(1, 2),
            "channel": (
                dice.choice(["film", "Film", "serie"]) if len(pages) > 1 else "void"
            ),
            "captured_at": START + timedelta(hours=12 * dice.randrange(5)),
            "html": html,
        }
        for feed_id, pages in enumerate(feeds)
        for n, html in enumerate(pages)
    ]
    return _with_redeliveries(dice, rows)


def doc_pages(dice):
    fragments = [
        "uno due\xa0tre ",
        "a b c d e",
        "{text} $1 \\n %s",
        " sei sette otto nove dieci undici 🎓 ",
        "x y z w " * 3,
    ]
    fragments += ["\n", "\n\n", "\r\n\r\n", "\n \u2003\n", " "]
    paths = [
        "/x/My Notes-1.pdf",
        "/x.y/plain",
        ".hidden",
        "..a.tar.GZ",
        "/ends/",
        "È.",
        "a..b",
    ]
    rows = [
        {
            "doc_id": doc_id,
            "page_no": page_no,
            "path": dice.choice(paths),
            "text": dice.choice(
                [None, "", " ", *[_join_random_choices(dice, fragments, 9)] * 8]
            ),
        }
        for doc_id in range(14)
        for page_no in dice.sample(
            [*range(1, 9), 255, 256, 257, 600, 1025, 5000], doc_id + 1
        )
    ]
    return _with_redeliveries(
        dice, [*rows, {"doc_id": 99, "page_no": 1, "path": "blank.pdf"}]
    )


def card_drafts(dice):
    explanations = [
        None,
        " \xa0",
        "a b",
        "a b c",
        " a\tb\n c  d e ",
        *(f"una frase numero {n}" for n in range(9)),
    ]
    fragments = [
        "{c1::a}",
        "{{c2::b}}",
        "{{{c3::}}}",
        "{{c1::a}",
        "{C1::a}",
        "{c1::a\nb}",
        "{c1::{c2::$1}}",
    ]
    fragments += ["{", "}", " ", "x"]
    rows = [
        {
            "doc_id": doc_id,
            "para_no": para_no,
            "explanation": dice.choice(explanations),
            "cloze": dice.choice(
                [None, *[_join_random_choices(dice, fragments, 3)] * 8]
            ),
        }
        for doc_id in range(16)
        for para_no in dice.sample(range(1, 9), 7)
    ]
    return _with_redeliveries(dice, rows)


def menu_responses(dice):
    ids = [*NODE_IDS[:8], *map(str, NODE_IDS[:8]), 7, "007"]
    invalid_fields = [
        {"id": value}
        for value in (None, "x", "", " 7", "7\n", "٧", -1, 7.0, 2**63, True, [7])
    ]
    invalid_fields += [
        {"label": 5},
        {"label": {}},
        {"parentMenuItemId": "null"},
        {"parentMenuItemId": 1.5},
    ]

    def make_item():
        valid_item = {
            "id": dice.choice(ids),
            "label": dice.choice(TEXTS),
            "parentMenuItemId": dice.choice([None, *ids]),
        }
        return valid_item | dice.choice([{}, {"ID": "x", "children": [{"id": None}]}])

    def make_body():
        items = [make_item() for _ in range(dice.randint(1, 12))]
        valid_body = json.dumps({"topMenuItems": [None], "leftMenuItems": items})
        invalid_item = dice.choice(
            [make_item() | dice.choice(invalid_fields)] * 4
            + [None, 7, {"id": 7, "label": "no parent key"}]
        )
        invalid_bodies = [
            None,
            "",
            "<html>",
            valid_body[:-1],
            f"{valid_body} x",
            f"[{valid_body}]",
            '{"leftMenuItems": []}',
        ]
        invalid_bodies += [
            json.dumps({"leftMenuItems": value})
            for value in (items[0], json.dumps(items))
        ]
        return dice.choice(
            [
                valid_body,
                json.dumps({"leftMenuItems": [*items, invalid_item]}),
                dice.choice(invalid_bodies),
            ]
        )

    statuses = [200] * 6 + [500, None]
    rows = [
        (seq, dice.randint(1, 25), START, dice.choice(statuses), make_body())
        for seq in range(250)
    ]
    single_item_template = (
        '{"leftMenuItems": [{"id": %s, "label": "1-0", "parentMenuItemId" : %s}]}'
    )
    signed_zero_cases = [("-0", "null"), ("7", "-0"), ("0", "null")]
    rows += [
        (250 + n, 26, START, 200, single_item_template % literals)
        for n, literals in enumerate(signed_zero_cases)
    ]
    return _with_redeliveries(dice, rows)
