"""A small dataset of edge-case rows. All data is synthetic, including the malformed HTML, CSV and logs."""

import math
import random

from tests.builders import (
    group_by_table,
    category,
    counter_html,
    csv_header,
    make_fetch,
    make_file_write,
    log_file,
    make_log_record,
    pager_html,
    make_product_page,
    make_shop_row,
    shop_a_tile_html,
    shop_b_tile_html,
    shop_c_tile_html,
)

SHOPS = [
    {
        "source": "shop_a",
        "label": "Shop A",
        "base_url": "https://www.shop-a.example/grelha",
    },
    {"source": "shop_b", "label": "all", "base_url": "https://www.shop-b.example"},
]
LONG_CATEGORY = "secção " * 60
PRODUCT_NAMES = [
    "Maçã Gala 1,5kg",
    "MAC\u0327A\u0303 gala 1 5 KG",
    "gala maca 1,5\u00a0kg 🍎",
    'Atum "Posta", d\'Ouro 4x200g',
    "Atum Posta d Ouro 4 x 180 g",
    "Água\r\ncom gás 6x33cl",
    "Sumo de laranja natural 330ml",
    "Sumo de laranja natural 250 ml",
    "Sumo de laranja 0.75l",
    "Saco 0g",
    "Ovos 2 dozen",
    "Ovos 1 meia  dúzia",
    "Fio 20mt",
    "Pilhas 99999999999999999999 un",
    "Sal",
    "sal fino",
    "★★★",
    "",
    None,
    "a b c d e f g h i j",
    "a b c d e f g",
    "a b c d e f k",
    *[
        " ".join(f"p{number}" for number in range(start, start + 200)) + " 500 g"
        for start in (0, 30, 60, 120)
    ],
]


def _shop_a_pages() -> list[dict]:
    edge_case_details = [
        '{"name": "Cortado',
        '{"name": "Sobra", "price": 1} x',
        "{'name': 'Plicas'}",
        '[{"name": "Lista"}]',
        "null",
        "{}",
        '{"name": "", "id": "007", "price": "2.50", "brand": null}',
        '{"name": "Um", "name": "Dois", "price": 1e2}',
        '{"price": "1e2"}',
        '{"price": true}',
        '{"price": "2,50"}',
        '{"id": "caro", "price": 25000000.5}',
    ]
    edge_case_names = [
        "Pão d'Avó 500 g",
        ' a,"b"\\ \r\nc\r 2 kg ',
        "#1 \ud7ff 1l",
        "só\rretorno",
    ]
    tiles = [shop_a_tile_html("x", details=details) for details in edge_case_details]
    tiles += [
        shop_a_tile_html(str(index), name, 1.005)
        for index, name in enumerate(edge_case_names)
    ]
    unclosed_tile = (
        '<div class="product-tile"><p class="pwc-tile--quantity">1 <!-- x --> un < 2'
    )
    return [
        make_fetch(
            "shop_a",
            "despensa",
            1,
            counter_html("<b>2</b> de <b>7</b> artigos"),
            *tiles,
        ),
        make_fetch("shop_a", "despensa", 2, shop_a_tile_html("old"), seconds=5),
        make_fetch("shop_a", "despensa", 2, shop_a_tile_html("tied"), seconds=9),
        make_fetch(
            "shop_a",
            "despensa",
            2,
            shop_a_tile_html("new"),
            "<div class=product-tile></div>",
            unclosed_tile,
            seconds=9,
        ),
        make_fetch("shop_a", "despensa", 2, shop_a_tile_html("late"), seconds=1),
        make_fetch("shop_a", "despensa", 2, seconds=20, http_status=503),
        make_fetch("shop_a", "despensa", 3, seconds=30, http_status=429),
        make_fetch("shop_a", "despensa", 3, seconds=30, http_status=None, html=None),
        make_fetch("shop_a", "despensa", 4, shop_a_tile_html("after-gap"), seconds=390),
        make_fetch(
            "shop_a", "despensa", 9, shop_a_tile_html("surplus"), seconds=750.001
        ),
        make_fetch(
            "shop_a",
            "despensa",
            1,
            counter_html(1),
            shop_a_tile_html("1").replace("price-secondary", "novo"),
            day=2,
        ),
        make_fetch(
            "shop_a", "sem-contagem", 1, counter_html("A contar"), shop_a_tile_html("1")
        ),
        make_fetch(
            "shop_a",
            "enorme",
            1,
            counter_html("3 de 2147483648"),
            shop_a_tile_html("1"),
        ),
        make_fetch(
            "shop_a",
            "milhares",
            1,
            counter_html("1.234"),
            shop_a_tile_html("1"),
            page_size=100,
        ),
        make_fetch("shop_a", "vazia", 1, counter_html(0)),
        make_fetch("shop_a", "sem-inicio", 2, shop_a_tile_html("1"), page_size=5),
        make_fetch("shop_a", "sem-inicio", 0, shop_a_tile_html("1"), page_size=7),
        make_fetch("shop_a", "sem-inicio", 1, shop_a_tile_html("1"), page_size=0),
        *[
            make_fetch(
                "shop_a",
                name,
                1,
                counter_html(1),
                shop_a_tile_html("2", price=3.25),
                day=70,
            )
            for name in ("", "_oculta", "a=b:c%41+d*", LONG_CATEGORY)
        ],
    ]


def _shop_b_pages() -> list[dict]:
    rated_tile = shop_b_tile_html("nota").replace(
        "</span>", '</span><div class="bv_text"> 4,5 </div>'
    )
    blank_tile = shop_b_tile_html("", "", "", url="/")
    malformed_tiles = [
        shop_b_tile_html("x").replace(marker, "novo")
        for marker in ("href", "__title", "_price", "src")
    ]
    return [
        make_fetch(
            "shop_b",
            "roupa seleta",
            1,
            pager_html(2, 3),
            rated_tile,
            shop_b_tile_html("x", url="sem-barra"),
            *malformed_tiles,
            day=6,
        ),
        make_fetch("shop_b", "roupa seleta", 2, day=6, seconds=7000, http_status=403),
        make_fetch("shop_b", "roupa seleta", 3, day=6, seconds=8640.5, http_status=500),
        make_fetch("shop_b", "roupa seleta", 3, day=6, seconds=8640.4, http_status=500),
        make_fetch("shop_b", "roupa seleta", 3, day=6, seconds=9000.5, html=None),
        make_fetch(
            "shop_b", "roupa seleta", 3, shop_b_tile_html("x"), day=6, seconds=9000.5
        ),
        make_fetch(
            "shop_b",
            "roupa seleta",
            3,
            blank_tile,
            shop_b_tile_html("1", price="Esgotado"),
            day=6,
            seconds=9000.5,
        ),
        make_fetch(
            "shop_b",
            "roupa_seleta",
            1,
            pager_html(4, "próxima"),
            shop_b_tile_html("1"),
            shop_b_tile_html("1", price="1.249,99€"),
            day=6,
        ),
        make_fetch("shop_b", "roupa_seleta", 2, shop_b_tile_html("surplus"), day=6),
        make_fetch("shop_b", "zero", 1, pager_html(0), shop_b_tile_html("1")),
        make_fetch("shop_b", "aviso", 1, html="<h1>Voltamos já</h1>"),
        make_fetch("shop_b", "branca", 1, html=""),
    ]


def _shop_c_pages() -> list[dict]:
    labels = '<img class="auc-product-labels__icon" alt="" title="Selo d\'Origem"><img title class="x" alt>'
    required_markers = (
        "data-pid",
        "data-urls",
        "pdp-link",
        "content",
        "data-gtm-new",
        "image-container",
        "data-bv-product-id",
    )
    malformed_tiles = [
        shop_c_tile_html("x").replace(marker, "novo") for marker in required_markers
    ]
    malformed_tiles += [
        shop_c_tile_html("x", price=price)
        for price in ("1,5", "nan", "", "1e3", "2.5\n")
    ]
    malformed_tiles += [
        shop_c_tile_html("x", details=details) for details in ('{"a": ', "[]", "7")
    ]
    malformed_tiles += [
        shop_c_tile_html("x", labels='<img class="auc-product-labels__icon" alt="Bio">')
    ]
    promotion_tile = shop_c_tile_html(
        "3", labels='<div class="auc-price__promotion__label"> Poupe <b>25%</b></div>'
    )
    return [
        make_fetch(
            "shop_c",
            "saúde/acne/",
            1,
            shop_c_tile_html("1", labels=labels),
            shop_c_tile_html("", price="-2", details="{}"),
            *malformed_tiles,
        ),
        make_fetch("shop_c", "saúde/acne/", 2, promotion_tile),
        make_fetch("shop_c", "saúde/acne/", 3, shop_c_tile_html("surplus")),
        make_fetch(
            "shop_c", "cheia", 1, shop_c_tile_html("1"), shop_c_tile_html("2"), day=70
        ),
        make_fetch("shop_c", "cheia", 3, shop_c_tile_html("after-gap"), day=70),
        make_fetch("shop_c", "cheia", 2**31 - 1, shop_c_tile_html("far"), day=70),
        make_fetch("shop_c", "rejeitada", 1, malformed_tiles[0]),
        make_fetch(
            "shop_c",
            "cortada",
            1,
            html=shop_c_tile_html("1").removesuffix("</span></div></div>"),
        ),
        make_fetch("shop_x", "outra", 1, shop_c_tile_html("1")),
    ]


def _product_pages() -> list[dict]:
    protein = ("Proteínas", "7,5", "g")
    salt = ("Sal", "&lt;0,2", "g")
    description = (
        '<div class="ct-pdp--description-content"><p class="mb-0">Nota: a:</p><hr><div><p>dentro</p></div><p>um</p>'
        '<p class="mb-0">Origem</p><p class="mb-0">Nota a</p><p> <b>dois</b> três </p><p class="mb-0">Fim:</p></div>'
        '<p>fora</p><div class="serving-size--uom"><p>Medida:</p></div>'
    )
    return [
        make_product_page(
            "1",
            protein,
            salt,
            ("Fibra", "2"),
            ("Fibra", "2", "g", "x"),
            ("", "", ""),
            extra=description,
        ),
        make_product_page(
            "1",
            protein,
            ("Proteínas", "8.50", "g"),
            ("Sal", "<0,2", "g"),
            serving="12,5",
            day=3,
        ),
        make_product_page(
            "1",
            ("Proteínas", "8,5", "g"),
            ("Sal", "vestígios", "g"),
            ("Sal", "1", "mg"),
            day=3,
        ),
        make_product_page("1", day=5),
        make_product_page(
            "1", ("Sal", "<<1", "g"), ("Proteínas", "8,", "g"), serving="0", day=9
        ),
        *[
            make_product_page(str(index % 4 + 2), protein, serving="30", day=index * 3)
            for index in range(24)
        ],
        make_product_page("2", protein, serving="100 g", day=1),
        make_product_page(None, protein),
        {**make_product_page("6"), "html": None},
    ]


def _web_pages() -> list[dict]:
    html_samples = [
        '<UL><LI><A HREF=" /a?x=1&amp;y ">\n Pão&nbsp;</A></LI><li><a href=/a>Pão</a></li><li><a href=/a>Pão</a></li>',
        '<li><a name="topo">Topo</a><a href="/b">b</a></li><li><a href="">vazio</a></li><li><a href="/c"> </a></li>',
        '<ul><li>aberto<li><ul><li><a href="/d">dentro <b>fundo</b></a></ul></ul><a href="/fora">fora</a><li>',
        '<!-- <li><a href="/x">x</a> --><script>"<li>"</script><li><a href="/e">cortado<li><a href="/f',
        "",
        None,
    ]
    return [
        {"page_id": page_id, "url": None, "html": html}
        for page_id, html in enumerate(html_samples)
    ]


def _snapshot_files() -> list[dict]:
    header_b = csv_header("shop_b")
    record_b = 'leite,"Leite, ""meio"" \\ gordo\r\n1 l","0,89€ / UN",i,u,,shop_b,t'
    record_a = ' Arroz 1kg ,007,1.5,"1.234,5€/kg",m,c,i,q,l,despensa,2026-03-08,shop_a'
    contents_b = {
        "certo": f"{header_b}\n{record_b}\n{record_b}",
        "janelas~41 *+é": f'\ufeff\r\n{header_b}\r\n\r\n{record_b}\r\n"",,nan,,,,,\r\n\n',
        "curto e longo": f'{header_b}\na,b\n{record_b},x\n \n""\n{record_b}\n',
        "aspas+abertas": f'{header_b}\n{record_b}\na,b,c,d,e,f,g,"sem fim\n,,,,,,,\n',
        "trocado%20": 'product_price,extra,"product_name",product_price,extra\n-2,x,Disco 5" 0 g,3,y\n0,,Sal 2 un,,\n',
        "_só_cabeçalho": header_b,
        "vazio": "",
        "só marca": "\ufeff",
    }
    invalid_paths = [
        "shop_b/20260231/x.csv",
        "shop_b/20260308/x.csv.tmp",
        "Shop_B/20260308/x.csv",
        "shop_b/20260308/.csv",
    ]
    invalid_paths += [
        "shop_c/20260308/a/b.csv",
        "shop_b/x.csv",
        "shop_b/20260308/x.csv\n",
    ]
    return [
        *[
            make_file_write(
                f"data/raw/shop_b/20260308/{name}.csv", text, 600 * len(name)
            )
            for name, text in contents_b.items()
        ],
        *[
            make_file_write(f"data/raw/{path}", contents_b["certo"])
            for path in invalid_paths
        ],
        make_file_write("data/raw/shop_b/20260308/vazio.csv", contents_b["certo"]),
        make_file_write(
            "data/raw/shop_b/20260309/ilegível.csv", "product_price\nEsgotado\n"
        ),
        make_file_write("data/raw/shop_a/20260308/despensa.csv", "ultrapassado", 7.25),
        make_file_write(
            "data/raw/shop_a/20260308/despensa.csv",
            f"{csv_header('shop_a')}\n{record_a}\n",
            7.25,
        ),
        make_file_write(
            "data/raw/shop_c/20260309/a_b_20260309.csv",
            "product_name,product_price\n4x125g,2.0\n",
        ),
        make_file_write(
            "data/raw/shop_c/20260309/a_20260308.csv",
            "product_name,product_price\n,1e1\n",
            0.001,
        ),
        make_file_write("data/raw/shop_c/20260309/_20260309.csv", "product_id\n1\n"),
    ]


def _random_shop_rows(rng: random.Random) -> list[dict]:
    """Generate rows with product churn, renames, category changes, late arrivals and conflicting duplicates."""
    rows = []
    for shop in ("shop_a", "shop_b", "shop_c"):
        for number in range(40):
            first_day = rng.choice([0, 0, rng.randrange(55)])
            name = PRODUCT_NAMES[number % len(PRODUCT_NAMES)]
            price = rng.choice([0.5, 1.005, 2.49])
            promotion = None
            for day in range(first_day, min(60, first_day + rng.choice([3, 8, 60]))):
                if rng.random() < 0.25:
                    price = rng.choice(
                        [0.01, 0.4, 0.5, 1.005, 2.0, 2.49, 2.5, 10, 999_999_999.99, 1e9]
                    )
                    promotion = rng.choice(
                        [
                            None,
                            None,
                            "",
                            "Poupe 20%",
                            "Até 3 un: 50 %",
                            "100% bom -5%",
                            "2 por 1",
                        ]
                    )
                if (
                    rng.random() < 0.2
                    or (shop, day) == ("shop_b", 10)
                    or (number % 9 == 0 and 20 < day < 32)
                ):
                    continue
                for duplicate_index in range(rng.choice([1, 1, 1, 2, 3])):
                    details = {
                        "late": rng.choice([0, 0, 0, 1, 25]),
                        "category": rng.choice(
                            ["despensa"] * 4 + ["Zona", "água", f"secção {number % 3}"]
                        ),
                        "brand": rng.choice(
                            [None, "", " Água\u00a0", "ÁGUA", "Tavola"]
                        ),
                        "product_promotions": rng.choice([promotion] * 9 + [None]),
                        "price_per_unit": rng.choice(
                            [None, "€0,50/kg", "2,49€/lt", "0,10€/kg", "x/kg", "1€/un"]
                        ),
                        "category_path": rng.choice(
                            [None, "", "A", "A//C", "A/B/C/D", "(all)/(none)"]
                        ),
                        "product_category": rng.choice(
                            [None, "", "bebidas", "mercearia"]
                        ),
                        "product_category3": rng.choice([None, "sumos"]),
                    }
                    observed_name = (
                        rng.choice(PRODUCT_NAMES) if rng.random() < 0.08 else name
                    )
                    rows.append(
                        make_shop_row(
                            shop,
                            str(number),
                            day,
                            price + duplicate_index // 2,
                            observed_name,
                            **details,
                        )
                    )
    return rows


def _invalid_shop_rows() -> list[dict]:
    prices = [None, math.nan, math.inf, 0.0, -1.0, 0.009, 1e9 + 1]
    price_texts = [
        "",
        "nan",
        "1_0",
        "1.0d",
        "1,234,567",
        "1e999",
        "\u00a01,5\u00a0€\n/ UN",
        "+.5",
        "1e3",
        "1\u2028",
    ]
    timestamps_by_shop = {
        "shop_a": [
            None,
            "2026-3",
            "2026-02-30",
            "2026-3-2",
            "2026-03-02 ",
            "2026-03-02\n",
            "0000-01-01",
        ],
        "shop_b": [
            None,
            "20260302",
            "20260302_240000",
            "20260302_126000",
            "20261302_120000",
        ],
        "shop_c": [None, "202603", "20260230", "020260302", "２０２６０３０２"],
    }
    return [
        *[
            make_shop_row(shop, "preço", 0, price)
            for shop in ("shop_a", "shop_c")
            for price in prices
        ],
        *[
            make_shop_row("shop_b", "preço", day, text)
            for day, text in enumerate([None, *price_texts])
        ],
        *[
            make_shop_row(shop, "data", 0, 1, stamp=timestamp)
            for shop, timestamps in timestamps_by_shop.items()
            for timestamp in timestamps
        ],
        *[
            make_shop_row(shop, product_id, 70, 1)
            for shop in timestamps_by_shop
            for product_id in (None, "", " ", "01", "1 ")
        ],
    ]


def _described_shop_rows() -> list[dict]:
    labels = [
        "[]",
        "[{'alt': 'Nacional', 'title': \"Selo d'Origem\"}, {'alt': None}]",
        r"""[{'title': 'a\'b "c" \\ \xa0\n None', 'alt': '}]'}]""",
        "[{'alt': 'Cort",
        "[{'alt': 'Bio'}] x",
        "{'alt': 'Bio'}",
        "['Bio']",
        "[{'alt': 7}]",
        "",
    ]
    urls = [
        '{"productUrl": "/p/1"}',
        '{"productUrl": "https://x.example/maçã"}',
        '{"productUrl": 7}',
    ]
    urls += [
        '{"productUrl": ""}',
        '{"productUrl": "/p/2", "cart',
        '[{"productUrl": "/p/3"}]',
        "{'productUrl': '/p/4'}",
    ]
    links = ["/p/1", "https://www.shop-a.example/p/1", "p/2", ""]
    return [
        *[
            make_shop_row("shop_c", "rótulo", day // 2, 1, product_labels=text)
            for day, text in enumerate(labels * 2)
        ],
        *[make_shop_row("shop_c", "ligação", 0, 1, product_urls=text) for text in urls],
        *[
            make_shop_row("shop_a", "ligação", day // 3, 1, product_link=link)
            for day, link in enumerate(links)
        ],
        *[make_shop_row("shop_b", "ligação", 0, 1, product_url=link) for link in links],
        *[
            make_shop_row(
                "shop_b",
                f"volta-{step}",
                step * 14,
                1 + step,
                "Chá verde",
                category="chás",
            )
            for step in range(5)
        ],
    ]


def _log_lines() -> list[dict]:
    error_record = make_log_record("Page 2 failed - giving up", level="ERROR")
    raw_lines = [
        "TimeoutError: before any record",
        make_log_record("Saved 1 rows for despensa"),
        make_log_record("Run started with 2 categories"),
        make_log_record("Run started with 1 categories", "shop_b", day=6),
        error_record,
        "Traceback (innermost last):",
        "net.StatusError: 503 - busy",
        "",
        "KeyError",
        " ValueError: indented",
        "2026-02-30 10:00:00,000 - logger - INFO - shop_a.py:1 - run - impossible day",
        "2026-03-02 24:00:00,000 - logger - INFO - shop_a.py:1 - run - impossible hour",
        "2026-03-02 10:00:00,000 - logger - INFO - shop_a.py:1234567890 - run - line number too long",
        "2026-03-02 10:00:00,000 - two words - INFO - shop_a.py:1 - run - space in a field",
        "2026-03-02 10:00:00,000 - logger - INFO - shop_a.py:1 - run -",
        "2026-03-02 10:00:00,000 - - - DEBUG - c:/a:1.py:007 - run - ",
        make_log_record("Saved 000 rows for água - nova"),
        make_log_record("Saved 5 rows for nada"),
        make_log_record("Saved 999 rows for Zona", day=1),
        make_log_record("Saved 1234567890 rows for despensa"),
        make_log_record("Run started again"),
        make_log_record(" two\nlines ", level="CRITICAL"),
        make_log_record("Run finished"),
        make_log_record("slow", "shop_b", "WARNING", day=6),
        make_log_record("Run finished", "shop_b", day=6),
    ]
    rows = (
        log_file("close", raw_lines)
        + log_file("sparse", raw_lines, step=60_000)
        + log_file("strays", ["x", "y"])
    )
    rows += log_file(
        "died", [make_log_record("Run started"), error_record, "OSError: disk"]
    )
    return [*reversed(rows), *rows[::3]]


def _match_labels(rng: random.Random) -> list[dict]:
    pairs = [(left, rng.choice([left, left + 1, 99])) for left in range(40)]
    return [
        {
            "pair_id": pair_id,
            "left_source": "shop_a",
            "left_product_id": str(left),
            "right_source": "shop_c",
            "right_product_id": str(right),
            "is_match": rng.choice([left == right] * 9 + [None]),
        }
        for pair_id, (left, right) in enumerate(pairs * 2, -7)
    ]


def build_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    pages = _shop_a_pages() + _shop_b_pages() + _shop_c_pages()
    category_keys = sorted(
        {(page["source"], page["category"]) for page in pages}
        - {("shop_a", "milhares")}
    )
    page_size_rows = [
        category("shop_a", "despensa", 5),
        category("shop_a", "despensa", 0),
        category("shop_c", "Zona", 1),
    ]
    return {
        "shops": SHOPS,
        "crawl_categories": [category(*key) for key in category_keys] + page_size_rows,
        "listing_pages": pages,
        "product_pages": _product_pages(),
        "pages": _web_pages(),
        "snapshot_files": _snapshot_files(),
        **group_by_table(
            _random_shop_rows(rng) + _invalid_shop_rows() + _described_shop_rows()
        ),
        "log_lines": _log_lines(),
        "match_labels": _match_labels(rng),
    }
