"""Test data for a small shop, sampled from few distinct values so that ties, duplicates and edge cases overlap.

All data is synthetic, including the deliberately malformed HTML and CSV.
"""

import csv
import io
import random

from tests.support.pages import (
    SOFT_ERROR_MARKUP,
    HARD_ERROR_PAGE,
    ORIGIN,
    make_bullet_list,
    make_detail_markup,
    make_listing_page,
    md5,
    make_product_path,
    make_price_markup,
    make_product_page,
    make_product_url,
)
from tests.support.tables import make_timestamp

CONFIGURED_CATEGORIES = ["trail_jackets", "007", "tees & töps=1%", "belts_bronze"]
CATEGORIES = [*CONFIGURED_CATEGORIES, "retired", "Trail_Jackets"]
ITEM_CODES = [f"Z{number}" for number in range(24)]
ALIASES = ["/dp/Z1", "/élan/dp/Z1?size=m", "/b/dp/Z2#top", "/a/dp/Z2#top", "/dp/"]
URLS = [
    *map(make_product_url, ITEM_CODES),
    *(ORIGIN + alias for alias in ALIASES),
    ORIGIN,
    "https://m.example.com/dp/Z3",
]
EDGE_CASE_HREFS = [
    *ALIASES,
    None,
    "",
    "/promo",
    "/DP/Z1",
    "/reflective-vest/dp/Z4",
    "/refined/dp/LOST",
    "/coats/refurbished/dp/",
    "//m.example.com/dp/Z3/ref=x",
    "https://[broken/dp/Z5",
    "./x/../item/dp/Z6",
    "item/dp/Z7/ref=a/ref=b",
]
IMAGE_CONTENTS = [
    None,
    b"",
    b"\xff\xd8",
    b"\xff\xd8\xff\xd9",
    b"\xff\xd8\xff\xe0cut",
    b"\x89PNG\r\n\x1a\n",
    b"GIF87a.",
    b"GIF89a",
    b"RIFF....WEBP",
    b"RIFF....WEB",
    b"<html>",
]
TEXTS = [None, "", "N/A", "n/a", " Acme ", "ACME", "Acme", "ÉLAN", "élan", "*"]
TEXTS += ['32" waist,\r\nslim\\', "a\rb", "\U0001d4b3", "\ufffd"]
PRICES = [
    None,
    "",
    "N/A",
    "See options",
    "19,99 €",
    "19.999 $",
    "19 $\n",
    "1,29.00 $",
    "10000000000 $",
    "٣ $",
    "0 $",
]
PRICES += [
    "19.99 $",
    "19. $",
    "1999 $",
    "1,299.00 $",
    "2.00 $",
    "20.00 $",
    "200.00 $",
    "5 £",
    "9,999,999,999.99 ¥",
]
RATINGS = [
    None,
    "",
    "N/A",
    "4.5",
    "4",
    "5.0",
    "7.5",
    "4,5",
    "4.55",
    "4.5\n",
    "Previous",
]
ATTRIBUTE_KEYS = [
    "fabric_type",
    "origin",
    "fit_",
    "category",
    "",
    "attr_x",
    "id",
    "a.b",
    "m`k",
    "größe",
    None,
]
IMAGE_TAGS = [
    "",
    '<img id="landingImage" data-old-hires="a.jpg" src="b.jpg">',
    '<img data-old-hires="" id=imgTag src="b.jpg?x=1&amp;y=2"/><img id="landingImage" src="a.jpg">',
    """<IMG ID="imgTag" SRC="" data-a-dynamic-image='{"c.jpg": [1], "a.jpg": [9]}'>""",
    """<img id="imgTag" src="" data-a-dynamic-image="{'a.jpg': 1}">""",
    """<img id="imgTag" data-a-dynamic-image='{"a.jpg": 1} junk'>""",
    """<img id="imgTag" data-a-dynamic-image='["a.jpg"]'>""",
    '<img id="imgTag" src="c.jpg" src="never-fetched.jpg">',
]
BUTTON_PATH = "<html><body><div><div><div></div><p></p><div></div><div><div><div><form><div><div><span><span><button>"
BROKEN_PAGES = [
    None,
    "",
    " ",
    HARD_ERROR_PAGE,
    HARD_ERROR_PAGE,
    SOFT_ERROR_MARKUP,
    "<!-- ERROR/500_503.PNG -->" + make_product_page("Hidden error"),
    "<script>'<b id=\"productTitle\">'</script><b id=producttitle>we&#39;re sorry, we’re sorry",
    BUTTON_PATH,
    "<div>" + BUTTON_PATH,
    '<button class="x-a-button-text-y"> CONTINUE\n <b>Shopping</b></button>',
    '<button class="a-button-text" alt="continue  shopping">continue&nbsp;shopping</button>',
    '<BUTTON class="a-button-text" alt="Continue Shopping"/>',
]


def make_edge_case_shop(seed=0):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    caps = [None, " 2 ", "+1", "0", "-1", "2.5", "3", "", "1234567890"]
    base_urls = [None, "", "https://shop.example.com/s?new&rh="]
    return {
        "categories": [
            (name, position // 2, rng.choice([None, "n:1"]))
            for position, name in enumerate([*CONFIGURED_CATEGORIES, "idle"])
        ],
        "crawl_runs": [
            (
                run_id,
                _random_timestamp(rng),
                f"node-{run_id % 2}",
                caps[run_id % 9],
                base_urls[run_id % 3],
            )
            for run_id in range(1, 11)
        ],
        "listing_pages": _with_duplicates(rng, _make_listing_pages(rng)),
        "product_pages": _with_duplicates(rng, _make_product_pages(rng)),
        "assets": _with_duplicates(rng, _make_assets(rng)),
        "bronze_products": _with_duplicates(rng, _make_bronze_products(rng)),
        "bronze_files": _make_bronze_files(rng),
        "about_files": _make_sidecar_files(rng, 50, [None, "", "Warm\nDry", "Light"]),
        "image_files": _make_sidecar_files(
            rng, 60, IMAGE_CONTENTS + [b"placeholder"] * 9
        ),
        "pages": list(enumerate(_make_other_site_pages())),
    }


def make_skewed_shop():
    """Generate the edge-case shop with extra rows that skew it toward one run, listing crawl, URL and category."""
    tables = make_edge_case_shop()
    rng = random.Random(2)
    for page_no in range(1, 150):
        hrefs = [
            make_product_path(rng.choice([*ITEM_CODES, *range(300)])) for _ in range(6)
        ] + [make_product_path("Z0")] * 6
        tables["listing_pages"].append(
            (
                10,
                "007",
                page_no,
                make_timestamp(page_no * 9_000),
                make_listing_page(hrefs, page_no != 140),
            )
        )
    for attempt, (_, url, _, fetched_at, html) in enumerate(
        list(tables["product_pages"])
    ):
        tables["product_pages"].append(
            (
                10,
                rng.choice([url, *[make_product_url("Z0")] * 3]),
                attempt,
                fetched_at,
                html,
            )
        )
    for record_id in range(100, 500):
        price = f"{rng.randrange(1, 40) ** 2}.{record_id % 100:02} $"
        tables["bronze_products"].append(
            (
                record_id,
                make_timestamp(0),
                "007",
                str(record_id),
                "url",
                None,
                price,
                *[None] * 4,
            )
        )
    return tables


def _random_timestamp(rng):
    return make_timestamp(
        rng.choice([0, 1, 7, 8, 20]) * 86_400
        + rng.choice([-0.000001, 0, 0, 60, 60.000001, 3600])
    )


def _with_duplicates(rng, rows):
    rows = list(rows)
    rows += rng.choices(rows, k=len(rows) // 5) + rows[:1] * 20
    rng.shuffle(rows)
    return rows


def _make_listing_pages(rng):
    for run_id in range(9):
        for category in rng.sample(CATEGORIES, 4):
            for page_no in rng.choice(
                [
                    [1, 2, 3],
                    [1, 2, 3],
                    [0, 1, 2],
                    [1, 2, 4],
                    [2, 3],
                    [-1],
                    [1, 2_147_483_647],
                ]
            ):
                hrefs = [
                    f"{make_product_path(code)}/ref={page_no}"
                    for code in rng.choices(ITEM_CODES, k=5)
                ]
                hrefs += rng.choices(EDGE_CASE_HREFS, k=3)
                rng.shuffle(hrefs)
                edge_case_pages = [
                    None,
                    make_listing_page([]),
                    make_listing_page(["/promo"]),
                    make_listing_page(hrefs, False),
                    BUTTON_PATH,
                ]
                is_edge_case = rng.random() < 0.2
                html = (
                    rng.choice(edge_case_pages)
                    if is_edge_case
                    else make_listing_page(hrefs) + rng.choice(["", HARD_ERROR_PAGE])
                )
                yield run_id, category, page_no, _random_timestamp(rng), html


def _make_product_pages(rng):
    for run_id in [*range(9), 99]:
        for url in rng.sample(URLS, 26):
            failure_rate = rng.choice([0, 0.2, 0.9])
            for attempt in rng.choice(
                [[1], [1], [1, 2, 3], [2, 5], [1, 2, 3, 4, 5, 6]]
            ):
                html = (
                    rng.choice(BROKEN_PAGES)
                    if rng.random() < 0.2
                    else _make_product_page(rng)
                )
                yield run_id, url, attempt, _random_timestamp(rng), (
                    HARD_ERROR_PAGE if rng.random() < failure_rate else html
                )


def _make_product_page(rng):
    labels = [
        "Fabric type",
        "Fabric-Type::",
        "Fit :",
        ":",
        "Color",
        "PRICE",
        "Id",
        "URL",
        "ΟΔΟΣ İ",
        "a&nbsp;b",
        None,
    ]
    heading = "<h3>About this <i>item</i></h3><hr>"
    fallback = '<div id="feature-bullets"><p>'
    parts = [
        make_price_markup(
            *rng.choice(
                [
                    ("19<b>.</b>", "99"),
                    ("19<b>.</b>", "99"),
                    ("19", "99"),
                    ("5",),
                    ("5", "0", None),
                    ("",),
                ]
            )
        ),
        rng.choice(
            [
                "",
                '<span class="a-icon-alt"> 4.5&nbsp;of 5</span>',
                '<span class="a-icon-alt"></span>',
            ]
        ),
        rng.choice(
            [
                "",
                '<a id="bylineInfo">Visit the&nbsp;Storehouse Store</a>',
                "<a id=bylineInfo>BraStorend: A</a>",
            ]
        ),
        rng.choice(
            [
                "",
                '<span class="b selection">Red</span>',
                '<div class="selection">Decoy</div>',
            ]
        ),
        rng.choice(
            ["", '<i id="inline-twister-expanded-dimension-text-color_name">Navy</i>']
        ),
        *[
            make_detail_markup(
                rng.choice(labels), rng.choice(["", " Wool ", "N/A", "7 $", None])
            )
            for _ in range(rng.randrange(5))
        ],
        rng.choice(
            [
                "",
                heading + make_bullet_list(),
                heading
                + make_bullet_list("a", " ", 'b<span class="a-list-item">c</span>'),
            ]
        ),
        rng.choice(["", fallback + make_bullet_list("same", "same") + "</div>"]),
        rng.choice(IMAGE_TAGS),
        rng.choice(["", "", "", "</section></b>", SOFT_ERROR_MARKUP]),
    ]
    rng.shuffle(parts)
    return make_product_page(
        rng.choice(
            [
                "",
                "N/A",
                "\n Slim <b>Fit</b> Tee ",
                "A <!-- x --> &lt; B < C",
                "Tee&#x1F455;",
            ]
        ),
        *parts,
    )


def _make_assets(rng):
    for fetch_id in range(150):
        url = rng.choice(["a.jpg", "b.jpg?x=1&y=2", "c.jpg", ""])
        status = rng.choice(
            [404, 206, None] if url == "c.jpg" else [200, 200, 500, None]
        )
        yield fetch_id, rng.randrange(9), url, _random_timestamp(
            rng
        ), status, rng.choice(IMAGE_CONTENTS)


def _make_core_fields(rng):
    url = rng.choice(URLS)
    product_id = (
        md5(url) if rng.random() < 0.9 else rng.choice(["", "sku-1", md5(url).upper()])
    )
    return product_id, url, *map(rng.choice, [TEXTS, PRICES, RATINGS, TEXTS, TEXTS])


def _make_bronze_products(rng):
    for record_id in range(90):
        entries = [
            {"attr_key": rng.choice(ATTRIBUTE_KEYS), "attr_value": rng.choice(TEXTS)}
            for _ in range(rng.randrange(7))
        ]
        details = rng.choice([entries, entries, [None, *entries], None])
        saved_at = _random_timestamp(rng)
        category = rng.choice([*CATEGORIES, "retired", "retired", ""])
        yield record_id, saved_at, category, *_make_core_fields(rng), details


def _make_bronze_files(rng):
    core_header = "id,url,title,price,rating,brand,color"
    type_samples = [
        "1",
        "+007",
        "2147483648",
        "-9223372036854775809",
        ".5",
        "1.e-3",
        "TRUE",
        "false",
        " 1",
        "1e",
        "",
    ]
    contents = {
        "a/unreadable_bronze.csv": None,
        "a/empty_bronze.csv": "",
        "a/blank_bronze.csv": "\r\n\n",
        "a/007_bronze.csv": core_header,
        "a/retired_bronze.csv": "url,id\r\na,b\r\n",
        "a/wide_bronze.csv": core_header + "s\r\na,b\r\n",
        "a/trail_jackets.csv": core_header + "\r\na,b\r\n",
        "a/long_trail_jackets_bronze.csv": core_header + "\r\na,b\r\n",
        "_bronze.csv": f'\n"id"{core_header[2:]},\n\n""\n,\n \n"a"b,c"d,"e""",,,,,\r\n\r\nx,"never closed\r\n,',
        "b/typed_bronze.csv": ",".join([core_header, *"abcdefghijk"])
        + "\n,,,,,,,"
        + ",".join(type_samples)
        + "\n,,,,,,,2,,3,4,5",
    }
    for host_index in range(10):
        attribute_names = rng.choice(
            [
                ["origin", "fabric_type"],
                ["fabric_type", "origin"],
                ["origin", "", "origin"],
                [],
            ]
        )
        buffer = io.StringIO()
        writer = csv.writer(buffer)
        writer.writerow(core_header.split(",") + attribute_names)
        for _ in range(rng.randrange(4, 16)):
            writer.writerow(
                [
                    *_make_core_fields(rng),
                    *rng.choices(
                        TEXTS,
                        k=rng.choice(
                            [len(attribute_names), len(attribute_names), 1, 4]
                        ),
                    ),
                ]
            )
        contents[f"box-{host_index}/{rng.choice(CATEGORIES[:3])}_bronze.csv"] = (
            buffer.getvalue() + rng.choice(["", "cut,off"])
        )
    return [
        (path, make_timestamp(rng.randrange(3)), content)
        for path, content in contents.items()
    ]


def _make_sidecar_files(rng, count, contents):
    ids = [*map(md5, URLS), "orphan", "sku-1"]
    return [
        (
            f"node-{index}/file",
            rng.choice(ids),
            _random_timestamp(rng),
            rng.choice(contents),
        )
        for index in range(count)
    ]


def _make_other_site_pages():
    links = '<a href="/a?b&amp;c">a</a><a>b</a><a href="">c</a><nav><A HREF=/d/>d</A></nav><!-- <a href="/e"> -->'
    return [
        None,
        "<title></title><h1>Outside</h1>",
        f"<title> A &amp; B </title><nav>{links}</nav><a href=/f><article><p><h1>Never <b>closed",
        "<script>'<title>x</title>'</script></nav><nav></nav><a href=/g><article></article><h1>After</h1>",
    ]
