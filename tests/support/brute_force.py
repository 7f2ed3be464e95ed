"""Pure-Python reference implementations of the jobs that cannot be expressed in SQL.

Each method named after a job produces that job's expected rows by brute force.
"""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from functools import cache, cached_property
from itertools import combinations, groupby
from operator import attrgetter as by
from types import SimpleNamespace

from tests.support import dom
from tests.support.page_model import (
    detect_interstitial,
    fill_missing,
    normalize_product_url,
    parse_listing_page,
    parse_product_page,
    classify_page_status,
)
from tests.support.pages import md5
from tests.support.tables import SCHEMAS, read_rows

PRODUCT_FIELDS = ["title", "price", "rating", "brand", "color"]
CORE_FIELDS = ["id", "url", *PRODUCT_FIELDS]
OUTCOMES = [
    "unreachable",
    "not_product",
    "already_seen",
    "page_missing",
    "error_page",
    "no_title",
    "over_cap",
    "saved",
]
WALK = by("run_id", "category")
PRODUCT = by("category", "id")
POSITION = by("page_no", "link_pos")
CAPTURE = by("run_id", "url", "attempt")
CAPTURE_TIME = by("fetched_at", "run_id", "attempt")


def extend(row, **fields):
    return SimpleNamespace(**{**vars(row), **fields})


def group_rows(rows, key, order=None):
    groups = defaultdict(list)
    for row in sorted(rows, key=order) if order else rows:
        groups[key(row)].append(row)
    return dict(groups)


def get_last_per_key(rows, key, order=None):
    return {
        group_key: group[-1]
        for group_key, group in group_rows(rows, key, order).items()
    }


def none_if_missing(text):
    return None if text in ("", "N/A") else text


def extract_item_code(url):
    return re.split("[/?#]", url.partition("/dp/")[2])[0] or None


def cast_fields(title, price, rating, brand, color):
    amount = currency = None
    match = re.fullmatch(
        r"(\d+|\d{1,3}(?:,\d{3})+)(\.\d{0,2})? (\S+)", price or "", re.ASCII
    )
    if match and int(match[1].replace(",", "")) < 10**10:
        amount = Decimal(match[1].replace(",", "") + (match[2] or ""))
        currency = match[3]
    stars = (
        Decimal(rating) if re.fullmatch(r"\d(\.\d)?", rating or "", re.ASCII) else None
    )
    title, brand, color = (
        None if text == "N/A" else text for text in (title, brand, color)
    )
    return title, amount, currency, stars, brand, color


def parse_csv(text):
    """Parse CSV text character by character. Unlike in the csv module, a lone carriage return does not end a record."""
    records, fields, state = [], [""], "line start"
    for char in re.findall(r"(?s)\r\n|.", text):
        if char == '"' and state != "plain":
            fields[-1] += char * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif state == "quoted":
            fields[-1] += char
        elif char == ",":
            fields, state = [*fields, ""], "field start"
        elif char.endswith("\n"):
            records += [fields] * (state != "line start")
            fields, state = [""], "line start"
        else:
            fields[-1] += char
            state = "plain"
    return records + [fields] * (state != "line start")


def detect_image_format(image):
    signatures = {
        "empty": rb"\Z",
        "jpeg": rb"\xff\xd8\xff",
        "png": rb"\x89PNG\r\n\x1a\n",
        "gif": rb"GIF8[79]a",
        "webp": rb"RIFF....WEBP",
    }
    return next(
        (
            name
            for name, signature in signatures.items()
            if re.match(signature, image, re.DOTALL)
        ),
        "other",
    )


def infer_narrowest_type(values):
    def make_integer_predicate(bits):
        return lambda text: re.fullmatch("[+-]?[0-9]+", text) and -(
            2 ** (bits - 1)
        ) <= int(text) < 2 ** (bits - 1)

    predicates = {
        "int": make_integer_predicate(32),
        "bigint": make_integer_predicate(64),
        "double": re.compile(
            r"[+-]?(?=\.?[0-9])[0-9]*\.?[0-9]*([eE][+-]?[0-9]+)?"
        ).fullmatch,
        "boolean": lambda text: text.lower() in ("true", "false"),
    }
    return next(
        (
            data_type
            for data_type, predicate in predicates.items()
            if values and all(map(predicate, values))
        ),
        "string",
    )


class Tables:
    def __init__(self, folder):
        self.raw = {name: read_rows(folder, name) for name in SCHEMAS}
        self.categories = {row.category: row for row in self.raw["categories"]}
        self.bronze = list(
            get_last_per_key(self.raw["bronze_products"], by("record_id")).values()
        )
        self.saved = get_last_per_key(self.bronze, PRODUCT, by("saved_at", "record_id"))


class Listings(Tables):
    @cached_property
    def listings(self):
        distinct = get_last_per_key(
            self.raw["listing_pages"], by("run_id", "category", "page_no")
        )
        pages = {
            key: extend(page, **vars(parse_listing_page(page.html)), reachable=False)
            for key, page in distinct.items()
        }
        for page in [page for page in pages.values() if page.page_no == 1]:
            while page:
                page.reachable = True
                page = (
                    page.hrefs
                    and page.has_next
                    and pages.get((*WALK(page), page.page_no + 1))
                )
        return [pages[key] for key in sorted(pages)]

    @cached_property
    def anchors(self):
        return [
            extend(
                page,
                link_pos=position,
                href=href,
                url=(url := normalize_product_url(href)),
                id=url and md5(url),
            )
            for page in self.listings
            for position, href in enumerate(page.hrefs)
        ]

    @cached_property
    def links(self):
        return [anchor for anchor in self.anchors if anchor.url]

    @cached_property
    def walks(self):
        reachable_links = group_rows(
            [link for link in self.links if link.reachable],
            by("run_id", "category", "id"),
        )
        return group_rows(
            [
                extend(group[0], n_links=len(group))
                for group in reachable_links.values()
            ],
            WALK,
        )

    @cached_property
    def new_links(self):
        return [
            extend(link, queue_pos=position)
            for (_, category), links in self.walks.items()
            if category in self.categories
            for position, link in enumerate(
                [link for link in links if PRODUCT(link) not in self.saved], 1
            )
        ]

    def listing_links(self):
        return [
            (*WALK(anchor), *POSITION(anchor), anchor.href) for anchor in self.anchors
        ]

    def reachable_pages(self):
        return [
            (*WALK(p), p.page_no, bool(p.hrefs), p.has_next, p.reachable)
            for p in self.listings
        ]

    def walk_endings(self):
        for crawl_key, pages in group_rows(self.listings, WALK).items():
            reachable = [page for page in pages if page.reachable]
            fetch_times = sorted(page.fetched_at for page in reachable)
            duration = (
                (fetch_times[-1] - fetch_times[0]) // timedelta(microseconds=1)
                if fetch_times
                else None
            )
            stop_reasons = [
                "last_page" if page.hrefs else "no_items"
                for page in reachable
                if not (page.hrefs and page.has_next)
            ]
            yield *crawl_key, len(reachable), len(pages) - len(reachable), duration, [
                *stop_reasons,
                "page_missing",
            ][0]

    def product_links(self):
        return [
            (*WALK(link), *POSITION(link), link.url, link.id) for link in self.links
        ]

    def new_product_links(self):
        return [
            (
                *WALK(link),
                link.id,
                link.url,
                *POSITION(link),
                link.n_links,
                link.queue_pos,
            )
            for link in self.new_links
        ]

    def stream_new_links(self):
        return {
            (*PRODUCT(link), link.url)
            for link in self.links
            if link.category in self.categories and PRODUCT(link) not in self.saved
        }

    def listing_rank_changes(self):
        last_seen = {}
        for links in self.walks.values():
            for rank, link in enumerate(links, 1):
                prev_run_id, prev_rank = last_seen.get(PRODUCT(link), (None, None))
                last_seen[PRODUCT(link)] = link.run_id, rank
                yield *WALK(
                    link
                ), link.id, rank, prev_run_id, prev_rank, prev_rank and prev_rank - rank

    def collapsed_urls(self):
        intact_codes = {
            extract_item_code(link.href) for link in self.links if "/dp/" in link.url
        }
        for url, links in group_rows(
            [link for link in self.links if "/dp/" not in link.url], by("url")
        ).items():
            codes = {extract_item_code(link.href) for link in links} - {None}
            yield url, md5(url), len(links), len(
                {link.category for link in links}
            ), len(codes), len(codes - intact_codes)

    def item_aliases(self):
        urls = {row.url for row in self.links + self.bronze}
        for code, aliases in group_rows(
            urls, extract_item_code, lambda url: (len(url), url)
        ).items():
            if code and len(aliases) > 1:
                yield from [
                    (url, md5(url), code, len(aliases), md5(aliases[0]))
                    for url in aliases
                ]

    def category_overlap(self):
        ids = {
            category: {link.id for link in links}
            for category, links in group_rows(self.links, by("category")).items()
        }
        for a, b in combinations(sorted(ids), 2):
            if n_shared := len(ids[a] & ids[b]):
                yield a, b, len(ids[a]), len(ids[b]), n_shared, n_shared / len(
                    ids[a] | ids[b]
                )


class Captures(Tables):
    @cached_property
    def captures(self):
        distinct = get_last_per_key(self.raw["product_pages"], CAPTURE).values()
        parsed = [
            extend(
                row,
                status=classify_page_status(row.html),
                id=md5(row.url),
                **vars(parse_product_page(row.html)),
            )
            for row in distinct
        ]
        return [
            extend(
                c,
                usable=c.has_title and c.status != "hard_error",
                about="\n".join(c.bullets),
            )
            for c in parsed
        ]

    @cached_property
    def picks(self):
        return {
            visit: extend(
                next((c for c in attempts[:4] if c.status == "ok"), attempts[:4][-1]),
                n_attempts=len(attempts),
            )
            for visit, attempts in group_rows(
                self.captures, by("run_id", "url"), by("attempt")
            ).items()
        }

    @cached_property
    def records(self):
        valid_assets = [
            a
            for a in self.raw["assets"]
            if a.url and a.status == 200 and a.content is not None
        ]
        downloads = get_last_per_key(
            valid_assets, by("url"), by("fetched_at", "fetch_id")
        )
        records = {}
        for visit, capture in self.picks.items():
            if capture.usable:
                merged = capture.fields | {
                    key: value for _, key, value in capture.pairs
                }
                values = [merged.pop(name) for name in PRODUCT_FIELDS]
                records[visit] = extend(
                    capture,
                    values=values,
                    n_attributes=len(merged),
                    image=downloads.get(capture.image_url),
                )
        return records

    @cached_property
    def observations(self):
        return group_rows(
            [capture for capture in self.captures if capture.usable],
            by("url"),
            CAPTURE_TIME,
        )

    def flag_interstitials(self):
        listings = {
            ("listing", p.run_id, p.category, p.page_no, p.html)
            for p in self.raw["listing_pages"]
        }
        products = {("product", *CAPTURE(p), p.html) for p in self.raw["product_pages"]}
        return [
            (*key, *detect_interstitial(html)) for *key, html in listings | products
        ]

    def pick_attempt(self):
        return [
            (*CAPTURE(c), c.fetched_at, c.status, c.n_attempts, c.usable)
            for c in self.picks.values()
        ]

    def stream_pick_attempt(self):
        return [
            (*CAPTURE(c), c.fetched_at, c.status, c.usable) for c in self.picks.values()
        ]

    def product_fields(self):
        return [(*CAPTURE(c), *c.fields.values()) for c in self.captures]

    def product_details(self):
        return [
            (*CAPTURE(c), position, *pair)
            for c in self.captures
            for position, pair in enumerate(c.pairs)
        ]

    def product_about(self):
        return [
            (*CAPTURE(c), c.found_by, len(c.bullets), c.about) for c in self.captures
        ]

    def product_image_url(self):
        return [(*CAPTURE(c), c.image_url) for c in self.captures]

    def attribute_map(self):
        for visit, record in self.records.items():
            for key, pairs in group_rows(record.pairs, lambda pair: pair[1]).items():
                yield *visit, key, pairs[-1][2], len(pairs), key in PRODUCT_FIELDS

    def assemble_products(self):
        for visit, r in self.records.items():
            yield *visit, r.id, r.fetched_at, *r.values, r.n_attributes, r.about, r.image_url

    def attach_images(self):
        for visit, r in self.records.items():
            download = (
                (r.image.fetch_id, len(r.image.content), md5(r.image.content))
                if r.image
                else (None,) * 3
            )
            yield *visit, r.id, r.image_url, bool(r.image), *download

    def extract_with_selectors(self):
        for row in self.raw["pages"]:
            page = dom.parse(row.html)
            title = page.first_text(lambda e: e.tag == "title")
            heading = page.first_text(
                lambda e: e.tag == "h1"
                and e.is_inside(lambda ancestor: ancestor.tag == "article")
            )
            links = page.all(
                lambda e: e.tag == "a"
                and e.is_inside(lambda ancestor: ancestor.tag == "nav")
            )
            hrefs = filter(None, [link.attributes.get("href") for link in links])
            yield row.page_id, fill_missing(title), fill_missing(heading), len(
                links
            ), "\n".join(hrefs)

    def write_about_texts(self):
        return self._last_writes("about_files", by("about"), by("about"))

    def write_images(self):
        writes = self._last_writes(
            "image_files",
            by("content"),
            lambda record: record.image and record.image.content,
        )
        return [
            (product_id, len(content), md5(content), *provenance)
            for product_id, content, *provenance in writes
        ]

    def _last_writes(self, table, get_file_value, get_record_value):
        writes = [
            ((f.written_at, 0, f.file_path), f.id, get_file_value(f), "file")
            for f in self.raw[table]
        ]
        writes += [
            ((r.fetched_at, 1, r.run_id), r.id, get_record_value(r), "capture")
            for r in self.records.values()
        ]
        sorted_writes = sorted(write for write in writes if write[2] is not None)
        return {
            product_id: (product_id, value, sort_key[0], source)
            for sort_key, product_id, value, source in sorted_writes
        }.values()

    def field_coverage(self):
        for position, name in enumerate([*PRODUCT_FIELDS, "about", "image_url"]):
            missing_by_day = defaultdict(list)
            for r in self.records.values():
                missing_by_day[r.fetched_at.date()].append(
                    none_if_missing([*r.values, r.about, r.image_url][position]) is None
                )
            for day, flags in missing_by_day.items():
                prior_flags = [
                    flag
                    for lag in range(1, 8)
                    for flag in missing_by_day.get(day - timedelta(lag), [])
                ]
                yield day, name, len(flags), sum(flags), sum(flags) / len(flags), (
                    sum(prior_flags) / len(prior_flags) if prior_flags else None
                )

    def stale_bronze_fields(self):
        latest_records = get_last_per_key(self.records.values(), by("id"), CAPTURE_TIME)
        for old in self.saved.values():
            if (new := latest_records.get(old.id)) and new.fetched_at > old.saved_at:
                for name, value in zip(
                    PRODUCT_FIELDS, map(none_if_missing, new.values)
                ):
                    if none_if_missing(getattr(old, name)) != value:
                        yield *PRODUCT(old), name, none_if_missing(
                            getattr(old, name)
                        ), value, old.saved_at, new.fetched_at

    def price_history(self):
        for url, captures in self.observations.items():
            periods = [
                (price, list(group))
                for price, group in groupby(
                    captures, lambda capture: capture.fields["price"]
                )
            ]
            start_times = [group[0].fetched_at for _, group in periods] + [None]
            for index, (price, group) in enumerate(periods):
                yield url, index + 1, price, start_times[index], start_times[
                    index + 1
                ], len(group)

    def misread_prices(self):
        for visit, r in self.records.items():
            whole, fraction, symbol = r.price_pieces
            if symbol and re.fullmatch(
                r"\d+([.,]\d\d\d)*[.,]?/\d?\d?", f"{whole}/{fraction or ''}", re.ASCII
            ):
                displayed_price = Decimal(
                    f"{re.sub('[.,]', '', whole)}.{fraction or 0}"
                )
                parsed_price = cast_fields(**r.fields)[1]
                if displayed_price != parsed_price:
                    yield *visit, r.id, r.fields["price"], (
                        "unreadable" if parsed_price is None else "lost_point"
                    ), displayed_price, symbol

    def stream_latest_products(self):
        for url, captures in self.observations.items():
            yield url, md5(url), captures[-1].fetched_at, *captures[
                -1
            ].fields.values(), captures[0].fetched_at

    def stream_image_matches(self):
        responses = group_rows(
            get_last_per_key(self.raw["assets"], by("fetch_id")).values(),
            by("run_id", "url"),
        )
        for c in self.captures:
            is_eligible = c.image_url and c.status != "hard_error"
            for response in (
                responses.get((c.run_id, c.image_url), []) if is_eligible else []
            ):
                delay = (response.fetched_at - c.fetched_at) // timedelta(
                    microseconds=1
                )
                if 0 <= delay <= 60_000_000:
                    yield *CAPTURE(
                        c
                    ), response.fetch_id, c.image_url, response.status, delay


class Archive(Tables):
    @cached_property
    def files(self):
        valid_files = {}
        for file in self.raw["bronze_files"]:
            header, *rows = parse_csv(file.content or "") or [[]]
            if file.file_path.endswith("_bronze.csv") and header[:7] == CORE_FIELDS:
                category = file.file_path.rpartition("/")[2].removesuffix("_bronze.csv")
                valid_files[file.file_path] = extend(
                    file, category=category, header=header, lines=rows
                )
        return valid_files

    @cached_property
    def csv_records(self):
        records = []
        for file in sorted(self.files.values(), key=by("modified_at", "file_path")):
            for row_number, cells in enumerate(file.lines, 1):
                core = [cell or None for cell in (cells + [""] * 7)[:7]]
                is_ragged = len(cells) != len(file.header)
                attributes = {} if is_ragged else dict(zip(file.header[7:], cells[7:]))
                record = extend(
                    file,
                    key=(file.file_path, row_number),
                    cells=cells,
                    core=core,
                    id=core[0],
                    ragged=is_ragged,
                )
                records.append(
                    extend(
                        record,
                        details={
                            name: value for name, value in attributes.items() if value
                        },
                    )
                )
        return records

    def read_bronze_csv(self):
        return [
            (*r.key, r.category, *r.core, len(r.cells), r.ragged)
            for r in self.csv_records
        ]

    def infer_bronze_types(self):
        for path, file in self.files.items():
            for position, name in enumerate(file.header):
                values = [
                    cells[position]
                    for cells in file.lines
                    if len(cells) > position and cells[position]
                ]
                yield path, position, name, len(values), infer_narrowest_type(values)

    def silver_with_inferred_types(self):
        records = [
            record for record in self.csv_records if record.category == "trail_jackets"
        ]
        attribute_names = sorted(
            {name for record in records for name in record.details}
        )
        parsers = {
            "int": int,
            "bigint": int,
            "double": float,
            "boolean": lambda text: text.lower() == "true",
        }
        columns = []
        for column in zip(
            *(
                [*record.core, *map(record.details.get, attribute_names)]
                for record in records
            )
        ):
            parse = parsers.get(infer_narrowest_type(list(filter(None, column))), str)
            columns.append([text and parse(text) for text in column])
        unmapped_cells = [
            tuple(
                cell
                for index, cell in enumerate(r.cells[7:], 7)
                if cell and (r.ragged or r.header[index] in r.header[index + 1 :])
            )
            for r in records
        ]
        return zip(*columns, map(by("ragged"), records), unmapped_cells)

    def bronze_schema_drift(self):
        header_counts = Counter(
            (file.category, *file.header) for file in self.files.values()
        )
        for path in {file.file_path for file in self.raw["bronze_files"]} - set(
            self.files
        ):
            yield path, False, *[None] * 7
        for path, file in self.files.items():
            width_diffs, n_same_header = [
                len(cells) - len(file.header) for cells in file.lines
            ], header_counts[file.category, *file.header]
            is_most_common = all(
                count <= n_same_header
                for header, count in header_counts.items()
                if header[0] == file.category
            )
            n_short = sum(n < 0 for n in width_diffs)
            n_long = sum(n > 0 for n in width_diffs)
            yield path, True, file.category, len(file.header), len(
                width_diffs
            ), n_short, n_long, n_same_header, is_most_common

    def read_seen_ids(self):
        csv_by_product = group_rows(
            [record for record in self.csv_records if record.id], PRODUCT
        )
        for product_key in {*csv_by_product, *self.saved}:
            if product_key[0] in self.categories:
                yield *product_key, product_key in self.saved, len(
                    {record.file_path for record in csv_by_product.get(product_key, [])}
                )

    def union_categories(self):
        selected_attributes = [
            "fabric_type",
            "care_instructions",
            "origin",
            "closure_type",
            "collar_style",
            "rise_style",
        ]
        for r in self.csv_records:
            yield *r.key, r.category, r.id, r.core[2], r.ragged, *map(
                r.details.get, selected_attributes
            ), len(r.details)

    def import_bronze_csv(self):
        seen_keys = set()
        for r in self.csv_records:
            outcome = "rejected"
            if len(r.cells) >= 7 and r.core[1] and r.id == md5(r.core[1]):
                outcome = (
                    "known"
                    if PRODUCT(r) in self.saved
                    else "duplicate" if PRODUCT(r) in seen_keys else "inserted"
                )
                seen_keys.add(PRODUCT(r))
            yield *r.key, *PRODUCT(r), outcome

    def bronze_to_silver(self):
        return [
            (r.category, *r.core[:2], *cast_fields(*r.core[2:]))
            for r in self.csv_records
        ]

    def refresh_silver_category(self):
        unchanged_rows = [
            (*by("category", *CORE_FIELDS)(r), "table")
            for r in self.bronze
            if r.category != "trail_jackets"
        ]
        return unchanged_rows + [
            (r.category, *r.core, "csv")
            for r in self.csv_records
            if r.category == "trail_jackets"
        ]

    def stream_bronze_to_silver(self):
        latest_records = get_last_per_key(
            [
                record
                for record in self.csv_records
                if record.id and len(record.cells) >= 7
            ],
            PRODUCT,
        )
        return [
            (r.category, *r.core[:2], *cast_fields(*r.core[2:]), r.file_path)
            for r in latest_records.values()
        ]


class BruteForce(Listings, Captures, Archive):
    @cached_property
    def caps(self):
        overrides = {
            run.run_id: run.max_per_category or "" for run in self.raw["crawl_runs"]
        }
        valid_overrides = {
            run_id: int(text)
            for run_id, text in overrides.items()
            if re.fullmatch(" *[+-]?[0-9]{1,9} *", text)
        }
        return defaultdict(lambda: 20, valid_overrides)

    def saves(self, capped, resuming):
        saved_counts, saved_keys = Counter(), set()
        for link in self.new_links:
            record = self.records.get((link.run_id, link.url))
            cap_reached = capped and saved_counts[WALK(link)] >= self.caps[link.run_id]
            if (
                record
                and not cap_reached
                and not (resuming and PRODUCT(link) in saved_keys)
            ):
                saved_counts[WALK(link)] += 1
                saved_keys.add(PRODUCT(link))
                yield link, record

    def build_catalog(self):
        for link, r in self.saves(capped=True, resuming=False):
            yield *WALK(link), link.id, link.url, *POSITION(
                link
            ), *r.values, r.n_attributes, r.about, r.image_url, bool(r.image)

    def resume_catalog_runs(self):
        return [
            (*PRODUCT(link), link.run_id, link.url, *POSITION(link), *r.values)
            for link, r in self.saves(capped=True, resuming=True)
        ]

    def backfill_catalog(self):
        for link, r in self.saves(capped=False, resuming=True):
            extra_fields = r.n_attributes, r.about, r.image_url, bool(r.image)
            yield *PRODUCT(
                link
            ), link.run_id, link.url, r.fetched_at, *r.values, *extra_fields

    def captures_to_catalog(self):
        records = [
            (
                (r.saved_at, 0, r.record_id),
                extend(r, values=by(*PRODUCT_FIELDS)(r), run_id=None),
            )
            for r in self.bronze
        ]
        texts = [
            ((f.written_at, 0, f.file_path), f.id, f.about)
            for f in self.raw["about_files"]
        ]
        images = [
            ((f.written_at, 0, f.file_path), f.id, f.content)
            for f in self.raw["image_files"]
        ]
        for link, r in self.saves(capped=True, resuming=False):
            sort_key = r.fetched_at, 1, r.run_id
            records.append((sort_key, extend(r, category=link.category)))
            texts.append((sort_key, r.id, r.about))
            images.append((sort_key, r.id, r.image and r.image.content))
        texts, images = (
            {row[1]: row[2] for row in sorted(w for w in writes if w[2] is not None)}
            for writes in (texts, images)
        )
        configured = [
            record
            for _, record in sorted(records, key=lambda pair: pair[0])
            if record.category in self.categories
        ]
        for product_id, (*older_versions, r) in group_rows(
            configured, by("id")
        ).items():
            categories = {
                (self.categories[version.category].category_pos, version.category)
                for version in (*older_versions, r)
            }
            image = images.get(product_id)
            digest, detected_format = (
                (None, None)
                if image is None
                else (md5(image), detect_image_format(image))
            )
            yield product_id, r.url, *cast_fields(*r.values), len(categories), min(
                categories
            )[1], texts.get(product_id), digest, r.run_id, detected_format

    def append_bronze_csv(self):
        records = [
            (
                r.category,
                by(*CORE_FIELDS)(r),
                {
                    entry["attr_key"]: entry["attr_value"]
                    for entry in r.details or ()
                    if entry
                },
            )
            for r in sorted(self.bronze, key=by("saved_at", "record_id"))
        ]
        for link, r in self.saves(capped=False, resuming=True):
            records.append(
                (
                    link.category,
                    (link.id, link.url, *r.values),
                    {
                        key: value
                        for _, key, value in r.pairs
                        if key not in PRODUCT_FIELDS
                    },
                )
            )
        for category, rows in group_rows(records, lambda record: record[0]).items():
            keys = {key for _, _, details in rows for key in details} - {None}
            for row_number, (_, core, details) in enumerate(
                rows if re.fullmatch("[^._/:][^/:]*", category) else (), 1
            ):
                n_details = sum(bool(details.get(key)) for key in keys)
                yield f"{category}_bronze.csv", row_number, category, *(
                    cell or None for cell in core
                ), 7 + len(keys), n_details

    def repair_product_ids(self):
        url_by_id = {
            md5(row.url): row.url for row in self.bronze + self.raw["product_pages"]
        }
        for r in self.bronze:
            if r.id == md5(r.url):
                yield r.record_id, r.category, r.id, r.url, "sound", None
            elif r.id in url_by_id:
                yield r.record_id, r.category, r.id, url_by_id[
                    r.id
                ], "url_restored", r.url
            elif r.url.startswith(("http://", "https://")) and not re.fullmatch(
                "[0-9a-f]{32}", r.id
            ):
                yield r.record_id, r.category, md5(r.url), r.url, "id_restored", r.id
            else:
                yield r.record_id, r.category, r.id, r.url, "unresolved", None

    def ingest_incremental(self):
        registered_run_ids = {run.run_id for run in self.raw["crawl_runs"]}
        candidates = [
            extend(link, values=r.values)
            for link, r in self.saves(capped=False, resuming=False)
            if link.run_id in registered_run_ids
        ]
        return [
            (*product_key, group[0].url, group[0].run_id, *group[0].values)
            for product_key, group in group_rows(candidates, PRODUCT).items()
        ]

    def link_outcomes(self):
        saved_keys = {
            (*WALK(link), link.id)
            for link, _ in self.saves(capped=True, resuming=False)
        }
        configured = [
            anchor for anchor in self.anchors if anchor.category in self.categories
        ]
        link_groups = group_rows(
            configured,
            lambda a: (*WALK(a), a.id or (a.href,)),
            lambda a: not a.reachable,
        )
        for link, *_ in link_groups.values():
            capture = self.picks.get((link.run_id, link.url))
            conditions = [
                not link.reachable,
                not link.id,
                PRODUCT(link) in self.saved,
                not capture,
                capture and capture.status == "hard_error",
                capture and not capture.usable,
                (*WALK(link), link.id) not in saved_keys,
                True,
            ]
            yield *WALK(link), *POSITION(link), link.id, OUTCOMES[
                conditions.index(True)
            ]

    def run_summary(self):
        outcomes = Counter((row[1], row[-1]) for row in self.link_outcomes())
        for name, category in self.categories.items():
            counts = [outcomes[name, outcome] for outcome in OUTCOMES]
            run_ids = {page.run_id for page in self.listings if page.category == name}
            yield name, category.category_pos, len(run_ids), sum(counts), *counts

    def refetch_queue(self):
        selected_by_url = group_rows(self.picks.values(), by("url"), by("run_id"))
        captures_by_url = group_rows(self.captures, by("url"))
        for url, links in group_rows(self.new_links, by("url")).items():
            selected_captures, fetch_times = selected_by_url.get(url, []), [
                capture.fetched_at for capture in captures_by_url.get(url, [])
            ]
            if not any(capture.usable for capture in selected_captures):
                latest_is_error = (
                    selected_captures and selected_captures[-1].status == "hard_error"
                )
                reason = (
                    "page_missing"
                    if not selected_captures
                    else "error_page" if latest_is_error else "no_title"
                )
                run_ids, categories = map(set, zip(*map(WALK, links)))
                yield url, md5(url), len(run_ids), len(categories), len(
                    fetch_times
                ), max(fetch_times, default=None), reason

    def listing_prices_as_of(self):
        for link in self.links:
            observed_prices = [
                (c.fields["price"], c.fetched_at)
                for c in self.observations.get(link.url, [])
            ]
            prior_prices = [
                (price, observed_at)
                for price, observed_at in observed_prices
                if price is not None and observed_at <= link.fetched_at
            ]
            yield *WALK(link), *POSITION(link), link.url, link.fetched_at, *[
                (None, None),
                *prior_prices,
            ][-1]

    def upsert_silver(self):
        silver = {
            product_key: (
                r.url,
                *cast_fields(*by(*PRODUCT_FIELDS)(r)),
                r.saved_at,
                "kept",
            )
            for product_key, r in self.saved.items()
        }
        source_records = [
            extend(record, category=link.category)
            for link in self.links
            if (record := self.records.get((link.run_id, link.url)))
        ]
        for product_key, r in get_last_per_key(
            source_records, PRODUCT, CAPTURE_TIME
        ).items():
            if (
                product_key not in self.saved
                or r.fetched_at > self.saved[product_key].saved_at
            ):
                silver[product_key] = (
                    r.url,
                    *cast_fields(*r.values),
                    r.fetched_at,
                    "updated" if product_key in self.saved else "inserted",
                )
        return [(*product_key, *row) for product_key, row in silver.items()]

    def product_families(self):
        url_by_id = {
            record.id: record.url
            for record in self.bronze
            if record.id == md5(record.url)
        }
        linked_groups = [
            ids
            for code, ids in group_rows(
                url_by_id, lambda product_id: extract_item_code(url_by_id[product_id])
            ).items()
            if code
        ]
        for content, files in group_rows(
            self.raw["image_files"], by("content")
        ).items():
            product_ids = {file.id for file in files}
            if content and len(product_ids) <= 10:
                linked_groups.append(product_ids & url_by_id.keys())
        families = {product_id: {product_id} for product_id in url_by_id}
        for group in linked_groups:
            merged = set().union(*(families[product_id] for product_id in group))
            families.update(dict.fromkeys(merged, merged))
        return [
            (product_id, min(family), len(family))
            for product_id, family in families.items()
        ]


@cache
def brute_force(folder):
    return BruteForce(folder)
