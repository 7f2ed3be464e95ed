"""Reference page parser that extracts expected values from a DOM tree."""

import json
import re
import string
from functools import cache
from types import SimpleNamespace
from urllib.parse import urljoin

from tests.support import dom
from tests.support.pages import ORIGIN

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def classify_page_status(html):
    lowercase_html = (html or "").translate(_ASCII_LOWER)
    if re.search(r"error/500_503\.png|sorry! something went wrong", lowercase_html):
        return "hard_error"
    return "soft_error" if "we're sorry" in lowercase_html else "ok"


def normalize_product_url(href):
    try:
        return (
            urljoin(ORIGIN, href.partition("/ref")[0])
            if "/dp/" in (href or "")
            else None
        )
    except ValueError:
        return None


def fill_missing(text):
    return "N/A" if text is None else text


@cache
def parse_listing_page(html):
    anchors = dom.parse(html).all(lambda e: e.tag == "a")
    return SimpleNamespace(
        hrefs=[
            a.attributes.get("href")
            for a in anchors
            if {"a-link-normal", "s-no-outline"} <= set(a.classes)
        ],
        has_next=any(
            "s-pagination-next" in a.classes
            and "s-pagination-disabled" not in a.classes
            for a in anchors
        ),
    )


@cache
def parse_product_page(html):
    page = dom.parse(html)
    title = page.first_text(lambda e: e.id == "productTitle")
    whole, fraction, symbol = (
        page.first_text(_match_class(f"a-price-{part}"))
        for part in ("whole", "fraction", "symbol")
    )
    byline = page.first_text(lambda e: e.id == "bylineInfo")
    for boilerplate in ("Visit the", "Store", "Brand:"):
        byline = byline and byline.replace(boilerplate, "")
    color = page.first_text(
        lambda e: _match_class("selection", "span")(e)
        or e.id == "inline-twister-expanded-dimension-text-color_name"
    )
    strategy, bullets = _extract_about_section(page)
    return SimpleNamespace(
        has_title=title is not None,
        fields={
            "title": fill_missing(title),
            "price": (
                None if None in (whole, symbol) else f"{whole}{fraction or ''} {symbol}"
            ),
            "rating": (
                page.first_text(_match_class("a-icon-alt", "span")) or "N/A"
            ).split()[0],
            "brand": fill_missing(byline).strip(),
            "color": fill_missing(color),
        },
        price_pieces=(whole, fraction, symbol),
        pairs=list(_extract_detail_pairs(page)),
        found_by=strategy,
        bullets=bullets,
        image_url=_extract_image_url(page),
    )


def detect_interstitial(html):
    page = dom.parse(html)
    path_matches = [page]
    for tag, nth in re.findall(
        r"/(\w+)(?:\[(\d)\])?",
        "/html/body/div/div[1]/div[3]/div/div/form/div/div/span/span/button",
    ):
        child_slice = slice(int(nth) - 1, int(nth)) if nth else slice(None)
        path_matches = [
            child
            for element in path_matches
            for child in element.child_elements(tag)[child_slice]
        ]
    labels = [
        label.translate(_ASCII_LOWER)
        for button in page.all(
            lambda e: e.tag == "button"
            and "a-button-text" in e.attributes.get("class", "")
        )
        for label in (
            re.sub(r"[ \t\r\n]+", " ", button.text(str)),
            button.attributes.get("alt", ""),
        )
    ]
    has_label_match = any("continue shopping" in label for label in labels)
    return bool(path_matches), has_label_match, bool(path_matches) or has_label_match


def _match_class(class_name, tag=None):
    return lambda element: class_name in element.classes and tag in (None, element.tag)


def _extract_detail_pairs(page):
    def match_cell(side):
        return lambda e: _match_class("a-color-base", "span")(e) and e.is_inside(
            _match_class(f"a-col-{side}")
        )

    for row in page.all(_match_class("product-facts-detail")):
        label = row.first_text(match_cell("left"))
        value = row.first_text(match_cell("right"))
        if None not in (label, value):
            yield label, re.sub("[ -]", "_", label.rstrip(":").lower()), value


def _extract_about_section(page):
    strategies = {
        "heading": lambda e: any(
            s.tag == "h3" and "About this item" in s.text(str)
            for s in e.elder_siblings()
        ),
        "fallback": lambda e: e.is_inside(
            lambda ancestor: ancestor.id == "feature-bullets"
        ),
    }
    for strategy, predicate in strategies.items():
        for bullet_list in filter(predicate, page.all(lambda e: e.tag == "ul")):
            return strategy, list(
                filter(
                    None,
                    map(
                        dom.Element.text,
                        bullet_list.all(_match_class("a-list-item", "span")),
                    ),
                )
            )
    return "none", []


def _extract_image_url(page):
    attributes = (
        page.first(lambda e: e.id in ("landingImage", "imgTag")) or dom.Element()
    ).attributes
    try:
        sizes_by_url = json.loads(attributes.get("data-a-dynamic-image", ""))
    except ValueError:
        sizes_by_url = None
    explicit_urls = filter(None, map(attributes.get, ["data-old-hires", "src"]))
    return [
        *explicit_urls,
        *(sizes_by_url if isinstance(sizes_by_url, dict) else []),
        attributes.get("src"),
    ][0]
