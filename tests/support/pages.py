"""Builders for the HTML pages and product identifiers of a synthetic shop."""

import hashlib
from html import escape

ORIGIN = "https://shop.example.com"
HARD_ERROR_PAGE = "<h1>Sorry! Something went wrong</h1>"
SOFT_ERROR_MARKUP = "<p>We're sorry</p>"


def md5(value):
    return hashlib.md5(value.encode() if isinstance(value, str) else value).hexdigest()


def make_product_path(code):
    return f"/item/dp/{code}"


def make_product_url(code):
    return ORIGIN + make_product_path(code)


def make_product_id(code):
    return md5(make_product_url(code))


def make_listing_page(hrefs, has_next=True):
    attributes = ["" if href is None else f' href="{escape(href)}"' for href in hrefs]
    anchors = "".join(
        f'<div><a class="s-no-outline a-link-normal"{href}><img alt=""></a></div>'
        for href in attributes
    )
    return f'<body>{anchors}<a class="s-pagination-next{"" if has_next else " s-pagination-disabled"}">Next</a></body>'


def make_price_markup(whole, fraction=None, symbol="$"):
    parts = {"symbol": symbol, "whole": whole, "fraction": fraction}
    return "".join(
        f'<span class="a-price-{name}">{text}</span>'
        for name, text in parts.items()
        if text is not None
    )


def make_detail_markup(label, value):
    text_by_side = {"left": label, "right": value}
    cells = [
        f'<div class="a-col-{side}"><span class="a-color-base">{text}</span></div>'
        for side, text in text_by_side.items()
        if text is not None
    ]
    return f'<div class="product-facts-detail">{"".join(cells)}</div>'


def make_bullet_list(*bullets):
    return (
        "<ul>"
        + "".join(
            f'<li><span class="a-list-item">{bullet}</span>' for bullet in bullets
        )
        + "</ul>"
    )


def make_product_page(title, *parts):
    return f'<html><body><span id="productTitle">{title}</span>{"".join(parts)}</body></html>'
