"""Page field extraction: each field pairs an HTML extractor with a Spark post-processing expression."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

from shelfwright.functions.details import normalize_attribute_key, make_detail
from shelfwright.functions.numbers import amount_from_parts
from shelfwright.functions.picks import (
    UNSTRIPPED_TEXT,
    Extractor,
    attribute,
    extract_all,
    exists,
    first,
    first_json_key,
    extract_struct,
)
from shelfwright.functions.status import contains_ignore_case
from shelfwright.functions.text import NOT_AVAILABLE, first_word, null_if_empty, strip
from shelfwright.operators.parsing import parse_pages
from shelfwright.settings import DEFAULTS, Settings

# Boilerplate around the brand name in the byline, in removal order.
_BYLINE_BOILERPLATE = ("Visit the", "Store", "Brand:")

# CSS class substring and label of the button on the shop's interstitial page.
_INTERSTITIAL_CLASS = "a-button-text"
_INTERSTITIAL_LABEL = "continue shopping"


class Field(NamedTuple):
    """An HTML extractor and the Spark expression that converts its raw output to the field's value."""

    pick: Extractor
    finish: Callable[[Column], Column] = lambda raw: raw


def extract(pages: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Replace the `html` column with one column per field, in a single parse pass."""
    parsed = parse_pages(pages, **{name: field.pick for name, field in fields.items()})
    return parsed.withColumns(
        {name: field.finish(col(name)) for name, field in fields.items()}
    )


def product_page_fields(settings: Settings = DEFAULTS) -> dict[str, Field]:
    """Return all product page field definitions, keyed by name."""
    selectors = settings.selectors
    price = extract_struct(
        whole=first(selectors.price_whole),
        fraction=first(selectors.price_fraction),
        symbol=first(selectors.price_symbol),
    )
    detail_pairs = extract_all(
        selectors.detail_row,
        extract_struct(
            label=first(selectors.detail_label), value=first(selectors.detail_value)
        ),
    )
    bullets = extract_all(selectors.about_bullet)
    about_lists = extract_struct(
        heading=first(selectors.about_list, bullets),
        fallback=first(selectors.about_fallback_list, bullets),
    )
    image = extract_struct(
        large=attribute("data-old-hires"),
        shown=attribute("src"),
        listed=first_json_key("data-a-dynamic-image", unless=("data-old-hires", "src")),
    )
    return {
        "has_title": Field(exists(selectors.title)),
        "title": Field(first(selectors.title), _or_not_available),
        "price": Field(price, _build_price_text),
        "shown_price": Field(price, _parse_displayed_price),
        "rating": Field(first(selectors.rating), _parse_rating),
        "brand": Field(first(selectors.byline), _parse_brand),
        "color": Field(first(selectors.color), _or_not_available),
        "detail_pairs": Field(detail_pairs, _filter_complete_pairs),
        "details": Field(detail_pairs, _parse_details),
        "about_list": Field(about_lists, _build_about_list),
        "about": Field(about_lists, lambda raw: array_join(_select_bullets(raw), "\n")),
        "image_url": Field(first(selectors.image, image), _select_image_url),
    }


def extract_product_fields(
    pages: DataFrame, field_names: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace the `html` of product pages with the requested `product_page_fields`."""
    fields = product_page_fields(settings)
    return extract(pages, {name: fields[name] for name in field_names})


def explode_detail_pairs(pages: DataFrame) -> DataFrame:
    """Explode `detail_pairs` into one row per entry, with its position, label, normalized key and value."""
    passthrough_cols = [name for name in pages.columns if name != "detail_pairs"]
    return pages.select(
        *passthrough_cols, posexplode("detail_pairs").alias("detail_pos", "pair")
    ).select(
        *passthrough_cols,
        "detail_pos",
        "pair.label",
        normalize_attribute_key(col("pair.label")).alias("attr_key"),
        col("pair.value").alias("attr_value"),
    )


def flag_interstitials(pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Replace `html` with flags for the continue-shopping button, matched by selector or by label."""

    def is_continue_button(button: Column) -> Column:
        label = regexp_replace(button["label"], r"[ \t\r\n]+", " ")
        label_matches = contains_ignore_case(
            label, _INTERSTITIAL_LABEL
        ) | contains_ignore_case(button["alt"], _INTERSTITIAL_LABEL)
        return coalesce(
            button["classes"].contains(_INTERSTITIAL_CLASS) & label_matches, lit(False)
        )

    buttons = extract_all(
        "button",
        extract_struct(
            classes=attribute("class"), alt=attribute("alt"), label=UNSTRIPPED_TEXT
        ),
    )
    fields = {
        "by_path": Field(exists(settings.selectors.interstitial_button)),
        "by_label": Field(buttons, lambda raw: F.exists(raw, is_continue_button)),
    }
    # Skip parsing pages that have no button.
    html = col("html")
    flagged = extract(
        pages.withColumn("html", when(html.rlike("(?i)<button"), html)), fields
    )
    return flagged.withColumn("interstitial", col("by_path") | col("by_label"))


def extract_with_selectors(
    pages: DataFrame, title_selector: str, heading_selector: str, link_selector: str
) -> DataFrame:
    """Replace the `html` of any site's pages with the title, heading and links matched by the given selectors."""
    fields = {
        "title": Field(first(title_selector), _or_not_available),
        "heading": Field(first(heading_selector), _or_not_available),
        "links": Field(extract_all(link_selector, attribute("href"))),
    }
    link_cols = {
        "n_links": size("links"),
        "hrefs": array_join(array_remove("links", ""), "\n"),
    }
    return extract(pages, fields).withColumns(link_cols).drop("links")


def _or_not_available(text: Column) -> Column:
    return coalesce(text, lit(NOT_AVAILABLE))


def _build_price_text(pieces: Column) -> Column:
    return concat(
        pieces["whole"],
        coalesce(pieces["fraction"], lit("")),
        lit(" "),
        pieces["symbol"],
    )


def _parse_displayed_price(pieces: Column) -> Column:
    amount = amount_from_parts(pieces["whole"], pieces["fraction"])
    return struct(amount.alias("amount"), pieces["symbol"].alias("currency"))


def _parse_rating(text: Column) -> Column:
    return _or_not_available(null_if_empty(first_word(text)))


def _parse_brand(byline: Column) -> Column:
    for phrase in _BYLINE_BOILERPLATE:
        byline = replace(byline, lit(phrase))
    return _or_not_available(strip(byline))


def _filter_complete_pairs(pairs: Column) -> Column:
    return F.filter(
        pairs, lambda pair: pair["label"].isNotNull() & pair["value"].isNotNull()
    )


def _parse_details(pairs: Column) -> Column:
    return transform(
        _filter_complete_pairs(pairs),
        lambda pair: make_detail(normalize_attribute_key(pair["label"]), pair["value"]),
    )


def _select_bullets(lists: Column) -> Column:
    # Only a missing list is null, so an empty list under the heading does not trigger the fallback.
    return array_remove(coalesce(lists["heading"], lists["fallback"], array()), "")


def _build_about_list(lists: Column) -> Column:
    found_by = when(lists["heading"].isNotNull(), "heading").when(
        lists["fallback"].isNotNull(), "fallback"
    )
    return struct(
        found_by.otherwise("none").alias("found_by"),
        _select_bullets(lists).alias("bullets"),
    )


def _select_image_url(image: Column) -> Column:
    return coalesce(
        null_if_empty(image["large"]),
        null_if_empty(image["shown"]),
        image["listed"],
        image["shown"],
    )
