"""Tests for column expressions, checked against examples and the standard library."""

import itertools
import random
from decimal import Decimal
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, struct, transform

from shelfwright.functions import csv_text, numbers, text
from shelfwright.functions.details import (
    normalize_attribute_key,
    column_name,
    key_to_column_name,
)
from shelfwright.functions.status import page_status
from shelfwright.functions.urls import canonical_url, item_code
from shelfwright.settings import Settings
from tests.support.brute_force import parse_csv
from tests.support.pages import ORIGIN


@pytest.fixture
def apply(spark):
    """Return a function that evaluates a column expression on strings and maps each input to its result."""

    def evaluate(expression, inputs):
        df = spark.createDataFrame([(value,) for value in inputs], "value string")
        return dict(df.select("value", expression(col("value"))).collect())

    return evaluate


def test_canonicalizes_urls(apply):
    expected = {
        "/a/dp/B1/ref=x?q=1": f"{ORIGIN}/a/dp/B1",
        "/É%c3/dp/B1?th=/../1#Top": f"{ORIGIN}/É%c3/dp/B1?th=/../1#Top",
        "/a//dp/B1?": f"{ORIGIN}/a//dp/B1",
        "/reflective-vest/dp/B1": ORIGIN,
        "?to=/dp/B1": f"{ORIGIN}?to=/dp/B1",
        " \n/a/dp/\tB1": f"{ORIGIN}/a/dp/B1",
        "//m.example.com/a/../dp/B1": "https://m.example.com/a/../dp/B1",
        "HTTP://Other.example.com/./dp/B1": "HTTP://Other.example.com/./dp/B1",
        "https:/dp/B1": f"{ORIGIN}/dp/B1",
        "javascript:open('/dp/B1')": "javascript:open('/dp/B1')",
        "https://[::1]:8/dp/B1": "https://[::1]:8/dp/B1",
        "https://[shop.example.com/dp/B1": None,
        "//shop]/dp/B1": None,
        "https://[shop]/dp/B1": None,
        None: None,
    }
    assert apply(lambda href: canonical_url(href, ORIGIN), expected) == expected


def test_dot_segment_resolution_matches_urljoin(apply):
    paths = [
        "/".join(parts)
        for n in range(1, 5)
        for parts in itertools.product(["a", ".", "..", ".b", "..."], repeat=n)
    ]
    hrefs = [
        prefix + path + suffix
        for path in paths
        for prefix in ("", "/")
        for suffix in ("", "/", "?x=../y")
    ]
    assert apply(lambda href: canonical_url(href, ORIGIN), hrefs) == {
        href: urljoin(ORIGIN, href) for href in hrefs
    }


def test_scheme_host_and_empty_component_resolution_matches_urljoin(apply):
    prefixes = [
        "",
        "/",
        "HTTPS://m.example.com/",
        "//m.example.com/",
        "https:///",
        "Https:",
        " ftp://m.example.com/",
    ]
    suffixes = ["", "?", "#", ";", ";?#", ";v=1?#top", "?a#", "/;", ";a/b;", "//"]
    hrefs = [
        "".join(parts)
        for parts in itertools.product(
            prefixes, ["dp/B1", "a//dp/../B1", "a/./dp/\tB1"], suffixes
        )
    ]
    assert apply(lambda href: canonical_url(href, ORIGIN), hrefs) == {
        href: urljoin(ORIGIN, href) for href in hrefs
    }


def test_extracts_item_codes(apply):
    expected = {
        "/a/dp/B1/x": "B1",
        "/dp/B1?x/dp/B2": "B1",
        "/dp/B1#x": "B1",
        "/dp//dp/B2": None,
        "/DP/B1": None,
    }
    assert apply(item_code, expected) == expected


def test_strip_and_first_word_handle_unicode_whitespace(apply):
    inputs = [f"{char}a{char}b{char}{char}" for char in map(chr, range(0x3100))]
    assert apply(text.strip, inputs) == {value: value.strip() for value in inputs}
    assert apply(text.first_word, inputs) == {
        value: value.split()[0] for value in inputs
    }


def test_error_markers_ignore_ascii_case_only(apply):
    settings = Settings(
        hard_markers=("kaput", "oops (1.0)"), soft_markers=("we're off",)
    )
    expected = {
        "KAPUT": "hard_error",
        "\N{KELVIN SIGN}aput": "ok",
        "OOPS (1.0) WE'RE OFF": "hard_error",
        "oops (1x0)": "ok",
        "wE'Re oFF": "soft_error",
        None: "ok",
    }
    assert apply(lambda html: page_status(html, settings), expected) == expected


def test_normalizes_attribute_keys(apply):
    expected = {
        "Care - Type::": "care___type",
        "Fit :": "fit_",
        ":": "",
        ":Größe\xa0(IN.)": ":größe\xa0(in.)",
    }
    assert apply(normalize_attribute_key, expected) == expected


def test_column_names_do_not_collide(apply):
    keys = ["", "id", "attr_", "attr_id", "fit"]
    names = apply(lambda key: key_to_column_name(key, ["id"]), keys)
    assert names == {key: column_name(key, ["id"]) for key in keys}
    assert len({"", "id", *names.values()}) == len(keys) + 2


def test_parses_price_amount_and_currency(apply):
    valid_prices = {
        "1,299.00 $": ("1299", "$"),
        "19. US$": ("19", "US$"),
        "0" * 50 + "7 \xa0": ("7", "\xa0"),
    }
    invalid_prices = [
        "19,99 €",
        "1234,567 $",
        ".5 $",
        "5  $",
        "5 ",
        " 5 $",
        "5 $\n",
        "-5 $",
    ]
    invalid_prices += ["10,000,000,000 $", "9" * 99 + " $"]
    actual = apply(
        lambda price: struct(
            numbers.price_amount(price), numbers.price_currency(price)
        ),
        [*valid_prices, *invalid_prices],
    )
    expected = {
        price: (Decimal(amount), currency)
        for price, (amount, currency) in valid_prices.items()
    }
    assert actual == expected | dict.fromkeys(invalid_prices, (None, None))


def split_file(content):
    return transform(csv_text.split_records(content), csv_text.split_fields)


def test_csv_splitting_matches_reference_parser(apply):
    inputs = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a,"\r\n', repeat=n)
    ]
    assert apply(split_file, inputs) == {value: parse_csv(value) for value in inputs}


def test_csv_fields_round_trip(spark):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a ,"\r\n\\é\0', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    records.append(['"long",\n' * 100_000, *[""] * 50_000])
    df = spark.createDataFrame(
        [(record,) for record in records], "values array<string>"
    )
    parsed_rows = df.select(split_file(csv_text.join_fields(col("values")))).collect()
    assert [row[0] for row in parsed_rows] == [[record] for record in records]
