"""Canonicalize product URLs and derive product ids and item codes from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

from shelfwright.functions.text import null_if_empty

# Markers in the shop's URLs: the item code prefix and the start of the tracking suffix.
PRODUCT_MARKER = "/dp/"
TRACKING_MARKER = "/ref"

# Captures scheme, host, path, last-segment parameters, query and fragment, as in RFC 3986.
_URL_COMPONENTS = r"(?s)\A(?:([A-Za-z][A-Za-z0-9+.-]*+):)?(?://([^/?#]*+))?((?:[^?#]*/)?[^;?#]*+)([^?#]*+)([^#]*+)(.*)"
_PLAIN_PATH = r"\A(?:/[^/.;?#\s][^/;?#\s]*+)++(?:\?[^#\s]++)?\z"
_IGNORED_BY_BROWSERS = r"\A[\x00-\x20]++|[\t\r\n]"
_IP_LITERAL = r"\[(?:[0-9A-Fa-f.]*+:[0-9A-Fa-f:.]++|v[0-9A-Fa-f]++\.[^\]]++)\]"
_VALID_HOST = rf"\A(?:[^\[\]]++|(?:[^\[\]]*@)?{_IP_LITERAL}(?::\d*+)?)\z"


def canonical_url(href: Column, origin: str) -> Column:
    """Strip a link's tracking suffix and resolve it against the origin. Return null if it cannot be resolved."""
    url = substring_index(href, TRACKING_MARKER, 1)
    return when(url.rlike(_PLAIN_PATH), concat(lit(origin), url)).otherwise(
        _resolve_url(url, origin)
    )


def product_id(url: Column | str) -> Column:
    """Return the lowercase hex MD5 digest of the canonical URL."""
    return md5(url)


def id_matches_url() -> Column:
    """Check whether a record's `id` matches its `url`. They differ if a product detail has overwritten either."""
    return col("id") == product_id("url")


def item_code(url: Column | str) -> Column:
    """Extract the shop's item code, shared by all of an item's slugs. Return null if the URL has none."""
    return null_if_empty(regexp_extract(url, f"{PRODUCT_MARKER}([^/?#]*)", 1))


def _resolve_url(raw_url: Column, origin: str) -> Column:
    origin_scheme = origin.partition(":")[0]
    cleaned_url = regexp_replace(raw_url, _IGNORED_BY_BROWSERS, "")
    scheme, host, path, *suffix_parts = (
        regexp_extract(cleaned_url, _URL_COMPONENTS, group) for group in range(1, 7)
    )
    # Omit components that contain only their delimiter.
    suffix = concat_ws("", *[when(length(part) > 1, part) for part in suffix_parts])
    normalized_path = when(path.startswith("/"), path).otherwise(
        regexp_replace(path, "//+", "/")
    )
    return (
        when((host != "") & ~host.rlike(_VALID_HOST), None)
        .when(~scheme.rlike(rf"(?i)\A(?:\Q{origin_scheme}\E)?\z"), raw_url)
        .when(host != "", concat(lit(f"{origin_scheme}://"), host, path, suffix))
        .when(
            path != "",
            concat(lit(origin), _remove_dot_segments(normalized_path), suffix),
        )
        .when(path == "", concat(lit(origin), suffix))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    # A trailing dot segment refers to a directory, so the result must end in a slash.
    terminated_path = regexp_replace(path, r"((?:\A|/)\.\.?)\z", "$1/")
    segments = split(regexp_replace(terminated_path, r"\A/", ""), "/")
    return array_join(
        aggregate(segments, array(lit("")).cast("array<string>"), apply_segment), "/"
    )
