"""Helpers for free-form product details, stored as an array of (attr_key, attr_value) structs in page order."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    reverse,
    rtrim,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

_PREFIX = "attr_"


def normalize_attribute_key(label: Column) -> Column:
    """Strip trailing colons from a label, lowercase it, and replace each space and hyphen with an underscore."""
    return translate(lower(rtrim(label, lit(":"))), " -", "__")


def make_detail(key: Column, value: Column) -> Column:
    """Build one entry of a details array."""
    return struct(key.alias("attr_key"), value.alias("attr_value"))


def detail_keys(details: Column) -> Column:
    """Return the distinct non-null keys in order of first appearance, or an empty array if `details` is null."""
    return coalesce(array_distinct(array_compact(details["attr_key"])), array())


def deduplicate_by_key(details: Column) -> Column:
    """Keep the last entry for each non-null key."""
    reversed_keys = reverse(details["attr_key"])
    return transform(
        detail_keys(details),
        lambda key: try_element_at(
            details, -array_position(reversed_keys, key).cast("int")
        ),
    )


def last_value(details: Column, key: Column | str) -> Column:
    """Return the value of the last entry with exactly this key, or null if there is none."""
    return try_element_at(
        F.filter(details, lambda entry: entry["attr_key"] == key), lit(-1)
    )["attr_value"]


def column_name(key: str, reserved: Collection[str]) -> str:
    """Return the column name for a key, prefixed where needed to avoid an empty name or a collision."""
    return (
        _PREFIX + key if not key or key.startswith(_PREFIX) or key in reserved else key
    )


def resolve_name_collisions(
    names: Sequence[str], existing_names: Collection[str]
) -> list[str]:
    """Make column names unique among themselves and against `existing_names`, ignoring case as Spark does.

    A colliding name is prefixed until it is unique. Lowercase names, the usual form for keys, take priority.
    """
    used_names = {name.lower() for name in existing_names}
    resolved_names = {}
    for name in sorted(names, key=lambda name: (name != name.lower(), name)):
        candidate = name
        while candidate.lower() in used_names:
            candidate = _PREFIX + candidate
        used_names.add(candidate.lower())
        resolved_names[name] = candidate
    return [resolved_names[name] for name in names]


def key_to_column_name(key: Column, reserved: Collection[str]) -> Column:
    """Apply the `column_name` mapping to a column of keys."""
    return when(
        key.isin("", *reserved) | key.startswith(_PREFIX), concat(lit(_PREFIX), key)
    ).otherwise(key)


def column_name_to_key(name: Column) -> Column:
    """Recover the key from a column name. This is the inverse of `key_to_column_name`."""
    return regexp_replace(name, rf"\A{_PREFIX}", "")
