"""Parse numbers from scraped text. Malformed values return null and never fail the job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    concat,
    lit,
    regexp_extract,
    replace,
    substring_index,
    translate,
    when,
)

_PRICE = r"\A((?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]++)(?:\.[0-9]{0,2})?) \S++\z"
_WHOLE_PART = r"\A[0-9]++(?:[.,][0-9]{3})*+[.,]?\z"
_FRACTION = r"\A[0-9]{0,2}\z"
_RATING = r"\A[0-9](?:\.[0-9])?\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
_FLOAT = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BOOLEAN = r"(?i)\A(?:true|false)\z"


def price_amount(price: Column) -> Column:
    """Parse the decimal amount from a price like "1,299.00 $"."""
    return replace(regexp_extract(price, _PRICE, 1), lit(",")).try_cast("decimal(12,2)")


def price_currency(price: Column) -> Column:
    """Extract the currency symbol, or return null if the price has no valid amount."""
    return when(price_amount(price).isNotNull(), substring_index(price, " ", -1))


def amount_from_parts(whole: Column, fraction: Column) -> Column:
    """Combine whole and fractional parts into a decimal amount, accepting comma, period or no separators."""
    digits = translate(when(whole.rlike(_WHOLE_PART), whole), ".,", "")
    cents = when(fraction.isNull(), "").when(fraction.rlike(_FRACTION), fraction)
    return concat(digits, lit("."), cents).try_cast("decimal(12,2)")


def rating_value(rating: Column) -> Column:
    """Parse a rating like "4" or "4.5" as a decimal."""
    return when(rating.rlike(_RATING), rating.try_cast("decimal(2,1)"))


def inferred_type(value: Column) -> Column:
    """Aggregate to the narrowest type that fits all non-null values, untrimmed, or `string` if there are none."""
    is_integer = value.rlike(_INTEGER)
    type_checks = {
        "int": when(is_integer, value.try_cast("int").isNotNull()).otherwise(
            is_integer
        ),
        "bigint": when(is_integer, value.try_cast("bigint").isNotNull()).otherwise(
            is_integer
        ),
        "double": value.rlike(_FLOAT),
        "boolean": value.rlike(_BOOLEAN),
    }
    return coalesce(
        *[when(bool_and(check), name) for name, check in type_checks.items()],
        lit("string")
    )
