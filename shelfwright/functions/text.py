"""Whitespace handling and missing-value normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_replace, when

# Placeholder stored in bronze when a field's element is missing from the page.
NOT_AVAILABLE = "N/A"

# Unicode whitespace, including the non-breaking space. Spark's `trim` only removes ASCII spaces.
_SPACE = r"\s\x1c-\x1f"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(
        text, rf"(?U)\A[{_SPACE}]++|(?<![{_SPACE}])[{_SPACE}]++\z", ""
    )


def first_word(text: Column) -> Column:
    """Return the first token delimited by Unicode whitespace, or "" if there is none."""
    return regexp_extract(text, rf"(?U)[^{_SPACE}]+", 0)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def null_if_not_available(text: Column | str) -> Column:
    """Replace "N/A" with null."""
    return nullif(text, lit(NOT_AVAILABLE))


def null_if_missing(text: Column) -> Column:
    """Normalize all missing values (null, "" and "N/A") to null."""
    return when(~text.isin("", NOT_AVAILABLE), text)
