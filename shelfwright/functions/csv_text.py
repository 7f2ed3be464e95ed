"""Column expressions that parse and serialize the bronze CSV dialect.

Fields are comma-delimited and records end with CRLF or LF. Quoted fields may contain commas, line breaks and
doubled quotes, and an unclosed quote extends to the end of the input. Nothing is trimmed and backslashes are
literal. Spark's CSV source is unsuitable for both reading and writing: it requires the same field count in every
record, and it rewrites line breaks inside values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

RECORD_END = "\r\n"

# Possessive quantifiers keep matching linear in time and constant in stack depth, regardless of field length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD_START = r"(?<![^,\n])"
_RECORD = rf'\G(?:\r?\n)*+(?!\z)((?:[^"\r\n]++|{_FIELD_START}"{_QUOTED_CONTENT}"?+|"|\r(?!\n))*+)'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_CONTENT}"?+)?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*)'


def split_records(content: Column | str) -> Column:
    """Split file content into raw records, skipping empty lines."""
    return regexp_extract_all(content, lit(_RECORD), 1)


def first_record(content: Column | str) -> Column:
    """Extract the first raw record of a file without splitting the rest."""
    return regexp_extract(content, _RECORD, 1)


def split_fields(record: Column | str) -> Column:
    """Split a raw record into unquoted field values."""

    def unquote(field: Column) -> Column:
        quoted_content, suffix = (
            regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
        )
        value = concat(replace(quoted_content, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), value).otherwise(field)

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1),
        unquote,
    )


def join_fields(values: Column) -> Column:
    """Serialize an array of values as a raw record, quoting only where needed. Nulls become empty fields."""

    def quote(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(r'[",\r\n]'), quoted).otherwise(value)

    return array_join(transform(values, quote), ",", "")
