"""Helpers for reading and writing input tables without Spark, and for comparing results."""

import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_BYTES = pa.binary()
_CORE_FIELDS = dict.fromkeys(
    ["id", "url", "title", "price", "rating", "brand", "color"], _TEXT
)
_DETAILS_TYPE = pa.list_(pa.struct({"attr_key": _TEXT, "attr_value": _TEXT}))

SCHEMAS = {
    "categories": dict(category=_TEXT, category_pos=_INT, node_id=_TEXT),
    "crawl_runs": dict(
        run_id=_LONG,
        started_at=_TIME,
        collector=_TEXT,
        max_per_category=_TEXT,
        base_search_url=_TEXT,
    ),
    "listing_pages": dict(
        run_id=_LONG, category=_TEXT, page_no=_INT, fetched_at=_TIME, html=_TEXT
    ),
    "product_pages": dict(
        run_id=_LONG, url=_TEXT, attempt=_INT, fetched_at=_TIME, html=_TEXT
    ),
    "assets": dict(
        fetch_id=_LONG,
        run_id=_LONG,
        url=_TEXT,
        fetched_at=_TIME,
        status=_INT,
        content=_BYTES,
    ),
    "bronze_products": dict(
        record_id=_LONG,
        saved_at=_TIME,
        category=_TEXT,
        **_CORE_FIELDS,
        details=_DETAILS_TYPE,
    ),
    "bronze_files": dict(file_path=_TEXT, modified_at=_TIME, content=_TEXT),
    "about_files": dict(file_path=_TEXT, id=_TEXT, written_at=_TIME, about=_TEXT),
    "image_files": dict(file_path=_TEXT, id=_TEXT, written_at=_TIME, content=_BYTES),
    "pages": dict(page_id=_LONG, html=_TEXT),
}


def make_timestamp(seconds):
    """Return the timestamp `seconds` after midnight UTC on Monday, 2025-03-03."""
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(seconds=seconds)


def append_rows(base_dir, table_name, rows):
    """Append tuples to a table as a single new Parquet file."""
    table_dir = Path(base_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SCHEMAS[table_name], row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name])),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(base_dir, **rows):
    """Write all input tables, empty unless rows are given."""
    for table_name in SCHEMAS:
        append_rows(base_dir, table_name, rows.get(table_name, []))
    return str(base_dir)


def read_rows(base_dir, table_name):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{base_dir}/{table_name}.parquet").to_pylist()
    ]


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, with timestamps converted to UTC."""
    return list(
        zip(
            *(
                map(_normalize_timezone, column.to_pylist())
                for column in df.toArrow().columns
            )
        )
    )


def assert_dataframe_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected tuples, in any order."""
    assert_equal_rows(collect_rows(df), expected)


def assert_equal_rows(actual, expected):
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_for_comparison, row)) for row in rows)
        for rows in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"


def _normalize_timezone(value):
    if isinstance(value, list):
        return tuple(value)
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _normalize_for_comparison(value):
    return (
        float(f"{value:.10g}")
        if isinstance(value, float)
        else _normalize_timezone(value)
    )
