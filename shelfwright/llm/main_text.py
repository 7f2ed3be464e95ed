"""Extract the main text of web pages using per-host wrapper induction."""

import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)

from shelfwright.llm.documents import coalesce_empty
from shelfwright.llm.page_tree import Page
from shelfwright.llm.ragged import text_chunks
from shelfwright.llm.wrapper import Wrapper
from shelfwright.operators.grouping import count_by_key

_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:]*)"
# Only hosts with more than 1 / _MAX_SALTED_HOSTS of all pages are salted, which caps the broadcast at this many rows.
_MAX_SALTED_HOSTS = 1_000_000
# Per-cohort memory budget for parsed pages. The rest spill to disk until the wrapper is trained on every page.
_MAX_BUFFER_BYTES = 8 << 20
_BYTES_PER_PAGE = 1 << 10

_RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.binary(), "text": pa.string()}
)


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return `page_id`, `url` and the article `text` (empty if none) for each (page_id, url, html) row.

    Large hosts are salted into cohorts of about `cohort_pages` pages. Each cohort induces a wrapper from all its pages
    and applies it to them, so every page is shuffled once and large hosts do not cause task skew.

    Null html is treated as an empty page, and invalid UTF-8 is decoded as U+FFFD. Pages whose url is null or has no
    host are grouped as one host. Rows with a null or duplicate page_id are still processed. Other columns are
    ignored, and empty input produces empty output.
    """
    keyed = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string").cast("binary"),
        coalesce_empty("html").cast("binary").alias("text"),
        xxhash64(lower(regexp_extract(coalesce_empty("url"), _HOST, 1))).alias("host"),
    )
    salt_threshold = max(cohort_pages, pages.count() // _MAX_SALTED_HOSTS)
    large_hosts = count_by_key(keyed, ["host"], "n_pages").filter(
        col("n_pages") > salt_threshold
    )
    n_cohorts = coalesce(ceil(col("n_pages") / cohort_pages), lit(1))
    salted = keyed.join(broadcast(large_hosts), "host", "left").select(
        "page_id",
        "url",
        "text",
        xxhash64("host", pmod(xxhash64("page_id", "url"), n_cohorts)).alias("cohort"),
    )
    partitioned = salted.repartition("cohort").sortWithinPartitions(
        "cohort", "page_id", "url", "text"
    )
    extracted = partitioned.mapInArrow(
        _extract_partition, "page_id bigint, url binary, text string"
    )
    return extracted.withColumn("url", col("url").cast("string"))


def _extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for chunk, _ in text_chunks(batches) for row in chunk.to_pylist())
    for _, cohort_rows in groupby(rows, itemgetter("cohort")):
        yield from _extract_cohort(cohort_rows)


def _extract_cohort(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    wrapper = Wrapper()
    buffered = []
    total_bytes = 0
    n_spilled = 0
    with tempfile.SpooledTemporaryFile(_BYTES_PER_PAGE) as spill_file:
        for row in rows:
            page = _parse_page(row)
            wrapper.learn(page)
            total_bytes += len(row["text"]) + _BYTES_PER_PAGE
            if total_bytes <= _MAX_BUFFER_BYTES:
                buffered.append((row, page))
            else:
                pickle.dump(row, spill_file)
                n_spilled += 1
        yield _build_article_batch(wrapper, buffered)
        spill_file.seek(0)
        for _ in range(n_spilled):
            row = pickle.load(spill_file)
            yield _build_article_batch(wrapper, [(row, _parse_page(row))])


def _parse_page(row: dict) -> Page:
    return Page(row["text"].decode(errors="replace"))


def _build_article_batch(
    wrapper: Wrapper, pages: list[tuple[dict, Page]]
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [row | {"text": wrapper.main_text(page)} for row, page in pages], _RESULT_SCHEMA
    )
