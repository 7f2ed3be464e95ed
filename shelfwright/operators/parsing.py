"""HTML parsing, the only step that transfers pages from the JVM to Python workers."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfwright.functions.markup import PageBatch
from shelfwright.functions.picks import Extractor, extract_struct

# Parse a few megabytes at a time so the arrays fit in the CPU cache.
_PARSE_BATCH_BYTES = 2 << 20


def parse_pages(pages: DataFrame, **extractors: Extractor) -> DataFrame:
    """Replace `html` with one column per extractor, parsing each page once. Null HTML is treated as an empty page.

    This needs no shuffle and drops the HTML, so call it right after the scan. Spark cannot prune columns or
    push down predicates through it, so select and filter first.
    """
    struct_extractor = extract_struct(**extractors)
    schema = StructType(
        [
            *(field for field in pages.schema if field.name != "html"),
            *struct_extractor.data_type,
        ]
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = len(batch) * _PARSE_BATCH_BYTES // max(batch.nbytes, 1) + 1
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                page_batch = PageBatch(chunk["html"].to_pylist())
                extracted_columns = struct_extractor.read(
                    page_batch, page_batch.documents
                ).flatten()
                yield pa.record_batch(
                    [*chunk.drop_columns("html").columns, *extracted_columns],
                    names=schema.names,
                )

    # Cast to binary so that invalid UTF-8 cannot fail the task.
    return pages.withColumn("html", col("html").cast("binary")).mapInArrow(
        parse_batches, schema
    )
