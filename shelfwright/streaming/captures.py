"""Streaming jobs over incoming product captures. Results do not depend on arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    struct,
    timestamp_seconds,
)

from shelfwright.functions.clock import micros_between, period_index
from shelfwright.functions.status import HARD_ERROR, SOFT_ERROR, page_status
from shelfwright.functions.text import null_if_empty
from shelfwright.functions.urls import product_id
from shelfwright.operators import captures
from shelfwright.operators.captures import CAPTURE_ORDER
from shelfwright.operators.extraction import extract_product_fields
from shelfwright.operators.grouping import (
    make_value_filter,
    get_latest_per_key,
    bloom_prefilter,
    anti_join,
)
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.daily_log import DailyLog, collect_fetch_dates
from shelfwright.sources.keyed_table import KeyedTable
from shelfwright.sources.schemas import (
    ASSETS,
    PRODUCT_FIELDS,
    PRODUCT_PAGE_KEY,
    PRODUCT_PAGES,
    VISIT_KEY,
)
from shelfwright.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    stream_table,
)
from shelfwright.workspace import checkpoint, output_folder

_HOUR_SECONDS = 3_600
_REQUEST_KEY = ("run_id", "image_url")


def page_health(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that `stream_page_health` maintains."""
    columns = "hour_start timestamp, n_captures bigint, n_soft bigint, n_hard bigint, n_blank bigint, hard_share double"
    return KeyedTable(spark, f"{output_dir}/page_health", columns, ["hour_start"])


def stream_page_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain hourly counts of captures, errors and blank pages in `page_health`.

    Captures are counted by event time, however late they arrive. Each batch is appended to `capture_log` and only the
    affected hours are recomputed from the log, so duplicates and replayed batches are not double-counted.
    """
    folder = output_folder(spark, output_dir)
    table = page_health(spark, folder)
    status = col("status")
    classified = stream_table(spark, input_dir, PRODUCT_PAGES, files_per_batch).select(
        *PRODUCT_PAGE_KEY,
        "fetched_at",
        timestamp_seconds(
            period_index("fetched_at", _HOUR_SECONDS) * _HOUR_SECONDS
        ).alias("hour_start"),
        page_status(col("html"), settings).alias("status"),
        null_if_empty("html").isNull().alias("blank"),
    )
    log = DailyLog(spark, f"{folder}/capture_log", classified.schema)

    def update_hourly_counts(batch: DataFrame) -> None:
        incoming = checkpoint(batch.distinct())
        log.append(incoming)
        affected_captures = log.read(collect_fetch_dates(incoming)).transform(
            make_value_filter(incoming.select("hour_start").distinct(), "hour_start")
        )
        hourly_counts = (
            affected_captures.distinct()
            .groupBy("hour_start")
            .agg(
                count("*").alias("n_captures"),
                count_if(status == SOFT_ERROR).alias("n_soft"),
                count_if(status == HARD_ERROR).alias("n_hard"),
                count_if("blank").alias("n_blank"),
            )
        )
        table.put(
            hourly_counts.withColumn("hard_share", col("n_hard") / col("n_captures"))
        )

    process_available_batches(
        classified,
        update_hourly_counts,
        checkpoint_dir or f"{folder}/_checkpoints/page_health",
    )
    return table.read()


def current_picks(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that `stream_pick_attempt` maintains. `considered` holds the few attempts still eligible."""
    capture_columns = "attempt int, fetched_at timestamp, status string, usable boolean"
    columns = f"run_id bigint, url string, {capture_columns}, considered array<struct<{capture_columns}>>"
    return KeyedTable(spark, f"{output_dir}/current_picks", columns, VISIT_KEY)


def stream_pick_attempt(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the best attempt for each visit in `current_picks`. Retries may arrive out of order."""
    folder = output_folder(spark, output_dir)
    table = current_picks(spark, folder)
    capture_struct = struct("attempt", "fetched_at", "status", "usable")

    def upsert_batch(pages: DataFrame) -> None:
        incoming = checkpoint(captures.validate_captures(pages, settings=settings))
        existing = table.rows_for(incoming).select(*VISIT_KEY, inline("considered"))
        eligible = captures.get_eligible_attempts(
            incoming.unionByName(existing), settings
        )
        table.put(
            captures.select_best_attempt(
                eligible, collect_list(capture_struct).alias("considered")
            )
        )

    pages = stream_table(spark, input_dir, PRODUCT_PAGES, files_per_batch, parse=True)
    process_available_batches(
        pages, upsert_batch, checkpoint_dir or f"{folder}/_checkpoints/current_picks"
    )
    return table.read().drop("considered")


def latest_products(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that `stream_latest_products` maintains."""
    product_columns = ", ".join(f"{name} string" for name in PRODUCT_FIELDS)
    history_columns = "first_seen_at timestamp, run_id bigint, attempt int"
    columns = f"url string, id string, fetched_at timestamp, {product_columns}, {history_columns}"
    return KeyedTable(spark, f"{output_dir}/latest_products", columns, ["url"])


def stream_latest_products(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each product's latest extracted fields and first-seen timestamp in `latest_products`."""
    folder = output_folder(spark, output_dir)
    table = latest_products(spark, folder)

    def upsert_batch(pages: DataFrame) -> None:
        usable = checkpoint(
            captures.get_usable_captures(pages, PRODUCT_FIELDS, settings)
        )
        incoming = usable.withColumns(
            {"id": product_id("url"), "seen_at": col("fetched_at")}
        )
        existing = table.rows_for(incoming).withColumnRenamed(
            "first_seen_at", "seen_at"
        )
        table.put(
            get_latest_per_key(
                incoming.unionByName(existing),
                ["url"],
                CAPTURE_ORDER,
                F.min("seen_at").alias("first_seen_at"),
            )
        )

    pages = stream_table(spark, input_dir, PRODUCT_PAGES, files_per_batch, parse=True)
    process_available_batches(
        pages, upsert_batch, checkpoint_dir or f"{folder}/_checkpoints/latest_products"
    )
    return table.read().drop("run_id", "attempt")


def stream_image_matches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    within_seconds: int = 60,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join captures to same-run image responses fetched up to `within_seconds` later, and append to `image_matches`.

    Either side may arrive first and arbitrarily late. Both are appended to `request_log`, and each batch is joined
    against the log entries for its request keys on the affected dates.
    """
    folder = output_folder(spark, output_dir)
    pages = stream_table(spark, input_dir, PRODUCT_PAGES, files_per_batch, parse=True)
    parsed = extract_product_fields(
        captures.with_status(pages, settings), ["image_url"], settings
    )
    responses = stream_table(spark, input_dir, ASSETS, files_per_batch).select(
        "run_id",
        "fetched_at",
        "fetch_id",
        col("url").alias("image_url"),
        col("status").alias("http_status"),
    )
    events = (
        parsed.drop("status")
        .unionByName(responses, allowMissingColumns=True)
        .filter(col("image_url") != "")
    )
    log = DailyLog(spark, f"{folder}/request_log", events.schema)
    matches = DailyLog(
        spark,
        f"{folder}/image_matches",
        _match_responses(log.read([]), within_seconds).schema,
    )

    def append_new_matches(batch: DataFrame) -> None:
        incoming = checkpoint(batch.distinct())
        log.append(incoming)
        dates = collect_fetch_dates(incoming, within_seconds)
        matched = _match_responses(
            bloom_prefilter(log.read(dates), incoming, _REQUEST_KEY).distinct(),
            within_seconds,
        )
        existing = bloom_prefilter(matches.read(dates), incoming, _REQUEST_KEY)
        matches.append(anti_join(matched, existing, [*PRODUCT_PAGE_KEY, "fetch_id"]))

    process_available_batches(
        events,
        append_new_matches,
        checkpoint_dir or f"{folder}/_checkpoints/image_matches",
    )
    return matches.read().drop("fetched_at")


def _match_responses(events: DataFrame, within_seconds: int) -> DataFrame:
    # The time bucket in the join key spreads a hot image URL across tasks and limits each capture to nearby responses.
    time_bucket = period_index("fetched_at", max(within_seconds, 1))
    capture_events = events.filter("fetch_id is null").drop("fetch_id", "http_status")
    capture_events = capture_events.withColumn(
        "period", explode(array(time_bucket, time_bucket + 1))
    )
    response_events = events.filter("fetch_id is not null").select(
        *_REQUEST_KEY,
        time_bucket.alias("period"),
        "fetch_id",
        "http_status",
        col("fetched_at").alias("answered_at"),
    )
    pairs = capture_events.join(response_events, [*_REQUEST_KEY, "period"]).withColumn(
        "delay_us", micros_between("fetched_at", "answered_at")
    )
    matched = pairs.filter(col("delay_us").between(0, within_seconds * 1_000_000))
    return matched.select(
        *PRODUCT_PAGE_KEY,
        "fetch_id",
        "image_url",
        "http_status",
        "delay_us",
        "fetched_at",
    )
