"""Crawl health metrics: run durations, failures and selector coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    min_by,
    struct,
    unix_date,
    when,
    xxhash64,
)

from shelfwright.functions.clock import micros_between, utc_day
from shelfwright.functions.images import image_format, is_truncated_jpeg
from shelfwright.functions.status import HARD_ERROR, OK, SOFT_ERROR
from shelfwright.functions.text import null_if_missing
from shelfwright.operators.captures import (
    CAPTURE_KEY,
    get_eligible_attempts,
    select_best_attempt,
)
from shelfwright.operators.listings import mark_reachable
from shelfwright.operators.ordering import SLICE_COLUMN, GroupOrder
from shelfwright.operators.records import HTTP_OK, SIDECAR_FIELDS
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.schemas import PRODUCT_FIELDS, CATEGORY_CRAWL_KEY
from shelfwright.workspace import checkpoint


def crawl_durations(captures: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Compute page counts by kind, duration and longest pause between captures for each run, registered or not."""
    deduplicated = captures.select(*CAPTURE_KEY, "fetched_at").distinct()
    fetch_order = GroupOrder(["run_id"], ["fetched_at", "tie_break"])
    fetch_events = deduplicated.select(
        "run_id", "kind", "fetched_at", xxhash64("subject", "seq").alias("tie_break")
    )
    run_stats = (
        fetch_order.previous(
            fetch_order.sliced(fetch_events), "previous_at", col("fetched_at")
        )
        .groupBy("run_id")
        .agg(
            count_if(col("kind") == "listing").alias("n_listing_pages"),
            count_if(col("kind") == "product").alias("n_product_pages"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("ended_at"),
            F.max(micros_between("previous_at", "fetched_at")).alias(
                "longest_pause_us"
            ),
        )
    )
    runs = run_stats.join(crawl_runs, "run_id", "full").withColumn(
        "started_at", coalesce("started_at", "first_at")
    )
    return runs.fillna(0, ["n_listing_pages", "n_product_pages"]).select(
        "run_id",
        "collector",
        "n_listing_pages",
        "n_product_pages",
        "started_at",
        "ended_at",
        micros_between("started_at", "ended_at").alias("duration_us"),
        "longest_pause_us",
    )


def summarize_pagination(page_facts: DataFrame) -> DataFrame:
    """Report each category crawl's reachable and unreachable page counts, duration and stop reason.

    The `ending` is `last_page` (no enabled next link), `no_items` or `page_missing`.
    """
    is_reachable = col("reachable")
    is_end_page = col("page_no") == col("end_page_no")
    reached_at = when(is_reachable, col("fetched_at"))
    ended_with_items = F.max(when(is_end_page, col("has_items")))
    stop_reason = (
        when(ended_with_items, "last_page")
        .when(~ended_with_items, "no_items")
        .otherwise("page_missing")
    )
    pages_by_crawl = mark_reachable(page_facts.drop("hrefs")).groupBy(
        *CATEGORY_CRAWL_KEY
    )
    return pages_by_crawl.agg(
        count_if(is_reachable).alias("n_reached"),
        count_if(~is_reachable).alias("n_stray"),
        micros_between(F.min(reached_at), F.max(reached_at)).alias("duration_us"),
        stop_reason.alias("ending"),
    )


def download_health(assets: DataFrame) -> DataFrame:
    """Count distinct image responses and total bytes per day and `outcome`.

    Collectors store the response body for `image`, `cut_off` and `not_image`, but not for `no_answer` or `http_error`.
    """
    status = col("status")
    content = col("content")
    outcome = (
        when(status != HTTP_OK, "http_error")
        .when(status.isNull() | content.isNull(), "no_answer")
        .when(image_format(content).isin("empty", "other"), "not_image")
        .when(is_truncated_jpeg(content), "cut_off")
        .otherwise("image")
    )
    responses = assets.select(
        "fetch_id",
        utc_day("fetched_at").alias("crawl_day"),
        outcome.alias("outcome"),
        coalesce(length(content), lit(0)).alias("n_bytes"),
    )
    grouped = responses.distinct().groupBy("crawl_day", "outcome")
    return grouped.agg(
        count("*").alias("n_responses"), F.sum("n_bytes").alias("n_bytes")
    )


def retry_recovery(statuses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Report outcomes and retry counts for visits whose first attempt failed, per day and initial error status."""
    first_attempt = min_by(struct("status", "fetched_at"), "try_no").alias("opening")
    visits = select_best_attempt(
        get_eligible_attempts(statuses, settings), first_attempt
    ).filter(col("opening.status") != OK)
    status = col("status")
    return (
        visits.groupBy(
            utc_day("opening.fetched_at").alias("crawl_day"),
            col("opening.status").alias("first_status"),
        )
        .agg(
            count("*").alias("n_visits"),
            count_if(status == OK).alias("n_recovered"),
            count_if(status == SOFT_ERROR).alias("n_soft_accepted"),
            count_if(status == HARD_ERROR).alias("n_failed"),
            F.sum(col("try_no") - 1).alias("n_reloads"),
        )
        .withColumn("recovery_rate", col("n_recovered") / col("n_visits"))
    )


def error_bursts(statuses: DataFrame, min_length: int = 3) -> DataFrame:
    """Find sequences of at least `min_length` consecutive hard errors among each run's distinct captures."""
    is_hard_error = col("is_hard")
    fetch_order = GroupOrder(["run_id"], ["fetched_at", "url", "attempt"])
    captures = fetch_order.sliced(
        statuses.withColumn("is_hard", col("status") == HARD_ERROR).drop("status")
    )
    # Gaps and islands: consecutive hard errors share the same running count of other captures.
    errors = fetch_order.running_sum(captures, "stretch", ~is_hard_error).filter(
        is_hard_error
    )
    error_streaks = errors.groupBy("run_id", "stretch").agg(
        F.min(SLICE_COLUMN).alias(SLICE_COLUMN),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        count("*").alias("n_captures"),
        count_distinct("url").alias("n_urls"),
    )
    bursts = checkpoint(error_streaks.filter(col("n_captures") >= min_length))
    numbered = GroupOrder(["run_id"], ["stretch"]).number(bursts, "burst_no")
    return numbered.select(
        "run_id",
        col("burst_no").cast("int"),
        "first_at",
        "last_at",
        "n_captures",
        "n_urls",
    )


def compute_field_coverage(records: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute each field's daily missing-value rate and its baseline rate over the preceding `baseline_days`."""
    fields = [*PRODUCT_FIELDS, *SIDECAR_FIELDS]
    daily_counts = records.groupBy(utc_day("fetched_at").alias("crawl_day")).agg(
        count("*").alias("n_records"),
        *[count_if(null_if_missing(col(name)).isNull()).alias(name) for name in fields]
    )
    # Each window partition holds only one row per calendar day.
    baseline_window = (
        Window.partitionBy("field_name")
        .orderBy(unix_date("crawl_day"))
        .rangeBetween(-baseline_days, -1)
    )
    return daily_counts.unpivot(
        ["crawl_day", "n_records"], fields, "field_name", "n_missing"
    ).select(
        "crawl_day",
        "field_name",
        "n_records",
        "n_missing",
        (col("n_missing") / col("n_records")).alias("missing_share"),
        (
            F.sum("n_missing").over(baseline_window)
            / F.sum("n_records").over(baseline_window)
        ).alias("prior_share"),
    )
