"""DuckDB queries for the monitoring jobs that do not require HTML parsing."""

from shelfwright.plans.common_sql import CAPTURES_CTE, STATUSES_CTE

CRAWL_DURATIONS = f"""
WITH {CAPTURES_CTE},
paused AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY run_id ORDER BY fetched_at) AS pause
    FROM (SELECT DISTINCT kind, run_id, subject, seq, fetched_at FROM captures)
)
SELECT run_id, collector,
    count(*) FILTER (kind = 'listing') AS n_listing_pages, count(*) FILTER (kind = 'product') AS n_product_pages,
    coalesce(runs.started_at, min(fetched_at)) AS started_at, max(fetched_at) AS ended_at,
    epoch_us(max(fetched_at)) - epoch_us(coalesce(runs.started_at, min(fetched_at))) AS duration_us,
    max(pause) AS longest_pause_us
FROM paused FULL JOIN crawl_runs runs USING (run_id) GROUP BY run_id, collector, runs.started_at
"""

DOWNLOAD_HEALTH = """
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS crawl_day,
    CASE WHEN status <> 200 THEN 'http_error'
         WHEN status IS NULL OR content IS NULL THEN 'no_answer'
         WHEN hex(content) LIKE 'FFD8FF%' THEN if(hex(content) LIKE '%FFD9', 'image', 'cut_off')
         WHEN regexp_matches(hex(content), '^(89504E470D0A1A0A|474946383[79]61|52494646.{8}57454250)') THEN 'image'
         ELSE 'not_image' END AS outcome,
    count(*) AS n_responses, coalesce(sum(octet_length(content)), 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT * FROM assets) GROUP BY ALL
"""

RETRY_RECOVERY = f"""
WITH {STATUSES_CTE},
visits AS (
    SELECT make_timestamp(epoch_us(arg_min(fetched_at, seq)))::DATE AS crawl_day, list(status ORDER BY seq)[:4] AS tries
    FROM statuses WHERE kind = 'product' GROUP BY run_id, subject
),
picks AS (SELECT *, coalesce(list_position(tries, 'ok'), len(tries)) AS picked FROM visits WHERE tries[1] <> 'ok')
SELECT crawl_day, tries[1] AS first_status, count(*) AS n_visits,
    count(*) FILTER (tries[picked] = 'ok') AS n_recovered,
    count(*) FILTER (tries[picked] = 'soft_error') AS n_soft_accepted,
    count(*) FILTER (tries[picked] = 'hard_error') AS n_failed,
    sum(picked - 1)::BIGINT AS n_reloads,
    count(*) FILTER (tries[picked] = 'ok') / count(*) AS recovery_rate
FROM picks GROUP BY ALL
"""

ERROR_BURSTS = f"""
WITH {STATUSES_CTE},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fetched_at, subject, seq)
            - row_number() OVER (PARTITION BY run_id, status ORDER BY fetched_at, subject, seq) AS island
    FROM statuses WHERE kind = 'product'
)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY island))::INTEGER AS burst_no,
    min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS n_captures, count(DISTINCT subject) AS n_urls
FROM islands WHERE status = 'hard_error' GROUP BY run_id, island HAVING count(*) >= 3
"""
