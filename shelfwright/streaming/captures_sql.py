"""DuckDB reference query for the final hourly counts once all captures have arrived."""

from shelfwright.plans.common_sql import STATUSES_CTE

STREAM_PAGE_HEALTH = f"""
WITH {STATUSES_CTE}
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_captures,
    count(*) FILTER (status = 'soft_error') AS n_soft, count(*) FILTER (status = 'hard_error') AS n_hard,
    count(*) FILTER (blank) AS n_blank, count(*) FILTER (status = 'hard_error') / count(*) AS hard_share
FROM statuses WHERE kind = 'product' GROUP BY ALL
"""
