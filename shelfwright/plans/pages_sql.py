"""DuckDB queries for the page jobs that do not require HTML parsing."""

from shelfwright.plans.common_sql import CAPTURES_CTE, STATUSES_CTE

READ_PAGES = f"""
WITH {CAPTURES_CTE}
SELECT kind, run_id, subject, seq, fetched_at, count(*) AS n_copies, strlen(html) AS n_bytes, md5(html) AS html_md5,
    coalesce(html <> '', false) AS has_content
FROM captures GROUP BY kind, run_id, subject, seq, fetched_at, html
"""

PAGE_STATUS = (
    f"WITH {STATUSES_CTE} SELECT kind, run_id, subject, seq, status FROM statuses"
)
