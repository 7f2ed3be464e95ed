"""DuckDB reference queries for the listing jobs that need no HTML parsing."""

ATTACH_CATEGORIES = r"""
SELECT run_id, category, category_pos,
    coalesce(base_search_url, 'https://shop.example.com/s?rh=') || node_id AS search_url,
    CASE WHEN regexp_full_match(max_per_category, ' *[+-]?\d{1,9} *') THEN try_cast(max_per_category AS INTEGER)
         ELSE 20 END AS cap,
    n_pages
FROM (SELECT run_id, category, count(DISTINCT page_no) AS n_pages FROM listing_pages GROUP BY ALL)
JOIN categories USING (category)
LEFT JOIN crawl_runs USING (run_id)
"""
