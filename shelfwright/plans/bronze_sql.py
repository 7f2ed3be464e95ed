"""DuckDB reference queries for the bronze table jobs."""

from shelfwright.plans.common_sql import ATTRIBUTES_CTE, RECORDS_CTE, TYPED_CTE

PREVIEW_BRONZE = f"""
WITH {RECORDS_CTE}
SELECT record_id, category, id, url, title, price, rating, brand, color
FROM records ORDER BY category, id, record_id LIMIT 10
"""

WIDEN_ATTRIBUTES = f"""
WITH {RECORDS_CTE}, {ATTRIBUTES_CTE}
SELECT record_id, category, id, url, title, price, rating, brand, color,
    max(attr_value) FILTER (attr_key = 'fabric_type') AS fabric_type,
    max(attr_value) FILTER (attr_key = 'care_instructions') AS care_instructions,
    max(attr_value) FILTER (attr_key = 'origin') AS origin,
    max(attr_value) FILTER (attr_key = 'closure_type') AS closure_type,
    max(attr_value) FILTER (attr_key = 'fit_') AS fit_,
    max(attr_value) FILTER (attr_key = 'category') AS attr_category,
    max(attr_value) FILTER (attr_key = '') AS attr_,
    (count(*) FILTER (
        attr_key NOT IN ('fabric_type', 'care_instructions', 'origin', 'closure_type', 'fit_', 'category', '')
    ))::INTEGER AS n_other
FROM records LEFT JOIN attributes USING (record_id) GROUP BY ALL
"""

VALIDATE_BRONZE = f"""
WITH {TYPED_CTE},
checked AS (
    SELECT record_id, category, id, [
        CASE WHEN id <> md5(url) THEN 'bad_id' END,
        CASE WHEN coalesce(title, '') = '' THEN 'no_title' END,
        CASE WHEN price NOT IN ('', 'N/A') AND amount IS NULL THEN 'bad_price' END,
        CASE WHEN rating_text NOT IN ('', 'N/A') AND (rating IS NULL OR rating > 5) THEN 'bad_rating' END,
        CASE WHEN row_number() OVER (PARTITION BY category, id ORDER BY saved_at, record_id) > 1 THEN 'saved_before' END
    ] AS problems
    FROM typed
)
SELECT * FROM (SELECT record_id, unnest(problems) AS problem, category, id FROM checked) WHERE problem IS NOT NULL
"""

COMPACT_BRONZE = """
SELECT category, id, record_id, saved_at, url, title, price, rating, brand, color,
    count(DISTINCT record_id) OVER product AS n_records,
    count(*) OVER product AS n_rows,
    max(saved_at) OVER product AS last_saved_at
FROM bronze_products
WINDOW product AS (PARTITION BY category, id)
QUALIFY row_number() OVER (PARTITION BY category, id ORDER BY saved_at, record_id) = 1
"""

EXPORT_BRONZE_CSV = f"""
WITH {RECORDS_CTE}, {ATTRIBUTES_CTE},
named AS (
    SELECT category, id, attr_value AS cell,
        CASE WHEN starts_with(attr_key, 'attr_')
               OR attr_key IN ('', 'category', 'record_id', 'id', 'url', 'title', 'price', 'rating', 'brand', 'color')
             THEN 'attr_' || attr_key ELSE attr_key END AS column_name
    FROM records JOIN attributes USING (record_id)
),
cells AS (
    SELECT category, id, unnest(range(7)) AS column_pos,
        unnest(['id', 'url', 'title', 'price', 'rating', 'brand', 'color']) AS column_name,
        unnest([id, url, title, price, rating, brand, color]) AS cell
    FROM records
    UNION ALL
    SELECT category, id, 6 + dense_rank() OVER (PARTITION BY category ORDER BY column_name), column_name, cell
    FROM named
)
SELECT category, nullif(id, '') AS id, column_pos::INTEGER AS column_pos, column_name, cell FROM cells WHERE cell <> ''
"""
