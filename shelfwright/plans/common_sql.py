"""Shared CTEs for the DuckDB reference queries used to verify job results."""

RECORDS_CTE = "records AS (SELECT * FROM bronze_products QUALIFY row_number() OVER (PARTITION BY record_id) = 1)"

TYPED_CTE = rf"""
{RECORDS_CTE},
numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(price, '(\d+|\d{{1,3}}(,\d{{3}})+)(\.\d{{0,2}})? [^\s\x0b]+')
             THEN try_cast(replace(split_part(price, ' ', 1), ',', '') AS DECIMAL(12, 2)) END AS amount
    FROM records
),
typed AS (
    SELECT record_id, saved_at, category, id, url, details, price, amount, rating AS rating_text,
        nullif(title, 'N/A') AS title, nullif(brand, 'N/A') AS brand, nullif(color, 'N/A') AS color,
        CASE WHEN amount IS NOT NULL THEN split_part(price, ' ', 2) END AS currency,
        CASE WHEN regexp_full_match(rating, '\d(\.\d)?') THEN try_cast(rating AS DECIMAL(2, 1)) END AS rating
    FROM numbers
)"""

LATEST_CTE = f"""
{TYPED_CTE},
latest AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (PARTITION BY category, id ORDER BY saved_at DESC, record_id DESC) = 1
)"""

CAPTURES_CTE = """
captures AS (
    SELECT 'listing' AS kind, run_id, category AS subject, page_no AS seq, fetched_at, html FROM listing_pages
    UNION ALL
    SELECT 'product', run_id, url, attempt, fetched_at, html FROM product_pages
)"""

STATUSES_CTE = f"""
{CAPTURES_CTE},
folded AS (
    SELECT *, translate(html, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS page FROM captures
),
statuses AS (
    SELECT DISTINCT kind, run_id, subject, seq, fetched_at, coalesce(html, '') = '' AS blank,
        CASE WHEN contains(page, 'error/500_503.png') OR contains(page, 'sorry! something went wrong') THEN 'hard_error'
             WHEN contains(page, 'we''re sorry') THEN 'soft_error'
             ELSE 'ok' END AS status
    FROM folded
)"""

# Selects the last value per record and attribute key. Must come after RECORDS_CTE.
ATTRIBUTES_CTE = """
entries AS (SELECT record_id, unnest(details) AS entry, generate_subscripts(details, 1) AS entry_no FROM records),
attributes AS (
    SELECT record_id, entry.attr_key AS attr_key, entry.attr_value AS attr_value
    FROM entries WHERE entry.attr_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id, entry.attr_key ORDER BY entry_no DESC) = 1
)"""
