"""DuckDB queries for the silver jobs that do not require HTML or CSV parsing."""

from shelfwright.plans.common_sql import TYPED_CTE

TYPE_PRODUCTS = f"""
WITH {TYPED_CTE}
SELECT record_id, category, id, url, title, amount, currency, rating, brand, color FROM typed
"""

PUBLISH_CATALOG = f"""
WITH {TYPED_CTE},
products AS (
    SELECT id, url, title, amount, currency, rating, brand, color,
        count(DISTINCT category) OVER (PARTITION BY id) AS n_categories,
        first_value(category) OVER (PARTITION BY id ORDER BY category_pos, category) AS main_category
    FROM typed JOIN categories USING (category)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY saved_at DESC, record_id DESC) = 1
),
texts AS (
    SELECT id, last(about ORDER BY written_at, file_path) AS about FROM about_files WHERE about IS NOT NULL GROUP BY id
),
images AS (
    SELECT id, last(md5(content) ORDER BY written_at, file_path) AS image_md5
    FROM image_files WHERE content IS NOT NULL GROUP BY id
)
SELECT * FROM products LEFT JOIN texts USING (id) LEFT JOIN images USING (id)
"""
