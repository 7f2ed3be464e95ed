"""DuckDB reference queries for the assortment jobs that read the bronze table."""

from shelfwright.plans.common_sql import ATTRIBUTES_CTE, LATEST_CTE

CATEGORY_PRICE_ROLLUP = f"""
WITH {LATEST_CTE},
priced AS (
    SELECT currency, category AS shelf, coalesce(lower(brand), '') AS maker, amount, rating
    FROM latest WHERE amount IS NOT NULL
)
SELECT CASE grouping(shelf, maker) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'currency' END AS grain,
    currency, coalesce(shelf, '*') AS category, coalesce(maker, '*') AS brand,
    count(*) AS n_products, min(amount) AS min_amount, max(amount) AS max_amount,
    sum(amount)::DOUBLE / count(*) AS mean_amount, median(amount::DECIMAL(13, 3))::DOUBLE AS median_amount,
    sum(rating)::DOUBLE / count(rating) AS mean_rating
FROM priced GROUP BY currency, ROLLUP (shelf, maker)
"""

PRICE_OUTLIERS = f"""
WITH {LATEST_CTE},
peers AS (
    SELECT category, currency, median(amount::DECIMAL(13, 3)) AS middle, count(*) AS n_peers
    FROM latest WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT category, id, price, amount, currency, middle::DOUBLE AS median_amount, n_peers
FROM latest JOIN peers USING (category, currency) WHERE amount > 10 * middle OR amount * 10 < middle
"""

TOP_BRANDS = f"""
WITH {LATEST_CTE},
brands AS (
    SELECT category, lower(brand) AS brand, count(*) AS n_products,
        count(*) / sum(count(*)) OVER (PARTITION BY category) AS product_share,
        sum(rating)::DOUBLE / count(rating) AS mean_rating
    FROM latest GROUP BY category, lower(brand)
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY n_products DESC, brand))::INTEGER AS place,
    brand, n_products, product_share, mean_rating
FROM brands WHERE brand <> '' QUALIFY place <= 10
"""

ATTRIBUTE_FACETS = f"""
WITH {LATEST_CTE}, {ATTRIBUTES_CTE},
sizes AS (SELECT category, count(*) AS n_records FROM latest GROUP BY category),
counts AS (
    SELECT category, attr_key, attr_value, count(*) AS n_products
    FROM latest JOIN attributes USING (record_id) WHERE attr_value <> '' GROUP BY ALL
)
SELECT category, attr_key, (row_number() OVER (facet ORDER BY n_products DESC, attr_value))::INTEGER AS place,
    attr_value, n_products, (sum(n_products) OVER facet)::BIGINT AS n_with_key, count(*) OVER facet AS n_distinct,
    sum(n_products) OVER facet / n_records AS fill_rate
FROM counts JOIN sizes USING (category)
WINDOW facet AS (PARTITION BY category, attr_key)
QUALIFY place <= 5
"""
