"""DuckDB queries for the sidecar text and image audits."""

SIDE_FILE_AUDIT = """
WITH counts AS (
    SELECT id, coalesce(r.n, 0) AS n_records, coalesce(t.n, 0) AS n_texts, coalesce(i.n, 0) AS n_images
    FROM (SELECT id, count(DISTINCT record_id) AS n FROM bronze_products GROUP BY id) r
    FULL JOIN (SELECT id, count(about) AS n FROM about_files GROUP BY id) t USING (id)
    FULL JOIN (SELECT id, count(content) AS n FROM image_files GROUP BY id) i USING (id)
)
SELECT id,
    CASE WHEN n_records = 0 THEN 'orphan' WHEN n_texts + n_images = 0 THEN 'no_files'
         WHEN n_texts = 0 THEN 'no_text' ELSE 'no_image' END AS problem,
    n_records, n_texts, n_images
FROM counts WHERE least(n_records, n_texts, n_images) = 0 AND greatest(n_records, n_texts, n_images) > 0
"""

IMAGE_FORMAT_AUDIT = """
WITH files AS (SELECT file_path, id, octet_length(content) AS n_bytes, hex(content) AS digits FROM image_files)
SELECT file_path, id, n_bytes,
    CASE WHEN digits IS NULL THEN 'unreadable'
         WHEN digits = '' THEN 'empty'
         WHEN digits LIKE 'FFD8FF%' THEN 'jpeg'
         WHEN digits LIKE '89504E470D0A1A0A%' THEN 'png'
         WHEN digits[:12] IN (hex('GIF87a'), hex('GIF89a')) THEN 'gif'
         WHEN digits[:8] = hex('RIFF') AND digits[17:24] = hex('WEBP') THEN 'webp'
         ELSE 'other' END AS real_format,
    coalesce(digits LIKE 'FFD8FF%' AND digits NOT LIKE '%FFD9', false) AS cut_off
FROM files
"""

SHARED_IMAGES = """
SELECT sha256(content) AS content_sha256, octet_length(content) AS n_bytes,
    count(DISTINCT file_path) AS n_files, count(DISTINCT id) AS n_ids, min(id) AS first_id,
    count(DISTINCT category) AS n_categories, octet_length(content) * (count(DISTINCT file_path) - 1) AS spare_bytes
FROM image_files LEFT JOIN (SELECT DISTINCT id, category FROM bronze_products) USING (id)
WHERE octet_length(content) > 0
GROUP BY content HAVING count(DISTINCT id) > 1
"""
