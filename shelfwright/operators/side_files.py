"""Audits of the sidecar files (about texts and images) stored alongside bronze."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    length,
    lit,
    sha2,
    size,
    when,
)

from shelfwright.functions.images import image_format, is_truncated_jpeg
from shelfwright.operators.grouping import (
    count_by_key,
    join_lookup,
    get_latest_per_key,
    get_top_k_per_key,
)
from shelfwright.workspace import checkpoint


def get_latest_files(files: DataFrame, content_col: str) -> DataFrame:
    """Return `id` and `content_col` from the latest readable file for each id."""
    readable_files = files.filter(col(content_col).isNotNull())
    return get_latest_per_key(
        readable_files, ["id"], ["written_at", "file_path"]
    ).select("id", content_col)


def get_product_photos(
    image_files: DataFrame, max_ids_per_photo: int = 10
) -> DataFrame:
    """Return distinct (photo, id) pairs, where `photo` is a content hash.

    Photos shared by more than `max_ids_per_photo` ids are treated as placeholders and excluded.
    """
    photo_ids = (
        _hash_images(image_files)
        .select(col("content_sha256").alias("photo"), "id")
        .distinct()
    )
    # One id over the limit is enough to detect a placeholder, however many ids share it.
    capped_ids = get_top_k_per_key(
        photo_ids, ["photo"], ["id"], max_ids_per_photo + 1, "holder_no"
    )
    photos = capped_ids.groupBy("photo").agg(collect_list("id").alias("ids"))
    return photos.filter(size("ids") <= max_ids_per_photo).select(
        "photo", explode("ids").alias("id")
    )


def side_file_audit(
    bronze: DataFrame, about_files: DataFrame, image_files: DataFrame
) -> DataFrame:
    """Find ids whose record is missing a text or image file, and orphaned ids that have files but no record."""
    sources = {
        "n_records": bronze.select("id", "record_id").distinct(),
        "n_texts": about_files.filter(col("about").isNotNull()),
        "n_images": image_files.filter(col("content").isNotNull()),
    }
    tagged = reduce(
        DataFrame.union,
        [df.select("id", lit(name).alias("kind")) for name, df in sources.items()],
    )
    counts = tagged.groupBy("id").agg(
        *[count_if(col("kind") == name).alias(name) for name in sources]
    )
    no_text = col("n_texts") == 0
    no_image = col("n_images") == 0
    problem = (
        when(col("n_records") == 0, "orphan")
        .when(no_text & no_image, "no_files")
        .when(no_text, "no_text")
        .when(no_image, "no_image")
    )
    return counts.select("id", problem.alias("problem"), *sources).filter(
        col("problem").isNotNull()
    )


def image_format_audit(image_files: DataFrame) -> DataFrame:
    """Report each image file's size and detected format, and whether it is a truncated JPEG."""
    content = col("content")
    return image_files.select(
        "file_path",
        "id",
        length(content).cast("bigint").alias("n_bytes"),
        image_format(content).alias("real_format"),
        is_truncated_jpeg(content).alias("cut_off"),
    )


def shared_images(image_files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Find images stored under multiple ids and the bytes their duplicates use. Shuffles hashes, not image content."""
    file_counts = checkpoint(
        count_by_key(
            _hash_images(image_files), ["content_sha256", "n_bytes", "id"], "n_files"
        )
    )
    shared_images = (
        file_counts.groupBy("content_sha256", "n_bytes")
        .agg(
            F.sum("n_files").alias("n_files"),
            count("*").alias("n_ids"),
            F.min("id").alias("first_id"),
        )
        .filter(col("n_ids") > 1)
    )
    categories_by_id = bronze.groupBy("id").agg(
        collect_set("category").alias("categories")
    )
    shared_with_ids = join_lookup(
        file_counts.select("content_sha256", "id"), shared_images, ["content_sha256"]
    )
    return (
        join_lookup(shared_with_ids, categories_by_id, ["id"], "left")
        .select(*shared_images.columns, explode_outer("categories").alias("category"))
        .groupBy(*shared_images.columns)
        .agg(count_distinct("category").alias("n_categories"))
        .withColumn("spare_bytes", col("n_bytes") * (col("n_files") - 1))
    )


def _hash_images(image_files: DataFrame) -> DataFrame:
    n_bytes = length("content").cast("bigint")
    return image_files.filter(n_bytes > 0).select(
        sha2("content", 256).alias("content_sha256"), n_bytes.alias("n_bytes"), "id"
    )
