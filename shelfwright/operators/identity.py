"""Product identity resolution: ids shared by multiple items, and items with multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from shelfwright.functions.urls import (
    PRODUCT_MARKER,
    id_matches_url,
    item_code,
    product_id,
)
from shelfwright.operators.components import connected_components
from shelfwright.operators.grouping import count_by_key, join_lookup
from shelfwright.operators.side_files import get_product_photos
from shelfwright.workspace import checkpoint


def collapsed_urls(product_links: DataFrame) -> DataFrame:
    """Find URLs that lost their item code when truncated at "/ref", and count the items with no intact URL."""
    truncated_url = when(~col("url").contains(PRODUCT_MARKER), col("url"))
    link_codes = product_links.select(
        truncated_url.alias("url"), "category", item_code("href").alias("code")
    )
    link_counts = checkpoint(count_by_key(link_codes, link_codes.columns, "n_links"))
    intact_codes = (
        link_counts.filter(col("url").isNull())
        .select("code")
        .distinct()
        .withColumn("intact", lit(True))
    )
    return (
        join_lookup(
            link_counts.filter(col("url").isNotNull()), intact_codes, ["code"], "left"
        )
        .groupBy("url", product_id("url").alias("id"))
        .agg(
            F.sum("n_links").alias("n_links"),
            count_distinct("category").alias("n_categories"),
            count_distinct("code").alias("n_codes"),
            count_distinct(when(col("intact").isNull(), col("code"))).alias(
                "n_codes_lost"
            ),
        )
    )


def find_item_aliases(urls: DataFrame) -> DataFrame:
    """Return each `url` that shares its item code with another, with the id of that code's shortest URL."""
    url_codes = urls.select("url").distinct().withColumn("item_code", item_code("url"))
    url_codes = checkpoint(url_codes).filter(col("item_code").isNotNull())
    items = url_codes.groupBy("item_code").agg(
        count("*").alias("n_urls"),
        product_id(F.min(struct(length("url"), "url"))["url"]).alias("main_id"),
    )
    aliases = join_lookup(url_codes, items.filter(col("n_urls") > 1), ["item_code"])
    return aliases.select(
        "url", product_id("url").alias("id"), "item_code", "n_urls", "main_id"
    )


def product_families(
    bronze: DataFrame, image_files: DataFrame, max_ids_per_photo: int = 10
) -> DataFrame:
    """Return each id with the minimum id and size of its family, the ids connected by shared item codes or photos.

    Ids with the same item code form one node. Nodes that share a photo are linked only to the minimum node among
    them, so the number of edges never exceeds the number of files.
    """
    # Item codes never contain a slash, so the prefix keeps fallback ids from colliding with them.
    node_key = coalesce(item_code("url"), concat(lit("/"), "id"))
    products = checkpoint(
        bronze.filter(id_matches_url()).select("id", node_key.alias("node")).distinct()
    )
    product_photos = join_lookup(
        get_product_photos(image_files, max_ids_per_photo), products, ["id"]
    )
    nodes_by_photo = product_photos.groupBy("photo").agg(
        collect_set("node").alias("nodes")
    )
    edges = nodes_by_photo.select(
        array_min("nodes").alias("a"), explode("nodes").alias("b")
    )
    with_components = join_lookup(
        products, connected_components(edges), ["node"], "left"
    )
    members = checkpoint(
        with_components.select("id", coalesce("component", "node").alias("family"))
    )
    families = members.groupBy("family").agg(
        F.min("id").alias("family_id"), count("*").alias("family_size")
    )
    return join_lookup(members, families, ["family"]).drop("family")


def compute_category_overlap(product_links: DataFrame) -> DataFrame:
    """Compute the sizes, overlap and Jaccard index of each pair of categories that share a product.

    Products are first counted per distinct set of categories. Only those sets are exploded into category pairs,
    all of which appear in the result, so no product-level self-join is needed.
    """
    memberships = product_links.groupBy("id").agg(
        sort_array(collect_set("category")).alias("categories")
    )
    category_sets = checkpoint(count_by_key(memberships, ["categories"], "n_products"))
    exploded = category_sets.select(
        "*", posexplode("categories").alias("position", "category_a")
    )
    sizes = exploded.groupBy("category_a").agg(F.sum("n_products").alias("n_a"))
    later_categories = explode(
        F.slice("categories", col("position") + 2, size("categories"))
    )
    pairs = (
        exploded.select(
            "category_a", later_categories.alias("category_b"), "n_products"
        )
        .groupBy("category_a", "category_b")
        .agg(F.sum("n_products").alias("n_shared"))
    )
    with_sizes = join_lookup(
        join_lookup(pairs, sizes, ["category_a"]),
        sizes.toDF("category_b", "n_b"),
        ["category_b"],
    )
    jaccard = col("n_shared") / (col("n_a") + col("n_b") - col("n_shared"))
    return with_sizes.select(
        "category_a", "category_b", "n_a", "n_b", "n_shared", jaccard.alias("jaccard")
    )
