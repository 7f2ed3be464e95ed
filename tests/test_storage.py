"""Test the readers, sinks and keyed table."""

import csv
import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import inline, raise_error

from shelfwright.plans import archive, bronze, pages, silver
from shelfwright.sources.keyed_table import KeyedTable
from shelfwright.sources.loose_files import read_html_files
from shelfwright.sources.schemas import ABOUT_FILES, BRONZE_FILES, IMAGE_FILES
from shelfwright.sources.tables import SchemaError, read_table
from tests.support.brute_force import CORE_FIELDS, brute_force
from tests.support.pages import make_product_id, make_product_url
from tests.support.plans import count_scanned_rows
from tests.support.tables import (
    assert_dataframe_rows,
    make_timestamp,
    append_rows,
    collect_rows,
    write_tables,
)

CSV_HEADER = ",".join(CORE_FIELDS)


def make_bronze_file_row(category, *codes):
    return (
        f"box/{category}_bronze.csv",
        make_timestamp(0),
        CSV_HEADER
        + "".join(
            f"\r\n{make_product_id(c)},{make_product_url(c)},{c},5 $,4.5,,"
            for c in codes
        ),
    )


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path / "table [1]"),
        "shelf string, id int, version int",
        ["shelf", "id"],
        "shelf",
    )


def upsert(table, *rows):
    table.upsert(table.spark.createDataFrame(rows, table.columns), ["version"])


def test_upserts_keep_the_highest_version_and_write_only_changes(spark, table):
    assert table.read().count() == 0
    upsert(table, ("", 1, 1), ("", 1, 2), ("a", 1, 5), ("b", 1, 1))
    snapshot_df = table.read()
    upsert(table, ("", 1, 3), ("a", 1, 4), ("a", 2, 1))
    upsert(table, ("", 1, 4), ("a", 2, 1))
    assert_dataframe_rows(
        table.read(), [("", 1, 4), ("a", 1, 5), ("a", 2, 1), ("b", 1, 1)]
    )
    assert_dataframe_rows(snapshot_df, [("", 1, 2), ("a", 1, 5), ("b", 1, 1)])
    assert len(get_part_file_mtimes(max(Path(table.path).iterdir()))) == 1


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, table, monkeypatch):
    upsert(table, ("a", 1, 1))
    with pytest.raises(PySparkException):
        table.put(
            table.read().withColumn("version", raise_error("stopped").cast("int"))
        )
    with monkeypatch.context() as patch:
        patch.setattr("shelfwright.sources.filesystem.create_marker", lambda *_: None)
        upsert(table, ("a", 1, 9))
    assert_dataframe_rows(table.read(), [("a", 1, 1)])
    upsert(table, ("a", 1, 2))
    assert_dataframe_rows(table.read(), [("a", 1, 2)])


def test_deltas_larger_than_snapshot_are_compacted_into_new_snapshot(
    table, monkeypatch
):
    monkeypatch.setattr("shelfwright.sources.keyed_table._MAX_LIVE_COMMITS", 3)
    for version in range(4):
        upsert(table, ("a", 0, version), ("a", version, version))
    assert len(table.superseded_folders()) == 3
    assert_dataframe_rows(
        table.read(), [("a", 0, 3), ("a", 1, 1), ("a", 2, 2), ("a", 3, 3)]
    )


def test_small_delta_compaction_and_key_lookup_avoid_full_table_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfwright.sources.keyed_table._MAX_LIVE_COMMITS", 4)
    table = KeyedTable(spark, str(tmp_path / "large"), "id string, version int", ["id"])
    table.put(
        spark.range(0, 40_000, numPartitions=10).selectExpr(
            "md5(string(id)) as id", "0 as version"
        )
    )
    for version in range(1, 6):
        table.put(
            spark.range(version, 7, numPartitions=1).selectExpr(
                "md5(string(id)) as id", f"{version} as version"
            )
        )
        assert (
            len(list(Path(table.path).iterdir())) - len(table.superseded_folders()) < 4
        )
    assert "commit=0000000001" not in "".join(table.superseded_folders())
    matched_df = table.rows_for(spark.range(8).selectExpr("md5(string(id)) as id"))
    assert sorted(row.version for row in matched_df.collect()) == [
        0,
        0,
        1,
        2,
        3,
        4,
        5,
        5,
    ]
    assert 0 < count_scanned_rows(matched_df) < 5_000


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    invalid_df = spark.createDataFrame([("1", "a")], "run_id string, category string")
    invalid_df.write.parquet(f"{tmp_path}/listing_pages.parquet")
    with pytest.raises(
        SchemaError, match="run_id is string, not bigint.*html is missing"
    ):
        pages.read_pages(spark, str(tmp_path))


def test_captures_without_content_are_quarantined(spark, awkward_dir, tmp_path):
    inventory_df = pages.read_pages(spark, awkward_dir, str(tmp_path))
    empty_captures = [row[:4] for row in collect_rows(inventory_df) if not row[-1]]
    assert empty_captures
    assert_dataframe_rows(
        spark.read.parquet(f"{tmp_path}/empty_captures"), empty_captures
    )


def test_seen_ids_are_empty_when_bronze_is_missing(spark, awkward_dir, tmp_path):
    append_rows(tmp_path, "categories", [("tees", 0, None)])
    seen_ids_df = archive.read_seen_ids(spark, str(tmp_path))
    assert (seen_ids_df.count(), seen_ids_df.dtypes) == (
        0,
        archive.read_seen_ids(spark, awkward_dir).dtypes,
    )


def test_rejected_files_are_reported_with_reason(spark, awkward_dir, tmp_path):
    archive.read_bronze_csv(spark, awkward_dir, str(tmp_path))
    reasons = dict(
        spark.read.parquet(f"{tmp_path}/unaccepted_files")
        .select("file_path", "reason")
        .collect()
    )
    assert len(reasons) + len(brute_force(awkward_dir).files) == len(
        brute_force(awkward_dir).raw["bronze_files"]
    )
    assert set(reasons.values()) == {
        "wrong_name",
        "unreadable",
        "empty",
        "wrong_header",
    }


def test_silver_overwrites_only_category_partitions_in_input(spark, tmp_path):
    first_dir = write_tables(
        tmp_path / "first",
        bronze_files=[
            make_bronze_file_row("tees", "A", "B"),
            make_bronze_file_row("hats", "C"),
        ],
    )
    second_dir = write_tables(
        tmp_path / "second", bronze_files=[make_bronze_file_row("tees", "D")]
    )
    for input_dir in (first_dir, second_dir, second_dir):
        stored_df = silver.bronze_to_silver(spark, input_dir, str(tmp_path / "out"))
    assert_dataframe_rows(
        stored_df.select("category", "title"), [("tees", "D"), ("hats", "C")]
    )


@pytest.mark.parametrize("codes", [["A"], []])
def test_category_refresh_does_not_rewrite_other_partitions(spark, tmp_path, codes):
    existing_records = [
        (i, make_timestamp(0), category, "id", "url", "old", *[None] * 5)
        for i, category in enumerate(["tees: 100%", "hats", "caps"])
    ]
    input_dir = write_tables(
        tmp_path / "in",
        bronze_products=existing_records,
        bronze_files=[make_bronze_file_row("tees: 100%", *codes)],
    )
    silver.refresh_silver_category(spark, input_dir, str(tmp_path), "caps")
    mtimes_before = get_part_file_mtimes(tmp_path / "untyped_silver" / "category=hats")
    stored_df = silver.refresh_silver_category(
        spark, input_dir, str(tmp_path), "tees: 100%"
    )
    assert_dataframe_rows(
        stored_df.select("category", "title"),
        [("hats", "old"), *[("tees: 100%", code) for code in codes]],
    )
    assert mtimes_before and mtimes_before == get_part_file_mtimes(
        tmp_path / "untyped_silver" / "category=hats"
    )


def test_exported_files_have_category_header_and_consistent_field_count(
    spark, many_partitions, awkward_dir, tmp_path
):
    bronze.export_bronze_csv(spark, awkward_dir, str(tmp_path), records_per_file=5)
    headers, core_values = {}, []
    for path in get_part_file_mtimes(tmp_path / "bronze_csv"):
        assert path.read_bytes().endswith(b"\r\n")
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header[:7] == CORE_FIELDS and header == headers.setdefault(
            path.parents[1], header
        )
        assert all(len(record) == len(header) for record in records)
        core_values += [record[:7] for record in records]
    assert len(get_part_file_mtimes(tmp_path / "bronze_csv")) > len(headers)
    assert sorted(core_values) == sorted(
        [getattr(record, name) or "" for name in CORE_FIELDS]
        for record in brute_force(awkward_dir).bronze
    )


def test_export_can_be_converted_to_silver(spark, awkward_dir, tmp_path):
    bronze.export_bronze_csv(spark, awkward_dir, str(tmp_path), records_per_file=20)
    expected = [
        (record.category, record.id or None)
        for record in brute_force(awkward_dir).bronze
    ]
    assert_dataframe_rows(
        silver.bronze_to_silver(spark, str(tmp_path)).select("category", "id"), expected
    )


def test_inferred_silver_preserves_every_detail_value(spark, sample_dir):
    rows = silver.silver_with_inferred_types(spark, sample_dir).collect()
    records = [
        record
        for record in brute_force(sample_dir).csv_records
        if record.category == "trail_jackets"
    ]
    n_detail_values = sum(
        value is not None
        for row in rows
        for value in (*row[7:-2], *row.unnamed_details)
    )
    assert n_detail_values == sum(
        bool(value) for record in records for value in record.cells[7:]
    )


@pytest.mark.parametrize(
    "columns",
    [
        {name: name for name in ("inseam_(in.)", "model_no.", "title.short")},
        {name: name for name in ("maker's_`mark`", "`id`", "`")},
        {"*": "*"},
        {"FIT": "attr_FIT", "Fit": "attr_attr_Fit", "fit": "fit", "Origin": "Origin"},
        {
            "Color": "attr_Color",
            "Ragged": "attr_Ragged",
            "ATTR_id": "attr_ATTR_id",
            "id": "attr_id",
        },
    ],
    ids=["dots", "backticks", "star", "case_of_details", "case_of_fixed_columns"],
)
def test_inferred_silver_maps_any_detail_name_to_distinct_typed_column(
    spark, tmp_path, columns
):
    values = range(len(columns))
    content = (
        ",".join([*CORE_FIELDS, *columns])
        + "\r\n"
        + ",".join([*"abcdefg", *map(str, values)])
    )
    input_dir = write_tables(
        tmp_path / "in",
        bronze_files=[("box/tees_bronze.csv", make_timestamp(0), content)],
    )
    result_df = silver.silver_with_inferred_types(
        spark, input_dir, str(tmp_path), "tees"
    )
    expected = dict(
        zip(
            [*CORE_FIELDS, *columns.values(), "ragged", "unnamed_details"],
            [*"abcdefg", *values, False, []],
        )
    )
    for df in (
        result_df,
        spark.read.parquet(f"{tmp_path}/inferred_silver/category=tees"),
    ):
        assert sorted(df.columns) == sorted(expected)
        assert [row.asDict() for row in df.collect()] == [expected]


def test_repair_preserves_replaced_values_and_is_idempotent(spark, tmp_path):
    invalid_pairs = [
        (make_product_id("A"), "see site"),
        ("SKU 7", make_product_url("B")),
        ("SKU 8", "unknown"),
    ]
    records = [
        (i, make_timestamp(0), "tees", *pair, *[None] * 6)
        for i, pair in enumerate(invalid_pairs)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        bronze_products=records * 2,
        product_pages=[(1, make_product_url("A"), 1, make_timestamp(0), None)],
    )
    bronze.repair_product_ids(spark, input_dir, str(tmp_path / "out"))
    stored_df = spark.read.parquet(f"{tmp_path}/out/bronze_products.parquet").select(
        "id", "url", inline("details")
    )
    assert_dataframe_rows(
        stored_df,
        [
            (make_product_id("A"), make_product_url("A"), "url", "see site"),
            (make_product_id("B"), make_product_url("B"), "id", "SKU 7"),
        ],
    )
    rerun_df = bronze.repair_product_ids(spark, str(tmp_path / "out")).select(
        "record_id", "outcome"
    )
    assert_dataframe_rows(rerun_df, [(0, "sound"), (1, "sound"), (2, "unresolved")])


def test_csv_import_is_idempotent(spark, awkward_dir, tmp_path):
    outcomes = [
        row.outcome
        for row in archive.import_bronze_csv(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    ]
    archive.import_bronze_csv(spark, awkward_dir, str(tmp_path))
    merged_df = spark.read.parquet(f"{tmp_path}/bronze_products.parquet")
    assert merged_df.count() == len(brute_force(awkward_dir).bronze) + outcomes.count(
        "inserted"
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_records")
    assert rejected_df.dropna(subset="reason").count() == outcomes.count("rejected")
    (tmp_path / "bronze_files.parquet").symlink_to(
        f"{awkward_dir}/bronze_files.parquet"
    )
    assert {
        row.outcome for row in archive.import_bronze_csv(spark, str(tmp_path)).collect()
    } == {"known", "rejected"}


def test_validation_splits_records_into_clean_and_quarantined(
    spark, awkward_dir, tmp_path
):
    invalid_ids = {
        row.record_id
        for row in bronze.validate_bronze(spark, awkward_dir, str(tmp_path)).collect()
    }
    valid_ids = {
        record.record_id for record in brute_force(awkward_dir).bronze
    } - invalid_ids
    for name, record_ids in [
        ("clean_records", valid_ids),
        ("quarantined_records", invalid_ids),
    ]:
        assert_dataframe_rows(
            spark.read.parquet(f"{tmp_path}/{name}").select("record_id"),
            zip(record_ids),
        )


def test_bronze_compaction_is_idempotent_and_rejects_in_place_output(
    spark, sample_dir, tmp_path
):
    compacted_df = bronze.compact_bronze(spark, sample_dir, str(tmp_path))
    recompacted_df = bronze.compact_bronze(spark, str(tmp_path))
    assert_dataframe_rows(
        recompacted_df.select(compacted_df.columns[:10]),
        [row[:10] for row in collect_rows(compacted_df)],
    )
    with pytest.raises(ValueError, match="must not be the input folder"):
        bronze.compact_bronze(spark, str(tmp_path), f"file:{tmp_path}/")


def test_pivot_supports_arbitrary_attribute_keys(spark, awkward_dir):
    pivoted_df = bronze.widen_attributes(spark, awkward_dir, keys=None)
    expected_columns = [
        "attr_",
        "a.b",
        "attr_attr_x",
        "attr_category",
        "fabric_type",
        "fit_",
        "größe",
        "attr_id",
        "m`k",
        "origin",
    ]
    assert pivoted_df.columns[9:-1] == expected_columns
    assert {row.n_other for row in pivoted_df.collect()} == {0}


def test_pivot_supports_thousands_of_keys(spark, tmp_path):
    details = [{"attr_key": f"k{i}", "attr_value": "v"} for i in range(2_001)]
    input_dir = write_tables(
        tmp_path,
        bronze_products=[
            (1, make_timestamp(0), "tees", "id", "url", *[None] * 5, details)
        ],
    )
    assert bronze.widen_attributes(spark, input_dir, keys=None).first()[9:] == (
        *"v" * 2_001,
        0,
    )


def test_zero_byte_files_produce_rows(spark, tmp_path):
    input_dir = tmp_path / "a collector [1]"
    for name in ("tees_bronze.csv", "about_item/a1.txt", "images/a1.jpg"):
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).touch()
        os.utime(input_dir / name, (0, make_timestamp(5).timestamp()))
    assert_dataframe_rows(
        read_table(spark, str(input_dir), ABOUT_FILES).drop("file_path"),
        [("a1", make_timestamp(5), "")],
    )
    assert_dataframe_rows(
        read_table(spark, str(input_dir), IMAGE_FILES).drop("file_path"),
        [("a1", make_timestamp(5), b"")],
    )
    assert_dataframe_rows(
        read_table(spark, str(input_dir), BRONZE_FILES),
        [(f"file:{input_dir}/tees_bronze.csv", make_timestamp(5), "")],
    )


def test_reads_raw_files_from_collector_directory(spark, tmp_path):
    (tmp_path / "tees_bronze.csv").write_bytes(
        make_bronze_file_row("tees", "A")[2].encode()
    )
    for name, content in {
        "about_item/a1.txt": "Wärm",
        "images/a1.jpg": "bytes",
        "saved pages/1.html": "<p>",
    }.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(content)
    input_dir = str(tmp_path)
    silver_df = silver.bronze_to_silver(spark, input_dir)
    assert_dataframe_rows(
        silver_df.select("category", "title", "amount"), [("tees", "A", 5)]
    )
    assert_dataframe_rows(
        read_table(spark, input_dir, ABOUT_FILES).select("id", "about"),
        [("a1", "Wärm")],
    )
    assert_dataframe_rows(
        read_table(spark, input_dir, IMAGE_FILES).select("id", "content"),
        [("a1", b"bytes")],
    )
    manifest_df = spark.createDataFrame(
        [(1, "saved pages/1.html"), (2, "lost.html")], "page_no int, file_name string"
    )
    assert_dataframe_rows(
        read_html_files(spark, input_dir, manifest_df), [(1, "<p>"), (2, None)]
    )
