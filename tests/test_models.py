"""Evaluate the models on held-out products."""

import math
from statistics import mean, median

import pytest

from shelfwright.plans import archive, models
from tests.support.brute_force import brute_force, group_rows
from tests.support.tables import make_timestamp, write_tables


def make_bronze_record(
    record_id, product_id, category, title, price=None, details=None
):
    return (
        record_id,
        make_timestamp(record_id),
        category,
        product_id,
        "url",
        title,
        price,
        None,
        None,
        None,
        details,
    )


def write_sample_tables(data_dir, records, **tables):
    return write_tables(
        data_dir,
        categories=[("hats", 0, None), ("tees", 1, None)],
        bronze_products=records,
        **tables,
    )


def test_holdout_accuracy_meets_threshold_and_matches_report(
    spark, sample_dir, tmp_path
):
    rows = models.classify_category(spark, sample_dir, str(tmp_path)).collect()
    accuracy = mean(row.predicted == row.category for row in rows)
    assert accuracy >= 0.7
    assert all(row.id[0] in "012" and 0 <= row.confidence <= 1 for row in rows)
    report = {
        row.category: row.accuracy
        for row in spark.read.parquet(f"{tmp_path}/category_accuracy").collect()
    }
    assert report.pop(None) == pytest.approx(accuracy)
    assert set(report) == {row.category for row in rows}


def test_classifier_ignores_case_and_holdout_labels(spark, tmp_path):
    training = [
        make_bronze_record(1, "a", "hats", "Wool Beanie"),
        make_bronze_record(2, "b", "tees", "Cotton Tee"),
        make_bronze_record(3, "c", "gone", "Wool"),
    ]
    holdout = [
        make_bronze_record(4, "0", "tees", "WOOL BEANIE"),
        make_bronze_record(5, "1", "tees", "wool beanie"),
        make_bronze_record(6, "2", "tees", None),
    ]
    rows = sorted(
        models.classify_category(
            spark, write_sample_tables(tmp_path, training + holdout * 5)
        ).collect()
    )
    assert rows[0][2:] == rows[1][2:] and rows[0].predicted == "hats"
    assert len(rows) == 3 and rows[2].predicted in ("hats", "tees")


def test_captured_product_predictions_mostly_match_listing_categories(
    spark, sample_dir
):
    reference = brute_force(sample_dir)
    rows = models.classify_captured_products(spark, sample_dir).collect()
    assert sorted(row.id for row in rows) == sorted(
        {r.id for r in reference.records.values()} - {r.id for r in reference.bronze}
    )
    for row in rows:
        listed = {
            link.category for link in reference.links if link.id == row.id
        } & reference.categories.keys()
        assert (row.n_listed, row.agrees) == (
            len(listed),
            row.predicted in listed if listed else None,
        )
    assert mean(row.agrees for row in rows if row.n_listed) >= 0.65


def test_classifier_falls_back_to_non_placeholder_images_when_text_is_missing(
    spark, tmp_path
):
    hats = [make_bronze_record(i, f"a{i}", "hats", "Wool Beanie") for i in range(11)]
    tees = [
        make_bronze_record(20 + i, f"b{i}", "tees", "Cotton Tee") for i in range(11)
    ]
    holdout = [
        make_bronze_record(40, "0", "tees", None),
        make_bronze_record(41, "1", "tees", None),
        make_bronze_record(42, "2", "hats", "Wool Beanie"),
    ]
    images = [(product_id, b"photo") for product_id in ("b0", "b1", "0", "2")]
    images += [
        (product_id, b"placeholder") for product_id in ("1", *(hat[3] for hat in hats))
    ]
    files = [
        (str(i), product_id, make_timestamp(0), content)
        for i, (product_id, content) in enumerate(images)
    ]
    input_dir = write_sample_tables(tmp_path, hats + tees + holdout, image_files=files)
    rows = sorted(models.classify_from_images(spark, input_dir).collect())
    assert [row.photo_known for row in rows] == [True, False, True]
    assert (rows[0].predicted, rows[2].predicted) == ("tees", "hats")


def test_image_classifier_beats_majority_baseline_without_text(spark, sample_dir):
    rows = [
        row
        for row in models.classify_from_images(spark, sample_dir).collect()
        if row.photo_known
    ]
    # With the text removed, a text-only model predicts the same class for every product.
    baseline_accuracy = max(
        mean(row.category == candidate.category for row in rows) for candidate in rows
    )
    assert (
        mean(row.predicted_without_text == row.category for row in rows)
        > 2 * baseline_accuracy
    )


def test_price_estimates_beat_constant_baseline(spark, sample_dir, tmp_path):
    rows = models.estimate_prices(spark, sample_dir, str(tmp_path)).collect()
    assert all(
        0 < row.estimate < math.inf and (row.amount is None) == (row.usage == "missing")
        for row in rows
    )
    error = median(
        abs(math.log(row.estimate / float(row.amount)))
        for row in rows
        if row.usage == "holdout"
    )
    report = spark.read.parquet(f"{tmp_path}/price_error").first()
    assert report.model_error == pytest.approx(error, rel=0.05)
    assert error <= 0.6 * report.constant_error


def test_holdout_prices_do_not_leak_into_training(spark, tmp_path):
    training = [
        make_bronze_record(1, "a", "hats", "Wool Beanie", "10 $"),
        make_bronze_record(2, "b", "hats", "Wool Cap", "10 $"),
    ]
    to_score = [
        make_bronze_record(3, "0", "hats", "Wool Beanie", "90 $"),
        make_bronze_record(4, "c", "unseen", "Silk Scarf", "See options"),
    ]
    rows = sorted(
        models.estimate_prices(
            spark, write_sample_tables(tmp_path, training + to_score)
        ).collect()
    )
    assert [row.usage for row in rows] == ["holdout", "missing"]
    assert [row.estimate for row in rows] == pytest.approx([10, 10])


def test_recovered_keys_match_header_for_first_records(spark, sample_dir):
    rows = models.recover_detail_keys(spark, sample_dir).collect()
    assert (
        mean(row.predicted_key == row.header_key for row in rows if row.record_no == 1)
        >= 0.95
    )


def test_realignment_recovers_correct_unique_keys_and_stores_details(
    spark, sample_dir, tmp_path
):
    rows = archive.realign_bronze_csv(spark, sample_dir, str(tmp_path)).collect()
    reference = brute_force(sample_dir)
    assert len(rows) == sum(
        bool(value) for record in reference.csv_records for value in record.cells[7:]
    )
    recovered = [row for row in rows if row.key_from == "recovered"]
    assert len(
        {
            (row.file_path, row.record_no, row.attr_key)
            for row in recovered
            if row.attr_key is not None
        }
    ) == len(recovered)
    entries = {
        (r.id, entry["attr_value"], entry["attr_key"])
        for r in reference.bronze
        for entry in r.details or ()
        if entry
    }
    ground_truth = group_rows(entries, lambda entry: entry[:2])
    unambiguous = [
        row
        for row in recovered
        if len(ground_truth.get((row.id, row.attr_value), ())) == 1
    ]
    assert (
        mean(
            row.attr_key == ground_truth[row.id, row.attr_value][0][2]
            for row in unambiguous
        )
        >= 0.9
    )
    stored = (
        spark.read.parquet(f"{tmp_path}/bronze_products.parquet")
        .selectExpr("id", "inline(details)")
        .collect()
    )
    assert {
        (row.id, row.attr_key, row.attr_value)
        for row in rows
        if row.outcome == "inserted"
    } < set(stored)


def test_every_detail_value_gets_a_key(spark, awkward_dir):
    rows = models.recover_detail_keys(spark, awkward_dir).collect()
    expected_cells = [
        (*r.key, position, value, dict(enumerate(r.header)).get(position))
        for r in brute_force(awkward_dir).csv_records
        for position, value in enumerate(r.cells)
        if position >= 7 and value
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected_cells)
    assert all(row.predicted_key is not None for row in rows)


@pytest.mark.parametrize("n_examples", [0, 1])
def test_models_handle_zero_or_one_training_example(spark, tmp_path, n_examples):
    training = [
        make_bronze_record(
            1, "a", "hats", None, "5 $", [{"attr_key": "size", "attr_value": "L"}]
        )
    ][:n_examples]
    files = [
        (
            "tees_bronze.csv",
            make_timestamp(0),
            "id,url,title,price,rating,brand,color\n,,,,,,,,unseen",
        )
    ]
    input_dir = write_sample_tables(
        tmp_path,
        [*training, make_bronze_record(2, "0", "tees", "Tee", "9 $")],
        bronze_files=files,
    )
    predictions = [
        models.classify_category(spark, input_dir).first().predicted,
        models.classify_from_images(spark, input_dir).first().predicted,
        models.estimate_prices(spark, input_dir).first().estimate,
        models.recover_detail_keys(spark, input_dir).first().predicted_key,
    ]
    assert predictions == (
        ["hats", "hats", pytest.approx(5), "size"] if n_examples else [None] * 4
    )
