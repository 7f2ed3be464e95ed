"""Tests for settings validation, the shared folder and the CLI."""

import json
from types import SimpleNamespace

import pytest

from shelfwright.cli import main
from shelfwright.settings import Settings
from shelfwright.workspace import output_folder, shared_folder

REQUIRED_SETTINGS = {
    "origin": "https://other.example.org",
    "base_search_url": "",
    "default_cap": 7,
}


@pytest.mark.parametrize(
    "values",
    [
        {"origin": None},
        {"origin": "https://a.example.org/"},
        {"default_cap": "20"},
        {"max_retries": -1},
        {"soft_markers": "x"},
    ],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError):
        Settings(**values)


def test_missing_setting_fails_before_writing_output(awkward_dir, tmp_path, capsys):
    (tmp_path / "shop.json").write_text(
        json.dumps({"origin": "https://other.example.org"})
    )
    dir_options = ["--input-dir", awkward_dir, "--output-dir", str(tmp_path / "out")]
    with pytest.raises(SystemExit):
        main(["build_catalog", *dir_options, "--settings", str(tmp_path / "shop.json")])
    assert "missing settings: base_search_url, default_cap" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_cli_options_override_settings_file(spark, awkward_dir, tmp_path):
    (tmp_path / "shop.json").write_text(
        json.dumps({**REQUIRED_SETTINGS, "selectors": {"title": "h1"}})
    )
    options = [
        "--settings",
        str(tmp_path / "shop.json"),
        "--default-cap",
        "77",
        "--result-dir",
        str(tmp_path / "result"),
    ]
    main(["attach_categories", "--input-dir", awkward_dir, *options], spark)
    caps = {row.cap for row in spark.read.parquet(str(tmp_path / "result")).collect()}
    assert 77 in caps and not caps & {7, 20}


def test_job_parameters_are_exposed_as_cli_options(spark, awkward_dir, capsys):
    main(
        ["widen_attributes", "--input-dir", awkward_dir, "--keys", "größe", "id"], spark
    )
    assert "attr_id" in capsys.readouterr().out


def test_default_output_is_under_shared_folder(spark):
    assert output_folder(spark, None).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
