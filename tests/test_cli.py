"""End-to-end CLI tests covering file ingestion, database loads and the dashboard."""

import os
from datetime import date, datetime

import pytest

from evenkeel.cli import EXIT_MISSING_INPUT, JOBS, main
from evenkeel.plans.colocated import BucketedMaster
from evenkeel.sources import tables
from evenkeel.sources.jdbc import Database
from tests.support import assert_same_rows, write_data_dir, write_files
from tests.test_stages import INPUT_FILES, PRIMARY_CSV


def read(spark, path, *columns):
    return spark.read.parquet(str(path)).select(*columns)


def test_dashboard_shows_data_published_by_run(spark, tmp_path):
    jdbc_args = ["--jdbc-url", Database.embedded(spark).url]
    assert (
        main(
            [
                "run",
                write_files(tmp_path / "raw", INPUT_FILES),
                str(tmp_path / "tables"),
                *jdbc_args,
            ]
        )
        == 0
    )
    assert main(["load", str(tmp_path / "tables"), *jdbc_args]) == 0
    assert (
        main(["dashboard", str(tmp_path / "page"), "--select", "gender=F", *jdbc_args])
        == 0
    )

    metrics_df = read(
        spark,
        tmp_path / "page" / "metrics",
        "n_rows",
        "avg_stress",
        "n_low",
        "n_moderate",
        "n_high",
    )
    assert_same_rows(metrics_df, [(3, 10 / 3, 1, 1, 1)])
    options_df = read(spark, tmp_path / "page" / "options", "facet", "option").filter(
        "facet != 'stress_bucket'"
    )
    assert_same_rows(
        options_df, [("gender", "F"), ("gender", "M"), ("department", "Math")]
    )


def test_upload_needs_no_database_and_empty_upload_writes_no_output(spark, tmp_path):
    write_files(tmp_path, {"full.csv": PRIMARY_CSV, "empty.csv": "gender\n"})
    assert (
        main(
            [
                "dashboard",
                str(tmp_path / "page"),
                "--upload",
                str(tmp_path / "full.csv"),
            ]
        )
        == 0
    )
    assert_same_rows(read(spark, tmp_path / "page" / "metrics", "n_rows"), [(8,)])
    assert (
        main(
            [
                "dashboard",
                str(tmp_path / "none"),
                "--upload",
                str(tmp_path / "empty.csv"),
            ]
        )
        == 0
    )
    assert not (tmp_path / "none").exists()


def test_missing_input_has_dedicated_exit_code_and_does_not_block_other_drops(
    spark, tmp_path
):
    files = {f"north/{name}": text for name, text in INPUT_FILES.items()} | {
        "south/notes.txt": "to follow"
    }
    source = write_files(tmp_path / "raw", files)
    assert main(["check", f"{source}/north"]) == 0
    assert main(["check", source]) == EXIT_MISSING_INPUT
    assert (
        main(["transform", f"{source}/south", str(tmp_path / "tables")])
        == EXIT_MISSING_INPUT
    )
    assert main(["extract", source, str(tmp_path / "staging")]) == EXIT_MISSING_INPUT
    assert read(spark, tmp_path / "staging" / "staged", "drop_id").count() == 2
    assert main(["drops", source, str(tmp_path / "all")]) == 0
    report_df = read(
        spark, tmp_path / "all" / "report", "drop_id", "status", "join_key"
    )
    assert_same_rows(
        report_df, [("north", "built", "student_id"), ("south", "missing_input", None)]
    )


def test_manifest_and_pack_include_hidden_and_empty_files(spark, tmp_path):
    source = write_files(
        tmp_path / "raw", {"n/_b.csv": "", "n/.c.csv": "é", "n/.C.csv": "abc"}
    )
    for path in (tmp_path / "raw" / "n").iterdir():
        os.utime(path, ns=(0, 86_400_000_001_000))
    modified_at = datetime(1970, 1, 2, microsecond=1)
    assert main(["pack", source, str(tmp_path / "packed")]) == 0
    for source_args in ([source], [str(tmp_path / "packed"), "--table"]):
        assert main(["manifest", *source_args, str(tmp_path / "list")]) == 0
        assert_same_rows(
            read(spark, tmp_path / "list", "*").drop("drop_id"),
            [
                ("_b.csv", 1, "n/_b.csv", modified_at, 0),
                (".c.csv", 2, "n/.C.csv", modified_at, 3),
            ],
        )


def test_extract_stages_single_source_folder_for_transform(spark, tmp_path):
    assert (
        main(
            [
                "extract",
                write_files(tmp_path / "raw", INPUT_FILES),
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    staged = {
        path.name: path.read_bytes().decode()
        for path in (tmp_path / "out/drops").iterdir()
    }
    assert staged == {name.lower(): text for name, text in INPUT_FILES.items()}


def test_deliver_writes_to_bucketed_master(spark, tmp_path):
    rows = {
        tables.RESPONSES: [{"student_id": 1}],
        tables.PROFILES: [{"student_id": 1, "age": 20}],
    }
    data_dir = write_data_dir(tmp_path / "raw", rows)
    master_dir = str(tmp_path / "master")
    assert main(["deliver", data_dir, master_dir, "--buckets", "2"]) == 0
    assert_same_rows(
        BucketedMaster(spark, master_dir).master().select("age_right"), [(20,)]
    )


@pytest.mark.parametrize("command", ["run", "extract", "transform", "load", "drops"])
def test_missing_arguments_are_rejected(command, capsys):
    with pytest.raises(SystemExit):
        main([command])
    assert "required" in capsys.readouterr().err


def test_named_jobs_and_streams(spark, awkward_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    assert (
        main(["job", "row_counts", awkward_dir, "--output", str(tmp_path / "counts")])
        == 0
    )
    assert read(spark, tmp_path / "counts", "table_name").count() == 5
    assert (
        main(
            [
                "stream",
                "master",
                awkward_dir,
                str(tmp_path / "stream"),
                "--history-end",
                "2025-01-01",
            ]
        )
        == 0
    )
    assert (
        not read(spark, tmp_path / "stream" / "master_table", "stress_bucket")
        .dropna()
        .isEmpty()
    )
