"""Tests for text formats, sinks, the shared scratch directory and the CLI."""

import csv
import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from slatewise import cli
from slatewise.plans import ads, items
from slatewise.plans.catalog import COMMANDS, JOBS
from slatewise.schemas import MOVIE_GENRES
from slatewise.session import run_concurrently
from slatewise.sources import delimited, sinks
from slatewise.sources.folders import (
    CHECKPOINT_SETTING,
    discard_scratch,
    exists,
    materialize,
    new_scratch_path,
)
from slatewise.sources.tables import TABLES, read_table
from tests.awkward import TEXTS
from tests.helpers import (
    assert_same_table,
    collect_column,
    make_dataframe,
    settings,
    read_table_rows,
)


def write_delimited(rows: list[dict], table_name: str, path: Path) -> None:
    table = TABLES[table_name]
    with path.open("w", newline="", encoding=table.encoding) as file:
        writer = csv.DictWriter(file, table.schema.names, delimiter=table.sep)
        if table.header:
            writer.writeheader()
        writer.writerows(rows)


def read_part_files(directory: Path) -> str:
    return "".join(
        part.read_bytes().decode() for part in sorted(directory.glob("part-*"))
    )


@pytest.mark.parametrize(
    "name, file_name",
    [
        ("train_log", "train.csv"),
        ("item_metadata", "item_metadata.csv"),
        ("ad_click_log", "ad_click_log.tsv"),
    ],
)
def test_delimited_tables_match_parquet_tables(spark, small, tmp_path, name, file_name):
    rows = [
        {key: None if value == "" else value for key, value in row.items()}
        for row in read_table_rows(small, name)
    ]
    write_delimited(rows, name, tmp_path / file_name)
    assert_same_table(
        read_table(spark, tmp_path, name).toArrow(),
        make_dataframe(spark, rows, TABLES[name].schema).toArrow(),
    )


def test_reads_latin_1_movie_actors_file_with_original_header(spark, tmp_path):
    text = (
        "movieID\tactorID\tactorName\tranking\r\n7\tzoë\tZoë\t2\r\n8\tx\tX\tfirst\r\n"
    )
    (tmp_path / "movie_actors.dat").write_bytes(text.encode("latin-1"))
    assert read_table(spark, tmp_path, "movie_actors").collect() == [
        (7, "zoë", 2),
        (8, "x", None),
    ]


def test_errors_report_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="train.csv"):
        read_table(spark, tmp_path, "train_log")
    (tmp_path / "items.csv").write_text("item_id\n1\n")
    with pytest.raises(ValueError, match="properties"):
        delimited.read_items(spark, str(tmp_path / "items.csv"))


def test_text_output_round_trips(spark, tmp_path):
    genres_df = make_dataframe(
        spark,
        [{"movie_id": index, "genre": text} for index, text in enumerate(TEXTS)],
        MOVIE_GENRES,
    )
    for index, df in enumerate((genres_df, genres_df.select("genre", "movie_id"))):
        assert_same_table(
            sinks.write_table(df, str(tmp_path / str(index))).toArrow(), df.toArrow()
        )


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "train.csv").write_text("precious")
    with pytest.raises(FileExistsError):
        sinks.write_table(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        sinks.write_table(spark.range(1), str(tmp_path / "train.csv"))
    assert (tmp_path / "train.csv").read_text() == "precious"


def test_write_does_not_overwrite_externally_written_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError):
        sinks.write_parquet(spark.range(1), str(tmp_path / "theirs"))
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 3


def test_property_vocabulary_is_written_as_single_json_array(spark, awkward, tmp_path):
    names = collect_column(
        items.property_vocabulary(spark, awkward, tmp_path), "property"
    )
    assert json.loads(read_part_files(tmp_path / "properties.json")) == names


@pytest.mark.parametrize("fmt", ["json", "text"])
def test_vocabulary_round_trips_across_multiple_part_files(spark, tmp_path, fmt):
    names_df = spark.range(500).selectExpr("concat('é \"', id) AS name")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        sinks.write_vocabulary(names_df, "name", str(tmp_path / "names"), fmt)
    assert len(list((tmp_path / "names").glob("part-*"))) > 1
    parse = json.loads if fmt == "json" else str.splitlines
    assert parse(read_part_files(tmp_path / "names")) == collect_column(
        names_df, "name"
    )
    assert collect_column(
        sinks.read_vocabulary(spark, "name", str(tmp_path / "names"), fmt), "name"
    ) == collect_column(names_df, "name")


def test_ad_column_names_are_written_in_order(spark, small, tmp_path):
    names = collect_column(
        ads.ad_one_hot_columns(spark, small, tmp_path), "column_name", "line_no"
    )
    assert read_part_files(tmp_path / "ad_columns.txt").splitlines() == names


def test_read_items_selects_requested_columns(spark, awkward, tmp_path):
    items.item_feature_table(spark, awkward, tmp_path)
    selected_df = delimited.read_items(
        spark, str(tmp_path / "item_features.parquet"), ["views", "property_0_1_star"]
    )
    assert selected_df.columns == ["item_id", "views", "property_0_1_star"]
    assert set(collect_column(selected_df, "property_0_1_star")) == {None, 0, 1}


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={CHECKPOINT_SETTING: checkpoint_dir}, sparkContext=context
    )


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    assert new_scratch_path(
        make_stub_session("yarn", "hdfs:///shared/"), "table"
    ).startswith("hdfs:///shared/slatewise-")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(make_stub_session("yarn", None), "table")


def test_discard_scratch_removes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with discard_scratch(spark):
        inner_path = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert inner_path.exists()
    assert not inner_path.exists() and outer_df.count() == 3


def test_jobs_leave_spark_conf_unchanged(spark, small):
    original_conf = spark.conf.getAll
    JOBS["stream_daily_sessions"](spark, small)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("job", COMMANDS)
def test_every_job_has_cli_command(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--data" in capsys.readouterr().out


def test_cli_reports_missing_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="holds none of train_log.parquet"):
        cli.main(["daily_sessions", "--data", str(tmp_path)])


def test_cli_recommends_verifies_and_scores(spark, small, tmp_path, capsys):
    write_delimited(
        read_table_rows(small, "train_log"), "train_log", tmp_path / "train.csv"
    )
    write_delimited(
        read_table_rows(small, "test_log"), "test_log", tmp_path / "test.csv"
    )
    data_args = ["--data", str(tmp_path)]
    submission_args = ["--submission-file", "submission_popular.csv"]

    cli.main(
        ["popularity_submission", *data_args, "--output", str(tmp_path), "--days", "2"]
    )
    cli.main(
        [
            "verify_submissions",
            *data_args,
            *submission_args,
            "--test-file",
            "test.csv",
            "--save",
            str(tmp_path / "checks"),
        ]
    )
    checks = spark.read.parquet(str(tmp_path / "checks")).first()
    assert checks.columns_ok and checks.n_rows > 0 and checks.extra_sessions == 0

    cli.main(
        [
            "holdout_recommend_verify_score",
            *data_args,
            "--output",
            str(tmp_path),
            "--save",
            str(tmp_path / "trial"),
        ]
    )
    capsys.readouterr()
    cli.main(
        [
            "score_submissions",
            *data_args,
            *submission_args,
            "--ground-truth-file",
            "ground_truth.csv",
        ]
    )
    assert (
        str(spark.read.parquet(str(tmp_path / "trial")).first().mrr)[:10]
        in capsys.readouterr().out
    )


def test_discard_scratch_covers_child_threads_but_not_unrelated_threads(spark):
    def write_scratch_table() -> str:
        return materialize(spark.range(1)).inputFiles()[0]

    with ThreadPoolExecutor(1) as unrelated_pool:
        unrelated_pool.submit(lambda: None).result()
        with discard_scratch(spark):
            (child_path,), unrelated_path = (
                run_concurrently(spark, [write_scratch_table]),
                unrelated_pool.submit(write_scratch_table).result(),
            )
    assert not exists(spark, child_path) and exists(spark, unrelated_path)
