"""Versioned writes are atomic: readers see one complete version even if a rerun fails at any point."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from slatewise.operators import properties
from slatewise.plans.items import property_click_rates
from slatewise.sources import sinks, versions
from slatewise.sources.tables import read_table
from slatewise.sources.versions import VersionStore, get_version_store
from tests.helpers import assert_same_table, collect_column, read_csv_rows


def inject_failure(df):
    return df.filter(
        F.assert_true(F.hash(*df.columns) == 0, "stopped on purpose").isNull()
    )


def test_failed_rerun_leaves_totals_unchanged(spark, small, tmp_path, monkeypatch):
    single_batch_clicks = (
        property_click_rates(spark, small, tmp_path, "first")
        .agg(F.sum("clicked_occurrences"))
        .first()[0]
    )
    totals = property_click_rates(spark, small, tmp_path, "second").toArrow()
    original_property_counts = properties.property_counts
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped on purpose"
    ):
        patch.setattr(
            properties,
            "property_counts",
            lambda *args: inject_failure(original_property_counts(*args)),
        )
        property_click_rates(spark, small, tmp_path, "first")
    assert_same_table(
        property_click_rates(spark, small, tmp_path, "second").toArrow(), totals
    )
    assert sum(totals["clicked_occurrences"].to_pylist()) == 2 * single_batch_clicks > 0
    remaining_df = property_click_rates(spark, small, tmp_path, "first", withdraw=True)
    assert (
        remaining_df.agg(F.sum("clicked_occurrences")).first()[0] == single_batch_clicks
    )


def test_export_is_atomic_and_retains_previous_versions(spark, tmp_path):
    path = str(tmp_path / "export.csv")
    for expected in ([], [{"id": "0"}]):
        with pytest.raises(PySparkException, match="stopped on purpose"):
            sinks.write_table(inject_failure(spark.range(5)), path)
        assert read_csv_rows(tmp_path / "export.csv") == expected
        written_df = sinks.write_table(spark.range(1), path)
    assert collect_column(
        sinks.write_table(written_df.selectExpr("id + 7 AS id"), path), "id"
    ) == [7]
    *previous_versions, _ = get_version_store(spark, path).published()
    assert [
        collect_column(spark.read.csv(version, header=True), "id")
        for version in previous_versions
    ] == [["0"], ["0"]]


def test_multiple_tables_are_published_atomically(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))

    def publish(first_df, second_df):
        with store.publishing() as version:
            first_df.write.parquet(f"{version}/first")
            second_df.write.parquet(f"{version}/second")

    def count_rows(version):
        return [
            spark.read.parquet(f"{version}/{name}").count()
            for name in ("first", "second")
        ]

    with pytest.raises(FileNotFoundError):
        store.current()
    publish(spark.range(1), spark.range(1))
    initial_version = store.current()
    with pytest.raises(PySparkException, match="stopped on purpose"):
        publish(spark.range(2), inject_failure(spark.range(2)))
    assert store.current() == initial_version
    publish(spark.range(3), spark.range(3))
    assert (count_rows(initial_version), count_rows(store.current())) == (
        [1, 1],
        [3, 3],
    )

    store.restore(initial_version)
    store.restore(initial_version)
    assert store.current() == initial_version and len(store.published()) == 3
    with pytest.raises(FileNotFoundError):
        store.restore(str(tmp_path / "unfinished"))


@pytest.mark.parametrize(
    "write, suffix", [(sinks.write_parquet, "parquet"), (sinks.write_table, "csv")]
)
def test_readers_use_manifest_after_crash_between_moves(
    spark, tmp_path, monkeypatch, write, suffix
):
    path = str(tmp_path / f"item_metadata.{suffix}")
    original_move = versions.move

    def make_items(n_items):
        return spark.range(n_items).selectExpr("id AS item_id", "'Pool' AS properties")

    def crash_on_move_to_output(spark, source, target):
        if target == path:
            raise SystemExit
        original_move(spark, source, target)

    write(make_items(1), path)
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(versions, "move", crash_on_move_to_output)
        write(make_items(2), path)
    assert collect_column(
        read_table(spark, str(tmp_path), "item_metadata"), "item_id"
    ) == [0, 1]
    write(make_items(3), path)
    assert collect_column(
        read_table(spark, str(tmp_path), "item_metadata"), "item_id"
    ) == [0, 1, 2]
