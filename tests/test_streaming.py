"""Streaming and incremental jobs reach the same final state regardless of batch boundaries or interruptions."""

import pyarrow.parquet as pq
import pytest

from slatewise.plans import items
from slatewise.plans.catalog import JOBS
from slatewise.plans.sql import get_job_sql
from tests.helpers import assert_same_table, run_sql, read_table_rows, write_tables

NUM_PARTS = 3


def write_part_files(source_dir: str, target_dir, table_name: str, parts) -> None:
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    (target_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    for part in parts:
        pq.write_table(
            table.take(list(range(part, len(table), NUM_PARTS))),
            target_dir / f"{table_name}.parquet" / f"{part}.parquet",
        )


@pytest.mark.parametrize("named", [False, True], ids=["by path", "by name"])
def test_incremental_property_counts_handle_late_data_and_reruns(
    spark, awkward, tmp_path, named
):
    log = read_table_rows(awkward, "train_log")
    metadata = read_table_rows(awkward, "item_metadata")
    late_row = next(
        row for row in log if row["reference"] in (row["impressions"] or "").split("|")
    )
    log.remove(late_row)
    for run_index, (batch_name, rows) in enumerate(
        [
            ("even", log[::2]),
            ("odd", log[1::2]),
            ("late", [late_row]),
            ("even", log[::2]),
        ]
    ):
        batch_dir = tmp_path / (str(run_index) if named else batch_name)
        batch_dir.mkdir(exist_ok=True)
        data_dir = write_tables(batch_dir, train_log=rows, item_metadata=metadata)
        rates_df = items.property_click_rates(
            spark, data_dir, tmp_path / "output", batch_name if named else None
        )
    assert_same_table(
        rates_df.toArrow(), run_sql(awkward, get_job_sql("property_click_rates"))
    )
