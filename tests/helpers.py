"""Helpers for building small test tables and comparing results."""

import csv
import math
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from slatewise.plans.sql import prepend_shared_ctes
from slatewise.schemas import SESSION_LOG_SCHEMA
from slatewise.sources.tables import TABLES

CLICKOUT = "clickout item"


def make_event(
    step, action_type="interaction item image", reference=None, **overrides
) -> dict:
    """Build a log row with default values. ``impressions`` and ``prices`` may be passed as lists."""
    row = dict.fromkeys(SESSION_LOG_SCHEMA.names) | {
        "user_id": "u",
        "session_id": "s",
        "timestamp": 1000 + step,
        "step": step,
        "action_type": action_type,
        "reference": None if reference is None else str(reference),
        "platform": "PT",
        "city": "Porto, Portugal",
        "device": "desktop",
    }
    joined_lists = {
        name: "|".join(map(str, value))
        for name, value in overrides.items()
        if isinstance(value, list)
    }
    return row | overrides | joined_lists


def make_clickout(step, reference, items, prices=None, **overrides) -> dict:
    return make_event(
        step,
        CLICKOUT,
        reference,
        impressions=items,
        prices=prices or [50] * len(items),
        **overrides,
    )


def make_dataframe(spark, rows, schema=SESSION_LOG_SCHEMA):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write the given tables as Parquet and return the directory. All other tables are written empty."""
    for name, table in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(table.schema)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_sql_with_ctes(data_dir: str, query: str):
    """Run a query with the shared CTEs prepended and return a pandas DataFrame."""
    return run_sql(data_dir, prepend_shared_ctes(query)).to_pandas()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def read_csv_rows(path: Path) -> list[dict]:
    """Read the rows from all part files of a CSV output without using Spark."""
    rows = []
    for part_path in sorted(path.glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


class Prefetched:
    """Run the jobs of a parametrised test concurrently, since small inputs leave most cores idle."""

    def __init__(self):
        self._pool = ThreadPoolExecutor(6)
        self._running = {}

    def result(self, request, compute):
        """Return ``compute(job)`` for the current test case. The first call also runs it for the test's other cases."""
        if request.node.nodeid not in self._running:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            futures = {
                case.nodeid: self._pool.submit(compute, case.callspec.params["job"])
                for case in cases
            }
            wait(futures.values())
            self._running |= futures
        return self._running.pop(request.node.nodeid).result()


def collect_column(df, name: str, order_by=None) -> list:
    """Collect a column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [row[name] for row in df.orderBy(order_by or name).collect()]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)]), [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark, values: dict):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
