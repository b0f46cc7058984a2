"""An incremental key store for deduplicating new batches without a full scan."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slatewise.operators.ranges import floor_lookup
from slatewise.sources.batches import BatchedTable
from slatewise.sources.folders import child

KEYS_PER_FILE = 2_000_000


class KeyStore:
    """Numbered batches of non-null keys, range-partitioned into files by the key column ``indexed_by``.

    A min/max index per file enables file pruning. If that column is a timestamp, checking a new batch reads only the
    files that cover its own period and its late-arriving rows, regardless of how much history is stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        indexed_by: str,
        keys_per_file: int = KEYS_PER_FILE,
    ):
        index_type = schema[indexed_by].dataType
        index_schema = (
            StructType()
            .add("file", "string")
            .add("low", index_type)
            .add("high", index_type)
        )
        self._keys = BatchedTable(spark, path, schema)
        self._index = BatchedTable(spark, f"{path}_index", index_schema)
        self.spark = spark
        self.indexed_by = indexed_by
        self.keys_per_file = keys_per_file

    def write(self, keys_df: DataFrame, batch_id: int) -> None:
        """Write and index a batch of distinct keys. Reusing a ``batch_id`` overwrites both its keys and its index."""
        range_columns = [self.indexed_by, *keys_df.drop(self.indexed_by).columns]
        n_files = max(math.ceil(keys_df.count() / self.keys_per_file), 1)
        self._keys.write(keys_df.repartitionByRange(n_files, *range_columns), batch_id)
        by_file = self.spark.read.parquet(self._keys.location(batch_id)).groupBy(
            F.expr("_metadata.file_name AS file")
        )
        self._index.write(
            by_file.agg(
                F.min(range_columns[0]).alias("low"),
                F.max(range_columns[0]).alias("high"),
            ),
            batch_id,
        )

    def overlapping_files(
        self, keys_df: DataFrame, batch_ids: Sequence[int]
    ) -> list[str]:
        """Return the batches' files whose range contains any of the keys, or the whole directory of an unindexed batch."""
        indexed_ids = [batch_id for batch_id in batch_ids if self._index.has(batch_id)]
        batch_dirs = {}
        paths = [
            self._keys.location(batch_id)
            for batch_id in sorted(set(batch_ids) - set(indexed_ids))
        ]
        if indexed_ids:
            values_df = keys_df.select(
                F.col(self.indexed_by).alias("high"),
                F.col(self.indexed_by).alias("nearest"),
            )
            files_df = floor_lookup(
                self._index.read_batches(indexed_ids), values_df, "high"
            )
            for batch_id, file_name in (
                files_df.filter("nearest BETWEEN low AND high")
                .select("batch", "file")
                .collect()
            ):
                batch_dirs[batch_id] = batch_dirs.get(batch_id) or self._keys.location(
                    batch_id
                )
                paths.append(child(batch_dirs[batch_id], file_name))
        return paths

    def unseen(self, keys_df: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        """Return exactly the keys that are not in any of the given batches."""
        files = self.overlapping_files(keys_df, batch_ids)
        schema = self._keys.schema
        return (
            keys_df.join(
                self.spark.read.schema(schema).parquet(*files),
                schema.names,
                "left_anti",
            )
            if files
            else keys_df
        )
