"""An idempotent upsert target for streaming aggregations.

Each micro-batch's changed rows are written under their batch id (``_batch``)
with dynamic partition overwrite, so a batch replayed after a restart replaces
its own earlier output instead of adding to it.  Reading takes, per key, the
row of the highest batch: the current value of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.sources.store import current_path, read_result, replace_table


class UpsertTable:
    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("_batch", F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch")
            .parquet(current_path(batch.sparkSession, self.path))
        )

    def compact(self, spark: SparkSession) -> None:
        """Fold all batches but the newest into one, numbered -1, holding the current row per key.

        The newest batch keeps its number and rows, since the stream may write it again after a
        restart.  Call it between batches.  The replaced table stays beside the new one until its owner deletes it.
        """
        raw = read_result(spark, self.path)
        newest = raw.agg(F.max("_batch")).first()[0]
        older = self._current(raw.where(F.col("_batch") < newest)).withColumn("_batch", F.lit(-1))
        replace_table(older.unionByName(raw.where(F.col("_batch") == newest)), self.path, partition_by=("_batch",))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._current(read_result(spark, self.path))

    def _current(self, raw: DataFrame) -> DataFrame:
        values = [c for c in raw.columns if c not in self.keys and c != "_batch"]
        latest = raw.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("_batch")).alias("_v")
        )
        return latest.select(*self.keys, *[F.col("_v").getField(c).alias(c) for c in values])
