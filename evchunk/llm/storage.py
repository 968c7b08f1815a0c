"""Tables that a job writes for itself and reads again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from evchunk.context import scratch_path


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to the session's shared scratch folder and read back.

    Later steps then neither repeat the work nor depend on any one executor, and
    Spark knows the size of the table when it plans a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
