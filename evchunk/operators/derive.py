"""Derived columns: computed from stored ones, kept beside them, attached on read.

On event rows a derived column is an expression (no shuffle).  Stored apart,
it is a side table keyed by (dataset, chunkindex, entry) that is joined back to
the base rows, so the base never has to be rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evchunk.errors import ChunkError
from evchunk.operators.chunking import STORE_KEY


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ChunkError(f"derivation needs columns that are not stored: {', '.join(missing)}")


def derive_sum(df: DataFrame, a: str, b: str, name: str = "derived") -> DataFrame:
    """Add ``name = a + b`` computed in double (a float plus an integer is not narrowed)."""
    require_columns(df, [a, b])
    return df.withColumn(name, F.col(a).cast("double") + F.col(b).cast("double"))


def attach_columns(
    base: DataFrame, side: DataFrame, keys: Sequence[str] = STORE_KEY
) -> DataFrame:
    """Line up separately written columns with the base rows by chunk and position.

    A left join: every base row is kept once (the side holds at most one row
    per key) and gets nulls where the side has no value.
    """
    dupes = [c for c in side.columns if c in base.columns and c not in keys]
    if dupes:
        raise ChunkError(f"side columns already exist in the base: {dupes}")
    return base.join(side, list(keys), "left")
