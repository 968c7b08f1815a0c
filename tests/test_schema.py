import pytest
from pyspark.sql import types as T

from evchunk.errors import ChunkError
from evchunk.operators.derive import derive_sum


def test_missing_input_is_named(spark):
    df = spark.createDataFrame([(1.5,)], "a float")
    with pytest.raises(ChunkError, match="b"):
        derive_sum(df, "a", "b")
