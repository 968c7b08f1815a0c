"""Packed columns: one chunk of one event column as a typed struct.

A payload is ``struct<size int, dtype string, longs array<bigint>, doubles
array<double>>``.  ``dtype`` is the NumPy type name of the original column.
Integers, booleans, unsigned masks (same 64 bits) and times (microseconds since
1970-01-01) go in ``longs``; floats are widened exactly into ``doubles``.  The
unused slot is null.  Element ``i`` is the event at position ``i`` of the chunk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evchunk.functions.bits import signed_to_unsigned, unsigned_to_signed

PAYLOAD_TYPE = T.StructType(
    [
        T.StructField("size", T.IntegerType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("longs", T.ArrayType(T.LongType())),
        T.StructField("doubles", T.ArrayType(T.DoubleType())),
    ]
)

# NumPy type names and the Spark types they restore to.
DTYPE_TO_SPARK = {
    "float32": T.FloatType(),
    "float64": T.DoubleType(),
    "int8": T.ByteType(),
    "int16": T.ShortType(),
    "int32": T.IntegerType(),
    "int64": T.LongType(),
    "uint8": T.ShortType(),
    "uint16": T.IntegerType(),
    "uint32": T.LongType(),
    "uint64": T.DecimalType(20, 0),
    "bool": T.BooleanType(),
    "datetime64[us]": T.TimestampNTZType(),
}

FLOAT_DTYPES = {"float32", "float64"}

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def dtype_of(spark_type: T.DataType) -> str:
    """The NumPy type name a Spark column is packed as."""
    if isinstance(spark_type, T.FloatType):
        return "float32"
    if isinstance(spark_type, T.DoubleType):
        return "float64"
    if isinstance(spark_type, T.ByteType):
        return "int8"
    if isinstance(spark_type, T.ShortType):
        return "int16"
    if isinstance(spark_type, T.IntegerType):
        return "int32"
    if isinstance(spark_type, T.LongType):
        return "int64"
    if isinstance(spark_type, T.BooleanType):
        return "bool"
    if isinstance(spark_type, T.DecimalType) and spark_type.precision == 20 and spark_type.scale == 0:
        return "uint64"
    if isinstance(spark_type, T.TimestampNTZType):
        return "datetime64[us]"
    raise TypeError(f"no packed form for Spark type {spark_type.simpleString()}")



def narrow_value(value: Column, dtype: str) -> Column:
    """One value as a number that widens to what its payload holds: masks as signed bits, times as microseconds."""
    if dtype == "uint64":
        return unsigned_to_signed(value)
    if dtype == "datetime64[us]":
        return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), value)
    return value


def pack_array(arr, dtype: str) -> Column:
    """Payload struct for an array column whose elements have NumPy type ``dtype``."""
    a = F.col(arr) if isinstance(arr, str) else arr
    size = F.size(a).cast("int")
    if dtype in FLOAT_DTYPES:
        doubles = F.transform(a, lambda x: x.cast("double"))
        longs = F.lit(None).cast("array<bigint>")
    else:
        longs = F.transform(a, lambda x: narrow_value(x, dtype).cast("bigint"))
        doubles = F.lit(None).cast("array<double>")
    return F.struct(
        size.alias("size"),
        F.lit(dtype).alias("dtype"),
        longs.alias("longs"),
        doubles.alias("doubles"),
    )


def payload_values(payload, dtype: str) -> Column:
    """The array held by a payload, restored to the Spark type of ``dtype``."""
    p = F.col(payload) if isinstance(payload, str) else payload
    target = DTYPE_TO_SPARK[dtype]
    if dtype in FLOAT_DTYPES:
        return F.transform(p.getField("doubles"), lambda x: x.cast(target))
    if dtype == "uint64":
        return F.transform(p.getField("longs"), lambda x: signed_to_unsigned(x))
    if dtype == "datetime64[us]":
        return F.transform(
            p.getField("longs"), lambda x: F.timestamp_add("MICROSECOND", x, F.expr(EPOCH_NTZ))
        )
    if dtype == "bool":
        return F.transform(p.getField("longs"), lambda x: x != 0)
    return F.transform(p.getField("longs"), lambda x: x.cast(target))


def payload_length(payload) -> Column:
    """Length of whichever value slot the payload fills (null when neither is)."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce(F.array_size(p.getField("doubles")), F.array_size(p.getField("longs"))).cast("int")


def payload_as_double(payload) -> Column:
    """Array of the payload's values in double, whatever its slot."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce(
        p.getField("doubles"),
        F.transform(p.getField("longs"), lambda x: x.cast("double")),
    )
