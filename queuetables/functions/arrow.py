"""Spark-to-Arrow type mapping for values built in Python and returned from Arrow UDFs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import types as T


def arrow_type(dt: T.DataType) -> pa.DataType:
    """The Arrow type Spark expects back from an Arrow UDF declared with ``dt``."""
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, arrow_type(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return pa.list_(arrow_type(dt.elementType))
    if isinstance(dt, T.MapType):
        return pa.map_(arrow_type(dt.keyType), arrow_type(dt.valueType))
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dt, T.TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(dt, T.DecimalType):
        return pa.decimal128(dt.precision, dt.scale)
    simple = {
        T.NullType: pa.null(),
        T.BooleanType: pa.bool_(),
        T.ByteType: pa.int8(),
        T.ShortType: pa.int16(),
        T.IntegerType: pa.int32(),
        T.LongType: pa.int64(),
        T.FloatType: pa.float32(),
        T.DoubleType: pa.float64(),
        T.StringType: pa.string(),
        T.BinaryType: pa.binary(),
        T.DateType: pa.date32(),
    }
    for cls, at in simple.items():
        if isinstance(dt, cls):
            return at
    raise TypeError(f"no Arrow type for {dt.simpleString()}")


def values_to_arrow(values: list, at: pa.DataType) -> tuple[pa.Array, list[int]]:
    """Build an Arrow array from Python values, nulling the ones Arrow rejects.

    Returns the array and the positions that had to be nulled, so callers can report
    them as errors instead of failing a whole batch because of one row.
    """
    try:
        return pa.array(values, type=at), []
    except (pa.ArrowInvalid, pa.ArrowTypeError, OverflowError, TypeError, ValueError):
        pass
    bad = []
    fixed = []
    for i, v in enumerate(values):
        if v is None:
            fixed.append(None)
            continue
        try:
            pa.array([v], type=at)
            fixed.append(v)
        except (pa.ArrowInvalid, pa.ArrowTypeError, OverflowError, TypeError, ValueError):
            fixed.append(None)
            bad.append(i)
    return pa.array(fixed, type=at), bad
