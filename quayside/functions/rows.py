"""Whole-row expressions: float normalisation and row fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_floats(col: Column, dtype: T.DataType) -> Column:
    """Rewrite -0.0 as 0.0 and every NaN as the canonical NaN, also inside structs and arrays.

    Batch grouping already treats these values as equal; streaming state keys and
    hand-made hashes do not, so rows are normalised before either sees them.
    """
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        zero = F.lit(0.0).cast(dtype)
        nan = F.lit(float("nan")).cast(dtype)
        return F.when(F.isnan(col), nan).when(col == zero, zero).otherwise(col)
    if isinstance(dtype, T.ArrayType) and _has_float(dtype):
        return F.transform(col, lambda e: normalize_floats(e, dtype.elementType))
    if isinstance(dtype, T.StructType) and _has_float(dtype):
        fields = [normalize_floats(col.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(col.isNull(), F.lit(None).cast(dtype)).otherwise(F.struct(*fields))
    return col


def _has_float(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_float(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_has_float(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.MapType):
        return _has_float(dtype.keyType) or _has_float(dtype.valueType)
    return False


def with_normalized_floats(df: DataFrame) -> DataFrame:
    """``df`` with every float column normalised by :func:`normalize_floats`."""
    if not any(_has_float(f.dataType) for f in df.schema.fields):
        return df
    return df.select(*[normalize_floats(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
                       for f in df.schema.fields])


def row_fingerprint(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """64-bit hash over every column but ``exclude``; equal rows give equal values."""
    skip = {c.lower() for c in exclude}
    cols = [normalize_floats(F.col(f"`{f.name}`"), f.dataType)
            for f in df.schema.fields if f.name.lower() not in skip]
    return F.xxhash64(*cols)
