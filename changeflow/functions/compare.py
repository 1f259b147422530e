"""Change tests: decide whether two versions of a row differ.

Two values are *equivalent* when both are NULL, or both are non-NULL and
equal; NaN equals NaN and -0.0 equals 0.0 (Spark's ``<=>`` already behaves
this way for floating point).  Maps have no ordering, so they are compared as
their entries sorted by key; maps nested in structs or arrays are normalised
the same way.  Equivalence is an equivalence relation, which lets a sequence
of loads be classified by comparing each row with its predecessor only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def comparable(col: Column, dtype: T.DataType) -> Column:
    """Rewrite a value so that ``<=>`` on it means equivalence (maps sorted)."""
    if isinstance(dtype, T.MapType):
        entries = F.map_entries(col)
        inner = T.StructType(
            [T.StructField("key", dtype.keyType), T.StructField("value", dtype.valueType)]
        )
        if _has_map(inner):
            entries = F.transform(entries, lambda e: comparable(e, inner))
        return F.array_sort(entries)
    if isinstance(dtype, T.ArrayType) and _has_map(dtype.elementType):
        return F.transform(col, lambda e: comparable(e, dtype.elementType))
    if isinstance(dtype, T.StructType) and _has_map(dtype):
        return F.when(col.isNull(), F.lit(None)).otherwise(
            F.struct(*[comparable(col[f.name], f.dataType).alias(f.name) for f in dtype.fields])
        )
    return col


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return False


def equivalent(left: list[Column], right: list[Column], types: list[T.DataType] | None = None) -> Column:
    """True when every pair of values is equivalent (NULL-safe); never NULL."""
    if types is None:
        types = [None] * len(left)
    terms = [
        (comparable(a, t) if t is not None else a).eqNullSafe(comparable(b, t) if t is not None else b)
        for a, b, t in zip(left, right, types)
    ]
    if not terms:
        return F.lit(True)
    return reduce(lambda x, y: x & y, terms)


def changed(left: list[Column], right: list[Column], types: list[T.DataType] | None = None) -> Column:
    """True when any business value differs: the merge's update condition.

    A table with no value columns never changes (the test is ``false``).
    """
    return ~equivalent(left, right, types)
