"""Value normalisation so that rows can be hashed and compared by value.

Spark refuses to hash or compare ``map`` columns, and ``xxhash64`` skips
NULLs, so ``(NULL, 'a')`` and ``('a', NULL)`` would hash alike.  The helpers
here rewrite a column into a canonical, comparable form: maps become entry
arrays sorted by key, and every value at every nesting level carries a NULL
flag beside it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def _has_map(dtype: DataType) -> bool:
    if isinstance(dtype, MapType):
        return True
    if isinstance(dtype, ArrayType):
        return _has_map(dtype.elementType)
    if isinstance(dtype, StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return False


def comparable(col: Column, dtype: DataType) -> Column:
    """Equality-comparable form of ``col``: maps become key-sorted entry arrays."""
    if not _has_map(dtype):
        return col
    if isinstance(dtype, MapType):
        entries = F.transform(
            F.map_entries(col),
            lambda e: F.struct(
                comparable(e["key"], dtype.keyType).alias("k"),
                comparable(e["value"], dtype.valueType).alias("v"),
            ),
        )
        return F.array_sort(entries)
    if isinstance(dtype, ArrayType):
        return F.transform(col, lambda x: comparable(x, dtype.elementType))
    fields = [comparable(col[f.name], f.dataType).alias(f.name) for f in dtype.fields]
    return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*fields))


def hashable(col: Column, dtype: DataType) -> Column:
    """Hash-ready form of ``col``: NULL flags at every level, lengths of arrays and maps, maps sorted."""
    if isinstance(dtype, MapType):
        inner = F.array_sort(F.transform(
            F.map_entries(col),
            lambda e: F.struct(hashable(e["key"], dtype.keyType).alias("k"),
                               hashable(e["value"], dtype.valueType).alias("v")),
        ))
    elif isinstance(dtype, ArrayType):
        inner = F.transform(col, lambda x: hashable(x, dtype.elementType))
    elif isinstance(dtype, StructType):
        inner = F.struct(*[hashable(col[f.name], f.dataType).alias(f.name)
                           for f in dtype.fields])
    else:
        inner = col
    if isinstance(dtype, (ArrayType, MapType)):
        # Without the length, a value could move from one array to the next unseen.
        return F.struct(F.when(col.isNotNull(), F.size(col)).alias("n"), inner.alias("v"))
    return F.struct(col.isNull().alias("n"), inner.alias("v"))


def null_safe_equal(left: Column, right: Column, dtype: DataType) -> Column:
    """``left <=> right`` by value, maps included."""
    return comparable(left, dtype).eqNullSafe(comparable(right, dtype))
