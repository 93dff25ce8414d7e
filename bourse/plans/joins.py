"""Joins against small tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side that may be broadcast.  Lookup tables and dimensions stay far
# below this; a side that grows past it is joined with a shuffle instead.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024

# Catalyst's estimate above which a side is not even measured.  Without table
# statistics a filtered or aggregated side is estimated at the size of its
# input, so this gate is loose; the measured bytes are the real bound.
ESTIMATE_GATE_BYTES = 16 * MAX_BROADCAST_BYTES

# Catalyst's estimate when it knows nothing about a side (e.g. rows built in memory).
_UNKNOWN_SIZE = 2**63 - 1

# Bytes counted per row on top of its values (row header and field offsets).
ROW_OVERHEAD_BYTES = 16


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the optimised plan."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


# Bytes of fixed-width values by type (others count 8).
_FIXED_WIDTH = [
    ((T.BooleanType, T.ByteType), 1),
    ((T.ShortType,), 2),
    ((T.IntegerType, T.FloatType, T.DateType), 4),
    ((T.DecimalType, T.DayTimeIntervalType, T.YearMonthIntervalType), 16),
]


def _fixed_width(t: T.DataType) -> int:
    for kinds, width in _FIXED_WIDTH:
        if isinstance(t, kinds):
            return width
    return 8


def value_bytes(field: T.StructField) -> Column:
    """Bytes of one column's value: text and binary by length, nested values by their JSON text."""
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(t, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        return F.coalesce(F.octet_length(F.to_json(c)), F.lit(0))
    return F.lit(_fixed_width(t))


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Exact rows and approximate in-memory bytes of ``df``, from one aggregate."""
    row = F.lit(ROW_OVERHEAD_BYTES)
    for field in df.schema.fields:
        row = row + value_bytes(field)
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(row), F.lit(0))).first()
    return int(rows), int(size)


def proven_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` is measured to hold at most ``max_rows`` rows and ``max_bytes`` bytes.

    The side's rows and bytes come from one aggregate (cheap over a small
    side).  A side whose Catalyst estimate is far beyond the byte limit is not
    measured at all; an unknown estimate is measured.
    """
    estimate = estimated_bytes(df)
    if ESTIMATE_GATE_BYTES < estimate < _UNKNOWN_SIZE:
        return False
    rows, size = measured_size(df)
    return rows <= max_rows and size <= max_bytes


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when the side is proven small, else ``df`` unchanged.

    Beyond the limits the planner falls back to a shuffle join, and adaptive
    execution may still pick a broadcast once it has measured the real size.
    """
    if proven_small(df, max_rows, max_bytes):
        return F.broadcast(df)
    return df
