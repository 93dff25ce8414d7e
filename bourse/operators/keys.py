"""Dense 1-based surrogate keys in a total order, without a single-partition sort of large tables.

``row_number()`` over an unpartitioned window moves every row into one task.
That is kept for a table proven small (the broadcast bounds: measured rows
and bytes), where one task sorts it faster than a distributed numbering.
Otherwise the rows are range-sorted across tasks, tagged with
``monotonically_increasing_id`` (partition index in the upper bits, position
in the lower bits) and written once, so the tags are fixed.  The rows per
partition index form a table with one row per partition; its running total
gives each partition's offset, and key = offset + position + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.plans.joins import MAX_BROADCAST_ROWS, proven_small, sized_broadcast

_POSITION_BITS = 33


def dense_key(
    df: DataFrame, order: list[Column], key: str, staging_path: str, small_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """``df`` with ``key`` = 1-based position in ``order`` (ties in any order).

    For a large table ``staging_path`` receives the sorted, tagged rows and
    the result reads them; one proven to hold at most ``small_rows`` rows
    (and the broadcast byte limit) is numbered in one task.
    """
    if proven_small(df, max_rows=small_rows):
        return df.withColumn(key, F.row_number().over(Window.orderBy(*order)).cast("long"))
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged.write.mode("overwrite").parquet(staging_path)
    stored = df.sparkSession.read.parquet(staging_path)
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition of the sort: a bounded table, fine in one task.
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    keyed = stored.withColumn("_part", part).join(sized_broadcast(offsets), "_part", "inner")
    return keyed.withColumn(key, (F.col("_offset") + position + 1).cast("long")).drop("_mid", "_part", "_offset")
