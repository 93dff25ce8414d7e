"""Array columns that a plain aggregate would copy again for every element."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements summed at once.
SUMMED_AT_ONCE = 256


def running_sums(values: str) -> Column:
    """The running sums of an array column, block by block, so that long arrays take little more than linear time."""
    count = F.size(values)
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((count - 1) / SUMMED_AT_ONCE).cast("int")),
        lambda i: F.slice(values, i * SUMMED_AT_ONCE + 1, SUMMED_AT_ONCE),
    )
    total = lambda part, start: F.aggregate(part, start, lambda a, b: a + b)

    def append(so_far: Column, block: Column) -> Column:
        sums = F.transform(block, lambda _, i: total(F.slice(block, 1, i + 1), so_far["last"]))
        return F.struct(total(block, so_far["last"]).alias("last"), F.concat(so_far["sums"], sums).alias("sums"))

    start = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("sums"))
    return F.when(count > 0, F.aggregate(blocks, start, append)["sums"]).otherwise(F.array().cast("array<int>"))
