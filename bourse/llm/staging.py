"""Intermediate tables of one job, written to the folder that all executors share.

A written table cuts the lineage: when an executor is lost, later steps read
the files again instead of repeating the work that made them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.sources.storage import new_run_dir


#: Rows that a Python worker of these jobs gets at once, at most.  Rows hold whole texts, so Spark's
#: usual 10,000 take hundreds of megabytes in each worker.
ROWS_AT_ONCE = 1_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


class Staging:
    """A fresh folder for one run, and the tables written into it.

    Lowers the session's Arrow batches to ``ROWS_AT_ONCE`` rows if they are larger.
    """

    def __init__(self, spark: SparkSession, label: str):
        if not 0 < int(spark.conf.get(BATCH_ROWS)) <= ROWS_AT_ONCE:
            spark.conf.set(BATCH_ROWS, ROWS_AT_ONCE)
        self.spark = spark
        self.root = new_run_dir(spark, label)

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Writes the rows as table ``name`` and returns the written table."""
        path = f"{self.root}/{name}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
