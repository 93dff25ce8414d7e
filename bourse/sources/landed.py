"""Readers for landed tables.

A landed table is a Parquet file or folder named ``<name>.parquet`` inside a
landing folder.  It is always read with its declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.sources import schemas
from bourse.sources.storage import is_directory


def landed_path(landing: str, name: str) -> str:
    return f"{landing.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema (no inference)."""
    return spark.read.schema(schemas.LANDED[name]).parquet(landed_path(landing, name))


def stream_landed(spark: SparkSession, landing: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of files.

    A folder ``<name>.parquet/`` is streamed file by file as files land in it.
    A single file ``<name>.parquet`` is streamed from its parent folder with a
    file-name filter, because a file stream source needs a folder.
    """
    path = landed_path(landing, name)
    reader = spark.readStream.schema(schemas.LANDED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(landing)
