"""Token counts of documents in flat token files that have no index.

Such a file holds nothing but ids of fixed width, one document after the other,
each ended by a separator id.  Files are read in blocks, all at once; a search
for the separator finds the ends in each block, and a prefix scan over the
blocks' last ends tells where a document that began in an earlier block starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.staging import Staging

#: Ids in a block: what a task holds at once.
BLOCK_IDS = 2**22
ID_TYPES = {2: "<u2", 4: "<u4"}


def open_folder(path: str) -> tuple[FileSystem, str]:
    """The file system of a path, and the path within it; ``file:/x`` and plain paths are local."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path[len("file:") :]
    return FileSystem.from_uri(path)


def _blocks(spark: SparkSession, folder: str, id_bytes: int, block_ids: int) -> DataFrame:
    """``(path, block, first, ids)``: the stretches of all token files, from the listing alone."""
    files = spark.read.format("binaryFile").load(folder).select("path", F.expr(f"length div {id_bytes}").alias("total"))
    blocks = files.where("total > 0").select("path", "total", F.explode(F.expr(f"sequence(0, (total - 1) div {block_ids})")).alias("block"))
    first = F.col("block") * block_ids
    return blocks.select("path", "block", first.alias("first"), F.least(F.lit(block_ids), F.col("total") - first).alias("ids"))


def document_token_counts(
    spark: SparkSession, folder: str, separator: int, id_bytes: int = 2, block_ids: int = BLOCK_IDS, staging: Staging | None = None
) -> DataFrame:
    """``(path, document, start, n_tokens, closed)`` for each document of the token files in ``folder``.

    ``document`` counts from 0 within its file, ``start`` is the place of its
    first id, and ``n_tokens`` leaves the separator out, so two separators in a
    row enclose a document of no tokens.  Ids after the last separator are a
    document that is not ``closed``.  Empty files have no documents; bytes at a
    file's end that do not fill an id are ignored.
    """
    staging = staging or Staging(spark, "token-files")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, path = open_folder(row["path"])
                with files.open_input_file(path) as data:
                    ids = np.frombuffer(data.read_at(row["ids"] * id_bytes, row["first"] * id_bytes), dtype=ID_TYPES[id_bytes])
                ends = np.flatnonzero(ids == separator) + row["first"]
                yield pa.RecordBatch.from_pylist([row | {"ends": ends}], schema)

    schema = pa.schema([("path", pa.string()), ("block", pa.int64()), ("first", pa.int64()), ("ids", pa.int64()), ("ends", pa.list_(pa.int64()))])
    blocks = _blocks(spark, folder, id_bytes, block_ids)
    spread = blocks.repartition(spark.sparkContext.defaultParallelism * 4, "path", "block")
    found = staging.table("ends", spread.mapInArrow(search, "path string, block long, first long, ids long, ends array<long>"))

    # Stitching needs three numbers of each block, not its ends.
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select("path", "block", F.size("ends").alias("n"), F.get("ends", F.size("ends") - 1).alias("last"), (F.col("first") + F.col("ids")).alias("end"))
    carried = scanned.select(
        "path",
        "block",
        F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("open_since"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents_before"),
    )
    start = F.when(F.col("place") == 0, F.col("open_since")).otherwise(F.get("ends", F.col("place") - 1) + 1)
    closed = (
        found.join(carried, ["path", "block"])
        .select("path", "ends", "open_since", "documents_before", F.posexplode("ends").alias("place", "end"))
        .select("path", (F.col("documents_before") + F.col("place")).alias("document"), start.alias("start"), "end", F.lit(True).alias("closed"))
    )
    tails = scanned.groupBy("path").agg(
        F.sum("n").alias("document"), F.coalesce(F.max("last") + 1, F.lit(0)).alias("start"), F.max("end").alias("end"), F.lit(False).alias("closed")
    )
    return closed.unionByName(tails.where("start < end")).select(
        "path", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "closed"
    )
