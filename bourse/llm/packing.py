"""Packing of tokenised documents into training sequences with little padding.

Documents are cut into full sequences and a rest.  The lengths of all pieces
form a histogram of fixed size, for which cutting-stock patterns are computed
once; the patterns' slots are then given to the pieces by their rank among
pieces of like length, which Spark does for all documents at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.cutting_stock import plan_bins
from bourse.llm.staging import Staging
from bourse.llm.tokens import default_folder, token_ids

SEQUENCE_TOKENS = 2_048
#: Lengths are rounded up to a multiple of this for planning, so a sequence may lack that many tokens per piece.
LENGTH_STEP = 8
#: The id that ends every document.
DOCUMENT_END = 1
#: Pieces that one task ranks, on average.
RANKED_AT_ONCE = 200_000

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_pieces(documents: DataFrame, tokenizer_dir: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's pieces of at most ``sequence_tokens`` ids, with a checksum of their ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(token_ids(text.as_py(), tokenizer_dir), DOCUMENT_END).astype("<u4")
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start : start + sequence_tokens]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
            names = [part.split()[0] for part in PIECE.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5, names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE)


def _slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """``(size, first, end, each, sequence)``: pieces of a size ranked from first to end go, ``each`` to a
    sequence, into the sequences from ``sequence`` on.

    At most two patterns for each size, so the list has a fixed bound.
    """
    demand = np.array([histogram.get(size, 0) for size in range(1, capacity + 1)])
    given, sequence, slots = np.zeros(capacity, dtype=int), 0, []
    for pattern, count in plan_bins(demand, capacity):
        for i in np.flatnonzero(pattern):
            each = int(pattern[i])
            slots.append((int(i) + 1, int(given[i]), int(given[i]) + each * count, each, sequence))
            given[i] += each * count
        sequence += count
    return slots


def _ranked(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``, from 0 within each ``size``; a size that most pieces share is ranked in many tasks."""
    parts = 1 + pieces.count() // RANKED_AT_ONCE
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        pieces.groupBy("size", "part")
        .agg(F.count("*").alias("n"))
        .select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    place = F.row_number().over(Window.partitionBy("size", "part").orderBy("doc_id", "start"))
    return pieces.withColumn("place", place).join(before, ["size", "part"]).withColumn("rank", F.col("before") + F.col("place") - 1)


def pack(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    staging: Staging | None = None,
) -> DataFrame:
    """One row per piece of a document: where it starts, its length, and its place in a training sequence.

    ``sequence_tokens`` must be a multiple of ``LENGTH_STEP``.  Each id of each
    document lies in exactly one piece, and the pieces of a sequence follow each
    other from offset 0 without gaps.  A null or empty text is one piece with
    the end id alone.  Repeated rows are packed as often as they occur; an empty
    table gives no rows.  Other columns are ignored.
    """
    spark = documents.sparkSession
    staging = staging or Staging(spark, "packing")
    pieces = staging.table("pieces", cut_pieces(documents, tokenizer_dir or default_folder(), sequence_tokens))
    pieces = pieces.withColumn("size", F.ceil(F.col("length") / LENGTH_STEP).cast("int"))
    histogram = {r["size"]: r["count"] for r in pieces.groupBy("size").count().collect()}
    slots = spark.createDataFrame(
        _slots(histogram, sequence_tokens // LENGTH_STEP), "size int, first long, end long, each long, sequence long"
    )
    placed = (
        _ranked(pieces)
        .join(F.broadcast(slots), "size")
        .where("rank >= first and rank < end")
        .withColumn("sequence_id", F.expr("sequence + (rank - first) div each"))
    )
    within = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank")
    offset = F.sum("length").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    return placed.withColumn("offset", offset).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
