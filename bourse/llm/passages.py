"""Removal of passages that other documents hold already, by content-defined chunks.

Texts are cut where a gear rolling hash over the last bytes is smallest among
its neighbours, and at line ends.  Such cuts depend on nearby content only, so
a copied passage is cut alike wherever it stands, whatever was inserted before
it.  Chunks that start at a cut and run over at least ``MIN_WORDS`` words are
compared by digest.  The last chunk runs to the end of the text, so that the
chunks of a text cover all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.staging import Staging

#: A chunk has at least so many words, unless it is a whole text.  With the cuts at most ``CUT_WORDS`` words apart, every shared
#: passage of MIN_WORDS + 2 * CUT_WORDS words and the few that fill the hash holds a whole chunk.
MIN_WORDS = 20
CUT_WORDS = 12

#: Random value of each byte for the gear hash, the same in every run.
GEAR = np.random.default_rng(20_177).integers(0, 2**32, 256, dtype=np.uint32)
#: The hash covers the last 2 ** GEAR_DOUBLINGS bytes.
GEAR_DOUBLINGS = 4

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gear values of the last bytes, each shifted by its distance."""
    total = GEAR[data]
    for k in (1 << i for i in range(GEAR_DOUBLINGS)):
        further = total.copy()
        further[k:] += total[:-k] << np.uint32(k)
        total = further
    return total


def chunks(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of each chunk of a text; one of fewer than MIN_WORDS words is a chunk as a whole."""
    data = np.frombuffer(text, dtype=np.uint8)
    edges = np.diff(~SPACE[data], prepend=False, append=False).nonzero()[0]
    starts, ends = edges[::2], edges[1::2]
    n = len(starts)
    if n < MIN_WORDS:
        return starts[:1], ends[-1:]
    hashes = gear_hash(data)[ends - 1]
    windows = np.lib.stride_tricks.sliding_window_view(hashes, CUT_WORDS)
    lines = np.searchsorted(starts, np.flatnonzero(data == 10))
    # Cuts are numbers of the words that follow them.
    cuts = np.unique(np.concatenate([[0, n], lines, windows.argmin(axis=1) + np.arange(1, len(windows) + 1)]))
    last = np.searchsorted(cuts, cuts + MIN_WORDS)
    whole = np.flatnonzero(last < len(cuts))
    first, end = cuts[whole], cuts[last[whole]]
    if end[-1] < n:
        first, end = np.append(first, first[-1]), np.append(end, n)
    return starts[first], ends[end - 1]


CHUNK = "doc_id long, first int, end int, digest_a long, digest_b long"


def document_chunks(documents: DataFrame) -> DataFrame:
    """The chunks of every document that has an id: byte range and 128-bit digest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            for at in range(0, len(ids), 256):
                found = []
                for doc_id, value in zip(ids[at : at + 256], texts[at : at + 256]):
                    text = value.as_buffer().to_pybytes() if value.is_valid else b""
                    first, end = chunks(text)
                    digests = b"".join(xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(first, end))
                    found.append((np.full(len(first), doc_id), first, end, np.frombuffer(digests, "<i8").reshape(-1, 2)))
                ids_, first, end, digests = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids_, pa.int64()),
                        pa.array(first, pa.int32()),
                        pa.array(end, pa.int32()),
                        pa.array(digests[:, 0], pa.int64()),
                        pa.array(digests[:, 1], pa.int64()),
                    ],
                    ["doc_id", "first", "end", "digest_a", "digest_b"],
                )

    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(cut, CHUNK)


def repeated_spans(documents: DataFrame, staging: Staging) -> DataFrame:
    """``(doc_id, spans, copied_from)``: byte ranges that a document with a smaller id holds too."""
    digest = ["digest_a", "digest_b"]
    found = document_chunks(documents)
    keepers = staging.table(
        "keepers",
        found.groupBy(*digest).agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")).where("keeper < last").drop("last"),
    )
    return (
        found.join(keepers, digest)
        .where("keeper < doc_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("spans"), F.sort_array(F.collect_set("keeper")).alias("copied_from"))
    )


def without_spans(text: bytes, spans: list) -> tuple[bytes, int]:
    """The text without the byte ranges (ascending, overlapping ones count once), and how many passages went."""
    kept, at, passages = [], 0, 0
    for first, end in spans:
        if first > at or not passages:
            kept.append(text[at:first])
            passages += 1
        at = max(at, end)
    return b"".join(kept) + text[at:], passages


def remove_repeated_passages(documents: DataFrame, staging: Staging | None = None) -> DataFrame:
    """``documents`` with ``text`` rid of passages that a document with a smaller id holds too.

    Adds ``removed_passages`` (int), ``removed_chars`` (int) and ``copied_from``
    (the documents that keep the removed chunks, ascending), in place of columns
    of these names.  Every row stays; a copy of a whole text is left without
    words, however short it is.  Passages repeated only within one document stay.
    Null texts and those without words stay as they are, as do rows without
    doc_id; rows that share a doc_id count as one document.
    """
    staging = staging or Staging(documents.sparkSession, "passages")

    @F.pandas_udf("text string, removed_passages int")
    def strip(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            if len(found):
                stripped, passages = without_spans(text.encode(), [(s["first"], s["end"]) for s in found])
                rows.append((stripped.decode(), passages))
            else:
                rows.append((text, 0))
        return pd.DataFrame(rows, columns=["text", "removed_passages"])

    spans = repeated_spans(documents.select("doc_id", "text"), staging)
    made = ("removed_passages", "removed_chars", "copied_from")
    columns = [c for c in documents.columns if c not in made]
    # The caller's columns travel in one struct, so that none of them meets a name used here.
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    joined = rows.join(spans, "doc_id", "left").withColumn("stripped", strip("text", F.coalesce("spans", F.array())))
    return joined.select(
        *(F.col("stripped.text").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in columns),
        "stripped.removed_passages",
        F.coalesce(F.length("text") - F.length("stripped.text"), F.lit(0)).alias("removed_chars"),
        F.coalesce("copied_from", F.array().cast("array<long>")).alias("copied_from"),
    )


def novel_text(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated passages; documents of which nothing else is left go.

    Returns the columns of ``documents``, with ``n_chars`` (where there is one) of the text that stays.
    """
    kept = remove_repeated_passages(documents).where("removed_passages = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    if "n_chars" in documents.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("removed_passages") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return kept.select(documents.columns)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that earlier documents hold."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(documents)
