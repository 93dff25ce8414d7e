"""Near-duplicate documents by SimHash fingerprints, compared tile by tile.

A document's fingerprint is the bitwise majority over the 64-bit hashes of its
word shingles, so similar texts differ in few bits.  All fingerprints within a
bit distance are linked, exactly: they are laid out in tiles by the population
counts of their bit segments, and two tiles are compared (exclusive-or and bit
counts in numpy) only if their population counts allow a distance within the
radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.components import connected_components
from bourse.llm.staging import Staging
from bourse.plans.joins import sized_broadcast

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: Own rows of a tile group; larger cells are split into several groups.
GROUP_ROWS = 16_384
#: Rows by columns of one comparison, small enough for the processor's cache.
TILE = (128, 2_048)
#: Bit segments whose population counts place a fingerprint, by the number of fingerprints up to
#: which they are used.  More segments make smaller tiles with more neighbours; links are the same.
SEGMENTS = {2**14: 1, 2**20: 2, 2**28: 4, 2**63: 8}
#: Hashes whose bits are counted at once.
COUNTED_AT_ONCE = 65_536


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number.

    A-Z are lower-cased, words are runs without ASCII white space, and every
    shingle counts as often as it occurs.  A text with fewer words is one
    shingle; one without words (or null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at : at + COUNTED_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document that has an id."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), simhash("text").alias("fingerprint")
    )


def _cell(fingerprint: Column, segments: int) -> Column:
    """The population counts of the bit segments as digits of one number to the base 128."""
    width = 64 // segments
    mask = (1 << width) - 1 if width < 64 else -1
    parts = [F.bit_count(F.shiftrightunsigned(fingerprint, width * i).bitwiseAND(F.lit(mask))) for i in range(segments)]
    return sum((p.cast("long") * 128**i for i, p in enumerate(parts)), F.lit(0).cast("long"))


def _steps(segments: int, radius: int) -> list[int]:
    """Differences to the cells that hold fingerprints within the radius, one of each pair (and 0)."""
    moves = [()]
    for _ in range(segments):
        moves = [m + (d,) for m in moves for d in range(-radius, radius + 1) if sum(map(abs, m)) + abs(d) <= radius]
    return sorted(s for s in (sum(d * 128**i for i, d in enumerate(m)) for m in moves) if s <= 0)


def _join_trees(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the trees of the rows a[i] and b[i]; root has every row's smallest known relative."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def tile_links(own: np.ndarray, others: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (in own, in others) of all pairs within the radius, tile by tile.

    Both arrays are ascending by population count, so the tiles that may hold a
    partner are one stretch; all others are skipped.
    """
    counts, rows, columns = np.bitwise_count(others).astype(int), *TILE
    for i in range(0, len(own), rows):
        tile = own[i : i + rows]
        ones = np.bitwise_count(tile[[0, -1]]).astype(int)
        first, last = np.searchsorted(counts, [ones[0] - radius, ones[1] + radius + 1])
        for j in range(first, last, columns):
            near = np.bitwise_count(tile[:, None] ^ others[None, j : min(j + columns, last)]) <= radius
            a, b = np.nonzero(near)
            if len(a):
                yield a + i, b + j


def fingerprint_links(nodes: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Edges ``(a, b)`` between the nodes of ``(fingerprint, node)`` that lie within ``radius`` bits.

    Fingerprints must be distinct.  Each tile group returns one edge per linked
    row instead of all its pairs; rows that are linked directly or through
    others in the group stay connected.
    """
    total = nodes.count()
    segments = next(s for most, s in SEGMENTS.items() if total <= most)
    placed = nodes.withColumn("cell", _cell(F.col("fingerprint"), segments))
    sizes = sized_broadcast(placed.groupBy("cell").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("slices")))
    own_slice = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    # A row meets the cells beside it and, within its cell, the slices up to its own.
    met = (
        placed.withColumn("step", F.explode(F.array(*(F.lit(s).cast("long") for s in _steps(segments, radius)))))
        .select("fingerprint", "node", "step", (F.col("cell") + F.col("step")).alias("cell"))
        .join(sizes, "cell")
        .withColumn("last", F.when(F.col("step") == 0, own_slice).otherwise(F.col("slices") - 1))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("last"))))
        .select("cell", "slice", "fingerprint", "node", ((F.col("step") == 0) & (F.col("slice") == F.col("last"))).alias("own"))
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        prints, nodes = group["fingerprint"].to_numpy().view(np.uint64), group["node"].to_numpy()
        order = np.argsort(np.bitwise_count(prints), kind="stable")
        prints, nodes, own = prints[order], nodes[order], np.flatnonzero(group["own"].to_numpy()[order])
        root = np.arange(len(prints))
        for a, b in tile_links(prints[own], prints, radius):
            _join_trees(root, own[a], b)
        least = nodes.copy()
        np.minimum.at(least, root, nodes)
        linked = nodes != least[root]
        return pd.DataFrame({"a": nodes[linked], "b": least[root][linked]})

    return met.groupBy("cell", "slice").applyInPandas(link, "a long, b long")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS, staging: Staging | None = None
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: the group of near-duplicates each document belongs to.

    ``component_id`` is the smallest doc_id that can be reached over links of at
    most ``radius`` differing bits, the document's own included.  Equal texts
    have equal fingerprints and are reduced to one node before any comparison.
    Documents without words (empty, blank or null text) share fingerprint 0 and
    are linked like any others.  Rows without doc_id are left out; repeated
    rows are returned as often as they occur; an empty table gives no rows.
    Other columns are ignored.
    """
    staging = staging or Staging(documents.sparkSession, "simhash")
    prints = staging.table("fingerprints", fingerprints(documents, shingle_words))
    nodes = staging.table("nodes", prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    components = connected_components(fingerprint_links(nodes, radius), staging)
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id stays, once.

    Returns the columns of ``documents``.  Rows without doc_id are left out.
    """
    kept = near_duplicates(documents.select("doc_id", "text")).where("doc_id = component_id").select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
