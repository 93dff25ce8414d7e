"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and Hadamard transforms, three times) turns
a unit vector; the signed axis it then lies closest to is its hash.  Two such
hashes together name a bucket, and each of several tables turns differently.  A
query looks into its likeliest buckets in every table, and all vectors found
there are ranked by exact cosine.  How many buckets it takes is measured on a
few sample vectors: the closer the neighbours of a growing table are, the smaller
the share of the table that has to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.staging import Staging
from bourse.plans.joins import sized_broadcast

TABLES = 4
#: Share of the true neighbours that the buckets hold for the sample vectors.
RECALL = 0.96
#: Vectors whose true neighbours are searched to choose the number of buckets.
SAMPLE = 128
NEIGHBOURS = 5
#: Vectors of one first hash that a task compares, on average; more are searched in several tasks.
SLICE_ROWS = 10_000
#: Cosines that are held at once.
BLOCK = 2**21

ROTATIONS = 3
SEED = 6


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """The Hadamard transform of every row; rows have a power of two columns."""
    n, d = rows.shape
    half = 1
    while half < d:
        pairs = rows.reshape(n, d // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, d)
        half *= 2
    return rows


def axis_gaps(vectors: np.ndarray, table: int, turn: int) -> np.ndarray:
    """For each row, how far every signed axis lies behind the nearest one after a pseudo-rotation, squared."""
    n, d = vectors.shape
    width = 1 << (d - 1).bit_length()
    turned = np.zeros((n, width))
    turned[:, :d] = vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    for signs in np.random.default_rng([SEED, table, turn, width]).choice([-1.0, 1.0], (ROTATIONS, width)):
        turned = _hadamard(turned * signs) / np.sqrt(width)
    signed = np.concatenate([turned, -turned], axis=1)
    return (signed.max(axis=1, keepdims=True) - signed) ** 2


def likeliest_buckets(vector: np.ndarray, table: int, probes: int | None) -> np.ndarray:
    """Which pairs of axes (first by second) are among the ``probes`` likeliest buckets of a vector's neighbours."""
    first, second = (axis_gaps(vector[None], table, turn)[0] for turn in (0, 1))
    gaps = first[:, None] + second[None, :]
    if probes is None or probes >= gaps.size:
        return np.ones(gaps.shape, dtype=bool)
    return gaps <= np.partition(gaps, probes - 1, axis=None)[probes - 1]


def _matrix(packed: pd.Series, number: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype=number).reshape(len(packed), -1).astype(float)


def _held(vectors: DataFrame, tables: int, number: str) -> DataFrame:
    """``(vec_id, packed, dims, bucket, second)``: every vector once in each table, by its first and second hash."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, rows in batch.groupby(batch["embedding"].map(len)):
                matrix = np.stack(rows["embedding"]).astype(number)
                packed = [row.tobytes() for row in matrix]
                for table in range(tables):
                    first, second = (axis_gaps(matrix.astype(float), table, turn).argmin(axis=1) for turn in (0, 1))
                    yield pd.DataFrame(
                        {"vec_id": rows["vec_id"], "packed": packed, "dims": dims, "bucket": first * tables + table, "second": second}
                    )

    return vectors.select("vec_id", "embedding").mapInPandas(place, "vec_id long, packed binary, dims int, bucket int, second int")


def _asked(queries: DataFrame, tables: int, probes: int | None, number: str) -> DataFrame:
    """``(vec_id, packed, dims, bucket, seconds)``: every query for each first hash of its buckets, with the second ones as a mask."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for vec_id, embedding in zip(batch["vec_id"], batch["embedding"]):
                vector = np.asarray(embedding).astype(number)
                for table in range(tables):
                    likely = likeliest_buckets(vector.astype(float), table, probes)
                    first = np.flatnonzero(likely.any(axis=1))
                    seconds = [row.tobytes() for row in np.packbits(likely[first], axis=1)]
                    yield pd.DataFrame(
                        {"vec_id": vec_id, "packed": vector.tobytes(), "dims": len(vector), "bucket": first * tables + table, "seconds": seconds}
                    )

    return queries.select("vec_id", "embedding").mapInPandas(place, "vec_id long, packed binary, dims int, bucket int, seconds binary")


def closest(query_ids, queries: np.ndarray, wanted: np.ndarray, ids, candidates: np.ndarray, second: np.ndarray, k: int) -> pd.DataFrame:
    """The k candidates of largest cosine for each query, itself excluded; ties go to the smaller id.

    A query is compared with those candidates whose ``second`` hash it wants:
    ``wanted`` has a row per query and a column per hash.  Candidates ascend by it.
    """
    found = []
    query_size, size = np.sqrt((queries**2).sum(axis=1)), np.sqrt((candidates**2).sum(axis=1))
    unit, step = candidates / size[:, None], max(1, BLOCK // len(candidates))
    axes, starts = np.unique(second, return_index=True)
    # So many places hold k different ids, even if some ids have several vectors.
    places = min(len(candidates), k + len(ids) - len(np.unique(ids)))
    rounding = 4 * (candidates.shape[1] + 4) * np.finfo(float).eps * query_size
    for at in range(0, len(queries), step):
        some = slice(at, at + step)
        rough = np.full((len(queries[some]), len(candidates)), -np.inf)
        for axis, start, end in zip(axes, starts, [*starts[1:], len(candidates)]):
            who = np.flatnonzero(wanted[some, axis])
            rough[who, start:end] = queries[some][who] @ unit[start:end].T
        rough[query_ids[some, None] == ids[None, :]] = -np.inf
        # All that tie with the last place within rounding stay, for their exact order is not known yet.
        last = np.partition(rough, len(candidates) - places, axis=1)[:, len(candidates) - places]
        row, column = np.nonzero((rough >= (last - rounding[some])[:, None]) & (rough > -np.inf))
        row += at
        # Row by row, so that equal vectors get equal scores wherever they stand.
        score = np.empty(len(row))
        pairs = max(1, BLOCK // candidates.shape[1])
        for first in range(0, len(row), pairs):
            r, c = row[first : first + pairs], column[first : first + pairs]
            score[first : first + pairs] = (queries[r] * candidates[c]).sum(axis=1) / (query_size[r] * size[c])
        rows = pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[column], "score": score})
        rows = rows[rows["query_id"] != rows["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        found.append(rows.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k))
    return pd.concat(found)


def _search(queries: DataFrame, vectors: DataFrame, k: int, tables: int, probes: int | None, number: str) -> DataFrame:
    """``(query_id, vec_id, score)``: the k nearest of each query among the vectors in its buckets."""
    held, asked, key = _held(vectors, tables, number), _asked(queries, tables, probes, number), ["dims", "bucket"]
    # One row per first hash: as many as a table has signed axes.
    parts = sized_broadcast(held.groupBy(*key).agg(F.ceil(F.count("*") / SLICE_ROWS).cast("int").alias("parts")))
    held = held.join(parts, key).withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")
    asked = asked.join(parts, key).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = held.sort_values("second")
        wanted = np.unpackbits(np.frombuffer(b"".join(asked["seconds"]), dtype=np.uint8).reshape(len(asked), -1), axis=1).astype(bool)
        queries, candidates = _matrix(asked["packed"], number), _matrix(held["packed"], number)
        return closest(
            asked["vec_id"].to_numpy(), queries, wanted, held["vec_id"].to_numpy(), candidates, held["second"].to_numpy(), k
        )

    key = [*key, "slice"]
    found = asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def needed_probes(vectors: DataFrame, k: int, tables: int) -> int:
    """Buckets per table that hold ``RECALL`` of the k nearest neighbours of ``SAMPLE`` vectors.

    The sample is compared with all vectors, each task keeping k for each of
    its vectors; only the sample and its neighbours reach the driver.
    """
    order = F.xxhash64("vec_id", F.lit(SEED))
    sample = [np.asarray(r["embedding"], dtype=float) for r in vectors.orderBy(order).limit(SAMPLE).collect()]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, rows in batch.groupby(batch["embedding"].map(len)):
                asked = [i for i, v in enumerate(sample) if len(v) == dims]
                if not asked:
                    continue
                matrix = np.stack(rows["embedding"]).astype(float)
                unit = matrix / np.sqrt((matrix**2).sum(axis=1, keepdims=True))
                cosine = unit @ np.array([sample[i] / np.sqrt((sample[i] ** 2).sum()) for i in asked]).T
                near = np.argsort(-cosine, axis=0, kind="stable")[: k + 1]
                yield pd.DataFrame(
                    {
                        "sample": np.tile(asked, len(near)),
                        "cosine": np.take_along_axis(cosine, near, 0).ravel(),
                        "vector": [unit[i].tolist() for i in near.ravel()],
                    }
                )

    near = vectors.select("embedding").mapInPandas(compare, "sample int, cosine double, vector array<double>")
    place = F.row_number().over(Window.partitionBy("sample").orderBy(F.desc("cosine")))
    found = near.withColumn("place", place).where(F.col("place") <= k + 1).where("place > 1").collect()
    ranks = []
    for r in found:
        vector, other = sample[r["sample"]], np.array(r["vector"])
        by_table = []
        for table in range(tables):
            mine = [axis_gaps(vector[None], table, turn)[0] for turn in (0, 1)]
            its = [axis_gaps(other[None], table, turn)[0].argmin() for turn in (0, 1)]
            by_table.append(int(((mine[0][:, None] + mine[1][None, :]) <= mine[0][its[0]] + mine[1][its[1]]).sum()))
        ranks.append(min(by_table))
    return int(np.quantile(ranks, RECALL, method="higher")) if ranks else 1


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = NEIGHBOURS, tables: int = TABLES, probes: int | None = None, staging: Staging | None = None
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k nearest vectors found for each row of ``(vec_id, embedding)`` that ``is_query`` selects.

    Candidates are all other rows.  The score is the cosine in double precision;
    ties go to the smaller id.  A query whose buckets hold fewer than k vectors
    is compared with all vectors instead.  Vectors that are null, empty, zero or
    hold a null or a value that is not finite take no part, nor do rows without
    an id; only vectors of equal length are compared.  Rows repeated exactly
    count once.  ``probes`` is the number of buckets looked into in each table,
    measured unless given.  An empty table gives no rows.  Other columns are ignored.
    """
    staging = staging or Staging(vectors.sparkSession, "neighbours")
    number = "<f4" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "<f8"
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = whole & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    usable = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    # Of equal vectors, only the smallest ids can be among the k nearest (one more, as a query is not its own neighbour).
    copies = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    held = usable.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    held = staging.table("vectors", held)
    queries = usable.where(is_query)
    probes = probes or needed_probes(held, k, tables)
    found = staging.table("found", _search(queries, held, k, tables, probes, number))
    enough = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = staging.table("short", queries.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti"))
    if not short.isEmpty():
        rest = _search(short, held, k, 1, None, number)
        found = found.join(short, found["query_id"] == short["vec_id"], "left_anti").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
