"""Layout and table I/O of the layered store.

Tables are Parquet folders at ``<root>/<layer>/<table>``.  File-system calls go
through Hadoop's FileSystem API so that the same code works on local disk,
HDFS or an object store.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import uuid
from collections.abc import Iterable
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.plans.parallel import run_together


# File system --------------------------------------------------------------


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (an atomic single-object write)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears under its name only when it is whole."""
    folder, name = path.rsplit("/", 1)
    fs, draft = _fs_path(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    stream = fs.create(draft, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(draft, _fs_path(spark, path)[1]):
        raise FileExistsError(path)


def content_size(spark: SparkSession, path: str) -> int:
    fs, p = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


# Shared work folder ---------------------------------------------------------


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext's
    checkpoint folder).  Only when neither is set, a local session takes a
    folder under the SQL warehouse and registers it as the checkpoint folder;
    on a cluster that folder might lie on one machine, so it is refused.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run under the shared work folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/bourse/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


class Lake:
    """Paths of the layered store rooted at one folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def staging(self, label: str) -> str:
        return f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:8]}"

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> "Lake":
        return cls(new_run_dir(spark, label))


# Table operations -----------------------------------------------------------


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Full scan of a stored table; with a schema, an empty folder reads as an empty table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def ensure_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Create the table empty with the frame's schema when it is absent."""
    writer = df.limit(0).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a table with the frame.  The frame must not read ``path`` itself."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def file_identity(uri: str, size: int, changed_ms: int) -> str:
    """A file's place, size and time; the same however its URI is written."""
    place = urlsplit(uri)
    return f"{place.netloc}{unquote(place.path)}|{size}|{changed_ms}"


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Path of each data file under ``path``, by an identity of path, size and time (one listing)."""
    fs, p = _fs_path(spark, path)
    found = fs.listFiles(p, True)
    files = {}
    while found.hasNext():
        status = found.next()
        if not status.getPath().getName().startswith(("_", ".")):
            name = status.getPath().toString()
            files[file_identity(status.getPath().toUri().toString(), status.getLen(), status.getModificationTime())] = name
    return files


def identity_of(files: Iterable[str]) -> str:
    """A short name for a set of files."""
    return hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()[:16]


class LoadLog:
    """An append-only table with one partition per load.

    A load's rows become visible when its manifest is published, a small file
    in ``<path>_loads`` that also names the landed files the load took.  Rows
    of a stopped load are never read; a rerun takes its files again, alone or
    with files landed since.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.manifests = f"{self.path}_loads"

    def loads(self) -> list[str]:
        return [n for n in list_names(self.spark, self.manifests) if not n.startswith(".")]

    def new_files(self, files: dict[str, str]) -> dict[str, str]:
        """Those of ``files`` (paths by identity) that no published load took."""
        if not files or not self.loads():
            return files
        offered = self.spark.createDataFrame([(f,) for f in files], "value string")
        left = offered.join(self.spark.read.text(self.manifests), "value", "left_anti")
        return {r.value: files[r.value] for r in left.collect()}

    def write(self, rows: DataFrame, load_id: str) -> None:
        """Write a load's rows, in place of those of a stopped attempt; ``publish`` shows them."""
        stored = T.StructType(list(self.schema.fields) + [T.StructField("load_id", T.StringType())])
        ensure_table(self.spark.createDataFrame([], stored), self.path, partition_by=["load_id"])
        rows.write.mode("overwrite").parquet(f"{self.path}/load_id={load_id}")

    def publish(self, load_id: str, files: Iterable[str] = ()) -> None:
        publish_text(self.spark, f"{self.manifests}/{load_id}", "".join(f"{f}\n" for f in sorted(files)))

    def append(self, rows: DataFrame, load_id: str, files: Iterable[str] = ()) -> None:
        """Append one load; a load that is already published is left as it is."""
        if load_id not in self.loads():
            self.write(rows, load_id)
            self.publish(load_id, files)

    def read(self, loads: list[str] | None = None) -> DataFrame:
        """Rows of the published loads, or of the named ones."""
        loads = self.loads() if loads is None else loads
        if not loads or not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType(list(self.schema.fields) + [T.StructField("load_id", T.StringType())])
        return read_table(self.spark, self.path, stored).where(F.col("load_id").isin(loads)).select(*self.schema.fieldNames())


def export_tables(spark: SparkSession, tables: dict[str, str], folder: str) -> dict[str, str]:
    """Copy stored tables to ``<folder>/<name>`` as Parquet (the copies run concurrently)."""
    out = {name: f"{folder.rstrip('/')}/{name}" for name in tables}

    def copy(name: str):
        return lambda: spark.read.parquet(tables[name]).write.mode("overwrite").parquet(out[name])

    run_together(*[copy(name) for name in tables])
    return out


def write_checkpointed(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a frame that reads it back (cuts lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Bucketed tables with upserts ---------------------------------------------

BUCKET = "bucket"
VERSION = "version"


def bucket_of(*keys: str, buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


class BucketedTable:
    """A Parquet table hash-partitioned into buckets by key columns.

    An upsert writes new versions of only the buckets that a batch touches: their
    current rows and the batch, merged by a caller-supplied function.  A manifest
    then publishes them: one small file that names the version of every bucket.
    Readers take the newest manifest, so a run stopped at any step leaves the
    table as it was, and repeating the batch gives the result of an
    uninterrupted run.  Replaced versions stay for readers that began earlier.
    """

    def __init__(
        self, spark: SparkSession, path: str, bucket_by: list[str], schema: T.StructType, buckets: int = 64, bucket: Column | None = None
    ):
        """Rows go to one of ``buckets`` by a hash of the key, or to the whole number that ``bucket`` gives."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.bucket = bucket_of(*bucket_by, buckets=buckets) if bucket is None else bucket.cast("int")

    def _manifests(self) -> list[str]:
        return [n for n in list_names(self.spark, f"{self.path}/_manifests") if not n.startswith(".")]

    def _versions(self) -> dict[int, str]:
        """The published version of each bucket that has rows."""
        published = self._manifests()
        if not published:
            return {}
        text = read_text(self.spark, f"{self.path}/_manifests/{published[-1]}")
        return {int(bucket): version for bucket, version in json.loads(text).items()}

    def read(self) -> DataFrame:
        return self.read_buckets(sorted(self._versions()))

    def read_buckets(self, ids: list[int]) -> DataFrame:
        """Rows of some buckets only; the folders of the others are not listed."""
        versions = self._versions()
        paths = [f"{self.path}/{VERSION}={versions[i]}/{BUCKET}={i}" for i in ids if i in versions]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths).select(*self.schema.fieldNames())

    def bucket_ids(self, df: DataFrame) -> list[int]:
        """Buckets that the rows of ``df`` fall in."""
        rows = df.select(self.bucket.alias(BUCKET)).distinct().collect()
        return sorted(r[0] for r in rows)

    def by_bucket(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their bucket, shuffled so that each bucket lies in one task.

        Groups and windows by bucket and key need no further shuffle, nor does
        ``replace_buckets`` on their result.
        """
        return rows.withColumn(BUCKET, self.bucket).repartition(BUCKET)

    def replace_buckets(self, ids: list[int], content: DataFrame) -> None:
        """Make ``content`` the whole content of buckets ``ids``.

        ``content`` must hold at least one row in each bucket of ``ids``: an
        upsert keeps every key it was given, so an emptied bucket is refused.
        Rows that kept their bucket from ``by_bucket`` are written as they lie.
        """
        if not ids:
            return
        version, published = uuid.uuid4().hex, self._manifests()
        written = f"{self.path}/{VERSION}={version}"
        if BUCKET in content.columns:
            placed = content.select(*self.schema.fieldNames(), BUCKET)
        else:
            # Group rows by bucket, but let adaptive execution split a large bucket over
            # several tasks (and files) and merge small ones.
            placed = content.select(*self.schema.fieldNames()).withColumn(BUCKET, self.bucket).hint("rebalance", BUCKET)
        # Buckets are written anew with each batch; Zstandard makes them smaller than the default codec.
        placed.write.partitionBy(BUCKET).option("compression", "zstd").parquet(written)
        prefix = f"{BUCKET}="
        filled = {int(n[len(prefix):]) for n in list_names(self.spark, written) if n.startswith(prefix)}
        emptied = sorted(set(ids) - filled)
        if emptied:
            remove_own(self.spark, written)
            raise ValueError(f"merge left buckets {emptied} of {self.path} empty; an upsert must keep every key")
        versions = self._versions() | dict.fromkeys(ids, version)
        number = 1 + int(published[-1]) if published else 0
        publish_text(self.spark, f"{self.path}/_manifests/{number:012d}", json.dumps(versions))

    def upsert(self, changes: DataFrame, merge) -> list[int]:
        """Merge ``changes`` into the table; returns the touched bucket ids.

        ``merge(rows)`` receives the stored rows of the touched buckets together
        with the new rows (the table's columns) and returns the new content of
        those buckets.
        """
        changes = changes.select(*self.schema.fieldNames())
        ids = self.bucket_ids(changes)
        if ids:
            self.replace_buckets(ids, merge(self.read_buckets(ids).unionByName(changes)))
        return ids


# Versioned builds ---------------------------------------------------------------


class BuildSet:
    """A set of tables replaced together.

    Each build writes all its tables under ``<root>/builds/<build_id>/`` and then
    creates the marker ``<root>/_commits/<build_id>``.  Readers use the newest
    committed build, so a build stopped part-way is never seen and the previous
    consistent set stays current.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_build_id(self) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:6]}"

    def table_path(self, build_id: str, table: str) -> str:
        return f"{self.root}/builds/{build_id}/{table}"

    def commit(self, build_id: str) -> None:
        touch(self.spark, f"{self.root}/_commits/{build_id}")

    def current(self) -> str | None:
        committed = list_names(self.spark, f"{self.root}/_commits")
        return committed[-1] if committed else None

    def read(self, table: str) -> DataFrame:
        build_id = self.current()
        if build_id is None:
            raise FileNotFoundError(f"no committed build under {self.root}")
        return self.spark.read.parquet(self.table_path(build_id, table))
