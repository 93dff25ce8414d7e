"""Jobs that read one layer and write the next.

Bronze price loads append idempotently (one partition per load), every other
layer is replaced, and the four gold tables are published together as one
build.  Each job returns a DataFrame that reads what it wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.columns import key_to_date
from bourse.operators import cleaning, ingest, star
from bourse.plans.joins import sized_broadcast
from bourse.plans.parallel import run_together
from bourse.sources import schemas
from bourse.sources.landed import landed_path, read_landed
from bourse.sources.storage import (
    BuildSet,
    Lake,
    LoadLog,
    data_files,
    export_tables,
    identity_of,
    read_table,
    replace_table,
    write_checkpointed,
)

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"

BRONZE_PRICES = "bronze_stock_prices"
BRONZE_FUNDAMENTALS = "bronze_company_fundamentals"
BRONZE_INDICATORS = "bronze_uk_economic_indicators"
BRONZE_INDICATOR_GRID = "bronze_economic_indicators"
SILVER_PRICES = "silver_stock_prices"
SILVER_COMPANIES = "silver_company_metrics"
SILVER_ECONOMY = "silver_uk_economy"

GOLD_DIM_COMPANY = "gold_dim_company"
GOLD_DIM_DATE = "gold_dim_date"
GOLD_DIM_ECONOMY = "gold_dim_uk_economy"
GOLD_FACT = "gold_fact_stock_performance"
GOLD_TABLES = [GOLD_DIM_COMPANY, GOLD_DIM_DATE, GOLD_DIM_ECONOMY, GOLD_FACT]


# Bronze ---------------------------------------------------------------------------


def bronze_log(spark: SparkSession, lake: Lake) -> LoadLog:
    """The bronze price log: every load's rows, in the declared columns."""
    return LoadLog(spark, lake.path(BRONZE, BRONZE_PRICES), schemas.PRICE_BARS)


def read_bronze_prices(spark: SparkSession, lake: Lake) -> DataFrame:
    return bronze_log(spark, lake).read()


def _new_files(spark: SparkSession, landing: str, log: LoadLog) -> dict[str, str]:
    """Landed price files that no load has taken yet."""
    return log.new_files(data_files(spark, landed_path(landing, "price_bars")))


def _read_bars(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    return ingest.bronze_prices(spark.read.schema(schemas.PRICE_BARS).parquet(*files.values()))


def ingest_price_bars(spark: SparkSession, landing: str, lake: Lake) -> DataFrame:
    """Append the price files that landed since the last load to the bronze price log."""
    log = bronze_log(spark, lake)
    files = _new_files(spark, landing, log)
    if files:
        log.append(_read_bars(spark, files), identity_of(files), files)
    return log.read()


def load_price_downloads(spark: SparkSession, downloads: DataFrame, lake: Lake) -> DataFrame:
    """Append per-ticker downloads to the bronze price log, stamped with ticker and load time.

    ``downloads`` has the price columns and ``label``, the ticker that each
    download was requested for.  Every call is a load of its own.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamped = downloads.withColumn("ticker", F.col("label")).withColumn(
        "ingestion_time", F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
    )
    log = bronze_log(spark, lake)
    log.append(ingest.bronze_prices(stamped), uuid.uuid4().hex)
    return log.read()


def load_wide_downloads(spark: SparkSession, downloads: ingest.Downloads | list[DataFrame], lake: Lake) -> DataFrame:
    """Append downloads with a column per field and ticker to the bronze price log, as one load."""
    stacked = downloads if isinstance(downloads, ingest.Downloads) else ingest.stack_downloads(downloads)
    return load_price_downloads(spark, ingest.flatten_downloads(stacked), lake)


def ingest_company_profiles(spark: SparkSession, landing: str, lake: Lake) -> DataFrame:
    """Replace the bronze fundamentals table with the parsed profiles."""
    rows = ingest.load_fundamentals(read_landed(spark, landing, "company_profiles"))
    path = lake.path(BRONZE, BRONZE_FUNDAMENTALS)
    replace_table(rows, path)
    return read_table(spark, path, schemas.FUNDAMENTALS)


def ingest_uk_indicators(spark: SparkSession, landing: str, lake: Lake) -> DataFrame:
    """Replace the bronze UK indicator table; a page without records fails the load."""
    rows = ingest.load_indicators(
        read_landed(spark, landing, "indicator_pages"), read_landed(spark, landing, "series_codes")
    )
    path = lake.path(BRONZE, BRONZE_INDICATORS)
    replace_table(rows, path)
    return read_table(spark, path, schemas.INDICATORS)


def ingest_indicator_grid(spark: SparkSession, landing: str, lake: Lake) -> DataFrame:
    """Write the indicator table of every economy and series."""
    rows = ingest.load_indicator_grid(
        read_landed(spark, landing, "indicator_pages"),
        read_landed(spark, landing, "economies"),
        read_landed(spark, landing, "series_codes"),
    )
    path = lake.path(BRONZE, BRONZE_INDICATOR_GRID)
    replace_table(rows, path)
    return read_table(spark, path, schemas.INDICATORS)


def validate_price_bars(spark: SparkSession, landing: str, lake: Lake) -> DataFrame:
    """Split newly landed bars: passing rows to bronze, failing rows with reasons to quarantine.

    The rules are evaluated once into a staged table, which both writes read.
    One manifest publishes both parts of a load.  Returns the whole quarantine.
    """
    bronze = bronze_log(spark, lake)
    quarantine = LoadLog(
        spark, lake.path(BRONZE, "quarantine_stock_prices"), ingest.validate_bars(bronze.read()).schema
    )
    files = _new_files(spark, landing, bronze)
    if files:
        load_id = identity_of(files)
        checked = write_checkpointed(ingest.validate_bars(_read_bars(spark, files)), lake.staging("validated"))
        quarantine.write(checked.where(F.size("reasons") > 0), load_id)
        bronze.append(checked.where(F.size("reasons") == 0).drop("reasons"), load_id, files)
    return quarantine.read(bronze.loads())


# Silver --------------------------------------------------------------------------


def write_silver_prices(spark: SparkSession, bronze: DataFrame, lake: Lake) -> DataFrame:
    path = lake.path(SILVER, SILVER_PRICES)
    replace_table(cleaning.silver_prices(bronze), path)
    return read_table(spark, path, schemas.SILVER_PRICES)


def write_clean_companies(spark: SparkSession, fundamentals: DataFrame, lake: Lake) -> DataFrame:
    path = lake.path(SILVER, SILVER_COMPANIES)
    replace_table(cleaning.clean_companies(fundamentals), path)
    return read_table(spark, path, schemas.FUNDAMENTALS)


def write_clean_economy(spark: SparkSession, indicators: DataFrame, lake: Lake) -> DataFrame:
    path = lake.path(SILVER, SILVER_ECONOMY)
    replace_table(cleaning.clean_economy(indicators), path)
    return read_table(spark, path, schemas.INDICATORS)


# Gold ------------------------------------------------------------------------------


def write_dim_company(spark: SparkSession, companies: DataFrame, path: str, staging: str) -> DataFrame:
    replace_table(star.dim_company(companies, staging), path)
    return spark.read.parquet(path)


def build_gold(
    spark: SparkSession,
    silver: DataFrame,
    companies: DataFrame,
    economy: DataFrame,
    lake: Lake,
    export_dir: str | None = None,
) -> BuildSet:
    """Build the four gold tables as one build, then publish and export them.

    The company dimension is written first and the fact joins the keys as
    written; the date and economy dimensions are written meanwhile.  The
    build becomes current only when all four tables exist, so a
    stopped build leaves the previous set in place and a rerun starts afresh.
    """
    builds = BuildSet(spark, lake.path(GOLD, "star"))
    build_id = builds.new_build_id()

    def company_and_fact() -> None:
        dim_company = write_dim_company(
            spark, companies, builds.table_path(build_id, GOLD_DIM_COMPANY), lake.staging("company_key")
        )
        fact = star.fact_performance(silver, dim_company)
        # In this order, a reader of one company skips most files and row groups.
        order = ("company_key", "date_key")
        replace_table(fact.repartitionByRange(*order).sortWithinPartitions(*order), builds.table_path(build_id, GOLD_FACT))

    run_together(
        company_and_fact,
        lambda: replace_table(star.dim_date(silver).orderBy("full_date"), builds.table_path(build_id, GOLD_DIM_DATE)),
        lambda: replace_table(
            star.dim_economy(economy, lake.staging("economy_key")), builds.table_path(build_id, GOLD_DIM_ECONOMY)
        ),
    )
    builds.commit(build_id)
    if export_dir:
        export_tables(spark, {t: builds.table_path(build_id, t) for t in GOLD_TABLES}, export_dir)
    return builds


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per table; an empty table counts 0."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_row_counts(spark: SparkSession, builds: BuildSet) -> DataFrame:
    return row_counts(spark, {t: builds.read(t) for t in GOLD_TABLES})


# Whole flow --------------------------------------------------------------------------


def refresh(spark: SparkSession, landing: str, lake: Lake) -> BuildSet:
    """Landed files to gold exports, layer by layer.

    Every bronze table is written before any silver table, and every silver
    table before gold; within a layer the three feeds are independent, so
    their writes run as concurrent Spark jobs.
    """
    bronze, fundamentals, indicators = run_together(
        lambda: ingest_price_bars(spark, landing, lake),
        lambda: ingest_company_profiles(spark, landing, lake),
        lambda: ingest_uk_indicators(spark, landing, lake),
    )
    silver, companies, economy = run_together(
        lambda: write_silver_prices(spark, bronze, lake),
        lambda: write_clean_companies(spark, fundamentals, lake),
        lambda: write_clean_economy(spark, indicators, lake),
    )
    return build_gold(spark, silver, companies, economy, lake, export_dir=lake.path(GOLD, "export"))


# Reconciliation ------------------------------------------------------------------------


def _fingerprints(table: DataFrame, day: Column, name: str) -> DataFrame:
    """Per day: how many rows ``table`` has, and the sum of their hashes, which does not depend on their order."""
    columns = [F.col(c) for c in sorted(table.columns)]
    # A sum of hashes tells repeated rows from missing ones; 38 digits hold it for any number of rows.
    digest = F.xxhash64(*columns).cast("decimal(38,0)")
    return table.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias(f"{name}_rows"), F.sum(digest).alias(f"{name}_digest"))


def reconcile_layers(bronze: DataFrame, silver: DataFrame, companies: DataFrame, fact: DataFrame, path: str) -> DataFrame:
    """Account for every bronze row of each trading day through silver to the fact.

    What silver should hold follows from bronze, and what the fact should hold
    from silver and the companies.  Stored and expected rows are compared by
    their number and a checksum per day, so that one lost, repeated or altered
    row is found without joining the layers row by row.  ``path`` receives the
    report.  Raises ``ValueError`` when a day differs.
    """
    names = sized_broadcast(companies.select("ticker").distinct().withColumn("known", F.lit(True)))
    parts = [
        bronze.groupBy(F.to_date("bar_date").alias("day")).agg(
            F.count(F.lit(1)).alias("bronze_rows"), F.count_if(F.col("ticker").isNull()).alias("no_ticker_rows")
        ),
        _fingerprints(cleaning.silver_prices(bronze), F.to_date("date"), "expected_silver"),
        _fingerprints(silver, F.to_date("date"), "silver"),
        silver.join(names, "ticker", "left").groupBy(F.to_date("date").alias("day")).agg(F.count_if(F.col("known").isNull()).alias("no_company_rows")),
        _fingerprints(star.fact_performance(silver, companies), key_to_date("date_key"), "expected_fact"),
        _fingerprints(fact, key_to_date("date_key"), "fact"),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = every.groupBy("day").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in every.columns if c != "day"))
    as_expected = F.expr(
        "silver_rows = expected_silver_rows AND silver_digest = expected_silver_digest"
        " AND fact_rows = expected_fact_rows AND fact_digest = expected_fact_digest"
    )
    report = write_checkpointed(
        sums.select(
            "day",
            "bronze_rows",
            "no_ticker_rows",
            (F.col("bronze_rows") - F.col("no_ticker_rows") - F.col("expected_silver_rows")).alias("superseded_rows"),
            "silver_rows",
            "no_company_rows",
            "fact_rows",
            (F.col("expected_fact_rows") - F.col("silver_rows") + F.col("no_company_rows")).alias("extra_fact_rows"),
            as_expected.alias("as_expected"),
        ),
        path,
    )
    wrong = report.where("NOT as_expected").agg(F.count(F.lit(1)), F.min("day")).first()
    if wrong[0]:
        raise ValueError(f"rows are unaccounted for on {wrong[0]} days, the first of them {wrong[1]}; see {path}")
    return report.drop("as_expected")
