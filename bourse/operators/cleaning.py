"""Bronze to silver: price copies, returns, companies and indicators.

Price bars are landed again by every loader run, so one (ticker, day) can have
many copies and one benchmark ticker can hold a large share of all rows.  The
cleaning steps therefore reduce copies with aggregates that combine map-side
before any shuffle, and run per-ticker windows only on the reduced rows, whose
count per ticker is bounded by its trading days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.columns import day_start, growth, nan_to_null
from bourse.sources import schemas
from bourse.sources.storage import write_checkpointed

_RENAMES = [
    ("bar_open", "open_price"),
    ("bar_high", "high_price"),
    ("bar_low", "low_price"),
    ("bar_close", "close_price"),
    ("bar_volume", "volume"),
]

# Copies of one (ticker, day) compare by the latest load first, then by the
# larger close, volume, open, high and low; a missing value (NULL, or NaN
# turned into NULL) ranks below every number.
LATEST_COPY_ORDER = ["bar_close", "bar_volume", "bar_open", "bar_high", "bar_low"]
#: Columns of a silver row before its return.
SILVER_FIELDS = ["date", "open_price", "high_price", "low_price", "close_price", "volume", "ticker", "ingestion_time"]
_SILVER_ORDER = ["close_price", "volume", "open_price", "high_price", "low_price"]


def copy_key(time_col: str = "ingestion_time", cols: list[str] | None = None, renamed: bool = False) -> Column:
    """A flat struct whose ``max`` is the winning copy of a bar.

    Spark orders struct fields with NULL lowest, so after NaN becomes NULL a
    plain ``max`` prefers present values.  The fields are the winning row's
    values themselves, so no separate payload is carried.  With ``renamed``
    the columns are already silver-shaped and NaN-free.
    """
    cols = cols or (_SILVER_ORDER if renamed else LATEST_COPY_ORDER)

    def value(c: str) -> Column:
        if renamed or c == "bar_volume":
            return F.col(c)
        return nan_to_null(c)

    return F.struct(F.col(time_col).alias("ingestion_time"), *[value(c).alias(c) for c in cols])


def latest_copies(bronze: DataFrame, closes_only: bool = False) -> DataFrame:
    """One row per (ticker, day): the winning copy, renamed, NaN as NULL.

    ``date`` is the calendar day at midnight.  Rows with a NULL ticker are
    dropped; tickers compare exactly.  The ``max`` is combined map-side before
    the shuffle, so many copies of one bar cost one row per task.  With
    ``closes_only`` the other prices and the volume are neither shuffled nor
    returned: among copies of one load the largest close wins without them.
    """
    fields = LATEST_COPY_ORDER[:1] if closes_only else LATEST_COPY_ORDER
    rows = bronze.where(F.col("ticker").isNotNull()).select(
        "ticker",
        day_start("bar_date").alias("date"),
        "ingestion_time",
        *fields,
    )
    best = rows.groupBy("ticker", "date").agg(F.max(copy_key(cols=fields)).alias("w"))
    return best.select(
        "date",
        *(F.col(f"w.{landed}").alias(name) for landed, name in _RENAMES if landed in fields),
        "ticker",
        F.col("w.ingestion_time").alias("ingestion_time"),
    )


def merge_silver_copies(rows: DataFrame, *carried: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Reduce silver-shaped rows (stored days plus new copies) to the winner per (ticker, date).

    The same rule as ``latest_copies``, applied to rows already renamed; used
    by upserts, where stored rows compete with newly landed copies.  Each of
    ``carried`` keeps its largest value of the day.  Columns ``within`` which
    all rows of a ticker agree are kept; rows already dealt out by them are not
    shuffled again.
    """
    best = rows.groupBy(*within, "ticker", "date").agg(F.max(copy_key(renamed=True)).alias("w"), *(F.max(c).alias(c) for c in carried))
    return best.select(
        *within,
        *carried,
        "date",
        "w.open_price",
        "w.high_price",
        "w.low_price",
        "w.close_price",
        "w.volume",
        "ticker",
        "w.ingestion_time",
    )


def with_daily_return(days: DataFrame, ffill: bool = True, within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``daily_return`` per ticker in date order (``within`` as for ``merge_silver_copies``).

    With ``ffill`` a missing close is replaced by the last earlier close before
    comparing (closes 100, 125, NULL, 250, 0, 50 give NULL, 0.25, 0, 1, -1,
    NULL); without it each close is compared with the previous row's close
    only.  A zero previous close gives NULL.
    """
    w = Window.partitionBy(*within, "ticker").orderBy("date")
    if ffill:
        filled = F.last("close_price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
        out = days.withColumn("_a", filled).withColumn("_b", F.lag("_a").over(w))
        return out.withColumn("daily_return", growth("_a", "_b")).drop("_a", "_b")
    return days.withColumn("daily_return", growth(F.col("close_price"), F.lag("close_price").over(w)))


def silver_prices(bronze: DataFrame) -> DataFrame:
    """Silver prices: winning copy per ticker and day, with forward-filled daily returns."""
    return with_daily_return(latest_copies(bronze)).select(*schemas.SILVER_COLUMNS)


def silver_returns(bronze: DataFrame) -> DataFrame:
    """Ticker, date and daily return of every silver price."""
    return with_daily_return(latest_copies(bronze, closes_only=True)).select("ticker", "date", "daily_return")


def returns_without_fill(bronze: DataFrame) -> DataFrame:
    """Winning copy per ticker and day with returns against the previous close only."""
    return with_daily_return(latest_copies(bronze), ffill=False).select(
        "ticker", "date", "close_price", "daily_return"
    )


# All loads ----------------------------------------------------------------------

# Rows of one run are expanded in chunks of this many rows; chunks of large
# runs are spread over tasks before they are expanded.
EXPAND_CHUNK = 4096


def _renamed(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        F.col("bar_date").alias("date"),
        *[
            (nan_to_null(src) if src != "bar_volume" else F.col(src)).alias(dst)
            for src, dst in _RENAMES
        ],
        "ticker",
        "ingestion_time",
    ).select(*SILVER_FIELDS)


def silver_prices_all_loads(bronze: DataFrame, staging_path: str) -> DataFrame:
    """Every landed row, renamed, with returns over the load order.

    Within a ticker, rows are ordered by date, ingestion time, then close
    (NULL first); each close (forward-filled) is compared with the previous
    row's, so an unchanged repeat of a bar gets a return of 0.  NULL tickers
    get NULL returns.

    Plan: identical rows are first collapsed into runs with a count (a
    map-side aggregate, so a batch landed many times costs one row).  Returns
    are computed in two levels: a window within each (ticker, day) over its
    runs, plus a carry-in per (ticker, day) from a window over one summary row
    per day.  No window partition is larger than a ticker's trading days or a
    day's distinct loads.  Runs are expanded back to rows in chunks, and the
    chunks of large runs are spread across tasks before expanding.

    The runs are written to ``staging_path`` twice, after the per-day window
    and with their returns, so the price log is scanned and shuffled once
    although the day summary and both expansion branches read the runs.
    """
    rows = _renamed(bronze)
    keyed = rows.where(F.col("ticker").isNotNull())
    runs = keyed.groupBy(*SILVER_FIELDS).agg(F.count(F.lit(1)).alias("_n"))

    within = Window.partitionBy("ticker", "date").orderBy(
        "ingestion_time",
        F.asc_nulls_first("close_price"),
        F.asc_nulls_first("volume"),
        F.asc_nulls_first("open_price"),
        F.asc_nulls_first("high_price"),
        F.asc_nulls_first("low_price"),
    )
    runs = (
        runs.withColumn("_la", F.last("close_price", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_lb", F.lag("_la").over(within))
        .withColumn("_first_of_day", F.row_number().over(within) == 1)
    )
    runs = write_checkpointed(runs, f"{staging_path}/runs")

    order_in_day = F.struct(
        "ingestion_time",
        F.col("close_price").isNotNull().alias("c"),
        "close_price",
        F.col("volume").isNotNull().alias("v"),
        "volume",
    )
    days = runs.groupBy("ticker", "date").agg(
        F.max_by("close_price", F.when(F.col("close_price").isNotNull(), order_in_day)).alias("_day_last")
    )
    by_ticker = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("ticker", "date", F.last("_day_last", ignorenulls=True).over(by_ticker).alias("_carry"))

    runs = runs.join(days, ["ticker", "date"], "inner")
    a = F.coalesce(F.col("_la"), F.col("_carry"))
    b_first = F.when(F.col("_first_of_day"), F.col("_carry")).otherwise(F.coalesce(F.col("_lb"), F.col("_carry")))
    runs = runs.select(
        *SILVER_FIELDS,
        "_n",
        growth(a, b_first).alias("_r_first"),
        growth(a, a).alias("_r_repeat"),
    )
    expanded = _expand_runs(write_checkpointed(runs, f"{staging_path}/returns"))
    unkeyed = rows.where(F.col("ticker").isNull()).withColumn("daily_return", F.lit(None).cast("double"))
    cols = schemas.SILVER_COLUMNS
    return expanded.select(*cols).unionByName(unkeyed.select(*cols))


def _expand_runs(runs: DataFrame) -> DataFrame:
    """One output row per counted row of each run: the first keeps ``_r_first``, repeats ``_r_repeat``."""
    chunks = runs.withColumn(
        "_k", F.explode(F.sequence(F.lit(0), ((F.col("_n") - 1) / EXPAND_CHUNK).cast("long")))
    ).withColumn("_m", F.least(F.lit(EXPAND_CHUNK).cast("long"), F.col("_n") - F.col("_k") * EXPAND_CHUNK))
    small = chunks.where(F.col("_n") <= EXPAND_CHUNK)
    large = chunks.where(F.col("_n") > EXPAND_CHUNK).repartition("ticker", "date", "_k")
    out = small.unionByName(large).withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_m") - 1)))
    first = (F.col("_k") == 0) & (F.col("_i") == 0)
    return out.withColumn("daily_return", F.when(first, F.col("_r_first")).otherwise(F.col("_r_repeat")))


# Companies and indicators -------------------------------------------------------


def standardize_names(df: DataFrame) -> DataFrame:
    """Lower-case column names with spaces as underscores; a collision is an error."""
    names = [c.lower().replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"standardised column names collide: {names}")
    return df.toDF(*names)


def clean_companies(fundamentals: DataFrame) -> DataFrame:
    """Distinct fundamentals rows (load time included) that have a ticker."""
    out = standardize_names(fundamentals.dropDuplicates())
    if "ticker" in out.columns:
        out = out.where(F.col("ticker").isNotNull())
    return out


def latest_profiles(fundamentals: DataFrame) -> DataFrame:
    """The newest fundamentals row per ticker (exact text); NULL tickers dropped."""
    cols = fundamentals.columns
    others = [c for c in cols if c not in ("ticker", "ingestion_time")]
    best = (
        fundamentals.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.max(F.struct("ingestion_time", *others)).alias("w"))
    )
    return best.select("ticker", *[F.col(f"w.{c}").alias(c) for c in cols if c != "ticker"]).select(*cols)


def clean_economy(indicators: DataFrame, ordered: bool = True) -> DataFrame:
    """Distinct indicator rows, ordered by indicator and year.

    The order is for the stored silver table; a caller that aggregates or
    joins the rows further passes ``ordered=False`` and skips the global sort.
    """
    out = standardize_names(indicators.dropDuplicates())
    return out.orderBy("indicator", "year") if ordered else out
