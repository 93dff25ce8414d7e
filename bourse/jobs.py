"""Ready-to-run jobs: each takes a session and a landing folder, returns a DataFrame.

The landing folder holds the landed tables as ``<name>.parquet``.  Jobs that
store layers write under a fresh run folder inside the session's shared
checkpoint folder and return a DataFrame that reads what they wrote; the
others are lazy plans over the landed tables.  Loads and streams also take
``store``, a folder of the caller's: a later call continues there, taking only
files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import (
    audit,
    cleaning,
    correlation,
    dashboard,
    forecast,
    indicators,
    ingest,
    insights,
    research,
    securities,
    star,
    statements,
)
from bourse.operators import risk_factors as factors
from bourse.plans import figures, incremental, pipeline
from bourse.plans.parallel import run_together
from bourse.sources.landed import landed_path, read_landed, stream_landed
from bourse.sources.storage import BucketedTable, BuildSet, Lake, data_files, identity_of, shared_dir, write_checkpointed
from bourse.streaming import bars as streams

# Shared inputs -------------------------------------------------------------------


def _lake(spark: SparkSession, label: str, store: str | None) -> Lake:
    """The store at ``store``, which a later call continues, or a fresh one for this run."""
    return Lake(store) if store else Lake.for_run(spark, label)


def _bronze(spark: SparkSession, landing: str) -> DataFrame:
    return ingest.bronze_prices(read_landed(spark, landing, "price_bars"))


def _silver(spark: SparkSession, landing: str) -> DataFrame:
    return cleaning.silver_prices(_bronze(spark, landing))


def _returns(spark: SparkSession, landing: str) -> DataFrame:
    return cleaning.silver_returns(_bronze(spark, landing))


def _volatility(spark: SparkSession, landing: str) -> DataFrame:
    return dashboard.price_volatility(_silver(spark, landing))


def _fundamentals(spark: SparkSession, landing: str) -> DataFrame:
    return ingest.load_fundamentals(read_landed(spark, landing, "company_profiles"))


def _companies(spark: SparkSession, landing: str) -> DataFrame:
    return cleaning.clean_companies(_fundamentals(spark, landing))


def _uk_indicators(spark: SparkSession, landing: str) -> DataFrame:
    return ingest.load_indicators(read_landed(spark, landing, "indicator_pages"), read_landed(spark, landing, "series_codes"))


def _economy(spark: SparkSession, landing: str) -> DataFrame:
    return cleaning.clean_economy(_uk_indicators(spark, landing), ordered=False)


def _indicator_grid(spark: SparkSession, landing: str) -> DataFrame:
    return ingest.load_indicator_grid(
        read_landed(spark, landing, "indicator_pages"),
        read_landed(spark, landing, "economies"),
        read_landed(spark, landing, "series_codes"),
    )


def _dim_company(spark: SparkSession, landing: str, lake: Lake) -> DataFrame:
    return pipeline.write_dim_company(
        spark, _companies(spark, landing), lake.path("gold", pipeline.GOLD_DIM_COMPANY), lake.staging("company_key")
    )


def _star(spark: SparkSession, landing: str, label: str):
    """Silver prices, stored once for all that reads them, the company dimension and the fact."""
    lake = Lake.for_run(spark, label)
    silver = pipeline.write_silver_prices(spark, _bronze(spark, landing), lake)
    dim = _dim_company(spark, landing, lake)
    return silver, dim, star.fact_performance(silver, dim)


def _view(
    spark: SparkSession, landing: str, label: str, sector: str = "All", ticker: str = "All", clicked: str | None = None
) -> DataFrame:
    """The analysis view, or a slice of it that reads only the bars it needs."""
    dim = _dim_company(spark, landing, Lake.for_run(spark, label))
    bars = dashboard.chosen_bars(_bronze(spark, landing), dim, sector, ticker, clicked)
    view = dashboard.analysis_view(star.fact_performance(cleaning.silver_prices(bars), dim), dim)
    return dashboard.cross_filter(dashboard.slice_view(view, sector, ticker), clicked)


def _watched_silver(spark: SparkSession, landing: str) -> DataFrame:
    """Silver prices of the tickers on any watchlist."""
    return cleaning.silver_prices(ingest.of_tickers(_bronze(spark, landing), read_landed(spark, landing, "watchlist")))


# Ingest -----------------------------------------------------------------------------


def ingest_price_bars(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Append landed bars to the bronze price log (idempotent per load) and read it back."""
    return pipeline.ingest_price_bars(spark, landing, _lake(spark, "ingest_price_bars", store))


def ingest_universe_prices(spark: SparkSession, landing: str, list_name: str = "uk_core") -> DataFrame:
    """Bars of the tickers on one watchlist, from each entry's start date."""
    return ingest.select_universe(_bronze(spark, landing), read_landed(spark, landing, "watchlist"), list_name)


def ingest_company_profiles(spark: SparkSession, landing: str) -> DataFrame:
    """Parse profile payloads into the bronze fundamentals table, replacing it."""
    return pipeline.ingest_company_profiles(spark, landing, Lake.for_run(spark, "ingest_company_profiles"))


def ingest_uk_indicators(spark: SparkSession, landing: str) -> DataFrame:
    """Flatten the UK indicator pages into the bronze indicator table, replacing it."""
    return pipeline.ingest_uk_indicators(spark, landing, Lake.for_run(spark, "ingest_uk_indicators"))


def ingest_indicator_grid(spark: SparkSession, landing: str) -> DataFrame:
    """Flatten the pages of every economy and series into one indicator table."""
    return pipeline.ingest_indicator_grid(spark, landing, Lake.for_run(spark, "ingest_indicator_grid"))


def indicator_records(spark: SparkSession, landing: str) -> DataFrame:
    """Every record of every landed indicator page, null values included."""
    return ingest.indicator_records(read_landed(spark, landing, "indicator_pages"))


def series_grid(spark: SparkSession, landing: str) -> DataFrame:
    """The request grid: every economy with every series."""
    return ingest.series_grid(read_landed(spark, landing, "economies"), read_landed(spark, landing, "series_codes"))


def price_bar_validation(spark: SparkSession, landing: str) -> DataFrame:
    """Quarantined bars with the rules they fail; passing bars go to bronze."""
    return pipeline.validate_price_bars(spark, landing, Lake.for_run(spark, "price_bar_validation"))


def profile_parse_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Profile payloads that cannot give a usable fundamentals row, with reasons."""
    return ingest.profile_audit(read_landed(spark, landing, "company_profiles"))


# Silver ------------------------------------------------------------------------------


def silver_prices(spark: SparkSession, landing: str) -> DataFrame:
    """Winning copy per ticker and day with daily returns, stored as the silver price table."""
    lake = Lake.for_run(spark, "silver_prices")
    return pipeline.write_silver_prices(spark, _bronze(spark, landing), lake)


def silver_prices_all_loads(spark: SparkSession, landing: str) -> DataFrame:
    """Every landed bar renamed, with returns over the load order."""
    lake = Lake.for_run(spark, "silver_prices_all_loads")
    return cleaning.silver_prices_all_loads(_bronze(spark, landing), lake.staging("all_loads"))


def daily_return_no_ffill(spark: SparkSession, landing: str) -> DataFrame:
    """Returns against the previous close only, without filling missing closes."""
    return cleaning.returns_without_fill(_bronze(spark, landing))


def clean_companies(spark: SparkSession, landing: str) -> DataFrame:
    """Distinct fundamentals rows with a ticker, stored as the silver company table."""
    lake = Lake.for_run(spark, "clean_companies")
    return pipeline.write_clean_companies(spark, _fundamentals(spark, landing), lake)


def clean_economy(spark: SparkSession, landing: str) -> DataFrame:
    """Distinct UK indicator rows, stored as the silver economy table."""
    lake = Lake.for_run(spark, "clean_economy")
    return pipeline.write_clean_economy(spark, _uk_indicators(spark, landing), lake)


# Gold -----------------------------------------------------------------------------


def dim_company(spark: SparkSession, landing: str) -> DataFrame:
    """The company dimension, written, keyed 1..n in ticker order."""
    return _dim_company(spark, landing, Lake.for_run(spark, "dim_company"))


def dim_date(spark: SparkSession, landing: str) -> DataFrame:
    """The date dimension of the trading days in silver, written."""
    lake = Lake.for_run(spark, "dim_date")
    path = lake.path("gold", pipeline.GOLD_DIM_DATE)
    pipeline.replace_table(star.dim_date(_silver(spark, landing)).orderBy("full_date"), path)
    return spark.read.parquet(path)


def dim_economy(spark: SparkSession, landing: str) -> DataFrame:
    """The economy dimension, written, keyed by year and indicator."""
    lake = Lake.for_run(spark, "dim_economy")
    path = lake.path("gold", pipeline.GOLD_DIM_ECONOMY)
    pipeline.replace_table(star.dim_economy(_economy(spark, landing), lake.staging("economy_key")), path)
    return spark.read.parquet(path)


def fact_performance(spark: SparkSession, landing: str) -> DataFrame:
    """The daily fact, built from the written company keys, written."""
    lake = Lake.for_run(spark, "fact_performance")
    silver = _silver(spark, landing)
    dim = _dim_company(spark, landing, lake)
    path = lake.path("gold", pipeline.GOLD_FACT)
    pipeline.replace_table(star.fact_performance(silver, dim), path)
    return spark.read.parquet(path)


def build_gold_star(spark: SparkSession, landing: str) -> DataFrame:
    """Build, publish and export the four gold tables; report their row counts."""
    lake = Lake.for_run(spark, "build_gold_star")
    silver, companies, economy = run_together(
        lambda: pipeline.write_silver_prices(spark, _bronze(spark, landing), lake),
        lambda: pipeline.write_clean_companies(spark, _fundamentals(spark, landing), lake),
        lambda: pipeline.write_clean_economy(spark, _uk_indicators(spark, landing), lake),
    )
    builds = pipeline.build_gold(spark, silver, companies, economy, lake, export_dir=lake.path("gold", "export"))
    return pipeline.gold_row_counts(spark, builds)


def stored_gold(spark: SparkSession, landing: str) -> BuildSet:
    """The published gold tables of the landed files as they are now, built unless they exist.

    The store is named after the landed files, so changed files get a new one.
    """
    tables = ["price_bars", "company_profiles", "indicator_pages", "series_codes"]
    files = [f for t in tables for f in data_files(spark, landed_path(landing, t))]
    lake = Lake(f"{shared_dir(spark)}/bourse/gold-{identity_of(files)}")
    builds = BuildSet(spark, lake.path(pipeline.GOLD, "star"))
    return builds if builds.current() else pipeline.refresh(spark, landing, lake)


def dashboard_slices(spark: SparkSession, landing: str) -> DataFrame:
    """KPIs of every sector and ticker choice of the dashboard, from the stored gold tables."""
    gold = stored_gold(spark, landing)
    return dashboard.slices(dashboard.analysis_view(gold.read(pipeline.GOLD_FACT), gold.read(pipeline.GOLD_DIM_COMPANY)))


def dashboard_figures(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """The same figures from sums per ticker, of which a new price file replaces only those of its tickers."""
    lake = _lake(spark, "dashboard_figures", store)
    dim = _dim_company(spark, landing, Lake.for_run(spark, "dashboard_figures"))
    return figures.refresh_figures(spark, landing, dim, lake)


def layer_reconciliation(spark: SparkSession, landing: str) -> DataFrame:
    """Every landed bar accounted for, by day, from the bronze log to the gold fact."""
    lake = Lake.for_run(spark, "layer_reconciliation")
    builds = pipeline.refresh(spark, landing, lake)
    return pipeline.reconcile_layers(
        pipeline.read_bronze_prices(spark, lake),
        spark.read.parquet(lake.path(pipeline.SILVER, pipeline.SILVER_PRICES)),
        builds.read(pipeline.GOLD_DIM_COMPANY),
        builds.read(pipeline.GOLD_FACT),
        lake.path(pipeline.GOLD, "reconciliation"),
    )


def gold_row_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Row counts of the four gold tables."""
    lake = Lake.for_run(spark, "gold_row_counts")
    silver, dim, fact = _star(spark, landing, "gold_row_counts")
    economy = star.dim_economy(_economy(spark, landing), lake.staging("economy_key"))
    return pipeline.row_counts(
        spark,
        {
            pipeline.GOLD_DIM_COMPANY: dim,
            pipeline.GOLD_DIM_DATE: star.dim_date(silver),
            pipeline.GOLD_DIM_ECONOMY: economy,
            pipeline.GOLD_FACT: fact,
        },
    )


def daily_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Run landed files to gold exports, then rank tickers by liquidity with their risk."""
    lake = Lake.for_run(spark, "daily_refresh")
    builds = pipeline.refresh(spark, landing, lake)
    view = dashboard.analysis_view(builds.read(pipeline.GOLD_FACT), builds.read(pipeline.GOLD_DIM_COMPANY))
    return view.groupBy("ticker").agg(
        F.coalesce(F.sum("dollar_volume"), F.lit(0.0)).alias("dollar_volume"),
        F.avg("daily_return").alias("avg_return"),
        F.avg("rolling_volatility").alias("avg_volatility"),
    )


def star_join(spark: SparkSession, landing: str) -> DataFrame:
    """Fact rows with their company and calendar day."""
    silver, dim, fact = _star(spark, landing, "star_join")
    dates = write_checkpointed(star.dim_date(silver), Lake.for_run(spark, "star_join").staging("dates"))
    return star.star_join(fact, dim, dates)


def dim_date_unused_days(spark: SparkSession, landing: str) -> DataFrame:
    """Date-dimension days that no fact row uses."""
    silver, _, fact = _star(spark, landing, "dim_date_unused_days")
    dates = write_checkpointed(star.dim_date(silver), Lake.for_run(spark, "dim_date_unused_days").staging("dates"))
    return audit.unused_days(dates, fact)


def unmatched_tickers(spark: SparkSession, landing: str) -> DataFrame:
    """Tickers priced without a profile, and profiled without prices."""
    return audit.unmatched_tickers(_silver(spark, landing), _companies(spark, landing))


# Dashboard ----------------------------------------------------------------------------


def analysis_view(spark: SparkSession, landing: str) -> DataFrame:
    """Facts with company display fields, date, rolling volatility and dollar volume."""
    return _view(spark, landing, "analysis_view")


def rolling_volatility(spark: SparkSession, landing: str) -> DataFrame:
    """Annualised 30-row rolling volatility per ticker over silver prices."""
    return _volatility(spark, landing).select("ticker", "date", "daily_return", "rolling_volatility")


def dashboard_kpis(spark: SparkSession, landing: str, sector: str = "All", ticker: str = "All") -> DataFrame:
    """Headline KPIs of one sector and ticker slice."""
    return dashboard.kpis(_view(spark, landing, "dashboard_kpis", sector, ticker))


def kpis_by_sector(spark: SparkSession, landing: str) -> DataFrame:
    """The dashboard KPIs for every sector."""
    return dashboard.kpis(_view(spark, landing, "kpis_by_sector"), by=["sector"])


def kpi_labels(spark: SparkSession, landing: str) -> DataFrame:
    """The default KPIs as display text."""
    return dashboard.kpi_labels(dashboard_kpis(spark, landing))


def liquidity_ranking(spark: SparkSession, landing: str, sector: str = "All", ticker: str = "All") -> DataFrame:
    """Tickers of a slice by total dollar volume, with mean daily return."""
    return dashboard.liquidity_ranking(_view(spark, landing, "liquidity_ranking", sector, ticker))


def sector_options(spark: SparkSession, landing: str) -> DataFrame:
    """Sector choices of the slicer."""
    dim = _dim_company(spark, landing, Lake.for_run(spark, "sector_options"))
    return dashboard.sector_options(dashboard.traded_companies(_bronze(spark, landing), dim))


def ticker_options(spark: SparkSession, landing: str) -> DataFrame:
    """Ticker choices within each sector."""
    dim = _dim_company(spark, landing, Lake.for_run(spark, "ticker_options"))
    return dashboard.ticker_options(dashboard.traded_companies(_bronze(spark, landing), dim))


def trend_series(
    spark: SparkSession, landing: str, sector: str = "All", ticker: str = "All", clicked: str | None = None
) -> DataFrame:
    """Close and volatility series after the slicers and an optional clicked ticker."""
    return dashboard.trend_series(_view(spark, landing, "trend_series", sector, ticker, clicked))


def detail_matrix(
    spark: SparkSession, landing: str, sector: str = "All", ticker: str = "All", clicked: str | None = None
) -> DataFrame:
    """The detail table, newest day first."""
    return dashboard.detail_matrix(_view(spark, landing, "detail_matrix", sector, ticker, clicked))


def formatted_matrix(spark: SparkSession, landing: str) -> DataFrame:
    """The detail table with display text."""
    return dashboard.formatted_matrix(_view(spark, landing, "formatted_matrix"))


def sector_daily_returns(spark: SparkSession, landing: str) -> DataFrame:
    """Equal-weighted daily return, active tickers and dollar volume per sector and day."""
    return insights.sector_daily_returns(_view(spark, landing, "sector_daily_returns"))


# Research ----------------------------------------------------------------------------


def backfill_requests(spark: SparkSession, landing: str) -> DataFrame:
    """Date ranges to request again, where a ticker lacks a close on days that others traded."""
    lake = Lake.for_run(spark, "backfill_requests")
    return research.missing_day_ranges(_bronze(spark, landing), lake.staging("calendar"))


def company_history(spark: SparkSession, landing: str) -> DataFrame:
    """Dated versions of each company's description, stored as the company history table."""
    path = Lake.for_run(spark, "company_history").path(pipeline.SILVER, "silver_company_history")
    pipeline.replace_table(research.company_history(_companies(spark, landing)), path)
    return spark.read.parquet(path)


def financial_ratios(spark: SparkSession, landing: str) -> DataFrame:
    """Yearly profitability and debt ratios per company beside its sector's median margin."""
    history = research.company_history(_companies(spark, landing))
    return research.financial_ratios(read_landed(spark, landing, "statement_lines"), history)


def research_panel(spark: SparkSession, landing: str) -> DataFrame:
    """Daily bars with the sector and annual results known on their day."""
    history = research.company_history(_companies(spark, landing))
    return research.research_panel(_silver(spark, landing), history, read_landed(spark, landing, "statement_lines"))


def results_reaction(spark: SparkSession, landing: str, benchmark: str = "ZQIX") -> DataFrame:
    """How prices move against the benchmark around better and worse annual results."""
    lake = Lake.for_run(spark, "results_reaction")
    lines = read_landed(spark, landing, "statement_lines")
    return research.results_reaction(_silver(spark, landing), lines, benchmark, lake.staging("benchmark"))


def volume_revisions(spark: SparkSession, landing: str) -> DataFrame:
    """Each month's dollar volume by the months that passed until it was counted."""
    return research.volume_revisions(_bronze(spark, landing))


def risk_factors(spark: SparkSession, landing: str, k: int = 5, min_days: int = 30) -> DataFrame:
    """The common factors behind all tickers' returns, with each ticker's exposure to them."""
    lake = Lake.for_run(spark, "risk_factors")
    return factors.risk_factors(_silver(spark, landing), lake.staging("factors"), k, min_days)


def security_master(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """One record per security across all landed tables; in a kept store, ids given once stay."""
    lake = _lake(spark, "security_master", store)
    builds = BuildSet(spark, lake.path(pipeline.SILVER, "security_master"))
    tables = [read_landed(spark, landing, name) for name in ("price_bars", "statement_lines", "watchlist")]
    records = securities.master_records(tables[0], _fundamentals(spark, landing), *tables[1:])
    records = write_checkpointed(records, lake.staging("records"))
    known = builds.read("securities") if builds.current() else spark.createDataFrame([], "ticker string, security_id long")
    build = builds.new_build_id()
    securities.with_lasting_ids(records, known, lake.staging("new")).write.parquet(builds.table_path(build, "securities"))
    builds.commit(build)
    return builds.read("securities")


def watchlist_risk(spark: SparkSession, landing: str) -> DataFrame:
    """Value-at-risk and expected shortfall of each watchlist, equally weighted."""
    members = insights.watchlist_members(read_landed(spark, landing, "watchlist"))
    return research.watchlist_risk(members, _watched_silver(spark, landing))


def momentum_backtest(spark: SparkSession, landing: str, k: int = 10, lookback: int = 6) -> DataFrame:
    """Monthly returns, turnover and growth of a portfolio of past winners."""
    lake = Lake.for_run(spark, "momentum_backtest")
    return research.momentum_backtest(_silver(spark, landing), lake.staging("momentum"), k, lookback)


def volatility_forecast(spark: SparkSession, landing: str, cut: str = "2026-07-01") -> DataFrame:
    """Each ticker's volatility over its next 30 rows, forecast by a model of the rows before ``cut``."""
    lake = Lake.for_run(spark, "volatility_forecast")
    return forecast.volatility_forecast(_volatility(spark, landing), cut, lake.staging("forecast"))


# Insights ----------------------------------------------------------------------------


def best_performers(spark: SparkSession, landing: str, k: int = 5) -> DataFrame:
    """Top k tickers by total return."""
    return insights.best_performers(_silver(spark, landing), k)


def rebased_trends(spark: SparkSession, landing: str) -> DataFrame:
    """Closes indexed to 100 at each ticker's first close."""
    return insights.rebased_trends(_silver(spark, landing))


def yearly_ticker_stats(spark: SparkSession, landing: str) -> DataFrame:
    """Yearly compounded return, mean volatility and day count per ticker."""
    return insights.yearly_ticker_stats(_volatility(spark, landing))


def monthly_returns(spark: SparkSession, landing: str) -> DataFrame:
    """Monthly compounded return and day count per ticker."""
    return insights.monthly_returns(_silver(spark, landing))


def macro_performance(spark: SparkSession, landing: str) -> DataFrame:
    """Yearly ticker return and volatility beside UK GDP growth, inflation and unemployment."""
    return insights.macro_performance(insights.yearly_ticker_stats(_volatility(spark, landing)), _economy(spark, landing))


def macro_sensitivity(spark: SparkSession, landing: str) -> DataFrame:
    """Correlation and slope of yearly returns against each UK indicator."""
    return insights.macro_sensitivity(macro_performance(spark, landing))


def macro_resilience(spark: SparkSession, landing: str) -> DataFrame:
    """Mean yearly return in years of falling UK GDP growth against other years."""
    return insights.macro_resilience(macro_performance(spark, landing), _economy(spark, landing))


def company_scorecard(spark: SparkSession, landing: str) -> DataFrame:
    """Fundamentals beside market return, volatility and liquidity per company row."""
    dim = dim_company(spark, landing)
    return insights.company_scorecard(dim, _volatility(spark, landing))


def peak_events(spark: SparkSession, landing: str) -> DataFrame:
    """Days of peak volatility and of the best return per ticker."""
    return insights.peak_events(_volatility(spark, landing))


def max_drawdown(spark: SparkSession, landing: str) -> DataFrame:
    """Largest peak-to-trough fall of each ticker's close."""
    return insights.max_drawdown(_silver(spark, landing))


def approx_return_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of daily returns per ticker."""
    return insights.return_quantiles(_silver(spark, landing))


def watchlist_performance(spark: SparkSession, landing: str) -> DataFrame:
    """Return of each watched ticker since its list's start date."""
    return insights.watchlist_performance(read_landed(spark, landing, "watchlist"), _watched_silver(spark, landing))


def portfolio_optimizer(spark: SparkSession, landing: str) -> DataFrame:
    """Long-only weights per ticker: risk parity, least variance, and most return for the risk."""
    lake = Lake.for_run(spark, "portfolio_optimizer")
    return insights.portfolio_weights(_silver(spark, landing), lake.staging("portfolio"))


# Indicators ----------------------------------------------------------------------------


def indicator_pivot(spark: SparkSession, landing: str) -> DataFrame:
    """Latest values of five series per economy and year, side by side."""
    return indicators.indicator_pivot(_indicator_grid(spark, landing))


def indicator_yoy_change(spark: SparkSession, landing: str) -> DataFrame:
    """Year-over-year change of each series per economy."""
    return indicators.indicator_yoy_change(_indicator_grid(spark, landing))


def indicator_gaps(spark: SparkSession, landing: str) -> DataFrame:
    """First, last and missing years of each economy's series."""
    return indicators.indicator_gaps(_indicator_grid(spark, landing))


# Audits ------------------------------------------------------------------------------


def metric_catalog(spark: SparkSession, landing: str) -> DataFrame:
    """Distinct financial statement metric names as landed."""
    return audit.metric_catalog(read_landed(spark, landing, "statement_lines"))


def statement_latest_values(spark: SparkSession, landing: str) -> DataFrame:
    """Latest value per ticker, period and normalised metric name, with restatement counts."""
    return statements.latest_values(read_landed(spark, landing, "statement_lines"))


def data_quality_report(spark: SparkSession, landing: str) -> DataFrame:
    """Failing rows per landed table and check, with totals and shares."""
    return audit.data_quality_report(
        read_landed(spark, landing, "price_bars"),
        read_landed(spark, landing, "company_profiles"),
        read_landed(spark, landing, "statement_lines"),
        read_landed(spark, landing, "indicator_pages"),
        read_landed(spark, landing, "watchlist"),
    )


def statement_growth(spark: SparkSession, landing: str) -> DataFrame:
    """Period-over-period change and growth of each financial statement line."""
    return statements.statement_growth(statements.latest_values(read_landed(spark, landing, "statement_lines")))


def bronze_preview(spark: SparkSession, landing: str, n: int = 10) -> DataFrame:
    """The first n bronze price rows in a fixed order."""
    return audit.preview(_bronze(spark, landing), n)


def load_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Rows, tickers, bar day range and late rows per loader day."""
    return audit.load_audit(_bronze(spark, landing))


def duplicate_bar_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Ticker-days landed more than once."""
    return audit.duplicate_bars(_bronze(spark, landing))


def late_bar_report(spark: SparkSession, landing: str) -> DataFrame:
    """Ticker-days first landed more than three days late."""
    return audit.late_bars(_bronze(spark, landing))


# Incremental and streaming ----------------------------------------------------------

UPDATE_BATCHES = 4


def upsert_silver_prices(spark: SparkSession, landing: str, batches: int = UPDATE_BATCHES) -> DataFrame:
    """Merge the landed bars into the silver price table batch by batch of load time."""
    lake = Lake.for_run(spark, "upsert_silver_prices")
    store = incremental.silver_store(spark, lake.path("silver", pipeline.SILVER_PRICES))
    for batch in incremental.time_batches(_bronze(spark, landing), "ingestion_time", batches):
        incremental.upsert_silver(store, batch)
    return store.read()


def incremental_volatility_refresh(spark: SparkSession, landing: str, batches: int = UPDATE_BATCHES) -> DataFrame:
    """Refresh returns and volatility of touched tickers batch by batch of load time."""
    lake = Lake.for_run(spark, "incremental_volatility_refresh")
    store = incremental.volatility_store(spark, lake.path("silver", "silver_price_volatility"))
    for batch in incremental.time_batches(_bronze(spark, landing), "ingestion_time", batches):
        incremental.refresh_volatility(store, batch)
    return store.read().select("ticker", "date", "daily_return", "rolling_volatility")


def latest_company_profile(spark: SparkSession, landing: str, batches: int = 2) -> DataFrame:
    """Upsert the newest profile per ticker into the company snapshot, load by load."""
    lake = Lake.for_run(spark, "latest_company_profile")
    store = incremental.profile_store(spark, lake.path("silver", "company_snapshot"))
    for batch in incremental.time_batches(_fundamentals(spark, landing), "ingestion_time", batches):
        incremental.upsert_profiles(store, batch)
    return store.read()


def stream_price_bars_to_bronze(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Stream landed price files into the bronze price log until all are consumed."""
    lake = _lake(spark, "stream_price_bars_to_bronze", store)
    log = pipeline.bronze_log(spark, lake)
    streams.stream_to_bronze(stream_landed(spark, landing, "price_bars"), log, lake.path("_checkpoints", "bronze_prices"))
    return pipeline.read_bronze_prices(spark, lake)


def streaming_silver_prices(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Maintain silver prices from the stream of landed bars."""
    lake = _lake(spark, "streaming_silver_prices", store)
    prices = incremental.silver_store(spark, lake.path("silver", pipeline.SILVER_PRICES))
    streams.stream_silver(stream_landed(spark, landing, "price_bars"), prices, lake.path("_checkpoints", "silver"))
    return prices.read()


def streaming_latest_bar(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Maintain the latest bar per ticker from the stream of landed bars."""
    lake = _lake(spark, "streaming_latest_bar", store)
    latest = BucketedTable(spark, lake.path("silver", "latest_bar"), ["ticker"], streams.LATEST_BAR, 16)
    streams.stream_latest_bar(stream_landed(spark, landing, "price_bars"), latest, lake.path("_checkpoints", "latest"))
    return latest.read()


def streaming_daily_dollar_volume(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Maintain market-wide dollar volume per day from the stream of landed bars."""
    lake = _lake(spark, "streaming_daily_dollar_volume", store)
    winners = BucketedTable(spark, lake.path("silver", "bar_winners"), ["date"], streams.WINNERS, bucket=streams.by_month())
    daily = BucketedTable(spark, lake.path("gold", "daily_dollar_volume"), ["date"], streams.DAILY_DOLLAR_VOLUME, bucket=streams.by_month())
    streams.stream_daily_dollar_volume(
        stream_landed(spark, landing, "price_bars"), winners, daily, lake.path("_checkpoints", "daily")
    )
    return daily.read()


def cross_asset_correlation(spark: SparkSession, landing: str, min_days: int = 30) -> DataFrame:
    """Correlation of daily returns for every ticker pair with enough common days."""
    lake = Lake.for_run(spark, "cross_asset_correlation")
    return correlation.cross_asset_correlation(_returns(spark, landing), lake.staging("correlation"), min_days)


def sector_correlation(spark: SparkSession, landing: str, min_days: int = 30) -> DataFrame:
    """Mean pairwise return correlation within and across sectors (sector of each ticker's newest profile)."""
    lake = Lake.for_run(spark, "sector_correlation")
    pairs = correlation.cross_asset_correlation(_returns(spark, landing), lake.staging("correlation"), min_days)
    # One row per ticker, written first so its broadcast check measures the real size; the other
    # side of the join holds one row per ticker pair and must not be shuffled for it.
    sectors = write_checkpointed(
        cleaning.latest_profiles(_fundamentals(spark, landing)).select("ticker", "sector"), lake.staging("sectors")
    )
    return correlation.sector_correlation(pairs, sectors)


def liquidity_trend(spark: SparkSession, landing: str) -> DataFrame:
    """Rolling 20-day average dollar volume per ticker and its change against the 20 days before."""
    return insights.liquidity_trend(_silver(spark, landing))


# Symbol of the market benchmark series among the landed bars.
BENCHMARK_TICKER = "ZQIX"


def benchmark_beta(spark: SparkSession, landing: str, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Beta and correlation of each ticker's daily returns against the benchmark's."""
    lake = Lake.for_run(spark, "benchmark_beta")
    return insights.benchmark_beta(_silver(spark, landing), benchmark, lake.staging("benchmark"))


def volume_spikes(spark: SparkSession, landing: str) -> DataFrame:
    """Days of unusual trading: volume at least 3x the mean of the previous 20 rows."""
    return insights.volume_spikes(_silver(spark, landing))


def risk_adjusted_returns(spark: SparkSession, landing: str) -> DataFrame:
    """Annualised return, volatility and Sharpe ratio per ticker and year."""
    return insights.risk_adjusted_returns(_silver(spark, landing))
