"""Reference SQL for the registered queries, written for DuckDB.

Each constant is a self-contained query over views named like the landed
tables (price_bars, company_profiles, indicator_pages, ...).  The tests run
them next to the Spark jobs and compare results.  Shared layers are written
once as CTE text and composed into each query.
"""

# Silver prices: winning copy per (ticker, day), NaN as NULL, forward-filled returns.
_SILVER = """
bars AS (
    SELECT ticker, CAST(CAST(bar_date AS DATE) AS TIMESTAMP) AS date, ingestion_time,
           CASE WHEN isnan(bar_open) THEN NULL ELSE bar_open END AS o,
           CASE WHEN isnan(bar_high) THEN NULL ELSE bar_high END AS h,
           CASE WHEN isnan(bar_low) THEN NULL ELSE bar_low END AS l,
           CASE WHEN isnan(bar_close) THEN NULL ELSE bar_close END AS c,
           bar_volume AS v
    FROM price_bars WHERE ticker IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY ingestion_time DESC,
        c DESC NULLS LAST, v DESC NULLS LAST, o DESC NULLS LAST, h DESC NULLS LAST, l DESC NULLS LAST) AS rn
    FROM bars
),
days AS (
    SELECT date, o AS open_price, h AS high_price, l AS low_price, c AS close_price, v AS volume,
           ticker, ingestion_time
    FROM ranked WHERE rn = 1
),
filled AS (
    SELECT *, last_value(close_price IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fa
    FROM days
),
silver AS (
    SELECT date, open_price, high_price, low_price, close_price, volume, ticker, ingestion_time,
           CASE WHEN lag(fa) OVER (PARTITION BY ticker ORDER BY date) <> 0
                THEN fa / lag(fa) OVER (PARTITION BY ticker ORDER BY date) - 1 END AS daily_return
    FROM filled
),
vol AS (
    SELECT *, CASE WHEN count(daily_return) OVER w30 = 30
                   THEN stddev_samp(daily_return) OVER w30 * sqrt(252) * 100 END AS rolling_volatility
    FROM silver
    WINDOW w30 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)"""


def _typed(key: str, kind: str) -> str:
    t = f"json_type(body, '$.{key}')"
    if kind == "text":
        return f"CASE WHEN {t} = 'VARCHAR' THEN body ->> '$.{key}' END"
    if kind == "integer":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.{key}') AS BIGINT) END"
    return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.{key}') AS DOUBLE) END"


# Bronze fundamentals column, profile JSON key, JSON kind.
_FIELDS = [
    ("company_name", "longName", "text"),
    ("sector", "sector", "text"),
    ("industry", "industry", "text"),
    ("market_cap", "marketCap", "integer"),
    ("enterprise_value", "enterpriseValue", "integer"),
    ("pe_ratio", "trailingPE", "number"),
    ("forward_pe", "forwardPE", "number"),
    ("dividend_yield", "dividendYield", "number"),
    ("profit_margin", "profitMargins", "number"),
    ("revenue_growth", "revenueGrowth", "number"),
    ("country", "country", "text"),
    ("currency", "currency", "text"),
]

_FUNDAMENTALS = (
    """
profiles AS (
    SELECT ticker, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body,
           fetched_at
    FROM company_profiles
),
fundamentals AS (
    SELECT ticker, """
    + ",\n           ".join(f"{_typed(k, kind)} AS {name}" for name, k, kind in _FIELDS)
    + """,
           fetched_at AS ingestion_time
    FROM profiles
),
companies AS (
    SELECT DISTINCT * FROM fundamentals WHERE ticker IS NOT NULL
)"""
)

_COMPANY_ORDER = (
    "ticker, company_name, sector, industry, market_cap, pe_ratio, dividend_yield, country, currency, "
    "enterprise_value, forward_pe, profit_margin, revenue_growth, ingestion_time"
)

_GOLD = (
    """
dim_company AS (
    SELECT CAST(row_number() OVER (ORDER BY """
    + ", ".join(f"{c} ASC NULLS LAST" for c in _COMPANY_ORDER.split(", "))
    + """) AS BIGINT) AS company_key,
           ticker, company_name, sector, industry, market_cap, pe_ratio, dividend_yield, country, currency
    FROM companies
),
fact AS (
    SELECT CAST(year(s.date) * 10000 + month(s.date) * 100 + day(s.date) AS INTEGER) AS date_key,
           d.company_key, s.open_price, s.high_price, s.low_price, s.close_price, s.volume, s.daily_return
    FROM silver s JOIN dim_company d ON s.ticker = d.ticker
),
dim_date AS (
    SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
           full_date, CAST(year(full_date) AS BIGINT) AS year, CAST(month(full_date) AS BIGINT) AS month,
           strftime(full_date, '%B') AS month_name, CAST(quarter(full_date) AS BIGINT) AS quarter,
           strftime(full_date, '%A') AS day_name
    FROM (SELECT DISTINCT CAST(date AS DATE) AS full_date FROM silver)
),
view0 AS (
    SELECT f.date_key, CAST(f.date_key AS VARCHAR) AS date_str,
           coalesce(d.ticker, 'TICKER') AS ticker, coalesce(d.company_name, 'Unknown Asset') AS company_name,
           coalesce(d.sector, 'Technology') AS sector,
           f.open_price, f.high_price, f.low_price, f.close_price, f.volume, f.daily_return,
           try_strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')::DATE AS date, f.company_key
    FROM fact f LEFT JOIN dim_company d ON f.company_key = d.company_key
),
view AS (
    SELECT date_key, date_str, ticker, company_name, sector, open_price, high_price, low_price, close_price,
           volume, daily_return, date,
           CASE WHEN count(daily_return) OVER w30 = 30
                THEN stddev_samp(daily_return) OVER w30 * sqrt(252) * 100 END AS rolling_volatility,
           close_price * volume AS dollar_volume
    FROM view0
    WINDOW w30 AS (PARTITION BY ticker ORDER BY date, company_key ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)"""
)

_UK = """
uk_series AS (
    SELECT indicator, indicator_code FROM series_codes
    WHERE indicator IN ('GDP_GROWTH', 'INFLATION', 'UNEMPLOYMENT')
),
uk_pages AS (
    SELECT p.*, s.indicator FROM indicator_pages p JOIN uk_series s ON p.indicator_code = s.indicator_code
    WHERE p.country_code = 'GBR'
),
uk_records AS (
    SELECT 'United Kingdom' AS country, 'GBR' AS country_code, indicator, fetched_at,
           unnest(CAST(json_extract(body, '$[1]') AS JSON[])) AS r
    FROM uk_pages
),
uk_indicators AS (
    SELECT country, country_code, indicator, CAST(r ->> '$.date' AS BIGINT) AS year,
           CAST(json_extract(r, '$.value') AS DOUBLE) AS value, fetched_at AS ingestion_time
    FROM uk_records WHERE json_type(r, '$.value') <> 'NULL'
),
economy AS (SELECT DISTINCT * FROM uk_indicators)"""

_GRID = """
grid_pages AS (
    SELECT p.*, e.country_name AS country, s.indicator
    FROM indicator_pages p JOIN economies e ON p.country_code = e.country_code
    JOIN series_codes s ON p.indicator_code = s.indicator_code
),
grid_records AS (
    SELECT country, country_code, indicator, fetched_at,
           unnest(CAST(json_extract(body, '$[1]') AS JSON[])) AS r
    FROM grid_pages
),
grid AS (
    SELECT country, country_code, indicator, CAST(r ->> '$.date' AS BIGINT) AS year,
           CAST(json_extract(r, '$.value') AS DOUBLE) AS value, fetched_at AS ingestion_time
    FROM grid_records WHERE json_type(r, '$.value') <> 'NULL'
),
grid_latest AS (
    SELECT country_code, country, indicator, year, arg_max(value, (ingestion_time, value)) AS value
    FROM grid GROUP BY ALL
)"""

_MACRO = """
uk_latest AS (
    SELECT indicator, year, arg_max(value, (ingestion_time, value)) AS value
    FROM economy WHERE country_code = 'GBR' GROUP BY ALL
),
macro AS (
    SELECT CAST(year AS INTEGER) AS year,
           max(CASE WHEN indicator = 'GDP_GROWTH' THEN value END) AS gdp_growth,
           max(CASE WHEN indicator = 'INFLATION' THEN value END) AS inflation,
           max(CASE WHEN indicator = 'UNEMPLOYMENT' THEN value END) AS unemployment
    FROM uk_latest GROUP BY year
),
yearly AS (
    SELECT ticker, CAST(year(date) AS INTEGER) AS year,
           product(1 + daily_return) - 1 AS yearly_return,
           avg(rolling_volatility) AS avg_volatility, count(*) AS trading_days
    FROM vol GROUP BY ALL
),
performance AS (
    SELECT y.ticker, y.year, y.yearly_return, y.avg_volatility, m.gdp_growth, m.inflation, m.unemployment
    FROM yearly y LEFT JOIN macro m ON y.year = m.year
)"""


def _with(*parts: str) -> str:
    return "WITH" + ",".join(parts)


_ALL_SILVER = _with(_SILVER)
_ALL_GOLD = _with(_SILVER, _FUNDAMENTALS, _GOLD)

SILVER_PRICES = _ALL_SILVER + "\nSELECT * FROM silver"

DAILY_RETURN_NO_FFILL = (
    _ALL_SILVER
    + """
SELECT ticker, date, close_price,
       CASE WHEN lag(close_price) OVER w <> 0 THEN close_price / lag(close_price) OVER w - 1 END AS daily_return
FROM days WINDOW w AS (PARTITION BY ticker ORDER BY date)"""
)

ROLLING_VOLATILITY = _ALL_SILVER + "\nSELECT ticker, date, daily_return, rolling_volatility FROM vol"

SILVER_PRICES_ALL_LOADS = """
WITH rows AS (
    SELECT bar_date AS date,
           CASE WHEN isnan(bar_open) THEN NULL ELSE bar_open END AS open_price,
           CASE WHEN isnan(bar_high) THEN NULL ELSE bar_high END AS high_price,
           CASE WHEN isnan(bar_low) THEN NULL ELSE bar_low END AS low_price,
           CASE WHEN isnan(bar_close) THEN NULL ELSE bar_close END AS close_price,
           bar_volume AS volume, ticker, ingestion_time
    FROM price_bars
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date, ingestion_time, close_price NULLS FIRST,
        volume NULLS FIRST, open_price NULLS FIRST, high_price NULLS FIRST, low_price NULLS FIRST) AS pos
    FROM rows WHERE ticker IS NOT NULL
),
filled AS (
    SELECT *, last_value(close_price IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fa
    FROM ordered
)
SELECT date, open_price, high_price, low_price, close_price, volume, ticker, ingestion_time,
       CASE WHEN lag(fa) OVER (PARTITION BY ticker ORDER BY pos) <> 0
            THEN fa / lag(fa) OVER (PARTITION BY ticker ORDER BY pos) - 1 END AS daily_return
FROM filled
UNION ALL
SELECT date, open_price, high_price, low_price, close_price, volume, ticker, ingestion_time, NULL
FROM rows WHERE ticker IS NULL"""

INGEST_PRICE_BARS = "SELECT * FROM price_bars"

INGEST_UNIVERSE_PRICES = """
WITH bounds AS (
    SELECT ticker, CASE WHEN bool_or(start_date IS NULL) THEN NULL ELSE min(start_date) END AS start_date
    FROM watchlist WHERE list_name = 'uk_core' GROUP BY ticker
)
SELECT p.* FROM price_bars p JOIN bounds b ON p.ticker = b.ticker
WHERE b.start_date IS NULL OR p.bar_date >= CAST(b.start_date AS TIMESTAMP)"""

INGEST_COMPANY_PROFILES = _with(_FUNDAMENTALS) + "\nSELECT * FROM fundamentals"

CLEAN_COMPANIES = _with(_FUNDAMENTALS) + "\nSELECT * FROM companies"

LATEST_COMPANY_PROFILE = (
    _with(_FUNDAMENTALS)
    + """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ingestion_time DESC) AS rn
    FROM fundamentals WHERE ticker IS NOT NULL
) WHERE rn = 1"""
)

INGEST_UK_INDICATORS = _with(_UK) + "\nSELECT * FROM uk_indicators"

CLEAN_ECONOMY = _with(_UK) + "\nSELECT * FROM economy ORDER BY indicator, year"

INGEST_INDICATOR_GRID = _with(_GRID) + "\nSELECT * FROM grid"

INDICATOR_RECORDS = """
WITH r AS (
    SELECT country_code, indicator_code, page, fetched_at,
           unnest(CAST(json_extract(body, '$[1]') AS JSON[])) AS r
    FROM indicator_pages WHERE json_type(body, '$[1]') = 'ARRAY'
)
SELECT country_code, indicator_code, page, r ->> '$.countryiso3code' AS iso3,
       CAST(r ->> '$.date' AS BIGINT) AS year,
       CASE WHEN json_type(r, '$.value') <> 'NULL' THEN CAST(json_extract(r, '$.value') AS DOUBLE) END AS value,
       fetched_at
FROM r"""

SERIES_GRID = """
SELECT e.country_code, e.country_name, s.indicator, s.indicator_code
FROM economies e CROSS JOIN series_codes s"""

DIM_COMPANY = _ALL_GOLD + "\nSELECT * FROM dim_company"
DIM_DATE = _ALL_GOLD + "\nSELECT * FROM dim_date"
FACT_PERFORMANCE = _ALL_GOLD + "\nSELECT * FROM fact"
ANALYSIS_VIEW = _ALL_GOLD + "\nSELECT * FROM view"

DIM_ECONOMY = (
    _with(_UK)
    + """
SELECT CAST(row_number() OVER (ORDER BY year ASC NULLS LAST, indicator ASC NULLS LAST,
           country_code ASC NULLS LAST, value ASC NULLS LAST, ingestion_time ASC NULLS LAST) AS BIGINT) AS economy_key,
       country, country_code, indicator, year, value
FROM economy"""
)

_KPIS = """avg(close_price) AS avg_close,
       CAST(coalesce(sum(volume), 0) AS DOUBLE) / 1e6 AS total_volume_m,
       avg(rolling_volatility) AS avg_volatility_pct,
       max(daily_return) * 100 AS max_gain_pct,
       min(daily_return) * 100 AS max_loss_pct"""

DASHBOARD_KPIS = _ALL_GOLD + f"\nSELECT {_KPIS} FROM view"
KPIS_BY_SECTOR = _ALL_GOLD + f"\nSELECT sector, {_KPIS} FROM view GROUP BY sector"

KPI_LABELS = (
    _ALL_GOLD
    + f"""
, k AS (SELECT {_KPIS} FROM view)
SELECT '$' || printf('%.2f', avg_close) AS close_label,
       printf('%.1f', total_volume_m) || 'M' AS volume_label,
       printf('%.2f', avg_volatility_pct) || '%' AS volatility_label,
       printf('%+.2f', max_gain_pct) || '%' AS gain_label,
       printf('%.2f', max_loss_pct) || '%' AS loss_label
FROM k"""
)

LIQUIDITY_RANKING = (
    _ALL_GOLD
    + """
SELECT ticker, coalesce(sum(dollar_volume), 0.0) AS dollar_volume, avg(daily_return) AS avg_return
FROM view GROUP BY ticker ORDER BY dollar_volume DESC, ticker"""
)

SECTOR_OPTIONS = _ALL_GOLD + "\nSELECT DISTINCT sector FROM view WHERE sector IS NOT NULL ORDER BY sector"
TICKER_OPTIONS = (
    _ALL_GOLD
    + "\nSELECT DISTINCT sector, ticker FROM view WHERE sector IS NOT NULL AND ticker IS NOT NULL ORDER BY 1, 2"
)
TREND_SERIES = _ALL_GOLD + "\nSELECT ticker, date, close_price, rolling_volatility FROM view"
DETAIL_MATRIX = (
    _ALL_GOLD
    + """
SELECT date_str, ticker, company_name, close_price, volume, daily_return, rolling_volatility
FROM view ORDER BY date_str DESC, ticker"""
)

FORMATTED_MATRIX = (
    _ALL_GOLD
    + """
SELECT date_str, ticker, company_name,
       '$' || format('{:,.2f}', close_price) AS close_text,
       format('{:,d}', volume) AS volume_text,
       printf('%.2f', daily_return * 100) || '%' AS return_text,
       printf('%.2f', rolling_volatility) || '%' AS volatility_text
FROM view"""
)

STAR_JOIN = (
    _ALL_GOLD
    + """
SELECT f.date_key, dd.full_date, c.ticker, c.company_name, f.close_price, f.daily_return
FROM fact f JOIN dim_company c ON f.company_key = c.company_key JOIN dim_date dd ON f.date_key = dd.date_key"""
)

GOLD_ROW_COUNTS = (
    _with(_SILVER, _FUNDAMENTALS, _GOLD, _UK)
    + """
SELECT 'gold_dim_company' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_company
UNION ALL SELECT 'gold_dim_date', count(*) FROM dim_date
UNION ALL SELECT 'gold_dim_uk_economy', count(*) FROM economy
UNION ALL SELECT 'gold_fact_stock_performance', count(*) FROM fact"""
)

DAILY_REFRESH = (
    _ALL_GOLD
    + """
SELECT ticker, coalesce(sum(dollar_volume), 0.0) AS dollar_volume, avg(daily_return) AS avg_return,
       avg(rolling_volatility) AS avg_volatility
FROM view GROUP BY ticker"""
)

DIM_DATE_UNUSED_DAYS = (
    _ALL_GOLD + "\nSELECT date_key, full_date FROM dim_date WHERE date_key NOT IN (SELECT date_key FROM fact)"
)

UNMATCHED_TICKERS = (
    _with(_SILVER, _FUNDAMENTALS)
    + """
SELECT ticker, 'prices_only' AS side, count(*) AS bars FROM silver
WHERE ticker NOT IN (SELECT ticker FROM companies) GROUP BY ticker
UNION ALL
SELECT DISTINCT ticker, 'profile_only', 0 FROM companies WHERE ticker NOT IN (SELECT ticker FROM silver)"""
)

_FIRST_LAST = """min(date) FILTER (WHERE close_price IS NOT NULL) AS first_date,
       arg_min(close_price, date) FILTER (WHERE close_price IS NOT NULL) AS first_close,
       max(date) FILTER (WHERE close_price IS NOT NULL) AS last_date,
       arg_max(close_price, date) FILTER (WHERE close_price IS NOT NULL) AS last_close"""

BEST_PERFORMERS = (
    _ALL_SILVER
    + f"""
, t AS (SELECT ticker, {_FIRST_LAST} FROM silver GROUP BY ticker),
r AS (SELECT *, CASE WHEN first_close <> 0 THEN last_close / first_close - 1 END AS total_return FROM t)
SELECT CAST(row_number() OVER (ORDER BY total_return DESC, ticker) AS INTEGER) AS rank,
       ticker, first_date, first_close, last_date, last_close, total_return
FROM r WHERE total_return IS NOT NULL ORDER BY total_return DESC, ticker LIMIT 5"""
)

REBASED_TRENDS = (
    _ALL_SILVER
    + f"""
, b AS (SELECT ticker, {_FIRST_LAST} FROM silver GROUP BY ticker)
SELECT s.ticker, s.date, s.close_price,
       CASE WHEN s.date >= b.first_date AND b.first_close <> 0 THEN s.close_price / b.first_close * 100 END
           AS rebased_close
FROM silver s JOIN b ON s.ticker = b.ticker"""
)

YEARLY_TICKER_STATS = (
    _ALL_SILVER
    + """
SELECT ticker, CAST(year(date) AS INTEGER) AS year, product(1 + daily_return) - 1 AS yearly_return,
       avg(rolling_volatility) AS avg_volatility, count(*) AS trading_days
FROM vol GROUP BY ALL"""
)

MONTHLY_RETURNS = (
    _ALL_SILVER
    + """
SELECT ticker, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       product(1 + daily_return) - 1 AS month_return, count(*) AS trading_days
FROM silver GROUP BY ALL"""
)

_ALL_MACRO = _with(_SILVER, _UK, _MACRO)

MACRO_PERFORMANCE = _ALL_MACRO + "\nSELECT * FROM performance"

MACRO_SENSITIVITY = (
    _ALL_MACRO
    + """
, pairs AS (
    SELECT ticker, 'GDP_GROWTH' AS indicator, gdp_growth AS x, yearly_return AS y FROM performance
    UNION ALL SELECT ticker, 'INFLATION', inflation, yearly_return FROM performance
    UNION ALL SELECT ticker, 'UNEMPLOYMENT', unemployment, yearly_return FROM performance
),
s AS (
    SELECT ticker, indicator, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
           covar_samp(x, y) AS cov,
           var_samp(x) FILTER (WHERE y IS NOT NULL) AS vx, var_samp(y) FILTER (WHERE x IS NOT NULL) AS vy
    FROM pairs GROUP BY ALL
)
SELECT ticker, indicator, n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cov / sqrt(vx * vy) END AS correlation,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cov / vx END AS slope
FROM s"""
)

MACRO_RESILIENCE = (
    _ALL_MACRO
    + """
, years AS (
    SELECT m.year, m.gdp_growth < p.gdp_growth AS down
    FROM macro m JOIN macro p ON p.year = m.year - 1
    WHERE m.gdp_growth IS NOT NULL AND p.gdp_growth IS NOT NULL
),
r AS (SELECT p.ticker, p.yearly_return, y.down FROM performance p LEFT JOIN years y ON p.year = y.year)
SELECT ticker,
       avg(yearly_return) FILTER (WHERE down AND yearly_return IS NOT NULL) AS avg_return_down,
       avg(yearly_return) FILTER (WHERE NOT down AND yearly_return IS NOT NULL) AS avg_return_other,
       count(*) FILTER (WHERE down AND yearly_return IS NOT NULL) AS years_down,
       count(*) FILTER (WHERE NOT down AND yearly_return IS NOT NULL) AS years_other
FROM r GROUP BY ticker"""
)

COMPANY_SCORECARD = (
    _ALL_GOLD
    + f"""
, t AS (
    SELECT ticker, {_FIRST_LAST}, avg(rolling_volatility) AS avg_volatility,
           coalesce(sum(close_price * volume), 0.0) AS dollar_volume
    FROM vol GROUP BY ticker
)
SELECT d.company_key, d.ticker, d.company_name, d.sector, d.market_cap, d.pe_ratio, d.dividend_yield,
       CASE WHEN t.first_close <> 0 THEN t.last_close / t.first_close - 1 END AS total_return,
       t.avg_volatility, coalesce(t.dollar_volume, 0.0) AS dollar_volume
FROM dim_company d LEFT JOIN t ON d.ticker = t.ticker"""
)

PEAK_EVENTS = (
    _ALL_SILVER
    + """
SELECT ticker,
       arg_max(date, (rolling_volatility, -epoch(date))) FILTER (WHERE rolling_volatility IS NOT NULL) AS peak_vol_date,
       max(rolling_volatility) AS peak_volatility,
       arg_max(date, (daily_return, -epoch(date))) FILTER (WHERE daily_return IS NOT NULL) AS best_return_date,
       max(daily_return) AS best_return
FROM vol GROUP BY ticker"""
)

MAX_DRAWDOWN = (
    _ALL_SILVER
    + """
, p AS (
    SELECT ticker, date, close_price,
           max(close_price) OVER (PARTITION BY ticker ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM silver WHERE close_price > 0
),
d AS (SELECT *, 1 - close_price / peak AS dd FROM p),
m AS (SELECT ticker, max(dd) AS max_drawdown, arg_min(date, (-dd, date)) AS trough FROM d GROUP BY ticker),
pk AS (
    SELECT m.ticker, min(d.date) AS peak_date FROM m JOIN d ON d.ticker = m.ticker
    JOIN d t ON t.ticker = m.ticker AND t.date = m.trough
    WHERE d.date <= m.trough AND d.close_price = t.peak GROUP BY m.ticker
)
SELECT m.ticker, m.max_drawdown,
       CASE WHEN m.max_drawdown > 0 THEN pk.peak_date END AS peak_date,
       CASE WHEN m.max_drawdown > 0 THEN m.trough END AS trough_date
FROM m LEFT JOIN pk ON m.ticker = pk.ticker"""
)

SECTOR_DAILY_RETURNS = (
    _ALL_GOLD
    + """
SELECT sector, date, avg(daily_return) AS avg_return,
       count(DISTINCT ticker) FILTER (WHERE daily_return IS NOT NULL) AS tickers,
       coalesce(sum(dollar_volume), 0.0) AS dollar_volume
FROM view GROUP BY ALL"""
)

WATCHLIST_PERFORMANCE = (
    _ALL_SILVER
    + f"""
, e AS (
    SELECT list_name, ticker, CASE WHEN bool_or(start_date IS NULL) THEN NULL ELSE min(start_date) END AS start_date
    FROM watchlist GROUP BY ALL
),
j AS (
    SELECT e.list_name, e.ticker, e.start_date, s.date, s.close_price
    FROM e LEFT JOIN silver s ON s.ticker = e.ticker
        AND (e.start_date IS NULL OR s.date >= CAST(e.start_date AS TIMESTAMP))
),
t AS (SELECT list_name, ticker, start_date, {_FIRST_LAST} FROM j GROUP BY ALL)
SELECT list_name, ticker, start_date, first_close, last_close,
       CASE WHEN first_close <> 0 THEN last_close / first_close - 1 END AS total_return
FROM t"""
)

INDICATOR_PIVOT = (
    _with(_GRID)
    + """
SELECT country_code, country, year,
       max(CASE WHEN indicator = 'GDP_GROWTH' THEN value END) AS gdp_growth,
       max(CASE WHEN indicator = 'INFLATION' THEN value END) AS inflation,
       max(CASE WHEN indicator = 'UNEMPLOYMENT' THEN value END) AS unemployment,
       max(CASE WHEN indicator = 'POLICY_RATE' THEN value END) AS policy_rate,
       max(CASE WHEN indicator = 'TRADE_BALANCE' THEN value END) AS trade_balance
FROM grid_latest GROUP BY ALL"""
)

INDICATOR_YOY_CHANGE = (
    _with(_GRID)
    + """
SELECT a.country_code, a.indicator, a.year, a.value, b.value AS prev_value, a.value - b.value AS change
FROM grid_latest a LEFT JOIN grid_latest b
  ON a.country_code = b.country_code AND a.indicator = b.indicator AND b.year = a.year - 1"""
)

INDICATOR_GAPS = (
    _with(_GRID)
    + """
, y AS (SELECT DISTINCT country_code, indicator, year FROM grid),
s AS (SELECT country_code, indicator, min(year) AS first_year, max(year) AS last_year,
             count(*) AS years_observed, list(year) AS seen FROM y GROUP BY ALL)
SELECT country_code, indicator, first_year, last_year, years_observed,
       list_sort(list_filter(range(first_year + 1, last_year), lambda x: NOT list_contains(seen, x))) AS missing_years
FROM s"""
)

METRIC_CATALOG = "SELECT DISTINCT metric FROM statement_lines ORDER BY metric NULLS LAST"

BRONZE_PREVIEW = """
SELECT * FROM price_bars
ORDER BY ticker NULLS LAST, bar_date NULLS LAST, ingestion_time NULLS LAST, bar_open NULLS LAST,
         bar_high NULLS LAST, bar_low NULLS LAST, bar_close NULLS LAST, adj_close NULLS LAST, bar_volume NULLS LAST
LIMIT 10"""

LOAD_AUDIT = """
SELECT CAST(ingestion_time AS DATE) AS ingest_day, count(*) AS rows, count(DISTINCT ticker) AS tickers,
       min(CAST(bar_date AS DATE)) AS first_bar_day, max(CAST(bar_date AS DATE)) AS last_bar_day,
       count(*) FILTER (WHERE ingestion_time > bar_date + INTERVAL 72 HOUR) AS late_rows
FROM price_bars GROUP BY 1"""

DUPLICATE_BAR_AUDIT = """
SELECT ticker, CAST(bar_date AS DATE) AS day, count(*) AS copies, count(DISTINCT ingestion_time) AS loads,
       count(DISTINCT bar_close) FILTER (WHERE NOT isnan(bar_close)) AS closes,
       min(ingestion_time) AS first_ingested, max(ingestion_time) AS last_ingested
FROM price_bars WHERE ticker IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

LATE_BAR_REPORT = """
WITH f AS (
    SELECT ticker, CAST(bar_date AS DATE) AS day, min(ingestion_time) AS first_ingested
    FROM price_bars WHERE ticker IS NOT NULL GROUP BY 1, 2
)
SELECT ticker, day, first_ingested, CAST(date_diff('day', day, CAST(first_ingested AS DATE)) AS INTEGER) AS delay_days
FROM f WHERE first_ingested > CAST(day AS TIMESTAMP) + INTERVAL 72 HOUR"""

# Each landed bar with the sorted names of the validation rules it fails.
_BAR_REASONS = """
bar_reasons AS (
    SELECT *, list_sort(list_filter([
        CASE WHEN ticker IS NULL OR trim(ticker) = '' THEN 'missing_ticker' END,
        CASE WHEN ticker IS NOT NULL AND trim(ticker) <> '' AND ticker <> upper(trim(ticker)) THEN 'untidy_ticker' END,
        CASE WHEN bar_close IS NULL OR isnan(bar_close) THEN 'missing_close' END,
        CASE WHEN coalesce(NOT isnan(bar_open) AND bar_open <= 0, false)
               OR coalesce(NOT isnan(bar_high) AND bar_high <= 0, false)
               OR coalesce(NOT isnan(bar_low) AND bar_low <= 0, false)
               OR coalesce(NOT isnan(bar_close) AND bar_close <= 0, false) THEN 'nonpositive_price' END,
        CASE WHEN coalesce(bar_high < bar_low, false) THEN 'high_below_low' END,
        CASE WHEN bar_date <> CAST(CAST(bar_date AS DATE) AS TIMESTAMP) THEN 'date_not_midnight' END,
        CASE WHEN bar_volume IS NULL THEN 'missing_volume' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM price_bars
)"""

PRICE_BAR_VALIDATION = _with(_BAR_REASONS) + "\nSELECT * FROM bar_reasons WHERE len(reasons) > 0"

# Per landed profile: whether the body is a JSON object, and whether it is one without any used key.
_PROFILE_CHECKS = (
    """
p AS (
    SELECT ticker, fetched_at,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM company_profiles
),
q AS (
    SELECT ticker, fetched_at, ok, ok AND NOT ("""
    + " OR ".join(f"coalesce(json_type(body, '$.{k}') <> 'NULL', false)" for _, k, _ in _FIELDS)
    + """) AS empty
    FROM p
)"""
)

PROFILE_PARSE_AUDIT = (
    _with(_PROFILE_CHECKS)
    + """
SELECT ticker, fetched_at, 'missing_ticker' AS reason FROM q WHERE ticker IS NULL OR trim(ticker) = ''
UNION ALL SELECT ticker, fetched_at, 'invalid_body' FROM q WHERE NOT ok
UNION ALL SELECT ticker, fetched_at, 'empty_body' FROM q WHERE empty"""
)

STREAMING_LATEST_BAR = (
    _ALL_SILVER
    + """
SELECT ticker, date, close_price, volume, ingestion_time FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM days
) WHERE rn = 1"""
)

STREAMING_DAILY_DOLLAR_VOLUME = (
    _ALL_SILVER
    + """
SELECT date, coalesce(sum(close_price * volume), 0.0) AS dollar_volume, count(close_price) AS tickers
FROM days GROUP BY date"""
)

# Ticker pairs with at least 30 common return days and their correlation.
_PAIRS = """
, r AS (SELECT ticker, date, daily_return FROM silver WHERE daily_return IS NOT NULL),
p AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_days,
           covar_samp(a.daily_return, b.daily_return) AS cov,
           var_samp(a.daily_return) AS va, var_samp(b.daily_return) AS vb
    FROM r a JOIN r b ON a.date = b.date AND a.ticker < b.ticker
    GROUP BY 1, 2
),
pairs AS (
    SELECT ticker_a, ticker_b, n_days, CASE WHEN va > 0 AND vb > 0 THEN cov / sqrt(va * vb) END AS correlation
    FROM p WHERE n_days >= 30
)"""

CROSS_ASSET_CORRELATION = _ALL_SILVER + _PAIRS + "\nSELECT * FROM pairs"

# Newest profile row per ticker; ties on load time go to the larger values, column by column.
_LATEST_SECTOR = (
    """
, sectors AS (
    SELECT ticker, sector FROM (
        SELECT ticker, sector, row_number() OVER (PARTITION BY ticker ORDER BY ingestion_time DESC, """
    + ", ".join(f"{name} DESC NULLS LAST" for name, _, _ in _FIELDS)
    + """) AS rn
        FROM fundamentals WHERE ticker IS NOT NULL
    ) WHERE rn = 1
)"""
)

SECTOR_CORRELATION = (
    _with(_SILVER, _FUNDAMENTALS)
    + _PAIRS
    + _LATEST_SECTOR
    + """
, labelled AS (
    SELECT coalesce(sa.sector, 'Unknown') AS s1, coalesce(sb.sector, 'Unknown') AS s2, correlation
    FROM pairs LEFT JOIN sectors sa ON sa.ticker = pairs.ticker_a LEFT JOIN sectors sb ON sb.ticker = pairs.ticker_b
)
SELECT least(s1, s2) AS sector_a, greatest(s1, s2) AS sector_b, count(*) AS pairs,
       count(correlation) AS correlated, avg(correlation) AS avg_correlation
FROM labelled GROUP BY 1, 2"""
)

LIQUIDITY_TREND = (
    _ALL_SILVER
    + """
, d AS (SELECT ticker, date, close_price * volume AS dollar_volume FROM silver),
a AS (
    SELECT *, CASE WHEN count(dollar_volume) OVER w20 = 20 THEN avg(dollar_volume) OVER w20 END AS avg_dollar_volume
    FROM d WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
b AS (SELECT *, lag(avg_dollar_volume, 20) OVER (PARTITION BY ticker ORDER BY date) AS prior_avg_dollar_volume FROM a)
SELECT ticker, date, dollar_volume, avg_dollar_volume, prior_avg_dollar_volume,
       CASE WHEN prior_avg_dollar_volume <> 0 THEN avg_dollar_volume / prior_avg_dollar_volume - 1 END AS liquidity_change
FROM b"""
)

BENCHMARK_BETA = (
    _ALL_SILVER
    + """
, r AS (SELECT ticker, date, daily_return FROM silver WHERE daily_return IS NOT NULL),
b AS (SELECT date, daily_return AS rb FROM r WHERE ticker = 'ZQIX'),
s AS (
    SELECT r.ticker, count(*) AS n_days, covar_samp(r.daily_return, b.rb) AS cov,
           var_samp(r.daily_return) AS vr, var_samp(b.rb) AS vb
    FROM r JOIN b ON r.date = b.date WHERE r.ticker <> 'ZQIX' GROUP BY r.ticker
)
SELECT ticker, 'ZQIX' AS benchmark, n_days,
       CASE WHEN vr > 0 AND vb > 0 THEN cov / vb END AS beta,
       CASE WHEN vr > 0 AND vb > 0 THEN cov / sqrt(vr * vb) END AS correlation
FROM s WHERE n_days >= 30"""
)

STATEMENT_LATEST_VALUES = """
WITH k AS (
    SELECT *, lower(regexp_replace(metric, '\\s', '', 'g')) AS metric_key,
           value IS NOT NULL AND NOT isnan(value) AS ok
    FROM statement_lines WHERE metric IS NOT NULL
),
names AS (
    SELECT metric_key, metric FROM (
        SELECT metric_key, metric, row_number() OVER (PARTITION BY metric_key ORDER BY n DESC, metric) AS r
        FROM (SELECT metric_key, metric, count(*) AS n FROM k GROUP BY metric_key, metric)
    ) WHERE r = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, period_end, period_type, metric_key
        ORDER BY ok DESC, fetched_at DESC, CASE WHEN ok THEN value END DESC NULLS LAST) AS rn
    FROM k
),
agg AS (
    SELECT ticker, period_end, period_type, metric_key,
           count(DISTINCT value) FILTER (WHERE ok) AS versions, count(DISTINCT metric) AS spellings
    FROM k GROUP BY ALL
)
SELECT a.ticker, a.period_end, a.period_type, a.metric_key, n.metric,
       CASE WHEN r.ok THEN r.value END AS value, r.currency, r.fetched_at, a.versions, a.spellings
FROM agg a
JOIN ranked r ON r.rn = 1 AND r.ticker IS NOT DISTINCT FROM a.ticker AND r.period_end = a.period_end
    AND r.period_type = a.period_type AND r.metric_key = a.metric_key
LEFT JOIN names n ON n.metric_key = a.metric_key"""


def _rule_rows(table: str, source: str, checks: list[tuple[str, str]]) -> list[str]:
    return [
        f"SELECT '{table}' AS table_name, '{name}' AS check_name, "
        f"count(*) FILTER (WHERE {cond}) AS failing_rows, count(*) AS total_rows FROM {source}"
        for name, cond in checks
    ]


def _repeat_rows(table: str, check: str, source: str, keys: str) -> str:
    return (
        f"SELECT '{table}', '{check}', coalesce(sum(n - 1), 0), coalesce(sum(n), 0) "
        f"FROM (SELECT count(*) AS n FROM {source} GROUP BY {keys})"
    )


# Lines keyed by spelling-insensitive metric, with the most frequent spelling of each key.
_STATEMENT_NAMES = """
lines AS (SELECT *, lower(regexp_replace(metric, '\\s', '', 'g')) AS metric_key FROM statement_lines),
spellings AS (
    SELECT metric_key, metric, row_number() OVER (PARTITION BY metric_key ORDER BY n DESC, metric) AS r
    FROM (SELECT metric_key, metric, count(*) AS n FROM lines WHERE metric IS NOT NULL GROUP BY ALL)
),
named AS (
    SELECT lines.*, s.metric AS canonical FROM lines LEFT JOIN spellings s ON s.metric_key = lines.metric_key AND s.r = 1
)"""

_BAR_RULE_NAMES = [
    "missing_ticker",
    "untidy_ticker",
    "missing_close",
    "nonpositive_price",
    "high_below_low",
    "date_not_midnight",
    "missing_volume",
]

DATA_QUALITY_REPORT = (
    _with(_BAR_REASONS, _PROFILE_CHECKS, _STATEMENT_NAMES)
    + """
, checks AS (
"""
    + "\nUNION ALL ".join(
        _rule_rows("price_bars", "bar_reasons", [(n, f"list_contains(reasons, '{n}')") for n in _BAR_RULE_NAMES])
        + [
            _repeat_rows("price_bars", "repeated_bar_copy", "price_bars", "ticker, CAST(bar_date AS DATE)"),
            _repeat_rows(
                "price_bars",
                "exact_duplicate_row",
                "price_bars",
                "bar_date, bar_open, bar_high, bar_low, bar_close, adj_close, bar_volume, ticker, ingestion_time",
            ),
        ]
        + _rule_rows(
            "company_profiles",
            "q",
            [
                ("missing_ticker", "ticker IS NULL OR trim(ticker) = ''"),
                ("invalid_body", "NOT ok"),
                ("empty_body", "empty"),
            ],
        )
        + [_repeat_rows("company_profiles", "exact_duplicate_row", "company_profiles", "ticker, body, fetched_at")]
        + _rule_rows(
            "statement_lines",
            "named",
            [
                ("missing_value", "value IS NULL OR isnan(value)"),
                ("noncanonical_metric", "coalesce(metric <> canonical, false)"),
            ],
        )
        + [_repeat_rows("statement_lines", "repeated_line", "lines", "ticker, period_end, period_type, metric_key")]
        + _rule_rows(
            "indicator_pages",
            "indicator_pages",
            [("page_without_records", "NOT coalesce(json_type(body, '$[1]') = 'ARRAY', false)")],
        )
        + [_repeat_rows("indicator_pages", "repeated_page", "indicator_pages", "country_code, indicator_code, page")]
        + _rule_rows("watchlist", "watchlist", [("untidy_ticker", "coalesce(ticker <> upper(trim(ticker)), false)")])
        + [_repeat_rows("watchlist", "repeated_entry", "watchlist", "list_name, ticker")]
    )
    + """
)
SELECT table_name, check_name, CAST(failing_rows AS BIGINT) AS failing_rows, CAST(total_rows AS BIGINT) AS total_rows,
       CASE WHEN total_rows > 0 THEN failing_rows / total_rows END AS failing_share
FROM checks"""
)

VOLUME_SPIKES = (
    _ALL_SILVER
    + """
, b AS (
    SELECT ticker, date, volume, daily_return,
           CASE WHEN count(volume) OVER w = 20 THEN avg(volume) OVER w END AS avg_prior_volume
    FROM silver WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
),
r AS (SELECT *, CASE WHEN avg_prior_volume > 0 THEN volume / avg_prior_volume END AS volume_ratio FROM b)
SELECT ticker, date, volume, avg_prior_volume, volume_ratio, daily_return FROM r WHERE volume_ratio >= 3"""
)

RISK_ADJUSTED_RETURNS = (
    _ALL_SILVER
    + """
, s AS (
    SELECT ticker, year(date) AS year, count(daily_return) AS n_returns,
           avg(daily_return) AS m, stddev_samp(daily_return) AS sd
    FROM silver GROUP BY ALL
)
SELECT ticker, year, n_returns, m * 252 AS annual_return, sd * sqrt(252) AS annual_volatility,
       CASE WHEN sd > 0 THEN m / sd * sqrt(252) END AS sharpe_ratio
FROM s WHERE n_returns >= 2"""
)

STATEMENT_GROWTH = (
    "WITH latest AS ("
    + STATEMENT_LATEST_VALUES
    + """
),
g AS (
    SELECT ticker, period_type, metric_key, metric, period_end, value,
           lag(period_end) OVER w AS prev_period_end, lag(value) OVER w AS prev_value
    FROM latest WINDOW w AS (PARTITION BY ticker, period_type, metric_key ORDER BY period_end)
)
SELECT *, value - prev_value AS change,
       CASE WHEN prev_value <> 0 THEN (value - prev_value) / abs(prev_value) END AS growth
FROM g"""
)


# Dollar volume of each month from only the bars loaded by each later month's end.
VOLUME_REVISIONS = """
WITH b AS (
    SELECT ticker, CAST(bar_date AS DATE) AS d, date_trunc('month', bar_date)::DATE AS month, ingestion_time AS it,
           CASE WHEN isnan(bar_close) THEN NULL ELSE bar_close END AS c, bar_volume AS v,
           CASE WHEN isnan(bar_open) THEN NULL ELSE bar_open END AS o, CASE WHEN isnan(bar_high) THEN NULL ELSE bar_high END AS h,
           CASE WHEN isnan(bar_low) THEN NULL ELSE bar_low END AS l
    FROM price_bars WHERE ticker IS NOT NULL
),
months AS (SELECT DISTINCT month FROM b),
ages AS (
    SELECT month, unnest(generate_series(0, greatest(0, datediff('month', month, (SELECT max(it) FROM b)::DATE)))) AS age FROM months
),
known AS (
    SELECT a.month, a.age, c, v, row_number() OVER (PARTITION BY a.month, a.age, ticker, d ORDER BY it DESC,
        c DESC NULLS LAST, v DESC NULLS LAST, o DESC NULLS LAST, h DESC NULLS LAST, l DESC NULLS LAST) AS rn
    FROM ages a JOIN b ON b.month = a.month AND b.it < a.month + to_months(CAST(a.age + 1 AS INTEGER))
),
totals AS (
    SELECT a.month, a.age, count(k.c * k.v) AS ticker_days, coalesce(sum(k.c * k.v), 0) AS dollar_volume
    FROM ages a LEFT JOIN known k ON k.month = a.month AND k.age = a.age AND k.rn = 1 GROUP BY ALL
)
SELECT month, CAST(age AS INTEGER) AS age, ticker_days, dollar_volume,
       dollar_volume / nullif(last_value(dollar_volume) OVER (PARTITION BY month ORDER BY age
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS share_of_latest
FROM totals
"""

# Mean return above the benchmark's around better and worse annual results.
RESULTS_REACTION = f"""
WITH {_SILVER},
numbered AS (
    SELECT ticker, CAST(date AS DATE) AS d, daily_return, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n,
           count(*) OVER (PARTITION BY ticker) AS total FROM silver
),
market AS (SELECT d, daily_return AS m FROM numbered WHERE ticker = 'ZQIX'),
reported AS (
    SELECT ticker, period_end, value, CAST(fetched_at AS DATE) AS known,
           row_number() OVER (PARTITION BY ticker, period_end ORDER BY fetched_at, value DESC) AS rn
    FROM statement_lines
    WHERE period_type = 'annual' AND lower(replace(metric, ' ', '')) = 'netincome' AND value IS NOT NULL AND NOT isnan(value)
),
compared AS (
    SELECT *, value - lag(value) OVER (PARTITION BY ticker ORDER BY period_end) AS change FROM reported WHERE rn = 1
),
events AS (
    SELECT e.ticker, e.period_end, CASE WHEN change > 0 THEN 'better' ELSE 'worse' END AS outcome, min(n) AS zero, min(total) AS total
    FROM compared e JOIN numbered p ON p.ticker = e.ticker AND p.d >= e.known WHERE change <> 0 GROUP BY ALL
),
means AS (
    SELECT outcome, CAST(n - zero AS INTEGER) AS day_offset, count(*) AS events, avg(daily_return - m) AS abnormal_return
    FROM events e JOIN numbered p ON p.ticker = e.ticker AND n BETWEEN zero - 5 AND zero + 20 LEFT JOIN market USING (d)
    WHERE zero > 5 AND zero + 20 <= e.total GROUP BY ALL
)
SELECT *, sum(coalesce(abnormal_return, 0)) OVER (PARTITION BY outcome ORDER BY day_offset) AS cumulative_return FROM means
"""


ALL = {
    "statement_growth": STATEMENT_GROWTH,
    "volume_spikes": VOLUME_SPIKES,
    "risk_adjusted_returns": RISK_ADJUSTED_RETURNS,
    "data_quality_report": DATA_QUALITY_REPORT,
    "statement_latest_values": STATEMENT_LATEST_VALUES,
    "sector_correlation": SECTOR_CORRELATION,
    "liquidity_trend": LIQUIDITY_TREND,
    "benchmark_beta": BENCHMARK_BETA,
    "cross_asset_correlation": CROSS_ASSET_CORRELATION,
    "silver_prices": SILVER_PRICES,
    "upsert_silver_prices": SILVER_PRICES,
    "streaming_silver_prices": SILVER_PRICES,
    "daily_return_no_ffill": DAILY_RETURN_NO_FFILL,
    "rolling_volatility": ROLLING_VOLATILITY,
    "incremental_volatility_refresh": ROLLING_VOLATILITY,
    "silver_prices_all_loads": SILVER_PRICES_ALL_LOADS,
    "ingest_price_bars": INGEST_PRICE_BARS,
    "stream_price_bars_to_bronze": INGEST_PRICE_BARS,
    "ingest_universe_prices": INGEST_UNIVERSE_PRICES,
    "ingest_company_profiles": INGEST_COMPANY_PROFILES,
    "clean_companies": CLEAN_COMPANIES,
    "latest_company_profile": LATEST_COMPANY_PROFILE,
    "ingest_uk_indicators": INGEST_UK_INDICATORS,
    "clean_economy": CLEAN_ECONOMY,
    "ingest_indicator_grid": INGEST_INDICATOR_GRID,
    "indicator_records": INDICATOR_RECORDS,
    "series_grid": SERIES_GRID,
    "dim_company": DIM_COMPANY,
    "dim_date": DIM_DATE,
    "dim_economy": DIM_ECONOMY,
    "fact_performance": FACT_PERFORMANCE,
    "analysis_view": ANALYSIS_VIEW,
    "dashboard_kpis": DASHBOARD_KPIS,
    "kpis_by_sector": KPIS_BY_SECTOR,
    "kpi_labels": KPI_LABELS,
    "liquidity_ranking": LIQUIDITY_RANKING,
    "sector_options": SECTOR_OPTIONS,
    "ticker_options": TICKER_OPTIONS,
    "trend_series": TREND_SERIES,
    "detail_matrix": DETAIL_MATRIX,
    "formatted_matrix": FORMATTED_MATRIX,
    "star_join": STAR_JOIN,
    "gold_row_counts": GOLD_ROW_COUNTS,
    "build_gold_star": GOLD_ROW_COUNTS,
    "daily_refresh": DAILY_REFRESH,
    "dim_date_unused_days": DIM_DATE_UNUSED_DAYS,
    "unmatched_tickers": UNMATCHED_TICKERS,
    "best_performers": BEST_PERFORMERS,
    "rebased_trends": REBASED_TRENDS,
    "yearly_ticker_stats": YEARLY_TICKER_STATS,
    "monthly_returns": MONTHLY_RETURNS,
    "macro_performance": MACRO_PERFORMANCE,
    "macro_sensitivity": MACRO_SENSITIVITY,
    "macro_resilience": MACRO_RESILIENCE,
    "company_scorecard": COMPANY_SCORECARD,
    "peak_events": PEAK_EVENTS,
    "max_drawdown": MAX_DRAWDOWN,
    "sector_daily_returns": SECTOR_DAILY_RETURNS,
    "watchlist_performance": WATCHLIST_PERFORMANCE,
    "indicator_pivot": INDICATOR_PIVOT,
    "indicator_yoy_change": INDICATOR_YOY_CHANGE,
    "indicator_gaps": INDICATOR_GAPS,
    "metric_catalog": METRIC_CATALOG,
    "results_reaction": RESULTS_REACTION,
    "volume_revisions": VOLUME_REVISIONS,
    "bronze_preview": BRONZE_PREVIEW,
    "load_audit": LOAD_AUDIT,
    "duplicate_bar_audit": DUPLICATE_BAR_AUDIT,
    "late_bar_report": LATE_BAR_REPORT,
    "price_bar_validation": PRICE_BAR_VALIDATION,
    "profile_parse_audit": PROFILE_PARSE_AUDIT,
    "streaming_latest_bar": STREAMING_LATEST_BAR,
    "streaming_daily_dollar_volume": STREAMING_DAILY_DOLLAR_VOLUME,
}
