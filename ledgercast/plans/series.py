"""Named queries of the series stage: lookback, daily series, differences, forecasts, scores.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL for the tests.
Queries marked *stand-in* score simple forecasts (a series' own value a
week earlier) so that the scoring plans can be checked exactly; the model
forecasts flow through the same operators in the pipelines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.config import CUTOFF_DATE, DEFAULT_LOOKBACK, HOLIDAY_TYPE_COLUMNS
from ledgercast.functions import periods as P
from ledgercast.functions.power import boxcox, inverse_boxcox
from ledgercast.operators import features as FE
from ledgercast.operators import prepare as PR
from ledgercast.operators import series as S
from ledgercast.plans.enrichment import ENRICH_SALES_SQL, enrich_sales
from ledgercast.plans.prepare import enriched_history, fit_prepare_state
from ledgercast.session import cut_lineage, saved
from ledgercast.sources.tables import read_table

# Power used by the stand-in log-error score, and the stand-in stacker.
SCORE_POWER = 0.5
STACK_INTERCEPT, STACK_WEIGHTS = 0.1, (0.6, 0.3)

# Period the stand-in series forecast covers: the first live period.
FIRST_LIVE_LABEL = "2017-BW-13"


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows per family and per store series, after each series' lookback start."""
    sales = read_table(spark, data_dir, "daily_sales").select("id", "date", "store_nbr", "family", "sales")
    long = S.explode_series(sales)
    kept = S.after_lookback(long, S.lookback_table(spark), DEFAULT_LOOKBACK.default)
    return kept.select("level", "series_key", "id", "date", "sales")


def _series(spark: SparkSession, data_dir: str, levels, columns=S.SERIES_COLUMNS) -> DataFrame:
    return S.build_series(spark, enrich_sales(spark, data_dir), columns, levels)


def family_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of sales and regressors per product family, after its lookback start."""
    return _series(spark, data_dir, ("family",))


def store_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of sales and regressors per store, after its lookback start."""
    return _series(spark, data_dir, ("store",))


def varying_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series on the prepared history: the candidate regressors that are not constant."""
    prepared, _, _ = fit_prepare_state(spark, saved(enriched_history(spark, data_dir)))
    series = S.build_series(spark, prepared, ("hmv", "exists_promotion", "exists_transaction"))
    return PR.varying(series)


def seasonal_difference(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF_DATE) -> DataFrame:
    """Regular and weekly difference of each series' history sales, by position."""
    series = S.build_series(spark, enriched_history(spark, data_dir, cutoff), ("sales",))
    return S.seasonal_difference(series)


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' live dates numbered as forecast steps within their period."""
    return S.forecast_steps(_series(spark, data_dir, ("family", "store"), ("sales",)))


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-difference forecast of every series over the first live period (stand-in model)."""
    series = _series(spark, data_dir, ("family", "store"), ("sales",))
    steps = S.forecast_steps(series).where(F.col("biweek") == FIRST_LIVE_LABEL)
    return S.seasonal_naive_forecast(series, steps)


def _raw_series_means(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_table(spark, data_dir, "daily_sales").select("date", "family", "store_nbr", "sales")
    return S.key_day_means(S.explode_series(sales), S.SERIES_KEYS)


def align_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live actuals of each series paired with the stand-in forecast on the dates both exist."""
    return S.live_pairs(_raw_series_means(spark, data_dir)).select(*S.SERIES_KEYS, "date", "actual", "forecast")


def series_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error per series over the live pairs."""
    return S.rmse_per_series(align_actuals(spark, data_dir))


def join_series_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with the family- and store-level stand-in predictions and activity flags."""
    sales = read_table(spark, data_dir, "daily_sales").select("id", "date", "store_nbr", "family", "sales")
    fam = S.shifted(S.key_day_means(sales, ["family"]), ["family"], 7, "ts_family")
    st = S.shifted(S.key_day_means(sales, ["store_nbr"]), ["store_nbr"], 7, "ts_store")
    return FE.attach_predictions(sales.drop("sales"), fam, st).select(
        "id", "date", "store_nbr", "family", "ts_family", "ts_family_active", "ts_store", "ts_store_active"
    )


def _live_with_lags(spark: SparkSession, data_dir: str, lags, cutoff: dt.date) -> DataFrame:
    sales = read_table(spark, data_dir, "daily_sales")
    keys = ["store_nbr", "family"]
    window_rows = sales.where(F.col("date") >= F.date_sub(F.lit(cutoff), max(lags)))
    lagged = S.lagged_means(window_rows, keys, lags).where(F.col("date") >= F.lit(cutoff))
    live = sales.where(F.col("date") >= F.lit(cutoff))
    return live.join(lagged, [*keys, "date"], "left")


def predict_stack(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF_DATE) -> DataFrame:
    """Live rows with two stand-in base predictions combined by the linear stacker."""
    rows = _live_with_lags(spark, data_dir, (7, 14), cutoff)
    pred = FE.stack_prediction([F.col("p7"), F.col("p14")], STACK_INTERCEPT, STACK_WEIGHTS)
    return rows.select(
        "id", "date", "store_nbr", "family", F.col("p7").alias("p1"), F.col("p14").alias("p2"), pred.alias("prediction")
    )


def _round_trip(c):
    """Power transform and back, as the scoring does (the 0.01 shift stays in)."""
    return inverse_boxcox(boxcox(c, SCORE_POWER), SCORE_POWER)


def rmsle(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF_DATE) -> DataFrame:
    """Per live period: log error of the stand-in predictions after the power round trip."""
    rows = _live_with_lags(spark, data_dir, (7,), cutoff).where(F.col("sales").isNotNull())
    pc = P.period_columns(F.col("date"), cutoff)
    scored = rows.select(
        P.period_label(pc["year"], pc["period_num"]).alias("biweek"),
        _round_trip(F.col("sales")).alias("y"),
        _round_trip(F.col("p7")).alias("p"),
    )
    return FE.rmsle_by(scored, ["biweek"])


def one_hot_fitted(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF_DATE) -> DataFrame:
    """Indicator vocabulary of the eight categorical features on the training rows."""
    rows = FE.categorical_rows(
        read_table(spark, data_dir, "daily_sales").where(F.col("date") < F.lit(cutoff)),
        read_table(spark, data_dir, "stores"),
    )
    return FE.fit_vocabulary(rows)


def align_features(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF_DATE) -> DataFrame:
    """Live rows encoded against the training vocabulary: the active feature names, in order."""
    vocab = cut_lineage(one_hot_fitted(spark, data_dir, cutoff))  # eight joins read it
    live = FE.categorical_rows(
        read_table(spark, data_dir, "daily_sales").where(F.col("date") >= F.lit(cutoff)),
        read_table(spark, data_dir, "stores"),
        keep=("id", "date"),
    )
    return FE.active_features(live, vocab).select("id", "date", "active_features")


# ---------------------------------------------------------------- SQL statements of the same results


def _lookback_values_sql() -> str:
    rows = [f"('family', '{k}', DATE '{v}')" for k, v in DEFAULT_LOOKBACK.families.items()]
    rows += [f"('store', '{k}', DATE '{v}')" for k, v in DEFAULT_LOOKBACK.stores.items()]
    return f"(VALUES {', '.join(rows)}) AS st(level, series_key, start)"


def _long_sql(src: str, cols: str) -> str:
    return (
        f"SELECT 'family' AS level, family AS series_key, {cols} FROM {src} "
        f"UNION ALL SELECT 'store', store_nbr::VARCHAR, {cols} FROM {src}"
    )


def _after_lookback_sql(long: str) -> str:
    return (
        f"SELECT l.* FROM ({long}) l LEFT JOIN {_lookback_values_sql()} USING (level, series_key) "
        f"WHERE l.date > coalesce(st.start, DATE '{DEFAULT_LOOKBACK.default}')"
    )


LOOKBACK_FILTER_SQL = _after_lookback_sql(_long_sql("daily_sales", "id, date, sales"))

_SERIES_COLS = (
    "sales",
    "onpromotion",
    "transactions",
    "ntl_holiday",
    "rgnl_holiday",
    "lcl_holiday",
    "exists_promotion",
    "exists_transaction",
    "oil_price_status",
    "low_oil_price",
    "high_oil_price",
    *HOLIDAY_TYPE_COLUMNS,
)


def _series_sql(level: str, cols=_SERIES_COLS, where: str = "TRUE") -> str:
    key = "family" if level == "family" else "store_nbr::VARCHAR"
    means = ", ".join(f"avg({c})::DOUBLE AS {c}" for c in cols)
    return f"""
WITH e AS (SELECT * FROM ({ENRICH_SALES_SQL}) WHERE {where}),
l AS (SELECT '{level}' AS level, {key} AS series_key, * FROM e),
k AS (
  SELECT l.* FROM l LEFT JOIN {_lookback_values_sql()} USING (level, series_key)
  WHERE l.date > coalesce(st.start, DATE '{DEFAULT_LOOKBACK.default}')
)
SELECT level, series_key, date, {means} FROM k GROUP BY level, series_key, date
"""


FAMILY_SERIES_SQL = _series_sql("family")
STORE_SERIES_SQL = _series_sql("store")

_SALES_SERIES_SQL = f"""
SELECT * FROM ({_series_sql('family', ('sales',))})
UNION ALL
SELECT * FROM ({_series_sql('store', ('sales',))})
"""

SEASONAL_DIFFERENCE_SQL = f"""
SELECT level, series_key, date, sales,
       sales - lag(sales, 1) OVER w - lag(sales, 7) OVER w + lag(sales, 8) OVER w AS diff
FROM ({_SALES_SERIES_SQL}) WHERE date < DATE '2017-07-01'
WINDOW w AS (PARTITION BY level, series_key ORDER BY date)
"""

_PNUM = "(2 * (month(date) - 1) + CASE WHEN day(date) <= 15 THEN 1 ELSE 2 END)"

FORECAST_HORIZON_SQL = f"""
SELECT level, series_key, biweek, date,
       row_number() OVER (PARTITION BY level, series_key, biweek ORDER BY date)::INTEGER AS h
FROM (SELECT *, year(date) || '-BW-' || {_PNUM} AS biweek FROM ({_SALES_SERIES_SQL}) WHERE date >= DATE '2017-07-01')
"""

FORECAST_SERIES_SQL = f"""
WITH s AS ({_SALES_SERIES_SQL}),
hist AS (
  SELECT level, series_key, sales AS u,
         sales - lag(sales) OVER (PARTITION BY level, series_key ORDER BY date) AS d,
         row_number() OVER (PARTITION BY level, series_key ORDER BY date DESC) AS r,
         count(*) OVER (PARTITION BY level, series_key) AS n
  FROM s WHERE date < DATE '2017-07-01'
),
seeds AS (SELECT level, series_key, 8 - r AS pos, d FROM hist WHERE n >= 8 AND r <= 7),
last AS (SELECT level, series_key, u AS u_last FROM hist WHERE n >= 8 AND r = 1),
steps AS (SELECT * FROM ({FORECAST_HORIZON_SQL}) WHERE biweek = '{FIRST_LIVE_LABEL}')
SELECT st.level, st.series_key, st.date, st.h,
       CASE WHEN count(*) FILTER (seeds.d IS NULL) OVER run = 0 THEN last.u_last + sum(seeds.d) OVER run END AS forecast
FROM steps st
JOIN seeds ON seeds.level = st.level AND seeds.series_key = st.series_key AND seeds.pos = (st.h - 1) % 7 + 1
JOIN last ON last.level = st.level AND last.series_key = st.series_key
WINDOW run AS (PARTITION BY st.level, st.series_key ORDER BY st.h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_RAW_MEANS_SQL = f"""
SELECT level, series_key, date, avg(sales) AS m FROM ({_long_sql('daily_sales', 'date, sales')})
GROUP BY level, series_key, date
"""

ALIGN_ACTUALS_SQL = f"""
WITH m AS ({_RAW_MEANS_SQL})
SELECT a.level, a.series_key, a.date, a.m AS actual, f.m AS forecast
FROM m a JOIN m f ON f.level = a.level AND f.series_key = a.series_key AND f.date = a.date - 7
WHERE a.date >= DATE '2017-07-01' AND a.m IS NOT NULL AND f.m IS NOT NULL
"""

SERIES_RMSE_SQL = f"""
SELECT level, series_key, sqrt(avg(pow(actual - forecast, 2))) AS rmse, count(*) AS n_dates
FROM ({ALIGN_ACTUALS_SQL}) GROUP BY level, series_key
"""

JOIN_SERIES_PREDICTIONS_SQL = """
WITH f AS (SELECT family, date + 7 AS date, avg(sales) AS m FROM daily_sales GROUP BY family, date),
s AS (SELECT store_nbr, date + 7 AS date, avg(sales) AS m FROM daily_sales GROUP BY store_nbr, date)
SELECT r.id, r.date, r.store_nbr, r.family,
       coalesce(f.m, 0) AS ts_family, (f.m IS NOT NULL)::TINYINT AS ts_family_active,
       coalesce(s.m, 0) AS ts_store, (s.m IS NOT NULL)::TINYINT AS ts_store_active
FROM daily_sales r
LEFT JOIN f ON f.family = r.family AND f.date = r.date
LEFT JOIN s ON s.store_nbr = r.store_nbr AND s.date = r.date
"""

_SF_MEANS_SQL = "SELECT store_nbr, family, date, avg(sales) AS m FROM daily_sales GROUP BY store_nbr, family, date"

PREDICT_STACK_SQL = f"""
WITH m AS ({_SF_MEANS_SQL})
SELECT r.id, r.date, r.store_nbr, r.family, a.m AS p1, b.m AS p2, 0.1 + 0.6 * a.m + 0.3 * b.m AS prediction
FROM daily_sales r
LEFT JOIN m a ON a.store_nbr = r.store_nbr AND a.family = r.family AND a.date = r.date - 7
LEFT JOIN m b ON b.store_nbr = r.store_nbr AND b.family = r.family AND b.date = r.date - 14
WHERE r.date >= DATE '2017-07-01'
"""


def _back_sql(x: str) -> str:
    b = f"((pow({x} + 0.01, 0.5) - 1) / 0.5)"
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN 0.5 * {b} + 1 >= 0 THEN pow(0.5 * {b} + 1, 2) ELSE 0 END"


RMSLE_SQL = f"""
WITH m AS ({_SF_MEANS_SQL}),
r AS (
  SELECT year(r.date) || '-BW-' || (2 * (month(r.date) - 1) + CASE WHEN day(r.date) <= 15 THEN 1 ELSE 2 END) AS biweek,
         {_back_sql('r.sales')} AS y, {_back_sql('a.m')} AS p
  FROM daily_sales r
  LEFT JOIN m a ON a.store_nbr = r.store_nbr AND a.family = r.family AND a.date = r.date - 7
  WHERE r.date >= DATE '2017-07-01' AND r.sales IS NOT NULL
)
SELECT biweek, sqrt(avg(pow(ln(1 + y) - ln(1 + p), 2)) FILTER (WHERE p IS NOT NULL)) AS rmsle,
       count(p) AS n_rows, count(*) - count(p) AS n_dropped
FROM r GROUP BY biweek
"""

_CAT_ROWS_SQL = """
SELECT s.id, s.date, s.store_nbr::VARCHAR AS store_nbr, st.cluster::VARCHAR AS cluster, s.family, st.city, st.state,
       month(s.date)::VARCHAR AS month, day(s.date)::VARCHAR AS day, (isodow(s.date) - 1)::VARCHAR AS weekday
FROM daily_sales s LEFT JOIN stores st ON st.store_nbr = s.store_nbr
WHERE {where}
"""

_TRAINING = "s.date < DATE '2017-07-01'"

_CATS = ("store_nbr", "cluster", "family", "city", "state", "month", "day", "weekday")

ONE_HOT_FITTED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS category, {c} AS value_text, count(*) AS n_rows "
    f"FROM ({_CAT_ROWS_SQL.format(where=_TRAINING)}) "
    f"WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in _CATS
)

ALIGN_FEATURES_SQL = f"""
WITH v AS ({ONE_HOT_FITTED_SQL}),
r AS ({_CAT_ROWS_SQL.format(where="s.date >= DATE '2017-07-01'")})
SELECT id, date, list_filter([
  {", ".join(f"CASE WHEN {c} IN (SELECT value_text FROM v WHERE category = '{c}') THEN '{c}_' || {c} END" for c in _CATS)}
], lambda x: x IS NOT NULL) AS active_features
FROM r
"""

