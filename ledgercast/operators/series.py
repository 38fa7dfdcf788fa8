"""Daily series per product family and per store, and the simple forecasts built on them.

A series is ``(level, series_key)``: level ``family`` keyed by the raw family
name, or ``store`` keyed by the store number as text.  Both levels come
from one explode of the fact rows and one aggregation, so a single shuffle
builds every series.  Series tables hold one row per series and date,
bounded by the calendar; windows over them are partitioned by series.
Per-row lookups of earlier values (a week or two back) are aggregated
first and then joined, so a hot key collapses map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.config import CUTOFF_DATE, DEFAULT_LOOKBACK, HOLIDAY_TYPE_COLUMNS, Lookback
from ledgercast.functions import periods as P
from ledgercast.functions.keys import store_key

SERIES_KEYS = ("level", "series_key")

# Columns averaged into a series, in output order (hmv follows sales' regressors on prepared rows).
SERIES_COLUMNS = (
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


def series_keys(levels: Sequence[str] = ("family", "store")) -> Column:
    """The series keys of a fact row, as an array to explode."""
    key = {"family": F.col("family"), "store": store_key(F.col("store_nbr"))}
    return F.array(*[F.struct(F.lit(level).alias("level"), key[level].alias("series_key")) for level in levels])


def lookback_table(spark: SparkSession, lookback: Lookback = DEFAULT_LOOKBACK) -> DataFrame:
    """``(level, series_key, start)`` for the listed series (a few parameter rows)."""
    rows = [("family", k, v) for k, v in lookback.families.items()]
    rows += [("store", str(k), v) for k, v in lookback.stores.items()]
    return spark.createDataFrame(rows, "level string, series_key string, start date")


def explode_series(df: DataFrame, levels: Sequence[str] = ("family", "store")) -> DataFrame:
    """One row per fact row and level, with ``level`` and ``series_key`` in front."""
    return df.select(F.explode(series_keys(levels)).alias("_k"), "*").select("_k.level", "_k.series_key", *df.columns)


def after_lookback(df: DataFrame, starts: DataFrame, default: dt.date = DEFAULT_LOOKBACK.default) -> DataFrame:
    """Keep series rows dated strictly after their series' start (``default`` if unlisted)."""
    j = df.join(F.broadcast(starts), list(SERIES_KEYS), "left")
    return j.where(F.col("date") > F.coalesce(F.col("start"), F.lit(default))).drop("start")


def series_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per series and date with rows: the mean of the non-null values of each column."""
    return df.groupBy(*SERIES_KEYS, "date").agg(*[F.avg(c).cast("double").alias(c) for c in columns])


def build_series(
    spark: SparkSession,
    rows: DataFrame,
    columns: Sequence[str] = SERIES_COLUMNS,
    levels: Sequence[str] = ("family", "store"),
    lookback: Lookback = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Daily series of ``rows`` after each series' lookback start, both levels in one shuffle."""
    keep = [c for c in ("date", "family", "store_nbr", *columns)]
    long = explode_series(rows.select(*keep), levels)
    kept = after_lookback(long, lookback_table(spark, lookback), lookback.default)
    return series_means(kept, columns)


def seasonal_difference(series: DataFrame, value: str = "sales") -> DataFrame:
    """``x(t) - x(t-1) - x(t-7) + x(t-8)`` by position within each series (null for the first 8)."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    x = F.col(value)
    diff = x - F.lag(x, 1).over(w) - F.lag(x, 7).over(w) + F.lag(x, 8).over(w)
    return series.select(*SERIES_KEYS, "date", value, diff.alias("diff"))


def forecast_steps(series: DataFrame, cutoff: dt.date = CUTOFF_DATE) -> DataFrame:
    """Live series dates numbered 1, 2, ... within each series' period (gaps do not shift steps)."""
    live = series.where(F.col("date") >= F.lit(cutoff)).select(*SERIES_KEYS, "date")
    pc = P.period_columns(F.col("date"), cutoff)
    live = live.select("*", P.period_label(pc["year"], pc["period_num"]).alias("biweek"))
    w = Window.partitionBy(*SERIES_KEYS, "biweek").orderBy("date")
    return live.select(*SERIES_KEYS, "biweek", "date", F.row_number().over(w).alias("h"))


def seasonal_naive_forecast(series: DataFrame, steps: DataFrame, cutoff: dt.date = CUTOFF_DATE, value: str = "sales"):
    """Forecast of ``(1-B)(1-B^7) u = 0`` from each series' history, at the given steps.

    The future first differences repeat the last seven observed ones with
    period 7, and the level is their running sum from the last value: two
    windows over at most eight history rows and the steps of each series.
    Series with fewer than eight history rows get no forecast.
    """
    hist = series.where(F.col("date") < F.lit(cutoff)).select(*SERIES_KEYS, "date", F.col(value).alias("u"))
    by_date = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    by_last = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("date"))
    whole = Window.partitionBy(*SERIES_KEYS)
    ranked = hist.select(
        *SERIES_KEYS,
        "u",
        (F.col("u") - F.lag("u", 1).over(by_date)).alias("d"),
        F.row_number().over(by_last).alias("r"),
        F.count(F.lit(1)).over(whole).alias("T"),
    ).where((F.col("T") >= 8) & (F.col("r") <= 7))
    seeds = ranked.select(*SERIES_KEYS, (8 - F.col("r")).alias("pos"), "d")
    last = ranked.where(F.col("r") == 1).select(*SERIES_KEYS, F.col("u").alias("u_last"))
    s = steps.select(*SERIES_KEYS, "date", "h", ((F.col("h") - 1) % 7 + 1).alias("pos"))
    s = s.join(seeds, [*SERIES_KEYS, "pos"]).join(last, list(SERIES_KEYS))
    run = Window.partitionBy(*SERIES_KEYS).orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.count_if(F.col("d").isNull()).over(run) == 0  # each step builds on the one before: a gap stays
    return s.select(*SERIES_KEYS, "date", "h", F.when(known, F.col("u_last") + F.sum("d").over(run)).alias("forecast"))


# ---------------------------------------------------------------- earlier-value lookups


def key_day_means(df: DataFrame, keys: Sequence[str], value: str = "sales") -> DataFrame:
    """Mean non-null value per key and date (map-side combined before the shuffle)."""
    return df.groupBy(*keys, "date").agg(F.avg(value).alias("m"))


def shifted(means: DataFrame, keys: Sequence[str], days: int, name: str) -> DataFrame:
    """The key's mean of ``days`` earlier, keyed by the later date; only non-null means."""
    return means.where(F.col("m").isNotNull()).select(
        *keys, F.date_add("date", days).alias("date"), F.col("m").alias(name)
    )


def lagged_means(df: DataFrame, keys: Sequence[str], lags: Sequence[int], value: str = "sales") -> DataFrame:
    """Per key and date with rows: the key's mean on each lagged date, in columns ``p<lag>``.

    Works on the aggregated key-day table: one row per key and date, so a
    window over each key's dates (a range frame on the day number) finds
    the mean exactly ``lag`` days back, or null.
    """
    m = key_day_means(df, keys, value).withColumn("_day", F.unix_date("date"))
    w = Window.partitionBy(*keys).orderBy("_day")
    cols = [F.first("m").over(w.rangeBetween(-lag, -lag)).alias(f"p{lag}") for lag in lags]
    return m.select(*keys, "date", *cols)


def live_pairs(means: DataFrame, cutoff: dt.date = CUTOFF_DATE, lag: int = 7) -> DataFrame:
    """Series actual on each live date and the stand-in forecast: its own mean ``lag`` days earlier."""
    actual = means.where((F.col("date") >= F.lit(cutoff)) & F.col("m").isNotNull()).select(
        *SERIES_KEYS, "date", F.col("m").alias("actual")
    )
    return actual.join(shifted(means, SERIES_KEYS, lag, "forecast"), [*SERIES_KEYS, "date"])


def rmse_per_series(pairs: DataFrame, actual: str = "actual", forecast: str = "forecast") -> DataFrame:
    err = F.pow(F.col(actual) - F.col(forecast), 2)
    return pairs.groupBy(*SERIES_KEYS).agg(
        F.sqrt(F.avg(err)).alias("rmse"), F.count(F.lit(1)).alias("n_dates")
    )


def accuracy(series: DataFrame, fitted: DataFrame) -> DataFrame:
    """Per series: the root mean squared error of ``fitted`` and of the value seven rows earlier, on the rows that have both.

    ``skill`` is the share of the naive error that the model saves, null where
    that error is 0.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    rows = series.join(fitted, [*SERIES_KEYS, "date"], "left")
    rows = rows.select(*SERIES_KEYS, "sales", "fitted", F.lag("sales", 7).over(w).alias("naive"), F.row_number().over(w).alias("t"))
    scored = (F.col("t") >= 9) & F.col("sales").isNotNull() & F.col("naive").isNotNull()
    error = lambda guess: F.sqrt(F.avg(F.when(scored, F.pow(F.col("sales") - F.nanvl(guess, F.lit(None)), 2))))
    errors = rows.groupBy(*SERIES_KEYS).agg(
        F.count_if(scored).alias("n_dates"), error("fitted").alias("model_rmse"), error("naive").alias("naive_rmse")
    )
    return errors.withColumn("skill", F.when(F.col("naive_rmse") > 0, 1 - F.col("model_rmse") / F.col("naive_rmse")))
