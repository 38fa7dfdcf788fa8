"""Named queries of calendars, keys and raw-table housekeeping.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the raw
tables registered under their own names; the tests hold the plans to them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.config import CUTOFF_DATE
from ledgercast.functions import periods as P
from ledgercast.functions.keys import calendar_columns, encode_family, encode_store, store_key
from ledgercast.operators import housekeeping as H
from ledgercast.sources.tables import read_table


def _sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_sales").select("date").distinct()


def assign_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sales date with its half-month period (null before the cutoff)."""
    cols = P.period_columns(F.col("date"))
    return _sales_dates(spark, data_dir).select("date", *[c.alias(n) for n, c in cols.items()])


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, message payload and storage prefix of every live period with sales."""
    periods = assign_period(spark, data_dir).where(F.col("period_idx").isNotNull())
    p = periods.select("year", "period_num", "period_start", "period_end").distinct()
    return p.select(
        P.period_label(F.col("year"), F.col("period_num")).alias("biweek"),
        P.period_payload(F.col("year"), F.col("period_num"), F.col("period_start"), F.col("period_end")).alias(
            "payload"
        ),
        P.period_prefix(F.col("year"), F.col("period_num")).alias("prefix"),
    )


def encode_series_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage-safe key of every family and store series, with the raw key it maps back to."""
    sales = read_table(spark, data_dir, "daily_sales")
    fam = sales.select("family").distinct().select(
        F.lit("family").alias("level"), F.col("family").alias("raw_key"), encode_family(F.col("family")).alias("encoded")
    )
    st = sales.select("store_nbr").distinct().select(
        F.lit("store").alias("level"),
        store_key(F.col("store_nbr")).alias("raw_key"),
        encode_store(F.col("store_nbr")).alias("encoded"),
    )
    return fam.unionByName(st)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, day of month and Monday-based weekday of every sales date."""
    cols = calendar_columns(F.col("date"))
    return _sales_dates(spark, data_dir).select("date", *[c.alias(n) for n, c in cols.items()])


def cutoff_split(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF_DATE) -> DataFrame:
    """Sales rows labelled ``history`` (before the cutoff) or ``live``."""
    sales = read_table(spark, data_dir, "daily_sales")
    return H.label_split(sales, cutoff)


def write_history_tables(spark: SparkSession, data_dir: str, out_dir: str, cutoff: dt.date = CUTOFF_DATE) -> dict:
    """Write the history side of the five raw tables under ``out_dir`` (stores whole); returns the paths."""
    names = ("daily_sales", "store_transactions", "oil_prices", "holidays_events", "stores")
    return H.write_history({n: read_table(spark, data_dir, n) for n in names}, out_dir, cutoff)


def dedupe_rows(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF_DATE) -> DataFrame:
    """Sales rows with whole-row repeats dropped from the live range only."""
    return H.dedupe_live(read_table(spark, data_dir, "daily_sales"), cutoff)


def compact_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest safe storage type of each numeric column of the raw tables."""
    names = ("daily_sales", "store_transactions", "oil_prices", "stores")
    tables = {n: spark.read.parquet(f"{data_dir}/{n}.parquet") for n in names}
    return H.narrow_types(tables)


def pad_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days in the sales span on which a daily dataset has no row at all."""
    sales = read_table(spark, data_dir, "daily_sales")
    others = {
        "holidays_events": read_table(spark, data_dir, "holidays_events"),
        "oil": read_table(spark, data_dir, "oil_prices"),
        "transactions": read_table(spark, data_dir, "store_transactions"),
    }
    return H.missing_days(sales, others)


# ---------------------------------------------------------------- SQL statements of the same results

_LIVE = "date >= DATE '2017-07-01'"
_NUM = "2 * (month(date) - 1) + CASE WHEN day(date) <= 15 THEN 1 ELSE 2 END"

ASSIGN_PERIOD_SQL = f"""
SELECT date,
       CASE WHEN {_LIVE} THEN year(date) END::INTEGER AS year,
       CASE WHEN {_LIVE} THEN {_NUM} END::INTEGER AS period_num,
       CASE WHEN {_LIVE} THEN CASE WHEN day(date) <= 15 THEN date_trunc('month', date)::DATE
                                   ELSE date_trunc('month', date)::DATE + 15 END END AS period_start,
       CASE WHEN {_LIVE} THEN CASE WHEN day(date) <= 15 THEN date_trunc('month', date)::DATE + 14
                                   ELSE last_day(date) END END AS period_end,
       CASE WHEN {_LIVE} THEN 24 * year(date) + {_NUM} - 1 END::INTEGER AS period_idx
FROM (SELECT DISTINCT date FROM daily_sales)
"""

PERIOD_LABELS_SQL = f"""
WITH p AS (SELECT DISTINCT year, period_num, period_start, period_end FROM ({ASSIGN_PERIOD_SQL}) WHERE year IS NOT NULL)
SELECT year || '-BW-' || period_num AS biweek,
       json_object('date', strftime(period_start, '%Y-%m-%d'), 'year', year::VARCHAR,
                   'biweek_num', period_num::VARCHAR, 'biweek_start', strftime(period_start, '%Y-%m-%d'),
                   'biweek_end', strftime(period_end, '%Y-%m-%d'))::VARCHAR AS payload,
       'processed/sarimax-subprime/biweekly/' || year || '/BW-' || period_num || '/' AS prefix
FROM p
"""

ENCODE_SERIES_KEY_SQL = """
SELECT 'family' AS level, family AS raw_key, replace(replace(family, ' ', '_'), '/', '_') AS encoded
FROM (SELECT DISTINCT family FROM daily_sales)
UNION ALL
SELECT 'store', store_nbr::VARCHAR, printf('store_%02d', store_nbr)
FROM (SELECT DISTINCT store_nbr FROM daily_sales)
"""

CALENDAR_FEATURES_SQL = """
SELECT date, month(date)::INTEGER AS month, day(date)::INTEGER AS day, (isodow(date) - 1)::INTEGER AS weekday
FROM (SELECT DISTINCT date FROM daily_sales)
"""

CUTOFF_SPLIT_SQL = """
SELECT id, date, store_nbr, family, sales, onpromotion,
       CASE WHEN date < DATE '2017-07-01' THEN 'history' ELSE 'live' END AS split
FROM daily_sales
"""

DEDUPE_ROWS_SQL = """
SELECT DISTINCT id, date, store_nbr, family, sales, onpromotion FROM daily_sales WHERE date >= DATE '2017-07-01'
UNION ALL
SELECT id, date, store_nbr, family, sales, onpromotion FROM daily_sales WHERE date < DATE '2017-07-01'
"""


def _compact_sql_part(table: str, column: str, kind: str) -> str:
    if kind == "double":
        rule = "CASE WHEN count(c) = 0 THEN 'double' WHEN max(abs(c)) <= 3.4028235e38 THEN 'float' ELSE 'double' END"
    else:
        rule = (
            f"CASE WHEN count(c) = 0 THEN '{kind}' WHEN min(c) >= -128 AND max(c) < 127 THEN 'tinyint' "
            f"WHEN min(c) >= -32768 AND max(c) <= 32767 THEN 'smallint' ELSE '{kind}' END"
        )
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, min(c)::DOUBLE AS min_value, "
        f"max(c)::DOUBLE AS max_value, {rule} AS narrow_type FROM (SELECT {column} AS c FROM {table})"
    )


COMPACT_NUMERIC_SQL = "\nUNION ALL\n".join(
    _compact_sql_part(t, c, k)
    for t, c, k in (
        ("daily_sales", "id", "bigint"),
        ("daily_sales", "store_nbr", "bigint"),
        ("daily_sales", "sales", "double"),
        ("daily_sales", "onpromotion", "int"),
        ("store_transactions", "store_nbr", "bigint"),
        ("store_transactions", "transactions", "int"),
        ("oil_prices", "dcoilwtico", "double"),
        ("stores", "store_nbr", "bigint"),
        ("stores", "cluster", "int"),
    )
)

PAD_MISSING_DAYS_SQL = """
WITH days AS (
  SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM daily_sales
)
SELECT 'holidays_events' AS dataset, date FROM days WHERE date NOT IN (SELECT date FROM holidays_events)
UNION ALL
SELECT 'oil', date FROM days WHERE date NOT IN (SELECT date FROM oil_prices)
UNION ALL
SELECT 'transactions', date FROM days WHERE date NOT IN (SELECT date FROM store_transactions)
"""
