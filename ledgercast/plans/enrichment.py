"""Named queries of the enrichment stage, each over a folder of raw tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.  The ``*_SQL`` constants state
the same results in plain SQL over tables registered under their own
names; the test suite checks the Spark plans against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.config import HOLIDAY_TYPE_COLUMNS, STORE_TYPE_COLUMNS
from ledgercast.operators import enrich as E
from ledgercast.sources.tables import read_raw_tables, read_table


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched table over the whole span of the raw tables."""
    t = read_raw_tables(spark, data_dir)
    return E.enrich(t["daily_sales"], t["store_transactions"], t["oil_prices"], t["holidays_events"], t["stores"])


def family_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family and day: mean sales, promotion share and holiday exposure (unscaled)."""
    df = enrich_sales(spark, data_dir)
    return df.groupBy("family", "date").agg(
        F.avg("sales").alias("mean_sales"),
        F.avg("exists_promotion").alias("promotion_share"),
        F.avg("ntl_holiday").alias("ntl_share"),
        F.avg("rgnl_holiday").alias("rgnl_share"),
        F.avg("lcl_holiday").alias("lcl_share"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def join_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with the oil regressors of their (back-filled) date."""
    sales = read_table(spark, data_dir, "daily_sales").select("id", "date", "store_nbr", "family")
    oil = read_table(spark, data_dir, "oil_prices")
    return E.join_oil(sales, oil).select("id", "date", "store_nbr", "family", *E.OIL_COLUMNS)


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sales date, the date whose oil rows it uses."""
    sales = read_table(spark, data_dir, "daily_sales")
    oil = read_table(spark, data_dir, "oil_prices")
    return E.oil_donors(sales, oil).select("date", "donor_date", "filled")


def join_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with city, state, store type and cluster."""
    sales = read_table(spark, data_dir, "daily_sales").select("id", "date", "store_nbr", "family")
    stores = read_table(spark, data_dir, "stores")
    return E.join_stores(sales, stores).select(
        "id", "date", "store_nbr", "family", "city", "state", "store_type", "cluster"
    )


def join_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows fanned out over the holiday rows of their date."""
    sales = read_table(spark, data_dir, "daily_sales").select("id", "date", "store_nbr", "family", "sales")
    holidays = read_table(spark, data_dir, "holidays_events")
    return E.join_holidays(sales, holidays).select(
        "id", "date", "store_nbr", "family", "sales", "type", "locale", "locale_name", "description", "transferred"
    )


def conditional_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four medians the enrichment imputes with, and their value counts."""
    t = read_raw_tables(spark, data_dir)
    promo = E.promotion_median(t["daily_sales"], t["holidays_events"]).select(
        F.lit("promotion").alias("use_name"), "median_value", "n_values"
    )
    tx = E.transactions_median(t["store_transactions"]).select(
        F.lit("transactions").alias("use_name"), "median_value", "n_values"
    )
    oil = E.oil_regime_medians(t["oil_prices"])
    low = oil.select(F.lit("low_oil").alias("use_name"), F.col("low_med").alias("median_value"), F.col("n_low").alias("n_values"))
    high = oil.select(
        F.lit("high_oil").alias("use_name"), F.col("high_med").alias("median_value"), F.col("n_high").alias("n_values")
    )
    return promo.unionByName(tx).unionByName(low).unionByName(high)


def impute_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday-joined sales rows with the promotion flag and imputed count."""
    sales = read_table(spark, data_dir, "daily_sales")
    holidays = read_table(spark, data_dir, "holidays_events")
    med = E.promotion_median(sales, holidays).select(F.col("median_value").alias("_med"))
    joined = E.join_holidays(sales.select("id", "date", "store_nbr", "family", "onpromotion"), holidays)
    joined = E.attach_params(joined, med, ())
    return joined.select(
        "id", "date", "store_nbr", "family", "description", *E.impute_promotion(joined, F.col("_med"))
    )


def impute_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with their imputed store-day traffic and real-traffic flag."""
    sales = read_table(spark, data_dir, "daily_sales").select("id", "date", "store_nbr", "family")
    tx = read_table(spark, data_dir, "store_transactions")
    return E.join_transactions(sales, tx).select(
        "id", "date", "store_nbr", "family", "transactions", "exists_transaction"
    )


def oil_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each oil row split into the low and high price regressors."""
    return E.oil_regimes(read_table(spark, data_dir, "oil_prices"))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.store_holiday_pairs(read_table(spark, data_dir, "stores"), read_table(spark, data_dir, "holidays_events"))


def transferred_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday rows with ``Transferred`` prefixed to the type of moved holidays."""
    h = read_table(spark, data_dir, "holidays_events")
    return h.withColumn("holiday_type", E.transferred_type(F.col("type"), F.col("transferred")))


def holiday_scope_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and holiday row: national, regional and local reach."""
    return _pairs(spark, data_dir).select(
        "store_nbr", "date", "description", "locale", "locale_name", "ntl_holiday", "rgnl_holiday", "lcl_holiday"
    )


def mask_holiday_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and holiday row: the type where the holiday reaches the store."""
    return _pairs(spark, data_dir).select("store_nbr", "date", "description", "holiday_type")


def one_hot_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and holiday row: the twelve fixed type indicators."""
    p = _pairs(spark, data_dir)
    return p.select("store_nbr", "date", "description", *E.one_hot_columns(F.col("holiday_type"), F.col("store_type")))


def store_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and date: the holidays that reach the store."""
    p = E.applicable_pairs(read_table(spark, data_dir, "stores"), read_table(spark, data_dir, "holidays_events"))
    return p.groupBy("store_nbr", "date").agg(
        F.count(F.lit(1)).alias("n_holidays"),
        F.array_sort(F.array_distinct(F.collect_list("description"))).alias("descriptions"),
        F.array_sort(F.array_distinct(F.collect_list("holiday_type"))).alias("holiday_types"),
    )


# ---------------------------------------------------------------- SQL statements of the same results

_ONE_HOT_SQL = ",\n  ".join(
    [
        f"(holiday_type IS NOT DISTINCT FROM '{v}')::TINYINT AS {c}"
        for v, c in zip(
            ("Additional", "Bridge", "Event", "Holiday", "Transfer", "TransferredHoliday", "Work Day"),
            HOLIDAY_TYPE_COLUMNS,
        )
    ]
    + [f"(store_type IS NOT DISTINCT FROM '{v}')::TINYINT AS {c}" for v, c in zip("ABCDE", STORE_TYPE_COLUMNS)]
)

_OIL_CTES = """
oilm AS (
  SELECT median(dcoilwtico) FILTER (WHERE date < DATE '2017-08-15' AND dcoilwtico <= 71.5) AS lo,
         median(dcoilwtico) FILTER (WHERE date < DATE '2017-08-15' AND dcoilwtico > 71.5) AS hi
  FROM oil_prices
),
oilr AS (
  SELECT date, dcoilwtico,
         CASE WHEN dcoilwtico < 71.5 THEN 1 ELSE 0 END::TINYINT AS oil_price_status,
         CASE WHEN dcoilwtico <= 71.5 THEN dcoilwtico ELSE (SELECT lo FROM oilm) END AS low_oil_price,
         CASE WHEN dcoilwtico > 71.5 THEN dcoilwtico ELSE (SELECT hi FROM oilm) END AS high_oil_price
  FROM oil_prices
),
sdates AS (SELECT DISTINCT date FROM daily_sales),
donor AS (
  SELECT d.date,
         (SELECT min(d2.date) FROM sdates d2 WHERE d2.date >= d.date
            AND d2.date IN (SELECT date FROM oil_prices)) AS donor_date
  FROM sdates d
),
oil_for AS (
  SELECT d.date, o.oil_price_status, o.low_oil_price, o.high_oil_price
  FROM donor d JOIN oilr o ON o.date = d.date WHERE d.donor_date = d.date
  UNION ALL
  SELECT date, oil_price_status, low_oil_price, high_oil_price FROM (
    SELECT d.date, o.oil_price_status, o.low_oil_price, o.high_oil_price,
           row_number() OVER (PARTITION BY d.date ORDER BY o.dcoilwtico ASC NULLS LAST) AS rn
    FROM donor d JOIN oilr o ON o.date = d.donor_date WHERE d.donor_date > d.date
  ) WHERE rn = 1
  UNION ALL
  SELECT date, NULL, NULL, NULL FROM donor WHERE donor_date IS NULL
),
"""

ENRICH_SALES_SQL = f"""
WITH joined AS (
  SELECT s.id, s.date, s.store_nbr, s.family, s.sales, s.onpromotion,
         h.type, h.locale, h.locale_name, h.description, h.transferred
  FROM daily_sales s LEFT JOIN holidays_events h ON s.date = h.date
),
promo AS (SELECT median(onpromotion) AS m FROM joined WHERE onpromotion > 0),
txm AS (SELECT median(transactions) AS m FROM store_transactions WHERE transactions > 0),
tx AS (
  SELECT date, store_nbr,
         CASE WHEN transactions > 0 THEN transactions::DOUBLE ELSE (SELECT m FROM txm) END AS transactions,
         CASE WHEN transactions > 0 THEN 1 ELSE 0 END::TINYINT AS exists_transaction
  FROM store_transactions
),
{_OIL_CTES}full_rows AS (
  SELECT j.*, st.city, st.state, st.type AS store_type, st.cluster,
         coalesce(tx.transactions, 0) AS transactions, coalesce(tx.exists_transaction, 0)::TINYINT AS exists_transaction,
         o.oil_price_status, o.low_oil_price, o.high_oil_price,
         coalesce(j.locale = 'National', false)::TINYINT AS ntl_holiday,
         coalesce(j.locale = 'Regional' AND j.locale_name = st.state, false)::TINYINT AS rgnl_holiday,
         coalesce(j.locale = 'Local' AND j.locale_name = st.city, false)::TINYINT AS lcl_holiday
  FROM joined j
  LEFT JOIN tx ON tx.date = j.date AND tx.store_nbr = j.store_nbr
  LEFT JOIN stores st ON st.store_nbr = j.store_nbr
  LEFT JOIN oil_for o ON o.date = j.date
),
typed AS (
  SELECT *,
         CASE WHEN ntl_holiday = 1 OR rgnl_holiday = 1 OR lcl_holiday = 1 THEN
              CASE WHEN transferred THEN 'Transferred' || type ELSE type END END AS holiday_type
  FROM full_rows
)
SELECT date, store_nbr, family, sales,
       CASE WHEN onpromotion > 0 THEN onpromotion::DOUBLE ELSE (SELECT m FROM promo) END AS onpromotion,
       city, state, cluster, description, ntl_holiday, rgnl_holiday, lcl_holiday,
       CASE WHEN onpromotion > 0 THEN 1 ELSE 0 END::TINYINT AS exists_promotion,
       transactions, exists_transaction, oil_price_status, low_oil_price, high_oil_price,
  {_ONE_HOT_SQL}
FROM typed
"""

FAMILY_DAILY_SUMMARY_SQL = f"""
WITH e AS ({ENRICH_SALES_SQL})
SELECT family, date, avg(sales) AS mean_sales, avg(exists_promotion) AS promotion_share,
       avg(ntl_holiday) AS ntl_share, avg(rgnl_holiday) AS rgnl_share, avg(lcl_holiday) AS lcl_share,
       count(*) AS n_rows
FROM e GROUP BY family, date
"""

JOIN_OIL_SQL = f"""
WITH {_OIL_CTES.rstrip().rstrip(',')}
SELECT s.id, s.date, s.store_nbr, s.family, o.oil_price_status, o.low_oil_price, o.high_oil_price
FROM daily_sales s LEFT JOIN oil_for o ON o.date = s.date
"""

BACKFILL_SQL = """
WITH sdates AS (SELECT DISTINCT date FROM daily_sales),
donor AS (
  SELECT d.date,
         (SELECT min(d2.date) FROM sdates d2 WHERE d2.date >= d.date
            AND d2.date IN (SELECT date FROM oil_prices)) AS donor_date
  FROM sdates d
)
SELECT date, donor_date, coalesce(donor_date IS NOT NULL AND donor_date <> date, false) AS filled FROM donor
"""

JOIN_STORES_SQL = """
SELECT s.id, s.date, s.store_nbr, s.family, st.city, st.state, st.type AS store_type, st.cluster
FROM daily_sales s LEFT JOIN stores st ON st.store_nbr = s.store_nbr
"""

JOIN_HOLIDAYS_SQL = """
SELECT s.id, s.date, s.store_nbr, s.family, s.sales, h.type, h.locale, h.locale_name, h.description, h.transferred
FROM daily_sales s LEFT JOIN holidays_events h ON s.date = h.date
"""

CONDITIONAL_MEDIAN_SQL = """
WITH joined AS (SELECT s.onpromotion FROM daily_sales s LEFT JOIN holidays_events h ON s.date = h.date)
SELECT 'promotion' AS use_name, median(onpromotion)::DOUBLE AS median_value, count(onpromotion) AS n_values
FROM joined WHERE onpromotion > 0
UNION ALL
SELECT 'transactions', median(transactions)::DOUBLE, count(transactions) FROM store_transactions WHERE transactions > 0
UNION ALL
SELECT 'low_oil', median(dcoilwtico), count(dcoilwtico) FROM oil_prices WHERE date < DATE '2017-08-15' AND dcoilwtico <= 71.5
UNION ALL
SELECT 'high_oil', median(dcoilwtico), count(dcoilwtico) FROM oil_prices WHERE date < DATE '2017-08-15' AND dcoilwtico > 71.5
"""

IMPUTE_PROMOTION_SQL = """
WITH joined AS (
  SELECT s.id, s.date, s.store_nbr, s.family, s.onpromotion, h.description
  FROM daily_sales s LEFT JOIN holidays_events h ON s.date = h.date
),
m AS (SELECT median(onpromotion) AS m FROM joined WHERE onpromotion > 0)
SELECT id, date, store_nbr, family, description,
       CASE WHEN onpromotion > 0 THEN onpromotion::DOUBLE ELSE (SELECT m FROM m) END AS onpromotion,
       CASE WHEN onpromotion > 0 THEN 1 ELSE 0 END::TINYINT AS exists_promotion
FROM joined
"""

IMPUTE_TRANSACTIONS_SQL = """
WITH m AS (SELECT median(transactions) AS m FROM store_transactions WHERE transactions > 0)
SELECT s.id, s.date, s.store_nbr, s.family,
       CASE WHEN t.date IS NULL THEN 0
            WHEN t.transactions > 0 THEN t.transactions::DOUBLE ELSE (SELECT m FROM m) END AS transactions,
       CASE WHEN t.transactions > 0 THEN 1 ELSE 0 END::TINYINT AS exists_transaction
FROM daily_sales s LEFT JOIN store_transactions t ON t.date = s.date AND t.store_nbr = s.store_nbr
"""

OIL_REGIMES_SQL = """
WITH oilm AS (
  SELECT median(dcoilwtico) FILTER (WHERE date < DATE '2017-08-15' AND dcoilwtico <= 71.5) AS lo,
         median(dcoilwtico) FILTER (WHERE date < DATE '2017-08-15' AND dcoilwtico > 71.5) AS hi
  FROM oil_prices
)
SELECT date, dcoilwtico,
       CASE WHEN dcoilwtico < 71.5 THEN 1 ELSE 0 END::TINYINT AS oil_price_status,
       CASE WHEN dcoilwtico <= 71.5 THEN dcoilwtico ELSE (SELECT lo FROM oilm) END AS low_oil_price,
       CASE WHEN dcoilwtico > 71.5 THEN dcoilwtico ELSE (SELECT hi FROM oilm) END AS high_oil_price
FROM oil_prices
"""

TRANSFERRED_HOLIDAY_SQL = """
SELECT date, type, locale, locale_name, description, transferred,
       CASE WHEN transferred THEN 'Transferred' || type ELSE type END AS holiday_type
FROM holidays_events
"""

_PAIRS_SQL = """
  SELECT st.store_nbr, st.city, st.state, st.type AS store_type, h.date, h.description, h.locale, h.locale_name,
         coalesce(h.locale = 'National', false)::TINYINT AS ntl_holiday,
         coalesce(h.locale = 'Regional' AND h.locale_name = st.state, false)::TINYINT AS rgnl_holiday,
         coalesce(h.locale = 'Local' AND h.locale_name = st.city, false)::TINYINT AS lcl_holiday,
         CASE WHEN transferred THEN 'Transferred' || h.type ELSE h.type END AS t_type
  FROM stores st, holidays_events h
"""

HOLIDAY_SCOPE_FLAGS_SQL = f"""
SELECT store_nbr, date, description, locale, locale_name, ntl_holiday, rgnl_holiday, lcl_holiday
FROM ({_PAIRS_SQL})
"""

MASK_HOLIDAY_TYPE_SQL = f"""
SELECT store_nbr, date, description,
       CASE WHEN ntl_holiday + rgnl_holiday + lcl_holiday > 0 THEN t_type END AS holiday_type
FROM ({_PAIRS_SQL})
"""

ONE_HOT_FIXED_SQL = f"""
SELECT store_nbr, date, description,
  {_ONE_HOT_SQL}
FROM (SELECT *, CASE WHEN ntl_holiday + rgnl_holiday + lcl_holiday > 0 THEN t_type END AS holiday_type FROM ({_PAIRS_SQL}))
"""

STORE_HOLIDAY_CALENDAR_SQL = f"""
SELECT store_nbr, date, count(*) AS n_holidays,
       coalesce(list_sort(list_distinct(list(description) FILTER (WHERE description IS NOT NULL))), []) AS descriptions,
       coalesce(list_sort(list_distinct(list(t_type) FILTER (WHERE t_type IS NOT NULL))), []) AS holiday_types
FROM ({_PAIRS_SQL})
WHERE ntl_holiday + rgnl_holiday + lcl_holiday > 0
GROUP BY store_nbr, date
"""
