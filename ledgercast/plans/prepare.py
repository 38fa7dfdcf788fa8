"""Named queries of the preparation stage: power transform, daily means, holiday effects.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Fitting
queries run their small fitting jobs eagerly (only the fitted powers reach
the driver) and return the lazy result.  The ``*_SQL`` constants, and the
SQL builders taking fitted powers, state the same results for the tests.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.config import CUTOFF_DATE
from ledgercast.functions import periods as P
from ledgercast.functions.power import boxcox, inverse_boxcox
from ledgercast.operators import enrich as E
from ledgercast.operators import prepare as PR
from ledgercast.plans.enrichment import ENRICH_SALES_SQL
from ledgercast.session import checkpoint_root, saved, stored
from ledgercast.sources.tables import read_raw_tables, read_table, spread

# Fixed powers of the stand-alone transform queries.
SALES_POWER = 0.25
PROMOTION_POWER = 0.0


def sales_holiday_sums(sales: DataFrame, holidays: DataFrame, scope=()) -> DataFrame:
    """``(date, description) -> s, c, n`` over the holiday fan-out, without building it.

    Sales are reduced to one row per date first; each holiday row of the
    date then weights that row once, exactly as the date-only join would.
    """
    per_date = sales.groupBy(*scope, "date").agg(
        F.sum("sales").alias("s"), F.count("sales").alias("c"), F.count(F.lit(1)).alias("n")
    )
    hol = holidays.groupBy(*scope, "date", "description").agg(F.count(F.lit(1)).alias("k"))
    j = per_date.join(F.broadcast(hol), [*scope, "date"], "left")
    k = F.coalesce(F.col("k"), F.lit(1))
    return j.select(
        *scope, "date", "description", (F.col("s") * k).alias("s"), (F.col("c") * k).alias("c"), (F.col("n") * k).alias("n")
    )


def _history(df: DataFrame, cutoff: dt.date) -> DataFrame:
    return df.where(F.col("date") < F.lit(cutoff))


def daily_mean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales and row count per date over the holiday-joined rows."""
    sums = sales_holiday_sums(read_table(spark, data_dir, "daily_sales"), read_table(spark, data_dir, "holidays_events"))
    return PR.daily_means(sums)


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 15-date mean of daily mean sales, lenient and strict."""
    return PR.trailing_mean(daily_mean_sales(spark, data_dir)).select("date", "ma15", "ma15_strict")


def holiday_effect(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF_DATE) -> DataFrame:
    """Per description: mean lift of its days' mean sales over the trailing mean, on history."""
    sales = _history(read_table(spark, data_dir, "daily_sales"), cutoff)
    holidays = _history(read_table(spark, data_dir, "holidays_events"), cutoff)
    return PR.description_effects(sales_holiday_sums(sales, holidays))


def boxcox_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and promotion counts with their shifted power transforms at fixed powers."""
    s = read_table(spark, data_dir, "daily_sales")
    return s.select(
        "id",
        "sales",
        "onpromotion",
        boxcox(F.col("sales"), SALES_POWER).alias("sales_bc"),
        boxcox(F.col("onpromotion"), PROMOTION_POWER).alias("onpromotion_bc"),
    )


def inverse_boxcox_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transformed sales mapped back (the 0.01 shift stays in)."""
    b = boxcox_query(spark, data_dir)
    return b.select("id", "sales", "sales_bc", inverse_boxcox(F.col("sales_bc"), SALES_POWER).alias("back"))


def enriched_history(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF_DATE) -> DataFrame:
    t = read_raw_tables(spark, data_dir)
    enriched = E.enrich(spread(t["daily_sales"]), t["store_transactions"], t["oil_prices"], t["holidays_events"], t["stores"])
    return _history(enriched, cutoff)


def fit_boxcox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood power of sales, promotions and transactions on the enriched history."""
    return PR.fit_powers_table(spark, enriched_history(spark, data_dir))


def fit_prepare_state(spark: SparkSession, enriched: DataFrame):
    """Fit on enriched rows: returns (prepared rows with indicators, powers dict, effects)."""
    powers = PR.powers_dict(PR.fit_powers_table(spark, enriched))
    prepared, effects = PR.prepare_with(enriched, powers, None, keep=E.ENRICHED_COLUMNS[18:])
    return prepared, powers, effects


def fit_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched history power-transformed, with each row's holiday effect ``hmv``.

    Powers, effects and the prepared rows with their indicators are stored; the
    result reads the stored rows.
    """
    path = f"{checkpoint_root(spark)}/prepared-{uuid4().hex}"
    prepared, powers, effects = fit_prepare_state(spark, saved(enriched_history(spark, data_dir)))
    fitted = [(name, power, "historical") for name, power in powers.items()]
    stored(spark.createDataFrame(fitted, "column_name string, lmbda double, biweek string"), f"{path}/powers")
    stored(effects, f"{path}/effects")
    return stored(prepared, f"{path}/rows").select(*PR.PREPARED_COLUMNS)


def apply_holiday_effect(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF_DATE) -> DataFrame:
    """Live rows with ``hmv``: stored effects from history, batch estimates per period for unseen ones."""
    t = read_raw_tables(spark, data_dir)
    enriched = E.enrich(t["daily_sales"], t["store_transactions"], t["oil_prices"], t["holidays_events"], t["stores"])
    of_history = PR.description_effects(PR.date_description_sums(_history(enriched, cutoff)))
    live = enriched.where(F.col("date") >= F.lit(cutoff)).withColumn("period_idx", P.period_idx(F.col("date"), cutoff))
    scope = ("period_idx",)
    batch = PR.description_effects(PR.date_description_sums(live, "sales", scope), scope, strict=True)
    effects = PR.merged_effects(of_history, batch, scope)
    return PR.attach_hmv(live, effects, scope).select("date", "store_nbr", "family", "description", "hmv")


# ---------------------------------------------------------------- SQL statements of the same results

DAILY_MEAN_SALES_SQL = """
SELECT s.date, avg(s.sales) AS mean_sales, count(*) AS n_rows
FROM daily_sales s LEFT JOIN holidays_events h ON s.date = h.date
GROUP BY s.date
"""

MOVING_AVERAGE_SQL = f"""
SELECT date, avg(mean_sales) OVER w AS ma15,
       CASE WHEN count(mean_sales) OVER w = 15 THEN avg(mean_sales) OVER w END AS ma15_strict
FROM ({DAILY_MEAN_SALES_SQL})
WINDOW w AS (ORDER BY date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
"""

HOLIDAY_EFFECT_SQL = """
WITH j AS (
  SELECT s.date, s.sales, h.description
  FROM daily_sales s LEFT JOIN holidays_events h ON s.date = h.date
  WHERE s.date < DATE '2017-07-01'
),
m AS (SELECT date, avg(sales) AS m FROM j GROUP BY date),
ma AS (SELECT date, avg(m) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS ma FROM m),
x AS (SELECT description, date, avg(sales) AS ms FROM j WHERE description IS NOT NULL GROUP BY description, date)
SELECT description, avg(ms - ma) AS effect, count(*) AS n_dates FROM x JOIN ma USING (date) GROUP BY description
"""

BOXCOX_SQL = """
SELECT id, sales, onpromotion,
       CASE WHEN sales + 0.01 > 0 THEN (pow(sales + 0.01, 0.25) - 1) / 0.25 END AS sales_bc,
       CASE WHEN onpromotion + 0.01 > 0 THEN ln(onpromotion + 0.01) END AS onpromotion_bc
FROM daily_sales
"""

INVERSE_BOXCOX_SQL = f"""
SELECT id, sales, sales_bc,
       CASE WHEN sales_bc IS NULL THEN NULL
            WHEN 0.25 * sales_bc + 1 >= 0 THEN pow(0.25 * sales_bc + 1, 4) ELSE 0 END AS back
FROM ({BOXCOX_SQL})
"""


def _effects_sql(rows: str, scope: str, strict: bool) -> str:
    part = f"PARTITION BY {scope} " if scope else ""
    keys = f"{scope}, " if scope else ""
    ma = (
        "CASE WHEN count(m) OVER w = 15 THEN avg(m) OVER w END"
        if strict
        else "avg(m) OVER w"
    )
    effect = "coalesce(avg(ms - ma), 0)" if strict else "avg(ms - ma)"
    return f"""
  SELECT {keys}description, {effect} AS effect FROM (
    SELECT {keys}description, date, avg(sales) AS ms FROM {rows} WHERE description IS NOT NULL
    GROUP BY {keys}description, date
  ) JOIN (
    SELECT {keys}date, {ma} AS ma FROM (SELECT {keys}date, avg(sales) AS m FROM {rows} GROUP BY {keys}date)
    WINDOW w AS ({part}ORDER BY date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
  ) USING ({keys}date)
  GROUP BY {keys}description
"""


def _enrich_sql() -> str:
    return ENRICH_SALES_SQL


def apply_holiday_effect_sql() -> str:
    pidx = "24 * year(date) + 2 * (month(date) - 1) + CASE WHEN day(date) <= 15 THEN 1 ELSE 2 END - 1"
    return f"""
WITH e AS ({_enrich_sql()}),
h AS (SELECT * FROM e WHERE date < DATE '2017-07-01'),
b AS (SELECT *, {pidx} AS pidx FROM e WHERE date >= DATE '2017-07-01'),
stored AS ({_effects_sql('h', '', False)}),
batch AS ({_effects_sql('b', 'pidx', True)}),
eff AS (
  SELECT batch.pidx, batch.description,
         CASE WHEN s.description IS NOT NULL THEN s.effect ELSE batch.effect END AS effect
  FROM batch LEFT JOIN stored s USING (description)
)
SELECT b.date, b.store_nbr, b.family, b.description,
       CASE WHEN b.description IS NULL THEN 0
            WHEN b.ntl_holiday + b.rgnl_holiday + b.lcl_holiday > 0 THEN eff.effect ELSE 0 END AS hmv
FROM b LEFT JOIN eff ON eff.pidx = b.pidx AND eff.description = b.description
"""


def _bc_sql(col: str, lam: float | None) -> str:
    if lam is None:
        return "NULL::DOUBLE"
    if lam == 0:
        return f"CASE WHEN {col} + 0.01 > 0 THEN ln({col} + 0.01) END"
    return f"CASE WHEN {col} + 0.01 > 0 THEN (pow({col} + 0.01, {lam!r}) - 1) / {lam!r} END"


def fit_prepare_sql(powers: dict[str, float | None]) -> str:
    """The prepared history in SQL, given the fitted powers."""
    return f"""
WITH e AS (SELECT * FROM ({_enrich_sql()}) WHERE date < DATE '2017-07-01'),
t AS (
  SELECT * REPLACE ({_bc_sql('sales', powers['sales'])} AS sales,
                    {_bc_sql('onpromotion', powers['onpromotion'])} AS onpromotion,
                    {_bc_sql('transactions', powers['transactions'])} AS transactions)
  FROM e
),
eff AS ({_effects_sql('t', '', False)})
SELECT t.date, t.store_nbr, t.family, t.sales, t.onpromotion, t.transactions,
       CASE WHEN t.description IS NULL THEN 0
            WHEN t.ntl_holiday + t.rgnl_holiday + t.lcl_holiday > 0 THEN eff.effect ELSE 0 END AS hmv,
       t.city, t.state, t.cluster, t.ntl_holiday, t.rgnl_holiday, t.lcl_holiday, t.exists_promotion,
       t.exists_transaction, t.oil_price_status, t.low_oil_price, t.high_oil_price
FROM t LEFT JOIN eff ON eff.description = t.description
"""


APPLY_HOLIDAY_EFFECT_SQL = apply_holiday_effect_sql()
