"""Enrichment: raw daily tables to the enriched fact table.

The enriched table has one row per sales row per holiday row of its date,
with store attributes, imputed traffic and promotion counts, oil-price
regressors and fixed one-hot indicators.

Every step can run over the whole span or separately per *scope*: a tuple
of columns (such as the half-month ``period_idx``) present in every dated
table.  Medians and the oil back-fill are then computed inside each scope,
and no value crosses a scope boundary.

Plan shape: the only large shuffle is sales x transactions on
``(date, store_nbr)``.  Per-date helper tables (oil by date, holiday counts)
hold at most one row per calendar day per source row and are broadcast;
stores and holidays are left to the planner's size-checked broadcast.  The
holiday fan-out join comes last so the multiplied rows are never shuffled.
Medians are exact, taken from pre-aggregated value counts (Spark's
``percentile`` keeps one entry per distinct value, not per row).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.config import (
    HOLIDAY_TYPE_COLUMNS,
    HOLIDAY_TYPES,
    OIL_PRICE_CUTOFF,
    OIL_REFERENCE_DATE,
    STORE_TYPE_COLUMNS,
    STORE_TYPES,
)

Scope = Sequence[str]

ENRICHED_COLUMNS = (
    "date",
    "store_nbr",
    "family",
    "sales",
    "onpromotion",
    "city",
    "state",
    "cluster",
    "description",
    "ntl_holiday",
    "rgnl_holiday",
    "lcl_holiday",
    "exists_promotion",
    "transactions",
    "exists_transaction",
    "oil_price_status",
    "low_oil_price",
    "high_oil_price",
    *HOLIDAY_TYPE_COLUMNS,
    *STORE_TYPE_COLUMNS,
)

OIL_COLUMNS = ("oil_price_status", "low_oil_price", "high_oil_price")


def attach_params(df: DataFrame, params: DataFrame, scope: Scope) -> DataFrame:
    """Add the columns of a small per-scope parameter table to ``df``.

    With a scope, ``params`` has one row per scope value (a bounded number,
    such as periods) and is broadcast-joined.  Without one, ``params`` has a
    single row and each column becomes a scalar subquery.
    """
    if scope:
        return df.join(F.broadcast(params), list(scope), "left")
    names = [c for c in params.columns]
    return df.select("*", *[params.select(c).scalar().alias(c) for c in names])


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("byte")


# ---------------------------------------------------------------- medians


def positive_median(df: DataFrame, column: str, scope: Scope = (), weight: str | None = None) -> DataFrame:
    """Exact median (middle pair averaged) of the positive values of ``column``.

    Returns one row per scope with ``median_value`` and ``n_values``.
    ``weight`` names an integer column of repeat counts.
    """
    x = F.col(column)
    w = F.col(weight) if weight else F.lit(1)
    pos = df.where(x > 0)
    return pos.groupBy(*scope).agg(
        F.percentile(x.cast("double"), 0.5, w.cast("long")).alias("median_value"),
        F.sum(w).cast("long").alias("n_values"),
    )


def holiday_multiplicity(holidays: DataFrame, scope: Scope = ()) -> DataFrame:
    """Number of holiday rows per date: the fan-out factor of a sales row."""
    return holidays.groupBy(*scope, "date").agg(F.count(F.lit(1)).alias("k"))


def promotion_median(sales: DataFrame, holidays: DataFrame, scope: Scope = ()) -> DataFrame:
    """Median positive promotion count over the holiday-joined rows.

    A sales row counts once per holiday row of its date (once when the date
    has none), exactly as in the fanned-out table, but the fan-out is never
    built: sales are first reduced to ``(date, onpromotion) -> count``.
    """
    counts = (
        sales.where(F.col("onpromotion") > 0)
        .groupBy(*scope, "date", "onpromotion")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    k = holiday_multiplicity(holidays, scope)
    weighted = counts.join(F.broadcast(k), [*scope, "date"], "left").select(
        *scope, "onpromotion", (F.col("c") * F.coalesce(F.col("k"), F.lit(1))).alias("w")
    )
    return positive_median(weighted, "onpromotion", scope, weight="w")


def transactions_median(transactions: DataFrame, scope: Scope = ()) -> DataFrame:
    return positive_median(transactions, "transactions", scope)


def oil_regime_medians(
    oil: DataFrame,
    scope: Scope = (),
    cutoff: float = OIL_PRICE_CUTOFF,
    reference_date: dt.date = OIL_REFERENCE_DATE,
) -> DataFrame:
    """Median price of the low (<= cutoff) and high (> cutoff) regimes before ``reference_date``."""
    p = F.col("dcoilwtico")
    early = F.col("date") < F.lit(reference_date)
    return oil.groupBy(*scope).agg(
        F.median(F.when(early & (p <= cutoff), p)).alias("low_med"),
        F.median(F.when(early & (p > cutoff), p)).alias("high_med"),
        F.count(F.when(early & (p <= cutoff), p)).alias("n_low"),
        F.count(F.when(early & (p > cutoff), p)).alias("n_high"),
    )


# ---------------------------------------------------------------- oil


def oil_regimes(
    oil: DataFrame,
    scope: Scope = (),
    cutoff: float = OIL_PRICE_CUTOFF,
    reference_date: dt.date = OIL_REFERENCE_DATE,
) -> DataFrame:
    """Split the oil price into a low and a high regime regressor.

    ``oil_price_status`` is 1 below the cutoff (so exactly the cutoff and
    null give 0).  Each regime column is the price inside its regime and
    the regime's median outside it; a null price gets both medians.
    """
    meds = oil_regime_medians(oil, scope, cutoff, reference_date).select(*scope, "low_med", "high_med")
    p = F.col("dcoilwtico")
    return attach_params(oil, meds, scope).select(
        *scope,
        "date",
        "dcoilwtico",
        _flag(p < cutoff).alias("oil_price_status"),
        F.when(p <= cutoff, p).otherwise(F.col("low_med")).alias("low_oil_price"),
        F.when(p > cutoff, p).otherwise(F.col("high_med")).alias("high_oil_price"),
    )


def oil_donors(sales: DataFrame, oil: DataFrame, scope: Scope = ()) -> DataFrame:
    """For each sales date, the date whose oil rows it uses.

    A date with any oil row (even a null price) uses its own.  Otherwise it
    takes the earliest later sales date that has oil rows; oil dates without
    sales never donate, and dates after the last donor get null.  The window
    runs over one row per date (per scope), so its size is bounded by the
    calendar, not by the data.
    """
    dates = sales.select(*scope, "date").distinct()
    oil_dates = oil.select(*scope, "date").distinct().withColumn("has_oil", F.lit(True))
    w = Window.partitionBy(*scope).orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        dates.join(F.broadcast(oil_dates), [*scope, "date"], "left")
        .select(*scope, "date", F.min(F.when(F.col("has_oil"), F.col("date"))).over(w).alias("donor_date"))
        .withColumn("filled", F.col("donor_date").isNotNull() & (F.col("donor_date") != F.col("date")))
    )


def oil_by_sales_date(sales: DataFrame, oil: DataFrame, scope: Scope = (), **regime_kw) -> DataFrame:
    """Oil regressor rows keyed by sales date, back-filled.

    A date with its own oil rows gets all of them (one output row each).  A
    back-filled date gets one donor row: the donor's smallest price, nulls
    last.  A date without donor gets one all-null row.
    """
    regimes = oil_regimes(oil, scope, **regime_kw)
    donors = oil_donors(sales, oil, scope)
    rank = Window.partitionBy(*scope, "date").orderBy(F.col("dcoilwtico").asc_nulls_last())
    ranked = regimes.select(
        *scope, F.col("date").alias("donor_date"), *OIL_COLUMNS, F.row_number().over(rank).alias("_rn")
    )
    keys = [donors[c] == ranked[c] for c in [*scope, "donor_date"]]
    cond = keys[0]
    for k in keys[1:]:
        cond = cond & k
    cond = cond & (~donors["filled"] | (ranked["_rn"] == 1))
    return donors.join(F.broadcast(ranked), cond, "left").select(
        *[donors[c] for c in scope], donors["date"], *[ranked[c] for c in OIL_COLUMNS]
    )


def join_oil(sales: DataFrame, oil: DataFrame, scope: Scope = (), **regime_kw) -> DataFrame:
    """Attach the three oil regressors by (back-filled) date."""
    by_date = oil_by_sales_date(sales, oil, scope, **regime_kw)
    return sales.join(F.broadcast(by_date), [*scope, "date"], "left")


# ---------------------------------------------------------------- traffic, stores, holidays


def imputed_transactions(transactions: DataFrame, scope: Scope = ()) -> DataFrame:
    """Transactions rows with non-positive or null counts replaced by the median positive count."""
    med = transactions_median(transactions, scope).select(*scope, F.col("median_value").alias("_tx_med"))
    t = F.col("transactions")
    return attach_params(transactions, med, scope).select(
        *scope,
        "date",
        "store_nbr",
        F.when(t > 0, t.cast("double")).otherwise(F.col("_tx_med")).alias("transactions"),
        _flag(t > 0).alias("exists_transaction"),
    )


def join_transactions(sales: DataFrame, transactions: DataFrame, scope: Scope = ()) -> DataFrame:
    """Attach store-day traffic; a sales row without a traffic row gets (0, 0).

    Repeated traffic rows multiply the sales row.  This is the one join
    whose both sides grow with the data: a sort-merge join on
    ``(date, store_nbr)`` unless the planner finds traffic small enough.
    """
    tx = imputed_transactions(transactions, scope)
    unmatched = F.col("exists_transaction").isNull()  # a matched row's count may be null too: without a median
    return (
        sales.join(tx, [*scope, "date", "store_nbr"], "left")
        .withColumn("transactions", F.when(unmatched, 0.0).otherwise(F.col("transactions")))
        .withColumn("exists_transaction", F.coalesce(F.col("exists_transaction"), F.lit(0).cast("byte")))
    )


def join_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Attach city, state, store type and cluster by store number (left join)."""
    st = stores.select("store_nbr", "city", "state", F.col("type").alias("store_type"), "cluster")
    return sales.join(st, "store_nbr", "left")


def join_holidays(sales: DataFrame, holidays: DataFrame, scope: Scope = ()) -> DataFrame:
    """Attach every holiday row of the date to each sales row (date-only match).

    A date with k holiday rows yields k copies of each of its sales rows; a
    date without holiday rows keeps one row with null holiday fields.
    """
    return sales.join(holidays, [*scope, "date"], "left")


def transferred_type(type_col: Column, transferred: Column) -> Column:
    """``Transferred`` + type for holidays moved to another date."""
    return F.when(transferred == F.lit(True), F.concat(F.lit("Transferred"), type_col)).otherwise(type_col)


def scope_flags(locale: Column, locale_name: Column, state: Column, city: Column) -> dict[str, Column]:
    """Whether a holiday reaches a store: nationally, by state, or by city (exact text)."""
    return {
        "ntl_holiday": _flag(locale == "National"),
        "rgnl_holiday": _flag((locale == "Regional") & (locale_name == state)),
        "lcl_holiday": _flag((locale == "Local") & (locale_name == city)),
    }


def any_flag() -> Column:
    return (F.col("ntl_holiday") == 1) | (F.col("rgnl_holiday") == 1) | (F.col("lcl_holiday") == 1)


def masked_type(holiday_type: Column) -> Column:
    """The holiday type where the holiday reaches the store, else null."""
    return F.when(any_flag(), holiday_type)


def one_hot_columns(holiday_type: Column, store_type: Column) -> list[Column]:
    """The twelve fixed 0/1 indicators; null and unknown values give zeros."""
    cols = [
        holiday_type.eqNullSafe(F.lit(v)).cast("byte").alias(name)
        for v, name in zip(HOLIDAY_TYPES, HOLIDAY_TYPE_COLUMNS)
    ]
    cols += [
        store_type.eqNullSafe(F.lit(v)).cast("byte").alias(name) for v, name in zip(STORE_TYPES, STORE_TYPE_COLUMNS)
    ]
    return cols


def impute_promotion(df: DataFrame, median: Column) -> list[Column]:
    """``exists_promotion`` and the imputed ``onpromotion`` given the median."""
    x = F.col("onpromotion")
    return [
        F.when(x > 0, x.cast("double")).otherwise(median).alias("onpromotion"),
        _flag(x > 0).alias("exists_promotion"),
    ]


# ---------------------------------------------------------------- composite


def enrich(
    sales: DataFrame,
    transactions: DataFrame,
    oil: DataFrame,
    holidays: DataFrame,
    stores: DataFrame,
    scope: Scope = (),
    **regime_kw,
) -> DataFrame:
    """The enriched table: every rule above in one plan.

    With ``scope`` every median and the oil back-fill are computed per
    scope value, and ``scope`` columns are kept on the output.
    """
    promo = promotion_median(sales, holidays, scope).select(*scope, F.col("median_value").alias("_promo_med"))
    base = sales.select(*scope, "date", "store_nbr", "family", "sales", "onpromotion")
    joined = join_transactions(base, transactions, scope)
    joined = join_stores(joined, stores)
    joined = join_oil(joined, oil, scope, **regime_kw)
    joined = join_holidays(
        joined,
        holidays.select(*scope, "date", "type", "locale", "locale_name", "description", "transferred"),
        scope,
    )
    joined = attach_params(joined, promo, scope)
    flags = scope_flags(F.col("locale"), F.col("locale_name"), F.col("state"), F.col("city"))
    staged = joined.select(
        "*",
        *[c.alias(n) for n, c in flags.items()],
        transferred_type(F.col("type"), F.col("transferred")).alias("_holiday_type"),
    )
    out = staged.select(
        *scope,
        "date",
        "store_nbr",
        "family",
        "sales",
        *impute_promotion(staged, F.col("_promo_med")),
        "city",
        "state",
        "cluster",
        "description",
        "ntl_holiday",
        "rgnl_holiday",
        "lcl_holiday",
        "transactions",
        "exists_transaction",
        *OIL_COLUMNS,
        *one_hot_columns(masked_type(F.col("_holiday_type")), F.col("store_type")),
    )
    return out.select(*scope, *ENRICHED_COLUMNS)


def store_holiday_pairs(stores: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every (store, holiday row) pair with its scope flags and masked type.

    The holiday table is a fixed calendar (bounded by days and places), so it
    is broadcast to the store rows; the output is the pair set itself.
    """
    pairs = stores.select("store_nbr", "city", "state", F.col("type").alias("store_type")).crossJoin(
        F.broadcast(holidays)
    )
    flags = scope_flags(F.col("locale"), F.col("locale_name"), F.col("state"), F.col("city"))
    with_flags = pairs.select("*", *[c.alias(n) for n, c in flags.items()])
    return with_flags.withColumn(
        "holiday_type", masked_type(transferred_type(F.col("type"), F.col("transferred")))
    )


def applicable_pairs(stores: DataFrame, holidays: DataFrame) -> DataFrame:
    """The (store, holiday row) pairs where the holiday reaches the store, with the holiday type.

    Regional and local holidays meet stores by equi-joins on state and city
    (exact text); a national holiday reaches every store, so those rows pair
    with all stores.  The holiday slices are calendar-sized and broadcast.
    """
    st = stores.select("store_nbr", "city", "state")
    h = holidays.select(
        "date",
        "description",
        "locale",
        "locale_name",
        transferred_type(F.col("type"), F.col("transferred")).alias("holiday_type"),
    )
    national = st.crossJoin(F.broadcast(h.where(F.col("locale") == "National")))
    regional = st.join(F.broadcast(h.where(F.col("locale") == "Regional")), st["state"] == h["locale_name"])
    local = st.join(F.broadcast(h.where(F.col("locale") == "Local")), st["city"] == h["locale_name"])
    cols = ["store_nbr", "date", "description", "holiday_type"]
    return national.select(*cols).unionByName(regional.select(*cols)).unionByName(local.select(*cols))
