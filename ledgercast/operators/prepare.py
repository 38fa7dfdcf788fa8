"""Preparation: Box-Cox powers and holiday effects, fitted on history and applied to periods.

The holiday effect of a description is the average lift of its days' mean
sales over the trailing 15-date mean of daily mean sales.  Everything the
effect needs comes from one aggregation of the fact table to
``(scope, date, description) -> (sum, count)``: a table whose size is
bounded by calendar days times descriptions, so the moving average and the
effects run on a few thousand rows however large the fact table is.  A
date's mean over all of its rows is recovered exactly from those sums.

The Box-Cox power is fitted by maximum likelihood over the column's value
counts (one row per distinct value), refined on successively finer grids
of powers; only the winning powers travel to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgercast.config import CANDIDATE_REGRESSORS, MOVING_AVERAGE_ROWS
from ledgercast.functions.power import boxcox
from ledgercast.operators.enrich import any_flag
from ledgercast.session import saved

Scope = Sequence[str]

# Columns that are power-transformed, in the order their powers are reported.
POWER_COLUMNS = ("sales", "onpromotion", "transactions")

# Columns of a prepared table, in order (the twelve indicators follow when kept).
PREPARED_COLUMNS = (
    "date",
    "store_nbr",
    "family",
    "sales",
    "onpromotion",
    "transactions",
    "hmv",
    "city",
    "state",
    "cluster",
    "ntl_holiday",
    "rgnl_holiday",
    "lcl_holiday",
    "exists_promotion",
    "exists_transaction",
    "oil_price_status",
    "low_oil_price",
    "high_oil_price",
)

# ---------------------------------------------------------------- Box-Cox fit


def value_counts(df: DataFrame, columns: Sequence[str] = POWER_COLUMNS) -> DataFrame:
    """``(column_name, value, weight)`` for the strictly positive values of each column.

    One shuffle keyed by value, with map-side combining, turns the fact
    table into a table bounded by the number of distinct values.
    """
    entries = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    )
    v = df.select(entries.alias("e")).select("e.*").where(F.col("value") > 0)
    return v.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("weight"))


def _best_powers(counts: DataFrame, grids: dict[str, list[float]], log_means: dict[str, float]) -> dict[str, float]:
    """The power of each column's grid with the highest Box-Cox likelihood, in one pass over the value counts.

    Values are divided by their geometric mean ``g`` first.  The likelihood then
    depends on the power only through the variance of ``((v / g)^λ - 1) / λ``.
    """
    column, tried, log_mean = F.col("column_name"), F.lit(None).cast("array<double>"), F.lit(None).cast("double")
    for c, grid in grids.items():
        tried = F.when(column == c, F.array(*[F.lit(lam) for lam in grid])).otherwise(tried)
        log_mean = F.when(column == c, F.lit(log_means[c])).otherwise(log_mean)
    pairs = counts.where(column.isin(list(grids))).select("column_name", "weight", (F.log("value") - log_mean).alias("x"), F.explode(tried).alias("lmbda"))
    lam = F.col("lmbda")
    pairs = pairs.withColumn("y", F.when(lam == 0, F.col("x")).otherwise(F.expm1(lam * F.col("x")) / lam))
    w, y = F.col("weight"), F.col("y")
    n = F.sum(w)
    variance = F.sum(w * y * y) / n - F.pow(F.sum(w * y) / n, 2)
    spread = pairs.groupBy("column_name", "lmbda").agg(variance.alias("variance"))
    best = spread.where((F.col("variance") > 0) & ~F.isnan("variance")).groupBy("column_name").agg(F.min_by("lmbda", "variance").alias("best"))
    return {r["column_name"]: r["best"] for r in best.collect()}


def fit_boxcox_powers(
    spark: SparkSession,
    counts: DataFrame,
    rounds: int = 4,
    start: float = -4.0,
    stop: float = 4.0,
    points: int = 33,
) -> dict[str, float | None]:
    """Maximum-likelihood power per column of ``counts`` (see :func:`value_counts`).

    Starts from an even grid on ``[start, stop]``, moves to a grid twice as wide
    while the best power lies on an edge, then narrows around the best point
    tenfold per round until the step is ``(stop - start) / (points - 1) / 10**rounds``.
    Columns with fewer than two values or a single distinct value get None.
    """
    w = F.col("weight")
    stats = counts.groupBy("column_name").agg(
        F.sum(w).alias("n"), F.count(F.lit(1)).alias("n_distinct"), (F.sum(w * F.log("value")) / F.sum(w)).alias("log_mean")
    )
    stats = {r["column_name"]: r for r in stats.collect()}
    fit: dict[str, float | None] = dict.fromkeys(stats)
    live = [c for c, r in stats.items() if r["n"] >= 2 and r["n_distinct"] >= 2]
    step = (stop - start) / (points - 1)
    final = step / 10**rounds
    grids = {c: [start + i * step for i in range(points)] for c in live}
    steps, narrowing = dict.fromkeys(live, step), set()
    while grids:
        found = _best_powers(counts, grids, {c: stats[c]["log_mean"] for c in grids})
        wider = {}
        for c, best in found.items():
            fit[c] = best
            if c not in narrowing and best in (grids[c][0], grids[c][-1]):
                steps[c] *= 2
                wider[c] = [best + (i - points // 2) * steps[c] for i in range(points)]
            elif steps[c] > final * 1.5:
                narrowing.add(c)
                steps[c] /= 10
                wider[c] = [best + (i - 10) * steps[c] for i in range(21)]
        grids = wider
    return fit


def fit_powers_table(spark: SparkSession, df: DataFrame, columns: Sequence[str] = POWER_COLUMNS) -> DataFrame:
    """``(column_name, lmbda, n_values)``: the fitted power of each column and its value count.

    The value counts are stored for the few grid rounds of the fit: in as many
    parts as their size asks for, which a cache would not do.
    """
    counts = saved(value_counts(df, columns))
    powers = fit_boxcox_powers(spark, counts)
    n = {r["column_name"]: r["n"] for r in counts.groupBy("column_name").agg(F.sum("weight").alias("n")).collect()}
    rows = [(c, powers.get(c), int(n.get(c, 0))) for c in columns]
    return spark.createDataFrame(rows, "column_name string, lmbda double, n_values bigint")


def apply_powers(df: DataFrame, powers: dict[str, float | None]) -> DataFrame:
    """Replace each power column ``c`` by ``boxcox(c + 0.01, λc)``."""
    return df.withColumns(
        {c: boxcox(F.col(c), lam) if lam is not None else F.lit(None).cast("double") for c, lam in powers.items()}
    )


# ---------------------------------------------------------------- daily means and holiday effects


def date_description_sums(df: DataFrame, value: str = "sales", scope: Scope = ()) -> DataFrame:
    """``(scope, date, description) -> s, c, n``: sum and count of non-null values, and rows."""
    x = F.col(value)
    return df.groupBy(*scope, "date", "description").agg(
        F.sum(x).alias("s"), F.count(x).alias("c"), F.count(F.lit(1)).alias("n")
    )


def daily_means(sums: DataFrame, scope: Scope = ()) -> DataFrame:
    """Mean value per date over all of the date's rows, and the row count."""
    return sums.groupBy(*scope, "date").agg(
        F.try_divide(F.sum("s"), F.sum("c")).alias("mean_sales"), F.sum("n").alias("n_rows")
    )


def trailing_mean(daily: DataFrame, scope: Scope = (), rows: int = MOVING_AVERAGE_ROWS) -> DataFrame:
    """``ma15`` (mean of the non-null daily means among the last ``rows`` dates) and its strict form.

    The strict form is null unless all ``rows`` values are present.  The
    window runs over one row per date (per scope), ordered by date.
    """
    w = Window.partitionBy(*scope).orderBy("date").rowsBetween(-(rows - 1), Window.currentRow)
    m = F.col("mean_sales")
    return daily.select(
        *scope,
        "date",
        "mean_sales",
        F.avg(m).over(w).alias("ma15"),
        F.when(F.count(m).over(w) == rows, F.avg(m).over(w)).alias("ma15_strict"),
    )


def description_effects(sums: DataFrame, scope: Scope = (), strict: bool = False) -> DataFrame:
    """Per description (per scope): mean over its dates of (its mean on the date - trailing mean).

    Lenient (fitting): the trailing mean uses whatever dates exist.  Strict
    (applying to a period): dates whose trailing mean lacks 15 values are
    skipped, and a description left with no date gets 0.
    """
    ma = trailing_mean(daily_means(sums, scope), scope)
    base = F.col("ma15_strict") if strict else F.col("ma15")
    x = sums.where(F.col("description").isNotNull()).join(F.broadcast(ma), [*scope, "date"]).select(
        *scope, "description", (F.try_divide(F.col("s"), F.col("c")) - base).alias("x")
    )
    agg = x.groupBy(*scope, "description").agg(F.avg("x").alias("effect"), F.count(F.lit(1)).alias("n_dates"))
    if strict:
        agg = agg.withColumn("effect", F.coalesce(F.col("effect"), F.lit(0.0)))
    return agg


def attach_hmv(df: DataFrame, effects: DataFrame, scope: Scope = ()) -> DataFrame:
    """``hmv`` = the description's effect where a holiday flag is set, else 0; no description gives 0.

    ``effects`` has one row per description (per scope); it is bounded by
    the holiday calendar and broadcast.
    """
    e = effects.select(*scope, "description", F.col("effect").alias("_effect"))
    joined = df.join(F.broadcast(e), [*scope, "description"], "left")
    hmv = F.when(F.col("description").isNull(), F.lit(0.0)).when(any_flag(), F.col("_effect")).otherwise(0.0)
    return joined.withColumn("hmv", hmv).drop("_effect")


def merged_effects(stored: DataFrame, batch: DataFrame, scope: Scope) -> DataFrame:
    """Per scope and description: the stored effect when known, else the batch estimate."""
    known = stored.select("description", F.col("effect").alias("_stored"), F.lit(True).alias("_known"))
    b = batch.join(F.broadcast(known), "description", "left")
    return b.select(
        *scope,
        "description",
        F.when(F.col("_known"), F.col("_stored")).otherwise(F.col("effect")).alias("effect"),
    )


def prepare_with(
    df: DataFrame,
    powers: dict[str, float | None],
    stored_effects: DataFrame | None,
    scope: Scope = (),
    keep: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Transform ``df`` with ``powers`` and attach ``hmv``; returns (prepared, effects used).

    Without ``stored_effects`` (fitting) every effect is estimated from
    ``df`` with the lenient trailing mean.  With them (applying) stored
    effects win and unseen descriptions are estimated per scope with the
    strict trailing mean.
    """
    scaled = apply_powers(df, powers)
    sums = date_description_sums(scaled, "sales", scope)
    if stored_effects is None:
        effects = description_effects(sums, scope)
    else:
        effects = merged_effects(stored_effects, description_effects(sums, scope, strict=True), scope)
    out = attach_hmv(scaled, effects, scope)
    return out.select(*PREPARED_COLUMNS, *keep, *scope), effects


def varying(series: DataFrame, keys: Sequence[str] = ("level", "series_key"), candidates=CANDIDATE_REGRESSORS):
    """Per series, the candidate regressors whose values are not all equal (all null is constant)."""
    aggs = []
    for c in candidates:
        aggs.append((F.min(c) != F.max(c)).alias(f"_v_{c}"))
    g = series.groupBy(*keys).agg(*aggs)
    names = F.array(*[F.when(F.coalesce(F.col(f"_v_{c}"), F.lit(False)), F.lit(c)) for c in candidates])
    return g.select(*keys, F.filter(names, lambda x: x.isNotNull()).alias("regressors"))


POWERS_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("lmbda", T.DoubleType()),
        T.StructField("n_values", T.LongType()),
    ]
)


def powers_dict(table: DataFrame) -> dict[str, float | None]:
    """The three powers of a powers table as a dict (three rows reach the driver)."""
    return {r["column_name"]: r["lmbda"] for r in table.collect()}
