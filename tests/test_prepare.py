"""Power fit and prepared rows: checked by brute force and against SQL given the fitted powers."""

from __future__ import annotations

import os

import numpy as np
import pytest

from ledgercast.operators import prepare as PR
from ledgercast.plans import prepare as Q
from ledgercast.plans import series as SQ
from ledgercast.session import saved
from ledgercast.sources.tables import spread
from tests.oracle import assert_same, run_sql


def _brute_power(values: np.ndarray, weights: np.ndarray) -> float:
    """Global maximiser of the Box-Cox log-likelihood by dense grids in numpy."""
    logx = np.log(values)
    n = weights.sum()

    def llf(lam):
        y = logx if lam == 0 else np.expm1(lam * logx) / lam
        mu = (weights * y).sum() / n
        var = (weights * (y - mu) ** 2).sum() / n
        return (lam - 1) * (weights * logx).sum() - n / 2 * np.log(var)

    grid = np.linspace(-6, 6, 1201)
    best = grid[int(np.nanargmax([llf(g) for g in grid]))]
    for width in (0.01, 0.001, 0.0001):
        grid = np.linspace(best - width * 10, best + width * 10, 201)
        best = grid[int(np.nanargmax([llf(g) for g in grid]))]
    return float(best)


def test_fit_boxcox_matches_brute_force(spark, odd_dir):
    hist = Q.enriched_history(spark, odd_dir)
    counts = PR.value_counts(hist).toPandas()
    fitted = {r["column_name"]: r for r in Q.fit_boxcox(spark, odd_dir).collect()}
    for col, g in counts.groupby("column_name"):
        expected = _brute_power(g["value"].to_numpy(float), g["weight"].to_numpy(float))
        assert fitted[col]["n_values"] == int(g["weight"].sum())
        assert fitted[col]["lmbda"] == pytest.approx(expected, abs=1e-4)


def test_fit_boxcox_recovers_known_power(spark):
    rng = np.random.default_rng(7)
    # Values whose square root is normal: the likelihood peaks near 0.5.
    y = rng.normal(20, 2, 4000)
    df = spark.createDataFrame([(float(v * v), None, None) for v in y], "sales double, onpromotion double, transactions double")
    table = {r["column_name"]: r for r in PR.fit_powers_table(spark, df).collect()}
    assert table["sales"]["lmbda"] == pytest.approx(0.5, abs=0.15)
    assert table["onpromotion"]["lmbda"] is None and table["onpromotion"]["n_values"] == 0


def test_fit_boxcox_constant_column_gives_null(spark):
    df = spark.createDataFrame([(3.0, 1.0, 2.0), (3.0, 1.0, 5.0)], "sales double, onpromotion double, transactions double")
    table = {r["column_name"]: r["lmbda"] for r in PR.fit_powers_table(spark, df).collect()}
    assert table["sales"] is None and table["onpromotion"] is None and table["transactions"] is not None


def test_fit_prepare_matches_sql_given_powers(spark, odd_dir):
    powers = {r["column_name"]: r["lmbda"] for r in Q.fit_boxcox(spark, odd_dir).collect()}
    assert_same(Q.fit_prepare(spark, odd_dir), Q.fit_prepare_sql(powers), odd_dir, rel=1e-6, abs_=1e-6)


def test_daily_mean_sales_counts_fan_out(spark, odd_dir):
    _, rows = run_sql("SELECT count(*) FROM daily_sales s LEFT JOIN holidays_events h ON s.date = h.date", odd_dir)
    total = Q.daily_mean_sales(spark, odd_dir).groupBy().sum("n_rows").collect()[0][0]
    assert total == rows[0][0]


def test_saved_rows_are_columnar(spark):
    rows = spark.range(20_000).selectExpr("id", "cast(id % 7 as double) AS low", "concat('store ', id % 5) AS name", "cast(null AS int) AS gap")
    kept = saved(rows)
    assert kept.dtypes == rows.dtypes
    assert kept.exceptAll(rows).isEmpty() and kept.count() == 20_000
    paths = [path.removeprefix("file:") for path in kept.inputFiles()]
    assert paths and sum(map(os.path.getsize, paths)) < 20_000 * 12  # a row in memory takes more than 50 bytes


def test_long_work_on_rows_has_a_partition_for_each_core(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(100).coalesce(1)).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores + 3)
    assert spread(many) is many


def test_varying_regressors_enriches_the_history_once(spark, sf_small, monkeypatch):
    read, fit = [], SQ.fit_prepare_state
    monkeypatch.setattr(SQ, "fit_prepare_state", lambda spark, rows: read.extend(rows.inputFiles()) or fit(spark, rows))
    found = SQ.varying_regressors(spark, sf_small)
    assert read and not any("daily_sales" in path for path in read)
    assert {row["level"] for row in found.collect()} == {"family", "store"}
