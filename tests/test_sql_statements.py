"""Calendar, landing, preparation, series and stream queries against their SQL statements."""

from __future__ import annotations

import pytest
from ledgercast.plans import calendar as C
from ledgercast.plans import landing as L
from ledgercast.plans import series as S
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query,sql",
    [(L.classify_arrivals, L.CLASSIFY_ARRIVALS_SQL), (S.series_rmse, S.SERIES_RMSE_SQL)],
    ids=["classify_arrivals", "series_rmse"],
)
def test_matches_sql_on_small(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), sql, sf_small)


def test_history_tables_hold_only_history(spark, odd_dir, scratch_dir):
    from pyspark.sql import functions as F

    paths = C.write_history_tables(spark, odd_dir, scratch_dir)
    assert set(paths) == {"daily_sales", "store_transactions", "oil_prices", "holidays_events", "stores"}
    for name, path in paths.items():
        df = spark.read.parquet(path)
        if name != "stores":
            assert df.where(F.col("date") >= F.lit("2017-07-01").cast("date")).count() == 0
    live = C.cutoff_split(spark, odd_dir).where(F.col("split") == "history").count()
    assert spark.read.parquet(paths["daily_sales"]).count() == live


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    from ledgercast.plans import enrichment as EQ

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(EQ.family_daily_summary(spark, odd_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(EQ.family_daily_summary(spark, odd_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(a) == len(b) and all(
        x["family"] == y["family"] and x["date"] == y["date"] and x["n_rows"] == y["n_rows"]
        and abs((x["mean_sales"] or 0) - (y["mean_sales"] or 0)) < 1e-9
        for x, y in zip(a, b)
    )
