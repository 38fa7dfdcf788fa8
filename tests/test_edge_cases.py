"""Hand-written cases at the edges of the operators, with results worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgercast.functions.keys import landing_key_parts
from ledgercast.operators import enrich, registry, series
from ledgercast.sources.tables import LANDING_EVENTS_SCHEMA

DAY = dt.date(2017, 6, 30)


def events(spark, *days):
    rows = [(f"e{d}", dt.datetime(2017, 8, d), "Object Created", (("b",), (f"raw/daily/2017/07/{d:02d}/oil.csv", 1))) for d in days]
    return spark.createDataFrame(rows, LANDING_EVENTS_SCHEMA)


@pytest.mark.parametrize(
    ("key", "date"),
    [
        ("raw/daily/000000002017/0000000000007/00000000000000000000000000005/oil.csv", dt.date(2017, 7, 5)),
        ("raw/daily/2017/7/5/oil.csv", dt.date(2017, 7, 5)),
        ("raw/daily/2017/02/30/oil.csv", None),
        ("raw/daily/20170/07/05/oil.csv", None),
        ("raw/daily/2017/+7/05/oil.csv", None),
    ],
)
def test_dates_in_landing_keys(spark, key, date):
    parts = landing_key_parts(F.lit(key))
    assert spark.range(1).select(parts["upload_date"]).first()[0] == date


def test_a_null_day_stays_in_the_forecast(spark):
    days = [DAY - dt.timedelta(days=i) for i in range(10)]
    history = [("family", key, day, None if key == "gap" and i == 4 else float(i * i)) for key in ("gap", "full") for i, day in enumerate(days)]
    table = spark.createDataFrame(history, "level string, series_key string, date date, sales double")
    steps = [("family", key, DAY + dt.timedelta(days=h), h) for key in ("gap", "full") for h in range(1, 8)]
    steps = spark.createDataFrame(steps, "level string, series_key string, date date, h int")
    found = {(row.series_key, row.h): row.forecast for row in series.seasonal_naive_forecast(table, steps).collect()}
    # u(T+1) = u(T) + u(T-6) - u(T-7) = 0 + 36 - 49
    assert found["full", 1] == found["gap", 1] == -13.0 and found["full", 7] is not None
    # The day four days back enters at the third step.
    assert found["gap", 2] == found["full", 2] and all(found["gap", h] is None for h in range(3, 8))


def test_traffic_without_any_positive_count(spark):
    sales = spark.createDataFrame([(DAY, 1), (DAY, 2)], "date date, store_nbr long")
    traffic = spark.createDataFrame([(DAY, 1, 0)], "date date, store_nbr long, transactions int")
    found = {row.store_nbr: (row.transactions, row.exists_transaction) for row in enrich.join_transactions(sales, traffic).collect()}
    assert found == {1: (None, 0), 2: (0.0, 0)}


def test_text_is_no_metric(spark):
    at = dt.datetime(2017, 8, 1)
    results = [("eval-xgboost", '{"rmsle": 0.5}'), ("eval-xgboost", '{"rmsle": "0.7"}'), ("eval-xgboost", '{"rmsle": "NaN"}'), ("eval-sarimax", '{"family": {"a": 1, "b": "2", "c": 3.5}, "store": {"7": 2}}')]
    rows = [(f"j{i}", kind, at, "m", "2017-BW-13", "dev", text) for i, (kind, text) in enumerate(results)]
    log = spark.createDataFrame(rows, "job_id string, job_type string, complete_timestamp timestamp, model_job_id string, biweek string, env string, results string")
    found = {(row.level, row.series_key): row.value for row in registry.evaluation_metrics(log).collect()}
    assert found == {("ensemble", "all"): 0.5, ("family", "a"): 1.0, ("family", "c"): 3.5, ("store", "7"): 2.0}
    assert registry.metric_rollup(log).first()["n_points"] == 1
