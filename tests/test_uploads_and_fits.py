"""Daily uploads read back letter for letter, and series fits against dense computations. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from ledgercast.operators import  prepare, series
from ledgercast.sources.tables import daily_path

DAY = dt.date(2017, 7, 3)
HEADERS = {
    "train": "id,date,store_nbr,family,sales,onpromotion",
    "transactions": "date,store_nbr,transactions",
    "oil": "date,dcoilwtico",
    "holidays_events": "date,type,locale,locale_name,description,transferred",
}


def write_file(root, day, dataset, *lines):
    path = daily_path(root, day, dataset)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("\n".join([HEADERS[dataset], *lines, ""]))
    return day, dataset, "2017-BW-13" if day.day <= 15 else "2017-BW-14"


def test_power_fit_widens_its_grid(spark):
    values = [(1000.0 + i) ** (1 / 9) for i in range(200)]  # even steps in the ninth power
    counts = spark.createDataFrame([("x", v, 1) for v in values] + [("one", 2.0, 5)], "column_name string, value double, weight long")
    fit = prepare.fit_boxcox_powers(spark, counts)
    logs = np.log(values) - np.mean(np.log(values))
    tried = np.arange(-30, 30, 0.0503)
    best = tried[np.argmin([np.var(np.expm1(lam * logs) / lam) for lam in tried])]
    assert fit["one"] is None and fit["x"] == pytest.approx(best, abs=0.06) and fit["x"] > 4


def test_accuracy_counts_rows_with_both_values(spark):
    rows = [("store", "1", DAY + dt.timedelta(days=i), None if i == 10 else float(i % 7)) for i in range(20)]
    table = spark.createDataFrame(rows, "level string, series_key string, date date, sales double")
    fitted = spark.createDataFrame([(*row[:3], 1.0 + (row[3] or 0.0)) for row in rows], "level string, series_key string, date date, fitted double")
    # Rows 9 to 20, without the gap and the row seven later; the series repeats each week.
    assert series.accuracy(table, fitted).first()[2:] == (10, 1.0, 0.0, None)
