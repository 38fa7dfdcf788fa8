"""Series model kernels: recovery of known parameters and a brute-force forecast recursion."""

from __future__ import annotations

import numpy as np
import pytest
from ledgercast.plans import series as S


def _simulate(n, theta, seasonal, beta, rng):
    eps = rng.normal(0, 1, n + 8)
    e = eps[8:] + theta * eps[7:-1] + seasonal * eps[1:-7] + theta * seasonal * eps[:-8]
    u = np.zeros(n)
    for t in range(n):
        u[t] = e[t] + (u[t - 1] if t >= 1 else 0) + (u[t - 7] if t >= 7 else 0) - (u[t - 8] if t >= 8 else 0)
    x = rng.integers(0, 2, (n, len(beta))).astype(float)
    return u + x @ np.asarray(beta), x


def test_seasonal_naive_forecast_follows_the_recursion(spark, odd_dir):
    got = {(r["level"], r["series_key"], r["h"]): r["forecast"] for r in S.forecast_series(spark, odd_dir).collect()}
    series = S._series(spark, odd_dir, ("family", "store"), ("sales",)).toPandas()
    hist = series[series["date"] < np.datetime64("2017-07-01").astype(object)]
    checked = 0
    for (level, key), g in hist.groupby(["level", "series_key"]):
        u = list(g.sort_values("date")["sales"])
        steps = sorted(h for (lv, k, h) in got if lv == level and k == key)
        if len(u) < 8:
            assert not steps
            continue
        for h in range(1, (max(steps) if steps else 0) + 1):
            u.append(u[-1] + u[-7] - u[-8])
            if h in steps:
                assert got[(level, key, h)] == pytest.approx(u[-1], rel=1e-9, abs=1e-9)
                checked += 1
    assert checked > 0
