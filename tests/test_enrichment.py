"""Enrichment queries against their SQL statements, on clean and odd data."""

from __future__ import annotations

import pytest

from ledgercast.plans import enrichment as Q
from tests.oracle import assert_same

CASES = [
    (Q.enrich_sales, Q.ENRICH_SALES_SQL),
    (Q.family_daily_summary, Q.FAMILY_DAILY_SUMMARY_SQL),
    (Q.join_oil, Q.JOIN_OIL_SQL),
    (Q.backfill, Q.BACKFILL_SQL),
    (Q.join_stores, Q.JOIN_STORES_SQL),
    (Q.join_holidays, Q.JOIN_HOLIDAYS_SQL),
    (Q.conditional_median, Q.CONDITIONAL_MEDIAN_SQL),
    (Q.impute_promotion, Q.IMPUTE_PROMOTION_SQL),
    (Q.impute_transactions, Q.IMPUTE_TRANSACTIONS_SQL),
    (Q.oil_regimes, Q.OIL_REGIMES_SQL),
    (Q.transferred_holiday, Q.TRANSFERRED_HOLIDAY_SQL),
    (Q.holiday_scope_flags, Q.HOLIDAY_SCOPE_FLAGS_SQL),
    (Q.mask_holiday_type, Q.MASK_HOLIDAY_TYPE_SQL),
    (Q.one_hot_fixed, Q.ONE_HOT_FIXED_SQL),
    (Q.store_holiday_calendar, Q.STORE_HOLIDAY_CALENDAR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("query,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_matches_sql_on_small(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), sql, sf_small)
