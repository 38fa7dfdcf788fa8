"""Named queries that check the inputs before a bootstrap and the models after late uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgercast.operators import audit as A
from ledgercast.plans.landing import LANDING_MANIFEST_SQL
from ledgercast.sources.tables import read_raw_tables, read_table


def audit_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that the enrichment would multiply, leave without a store, or never match to a place."""
    return A.join_key_findings(read_raw_tables(spark, data_dir))


def stale_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training run: daily files of its periods that landed only after it had begun."""
    return A.stale_models(read_table(spark, data_dir, "job_runs"), read_table(spark, data_dir, "landing_events"))


AUDIT_JOIN_KEYS_SQL = """
WITH places AS (
  SELECT * FROM holidays_events
  WHERE locale = 'Regional' AND locale_name NOT IN (SELECT state FROM stores WHERE state IS NOT NULL)
     OR locale = 'Local' AND locale_name NOT IN (SELECT city FROM stores WHERE city IS NOT NULL)
)
SELECT 'repeated_key' AS issue, 'daily_sales' AS dataset, date, store_nbr, family AS name,
       count(*) AS n_rows, count(DISTINCT (id, sales, onpromotion)) AS n_versions
FROM daily_sales WHERE date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL
GROUP BY date, store_nbr, family HAVING count(*) > 1
UNION ALL
SELECT 'repeated_key', 'store_transactions', date, store_nbr, NULL, count(*), count(DISTINCT row(transactions))
FROM store_transactions WHERE date IS NOT NULL AND store_nbr IS NOT NULL GROUP BY date, store_nbr HAVING count(*) > 1
UNION ALL
SELECT 'repeated_key', 'oil_prices', date, NULL, NULL, count(*), count(DISTINCT row(dcoilwtico))
FROM oil_prices WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1
UNION ALL
SELECT 'unknown_store', 'daily_sales', NULL, store_nbr, NULL, count(*), count(DISTINCT (id, date, family, sales, onpromotion))
FROM daily_sales WHERE store_nbr IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_nbr = daily_sales.store_nbr)
GROUP BY store_nbr
UNION ALL
SELECT 'unmatched_place', 'holidays_events', NULL, NULL, locale_name, count(*),
       count(DISTINCT (date, type, locale, description, transferred))
FROM places GROUP BY locale_name
"""

STALE_MODELS_SQL = f"""
WITH runs AS (
  SELECT DISTINCT job_id, job_type, biweek,
         complete_timestamp - to_microseconds(CAST(elapsed_seconds * 1000000 AS BIGINT)) AS started_at,
         24 * try_cast(split_part(biweek, '-BW-', 1) AS INT) + try_cast(split_part(biweek, '-BW-', 2) AS INT) - 1 AS idx
  FROM job_runs
),
uploads AS (
  SELECT event_time, 24 * year(upload_date) + 2 * (month(upload_date) - 1) + CASE WHEN day(upload_date) <= 15 THEN 0 ELSE 1 END AS idx
  FROM (SELECT DISTINCT event_id, event_time, upload_date, dataset FROM ({LANDING_MANIFEST_SQL}))
  WHERE upload_date >= DATE '2017-07-01' AND dataset IN ('train', 'transactions', 'oil', 'holidays_events')
),
late AS (SELECT job_id, event_time, u.idx FROM runs r JOIN uploads u ON u.idx <= r.idx AND event_time > started_at),
periods AS (
  SELECT job_id, list((idx // 24) || '-BW-' || (idx % 24 + 1) ORDER BY idx) AS late_periods
  FROM (SELECT DISTINCT job_id, idx FROM late) GROUP BY job_id
)
SELECT job_id, job_type, biweek, started_at,
       (SELECT count(*) FROM late l WHERE l.job_id = r.job_id) AS n_late, coalesce(late_periods, []) AS late_periods,
       (SELECT min(event_time) FROM late l WHERE l.job_id = r.job_id) AS first_late_at
FROM runs r LEFT JOIN periods USING (job_id)
"""
