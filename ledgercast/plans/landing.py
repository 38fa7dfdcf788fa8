"""Named queries over the landing events, the run log and the evaluation log.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
``*_SQL`` constants state the same results in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions import periods as P
from ledgercast.operators import landing as L
from ledgercast.operators import registry as R
from ledgercast.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_events")


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file event with its key, the day it uploads and the dataset (null for other keys)."""
    return L.manifest(_events(spark, data_dir))


def period_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live period with landed files: pairs present, complete, and when it first was."""
    return L.period_completeness(_events(spark, data_dir))


def ingest_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed live day and the day ingestion resumes from."""
    return L.ingest_high_water(_events(spark, data_dir))


def classify_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unique file event labelled with what the ingestion gate does with it."""
    return L.classify_arrivals(_events(spark, data_dir))


def pending_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete period and training stage: done, ready or blocked."""
    complete = period_completeness(spark, data_dir).where(F.col("complete"))
    return R.pending_periods(complete, read_table(spark, data_dir, "job_runs"))


def previous_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live sales period and job type: the models it is scored with."""
    sales = read_table(spark, data_dir, "daily_sales")
    targets = sales.select(P.period_idx(F.col("date")).alias("period_idx")).where(F.col("period_idx").isNotNull())
    return R.previous_model(targets, read_table(spark, data_dir, "job_runs"))


def current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training job type: its most recently completed run."""
    return R.current_model(read_table(spark, data_dir, "job_runs"))


def evaluation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation log flattened to one value per evaluation, series and metric."""
    return R.evaluation_metrics(read_table(spark, data_dir, "evaluation_results"))


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble error per environment and five-minute window: maximum and latest."""
    return R.metric_rollup(read_table(spark, data_dir, "evaluation_results"))


# ---------------------------------------------------------------- SQL statements of the same results


def period_sql(date: str) -> dict[str, str]:
    """SQL expressions of the period columns of a date column (null before the cutoff)."""
    live = f"{date} >= DATE '2017-07-01'"
    num = f"(2 * (month({date}) - 1) + CASE WHEN day({date}) <= 15 THEN 1 ELSE 2 END)"
    start = f"CASE WHEN day({date}) <= 15 THEN date_trunc('month', {date})::DATE ELSE date_trunc('month', {date})::DATE + 15 END"
    end = f"CASE WHEN day({date}) <= 15 THEN date_trunc('month', {date})::DATE + 14 ELSE last_day({date}) END"
    return {
        "year": f"CASE WHEN {live} THEN year({date}) END::INTEGER",
        "period_num": f"CASE WHEN {live} THEN {num} END::INTEGER",
        "period_start": f"CASE WHEN {live} THEN {start} END",
        "period_end": f"CASE WHEN {live} THEN {end} END",
        "period_idx": f"CASE WHEN {live} THEN 24 * year({date}) + {num} - 1 END::INTEGER",
        "biweek": f"CASE WHEN {live} THEN year({date}) || '-BW-' || {num} END",
    }


def _period_select(date: str) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in period_sql(date).items())


def idx_label_sql(idx: str) -> str:
    return f"(({idx}) // 24) || '-BW-' || ((({idx}) % 24) + 1)"


LANDING_MANIFEST_SQL = """
WITH k AS (
  SELECT event_id, event_time, detail.object.key AS key, string_split(detail.object.key, '/') AS p
  FROM landing_events
),
d AS (
  SELECT event_id, event_time, key, p,
         CASE WHEN len(p) >= 6 AND p[1] = 'raw' AND p[2] = 'daily'
                   AND regexp_full_match(p[3], '0*[0-9]{1,4}') AND regexp_full_match(p[4], '0*[0-9]{1,2}')
                   AND regexp_full_match(p[5], '0*[0-9]{1,2}')
              THEN try_cast(lpad(ltrim(p[3], '0'), 4, '0') || '-' || lpad(ltrim(p[4], '0'), 2, '0') || '-'
                            || lpad(ltrim(p[5], '0'), 2, '0') AS DATE) END
           AS upload_date
  FROM k
)
SELECT event_id, event_time, key, upload_date,
       CASE WHEN upload_date IS NOT NULL THEN regexp_replace(p[6], '[.]csv$', '') END AS dataset
FROM d
"""

_ARRIVALS = f"""
  SELECT *, {_period_select('upload_date')}
  FROM (SELECT DISTINCT event_id, event_time, key, upload_date, dataset FROM ({LANDING_MANIFEST_SQL}))
"""

_DAILY = "dataset IN ('holidays_events', 'oil', 'train', 'transactions')"

PERIOD_COMPLETENESS_SQL = f"""
WITH a AS (SELECT * FROM ({_ARRIVALS}) WHERE upload_date >= DATE '2017-07-01' AND {_DAILY}),
f AS (
  SELECT biweek, year, period_num, period_start, period_end, upload_date, dataset, min(event_time) AS first_time
  FROM a GROUP BY ALL
)
SELECT biweek, year, period_num, period_start, period_end, count(*) AS n_present,
       count(*) = 4 * (period_end - period_start + 1) AS complete,
       CASE WHEN count(*) = 4 * (period_end - period_start + 1) THEN max(first_time) END AS completed_at
FROM f GROUP BY biweek, year, period_num, period_start, period_end
"""

INGEST_HIGH_WATER_SQL = f"""
SELECT max(upload_date) AS last_landed_date, coalesce(max(upload_date) + 1, DATE '2017-07-01') AS resume_date
FROM ({LANDING_MANIFEST_SQL}) WHERE upload_date >= DATE '2017-07-01' AND {_DAILY}
"""

CLASSIFY_ARRIVALS_SQL = f"""
WITH a AS (SELECT * FROM ({_ARRIVALS})),
f AS (
  SELECT *,
         CASE WHEN period_idx IS NOT NULL AND {_DAILY}
                   AND row_number() OVER (PARTITION BY upload_date, dataset ORDER BY event_time, event_id) = 1
              THEN 1 ELSE 0 END AS first_pair
  FROM a
),
c AS (
  SELECT *, sum(first_pair) OVER (PARTITION BY period_idx ORDER BY event_time, event_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              >= 4 * (period_end - period_start + 1) AS complete
  FROM f
),
k AS (
  SELECT *, sum(complete::INTEGER) OVER (PARTITION BY period_idx ORDER BY event_time, event_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_complete
  FROM c
)
SELECT event_id, event_time, key,
       CASE WHEN upload_date IS NULL THEN 'not_a_daily_upload'
            WHEN upload_date < DATE '2017-07-01' THEN 'before_cutoff'
            WHEN NOT complete THEN 'biweek_incomplete'
            WHEN n_complete > 1 THEN 'already_processed'
            ELSE 'enqueued' END AS outcome,
       biweek
FROM k
"""

PENDING_PERIODS_SQL = f"""
WITH c AS (SELECT biweek, year, period_num FROM ({PERIOD_COMPLETENESS_SQL}) WHERE complete),
d AS (
  SELECT biweek, bool_or(job_type = 'sarimax_training') AS d0, bool_or(job_type = 'xgbsr_training') AS d1
  FROM job_runs GROUP BY biweek
),
j AS (SELECT c.*, coalesce(d.d0, false) AS d0, coalesce(d.d1, false) AS d1 FROM c LEFT JOIN d USING (biweek))
SELECT biweek, year, period_num, 'sarimax_training' AS stage, CASE WHEN d0 THEN 'done' ELSE 'ready' END AS status FROM j
UNION ALL
SELECT biweek, year, period_num, 'xgbsr_training',
       CASE WHEN d1 THEN 'done' WHEN d0 THEN 'ready' ELSE 'blocked' END FROM j
"""

_LATEST_RUNS = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY complete_timestamp DESC, job_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM job_runs)
  ) WHERE rn = 1
"""

PREVIOUS_MODEL_SQL = f"""
WITH t AS (
  SELECT DISTINCT {period_sql('date')['period_idx']} AS idx FROM daily_sales WHERE date >= DATE '2017-07-01'
),
tl AS (
  SELECT {idx_label_sql('idx')} AS biweek,
         CASE WHEN idx = 24 * 2017 + 12 THEN 'historical' ELSE {idx_label_sql('idx - 1')} END AS source_biweek
  FROM t
),
jt AS (SELECT DISTINCT job_type FROM job_runs),
best AS ({_LATEST_RUNS.format(keys='biweek, job_type')})
SELECT tl.biweek, jt.job_type, tl.source_biweek, b.job_id AS model_job_id, b.model_s3_path
FROM tl CROSS JOIN jt LEFT JOIN best b ON b.biweek = tl.source_biweek AND b.job_type = jt.job_type
"""

CURRENT_MODEL_SQL = f"""
SELECT job_type, job_id AS model_job_id, biweek, model_s3_path, complete_timestamp
FROM ({_LATEST_RUNS.format(keys='job_type')})
"""

EVALUATION_LOG_SQL = """
WITH s AS (
  SELECT e.job_id, e.job_type, e.complete_timestamp, e.model_job_id, e.biweek, e.env, l.level, j.key AS series_key,
         j.value AS v
  FROM evaluation_results e,
       (SELECT 'family' AS level UNION ALL SELECT 'store') l,
       json_each(e.results -> l.level) j
  WHERE e.job_type = 'eval-sarimax'
)
SELECT job_id, job_type, complete_timestamp, model_job_id, biweek, env, level, series_key, 'rmse' AS metric,
       v::DOUBLE AS value
FROM s WHERE json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
UNION ALL
SELECT job_id, job_type, complete_timestamp, model_job_id, biweek, env, 'ensemble', 'all', 'rmsle',
       (results ->> 'rmsle')::DOUBLE
FROM evaluation_results
WHERE job_type = 'eval-xgboost' AND json_type(results -> 'rmsle') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
"""

METRIC_ROLLUP_SQL = """
WITH p AS (
  SELECT env, complete_timestamp AS ts, job_id, (results ->> 'rmsle')::DOUBLE AS v,
         to_timestamp(floor(epoch(complete_timestamp) / 300) * 300) AS window_start
  FROM evaluation_results
  WHERE job_type = 'eval-xgboost' AND json_type(results -> 'rmsle') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
),
r AS (SELECT *, row_number() OVER (PARTITION BY env, window_start ORDER BY ts DESC, job_id DESC) AS rn FROM p)
SELECT env, window_start, window_start + INTERVAL 5 MINUTE AS window_end, max(v) AS max_rmsle,
       max(v) FILTER (WHERE rn = 1) AS latest_rmsle, count(*) AS n_points
FROM r GROUP BY env, window_start
"""
