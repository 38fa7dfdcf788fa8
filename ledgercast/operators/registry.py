"""The run log, the evaluation log and what they say about models and periods.

Both logs are append-only tables: a retried job adds a row, and a row
written twice is a copy of the same ``job_id``.  "Current" always means the
latest ``complete_timestamp``, ties to the greater ``job_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.config import CUTOFF_DATE
from ledgercast.functions import periods as P

TRAINING_STAGES = ("sarimax_training", "xgbsr_training")
HISTORICAL = "historical"


def _latest(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    order = F.struct("complete_timestamp", "job_id")
    return df.groupBy(*keys).agg(
        *[F.max_by(F.col(c), order).alias(c) for c in value_cols]
    )


def current_model(job_runs: DataFrame) -> DataFrame:
    """Per job type, the most recently completed run."""
    runs = job_runs.dropDuplicates(["job_id"])
    latest = _latest(runs, ["job_type"], ["job_id", "biweek", "model_s3_path", "complete_timestamp"])
    return latest.select(
        "job_type", F.col("job_id").alias("model_job_id"), "biweek", "model_s3_path", "complete_timestamp"
    )


def source_label(idx, first_idx: int) -> F.Column:
    """Label of the models a period is scored with: the previous period's, or history's for the first."""
    return F.when(idx == F.lit(first_idx), F.lit(HISTORICAL)).otherwise(P.idx_label(idx - 1))


def first_live_idx(cutoff: dt.date = CUTOFF_DATE) -> int:
    num = 2 * (cutoff.month - 1) + (1 if cutoff.day <= 15 else 2)
    return 24 * cutoff.year + num - 1


def previous_model(targets: DataFrame, job_runs: DataFrame, cutoff: dt.date = CUTOFF_DATE) -> DataFrame:
    """For each target period (``period_idx``) and job type, the run it is scored with."""
    runs = job_runs.dropDuplicates(["job_id"])
    latest = _latest(runs, ["biweek", "job_type"], ["job_id", "model_s3_path"]).withColumnRenamed(
        "biweek", "source_biweek"
    )
    job_types = runs.agg(F.array_sort(F.collect_set("job_type")).alias("t")).scalar()
    t = targets.select("period_idx").distinct().select(
        P.idx_label(F.col("period_idx")).alias("biweek"),
        source_label(F.col("period_idx"), first_live_idx(cutoff)).alias("source_biweek"),
        F.explode(job_types).alias("job_type"),
    )
    return t.join(F.broadcast(latest), ["source_biweek", "job_type"], "left").select(
        "biweek", "job_type", "source_biweek", F.col("job_id").alias("model_job_id"), "model_s3_path"
    )


def pending_periods(complete: DataFrame, job_runs: DataFrame, stages=TRAINING_STAGES) -> DataFrame:
    """Per complete period and training stage: ``done``, ``ready`` or ``blocked``.

    The run log is reduced to one row per period with a done flag per
    stage, so retried or repeated runs count once; each stage's upstream is
    the stage before it, and the first stage's is the period being complete.
    """
    flags = job_runs.groupBy("biweek").agg(
        *[F.max(F.col("job_type") == s).alias(f"_d{i}") for i, s in enumerate(stages)]
    )
    rows = complete.select("biweek", "year", "period_num").join(F.broadcast(flags), "biweek", "left")
    done = [F.coalesce(F.col(f"_d{i}"), F.lit(False)) for i in range(len(stages))]
    entries = []
    for i, stage in enumerate(stages):
        upstream = F.lit(True) if i == 0 else done[i - 1]
        status = F.when(done[i], "done").when(upstream, "ready").otherwise("blocked")
        entries.append(F.struct(F.lit(stage).alias("stage"), status.alias("status")))
    return rows.select("biweek", "year", "period_num", F.explode(F.array(*entries)).alias("_s")).select(
        "biweek", "year", "period_num", "_s.stage", "_s.status"
    )


def _number(value: Column) -> Column:
    """A JSON number as a double; null for text, even if it reads like a number."""
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(value, "$", "double"))


def evaluation_metrics(evaluations: DataFrame) -> DataFrame:
    """The evaluation log as one row per evaluation, series and metric."""
    base = ["job_id", "job_type", "complete_timestamp", "model_job_id", "biweek", "env"]
    per_series = F.from_json(
        F.col("results"), "struct<family: map<string,variant>, store: map<string,variant>>"
    )
    s = evaluations.where(F.col("job_type") == "eval-sarimax").select(*base, per_series.alias("_r"))
    levels = F.array(
        F.struct(F.lit("family").alias("level"), F.col("_r.family").alias("m")),
        F.struct(F.lit("store").alias("level"), F.col("_r.store").alias("m")),
    )
    s = s.select(*base, F.explode(levels).alias("_l")).select(
        *base, F.col("_l.level").alias("level"), F.explode(F.col("_l.m")).alias("series_key", "_v")
    )
    s = s.select(*base, "level", "series_key", F.lit("rmse").alias("metric"), _number(F.col("_v")).alias("value"))
    e = evaluations.where(F.col("job_type") == "eval-xgboost").select(
        *base,
        F.lit("ensemble").alias("level"),
        F.lit("all").alias("series_key"),
        F.lit("rmsle").alias("metric"),
        _number(F.from_json("results", "struct<rmsle: variant>")["rmsle"]).alias("value"),
    )
    return s.unionByName(e).where(F.col("value").isNotNull())


def metric_rollup(evaluations: DataFrame, minutes: int = 5) -> DataFrame:
    """Ensemble error per environment in epoch-aligned windows: maximum and latest value."""
    pts = evaluation_metrics(evaluations).where(F.col("level") == "ensemble")
    w = F.window("complete_timestamp", f"{minutes} minutes")
    return (
        pts.groupBy("env", w.alias("w"))
        .agg(
            F.max("value").alias("max_rmsle"),
            F.max_by("value", F.struct("complete_timestamp", "job_id")).alias("latest_rmsle"),
            F.count(F.lit(1)).alias("n_points"),
        )
        .select(
            "env",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "max_rmsle",
            "latest_rmsle",
            "n_points",
        )
    )
