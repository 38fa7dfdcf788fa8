"""Landing events: which daily files arrived, and when each period closed.

A file-created event names an object key.  Daily uploads have keys
``raw/daily/YYYY/MM/DD/<dataset>.csv``; a period is complete once all four
daily datasets have landed for each of its days.  Event order is
``(event_time, event_id)``; an event delivered twice keeps its id and counts
once.  Windows here are partitioned by period, whose size is bounded by
the files of one half-month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.config import CUTOFF_DATE, DAILY_DATASETS
from ledgercast.functions import periods as P
from ledgercast.functions.keys import landing_key_parts


def manifest(events: DataFrame) -> DataFrame:
    """One row per event: its key, upload date and dataset (null for other keys)."""
    key = F.col("detail.object.key")
    parts = landing_key_parts(key)
    return events.select(
        "event_id",
        "event_time",
        key.alias("key"),
        parts["upload_date"].alias("upload_date"),
        parts["dataset"].alias("dataset"),
    )


def unique_events(events: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows with the same ``event_id`` are copies."""
    return events.dropDuplicates(["event_id"])


def with_period(df: DataFrame, date_col: str = "upload_date", cutoff: dt.date = CUTOFF_DATE) -> DataFrame:
    cols = P.period_columns(F.col(date_col), cutoff)
    out = df.select("*", *[c.alias(n) for n, c in cols.items()])
    return out.withColumn("biweek", P.period_label(F.col("year"), F.col("period_num")))


def daily_arrivals(events: DataFrame, cutoff: dt.date = CUTOFF_DATE, datasets=DAILY_DATASETS) -> DataFrame:
    """Unique events of the four daily datasets on live days, with their period."""
    m = manifest(unique_events(events))
    m = m.where(F.col("upload_date").isNotNull() & (F.col("upload_date") >= F.lit(cutoff)))
    m = m.where(F.col("dataset").isin(*datasets))
    return with_period(m, cutoff=cutoff)


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """The first event of every (day, dataset) pair."""
    first = F.min_by(F.struct(*arrivals.columns), F.struct("event_time", "event_id"))
    return arrivals.groupBy("upload_date", "dataset").agg(first.alias("first")).select("first.*")


def period_completeness(events: DataFrame, cutoff: dt.date = CUTOFF_DATE, datasets=DAILY_DATASETS) -> DataFrame:
    """Per live period: pairs present, whether complete, and when it first was."""
    firsts = first_arrivals(daily_arrivals(events, cutoff, datasets))
    need = P.days_in_period(F.col("period_start"), F.col("period_end")) * len(datasets)
    g = firsts.groupBy("biweek", "year", "period_num", "period_start", "period_end").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.max("event_time").alias("_last_first"),
    )
    complete = F.col("n_present") == need
    return g.select(
        "biweek",
        "year",
        "period_num",
        "period_start",
        "period_end",
        "n_present",
        complete.alias("complete"),
        F.when(complete, F.col("_last_first")).alias("completed_at"),
    )


def period_closings(events: DataFrame, cutoff: dt.date = CUTOFF_DATE, datasets=DAILY_DATASETS) -> DataFrame:
    """Per closed period: the event that first made it complete."""
    firsts = first_arrivals(daily_arrivals(events, cutoff, datasets))
    need = P.days_in_period(F.col("period_start"), F.col("period_end")) * len(datasets)
    w = Window.partitionBy("biweek").orderBy("event_time", "event_id")
    ranked = firsts.select("*", F.count(F.lit(1)).over(w).alias("_n"), need.alias("_need"))
    return ranked.where(F.col("_n") == F.col("_need")).select(
        "biweek",
        "period_idx",
        F.col("event_id").alias("closing_event_id"),
        F.col("event_time").alias("closed_at"),
    )


def classify_arrivals(events: DataFrame, cutoff: dt.date = CUTOFF_DATE, datasets=DAILY_DATASETS) -> DataFrame:
    """Label every unique event with what the ingestion gate does with it.

    In order: not a daily upload, before the cutoff, its period still lacks
    a (day, dataset) pair among events so far, its period was already
    enqueued by an earlier event, or enqueued.
    """
    every = with_period(manifest(unique_events(events)), cutoff=cutoff)
    pair = Window.partitionBy("period_idx", "upload_date", "dataset").orderBy("event_time", "event_id")
    running = Window.partitionBy("period_idx").orderBy("event_time", "event_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    need = P.days_in_period(F.col("period_start"), F.col("period_end")) * len(datasets)
    # Only live uploads need the windows; all other events have no period and would share one.
    m = every.where(F.col("period_idx").isNotNull())
    m = m.withColumn("_first", F.when(F.col("dataset").isin(*datasets), F.row_number().over(pair) == 1).otherwise(False))
    m = m.withColumn("_n", F.sum(F.col("_first").cast("int")).over(running))
    m = m.withColumn("_complete", F.col("_n") >= need)
    m = m.withColumn("_k", F.sum(F.col("_complete").cast("int")).over(running))
    outcome = (
        F.when(~F.col("_complete"), "biweek_incomplete").when(F.col("_k") > 1, "already_processed").otherwise("enqueued")
    )
    live = m.select("event_id", "event_time", "key", outcome.alias("outcome"), "biweek")
    early = F.when(F.col("upload_date").isNull(), "not_a_daily_upload").otherwise("before_cutoff")
    rest = every.where(F.col("period_idx").isNull())
    return live.unionByName(
        rest.select("event_id", "event_time", "key", early.alias("outcome"), F.lit(None).cast("string").alias("biweek"))
    )


def ingest_high_water(events: DataFrame, cutoff: dt.date = CUTOFF_DATE, datasets=DAILY_DATASETS) -> DataFrame:
    """The latest landed live day and the day ingestion resumes from."""
    a = daily_arrivals(events, cutoff, datasets)
    last = a.agg(F.max("upload_date").alias("last_landed_date"))
    return last.select(
        "last_landed_date",
        F.coalesce(F.date_add(F.col("last_landed_date"), 1), F.lit(cutoff)).alias("resume_date"),
    )
