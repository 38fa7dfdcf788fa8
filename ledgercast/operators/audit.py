"""Findings about the inputs: keys that joins would multiply or miss, and models trained before their data was whole."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.config import CUTOFF_DATE
from ledgercast.functions import periods as P
from ledgercast.operators import landing as L
from ledgercast.operators.registry import first_live_idx

# Key of each dated table, as the enrichment joins it: column, and the finding's column it is listed under.
JOIN_KEYS = {
    "daily_sales": {"date": "date", "store_nbr": "store_nbr", "family": "name"},
    "store_transactions": {"date": "date", "store_nbr": "store_nbr"},
    "oil_prices": {"date": "date"},
}
FINDING_TYPES = {"date": "date", "store_nbr": "bigint", "name": "string"}


def _findings(rows: DataFrame, issue: str, dataset: str, key: dict[str, str]) -> DataFrame:
    """Per key: its rows and the different rows among them. Copies of a row are counted before they are shuffled."""
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    found = copies.groupBy(*key).agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    of = {listed: column for column, listed in key.items()}
    return found.select(
        F.lit(issue).alias("issue"),
        F.lit(dataset).alias("dataset"),
        *[(F.col(of[c]) if c in of else F.lit(None)).cast(t).alias(c) for c, t in FINDING_TYPES.items()],
        "n_rows",
        "n_versions",
    )


def repeated_keys(rows: DataFrame, dataset: str) -> DataFrame:
    """Keys of a dated table with several rows; keys with a null match nothing and don't count."""
    key = JOIN_KEYS[dataset]
    return _findings(rows.dropna(subset=list(key)), "repeated_key", dataset, key).where(F.col("n_rows") > 1)


def unknown_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Store numbers with sales but without a row in ``stores``."""
    rows = sales.where(F.col("store_nbr").isNotNull()).join(stores, "store_nbr", "left_anti")
    return _findings(rows, "unknown_store", "daily_sales", {"store_nbr": "store_nbr"})


def unmatched_places(holidays: DataFrame, stores: DataFrame) -> DataFrame:
    """Places of regional and local holidays that are no store's state or city, letter for letter."""
    missing = None
    for locale, column in (("Regional", "state"), ("Local", "city")):
        rows = holidays.where((F.col("locale") == locale) & F.col("locale_name").isNotNull())
        rows = rows.join(stores.select(F.col(column).alias("locale_name")), "locale_name", "left_anti").select(*holidays.columns)
        missing = rows if missing is None else missing.unionByName(rows)
    return _findings(missing, "unmatched_place", "holidays_events", {"locale_name": "name"})


def join_key_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """Everything in the raw tables that the enrichment would silently multiply or leave unmatched."""
    out = unknown_stores(tables["daily_sales"], tables["stores"]).unionByName(unmatched_places(tables["holidays_events"], tables["stores"]))
    for dataset in JOIN_KEYS:
        out = out.unionByName(repeated_keys(tables[dataset], dataset))
    return out


def stale_models(job_runs: DataFrame, events: DataFrame, cutoff: dt.date = CUTOFF_DATE, run_keys: Sequence[str] = ("job_id", "job_type", "biweek")) -> DataFrame:
    """Per training run: the uploads for its periods that landed after it had begun.

    A run stands for every live period up to its own, so each run meets the
    uploads of those periods in an equality join on the period.
    """
    started = F.timestamp_micros(F.unix_micros("complete_timestamp") - (F.col("elapsed_seconds") * 1_000_000).cast("long"))
    runs = job_runs.dropDuplicates(["job_id"]).select(*run_keys, started.alias("started_at"))
    first, last = F.lit(first_live_idx(cutoff)), P.label_idx(F.col("biweek"))
    trained = runs.select("job_id", "started_at", F.explode(F.when(last >= first, F.sequence(first, last))).alias("period_idx"))
    uploads = L.daily_arrivals(events, cutoff).select("period_idx", "event_time")
    late = trained.join(uploads, "period_idx").where(F.col("event_time") > F.col("started_at"))
    per_run = late.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_late"),
        F.array_sort(F.collect_set("period_idx")).alias("periods"),
        F.min("event_time").alias("first_late_at"),
    )
    return runs.join(per_run, "job_id", "left").select(
        *run_keys,
        "started_at",
        F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
        F.coalesce(F.transform("periods", P.idx_label), F.array().cast("array<string>")).alias("late_periods"),
        "first_late_at",
    )
