"""Spark session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC wall clock, adaptive execution with skew
# handling, and Arrow for the grouped pandas kernels.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgercast", **conf) -> SparkSession:
    """Return a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for checkpoints and stage tables.

    A local session without the setting gets a folder of its own; a
    cluster session must name one, since a machine-local folder would not
    survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        path = tempfile.mkdtemp(prefix="ledgercast-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path


def checkpoint_folder_set(spark: SparkSession) -> None:
    """Let checkpoints go to the shared folder, unless the session already has a folder for them."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(checkpoint_root(spark), "rdd"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder and return it.

    Used after expensive, non-deterministic-to-recompute steps (such as the
    per-series fits) so later stages and retried tasks read the saved rows.
    """
    checkpoint_folder_set(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a Parquet table at ``path``, in place of an earlier one, and read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table of its own in the shared folder and read back.

    For wide tables in place of :func:`cut_lineage`: it takes less room than a
    checkpoint of whole rows, and later stages read only the columns they use.
    """
    return stored(df, os.path.join(checkpoint_root(df.sparkSession), f"rows-{uuid4().hex}"))
