"""Declared schemas and readers of the raw tables.

Raw tables are read with explicit schemas so that a day without holidays
or a column full of nulls never changes a type.  NaN doubles are read as
null: NaN compares greater than every number in Spark, so it would fall
into the high oil-price regime.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("onpromotion", T.IntegerType()),
    ]
)

STORES_SCHEMA = T.StructType(
    [
        T.StructField("store_nbr", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
    ]
)

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("transactions", T.IntegerType()),
    ]
)

OIL_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("dcoilwtico", T.DoubleType()),
    ]
)

HOLIDAYS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("type", T.StringType()),
        T.StructField("locale", T.StringType()),
        T.StructField("locale_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("transferred", T.BooleanType()),
    ]
)

LANDING_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("detail_type", T.StringType()),
        T.StructField(
            "detail",
            T.StructType(
                [
                    T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
                    T.StructField(
                        "object",
                        T.StructType(
                            [
                                T.StructField("key", T.StringType()),
                                T.StructField("size", T.LongType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

JOB_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("job_type", T.StringType()),
        T.StructField("complete_timestamp", T.TimestampType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("elapsed_seconds", T.DecimalType(12, 2)),
        T.StructField("biweek", T.StringType()),
        T.StructField("model_s3_path", T.StringType()),
        T.StructField("parameters", T.StringType()),
    ]
)

EVALUATION_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("complete_timestamp", T.TimestampType()),
        T.StructField("model_job_id", T.StringType()),
        T.StructField("biweek", T.StringType()),
        T.StructField("env", T.StringType()),
        T.StructField("results", T.StringType()),
    ]
)

SCHEMAS = {
    "daily_sales": SALES_SCHEMA,
    "stores": STORES_SCHEMA,
    "store_transactions": TRANSACTIONS_SCHEMA,
    "oil_prices": OIL_SCHEMA,
    "holidays_events": HOLIDAYS_SCHEMA,
    "landing_events": LANDING_EVENTS_SCHEMA,
    "job_runs": JOB_RUNS_SCHEMA,
    "evaluation_results": EVALUATION_RESULTS_SCHEMA,
}

# Name of each daily upload (``raw/daily/YYYY/MM/DD/<dataset>.csv``) and the table it feeds.
DAILY_FILE_TABLES = {
    "train": "daily_sales",
    "transactions": "store_transactions",
    "oil": "oil_prices",
    "holidays_events": "holidays_events",
}


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if not isinstance(f.dataType, T.StructType) and df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, conformed to its declared schema.

    The files are listed anew on each call, so rows added since the last one are seen.
    """
    return _conform(spark.read.parquet(f"{data_dir}/{name}.parquet"), SCHEMAS[name])


def spread(table: DataFrame) -> DataFrame:
    """``table`` in a partition per core, for long work on each row; one that has as many is not shuffled."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table.repartition(cores) if table.rdd.getNumPartitions() < cores else table


def read_written(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    """A table that a job may have written at ``path``, on any file system Spark reads; empty if it has not."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five raw tables of the enrichment, keyed by table name."""
    names = ("daily_sales", "store_transactions", "oil_prices", "holidays_events", "stores")
    return {n: read_table(spark, data_dir, n) for n in names}


# Daily files quote a quote by doubling it; blanks and line breaks inside values belong to them.
DAILY_CSV = {"header": True, "escape": '"', "multiLine": True, "mode": "FAILFAST"}


def daily_path(root: str, day: dt.date, dataset: str) -> str:
    """Where a day's upload of one dataset lies under ``root``."""
    return f"{root}/raw/daily/{day:%Y/%m/%d}/{dataset}.csv"


def read_daily_csv(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Read headered daily CSV uploads of one table with its declared schema, and the day of each row's file.

    ``paths`` is the explicit list of day files (raw day folders carry no
    ``key=value`` partitioning, so the list is the partition pruning).
    """
    schema = SCHEMAS[table]
    df = spark.read.schema(schema).options(**DAILY_CSV).csv(paths)
    day = F.regexp_extract("_metadata.file_path", r"/raw/daily/(\d+/\d+/\d+)/", 1)
    return _conform(df.withColumn("file_day", F.to_date(day, "yyyy/MM/dd")), T.StructType([*schema.fields, T.StructField("file_day", T.DateType())]))
