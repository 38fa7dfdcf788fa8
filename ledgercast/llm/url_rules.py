"""URL filter by rules for hosts and path prefixes, for lists of any length.

A rule fits its host and all subdomains, for paths that start with its path. A
URL is expanded into the host-suffix and path-prefix expressions that a rule
could have; these meet the rules in an equality join on the first bytes of their
digests, and the full digests confirm a match. The longest matching rule decides.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.columns import join_counted, materialise

PREFIX_DIGITS = 8  # hexadecimal digits of a digest that the join compares
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question or number sign, lower-cased in A-Z; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question or number sign; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Host suffixes of so many labels with path prefixes of so many characters, as the rules have them."""
    wanted = F.from_json(F.lit(json.dumps([{"labels": n, "chars": chars} for n, chars in shapes])), "array<struct<labels:int,chars:int>>")
    fits = lambda shape: (F.size(F.split(host, r"\.", -1)) >= shape["labels"]) & (F.length(path) >= shape["chars"])
    suffix = lambda shape: F.call_function("substring_index", host, F.lit("."), -shape["labels"])
    return F.transform(F.filter(wanted, fits), lambda shape: F.concat(suffix(shape), F.substring(path, F.lit(1), shape["chars"])))


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Per row of ``pages``: id, ``host``, ``path``, ``rule`` (host and path of the rule that decides, or null) and ``verdict``.

    ``rules`` has verdict, host (lower case) and path, which is empty or starts
    with a slash. The longest rule wins; of the same rule with both verdicts,
    ``block``. Without a rule the verdict is ``otherwise``. A null URL or one
    without ``://`` has an empty host and path, which no rule fits. Each
    different URL is judged once, and repeated rows stay repeated.
    """
    wanted = rules.where("host <> ''").select("verdict", F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"), F.size(F.split("host", r"\.", -1)).alias("labels"), F.length(F.coalesce("path", F.lit(""))).alias("chars"))
    wanted = materialise(wanted.withColumn("digest", F.sha2("rule", 256)).withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)))
    shapes = [tuple(row) for row in wanted.select("labels", "chars").distinct().collect()]
    rows = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    different = rows.where("host <> ''").select("host", "path").distinct()
    spread = different.select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), shapes)).alias("expression"))
    spread = spread.withColumn("full", F.sha2("expression", 256)).withColumn("short", F.substring("full", 1, PREFIX_DIGITS))
    met = join_counted(spread, wanted, (F.col("short") == F.col("prefix")) & (F.col("full") == F.col("digest")), "inner")
    rank = F.struct(F.length("rule").alias("length"), (F.col("verdict") == "block").alias("blocks"))
    best = met.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    judged = rows.join(best, ["host", "path"], "left")
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
