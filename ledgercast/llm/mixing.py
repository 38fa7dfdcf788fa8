"""Mixing sources to target weights by repeating documents at a rate.

Words are counted per source and give each source a target. A document is taken
as often as the whole part of its source's rate (target over size) says, and
once more with a probability equal to the rest, decided by a seeded hash of its
id and text. So runs agree, and no document waits for another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.llm.columns import WORD, free_name, join_counted, materialise, text_or_empty

SEED = 17
MAX_REPEATS = 3


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """(source, size, weight): ``weights`` in turn for the sources by code point, null last. One row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1))


def targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, size, target) from (source, size, weight): shares of all sizes by weight, at most ``max_repeats`` sizes.

    What a full source can't take is shared among the others by weight. Sources
    fill up in the order of their limit per weight; the level of the others is
    what is left over the weight that is left, at the first source above it.
    """
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_first())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("size") * F.lit(float(max_repeats))
    rows = sources.withColumn("limit", limit).withColumn("full_at", F.col("limit") / F.col("weight"))
    left = F.sum("size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level_here", left / weight)
    level = F.min(F.when(F.col("level_here") <= F.col("full_at"), F.struct("full_at", "level_here"))).over(every)
    return rows.withColumn("level", level["level_here"]).select("source", "size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))


def copies(rate: Column, key: Column, seed: int = SEED) -> Column:
    """How often a document is taken: the whole part of ``rate``, and one more with the rest as its probability."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def source_table(sized: DataFrame, weights=cycled_weights, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows (of, size), one for each source."""
    sources = sized.groupBy(F.col("of").alias("source")).agg(F.sum("size").alias("size"))
    return materialise(targets(weights(sources), max_repeats).join(sources.toDF("same", "source_size"), F.col("source").eqNullSafe(F.col("same"))).drop("same", "size"))


def _rate() -> Column:
    return F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)


def _sized(id_col: str, source_col: str, text_col: str) -> list[Column]:
    text = text_or_empty(F.col(text_col))
    return [
        F.col(source_col).alias("of"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col), text).alias("row_hash"),
    ]


def mixture(docs: DataFrame, weights=cycled_weights, max_repeats: int = MAX_REPEATS, seed: int = SEED, id_col="doc_id", text_col="text", source_col="source") -> DataFrame:
    """Per row of ``docs``: id, ``size`` in words, ``source_size``, ``target`` of its source and ``copies`` to take.

    ``weights`` turns a table (source, size) into (source, size, weight). Null
    sources are one source. A null text has size 0; a source without any words
    has target 0. Rows equal in id and text are taken equally often. Other
    columns are not read.
    """
    sized = materialise(docs.select(F.col(id_col).alias("id"), *_sized(id_col, source_col, text_col)))
    rows = join_counted(sized, source_table(sized, weights, max_repeats), F.col("of").eqNullSafe(F.col("source")))
    return rows.select(F.col("id").alias(id_col), "size", "source_size", "target", copies(_rate(), F.col("row_hash"), seed).alias("copies"))


def mix(docs: DataFrame, weights=cycled_weights, max_repeats: int = MAX_REPEATS, seed: int = SEED, id_col="doc_id", text_col="text", source_col="source") -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``mixture`` takes it, with the columns of ``docs``."""
    table = source_table(docs.select(*_sized(id_col, source_col, text_col)), weights, max_repeats)
    row, of, key = (free_name(docs, name) for name in ("mixed_row", "mixed_source", "mixed_hash"))
    rows = docs.select(F.struct(*docs.columns).alias(row), F.col(source_col).alias(of), F.xxhash64(F.col(id_col), text_or_empty(F.col(text_col))).alias(key))
    taken = join_counted(rows, table, F.col(of).eqNullSafe(F.col("source")))
    return taken.select(row, F.explode(F.array_repeat(F.lit(0), copies(_rate(), F.col(key), seed)))).select(f"{row}.*")
