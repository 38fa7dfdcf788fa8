"""Near-duplicates by SimHash fingerprints within a few bits of each other.

Candidates come from deletion variants. With at most ``max_bits`` differing
bits, a fingerprint is cut into ``max_bits // 2 + 1`` segments; were each to
differ by two bits or more, the total would exceed ``max_bits``, so one segment
differs by at most one. Every segment is indexed once for each of its bits, with
that bit blanked. Two fingerprints within the distance then share a variant and
meet in an equality join, which checks the distance in full.

Dense groups are merged before that join: fingerprints that share a segment
are linked to their neighbours in sorted order, and variants whose members are
all in one group already need no comparison. So the join does not spell out
the pairs within a group of copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgercast.llm.columns import free_name, materialise, text_or_empty

SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit integer: majority vote of the bits of its shingles' XXH64."""
    words = (text or "").encode().lower().split()  # ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return of(text)


def segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    n = max_bits // 2 + 1
    edges = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _mask(first: int, width: int) -> int:
    """The bits of a segment as a signed 64-bit integer."""
    value = ((1 << width) - 1) << first
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _variants(print_: Column, cuts: list[tuple[int, int]]) -> Column:
    """(blanked bit, rest of its segment) for each of the 64 bits."""
    out = []
    for first, width in cuts:
        for bit in range(first, first + width):
            keep = _mask(first, width) & ~_mask(bit, 1)
            out.append(F.struct(F.lit(bit).alias("bit"), print_.bitwiseAND(F.lit(keep).cast("long")).alias("rest")))
    return F.array(*out)


def _meeting_bit(difference: Column, cuts: list[tuple[int, int]]) -> Column:
    """The one variant under which a pair is reported: of the first segment that differs by at most one bit,
    the differing bit, or the segment's first bit if it is equal."""
    found = F.lit(None).cast("int")
    for first, width in reversed(cuts):
        part = difference.bitwiseAND(F.lit(_mask(first, width)).cast("long"))
        # a single set bit's position is the number of bits below it
        place = F.when(part == 0, first).when(part < 0, BITS - 1).otherwise(F.bit_count(part - 1))
        found = F.when(F.bit_count(part) <= 1, place.cast("int")).otherwise(found)
    return found


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (node, root) for each node that has a smaller one in reach.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to the smallest one, then its smaller ones. The rounds grow with
    the logarithm of a component's length, and no step gathers a node's
    neighbours in one place.
    """
    edges = materialise(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("at"), F.least("a", "low").alias("low"))
        large = both.join(least, F.col("a") == F.col("at")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("at"), "low")
        small = large.join(least, F.col("a") == F.col("at")).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialise(small.union(least.select("at", "low").toDF("a", "b")).distinct())


def _relabel(rows: DataFrame, label: str, links: DataFrame) -> DataFrame:
    """``rows`` with ``label`` replaced by the smallest label that ``links`` lead to."""
    roots = components(links)
    joined = rows.join(roots, F.col(label) == F.col("node"), "left")
    return joined.withColumn(label, F.coalesce("root", label)).select(*rows.columns)


def group_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, label) for the distinct ``prints.fingerprint``; equal labels mean linked within ``max_bits`` bits."""
    cuts = segments(max_bits)
    rows = prints.select("fingerprint", F.col("fingerprint").alias("label"))

    shared = F.array(*[F.struct(F.lit(a).alias("bit"), F.col("fingerprint").bitwiseAND(F.lit(_mask(a, w)).cast("long")).alias("rest")) for a, w in cuts])
    by_segment = Window.partitionBy("k.bit", "k.rest").orderBy("fingerprint")
    near = rows.select("fingerprint", F.explode(shared).alias("k")).withColumn("other", F.lag("fingerprint").over(by_segment))
    near = near.where(distance(F.col("fingerprint"), F.col("other")) <= max_bits)
    rows = materialise(_relabel(rows, "label", near.select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))))

    variants = rows.select("fingerprint", "label", F.explode(_variants(F.col("fingerprint"), cuts)).alias("k")).select("fingerprint", "label", "k.*")
    by_variant = Window.partitionBy("bit", "rest")
    open_ = variants.withColumn("low", F.min("label").over(by_variant)).withColumn("high", F.max("label").over(by_variant))
    open_ = materialise(open_.where("low != high").select("bit", "rest", "fingerprint", "label"))
    a, b = open_.alias("a"), open_.alias("b")
    difference = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    met = (
        (F.col("a.bit") == F.col("b.bit"))
        & (F.col("a.rest") == F.col("b.rest"))
        & (F.col("a.label") < F.col("b.label"))
        & (F.bit_count(difference) <= max_bits)
        & (_meeting_bit(difference, cuts) == F.col("a.bit"))
    )
    links = a.join(b, met).select(F.col("a.label").alias("a"), F.col("b.label").alias("b"))
    return _relabel(rows, "label", links)


def _row_hash(id_: Column, text: Column) -> Column:
    return F.xxhash64(id_, text_or_empty(text))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """(id, row_hash, fingerprint, label, component_id) per row; equal labels mean one group."""
    read = docs.select(
        F.col(id_col).alias("id"),
        _row_hash(F.col(id_col), F.col(text_col)).alias("row_hash"),
        fingerprints(F.col(text_col), shingle_words).alias("fingerprint"),
    )
    rows = materialise(read)
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    labels = materialise(group_fingerprints(prints, max_bits).join(prints, "fingerprint"))
    firsts = labels.groupBy("label").agg(F.min("first_id").alias("component_id"))
    known = labels.join(firsts, "label").select("fingerprint", "label", "component_id")
    return rows.join(known, "fingerprint", "left")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``fingerprint`` and ``component_id``, the smallest id it is linked to.

    Fingerprints link at ``max_bits`` or fewer differing bits; links chain. Null
    and empty texts have fingerprint zero and are linked like any other.
    Repeated rows stay repeated. A component's id is null only if all its ids
    are. Other columns of ``docs`` are not read.
    """
    return _grouped(docs, shingle_words, max_bits, id_col, text_col).select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with the columns of ``docs``.

    The row with the smallest id stays; between rows of one id a hash of the
    text decides, and of rows equal in both one stays. Null ids come last.
    """
    order = F.struct(F.col("id").isNull().alias("no_id"), F.col("id").alias("id"), F.col("row_hash").alias("row_hash"))
    first = _grouped(docs, shingle_words, max_bits, id_col, text_col).groupBy("label").agg(F.min(order).alias("first"))
    key = lambda id_: F.coalesce(id_.cast("string"), F.lit(""))
    kept = materialise(first.select(key(F.col("first.id")).alias("kept_id"), F.col("first.row_hash").alias("kept_hash")))
    row, own_id, own_hash = (free_name(docs, name) for name in ("kept_row", "row_id", "row_hash"))
    rows = docs.select(
        F.struct(*docs.columns).alias(row),
        key(F.col(id_col)).alias(own_id),
        _row_hash(F.col(id_col), F.col(text_col)).alias(own_hash),
    )
    rows = rows.join(kept, (F.col(own_id) == F.col("kept_id")) & (F.col(own_hash) == F.col("kept_hash")), "left_semi")
    return rows.dropDuplicates([own_id, own_hash]).select(f"{row}.*")
