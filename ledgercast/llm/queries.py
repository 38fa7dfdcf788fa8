"""The corpus operators applied to a folder of tables: each query takes (spark, data_dir) and returns its whole result."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgercast.llm import byte_bpe, digests, language, mixing, packing, personal_data, quality_model, quality_rules, secret_scan, simhash, source_divergence, url_rules
from ledgercast.llm.columns import sha256_hex, text_or_empty

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Which hosts and paths the page filter lets in and keeps out.
PAGE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
GOOD_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _split_of(id_: Column, parts: int) -> Column:
    """A part (0 to ``parts`` - 1) for each id, the same in every run."""
    return F.crc32(F.coalesce(id_.cast("string"), F.lit("")).cast("binary")) % parts


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of the pattern matches, and all spans."""
    found = personal_data.find(_table(spark, data_dir, "documents"))
    counts = [personal_data.count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in personal_data.PATTERNS]
    return found.select(
        "doc_id",
        *counts,
        sha256_hex(personal_data.as_text(F.col("base"))).alias("base_sha256"),
        personal_data.as_text(F.array_sort(F.array_union("base", "learned"))).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = _split_of(F.col("doc_id"), 4) == 2
    model = language.fit(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), language.predict(model, F.col("text")).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts and a digest of those in plain sight, and all spans."""
    rows = _table(spark, data_dir, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("found"))
    counts = [personal_data.count_of(F.col("found.base"), kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS]
    return rows.select(
        "doc_id",
        *counts,
        sha256_hex(personal_data.as_text(F.col("found.base"))).alias("base_sha256"),
        personal_data.as_text(F.array_sort(F.concat("found.base", "found.hidden"))).alias("spans"),
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of the token ids and of the bytes that they decode to."""
    bpe = byte_bpe.ByteBpe(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    rows = _table(spark, data_dir, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return rows.select("doc_id", byte_bpe.n_tokens(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture takes whose sources weigh 5, 2, 1 in turn."""
    rows = mixing.mixture(_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measurements of all documents, the failed rules as bits, and the verdicts of two policies."""
    entries = quality_rules.ledger(_table(spark, data_dir, "documents"))
    return entries.select(
        "doc_id",
        *[F.col("measured")[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~quality_rules.passes(F.col("failures"), "base")).alias("base_failed"),
        quality_rules.passes(F.col("failures"), "web").alias("kept"),
        "failures",
    )


def with_next_document(docs: DataFrame) -> DataFrame:
    """(doc_id, text, fingerprint) with ``next_text`` and ``next_fingerprint`` of the next higher id; after the last comes the first.

    Ids are cut into ranges at ids that occur; the first document of a range
    also visits the range before it, so each range can be sorted by itself.
    Null ids come last; rows of one id follow in the order of their texts' hash.
    """
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 20 * n)).first()[0]
    cuts = np.unique(np.array(cuts or [0], np.int64))  # large ids are rounded here

    @pandas_udf("int")
    def near(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(np.int64), side="right"))

    known = docs.where(F.col("doc_id").isNotNull())
    starts = np.array(sorted(row[0] for row in known.groupBy(near("doc_id")).agg(F.min("doc_id").alias("start")).select("start").collect()) or [0], np.int64)

    @pandas_udf("array<int>")
    def places(ids: pd.Series, known: pd.Series) -> pd.Series:
        """The range of an id, and behind it the range that it visits; ids that are not known are in the last one."""
        values, known = ids.to_numpy(np.int64), known.to_numpy(bool)
        own = np.where(known, np.searchsorted(starts, values, side="right") - 1, len(starts) - 1)
        visits = known & (starts[own] == values)
        return pd.Series([[a, (a - 1) % len(starts)] if b else [a] for a, b in zip(own.tolist(), visits, strict=True)], dtype=object)

    place = places(F.coalesce(F.col("doc_id").cast("long"), F.lit(0).cast("long")), F.col("doc_id").isNotNull())
    rows = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"), digests.digests("text").alias("fingerprint"), F.posexplode(place).alias("visit", "range"))
    order = Window.partitionBy("range").orderBy("visit", F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    rows = rows.withColumn("next_text", F.lead("text").over(order)).withColumn("next_fingerprint", F.lead("fingerprint").over(order))
    return rows.where("visit = 0").drop("visit", "range")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of copies whose second half is the next document's beginning, with their likeness."""
    rows = with_next_document(_table(spark, data_dir, "documents"))
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", "n_chars", "fingerprint", "next_fingerprint", edited.alias("edited"))
    rows = rows.select("*", sha256_hex(F.col("edited")).alias("edited_sha256"), digests.digests("edited").alias("edited_fingerprint"))
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        digests.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        digests.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules let in, with the rule that decided."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return url_rules.judge(_table(spark, data_dir, "pages"), rules)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for all documents, learned from four fifths of the labelled ones."""
    held_out = _split_of(F.col("doc_id"), 5) == 0
    rows = quality_model.scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), ~held_out)
    return rows.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents over four-word shingles, and the groups linked at four bits or fewer."""
    rows = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return rows.select("doc_id", _hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms that are typical of each."""
    return source_divergence.divergences(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents' tokens in pieces, packed into training sequences of 2,048; a digest stands for each piece's tokens."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], SEQUENCE_RANKS_FILE)
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), ranks)
    digested = pieces.select("doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digested)
