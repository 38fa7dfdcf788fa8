"""Quality rules as a ledger: measure a text once, keep every rule's outcome as a bit, decide later.

``measurements`` walks a text once. ``failure_bits`` evaluates every rule on the
measurements and stores the outcomes in one integer. Policies are versioned
selections of rules, so that a policy can be changed, compared or taken apart
(``ablations``) from the ledger alone, without reading a text again.
"""

from __future__ import annotations

from collections import Counter
from itertools import compress

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

from ledgercast.llm.columns import free_name

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper_words")

# Every rule: name and the condition under which a text fails it. The position is the rule's bit; only append.
RULES = (
    ("few_words", lambda m: m["n_words"] < 10),
    ("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
    ("symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    ("upper_case", lambda m: 2 * m["n_upper_words"] > m["n_words"]),
    ("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 25 * m["n_words"])),
    ("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
)
BIT = {name: 1 << i for i, (name, _) in enumerate(RULES)}

# Rules that count, by policy and version. A published version is never changed.
POLICIES = {
    ("base", 1): ("few_words", "repeated_windows"),
    ("web", 1): ("few_words", "repeated_windows", "symbols", "upper_case", "word_length", "repeated_lines"),
}


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``; a null text counts as an empty one."""
    text = text or ""
    data = text.encode()
    words = data.split()  # splits at ASCII white space only
    n = len(words)
    blanks = len(data) - sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        covered = bytearray(n)
        for i in compress(range(len(windows)), (counts[w] > 1 for w in windows)):
            covered[i : i + WINDOW] = b"\1" * WINDOW
        repeated = sum(covered)
    return (
        n,
        len(text) - blanks,
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        sum(map(str.isupper, text.split())),
    )


@pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measurements(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text) for text in texts], columns=list(MEASURES), dtype="int64")


def failure_bits(measured: Column) -> Column:
    """One integer with the bit of every failed rule set."""
    bits = F.lit(0).cast("long")
    for name, fails in RULES:
        bits = bits.bitwiseOR(F.when(fails(measured), BIT[name]).otherwise(0).cast("long"))
    return bits


def policy_mask(policy: str, version: int) -> int:
    return sum(BIT[name] for name in POLICIES[policy, version])


def passes(bits: Column, policy: str = "web", version: int = 1) -> Column:
    return bits.bitwiseAND(F.lit(policy_mask(policy, version))) == 0


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, the ``measured`` struct and the ``failures`` bits.

    A null text is measured as an empty one and so fails ``few_words``. Repeated
    rows and null ids stay as they are; other columns are not read.
    """
    rows = docs.select(F.col(id_col), measurements(F.col(text_col)).alias("measured"))
    return rows.withColumn("failures", failure_bits(F.col("measured")))


def ablations(entries: DataFrame, policy: str = "web", version: int = 1) -> DataFrame:
    """Per rule of a policy: documents that fail it, that fail only it, and that the policy keeps without it.

    Documents are first counted by their failure bits, of which there are at
    most two to the number of rules; the rest is bit arithmetic on those counts.
    """
    mask = policy_mask(policy, version)
    counts = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(BIT[name]).cast("long").alias("bit")) for name in POLICIES[policy, version]])
    rows = counts.select("bits", "n", F.explode(rules).alias("r")).select("bits", "n", "r.*")
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return rows.groupBy("rule").agg(
        total(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        total(F.col("bits") == F.col("bit")).alias("n_failed_only"),
        total(F.col("bits").bitwiseAND(F.bitwise_not(F.col("bit"))) == 0).alias("n_kept_without"),
    )


def keep_passing(docs: DataFrame, policy: str = "web", version: int = 1, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass a policy, with the columns of ``docs``; no shuffle."""
    measured = free_name(docs, "measured")
    rows = docs.withColumn(measured, measurements(F.col(text_col)))
    return rows.where(passes(failure_bits(F.col(measured)), policy, version)).select(*docs.columns)
