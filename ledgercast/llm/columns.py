"""Small column and join helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.session import cut_lineage

# Java pattern of a word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# A table of at most this many rows (of a few numbers or short strings each) is broadcast.
BROADCAST_ROWS = 100_000


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores behind it if ``df`` has a column of that name."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def sha256_hex(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def join_counted(rows: DataFrame, table: DataFrame, on: Column, how: str = "left") -> DataFrame:
    """Join a materialised ``table`` to ``rows``: by broadcast if its counted rows are few, else by a shuffle."""
    few = table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(table) if few else table, on, how)


def materialise(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps do not repeat the work behind it."""
    return cut_lineage(df)
