"""Repair of conversations whose turns are blank, repeated, cut off or out of role.

A conversation should be empty, or read user, assistant, user, assistant and so
on, perhaps after one system turn. The cheapest edits that get it there depend
only on its signature: one letter for the role and fault of each turn. Many
conversations end alike, so the signatures form an automaton that shares their
ends: sorted from the last letter on, each signature adds only the nodes that
the one before it lacks. A node holds, for each state of the grammar, what the
rest of a conversation costs and the edit to begin with. So every shared end is
solved once, and reading the edits off is one walk along the nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.llm.columns import join_counted, materialise

DELETE, INSERT, KEEP, REROLE = "DIKR"  # of edits that cost the same, the first in this order is taken
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF_COST = 5  # for a cut-off turn that stays
NEVER = 1 << 60
# State of the grammar: nothing yet, after the system, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
WANTED = ("user", "user", "assistant", "user")  # the role that an edit gives in each state
GIVEN = (USER, USER, ASSISTANT, USER)
MUST_GO = "x"  # the letter of a blank or repeated turn; others have the role's initial, in upper case if cut off
LEGAL_PAIRS = {"su", "ua", "au"}
BLANKS = " \t\n\x0b\x0c\r"

TURNS = ("conversation", "turn", "role", "digest")
SUMMARY = ("gaps", "blank", "duplicate", "truncated", "illegal")


def _turns(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The columns that are needed, under names of their own; null roles and texts are one space."""
    text = F.coalesce(F.col(text_col), F.lit(" "))
    return rows.select(F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), text.alias("text"))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _last_character(text: Column) -> Column:
    """The last character that is no ASCII white space, or nothing."""
    return F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def summarise(turns: Iterable[tuple]) -> tuple[list[int], str]:
    """Counts of faults and the signature of one conversation, from (id, turn, role, digest, last) in order."""
    blank = duplicate = truncated = illegal = distinct = 0
    seen, letters, before = set(), [], None
    first = last = None
    for _, turn, role, digest, end in turns:
        if turn is not None and turn != last:
            distinct, first, last = distinct + 1, turn if first is None else first, turn
        initial = role[:1]
        illegal += before is not None and before + initial not in LEGAL_PAIRS
        before = initial
        letter = initial if initial in ("s", "u", "a") else "o"
        if not end:
            blank, letter = blank + 1, MUST_GO
        elif (role, digest) in seen:
            duplicate, letter = duplicate + 1, MUST_GO
        elif end not in ".!?":
            truncated, letter = truncated + 1, letter.upper()
        seen.add((role, digest))
        letters.append(letter)
    gaps = last - first + 1 - distinct if distinct else 0
    return [gaps, blank, duplicate, truncated, illegal], "".join(letters)


def signatures(turns: DataFrame) -> DataFrame:
    """(conversation, counts of faults, signature), one row per conversation."""
    id_type = turns.schema["conversation"].dataType.simpleString()
    schema = f"conversation {id_type}, {', '.join(f'{name} long' for name in SUMMARY)}, signature string"
    of = turns.select("conversation", "turn", "role", _digest(F.col("text")).alias("digest"), _last_character(F.col("text")).alias("last"))

    def summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        names = ["conversation", *SUMMARY, "signature"]
        for conversation, rows in groupby(_records(batches), lambda row: row[0]):
            counts, signature = summarise(rows)
            found.append(dict(zip(names, [conversation, *counts, signature], strict=True)))
            if len(found) == 10_000:
                yield pa.RecordBatch.from_pylist(found, schema=types)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=types)

    types = arrow_schema(schema)
    return of.repartition("conversation").sortWithinPartitions(*TURNS).mapInArrow(summaries, schema)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _with_inserts(best: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The best first edit per state, where a new turn may come before all else."""
    for _ in GIVEN:
        best = [min(own, (best[GIVEN[state]][0] + COSTS[INSERT], INSERT)) for state, own in enumerate(best)]
    return best


END = _with_inserts([(0, ""), (NEVER, ""), (NEVER, ""), (0, "")])


def node(letter: str, rest: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Per state of the grammar: the cost of a turn and all behind it, and the first edit."""
    best = []
    stay = CUT_OFF_COST if letter.isupper() else 0
    for state in range(4):
        options = [(rest[state][0] + COSTS[DELETE], DELETE)]
        if letter != MUST_GO:
            options.append((rest[GIVEN[state]][0] + COSTS[REROLE] + stay, REROLE))
            if letter.lower() in AFTER[state]:
                options.append((rest[AFTER[state][letter.lower()]][0] + COSTS[KEEP] + stay, KEEP))
        best.append(min(options))
    return _with_inserts(best)


def walk(signature: str, edits) -> Iterator[tuple[str, str | None]]:
    """The edits of a conversation in order, each with the role it gives; ``edits(place, state)`` names the next one."""
    place, state = 0, START
    while edit := edits(place, state):
        role = WANTED[state] if edit in (INSERT, REROLE) else None
        yield edit, role
        if edit == KEEP:
            state = AFTER[state][signature[place].lower()]
        elif role:
            state = GIVEN[state]
        place += edit != INSERT


def solve(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Signatures, sorted by their letters from the last to the first, with their cost and edits."""
    nodes, before = [END], ""  # nodes[n] is for the last n letters
    for batch in batches:
        found = []
        for signature in batch["signature"]:
            backwards = signature[::-1]
            del nodes[len(commonprefix([before, backwards])) + 1 :]
            for letter in backwards[len(nodes) - 1 :]:
                nodes.append(node(letter, nodes[-1]))
            before, n = backwards, len(signature)
            audit = "".join(edit for edit, _ in walk(signature, lambda place, state: nodes[n - place][state][1]))
            found.append((signature, nodes[n][START][0], audit))
        yield pd.DataFrame(found, columns=["signature", "cost", "audit"])


def audits(summaries: DataFrame) -> DataFrame:
    """(signature, cost, audit) of every different signature: the cheapest edits as letters, of equal ones the first in ASCII order."""
    different = summaries.select("signature").distinct().withColumn("backwards", F.reverse("signature"))
    return different.repartitionByRange("backwards").sortWithinPartitions("backwards").select("signature").mapInPandas(solve, "signature string, cost long, audit string")


def _planned(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The summary and audit of each conversation, and the turns behind theirs in one partition, in order."""
    summaries = materialise(signatures(turns))
    edits = materialise(audits(summaries)).withColumnRenamed("signature", "of")
    plans = join_counted(summaries, edits, F.col("signature") == F.col("of"), "inner").drop("of")
    rows = turns.withColumn("digest", _digest(F.col("text"))).unionByName(plans, allowMissingColumns=True)
    order = ["conversation", F.col("audit").isNull(), *TURNS[1:]]
    columns = ["conversation", "role", "text", "signature", "audit", "cost", *SUMMARY]
    return plans, rows.repartition("conversation").sortWithinPartitions(*order).select(*columns)


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple[tuple, Iterator[tuple[str, str, str]]]]:
    """Each conversation's plan, and its repaired turns as (edit, role, text)."""

    def turns(plan: tuple, rest: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
        edits = iter(plan[4])
        for edit, role in walk(plan[3], lambda place, state: next(edits, "")):
            row = (None, "", "") if edit == INSERT else next(rest)
            if edit != DELETE:
                yield edit, role or row[1], row[2]

    for _, of in groupby(rows, lambda row: row[0]):
        plan = next(of)
        yield plan, turns(plan, of)


def repair(conversations: DataFrame, id_col="conv_id", turn_col="turn", role_col="role", text_col="text") -> DataFrame:
    """The repaired conversations: id, ``place`` from 0, ``edit`` (K kept, R other role, I new), role and text.

    Turns come in the order of ``turn_col``, nulls first, equal ones by role
    and text hash. Null roles and texts are one space; a role whose first letter
    is not s, u or a has no legal place. A conversation without a turn worth
    keeping has no rows. Other columns are not read. One task reads a
    conversation's turns one by one and keeps a hash of each, not its text.
    """
    _, rows = _planned(_turns(conversations, id_col, turn_col, role_col, text_col))
    id_type = conversations.schema[id_col].dataType.simpleString()
    schema = f"conversation {id_type}, place long, edit string, role string, text string"
    types = arrow_schema(schema)

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for plan, turns in _repaired(_records(batches)):
            for place, (edit, role, text) in enumerate(turns):
                found.append({"conversation": plan[0], "place": place, "edit": edit, "role": role, "text": text})
                size += len(text)
                if len(found) == 10_000 or size > 1 << 24:
                    yield pa.RecordBatch.from_pylist(found, schema=types)
                    found, size = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=types)

    return rows.mapInArrow(repaired, schema).withColumnRenamed("conversation", id_col)


def report(conversations: DataFrame, id_col="conv_id", turn_col="turn", role_col="role", text_col="text") -> DataFrame:
    """Per conversation: its faults, the cost of its repair, the edits, and a digest of the repaired ``role:text`` lines.

    ``gaps`` are turn numbers missing between the first and the last;
    ``illegal`` are neighbours whose roles may not follow each other. A turn
    counts for its first fault only: blank, a copy of an earlier one, or cut off
    before a full stop. Rows are read as by ``repair``.
    """
    _, rows = _planned(_turns(conversations, id_col, turn_col, role_col, text_col))
    id_type = conversations.schema[id_col].dataType.simpleString()
    schema = f"conversation {id_type}, {', '.join(f'{name} long' for name in SUMMARY)}, cost long, audit string, repaired_sha256 string"
    types = arrow_schema(schema)

    def reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for (conversation, _, _, _, audit, cost, *counts), turns in _repaired(_records(batches)):
            digest = sha256()
            for place, (_, role, text) in enumerate(turns):
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            found.append(dict(zip(types.names, [conversation, *counts, cost, audit, digest.hexdigest()], strict=True)))
            if len(found) == 10_000:
                yield pa.RecordBatch.from_pylist(found, schema=types)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=types)

    return rows.mapInArrow(reports, schema).withColumnRenamed("conversation", id_col)
