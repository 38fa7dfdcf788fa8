"""Repair of conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import random
from functools import lru_cache
from hashlib import sha256

from pyspark.sql import functions as F

from ledgercast.llm import conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn long, role string, text string, place int"


def cheapest(turns):
    """(cost, edits, repaired turns) of (role, text, fault) by trying every edit."""

    @lru_cache(None)
    def best(i, state, new):
        found = [(0, "", ())] if i == len(turns) and state in ("", "a") else []
        given = [role for role in ("user", "assistant") if role[0] in NEXT[state]]
        add = lambda cost, edit, rest, *kept: found.append((rest[0] + cost, edit + rest[1], kept + rest[2]))
        if i < len(turns):
            role, text, fault = turns[i]
            add(2, "D", best(i + 1, state, 0))
            if fault not in ("blank", "duplicate"):
                stay = 5 if fault == "truncated" else 0
                if role[:1] and role[:1] in NEXT[state]:
                    add(stay, "K", best(i + 1, role[:1], 0), (role, text))
                for other in given:
                    add(1 + stay, "R", best(i + 1, other[0], 0), (other, text))
        if new < 3:
            for other in given:
                add(5, "I", best(i, other[0], new + 1), (other, ""))
        return min(found) if found else (1 << 40, "", ())

    return best(0, "", 0)


def plain_report(rows):
    rows = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1].encode(), sha256(row[2].encode()).digest()) if row[0] is not None else (False, 0, row[1].encode(), sha256(row[2].encode()).digest()))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        repeats = any((role, text) == row[1:] for row in rows[:i])
        faults.append("blank" if not end else "duplicate" if repeats else "truncated" if end not in ".!?" else "")
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, repaired = cheapest(tuple((role, text, fault) for (_, role, text), fault in zip(rows, faults)))
    digest = sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
    return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, digest


def made_up_conversations(n=150):
    draw = random.Random(8)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "", "User", None]
    texts = ["Hello.", "Yes!", "Why?  \n", "cut off", "", " \t", " ", "Été.", None, "A.", "B."]
    rows = []
    for conversation in [*range(n), None]:
        length = draw.choice([1, 2, 3, 4, 5, 6, 9])
        rows += [(conversation, draw.choice([None, i, i, i, i + 3]), draw.choice(roles), draw.choice(texts)) for i in range(length)]
    return rows


def test_reports_match_a_search_over_all_edits(spark):
    rows = made_up_conversations()
    of = {}
    for conversation, *row in rows:
        of.setdefault(conversation, []).append(tuple(row))
    docs = spark.createDataFrame([(*row, 1) for row in rows], SCHEMA).repartition(7)
    found = {row[0]: tuple(row[1:]) for row in conversations.report(docs).collect()}
    assert found == {conversation: plain_report(turns) for conversation, turns in of.items()}


def test_repaired_turns_are_in_order_and_legal(spark):
    docs = spark.createDataFrame([(*row, 1) for row in made_up_conversations()], SCHEMA)
    rows = conversations.repair(docs)
    assert rows.columns == ["conv_id", "place", "edit", "role", "text"]
    roles = rows.groupBy("conv_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "role"))), lambda row: F.left(row["role"], F.lit(1))), "").alias("roles"))
    assert roles.where("not roles rlike '^s?(ua)+$'").count() == 0
    assert rows.where("edit = 'I' and text <> ''").count() == 0


def test_an_end_is_solved_once_for_all_conversations_that_share_it(monkeypatch):
    import pandas as pd

    solved = []
    plain = conversations.node
    monkeypatch.setattr(conversations, "node", lambda letter, rest: solved.append(letter) or plain(letter, rest))
    signatures = sorted(["uaua", "saua", "ua", "xua", "uAua", ""], key=lambda letters: letters[::-1])
    (found,) = conversations.solve([pd.DataFrame({"signature": signatures})])
    assert len(solved) == len({letters[i:] for letters in signatures for i in range(len(letters))})
    assert dict(zip(found["signature"], found["audit"]))["xua"] == "DKK"


def test_long_conversations_and_an_empty_table(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", 0) for i in range(20_000)]
    (row,) = conversations.report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (row["cost"], row["audit"]) == (0, "K" * 20_000)
    assert conversations.report(spark.createDataFrame([], SCHEMA)).count() == 0
    assert conversations.repair(spark.createDataFrame([], SCHEMA)).count() == 0
