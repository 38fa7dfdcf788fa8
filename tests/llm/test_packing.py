"""Packing of token pieces: tokens against the tokenizers library, placement by its rules. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from ledgercast.llm import packing
from ledgercast.llm.queries import SEQUENCE_RANKS_FILE, packed_sequences


def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], SEQUENCE_RANKS_FILE)


def plain_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for id_, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % capacity or capacity
        cuts = [0, *range(first, len(ids), capacity), len(ids)]
        for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
            yield id_, piece, start, np.array(ids[start:end], "<u4").tobytes()


def check_placement(rows: pd.DataFrame, capacity: int) -> int:
    """Sequences are gapless from 0 and not too long; returns how many there are."""
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all()
    assert ends.max() <= capacity
    return rows["sequence_id"].nunique()


def test_pieces_match_the_tokenizer(spark):
    draw = random.Random(2)
    words = ["a", "été", "don't", "日本語", "  ", "\n", "x1", "\U0001f600", "the", " ", "'s"]
    rows = [(i, " ".join(draw.choices(words, k=draw.randrange(80)))) for i in range(200)] + [(7, None), (None, ""), (8, "abc" * 5000)]
    docs = spark.createDataFrame([(*row, 5) for row in rows], "doc_id long, text string, piece int")
    found = [(row["doc_id"], row["piece"], row["start"], bytes(row["ids"])) for row in packing.token_pieces(docs, ranks_path(), capacity=32).collect()]
    assert sorted(found, key=repr) == sorted(plain_pieces(rows, 32), key=repr)


def test_every_piece_gets_one_place_in_nearly_as_few_sequences_as_the_tokens_fill(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PIECES", 300)
    draw = random.Random(4)
    lengths = [draw.choice([1, 64, 64, 63, draw.randrange(1, 65), draw.randrange(1, 20)]) for _ in range(2000)]
    pieces = spark.createDataFrame([(length, 3) for length in lengths], "length int, row int").repartition(3)
    rows = packing.pack(pieces, capacity=64).toPandas()
    assert sorted(rows["length"]) == sorted(lengths) and list(rows.columns) == ["length", "row", "sequence_id", "offset"]
    assert check_placement(rows, 64) <= -(-sum(lengths) // 64) + 2


def test_breeding_improves_on_best_fit():
    draw = random.Random(1)
    lengths = []
    for _ in range(40):  # three pieces fill a sequence; taking the longest first spoils that
        long, middle = draw.randrange(380, 491), draw.randrange(250, 255)
        lengths += [long, middle, 1000 - long - middle]
    lengths.sort(reverse=True)
    plain = packing.Packing([], []).fit(range(len(lengths)), lengths, 1000)
    packings = packing.breed([], lengths, 1000, random.Random(1))
    assert 40 <= len(packings[0].filled) < len(plain.filled)
    again = packing.Packing.from_bytes(packings[0].to_bytes(len(lengths)), lengths)
    assert again.order() == packings[0].order()


def test_a_crossover_keeps_each_piece_once():
    draw = random.Random(3)
    lengths = sorted((draw.randrange(1, 60) for _ in range(200)), reverse=True)
    mother, father = (packing.Packing([], []).fit(draw.sample(range(200), 200), lengths, 100) for _ in range(2))
    for _ in range(20):
        child = packing.cross(mother, father, lengths, 100, draw)
        assert sorted(piece for pieces in child.sequences for piece in pieces) == list(range(200))
        assert child.filled == [sum(lengths[piece] for piece in pieces) for pieces in child.sequences] and max(child.filled) <= 100
        mother = child


def test_empty_tables_and_full_pieces_only(spark):
    assert packing.pack(spark.createDataFrame([], "length int")).count() == 0
    assert packing.token_pieces(spark.createDataFrame([], "doc_id long, text string"), ranks_path()).count() == 0
    full = packing.pack(spark.createDataFrame([(2048,)] * 5, "length int")).toPandas()
    assert check_placement(full, 2048) == 5


def test_query_over_a_folder_of_tables(spark, odd_dir):
    rows = packed_sequences(spark, odd_dir).toPandas()
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((id_, piece, start, len(ids) // 4, crc32(ids)) for id_, piece, start, ids in plain_pieces(docs, 2048))
    assert sorted(map(tuple, rows[["doc_id", "piece", "start", "length", "ids_crc32"]].to_numpy().tolist())) == want
    assert check_placement(rows, 2048) <= -(-rows["length"].sum() // 2048) + 2
