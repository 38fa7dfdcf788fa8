"""Packing tokenised documents into as few training sequences as possible.

A document's tokens end with a separator. Only documents longer than a sequence
are cut: into full sequences from the end, so the first piece may be shorter.

Pieces that do not fill a sequence are dealt to blocks of a few thousand, and a
grouping genetic algorithm packs each block. Its genes are whole sequences: a
crossover puts well-filled sequences of one packing into another, takes out the
sequences that held the same pieces, and fits what they held besides where it
leaves the least room. Several islands breed packings of the same block apart,
and their best ones move on to the next island between epochs. A block is done
when no packing can need fewer sequences. The emptiest sequence of each block
is then packed anew with those of other blocks, until one block is left.
"""

from __future__ import annotations

import base64
import random
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.llm.columns import free_name, materialise

CAPACITY = 2048
END_OF_DOCUMENT = 0
BLOCK_PIECES = 4000
ISLANDS = 3
EPOCHS = 3
GENERATIONS = 20
POPULATION = 6
BYTES_AT_ONCE = 1 << 24
# How texts are split before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

STATE = "block long, island int, pieces array<long>, lengths array<int>, packings array<binary>, sequences int, evenness double, done boolean"


@lru_cache(maxsize=1)
def _tokenizer(ranks_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, id_col="doc_id", text_col="text") -> DataFrame:
    """The documents' tokens in pieces of at most ``capacity``: id, ``piece`` from 0, ``start`` in the document and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. A null or empty text
    is its separator alone. Special tokens' names in a text are ordinary text.
    Other columns are not read.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # about 1 MB
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, ids binary"
    types = to_arrow_schema(StructType.fromDDL(schema))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, found, size = _tokenizer(shared.value), [], 0
        for batch in batches:
            for id_, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(tokenizer.encode_to_numpy(text.as_py() or "", disallowed_special=()), END_OF_DOCUMENT).astype("<u4")
                starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    found.append({"id": id_.as_py(), "piece": piece, "start": start, "ids": ids[start:end].tobytes()})
                size += ids.nbytes
                if size > BYTES_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(found, schema=types)
                    found, size = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=types)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema).withColumnRenamed("id", id_col)


class Packing:
    """Sequences as lists of pieces, each with its length."""

    def __init__(self, sequences: list[list[int]], filled: list[int]):
        self.sequences, self.filled = sequences, filled

    def fit(self, pieces: Iterable[int], lengths: list[int], capacity: int) -> Packing:
        """Put each piece where it leaves the least room, or into a sequence of its own."""
        with_room: dict[int, list[int]] = {}
        rooms = 0  # bit r is set if a sequence has room for r tokens
        for sequence, filled in enumerate(self.filled):
            if filled < capacity:
                with_room.setdefault(capacity - filled, []).append(sequence)
                rooms |= 1 << (capacity - filled)
        for piece in pieces:
            length = lengths[piece]
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                sequence = with_room[room].pop()
                if not with_room[room]:
                    rooms &= ~(1 << room)
                self.sequences[sequence].append(piece)
                self.filled[sequence] += length
            else:
                room, sequence = capacity, len(self.sequences)
                self.sequences.append([piece])
                self.filled.append(length)
            if room > length:
                with_room.setdefault(room - length, []).append(sequence)
                rooms |= 1 << (room - length)
        return self

    def order(self) -> tuple[int, int]:
        """Fewer sequences are better; among equals, full and empty ones rather than all alike."""
        return len(self.filled), -sum(filled * filled for filled in self.filled)

    def to_bytes(self, n: int) -> bytes:
        of = np.empty(n, "<i4")
        of[[piece for pieces in self.sequences for piece in pieces]] = np.repeat(np.arange(len(self.sequences)), [len(pieces) for pieces in self.sequences])
        return of.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, lengths: list[int]) -> Packing:
        of = np.frombuffer(data, "<i4")
        order = np.argsort(of, kind="stable")
        sequences = [part.tolist() for part in np.split(order, np.nonzero(np.diff(of[order]))[0] + 1)]
        return cls(sequences, [sum(lengths[piece] for piece in pieces) for pieces in sequences])


def cross(mother: Packing, father: Packing, lengths: list[int], capacity: int, draw: random.Random) -> Packing:
    """``mother`` with some of the well-filled sequences of ``father``; what that displaces is fitted anew, the longest first."""
    mean = sum(father.filled) / len(father.filled)
    given = [i for i, filled in enumerate(father.filled) if filled >= mean and draw.random() < 0.5]
    child = Packing([list(father.sequences[i]) for i in given], [father.filled[i] for i in given])
    taken = {piece for pieces in child.sequences for piece in pieces}
    displaced = []
    for pieces, filled in zip(mother.sequences, mother.filled, strict=True):
        if taken.isdisjoint(pieces) and (filled >= mean or draw.random() < 0.5):
            child.sequences.append(list(pieces))
            child.filled.append(filled)
        else:
            displaced += [piece for piece in pieces if piece not in taken]
    return child.fit(sorted(displaced, key=lengths.__getitem__, reverse=True), lengths, capacity)


def breed(packings: list[Packing], lengths: list[int], capacity: int, draw: random.Random) -> list[Packing]:
    """The best packings after some generations, the best one first; ``lengths`` fall from first to last."""
    fewest = -(-sum(lengths) // capacity)
    while len(packings) < POPULATION and not (packings and len(packings[0].filled) == fewest):
        noise = 0.2 * len(packings) / POPULATION
        order = sorted(range(len(lengths)), key=lambda piece: -lengths[piece] * (1 - noise * draw.random()))
        packings.append(Packing([], []).fit(order, lengths, capacity))
    packings = sorted(packings, key=Packing.order)[:POPULATION]
    for _ in range(GENERATIONS):
        if len(packings[0].filled) == fewest:
            break
        parents = [draw.sample(packings, 2) for _ in range(POPULATION // 2)]
        children = [cross(mother, father, lengths, capacity, draw) for mother, father in parents]
        packings = sorted([*packings, *children], key=Packing.order)[:POPULATION]
    return packings


def epoch(number: int, capacity: int):
    """One epoch of every island: its packings and the one that moved in, bred for some generations."""

    def bred(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                lengths = row.lengths.tolist()
                packings = breed([Packing.from_bytes(data, lengths) for data in row.packings], lengths, capacity, random.Random(f"{row.block} {row.island} {number}"))
                sequences, evenness = packings[0].order()
                done = sequences == -(-sum(lengths) // capacity)
                found.append((row.block, row.island, row.pieces, row.lengths, [p.to_bytes(len(lengths)) for p in packings], sequences, float(evenness), done))
            yield pd.DataFrame(found, columns=[field.split()[0] for field in STATE.split(", ")])

    return bred


def evolved(short: DataFrame, blocks: int, capacity: int) -> DataFrame:
    """The best packing of each block of (row, length), over all islands and epochs."""
    pieces = F.reverse(F.array_sort(F.collect_list(F.struct("length", "row"))))
    state = short.groupBy((F.xxhash64("row") % blocks + blocks).alias("block")).agg(pieces.alias("of"))
    state = state.select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.col("of.row").alias("pieces"), F.col("of.length").alias("lengths"), F.array().cast("array<binary>").alias("packings"))
    tasks = min(blocks * ISLANDS, 4 * short.sparkSession.sparkContext.defaultParallelism)
    for number in range(EPOCHS):
        state = materialise(state.repartition(tasks, "block", "island").mapInPandas(epoch(number, capacity), STATE))
        open_ = state.groupBy("block").agg(F.bool_or("done").alias("done")).where("not done")
        if number == EPOCHS - 1 or open_.isEmpty():
            break
        guests = state.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.slice("packings", 1, 1).alias("guest"))
        state = state.join(guests, ["block", "island"]).withColumn("packings", F.concat("packings", "guest")).drop("guest")
    best = F.min_by(F.struct("pieces", "lengths", F.col("packings")[0].alias("packing")), F.struct("sequences", "evenness", "island"))
    return state.groupBy("block").agg(best.alias("best")).select("block", "best.*")


def places(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Packed blocks to one row per piece: its sequence within the block, its place there, and whether that sequence is the emptiest."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            of, lengths = np.frombuffer(row.packing, "<i4"), np.asarray(row.lengths, np.int64)
            order = np.argsort(of, kind="stable")
            ends = np.cumsum(lengths[order])
            filled = np.bincount(of, lengths).astype(np.int64)
            offset = ends - lengths[order] - (np.cumsum(filled) - filled)[of[order]]
            yield pd.DataFrame({"row": np.asarray(row.pieces)[order], "length": lengths[order], "block": row.block, "sequence": of[order], "offset": offset, "emptiest": of[order] == filled.argmin()})


def pack(pieces: DataFrame, capacity: int = CAPACITY, length_col="length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence has more than ``capacity`` tokens or a gap.

    Pieces have 1 to ``capacity`` tokens. Equal rows are packed one by one. If
    ``pieces`` has a column of such a name, the new one gets underscores
    behind it. A task holds the lengths of one block, not its tokens.
    """
    number = free_name(pieces, "row")
    rows = materialise(pieces.withColumn(number, F.monotonically_increasing_id()))
    length = F.col(length_col).cast("int")
    short = rows.where(length < capacity).select(F.col(number).alias("row"), length.alias("length"))
    full = rows.where(length >= capacity).select(F.col(number).alias("row"), (-1 - F.col(number)).alias("sequence"), F.lit(0).cast("long").alias("offset"))
    placed, level = [full], 0
    while left := short.count():
        blocks = -(-left // BLOCK_PIECES)
        packed = materialise(evolved(short, blocks, capacity).mapInPandas(places, "row long, length int, block long, sequence long, offset long, emptiest boolean"))
        final = packed if blocks == 1 else packed.where("not emptiest")
        sequence = F.lit(level << 56) + F.col("block") * (1 << 20) + F.col("sequence")
        placed.append(final.select("row", sequence.alias("sequence"), "offset"))
        if blocks == 1:
            break
        short, level = packed.where("emptiest").select("row", "length"), level + 1
    places_of = placed[0]
    for more in placed[1:]:
        places_of = places_of.unionByName(more)
    sequence_id = free_name(pieces, "sequence_id")
    offset = free_name(pieces, "offset")
    named = places_of.toDF("placed_row", sequence_id, offset)
    return rows.join(named, F.col(number) == F.col("placed_row")).drop(number, "placed_row")
