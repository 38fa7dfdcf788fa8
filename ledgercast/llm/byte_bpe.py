"""Byte-level BPE with a public vocabulary of ranks, over whole batches of texts at once.

The different pieces of a batch are laid out as rows of numpy matrices, padded
to a few widths. In each round every row merges its leftmost pair of the lowest
rank; the rank comes from a hash table of all pairs that make a token. Merged
rows lose a column, finished rows leave the matrix. Pieces longer than the
widest matrix are merged with a heap, which gives the same tokens: the time of a
matrix row grows with the square of its width.

Tokens are kept as little-endian unsigned 32-bit integers in one binary value
per text, the usual form of token files.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections import defaultdict
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgercast.llm.columns import free_name

# How texts are split before merging; white space is the Unicode property.
SPLIT = regex.compile(
    r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# The same for texts of Latin letters, where the classes of the faster standard module mean the same.
LATIN_SPLIT = re.compile(r" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
LATIN = re.compile("[\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]*")
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024, 2048, 4096)
CHARS_AT_ONCE = 1 << 22
NO_RANK = np.int32(2**31 - 1)


class Vocabulary:
    """Ranks of byte strings, with hashed lookup of the token that two neighbouring tokens make."""

    def __init__(self, ranks_file: bytes):
        lines = (line.split() for line in ranks_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(self.ranks.values()) + 2  # the last id pads the matrices
        self.tokens = [b""] * self.size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(token) for token in self.tokens], np.int64)
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        get = self.ranks.get
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = get(token[:cut]), get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.pairs = pairs
        self._hash(np.fromiter(pairs.keys(), np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))

    def _hash(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Open addressing at a quarter of the slots or fewer; a key moves on while its slot is taken."""
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_RANK, np.int32)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] < 0
            _, first = np.unique(np.where(free, slots, -1), return_index=True)
            first = first[free[first]]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], ranks[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, ranks, slots = keys[rest], ranks[rest], (slots[rest] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair makes, ``NO_RANK`` if there is none."""
        keys = left.astype(np.int64) * self.size + right
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.values[slots], NO_RANK)
        open_ = np.nonzero((found != keys) & (found >= 0))
        while len(open_[0]):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found, wanted = self.keys[slots[open_]], keys[open_]
            hit = found == wanted
            out[tuple(axis[hit] for axis in open_)] = self.values[slots[open_]][hit]
            go_on = ~hit & (found >= 0)
            open_ = tuple(axis[go_on] for axis in open_)
        return out

    def _merge_rows(self, ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(rows, their tokens with padding) as the rows of a matrix finish."""
        rows, done = np.arange(len(ids)), []
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            go_on = best != NO_RANK
            if not go_on.all():
                done.append((rows[~go_on], ids[~go_on]))
                rows, ids, ranks, at, best = rows[go_on], ids[go_on], ranks[go_on], at[go_on], best[go_on]
                if not len(rows):
                    break
            n, width = ids.shape
            each = np.arange(n)
            ids[each, at] = best
            keep = np.ones((n, width), bool)
            keep[each, at + 1] = False
            ids = ids[keep].reshape(n, width - 1)
            ranks = ranks[keep[:, 1:]].reshape(n, width - 2)
            if width > 2:
                left, right = np.nonzero(at > 0)[0], np.nonzero(at < width - 2)[0]
                ranks[left, at[left] - 1] = self.pair_ranks(ids[left, at[left] - 1], ids[left, at[left]])
                ranks[right, at[right]] = self.pair_ranks(ids[right, at[right]], ids[right, at[right] + 1])
        return done

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Tokens of one long piece: the same merges in the same order, found with a heap."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        n, get = len(ids), self.pairs.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank_at = lambda i: get(ids[i] * self.size + ids[after[i]]) if after[i] < n else None
        heap = [(rank, i, ids[i], ids[i + 1]) for i in range(n - 1) if (rank := rank_at(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            if ids[i] != left or after[i] >= n or ids[after[i]] != right:
                continue  # one of the two was merged meanwhile
            gone = after[i]
            ids[i], ids[gone], after[i] = rank, -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and (new := rank_at(j)) is not None:
                    heapq.heappush(heap, (new, j, ids[j], ids[after[j]]))
        return np.array([token for token in ids if token >= 0], np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces in a row, and the number of each piece's tokens."""
        whole = np.fromiter((self.ranks.get(piece, -1) for piece in pieces), np.int32, len(pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        starts = np.cumsum(lengths) - lengths
        numbers = np.ones(len(pieces), np.int64)
        found = [(np.nonzero(whole >= 0)[0], whole[whole >= 0][:, None])]
        low = 0
        for width in WIDTHS:
            rows = np.nonzero((whole < 0) & (lengths > low) & (lengths <= width))[0]
            low = width
            if len(rows):
                columns = np.arange(width)
                inside = columns < lengths[rows, None]
                ids = np.where(inside, data[np.minimum(starts[rows, None] + columns, len(data) - 1)], np.int32(self.size - 1))
                found += [(rows[part], tokens) for part, tokens in self._merge_rows(ids)]
        for row in np.nonzero((whole < 0) & (lengths > low))[0]:
            found.append((np.array([row]), self._merge_long(pieces[row])[None, :]))
        for rows, tokens in found:
            numbers[rows] = (tokens != self.size - 1).sum(axis=1)
        ends = np.cumsum(numbers)
        out = np.empty(ends[-1] if len(ends) else 0, np.int32)
        for rows, tokens in found:
            real = tokens != self.size - 1
            places = (ends - numbers)[rows, None] + np.arange(tokens.shape[1])
            out[places[real]] = tokens[real]
        return out, numbers

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's tokens as little-endian unsigned 32-bit integers."""
        index: defaultdict[str, int] = defaultdict(count().__next__)
        codes, per_text = [], []
        for text in texts:
            split = (LATIN_SPLIT if LATIN.fullmatch(text) else SPLIT).findall(text)
            codes.append(np.fromiter(map(index.__getitem__, split), np.int64, len(split)))
            per_text.append(len(split))
        tokens, numbers = self.encode_pieces([piece.encode() for piece in index])
        out = []
        starts = np.cumsum(numbers) - numbers
        for code in codes:
            out.append(ragged(tokens, starts[code], numbers[code]).astype("<u4").tobytes())
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that a value of ``encode`` stands for."""
        tokens = np.frombuffer(ids, "<u4").astype(np.int64)
        return ragged(self.bytes, self.starts[tokens], self.lengths[tokens]).tobytes()


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start : start + length]`` in a row."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


@lru_cache(maxsize=2)
def _vocabulary(ranks_file: bytes) -> Vocabulary:
    return Vocabulary(ranks_file)


def portions(texts: list[str]):
    """``texts`` in portions of a bounded number of characters; a longer text is a portion of its own."""
    part, chars = [], 0
    for text in texts:
        if part and chars + len(text) > CHARS_AT_ONCE:
            yield part
            part, chars = [], 0
        part.append(text)
        chars += len(text)
    if part:
        yield part


class ByteBpe:
    """Encoder and decoder as column functions; the ranks file (about 1 MB) is broadcast to the executors."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        with open(ranks_path, "rb") as file:
            shared = spark.sparkContext.broadcast(file.read())

        @pandas_udf("binary")
        def encode(texts: pd.Series) -> pd.Series:
            vocabulary = _vocabulary(shared.value)
            return pd.Series([ids for part in portions([text or "" for text in texts]) for ids in vocabulary.encode(part)], dtype=object)

        @pandas_udf("binary")
        def decode(ids: pd.Series) -> pd.Series:
            vocabulary = _vocabulary(shared.value)
            return pd.Series([vocabulary.decode(value or b"") for value in ids], dtype=object)

        self.encode, self.decode = encode, decode


def n_tokens(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def tokenised(docs: DataFrame, bpe: ByteBpe, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (binary) and ``n_tokens`` in place of the text; a null text has no tokens.

    If ``docs`` has a column of such a name, the new one gets underscores behind it.
    """
    ids = free_name(docs, "token_ids")
    rows = docs.withColumn(ids, bpe.encode(F.col(text_col)))
    return rows.withColumn(free_name(rows, "n_tokens"), n_tokens(F.col(ids))).drop(text_col)
