"""How the sources of a language differ in their words.

An inverted index of word frequencies is built in one pass over the texts. Each
task gathers postings (term, source, count) in memory until a block is full and
then gives it out as a run, sorted by term and cut into shards by a hash of the
term. A shard merges its runs with a heap, so it holds one open chunk of each
run, not the whole index. What it keeps are blocks of terms with their
frequency in each source.

The divergence of two sources sums a function of both shares over all terms of
the language. Most terms are absent from most sources, so the sum starts from
what it is for absent terms, and only terms that are present correct it: once
for each different count of a source, once for each pair of sources that share
the term. All arithmetic is on whole numbers.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.llm.columns import BROADCAST_ROWS, materialise, text_or_empty

MIN_DOCS = 10
TOP_TERMS = 10
# A block of postings is full at so many (document, term) pairs or different terms.
BLOCK_POSTINGS = 4_000_000
BLOCK_TERMS = 1_000_000
# Terms in one piece of a run, and in one block of the merged index.
CHUNK_TERMS = 20_000
BYTES_AT_ONCE = 1 << 22
# ASCII letters in lower case and bytes of other scripts stay; all else parts terms.
TERM_BYTES = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))

RUN_SCHEMA = "shard int, lang string, first binary, terms binary, docs binary, n_sources binary, sources array<string>, source binary, counts binary"
INDEX_SCHEMA = "lang string, n_terms long, terms binary, n_sources binary, sources array<string>, totals array<long>, source binary, counts binary"
PART_SCHEMA = "lang string, source string, part string, item string, value long"


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, a few megabytes at a time: runs of ASCII letters, in lower case, and of characters beyond ASCII."""
    data, at = text.encode().translate(TERM_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + BYTES_AT_ONCE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


class Postings:
    """One block of postings in memory: which term stands how often in a document of which source."""

    def __init__(self):
        self.terms = defaultdict(count().__next__)
        self.sources = defaultdict(count().__next__)
        self.found: list[tuple[np.ndarray, np.ndarray, int]] = []
        self.size = 0

    def add(self, source: str, text: str) -> None:
        parts = [np.fromiter(map(self.terms.__getitem__, words), np.int32, len(words)) for words in terms_of(text)]
        ids, times = np.unique(np.concatenate(parts) if parts else np.zeros(0, np.int32), return_counts=True)
        self.found.append((ids, times.astype(np.int32), self.sources[source]))
        self.size += len(ids)

    def run(self, lang: str, shards: int) -> Iterator[tuple]:
        """The block as pieces of a sorted run, for each shard in turn."""
        names = np.array(list(self.terms), object)
        order = np.array(sorted(range(len(names)), key=names.__getitem__), np.int64)
        rank = np.empty(len(names), np.int64)
        rank[order] = np.arange(len(names))
        term = rank[np.concatenate([ids for ids, _, _ in self.found])]
        source = np.repeat([of for _, _, of in self.found], [len(ids) for ids, _, _ in self.found])
        docs = np.bincount(term, minlength=len(names))
        term, source, times = summed(term, source, len(self.sources), np.concatenate([times for _, times, _ in self.found]))
        width = np.bincount(term, minlength=len(names))
        ends = np.cumsum(width)
        shard = np.fromiter(map(crc32, names[order]), np.int64, len(names)) % shards
        all_sources = np.array(list(self.sources), object)
        by_shard = np.argsort(shard, kind="stable")
        for of_shard in np.split(by_shard, np.nonzero(np.diff(shard[by_shard]))[0] + 1):
            for at in range(0, len(of_shard), CHUNK_TERMS):
                part = of_shard[at : at + CHUNK_TERMS]
                places = slices(ends[part] - width[part], width[part])
                used, local = np.unique(source[places], return_inverse=True)
                words = names[order[part]]
                yield (
                    int(shard[part[0]]),
                    lang,
                    words[0],
                    b"\n".join(words),
                    docs[part].astype("<i8").tobytes(),
                    width[part].astype("<i4").tobytes(),
                    all_sources[used].tolist(),
                    local.astype("<i4").tobytes(),
                    times[places].astype("<i8").tobytes(),
                )


def slices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start .. start + length - 1`` of each slice in a row."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(int(ends[-1]) if len(ends) else 0)


def summed(term: np.ndarray, source: np.ndarray, n_sources: int, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts added up per term and source, in the order of both."""
    key = term * n_sources + source
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.nonzero(np.diff(key, prepend=-1))[0]
    total = np.add.reduceat(times[order].astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
    return key[first] // n_sources, key[first] % n_sources, total


def index_runs(shards: int):
    """Documents (lang, source, text) to sorted runs of postings, a block at a time."""

    def pieces(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks: defaultdict[str, Postings] = defaultdict(Postings)

        def full() -> bool:
            return sum(b.size for b in blocks.values()) >= BLOCK_POSTINGS or sum(len(b.terms) for b in blocks.values()) >= BLOCK_TERMS

        def spilled() -> Iterator[pd.DataFrame]:
            for lang in sorted(blocks):
                block = blocks.pop(lang)
                if block.terms:
                    yield pd.DataFrame(block.run(lang, shards), columns=columns)

        columns = [field.split()[0] for field in RUN_SCHEMA.split(", ")]
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
                blocks[lang].add(source, text)
                if full():
                    yield from spilled()
        yield from spilled()

    return pieces


class Chunk:
    """A piece of a sorted run, read from its first term on."""

    def __init__(self, row):
        self.terms = row.terms.split(b"\n")
        self.docs = np.frombuffer(row.docs, "<i8")
        self.width = np.frombuffer(row.n_sources, "<i4").astype(np.int64)
        self.ends = np.cumsum(self.width)
        self.sources = row.sources
        self.source = np.frombuffer(row.source, "<i4")
        self.counts = np.frombuffer(row.counts, "<i8")
        self.read = 0
        self.merged: list[int] = []  # which merged term each term read since the last block belongs to


class Merge:
    """The runs of one shard and language, merged with a heap into blocks of whole terms."""

    def __init__(self, lang: str, min_docs: int):
        self.lang, self.min_docs = lang, min_docs
        self.heap: list[tuple[bytes, int, int, Chunk]] = []
        self.number = count()
        self.terms: list[bytes] = []
        self.touched: dict[int, Chunk] = {}

    def upto(self, limit: bytes | None) -> Iterator[tuple]:
        """Merge all terms before ``limit``; later pieces of runs hold none of them."""
        while self.heap and (limit is None or self.heap[0][0] < limit):
            term, order, at, chunk = self.heap[0]
            if not self.terms or self.terms[-1] != term:
                if len(self.terms) >= CHUNK_TERMS:
                    yield from self.block()
                self.terms.append(term)
            self.touched[order] = chunk
            chunk.merged.append(len(self.terms) - 1)
            if at + 1 < len(chunk.terms):
                heapq.heapreplace(self.heap, (chunk.terms[at + 1], order, at + 1, chunk))
            else:
                heapq.heappop(self.heap)

    def open(self, chunk: Chunk) -> None:
        heapq.heappush(self.heap, (chunk.terms[0], next(self.number), 0, chunk))

    def block(self) -> Iterator[tuple]:
        """The terms merged so far that enough documents hold."""
        docs = np.zeros(len(self.terms), np.int64)
        names: defaultdict[str, int] = defaultdict(count().__next__)
        parts = []
        for chunk in self.touched.values():
            merged, read = np.array(chunk.merged), slice(chunk.read, chunk.read + len(chunk.merged))
            docs[merged] += chunk.docs[read]  # a run has a term once
            places = slice(chunk.ends[read.start] - chunk.width[read.start], chunk.ends[read.stop - 1])
            own = np.fromiter(map(names.__getitem__, chunk.sources), np.int64, len(chunk.sources))
            parts.append((np.repeat(merged, chunk.width[read]), own[chunk.source[places]], chunk.counts[places]))
            chunk.read, chunk.merged = read.stop, []
        term, source, times = (np.concatenate(column) for column in zip(*parts, strict=True))
        keep = docs >= self.min_docs
        known = keep[term]
        term, source, times = summed((np.cumsum(keep) - 1)[term[known]], source[known], len(names), times[known])
        kept = [name for name, wanted in zip(self.terms, keep.tolist(), strict=True) if wanted]
        self.terms, self.touched = [], {}
        if kept:
            yield (
                self.lang,
                len(kept),
                b"\n".join(kept),
                np.bincount(term, minlength=len(kept)).astype("<i4").tobytes(),
                list(names),
                totals(source, times, len(names)).tolist(),
                source.astype("<i4").tobytes(),
                times.astype("<i8").tobytes(),
            )

    def rest(self) -> Iterator[tuple]:
        yield from self.upto(None)
        if self.terms:
            yield from self.block()


def totals(of: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Whole sums of ``values`` per place, exact at any size that 64 bits hold."""
    out = np.zeros(n, np.int64)
    np.add.at(out, of, values)
    return out


def merge_runs(min_docs: int):
    """Pieces of runs, ordered by shard, language and first term, to blocks of the merged index."""

    def blocks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for (_, lang), pieces in groupby(rows, lambda row: (row.shard, row.lang)):
            merge = Merge(lang, min_docs)
            for row in pieces:
                done = list(merge.upto(row.first))
                if done:
                    yield pd.DataFrame(done, columns=columns)
                merge.open(Chunk(row))
            done = list(merge.rest())
            if done:
                yield pd.DataFrame(done, columns=columns)

    return blocks


def frequencies(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """The merged index of ``docs`` (lang, source, text): blocks of terms that ``min_docs`` documents of their language hold."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = docs.mapInPandas(index_runs(shards), RUN_SCHEMA)
    return runs.repartition(shards, "shard").sortWithinPartitions("shard", "lang", "first").mapInPandas(merge_runs(min_docs), INDEX_SCHEMA)


def share(times: np.ndarray, total: np.ndarray | int, n_terms: int) -> np.ndarray:
    """``1 + floor(10^9 * (times + 2) / (total + 2 * n_terms))``, in two steps that stay within 64 bits."""
    of = np.maximum(total + 2 * n_terms, 1)
    whole, rest = np.divmod((times + 2) * 32_000, of)
    return 1 + whole * 31_250 + rest * 31_250 // of


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Comparison:
    """Divergence of a language's sources, summed over the blocks that a task reads."""

    def __init__(self, groups, n_terms: int):
        self.sources = [group["source"] for group in groups]
        self.place = {source: i for i, source in enumerate(self.sources)}
        self.total = np.array([group["n"] for group in groups], np.int64)
        self.n_terms = n_terms
        self.absent = share(np.zeros(len(groups), np.int64), self.total, n_terms)
        n = len(groups)
        self.pairs = np.zeros((n, n), np.int64)
        self.seen = 0  # terms
        self.present = np.zeros(n, np.int64)  # terms that each source has
        self.counts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # source, count, terms with both
        self.best: dict[int, list[tuple[int, bytes]]] = defaultdict(list)

    def add(self, row, top: int) -> None:
        terms = row.terms.split(b"\n")
        width = np.frombuffer(row.n_sources, "<i4")
        term = np.repeat(np.arange(len(terms)), width)
        place = np.array([self.place[source] for source in row.sources], np.int64)
        source, times = place[np.frombuffer(row.source, "<i4")], np.frombuffer(row.counts, "<i8")
        own = share(times, self.total[source], self.n_terms)
        self.seen += len(terms)
        self.present += np.bincount(source, minlength=len(self.sources))
        order = np.lexsort((times, source))
        first = np.nonzero((np.diff(source[order], prepend=-1) != 0) | (np.diff(times[order], prepend=-1) != 0))[0]
        self.counts.append((source[order[first]], times[order[first]], np.diff(first, append=len(order))))
        self._correct_shared(term, source, own)
        everywhere = share(totals(term, times, len(terms)), int(self.total.sum()), self.n_terms)[term]
        self._keep_best(terms, term, source, np.where(own > everywhere, divergence(own, everywhere), -1), top)

    def _correct_shared(self, term: np.ndarray, source: np.ndarray, own: np.ndarray) -> None:
        """Correct each pair of sources for the terms that both have: every posting meets the next ones of its term."""
        n = len(self.sources)
        for step in range(1, n):
            left = np.nonzero(term[step:] == term[:-step])[0]
            if not len(left):
                break
            a, b, p, q = source[left], source[left + step], own[left], own[left + step]
            p0, q0 = self.absent[a], self.absent[b]
            change = divergence(p, q) - divergence(p, q0) - divergence(p0, q) + divergence(p0, q0)
            np.add.at(self.pairs.reshape(-1), np.minimum(a, b) * n + np.maximum(a, b), change)

    def _keep_best(self, terms: list[bytes], term: np.ndarray, source: np.ndarray, value: np.ndarray, top: int) -> None:
        """The ``top`` terms of each source; postings are in the order of terms, which decides ties."""
        order = np.lexsort((np.arange(len(value)), -value, source))
        starts = np.nonzero(np.diff(source[order], prepend=-1))[0]
        rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
        for i in order[(rank < top) & (value[order] >= 0)]:
            self.best[int(source[i])].append((-int(value[i]), terms[term[i]]))
        for of, found in self.best.items():
            self.best[of] = heapq.nsmallest(top, found)

    def rows(self, lang: str) -> Iterator[tuple]:
        """The sums of this task: for each ordered pair of sources, and the best terms of each source."""
        n = len(self.sources)
        source, times, terms = (np.concatenate(column) for column in zip(*self.counts, strict=True))
        source, times, terms = _same_counts(source, times, terms)
        alone = np.zeros((n, n), np.int64)  # terms of one source against a source without them
        for of in np.unique(source):
            rows = source == of
            own = share(times[rows], self.total[of], self.n_terms)
            for start in range(0, n, 64):
                others = self.absent[start : start + 64]
                alone[of, start : start + 64] = (divergence(own[:, None], others) * terms[rows, None]).sum(axis=0)
        neither = (self.seen - self.present[:, None] - self.present) * divergence(self.absent[:, None], self.absent)
        value = neither + alone + alone.T + self.pairs + self.pairs.T
        for a in range(n):
            for b in range(n):
                if a != b:
                    yield lang, self.sources[a], "pair", self.sources[b], int(value[a, b])
            for loss, term in self.best.get(a, ()):
                yield lang, self.sources[a], "term", term.decode(), -loss


def _same_counts(source: np.ndarray, times: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry per source and count, with all its terms."""
    order = np.lexsort((times, source))
    source, times = source[order], times[order]
    first = np.nonzero((np.diff(source, prepend=-1) != 0) | (np.diff(times, prepend=-1) != 0))[0]
    return source[first], times[first], np.add.reduceat(terms[order], first)


def compare(top: int):
    """Index blocks with their language's sources to partial sums and candidate terms, one set per task and language."""

    def partial(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Comparison] = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.lang not in found:
                    found[row.lang] = Comparison(row.groups, row.vocabulary)
                found[row.lang].add(row, top)
        for lang, comparison in found.items():
            yield pd.DataFrame(comparison.rows(lang), columns=[field.split()[0] for field in PART_SCHEMA.split(", ")])

    return partial


def divergences(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS, text_col="text", lang_col="lang", source_col="source") -> DataFrame:
    """Per language and source: its divergence from every other source (part ``pair``) and its ``top`` typical terms (part ``term``).

    Columns: lang, source, part, item, value, rank. Nulls count as empty
    strings. A language without terms in ``min_docs`` documents has pairs of
    value 0 and no terms; an empty table gives no rows. Ties rank by item.
    Repeated rows count as documents of their own; other columns are not read.
    A task holds one block of postings, and for each pair of a language's
    sources, which the result has as rows, one number.
    """
    rows = docs.select(*[text_or_empty(F.col(of)).alias(name) for of, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    index = materialise(frequencies(rows, min_docs))
    present = index.select("lang", F.explode(F.arrays_zip("sources", "totals")).alias("of")).groupBy("lang", F.col("of.sources").alias("source")).agg(F.sum("of.totals").alias("n"))
    groups = materialise(rows.select("lang", "source").distinct().join(present, ["lang", "source"], "left").fillna(0, ["n"]))
    vocabulary = index.groupBy("lang").agg(F.sum("n_terms").alias("vocabulary"))
    langs = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("groups")).join(vocabulary, "lang")
    few = groups.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    parts = materialise(index.join(F.broadcast(langs) if few else langs, "lang").mapInPandas(compare(top), PART_SCHEMA))

    sums = parts.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    found = pairs.unionByName(parts.where("part = 'term'")).withColumn("rank", F.row_number().over(ranked))
    return found.where((F.col("part") == "pair") | (F.col("rank") <= top))
