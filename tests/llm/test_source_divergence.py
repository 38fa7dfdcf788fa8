"""Divergence of sources against a plain count over all texts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgercast.llm import source_divergence
from ledgercast.llm.queries import source_divergences

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {65 + i: 97 + i for i in range(26)}


def plain_divergences(rows, min_docs, top):
    groups, docs, counts = set(), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((lang or "", source or "", text or "") for lang, source, text in rows):
        terms = TERM.findall(text.translate(LOWER))
        groups.add((lang, source))
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    value = lambda p, q: (p - q) ** 2 // (p + q)
    out = []
    for lang in {lang for lang, _ in groups}:
        kept = [term for term, n in docs[lang].items() if n >= min_docs]
        share = lambda times: [1 + 10**9 * (n + 2) // (sum(times) + 2 * len(kept)) for n in times]
        times = {source: [counts[lang, source][term] for term in kept] for of, source in groups if of == lang}
        own, every = {source: share(of) for source, of in times.items()}, share([sum(of) for of in zip(*times.values())])
        for source in times:
            pairs = [(-sum(map(value, own[source], own[other])), other) for other in times if other != source]
            terms = [(-value(p, q), term) for p, q, n, term in zip(own[source], every, times[source], kept) if n and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item, -loss, rank + 1) for rank, (loss, item) in enumerate(found)]
    return sorted(out)


def made_up_rows(n=400):
    draw = random.Random(5)
    words = ["Sun", "sun", "été", "ÉTÉ", "日本", "a", "b1c", "rare", "x-y", "\u0085"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(draw.choice(["en", "fr", None]), draw.choice(["web", "Book", "ñ", "", None]), " ".join(draw.choices(words, k=draw.randrange(40)))) for _ in range(n)]
    return rows + [("en", "web", "hot words " * 50)] * 60 + [("xx", "alone", "single"), ("yy", "one", None), ("yy", "two", "9 9"), (None, None, None)]


@pytest.mark.parametrize("sizes", [(4_000_000, 20_000), (300, 3)])
def test_matches_a_plain_count_for_any_size_of_blocks(spark, monkeypatch, sizes):
    monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", sizes[0])
    monkeypatch.setattr(source_divergence, "CHUNK_TERMS", sizes[1])
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, value int").repartition(5)
    found = source_divergence.divergences(docs, min_docs=3, top=4).collect()
    assert sorted(map(tuple, found)) == plain_divergences(rows, 3, 4)


def test_runs_and_merge_keep_bounded_blocks():
    postings = source_divergence.Postings()
    for i in range(50):
        postings.add(f"s{i % 3}", f"{chr(97 + i % 26)} shared")
    pieces = list(postings.run("en", 4))
    assert {shard for shard, *_ in pieces} <= set(range(4))
    terms = [term for _, _, _, terms, *_ in pieces for term in terms.split(b"\n")]
    assert len(terms) == len(set(terms)) == 27
    assert all(first == min(of.split(b"\n")) for _, _, first, of, *_ in pieces)


def test_long_texts_are_read_in_parts(monkeypatch):
    monkeypatch.setattr(source_divergence, "BYTES_AT_ONCE", 7)
    text = "one two three-four five " * 20
    assert [term.decode() for part in source_divergence.terms_of(text) for term in part] == TERM.findall(text)


def test_shares_stay_exact_for_counts_beyond_64_bits():
    import numpy as np

    times, total = np.array([0, 7, 250_000_000_000]), 260_000_000_003
    assert source_divergence.share(times, total, 11).tolist() == [1 + 10**9 * (int(n) + 2) // (total + 22) for n in times]


def test_an_empty_table_has_no_sources(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.divergences(docs).columns == ["lang", "source", "part", "item", "value", "rank"]
    assert source_divergence.divergences(docs).count() == 0


def test_query_over_a_folder_of_tables(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("lang", "source", "text").collect()
    assert sorted(map(tuple, source_divergences(spark, odd_dir).collect())) == plain_divergences(rows, 10, 10)
