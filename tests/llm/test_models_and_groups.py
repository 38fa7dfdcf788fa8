"""Near-duplicates, mixing, tokens, fingerprints and the two trained models. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgercast.llm import byte_bpe, digests, language, mixing, quality_model, queries, simhash

SIGN = 1 << 63


def signed(value: int) -> int:
    return (value ^ SIGN) - SIGN


def test_groups_of_fingerprints_match_all_pairs(spark):
    draw = random.Random(7)
    prints = {0, signed(2**64 - 1), signed(SIGN), signed(SIGN | 1)}
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(draw.choice([1, 1, 2, 40])):
            prints.add(signed(value))
            for bit in draw.sample(range(64), draw.randrange(7)):
                value ^= 1 << bit
    prints = sorted(prints)
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {row.fingerprint: row.label for row in simhash.group_fingerprints(rows, 4).collect()}
    assert found == {p: root(p) for p in prints}


def test_one_document_of_each_group_stays(spark):
    base = "the quick brown fox jumps over the lazy dog and runs far away from here " * 3
    rows = [(3, base, 1), (1, base.upper(), 1), (2, "entirely different words in this other text of ours", 1), (None, base, 1), (5, None, 1), (4, "", 1), (2, "entirely different words in this other text of ours", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_hash int")
    found = {(row.doc_id, row.component_id) for row in simhash.near_duplicates(docs).collect()}
    assert found == {(3, 1), (1, 1), (None, 1), (2, 2), (5, 4), (4, 4)}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(row.doc_id for row in kept.collect()) == [1, 2, 4]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_fingerprint_is_the_vote_of_the_shingles(spark):
    text = "One two THREE four five six\u00a0x seven"
    words = "one two three four five six\u00a0x seven".split(" ")
    shingles = [(" ".join(words[i : i + 4]),) for i in range(len(words) - 3)]
    hashes = [row[0] for row in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()]
    vote = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) == signed(vote)


def plain_targets(sizes, weights, most):
    capped = {}
    while True:
        left = sum(sizes) - sum(capped.values())
        total = sum(w for i, w in enumerate(weights) if i not in capped)
        share = {i: left * w / total for i, w in enumerate(weights) if i not in capped}
        over = {i: most * sizes[i] for i in share if share[i] > most * sizes[i]}
        if not over:
            return [capped.get(i, share.get(i)) for i in range(len(sizes))]
        capped |= over


def test_targets_reshare_what_full_sources_leave(spark):
    draw = random.Random(2)
    for _ in range(5):
        sizes = [draw.choice([0, 3, 50, 400, 9000]) for _ in range(draw.randrange(1, 12))] + [70]
        sources = spark.createDataFrame([(f"s{i:02d}", n) for i, n in enumerate(sizes)], "source string, size long")
        found = {row.source: row.target for row in mixing.targets(mixing.cycled_weights(sources)).collect()}
        expected = plain_targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], 3)
        assert [found[f"s{i:02d}"] for i in range(len(sizes))] == pytest.approx(expected)


def test_mixture_comes_near_its_targets(spark):
    rows = [(i, "w " * (20 + i % 50), ("big", "mid", "low", None)[min(3, int(i % 100 > 60) + int(i % 100 > 80) + int(i % 100 > 95))], i) for i in range(6000)] + [(None, None, "big", 1), (7, "", "low", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    taken = mixing.mixture(docs)
    for row in taken.groupBy("source_size").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect():
        assert row.taken == pytest.approx(row.target, rel=0.06) and row.most <= 3
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == taken.agg(F.sum("copies")).first()[0]
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS_FILE)


def test_tokens_equal_the_library_and_decode_to_the_text(spark, ranks_path):
    with open(ranks_path, "rb") as file:
        vocabulary = byte_bpe.Vocabulary(file.read())
    plain = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=plain, mergeable_ranks=vocabulary.ranks, special_tokens={})
    draw = random.Random(11)
    ranges = [(32, 127), (9, 14), (28, 33), (0xA0, 0x250), (0x300, 0x370), (0x2000, 0x2030), (0x3040, 0x30FF), (0x1F300, 0x1F6FF)]
    texts = ["".join(chr(draw.randrange(*draw.choice(ranges))) for _ in range(draw.randrange(200))) for _ in range(500)]
    texts += ["", "don't stop\n\n now  ", "a" * 3000, " " * 2000, "ab" * 400, "é" * 300, "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(len(texts), None)], "token_ids long, text string")
    bpe = byte_bpe.ByteBpe(spark, ranks_path)
    rows = byte_bpe.tokenised(docs, bpe)
    assert rows.columns == ["token_ids", "token_ids_", "n_tokens"]
    for row in rows.withColumn("decoded", bpe.decode("token_ids_")).collect():
        text = texts[row.token_ids] if row.token_ids < len(texts) else ""
        assert np.frombuffer(row.token_ids_, "<u4").tolist() == library.encode_ordinary(text), repr(text)
        assert bytes(row.decoded) == text.encode() and row.n_tokens == len(row.token_ids_) // 4


def invented(draw, syllables, n):
    return " ".join("".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(n))


LANGUAGES = {"de": ["sch", "ung", "ein", "ver", "keit"], "en": ["the", "ing", "wh", "tion", "ea"], "fr": ["eau", "oi", "que", "é", "ment"], "es": ["ción", "ado", "ñ", "ue", "os"]}


def test_languages_of_unseen_texts():
    draw = random.Random(1)
    rows = [(invented(draw, syllables, draw.randrange(3, 60)), lang) for lang, syllables in LANGUAGES.items() for _ in range(120)]
    draw.shuffle(rows)
    model = language.LanguageModel(np.array([language.features(text) for text, _ in rows[:240]]), [lang for _, lang in rows[:240]])
    found, scores = model.predict([text for text, _ in rows[240:]])
    assert np.mean([a == b for a, (_, b) in zip(found, rows[240:], strict=True)]) > 0.97 and ((0 <= scores) & (scores <= 1)).all()
    assert model.predict([None, "", "12 !?", "ß"])[0][:3] == ["und"] * 3
    assert language.LanguageModel(np.zeros((0, language.DIMENSIONS), np.float32), []).predict(["text"])[0] == ["und"]


def test_quality_scores_of_unseen_texts(spark):
    draw = random.Random(4)

    def text(good):
        words = invented(draw, LANGUAGES["en"], draw.randrange(20, 80))
        return words if good else draw.choice([words.upper(), words.replace(" ", " | "), (words[:12] + " ") * 9])

    rows = [(i, text(i % 4 > 0), i) for i in range(800)] + [(900, None, 0), (901, "", 0), (None, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, features int")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(800)] + [(900, None), (1, 1)], "doc_id long, quality int")
    scored = {row.doc_id: row.score for row in quality_model.scores(docs, labels, F.col("doc_id") % 5 != 0).collect()}
    unseen = [i for i in range(800) if i % 5 == 0]
    assert np.mean([(scored[i] >= 0.5) == (i % 4 > 0) for i in unseen]) > 0.97
    assert scored[900] == scored[901] and all(0 <= s <= 1 for s in scored.values()) and len(scored) == 803


def test_digests_of_similar_texts_are_alike():
    draw = random.Random(6)
    texts = [invented(draw, syllables, 200) for syllables in LANGUAGES.values() for _ in range(10)]
    edited = [text[: len(text) // 2] + texts[i - 1][: len(text) // 2] for i, text in enumerate(texts)]
    own = pd.Series([digests.digest(text) for text in texts])
    near = digests.likenesses(own, pd.Series([digests.digest(text) for text in edited]))
    far = digests.likenesses(own, own.sample(frac=1, random_state=1).reset_index(drop=True))
    assert near.min() > 0.6 and near.mean() > far.mean() and (digests.likenesses(own, own) == 1).all()
    assert digests.digest(None) == digests.digest("") and ((0 <= far) & (far <= 1)).all()


def test_next_document_by_id(spark):
    ids = random.Random(8).sample(range(10_000), 500)
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(7)
    found = {row.doc_id: row.next_text for row in queries.with_next_document(docs).collect()}
    ids.sort()
    assert found == {a: f"text {b}" for a, b in zip(ids, ids[1:] + ids[:1], strict=True)}
    odd = spark.createDataFrame([(5, "a"), (5, "a"), (None, None), (1, "b")], "doc_id long, text string")
    assert sorted(row.next_text for row in queries.with_next_document(odd).collect()) == ["", "a", "a", "b"]
    assert queries.with_next_document(odd.limit(0)).count() == 0


def test_next_document_of_large_ids(spark):
    ids = [(1 << 60) + 3 * i for i in range(2000)]
    docs = spark.createDataFrame([(i, str(i)) for i in ids] + [(None, "none")], "doc_id long, text string").repartition(5)
    found = {row.doc_id: row.next_text for row in queries.with_next_document(docs).collect()}
    assert found == {a: str(b) for a, b in zip(ids, ids[1:])} | {ids[-1]: "none", None: str(ids[0])}


def test_numbers_are_no_letters(spark):
    model = language.fit(spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 9, "text string, lang string"))
    texts = spark.createDataFrame([(text,) for text in ("² ½", "① Ⅷ", "12 !", "", None, "é", "日")], "text string")
    found = {row[0]: row[1] for row in texts.select("text", language.predict(model, texts["text"])["lang"]).collect()}
    assert {text for text, lang in found.items() if lang == "und"} == {"² ½", "① Ⅷ", "12 !", "", None}
