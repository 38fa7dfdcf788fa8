"""The stages of the corpus pipeline on a small folder of invented documents."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DRAW = random.Random(9)
TEXTS = [" ".join("".join(DRAW.choices("abcdefgh", k=DRAW.randrange(2, 8))) for _ in range(80)) for _ in range(60)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = [(i, TEXTS[i], "en", f"s{i % 3}", 0, "x") for i in range(60)]
    rows += [(100 + i, rows[i][1], "en", "s0", 0, "x") for i in range(20)] + [(200, "TOO LOUD " * 9, "en", None, 0, "x"), (201, None, None, None, None, None)]
    rows += [(300, " ".join(reversed(TEXTS[0].split())) + " mail someone@mail.example.org", "en", "s1", 0, "x")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row_id string").write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


def test_stages_keep_clean_documents_and_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, corpus)
        seen.append((name, {row.doc_id for row in docs.select("doc_id").collect()}))
        assert name == "tokens" or docs.columns == columns
    assert seen[0][1] == {*range(60), *range(100, 120), 300}
    assert seen[1][1] == {*range(60), 300} == seen[2][1]
    assert seen[3][1] == seen[4][1] <= seen[2][1]


def test_run_gives_tokens_of_the_mixture(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus)
    assert rows.count() > 0 and rows.where(F.octet_length("token_ids") != 4 * F.col("n_tokens")).count() == 0
