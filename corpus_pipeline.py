"""From raw documents to the tokens of a training mixture, in five stages.

Each stage takes what the one before kept. ``run`` writes every stage as Parquet
in the shared folder of the session and reads it again, so that a lost executor
costs at most the stage at work.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgercast.llm import byte_bpe, mixing, personal_data, quality_rules, simhash
from ledgercast.llm.queries import RANKS_FILE
from ledgercast.session import checkpoint_root


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=4, max_bits=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the personal data in their texts masked."""
    return personal_data.mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that their sources have the weights of the mixture."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in place of their texts."""
    bpe = byte_bpe.ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return byte_bpe.tokenised(docs, bpe)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; the result reads the last stage's files."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
