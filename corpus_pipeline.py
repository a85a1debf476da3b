"""From raw documents to packed training sequences.

Each stage gets the documents that the one before has kept, and what it returns is
written as Parquet and read again before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rowsmith.llm.corpus import read_documents
from rowsmith.llm.jaccard import keep_one_of_each
from rowsmith.llm.language import keep_known_languages, learn_spreads, train_prototypes
from rowsmith.llm.packing import VOCABULARY, pack_documents
from rowsmith.llm.quality import keep_good
from rowsmith.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of acceptable length and compressibility."""
    return keep_good(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with."""
    prototypes = train_prototypes(docs)
    return keep_known_languages(docs, prototypes, learn_spreads(docs, prototypes))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in token sequences of a fixed length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
