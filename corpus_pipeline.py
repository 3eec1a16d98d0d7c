"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns the documents that it keeps; its result is
written as Parquet and read again as the next stage's input. The last stage returns where each
piece of each document stands in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.language import documents_in_known_languages
from marketlake.llm.mixing import mixed_documents
from marketlake.llm.near_duplicates import drop_near_duplicates
from marketlake.llm.packing import packed_documents
from marketlake.llm.repeated_passages import without_repeated_passages
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's labelled languages."""
    return documents_in_known_languages(spark, docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(spark, docs)


def passage_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; a document of nothing else goes."""
    return without_repeated_passages(spark, docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(spark, docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    return packed_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", language_stage),
    ("near duplicates", near_duplicate_stage),
    ("repeated passages", passage_stage),
    ("source mix", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_folder(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
