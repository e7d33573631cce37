"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has left, and its result is
written before the next one starts, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.llm.line_dedup import drop_repeated_lines
from vigil.llm.mixing import mix_sources
from vigil.llm.packing import pack_documents
from vigil.llm.quality_rules import keep_good
from vigil.llm.queries import SOURCE_WEIGHTS
from vigil.llm.simhash import one_of_each_group
from vigil.session import join_path, run_folder


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs from the labels table."""
    return keep_good(docs, spark.read.parquet(join_path(sf_dir, "labels.parquet")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has already."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs, shingle_words=4, distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    return mix_sources(docs, SOURCE_WEIGHTS).select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the tokens of each document lie in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", reject_poor_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``; returns the packing."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    for number, (name, stage) in enumerate(STAGES):
        out = join_path(folder, f"{number}-{name}")
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
