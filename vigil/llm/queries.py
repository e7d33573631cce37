"""Corpus jobs over a folder of tables: documents, labels, pages, embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vigil.llm import (
    collocations, filter_audit, inner_products, language_model, line_dedup, main_text, mixing, packing, quality_model, quality_rules, simhash, token_counts, token_records)
from vigil.session import join_path, run_folder

# Share of characters that a source is to have in the mixture; the rest goes to
# all other sources in proportion to their size.
SOURCE_WEIGHTS = {"src0": 0.2, "src1": 0.08, "src2": 0.08, "src3": 0.06}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that sources have their target weights."""
    return mixing.mix_sources(_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that an earlier document has already."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document."""
    return quality_model.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_record_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records and list what the files hold."""
    out = run_folder(spark, "token-records")
    width = token_records.write_token_records(_table(spark, folder, "documents"), out, end_id=0)
    token_records.write_offset_index(spark, out, width)
    return token_records.read_offset_index(spark, out).select("doc_id", "start", "n_tokens", "ids_crc32", "file_no", "offset")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and rule verdict of every document."""
    return quality_rules.quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which are over 512 tokens."""
    return token_counts.token_counts(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.main_text(_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth vector."""
    return inner_products.top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of every language whose words belong together."""
    return collocations.collocations(_table(spark, folder, "documents"))


def filter_order_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in every order, per language."""
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = filter_audit.text_failures(_table(spark, folder, "documents")).join(labels, "doc_id", "left")
    return filter_audit.audit_filter_orders(failures, list("ABCDE"), {"good": "good_lost", "toxic": "toxic_lost"})


def held_out_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a model of pairs of words, learned from four
    fifths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = language_model.train_language_model(docs.where(~held_out), run_folder(spark, "language-model"))
    scores = language_model.score_texts(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
