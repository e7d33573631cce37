"""Token counts of whole texts without moving words between machines.

The lengths of the most frequent words are worked out once and sent to every
task as a table of fixed size; a word that isn't in it is encoded where it turns
up and remembered by that worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from vigil.llm.encoding import CachedEncoder, load_tokenizer, tokenizer_file

_COUNTERS: dict[str, CachedEncoder] = {}


def frequent_word_lengths(docs: DataFrame, size: int = 20_000, tracked: int = 65_536,
                          tokenizer_path: str | None = None) -> dict[str, int]:
    """Token lengths of about the ``size`` most frequent words of all texts.

    Each task sums up its words in a sketch of ``tracked`` counters, and only
    sketches are merged, in two steps.  The table has at most ``size`` entries
    of at most 48 characters, whatever the corpus."""
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).where("length(word) between 1 and 48")
    sketches = (words.groupBy(F.pmod(F.spark_partition_id(), F.lit(64)).alias("part"))
                .agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch")))
    # Grouped, since the function can't merge the empty state of a task without rows.
    found = sketches.groupBy(F.lit("all")).agg(F.expr("approx_top_k_combine(sketch)").alias("sketch")).select(
        F.expr(f"approx_top_k_estimate(sketch, {size})").alias("top")).first()
    words = [entry["item"] for entry in found["top"] or []] if found else []
    encoded = load_tokenizer(tokenizer_path).encode_batch([" " + word for word in words], add_special_tokens=False)
    return {word: len(encoding.ids) for word, encoding in zip(words, encoded)}


def token_counts(docs: DataFrame, limit: int = 512, tokenizer_path: str | None = None,
                 table_size: int = 20_000) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row of ``docs`` (doc_id,
    text): UTF-8 bytes, tokens without added special ones, and whether there are
    more than ``limit`` tokens.  Null and empty texts have none; repeated rows and
    null ids keep their rows.  Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    lengths = spark.sparkContext.broadcast(frequent_word_lengths(texts, table_size, tokenizer_path=tokenizer_path))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = tokenizer_file(tokenizer_path)
        if key not in _COUNTERS:
            _COUNTERS[key] = CachedEncoder(tokenizer_path, len, seed=lengths.value)
        counter = _COUNTERS[key]
        for batch in batches:
            texts = batch.pop("text")
            yield batch.assign(n_tokens=[sum(counter.pieces(text)) if text else 0 for text in texts])
            counter.trim()

    kind = texts.schema["doc_id"].dataType.simpleString()
    return (texts.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
            .mapInPandas(count, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
