"""Mixing sources to target weights by repeating whole documents.

Each source gets a rate, the mean number of times its documents are to appear.
A document's count is drawn from a Poisson distribution with that mean, decided
by a hash of the document, so a rerun gives the same mixture.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F, Window


def _unit(*columns) -> F.Column:
    """A number in [0, 1) that the columns decide."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def repetition_rates(docs: DataFrame, weights: Mapping[str, float], epochs: float = 1.0) -> DataFrame:
    """(listed, rate, cumulative) for every source in ``weights`` and, under
    null, for all others together.

    A source's weight is the share of characters it is to have in the mixture;
    what the weights leave up to 1 goes to the other sources.  The mixture has
    ``epochs`` times the characters of ``docs``.  ``cumulative`` holds the
    Poisson probabilities of at most 0, 1, 2... copies, as far as a double can
    tell them from 1."""
    if any(weight < 0 for weight in weights.values()) or sum(weights.values()) > 1 + 1e-9:
        raise ValueError("weights must not be negative nor add up to more than 1")
    sizes = (docs.groupBy(F.when(F.col("source").isin(*weights), F.col("source")).alias("listed"))
             .agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("double").alias("chars"))
             # One row for each listed source and one for the others.
             .withColumn("total", F.sum("chars").over(Window.partitionBy())))
    weight = F.lit(max(0.0, 1 - sum(weights.values())))
    for source, share in weights.items():
        weight = F.when(F.col("listed") == source, F.lit(float(share))).otherwise(weight)
    rates = sizes.select(
        "listed", F.when(F.col("chars") > 0, weight * epochs * F.col("total") / F.col("chars")).otherwise(epochs).alias("rate"))
    most = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 30).cast("int")
    start = F.struct((-F.col("rate")).alias("log"), F.array(F.exp(-F.col("rate"))).alias("sums"))

    def add(state, n):
        log = state["log"] + F.log(F.col("rate")) - F.log(n.cast("double"))
        return F.struct(log.alias("log"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + F.exp(log))).alias("sums"))

    return rates.withColumn("cumulative", F.when(
        F.col("rate") > 0, F.aggregate(F.sequence(F.lit(1), most), start, add, lambda state: state["sums"]))
        .otherwise(F.array(F.lit(1.0))))


def mix_sources(docs: DataFrame, weights: Mapping[str, float], epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, source and others) mixed to ``weights`` in random
    order, with ``copy``, from 1 on for each document.

    See repetition_rates for the weights.  Documents of a rate below 1 may be
    left out.  Null sources belong to the others, empty and null texts are drawn
    like any text of their source, and rows equal in doc_id and text get the same
    count.  A column named copy is replaced.
    """
    # At most len(weights) + 1 rows, so every task can have them.
    rates = F.broadcast(repetition_rates(docs, weights, epochs).select(
        F.coalesce("listed", F.lit("")).alias("__listed"), F.col("listed").isNull().alias("__others"), "cumulative"))
    columns = [name for name in docs.columns if name != "copy"]
    listed = F.coalesce(F.col("source").isin(*weights), F.lit(False))
    keyed = docs.select(*columns, F.when(listed, F.col("source")).otherwise("").alias("__listed"), (~listed).alias("__others"))
    # Inside an array, the hash is worked out once for each document.
    draw = F.array(_unit("doc_id", "text", F.lit(seed)))
    count = F.transform(draw, lambda drawn: F.size(F.filter("cumulative", lambda reached: reached <= drawn)))[0]
    order = F.xxhash64("doc_id", "copy", "text", F.lit(seed + 1))
    return (keyed.join(rates, ["__listed", "__others"]).withColumn("__count", count)
            .where("__count > 0").select(*columns, F.explode(F.sequence(F.lit(1), F.col("__count"))).alias("copy"))
            .withColumn("__order", order).repartition("__order").sortWithinPartitions("__order").drop("__order"))
