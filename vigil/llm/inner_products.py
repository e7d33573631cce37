"""Exact top-k search by inner product over integer vectors.

Vectors are compared in order of falling length.  A rotation moves most of their
weight into the first few coordinates, so a partial sum and the lengths of what
is left (Cauchy-Schwarz) rule out most pairs before their score is worked out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, Window

from vigil.session import reliable_checkpoint

# Candidates and queries that one task compares.
CANDIDATES = 4096
QUERIES = 1024

_STEPS = (16, 32)
_RESULT = "query_id long, vec_id long, score long"


def integer_vector(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null if the vector or a component
    is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Rows of integers, filled up with zeros."""
    matrix = np.zeros((len(rows), width), dtype=np.int64)
    for at, row in enumerate(rows):
        matrix[at, :len(row)] = row
    return matrix


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal axes (columns) of the vectors in ``values``, the heaviest
    first: the right singular vectors of the whole table.  Each task sums up its
    own products; width * width sums reach the driver."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            matrix = _matrix(batch["values"], width).astype(float)
            total += matrix.T @ matrix
        yield pd.DataFrame({"place": np.arange(width * width), "total": total.ravel()})

    sums = vectors.select("values").mapInPandas(products, "place int, total double").groupBy("place").agg(F.sum("total"))
    gram = np.zeros(width * width)
    for place, total in sums.collect():
        gram[place] = total
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, vec_ids: np.ndarray,
                  vectors: np.ndarray, axes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vec_id, score) of the k best vectors for each query that reach its
    floor; query is a position."""
    order = np.argsort(-(vectors.astype(float) ** 2).sum(1), kind="stable")
    vec_ids, vectors = vec_ids[order], vectors[order]
    q, v = queries @ axes, vectors @ axes
    steps = [step for step in _STEPS if step < q.shape[1]] or [q.shape[1]]
    rest = {step: (np.sqrt((q[:, step:] ** 2).sum(1)), np.sqrt((v[:, step:] ** 2).sum(1))) for step in steps}
    slack = 1e-9 * np.sqrt((q ** 2).sum(1)) * np.sqrt((v ** 2).sum(1)).max(initial=0) + 1e-6
    floors = floors - slack
    best = tuple(np.empty(0, dtype=np.int64) for _ in range(3))
    start, size = 0, 4 * k
    while start < len(vectors):
        part = slice(start, start + size)
        step = steps[0]
        partial = q[:, :step] @ v[part, :step].T
        i, j = np.nonzero(partial + rest[step][0][:, None] * rest[step][1][part] >= floors[:, None])
        sums = partial[i, j]
        for before, step in zip(steps, steps[1:]):
            sums = sums + np.einsum("nd,nd->n", q[i, before:step], v[start + j, before:step])
            stay = sums + rest[step][0][i] * rest[step][1][start + j] >= floors[i]
            i, j, sums = i[stay], j[stay], sums[stay]
        other = query_ids[i] != vec_ids[start + j]
        i, j = i[other], start + j[other]
        found = (i, vec_ids[j], np.einsum("nd,nd->n", queries[i], vectors[j]))
        query, vec_id, score = (np.concatenate(pair) for pair in zip(best, found))
        order = np.lexsort((vec_id, -score, query))
        query, vec_id, score = query[order], vec_id[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == k - 1
        floors[query[last]] = np.maximum(floors[query[last]], score[last] - slack[query[last]])
        best = tuple(column[rank < k] for column in (query, vec_id, score))
        start, size = start + size, min(1024, 4 * size)
    return best


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                       vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` that
    ``is_query`` marks, the ``k`` other rows with the highest integer inner
    product, ties to the smaller vec_id; fewer rows if there are not so many.

    Components are turned into floor(scale * x), and scores must fit into a
    long.  Vectors that are null or hold null or non-finite components take no
    part, nor do rows without an id.  Shorter vectors count as filled up with
    zeros.  Rows that share a query's id are the query's own; other repeated
    rows are results of their own.  Other columns are not read.
    """
    rows = (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), integer_vector(F.col(vector), scale).alias("values"),
                           is_query.alias("is_query"))
            .where("vec_id is not null and values is not null")
            .withColumn("norm", F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x)))
    count, width = rows.agg(F.count("*"), F.max(F.size("values"))).first()
    blocks = max(1, ceil(count / CANDIDATES))
    # The id spreads equally long vectors over blocks.
    candidates = reliable_checkpoint(
        rows.repartitionByRange(blocks, F.desc("norm"), "vec_id").withColumn("block", F.spark_partition_id()))
    asked = candidates.where("is_query").dropDuplicates(["vec_id"])
    shares = max(1, ceil(asked.count() / QUERIES))
    asked = asked.select("vec_id", "values", "norm", F.pmod(F.xxhash64("vec_id"), F.lit(shares)).alias("share"))
    axes = principal_axes(candidates, width or 1)

    def search(queries: DataFrame, against: DataFrame) -> DataFrame:
        """``queries`` have a floor; both sides have the columns share and block."""
        def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            if left.empty or right.empty:
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
            ids = left["vec_id"].to_numpy()
            query, found, score = best_of_block(ids, _matrix(left["values"], width), left["floor"].to_numpy(dtype=float),
                                                right["other_id"].to_numpy(), _matrix(right["other_values"], width), axes, k)
            return pd.DataFrame({"query_id": ids[query], "vec_id": found, "score": score})

        others = against.select(*(F.col(name).alias(f"other_{name.removeprefix('vec_')}")
                                  for name in ("vec_id", "values", "share", "block")))
        return (queries.groupBy("share", "block").cogroup(others.groupBy("other_share", "other_block"))
                .applyInPandas(compare, _RESULT))

    # The longest vectors give each query a score to beat.
    every_share = F.expr(f"explode(sequence(0L, {shares - 1}L))").alias("share")
    longest = candidates.where("block = 0").select("vec_id", "values", "block", every_share)
    first = reliable_checkpoint(search(
        asked.withColumn("block", F.lit(0)).withColumn("floor", F.lit(float("-inf"))), longest))
    floors = first.groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("floor")).where(F.col("found") == k)
    asked = reliable_checkpoint(
        asked.join(floors, asked.vec_id == floors.query_id, "left")
        .select("vec_id", "values", "norm", "share", F.coalesce(F.col("floor").cast("double"), F.lit(float("-inf"))).alias("floor")))

    # Pairs of a share and a block whose lengths can't reach any floor are left out.
    reach = asked.groupBy("share").agg(F.sqrt(F.max("norm")).alias("longest"), F.min("floor").alias("lowest"))
    sizes = candidates.where("block > 0").groupBy("block").agg(F.sqrt(F.max("norm")).alias("length"))
    cells = (reach.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks)))).join(sizes, "block")
             .where("longest * length * (1 + 1e-9) >= lowest").select("share", "block"))
    rest = search(asked.join(cells, "share"), candidates.select("vec_id", "values", "block").join(cells, "block"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
