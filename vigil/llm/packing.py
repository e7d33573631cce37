"""Packing documents into training sequences with as little padding as possible.

A grouping genetic algorithm works on groups of pieces.  Several islands evolve
packings of the same group apart from each other and hand their best ones on
between epochs.  A crossover takes over whole well-filled sequences, drops those
that would hold a piece twice and puts displaced pieces where they fit best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, Window

from vigil.llm.encoding import worker_encoder
from vigil.session import reliable_checkpoint

# Pieces packed together.  A group wastes less than one sequence by being
# separate, so larger ones gain little.
GROUP_PIECES = 8192


def document_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the token ids of each text and
    ``end_id``, cut into pieces of ``capacity`` ids if there are more; the first
    piece takes what is left over.  ids_crc32 is the CRC-32 of the piece's ids as
    little-endian 4-byte values."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer_path)
        kind = f"<u{encoder.width}"
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"]):
                ids = np.concatenate([np.frombuffer(encoder.encode(text), kind).astype("<u4"), end])
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop]))
                         for piece, (start, stop) in enumerate(zip(edges, edges[1:]))]
            encoder.trim()
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, bins: np.ndarray, free: list[int], items: Iterable[int], capacity: int) -> None:
    """Put each of ``items`` into the bin with the least room that suffices, or
    a new one.  ``bins`` (bin by item) and ``free`` (room by bin) are updated."""
    levels: dict[int, list[int]] = {}
    for number, room in enumerate(free):
        if room:
            levels.setdefault(room, []).append(number)
    mask = sum(1 << room for room in levels)
    for item in items:
        length = int(lengths[item])
        fitting = mask >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = levels[room].pop()
            if not levels[room]:
                mask ^= 1 << room
        else:
            room, number = capacity, len(free)
            free.append(capacity)
        bins[item] = number
        left = free[number] = room - length
        if left:
            levels.setdefault(left, []).append(number)
            mask |= 1 << left


def _compact(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[np.ndarray, list[int]]:
    """Bins numbered without gaps, and the room in each; -1 marks items that
    have no bin."""
    placed = bins >= 0
    numbers, renamed = np.unique(bins[placed], return_inverse=True)
    bins = np.full(len(bins), -1)
    bins[placed] = renamed
    fill = np.bincount(renamed, lengths[placed], len(numbers)).astype(int)
    return bins, (capacity - fill).tolist()


def crossover(lengths: np.ndarray, base: np.ndarray, donor: np.ndarray, capacity: int,
              random: np.random.Generator) -> np.ndarray:
    """``base`` with some of the best-filled bins of ``donor`` put in whole."""
    fill = np.bincount(donor, lengths)
    full = np.flatnonzero(fill >= np.quantile(fill, 0.5))
    chosen = random.choice(full, max(1, len(full) // 4), replace=False)
    injected = np.isin(donor, chosen)
    bins = base.copy()
    bins[np.isin(base, np.unique(base[injected]))] = -1
    bins[injected] = donor[injected] + len(lengths)
    bins, free = _compact(lengths, bins, capacity)
    displaced = np.flatnonzero(bins < 0)
    best_fit(lengths, bins, free, displaced[np.argsort(-lengths[displaced], kind="stable")], capacity)
    return bins


def mutate(lengths: np.ndarray, base: np.ndarray, capacity: int, random: np.random.Generator) -> np.ndarray:
    """``base`` with its emptiest bins and a few others opened and packed anew."""
    fill = np.bincount(base, lengths)
    count = len(fill)
    opened = np.union1d(np.argsort(fill)[:max(1, count // 50)], random.integers(0, count, max(1, count // 20)))
    bins = np.where(np.isin(base, opened), -1, base)
    bins, free = _compact(lengths, bins, capacity)
    displaced = np.flatnonzero(bins < 0)
    noisy = lengths[displaced] * random.uniform(0.9, 1.1, len(displaced))
    best_fit(lengths, bins, free, displaced[np.argsort(-noisy)], capacity)
    return bins


def _score(lengths: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Fewer bins are better, then unevenly filled ones."""
    fill = np.bincount(bins, lengths)
    return len(fill), -float((fill ** 2).sum())


def evolve(lengths: np.ndarray, elites: list[np.ndarray], capacity: int, generations: int, seed: int,
           population: int = 6) -> list[np.ndarray]:
    """The two best packings after some generations that start from ``elites``.
    It ends early when no packing can have fewer sequences."""
    random = np.random.default_rng(seed)
    least = ceil(lengths.sum() / capacity)
    pool = [np.asarray(elite) for elite in elites]
    if not pool:
        first = np.full(len(lengths), -1)
        best_fit(lengths, first, [], np.argsort(-lengths, kind="stable"), capacity)
        pool = [first]
    while len(pool) < population and _score(lengths, pool[0])[0] > least:
        pool.append(mutate(lengths, pool[0], capacity, random))
    pool.sort(key=lambda bins: _score(lengths, bins))
    for _ in range(generations):
        if _score(lengths, pool[0])[0] <= least or len(pool) < 2:
            break
        base, donor = random.choice(len(pool), 2, replace=False)
        child = crossover(lengths, pool[min(base, donor)], pool[max(base, donor)], capacity, random)
        pool += [child, mutate(lengths, child, capacity, random)]
        pool = sorted(pool, key=lambda bins: _score(lengths, bins))[:population]
    return pool[:2]


def pack_pieces(pieces: DataFrame, capacity: int, islands: int = 3, epochs: int = 2, generations: int = 40) -> DataFrame:
    """``pieces`` (length and others) plus sequence_id and offset.

    Groups are drawn by row, so copies of a document spread over them, and hold
    about GROUP_PIECES pieces whatever the input."""
    pieces = reliable_checkpoint(pieces)
    columns = pieces.columns
    numbered = pieces.withColumn("row", F.monotonically_increasing_id())
    whole = numbered.where(F.col("length") == capacity).select(
        *columns, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    partial = numbered.where(F.col("length") < capacity)
    groups = max(1, ceil(partial.count() / GROUP_PIECES))
    shards = reliable_checkpoint(
        partial.groupBy(F.pmod(F.xxhash64("row"), F.lit(groups)).alias("shard"))
        .agg(F.collect_list(F.struct(*columns)).alias("items"))
        .repartition("shard"))
    state = shards.select("shard", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                          F.col("items.length").alias("lengths"),
                          F.array().cast("array<array<int>>").alias("elites"))
    schema = "shard long, island int, elites array<array<int>>, sequences int"

    for epoch in range(epochs):
        def run_islands(batches: Iterator[pd.DataFrame], epoch=epoch) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for shard, island, lengths, elites in zip(batch["shard"], batch["island"], batch["lengths"], batch["elites"]):
                    lengths = np.asarray(lengths)
                    best = evolve(lengths, list(elites), capacity, generations, hash((shard, island, epoch)) % 2**32)
                    yield pd.DataFrame({"shard": [shard], "island": [island], "elites": [[bins.astype("int32") for bins in best]],
                                        "sequences": [int(best[0].max()) + 1]})

        evolved = reliable_checkpoint(state.repartition("shard", "island").mapInPandas(run_islands, schema))
        visitors = evolved.select("shard", F.pmod(F.col("island") + 1, F.lit(islands)).cast("int").alias("island"),
                                  F.slice("elites", 1, 1).alias("visitor"))
        state = (evolved.join(visitors, ["shard", "island"]).join(shards, "shard")
                 .select("shard", "island", F.col("items.length").alias("lengths"),
                         F.concat("elites", "visitor").alias("elites")))

    best = evolved.groupBy("shard").agg(
        F.min_by(F.col("elites")[0], F.struct("sequences", "island")).alias("bins"))
    placed = (shards.join(best, "shard")
              .select("shard", F.explode(F.arrays_zip("items", "bins")).alias("placed"))
              .select("shard", F.col("placed.bins").alias("bin"), "placed.items.*"))
    order = Window.partitionBy("shard", "bin").orderBy("doc_id", "piece", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)
    return whole.unionByName(placed.select(
        *columns, (F.col("shard") * (1 << 24) + F.col("bin")).alias("sequence_id"),
        (F.sum("length").over(order) - F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer_path: str | None = None) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most
    ``capacity`` token ids; one row per piece: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset.

    Only documents longer than a sequence are cut.  Null and empty texts are the
    end id alone.  Repeated rows are packed as often as they occur, null ids stay
    null.  An empty table gives an empty one.  Other columns are not read.
    """
    return pack_pieces(document_pieces(docs, capacity, end_id, tokenizer_path), capacity)
