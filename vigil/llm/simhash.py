"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are linked, and linked documents
form groups.  Candidates come from bit fields that must agree: with more fields
than allowed differences, some fields are equal.  The fingerprints that share
such fields are compared bit plane by bit plane, 64 of them per machine word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from vigil.llm.components import connected_components
from vigil.session import reliable_checkpoint

BITS = 64
SEED = 42

# Fingerprints compared in one go, and what a group of candidates should hold
# on average.
BLOCK = 2048
GROUP = 512


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white
    space, each run of ``shingle_words`` words hashed as often as it occurs.  A
    shorter text is one run; a text without words gets 0."""
    import xxhash

    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], SEED) for start, end in
                       zip(starts, ends[width - 1:].tolist())], dtype="<u8")
    set_bits = np.zeros(BITS, dtype=np.int64)
    for block in np.array_split(hashes, ceil(len(hashes) / 65536)):
        set_bits += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``bits``, the fingerprint as a long."""
    others = [name for name in docs.columns if name not in (text, "bits")]
    schema = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in others)

    def add_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(value, shingle_words) for value in batch.pop("__text")], dtype=np.uint64)
            yield batch.assign(bits=_signed(values))

    return docs.select(*others, F.col(text).cast("binary").alias("__text")).mapInPandas(
        add_bits, f"{schema}, bits long" if others else "bits long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Plane k holds bit k of every value, 64 values to a word; the last word
    is filled up with zeros."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype="<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def pairs_within(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all left[i], right[j] that differ in at most
    ``distance`` bits.

    For each left value and word of 64 right values, the differing planes are
    added to vertical counters by carry-save addition.  A lane that leaves the
    range stays out, and words whose lanes are all out are not looked at again.
    """
    planes, ones = bit_planes(right), np.uint64(2**64 - 1)
    depth = distance.bit_length() if distance else 1
    row, word = np.divmod(np.arange(len(left) * planes.shape[1]), planes.shape[1])
    counters = np.zeros((depth, len(row)), dtype=np.uint64)
    out = np.zeros(len(row), dtype=np.uint64)
    start = 2**depth - 1 - distance  # counters overflow at distance + 1
    for level in range(depth):
        if start >> level & 1:
            counters[level] = ones
    for first in range(0, BITS, 8):
        for plane in range(first, first + 8):
            flips = np.where(left >> np.uint64(plane) & np.uint64(1), ones, np.uint64(0))
            carry = planes[plane][word] ^ flips[row]
            for level in range(depth):
                counters[level], carry = counters[level] ^ carry, counters[level] & carry
            out |= carry
        alive = out != ones
        if not alive.all():
            row, word, out, counters = row[alive], word[alive], out[alive], counters[:, alive]
    lanes = np.unpackbits((~out).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, lane = np.nonzero(lanes)
    j = word[at] * 64 + lane
    real = j < len(right)
    return row[at][real], j[real]


def _spanning_links(values: np.ndarray, i: np.ndarray, j: np.ndarray) -> pd.DataFrame:
    """The fewest links that keep together what the pairs (i, j) link: each
    value with the smallest position it reaches."""
    low = np.arange(len(values))
    while True:
        before = low.copy()
        np.minimum.at(low, i, low[j])
        np.minimum.at(low, j, low[i])
        low = low[low]
        if (low == before).all():
            break
    moved = np.flatnonzero(low != np.arange(len(values)))
    return pd.DataFrame({"a": _signed(values[moved]), "b": _signed(values[low[moved]])})


def _field_choices(distinct: int, distance: int) -> tuple[list[tuple[int, int]], list[tuple[int, ...]]]:
    """Bit fields (start, width) and the choices of them that candidates must
    share.  More fields mean longer shared keys, for more fingerprints."""
    needed = max(1.0, log2(max(distinct, 1) / GROUP + 1))
    for count in range(distance + 1, BITS // 2):
        if BITS * (count - distance) / count >= needed:
            break
    edges = [BITS * n // count for n in range(count + 1)]
    fields = [(low, high - low) for low, high in zip(edges, edges[1:])]
    return fields, list(combinations(range(count), count - distance))


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the fingerprints in ``distinct`` (column bits, no
    repeats): enough of them to connect any two within ``distance`` bits.

    Candidates share a choice of bit fields.  A crowded choice is split into
    blocks, and every pair of blocks is compared by a task of its own."""
    count = distinct.count()
    fields, choices = _field_choices(count, distance)
    kept_bits = min(62, ceil(max(1.0, log2(max(count, 1) / GROUP + 1))))

    def key(choice: tuple[int, ...]):
        value, left = F.lit(0).cast("long"), kept_bits
        for field in choice:
            start, width = fields[field]
            taken = min(width, left)
            part = F.shiftrightunsigned("bits", start).bitwiseAND(F.lit((1 << taken) - 1).cast("long"))
            value, left = F.shiftleft(value, taken).bitwiseOR(part), left - taken
        return value

    placed = distinct.select("bits", F.posexplode(F.array(*map(key, choices))).alias("choice", "shared"))
    crowds = (placed.groupBy("choice", "shared").agg(F.count("*").alias("members")).where("members > 1")
              .select("choice", "shared", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("bits", "choice"), F.col("blocks")).cast("int")
    cells = (placed.join(crowds, ["choice", "shared"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("choice", "shared", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), "bits", "own"))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        values = cell["bits"].to_numpy().view(np.uint64)
        own = cell["own"].to_numpy()
        low, high = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
        pairs = [pairs_within(values[part], values[high], distance) for part in np.array_split(low, -(-len(low) // 256))]
        found = [(low[part][i], high[j]) for part, (i, j) in zip(np.array_split(np.arange(len(low)), len(pairs)), pairs)]
        i, j = (np.concatenate(side) for side in zip(*found))
        return _spanning_links(values, i, j)

    return cells.groupBy("choice", "shared", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    component_id is the smallest id that can be reached over links, the row's own
    included.  The fingerprint is written as 16 hex digits.  Null and empty texts
    have fingerprint 0 and are linked like any other.  Rows with a null id get
    the smallest id of their group, or null if it has none; repeated ids and
    repeated rows keep a row each.  Other columns are not read.
    """
    marked = reliable_checkpoint(fingerprints(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle_words))
    distinct = reliable_checkpoint(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct.select("bits"), distance))
    rooted = reliable_checkpoint(
        distinct.join(roots, distinct.bits == roots.node, "left")
        .select("bits", "first_id", F.coalesce("root", "bits").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("bits", "component_id")
    return marked.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and others) without near duplicates:
    of each group the document with the smallest id stays.  Rows that have no id
    stay too, and rows that repeat the id that stays are kept as they are."""
    groups = near_duplicates(docs, shingle_words, distance)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
