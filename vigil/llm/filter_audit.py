"""What each filter of a chain removes, for every order in which they can run.

Each filter keeps a sorted list of the documents that fail it, per part of the
corpus and range of ids.  What several filters remove together is the union of their
lists, so lists are merged once per set of filters, and every order is read off the
sizes: no order is run on the documents themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, Window

# Ids in a range: no list is longer.
RANGE = 1 << 16


def absent(wanted: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """What ``wanted`` has and ``ids`` hasn't, both sorted and without repeats.  The
    shorter list gallops through the longer one."""
    if not len(wanted) or not len(ids):
        return wanted
    if len(wanted) <= len(ids):
        at = np.searchsorted(ids, wanted)
        return wanted[ids[np.minimum(at, len(ids) - 1)] != wanted]
    at = np.searchsorted(wanted, ids)
    stay = np.ones(len(wanted), bool)
    at, ids = at[at < len(wanted)], ids[at < len(wanted)]
    stay[at[wanted[at] == ids]] = False
    return wanted[stay]


def merged(ids: np.ndarray, more: np.ndarray) -> np.ndarray:
    """The union of two sorted lists without repeats."""
    if len(ids) < len(more):
        ids, more = more, ids
    new = absent(more, ids)
    return np.insert(ids, np.searchsorted(ids, new), new)


def failing_ids(docs: DataFrame, failures: list[str], marks: list[str]) -> DataFrame:
    """Sorted lists of ids of ``docs`` (part, doc_id and a boolean column for each of
    ``failures`` and ``marks``), one row per part and range of ids: ``documents`` has
    all, and each boolean column the ones where it is true."""
    span = F.floor(F.col("doc_id") / RANGE).alias("span")
    return docs.groupBy("part", span).agg(
        F.sort_array(F.collect_set("doc_id")).alias("documents"),
        *(F.sort_array(F.collect_set(F.when(F.col(name), F.col("doc_id")))).alias(name) for name in failures + marks))


def _union_sizes(lists: DataFrame, failures: list[str], marks: list[str]) -> DataFrame:
    """(part, counts) for each row of ``lists``: how many documents fail one filter at
    least, for every set of filters, then how many of those carry each mark.  Bit n of
    a set stands for filter n."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in [*failures, *marks]}
            counts = []
            for row in range(batch.num_rows):
                lists = {name: column[row].values.to_numpy() for name, column in columns.items()}
                unions = [np.empty(0, np.int64)]
                for name in failures:
                    unions += [merged(union, lists[name]) for union in unions]
                sizes = [len(union) for union in unions]
                for mark in marks:
                    sizes += [len(lists[mark]) - len(absent(lists[mark], union)) for union in unions]
                counts.append(sizes)
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(counts, pa.list_(pa.int64()))], ["part", "counts"])

    return lists.select("part", *failures, *marks).mapInArrow(measure, "part string, counts array<long>")


def audit_filter_orders(docs: DataFrame, failures: list[str], marks: dict[str, str]) -> DataFrame:
    """What each filter does at each step of each order, per part of the corpus.

    ``docs`` has part (string), doc_id (long), a boolean column for every filter, true
    where a document fails it, and one for every key of ``marks``; filters have names
    of one letter.  The result has one row per part, order (``filter_order``) and
    ``step`` from 1 on: documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, but removed earlier), ``unique_fails`` (failing
    no other filter), the removed ones with each mark, under the name that ``marks``
    gives, and ``shapley``, what the filter removes over all orders together.

    A null part is an empty string and null booleans are false.  Rows that share a
    part and doc_id are one document, which fails what any of them fails; rows without
    a doc_id are one document per part.  An empty table gives an empty result.
    """
    flags = failures + list(marks)
    docs = docs.select(F.coalesce("part", F.lit("")).alias("part"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), *flags)
    lists = failing_ids(docs, failures, list(marks))
    totals = lists.groupBy("part").agg(F.sum(F.size("documents")).alias("total"))
    sets = 1 << len(failures)
    sums = [F.sum(F.get("counts", F.lit(n))) for n in range(sets * (1 + len(marks)))]
    sizes = _union_sizes(lists, failures, list(marks)).groupBy("part").agg(F.array(*sums).alias("counts")).join(totals, "part")

    orders = F.array(*(F.lit("".join(order)) for order in permutations(failures)))
    steps = (sizes.select("*", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(failures)))).alias("step"))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)")))

    def filters(chosen) -> Column:
        return sum((F.when(chosen(F.lit(name)), 1 << n).otherwise(0) for n, name in enumerate(failures)), F.lit(0))

    def size(chosen: Column, mark: int = 0) -> Column:
        return F.get("counts", chosen + mark * sets)

    own = filters(lambda name: F.col("filter") == name)
    before = filters(lambda name: F.instr("filter_order", name) < F.col("step"))
    steps = steps.withColumns({"own": own, "before": before})
    after = F.col("own") + F.col("before")
    removed = size(after) - size(F.col("before"))
    return (steps.select(
        "part", "filter_order", "step", "filter", (F.col("total") - size(after)).alias("kept"), removed.alias("removed"),
        (size(F.col("own")) - removed).alias("redundant"),
        (size(F.lit(sets - 1)) - size(sets - 1 - F.col("own"))).alias("unique_fails"),
        *((size(after, n) - size(F.col("before"), n)).alias(name) for n, name in enumerate(marks.values(), 1)))
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter"))


def text_failures(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang) as (part, doc_id) with five columns that say which
    filter the whole text fails: A fewer than 100 words, B under 80 % different words,
    C over 10 % capital letters, D a character of code or markup, E the text of a
    document with a smaller id.

    Null texts are empty; equal texts are recognised by a hash of 128 bits."""
    docs = docs.select(F.coalesce("lang", F.lit("")).alias("part"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", r"[ \t-\r]+"), "")
    code = reduce(or_, (F.col("text").contains(mark) for mark in "#$%&*|"))
    counted = docs.select(
        "part", "doc_id", F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text")).alias("content"),
        F.transform(F.array(words), lambda own: F.struct(F.size(own).alias("all"), F.size(F.array_distinct(own)).alias("different")))[0].alias("words"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.length("text")).alias("C"), code.alias("D"))
    first = counted.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("times")).where("times > 1")
    return (counted.join(first.drop("times"), "content", "left")
            .select("part", "doc_id", (F.col("words.all") < 100).alias("A"),
                    (100 * F.col("words.different") < 80 * F.col("words.all")).alias("B"), "C", "D",
                    F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False)).alias("E")))
