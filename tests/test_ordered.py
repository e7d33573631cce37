"""Ranks, running sums and thresholds per group against one sort in plain Python."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.operators.ordered import rank_in_order, sum_in_order


@pytest.fixture(scope="module")
def rows(spark):
    """One group has most rows, keys repeat across groups, and values have gaps."""
    draw = random.Random(8)
    data = [(draw.choice(["big"] * 8 + ["small", None]), draw.randrange(500), n, draw.choice([None, 1, 2, 7])) for n in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield data, spark.createDataFrame(data, "g string, k int, n int, v int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_ranks(rows):
    data, table = rows
    found = rank_in_order(table, ["g"], [F.col("k").desc(), F.col("n").asc()])
    assert found.columns == ["g", "k", "n", "v", "rank"]
    ranks = {row.n: row["rank"] for row in found.collect()}
    for group in {row[0] for row in data}:
        own = sorted((row for row in data if row[0] == group), key=lambda row: (-row[1], row[2]))
        assert [ranks[row[2]] for row in own] == list(range(1, len(own) + 1))
    assert len(ranks) == len(data)


def test_running_sums_pass_over_gaps(rows):
    data, table = rows
    sums = {row.n: row.total for row in sum_in_order(table, ["g"], [F.col("k").asc(), F.col("n").asc()], "v", "total").collect()}
    for group in {row[0] for row in data}:
        own = sorted((row for row in data if row[0] == group), key=lambda row: row[1:3])
        want = accumulate((row[3] for row in own), lambda total, value: total if value is None else (total or 0) + value)
        assert [sums[row[2]] for row in own] == list(want)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "g string, k int, v int")
    assert rank_in_order(empty, ["g"], [F.col("k")]).count() == sum_in_order(empty, ["g"], [F.col("k")], "v", "s").count() == 0
