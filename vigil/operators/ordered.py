"""Ranks and running sums of groups that are too large for one task.

Rows are dealt out by ranges of the order, so each task sorts its own part of a group.
What comes before a part is read off a small table with one row per group and part.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import reliable_checkpoint


def _parts(df: DataFrame, by: list[str], order: list[Column]) -> DataFrame:
    """``df`` in order, with ``_place`` rising along it and ``_part``, the task that
    sorted the row.  The rows are written once, so that both stay as they are."""
    ordered = df.repartitionByRange(*map(F.col, by), *order).sortWithinPartitions(*map(F.col, by), *order)
    return reliable_checkpoint(ordered.withColumn("_place", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_place", 33))


def _with_earlier(rows: DataFrame, by: list[str], own: Column, total: Column) -> DataFrame:
    """``rows`` with ``_own`` of their part, and ``_earlier``: the sum of ``total`` over the parts
    of their group that come before."""
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(*by, "_part").agg(own.alias("_own"), total.alias("_total"))
             .withColumn("_earlier", F.sum("_total").over(before)).drop("_total")
             .toDF(*(f"_by{n}" for n in range(len(by))), "_of", "_own", "_earlier"))
    same = reduce(and_, (rows[name].eqNullSafe(parts[f"_by{n}"]) for n, name in enumerate(by)), rows["_part"] == parts["_of"])
    return rows.join(parts, same).drop(*(f"_by{n}" for n in range(len(by))), "_of")


def rank_in_order(df: DataFrame, by: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with each row's number, from 1, in its group.  ``order`` decides ties as
    well; rows that are equal in it are numbered in any order."""
    rows = _with_earlier(_parts(df, by, order), by, F.min("_place"), F.count("*"))
    rank = F.col("_place") - F.col("_own") + F.coalesce("_earlier", F.lit(0)) + 1
    return rows.withColumn(name, rank).drop("_place", "_part", "_own", "_earlier")


def sum_in_order(df: DataFrame, by: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over each row and all earlier ones of its group.
    NULLs are passed over; the sum is NULL up to the first value."""
    rows = _with_earlier(_parts(df, by, order), by, F.lit(0), F.sum(value))
    so_far = F.sum(value).over(Window.partitionBy(*by, "_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_so_far", so_far)
    total = F.coalesce(F.col("_earlier") + F.col("_so_far"), "_earlier", "_so_far")
    return rows.withColumn(name, total).drop("_place", "_part", "_own", "_earlier", "_so_far")
