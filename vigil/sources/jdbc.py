"""Parallel reads from relational databases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_source(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                partitions: int, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of the integer
    ``column`` between ``lower`` and ``upper``.  The bounds only shape the
    ranges: the first and last range are open-ended, so every row is read
    exactly once whatever the bounds.  Filters and projections applied to the
    result are pushed into the database query."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))


def id_bounds(spark: SparkSession, url: str, table: str, column: str,
              properties: Mapping[str, str] | None = None) -> tuple[int, int]:
    """Least and greatest ``column`` value, fetched by the database itself."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return int(row["LO"] if "LO" in row else row["lo"]), int(row["HI"] if "HI" in row else row["hi"])
