"""Data gates and presence / absence alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType


def falsy(df: DataFrame, column: str, nulls_fail: bool = False) -> Column:
    """A cell is falsy when it is 0, false or ''.  NULL and the text '0' are
    not (unless ``nulls_fail``)."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, BooleanType):
        bad = c == F.lit(False)
    elif isinstance(dtype, NumericType):
        bad = c == F.lit(0)
    elif isinstance(dtype, StringType):
        bad = c == F.lit("")
    else:
        bad = F.lit(False)
    bad = F.coalesce(bad, F.lit(False))
    return bad | c.isNull() if nulls_fail else bad


def quality_gate(df: DataFrame, by: list[str] | None = None, nulls_fail: bool = False) -> DataFrame:
    """Per group: n_rows, n_failed (rows with any falsy cell) and passed
    (at least one row and none failed).  One partial aggregate."""
    by = by or []
    cells = [c for c in df.columns if c not in by]
    any_bad = F.lit(False)
    for c in cells:
        any_bad = any_bad | falsy(df, c, nulls_fail)
    stats = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                                F.count_if(any_bad).alias("n_failed"))
    return stats.withColumn("passed", (F.col("n_rows") > 0) & (F.col("n_failed") == 0))


def gate_passes(df: DataFrame, nulls_fail: bool = False) -> bool:
    """Verdict of an unkeyed gate: a single row reaches the driver."""
    row = quality_gate(df, None, nulls_fail).first()
    return bool(row["passed"]) if row is not None else False


def presence_alert(df: DataFrame, by: list[str]) -> DataFrame:
    """One row per group that has rows, with its row count ``n``."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def absence_alert(expected: DataFrame, observed: DataFrame, by: list[str], message: str) -> DataFrame:
    """One row per expected group with no observed row, carrying ``message``.
    Both sides are reduced to distinct keys before the anti join."""
    return (expected.select(*by).distinct()
            .join(observed.select(*by).distinct(), by, "left_anti")
            .withColumn("message", F.lit(message)))
