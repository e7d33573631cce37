"""General table operators: projections and filters, per-key measures,
previews and newest rows, calendar and clock filters, table profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.text import display_width
from vigil.functions.time import calendar_match, within_hours

_MEASURES = {
    "sum": F.sum, "count": F.count, "avg": F.avg, "min": F.min, "max": F.max,
    "count_distinct": F.count_distinct, "sum_distinct": F.sum_distinct,
}


def project_filter(df: DataFrame, columns: Sequence[str], where: str | None = None) -> DataFrame:
    """A user's column list (names or ``expr AS alias``) under an optional
    SQL predicate.  Both stay declarative, so the predicate and the columns
    reach the scan."""
    out = df.where(F.expr(where)) if where else df
    return out.selectExpr(*columns)


def grouped_measure(df: DataFrame, keys: Sequence[str], value: Column, agg: str = "sum",
                    null_as_zero: bool = True, name: str = "value") -> DataFrame:
    """The chosen aggregate of ``value`` per key (sum, count, avg, min, max,
    count_distinct, sum_distinct).  With ``null_as_zero`` NULL inputs count
    as 0 and an empty result becomes 0."""
    v = F.coalesce(value, F.lit(0)) if null_as_zero else value
    out = _MEASURES[agg](v)
    if null_as_zero:
        out = F.coalesce(out, F.lit(0))
    return df.groupBy(*keys).agg(out.alias(name))


def preview(df: DataFrame, by: Sequence[str], order: Sequence[Column], limit: int = 10) -> DataFrame:
    """The first ``limit`` rows per group in ``order`` (``rank`` from 1), each
    with the group's full row count ``total``.  The rank filter runs per map
    task before the shuffle and the count is a partial aggregate, so a busy
    group sends few rows."""
    ranked = (df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
              .where(F.col("rank") <= limit))
    totals = df.groupBy(*by).agg(F.count(F.lit(1)).alias("total"))
    return ranked.join(totals, list(by))


def latest_per_key(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows per key in ``order``, ranked from 1."""
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))


def calendar_filter(df: DataFrame, ts: str, days: Sequence[int], weekdays: Sequence[int],
                    mode: str = "any") -> DataFrame:
    """Rows on listed month days or ISO weekdays: 'any' keeps rows on either
    list, 'all' rows on every non-empty list; two empty lists keep all."""
    day_list = F.array(*[F.lit(d) for d in days]).cast("array<int>")
    weekday_list = F.array(*[F.lit(d) for d in weekdays]).cast("array<int>")
    return df.where(calendar_match(F.col(ts), day_list, weekday_list, mode))


def active_hours(df: DataFrame, ts: str, start_second: int = 6 * 3600, end_second: int = 23 * 3600) -> DataFrame:
    """Rows whose time of day is in [start, end); quiet-hour rows drop."""
    return df.where(within_hours(F.col(ts), start_second, end_second))


def column_widths(df: DataFrame, columns: Sequence[str], low: int = 9, high: int = 50) -> DataFrame:
    """Export width per column: the widest cell or header by display width,
    clamped to [low, high], plus one.  All columns are measured in one
    aggregate and unpivoted afterwards."""
    widest = df.agg(*[F.max(display_width(F.col(c).cast("string"))).alias(c) for c in columns])
    long = widest.unpivot([], list(columns), "column", "w")
    w = F.greatest(F.coalesce(F.col("w"), F.lit(0)), display_width(F.col("column")))
    return long.select("column", (F.least(F.greatest(w, F.lit(low)), F.lit(high)) + 1).cast("int").alias("width"))
