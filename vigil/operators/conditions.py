"""One measure under several named filters, aligned on a group key.

All series come from a single scan and a single grouped aggregate: each
series is a filtered aggregate column (``agg(when(condition, value))``), so
overlapping conditions never multiply rows and hot keys are absorbed by the
map-side partial aggregation.  Per-series windows (shares, running sums) run on
those aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.ordered import sum_in_order

_AGGS: Mapping[str, Callable[[Column], Column]] = {
    "sum": F.sum, "count": F.count, "avg": F.avg, "min": F.min, "max": F.max,
}


def _condition(cond: Column | str | None) -> Column:
    if cond is None or (isinstance(cond, str) and not cond.strip()):
        return F.lit(True)
    return F.expr(cond) if isinstance(cond, str) else cond


def series_aggregates(df: DataFrame, key: str, conditions: Mapping[str, Column | str | None],
                      value: Column, agg: str = "sum") -> DataFrame:
    """Wide table: per key, for each series ``name`` its aggregate ``name`` and
    its row count ``_rows_<name>`` (0 when the series has no row at the key).

    A condition may be a Column, SQL text, or None / '' for every row.
    """
    fn = _AGGS[agg]
    cols = []
    for name, cond in conditions.items():
        c = F.coalesce(_condition(cond), F.lit(False))
        cols.append(fn(F.when(c, value)).alias(name))
        cols.append(F.count_if(c).alias(f"_rows_{name}"))
    return df.groupBy(key).agg(*cols)


def conditional_series(df: DataFrame, key: str, conditions: Mapping[str, Column | str | None],
                       value: Column, agg: str = "sum",
                       having: Callable[[Column], Column] | None = None) -> DataFrame:
    """Long table ``(series, key, value)``: one row per series and key where
    the series has rows.  ``having`` filters per series on the aggregated
    value, as a HAVING clause would."""
    wide = series_aggregates(df, key, conditions, value, agg)
    entries = F.array(*[
        F.struct(F.lit(name).alias("series"), F.col(name).alias("value"),
                 F.col(f"_rows_{name}").alias("rows"))
        for name in conditions
    ])
    long = (wide.select(key, F.explode(entries).alias("_e"))
            .select("_e.series", key, "_e.value", "_e.rows")
            .where(F.col("rows") > 0))
    if having is not None:
        long = long.where(having(F.col("value")))
    return long.drop("rows")


def align_series(df: DataFrame, key: str, conditions: Mapping[str, Column | str | None],
                 value: Column, agg: str = "sum") -> DataFrame:
    """Wide table: one row per key present in any series, one column per
    series, NULL where a series has no rows (or only NULL values) there."""
    wide = series_aggregates(df, key, conditions, value, agg)
    present = F.lit(False)
    for name in conditions:
        present = present | (F.col(f"_rows_{name}") > 0)
    return wide.where(present).select(key, *conditions.keys())


def series_long(wide: DataFrame, key: str, names: list[str], series: str = "series",
                value: str = "value") -> DataFrame:
    """Unpivot an aligned table to the full key x series grid
    ``(key, series, value)``, gaps kept as NULL values."""
    entries = F.array(*[F.struct(F.lit(n).alias(series), F.col(n).alias(value)) for n in names])
    return wide.select(key, F.explode(entries).alias("_e")).select(key, f"_e.{series}", f"_e.{value}")


def pivot_series(long: DataFrame, key: str, names: list[str], series: str = "series",
                 value: str = "value") -> DataFrame:
    """Align a long series table on ``key``: one column per name, gaps NULL.
    The names are given, so Spark needs no extra pass to discover them."""
    return long.groupBy(key).pivot(series, names).agg(F.first(value))


def share_of_total(long: DataFrame, value: str = "value", series: str = "series") -> DataFrame:
    """Each value over its series' total; NULL when the total is 0 or NULL."""
    totals = long.groupBy(F.col(series).alias("_series")).agg(F.sum(value).cast("double").alias("_total"))
    return (long.join(totals, long[series].eqNullSafe(totals["_series"]))
            .withColumn("share", F.try_divide(F.col(value).cast("double"), "_total")).drop("_series", "_total"))


def cumulative_series(long: DataFrame, key: str, value: str = "value", series: str = "series",
                      share: bool = False, cumulative: bool = True,
                      fill_zero: bool = False) -> DataFrame:
    """In this order, each optional: value as a share of its series' total;
    running sum across the key carried over gaps; remaining NULLs to 0.  All
    three give a cumulative distribution.  ``long`` must already hold the full
    key x series grid (gaps as NULL values).  A series may be of any length: each task
    adds up a range of its keys."""
    out = long.withColumn("display", F.col(value).cast("double"))
    if share:
        out = share_of_total(out, "display", series).withColumn("display", F.col("share")).drop("share")
    if cumulative:
        out = sum_in_order(out, [series], [F.col(key).asc_nulls_first()], "display", "_sum").withColumn("display", F.col("_sum")).drop("_sum")
    if fill_zero:
        out = out.withColumn("display", F.coalesce(F.col("display"), F.lit(0.0)))
    return out


def key_grid(cells: DataFrame, group: str, key: str) -> DataFrame:
    """Every group x every key present in ``cells``.

    The distinct keys become one sorted array through a scalar subquery, and
    each group row explodes it; no join between the two is needed.  Both
    inputs are distinct values of aggregated data, so the grid is as large as
    the result it feeds."""
    keys = cells.select(F.array_sort(F.collect_set(key))).scalar()
    groups = cells.select(group).distinct()
    return groups.select(group, F.explode(keys).alias(key))


def key_rows(aligned: DataFrame, key: str, keys: list) -> DataFrame:
    """Look up chosen keys in the order given: ``pos`` (1-based), the key and
    the aligned columns, all NULL for a key absent from ``aligned``.  The key
    list is a query parameter, so broadcasting it is bounded by its length."""
    spark = aligned.sparkSession
    key_type = aligned.schema[key].dataType.simpleString()
    wanted = spark.createDataFrame([(i + 1, k) for i, k in enumerate(keys)],
                                   f"pos int, {key} {key_type}")
    return (F.broadcast(wanted).join(aligned, key, "left")
            .select("pos", key, *[c for c in aligned.columns if c != key]))
