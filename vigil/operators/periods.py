"""Period comparison: resolve two snapshot dates and compare a measure between them.

The two dates are resolved once, as driver-side scalars, and then inlined as
literals; that lets the date predicate reach the Parquet scan as a pushed
filter and lets both periods share one scan and one grouped aggregate
(filtered aggregates per period) instead of a join of two aggregates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.time import literal_for


@dataclass(frozen=True)
class Periods:
    """The baseline (previous) and the compared (current) date."""

    previous: object
    current: object


def _step_back(value, interval: int):
    if isinstance(value, (dt.date, dt.datetime)):
        return value - dt.timedelta(days=interval)
    return value - interval


def resolve_periods(df: DataFrame, date: str, interval: int = 0,
                    where: Column | None = None, inclusive: bool = False) -> Periods:
    """Current = the latest date; previous = the latest date strictly before
    current minus ``interval`` (at 0 the date before current).

    With ``inclusive`` the baseline may fall on current minus ``interval``
    itself.  Both honour ``where``.  Raises if either date is missing.  Only
    the two scalars reach the driver, and each pass reads one column.
    """
    base = df if where is None else df.where(where)
    current = base.agg(F.max(date)).first()[0]
    if current is None:
        raise ValueError(f"no {date} value to compare")
    bound = literal_for(_step_back(current, interval), df.schema[date].dataType)
    before = F.col(date) <= bound if inclusive else F.col(date) < bound
    previous = base.where(before).agg(F.max(date)).first()[0]
    if previous is None:
        raise ValueError(f"no {date} value before {_step_back(current, interval)} to compare {current} with")
    return Periods(previous=previous, current=current)


def resolve_period_table(df: DataFrame, date: str, intervals: list[int]) -> DataFrame:
    """One row per look-back interval: (interval, current, previous).

    One pass finds the latest date and a second pass the baselines of all
    intervals at once, each as a conditional maximum.
    """
    current = df.agg(F.max(date)).first()[0]
    if current is None:
        raise ValueError(f"no {date} value to compare")
    maxima = df.agg(*[
        F.max(F.when(F.col(date) < F.lit(_step_back(current, i)), F.col(date))).alias(f"p{n}")
        for n, i in enumerate(intervals)
    ]).first()
    rows = []
    for n, interval in enumerate(intervals):
        if maxima[n] is None:
            raise ValueError(f"no {date} value before {_step_back(current, interval)}")
        rows.append((interval, current, maxima[n]))
    spark = df.sparkSession
    return spark.createDataFrame(rows, f"interval int, current {_type_name(df, date)}, "
                                       f"previous {_type_name(df, date)}")


def _type_name(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def in_periods(date: str, periods: Periods) -> Column:
    """Predicate for rows on either compared date (pushed to the scan)."""
    return F.col(date).isin(F.lit(periods.previous), F.lit(periods.current))


def period_filter(df: DataFrame, date: str, periods: Periods) -> DataFrame:
    """Rows whose date equals either period, as stored."""
    return df.where(in_periods(date, periods))


_AGGREGATES = {
    "sum": F.sum,
    "count": F.count,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "count_distinct": F.count_distinct,
    "sum_distinct": F.sum_distinct,
}


def measure_in_period(measure: Column, on: Column, agg: str = "sum",
                      null_as_zero: bool = True) -> Column:
    """Aggregate of ``measure`` over the rows where ``on`` holds.

    With ``null_as_zero`` a NULL measure counts as 0 before aggregating, which
    changes count, average and minimum as well as sum.
    """
    value = F.coalesce(measure, F.lit(0)) if null_as_zero else measure
    return _AGGREGATES[agg](F.when(on, value))


def ratio(change: Column, base: Column) -> Column:
    """change / base as a double; NULL when the base is 0 or NULL."""
    return F.try_divide(change.cast("double"), base.cast("double"))


def period_diff(df: DataFrame, keys: list[str], date: str, measure: Column,
                periods: Periods, agg: str = "sum", null_as_zero: bool = True) -> DataFrame:
    """Per key present on both dates: previous, current, change and ratio.

    Keys seen on one date only, and NULL keys, are left out.  One grouped
    aggregate with per-period filtered measures and presence counts replaces
    the join of two per-period aggregates, so there is a single shuffle, with
    map-side partial aggregation absorbing hot keys.
    """
    on_prev = F.col(date) == F.lit(periods.previous)
    on_cur = F.col(date) == F.lit(periods.current)
    grouped = (
        df.where(in_periods(date, periods))
          .where(_all_not_null(keys))
          .groupBy(*keys)
          .agg(measure_in_period(measure, on_prev, agg, null_as_zero).alias("previous"),
               measure_in_period(measure, on_cur, agg, null_as_zero).alias("current"),
               F.count_if(on_prev).alias("_n_prev"),
               F.count_if(on_cur).alias("_n_cur"))
          .where((F.col("_n_prev") > 0) & (F.col("_n_cur") > 0))
          .drop("_n_prev", "_n_cur")
    )
    return (grouped
            .withColumn("change", F.col("current") - F.col("previous"))
            .withColumn("ratio", ratio(F.col("change"), F.col("previous"))))


def _all_not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def period_total(df: DataFrame, date: str, measure: Column, periods: Periods,
                 null_as_zero: bool = True, agg: str = "sum") -> DataFrame:
    """One row over all rows of both dates, NULL keys included, with the same
    aggregate as the per-key comparison; a date without rows gives 0."""
    on_prev = F.col(date) == F.lit(periods.previous)
    on_cur = F.col(date) == F.lit(periods.current)
    total = df.where(in_periods(date, periods)).agg(
        F.coalesce(measure_in_period(measure, on_prev, agg, null_as_zero), F.lit(0)).alias("previous"),
        F.coalesce(measure_in_period(measure, on_cur, agg, null_as_zero), F.lit(0)).alias("current"),
    )
    return (total
            .select(F.lit(periods.previous).alias("previous_day"),
                    F.lit(periods.current).alias("current_day"),
                    "previous", "current")
            .withColumn("change", F.col("current") - F.col("previous"))
            .withColumn("ratio", ratio(F.col("change"), F.col("previous"))))
