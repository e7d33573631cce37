"""What changed between two periods, and which children drove it.

Operates on the output of :func:`vigil.operators.periods.period_diff` (one row
per key) and on the two-date fact rows.  Ranking windows run on aggregated
rows only, never on raw facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.ordered import rank_in_order
from vigil.operators.periods import Periods, measure_in_period, ratio


def change_bucket(change: Column, ratio_col: Column, threshold: float = 1.0) -> Column:
    """'increase' / 'decrease' / 'normal' for one threshold.

    A threshold of at most 1 tests the ratio, a larger one the absolute change.
    The tested value at or above ``t`` is an increase, at or below ``-t`` a
    decrease, in between normal; a NULL tested value gets no bucket.  At
    ``t = 0`` an unchanged key is an increase.
    """
    tested = ratio_col if threshold <= 1 else change
    t = F.lit(float(threshold))
    return (F.when(tested.isNull(), F.lit(None).cast("string"))
             .when(tested >= t, F.lit("increase"))
             .when(tested <= -t, F.lit("decrease"))
             .otherwise(F.lit("normal")))


def classify_change(diff: DataFrame, threshold: float = 1.0, name: str = "bucket") -> DataFrame:
    """Adds the bucket column of :func:`change_bucket`."""
    return diff.withColumn(name, change_bucket(F.col("change"), F.col("ratio"), threshold))


def is_rising(bucket: Column, change: Column) -> Column:
    """A key rises when it increased, or is normal with a non-negative change."""
    return (bucket == "increase") | ((bucket == "normal") & (change >= 0))


def rank_changes(classified: DataFrame, key: str, bucket: str = "bucket",
                 show_details: int = 3) -> DataFrame:
    """Rank within each bucket by change: ascending for decreases, otherwise
    descending, ties by key.  ``drilled`` marks the first ``show_details`` of
    every bucket.  Rows without a bucket are left out.  Buckets are few and may hold any
    number of keys, so no task ranks a whole one."""
    direction = F.when(F.col(bucket) == "decrease", F.col("change")).otherwise(-F.col("change"))
    return (rank_in_order(classified.where(F.col(bucket).isNotNull()), [bucket], [direction.asc(), F.col(key).asc()])
            .withColumn("drilled", F.col("rank") <= show_details))


def top_movers(diff: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the largest absolute change, ties by key, ranked
    from 1.  Runs as a single top-k (no full sort)."""
    order = [F.abs(F.col("change")).desc(), F.col(key).asc()]
    top = diff.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def drill_down(facts: DataFrame, parents: DataFrame, key: str, detail: str, date: str,
               measure: Column, periods: Periods, link: str | None = None) -> DataFrame:
    """Compare the children of each parent key between the two dates.

    ``parents`` holds ``key`` and a boolean ``rising``.  Rising parents keep
    children present on the current date, falling ones those on the previous
    date; a missing side counts 0.  A NULL child never matches across dates,
    so its other side is always 0.  ``link`` is the greatest link among the
    kept side's rows.

    Children are aggregated first (one shuffle on parent and child, partial
    aggregation absorbing hot parents) and only then joined to the parents, so
    the join sees aggregated rows on both sides.
    """
    on_prev = F.col(date) == F.lit(periods.previous)
    on_cur = F.col(date) == F.lit(periods.current)
    aggs = [
        measure_in_period(measure, on_prev).alias("_prev"),
        measure_in_period(measure, on_cur).alias("_cur"),
        F.count_if(on_prev).alias("_n_prev"),
        F.count_if(on_cur).alias("_n_cur"),
    ]
    if link is not None:
        aggs += [F.max(F.when(on_prev, F.col(link))).alias("_link_prev"),
                 F.max(F.when(on_cur, F.col(link))).alias("_link_cur")]
    children = (facts.where(F.col(date).isin(F.lit(periods.previous), F.lit(periods.current))
                            & F.col(key).isNotNull())
                .groupBy(key, detail).agg(*aggs))
    joined = children.join(parents.select(key, "rising"), key)
    rising = F.col("rising")
    null_child = F.col(detail).isNull()
    previous = (F.when(rising & null_child, F.lit(0))
                 .otherwise(F.coalesce(F.col("_prev"), F.lit(0))))
    current = (F.when(~rising & null_child, F.lit(0))
                .otherwise(F.coalesce(F.col("_cur"), F.lit(0))))
    columns = [key, detail, "rising", previous.alias("previous"), current.alias("current")]
    if link is not None:
        columns.append(F.when(rising, F.col("_link_cur")).otherwise(F.col("_link_prev")).alias("link"))
    return (joined
            .where(F.when(rising, F.col("_n_cur") > 0).otherwise(F.col("_n_prev") > 0))
            .select(*columns)
            .withColumn("change", F.col("current") - F.col("previous")))


def top_contributors(drilled: DataFrame, key: str, detail: str, limit: int) -> DataFrame:
    """The ``limit`` children per parent with the largest change for rising
    parents (smallest for falling ones), ties by child ascending with NULL
    last.  The row_number filter becomes a per-partition group limit before
    the exchange, so a hot parent sends at most ``limit`` rows per task."""
    direction = F.when(F.col("rising"), -F.col("change")).otherwise(F.col("change"))
    order = Window.partitionBy(key).orderBy(direction.asc(), F.col(detail).asc_nulls_last())
    return (drilled.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= limit))


def drill_path(facts: DataFrame, levels: list[str], date: str, measure: Column,
               periods: Periods) -> list[dict]:
    """Follow the largest absolute change down a hierarchy, one level at a time.

    Level 1 compares every non-NULL key present on either date (a missing side
    counts 0) and picks the largest absolute change, ties by key.  Each next
    level compares the children within all previous picks.  Returns one dict
    per level reached; each level is one small aggregate whose picked key comes
    back to the driver and is pushed into the next level's scan as a literal.
    """
    on_prev = F.col(date) == F.lit(periods.previous)
    on_cur = F.col(date) == F.lit(periods.current)
    scope = facts.where(F.col(date).isin(F.lit(periods.previous), F.lit(periods.current)))
    path = []
    for depth, level in enumerate(levels, start=1):
        compared = (scope.where(F.col(level).isNotNull())
                    .groupBy(level)
                    .agg(F.coalesce(measure_in_period(measure, on_prev), F.lit(0)).alias("previous"),
                         F.coalesce(measure_in_period(measure, on_cur), F.lit(0)).alias("current"))
                    .withColumn("change", F.col("current") - F.col("previous")))
        pick = compared.orderBy(F.abs(F.col("change")).desc(), F.col(level).asc()).first()
        if pick is None:
            break
        path.append({"level": depth, "dimension": level, "key": pick[level],
                     "previous": pick["previous"], "current": pick["current"],
                     "change": pick["change"]})
        scope = scope.where(F.col(level) == F.lit(pick[level]))
    return path


def with_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("ratio", ratio(F.col("change"), F.col("previous")))
