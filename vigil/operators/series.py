"""Metric series against targets and milestone paths.

Points are long rows ``(series, point_id, x, y)``; targets are
``(series, target_at, target)`` where a NULL ``target_at`` is one constant
target for the whole series.  Endpoints come from one grouped aggregate
(``min_by`` / ``max_by``), so they need no window over a whole series; only
numbering and running sums order a series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.versions import drop_copies


def clean_points(points: DataFrame, key: str = "point_id", x: str = "x_at", y: str = "y") -> DataFrame:
    """Drop re-delivered copies, rows with a NULL in any column, and NaN y."""
    kept = drop_copies(points, key).dropna(how="any")
    return kept.where(~F.isnan(F.col(y)))


def numbered_within(df: DataFrame, series: str, x: str, key: str, y: str | None = None) -> DataFrame:
    """Number rows per series in (x, key) order as ``seq`` and, with ``y``,
    add the running sum ``running`` - without ordering a whole series in one
    task.

    Rows are numbered and summed within (series, hour of x) in parallel; the
    per-hour counts and sums form a small table whose running totals per
    series give each hour's offsets, which are added back.  Hours follow x,
    so the result equals one ordered pass over the series, and a series
    holding a large share of all rows is spread over its hours."""
    bucket = F.date_trunc("hour", F.col(x))
    within = Window.partitionBy(series, "_bucket").orderBy(F.col(x), F.col(key))
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.withColumn("_bucket", bucket).withColumn("_local_seq", F.row_number().over(within))
    aggs = [F.count(F.lit(1)).alias("_n")]
    if y is not None:
        rows = rows.withColumn("_local_sum", F.sum(F.col(y)).over(running))
        aggs.append(F.sum(F.col(y)).alias("_s"))
    earlier = Window.partitionBy(series).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = df.withColumn("_bucket", bucket).groupBy(series, "_bucket").agg(*aggs)
    offsets = buckets.select(series, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_seq_before"),
                             *([F.sum("_s").over(earlier).alias("_sum_before")] if y is not None else []))
    out = rows.join(offsets, [series, "_bucket"]).withColumn("seq", F.col("_seq_before") + F.col("_local_seq"))
    if y is not None:
        out = out.withColumn("running", F.coalesce(F.col("_sum_before"), F.lit(0.0)) + F.col("_local_sum"))
    return out.drop("_bucket", "_local_seq", "_local_sum", "_seq_before", "_sum_before")


def prepare_series(points: DataFrame, series: str = "metric", key: str = "point_id",
                   x: str = "x_at", y: str = "y") -> DataFrame:
    """Clean points numbered with ``seq`` from 1 in ascending x, ties by key."""
    return numbered_within(clean_points(points, key, x, y), series, x, key)


def running_total(points: DataFrame, series: str = "metric", key: str = "point_id",
                  x: str = "x_at", y: str = "y") -> DataFrame:
    """Clean points with ``seq`` and the cumulative ``running`` y per series
    in x order (ties by key)."""
    return numbered_within(clean_points(points, key, x, y), series, x, key, y)


def series_endpoints(points: DataFrame, series: str = "metric", key: str = "point_id",
                     x: str = "x_at", y: str = "y") -> DataFrame:
    """First and last point of each series (least / greatest x, ties by key)
    and the number of points, from one partially aggregated group-by."""
    order = F.struct(F.col(x), F.col(key))
    return points.groupBy(series).agg(
        F.min_by(F.col(x), order).alias("first_at"),
        F.min_by(F.col(y), order).alias("first_y"),
        F.max_by(F.col(x), order).alias("last_at"),
        F.max_by(F.col(y), order).alias("last_y"),
        F.count(F.lit(1)).alias("points"))


def split_targets(targets: DataFrame, series: str = "metric", at: str = "target_at",
                  value: str = "target") -> tuple[DataFrame, DataFrame]:
    """(constant targets, milestones).  Rows without a target value are
    ignored; a constant target wins, so its series' milestones are dropped."""
    usable = targets.where(F.col(value).isNotNull()).dropDuplicates([series, at])
    constants = (usable.where(F.col(at).isNull())
                 .groupBy(series).agg(F.first(value).alias("target")))
    milestones = (usable.where(F.col(at).isNotNull())
                  .join(constants.select(series), series, "left_anti")
                  .select(series, F.col(at).alias("x_at"), F.col(value).alias("target")))
    return constants, milestones


def target_path(endpoints: DataFrame, targets: DataFrame, series: str = "metric") -> DataFrame:
    """Per series with points and targets: ``(pos, x_at, target)``.

    A constant target c gives (1, first_at, c) and (2, last_at, c).
    Milestones give (1, first_at, first_y) and then the milestones in
    ascending x as 2, 3, ...
    """
    constants, milestones = split_targets(targets, series)
    const_rows = (endpoints.join(constants, series)
                  .select(series, F.explode(F.array(
                      F.struct(F.lit(1).alias("pos"), F.col("first_at").alias("x_at"),
                               F.col("target").alias("target")),
                      F.struct(F.lit(2).alias("pos"), F.col("last_at").alias("x_at"),
                               F.col("target").alias("target")))).alias("_p"))
                  .select(series, "_p.*"))
    order = Window.partitionBy(series).orderBy("x_at")
    mile_rows = (milestones.join(endpoints.select(series), series)
                 .withColumn("pos", (F.row_number().over(order) + 1).cast("int"))
                 .select(series, "pos", "x_at", "target"))
    starts = (endpoints.join(milestones.select(series).distinct(), series)
              .select(series, F.lit(1).alias("pos"), F.col("first_at").alias("x_at"),
                      F.col("first_y").alias("target")))
    return const_rows.unionByName(starts).unionByName(mile_rows)


def path_arrays(path: DataFrame, series: str = "metric") -> DataFrame:
    """Each series' path as one array sorted by pos.  A path has a handful of
    entries (one per milestone), so the array is small."""
    return path.groupBy(series).agg(
        F.array_sort(F.collect_list(F.struct("pos", "x_at", "target"))).alias("path"))


def next_on_path(path_col: str, x) -> F.Column:
    """The first path entry (least pos) whose x_at is at or after ``x``."""
    return F.try_element_at(F.filter(F.col(path_col), lambda e: e["x_at"] >= x), F.lit(1))


def next_milestone(points: DataFrame, path: DataFrame, series: str = "metric",
                   x: str = "x_at") -> DataFrame:
    """Forward as-of join: each point gets the next path entry at or after its
    x (NULL after the last).  Points join their series' small path array by
    series key, so no pairwise point x entry rows are produced and no second
    shuffle is needed to pick the entry."""
    arrays = path_arrays(path, series)
    hit = next_on_path("path", F.col(x))
    return (points.join(arrays, series)
            .withColumn("target_at", hit["x_at"])
            .withColumn("target", hit["target"])
            .drop("path"))


def milestone_progress(endpoints: DataFrame, path: DataFrame, series: str = "metric") -> DataFrame:
    """Progress toward the next milestone at the last point.

    t is the path entry at or after last_at.  Rising when first_y is below
    the final milestone: last_y / t.  Otherwise (first_y - last_y) /
    (first_y - t).  NULL when t is NULL or the divisor is 0."""
    arrays = path_arrays(path, series)
    t = next_on_path("path", F.col("last_at"))["target"]
    final = F.try_element_at(F.col("path"), F.lit(-1))["target"]
    rising = F.col("first_y") < final
    progress = F.when(rising, F.try_divide(F.col("last_y"), t)).otherwise(
        F.try_divide(F.col("first_y") - F.col("last_y"), F.col("first_y") - t))
    return (endpoints.join(arrays, series)
            .select(series, "first_y", "last_y", t.alias("t"), rising.alias("rising"),
                    progress.alias("progress")))


def target_progress(endpoints: DataFrame, constants: DataFrame, series: str = "metric") -> DataFrame:
    """Latest value over a constant target; NULL when the target is 0."""
    return (endpoints.join(constants, series)
            .select(series, "last_y", "target",
                    F.try_divide(F.col("last_y"), F.col("target")).alias("progress")))


def progress(endpoints: DataFrame, targets: DataFrame, series: str = "metric") -> DataFrame:
    """Endpoints with target and progress for every series.  A constant
    target c wins: progress = last_y / c.  Milestones: the target is the
    first path entry at or after the last point; rising paths (first_y below
    the final milestone) give last_y / target, others (first_y - last_y) /
    (first_y - target).  NULL without targets or on a zero divisor."""
    constants, _ = split_targets(targets, series)
    arrays = path_arrays(target_path(endpoints, targets, series), series)
    entry = next_on_path("path", F.col("last_at"))
    final = F.try_element_at(F.col("path"), F.lit(-1))["target"]
    t = F.coalesce(F.col("_c"), entry["target"])
    rising = F.col("first_y") < final
    value = (F.when(F.col("_c").isNotNull(), F.try_divide(F.col("last_y"), F.col("_c")))
              .when(rising, F.try_divide(F.col("last_y"), t))
              .otherwise(F.try_divide(F.col("first_y") - F.col("last_y"), F.col("first_y") - t)))
    return (endpoints.join(constants.withColumnRenamed("target", "_c"), series, "left")
            .join(arrays, series, "left")
            .select(series, "first_at", "first_y", "last_at", "last_y",
                    t.alias("target"), value.alias("progress")))
