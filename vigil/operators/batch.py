"""Many reports of one template in one Spark job.

A batch of period-comparison reports over the same table shares one scan:
each row is tagged with every report it belongs to (its filter holds and its
day is one of that report's two days) and exploded into (report, key,
detail, value, side) rows, which feed grouped aggregates keyed by report.
The tags multiply rows only map-side, before partial aggregation, so the
shuffle carries per-report groups, not rows.  Per-report parameters
(aggregate, threshold, drill sizes) enter the plan as literal maps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.periods import ratio

MONEY = "decimal(38,2)"
_VALUE = "decimal(38,6)"


@dataclass(frozen=True)
class ChangeSpec:
    """One period-comparison report: key and detail expressions, the measure
    and its aggregate (sum, count, avg, min, max; ``distinct`` for count and
    sum of distinct values), look-back interval, threshold, drill sizes, an
    optional row filter and link expression."""

    report_id: int
    key: str
    detail: str
    value: str
    aggregate: str = "sum"
    distinct: bool = False
    interval: int = 0
    threshold: float = 1.0
    show_details: int = 0
    detail_limit: int = 0
    where: str | None = None
    link: str | None = None


def _map(values: dict) -> Column:
    pairs = []
    for k, v in values.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def resolve_batch_periods(facts: DataFrame, specs: Sequence[ChangeSpec], date: str = "day") -> dict:
    """Per report, (previous, current) or None when a day is missing.  The facts are
    read once, for the days on which each distinct filter holds; current days, and then
    baselines per distinct (filter, interval), come from those."""
    wheres = sorted({s.where or "" for s in specs})
    cond = {w: F.coalesce(F.expr(w), F.lit(False)) if w else F.lit(True) for w in wheres}
    days = facts.groupBy(F.col(date).alias("at")).agg(*[F.bool_or(cond[w]).alias(f"w{i}") for i, w in enumerate(wheres)]).persist()
    try:
        holds = {w: F.col(f"w{i}") for i, w in enumerate(wheres)}
        row = days.agg(*[F.max(F.when(holds[w], F.col("at"))).alias(f"c{i}") for i, w in enumerate(wheres)]).first()
        current = {w: row[f"c{i}"] for i, w in enumerate(wheres)}
        pairs = sorted({(s.where or "", s.interval) for s in specs if current[s.where or ""] is not None})
        baselines = {}
        if pairs:
            cols = [F.max(F.when(holds[w] & (F.col("at") < F.lit(current[w] - dt.timedelta(days=iv))), F.col("at")))
                    .alias(f"p{i}") for i, (w, iv) in enumerate(pairs)]
            prow = days.agg(*cols).first()
            baselines = {pair: prow[f"p{i}"] for i, pair in enumerate(pairs)}
    finally:
        days.unpersist()
    out = {}
    for s in specs:
        cur = current[s.where or ""]
        prev = baselines.get((s.where or "", s.interval))
        out[s.report_id] = None if cur is None or prev is None else (prev, cur)
    return out


def compared_rows(facts: DataFrame, periods: dict, date: str = "day") -> DataFrame:
    """The facts of all days that any report compares."""
    return facts.where(F.col(date).isin(sorted({day for days in periods.values() if days for day in days})))


def tag_rows(facts: DataFrame, specs: Sequence[ChangeSpec], periods: dict, date: str = "day") -> DataFrame:
    """(report_id, key, detail, v, is_cur, link) rows: every fact row once per
    report whose filter holds on one of that report's two days.  Reports
    whose periods did not resolve are skipped."""
    specs = [s for s in specs if periods.get(s.report_id) is not None]
    tags = []
    for s in specs:
        prev, cur = periods[s.report_id]
        on = F.col(date).isin(F.lit(prev), F.lit(cur))
        if s.where:
            on = on & F.coalesce(F.expr(s.where), F.lit(False))
        tags.append(F.when(on, F.struct(
            F.lit(s.report_id).cast("long").alias("report_id"),
            F.expr(s.key).cast("string").alias("key"),
            F.expr(s.detail).cast("string").alias("detail"),
            F.coalesce(F.expr(s.value).cast(_VALUE), F.lit(0).cast(_VALUE)).alias("v"),
            (F.col(date) == F.lit(cur)).alias("is_cur"),
            (F.expr(s.link).cast("string") if s.link else F.lit(None).cast("string")).alias("link"))))
    # Few rows are on a day that any report compares, and only those are tried for each.
    few = compared_rows(facts, {s.report_id: periods[s.report_id] for s in specs}, date)
    return few.select(F.explode(F.array(*tags)).alias("t")).where("t is not null").select("t.*")


def _side_aggs(distinct: bool) -> list[Column]:
    cols = []
    for side, flag in (("p", ~F.col("is_cur")), ("c", F.col("is_cur"))):
        v = F.when(flag, F.col("v"))
        cols += [F.sum(v).alias(f"{side}_sum"), F.count(v).alias(f"{side}_count"),
                 F.min(v).alias(f"{side}_min"), F.max(v).alias(f"{side}_max"),
                 F.count_if(flag).alias(f"{side}_rows")]
        if distinct:
            cols += [F.count_distinct(v).alias(f"{side}_cd"), F.sum_distinct(v).alias(f"{side}_sd")]
    return cols


def _merged_aggs() -> list[Column]:
    """The aggregates of :func:`_side_aggs`, but distinct ones, over groups that have them."""
    merge = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max, "rows": F.sum}
    return [f(f"{side}_{name}").alias(f"{side}_{name}") for side in "pc" for name, f in merge.items()]


def _pick(side: str, aggregate: Column, distinct: Column, with_distinct: bool) -> Column:
    plain = (F.when(aggregate == "count", F.col(f"{side}_count").cast(_VALUE))
              .when(aggregate == "avg", F.try_divide(F.col(f"{side}_sum"), F.col(f"{side}_count")).cast(_VALUE))
              .when(aggregate == "min", F.col(f"{side}_min"))
              .when(aggregate == "max", F.col(f"{side}_max"))
              .otherwise(F.col(f"{side}_sum")))
    if with_distinct:
        plain = (F.when(distinct & (aggregate == "count"), F.col(f"{side}_cd").cast(_VALUE))
                  .when(distinct & (aggregate == "avg"), F.try_divide(F.col(f"{side}_sd"), F.col(f"{side}_cd")).cast(_VALUE))
                  .when(distinct & (aggregate == "sum"), F.col(f"{side}_sd"))
                  .otherwise(plain))
    return F.coalesce(plain, F.lit(0).cast(_VALUE))


def change_report_batch(rows: DataFrame, specs: Sequence[ChangeSpec], periods: dict,
                        movers: int = 10, keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Stacked sections of every report whose periods resolved: 'total',
    'movers', one section per bucket, and 'detail' drill-downs, with
    ``report_id`` leading every row.  ``rows`` comes from :func:`tag_rows`.
    ``keep`` stores rows that several sections need, here the groups by key, so that
    they are computed once.  With it there is also a section 'compared' of one row per
    report, whose rank is the number of keys found on both days."""
    specs = [s for s in specs if periods.get(s.report_id) is not None]
    if not specs:
        return rows.sparkSession.createDataFrame(
            [], f"report_id long, section string, parent string, key string, previous {MONEY}, "
                f"current {MONEY}, change {MONEY}, ratio double, rank int")
    with_distinct = any(s.distinct for s in specs)
    aggregate = F.element_at(_map({s.report_id: s.aggregate for s in specs}), F.col("report_id"))
    distinct = F.element_at(_map({s.report_id: s.distinct for s in specs}), F.col("report_id"))
    threshold = F.element_at(_map({s.report_id: float(s.threshold) for s in specs}), F.col("report_id"))
    show = F.element_at(_map({s.report_id: s.show_details for s in specs}), F.col("report_id"))
    limit = F.element_at(_map({s.report_id: s.detail_limit for s in specs}), F.col("report_id"))

    def measured(df: DataFrame) -> DataFrame:
        return df.select(*[c for c in df.columns if c[:2] not in ("p_", "c_")],
                         _pick("p", aggregate, distinct, with_distinct).alias("previous"),
                         _pick("c", aggregate, distinct, with_distinct).alias("current"),
                         (F.col("p_rows") > 0).alias("in_prev"), (F.col("c_rows") > 0).alias("in_cur"))

    groups = rows.groupBy("report_id", "key").agg(*_side_aggs(with_distinct))
    if keep:
        groups = keep(groups)
    per_key = measured(groups)
    totals = measured(rows.groupBy("report_id").agg(*_side_aggs(True)) if with_distinct
                      else groups.groupBy("report_id").agg(*_merged_aggs()))
    diff = (per_key.where(F.col("key").isNotNull() & F.col("in_prev") & F.col("in_cur"))
            .withColumn("change", F.col("current") - F.col("previous"))
            .withColumn("ratio", ratio(F.col("change"), F.col("previous"))))
    tested = F.when(threshold <= 1, F.col("ratio")).otherwise(F.col("change").cast("double"))
    bucket = (F.when(tested.isNull(), F.lit(None).cast("string"))
               .when(tested >= threshold, F.lit("increase"))
               .when(tested <= -threshold, F.lit("decrease"))
               .otherwise(F.lit("normal")))
    direction = F.when(F.col("bucket") == "decrease", F.col("change")).otherwise(-F.col("change"))
    ranked = (diff.withColumn("bucket", bucket).where(F.col("bucket").isNotNull())
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("report_id", "bucket").orderBy(direction, F.col("key")))))
    movers_rank = Window.partitionBy("report_id").orderBy(F.abs(F.col("change")).desc(), F.col("key"))
    top = diff.withColumn("rank", F.row_number().over(movers_rank)).where(F.col("rank") <= movers)
    rising = (F.col("bucket") == "increase") | ((F.col("bucket") == "normal") & (F.col("change") >= 0))
    # A few keys of each report, so the rows need not move to meet them.
    parents = ranked.where(F.col("rank") <= show).select("report_id", "key", rising.alias("rising"))
    children = measured(rows.join(F.broadcast(parents.select("report_id", "key")), ["report_id", "key"], "left_semi")
                        .groupBy("report_id", "key", "detail").agg(*_side_aggs(with_distinct)))
    null_child = F.col("detail").isNull()
    kids = (children.join(parents, ["report_id", "key"])
            .where(F.when(F.col("rising"), F.col("in_cur")).otherwise(F.col("in_prev")))
            .withColumn("previous", F.when(F.col("rising") & null_child, F.lit(0).cast(_VALUE))
                        .otherwise(F.col("previous")))
            .withColumn("current", F.when(~F.col("rising") & null_child, F.lit(0).cast(_VALUE))
                        .otherwise(F.col("current")))
            .withColumn("change", F.col("current") - F.col("previous")))
    kid_order = Window.partitionBy("report_id", "key").orderBy(
        F.when(F.col("rising"), -F.col("change")).otherwise(F.col("change")), F.col("detail").asc_nulls_last())
    kids = kids.withColumn("rank", F.row_number().over(kid_order)).where(F.col("rank") <= limit)

    def shaped(df: DataFrame, section: Column, parent: Column, key: Column) -> DataFrame:
        return df.select("report_id", section.alias("section"), parent.cast("string").alias("parent"),
                         key.cast("string").alias("key"), F.col("previous").cast(MONEY).alias("previous"),
                         F.col("current").cast(MONEY).alias("current"),
                         (F.col("current") - F.col("previous")).cast(MONEY).alias("change"),
                         ratio(F.col("current") - F.col("previous"), F.col("previous")).alias("ratio"),
                         F.col("rank").cast("int").alias("rank"))

    none = F.lit(None)
    sections = (shaped(totals.withColumn("rank", F.lit(1)), F.lit("total"), none, none)
            .unionByName(shaped(top, F.lit("movers"), none, F.col("key")))
            .unionByName(shaped(ranked, F.col("bucket"), none, F.col("key")))
            .unionByName(shaped(kids, F.lit("detail"), F.col("key"), F.col("detail"))))
    if not keep:
        return sections
    both = F.count_if(F.col("key").isNotNull() & F.col("in_prev") & F.col("in_cur")).cast("int")
    compared = per_key.groupBy("report_id").agg(both.alias("rank")).withColumn("section", F.lit("compared"))
    return sections.unionByName(compared, allowMissingColumns=True)
