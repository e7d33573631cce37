"""Scheduled series reports, each with the options of its own definition.

Definitions are configuration rows, so the Spark driver reads them.  Definitions
that share a computation share one query, and a definition that can't be computed
is set aside with its error instead of failing the others.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators.batch import ChangeSpec, change_report_batch, compared_rows, resolve_batch_periods, tag_rows
from vigil.operators.reports import tagged_measures
from vigil.operators.series import progress
from vigil.plans.definitions import definition_checks, report_defs
from vigil.plans.runner import Outcome
from vigil.session import join_path, run_folder
from vigil.sources.sinks import stored, write_section
from vigil.sources.tables import register_tables

SOURCE_TABLES = ("stock_facts", "metric_points", "kpi_targets")
ERROR_SCHEMA = "report_id long, source string, repr string, reported boolean"
SERIES_SCHEMA = "report_id long, series string, group_key string, value double, key_pos int"
CHANGE_SCHEMA = ("report_id long, section string, parent string, key string, previous decimal(38,2), current decimal(38,2), "
                 "change decimal(38,2), ratio double, rank int")
PROGRESS_SCHEMA = ("report_id long, pos int, name string, points long, last_at timestamp_ntz, last_y double, "
                   "target double, progress double")


def live_definitions(spark: SparkSession, data_dir: str, template: str) -> dict[int, dict]:
    """Parameters of the valid, undeleted definitions of a template, by id."""
    valid = definition_checks(spark, data_dir).where("valid").select("id")
    rows = (report_defs(spark, data_dir).where((F.col("builder_name") == template) & F.col("delete_time").isNull())
            .join(valid, "id").select("id", "info").collect())
    return {row.id: json.loads(row.info) for row in rows}


def one_by_one(build: Callable[[dict], DataFrame], infos: dict[int, dict], path: str,
               errors: dict[int, str]) -> list[str]:
    """Write ``build(infos)`` below ``path``.  If that fails, each half of the
    definitions is built by itself, and so on; those that fail alone get an entry in
    ``errors``.  Returns the paths written."""
    try:
        write_section(build(infos), path)
        return [path]
    except Exception as exc:
        if len(infos) == 1:
            errors[next(iter(infos))] = str(exc).strip().splitlines()[0]
            return []
    numbers = list(infos)
    halves = numbers[:len(numbers) // 2], numbers[len(numbers) // 2:]
    return [found for n, half in enumerate(halves)
            for found in one_by_one(build, {number: infos[number] for number in half}, f"{path}-{n}", errors)]


def series_table(spark: SparkSession, infos: Mapping[int, dict], root: str) -> DataFrame:
    """The tables of multi-series definitions that have table, groupCol and conditions
    in common.  Their source is read once; its groups are kept below ``root``.

    Every key that any series has is a row of each.  Shares come first, then running
    sums in key order, which pass over gaps, then zeros for gaps; a definition
    switches each on or off.  Its key numbers that no series has are added without
    values."""
    info = next(iter(infos.values()))
    names = list(info["conditions"])
    measure = {number: (i["valueExpr"], i.get("having") or None) for number, i in infos.items()}
    measures = list(dict.fromkeys(measure.values()))
    found = stored(tagged_measures(spark.table(info["table"]), info["groupCol"], info["conditions"], measures)
                   .where("key is not null"), root)
    options = spark.createDataFrame(
        [(number, measures.index(measure[number]), bool(i.get("percent")), bool(i.get("cumsum")), bool(i.get("fillna")),
          [str(key) for key in i.get("keys") or []])
         for number, i in infos.items()],
        "report_id long, measure int, percent boolean, cumsum boolean, fillna boolean, keys array<string>")
    keys = found.select("measure", "key").distinct()
    grid = (keys.withColumn("series", F.explode(F.array(*map(F.lit, names)))).join(found, ["measure", "key", "series"], "left")
            # A handful of definitions, each with its own copy of the table.
            .join(F.broadcast(options), "measure"))
    series = Window.partitionBy("report_id", "series")
    share = F.try_divide("value", F.sum("value").over(series))
    grid = grid.withColumn("value", F.when(F.col("percent"), share).otherwise(F.col("value")))
    so_far = F.sum("value").over(series.orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    grid = grid.withColumn("value", F.when(F.col("cumsum"), so_far).otherwise(F.col("value")))
    grid = grid.withColumn("value", F.when(F.col("fillna"), F.coalesce("value", F.lit(0.0))).otherwise(F.col("value")))
    shown = grid.select("report_id", "series", F.col("key").cast("string").alias("group_key"), "value",
                        F.nullif(F.array_position("keys", F.col("key").cast("string")), F.lit(0)).cast("int").alias("key_pos"),
                        F.lit(True).alias("found"))
    asked = options.select("report_id", "measure", F.posexplode("keys").alias("at", "group_key")).groupBy(
        "report_id", "measure", "group_key").agg((F.min("at") + 1).cast("int").alias("key_pos"))
    absent = (asked.join(keys.select("measure", F.col("key").cast("string").alias("group_key")), ["measure", "group_key"], "left_anti")
              .select("report_id", F.explode(F.array(*map(F.lit, names))).alias("series"), "group_key",
                      F.lit(None).cast("double").alias("value"), "key_pos", F.lit(False).alias("found")))
    return shown.unionByName(absent)


def _finish(spark: SparkSession, root: str, paths: Sequence[str], schema: str, errors: Mapping[int, str]) -> DataFrame:
    write_section(spark.createDataFrame([(number, "mail", message, False) for number, message in errors.items()], ERROR_SCHEMA),
                  join_path(root, "errors"))
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def multi_series_tables(spark: SparkSession, infos: Mapping[int, dict], root: str) -> tuple[list[str], dict[int, str]]:
    """Write the table of every definition below ``root``; returns the paths and
    the errors by definition."""
    shared: dict[str, dict[int, dict]] = {}
    for number, info in infos.items():
        core = [info.get(name) for name in ("table", "groupCol", "conditions")]
        shared.setdefault(json.dumps(core), {})[number] = info
    errors: dict[int, str] = {}
    paths = [path for n, group in enumerate(shared.values())
             for path in one_by_one(lambda some: series_table(spark, some, root), group, join_path(root, f"series-{n}"), errors)]
    return paths, errors


def scheduled_multi_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The table that each live multi-series definition displays."""
    root = out_dir or run_folder(spark, "scheduled_multi_series")
    register_tables(spark, data_dir, SOURCE_TABLES)
    paths, errors = multi_series_tables(spark, live_definitions(spark, data_dir, "multi_lines"), root)
    return _finish(spark, root, paths, SERIES_SCHEMA, errors)


def target_rows(text: str | None) -> list[tuple[dt.datetime | None, float]]:
    """(at, target) of a target text: nothing, a number for the whole series, or
    a list of [date, value].  Raises ValueError for anything else."""
    value = json.loads(text) if text and text.strip() else []
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return [(None, float(value))]
    if not isinstance(value, list) or any(not isinstance(entry, list) or len(entry) != 2 for entry in value):
        raise ValueError(f"unreadable target: {text}")
    return [(dt.datetime.fromisoformat(str(at)), float(target)) for at, target in value]


def progress_tables(spark: SparkSession, infos: Mapping[int, dict], root: str) -> DataFrame:
    """Latest value and completion of every series of progress definitions.

    Each distinct query runs once, and what it finds is kept below ``root``.  A running
    sum ends at the sum of all values, so no series has to be put in order."""
    queries: dict[str, int] = {}
    members, targets = [], []
    for number, info in infos.items():
        for at, sql in enumerate(info["sql"]):
            name = f"{number}:{at + 1}"
            members.append((name, number, at + 1, info["names"][at], queries.setdefault(sql, len(queries)), bool(info.get("cumsum"))))
            targets += [(name, when, target) for when, target in target_rows(info["targets"][at])]
    points = None
    for sql, query in queries.items():
        rows = spark.sql(sql)
        x, y = (F.col(f"`{name}`") for name in rows.columns[:2])
        part = rows.select(F.lit(query).alias("query"), x.cast("timestamp_ntz").alias("x"), y.cast("double").alias("y"))
        points = part if points is None else points.union(part)
    place = F.struct("x", "y")
    ends = stored(points.where("x is not null and y is not null and not isnan(y)").groupBy("query")
                  .agg(F.count("*").alias("points"), F.min(place).alias("first"), F.max(place).alias("last"), F.sum("y").alias("total")), root)
    series = (spark.createDataFrame(members, "member string, report_id long, pos int, name string, query int, cumsum boolean")
              .join(ends, "query")
              .select("member", "report_id", "pos", "name", "points", F.col("first.x").alias("first_at"), F.col("first.y").alias("first_y"),
                      F.col("last.x").alias("last_at"), F.when(F.col("cumsum"), F.col("total")).otherwise(F.col("last.y")).alias("last_y")))
    goals = spark.createDataFrame(targets, "member string, target_at timestamp_ntz, target double")
    done = progress(series.select("member", "first_at", "first_y", "last_at", "last_y"), goals, "member")
    return (series.join(done.select("member", "target", "progress"), "member")
            .select("report_id", "pos", "name", "points", "last_at", "last_y", "target", "progress"))


def scheduled_progress(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest value and completion of each series of the live progress
    definitions."""
    root = out_dir or run_folder(spark, "scheduled_progress")
    register_tables(spark, data_dir, SOURCE_TABLES)
    errors: dict[int, str] = {}
    infos = live_definitions(spark, data_dir, "lines")
    paths = one_by_one(lambda some: progress_tables(spark, some, root), infos, join_path(root, "progress"), errors) if infos else []
    return _finish(spark, root, paths, PROGRESS_SCHEMA, errors)


def change_spec(number: int, info: Mapping) -> ChangeSpec:
    """The parameters of a period-comparison definition."""
    return ChangeSpec(
        report_id=number, key=info["mainCol"], detail=info["detailCol"], value=info["value"],
        aggregate=info.get("aggr") or "sum", distinct=bool(info.get("distinct")),
        interval=int(info.get("interval") or 0), threshold=float(info.get("threshold") or 1.0),
        show_details=int(info.get("showDetails") or 0), detail_limit=int(info.get("detailLimit") or 0),
        where=info.get("where") or None, link=info.get("linkExpr") or None)


def comparison_tables(spark: SparkSession, infos: Mapping[int, dict], root: str, outcomes: dict[int, Outcome]) -> list[str]:
    """Write the sections of all period-comparison definitions below ``root`` and
    return the paths.  Definitions over one table share its scans: one finds the days
    to compare, one keeps the rows of those days below ``root``, and all sections come
    from these.  Failures are put into ``outcomes``."""
    shared: dict[tuple, dict[int, dict]] = {}
    for number, info in infos.items():
        shared.setdefault((info.get("table"), info.get("date") or "day"), {})[number] = info
    paths, errors = [], {}
    for n, ((table, date), group) in enumerate(shared.items()):
        def build(some: dict[int, dict]) -> DataFrame:
            facts = spark.table(table)
            specs = [change_spec(number, info) for number, info in some.items()]
            periods = resolve_batch_periods(facts, specs, date)
            for number in (number for number, days in periods.items() if days is None):
                outcomes[number] = Outcome(error="no two days to compare")
            few = stored(compared_rows(facts, periods, date), root)
            sections = []
            # Distinct measures need other aggregates, which the rest should not pay for.
            for distinct in (False, True):
                own = [spec for spec in specs if spec.distinct == distinct and periods[spec.report_id]]
                if own:
                    sections.append(change_report_batch(tag_rows(few, own, periods, date), own, periods, keep=partial(stored, root=root)))
            return reduce(DataFrame.unionByName, sections) if sections else spark.createDataFrame([], CHANGE_SCHEMA)
        paths += one_by_one(build, group, join_path(root, f"changes-{n}"), errors)
    outcomes |= {number: Outcome(error=error) for number, error in errors.items()}
    return paths


def scheduled_comparisons(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ranked changes and drill-downs that each live period-comparison definition
    shows.  ``parent`` is the key that a detail row belongs to."""
    root = out_dir or run_folder(spark, "scheduled_comparisons")
    register_tables(spark, data_dir, SOURCE_TABLES)
    outcomes: dict[int, Outcome] = {}
    paths = comparison_tables(spark, live_definitions(spark, data_dir, "two_date_diff"), join_path(root, "sections"), outcomes)
    sections = _finish(spark, root, paths, CHANGE_SCHEMA, {number: outcome.error for number, outcome in outcomes.items()})
    keys = sections.where(F.col("section").isin("increase", "decrease", "normal")).withColumn("bucket", F.col("section"))
    details = sections.where("section = 'detail'").join(
        keys.select("report_id", F.col("key").alias("parent"), "bucket"), ["report_id", "parent"])
    return keys.unionByName(details).select("report_id", "parent", "key", "previous", "current", "change", "ratio", "bucket", "rank")
