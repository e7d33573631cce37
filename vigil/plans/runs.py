"""Run every due report, and every active alert task, as batch jobs.

The due definitions (configuration rows) are the only rows the Spark driver
reads; the work itself runs once per distinct computation: identical gate
queries and section queries are run once and shared, all period-comparison
reports are computed together from one tagged scan, and every alert task is
evaluated in one plan over the check table.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.json import int_list_field, parse_object, string_field
from vigil.functions.time import calendar_match, wall_clock, within_hours
from vigil.operators.alerts import cooldown_fire, task_settings, with_slots
from vigil.operators.rules import flag_cells, rules_from_text
from vigil.operators.schedules import completion_marks, due_reports
from vigil.operators.versions import drop_copies
from vigil.plans.alert_messages import build_messages, message_settings
from vigil.plans.definitions import definition_checks
from vigil.plans.messages import route_to_destinations
from vigil.plans.runner import Outcome, reason, run_reports
from vigil.plans.scheduled import comparison_tables, multi_series_tables, one_by_one, progress_tables
from vigil.session import join_path, run_folder
from vigil.sources.sinks import write_batches, write_section
from vigil.sources.tables import read_table, register_tables

RUN_AT = dt.datetime(2025, 6, 30, 9, 0, 0)
SOURCE_TABLES = ["stock_facts", "metric_points", "kpi_targets"]


def change_reports(spark: SparkSession, infos: dict[int, dict], root: str) -> dict[int, Outcome]:
    """Template: period comparisons.  All reports over one table share a scan; their
    rows are the keys found on both dates."""
    outcomes: dict[int, Outcome] = {}
    paths = comparison_tables(spark, infos, root, outcomes)
    counts = dict(spark.read.parquet(*paths).where("section = 'compared'").select("report_id", "rank").collect()) if paths else {}
    return {number: outcomes.get(number) or Outcome(1, counts.get(number, 0)) for number in infos}


def table_reports(spark: SparkSession, infos: dict[int, dict], root: str, needs_rows: bool = False) -> dict[int, Outcome]:
    """Template: the results of queries, with the flags of the definition's colour
    rules.  Equal queries run once, several at a time.  With ``needs_rows``, nothing is
    sent if the first query finds nothing."""
    wanted = sorted({(sql, info.get("colors") or "") for info in infos.values() for sql in info.get("sql") or []})

    def run(query: tuple[str, str]) -> int | str:
        path = join_path(root, f"q{wanted.index(query)}")
        try:
            section = spark.sql(query[0])
            rules = [rule for rule in rules_from_text(query[1]) if rule.column in section.columns]
            if rules:  # they read the section before it is written; a cached one keeps its order
                section.persist()
            try:
                write_section(flag_cells(section, rules) if rules else section, path)
            finally:
                section.unpersist()
            return spark.read.parquet(path).count()
        except Exception as exc:
            return reason(exc)

    with ThreadPoolExecutor(8) as pool:
        results = dict(zip(wanted, pool.map(run, wanted)))
    outcomes = {}
    for number, info in infos.items():
        found = [results[sql, info.get("colors") or ""] for sql in info.get("sql") or []]
        errors = [result for result in found if isinstance(result, str)] or ["no section query"] * (not found)
        outcomes[number] = Outcome(error=errors[0]) if errors else Outcome(len(found), sum(found), not needs_rows or found[0] > 0)
    return outcomes


def series_reports(spark: SparkSession, infos: dict[int, dict], root: str) -> dict[int, Outcome]:
    """Template: several series side by side; rows are the keys that any series has."""
    paths, errors = multi_series_tables(spark, infos, root)
    found = spark.read.parquet(*paths).where("found").groupBy("report_id").agg(F.count_distinct("group_key")).collect() if paths else []
    return _settled(infos, errors, {number: (1, rows) for number, rows in found}, (1, 0))


def progress_reports(spark: SparkSession, infos: dict[int, dict], root: str) -> dict[int, Outcome]:
    """Template: progress of series toward targets; series without a point have no
    table."""
    errors: dict[int, str] = {}
    paths = one_by_one(lambda some: progress_tables(spark, some, root + "-ends"), infos, root, errors)
    found = spark.read.parquet(*paths).groupBy("report_id").agg(F.count("*"), F.sum("points")).collect() if paths else []
    return _settled(infos, errors, {number: (tables, rows) for number, tables, rows in found}, (0, 0))


def _settled(infos: dict[int, dict], errors: dict[int, str], counts: dict[int, tuple], nothing: tuple) -> dict[int, Outcome]:
    return {number: Outcome(error=errors[number]) if number in errors else Outcome(*counts.get(number, nothing)) for number in infos}


BUILT_IN = {
    "two_date_diff": change_reports, "lines": progress_reports, "multi_lines": series_reports, "tables": table_reports,
    "simple": partial(table_reports, needs_rows=True)}


def run_due_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all reports due at the run moment and return one outcome for each.

    A definition that doesn't pass its checks fails like one that can't be computed.
    Sent and empty reports are marked complete in the definitions, which are written
    anew; failed ones stay due."""
    root = out_dir or run_folder(spark, "report_batch")
    defs = read_table(spark, data_dir, "report_defs")
    problem = F.when(F.size("receivers") == 0, "no receiver").alias("problem")
    due = due_reports(defs, RUN_AT).join(definition_checks(spark, data_dir).select("id", problem), "id")
    register_tables(spark, data_dir, SOURCE_TABLES)
    outcomes = run_reports(spark, due.select("id", "builder_name", "info", "creator", "problem").collect(), BUILT_IN, root, RUN_AT)
    done = outcomes.where("status <> 'failed'").select("report_id", wall_clock(RUN_AT).alias("dt"), F.lit("sys").alias("trigger"))
    log = read_table(spark, data_dir, "delivery_log").select("report_id", "dt", "trigger").unionByName(done)
    write_section(completion_marks(defs, log, RUN_AT.date()), join_path(root, "report_defs"))
    return outcomes


def due_report_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What became of every due report: sent, empty or failed, with the number of its
    tables and their rows."""
    return run_due_reports(spark, data_dir, out_dir).select(F.col("report_id").alias("id"), "status", "sections", "rows")


def run_alert_tasks(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    force: bool = False, test: bool = False) -> DataFrame:
    """Evaluate every active alert task over its checks in one plan:
    calendar lists (every non-empty list must match), quiet hours, the gate
    (a failed evaluation never alerts), the task's condition (rows for
    'exist' and 'feed_card', no rows for 'not_exist'), send slots together
    with the cooldown, the message that the task's template makes of its query,
    routing to destinations with a status per destination, and a logged outbox
    partitioned by day.  Tasks whose query or template fails send nothing and have a
    row in ``templates/errors``.
    ``force`` and ``test`` skip everything that depends on the time: calendar,
    quiet hours, send slots and cooldown.  ``test`` also marks every outbox row as
    a test and its title with '[TEST]'.  Returns the outbox rows."""
    tasks = read_table(spark, data_dir, "alert_tasks")
    v = parse_object(F.col("task"))
    config = tasks.select(
        F.col("id").alias("task_id"),
        string_field(v, "active").alias("active"), string_field(v, "msgMaker").alias("maker"),
        string_field(v, "robot").alias("robot"),
        int_list_field(v, "days").alias("days"), int_list_field(v, "weekdays").alias("weekdays"))
    active = config.where(F.col("active") == "1")
    checks = (drop_copies(read_table(spark, data_dir, "task_checks"), "check_id")
              .join(active, "task_id")
              .where(F.col("row_count").isNotNull()))
    at_any_time = force or test
    if not at_any_time:
        checks = (checks.where(calendar_match(F.col("ts"), F.col("days"), F.col("weekdays"), "all"))
                  .where(within_hours(F.col("ts"))))
    wanted = (F.when(F.col("maker") == "not_exist", F.col("row_count") == 0)
               .otherwise(F.col("row_count") > 0))
    if at_any_time:
        fired = checks.where(wanted).select("task_id", "check_id", "ts")
    else:
        slotted = with_slots(checks.where(wanted), task_settings(tasks))
        candidates = slotted.where(~F.col("has_slots") | F.col("slot").isNotNull())
        fired = cooldown_fire(candidates, F.col("mute"), F.col("slot"))
    root = out_dir or run_folder(spark, "alert_run")
    settings = message_settings(tasks).where("active = '1'")
    messages = build_messages(spark, data_dir, join_path(root, "templates"), settings, "[TEST]" if test else "").select("task_id", "text", "payload")
    fired = (fired.select("task_id", "check_id", "ts").join(messages, "task_id")
             .join(active.select("task_id", F.coalesce("robot", F.lit("")).alias("robot")), "task_id"))
    outbox = route_to_destinations(fired, read_table(spark, data_dir, "destinations")).select(
        F.to_date("ts").alias("batch_id"), "task_id", "check_id", "ts", "destination",
        F.when(F.col("known"), F.lit(0)).otherwise(F.lit(404)).alias("code"), "text", "payload",
        F.lit(False).alias("is_empty"), F.lit(test).alias("test"))
    path = join_path(root, "outbox")
    write_batches(outbox, path)
    return spark.read.parquet(path)

