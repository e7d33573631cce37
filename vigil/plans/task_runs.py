"""When alert tasks would have run, and what each run put into the outbox."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.json import int_list_field, parse_object, string_field
from vigil.functions.time import calendar_match, within_hours
from vigil.operators.alerts import cooldown_fire, task_settings, with_slots
from vigil.operators.validation import validate_records
from vigil.plans.alert_checks import task_checks
from vigil.plans.messages import NOT_FOUND, route_to_destinations
from vigil.plans.tasks import SLOT_FIELDS, TASK_FIELDS, alert_tasks
from vigil.session import join_path, run_folder
from vigil.sources.sinks import write_batches
from vigil.sources.tables import read_table

MAKERS = ("exist", "feed_card", "not_exist")


def active_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid, active alert tasks with their message maker, destinations, calendar,
    send slots and mute period."""
    tasks = validate_records(alert_tasks(spark, data_dir), "task", TASK_FIELDS, {"operateTimes": SLOT_FIELDS}).where("valid")
    task = parse_object(F.col("task"))
    active = tasks.select(
        F.col("id").alias("task_id"), string_field(task, "active").alias("active"), string_field(task, "msgMaker").alias("maker"),
        string_field(task, "robot").alias("robot"), int_list_field(task, "days").alias("days"),
        int_list_field(task, "weekdays").alias("weekdays")).where((F.col("active") == "1") & F.col("maker").isin(*MAKERS))
    return active.join(task_settings(tasks), "task_id")


def unmet(maker: Column, row_count: Column) -> Column:
    """Whether a run has nothing to send: rows, where there should be none, or none."""
    return F.when(maker == "not_exist", row_count > 0).otherwise(row_count <= 0)


def task_run_outbox(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per run of a valid, active alert task and destination.

    A check is a run if the task's calendar, the quiet hours, an unused send
    slot and the cooldown since the task's last run all allow it.  A run whose
    condition isn't met is empty: it uses its slot and starts the cooldown, but
    sends nothing, so its delivery code is 0.  Rows are stored by day, and doing
    the job again with the same ``out_dir`` replaces the days it writes; deliveries
    that failed are stored as error rows beside them.
    """
    active = active_tasks(spark, data_dir)
    checks = task_checks(spark, data_dir).where(F.col("row_count").isNotNull()).select("task_id", "check_id", "ts", "row_count")
    allowed = (checks.join(active.select("task_id", "days", "weekdays"), "task_id")
               .where(calendar_match(F.col("ts"), F.col("days"), F.col("weekdays"), "all") & within_hours(F.col("ts"))))
    slotted = with_slots(allowed, active.select("task_id", "slots", "mute")).where(~F.col("has_slots") | F.col("slot").isNotNull())
    runs = (cooldown_fire(slotted, F.col("mute"), F.col("slot")).select("check_id")
            .join(checks, "check_id").join(active.select("task_id", "maker", "robot"), "task_id"))
    outbox = (route_to_destinations(runs.withColumn("is_empty", unmet(F.col("maker"), F.col("row_count"))), read_table(spark, data_dir, "destinations"))
              .select("task_id", "check_id", "ts", "destination", "is_empty",
                      F.when(F.col("is_empty") | F.col("known"), 0).otherwise(NOT_FOUND).alias("code"),
                      F.to_date("ts").alias("batch_id")))
    root = out_dir or run_folder(spark, "task_runs")
    write_batches(outbox, join_path(root, "outbox"))
    written = spark.read.schema(outbox.schema).parquet(join_path(root, "outbox"))
    write_batches(written.where("code <> 0").select(
        "batch_id", F.col("ts").alias("err_time"), F.lit("robot").alias("source"), "task_id", "check_id",
        F.concat(F.lit("unknown destination "), "destination").alias("repr"), F.lit(False).alias("reported")), join_path(root, "errors"))
    return written.select("task_id", "check_id", "ts", "destination", "is_empty", "code")
