"""Streaming jobs over alert check results.

Each job reads ``task_checks`` as a file stream (arrival order), keeps its
progress in a checkpoint, and maintains a keyed state table through
idempotent merges, so a restart neither repeats nor loses rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.session import join_path, run_folder
from vigil.streaming.state import merge_partitions, read_state, read_table_stream, run_available

DAY_START = dt.time(8, 0, 0)
STATE_BUCKETS = 64
HOUR = "1 hour"


def _earliest_per_task_day(pool: DataFrame) -> DataFrame:
    order = Window.partitionBy("task_id", "day").orderBy("ts", "check_id")
    return pool.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1).drop("_r")


def first_daily_checks(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """At most one check per task and day: the earliest at or after 08:00
    (ties by check id), maintained from the check stream.  Re-delivered and
    late rows are harmless: the merge keeps the minimum per (task, day)."""
    root = out_dir or run_folder(spark, "once_per_day")
    state = join_path(root, "state")
    start = DAY_START.strftime("%H:%M:%S")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.where(F.date_format("ts", "HH:mm:ss") >= F.lit(start))
                .select("task_id", F.to_date("ts").alias("day"), "check_id", "ts"))
        merge_partitions(spark, state, rows, "day", _earliest_per_task_day)

    run_available(read_table_stream(spark, data_dir, "task_checks", max_files), join_path(root, "checkpoint"), sink)
    out = read_state(spark, state, "task_id long, day date, check_id long, ts timestamp_ntz")
    return out.select("task_id", "day", "check_id", "ts")


def _task_state(pool: DataFrame) -> DataFrame:
    """Combine state rows and new check summaries per task: greatest run
    time, status of the greatest (ts, check id), greatest non-empty run.
    Every part is a maximum, so the merge is order-free and idempotent."""
    return pool.groupBy("bucket", "task_id").agg(
        F.max("last_run_at").alias("last_run_at"),
        F.max_by("last_status", "last_key").alias("last_status"),
        F.max("last_key").alias("last_key"),
        F.max("last_send_at").alias("last_send_at"))


def check_summaries(checks: DataFrame) -> DataFrame:
    """Per task, the state contribution of a batch of checks (pre-aggregated
    before it meets the state table)."""
    status = (F.when(F.col("row_count") > 0, F.lit("sent"))
               .when(F.col("row_count") == 0, F.lit("empty"))
               .otherwise(F.lit("failed")))
    key = F.struct(F.col("ts").alias("ts"), F.col("check_id").alias("check_id"))
    return checks.groupBy("task_id").agg(
        F.max("ts").alias("last_run_at"),
        F.max_by(status, key).alias("last_status"),
        F.max(key).alias("last_key"),
        F.max(F.when(F.col("row_count") > 0, F.col("ts"))).alias("last_send_at"),
    ).withColumn("bucket", F.pmod(F.xxhash64("task_id"), F.lit(STATE_BUCKETS)).cast("int"))


def task_alert_state(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Per-task alert state (last run, last status, last non-empty run)
    upserted from the check stream into a keyed state table.  Late rows older
    than the stored state never roll it back, and replaying a batch changes
    nothing."""
    root = out_dir or run_folder(spark, "alert_state")
    state = join_path(root, "state")

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_partitions(spark, state, check_summaries(batch), "bucket", _task_state)

    run_available(read_table_stream(spark, data_dir, "task_checks", max_files), join_path(root, "checkpoint"), sink)
    out = read_state(spark, state,
                     "bucket int, task_id long, last_run_at timestamp_ntz, last_status string, "
                     "last_key struct<ts:timestamp_ntz,check_id:bigint>, last_send_at timestamp_ntz")
    return out.select("task_id", "last_run_at", "last_status", "last_send_at")


def hourly_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   max_files: int | None = None, close: bool = True) -> DataFrame:
    """Hourly presence and absence alerts per task over the check stream.

    Every check is kept once in a state table, and each batch counts the days it
    touches anew in event-time hours.  However late a check arrives, it counts in
    its own hour, and stops and restarts change nothing.  Timestamps have no time
    zone, so neither do the hours.

    An hour is reported once it is closed: when a check of a later hour has
    arrived or, with ``close``, when the available input is used up.  Late checks
    correct it.  Absence (an hour without any check between a task's first and
    last hour) is read off the closed hours."""
    root = out_dir or run_folder(spark, "hourly_monitor")
    checks, hours = join_path(root, "checks"), join_path(root, "hours")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.to_date("ts").alias("day"), "check_id", "task_id", "ts", "row_count")
        days = merge_partitions(spark, checks, rows, "day", lambda pool: pool.dropDuplicates(["check_id"]))
        if days:
            (hourly_counts(read_state(spark, checks).where(F.col("day").isin(days)))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(hours))

    run_available(read_table_stream(spark, data_dir, "task_checks", max_files), join_path(root, "checkpoint"), sink)
    counted = read_state(spark, hours, "task_id long, window_start timestamp_ntz, n long, day date").drop("day")
    if not close:
        latest = counted.agg(F.max("window_start")).first()[0]
        counted = counted.where(F.col("window_start") < F.lit(latest))
    return presence_and_absence(counted)


def hourly_counts(checks: DataFrame) -> DataFrame:
    """Checks with rows (n) per task and event-time hour; hours never cross a day."""
    return (checks.groupBy("day", "task_id", F.window("ts", HOUR).alias("hour"))
            .agg(F.count_if(F.col("row_count") > 0).alias("n"))
            .select("task_id", F.col("hour.start").alias("window_start"), "n", "day"))


def presence_and_absence(hours: DataFrame) -> DataFrame:
    """'present' hours (n > 0) and 'absent' hours (no check at all) between
    each task's first and last hour; hours with only empty checks give no
    row.  Each task expands its own hour range, so no join builds the grid."""
    span = hours.groupBy("task_id").agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    grid = span.select("task_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("window_start"))
    absent = (grid.join(hours.select("task_id", "window_start"), ["task_id", "window_start"], "left_anti")
              .select("task_id", "window_start", F.lit("absent").alias("status"), F.lit(0).cast("long").alias("n")))
    present = hours.where(F.col("n") > 0).select("task_id", "window_start", F.lit("present").alias("status"), "n")
    return present.unionByName(absent)
