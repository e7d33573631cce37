"""What doesn't happen: alert tasks that nobody checks, and send slots without a run.

No check of the task itself can tell.  Time goes on by the checks of all tasks, so a
silence or a missed slot is reported while the task still says nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.json import parse_object, string_field
from vigil.functions.time import calendar_match
from vigil.operators.alerts import SLOT_GRACE, with_slots
from vigil.plans.task_runs import active_tasks
from vigil.session import join_path, run_folder
from vigil.sources.tables import read_table
from vigil.streaming.decisions import LATE, live_decisions
from vigil.streaming.state import merge_partitions, read_state, read_table_stream, run_available

SILENCE = "INTERVAL 24 HOURS"
FIRST_DAY, LAST_DAY = dt.date(2025, 1, 1), dt.date(2025, 6, 30)
SPANS = "day date, task_id long, first timestamp_ntz, last timestamp_ntz"


def _span(pool: DataFrame) -> DataFrame:
    return pool.groupBy("day", "task_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def silent_tasks(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stretches of more than 24 hours without a check of an active task, from the
    check before to the check after, if there is one yet.

    No silence fits between two checks of one day, so the stream keeps only the first
    and last check of each task and day.  A late check changes these and thereby every
    silence that it ends or splits."""
    root = out_dir or run_folder(spark, "silent_tasks")
    state = join_path(root, "spans")

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_partitions(spark, state, _span(batch.select(F.to_date("ts").alias("day"), "task_id", F.col("ts").alias("first"), F.col("ts").alias("last"))),
                         "day", _span)

    run_available(read_table_stream(spark, data_dir, "task_checks", max_files), join_path(root, "checkpoint"), sink)
    spans = read_state(spark, state, SPANS)
    tasks = read_table(spark, data_dir, "alert_tasks").where(
        string_field(parse_object(F.col("task")), "active") == "1").select(F.col("id").alias("task_id"))
    return silences(spans, tasks)


def silences(spans: DataFrame, tasks: DataFrame) -> DataFrame:
    """(task_id, silent_from, resumed_at) of every silence of ``tasks`` (task_id), given
    the first and last check of each task and day."""
    start, end = spans.agg(F.min("first"), F.max("last")).first()
    if start is None:
        return spans.sparkSession.createDataFrame([], "task_id long, silent_from timestamp_ntz, resumed_at timestamp_ntz")
    start, end = (F.lit(str(at)).cast("timestamp_ntz") for at in (start, end))
    # All time begins with a check and ends with one, whoever's they are.
    edges = tasks.select("task_id", F.explode(F.array(
        F.struct(start.alias("first"), start.alias("last"), F.lit(False).alias("own")),
        F.struct(end.alias("first"), end.alias("last"), F.lit(False).alias("own")))).alias("edge")).select("task_id", "edge.*")
    own = spans.join(tasks, "task_id", "left_semi").select("task_id", "first", "last", F.lit(True).alias("own"))
    in_time = Window.partitionBy("task_id").orderBy("first", "last", F.desc("own"))
    following = own.unionByName(edges).select(
        "task_id", F.col("last").alias("silent_from"), F.lead("first").over(in_time).alias("next"), F.lead("own").over(in_time).alias("own"))
    return following.where(F.expr(f"next > silent_from + {SILENCE}")).select("task_id", "silent_from", F.when(F.col("own"), F.col("next")).alias("resumed_at"))


def missed_slots(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None, close: bool = True) -> DataFrame:
    """Every send slot on a task's calendar that passed without a run, with the number
    of checks that fell into it.

    A slot is over once no check in its hour can arrive in time any more.  Until the
    input has ended (``close``), the latest arrival of any task tells how late it is."""
    root = out_dir or run_folder(spark, "missed_slots")
    decisions = live_decisions(spark, data_dir, root, max_files, close)
    tasks = active_tasks(spark, data_dir)
    day = F.explode(F.sequence(F.lit(FIRST_DAY), F.lit(LAST_DAY)))
    due = (tasks.select("task_id", "days", "weekdays", "slots", day.alias("day"))
           .where(calendar_match(F.col("day"), F.col("days"), F.col("weekdays"), "all"))
           .select("task_id", "day", F.explode(F.array_distinct("slots")).alias("slot")))
    if not close:
        now = read_table(spark, data_dir, "task_checks").agg(F.max("arrived_at")).first()[0]
        over = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(secs=(F.col("slot") + SLOT_GRACE + LATE).cast("decimal(18,6)"))
        due = due.where(over <= F.lit(str(now)).cast("timestamp_ntz"))
    seen = (with_slots(decisions.drop("slot"), tasks.select("task_id", "slots", "mute")).where("slot is not null")
            .groupBy("task_id", "day", "slot").agg(F.count("*").alias("checks"), F.bool_or(F.col("decision").isin("sent", "empty")).alias("run")))
    return (due.join(seen, ["task_id", "day", "slot"], "left").where("run is null or not run")
            .select("task_id", "day", "slot", F.coalesce("checks", F.lit(0)).alias("checks")))
