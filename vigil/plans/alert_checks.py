"""Jobs over alert check results: previews, send slots and cooldowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.alerts import (
    cooldown_fire, fire_once_per_slot, slot_outcomes, task_settings, with_slots)
from vigil.operators.tables import preview
from vigil.operators.versions import drop_copies
from vigil.sources.tables import read_table

PREVIEW_ROWS = 10
COOLDOWN_SECONDS = 1800


def task_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check rows, one per check_id (re-deliveries are exact copies)."""
    return drop_copies(read_table(spark, data_dir, "task_checks"), "check_id")


def _settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return task_settings(read_table(spark, data_dir, "alert_tasks"))


def check_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest non-empty checks of each task with the task's total
    count of such checks.  The rank filter is applied per map task before the
    shuffle, and the count is a partial aggregate, so a busy task sends few
    rows."""
    rows = task_checks(spark, data_dir).where(F.col("row_count") > 0).select("task_id", "check_id", "ts")
    top = preview(rows, ["task_id"], [F.col("ts").desc(), F.col("check_id").desc()], PREVIEW_ROWS)
    return top.select("task_id", "check_id", F.col("rank").cast("int").alias("rank"), "total")


def _slotted(spark: SparkSession, data_dir: str) -> DataFrame:
    checks = task_checks(spark, data_dir).where(F.col("row_count").isNotNull())
    return with_slots(checks, _settings(spark, data_dir))


def fired_slot_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks matched to their task's daily send slots (one-hour grace),
    firing once per slot and day; tasks without slots fire every check."""
    fired = fire_once_per_slot(_slotted(spark, data_dir))
    return fired.select("check_id", "task_id", "day", F.col("slot").cast("int").alias("slot"), "ts")


def daily_slot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily outcome of every send slot of every task with slots."""
    slotted = _slotted(spark, data_dir)
    fired = fire_once_per_slot(slotted)
    return slot_outcomes(slotted, fired).select(
        "task_id", "day", F.col("slot").cast("int").alias("slot"), "status")


def cooled_down_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks emitted under a 30-minute cooldown per task: a check is emitted
    when more than the cooldown has passed since the task's last emitted
    check; muted checks do not restart the cooldown."""
    checks = task_checks(spark, data_dir).where(F.col("row_count").isNotNull())
    fired = cooldown_fire(checks, F.lit(COOLDOWN_SECONDS))
    return fired.select("task_id", "check_id", "ts")


def slot_cooldown_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty checks that match an unused daily slot and are past the
    task's own cooldown, evaluated together: a check outside every slot, or
    a muted one, neither uses its slot nor starts a cooldown."""
    checks = task_checks(spark, data_dir).where(F.col("row_count") > 0)
    slotted = with_slots(checks, _settings(spark, data_dir))
    candidates = slotted.where(~F.col("has_slots") | F.col("slot").isNotNull())
    fired = cooldown_fire(candidates, F.col("mute"), F.col("slot"))
    return fired.select("check_id", "task_id", "slot", "ts")
