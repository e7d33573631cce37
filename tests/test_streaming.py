"""Streaming jobs: several micro-batches, restarts and late files give the
same final state as one pass over everything."""

import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from vigil.streaming import sql_text
from vigil.streaming.checks import first_daily_checks, hourly_monitor, task_alert_state
from vigil.streaming.errors import route_errors
from vigil.streaming.facts import region_daily_totals


def _split_table(spark, source_dir, target_dir, name, order, parts, where=None):
    """Write a table as several files in arrival order (one micro-batch each)."""
    df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
    if where is not None:
        df = df.where(where)
    df.repartitionByRange(parts, order).write.mode("append").parquet(os.path.join(target_dir, f"{name}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_first_checks_survive_restart_and_late_files(spark, small_dir, scratch_dir):
    data = os.path.join(scratch_dir, "in")
    _split_table(spark, small_dir, data, "task_checks", "arrived_at", 3, F.col("arrived_at") < "2025-06-01")
    out = os.path.join(scratch_dir, "out")
    first = _rows(first_daily_checks(spark, data, out, max_files=1))
    assert first == _rows(first_daily_checks(spark, data, out, max_files=1))
    _split_table(spark, small_dir, data, "task_checks", "arrived_at", 1, F.col("arrived_at") >= "2025-06-01")
    final = first_daily_checks(spark, data, out, max_files=1)
    assert_same_rows(final, sql_text("first_daily_checks"), small_dir)


def test_alert_state_is_order_free(spark, small_dir, scratch_dir):
    data = os.path.join(scratch_dir, "in")
    _split_table(spark, small_dir, data, "task_checks", "arrived_at", 4)
    in_batches = _rows(task_alert_state(spark, data, os.path.join(scratch_dir, "a"), max_files=1))
    at_once = _rows(task_alert_state(spark, data, os.path.join(scratch_dir, "b")))
    assert in_batches == at_once
    assert_same_rows(task_alert_state(spark, data, os.path.join(scratch_dir, "a")),
                     sql_text("task_alert_state"), small_dir)


def test_hourly_monitor_loses_no_late_check(spark, small_dir, scratch_dir):
    whole = _rows(hourly_monitor(spark, small_dir, os.path.join(scratch_dir, "whole")))
    data, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    # The oldest checks arrive last, months late.
    _split_table(spark, small_dir, data, "task_checks", "arrived_at", 2, F.col("ts") >= "2025-02-01")
    hourly_monitor(spark, data, out, max_files=1)
    _split_table(spark, small_dir, data, "task_checks", "arrived_at", 1, F.col("ts") < "2025-02-01")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        final = hourly_monitor(spark, data, out, max_files=1)
        assert _rows(final) == whole
        assert_same_rows(final, sql_text("hourly_monitor"), small_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_hour_is_reported_once_closed(spark, scratch_dir):
    # Made-up checks: the last hour may still get others.
    rows = [(1, 1, "2025-03-01 08:10:00", 5), (2, 1, "2025-03-01 10:59:59", 0), (3, 2, "2025-03-01 11:00:00", 2)]
    (spark.createDataFrame(rows, "check_id long, task_id long, ts string, row_count long")
     .withColumn("ts", F.col("ts").cast("timestamp_ntz")).write.parquet(scratch_dir + "/in/task_checks.parquet"))
    found = lambda close: {(row.task_id, str(row.window_start)[11:13], row.status) for row in hourly_monitor(
        spark, scratch_dir + "/in", scratch_dir + "/out", close=close).collect()}
    assert found(False) == {(1, "08", "present"), (1, "09", "absent")}
    assert found(True) == {(1, "08", "present"), (1, "09", "absent"), (2, "11", "present")}


def test_change_monitor_applies_corrections_once(spark, small_dir, scratch_dir):
    data = os.path.join(scratch_dir, "in")
    _split_table(spark, small_dir, data, "stock_facts", "loaded_at", 3)
    out = os.path.join(scratch_dir, "out")
    region_daily_totals(spark, data, out, max_files=1)
    again = region_daily_totals(spark, data, out, max_files=1)
    assert_same_rows(again, sql_text("region_daily_totals"), small_dir)


def test_errors_are_emitted_once(spark, small_dir, scratch_dir):
    data = os.path.join(scratch_dir, "in")
    _split_table(spark, small_dir, data, "error_log", "err_time", 2, F.col("err_time") < "2025-04-01")
    out = os.path.join(scratch_dir, "out")
    first = route_errors(spark, data, out, max_files=1)
    assert first.count() == first.dropDuplicates(["id", "recipient"]).count()
    before = _rows(first)
    assert _rows(route_errors(spark, data, out)) == before
    _split_table(spark, small_dir, data, "error_log", "err_time", 1, F.col("err_time") >= "2025-04-01")
    final = route_errors(spark, data, out)
    assert_same_rows(final, sql_text("route_errors"), small_dir)


def test_second_routing_run_remembers_the_first(spark, small_dir, scratch_dir):
    data = os.path.join(scratch_dir, "in")
    _split_table(spark, small_dir, data, "error_log", "err_time", 1)
    first = route_errors(spark, data)
    files = set(first.inputFiles())
    assert set(route_errors(spark, data).inputFiles()) == files


def test_replayed_error_batch_keeps_its_rows(spark, small_dir, scratch_dir):
    from vigil.streaming.errors import emit_error_batch
    errors = spark.read.parquet(os.path.join(small_dir, "error_log.parquet"))
    early, late = errors.where(F.col("err_time") < "2025-04-01"), errors.where(F.col("err_time") >= "2025-04-01")
    emitted = os.path.join(scratch_dir, "emitted")
    emit_error_batch(spark, emitted, early, 0)
    emit_error_batch(spark, emitted, late, 1)
    before = _rows(spark.read.parquet(emitted))
    emit_error_batch(spark, emitted, late, 1)
    emit_error_batch(spark, emitted, errors, 2)
    assert _rows(spark.read.parquet(emitted)) == before
