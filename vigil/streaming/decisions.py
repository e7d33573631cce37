"""The alert runner as a stream: whether each check runs its task, and if not, why."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vigil.functions.time import calendar_match, within_hours
from vigil.operators.alerts import with_slots
from vigil.operators.cooldown import NO_SLOT, fired_rows, microseconds
from vigil.plans.messages import NOT_FOUND, route_to_destinations
from vigil.plans.task_runs import active_tasks, unmet
from vigil.session import join_path, run_folder
from vigil.sources.tables import read_table
from vigil.streaming.batches import add_batch, read_batches
from vigil.streaming.state import read_table_stream, run_available

# A check that arrives this long after its time is too late to run.
LATE = 3600
SECOND = 1_000_000
DAY = 86400 * SECOND

# The slot of a check that matches none, though its task has slots.
OUTSIDE = -2

DECISIONS = "check_id long, task_id long, ts timestamp_ntz, decision string, slot int"
OUTBOX = "check_id long, task_id long, ts timestamp_ntz, destination string, code int"

# Of each task: time and slot of its last run, and checks that wait for earlier ones.
_STATE = "last_time long, last_slot long, waiting binary, mute long"

# A check that waits.  A task may have millions of them, so each takes 25 bytes.
_WAITING = np.dtype([("id", "<i8"), ("time", "<i8"), ("slot", "<i8"), ("sends", "?")])

# Decisions passed on at once.
_ROWS = 100_000


def _instant(column: str) -> Column:
    """A timestamp without a time zone as one in UTC, whatever the session's zone is."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {column})"))


def _judged(ids: np.ndarray, times: np.ndarray, slots: np.ndarray, results: np.ndarray, mute: int,
            last_time: int | None, last_slot: int) -> tuple[np.ndarray, np.ndarray]:
    """Decisions on checks in the order of their times, and which of them are runs."""
    candidates = np.flatnonzero(slots != OUTSIDE)
    runs = candidates[fired_rows(times[candidates], slots[candidates], mute, last_time, last_slot)]
    before = np.searchsorted(runs, np.arange(len(ids)))
    known = np.concatenate([[-(1 << 62) if last_time is None else last_time], times[runs]])
    decisions = np.where(times - known[before] <= mute, "muted", "slot").astype(object)
    decisions[runs] = results[runs]
    return decisions, runs


def _decide(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Judge the checks of one task that no earlier one can precede any more.  A task
    whose last run no longer matters is forgotten."""
    last_time, last_slot, waiting, mute = state.get if state.exists else (None, NO_SLOT, b"", 0)
    parts = [np.frombuffer(waiting, _WAITING)]
    for batch in batches:
        settled = batch["settled"].notna()
        if settled.any():
            yield _decisions(key, *(batch.loc[settled, name].to_numpy() for name in ("check_id", "ts", "settled")))
        batch = batch[~settled]
        if len(batch):
            mute = int(batch["mute"].iloc[0]) * SECOND
            part = np.empty(len(batch), _WAITING)
            part["id"], part["time"] = batch["check_id"], microseconds(batch["ts"])
            part["slot"], part["sends"] = batch["day_slot"], batch["result"] == "sent"
            parts.append(part)
    checks = np.concatenate(parts)
    parts.clear()
    checks = checks[np.lexsort((checks["id"], checks["time"]))]
    complete = state.getCurrentWatermarkMs() * 1000 - LATE * SECOND
    ready = int(np.searchsorted(checks["time"], complete, "right"))
    now, later = checks[:ready], checks[ready:]
    if ready:
        results = np.array(["empty", "sent"], object)[now["sends"].astype(np.int8)]
        decisions, runs = _judged(now["id"], now["time"], now["slot"], results, mute, last_time, last_slot)
        used = np.full(ready, NO_SLOT)
        used[runs] = now["slot"][runs]
        for at in range(0, ready, _ROWS):
            part = slice(at, at + _ROWS)
            yield _decisions(key, now["id"][part], now["time"][part].astype("datetime64[us]"), decisions[part], used[part])
        if len(runs):
            last_time, last_slot = int(now["time"][runs[-1]]), int(used[runs[-1]])
    if len(later):
        needed_until = int(later["time"][0])
    elif last_time is None:
        needed_until = None
    else:
        needed_until = max(last_time + mute, (last_time // DAY + 1) * DAY if last_slot != NO_SLOT else 0)
    if needed_until is None or not len(later) and needed_until <= complete:
        if state.exists:
            state.remove()
        return
    state.update((last_time, last_slot, later.tobytes(), mute))
    state.setTimeoutTimestamp(max((needed_until + LATE * SECOND) // 1000, state.getCurrentWatermarkMs()) + 1)


def _decisions(key: tuple, ids, times, decisions, day_slots=None) -> pd.DataFrame:
    used = pd.array([None] * len(ids), "Int32") if day_slots is None else pd.array(
        np.where(day_slots == NO_SLOT, 0, day_slots % 86400), "Int32")
    if day_slots is not None:
        used[day_slots == NO_SLOT] = pd.NA
    return pd.DataFrame({"check_id": ids, "task_id": key[0], "ts": times, "decision": decisions, "slot": used})


def decide_runs(checks: DataFrame, tasks: DataFrame, disorder: str = "1 hour") -> DataFrame:
    """One decision for each check of a stream (task_id, check_id, ts, arrived_at,
    row_count) whose task is in ``tasks`` (task_id, maker, days, weekdays, slots, mute).

    A check is ``failed`` without a result, ``late`` an hour after its time, or it comes
    at ``night`` or on a day off its ``calendar``.  Any other waits until no earlier
    check of its task can arrive in time, and is then ``muted`` by the task's last run,
    has no free ``slot``, or is a run: ``sent``, or ``empty`` with nothing to send.
    Files of the stream may be up to ``disorder`` apart from the order of arrival."""
    ts, arrived = F.col("ts"), F.expr("timestampdiff(MICROSECOND, ts, arrived_at)")
    settled = (F.when(F.col("row_count").isNull(), "failed").when(arrived >= LATE * SECOND, "late")
               .when(~within_hours(ts), "night").when(~calendar_match(ts, F.col("days"), F.col("weekdays"), "all"), "calendar"))
    known = (checks.withColumn("arrival", _instant("arrived_at")).withWatermark("arrival", disorder)
             .dropDuplicates(["check_id", "arrival"]))
    slotted = with_slots(known.join(tasks.select("task_id", "maker", "days", "weekdays"), "task_id"), tasks.select("task_id", "slots", "mute"))
    day_slot = F.when(~F.col("has_slots"), NO_SLOT).when(F.col("slot").isNull(), OUTSIDE).otherwise(
        F.unix_date("day").cast("long") * 86400 + F.col("slot"))
    rows = slotted.select(
        "task_id", "check_id", "ts", "arrival", F.greatest("mute", F.lit(0)).alias("mute"), settled.alias("settled"),
        day_slot.cast("long").alias("day_slot"), F.when(unmet(F.col("maker"), F.col("row_count")), "empty").otherwise("sent").alias("result"))
    return rows.groupBy("task_id").applyInPandasWithState(_decide, DECISIONS, _STATE, "append", GroupStateTimeout.EventTimeTimeout)


def live_decisions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   max_files: int | None = None, close: bool = True) -> DataFrame:
    """Decisions on all checks that have arrived, and an outbox of the runs to send.

    Both are tables that show whole batches only, and a restart with the same
    ``out_dir`` goes on where the last run ended.  The latest checks wait for earlier
    ones that may still arrive.  With ``close`` the input is taken to have ended, and
    they are decided at once; checks that arrive afterwards may then be left out."""
    root = out_dir or run_folder(spark, "live_decisions")
    endings = join_path(root, "endings")
    table = read_table(spark, data_dir, "task_checks").select("task_id", "check_id", "ts", "arrived_at", "row_count")
    table.limit(0).write.mode("append").parquet(endings)
    tasks = active_tasks(spark, data_dir)
    robots, destinations = tasks.select("task_id", "robot"), read_table(spark, data_dir, "destinations")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sent = route_to_destinations(batch.where("decision = 'sent'").join(robots, "task_id"), destinations)
        add_batch(spark, join_path(root, "outbox"), sent.select(
            "check_id", "task_id", "ts", "destination", F.when(F.col("known"), 0).otherwise(NOT_FOUND).alias("code")), batch_id)
        add_batch(spark, join_path(root, "decisions"), batch, batch_id)
        batch.unpersist()

    def run() -> None:
        stream = read_table_stream(spark, data_dir, "task_checks", max_files).select(*table.columns)
        ended = spark.readStream.schema(table.schema).parquet(endings)
        run_available(decide_runs(stream.union(ended), tasks), join_path(root, "checkpoint"), sink)

    run()
    if close:
        # A row of no task moves the clock to where nothing needs to wait.
        end = table.agg(F.max("arrived_at").alias("arrived_at")).where("arrived_at is not null").select(
            F.lit(None).cast("long").alias("task_id"), F.lit(None).cast("long").alias("check_id"), F.col("arrived_at").alias("ts"),
            (F.col("arrived_at") + F.expr("INTERVAL 3 HOURS")).alias("arrived_at"), F.lit(None).cast("long").alias("row_count"))
        end.write.mode("append").parquet(endings)
        run()
    return read_batches(spark, join_path(root, "decisions"), DECISIONS)
