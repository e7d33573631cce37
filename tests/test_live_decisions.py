"""The streaming alert runner against one walk over all checks, and cooldowns and
whole-batch tables by themselves."""

import datetime as dt
import pickle
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vigil.operators.cooldown import NO_SLOT, fired_rows
from vigil.plans.task_runs import active_tasks
from vigil.session import join_path
from vigil.sources.tables import read_table
from vigil.streaming.batches import add_batch, read_batches
from vigil.streaming.decisions import _decide, live_decisions, OUTBOX
from vigil.streaming.silences import missed_slots


def one_walk(checks, tasks):
    """(check_id, decision, slot) of each check, judged one after the other."""
    last, out = {}, []
    for check in sorted({row.check_id: row for row in checks if row.task_id in tasks}.values(), key=lambda row: (row.ts, row.check_id)):
        task, ts = tasks[check.task_id], check.ts
        time, slot = last.get(check.task_id, (None, None))
        second = ts.hour * 3600 + ts.minute * 60 + ts.second
        matched = max((own for own in task.slots if 0 <= second - own < 3600), default=None)
        if check.row_count is None:
            decision = "failed"
        elif check.arrived_at - ts >= dt.timedelta(hours=1):
            decision = "late"
        elif not 6 <= ts.hour < 23:
            decision = "night"
        elif task.days and ts.day not in task.days or task.weekdays and ts.isoweekday() not in task.weekdays:
            decision = "calendar"
        elif time is not None and ts - time <= dt.timedelta(seconds=task.mute):
            decision = "muted"
        elif task.slots and (matched is None or slot == (ts.date(), matched)):
            decision = "slot"
        else:
            decision = "empty" if (check.row_count > 0) == (task.maker == "not_exist") else "sent"
            last[check.task_id] = ts, (ts.date(), matched)
            out.append((check.check_id, decision, matched))
            continue
        out.append((check.check_id, decision, None))
    return sorted(out, key=str)


def test_a_restarted_stream_decides_like_one_walk(spark, small_dir, scratch_dir):
    """Checks come in four files by arrival; the stream stops after two of them."""
    for name in ("alert_tasks", "destinations"):
        read_table(spark, small_dir, name).write.parquet(join_path(scratch_dir, "in", f"{name}.parquet"))
    checks = read_table(spark, small_dir, "task_checks")
    rows = checks.collect()
    ends = [None, *np.quantile([row.arrived_at.timestamp() for row in rows], [0.25, 0.5, 0.75]), None]

    def arrive(parts):
        for n in parts:
            part = [row for row in rows if (ends[n] is None or row.arrived_at.timestamp() > ends[n])
                    and (ends[n + 1] is None or row.arrived_at.timestamp() <= ends[n + 1])]
            random.Random(n).shuffle(part)
            spark.createDataFrame(part, checks.schema).coalesce(1).write.mode("append").parquet(join_path(scratch_dir, "in", "task_checks.parquet"))

    data, out = join_path(scratch_dir, "in"), join_path(scratch_dir, "out")
    tasks = {row.task_id: row for row in active_tasks(spark, small_dir).collect()}
    want = one_walk(rows, tasks)
    arrive([0, 1])
    first = live_decisions(spark, data, out, max_files=1, close=False).collect()
    assert 0 < len(first) < len(want)
    arrive([2, 3])
    found = live_decisions(spark, data, out, max_files=1).collect()
    assert set(first) <= set(found)
    assert sorted(((row.check_id, row.decision, row.slot) for row in found), key=str) == want
    sent = {check_id for check_id, decision, _ in want if decision == "sent"}

    days = [dt.date(2025, 1, 1) + dt.timedelta(n) for n in range(181)]
    by_check = {row.check_id: row for row in rows}
    matched = {}
    for check_id, decision, _ in want:
        check = by_check[check_id]
        second = check.ts.hour * 3600 + check.ts.minute * 60 + check.ts.second
        if (slot := max((own for own in tasks[check.task_id].slots if 0 <= second - own < 3600), default=None)) is not None:
            matched.setdefault((check.task_id, check.ts.date(), slot), []).append(decision)
    missed = {(task.task_id, day, slot): len(matched.get((task.task_id, day, slot), [])) for task in tasks.values() for day in days
              if (not task.days or day.day in task.days) and (not task.weekdays or day.isoweekday() in task.weekdays)
              for slot in task.slots if not {"sent", "empty"} & set(matched.get((task.task_id, day, slot), []))}
    assert {tuple(row)[:3]: row.checks for row in missed_slots(spark, data, out).collect()} == missed
    outbox = read_batches(spark, join_path(out, "outbox"), OUTBOX).collect()
    assert {row.check_id for row in outbox} == sent and len({(row.check_id, row.destination) for row in outbox}) == len(outbox)


def test_checks_wait_in_a_few_bytes_each():
    class State:
        exists, watermark = False, 0

        def getCurrentWatermarkMs(self):
            return self.watermark

        def update(self, value):
            self.exists, self.get = True, value

        def setTimeoutTimestamp(self, at):
            pass

    state, start = State(), np.datetime64("2025-03-01T08:00:00", "us")
    checks = pd.DataFrame({"check_id": np.arange(1000), "ts": start + np.arange(1000) * np.timedelta64(1, "s"), "day_slot": NO_SLOT,
                           "result": "sent", "mute": 100, "settled": None})
    assert not list(_decide((7,), iter([checks[500:], checks[:500]]), state))
    assert len(pickle.dumps(state.get)) < 1000 * 26
    # Two hours later, with one more check that still waits.
    state.watermark = int((start + np.timedelta64(2, "h")).astype(np.int64)) // 1000
    late = checks[:1].assign(check_id=1000, ts=start + np.timedelta64(3, "h"))
    decided = pd.concat(_decide((7,), iter([late]), state))
    assert decided["check_id"].tolist() == list(range(1000))
    assert decided.loc[decided["decision"] == "sent", "check_id"].tolist() == list(range(0, 1000, 101))


@pytest.mark.parametrize("seed", range(20))
def test_pointers_find_what_a_walk_finds(seed):
    draw = random.Random(seed)
    times = np.cumsum([draw.choice([0, 1, 1, 5, 40]) for _ in range(draw.randrange(120))], dtype=np.int64)
    slots = times // 20 if seed % 2 else np.full(len(times), NO_SLOT)
    mute, last = draw.choice([0, 1, 7, 30]), draw.choice([None, -3, 0])
    last_slot, want = draw.choice([NO_SLOT, 0]) if last is not None else NO_SLOT, []
    time, slot = last, last_slot
    for at in range(len(times)):
        if (time is None or times[at] - time > mute) and (slots[at] == NO_SLOT or slots[at] != slot):
            want.append(at)
            time, slot = times[at], slots[at]
    assert fired_rows(times, slots, mute, last, last_slot).tolist() == want


def test_readers_see_whole_batches_only(spark, scratch_dir):
    rows = spark.range(10).select(F.col("id").alias("n"))
    assert read_batches(spark, scratch_dir, "n long").count() == 0
    assert add_batch(spark, scratch_dir, rows, 0)
    broken = rows.select(F.when(F.col("n") < 9, F.col("n")).otherwise(F.raise_error(F.lit("lost"))).cast("long").alias("n"))
    with pytest.raises(Exception, match="lost"):
        add_batch(spark, scratch_dir, broken.repartition(5), 1)
    # What an attempt leaves behind that ends before its record is written.
    rows.withColumns({"batch_id": F.lit(1).cast("long"), "attempt": F.lit("123")}).write.mode("append").partitionBy(
        "batch_id", "attempt").parquet(join_path(scratch_dir, "rows"))
    assert read_batches(spark, scratch_dir, "n long").count() == 10
    assert add_batch(spark, scratch_dir, rows, 1) and not add_batch(spark, scratch_dir, rows, 1)
    assert read_batches(spark, scratch_dir, "n long").count() == 20
