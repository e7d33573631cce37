"""Alert check operators: send slots, once-per-slot firing, slot outcomes and
cooldowns (mutes).

Cooldown is order dependent: a check fires only if it comes more than the
mute period after the task's last *fired* check, so ``lag`` over checks gives
the wrong answer.  The work is split instead.  A check whose gap to the
previous check of its task exceeds the block gap can never be muted (and,
with slots, can never share a slot window with an earlier check), so it
starts a block that depends on nothing before it.  Blocks are found with
windows partitioned by task and day plus small per-day tables.  Inside a
block each day is done in parallel from an assumed entry state, and days
whose true entry state differs are done again until none changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.json import field, integer_field, is_integer, parse_object
from vigil.functions.time import second_of_day
from vigil.operators.cooldown import NO_SLOT, fired_rows, microseconds
from vigil.session import reliable_checkpoint

SLOT_GRACE = 3600


def task_settings(tasks: DataFrame, id_col: str = "id", text_col: str = "task") -> DataFrame:
    """Per task: ``slots`` (JSON integer ``time`` values of its send-slot
    list, seconds after midnight; empty when the task does not parse or has
    none) and ``mute`` (JSON integer muteSeconds, else 0)."""
    v = parse_object(F.col(text_col))
    items = F.try_variant_get(field(v, "operateTimes"), F.lit("$"), "array<variant>")
    times = F.transform(items, lambda e: F.when(is_integer(F.try_variant_get(e, F.lit("$.time"), "variant")),
                                                F.try_variant_get(e, F.lit("$.time"), "int")))
    slots = F.coalesce(F.filter(times, lambda t: t.isNotNull()), F.array().cast("array<int>"))
    return tasks.select(F.col(id_col).alias("task_id"), slots.alias("slots"),
                        F.coalesce(integer_field(v, "muteSeconds"), F.lit(0)).alias("mute"))


def matched_slot(ts: Column, slots: Column, grace: int = SLOT_GRACE) -> Column:
    """The greatest slot with 0 <= second of day - slot < grace, else NULL."""
    s = second_of_day(ts)
    return F.array_max(F.filter(slots, lambda x: (s - x >= 0) & (s - x < grace)))


def with_slots(checks: DataFrame, settings: DataFrame) -> DataFrame:
    """Checks with their task's slots, mute, matched slot and day.  Checks of
    unknown tasks have no slots and no mute."""
    joined = checks.join(settings, "task_id", "left")
    slots = F.coalesce(F.col("slots"), F.array().cast("array<int>"))
    return (joined.withColumn("slots", slots)
            .withColumn("mute", F.coalesce(F.col("mute"), F.lit(0)))
            .withColumn("has_slots", F.size("slots") > 0)
            .withColumn("slot", matched_slot(F.col("ts"), F.col("slots")))
            .withColumn("day", F.to_date("ts")))


def fire_once_per_slot(slotted: DataFrame) -> DataFrame:
    """For tasks with slots, the earliest check (ties by check_id) per task,
    day and matched slot fires; checks outside every slot never do.  Tasks
    without slots fire every check.  The rank filter keeps one row per key in
    each map task before the shuffle."""
    order = Window.partitionBy("task_id", "day", "slot").orderBy("ts", "check_id")
    with_slot = (slotted.where(F.col("has_slots") & F.col("slot").isNotNull())
                 .withColumn("_first", F.row_number().over(order))
                 .where(F.col("_first") == 1).drop("_first"))
    return with_slot.unionByName(slotted.where(~F.col("has_slots")))


def slot_outcomes(slotted: DataFrame, fired: DataFrame) -> DataFrame:
    """Per task with slots, day with a check, and slot: 'sent' / 'empty' if
    the slot fired that day (non-empty / empty result), else 'abandoned' if a
    later slot fired that day, else 'ready'."""
    days = slotted.where(F.col("has_slots")).select("task_id", "day", "slots").dropDuplicates(["task_id", "day"])
    grid = days.select("task_id", "day", F.explode(F.array_distinct("slots")).alias("slot"))
    shots = fired.where(F.col("slot").isNotNull()).select("task_id", "day", "slot", "row_count")
    latest = shots.groupBy("task_id", "day").agg(F.max("slot").alias("_latest"))
    out = (grid.join(shots, ["task_id", "day", "slot"], "left")
           .join(latest, ["task_id", "day"], "left"))
    status = (F.when(F.col("row_count") > 0, F.lit("sent"))
               .when(F.col("row_count").isNotNull(), F.lit("empty"))
               .when(F.coalesce(F.col("_latest") > F.col("slot"), F.lit(False)), F.lit("abandoned"))
               .otherwise(F.lit("ready")))
    return out.select("task_id", "day", "slot", status.alias("status"))


def _after(later: Column, earlier: Column, seconds: Column) -> Column:
    """later is more than ``seconds`` after earlier (exact, microseconds)."""
    return later > earlier + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def gap_blocks(df: DataFrame, key: str, ts: str, tie: str, gap: Column) -> DataFrame:
    """Adds ``_block``: the (ts, tie) of the first check of the block the row
    belongs to, where a block starts at a key's first row and at every row
    more than ``gap`` seconds after the previous row of its key."""
    df = df.withColumn("_day", F.to_date(ts)).withColumn("_gap", gap)
    in_day = Window.partitionBy(key, "_day").orderBy(ts, tie)
    rows = df.withColumn("_prev", F.lag(ts).over(in_day))
    per_day = Window.partitionBy(key).orderBy("_day")
    day_last = (df.groupBy(key, "_day").agg(F.max(ts).alias("_last"))
                .withColumn("_prev_day_last", F.lag("_last").over(per_day))
                .drop("_last"))
    rows = rows.join(day_last, [key, "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    starts = F.when(prev.isNull() | _after(F.col(ts), prev, F.col("_gap")), F.struct(F.col(ts), F.col(tie)))
    rows = rows.withColumn("_start", starts)
    running = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_start_so_far", F.max("_start").over(running))
    carried = (rows.groupBy(key, "_day").agg(F.max("_start").alias("_day_start"))
               .withColumn("_carried", F.last("_day_start", ignorenulls=True)
                           .over(per_day.rowsBetween(Window.unboundedPreceding, -1)))
               .drop("_day_start"))
    rows = rows.join(carried, [key, "_day"])
    return (rows.withColumn("_block", F.coalesce(F.col("_start_so_far"), F.col("_carried")))
            .drop("_day", "_gap", "_prev", "_prev_day_last", "_start", "_start_so_far", "_carried"))


_CHUNK = ["task_id", "block_ts", "block_tie", "day"]


def _walk_chunks(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """What fires in every chunk (task, block, day) of ``rows``, starting from the
    chunk's entry state in ``entries``: time and slot of the check that fired last
    before it, NULL for none.  Returns the fired rows (kind 'fire') and one exit state
    per chunk (kind 'exit')."""
    ordered = (rows.join(entries, _CHUNK).repartition("task_id", "block_ts", "day")
               .sortWithinPartitions(*_CHUNK, "ts", "check_id"))
    schema = "kind string, task_id long, block_ts timestamp_ntz, block_tie long, day date, check_id long, ts timestamp_ntz, day_slot long"

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A chunk may go on in the next batch: its state so far is kept until then."""
        open_chunk = None
        for batch in batches:
            out = []
            times, slots = microseconds(batch["ts"]), batch["day_slot"].to_numpy()
            new = (batch[_CHUNK] != batch[_CHUNK].shift()).any(axis=1).to_numpy()
            starts = np.flatnonzero(new)
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                head = batch.iloc[start]
                chunk = tuple(head[_CHUNK])
                if open_chunk and open_chunk[0] == chunk:
                    last_time, last_slot = open_chunk[1:]
                else:
                    if open_chunk:
                        out.append(_exits([open_chunk]))
                    last_time = None if pd.isna(head["in_ts"]) else int(microseconds([head["in_ts"]])[0])
                    last_slot = head["in_slot"]
                fired = start + fired_rows(times[start:end], slots[start:end], int(head["mute"]) * 1_000_000, last_time, last_slot)
                if len(fired):
                    last_time, last_slot = times[fired[-1]], slots[fired[-1]]
                    out.append(batch.iloc[fired][[*_CHUNK, "check_id", "ts", "day_slot"]].assign(kind="fire"))
                open_chunk = (chunk, last_time, last_slot)
            if out:
                yield pd.concat(out)[_WALKED]
        if open_chunk:
            yield _exits([open_chunk])

    return ordered.mapInPandas(walk, schema)


_WALKED = ["kind", *_CHUNK, "check_id", "ts", "day_slot"]


def _exits(chunks: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame([("exit", *chunk, 0, pd.NaT if time is None else pd.Timestamp(int(time), unit="us"), slot)
                         for chunk, time, slot in chunks], columns=_WALKED)


def cooldown_fire(checks: DataFrame, mute: Column, slot: Column | None = None) -> DataFrame:
    """Checks that fire under a per-task cooldown of ``mute`` seconds and,
    when ``slot`` is given, at most once per matched slot and day (rows with
    a NULL slot are then not candidates, except for tasks without slots,
    whose ``slot`` is NULL and which skip the slot rule).  Muted rows and rows
    outside every slot change nothing.

    ``checks`` needs task_id, check_id and ts; ``mute`` is the same for all checks of a
    task.  Blocks split where a gap exceeds the mute (and the slot grace, when slots
    apply): a block's first row always fires.  Inside a block, each day is a chunk done
    in parallel from an assumed entry state (nothing fired before it); then only
    the chunks whose true entry state - the exit state of the day before -
    differs from the assumed one are done again, until no entry changes.
    The result is exactly the sequential walk, while a task that checks
    around the clock is still spread over its days.  Returns task_id,
    check_id, ts and slot of the fired rows."""
    slot = (slot if slot is not None else F.lit(None)).cast("int")
    day_slot = F.coalesce(F.unix_date(F.to_date("ts")).cast("long") * 86400 + slot, F.lit(NO_SLOT).cast("long"))
    prepared = reliable_checkpoint(checks.select(
        "task_id", "check_id", "ts", F.to_date("ts").alias("day"), day_slot.alias("day_slot"),
        F.greatest(mute.cast("long"), F.lit(0)).alias("mute"), slot.isNotNull().alias("slotted")))
    gap = F.when(F.col("slotted"), F.greatest(F.col("mute"), F.lit(SLOT_GRACE))).otherwise(F.col("mute"))
    blocked = gap_blocks(prepared, "task_id", "ts", "check_id", gap)
    rows = reliable_checkpoint(blocked.withColumn("block_ts", F.col("_block.ts"))
                               .withColumn("block_tie", F.col("_block.check_id")).drop("_block", "slotted"))
    no_entry = [F.lit(None).cast("timestamp_ntz").alias("in_ts"), F.lit(NO_SLOT).cast("long").alias("in_slot")]
    walked = reliable_checkpoint(_walk_chunks(rows, rows.select(*_CHUNK).distinct().select(*_CHUNK, *no_entry)))
    fired = walked.where(F.col("kind") == "fire")
    out_state = [F.col("ts").alias("out_ts"), F.col("day_slot").alias("out_slot")]
    state = walked.where(F.col("kind") == "exit").select(*_CHUNK, *out_state, *no_entry)
    in_block = Window.partitionBy("task_id", "block_ts", "block_tie").orderBy("day")
    while True:
        expected = state.select(*_CHUNK, "in_ts", "in_slot", F.lag("out_ts").over(in_block).alias("want_ts"),
                                F.lag("out_slot", 1, NO_SLOT).over(in_block).alias("want_slot"))
        changed = expected.where(~(F.col("in_ts").eqNullSafe(F.col("want_ts")) & (F.col("in_slot") == F.col("want_slot")))).select(
            *_CHUNK, F.col("want_ts").alias("in_ts"), F.col("want_slot").alias("in_slot"))
        if changed.isEmpty():
            break
        # Keep this round's entries on disk so later rounds do not grow lineage.
        changed = reliable_checkpoint(changed)
        again = reliable_checkpoint(_walk_chunks(rows.join(changed.select(*_CHUNK), _CHUNK, "left_semi"), changed))
        fired = reliable_checkpoint(fired.join(changed.select(*_CHUNK), _CHUNK, "left_anti")
                                    .unionByName(again.where(F.col("kind") == "fire")))
        redone = again.where(F.col("kind") == "exit").select(*_CHUNK, *out_state).join(changed, _CHUNK)
        state = reliable_checkpoint(state.join(changed.select(*_CHUNK), _CHUNK, "left_anti").unionByName(redone))
    return fired.select("task_id", "check_id", "ts", F.when(F.col("day_slot") != NO_SLOT, F.pmod("day_slot", F.lit(86400))).cast("int").alias("slot"))
