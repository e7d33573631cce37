"""Alert operators on hand-made check tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vigil.functions.time import calendar_match, within_hours
from vigil.operators.alerts import cooldown_fire, fire_once_per_slot, slot_outcomes, with_slots
from vigil.operators.gates import absence_alert, gate_passes, quality_gate
from vigil.operators.reports import card_text, feed_cards, markdown_tables
from vigil.plans.messages import message_payload, route_to_destinations
from vigil.streaming.errors import error_recipients

BASE = dt.datetime(2024, 1, 8, 8, 0, 0)
CHECKS = "task_id long, check_id long, ts timestamp_ntz, row_count long"


def _checks(spark, offsets, task=1, start=BASE):
    rows = [(task, i + 1, start + dt.timedelta(seconds=s), 1) for i, s in enumerate(offsets)]
    return spark.createDataFrame(rows, CHECKS)


def _settings(spark, slots, mute):
    return spark.createDataFrame([(1, slots, mute)], "task_id long, slots array<int>, mute long")


def test_cooldown_counts_from_last_emitted(spark):
    fired = cooldown_fire(_checks(spark, [0, 300, 600, 601, 900, 1202]), F.lit(600))
    assert sorted(r.check_id for r in fired.collect()) == [1, 4, 6]


def test_cooldown_gaps_exceed_the_mute_over_many_tasks(spark):
    import random
    rng = random.Random(7)
    rows = []
    for task in range(1, 6):
        t = 0
        for i in range(200):
            t += rng.choice([1, 30, 400, 1799, 1800, 1801, 5000, 90000])
            rows.append((task, task * 1000 + i, BASE + dt.timedelta(seconds=t), 1))
    df = spark.createDataFrame(rows, CHECKS)
    fired = cooldown_fire(df, F.lit(1800)).collect()
    expected = set()
    for task in range(1, 6):
        last = None
        for r in sorted((r for r in rows if r[0] == task), key=lambda r: (r[2], r[1])):
            if last is None or (r[2] - last).total_seconds() > 1800:
                expected.add(r[1])
                last = r[2]
    assert {r.check_id for r in fired} == expected


def test_slots_fire_once_and_report_status(spark):
    start = dt.datetime(2024, 1, 8, 8, 40)
    checks = spark.createDataFrame(
        [(1, 1, start, 3), (1, 2, start + dt.timedelta(minutes=10), 3), (1, 3, dt.datetime(2024, 1, 8, 13, 0), 3)],
        CHECKS)
    slotted = with_slots(checks, _settings(spark, [8 * 3600, 8 * 3600 + 1800, 12 * 3600], 0))
    fired = fire_once_per_slot(slotted)
    assert [r.check_id for r in fired.collect()] == [1]
    status = {r.slot: r.status for r in slot_outcomes(slotted, fired).collect()}
    assert status == {28800: "abandoned", 30600: "sent", 43200: "ready"}


def test_slots_and_cooldown_together(spark):
    times = [dt.datetime(2024, 1, 8, 7, 50), dt.datetime(2024, 1, 8, 8, 10),
             dt.datetime(2024, 1, 8, 8, 35), dt.datetime(2024, 1, 8, 8, 45)]
    checks = spark.createDataFrame([(1, i + 1, t, 1) for i, t in enumerate(times)], CHECKS)
    slotted = with_slots(checks, _settings(spark, [8 * 3600, 8 * 3600 + 1800], 1800))
    candidates = slotted.where(~F.col("has_slots") | F.col("slot").isNotNull())
    fired = cooldown_fire(candidates, F.col("mute"), F.col("slot"))
    assert sorted(r.ts for r in fired.collect()) == [times[1], times[3]]


def test_calendar_modes_and_quiet_hours(spark):
    days = [dt.datetime(2024, 1, d, 12) for d in range(1, 32)]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    any_mode = df.where(calendar_match(F.col("ts"), F.array(F.lit(15)), F.array(F.lit(1)), "any"))
    all_mode = df.where(calendar_match(F.col("ts"), F.array(F.lit(15)), F.array(F.lit(1)), "all"))
    assert sorted(r.ts.day for r in any_mode.collect()) == [1, 8, 15, 22, 29]
    assert sorted(r.ts.day for r in all_mode.collect()) == [15]
    clock = [dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 1, 22, 59, 59),
             dt.datetime(2024, 1, 1, 5, 59, 59, 999999), dt.datetime(2024, 1, 1, 23)]
    hours = spark.createDataFrame([(t,) for t in clock], "ts timestamp_ntz").where(within_hours(F.col("ts")))
    assert sorted(r.ts for r in hours.collect()) == clock[:2]


def test_gates_use_falsy_cells(spark):
    def passes(rows, schema):
        return gate_passes(spark.createDataFrame(rows, schema))
    assert passes([(1,), (1,)], "v long") and passes([(1,), (None,)], "v long") and passes([("0",)], "v string")
    assert not passes([(1,), (0,)], "v long") and not passes([("",)], "v string")
    assert not passes([], "v long")
    per_day = quality_gate(spark.createDataFrame([(1, 0), (1, 2), (2, 3)], "d int, v long"), ["d"])
    assert {r.d: (r.n_rows, r.n_failed, r.passed) for r in per_day.collect()} == {1: (2, 1, False), 2: (1, 0, True)}


def test_absence_needs_expected_keys(spark):
    expected = spark.createDataFrame([("a",), ("b",), ("b",)], "k string")
    seen = spark.createDataFrame([("b",), ("c",)], "k string")
    assert [r.k for r in absence_alert(expected, seen, ["k"], "missing").collect()] == ["a"]


def test_cards_limit_before_dropping(spark):
    rows = spark.createDataFrame([("w", 1, "a", "u1", "p1"), ("w", 2, "b", None, "p2"), ("w", 3, "c", "u3", "p3")],
                                 "g string, rank int, title string, url string, pic string")
    cards = feed_cards(rows, "g", [F.col("rank")], F.col("title"), F.col("url"), F.col("pic"), limit=2).first()
    assert [c.title for c in cards.cards] == ["a"]
    no_cards = F.array().cast("array<struct<title:string,messageURL:string,picURL:string>>")
    assert spark.createDataFrame([(1,)], "x int").select(card_text(no_cards)).first()[0] == "[empty message]"
    table = markdown_tables(rows, "g", [F.col("rank")], {"title": False, "url": False}, limit=2).first()
    assert (table.shown, table.total) == (2, 3)
    assert "| b | - |" in table.markdown and "3 rows in total" in table.markdown


def test_routing_codes_and_payload(spark):
    messages = spark.createDataFrame([(1, "ops，nope, ops", "hi 123456789012")], "id long, robot string, said string")
    known = spark.createDataFrame([("ops",)], "name string")
    routed = {r.destination: r.known for r in route_to_destinations(messages, known).collect()}
    assert routed == {"ops": True, "nope": False}
    payload = messages.select(message_payload(F.col("said"), F.array(F.lit("12345678901")))).first()[0]
    assert json.loads(payload) == {"msgtype": "markdown", "markdown": {"title": "alert", "text": "hi 123456789012"},
                                   "at": {"atMobiles": ["12345678901"], "isAtAll": False}}


def test_error_recipients_fall_back(spark):
    # Owner texts below are made up for the test.
    errors = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "Ann:ann.lee@ops.example.co.uk, Bo:b@x.org, Ann:ann.lee@ops.example.co.uk",
          "mail", None),
         (2, dt.datetime(2024, 1, 1), "bare-name", "mail", False),
         (3, dt.datetime(2024, 1, 1), None, "mail", True)],
        "id long, err_time timestamp_ntz, creator string, source string, reported boolean")
    got = sorted((r.id, r.recipient) for r in error_recipients(errors, "fallback@x.org").collect())
    assert got == [(1, "ann.lee@ops.example.co.uk"), (1, "b@x.org"), (2, "fallback@x.org")]


def _greedy(rows, mute, slot_of=None):
    fired, last, last_slot = [], None, None
    for task, cid, ts in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        if fired and fired[-1][0] != task:
            last, last_slot = None, None
        slot = slot_of(ts) if slot_of else None
        if slot_of and slot is None:
            continue
        if (last is None or (ts - last).total_seconds() > mute) and (slot is None or slot != last_slot):
            fired.append((task, cid))
            last, last_slot = ts, slot
    return sorted(c for _, c in fired)


def test_long_blocks_over_several_days_match_one_walk(spark):
    start = dt.datetime(2024, 1, 8, 0, 0)
    rows = [(1, i, start + dt.timedelta(minutes=7 * i)) for i in range(3 * 24 * 60 // 7)]
    rows += [(2, 10000 + i, start + dt.timedelta(minutes=13 * i, seconds=i % 5)) for i in range(600)]
    df = spark.createDataFrame([(t, c, ts, 1) for t, c, ts in rows], CHECKS)
    fired = cooldown_fire(df, F.lit(1500)).collect()
    assert sorted(r.check_id for r in fired) == _greedy(rows, 1500)


def test_long_blocks_with_slots_match_one_walk(spark):
    start = dt.datetime(2024, 1, 8, 0, 0)
    rows = [(1, i, start + dt.timedelta(minutes=9 * i)) for i in range(3 * 24 * 60 // 9)]
    slots = [s * 3600 for s in range(0, 24, 2)]

    def slot_of(ts):
        sec = ts.hour * 3600 + ts.minute * 60 + ts.second
        hits = [s for s in slots if 0 <= sec - s < 3600]
        return (ts.date(), max(hits)) if hits else None
    df = spark.createDataFrame([(t, c, ts, 1) for t, c, ts in rows], CHECKS)
    slotted = with_slots(df, _settings(spark, slots, 2000))
    candidates = slotted.where(~F.col("has_slots") | F.col("slot").isNotNull())
    fired = cooldown_fire(candidates, F.col("mute"), F.col("slot")).collect()
    assert sorted(r.check_id for r in fired) == _greedy(rows, 2000, slot_of)
