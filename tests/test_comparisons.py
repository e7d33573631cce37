"""Period comparison operators on a small hand-made snapshot table."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vigil.functions.text import describe_change
from vigil.operators.changes import (
    classify_change, drill_down, drill_path, is_rising, top_contributors)
from vigil.operators.periods import (
    Periods, period_diff, period_total, ratio, resolve_period_table, resolve_periods)

D1, D7, D8 = dt.date(2024, 3, 1), dt.date(2024, 3, 7), dt.date(2024, 3, 8)
SNAPSHOT = [
    (D1, "north", "a", "A1", "10"),
    (D7, "north", "a", "A1", "100"), (D7, "north", "b", "B1", "50"), (D7, "north", "c", "C1", "10"),
    (D8, "north", "a", "A2", "180"), (D8, "north", "b", "B1", "40"), (D8, "north", "d", None, "20"),
    (D7, "south", "a", "A1", "200"), (D7, "south", "b", "B1", "100"),
    (D8, "south", "a", "A2", "140"), (D8, "south", "e", "E1", "10"),
    (D7, "east", "a", "A1", "100"), (D8, "east", "a", "A1", "102"),
    (D7, "zero", "a", "A1", None), (D8, "zero", "a", "A1", "30"),
    (D7, "gone", "a", "A1", "40"),
    (D8, "fresh", "a", "A1", "70"),
    (D7, None, "a", "A1", "5"), (D8, None, "a", "A1", "6"),
]


@pytest.fixture
def snap(spark):
    rows = [(d, r, i, s, None if a is None else Decimal(a)) for d, r, i, s, a in SNAPSHOT]
    return spark.createDataFrame(rows, "day date, region string, item string, sku string, amount decimal(18,2)")


def test_periods_step_back_strictly_before(snap):
    assert resolve_periods(snap, "day", 0) == Periods(D7, D8)
    assert resolve_periods(snap, "day", 1) == Periods(D1, D8)
    with pytest.raises(ValueError):
        resolve_periods(snap, "day", 7)


def test_period_table_fails_without_baseline(snap):
    with pytest.raises(ValueError):
        resolve_period_table(snap, "day", [0, 7])
    rows = resolve_period_table(snap, "day", [0, 1]).collect()
    assert [(r.interval, r.previous) for r in rows] == [(0, D7), (1, D1)]


def test_diff_keeps_keys_on_both_days_only(snap):
    diff = period_diff(snap, ["region"], "day", F.col("amount"), Periods(D7, D8))
    got = {r.region: (float(r.previous), float(r.current)) for r in diff.collect()}
    assert got == {"north": (160, 240), "south": (300, 150), "east": (100, 102), "zero": (0, 30)}
    counted = period_diff(snap, ["region"], "day", F.col("amount"), Periods(D7, D8), agg="count")
    assert {r.region: (r.previous, r.current) for r in counted.collect()}["zero"] == (1, 1)


def test_total_counts_every_row(snap):
    row = period_total(snap, "day", F.col("amount"), Periods(D7, D8)).first()
    assert (float(row.previous), float(row.current)) == (605, 598)


def test_buckets_by_ratio_and_amount(snap):
    diff = period_diff(snap, ["region"], "day", F.col("amount"), Periods(D7, D8))
    by_ratio = {r.region: r.bucket for r in classify_change(diff, 0.05).collect()}
    assert by_ratio == {"north": "increase", "south": "decrease", "east": "normal", "zero": None}
    by_amount = {r.region: r.bucket for r in classify_change(diff, 30).collect()}
    assert by_amount["zero"] == "increase"


def test_drill_down_follows_parent_direction(snap):
    periods = Periods(D7, D8)
    diff = classify_change(period_diff(snap, ["region"], "day", F.col("amount"), periods), 0.05)
    parents = diff.where("bucket is not null").select(
        "region", is_rising(F.col("bucket"), F.col("change")).alias("rising"))
    drilled = drill_down(snap, parents, "region", "item", "day", F.col("amount"), periods)
    top = top_contributors(drilled, "region", "item", 3).collect()
    got = {(r.region, r.item): float(r.change) for r in top}
    assert got == {("north", "a"): 80, ("north", "d"): 20, ("north", "b"): -10,
                   ("south", "b"): -100, ("south", "a"): -60, ("east", "a"): 2}


def test_describe_change_line(spark):
    df = spark.createDataFrame([("north", Decimal("160"), Decimal("240"))],
                               "k string, p decimal(38,2), c decimal(38,2)")
    line = df.select(describe_change(F.col("k"), F.col("p"), F.col("c"), F.col("c") - F.col("p"),
                                     ratio(F.col("c") - F.col("p"), F.col("p")))).first()[0]
    assert line == "north: 160 -> 240 ( +80, +50.00% )"


def test_drill_path_matches_brute_force(snap):
    periods = Periods(D7, D8)
    path = drill_path(snap, ["region", "item", "sku"], "day", F.col("amount"), periods)
    rows = [r for r in SNAPSHOT if r[0] in (D7, D8)]
    scope = rows
    expected = []
    for depth, col in enumerate([1, 2, 3], start=1):
        sums: dict = {}
        for r in scope:
            if r[col] is None:
                continue
            prev, cur = sums.get(r[col], (0, 0))
            value = float(r[4] or 0)
            sums[r[col]] = (prev + value, cur) if r[0] == D7 else (prev, cur + value)
        if not sums:
            break
        key = sorted(sums, key=lambda k: (-abs(sums[k][1] - sums[k][0]), k))[0]
        expected.append((depth, key, sums[key][1] - sums[key][0]))
        scope = [r for r in scope if r[col] == key]
    assert [(p["level"], p["key"], float(p["change"])) for p in path] == expected


def test_batched_reports_equal_single_reports(spark, small_dir):
    import os
    from vigil.operators.batch import ChangeSpec, change_report_batch, resolve_batch_periods, tag_rows
    from vigil.operators.periods import period_filter
    from vigil.operators.reports import change_report
    facts = spark.read.parquet(os.path.join(small_dir, "stock_facts.parquet"))
    specs = [ChangeSpec(1, "region", "item", "amount", "sum", interval=0, threshold=0.05, show_details=3,
                        detail_limit=5),
             ChangeSpec(2, "warehouse", "sku", "qty", "max", interval=1, threshold=30, show_details=2,
                        detail_limit=2, where="qty <> 0")]
    periods = resolve_batch_periods(facts, specs)
    batched = change_report_batch(tag_rows(facts, specs, periods), specs, periods)
    for spec in specs:
        prev, cur = periods[spec.report_id]
        scoped = facts.where(spec.where) if spec.where else facts
        single = change_report(period_filter(scoped, "day", Periods(prev, cur)), spec.key, spec.detail, "day",
                               F.col(spec.value), Periods(prev, cur), threshold=spec.threshold,
                               show_details=spec.show_details, detail_limit=spec.detail_limit, agg=spec.aggregate)
        mine = sorted(tuple(r)[1:] for r in batched.where(F.col("report_id") == spec.report_id).collect())
        theirs = sorted(tuple(r) for r in single.collect())
        assert [r[:6] for r in mine] == [r[:6] for r in theirs]
