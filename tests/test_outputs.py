"""Written outputs: reruns replace instead of duplicating, empty sections
still exist, empty reports are suppressed, and results do not depend on how
the data is partitioned."""

import datetime as dt
import os
from decimal import Decimal

from vigil.plans import comparisons, reports
from vigil.sources.sinks import export_sections, write_batches

FACTS = ("fact_id long, day date, region string, warehouse string, item string, sku string, "
         "amount decimal(18,2), qty long, lag_days int, link string, loaded_at timestamp_ntz, note string")


def _facts_dir(spark, scratch_dir, rows):
    data = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(rows, FACTS).write.parquet(os.path.join(data, "stock_facts.parquet"))
    return data


def _fact(fact_id, amount, day=dt.date(2025, 6, 30), loaded=dt.datetime(2025, 7, 1, 1)):
    value = None if amount is None else Decimal(amount)
    return (fact_id, day, "north", "WH-1", "ITM-1", "ITM-1-A", value, 1, 1, "item/ITM-1", loaded, None)


def test_export_rerun_replaces(spark, scratch_dir):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    first = export_sections(spark, {"a": df, "empty": df.limit(0)}, scratch_dir, folder="f")
    again = export_sections(spark, {"a": df, "empty": df.limit(0)}, scratch_dir, folder="f")
    assert sorted(first.collect()) == sorted(again.collect())
    assert {r.section: r.rows for r in again.collect()} == {"a": 2, "empty": 0}


def test_batches_replay_without_copies(spark, scratch_dir):
    rows = spark.createDataFrame([(1, dt.date(2025, 3, 1)), (2, dt.date(2025, 3, 2))], "id long, batch_id date")
    path = os.path.join(scratch_dir, "outbox")
    write_batches(rows, path)
    write_batches(rows.where("id = 1"), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2]


def test_returns_report_is_suppressed_without_returns(spark, scratch_dir):
    data = _facts_dir(spark, scratch_dir, [_fact(1, "10.00"), _fact(2, None)])
    out = os.path.join(scratch_dir, "out")
    assert reports.warehouse_returns_report(spark, data, out).count() == 0
    assert not os.path.exists(out)


def test_health_sections_exist_when_empty(spark, scratch_dir):
    data = _facts_dir(spark, scratch_dir, [_fact(1, "10.00"), _fact(1, "10.00")])
    out = os.path.join(scratch_dir, "out")
    assert reports.health_report(spark, data, out).count() == 0
    assert os.path.isdir(os.path.join(out, "late_loads")) and os.path.isdir(os.path.join(out, "null_amounts"))


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(comparisons.warehouse_item_drill_down(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(comparisons.warehouse_item_drill_down(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
