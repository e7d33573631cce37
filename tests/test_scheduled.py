"""Scheduled series reports against plain Python over hand-made definitions."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vigil.plans.scheduled import scheduled_multi_series, scheduled_progress, target_rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up facts, points and definitions; three definitions are broken."""
    folder = str(tmp_path_factory.mktemp("run"))
    core = {"table": "stock_facts", "groupCol": "lag", "valueExpr": "sum(qty)", "conditions": {"all": "", "a": "region = 'a'"}, "having": ""}
    query = lambda metric: f"SELECT x_at, y FROM metric_points WHERE metric = '{metric}'"
    line = {"sql": [query("up"), query("none")], "names": ["up", "none"], "cumsum": False, "targets": ["20", ""]}
    infos = [
        ("multi_lines", core), ("multi_lines", core | {"percent": True, "cumsum": True, "fillna": True, "keys": [10, 7]}),
        ("multi_lines", core | {"valueExpr": "sum(absent)"}), ("lines", line), ("lines", line | {"cumsum": True}),
        ("lines", line | {"targets": ['[["2025-01-02", 4], ["2025-02-01", 8]]', ""]}), ("lines", line | {"targets": ["[[1", ""]}),
        ("lines", line | {"sql": ["SELECT nothing", query("up")]})]
    spark.createDataFrame(
        [(n, template, json.dumps(info), "A:a@b.example", None) for n, (template, info) in enumerate(infos)],
        "id long, builder_name string, info string, receiver string, delete_time timestamp").write.parquet(folder + "/report_defs.parquet")
    spark.createDataFrame([(2, "a", 1), (2, "b", 3), (10, "b", 4), (None, "a", 9)], "lag int, region string, qty long").write.parquet(
        folder + "/stock_facts.parquet")
    points = [("up", "2025-01-01", 2.0), ("up", "2025-01-03", 5.0), ("up", "2025-01-03", 4.0), ("up", "2025-01-09", None), ("up", None, 1.0)]
    (spark.createDataFrame(points, "metric string, x_at string, y double").withColumn("x_at", F.col("x_at").cast("timestamp_ntz"))
     .write.parquet(folder + "/metric_points.parquet"))
    spark.createDataFrame([], "metric string").write.parquet(folder + "/kpi_targets.parquet")
    return folder


def test_series_options(spark, tables, scratch_dir):
    found = {tuple(row) for row in scheduled_multi_series(spark, tables, scratch_dir + "/out").collect()}
    assert found == {
        (0, "all", "2", 4.0, None), (0, "all", "10", 4.0, None), (0, "a", "2", 1.0, None), (0, "a", "10", None, None),
        (1, "all", "2", 0.5, None), (1, "all", "10", 1.0, 1), (1, "a", "2", 1.0, None), (1, "a", "10", 1.0, 1),
        (1, "all", "7", None, 2), (1, "a", "7", None, 2)}
    assert [row.report_id for row in spark.read.parquet(scratch_dir + "/out/errors").collect()] == [2]


def test_progress_options(spark, tables, scratch_dir):
    found = {tuple(row) for row in scheduled_progress(spark, tables, scratch_dir + "/out").collect()}
    last = dt.datetime(2025, 1, 3)
    assert found == {(3, 1, "up", 3, last, 5.0, 20.0, 0.25), (4, 1, "up", 3, last, 11.0, 20.0, 0.55), (5, 1, "up", 3, last, 5.0, 8.0, 0.625)}
    assert {row.report_id for row in spark.read.parquet(scratch_dir + "/out/errors").collect()} == {6, 7}


def test_unreadable_targets():
    assert target_rows("") == [] and target_rows("3") == [(None, 3.0)]
    for text in ("true", "{}", "[1]", "x"):
        with pytest.raises(ValueError):
            target_rows(text)


def test_faulty_reports_fail_alone(spark, small_dir, scratch_dir):
    """The real definitions, with one of each template broken on purpose."""
    import os

    from vigil.plans.runs import run_due_reports

    data = scratch_dir + "/in"
    os.mkdir(data)
    for name in os.listdir(small_dir):
        if name.split(".")[0] in ("stock_facts", "metric_points", "kpi_targets", "delivery_log"):
            os.symlink(os.path.join(small_dir, name), os.path.join(data, name))
    before = {row.report_id: row for row in run_due_reports(spark, small_dir).collect()}
    broken = {}
    for row in before.values():
        if row.status == "sent":
            broken.setdefault(row.builder_name, row.report_id)
    faults = (("\"mainCol\": \"", "\"mainCol\": \"absent."), ("\"valueExpr\": \"", "\"valueExpr\": \"absent."), ("SELECT ", "SELECT absent, "))
    info = F.col("info")
    for good, bad in faults:
        info = F.replace(info, F.lit(good), F.lit(bad))
    defs = spark.read.parquet(os.path.join(small_dir, "report_defs.parquet"))
    defs.withColumn("info", F.when(F.col("id").isin(*broken.values()), info).otherwise(F.col("info"))).write.parquet(data + "/report_defs.parquet")
    after = {row.report_id: row for row in run_due_reports(spark, data, scratch_dir + "/out").collect()}
    assert len(broken) >= 4
    changed = {number for number in before if before[number].status != after[number].status}
    assert changed == set(broken.values())
    assert all(after[number].status == "failed" for number in changed)


def test_sources_are_read_once_for_all_reports(spark, tables, scratch_dir):
    """Comparisons read theirs twice: for the days to compare, then for their rows."""
    from vigil.plans import runs
    from vigil.sources.tables import read_table

    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    def rows_read(template, *infos):
        before = reads.value
        outcomes = template(spark, dict(enumerate(infos)), f"{scratch_dir}/{before}")
        assert all(outcome.error is None and outcome.rows for outcome in outcomes.values())
        return reads.value - before

    facts = spark.createDataFrame([(dt.date(2025, 1, n % 3 + 1), n % 2, n, n) for n in range(12)], "day date, shop int, item int, qty int")
    facts.mapInPandas(counted, facts.schema).createOrReplaceTempView("counted_facts")
    points = read_table(spark, tables, "metric_points")
    points.mapInPandas(counted, points.schema).createOrReplaceTempView("counted_points")
    series = {"table": "counted_facts", "groupCol": "shop", "valueExpr": "sum(qty)", "conditions": {"all": "", "few": "qty < 5"}}
    assert rows_read(runs.series_reports, series, series | {"valueExpr": "count(*)"}, series | {"having": "sum(qty) > 10"}) == 12
    line = {"sql": ["SELECT x_at, y FROM counted_points"], "names": ["all"], "targets": ["20"]}
    assert rows_read(runs.progress_reports, line, line | {"cumsum": True}) == 5
    assert rows_read(runs.table_reports, {"sql": ["SELECT * FROM counted_facts"], "colors": "qty > Q0.5 #ff0000"}) == 12
    change = {"table": "counted_facts", "mainCol": "shop", "detailCol": "item", "value": "qty", "showDetails": 2, "detailLimit": 2}
    assert rows_read(runs.change_reports, change, change | {"distinct": True, "where": "qty > 0"}) == 24
