"""General table operators on hand-made tables."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from vigil.operators.reports import message_text
from vigil.operators.tables import (
    active_hours, calendar_filter, column_widths, grouped_measure, latest_per_key, preview, project_filter)
from vigil.plans.runner import each_report, run_reports


def test_projection_and_measures(spark):
    df = spark.createDataFrame([(" a ", -2, 5), ("b", 3, None), ("b", -1, None)], "w string, q long, v long")
    got = project_filter(df, ["upper(trim(w)) AS wh", "abs(q) AS units"], "q < 0").collect()
    assert sorted(tuple(r) for r in got) == [("A", 2), ("B", 1)]
    sums = {r.w: r.value for r in grouped_measure(df, ["w"], F.col("v")).collect()}
    assert sums == {" a ": 5, "b": 0}
    mins = {r.w: r.value for r in grouped_measure(df, ["w"], F.col("v"), "min").collect()}
    assert mins == {" a ": 5, "b": 0}


def test_preview_and_latest(spark):
    df = spark.createDataFrame([(1, i, dt.datetime(2025, 1, 1, i)) for i in range(12)] + [(2, 99, dt.datetime(2025, 1, 2))],
                               "task long, id long, ts timestamp_ntz")
    top = preview(df, ["task"], [F.col("ts").desc(), F.col("id").desc()], 10).collect()
    assert sorted((r.task, r.rank, r.total) for r in top)[:2] == [(1, 1, 12), (1, 2, 12)]
    assert len([r for r in top if r.task == 1]) == 10
    newest = latest_per_key(df, ["task"], [F.col("ts").desc()], 1).collect()
    assert sorted((r.task, r.id) for r in newest) == [(1, 11), (2, 99)]


def test_calendar_and_hours_filters(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, d, h),) for d in (1, 2, 15) for h in (5, 12)],
                               "ts timestamp_ntz")
    assert calendar_filter(df, "ts", [], [], "all").count() == 6
    assert calendar_filter(df, "ts", [15], [], "all").count() == 2
    assert active_hours(df, "ts").count() == 3


def test_widths_count_wide_characters(spark):
    df = spark.createDataFrame([("ab仓库", "x" * 80), (None, "y")], "short string, long string")
    got = {r.column: r.width for r in column_widths(df, ["short", "long"]).collect()}
    assert got == {"short": 10, "long": 51}


def test_message_text(spark):
    cards = "array<struct<title:string,messageURL:string,picURL:string>>"
    df = spark.createDataFrame([("markdown", "hi", None), ("text", " ", None), ("feedCard", None, [("t", "u", "p")])],
                               f"kind string, text string, cards {cards}")
    got = [r[0] for r in df.select(message_text(F.col("kind"), F.col("text"), F.col("cards"))).collect()]
    assert got == ["hi", "[empty message]", "t u p"]


def test_a_failing_template_leaves_an_error_row_and_no_delivery(spark, scratch_dir):
    data = spark.createDataFrame([("a", "x")], "section string, text string")
    templates = {
        "good": each_report(lambda info: {"all": data.withColumn("mark", F.lit(info["mark"]))}),
        "late": each_report(lambda info: {"all": data.withColumn("n", F.raise_error(F.lit("broken")).cast("int"))}),
        "none": each_report(lambda info: {"all": data.limit(0)})}
    good, closed = '{"mark": 7}', '{"mark": 7, "testSql": "SELECT 0"}'
    reports = [(1, "good", good), (2, "good", closed), (3, "good", "[]"), (4, "good", "{"), (5, "late", good), (6, "none", good),
               (7, "poem", good), (8, "good", "{}"), (9, "good", '{"mark": 8, "testSql": "SELECT 1"}')]
    rows = [Row(id=number, builder_name=name, info=info, creator="c", problem=None) for number, name, info in reports]
    rows.append(Row(id=10, builder_name="good", info=good, creator="c", problem="no receiver"))
    found = {row.report_id: row for row in run_reports(spark, rows, templates, scratch_dir, dt.datetime(2025, 1, 2)).collect()}
    assert {number: row.status for number, row in found.items()} == {
        1: "sent", 9: "sent", 6: "empty", **dict.fromkeys((2, 3, 4, 5, 7, 8, 10), "failed")}
    assert found[2].error == "gate failed" and "broken" in found[5].error and (found[1].sections, found[1].rows) == (1, 1)
    assert {row.report_id for row in spark.read.parquet(f"{scratch_dir}/deliveries").collect()} == {1, 9}
    assert {row.report_id for row in spark.read.parquet(f"{scratch_dir}/errors").collect()} == {2, 3, 4, 5, 7, 8, 10}
    assert spark.read.parquet(f"{scratch_dir}/good/9/all").select("section", "text", "mark").collect() == [("a", "x", 8)]
