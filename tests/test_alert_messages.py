"""Messages of alert tasks from their queries and templates, on made-up tasks."""

import json

import pytest
from pyspark.sql import functions as F

from vigil.plans.alert_messages import build_messages, message_settings, task_messages
from vigil.session import join_path

ROWS = "SELECT * FROM VALUES ('a|b', 2.675D, 'p'), ('<c>', 3D, NULL), ('d', NULL, 'q') AS t(name, `n|m`, pic) ORDER BY name DESC"


def _task(number, maker, sql, at="", **info):
    return number, json.dumps({"id": number, "active": "1", "msgMaker": maker, "name": "spare", "at": at, "taskInfo": {"sql": sql, **info}})


@pytest.fixture(scope="module")
def built(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("messages"))
    tasks = [
        _task(1, "exist", ROWS, at="@12345678901", title="Stock", limit=2), _task(2, "exist", ROWS),
        _task(3, "feed_card", ROWS, title="Cards"), _task(4, "feed_card", "SELECT 'one' AS a, 'two' AS b"),
        _task(5, "not_exist", "SELECT 1 WHERE false", title="Gone", msg="Nothing came"), _task(6, "not_exist", "SELECT 1 WHERE false", title="Gone"),
        _task(7, "not_exist", ROWS, title="x"), _task(8, "exist", "SELECT 1 WHERE false"),
        _task(9, "exist", "SELECT nothing FROM nowhere"), _task(10, "poem", ROWS), _task(11, "exist", "SELECT raise_error('broken') AS x"), _task(12, "exist", None)]
    found = build_messages(spark, small_dir, root, message_settings(spark.createDataFrame(tasks, "id long, task string")))
    return {row.task_id: row for row in found.collect()}, spark.read.parquet(join_path(root, "errors")).collect()


def test_tables_show_the_first_rows_in_the_order_of_the_query(built):
    payload = json.loads(built[0][1].payload)
    assert payload == {"msgtype": "markdown", "at": {"atMobiles": ["12345678901"], "isAtAll": False}, "markdown": {
        "title": "Stock", "text": "### Stock\n\n| name | n&#124;m | pic |\n|---|---|---|\n| d | - | q |\n| a&#124;b | 2.68 | p |\n\n3 rows in total"}}
    assert json.loads(built[0][2].payload)["markdown"]["text"].endswith("\n| &lt;c&gt; | 3 | - |")


def test_cards_need_complete_rows(built):
    assert json.loads(built[0][3].payload)["feedCard"] == {"links": [{"title": "a|b", "messageURL": "2.675", "picURL": "p"}]}
    assert json.loads(built[0][4].payload)["feedCard"] == {"links": [{"title": "one", "messageURL": "two"}]}


def test_texts_are_sent_when_rows_are_missing(built):
    assert json.loads(built[0][5].payload)["text"] == {"content": "Nothing came"}
    assert json.loads(built[0][6].payload) == {"msgtype": "text", "at": {"atMobiles": [], "isAtAll": False}, "text": {"content": "Gone"}}
    assert [(built[0][n].msgtype, built[0][n].total) for n in (7, 8)] == [("empty", 3), ("empty", 0)]


def test_faulty_tasks_become_error_rows_alone(built):
    messages, errors = built
    assert sorted(messages) == list(range(1, 9))
    reasons = {row.task_id: row.repr for row in errors}
    assert sorted(reasons) == [9, 10, 11, 12]
    assert reasons[10] == "unknown template poem" and "nowhere" in reasons[9] and "no query" in reasons[12]


def test_all_active_tasks_have_a_message(spark, small_dir, scratch_dir):
    found = task_messages(spark, small_dir, scratch_dir)
    warehouses = spark.read.parquet(f"{small_dir}/stock_facts.parquet").where("qty < 0").select("warehouse").distinct().count()
    assert found.count() > 100 and found.where(F.col("total") != warehouses).count() == 0
    assert found.where("(msgtype = 'empty') <> (payload is null)").count() == 0 < found.where("msgtype = 'empty'").count()
    for row in found.where("msgtype = 'markdown'").collect():
        assert json.loads(row.payload)["at"]["atMobiles"] == row.mentions
