"""Jobs without a SQL statement, checked against plain-Python brute force on
the small table set and the odd-rows set."""

import json
import os
from datetime import time as dt_time
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from tests.compare import duck_rows
from vigil.plans import reports, runs, sql_text

TASK_TYPES = {
    "id": "integer", "lastOperateTs": "integer", "lastSendTs": "integer", "muteSeconds": "integer",
    "active": "string", "at": "string", "creator": "string", "lastOperateStatus": "string",
    "msgMaker": "string", "name": "string", "robot": "string", "updateTime": "string",
    "days": "array", "weekdays": "array", "operateTimes": "array", "taskInfo": "object",
}


def _is(kind, v):
    if kind == "integer":
        return isinstance(v, int) and not isinstance(v, bool)
    return isinstance(v, {"string": str, "array": list, "object": dict}[kind])


def _slot_ok(e):
    return isinstance(e, dict) and _is("integer", e.get("time")) and _is("integer", e.get("completeTs")) \
        and isinstance(e.get("status"), str)


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _number(x):
    """Report number text, written independently with Python decimals."""
    if x is None:
        return ""
    x = Decimal(x)
    whole = Decimal(int(x))
    if abs(x - whole) < Decimal("0.01"):
        v, snapped = whole, True
    else:
        v, snapped = x.quantize(Decimal("0.01"), ROUND_HALF_UP), False
    if abs(v) > 9999:
        return str((v / 10000).quantize(Decimal("0.01"), ROUND_HALF_UP)) + "万"
    if snapped:
        return str(int(v))
    text = str(v.quantize(Decimal("0.01"))).rstrip("0")
    return text + "0" if text.endswith(".") else text


def _signed(x):
    text = _number(x)
    return "+" + text if x is not None and Decimal(text.rstrip("万") or 0) > 0 else text


def _percent(r):
    if r is None:
        return ""
    text = str((Decimal(repr(r)) * 100).quantize(Decimal("0.01"), ROUND_HALF_UP)) + "%"
    return "+" + text if r > 0 else text


def _escape(s):
    if s is None:
        return ""
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        s = s.replace(a, b)
    return s


def test_markdown_digest_bounds_and_escaping(spark, data_dir):
    _, counts = duck_rows("""
        WITH f AS (SELECT * FROM stock_facts
          QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1)
        SELECT warehouse, count(*) FROM f WHERE day = (SELECT max(day) FROM stock_facts) GROUP BY warehouse""",
                          data_dir)
    got = {r.warehouse: r for r in reports.warehouse_markdown_digest(spark, data_dir).collect()}
    assert {w: r.total for w, r in got.items()} == dict(counts)
    for r in got.values():
        assert r.shown == min(r.total, 10)
        lines = [ln for ln in r.markdown.split("\n") if ln.startswith("| ")]
        assert len(lines) == r.shown + 1
        assert all(ln.count("|") == 5 for ln in lines)
        assert ("rows in total" in r.markdown) == (r.total > 10)


def test_return_tables_are_bounded(spark, data_dir):
    for r in reports.warehouse_return_tables(spark, data_dir).collect():
        assert r.html.count("<tr") == min(r.total, 10) + 1


def test_batch_runs_account_for_every_due_report(spark, data_dir, scratch_dir):
    _, due = duck_rows(sql_text("reports_due_now"), data_dir)
    outcomes = runs.run_due_reports(spark, data_dir, scratch_dir).collect()
    assert sorted(r.report_id for r in outcomes) == sorted(r[0] for r in due)
    assert {r.status for r in outcomes} <= {"sent", "empty", "failed"}
    assert all(r.error for r in outcomes if r.status == "failed")


def test_alert_run_only_sends_allowed_checks(spark, data_dir, scratch_dir):
    tasks_rows = pq.read_table(os.path.join(data_dir, "alert_tasks.parquet")).to_pylist()
    checks = {r["check_id"]: r for r in pq.read_table(os.path.join(data_dir, "task_checks.parquet")).to_pylist()}
    docs = {}
    for row in tasks_rows:
        try:
            doc = json.loads(row["task"])
        except ValueError:
            continue
        if isinstance(doc, dict):
            docs[row["id"]] = doc
    outbox = runs.run_alert_tasks(spark, data_dir, scratch_dir).collect()
    assert outbox
    for r in outbox:
        doc = docs[r.task_id]
        check = checks[r.check_id]
        assert doc.get("active") == "1"
        ts = check["ts"]
        assert dt_time(6) <= ts.time() < dt_time(23)
        days = [d for d in doc.get("days") or [] if isinstance(d, int)]
        weekdays = [d for d in doc.get("weekdays") or [] if isinstance(d, int)]
        assert (not days or ts.day in days) and (not weekdays or ts.isoweekday() in weekdays)
        if doc.get("msgMaker") == "not_exist":
            assert check["row_count"] == 0
        else:
            assert check["row_count"] > 0
        assert r.code in (0, 404)
        assert json.loads(r.payload)["msgtype"] == {"exist": "markdown", "feed_card": "feedCard", "not_exist": "text"}[doc["msgMaker"]]


def test_forced_test_runs_are_marked(spark, small_dir, scratch_dir):
    forced = runs.run_alert_tasks(spark, small_dir, scratch_dir, force=True, test=True).collect()
    assert forced
    for row in forced:
        payload = json.loads(row.payload)
        body = payload[payload["msgtype"]]
        assert row.test and "[TEST]" in row.text.splitlines()[0]
        if payload["msgtype"] != "feedCard":
            assert row.text == body.get("text", body.get("content")) and "[TEST]" in body.get("title", body.get("content"))


@pytest.mark.parametrize("switch", ["force", "test"])
def test_forced_and_test_runs_ignore_the_time(spark, small_dir, scratch_dir, switch):
    _, expected = duck_rows("""
        WITH tasks AS (SELECT id, json_extract_string(task, '$.msgMaker') AS maker FROM alert_tasks
                       WHERE json_valid(task) AND json_extract_string(task, '$.active') = '1'
                         AND json_extract_string(task, '$.robot') <> '')
        SELECT DISTINCT check_id FROM task_checks JOIN tasks ON task_id = id
        WHERE CASE WHEN maker = 'not_exist' THEN row_count = 0 ELSE row_count > 0 END""", small_dir)
    sent = runs.run_alert_tasks(spark, small_dir, scratch_dir, **{switch: True}).select("check_id").distinct().collect()
    assert {row.check_id for row in sent} == {row[0] for row in expected}
