"""Period-comparison definitions, each computed by itself from its definition."""

import datetime as dt
import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from vigil.operators.batch import ChangeSpec, change_report_batch, resolve_batch_periods, tag_rows
from vigil.plans.runs import due_report_outcomes
from vigil.plans.scheduled import live_definitions, scheduled_comparisons
from vigil.sources.tables import read_table

PLACES = Decimal("0.01")


def measured(values, info):
    values = [Decimal(0) if value is None else Decimal(value) for value in values]
    values = set(values) if info.get("distinct") else values
    aggregate = info.get("aggr") or "sum"
    if not values:
        return Decimal(0)
    return {"sum": sum(values), "count": Decimal(len(values)), "min": min(values), "max": max(values), "avg": sum(values) / len(values)}[aggregate]


def compared(info, data_dir):
    """(rows shown, keys on both days) of one definition, or None without two days."""
    rows = duckdb.sql(f"SELECT {info['date']}, {info['mainCol']}, {info['detailCol']}, {info['value']} FROM "
                      f"'{data_dir}/{info['table']}.parquet' WHERE {info.get('where') or 'true'}").fetchall()
    days = sorted({row[0] for row in rows})
    earlier = [day for day in days if day < days[-1] - dt.timedelta(days=info.get("interval") or 0)] if days else []
    if not earlier:
        return None
    previous, current = earlier[-1], days[-1]
    sides = defaultdict(lambda: ([], []))
    for day, key, detail, value in rows:
        if day in (previous, current):
            sides[key,][day == current].append(value)
            sides[key, detail][day == current].append(value)
    keys = {key[0]: [measured(side, info) for side in both] for key, both in sides.items() if len(key) == 1 and key[0] is not None and all(both)}
    buckets, threshold = defaultdict(list), info["threshold"]
    for key, (before, after) in keys.items():
        change = after - before
        tested = change if threshold > 1 else float(change / before) if before else None
        if tested is not None:
            buckets["increase" if tested >= threshold else "decrease" if tested <= -threshold else "normal"].append((key, before, after, change))
    shown = []
    for bucket, members in buckets.items():
        members.sort(key=lambda row: (row[3] if bucket == "decrease" else -row[3], row[0].encode()))
        for rank, (key, before, after, change) in enumerate(members, 1):
            shown.append((None, key, before, after, bucket, rank))
            if rank > (info.get("showDetails") or 0):
                continue
            rising = bucket == "increase" or bucket == "normal" and change >= 0
            details = []
            for (*parent, detail), both in ((name, both) for name, both in sides.items() if len(name) == 2 and name[0] == key):
                if both[rising]:
                    pair = [measured(side, info) for side in both]
                    if detail is None:
                        pair[not rising] = Decimal(0)
                    details.append((detail, *pair))
            details.sort(key=lambda row: ((row[1] - row[2]) * (1 if rising else -1), row[0] is None, (row[0] or "").encode()))
            shown += [(key, detail, *pair, bucket, at) for at, (detail, *pair) in enumerate(details[:info.get("detailLimit") or 0], 1)]
    return shown, len(keys)


def test_each_definition_shows_its_own_comparison(spark, small_dir):
    want = set()
    for number, info in live_definitions(spark, small_dir, "two_date_diff").items():
        found = compared(info, small_dir)
        for parent, key, before, after, bucket, rank in found[0] if found else []:
            want.add((number, parent, key, *(value.quantize(PLACES, ROUND_HALF_UP) for value in (before, after)), bucket, rank))
    found = scheduled_comparisons(spark, small_dir).select("report_id", "parent", "key", "previous", "current", "bucket", "rank").collect()
    assert len(found) > 1000 and {tuple(row) for row in found} == want and len(found) == len(want)


def test_outcomes_count_what_a_report_shows(spark, small_dir):
    outcomes = {row.id: row for row in due_report_outcomes(spark, small_dir).collect()}
    defs = duckdb.sql(f"SELECT id, builder_name, info FROM '{small_dir}/report_defs.parquet'").fetchall()
    seen = set()
    for number, template, text in defs:
        if number not in outcomes or outcomes[number].status == "failed":
            continue
        info, row = json.loads(text), outcomes[number]
        if template == "two_date_diff":
            assert (row.sections, row.rows) == (1, compared(info, small_dir)[1])
        elif template == "multi_lines":
            having = info.get("having") or "true"
            tables = " UNION ".join(f"SELECT {info['groupCol']} AS k FROM '{small_dir}/{info['table']}.parquet' WHERE {condition or 'true'} GROUP BY k HAVING {having}"
                                    for condition in info["conditions"].values())
            assert (row.sections, row.rows) == (1, duckdb.sql(f"SELECT count(k) FROM ({tables})").fetchall()[0][0])
        else:
            keep = "WHERE x_at IS NOT NULL AND y IS NOT NULL AND NOT isnan(y)" if template == "lines" else ""
            queries = [sql.replace("FROM stock_facts", f"FROM '{small_dir}/stock_facts.parquet'").replace("FROM metric_points", f"FROM '{small_dir}/metric_points.parquet'")
                       for sql in info["sql"]]
            counts = [duckdb.sql(f"SELECT count(*) FROM ({sql}) {keep}").fetchall()[0][0] for sql in queries]
            counts = [count for count in counts if count] if template == "lines" else counts
            assert (row.sections, row.rows) == (len(counts), sum(counts))
        seen.add(template)
    assert len(seen) >= 4


def test_only_rows_of_compared_days_are_read_and_they_stay_in_place(spark, small_dir, capsys):
    facts = read_table(spark, small_dir, "stock_facts")
    specs = [ChangeSpec(1, "warehouse", "sku", "amount", show_details=3, detail_limit=3), ChangeSpec(2, "region", "item", "qty", interval=7)]
    periods = resolve_batch_periods(facts, specs)
    rows = tag_rows(facts, specs, periods)
    rows.explain()
    assert "PushedFilters: [In(day" in capsys.readouterr().out
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        change_report_batch(rows, specs, periods).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan.split("BroadcastHashJoin", 1)[1].splitlines()[0]
