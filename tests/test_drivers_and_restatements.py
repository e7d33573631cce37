"""What explains a change, and totals as they were known at a moment."""

from datetime import date, datetime
from decimal import Decimal

from vigil.plans.audits import restated_deliveries
from vigil.plans.drivers import explained_changes


def test_no_change_counts_twice(spark):
    rows = [("north", "a", 1000, 1000), ("north", "b", 0, 300), ("north", "c", 10, 15), ("north", "d", 10, 17),
            ("south", "e", 0, 3), (None, "a", 5, 0), (None, None, 0, -40)]
    totals = spark.createDataFrame(rows, "region string, shop string, previous int, current int")
    got = explained_changes(totals, ["region", "shop"], Decimal("0.01"))
    assert {tuple(row) for row in got.collect()} == {
        (2, "north", "b", 0, 300, 300), (2, None, None, 0, -40, -40),
        # What c and d add is too little for each, not for both.
        (1, "north", None, 1020, 1332, 12), (0, None, None, 1025, 1295, -2)}
    nothing = explained_changes(totals.limit(0), ["region", "shop"], Decimal("0.01"))
    assert [tuple(row) for row in nothing.collect()] == [(0, None, None, 0, 0, 0)]


def test_totals_as_known_at_each_send(spark, tmp_path):
    at = lambda day, hour=0: datetime(2025, 3, day, hour)
    facts = [(1, date(2025, 3, 1), at(2), 10), (1, date(2025, 3, 1), at(2), 10), (2, date(2025, 3, 1), at(2, 5), 5),
             (3, date(2025, 3, 2), at(3), 7), (3, date(2025, 3, 1), at(5), 8), (4, date(2025, 3, 2), at(6), None), (5, None, at(1), 9)]
    tables = {
        "stock_facts": (facts, "fact_id long, day date, loaded_at timestamp_ntz, amount decimal(18,2)"),
        "report_defs": ([(1, "two_date_diff"), (1, "two_date_diff"), (2, "lines")], "id long, builder_name string"),
        "delivery_log": ([(1, 1, at(1), "sys"), (2, 1, at(2), None), (3, 1, at(2, 5), "sys"), (4, 1, at(4), " SYS"), (5, 1, at(5), "manual"),
                          (6, 1, at(20), "sys"), (7, 1, at(20), "Test "), (8, 2, at(20), "sys"), (9, 1, None, "sys")],
                         "id long, report_id long, dt timestamp_ntz, trigger string")}
    for name, (rows, schema) in tables.items():
        rows = [tuple(Decimal(x) if name == "stock_facts" and n == 3 and x is not None else x for n, x in enumerate(row)) for row in rows]
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {row.delivery_id: (row.day.day, row.sent_total, row.final_total) for row in restated_deliveries(spark, str(tmp_path)).collect()}
    # The third fact moves from the second to the first.
    assert got == {2: (1, 10, 23), 3: (1, 15, 23), 4: (2, 7, 0), 5: (2, 0, 0), 6: (2, 0, 0)}
