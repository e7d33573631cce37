"""Series, targets, multi-series and rule operators on hand-made tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.operators.conditions import align_series, cumulative_series, key_rows, series_long
from vigil.operators.series import (
    milestone_progress, next_milestone, prepare_series, running_total, series_endpoints,
    split_targets, target_path, target_progress)


def _day(d):
    return dt.datetime(2024, 3, d)


POINTS = [(1, "m", _day(3), 30.0), (2, "m", _day(1), 10.0), (3, "m", _day(2), None), (4, "m", _day(4), 20.0)]


@pytest.fixture
def points(spark):
    return spark.createDataFrame(POINTS, "point_id long, metric string, x_at timestamp_ntz, y double")


def _targets(spark, rows):
    return spark.createDataFrame(rows, "metric string, target_at timestamp_ntz, target double")


def test_running_total_and_constant_target(spark, points):
    run = running_total(points).orderBy("seq").collect()
    assert [r.running for r in run] == [10.0, 40.0, 60.0]
    ends = series_endpoints(prepare_series(points))
    consts, _ = split_targets(_targets(spark, [("m", None, 120.0)]))
    assert target_progress(ends, consts).first().progress == pytest.approx(20 / 120)


def test_milestones_rising(spark, points):
    ends = series_endpoints(prepare_series(points))
    path = target_path(ends, _targets(spark, [("m", _day(10), 80.0), ("m", _day(3), 50.0)]))
    assert [(r.pos, r.target) for r in path.orderBy("pos").collect()] == [(1, 10.0), (2, 50.0), (3, 80.0)]
    hits = next_milestone(prepare_series(points).select("point_id", "metric", "x_at"), path)
    assert {r.point_id: r.target for r in hits.collect()} == {2: 10.0, 1: 50.0, 4: 80.0}
    assert milestone_progress(ends, path).first().progress == pytest.approx(20 / 80)


def test_after_last_milestone_is_null(spark, points):
    ends = series_endpoints(prepare_series(points))
    path = target_path(ends, _targets(spark, [("m", _day(3), 50.0)]))
    assert milestone_progress(ends, path).first().progress is None


def test_falling_and_numeric_order(spark):
    pts = spark.createDataFrame([(1, "f", _day(1), 100.0), (2, "f", _day(2), 90.0), (3, "f", _day(3), 70.0),
                                 (4, "g", _day(2), 10.0), (5, "g", _day(10), 60.0)],
                                "point_id long, metric string, x_at timestamp_ntz, y double")
    ends = series_endpoints(prepare_series(pts))
    path = target_path(ends, _targets(spark, [("f", _day(5), 40.0), ("g", _day(9), 50.0), ("g", _day(12), 80.0)]))
    got = {r.metric: r.progress for r in milestone_progress(ends, path).collect()}
    assert got["f"] == pytest.approx(0.5)
    assert got["g"] == pytest.approx(0.75)


def test_first_point_is_its_own_target(spark):
    pts = spark.createDataFrame([(1, "h", _day(1), 10.0)], "point_id long, metric string, x_at timestamp_ntz, y double")
    ends = series_endpoints(pts)
    path = target_path(ends, _targets(spark, [("h", _day(5), 40.0)]))
    assert milestone_progress(ends, path).first().progress == pytest.approx(1.0)


@pytest.fixture
def lags(spark):
    rows = [("S1", 1, 6), ("S1", 3, 2), ("S2", 3, 2), ("N1", 2, 5), ("N1", 3, 15)]
    return spark.createDataFrame(rows, "warehouse string, lag_days int, qty long")


CONDS = {"south": "warehouse like 'S%'", "north": "warehouse like 'N%'", "all": None}


def test_aligned_and_cumulative_shares(lags):
    aligned = {r.lag_days: (r.south, r.north, r["all"]) for r in align_series(lags, "lag_days", CONDS, F.col("qty")).collect()}
    assert aligned == {1: (6, None, 6), 2: (None, 5, 5), 3: (4, 15, 19)}
    long = series_long(align_series(lags, "lag_days", CONDS, F.col("qty")), "lag_days", list(CONDS))
    shown = cumulative_series(long, "lag_days", "value", "series", share=True, cumulative=True, fill_zero=True)
    got = {(r.lag_days, r.series): round(r.display, 4) for r in shown.collect()}
    assert got[(1, "south")] == 0.6 and got[(2, "south")] == 0.6 and got[(3, "south")] == 1.0
    assert got[(1, "north")] == 0.0 and got[(2, "north")] == 0.25
    assert got[(2, "all")] == round(11 / 30, 4)


def test_key_rows_in_given_order(lags):
    aligned = align_series(lags, "lag_days", CONDS, F.col("qty"))
    rows = key_rows(aligned, "lag_days", [3, 7, 1]).orderBy("pos").collect()
    assert [(r.lag_days, r.south) for r in rows] == [(3, 4), (7, None), (1, 6)]


@pytest.fixture
def cells(spark):
    rows = [(1, 10.0, "12%", "high"), (2, 20.0, "1.5万", ""), (3, 30.0, "12kg", None),
            (4, 110.0, "", "low"), (5, None, None, "high")]
    return spark.createDataFrame(rows, "id int, score double, rate string, level string")


def _ids(df, flag):
    return sorted(r.id for r in df.where(F.col(flag).isNotNull()).collect())


def test_tagged_series_equal_conditional_series(spark, small_dir):
    import os
    from vigil.operators.conditions import conditional_series
    from vigil.operators.reports import tagged_series
    facts = spark.read.parquet(os.path.join(small_dir, "stock_facts.parquet"))
    conditions = {"south": "region = 'south'", "north": "region = 'north'", "late": "lag_days > 7", "all": ""}
    tagged = tagged_series(facts, "lag_days", conditions, "sum(qty)", "sum(qty) >= 5")
    conditional = conditional_series(facts, "lag_days", conditions, F.col("qty"), "sum", having=lambda v: v >= 5)
    def rows(df):
        return sorted((tuple(r) for r in df.select("lag_days", "series", "value").collect()), key=repr)
    assert rows(tagged) == rows(conditional)
