"""Physical plans: filters reach the scan, shared inputs are scanned once,
and no Python runs outside the cooldown walk."""

import contextlib
import io

import pytest

from vigil.plans import comparisons, lag_series, messages, metrics


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_day_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(comparisons.warehouse_week_diff(spark, small_dir))
    assert "PushedFilters: [In(day," in plan
    assert "GreaterThan(loaded_at," in plan


def test_conditional_series_scan_the_source_once(spark, small_dir):
    tree = _plan(lag_series.lag_row_counts(spark, small_dir)).split("\n\n(1)")[0]
    assert tree.count("Scan parquet") == 1


@pytest.mark.parametrize("job", [comparisons.warehouse_item_drill_down, lag_series.region_running_units,
                                 metrics.point_next_milestones,
                                 messages.message_routes])
def test_no_python_in_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "Python" not in plan and "MapInPandas" not in plan and "ArrowEval" not in plan
