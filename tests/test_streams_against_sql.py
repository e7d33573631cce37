"""Each streaming job's final result equals the plain-SQL statement of what
it maintains, on the small table set and on the odd-rows set."""

import importlib

import pytest

from tests.compare import assert_same_rows
from vigil.streaming import sql_names, sql_text

MODULES = ["vigil.streaming.checks", "vigil.streaming.facts", "vigil.streaming.errors", "vigil.streaming.silences"]


def _job(name):
    for module in MODULES:
        mod = importlib.import_module(module)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sql_names())
@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_matches_sql(spark, small_dir, odd_dir, which, name):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(_job(name)(spark, data_dir), sql_text(name), data_dir)
