"""Printf patterns, against Python's own text."""

import random

import pytest
from pyspark.sql import functions as F

from vigil.functions.patterns import format_pattern

PATTERNS = ["%.2f%%", "%.1f%%", "%.0f", "%f", "%+.3f", "% 10.1f|", "%-10.2f|", "%+09.2f", "%08.3f", "%d", "%+5d items", "%-6i|", "%05d", "100%% of %.2f", "%.f"]


def test_equals_python(spark):
    draw = random.Random(5)
    values = [0.0, -0.0, 0.125, 0.375, 2.675, 1.005, 0.5, 1.5, 2.5, -0.5, -0.004, 1e15, 999.995, 0.05, 0.15, 0.25, 0.35, 1e-9, 12.5]
    values += [draw.randrange(-10**7, 10**7) / 1000 for _ in range(1500)] + [draw.uniform(-1, 1) * 10 ** draw.randrange(-6, 13) for _ in range(1500)]
    values += [draw.randrange(-10**5, 10**5) / 64 for _ in range(500)]
    rows = spark.createDataFrame([(value,) for value in values], "x double")
    got = rows.select("x", *(format_pattern(F.col("x"), pattern).alias(f"p{n}") for n, pattern in enumerate(PATTERNS))).collect()
    wrong = [(row.x, pattern, text, pattern % row.x) for row in got for pattern, text in zip(PATTERNS, row[1:]) if text != pattern % row.x]
    assert not wrong, (len(wrong), wrong[:10])


def test_missing_values_and_other_types(spark):
    rows = spark.sql("SELECT * FROM VALUES (double('NaN'), cast(NULL AS decimal(18,2))), (1e30, 2.5) AS t(x, y)")
    got = rows.select(format_pattern(F.col("x"), "%.1f"), format_pattern(F.col("y"), "%.1f%%")).collect()
    assert [tuple(row) for row in got] == [("", ""), ("1.0E30", "2.5%")]


@pytest.mark.parametrize("pattern", ["", "5%", "%s", "%.2f %.2f", "%.30f", "%q", "%%"])
def test_other_patterns_are_refused(pattern):
    with pytest.raises(ValueError):
        format_pattern(None, pattern)
