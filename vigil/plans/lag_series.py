"""Multi-series jobs: units and row counts by shipping lag under overlapping
region filters, aligned on lag, as shares and as cumulative distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.conditions import (
    align_series, conditional_series, cumulative_series, key_grid, key_rows, share_of_total)
from vigil.plans.facts import current_facts, stock_facts

# Region filters compared side by side; an empty condition means every row.
REGION_SERIES = {"south": "region = 'south'", "north": "region = 'north'", "all": None}
# Overlapping conditions whose row counts are compared per lag.
COUNT_SERIES = {"south": "region = 'south'", "north": "region = 'north'",
                "late": "lag_days > 7", "all": None}
MIN_ROWS = 5
LOOKUP_LAGS = [3, 7, 1, 99, 0]


def lag_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per shipping lag under overlapping named conditions, from one
    scan; groups below five rows are left out per series."""
    facts = stock_facts(spark, data_dir)
    long = conditional_series(facts, "lag_days", COUNT_SERIES, F.lit(1), "count",
                              having=lambda n: n >= MIN_ROWS)
    return long.select("series", "lag_days", F.col("value").cast("long").alias("n"))


def lag_row_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lag group's share of its series' rows, after the minimum."""
    counts = lag_row_counts(spark, data_dir)
    return share_of_total(counts, "n", "series").select("series", "lag_days", "share")


def lag_units_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per shipping lag for the south, north and all-region filters
    side by side, gaps left NULL."""
    facts = stock_facts(spark, data_dir).where(F.col("lag_days").isNotNull())
    aligned = align_series(facts, "lag_days", REGION_SERIES, F.col("qty"), "sum")
    return aligned.select("lag_days", *[F.col(n).cast("long").alias(n) for n in REGION_SERIES])


def lag_units_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aligned units of chosen lags, in the order asked for."""
    return key_rows(lag_units_aligned(spark, data_dir), "lag_days", LOOKUP_LAGS)


def region_running_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running units per region over shipping lag, every region on every lag
    present, carried across lags where the region has no rows."""
    facts = (stock_facts(spark, data_dir)
             .where(F.col("region").isNotNull() & F.col("lag_days").isNotNull()))
    cells = facts.groupBy("region", "lag_days").agg(F.sum("qty").alias("value"))
    grid = key_grid(cells, "region", "lag_days").join(cells, ["region", "lag_days"], "left")
    out = cumulative_series(grid, "lag_days", "value", "region", share=False, cumulative=True)
    return out.select("region", "lag_days", F.col("display").cast("long").alias("running"))


def lag_units_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units by lag per region filter over current facts, with the display
    value: share of the series total, running across lags, gaps carried and
    remaining NULLs 0 (a cumulative distribution)."""
    facts = current_facts(stock_facts(spark, data_dir)).where(F.col("lag_days").isNotNull())
    aligned = align_series(facts, "lag_days", REGION_SERIES, F.col("qty"), "sum")
    entries = F.array(*[F.struct(F.lit(n).alias("series"), F.col(n).cast("long").alias("value"))
                        for n in REGION_SERIES])
    long = aligned.select("lag_days", F.explode(entries).alias("_e")).select("lag_days", "_e.*")
    shaped = cumulative_series(long, "lag_days", "value", "series",
                               share=True, cumulative=True, fill_zero=True)
    return shaped.select("lag_days", "series", "value", "display")
