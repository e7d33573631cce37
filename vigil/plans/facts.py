"""Shared access to the stock snapshot facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.periods import Periods, in_periods, resolve_periods
from vigil.operators.versions import latest_versions
from vigil.sources.tables import read_table

FACTS = "stock_facts"
MONEY = "decimal(38,2)"


def stock_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows as stored: re-deliveries and superseded versions included."""
    return read_table(spark, data_dir, FACTS)


def current_facts(facts: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per fact_id, the version with the latest loaded_at (optionally
    only those current versions that satisfy ``where``)."""
    return latest_versions(facts, "fact_id", "loaded_at", where)


def day_periods(facts: DataFrame, interval: int) -> Periods:
    """Latest snapshot day and its baseline ``interval`` days back (0: the
    day before), resolved once from the data."""
    return resolve_periods(facts.select("day"), "day", interval=interval)


def compared_facts(facts: DataFrame, periods: Periods) -> DataFrame:
    """Current versions of the facts on the two compared days."""
    return current_facts(facts, in_periods("day", periods))


def amount_measure() -> Column:
    """The compared measure: amount, summed exactly as a decimal."""
    return F.col("amount")


def money(col: str) -> Column:
    return F.col(col).cast(MONEY).alias(col)
