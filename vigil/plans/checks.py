"""Data gates and presence / absence checks over the stock facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.gates import absence_alert, presence_alert, quality_gate
from vigil.plans.facts import stock_facts

NO_SNAPSHOT = "no stock snapshot today"


def daily_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot day: rows of the gate query (qty and region), rows with a
    falsy cell, and whether the day passes."""
    facts = stock_facts(spark, data_dir).select("day", "qty", "region")
    return quality_gate(facts, ["day"]).select("day", "n_rows", "n_failed", "passed")


def _latest_day(facts: DataFrame) -> dt.date:
    day = facts.agg(F.max("day")).first()[0]
    if day is None:
        raise ValueError("no snapshot day")
    return day


def latest_day_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouses with return rows (amount < 0) on the latest day, with their
    row counts: the presence alert's firing groups."""
    facts = stock_facts(spark, data_dir)
    latest = _latest_day(facts.select("day"))
    rows = facts.where((F.col("day") == F.lit(latest)) & (F.col("amount") < 0))
    return presence_alert(rows, ["warehouse"])


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouses that reported in the week before the latest day but have
    no snapshot on it."""
    facts = stock_facts(spark, data_dir)
    latest = _latest_day(facts.select("day"))
    week = facts.where(F.col("day").between(F.lit(latest - dt.timedelta(days=7)),
                                            F.lit(latest - dt.timedelta(days=1))))
    today = facts.where(F.col("day") == F.lit(latest))
    return absence_alert(week, today, ["warehouse"], NO_SNAPSHOT)
