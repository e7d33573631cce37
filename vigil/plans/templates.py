"""Report templates that users define themselves.

Such a template is a function that returns named tables, each with a ``section``
column.  Nothing else has to know about it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from vigil.plans.facts import current_facts, stock_facts
from vigil.plans.runner import each_report, run_reports
from vigil.session import join_path, run_folder
from vigil.sources.tables import register_tables


def weekday_profile(facts: DataFrame) -> dict[str, DataFrame]:
    """Template: how a region's daily amount depends on the weekday.  ``relative``
    compares a weekday's mean with that of all the region's days."""
    daily = (current_facts(facts).where(F.col("region").isNotNull())
             .groupBy(F.col("region").alias("section"), "day")
             .agg(F.sum(F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))).alias("total")))
    region = Window.partitionBy("section")  # seven rows at most
    overall = F.sum("total").over(region)
    mean = F.col("total").cast("double") / F.col("days")
    profile = (daily.groupBy("section", (F.weekday("day") + 1).alias("weekday"))
               .agg(F.count("*").alias("days"), F.sum("total").alias("total"))
               .select("section", "weekday", "days", mean.alias("mean"),
                       F.when(overall != 0, mean / (overall.cast("double") / F.sum("days").over(region))).alias("relative")))
    return {"weekday_profile": profile}


def region_weekday_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the weekday profile of every region like any scheduled report, and return
    what was written; nothing is sent, and the result is empty, if there are no
    facts."""
    root = out_dir or run_folder(spark, "weekday_profile")
    register_tables(spark, data_dir, ["stock_facts"])
    facts = stock_facts(spark, data_dir).select("fact_id", "loaded_at", "day", "region", "amount")
    definition = Row(id=1, builder_name="weekday_profile", info='{"testSql": "SELECT 1 AS has_facts FROM stock_facts LIMIT 1"}',
                     creator="", problem=None)
    outcome = run_reports(spark, [definition], {"weekday_profile": each_report(lambda info: weekday_profile(facts))}, root, dt.datetime.now()).first()
    columns = "section string, weekday int, days long, mean double, relative double"
    if outcome["status"] != "sent":
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(join_path(root, "weekday_profile", "1", "weekday_profile")).select(
        "section", "weekday", "days", "mean", "relative")
