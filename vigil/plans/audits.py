"""Looking back at alerts: were they right, given what is known today?"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators.ordered import sum_in_order
from vigil.plans.facts import MONEY, stock_facts
from vigil.sources.tables import read_table

# A region alerts when its total moves by this share of the day before.
MOVED_SHARE = Decimal("0.05")


def _moved(current: Column, previous: Column) -> Column:
    """'increase', 'decrease' or 'none'.  Compared as decimals, so a move of
    exactly the share counts."""
    change = F.when(previous < 0, previous - current).otherwise(current - previous)
    least = F.abs(previous) * F.lit(MOVED_SHARE)
    return (F.when((previous != 0) & (change >= least), "increase")
             .when((previous != 0) & (change <= -least), "decrease")
             .otherwise("none"))


def corrected_region_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a region's day-over-day alert, as sent at 09:00 the next
    morning, differs from the alert that today's facts give.

    A version of a fact is current from its load until the next version's, so
    one pass over the versions finds all totals of both kinds.  Each version
    counts towards its own day and, as the earlier total, towards the day after.
    """
    versions = Window.partitionBy("fact_id").orderBy("loaded_at")
    facts = (stock_facts(spark, data_dir).select("fact_id", "loaded_at", "day", "region", "amount")
             .withColumn("replaced_at", F.lead("loaded_at").over(versions))
             .where(F.col("region").isNotNull()))
    roles = F.array(F.struct(F.col("day").alias("day"), F.lit(True).alias("on_day")),
                    F.struct(F.date_add("day", 1).alias("day"), F.lit(False).alias("on_day")))
    counted = facts.select("region", "loaded_at", "replaced_at", F.coalesce("amount", F.lit(0).cast("decimal(18,2)")).alias("amount"),
                           F.explode(roles).alias("role")).select("*", "role.*")
    sent_at = F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL '1 09' DAY TO HOUR")
    final = F.col("replaced_at").isNull()
    sent = (F.col("loaded_at") <= sent_at) & (final | (F.col("replaced_at") > sent_at))
    total = lambda known, on_day: F.sum(F.when(known & (F.col("on_day") == on_day), F.col("amount"))).cast(MONEY)
    totals = counted.groupBy("day", "region").agg(
        total(sent, True).alias("sent_total"), total(sent, False).alias("sent_before"),
        total(final, True).alias("final_total"), total(final, False).alias("final_before"))
    return (totals.select("day", "region", "sent_total", "final_total",
                          _moved(F.col("sent_total"), F.col("sent_before")).alias("sent_alert"),
                          _moved(F.col("final_total"), F.col("final_before")).alias("final_alert"))
            .where("sent_alert <> final_alert"))


def _latest_days(facts: DataFrame, until: Column) -> DataFrame:
    """(date, since, before, day): from ``since`` on and before ``before``, ``day`` was the
    latest one loaded.  There is a row for each date that this time touches, up to
    ``until``, so that moments find theirs by an equal date.

    A day counts from its first load, so only one row per day has to be put in order."""
    first = facts.where("day is not null and loaded_at is not null").groupBy("day").agg(F.min("loaded_at").alias("since"))
    steps = first.withColumn("latest", F.max("day").over(Window.orderBy("since"))).where("day = latest")
    steps = steps.withColumn("before", F.lead("since").over(Window.orderBy("since")))
    last = F.greatest(F.to_date("since"), F.coalesce(F.to_date("before"), until))
    return steps.select(F.explode(F.sequence(F.to_date("since"), last)).alias("date"), "since", "before", "day")


def restated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each comparison mail, the stock total of the latest day as known when it was
    sent, and as known now.

    A version of a fact adds its amount to its day when it is loaded and takes it away
    when the next version comes.  The total known at a moment is the sum of these steps
    up to then, found for all mails by one pass in order of time."""
    facts = stock_facts(spark, data_dir).select("fact_id", "loaded_at", "day", "amount").where("loaded_at is not null")
    compared = read_table(spark, data_dir, "report_defs").where("builder_name = 'two_date_diff'").select(F.col("id").alias("report_id"))
    sends = (read_table(spark, data_dir, "delivery_log")
             .where(F.coalesce(F.lower(F.trim("trigger")) != "test", F.lit(True)) & F.col("dt").isNotNull())
             .join(compared, "report_id", "left_semi").dropDuplicates(["id"])
             .select(F.col("id").alias("delivery_id"), "report_id", "dt"))
    until = F.lit(sends.agg(F.max(F.to_date("dt"))).first()[0]).cast("date")
    days = _latest_days(facts, until)
    sends = (sends.join(days, F.to_date("dt") == days["date"])
             .where((F.col("dt") >= F.col("since")) & (F.col("before").isNull() | (F.col("dt") < F.col("before"))))
             .select("delivery_id", "report_id", "dt", "day"))

    versions = facts.dropDuplicates(["fact_id", "loaded_at"]).withColumn(
        "replaced_at", F.lead("loaded_at").over(Window.partitionBy("fact_id").orderBy("loaded_at")))
    amount = F.coalesce("amount", F.lit(0)).cast(MONEY)
    steps = (versions.select("day", F.explode(F.array(F.struct(F.col("loaded_at").alias("at"), amount.alias("amount")),
                                                      F.struct(F.col("replaced_at").alias("at"), (-amount).alias("amount")))).alias("step"))
             .select("day", "step.*").where("day is not null and at is not null")
             .groupBy("day", "at").agg(F.sum("amount").cast(MONEY).alias("amount")))
    final = steps.groupBy("day").agg(F.sum("amount").cast(MONEY).alias("final_total"))
    moments = sends.select("day", F.col("dt").alias("at")).distinct().withColumn("asked", F.lit(1))
    known = sum_in_order(steps.withColumn("asked", F.lit(0)).unionByName(moments, allowMissingColumns=True),
                         ["day"], [F.col("at"), F.col("asked")], "amount", "sent_total").where("asked = 1")
    return (sends.join(known.select("day", F.col("at").alias("dt"), "sent_total"), ["day", "dt"]).join(final, "day")
            .select("delivery_id", "report_id", "day", F.col("sent_total").cast(MONEY).alias("sent_total"), "final_total"))
