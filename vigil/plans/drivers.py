"""Where a change comes from: the places that explain it, from coarse to fine."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.plans.facts import MONEY, current_facts, stock_facts
from vigil.session import reliable_checkpoint

PLACES = ["region", "warehouse", "item", "sku"]

# Least part of the earlier total that a place must explain by itself.
LEAST_SHARE = Decimal("0.001")


def explained_changes(totals: DataFrame, places: list[str], least_share: Decimal) -> DataFrame:
    """(level, places, previous, current, own) of the places that account for the change
    from ``previous`` to ``current`` in ``totals`` (places, previous, current).

    ``places`` are nested, the widest first.  From the narrowest level up, a place whose
    own change is at least ``least_share`` of the earlier total is reported, and what is
    left goes on to the place around it; the outermost level takes the rest.  So no
    change counts twice, and ``own`` adds up to the whole.  Each level is summed up from
    the one below, which has as many rows as there are places, whatever the facts."""
    amounts = [F.coalesce(F.sum(name), F.lit(0)).cast(MONEY).alias(name) for name in ("previous", "current")]
    totals = reliable_checkpoint(totals.groupBy(*places).agg(*amounts))
    before = totals.agg(F.sum("previous")).first()[0] or Decimal(0)
    least = F.lit(abs(before) * least_share)
    rest, found = totals.withColumn("left", F.col("current") - F.col("previous")), []
    for level in range(len(places), -1, -1):
        keys = places[:level]
        rows = rest.groupBy(*keys).agg(*amounts, F.coalesce(F.sum("left"), F.lit(0)).cast(MONEY).alias("own"))
        reported = (F.col("own") != 0) & (F.abs("own") >= least) if level else F.lit(True)
        found.append(rows.where(reported).select(
            F.lit(level).alias("level"), *keys, *(F.lit(None).cast(totals.schema[name].dataType).alias(name) for name in places[level:]),
            "previous", "current", "own"))
        rest = rows.withColumn("left", F.when(reported, 0).otherwise(F.col("own"))).drop("own")
    return reduce(DataFrame.unionAll, found)


def month_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places behind the change in stock amount from the month before the latest
    day's to that month."""
    facts = stock_facts(spark, data_dir)
    month = F.trunc("day", "month")
    latest = facts.agg(F.max(month)).first()[0]
    this_month, last_month = F.lit(latest).cast("date"), F.add_months(F.lit(latest).cast("date"), -1)
    current = current_facts(facts, (F.col("day") >= last_month) & (F.col("day") < F.add_months(this_month, 1)))
    amount = F.coalesce("amount", F.lit(0))
    return explained_changes(
        current.select(*PLACES, F.when(F.col("day") < this_month, amount).alias("previous"),
                       F.when(F.col("day") >= this_month, amount).alias("current")), PLACES, LEAST_SHARE)
