"""Period-comparison jobs over the stock facts.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the source
tables, and returns a lazy DataFrame.  Only the two compared days (and, for
the drill path, one picked key per level) are computed on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.text import describe_change
from vigil.operators.changes import (
    change_bucket, classify_change, drill_down, drill_path, is_rising, rank_changes,
    top_contributors, top_movers)
from vigil.operators.periods import (
    period_diff, period_filter, period_total, ratio, resolve_period_table)
from vigil.plans.facts import (
    MONEY, amount_measure, compared_facts, current_facts, day_periods, money, stock_facts)

# Look-back intervals (days) whose baselines the period table lists.
PERIOD_INTERVALS = [0, 1, 7]
WEEK = 7
RATIO_THRESHOLD = 0.25
AMOUNT_THRESHOLD = 500
DRILLED_PER_BUCKET = 3
TOP_ITEMS = 5
PORTAL_LINK = '<a href="https://portal.example.invalid/{link}">{text}</a>'


def snapshot_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and baseline snapshot days for look-backs of 0, 1 and 7 days."""
    facts = stock_facts(spark, data_dir).select("day")
    return resolve_period_table(facts, "day", PERIOD_INTERVALS)


def compared_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, as stored, of the latest day and the day before it: the scan
    every day-over-day comparison starts from.  The day predicate is a
    literal IN list, so it reaches the Parquet reader as a pushed filter."""
    facts = stock_facts(spark, data_dir)
    periods = day_periods(facts, 0)
    return period_filter(facts, "day", periods).select(
        "fact_id", "day", "warehouse", "item", "amount", "loaded_at")


def _warehouse_diff(spark: SparkSession, data_dir: str, interval: int):
    facts = stock_facts(spark, data_dir)
    periods = day_periods(facts, interval)
    two_days = compared_facts(facts, periods)
    diff = period_diff(two_days, ["warehouse"], "day", amount_measure(), periods)
    return facts, periods, two_days, diff


def warehouse_week_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warehouse's stock amount on the latest day against the baseline
    at least a week earlier; warehouses on both days only."""
    _, _, _, diff = _warehouse_diff(spark, data_dir, WEEK)
    return diff.select("warehouse", money("previous"), money("current"), money("change"), "ratio")


def week_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stock amount over all facts of the latest day against the week
    baseline, whether or not a warehouse appears on both days."""
    facts = stock_facts(spark, data_dir)
    periods = day_periods(facts, WEEK)
    total = period_total(compared_facts(facts, periods), "day", amount_measure(), periods)
    return total.select("previous_day", "current_day", money("previous"), money("current"),
                        money("change"), "ratio")


def _bucketed(spark: SparkSession, data_dir: str):
    facts, periods, two_days, diff = _warehouse_diff(spark, data_dir, 0)
    return facts, periods, two_days, classify_change(diff, RATIO_THRESHOLD, "bucket")


def warehouse_change_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day bucket of every warehouse under a ratio threshold (0.25)
    and an absolute threshold (500)."""
    _, _, _, diff = _warehouse_diff(spark, data_dir, 0)
    return diff.select(
        "warehouse", money("change"), "ratio",
        change_bucket(F.col("change"), F.col("ratio"), RATIO_THRESHOLD).alias("bucket_ratio"),
        change_bucket(F.col("change"), F.col("ratio"), AMOUNT_THRESHOLD).alias("bucket_amount"))


def warehouse_change_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each warehouse inside its change bucket; the first three of
    every bucket are marked for drilling."""
    _, _, _, classified = _bucketed(spark, data_dir)
    ranked = rank_changes(classified, "warehouse", "bucket", DRILLED_PER_BUCKET)
    return ranked.select("warehouse", "bucket", money("change"),
                         F.col("rank").cast("int").alias("rank"), "drilled")


def warehouse_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten warehouses with the largest absolute day-over-day change."""
    _, _, _, diff = _warehouse_diff(spark, data_dir, 0)
    return top_movers(diff, "warehouse", 10).select(
        "warehouse", money("change"), F.col("rank").cast("int").alias("rank"))


def _item_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    _, periods, two_days, classified = _bucketed(spark, data_dir)
    parents = (classified.where(F.col("bucket").isNotNull())
               .select("warehouse", is_rising(F.col("bucket"), F.col("change")).alias("rising")))
    return drill_down(two_days, parents, "warehouse", "item", "day", amount_measure(),
                      periods, link="link")


def warehouse_item_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of every bucketed warehouse compared between the two days, on the
    side matching the warehouse's direction."""
    return _item_drill(spark, data_dir).select(
        "warehouse", "item", money("previous"), money("current"), money("change"), "link")


def warehouse_top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five items per drilled warehouse that moved most in its direction."""
    top = top_contributors(_item_drill(spark, data_dir), "warehouse", "item", TOP_ITEMS)
    return top.select("warehouse", "item", money("change"), F.col("rank").cast("int").alias("rank"))


def item_change_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable change line of every drilled item, linked when it has a link."""
    drilled = _item_drill(spark, data_dir)
    text = describe_change(F.col("item"), F.col("previous"), F.col("current"), F.col("change"),
                           ratio(F.col("change"), F.col("previous")), F.col("link"),
                           link_template=PORTAL_LINK)
    return drilled.select("warehouse", "item", text.alias("description"))


def largest_change_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """From region down through warehouse, item and sku, follow the largest
    day-over-day change one level at a time."""
    facts = stock_facts(spark, data_dir)
    periods = day_periods(facts, 0)
    path = drill_path(compared_facts(facts, periods), ["region", "warehouse", "item", "sku"],
                      "day", amount_measure(), periods)
    rows = [(p["level"], p["dimension"], p["key"], p["previous"], p["current"], p["change"])
            for p in path]
    schema = (f"level int, dimension string, key string, previous {MONEY}, "
              f"current {MONEY}, change {MONEY}")
    return spark.createDataFrame(rows, schema)


def warehouse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-warehouse aggregates with NULL amounts and quantities counted as 0:
    sum, count, mean, minimum, distinct items and sum of distinct quantities."""
    facts = current_facts(stock_facts(spark, data_dir))
    amount = F.coalesce(F.col("amount"), F.lit(0))
    qty = F.coalesce(F.col("qty"), F.lit(0))
    return facts.groupBy("warehouse").agg(
        F.sum(amount).cast(MONEY).alias("total"),
        F.count(F.lit(1)).alias("n"),
        F.avg(qty).cast("double").alias("avg_qty"),
        F.min(amount).cast(MONEY).alias("min_amount"),
        F.count_distinct(F.col("item")).alias("distinct_items"),
        F.sum_distinct(qty).cast("long").alias("distinct_qty_sum"))
