"""Jobs over the chat message log: routing, payloads, history, outbox and
noise digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.json import parse_object
from vigil.functions.text import empty_message, extract_mentions, split_list
from vigil.operators.tables import latest_per_key
from vigil.session import join_path, run_folder
from vigil.sources.sinks import write_batches
from vigil.sources.tables import read_table

HISTORY_SIZE = 100
REPLAYED_BATCH = "2025-03-01"
NOT_FOUND = 404


def robot_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "robot_messages")


def route_to_destinations(messages: DataFrame, destinations: DataFrame,
                          destination_list: str = "robot") -> DataFrame:
    """One row per message and listed destination (split on ASCII or
    full-width commas, trimmed, repeats counted once) with ``known``: the
    destination exists, matched exactly.  The destinations side is a small
    keyed table; the planner broadcasts it when its measured size allows."""
    names = destinations.select(F.col("name").alias("destination"), F.lit(True).alias("known"))
    fanned = messages.withColumn("destination", F.explode(split_list(F.col(destination_list))))
    return (fanned.join(names, "destination", "left")
            .withColumn("known", F.coalesce(F.col("known"), F.lit(False))))


def message_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged message fanned out to its destinations, with a delivery
    code per destination: 0 for a known destination, 404 otherwise."""
    routed = route_to_destinations(robot_messages(spark, data_dir).select("id", "robot"),
                                   read_table(spark, data_dir, "destinations"))
    return routed.select("id", "destination",
                         F.when(F.col("known"), F.lit(0)).otherwise(F.lit(NOT_FOUND)).alias("code"))


def destination_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per destination and day, with empty messages counted and
    unknown destinations marked."""
    messages = robot_messages(spark, data_dir).select("id", "robot", "dt", "said")
    routed = route_to_destinations(messages, read_table(spark, data_dir, "destinations"))
    return (routed.groupBy("destination", F.to_date("dt").alias("day"), "known")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(empty_message(F.col("said"))).alias("empty_messages"))
            .select("destination", "day", "messages", "empty_messages", "known"))


def message_payload(text: F.Column, mentions: F.Column, title: str = "alert") -> F.Column:
    """Chat payload JSON of a markdown message with its mention list."""
    return F.to_json(F.struct(
        F.lit("markdown").alias("msgtype"),
        F.struct(F.lit(title).alias("title"), text.alias("text")).alias("markdown"),
        F.struct(mentions.alias("atMobiles"), F.lit(False).alias("isAtAll")).alias("at")))


def message_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat payload JSON for each logged message, mentions taken from its text."""
    messages = robot_messages(spark, data_dir).withColumn("mentions", extract_mentions(F.col("said")))
    return messages.select("id", "mentions", message_payload(F.col("said"), F.col("mentions")).alias("payload"))


def message_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest hundred messages of every alert task, newest first.  The
    rank filter lets Spark keep only a hundred rows per task in each map task
    before the shuffle, so a busy task costs no more than a quiet one."""
    messages = robot_messages(spark, data_dir).select("task_id", "id", "dt")
    return latest_per_key(messages, ["task_id"], [F.col("dt").desc(), F.col("id").desc()], HISTORY_SIZE)


def outbox_records(messages: DataFrame) -> DataFrame:
    """Outbox rows: batch is the calendar day of the send."""
    return messages.select(
        "id", F.to_date("dt").alias("batch_id"), "task_id", "dt",
        F.col("robot").alias("destination"), empty_message(F.col("said")).alias("is_empty"),
        F.col("said").alias("text"), F.lit(False).alias("test"))


def outbox_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the message log as an outbox partitioned by day, then write one
    day's batch again: the replay replaces that batch instead of adding
    copies.  Returns the outbox as read back."""
    path = out_dir or join_path(run_folder(spark, "outbox"), "messages")
    records = outbox_records(robot_messages(spark, data_dir))
    write_batches(records, path)
    write_batches(records.where(F.col("batch_id") == F.lit(REPLAYED_BATCH).cast("date")), path)
    return spark.read.parquet(path).select(
        "id", "batch_id", "task_id", "dt", "destination", "is_empty", "text", "test")


def task_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task and day: messages, empty messages, distinct mentioned
    numbers, and whether the task's definition exists and parses."""
    messages = robot_messages(spark, data_dir).select(
        "task_id", F.to_date("dt").alias("day"), "said")
    counts = messages.groupBy("task_id", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(empty_message(F.col("said"))).alias("empty_messages"))
    mentions = (messages.select("task_id", "day", F.explode(extract_mentions(F.col("said"))).alias("m"))
                .groupBy("task_id", "day").agg(F.count_distinct("m").alias("mentions")))
    tasks = (read_table(spark, data_dir, "alert_tasks")
             .select(F.col("id").alias("task_id"),
                     parse_object(F.col("task")).isNotNull().alias("task_valid")))
    return (counts.join(mentions, ["task_id", "day"], "left")
            .join(tasks, "task_id", "left")
            .select("task_id", "day", "messages", "empty_messages",
                    F.coalesce(F.col("mentions"), F.lit(0)).alias("mentions"),
                    F.coalesce(F.col("task_valid"), F.lit(False)).alias("task_valid")))
