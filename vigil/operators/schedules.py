"""When scheduled reports are due, and which due sends never happened."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.text import split_list
from vigil.functions.time import iso_weekday, second_of_day, wall_clock


def list_numbers(text: Column) -> Column:
    """Schedule list text as integers; a non-numeric item becomes NULL and so
    never matches anything."""
    return F.transform(split_list(text), lambda item: item.try_cast("int"))


def calendar_due(weekdays_text: Column, days_text: Column, day: Column) -> Column:
    """A date matches when both lists are empty, or its ISO weekday is in the
    weekday list, or its month day is in the day list."""
    weekdays = list_numbers(weekdays_text)
    days = list_numbers(days_text)
    both_empty = (F.size(weekdays) == 0) & (F.size(days) == 0)
    return (both_empty
            | F.coalesce(F.array_contains(weekdays, iso_weekday(day)), F.lit(False))
            | F.coalesce(F.array_contains(days, F.dayofmonth(day)), F.lit(False)))


def due_reports(defs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Definitions due at ``as_of``: not deleted, not yet completed today,
    post time reached, and the calendar matching ``as_of``."""
    at = wall_clock(as_of)
    return defs.where(
        F.col("delete_time").isNull()
        & F.col("complete_time").isNull()
        & (F.col("post_time") <= second_of_day(at))
        & calendar_due(F.col("post_weekday"), F.col("post_day"), at))


def scheduled_trigger(trigger: Column) -> Column:
    """A send counts as scheduled when its trigger, trimmed and in any case,
    is 'sys'."""
    return F.lower(F.trim(trigger)) == "sys"


def missed_deliveries(defs: DataFrame, log: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(report_id, day, builder_name) for every day in [start, end] on which a
    live report was due but no scheduled send was logged.

    Each definition expands to its own days (an ``explode`` of the date
    range, no join), and the log is reduced to distinct (report, day) pairs
    before the anti join, so the log's size only matters map-side."""
    days = defs.select(
        F.col("id").alias("report_id"), "builder_name", "delete_time", "post_weekday", "post_day",
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    due = days.where(
        (F.col("delete_time").isNull() | (F.col("delete_time") > F.col("day").cast("timestamp_ntz")))
        & calendar_due(F.col("post_weekday"), F.col("post_day"), F.col("day")))
    sent = (log.where(scheduled_trigger(F.col("trigger")))
            .select("report_id", F.to_date("dt").alias("day")).distinct())
    return due.join(sent, ["report_id", "day"], "left_anti").select("report_id", "day", "builder_name")


def completion_marks(defs: DataFrame, log: DataFrame, day: dt.date) -> DataFrame:
    """Every definition with ``complete_time`` replaced by the seconds after
    midnight of its earliest scheduled send on ``day`` (NULL if none).  Marks
    of earlier days never carry over: the stored value is replaced."""
    first_send = (log.where(scheduled_trigger(F.col("trigger")) & (F.to_date("dt") == F.lit(day)))
                  .groupBy(F.col("report_id").alias("id"))
                  .agg(F.min("dt").alias("_first")))
    return (defs.join(first_send, "id", "left")
            .withColumn("complete_time", second_of_day(F.col("_first")).cast("int"))
            .drop("_first"))
