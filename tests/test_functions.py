"""Scalar Column functions against hand-picked inputs."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from vigil.functions.text import (
    display_width, extract_emails, extract_mentions, html_escape, split_list)
from vigil.functions.time import (
    epoch_seconds, expand_date_tokens, hhmm, iso_weekday, second_of_day, time_label)


def _one(spark, value, schema, fn):
    return spark.createDataFrame([(value,)], f"v {schema}").select(fn(F.col("v"))).first()[0]


def test_epoch_is_rounded_down_before_1970(spark):
    ts = dt.datetime(1969, 12, 31, 23, 59, 58, 500000)
    assert spark.createDataFrame([(ts,)], "ts timestamp_ntz").select(epoch_seconds("ts")).first()[0] == -2


def test_text_helpers(spark):
    assert _one(spark, "a<b&'", "string", html_escape) == "a&lt;b&amp;&apos;"
    assert _one(spark, None, "string", html_escape) == ""
    assert _one(spark, "ab仓库", "string", display_width) == 6
    # Addresses below are made up for the test.
    assert _one(spark, "A:first.last@example.com,B:b_1@example.org", "string", extract_emails) == [
        "first.last@example.com", "b_1@example.org"]
    assert _one(spark, "no address", "string", extract_emails) == []
    assert _one(spark, "123456789012", "string", extract_mentions) == ["12345678901"]
    assert _one(spark, "1， 3,,5", "string", split_list) == ["1", "3", "5"]
    assert _one(spark, "\t1\u3000,\xa02 \n, \t", "string", split_list) == ["1", "2"]


def test_time_helpers(spark):
    ts = dt.datetime(2024, 1, 7, 8, 30)
    row = spark.createDataFrame([(ts,)], "ts timestamp_ntz").select(
        second_of_day(F.col("ts")), iso_weekday(F.col("ts")), hhmm(F.col("ts")), epoch_seconds("ts")).first()
    assert tuple(row) == (30600, 7, "08:30", int((ts - dt.datetime(1970, 1, 1)).total_seconds()))
    assert _one(spark, dt.datetime(2024, 3, 1, 0, 0, 30), "timestamp_ntz", time_label) == "2024-03-01"
    assert _one(spark, dt.datetime(2024, 3, 1, 8, 5), "timestamp_ntz", time_label) == "2024-03-01 08:05"
    name = spark.createDataFrame([("r_YYYY-MM-DD_WW", dt.date(2021, 1, 1))], "t string, d date").select(
        expand_date_tokens(F.col("t"), F.col("d"))).first()[0]
    assert name == "r_2021-01-01_53"
