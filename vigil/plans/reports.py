"""Report jobs over the stock facts: the period-comparison, multi-series,
exception and data-health reports, their exports, and per-warehouse digests
for e-mail and chat."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.text import describe_change
from vigil.operators.changes import change_bucket
from vigil.operators.periods import period_diff
from vigil.operators.reports import (
    card_text, change_report, feed_cards, flagged_cells_html, markdown_tables)
from vigil.operators.rules import Rule, exact_quantiles
from vigil.operators.tables import project_filter
from vigil.plans.facts import (
    MONEY, amount_measure, compared_facts, current_facts, day_periods, stock_facts)
from vigil.plans.lag_series import REGION_SERIES, lag_units_report_table
from vigil.session import join_path, run_folder
from vigil.sources.sinks import export_sections, write_batches, write_section
from vigil.sources.sql import sql_source
from vigil.sources.tables import read_table

CHANGE_THRESHOLD = 0.05
HEALTH_AS_OF = dt.date(2025, 6, 30)
HEALTH_PATTERN = "health_YYYY-MM-DD_WW"
BUSY_SECTION = 100
OPS_DESTINATION = "ops"
DIGEST_ROWS = 10
CARDS_PER_WAREHOUSE = 3
RETURN_QUANTILE = 0.1


def expand_name(pattern: str, day: dt.date) -> str:
    """The folder-name form of :func:`vigil.functions.time.expand_date_tokens`
    for a single date: YYYY, MM, DD, then WW (unpadded ISO week)."""
    out = pattern.replace("YYYY", f"{day.year:04d}").replace("MM", f"{day.month:02d}")
    out = out.replace("DD", f"{day.day:02d}")
    return out.replace("WW", str(day.isocalendar()[1]))


def region_change_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily comparison of stock amounts by region: total, top movers, ranked
    buckets and item drill-downs of the leading regions.  Both days are
    resolved before aggregating; the sections are written in one job under a
    folder named by the current day and returned as read back."""
    facts = stock_facts(spark, data_dir)
    periods = day_periods(facts, 0)
    report = change_report(compared_facts(facts, periods), "region", "item", "day", amount_measure(),
                           periods, threshold=CHANGE_THRESHOLD, show_details=3, detail_limit=5)
    root = out_dir or run_folder(spark, "change_report")
    target = join_path(root, periods.current.isoformat())
    report.write.mode("overwrite").partitionBy("section").parquet(target)
    return spark.read.parquet(target).select(
        "section", "parent", "key", "previous", "current", "change", "ratio", "rank")


def lag_units_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Units by shipping lag under three region filters: raw aligned table,
    cumulative-share display table and a legend of the conditions, written as
    sections; returns the long display table."""
    root = out_dir or run_folder(spark, "multi_series_report")
    long_path = join_path(root, "long")
    write_section(lag_units_report_table(spark, data_dir), long_path)
    long = spark.read.parquet(long_path)
    raw = long.groupBy("lag_days").pivot("series", list(REGION_SERIES)).agg(F.first("value"))
    shown = long.groupBy("lag_days").pivot("series", list(REGION_SERIES)).agg(F.first("display"))
    legend = spark.createDataFrame([(n, c or "every row") for n, c in REGION_SERIES.items()],
                                   "series string, condition string")
    export_sections(spark, {"raw": raw, "display": shown, "legend": legend}, root)
    return long


def warehouse_returns_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Warehouses with returns, flagged red at or below the 10% quantile of
    returns; the return rows are exported as details.  When no warehouse
    qualifies nothing is written and no row is returned."""
    facts = current_facts(stock_facts(spark, data_dir))
    returns = facts.where(F.col("amount") < 0)
    main = returns.groupBy("warehouse").agg(F.sum("amount").cast(MONEY).alias("returns"),
                                            F.count(F.lit(1)).alias("return_rows"))
    cut = exact_quantiles(main, F.col("returns"), {"q": RETURN_QUANTILE}).first()
    if cut is None or cut["q"] is None:
        return spark.createDataFrame([], f"warehouse string, returns {MONEY}, return_rows long, flag string")
    flagged = main.withColumn("flag", F.when(F.col("returns").cast("double") <= F.lit(cut["q"]), F.lit("red")))
    latest = facts.agg(F.max("day")).first()[0]
    root = join_path(out_dir or run_folder(spark, "exception_report"), latest.isoformat())
    export_sections(spark, {"main": flagged, "details": returns}, root)
    return spark.read.parquet(join_path(root, "main")).select("warehouse", "returns", "return_rows", "flag")


def health_sections(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Data-health sections: per warehouse, rows loaded more than two days
    after their snapshot day, and rows without an amount; warehouses with no
    such rows are left out; 'amber' above a hundred rows."""
    facts = stock_facts(spark, data_dir)
    late = F.col("loaded_at") > F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL 2 DAYS")
    out = {}
    for name, cond in (("late_loads", late), ("null_amounts", F.col("amount").isNull())):
        counted = facts.where(cond).groupBy("warehouse").agg(F.count(F.lit(1)).alias("n"))
        out[name] = counted.withColumn("flag", F.when(F.col("n") > BUSY_SECTION, F.lit("amber")))
    return out


def health_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Data-health report: independent flagged sections, each written as a
    named dataset even when empty; returns the sections stacked."""
    sections = health_sections(spark, data_dir)
    root = out_dir or run_folder(spark, "multi_table_report")
    export_sections(spark, sections, root)
    stacked = None
    for name in sections:
        part = spark.read.parquet(join_path(root, name)).select(
            F.lit(name).alias("section"), "warehouse", "n", "flag")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


def health_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the data-health sections under a folder named from a date-token
    pattern and return the manifest (section, path, rows read back)."""
    root = out_dir or run_folder(spark, "health_export")
    return export_sections(spark, health_sections(spark, data_dir), root,
                           folder=expand_name(HEALTH_PATTERN, HEALTH_AS_OF))


def _latest_day_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = stock_facts(spark, data_dir)
    latest = facts.agg(F.max("day")).first()[0]
    return current_facts(facts, F.col("day") == F.lit(latest))


def warehouse_markdown_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One markdown table per warehouse of its ten largest facts of the
    latest day, with the total when truncated."""
    rows = _latest_day_facts(spark, data_dir)
    order = [F.col("amount").desc_nulls_last(), F.col("fact_id").asc()]
    return markdown_tables(rows, "warehouse", order,
                           {"fact_id": False, "item": False, "amount": True, "qty": True},
                           limit=DIGEST_ROWS, title="Largest stock facts")


# Large returns, and returns of an unknown item.
RETURN_COLOURS = [Rule("amount", "<=", -100, "#ff0000"), Rule("item", "=", label="#ffa500", kind="null")]


def warehouse_return_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bounded HTML table per warehouse of its largest return rows, cells
    escaped and coloured by RETURN_COLOURS."""
    returns = current_facts(stock_facts(spark, data_dir)).where(F.col("amount") < 0)
    order = [F.col("amount").asc(), F.col("fact_id").asc()]
    return flagged_cells_html(returns, "warehouse", order, ["fact_id", "item", "amount", "qty", "note"],
                              RETURN_COLOURS, DIGEST_ROWS).select("warehouse", "total", "html")


def warehouse_feed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed cards per warehouse from its top facts of the latest day; rows
    missing a title, link or picture are dropped after limiting."""
    rows = _latest_day_facts(spark, data_dir)
    order = [F.col("amount").desc_nulls_last(), F.col("fact_id").asc()]
    picture = F.concat(F.lit("img/"), F.col("sku"))
    return feed_cards(rows, "warehouse", order, F.col("item"), F.col("link"), picture, CARDS_PER_WAREHOUSE)


def warehouse_card_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loggable text of each warehouse's feed-card message; warehouses of the
    latest day without cards log a placeholder."""
    present = _latest_day_facts(spark, data_dir).select("warehouse").distinct()
    cards = warehouse_feed_cards(spark, data_dir)
    joined = present.join(cards, "warehouse", "left")
    empty = F.coalesce(F.size("cards"), F.lit(0)) <= 0
    return joined.select("warehouse", empty.alias("is_empty"), card_text(F.col("cards")).alias("text"))


def region_change_alert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chat alert for regions that moved beyond 5% day over day: one change
    line each, sent as one markdown message to the operations destination.
    The message goes to the outbox and the delivery status is logged per
    destination; returns the lines with their destination code."""
    facts = stock_facts(spark, data_dir)
    periods = day_periods(facts, 0)
    diff = period_diff(compared_facts(facts, periods), ["region"], "day", amount_measure(), periods)
    moved = (diff.withColumn("bucket", change_bucket(F.col("change"), F.col("ratio"), CHANGE_THRESHOLD))
             .where(F.col("bucket").isin("increase", "decrease")))
    line = describe_change(F.col("region"), F.col("previous"), F.col("current"), F.col("change"),
                           F.col("ratio"), escape_key=False)
    known = (read_table(spark, data_dir, "destinations").where(F.col("name") == OPS_DESTINATION)
             .select(F.count(F.lit(1)) > 0).scalar())
    lines = moved.select("region", "bucket", line.alias("line"),
                         F.lit(OPS_DESTINATION).alias("destination"),
                         F.when(known, F.lit(0)).otherwise(F.lit(404)).alias("code"))
    root = out_dir or run_folder(spark, "daily_change_alert")
    lines_path = join_path(root, "lines")
    write_section(lines, lines_path)
    written = spark.read.parquet(lines_path)
    message = written.agg(
        F.array_join(F.array_sort(F.collect_list("line")), "\n").alias("text"),
        F.max("code").alias("code"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
    outbox = message.select(
        F.lit(periods.current).alias("batch_id"), F.lit(OPS_DESTINATION).alias("destination"),
        F.concat(F.lit("### stock moved beyond 5%\n\n"), F.col("text")).alias("text"),
        F.lit(False).alias("is_empty"), F.lit(False).alias("test"), "code")
    write_batches(outbox, join_path(root, "outbox"))
    return written


def fact_returns_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user's column list with aliased expressions and a predicate, applied
    to the fact table as stored."""
    return project_filter(stock_facts(spark, data_dir),
                          ["fact_id", "upper(trim(warehouse)) AS wh", "amount", "abs(qty) AS units"],
                          "qty < 0 AND amount IS NOT NULL")


RECENT_TOTALS_SQL = ("SELECT warehouse, count(*) AS n, sum(amount) AS amount FROM stock_facts "
                     "WHERE day >= :since GROUP BY warehouse")


def recent_warehouse_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user's parameterised SQL run over the registered source tables:
    rows and amount per warehouse since 2025-06-01."""
    out = sql_source(spark, data_dir, RECENT_TOTALS_SQL, {"since": dt.date(2025, 6, 1)}, ["stock_facts"])
    return out.select("warehouse", F.col("n").cast("long").alias("n"), F.col("amount").cast(MONEY).alias("amount"))

