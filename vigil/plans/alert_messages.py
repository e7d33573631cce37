"""Chat messages of alert tasks, built from the rows of each task's own query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vigil.functions.json import field, integer_field, is_object, parse_object, string_field
from vigil.functions.numbers import format_cell
from vigil.functions.text import extract_mentions, markdown_cell
from vigil.operators.validation import validate_records
from vigil.plans.tasks import SLOT_FIELDS, TASK_FIELDS, alert_tasks
from vigil.session import join_path, run_folder
from vigil.sources.sinks import write_section
from vigil.sources.tables import register_tables

QUERIED_TABLES = ["stock_facts", "metric_points", "kpi_targets"]
DEFAULT_ROWS = 10

# Message type of each template.
MESSAGE_TYPES = {"exist": "markdown", "feed_card": "feedCard", "not_exist": "text"}

# What a query found: its column names, how many rows, and the first of them as texts
# for a table and for cards.
FOUND = "sql string, columns array<string>, total long, shown array<struct<cells:array<string>,plain:array<string>>>"
MESSAGES = "task_id long, msgtype string, total long, mentions array<string>, text string, payload string"


def message_settings(tasks: DataFrame) -> DataFrame:
    """Query, template and texts of each task in ``tasks`` (id, task)."""
    task = parse_object(F.col("task"))
    given = field(task, "taskInfo")
    info = F.when(is_object(given), given)
    return tasks.select(
        F.col("id").alias("task_id"), string_field(task, "active").alias("active"), string_field(task, "msgMaker").alias("maker"),
        extract_mentions(string_field(task, "at")).alias("mentions"), string_field(info, "sql").alias("sql"),
        F.coalesce(string_field(info, "title"), string_field(task, "name"), F.lit("")).alias("title"), string_field(info, "msg").alias("msg"),
        F.greatest(F.coalesce(integer_field(info, "limit"), F.lit(DEFAULT_ROWS)), F.lit(0)).cast("int").alias("limit"))


def query_result(spark: SparkSession, sql: str, rows: int) -> DataFrame:
    """One row (FOUND) about the result of ``sql``, with its first ``rows`` rows in the
    order of the query."""
    found = spark.sql(sql)
    names = [f"c{n}" for n in range(len(found.columns))]
    found = found.toDF(*names)
    numeric = [isinstance(column.dataType, NumericType) for column in found.schema]
    cells = [format_cell(F.col(name)) if number else markdown_cell(F.col(name).cast("string")) for name, number in zip(names, numeric)]
    plain = [F.col(name).cast("string") for name in names]
    first = found.limit(rows).select(F.monotonically_increasing_id().alias("place"), F.array(*cells).alias("cells"), F.array(*plain).alias("plain"))
    shown = F.transform(F.array_sort(F.collect_list(F.struct("place", "cells", "plain"))), lambda row: F.struct(row["cells"].alias("cells"), row["plain"].alias("plain")))
    return found.agg(F.count("*").alias("total")).join(first.agg(shown.alias("shown")), F.lit(True)).select(
        F.lit(sql).alias("sql"), F.array(*map(F.lit, spark.sql(sql).columns)).cast("array<string>").alias("columns"), "total", "shown")


def _markdown(title: Column, columns: Column, shown: Column, total: Column) -> Column:
    def line(cells):
        return F.concat(F.lit("| "), F.array_join(cells, " | "), F.lit(" |"))
    rule = F.concat(F.lit("|"), F.repeat(F.lit("---|"), F.size(columns)))
    more = F.when(total > F.size(shown), F.concat(F.lit("\n\n"), total.cast("string"), F.lit(" rows in total"))).otherwise(F.lit(""))
    return F.concat(F.lit("### "), title, F.lit("\n\n"), F.array_join(F.concat(
        F.array(line(F.transform(columns, markdown_cell)), rule), F.transform(shown, lambda row: line(row["cells"]))), "\n"), more)


def templated_messages(settings: DataFrame, found: DataFrame, mark: str = "") -> DataFrame:
    """The message (MESSAGES) of every task in ``settings`` whose query is in ``found``
    and whose template exists; its title starts with ``mark``.

    ``exist`` sends a table of the rows and ``feed_card`` a card for each complete row;
    both are empty without rows.  ``not_exist`` sends a text, and is empty if there are
    rows.  ``msgtype`` is then ``empty``, and ``payload`` what would be sent otherwise."""
    rows = settings.join(found, "sql").where(F.col("maker").isin(*MESSAGE_TYPES))
    kind = F.create_map(*(F.lit(part) for pair in MESSAGE_TYPES.items() for part in pair))[F.col("maker")]
    empty = (F.col("total") > 0) == (F.col("maker") == "not_exist")
    rows = rows.withColumns({"kind": kind, "msgtype": F.when(empty, "empty").otherwise(kind), "title": F.concat(F.lit(mark), "title"),
                             "shown": F.slice("shown", F.lit(1), F.col("limit"))})
    complete = F.filter("shown", lambda row: ~F.exists(row["plain"], lambda cell: cell.isNull()))
    links = F.transform(complete, lambda row: F.struct(*(
        F.get(row["plain"], F.lit(n)).alias(name) for n, name in enumerate(("title", "messageURL", "picURL")))))
    content = F.coalesce(F.concat(F.lit(mark), "msg"), "title")
    text = (F.when(F.col("kind") == "markdown", _markdown(F.col("title"), F.col("columns"), F.col("shown"), F.col("total")))
            .when(F.col("kind") == "feedCard", F.concat(F.lit(mark), F.array_join(F.transform(links, lambda card: F.concat_ws(" ", card["title"], card["messageURL"], card["picURL"])), "\n")))
            .otherwise(content))
    # Fields without a value are left out of the JSON text.
    payload = F.to_json(F.struct(
        F.col("kind").alias("msgtype"), F.struct(F.col("mentions").alias("atMobiles"), F.lit(False).alias("isAtAll")).alias("at"),
        F.when(F.col("kind") == "markdown", F.struct("title", F.col("text"))).alias("markdown"),
        F.when(F.col("kind") == "feedCard", F.struct(links.alias("links"))).alias("feedCard"),
        F.when(F.col("kind") == "text", F.struct(content.alias("content"))).alias("text")))
    return rows.withColumn("text", text).select(
        "task_id", "msgtype", "total", F.coalesce("mentions", F.array().cast("array<string>")).alias("mentions"), "text",
        payload.alias("payload"))


def build_messages(spark: SparkSession, data_dir: str, root: str, settings: DataFrame, mark: str = "") -> DataFrame:
    """Run each different query of ``settings`` once and build all messages from the
    results.  Tasks whose query or template fails have no message, but a row in
    ``root``/errors."""
    register_tables(spark, data_dir, QUERIED_TABLES)
    wanted = settings.groupBy("sql").agg(F.max("limit").alias("rows")).collect()
    errors = {}

    def run(query) -> str | None:
        path = join_path(root, "queries", f"q{wanted.index(query)}")
        try:
            if query["sql"] is None:
                raise ValueError("the task has no query")
            write_section(query_result(spark, query["sql"], query["rows"]), path)
            return path
        except Exception as exc:  # a faulty query fails the tasks that use it, and no others
            errors[query["sql"]] = f"{type(exc).__name__}: {exc}"
            return None

    with ThreadPoolExecutor(8) as pool:
        paths = [path for path in pool.map(run, wanted) if path]
    found = spark.read.schema(FOUND).parquet(*paths) if paths else spark.createDataFrame([], FOUND)
    write_section(templated_messages(settings, found, mark), join_path(root, "messages"))
    messages = spark.read.schema(MESSAGES).parquet(join_path(root, "messages"))
    reasons = spark.createDataFrame(list(errors.items()), "failed_sql string, reason string")
    failed = settings.join(messages.select("task_id"), "task_id", "left_anti").join(reasons, F.col("sql").eqNullSafe(F.col("failed_sql")), "left")
    write_section(failed.select("task_id", F.lit("robot").alias("source"), F.lit(False).alias("reported"), F.coalesce(
        "reason", F.concat(F.lit("unknown template "), F.coalesce("maker", F.lit("")))).alias("repr")), join_path(root, "errors"))
    return messages


def task_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The message that each valid, active alert task would send now.  An empty message
    has no payload."""
    valid = validate_records(alert_tasks(spark, data_dir), "task", TASK_FIELDS, {"operateTimes": SLOT_FIELDS}).where("valid")
    active = message_settings(valid.select("id", "task")).where("active = '1'")
    root = out_dir or run_folder(spark, "task_messages")
    return build_messages(spark, data_dir, root, active).select(
        "task_id", "msgtype", "total", "mentions", F.when(F.col("msgtype") != "empty", F.col("payload")).alias("payload"))
