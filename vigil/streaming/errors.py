"""Streaming routing of new error records to their owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.text import extract_emails
from vigil.session import join_path, source_folder
from vigil.streaming.state import read_state, read_table_stream, run_available

FALLBACK = "errors@ops.example.invalid"
EMITTED_SCHEMA = "id long, recipient string, err_time timestamp_ntz, source string, day date, batch long"


def error_recipients(errors: DataFrame, fallback: str = FALLBACK) -> DataFrame:
    """One row per unreported error and recipient: every address in the
    owner text, in order, repeats removed; the fallback when there is none.
    An error counts as unreported unless ``reported`` is true."""
    fresh = errors.where(~F.coalesce(F.col("reported"), F.lit(False)))
    owners = F.array_distinct(extract_emails(F.col("creator")))
    recipients = F.when(F.size(owners) > 0, owners).otherwise(F.array(F.lit(fallback)))
    return fresh.select("id", F.explode(recipients).alias("recipient"), "err_time", "source")


def emit_error_batch(spark: SparkSession, emitted: str, batch: DataFrame, batch_id: int) -> None:
    """Append one micro-batch's routed errors to the emitted table, leaving
    out errors emitted by earlier batches.  A replayed batch rewrites its own
    partitions with the same rows: they are not counted as already emitted.

    An error delivered again has the same time, so only the days that the batch
    touches are read."""
    routed = error_recipients(batch).withColumn("day", F.coalesce(F.to_date("err_time"), F.lit("1970-01-01").cast("date")))
    done = read_state(spark, emitted)
    if done is not None:
        days = [row.day for row in routed.select("day").distinct().collect()]
        earlier = done.where(F.col("day").isin(days) & (F.col("batch") != F.lit(batch_id))).select("id").distinct()
        routed = routed.join(earlier, "id", "left_anti")
    (routed.withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch").parquet(emitted))


def route_errors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """Stream error records to recipients, each error emitted once.

    The stream checkpoint remembers which input was processed, and each batch
    drops errors already present in the emitted table before appending, so a
    restart, a replayed batch or a re-delivered error emits nothing twice.
    Without ``out_dir``, all runs over the same source share a folder, so a second
    run emits nothing more.  The emitted table doubles as the record of errors now reported."""
    root = out_dir or source_folder(spark, "error_routing", data_dir)
    emitted = join_path(root, "emitted")

    def sink(batch: DataFrame, batch_id: int) -> None:
        emit_error_batch(spark, emitted, batch, batch_id)

    run_available(read_table_stream(spark, data_dir, "error_log", max_files), join_path(root, "checkpoint"), sink)
    return read_state(spark, emitted, EMITTED_SCHEMA).select("id", "recipient", "err_time", "source")
