"""Streaming day-over-day totals from fact loads, corrections applied in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.session import join_path, run_folder
from vigil.streaming.state import merge_partitions, read_state, read_table_stream, run_available

MONEY = "decimal(38,2)"


def _latest_version(pool: DataFrame) -> DataFrame:
    order = Window.partitionBy("fact_id").orderBy(F.col("loaded_at").desc())
    return pool.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1).drop("_r")


def region_daily_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Per day and region, the stock total over current fact versions and the
    change against the region's previous calendar day, maintained from the
    stream of fact loads.

    State: the current version of every fact, partitioned by day.  A batch
    replaces only the days it touches (including the old day of a corrected
    fact), and then recomputes those days' regional totals.  Keeping the
    latest version is idempotent, so restarts and replays never double
    count, and loads arriving weeks late simply touch an old day again."""
    root = out_dir or run_folder(spark, "change_monitor")
    facts_state = join_path(root, "facts")
    totals_state = join_path(root, "totals")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("fact_id", "day", "region", "amount", "loaded_at")
        touched = merge_partitions(spark, facts_state, rows, "day", _latest_version, keys=["fact_id"])
        if not touched:
            return
        current = spark.read.parquet(facts_state).where(F.col("day").isin(touched))
        totals = (current.where(F.col("region").isNotNull())
                  .groupBy("day", "region")
                  .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast(MONEY).alias("total")))
        (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(totals_state))

    run_available(read_table_stream(spark, data_dir, "stock_facts", max_files), join_path(root, "checkpoint"), sink)
    totals = read_state(spark, totals_state, f"region string, total {MONEY}, day date")
    before = totals.select(F.date_add("day", 1).alias("day"), "region", F.col("total").alias("_before"))
    return (totals.join(before, ["day", "region"], "left")
            .select("day", "region", "total", (F.col("total") - F.col("_before")).cast(MONEY).alias("change")))
