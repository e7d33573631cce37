"""Tables that a stream adds to batch by batch, each visible as a whole or not at all.

The rows of a batch are written first, under a number of their own for each attempt.
Then a record names the attempt that counts.  Readers go by these records, so what a
crashed attempt left behind is never seen, and a batch that comes again adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import join_path
from vigil.streaming.state import read_state

_RECORDS = "batch_id long, attempt string"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_state(spark, join_path(folder, "committed"), _RECORDS)


def add_batch(spark: SparkSession, folder: str, rows: DataFrame, batch_id: int) -> bool:
    """Add ``rows`` as batch ``batch_id`` to the table in ``folder``.  Returns False if
    it has that batch already, and then leaves everything as it is."""
    if not _records(spark, folder).where(F.col("batch_id") == batch_id).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    (rows.withColumns({"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)})
     .write.mode("append").partitionBy("batch_id", "attempt").parquet(join_path(folder, "rows")))
    spark.createDataFrame([(batch_id, attempt)], _RECORDS).coalesce(1).write.mode("append").parquet(join_path(folder, "committed"))
    return True


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows (``schema``) of all whole batches in ``folder``."""
    rows = read_state(spark, join_path(folder, "rows"), f"{schema}, {_RECORDS}")
    # The folder names of attempts may look like numbers.
    rows = rows.withColumn("attempt", F.col("attempt").cast("string"))
    return rows.join(F.broadcast(_records(spark, folder)), ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")
