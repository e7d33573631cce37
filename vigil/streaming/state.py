"""Keyed state tables maintained from micro-batches.

A state table is a Parquet dataset partitioned by one column.  Each
micro-batch touches a few partitions; only those are read, merged with the
batch and replaced (dynamic partition overwrite), so the cost of a batch
follows the batch, not the table.  Merges are written so that replaying a
batch (after a failure, or on restart) leaves the same content: the merge
function must be idempotent, such as keeping the latest version or the
minimum per key.

The merged partitions are checkpointed (to ``spark.checkpoint.dir``) before
they overwrite the table they were read from, which cuts the lineage back to
the old files.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import reliable_checkpoint
from vigil.sources.tables import table_path


def read_state(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The state table, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            return None
        return spark.createDataFrame([], schema)


def merge_partitions(spark: SparkSession, path: str, updates: DataFrame, partition: str,
                     merge: Callable[[DataFrame], DataFrame], keys: list[str] | None = None) -> list:
    """Merge ``updates`` into the state table at ``path``.

    Touched partitions are those of the updates, plus (when ``keys`` is
    given) those holding existing rows with the same keys, so a key whose
    partition changes is removed from its old one.  ``merge`` receives the
    existing rows of the touched partitions together with the updates and
    returns their new content.  Returns the touched partition values.
    """
    updates = reliable_checkpoint(updates)
    touched = {r[0] for r in updates.select(partition).distinct().collect()}
    existing = read_state(spark, path)
    if existing is not None and keys:
        moved = existing.join(updates.select(*keys).distinct(), keys, "left_semi")
        touched |= {r[0] for r in moved.select(partition).distinct().collect()}
    touched = sorted(v for v in touched if v is not None)
    if not touched:
        return []
    pool = updates
    if existing is not None:
        pool = existing.where(F.col(partition).isin(touched)).unionByName(updates, allowMissingColumns=True)
    merged = reliable_checkpoint(merge(pool).where(F.col(partition).isin(touched)))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))
    return touched


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a source table as a file stream.  A table stored as a folder is
    watched as such; a single-file table is picked out of its folder by name.
    ``max_files`` bounds each micro-batch."""
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, name)
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_available(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now through ``sink`` (a foreachBatch
    function), with progress kept under ``checkpoint`` so a restart resumes
    after the last committed batch."""
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
