"""Writing report sections and message outboxes.

Writes are idempotent: a section folder is replaced on rerun, and an outbox
replaces only the batches (partitions) being written, so a replayed batch
never adds copies.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from vigil.session import join_path


def write_section(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the dataset at ``path`` with ``df`` (an empty frame still
    writes its schema, so an empty section exists too)."""
    df.write.mode("overwrite").format(fmt).save(path)


def stored(df: DataFrame, root: str) -> DataFrame:
    """``df`` read back from a new folder below ``root``, so that plans that use it
    more than once compute it once."""
    path = join_path(root, f"rows-{uuid.uuid4().hex[:16]}")
    write_section(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_sections(spark: SparkSession, sections: Mapping[str, DataFrame], root: str,
                    folder: str = "", fmt: str = "parquet") -> DataFrame:
    """Write every named section to ``<root>/<folder>/<section>`` and return
    a manifest ``(section, path, rows)`` whose counts come from reading the
    written data back.  ``path`` is relative to ``root``."""
    manifest = []
    for name, df in sections.items():
        relative = f"{folder}/{name}" if folder else name
        target = join_path(root, relative)
        write_section(df, target, fmt)
        rows = spark.read.format(fmt).load(target).count()
        manifest.append((name, relative, rows))
    return spark.createDataFrame(manifest, "section string, path string, rows long")


def read_sections(spark: SparkSession, root: str, names: list[str], folder: str = "",
                  fmt: str = "parquet") -> dict[str, DataFrame]:
    return {n: spark.read.format(fmt).load(join_path(root, folder, n) if folder else join_path(root, n))
            for n in names}


def write_batches(df: DataFrame, path: str, batch_col: str = "batch_id", fmt: str = "parquet") -> None:
    """Write rows partitioned by ``batch_col``, replacing only the batches
    present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(batch_col).format(fmt).save(path))
