"""Reading the source tables.

Tables are Parquet datasets named ``<data_dir>/<name>.parquet``.  Reads are
lazy: Catalyst prunes columns and pushes filters into the scan, so callers
should select and filter right after reading rather than caching whole tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from vigil.session import join_path


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one source table."""
    return spark.read.parquet(table_path(data_dir, name))


def register_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Register tables as temporary views so user SQL can name them."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
