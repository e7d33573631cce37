"""User SQL over registered source tables: the input of every report template."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from vigil.sources.tables import register_tables


def sql_source(spark: SparkSession, data_dir: str, sql: str, params: Mapping[str, object] | None = None,
               tables: Iterable[str] = ()) -> DataFrame:
    """Run parameterised Spark SQL (``:name`` markers bound from ``params``,
    never spliced into the text) over the named tables, registered as views.
    The result is lazy, so filters and projections of the caller still reach
    the scans."""
    register_tables(spark, data_dir, tables)
    return spark.sql(sql, args=dict(params or {}))
