"""Progress jobs over metric series and their targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.series import (
    clean_points, milestone_progress, next_milestone, prepare_series, progress, running_total,
    series_endpoints, split_targets, target_path, target_progress)
from vigil.session import join_path, run_folder
from vigil.sources.sinks import export_sections
from vigil.sources.tables import read_table


def metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points")


def kpi_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kpi_targets")


def cleaned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric series without incomplete or re-delivered points,
    numbered in x order."""
    prepared = prepare_series(metric_points(spark, data_dir))
    return prepared.select("metric", "point_id", "x_at", "y", F.col("seq").cast("int").alias("seq"))


def series_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative value of each metric series in x order."""
    out = running_total(metric_points(spark, data_dir))
    return out.select("metric", "point_id", F.col("seq").cast("int").alias("seq"), "running")


def _endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_endpoints(clean_points(metric_points(spark, data_dir)))


def series_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest point of every metric series."""
    return _endpoints(spark, data_dir).select("metric", "first_at", "first_y", "last_at",
                                              "last_y", "points")


def metric_target_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target path of each metric: milestones after the first actual point,
    or a constant target spanning the series."""
    path = target_path(_endpoints(spark, data_dir), kpi_targets(spark, data_dir))
    return path.select("metric", F.col("pos").cast("int").alias("pos"), "x_at", "target")


def _milestone_path(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    endpoints = _endpoints(spark, data_dir)
    _, milestones = split_targets(kpi_targets(spark, data_dir))
    with_miles = endpoints.join(milestones.select("metric").distinct(), "metric", "left_semi")
    return endpoints, target_path(with_miles, kpi_targets(spark, data_dir))


def point_next_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every cleaned point of a metric with milestones, the next target
    on its path at or after the point."""
    _, path = _milestone_path(spark, data_dir)
    points = clean_points(metric_points(spark, data_dir)).select("point_id", "metric", "x_at")
    return next_milestone(points, path).select("point_id", "metric", "target_at", "target")


def constant_target_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value of each metric with a constant target, over that target."""
    constants, _ = split_targets(kpi_targets(spark, data_dir))
    return target_progress(_endpoints(spark, data_dir), constants)


def metric_milestone_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion of each metric toward its next milestone, in the direction
    its path runs."""
    endpoints, path = _milestone_path(spark, data_dir)
    return milestone_progress(endpoints, path)


def progress_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per metric with points: endpoints, target and progress.  A
    constant target wins over milestones; metrics without targets keep NULL
    target and progress."""
    return progress(_endpoints(spark, data_dir), kpi_targets(spark, data_dir))


def progress_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Progress of every metric against its target, written with the cleaned
    series and the target paths as report sections under ``out_dir``
    (default: a fresh run folder).  The cleaned series is written first and
    the endpoints are taken from it, so the source is cleaned only once.
    Returns the progress section as read back from the written data."""
    root = out_dir or run_folder(spark, "progress_report")
    export_sections(spark, {"series": cleaned_series(spark, data_dir)}, root)
    series = spark.read.parquet(join_path(root, "series"))
    endpoints = series_endpoints(series)
    targets = kpi_targets(spark, data_dir)
    export_sections(spark, {"targets": target_path(endpoints, targets).select(
                                "metric", F.col("pos").cast("int").alias("pos"), "x_at", "target"),
                            "progress": progress(endpoints, targets)}, root)
    return spark.read.parquet(join_path(root, "progress"))
