"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution (runtime
# coalescing, skew-join splitting, runtime broadcast decisions from measured
# sizes) and runtime bloom filters so a selective side can prune the scan of a
# large one before the shuffle.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_KEY = "spark.vigil.outputDir"


def build_session(master: str | None = None, app_name: str = "vigil",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and job outputs without an explicit
    path live below it, so every executor (and a restarted driver) sees them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach")
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write report sections, outboxes and state tables by default."""
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark) + "/vigil-output"


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', which also works for URIs such as s3a://."""
    out = root.rstrip("/")
    for part in parts:
        out += "/" + str(part).strip("/")
    return out


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the output root.  Jobs
    write their default outputs here, so a run never replaces data that an
    earlier run (or anyone else) wrote."""
    return join_path(output_root(spark), job, f"run-{uuid.uuid4().hex[:16]}")


def source_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder that every run of ``job`` over ``source`` uses below the output
    root, so that a later run knows what earlier ones did."""
    return join_path(output_root(spark), job, f"source-{uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip('/')).hex[:16]}")


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the shared checkpoint folder: the rows are
    written once, later plans read them back, and a lost executor never forces
    recomputation from the sources."""
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(join_path(checkpoint_root(spark), "vigil-lineage"))
    return df.checkpoint(eager=True)
