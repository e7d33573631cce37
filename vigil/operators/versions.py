"""Current versions of re-delivered and corrected rows.

Loaders re-deliver rows (exact copies) and reload corrected rows under the
same key with a later version timestamp.  Reports read the current version:
per key, the row with the greatest version; rows equal in key and version are
copies, so any one of them will do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.time import literal_for


def drop_copies(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key where rows equal in the key are exact copies.

    ``dropDuplicates`` keeps a partial (map-side) first-row aggregate before
    the shuffle, so heavy re-delivery costs little network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def latest_versions(df: DataFrame, key: str, version: str,
                    where: Column | None = None) -> DataFrame:
    """Per ``key``, the row with the greatest ``version``.

    With ``where``, returns only the current versions that satisfy it.  The
    predicate is applied to the scan first, and a candidate survives unless a
    newer version of its key exists anywhere in the table (a left anti join on
    a two-column projection).  Only rows newer than the oldest candidate can
    supersede one, so that projection is limited by a literal range on the
    version column, which the Parquet reader uses to skip row groups of older
    loads.  This keeps the exact "deduplicate, then filter" answer while
    shuffling only the candidates plus recent key/version pairs; on a large
    table the runtime bloom filter built from the candidates' keys prunes that
    projection at scan time as well.
    """
    if where is None:
        order = Window.partitionBy(key).orderBy(F.col(version).desc())
        # A row_number() = 1 filter lets Spark insert a partial per-key limit
        # before the exchange, so re-deliveries are dropped map-side.
        return (df.withColumn("_version_rank", F.row_number().over(order))
                  .where(F.col("_version_rank") == 1)
                  .drop("_version_rank"))
    candidates = df.where(where)
    oldest = candidates.agg(F.min(version)).first()[0]
    if oldest is None:
        return candidates
    newer = (df.where(F.col(version) > literal_for(oldest, df.schema[version].dataType))
             .select(F.col(key).alias("_newer_key"), F.col(version).alias("_newer_version")))
    alive = candidates.join(
        newer,
        (candidates[key] == newer["_newer_key"]) & (newer["_newer_version"] > candidates[version]),
        "left_anti",
    )
    # Survivors of one key are copies; the anti join already clusters by key,
    # so this adds no exchange.
    return alive.dropDuplicates([key])
