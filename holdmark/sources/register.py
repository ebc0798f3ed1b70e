"""The asset register: a written table with every asset once, at its latest valuation.

A delivery adds its own assets as a new version; once in a few deliveries all versions
are merged into one, so a delivery costs what it brings and readers never meet more than
a few versions.  Earlier deliveries are not read again.  Which row of an asset counts
depends on its values alone (see :mod:`holdmark.operators.versions`): deliveries may come
in any order, and one that is brought in twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdmark.operators.typing import as_doubles
from holdmark.operators.versions import latest_valuations
from holdmark.sources.numbered import ALL, CHANGED, current_paths, next_version, version_path


def update_register(path: str, delivery: DataFrame, merge_every: int = 10) -> None:
    """Bring typed holdings into the register at ``path``, which the first delivery creates.

    A run that fails or is stopped leaves the register as it was.  Versions that have been
    merged stay beside the merged one, for their owner to remove.  One update may run at a time.
    """
    spark = delivery.sparkSession
    version, kind = next_version(spark, path), CHANGED
    if version % merge_every == 0:
        kind = ALL
        if before := current_paths(spark, path):
            delivery = spark.read.parquet(*before).unionByName(delivery)
    latest_valuations(delivery).write.parquet(version_path(path, kind, version))


def register(spark: SparkSession, path: str) -> DataFrame:
    """Every asset in the register, typed as the deliveries were."""
    versions = current_paths(spark, path)
    if not versions:
        raise FileNotFoundError(f"no delivery has been brought into a register at {path}")
    return latest_valuations(spark.read.parquet(*versions))


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """The register with recorded values as doubles."""
    return as_doubles(register(spark, path), "Market_Value")
