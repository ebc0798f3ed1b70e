"""The corrected report kept current while holdings arrive as a stream.

An asset that is delivered again replaces what it added before, whoever owned it then.  A
stream keeps three tables in its folder: every valuation as it arrived, all valuations of
the assets that were delivered more than once, and the totals of the owners, in parts.

Few assets are delivered again, so a micro-batch mostly adds the assets that arrived to what
their owners had.  Only the owners of assets delivered again, before and now, are summed anew
from all their assets.  So nothing is ever subtracted, and rows may come late, repeated or
in any order.

The tables grow by numbered versions.  A micro-batch that is run again after a failure
has the same number and looks only at versions before it, so it writes the same again.
"""

from __future__ import annotations

import os
from typing import Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdmark.functions.parsing import DateLike, to_date_value
from holdmark.operators.aggregation import sum_by
from holdmark.operators.typing import type_holdings
from holdmark.operators.versions import latest_valuations
from holdmark.plans.book import ASSET_COUNTS, owner_totals, report_on_owners, value_assets
from holdmark.rates import Rates
from holdmark.schemas import RAW_HOLDINGS, WIDE
from holdmark.sources.numbered import ALL, CHANGED, current_paths, version_path

_MONEY = (*WIDE, *WIDE.values())

ASSETS, AGAIN, OWNERS = "arrived", "delivered-again", "owner-totals"


def start_corrected_stream(
    spark: SparkSession,
    holdings_dir: str,
    quotes: DataFrame,
    stream_dir: str,
    as_of: DateLike,
    rates: Rates = Rates(),
    source_format: str = "parquet",
    max_files_per_trigger: Optional[int] = None,
    available_now: bool = False,
    source_options: Optional[dict] = None,
    merge_every: int = 10,
) -> StreamingQuery:
    """Start, or go on with, the stream that keeps the corrected report of one reporting date in ``stream_dir``.

    ``quotes`` must be typed.  All tables are written whole once in ``merge_every`` batches.
    """
    day = to_date_value(as_of)
    if day is None:
        raise ValueError("the stream needs its reporting date")
    if current_paths(spark, os.path.join(stream_dir, "assets")):
        raise ValueError(f"{stream_dir} was written by an older version of this stream; start it anew in another folder")
    reader = spark.readStream.schema(RAW_HOLDINGS).format(source_format).options(**(source_options or {}))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    assets_dir, again_dir, owners_dir = (os.path.join(stream_dir, name) for name in (ASSETS, AGAIN, OWNERS))

    def publish(batch: DataFrame, batch_id: int) -> None:
        session, version = batch.sparkSession, batch_id + 1

        def saved(rows: DataFrame, folder: str, kind: str = CHANGED) -> DataFrame:
            rows.write.mode("overwrite").parquet(version_path(folder, kind, version))
            return session.read.schema(rows.schema).parquet(version_path(folder, kind, version))

        def earlier(rows: DataFrame, folder: str) -> DataFrame:
            paths = current_paths(session, folder, version)
            return session.read.schema(rows.schema).parquet(*paths) if paths else rows.limit(0)

        arrived = saved(type_holdings(batch), assets_dir)
        known = earlier(arrived, assets_dir)
        assets = known.unionByName(arrived)
        # Ids alone are small to deal out; the rows of those that repeat are picked where they lie.
        ids = arrived.select("Id", F.lit(True).alias("_new")).unionByName(known.select("Id", F.lit(False).alias("_new")))
        times = ids.repartition("Id").groupBy("Id").agg(F.count(F.lit(1)).alias("_n"), F.max("_new").alias("_new"))
        repeated = saved(times.where(F.col("_new") & (F.col("_n") > 1)).select("Id"), os.path.join(stream_dir, "ids"))
        again = saved(_matching(assets, repeated, "Id", "left_semi"), again_dir)
        ever = earlier(again, again_dir).unionByName(again)

        owners = again.select("Client_Id").where(F.col("Client_Id").isNotNull()).distinct()
        once = _matching(_matching(assets, owners, "Client_Id", "left_semi"), ever, "Id", "left_anti")
        several = _matching(latest_valuations(ever), owners, "Client_Id", "left_semi")
        anew = owner_totals(value_assets(once.unionByName(several), quotes, day, rates))
        added = owner_totals(value_assets(_matching(arrived, owners, "Client_Id", "left_anti"), quotes, day, rates))
        totals = owners.join(anew, "Client_Id", "left").withColumn("anew", F.lit(True)).unionByName(added.withColumn("anew", F.lit(False)))
        totals = totals.withColumn("version", F.lit(version))

        if version % merge_every == 0:
            saved(latest_valuations(assets), assets_dir, ALL)
            saved(again.limit(0), again_dir, ALL)
            whole = _summed(earlier(totals, owners_dir).unionByName(totals))
            saved(whole.withColumns({"anew": F.lit(True), "version": F.lit(version)}), owners_dir, ALL)
        else:
            saved(totals, owners_dir)

    writer = reader.load(holdings_dir).writeStream.option("checkpointLocation", os.path.join(stream_dir, "checkpoint")).foreachBatch(publish)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _matching(rows: DataFrame, keys: DataFrame, column: str, how: str) -> DataFrame:
    """The rows whose column is, or is not, among the keys; NULL equals NULL."""
    return rows.join(keys.select(F.col(column).alias("_key")), F.col(column).eqNullSafe(F.col("_key")), how)


def _summed(parts: DataFrame) -> DataFrame:
    """The totals of every owner: the part that was last summed anew and those added since.

    One who has lost all assets has NULL counts.
    """
    since = F.max(F.when(F.col("anew"), F.col("version"))).over(Window.partitionBy("Client_Id"))
    counted = parts.withColumn("_since", since).where(F.col("version") >= F.coalesce("_since", F.lit(0)))
    columns = (*_MONEY, *ASSET_COUNTS)
    summed = sum_by(counted, ["Client_Id"], columns)
    return summed.select("Client_Id", *[F.col(c).cast(parts.schema[c].dataType).alias(c) for c in columns])


def stream_corrected_report(spark: SparkSession, stream_dir: str, holders: DataFrame) -> DataFrame:
    """The corrected report over every holding that the stream has processed so far."""
    versions = current_paths(spark, os.path.join(stream_dir, OWNERS))
    if not versions:
        raise FileNotFoundError(f"no batch of a corrected report stream is complete in {stream_dir}")
    return report_on_owners(_summed(spark.read.parquet(*versions)).where(F.col("Valued_Assets").isNotNull()), holders)
