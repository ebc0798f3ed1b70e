"""Sharding by size: equal texts stay together and all shards get nearly the same bytes.

Longest-processing-time scheduling: the largest item goes first, each to the shard
with the least bytes so far, found through a heap.  The items are the groups of
equal texts.  Groups of less than 1/1000 of a shard are first put together by hash
into at most 1000 bundles a shard; as larger groups can only be that many too, the
schedule has at most 2000 items a shard however large the table is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdmark.llm.text import whole_text, written_once

ITEMS_PER_SHARD = 1000


def longest_first(sizes: Iterable[tuple[str, int]], shards: int) -> dict[str, int]:
    """The shard of each (item, size): largest items first, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        placed[item] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of the shards 0 to shards - 1, near-equal in bytes.

    A row's size is the UTF-8 bytes of its text plus 8; NULL counts as empty.
    Rows of equal text share a shard, so one group larger than a fair share makes
    its shard larger.  Slots count the rows of a shard from 0 without gaps; their
    order within it is not meaningful.  Rows that repeat an id get slots of their own.

    Returns id_col, size, text_crc32, shard, slot.
    """
    text = whole_text(text_col)
    rows = written_once(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
            F.crc32(text).alias("crc"),
            F.sha2(text, 256).alias("digest"),
        )
    )
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.count(F.lit(1)).alias("rows")).first()
    items = shards * ITEMS_PER_SHARD
    # A large group has a cell for every 1/1000 of all rows, so that no task numbers more.
    large = written_once(
        rows.groupBy("digest")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
        .where(F.col("bytes") * items >= total["bytes"])
        .select("digest", F.ceil(F.col("n") * 1000 / max(total["rows"], 1)).alias("cells"))
    )
    placed = rows.join(F.broadcast(large), "digest", "left").select(
        "id",
        "size",
        "crc",
        F.when(F.col("cells").isNotNull(), F.col("digest"))
        .otherwise(F.pmod(F.xxhash64("digest"), F.lit(items)).cast("string"))
        .alias("item"),
        F.pmod(F.xxhash64("id"), F.coalesce("cells", F.lit(1))).alias("cell"),
    )
    cells = (
        placed.groupBy("item", "cell")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
        .orderBy("item", "cell")
        .collect()
    )
    sizes: dict[str, int] = {}
    for cell in cells:
        sizes[cell["item"]] = sizes.get(cell["item"], 0) + cell["bytes"]
    shard_of = longest_first(sizes.items(), shards)
    filled = [0] * shards
    starts = []
    for cell in cells:
        shard = shard_of[cell["item"]]
        starts.append((cell["item"], cell["cell"], shard, filled[shard]))
        filled[shard] += cell["n"]
    schedule = docs.sparkSession.createDataFrame(starts, "item string, cell long, shard int, start long")
    within = Window.partitionBy("item", "cell").orderBy("id")
    return (
        placed.withColumn("nth", F.row_number().over(within))
        .join(F.broadcast(schedule), ["item", "cell"])
        .select(
            F.col("id").alias(id_col),
            "size",
            F.col("crc").alias("text_crc32"),
            "shard",
            (F.col("start") + F.col("nth") - 1).alias("slot"),
        )
    )
