"""Exact de-duplication with a separate way for texts that repeat very often.

A frequent-items summary (Misra-Gries counters, kept per task and merged in two
steps, so that no task gets those of all others) names the digests that may be frequent.  Their true counts are then taken from all
rows, and this table of at most ``frequent`` rows is broadcast, so the copies of
a hot text are settled where they are read.  All other digests are grouped by an
ordinary shuffle, in which no group is large any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdmark.llm.text import ascii_lower, whole_text, written_once


#: Tasks that merge the summaries of others before the last one merges theirs.
MERGERS = 256


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent: int = 1000, counters: int = 4096
) -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty.
    The row with the largest id stays (NULL ids rank lowest); rows that repeat
    that id as well stay with it.  An empty table gives an empty result.

    Returns id_col, keep_id, group_size, kept, text_sha256.
    """
    digests = written_once(
        docs.select(F.col(id_col).alias("id"), F.sha2(ascii_lower(whole_text(text_col)), 256).alias("digest"))
    )
    some = digests.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGERS)).alias("merger"))
    merged = some.agg(F.expr(f"approx_top_k_accumulate(digest, {counters})").alias("summary"))
    # Grouped, as there is nothing to combine in an empty table.
    top = merged.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(summary, {counters}), {frequent})").alias("top"))
    maybe = top.select(F.explode("top.item").alias("digest"))
    group = (F.count(F.lit(1)).alias("group_size"), F.max("id").alias("keep_id"))
    winners = written_once(digests.join(F.broadcast(maybe), "digest", "left_semi").groupBy("digest").agg(*group))
    hot = digests.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(winners), "digest", "left_anti").select(
        "digest", "id", F.count(F.lit(1)).over(same).alias("group_size"), F.max("id").over(same).alias("keep_id")
    )
    return hot.unionByName(rest).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
