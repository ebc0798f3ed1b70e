"""Connected components of a graph given as links, with the smallest node as each one's name.

Alternating large-star and small-star steps hang every node under ever smaller ones
until each component is a star around its smallest node.  The steps needed grow with
the logarithm of the longest chain.  Neighbours are never gathered in one place: a node's
smallest neighbour is an aggregate, which is joined back to its links, and the links of a
node that has very many are dealt over several tasks for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdmark.llm.text import written_once
from holdmark.operators.skew import DEFAULT_ROWS_PER_BUCKET, split_hot_join


def _hang(links: DataFrame, links_per_task: int) -> DataFrame:
    """For written links (node, other): every other goes under the smallest of the node and its others."""
    least = links.groupBy(F.col("node").alias("hub")).agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return split_hot_join(links, least, "node", "hub", rows_per_bucket=links_per_task).drop("hub")


def connected_components(links: DataFrame, links_per_task: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """node and component for every node that occurs in links (columns a and b, neither NULL).

    A node with at least links_per_task links has them dealt over several tasks; results do not depend on it.
    Repeated links, links in both directions and links to oneself are allowed; no links give no rows.
    """
    edges = written_once(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    )
    before = None
    while True:
        # Large star: larger neighbours go under the smallest one.
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = written_once(
            _hang(both, links_per_task)
            .where(F.col("other") >= F.col("node"))
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        # Small star: a node and its smaller neighbours go under the smallest one.
        hung = _hang(large, links_per_task)
        small = (
            hung.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(hung.select("node", F.col("least").alias("other")))
            .distinct()
        )
        edges = written_once(small)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.groupBy("node").agg(F.min("other").alias("component"))
        before = now
