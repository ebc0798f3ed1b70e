"""Removing lines that many documents share, such as menus, notices and licence lines.

Every document's long lines are exploded as digests and counted, once for each
document.  Lines found in too many documents are looked up again by digest, which
gives the positions to drop; the documents are then put together from the lines
between those positions.  Line texts themselves are never shuffled one by one.

A line may stand in a third of all documents.  Those that make up 1/FREQUENT of all
shared lines or more, at most FREQUENT of them, are broadcast for that look-up, so no
task receives all copies of one; the others are joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdmark.llm.text import SPACES, as_table, ascii_lower, whole_text, written_once

#: Shared lines that are broadcast, at most.
FREQUENT = 10_000

#: Columns that the result adds; they replace columns of these names.
COUNTS = ("n_lines", "n_dropped")


def line_keys(text: Column, min_chars: int) -> Column:
    """A digest for each line, NULL for lines that are shorter than min_chars.

    Lines compare without surrounding white space and with A-Z in lower case.
    """

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(SPACES))
        return F.when(F.length(bare) >= min_chars, F.unhex(F.md5(bare)))

    return F.transform(F.split(ascii_lower(text), "\n"), key)


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without the lines that at least min_docs of them share.

    A shared line stays in the document with the largest id that holds it, with all
    its repeats there, and goes from all others.  Every row counts as a document.
    NULL text is read as one empty line.  All columns are kept, text_col with the
    shortened text, and n_lines (before) and n_dropped are added or replaced.
    """
    own = F.struct(F.col(id_col).alias("id"), F.xxhash64(whole_text(text_col)).alias("text"))
    keyed = as_table(docs.select(own.alias("row"), line_keys(whole_text(text_col), min_chars).alias("keys")), "line-keys")
    shared = written_once(
        keyed.select(F.col("row.id").alias("id"), F.explode(F.array_distinct("keys")).alias("key"))
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    found = shared.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    is_frequent = F.col("n_docs") * FREQUENT >= found
    frequent = F.broadcast(shared.where(is_frequent))
    lines = keyed.select("row", F.posexplode("keys").alias("position", "key")).where(F.col("key").isNotNull())
    rare = lines.join(frequent, "key", "left_anti").join(shared.where(~is_frequent), "key")
    dropped = (
        lines.join(frequent, "key")
        .unionByName(rare)
        .where(~F.col("row.id").eqNullSafe(F.col("keeper")))
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("position")).alias("gone"))
        .select(F.col("row.id").alias("id"), F.col("row.text").alias("hash"), "gone")
    )
    rows = docs.select(F.struct("*").alias("doc"), own.alias("row"))
    joined = rows.join(
        dropped, F.col("row.id").eqNullSafe(F.col("id")) & (F.col("row.text") == F.col("hash")), "left"
    ).select(
        "doc",
        F.split(F.coalesce(F.col("doc")[text_col], F.lit("")), "\n").alias("lines"),
        F.coalesce("gone", F.array().cast("array<int>")).alias("gone"),
    )
    # What stays lies between one dropped position and the next.
    edges = joined.select("doc", "lines", "gone", F.concat(F.array(F.lit(-1)), "gone", F.array(F.size("lines"))).alias("edges"))
    between = F.transform(
        F.sequence(F.lit(0), F.size("gone")),
        lambda k: F.slice("lines", F.get("edges", k) + 2, F.get("edges", k + 1) - F.get("edges", k) - 1),
    )
    kept = F.when(F.size("gone") == 0, F.col("doc")[text_col]).otherwise(F.array_join(F.flatten(between), "\n"))
    return edges.select(
        *[kept.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns if c not in COUNTS],
        F.size("lines").cast("long").alias("n_lines"),
        F.size("gone").cast("long").alias("n_dropped"),
    )
