"""Near-duplicates by SimHash: fingerprints that differ in few bits, linked into groups.

Equal fingerprints are one item from the start, so copies cost nothing later.  Two
fingerprints that differ in at most three bits agree on at least three of six blocks
of bits; for each choice of three blocks those that agree form a bucket.  In a bucket,
a table of distances to reference fingerprints (pivots) discards pairs: by the triangle
inequality, the distances of two near fingerprints to any pivot differ by no more than
the two themselves.  The pairs that survive are verified bit by bit.

A bucket whose members are too many for that is dealt out once more by their other
bits, in blocks of four; there a bucket can hold 4096 different fingerprints at most.
Buckets return links that span their groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from holdmark.llm.components import connected_components
from holdmark.llm.text import whole_text, written_once
from holdmark.operators.skew import split_hot_join

BITS, SHINGLE_SEED, MAX_DISTANCE = 64, 42, 3

#: Eight reference fingerprints, far apart from each other: rows of a Hadamard matrix, as bits.
PIVOTS = np.array(
    [sum(((row & bit).bit_count() & 1) << bit for bit in range(BITS)) for row in (0, 1, 2, 4, 8, 16, 32, 63)], np.uint64
)

#: Shingles whose hash bits are counted at a time.
SLICE = 1 << 16

#: The largest bucket that is compared within itself.
LARGEST_BUCKET = 4096


def fingerprint(text: str, words: int) -> int:
    """The 64-bit SimHash over all word shingles, repeats included; zero for a text without words."""
    tokens = text.encode().lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = [0, *(ends + 1).tolist()]
    ends = ends[min(words, len(tokens)) - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    for i in range(0, len(ends), SLICE):
        hashes = np.array(
            [digest(view[a:b], SHINGLE_SEED) for a, b in zip(starts[i : i + SLICE], ends[i : i + SLICE])], "<u8"
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and fingerprint (as a signed long with the same bits) of every row; NULL text counts as empty."""
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], schema=to_arrow_schema(schema))

    return docs.select(F.col(id_col), whole_text(text_col)).mapInArrow(run, schema)


def masks(blocks: int, open_blocks: int) -> list[int]:
    """For each choice of open_blocks of the blocks that the bits are cut into, a mask of all other bits, as a signed long."""
    parts = [sum(1 << b for b in part.tolist()) for part in np.array_split(np.arange(BITS), blocks)]
    closed = [(1 << BITS) - 1 - sum(choice) for choice in combinations(parts, open_blocks)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in closed]


def pivot_table(prints: np.ndarray) -> np.ndarray:
    """The distances of every fingerprint to the pivots, one row for each pivot."""
    return np.stack([np.bitwise_count(prints ^ p) for p in PIVOTS]).astype(np.int8)


def near_links(prints: np.ndarray, table: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links (positions) that join all of these different fingerprints that chains of at most distance bits join."""
    order = np.argsort(table[0], kind="stable")
    prints, table = prints[order], table[:, order]
    group = np.arange(len(prints))
    links: list[tuple[int, int]] = []
    # Sorted by the first distance, near ones lie in a window after each fingerprint.
    ends = np.searchsorted(table[0], table[0] + distance, side="right")
    for i, end in enumerate(ends.tolist()):
        other = np.flatnonzero(group[i + 1 : end] != group[i]) + i + 1
        if len(other):
            other = other[(np.abs(table[:, other] - table[:, i : i + 1]) <= distance).all(axis=0)]
            other = other[np.bitwise_count(prints[other] ^ prints[i]) <= distance]
            _, first = np.unique(group[other], return_index=True)
            for j in other[first].tolist():
                links.append((order[i], order[j]))
                group[group == group[j]] = group[i]
    return links


LINKS = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def _starts(rows: np.ndarray) -> np.ndarray:
    """Where a new bucket begins in rows (mask, bits, fingerprint), after the first."""
    return np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1


def _links_of_buckets(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    prints = np.ascontiguousarray(rows[:, 2]).view(np.uint64)
    table = pivot_table(prints)
    edges = np.array([0, *_starts(rows), len(rows)])
    sizes = np.diff(edges)
    a = edges[:-1][sizes == 2]
    a = a[(np.abs(table[:, a] - table[:, a + 1]) <= distance).all(axis=0)]
    a = a[np.bitwise_count(prints[a] ^ prints[a + 1]) <= distance]
    links = [np.stack([a, a + 1], axis=1)]
    for at, size in zip(edges[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        found = near_links(prints[at : at + size], table[:, at : at + size], distance)
        links.append(np.array(found, np.int64).reshape(-1, 2) + at)
    ends = prints[np.concatenate(links)].view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], schema=to_arrow_schema(LINKS))


def _links(members: DataFrame, distance: int) -> DataFrame:
    """The links in all buckets of members (mask, bits, fingerprint)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros((0, 3), np.int64)
        for batch in batches:
            rows = np.concatenate([rows, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            done = int(_starts(rows)[-1]) if len(_starts(rows)) else 0
            yield _links_of_buckets(rows[:done], distance)
            rows = rows[done:]  # the last bucket may go on in the next batch
        yield _links_of_buckets(rows, distance)

    dealt = members.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
    return dealt.select("mask", "bits", "fingerprint").mapInArrow(run, LINKS)


def _buckets(prints: DataFrame, closed: list[int]) -> DataFrame:
    """Each fingerprint once for each mask, with the size n of its bucket; buckets of one are left out."""
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[F.lit(m) for m in closed])).alias("mask", "closed")).select(
        F.col("mask").cast("long").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("closed")).alias("bits"), "fingerprint"
    )
    sizes = keyed.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return keyed.join(sizes, ["mask", "bits"])


def near_duplicates(
    docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text", largest_bucket: int = LARGEST_BUCKET
) -> DataFrame:
    """The fingerprint of every row and the group that links of at most three bits put it into.

    Rows without words have fingerprint zero and are linked like any other.  A group is
    named by the smallest id in it (NULL only if all its ids are).  Every row is kept,
    repeated rows too.  largest_bucket only moves work; results do not depend on it.

    Returns id_col, fingerprint (16 hex digits) and component_id.
    """
    prints = written_once(fingerprints(docs, words, id_col, text_col))
    each = written_once(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    buckets = written_once(_buckets(each.select("fingerprint"), masks(6, MAX_DISTANCE)))
    crowded = buckets.where(F.col("n") > largest_bucket).select("fingerprint").distinct()
    links = _links(buckets.where(F.col("n") <= largest_bucket), MAX_DISTANCE).unionByName(
        _links(_buckets(crowded, masks(16, MAX_DISTANCE)), MAX_DISTANCE)
    )
    linked = connected_components(links)
    grouped = written_once(
        each.join(linked, each["fingerprint"] == linked["node"], "left").select(
            "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
        )
    )
    names = grouped.groupBy(F.col("component").alias("name")).agg(F.min("first").alias("component_id"))
    # A group can hold very many fingerprints, so it is dealt over several tasks as well.
    named = split_hot_join(grouped, names, "component", "name").select(F.col("fingerprint").alias("print"), "component_id")
    # Copies of one page all have one fingerprint, so a common one is dealt over several tasks.
    return split_hot_join(prints, named, "fingerprint", "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
