"""Ranked search over all documents with bit-sliced signatures.

A document's signature is a Bloom filter of its terms, with another entry for each term that
it repeats.  Blocks of documents keep their signatures bit-sliced: for each bit, a bitmap over
the documents.  The bitmaps of a term's bits, joined by AND, show every document that holds
the term and a few that don't.  Summing a query's term weights over these bitmaps gives each
document an upper bound of its score.  Only documents whose bound reaches the best scores
found so far are scored exactly, so the result is exact.

The texts are read twice, for the statistics and for the search, and never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass, field
from heapq import heappush, heapreplace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from holdmark.llm.text import whole_text

#: Bits that each term sets, and how many a signature has for each of its terms at least.
TERM_BITS, BITS_PER_TERM = 3, 12

#: A block is searched when it has so many documents or signature bits; it bounds memory, not results.
BLOCK_ROWS, BLOCK_BITS = 1024, 1 << 25

#: Queries that are searched in one pass over the documents.
QUERIES_AT_ONCE = 1000

#: Every byte of a term is an ASCII letter or digit or part of another character; letters A-Z become small.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(_TERM_BYTES).split(b" ")


def counts_of(text: str) -> Counter:
    """How often each term occurs in a text."""
    counts = Counter(terms_of(text))
    del counts[b""]
    return counts


#: One odd multiplier for each bit of a term that it holds once, and for each bit of one that it repeats.
_ONCE, _REPEATED = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64
).reshape(2, TERM_BITS)


def hashes_of(terms: Iterable[bytes]) -> np.ndarray:
    """Python's own hashes: signatures are searched in the process that made them."""
    return np.fromiter(map(hash, terms), np.int64).view(np.uint64)


def bits_of(hashes: np.ndarray, multipliers: np.ndarray, width: int) -> np.ndarray:
    """For each hash a row with the TERM_BITS bits that it sets in a signature of width bits, a power of two."""
    return (hashes[:, None] * multipliers >> np.uint64(65 - width.bit_length())).astype(np.int64)


@dataclass
class Scoring:
    """BM25 in whole numbers: n_docs documents with terms, n_terms terms in all of them, and the weight of each query's terms."""

    n_docs: int
    n_terms: int
    weights: dict[bytes, int]

    def length_norm(self, terms: int) -> int:
        return 25 + 75 * terms * self.n_docs // self.n_terms

    @staticmethod
    def share(times: int, norm: int) -> int:
        """What a term adds for each unit of its weight; it never falls as times grows."""
        return 1_000_000_000 * times // (1000 * times + 8 * norm)


@dataclass
class Block:
    """Documents whose signatures have the same number of bits."""

    width: int
    ids: list = field(default_factory=list)
    held: list[dict[bytes, int]] = field(default_factory=list)
    norms: list[int] = field(default_factory=list)
    signatures: list[np.ndarray] = field(default_factory=list)

    def add(self, ident, counts: Counter, asked: Set[bytes], norm: int) -> None:
        """asked has the terms of all queries."""
        signature = np.zeros(self.width, np.uint8)
        signature[bits_of(hashes_of(counts), _ONCE, self.width)] = 1
        signature[bits_of(hashes_of(t for t, n in counts.items() if n > 1), _REPEATED, self.width)] = 1
        self.ids.append(ident)
        self.held.append({t: counts[t] for t in counts.keys() & asked})
        self.norms.append(norm)
        self.signatures.append(np.packbits(signature))

    def is_full(self) -> bool:
        return len(self.ids) >= BLOCK_ROWS or len(self.ids) * self.width >= BLOCK_BITS

    def slices(self) -> np.ndarray:
        """For each bit, a bitmap over the documents."""
        return np.packbits(np.unpackbits(np.stack(self.signatures), axis=1).T, axis=1)


class Best:
    """The best documents of one query so far, by score and then by the smallest id."""

    def __init__(self, size: int):
        self.size, self.heap, self.seen = size, [], 0

    def may_enter(self, bound: int) -> bool:
        return bound > 0 and (len(self.heap) < self.size or bound >= self.heap[0][0])

    def add(self, score: int, ident: int | None) -> None:
        self.seen += 1
        # NULL ids come last.
        entry = (score, ident is not None, -(ident or 0), self.seen)
        if score > 0 and len(self.heap) < self.size:
            heappush(self.heap, entry)
        elif score > 0 and entry > self.heap[0]:
            heapreplace(self.heap, entry)


def search_block(block: Block, queries: list[Counter], scoring: Scoring, best: list[Best]) -> int:
    """Brings the documents of a block into each query's best; returns how many were scored exactly."""
    slices, size, scored = block.slices(), len(block.ids), 0
    place = {term: k for k, term in enumerate(scoring.weights)}
    weights, hashes = np.array([*scoring.weights.values()], np.int64), hashes_of(scoring.weights)
    once, repeated = (
        np.unpackbits(np.bitwise_and.reduce(slices[bits_of(hashes, multipliers, block.width)], axis=1), axis=1, count=size)
        for multipliers in (_ONCE, _REPEATED)
    )
    # What a term adds for each unit of weight: that of a single one, and at most so much more if it is repeated.
    single = np.array([scoring.share(1, norm) for norm in block.norms], np.int64)
    most = np.array([scoring.share(max(held.values(), default=1), norm) for held, norm in zip(block.held, block.norms)], np.int64)
    for query, its in zip(queries, best):
        known = [t for t in query if t in place]
        rows = [place[t] for t in known]
        weight = np.array([query[t] for t in known], np.int64) * weights[rows]
        bound = weight @ once[rows] * single + weight @ (once[rows] & repeated[rows]) * (most - single)
        for at in np.argsort(-bound, kind="stable").tolist():
            if not its.may_enter(int(bound[at])):
                break
            held, norm = block.held[at], block.norms[at]
            score = sum(query[t] * scoring.weights[t] * scoring.share(held[t], norm) for t in known if t in held)
            its.add(score, block.ids[at])
            scored += 1
    return scored


def _statistics(docs: DataFrame, terms: set[bytes]) -> Scoring:
    """Counts over all documents; only the queries' terms are counted one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, holders = np.zeros(2, np.int64), Counter()
        for batch in batches:
            for text in batch.column(0):
                counts = counts_of(text.as_py())
                total += (bool(counts), counts.total())
                holders.update(counts.keys() & terms)
        rows = [(None, *total.tolist()), *((t, n, 0) for t, n in holders.items())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64()))], ["term", "docs", "terms"])

    found = docs.select("text").mapInArrow(run, "term binary, docs long, terms long").groupBy("term")
    counted = {r["term"] and bytes(r["term"]): r for r in found.agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms")).collect()}
    n_docs, n_terms = (counted[None]["docs"], counted[None]["terms"]) if None in counted else (0, 0)
    weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["docs"] + 1))) for t, r in counted.items() if t is not None}
    return Scoring(n_docs, n_terms, weights)


def _search(docs: DataFrame, queries: list[Counter], size: int) -> DataFrame:
    """number (of the query), id and score: the best documents of each task."""
    schema = T.StructType().add("number", T.LongType()).add("id", docs.schema["id"].dataType).add("score", T.LongType())
    arrow = to_arrow_schema(schema)
    terms = set().union(*queries)
    scoring = _statistics(docs, terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, blocks = [Best(size) for _ in queries], {}
        for batch in batches:
            for ident, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = counts_of(text.as_py())
                if counts.keys().isdisjoint(scoring.weights):
                    continue
                # Documents with about as many terms share a block, so that short ones need no long signatures.
                width = max(64, 1 << (BITS_PER_TERM * len(counts) - 1).bit_length())
                block = blocks.setdefault(width, Block(width))
                block.add(ident, counts, scoring.weights.keys(), scoring.length_norm(counts.total()))
                if block.is_full():
                    search_block(blocks.pop(width), queries, scoring, best)
        for block in blocks.values():
            search_block(block, queries, scoring, best)
        rows = [(k, -ident if known else None, score) for k, its in enumerate(best) for score, known, ident, _ in its.heap]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return docs.mapInArrow(run, schema)


def search(
    docs: DataFrame, queries: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The size best documents for each query, of equal scores those with the smallest ids.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower
    case.  Ids of documents are whole numbers.  NULL and empty texts have no terms and are never
    found; a query that finds nothing has no rows.  Repeated documents are found each for itself,
    repeated queries answered each for itself.  Queries go to all tasks, QUERIES_AT_ONCE in a pass.

    Returns query_id, rank (from 1), id_col and score.
    """
    docs = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    asked = queries.select(F.col(query_id).alias("query"), whole_text(query_text).alias("text")).toLocalIterator()
    schema = T.StructType().add("query", queries.schema[query_id].dataType).add("number", T.LongType())
    found = None
    while group := [*islice(asked, QUERIES_AT_ONCE)]:
        named = docs.sparkSession.createDataFrame([(row["query"], k) for k, row in enumerate(group)], schema)
        hits = _search(docs, [counts_of(row["text"]) for row in group], size)
        ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("id"))))
        part = ranked.where(F.col("rank") <= size).join(named, "number").select("query", "rank", "id", "score")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], schema).join(docs.limit(0)).selectExpr("query", "1 AS rank", "id", "0L AS score")
    return found.select(F.col("query").alias(query_id), "rank", F.col("id").alias(id_col), "score")
