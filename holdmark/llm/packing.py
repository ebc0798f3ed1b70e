"""Packing tokenised documents into training sequences of one length.

A document's ids are cut into whole sequences as far as they reach.  What is left
over is cut into small pieces, and these are spread over windows by Karmarkar-Karp
differencing: the two partial partitions with the largest imbalance are merged, the
fullest windows of one with the emptiest of the other, until one partition is left.
Its windows are nearly equal.  If the fullest does not fit, the same pieces are
spread over one window more.  Very small pieces are joined first, so that the number
of partitions is bounded by the tokens in a block and not by its documents.

Each task packs the rows that it reads, in blocks of a fixed size, so nothing is
shuffled and a task that is run again gives a complete packing of the same rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from holdmark.llm.encoder import encoder
from holdmark.llm.text import whole_text

#: Windows that are filled together, and how many pieces at least go into a full one.
BLOCK_WINDOWS, PIECES_PER_WINDOW = 512, 4

#: Pieces are joined as long as they have at most this part of a window together.
TINY = 16

#: A block is packed once it has so many pieces, even if they fill fewer windows.
BLOCK_PIECES = 200_000


def differencing(sizes: list[int], windows: int) -> tuple[np.ndarray, int]:
    """The window of each item, and the size of the fullest one."""
    loads = np.zeros((len(sizes), windows), np.int64)
    loads[:, 0] = sizes
    heap = [(-size, i, loads[i]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a, fullest = heapq.heappop(heap)
        _, b, other = heapq.heappop(heap)
        both = fullest + other[::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order]
        merges.append((a, b, order))
        heapq.heappush(heap, (int(both[-1] - both[0]), len(sizes) + len(merges) - 1, both))
    # Back from the last partition to the items: which window each place of a part became.
    place = {heap[0][1]: np.arange(windows)}
    for n in range(len(merges) - 1, -1, -1):
        a, b, order = merges[n]
        became = place.pop(len(sizes) + n)
        place[a], place[b] = np.empty_like(became), np.empty_like(became)
        place[a][order] = became
        place[b][windows - 1 - order] = became
    return np.array([place[i][0] for i in range(len(sizes))], np.int64), int(heap[0][2][0])


def near_equal_windows(sizes: list[int], capacity: int) -> np.ndarray:
    """The window of each item, in as few windows as differencing can fill within the capacity."""
    windows = -(-sum(sizes) // capacity)
    while True:
        of_item, fullest = differencing(sizes, windows)
        if fullest <= capacity:
            return of_item
        windows += 1


def bundles(sizes: list[int], most: int) -> np.ndarray:
    """The bundle of each item: neighbours are joined as long as they have at most this size together."""
    of_item, bundle, filled = np.empty(len(sizes), np.int64), -1, most
    for i, size in enumerate(sizes):
        if filled + size > most:
            bundle, filled = bundle + 1, 0
        of_item[i], filled = bundle, filled + size
    return of_item


def _packed(batches: Iterator[pa.RecordBatch], schema: pa.Schema, path: str, length: int, end_id: int):
    bpe = encoder(path)
    sequence = TaskContext.get().partitionId() << 33
    most = -(-length // PIECES_PER_WINDOW)
    whole: list[tuple] = []  # pieces that are a sequence of their own
    loose: list[tuple] = []

    def rows(pieces: list[tuple], of_piece: np.ndarray) -> pa.RecordBatch:
        nonlocal sequence
        filled = np.zeros(int(of_piece.max()) + 1, np.int64)
        columns: list[list] = [[] for _ in schema]
        for (doc, start, ids, n), window in zip(pieces, of_piece.tolist()):
            row = (doc, start, len(ids), ids.astype("<u4").tobytes(), n, sequence + window, int(filled[window]))
            filled[window] += len(ids)
            for column, value in zip(columns, row):
                column.append(value)
        sequence += len(filled)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def spread() -> pa.RecordBatch:
        sizes = [len(piece[2]) for piece in loose]
        of_piece = bundles(sizes, length // TINY)
        of_bundle = near_equal_windows(np.bincount(of_piece, sizes).astype(np.int64).tolist(), length)
        return rows(loose, of_bundle[of_piece])

    waiting = 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.append(bpe.encode(text.as_py()), np.uint32(end_id))
            cut = len(ids) // length * length
            whole += [(doc, at, ids[at : at + length], len(ids)) for at in range(0, cut, length)]
            loose += [(doc, at, ids[at : at + most], len(ids)) for at in range(cut, len(ids), most)]
            waiting += len(ids) - cut
            if len(whole) >= BLOCK_WINDOWS:
                yield rows(whole, np.arange(len(whole)))
                whole = []
            if waiting >= BLOCK_WINDOWS * length or len(loose) >= BLOCK_PIECES:
                yield spread()
                loose, waiting = [], 0
    if whole:
        yield rows(whole, np.arange(len(whole)))
    if loose:
        yield spread()


def pack(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of at most length tokens; one row for each piece.

    tokenizer is the path of a byte-level BPE vocabulary, which every executor can
    open.  Each document's ids are followed by end_id, so an empty or NULL text is a
    piece of one token.  Rows that repeat an id are packed as documents of their own.

    Returns id_col, start (ids of the document before the piece), length, ids (unsigned
    32-bit little-endian), doc_tokens, sequence_id and offset (of the piece in it).
    """
    kind = docs.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField(id_col, kind),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    arrow = to_arrow_schema(schema)
    return docs.select(F.col(id_col), whole_text(text_col).alias("text")).mapInArrow(
        lambda batches: _packed(batches, arrow, tokenizer, length, end_id), schema
    )
