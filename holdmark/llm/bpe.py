"""Encoding a corpus with byte-level BPE, with the encodings of shared passages reused.

A rolling hash over the text cuts it where the content says so, hence a passage that many
documents hold is cut alike in all of them.  Chunks found in more than one document are
counted; the SHARED most common are encoded once and sent to all tasks, which bounds the
table at any size of corpus.  Everything else is encoded where it is read.

A chunk encoded alone may begin and end with other tokens than in its document.  So the
text around each join is encoded again, from the last place to the first where every
encoding must start a token: before a space that a visible character follows.  From there
on both encodings agree exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from holdmark.llm.encoder import Encoder, encoder
from holdmark.llm.text import whole_text

#: Chunks whose encodings are sent to all tasks: of about a kilobyte each, so some 40 MB.
SHARED = 30_000

#: A cut falls after 1 of 1024 bytes on average; the hash sees 16 bytes.
CUT_MASK = np.uint32(1023 << 20)

#: Chunks longer than this are always encoded where they are, to bound the table.
LONGEST = 8192

ROWS_AT_ONCE = 256

#: A value for each byte, by a multiplicative hash.
BYTE_VALUES = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


def cuts(raw: bytes) -> list[int]:
    """Where the chunks of a text end, its end included; never within a character."""
    text = np.frombuffer(raw, np.uint8)
    rolled = BYTE_VALUES[text]
    for span in (1, 2, 4, 8):  # sums over 2, 4, 8 and then 16 bytes
        before = rolled[:-span] << np.uint32(span)
        rolled = rolled.copy()
        rolled[span:] += before
    at = np.flatnonzero((rolled[:-1] & CUT_MASK) == 0) + 1
    return [*at[(text[at] & 0xC0) != 0x80].tolist(), len(raw)]


def chunks(raw: bytes) -> Iterator[bytes]:
    start = 0
    for end in cuts(raw) if raw else ():
        yield raw[start:end]
        start = end


def few_at_a_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ROWS_AT_ONCE, so that results stay small beside what was read."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def digest(chunk: bytes) -> bytes:
    return xxhash.xxh3_128_digest(chunk)


def meeting_points(raw: bytes) -> tuple[int, int] | None:
    """The first and last place where every encoding of a text around this one starts a token."""

    def is_one(i: int) -> bool:
        return 32 < raw[i + 1] < 127

    first, last = raw.find(b" ", 0, -1), raw.rfind(b" ", 0, -1)
    while first >= 0 and not is_one(first):
        first = raw.find(b" ", first + 1, -1)
    while last >= 0 and not is_one(last):
        last = raw.rfind(b" ", 0, last)
    return (first, last) if first >= 0 else None


@dataclass
class Encoded:
    """A chunk, and the ids of the part of it that does not depend on what is around it."""

    head: bytes
    ids: np.ndarray
    tail: bytes


def encode_alone(raw: bytes, bpe: Encoder) -> Encoded | None:
    """None if the encoding of all of the chunk depends on what is around it."""
    points = meeting_points(raw)
    if not points:
        return None
    ids = bpe.encode(raw.decode())
    ends = np.concatenate([[0], np.cumsum(bpe.lengths[ids])])
    first, last = np.searchsorted(ends, points)
    return Encoded(raw[: points[0]], ids[first:last], raw[points[1] :])


def encode(text: str, bpe: Encoder, shared: dict[bytes, Encoded]) -> np.ndarray:
    """The ids of a text: those of shared chunks as they are, all between them encoded in one go."""
    if not shared or any(special in text for special in bpe.special):
        return bpe.encode(text)
    open_, done = [], []
    for chunk in chunks(text.encode()):
        known = shared.get(digest(chunk))
        if known:
            done += [bpe.encode((b"".join(open_) + known.head).decode()), known.ids]
            open_ = [known.tail]
        else:
            open_.append(chunk)
    done.append(bpe.encode(b"".join(open_).decode()))
    return np.concatenate(done)


def shared_chunks(docs: DataFrame, tokenizer: str, text_col: str = "text") -> dict[bytes, Encoded]:
    """The chunks that the most documents share, at most SHARED, each encoded once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for text in batch.column(0):
                seen.update({digest(c) for c in chunks(text.as_py().encode()) if len(c) <= LONGEST})
            yield pa.RecordBatch.from_arrays([pa.array([*seen], pa.binary()), pa.array([*seen.values()], pa.int64())], ["hash", "n"])

    texts = docs.select(whole_text(text_col).alias("text"))
    counted = texts.mapInArrow(count, "hash binary, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    top = counted.where(F.col("n") > 1).orderBy(F.desc("n"), "hash").limit(SHARED)
    wanted = {bytes(row["hash"]) for row in top.collect()}

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            found = {}
            for text in batch.column(0):
                for chunk in chunks(text.as_py().encode()):
                    key = digest(chunk)
                    if key in wanted and key not in sent:
                        found[key] = chunk
                        sent.add(key)
            yield pa.RecordBatch.from_arrays([pa.array([*found], pa.binary()), pa.array([*found.values()], pa.binary())], ["hash", "chunk"])

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(k, encode_alone(c, encoder(tokenizer))) for k, c in zip(*[x.to_pylist() for x in batch.columns])]
            rows = [(k, e.head, e.ids.astype("<u4").tobytes(), e.tail) for k, e in found if e]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema([(n, pa.binary()) for n in names]))

    names = ("hash", "head", "ids", "tail")
    if not wanted:
        return {}
    encoded = (
        texts.mapInArrow(fetch, "hash binary, chunk binary")
        .groupBy("hash")
        .agg(F.first("chunk").alias("chunk"))
        .mapInArrow(once, ", ".join(f"{n} binary" for n in names))
    )
    return {
        bytes(row["hash"]): Encoded(bytes(row["head"]), np.frombuffer(row["ids"], "<u4"), bytes(row["tail"]))
        for row in encoded.collect()
    }


def encode_all(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col and ids (array<int>) of every row, just as the tokenizers library encodes its whole text.

    tokenizer is the path of a byte-level BPE vocabulary that every executor can open.  NULL
    and empty texts have no ids, and repeated rows are encoded each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shared_chunks(docs, tokenizer, text_col))
    schema = T.StructType().add(id_col, docs.schema[id_col].dataType).add("ids", T.ArrayType(T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer)
        for batch in few_at_a_time(batches):
            ids = [encode(text.as_py(), bpe, shared.value) for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], schema=to_arrow_schema(schema))

    return docs.select(F.col(id_col), whole_text(text_col)).mapInArrow(run, schema)


def decode_all(encoded: DataFrame, tokenizer: str, ids_col: str = "ids") -> DataFrame:
    """All columns of encoded and text, which its ids stand for; special tokens are written out, broken characters replaced."""
    schema = T.StructType([f for f in encoded.schema if f.name != "text"]).add("text", T.StringType())
    columns = [f.name for f in schema][:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = encoder(tokenizer).bytes_of.__getitem__
        for batch in few_at_a_time(batches):
            ids = batch.column(columns.index(ids_col))
            texts = [b"".join(map(token, i.as_py() or ())).decode(errors="replace") for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema=to_arrow_schema(schema))

    return encoded.select(columns).mapInArrow(run, schema)
