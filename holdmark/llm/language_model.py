"""Scoring texts with a hierarchical Pitman-Yor language model of word pairs.

Every word has a restaurant whose customers are the words read right after it.  All these
restaurants share one parent: each of their tables is a customer there, and the parent's
own tables draw from a uniform base.  So a word is judged by the word before it, and where
the two were rarely or never seen together, by how many different words it follows.

Seats are sampled pair by pair.  Given the totals of its two words, the seats of a pair do
not depend on other pairs, so pairs are dealt over all tasks.  A pair read once has one
table; the others are seated again in each of a few rounds, with new totals after each.

Words are known by a 64-bit hash, so that pairs are small to count and look up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from holdmark.llm.text import as_table, whole_text

#: The token after the last word, and the one before the first; words hold no white space.
END = b"\n"

STRENGTH, ROUNDS, SWEEPS, TRIES = 1.0, 2, 4, 2

#: Up to so many customers of a word sit down one by one, later ones in groups of 1/CAREFUL of those seated.
CAREFUL = 16

#: Tokens whose pairs are counted together, and words whose hashes a task remembers.
TOKENS_AT_ONCE, REMEMBERED = 2_000_000, 500_000

PAIRS_AT_ONCE = 200_000


def tokens_of(text: str) -> list[bytes]:
    return [*text.encode().lower().split(), END]  # of bytes: ASCII letters and ASCII white space only


class Hashes(dict):
    """The hash of each word, worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True)
        return found

    def of(self, text: str) -> np.ndarray:
        """The hashes of END and of all tokens of a text."""
        if len(self) > REMEMBERED:
            self.clear()
        return np.array([*map(self.__getitem__, [END, *tokens_of(text)])], np.int64)


def pairs_of(before: np.ndarray, words: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs, with the sum of times for each."""
    key = before * 0x2545F4914F6CDD1D + words
    order = np.argsort(key)
    first = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
    return before[order[first]], words[order[first]], np.add.reduceat(times[order], first)


def seat(customers: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """The number of tables that the customers of each dish take, given the weight of a new table.

    All customers of a dish leave and sit down again one after the other.  As a seat is
    chosen without knowledge of the later customers, proposals are accepted by
    Metropolis-Hastings, with the normalising constants passed on the way as weights.
    """

    def propose() -> tuple[np.ndarray, np.ndarray]:
        tables, weight = np.minimum(customers, 1), np.zeros(len(customers))
        seated, open_ = 1, np.flatnonzero(customers > 1)
        while len(open_):
            group = np.minimum(max(1, seated // CAREFUL), customers[open_] - seated)
            total = seated - discount * tables[open_] + new[open_]
            weight[open_] += group * np.log(total)
            tables[open_] += rng.binomial(group, np.minimum(new[open_] / total, 1))
            seated += max(1, seated // CAREFUL)
            open_ = open_[customers[open_] > seated]
        return tables, weight

    tables, weight = propose()
    for _ in range(TRIES):
        other, its = propose()
        better = np.log(rng.random(len(weight)) + 1e-300) < its - weight
        tables, weight = np.where(better, other, tables), np.where(better, its, weight)
    return tables


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, waiting, size = Hashes(), [], 0

    def count() -> pa.RecordBatch:
        found = pairs_of(*map(np.concatenate, zip(*waiting)))
        return pa.RecordBatch.from_arrays([*map(pa.array, found)], names=["before", "word", "n"])

    for batch in batches:
        for learned, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = hashes.of(text.as_py())
            waiting.append((found[:-1], found[1:], np.full(len(found) - 1, int(learned))))
            size += len(found)
            if size >= TOKENS_AT_ONCE:
                yield count()
                waiting, size = [], 0
    if waiting:
        yield count()


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in larger batches, as sweeps take little longer for many pairs than for few."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= PAIRS_AT_ONCE:
            yield pa.concat_batches(waiting)
            waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def _seated(discount: float):
    """For rows of a key's columns, customers and the weight of a new table: the tables, on average over several sweeps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([1, TaskContext.get().partitionId()])
        for batch in _together(batches):
            *keys, customers, new = batch.columns
            customers, new = customers.to_numpy(), new.to_numpy()
            tables = sum(seat(customers, new, discount, rng) for _ in range(SWEEPS)) / SWEEPS
            yield pa.RecordBatch.from_arrays([*keys, pa.array(tables, pa.float64())], names=[*batch.schema.names[:-2], "tables"])

    return run


class Model:
    """What was read, with its seats.

    pairs has before, word, n and tables for every pair, those that only occur in texts not learned from with n = 0.
    words has for every word read: word, n (its tokens, which is also how many words were read after it), followers (the
    tables of its restaurant) and p, the parent's probability of it.  unknown is the probability of any other word.
    """

    def __init__(self, texts: DataFrame):
        counted = texts.select("learned", "text").mapInArrow(_counted, "before long, word long, n long")
        pairs = as_table(counted.groupBy("before", "word").agg(F.sum("n").alias("n")), "pair-counts")
        sizes = {r["n"]: r["count"] for r in pairs.where("n IN (1, 2)").groupBy("n").count().collect()}
        once, twice = sizes.get(1, 0), sizes.get(2, 0)
        self.discount, self.parent_tables = (once + 0.5) / (once + 2 * twice + 1), 0.0
        seldom = pairs.where("n < 2").withColumn("tables", F.col("n").cast("double"))
        often = pairs.where("n > 1").withColumn("tables", F.lit(1.0))
        self._total(seldom.unionByName(often))
        new = (STRENGTH + self.discount * F.col("followers")) * F.col("p")
        for _ in range(ROUNDS):
            rows = self._with_words(often).select("before", "word", "n", F.col("n").alias("customers"), new.alias("new"))
            seated = rows.mapInArrow(_seated(self.discount), "before long, word long, n long, tables double")
            often = as_table(seated, "pair-tables")
            self.pairs = seldom.unionByName(often)
            self._total(self.pairs)

    def _total(self, pairs: DataFrame) -> None:
        """Sums up the tables by word and seats them at the parent."""
        read = pairs.where("n > 0")
        after = read.groupBy("before").agg(F.sum("tables").alias("followers"))
        words = read.groupBy("word").agg(F.sum("n").alias("n"), F.sum("tables").alias("served"))
        words = as_table(words.join(after, F.col("word") == F.col("before")).drop("before"), "word-counts")
        whole = words.agg(F.count(F.lit(1)).alias("words"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "served")]).first()
        self.n_words, self.n_tokens = whole["words"], int(whole["n"])
        base, d = 1 / (self.n_words + 1), self.discount
        self.parent_tables = max(self.parent_tables, self.n_words)  # from the last round; at first one for each word
        new = F.lit((STRENGTH + d * self.parent_tables) * base)
        rows = words.select("*", F.round("served").cast("long").alias("customers"), new.alias("new"))
        seated = rows.select("word", "n", "followers", "served", "customers", "new").mapInArrow(
            _seated(d), "word long, n long, followers double, served double, tables double"
        )
        seated = as_table(seated, "word-tables")
        self.parent_tables = seated.agg(F.coalesce(F.sum("tables"), F.lit(0.0))).first()[0]
        rest, total = (STRENGTH + d * self.parent_tables) * base, float(whole["served"]) + STRENGTH
        self.words = seated.select("word", "n", "followers", ((F.col("served") - d * F.col("tables") + rest) / total).alias("p"))
        self.unknown = rest / total

    def _with_words(self, pairs: DataFrame) -> DataFrame:
        """The pairs with read and followers of the first word, known and p of the second; NULL for unknown words."""
        first = self.words.select(F.col("word").alias("before"), F.col("n").alias("read"), "followers")
        second = self.words.select("word", F.col("n").alias("known"), "p")
        return pairs.join(first, "before", "left").join(second, "word", "left")

    def judged(self) -> DataFrame:
        """All pairs with known, the second word's tokens, and p, its probability after the first."""
        read, followers, known = (F.coalesce(c, F.lit(0)) for c in ("read", "followers", "known"))
        parent = F.coalesce("p", F.lit(self.unknown))
        own = F.col("n") - self.discount * F.col("tables") + (STRENGTH + self.discount * followers) * parent
        return self._with_words(self.pairs).select("before", "word", known.alias("known"), (own / (read + STRENGTH)).alias("p"))


def score(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's log10 probability under the model learned from the rows where learn is true.

    Tokens are the words, A-Z in lower case, and one end.  base_score is that of the
    add-one unigram model.  NULL text counts as empty (only the end), and a NULL in learn
    means false.  Repeated rows are scored each for itself.  With nothing to learn from,
    every token is an unknown word of probability one.

    Returns id_col, learned, n_tokens, n_known (tokens seen while learning), train_tokens,
    base_score and score.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learned"), whole_text(text_col).alias("text")
    )
    model = Model(rows)
    parts = (
        T.StructType()
        .add("row", T.LongType())
        .add("id", rows.schema["id"].dataType)
        .add("learned", T.BooleanType())
        .add("before", T.LongType())
        .add("word", T.LongType())
        .add("times", T.LongType())
    )
    arrow = to_arrow_schema(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, hashes = TaskContext.get().partitionId() << 33, Hashes()
        for batch in batches:
            for i, text in enumerate(batch.column(2)):
                found = hashes.of(text.as_py())
                pairs = pairs_of(found[:-1], found[1:], np.ones(len(found) - 1, np.int64))
                size = len(pairs[0])
                # The id and the flag stand in one part of each row only.
                own = [pa.concat_arrays([c.slice(i, 1), pa.nulls(size - 1, c.type)]) for c in batch.columns[:2]]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(size, row)), *own, *map(pa.array, pairs)], schema=arrow)
                row += 1

    times, spread = F.col("times"), float(np.log10(model.n_tokens + model.n_words + 1))
    return (
        rows.mapInArrow(run, parts)
        .join(model.judged(), ["before", "word"])
        .groupBy("row")
        .agg(
            F.max("id").alias(id_col),
            F.max("learned").alias("learned"),
            F.sum("times").alias("n_tokens"),
            F.sum(F.when(F.col("known") > 0, times).otherwise(0)).alias("n_known"),
            F.lit(model.n_tokens).cast("long").alias("train_tokens"),
            F.sum(times * (F.log10(F.col("known") + 1) - spread)).alias("base_score"),
            F.sum(times * F.log10("p")).alias("score"),
        )
        .drop("row")
    )
