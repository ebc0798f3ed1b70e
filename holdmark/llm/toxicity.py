"""Toxicity by a classifier chain.

The labels are predicted one after the other by linear models over the words of a text.
Each model also gets the probabilities of the labels before it.  While training, those
come from models that have not seen the row (out-of-fold), as they will for new texts.

The chain is fitted on a bounded sample of labelled rows, in one task, and then scores
every row where it is read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from holdmark.llm.text import whole_text

#: Labelled rows to fit on at most: of each combination of labels those with the smallest hash of their id.
LABELLED_ROWS = 10_000

FOLDS, STEPS, RATE, PENALTY = 3, 200, 0.1, 1e-4

#: Words in fewer labelled rows, or in more than this share of them, are left out.
LEAST_ROWS, MOST_SHARE = 5, 0.3

#: Words stay if they come with some label this many standard deviations more or less often than by chance.
DEVIATIONS = 4.5

#: Names of the model's own inputs; words never hold a space.
BIAS, CUT = " bias", " cut"

PUNCTUATION = bytes.maketrans(b".,;:!?\"'()[]", b" " * 12)


def words_of(text: str) -> set[bytes]:
    """The different words of a text, A-Z in lower case."""
    return set(text.encode().lower().translate(PUNCTUATION).split())


class Rows:
    """Sparse rows of features that are there or not, as one array of feature numbers."""

    def __init__(self, features: list[np.ndarray]):
        self.sizes = np.array([len(f) for f in features], np.int64)
        self.flat = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)
        self.row = np.repeat(np.arange(len(features)), self.sizes)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.flat], len(self.sizes))

    def gradient(self, residuals: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(self.flat, residuals[self.row], n)


def numbered(words: set[bytes], number: dict[bytes, int]) -> np.ndarray:
    return np.array([i for i in map(number.get, words) if i is not None], np.int64)


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def telling(found: list[set[bytes]], vocabulary: list[bytes], labels: np.ndarray) -> np.ndarray:
    """For each word, whether its rows carry some label clearly more or less often than all rows."""
    number = {word: i for i, word in enumerate(vocabulary)}
    rows = Rows([numbered(words, number) for words in found])
    n = rows.gradient(np.ones(len(found)), len(vocabulary))
    told = np.zeros(len(vocabulary), bool)
    for label in labels.T:
        share = label.mean()
        surplus = rows.gradient(label, len(vocabulary)) - n * share
        told |= np.abs(surplus) > DEVIATIONS * np.sqrt(n * share * (1 - share))
    return told


def fit(rows: Rows, extra: np.ndarray, label: np.ndarray, use: np.ndarray, n_words: int) -> np.ndarray:
    """Weights of a logistic regression: the words', then those of the columns in extra.  use is 0 for rows to leave out."""
    weights = np.zeros(n_words + extra.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        residuals = use * (probability(rows.dot(weights[:n_words]) + extra @ weights[n_words:]) - label) / max(use.sum(), 1)
        slope = np.concatenate([rows.gradient(residuals, n_words), residuals @ extra]) + PENALTY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def best_cut(found: np.ndarray, label: np.ndarray, stands_for: np.ndarray) -> float:
    """The least probability to count as a yes: where precision and recall are best together (F1), midway to the next lower one.

    Without any row that has the label, no probability reaches it.
    """
    if not label.any():
        return np.inf
    order = np.argsort(-found, kind="stable")
    hits = np.cumsum((label * stands_for)[order])
    f1 = 2 * hits / (np.cumsum(stands_for[order]) + hits[-1])
    ordered = found[order]
    f1[:-1][ordered[:-1] == ordered[1:]] = 0  # equal probabilities can't be told apart
    best = int(np.argmax(f1))
    return float(ordered[best] + ordered[best + 1]) / 2 if best + 1 < len(found) else 0.5


def fit_chain(found: list[set[bytes]], labels: np.ndarray, stands_for: np.ndarray) -> dict[bytes | str, list[float]]:
    """For each word, BIAS and each label's number: its weight in the model of each label; for CUT the labels' least probabilities.

    found has the different words of each row, and each row stands for so many labelled rows.
    """
    seen = Counter(word for words in found for word in words)
    vocabulary = sorted(w for w, n in seen.items() if n >= LEAST_ROWS)
    number = {word: i for i, word in enumerate(vocabulary)}
    share = Rows([numbered(words, number) for words in found]).gradient(stands_for / stands_for.sum(), len(vocabulary))
    vocabulary = [w for w, x in zip(vocabulary, share) if x <= MOST_SHARE]
    vocabulary = [w for w, told in zip(vocabulary, telling(found, vocabulary, labels)) if told]
    number = {word: i for i, word in enumerate(vocabulary)}
    rows = Rows([numbered(words, number) for words in found])
    fold = np.arange(len(found)) % FOLDS
    extra = np.ones((len(found), 1))
    models, cuts = [], []
    for label in labels.T:
        ahead = np.zeros(len(found))
        for k in range(FOLDS):
            part = fit(rows, extra, label, (fold != k) * stands_for, len(vocabulary))
            score = rows.dot(part[: len(vocabulary)]) + extra @ part[len(vocabulary) :]
            ahead[fold == k] = probability(score)[fold == k]
        models.append(fit(rows, extra, label, stands_for, len(vocabulary)))
        extra = np.column_stack([extra, ahead])
        cuts.append(best_cut(ahead, label, stands_for))
    names = [*vocabulary, BIAS, *[f" {i}" for i in range(labels.shape[1])]]
    return {name: [float(m[i]) if i < len(m) else 0.0 for m in models] for i, name in enumerate(names)} | {CUT: cuts}


WEIGHTS = T.StructType([T.StructField("name", T.BinaryType()), T.StructField("weights", T.ArrayType(T.DoubleType()))])


def shares(sizes: list[int], room: int) -> list[int]:
    """How many rows each group gets: small groups all of theirs, the others equally many."""
    given = [0] * len(sizes)
    for left, i in zip(range(len(sizes), 0, -1), sorted(range(len(sizes)), key=sizes.__getitem__)):
        given[i] = min(sizes[i], -(-room // left))
        room -= given[i]
    return given


def train(
    docs: DataFrame, labels: DataFrame, chain: tuple[str, ...], id_col: str = "doc_id", text_col: str = "text"
) -> dict[bytes, np.ndarray]:
    """The weights of a chain over the 0/1 columns of labels, in the given order; empty without labelled rows."""
    complete = labels.select(F.col(id_col), *[F.col(c).cast("double").alias(c) for c in chain]).dropna()
    groups = complete.groupBy(*chain).count().orderBy(*chain).collect()
    sample = complete.limit(0).withColumn("stands_for", F.lit(1.0))
    for group, n in zip(groups, shares([g["count"] for g in groups], LABELLED_ROWS)):
        if n:
            own = complete.where(reduce(and_, [F.col(c) == group[c] for c in chain]))
            some = own.orderBy(F.xxhash64(id_col), id_col).limit(n)
            sample = sample.unionByName(some.withColumn("stands_for", F.lit(group["count"] / n)))
    rows = docs.select(F.col(id_col), whole_text(text_col).alias("body")).join(F.broadcast(sample), id_col)

    numbers = [T.StructField(c, T.DoubleType()) for c in (*chain, "stands_for")]
    read = T.StructType([T.StructField("words", T.ArrayType(T.BinaryType())), *numbers])

    def different_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Where a text is read, so that long ones reach the fitting task as their different words only."""
        arrow = to_arrow_schema(read)
        for batch in batches:
            words = pa.array([list(words_of(text.as_py())) for text in batch.column(0)], arrow.field(0).type)
            yield pa.RecordBatch.from_arrays([words, *batch.columns[1:]], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, marks = [], []
        for batch in batches:
            found += map(set, batch.column(0).to_pylist())
            marks += zip(*[column.to_pylist() for column in batch.columns[1:]])
        if found:
            *labels, stands_for = np.array(marks).T
            model = fit_chain(found, np.stack(labels, axis=1), stands_for)
            names = [n if isinstance(n, bytes) else n.encode() for n in model]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.binary()), pa.array(list(model.values()), pa.list_(pa.float64()))],
                schema=to_arrow_schema(WEIGHTS),
            )

    words = rows.select("body", *chain, "stands_for").mapInArrow(different_words, read)
    fitted = words.repartition(1).mapInArrow(run, WEIGHTS)
    return {bytes(row["name"]): np.array(row["weights"]) for row in fitted.collect()}


def score(
    docs: DataFrame,
    labels: DataFrame,
    chain: tuple[str, ...] = ("quality", "toxic"),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every row of docs with the probability of each label in the chain.

    NULL text counts as empty; labels that are NULL are not trained on; repeated rows get
    equal probabilities.  Without any labelled row all results are NULL.

    Returns id_col and for each label p_<label>, its probability, and is_<label>, the decision;
    and text_hash, which tells rows with equal ids apart.
    """
    model = train(docs, labels, chain, id_col, text_col)
    schema = T.StructType(
        [T.StructField(id_col, docs.schema[id_col].dataType)]
        + [T.StructField(f"p_{c}", T.DoubleType()) for c in chain]
        + [T.StructField(f"is_{c}", T.BooleanType()) for c in chain]
        + [T.StructField("text_hash", T.LongType())]
    )

    number = {name: i for i, name in enumerate(model)}
    weights = np.array([*model.values()]).reshape(-1, len(chain))
    cuts = model.get(CUT.encode(), np.ones(len(chain)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.full((len(chain), batch.num_rows), np.nan)
            if model:
                rows = Rows([numbered(words_of(text.as_py()), number) for text in batch.column(1)])
                for k in range(len(chain)):
                    own = weights[:, k]
                    before = sum(found[i] * own[number[b" %d" % i]] for i in range(k))
                    found[k] = probability(rows.dot(own) + own[number[BIAS.encode()]] + before)
            arrays = [pa.array(column, from_pandas=True) for column in found]
            arrays += [pa.array(column >= cut, mask=np.isnan(column)) for column, cut in zip(found, cuts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays, batch.column(2)], schema=to_arrow_schema(schema))

    return docs.select(F.col(id_col), whole_text(text_col), F.xxhash64(whole_text(text_col))).mapInArrow(run, schema)
