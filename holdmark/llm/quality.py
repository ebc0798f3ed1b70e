"""Quality rules as a short-circuit cascade.

Every rule looks at one text and may reject it; the first that does ends the work on
that text.  Which rule comes first changes the time but not the verdict, so the order is
found by measurement: on a sample, each rule's time a document and the share it rejects
are estimated, and the rules run by rejections per second, highest first.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from holdmark.llm.text import whole_text

SYMBOLS = b"#*$%&|<>"

#: The order of the rules is estimated on so many rows, of texts up to so many bytes; the verdicts do not depend on them.
SAMPLE_ROWS, SAMPLE_BYTES = 500, 100_000


class Text:
    """A text whose measures are taken when a rule first asks for them."""

    def __init__(self, text: str):
        self.raw = text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()  # of bytes: at ASCII white space only

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words: bytes that do not continue a character."""
        joined = b"".join(self.words)
        return len(joined.decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        return sum(1 for line in self.raw.split(b"\n") if line.strip())

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.raw.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in windows of three words that the text holds twice or more, the first time included."""
        if self.n_words < 4:
            return 0
        number: dict[bytes, int] = {}
        ids = np.array([number.setdefault(w, len(number)) for w in self.words], np.int64)
        pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
        _, window, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
        again = times[window] > 1
        inside = np.zeros(self.n_words, bool)
        for shift in range(3):
            inside[shift : shift + len(again)] |= again
        return int(inside.sum())

    @cached_property
    def top_word_share(self) -> float:
        return max(Counter(self.words).values()) / self.n_words if self.words else 0.0

    @cached_property
    def upper_share(self) -> float:
        """Of the letters A-Z and a-z, those in upper case."""
        upper = len(self.raw) - len(self.raw.translate(None, bytes(range(65, 91))))
        lower = len(self.raw) - len(self.raw.translate(None, bytes(range(97, 123))))
        return upper / max(upper + lower, 1)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


#: What every kept text must pass in any case.
BASE = (
    Rule("too_few_words", lambda t: t.n_words < 50),
    Rule("repeated_windows", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)

RULES = (
    *BASE,
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
    Rule("repeated_lines", lambda t: t.n_dup_lines > 2 and 10 * t.n_dup_lines > 3 * t.n_lines),
    Rule("one_word", lambda t: t.top_word_share > 0.3),
    Rule("shouting", lambda t: t.upper_share > 0.5),
)


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> tuple[Rule, ...]:
    """The rules by estimated rejections per second on a sample of at most SAMPLE_ROWS rows, highest first."""
    short = docs.select(whole_text(text_col).alias("text")).where(F.octet_length("text") <= SAMPLE_BYTES)
    texts = [row["text"] for row in short.limit(SAMPLE_ROWS).collect()]
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(rule.rejects(Text(text)) for text in texts)
        gain[rule.name] = rejected / (time.perf_counter() - began)
    return tuple(sorted(rules, key=lambda rule: -gain[rule.name]))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, measures: tuple[str, ...] = (), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Whether each row passes all rules.

    NULL text counts as empty.  Repeated rows are judged alike, whatever their order, and
    an empty table gives an empty result.  measures names attributes of Text to return as
    well; these are then taken for rejected rows too.

    Returns id_col, kept and the measures.
    """
    order = cascade_order(docs, rules, text_col)
    schema = T.StructType(
        [T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("kept", T.BooleanType())]
        + [T.StructField(m, T.LongType()) for m in measures]
    )
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = Text(value.as_py())
                rows.append((not any(rule.rejects(text) for rule in order), *[getattr(text, m) for m in measures]))
            columns = list(zip(*rows)) if rows else [()] * (1 + len(measures))
            arrays = [pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], schema=arrow)

    return docs.select(F.col(id_col), whole_text(text_col)).mapInArrow(run, schema)
