"""Grouping the spelling variants of a corpus's vocabulary: words one edit apart.

Near words are found by scanning sorted word lists.  For each word, its edit-distance
matrix against the words after it is filled in row by row, with only the three cells
around the diagonal, as one edit moves no further.  Neighbours in a sorted list begin
alike, so a word takes over the rows of the prefix that it shares with the one before;
once a row has no cell of at most one edit, all words with that prefix are skipped.

No list holds the whole vocabulary.  The edit between two words lies in the first or in
the last half of the shorter one, so they share the other half: words are dealt out by
their first half, and again, written backwards, by their last.  The words of a list that
is still long are dealt out once more, by the halves of what they don't share.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdmark.llm.text import ascii_lower, whole_text, written_once
from holdmark.sources.storage import written_table

#: What words are made of: the Latin letters and, as they lie among the accented ones, the signs × and ÷.
LETTERS = "[A-Za-zÀ-ÿ]+"

#: Words are grouped if they have so many letters and occurrences; a form is so many times as common as its variant.
LEAST_LENGTH, LEAST_COUNT, COMMONER = 6, 5, 5

#: Lists longer than this are dealt out once more.
LONG_LIST = 250

LAST_CHARACTER = "\U0010ffff"


def near_words(words: list[str]) -> Iterator[tuple[int, int]]:
    """Positions (i, j), i < j, of all words exactly one edit apart in a sorted list without repeats."""
    shared = [0, *(len(os.path.commonprefix(pair)) for pair in zip(words, words[1:]))]
    for i, word in enumerate(words):
        size = len(word)
        # rows[d]: the edits between another word's first d letters and the first d - 1, d and d + 1 of this one.
        # 2 stands for more than one.  Up to what they share, no edit is needed.
        rows = [(1, 0, 1)] * size + [(1, 0, 2)] + [(2, 2, 2)] * 2
        j = i + 1
        while j < len(words):
            other = words[j]
            for d in range(shared[j], len(other)):
                (before, same, after), letter = rows[d], other[d]
                if not same and d < size and letter == word[d]:
                    rows[d + 1] = rows[d] if d + 1 < size else (1, 0, 2)
                    continue
                row_before = min(before + (letter != word[d - 1]), same + 1) if 0 < d <= size else min(2, same + 1)
                row_same = min(same + (letter != word[d]), after + 1, row_before + 1) if d < size else 2
                row_after = min(after + (letter != word[d + 1]), row_same + 1) if d + 1 < size else 2
                rows[d + 1] = (row_before, row_same, row_after)
                if row_before > 1 and row_same > 1 and row_after > 1:
                    j = bisect_left(words, other[: d + 1] + LAST_CHARACTER, j)
                    break
            else:
                if abs(size - len(other)) < 2 and rows[len(other)][1 + size - len(other)] == 1:
                    yield i, j
                j += 1


def _halves(words: DataFrame, name: Column, shorter: Column, shares: Column, spelled: Column, elsewhere: Column) -> DataFrame:
    """The words in two lists each, by the first and by the last half of what comes after the shares characters that all share.

    A pair is reported from the first list in which both stand: not where they have one of elsewhere in common.
    """
    start, rest = F.substring(spelled, F.lit(1), shares), F.substring(spelled, shares + 1, F.length(spelled))
    first = F.ceil((shorter - shares) / 2).cast("int")
    last = shorter - shares - first
    head = F.substring(rest, F.lit(1), first)
    backwards = F.reverse(rest)
    ways = F.array(
        F.struct(F.concat_ws("|", name, F.lit(">"), head).alias("list"), (shares + first).alias("shares"), spelled.alias("spelled"), elsewhere.alias("elsewhere")),
        F.struct(
            F.concat_ws("|", name, F.lit("<"), F.substring(backwards, F.lit(1), last)).alias("list"),
            (shares + last).alias("shares"),
            F.concat(start, backwards).alias("spelled"),
            F.array_append(elsewhere, head).alias("elsewhere"),
        ),
    )
    dealt = words.select(shorter.alias("shorter"), "word", "n", F.explode(ways).alias("way"))
    return dealt.select("way.list", "shorter", "way.shares", "way.spelled", "way.elsewhere", "word", "n")


def _near(lists: DataFrame) -> DataFrame:
    """For every word of each list that has near words there: their number n_near, and best, the commonest one."""
    schema = "word string, n_near long, best_n long, best string"
    arrow = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for _, group in groupby(rows(batches), key=lambda row: row[0]):
            members = [*group]
            if len(members) == 1:
                continue
            near: dict[int, tuple[int, int, str]] = {}
            for pair in near_words([m[2] for m in members]):
                a, b = (members[k] for k in pair)
                # A list also holds pairs of longer words, which meet in a list of their own.
                if min(len(a[2]), len(b[2])) > a[1] or any(x == y for x, y in zip(a[3], b[3])):
                    continue
                for k, other in zip(pair, (b, a)):
                    count, n, best = near.get(k, (0, 0, ""))
                    near[k] = (count + 1, *min((n, best), (other[5], other[4]), key=lambda one: (-one[0], one[1])))
            found += [(members[k][4], *values) for k, values in near.items()]
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), arrow)], schema=arrow)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), arrow)], schema=arrow)

    together = lists.repartition("list").sortWithinPartitions("list", "spelled")
    return together.select("list", "shorter", "spelled", "elsewhere", "word", "n").mapInArrow(run, schema)


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col and ``word`` for every run of letters in the texts that is long enough, A-Z in lower case; NULL text has none."""
    runs = F.regexp_extract_all(ascii_lower(whole_text(text_col)), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("word")).where(F.length("word") >= LEAST_LENGTH)


def spelling_variants(words: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """Groups the words of a table with one row for each occurrence, in the column ``word``.

    Words with at least LEAST_LENGTH characters and LEAST_COUNT occurrences count; NULL is no
    word.  Two are near if they differ by one character inserted, deleted or replaced.  A
    word's form is its commonest near word (of equally common ones the first by code points),
    if that is COMMONER times as common as the word itself.  No words give no rows.  long_list
    only moves work; results do not depend on it.

    Returns word, form (or NULL), root (where following the forms ends; the word itself if it
    has none), n, n_near and form_n.
    """
    counted = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = written_once(counted.where(F.col("n") >= LEAST_COUNT))
    # A pair is looked for by the length of its shorter word, so each word also stands for one letter less.
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1))
    by_length = vocabulary.withColumn("shorter", lengths).where(F.col("shorter") >= LEAST_LENGTH)
    nothing = F.array().cast("array<string>")
    shorter = F.col("shorter")
    lists = written_once(_halves(by_length, shorter.cast("string"), shorter, F.lit(0), F.col("word"), nothing))
    long = written_table(lists.groupBy("list").count().where(F.col("count") > long_list).select("list"), "long-lists")
    again = _halves(lists.join(long, "list", "left_semi"), F.col("list"), shorter, F.col("shares"), F.col("spelled"), F.col("elsewhere"))
    near = _near(lists.join(long, "list", "left_anti").unionByName(again))

    # The commonest one, of equally common ones the first.
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best")))
    nearest = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.less")
    grouped = written_once(
        vocabulary.join(nearest, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(form_n >= COMMONER * F.col("n"), F.struct(F.col("best.best").alias("form"), form_n.alias("n"))).alias("form"),
        )
    )
    roots = _roots(grouped.where(F.col("form").isNotNull()).select("word", F.col("form.form").alias("root")))
    return grouped.join(roots, "word", "left").select(
        "word", F.col("form.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, for words with a form: each round doubles the steps taken, and as forms grow ever commoner, few are needed."""
    while True:
        forms = written_once(forms)
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
