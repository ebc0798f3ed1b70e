"""Spelling variants against brute force on small word lists."""

import random
from collections import Counter

import pytest

from holdmark.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def invented(rng, n):
    """Made-up words over few letters, so that many are near each other."""
    return ["".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(n)]


def test_near_words_in_a_sorted_list():
    rng = random.Random(1)
    for _ in range(30):
        words = sorted({w[rng.randint(0, 5) :] for w in invented(rng, 60)})
        every = [(i, j) for j in range(len(words)) for i in range(j) if one_edit(words[i], words[j])]
        assert sorted(spelling.near_words(words)) == sorted(every) and every
    assert [*spelling.near_words([])] == []


@pytest.mark.parametrize("long_list", [0, 3, spelling.LONG_LIST])
def test_spelling_variants(spark, long_list):
    rng = random.Random(2)
    stock = invented(rng, 150)
    words = [w for w in stock for _ in range(rng.choice([1, 3, 6, 10, 40, 250, 1500]))] + ["short", None, "rareword"] * 4
    words += ["z" * k for k in range(6, 10) for _ in range(5 ** (k - 5))]  # each one the form of the one before
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= 6 and c >= 5}
    near = {w: sorted((-n[o], o) for o in n if one_edit(w, o)) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 5 * n[w] else None for w in n}
    rows = spark.createDataFrame([(w, "extra") for w in words], "word string, n string").repartition(5)
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(rows, long_list).collect()}
    depths = set()
    for w in n:
        root, depth = w, 0
        while form[root]:
            root, depth = form[root], depth + 1
        depths.add(depth)
        assert got[w] == (form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None), w
    assert len(got) == len(n) and max(depths) > 2


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, None, "z"), (2, "", "z"), (None, "ÀÉtait-LONGER: naïvely×x\nlonger short", "z")], "doc_id long, text string, word string")
    got = spelling.letter_runs(docs).collect()
    assert sorted(r.word for r in got) == ["longer", "longer", "naïvely×x", "ÀÉtait"]
    assert spelling.spelling_variants(spelling.letter_runs(docs.limit(0))).count() == 0
