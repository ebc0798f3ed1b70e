"""Ranked search against brute force."""

import math
import random
import re
from collections import Counter

import pytest

from holdmark.llm import search


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    stock = [f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(4000)]
    found = [" ".join(rng.choices(stock, k=rng.choice([3, 20, 80, 900]))) for _ in range(400)]
    return found + found[:15] + [None, "", " .;", "É w7-W7_w9\x00w9\x7fé", "w1 " * 30_000, "w3,W3"]


@pytest.fixture(scope="module")
def asked(texts):
    return [texts[5], texts[7][:60], "w1 w1 w2", "É é", "unknown", "", None, "w7"]


def test_search_equals_brute_force(spark, texts, asked, monkeypatch):
    held = [Counter(terms(t)) for t in texts]
    n_docs, n_terms = sum(map(bool, held)), sum(c.total() for c in held)
    expected = []
    for q, text in enumerate(asked):
        scores = []
        for i, counts in enumerate(held):
            m = 100 - 75 + 75 * counts.total() * n_docs // n_terms
            score = 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in held) + 1)))
                score += w * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) if counts[t] else 0
            scores.append((-score, i))
        expected += [(q, k + 1, i, -score) for k, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:10])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string").repartition(3)
    queries = spark.createDataFrame([*enumerate(asked)], "item_id long, text string")
    for at_once, rows in ((1000, 1024), (3, 7)):
        monkeypatch.setattr(search, "QUERIES_AT_ONCE", at_once)
        monkeypatch.setattr(search, "BLOCK_ROWS", rows)
        assert sorted(map(tuple, search.search(docs, queries).collect())) == expected
    assert search.search(docs.limit(0), queries).count() == search.search(docs, queries.limit(0)).count() == 0
    odd = docs.where("doc_id = 3").selectExpr("cast(null AS long) AS doc_id", "text")
    found = search.search(odd.union(odd).unionByName(docs.where("doc_id = 3").drop("id")), odd, query_id="doc_id", id_col="doc_id")
    assert [tuple(r)[1:3] for r in sorted(found.collect(), key=lambda r: r.rank)] == [(1, 3), (2, None), (3, None)]


def test_bounds_exclude_documents(texts):
    """Most documents are never scored, though none that belongs to the best is left out."""
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(50)) for _ in range(500)]
    held = [search.counts_of(t) for t in texts]
    query = held[3]
    weights = {t: math.floor(1000 * math.log(1002 / (2 * sum(t in c for c in held) + 1))) for t in query}
    scoring = search.Scoring(500, 25_000, weights)
    block = search.Block(1024)
    for i, counts in enumerate(held):
        block.add(i, counts, query.keys(), scoring.length_norm(counts.total()))
    best = search.Best(3)
    assert search.search_block(block, [query], scoring, [best]) < 250
    exact = sorted((sum(scoring.weights[t] * scoring.share(c[t], scoring.length_norm(c.total())) for t in query if t in c), -i) for i, c in enumerate(held))
    assert sorted((score, ident) for score, _, ident, _ in best.heap) == exact[-3:]
