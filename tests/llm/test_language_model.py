"""The language model against a plain Gibbs sampler that seats one customer at a time."""

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from holdmark.llm import language_model

STRENGTH = language_model.STRENGTH


class Restaurant:
    """Customers of each dish, by table."""

    def __init__(self, parent, discount):
        self.parent, self.discount = parent, discount
        self.tables, self.n, self.t = defaultdict(list), 0, 0

    def probability(self, dish):
        own = sum(self.tables[dish]) - self.discount * len(self.tables[dish])
        return (own + (STRENGTH + self.discount * self.t) * self.parent.probability(dish)) / (self.n + STRENGTH)

    def add(self, dish, rng):
        tables = self.tables[dish]
        weights = [size - self.discount for size in tables]
        weights.append((STRENGTH + self.discount * self.t) * self.parent.probability(dish))
        at = rng.choices(range(len(weights)), weights)[0]
        if at == len(tables):
            tables.append(0)
            self.t += 1
            self.parent.add(dish, rng)
        tables[at] += 1
        self.n += 1

    def remove(self, dish, rng):
        tables = self.tables[dish]
        at = rng.choices(range(len(tables)), tables)[0]
        tables[at] -= 1
        self.n -= 1
        if not tables[at]:
            del tables[at]
            self.t -= 1
            self.parent.remove(dish, rng)


class Uniform:
    def __init__(self, dishes):
        self.dishes = dishes

    def probability(self, dish):
        return 1 / self.dishes

    def add(self, dish, rng):
        pass

    remove = add


def sampled(learned, asked, sweeps=400):
    """The average probability of each asked pair over the second half of the sweeps."""
    rng = random.Random(8)
    pairs = [pair for text in learned for pair in zip([None, *text.split()], [*text.split(), None])]
    times = Counter(Counter(pairs).values())
    discount = (times[1] + 0.5) / (times[1] + 2 * times[2] + 1)
    parent = Restaurant(Uniform(len({word for _, word in pairs}) + 1), discount)
    after = defaultdict(lambda: Restaurant(parent, discount))
    for before, word in pairs:
        after[before].add(word, rng)
    found = Counter()
    for sweep in range(sweeps):
        for before, word in pairs:
            after[before].remove(word, rng)
            after[before].add(word, rng)
        if sweep >= sweeps // 2:
            found.update({pair: after[pair[0]].probability(pair[1]) for pair in asked})
    return {pair: total / (sweeps - sweeps // 2) for pair, total in found.items()}


def test_scores_are_near_those_of_a_plain_sampler(spark):
    """Totals that stand still during a round cost a little: up to 0.06 for a token, a quarter of that on average."""
    rng = random.Random(6)
    stock = [f"w{i}" for i in range(25)]
    texts = []
    for _ in range(60):
        text = [rng.choice(stock)]
        while len(text) < 12:  # mostly the next word of the stock, at times a common or any one
            text.append(rng.choice([stock[(stock.index(text[-1]) + 1) % 25]] * 4 + ["w0", rng.choice(stock)]))
        texts.append(" ".join(text))
    texts += ["", "new words w1 w2", "w3"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score(docs, F.col("doc_id") < 45).collect()}
    asked = {pair for text in texts for pair in zip([None, *text.split()], [*text.split(), None])}
    p = sampled(texts[:45], asked)
    apart = []
    for i, text in enumerate(texts):
        tokens = text.split()
        expected = sum(math.log10(p[pair]) for pair in zip([None, *tokens], [*tokens, None]))
        apart.append(abs(got[i] - expected) / (len(tokens) + 1))
    assert max(apart) < 0.06 and sum(apart) / len(apart) < 0.015
