"""Each quality rule at its limit, and the parts of the toxicity model, against plain Python."""

import re
from collections import Counter

import numpy as np
import pytest

from holdmark.llm import quality, toxicity

PROSE = [f"word{i}" for i in range(100)]


def lines(unique):
    """Lines of twelve different words each, with the same one-word line after the first four."""
    rows = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(unique)]
    return "\n".join(row + "\nagain" * (i < 4) for i, row in enumerate(rows))


def shouted(n):
    """A hundred words of five letters, n of them in upper case."""
    spelled = ["".join(chr(97 + i // 10 ** k % 10) for k in range(5)) for i in range(100)]
    return " ".join(word.upper() if i < n else word for i, word in enumerate(spelled))


def with_the(n):
    """A hundred words, n of them the same, never side by side."""
    others = iter(PROSE)
    return " ".join("thee" if i % 3 == 0 and i // 3 < n else next(others) for i in range(100))


#: Made-up texts just inside and just beyond the limit of the rule that they are named after.
LIMITS = {
    "too_few_words": (" ".join(PROSE[:50]), " ".join(PROSE[:49])),
    "repeated_windows": (" ".join(PROSE + PROSE[:33]), " ".join(PROSE[:60] * 2)),
    "symbols": (" ".join([w + "#" for w in PROSE[:10]] + PROSE[10:]), " ".join([w + "|" for w in PROSE[:11]] + PROSE[11:])),
    "word_length": (" ".join(chr(0x4E00 + i) * 2 for i in range(60)), " ".join(chr(0x4E00 + i) for i in range(60))),
    "repeated_lines": (lines(6), lines(5)),
    "one_word": (with_the(30), with_the(31)),
    "shouting": (shouted(50), shouted(51)),
}


def broken_rules(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {k + s for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for s in range(3)}
    own = [line for line in text.split("\n") if line.strip()]
    again = len(own) - len(set(own))
    upper, letters = len(re.findall("[A-Z]", text)), len(re.findall("[A-Za-z]", text))
    found = {
        "too_few_words": len(words) < 50,
        "repeated_windows": len(inside) > len(words) / 2,
        "symbols": len(re.findall("[#*$%&|<>]", text)) > len(words) / 10,
        "word_length": not 2 <= sum(map(len, words)) / len(words) <= 15,
        "repeated_lines": again > 2 and again / len(own) > 0.3,
        "one_word": Counter(words).most_common(1)[0][1] / len(words) > 0.3,
        "shouting": upper > letters / 2,
    }
    return {name for name, broken in found.items() if broken}


def test_each_quality_rule_at_its_limit(spark):
    texts = [text for pair in LIMITS.values() for text in pair]
    for name, (inside, beyond) in LIMITS.items():
        assert broken_rules(inside) == set() and broken_rules(beyond) == {name}
    for text in texts:
        assert {rule.name for rule in quality.RULES if rule.rejects(quality.Text(text))} == broken_rules(text)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in quality.judge(docs).collect() if r.kept} == set(range(0, len(texts), 2))


def test_the_cut_has_the_best_f1():
    rng = np.random.default_rng(4)
    for _ in range(50):
        found = np.append(rng.integers(1, 20, 40) / 20, 0.0)
        label, stands_for = np.append(rng.random(40) < found[:-1], False).astype(float), rng.integers(1, 4, 41).astype(float)
        label[0] = 1

        def f1(cut):
            said = found >= cut
            return 2 * (said * label * stands_for).sum() / ((said * stands_for).sum() + (label * stands_for).sum())

        assert f1(toxicity.best_cut(found, label, stands_for)) == pytest.approx(max(map(f1, found)))


def test_fitting_finds_the_least_loss():
    """As low as long, plain gradient descent over the same rows as a dense matrix."""
    rng = np.random.default_rng(5)
    dense = (rng.random((200, 6)) < 0.4).astype(float)
    label = (rng.random(200) < toxicity.probability(dense @ np.array([2.0, -2, 1, 0, 0, -1]))).astype(float)
    use = (np.arange(200) % 3 != 0).astype(float)
    whole = np.column_stack([dense, np.ones(200)])

    def loss(weights):
        p = toxicity.probability(whole @ weights)
        return -(use * np.log(np.where(label == 1, p, 1 - p))).sum() / use.sum() + toxicity.PENALTY / 2 * weights @ weights

    plain = np.zeros(7)
    for _ in range(20_000):
        plain -= 0.5 * (whole.T @ (use * (toxicity.probability(whole @ plain) - label)) / use.sum() + toxicity.PENALTY * plain)
    rows = toxicity.Rows([np.flatnonzero(row) for row in dense])
    assert loss(toxicity.fit(rows, np.ones((200, 1)), label, use, 6)) == pytest.approx(loss(plain), abs=1e-4)


def test_later_labels_hear_of_earlier_ones():
    """Made-up rows: the second label follows the first, which no single word gives away as well."""
    rng = np.random.default_rng(6)
    found = [{b"w%d" % i for i in rng.integers(0, 40, 12)} for _ in range(900)]
    first = np.array([sum(b"w%d" % i in words for i in range(6)) >= 2 for words in found], float)
    model = toxicity.fit_chain(found, np.column_stack([first, first]), np.ones(900))
    assert model[" 0"][0] == 0 < model[" 0"][1]
