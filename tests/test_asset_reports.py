"""Reports on assets beyond the corrected one, on made-up rows and against each other."""

import datetime as dt
import os
import random
import re

import pytest

from holdmark import type_quotes
from holdmark.operators.quantiles import exact_quantiles
from holdmark.operators.registrations import double_registrations
from holdmark.sources import tables

DAY = dt.date(2022, 12, 12)


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = os.path.join(data_root, "odd")
    return tables.read_holders(spark, folder), tables.read_holdings(spark, folder), tables.read_quotes(spark, folder)


def test_double_registrations(frames):
    # Made-up people: two registered twice, and typing slips of each sort.
    rows = [(1, "Ana", "Silva"), (2, " ana ", "SILVA"), (2, "Ana", "Silva"), (3, "Ana", "Sliva"), (4, "Anna", "Silva"), (5, "An", "Silv")]
    rows += [(6, "Zoë", "Żak"), (7, "Zoe", "Żak"), (8, "Bo", "Li"), (8, "Bo", "Lin"), (9, "", "Silva"), (10, None, "Silva"), (11, "ob", "li"), (12, "x", "y"), (13, "z", "y")]
    got = {tuple(r) for r in double_registrations(frames.holders(rows)).collect()}
    assert got == {
        ("ana", "silva", "ana", "silva", 2, 2),
        ("ana", "silva", "ana", "sliva", 2, 1),
        ("ana", "silva", "anna", "silva", 2, 1),
        ("zoe", "żak", "zoë", "żak", 1, 1),
        ("bo", "li", "ob", "li", 1, 1),
        ("x", "y", "z", "y", 1, 1),
    }
    assert double_registrations(frames.holders([])).isEmpty()


def test_exact_quantiles(spark):
    rng = random.Random(3)
    values = {g: [float(rng.choice([rng.randint(0, 9), rng.randint(0, 10**6)])) for _ in range(n)] for g, n in (("a", 1), ("b", 7), ("c", 4000))}
    rows = spark.createDataFrame([(g, v) for g, own in values.items() for v in [*own, None]], "g string, v double")
    expected = {(g, q, sorted(own)[-(-q * len(own) // 4) - 1]) for g, own in values.items() for q in (1, 2, 3)}
    assert {tuple(r) for r in exact_quantiles(rows, "g", "v", (1, 2, 3)).collect()} == expected
