"""Periodic runs against a search through all periods, on made-up texts of few words."""

import random

import numpy as np
import pytest

from eventide.llm import periods


def all_runs(words):
    """(start, end, period) from the stretches in which words q apart are equal."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((a, b, q) for (a, b), q in found.items())


def texts(rng, many):
    for _ in range(many):
        words = []
        while len(words) < rng.choice([0, 3, 8, 30, 90]):
            part = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
            words += part * rng.choice([1, 1, 2, 3, 4, 5, 9])
        yield words


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_a_search_through_all_periods(seed):
    rng = random.Random(seed)
    said = list(texts(rng, 80)) + [["a"] * n for n in range(12)] + [list("ab") * 500, ["a"] * 1000 + ["b"] + ["a"] * 999]
    ends = np.cumsum([0, *map(len, said)])
    codes = np.array([ord(w) for words in said for w in words], np.int64)
    found = list(zip(*(x.tolist() for x in periods.find_runs(codes, ends))))
    expected = [(a + int(n), b + int(n), q) for n, words in zip(ends, said) for a, b, q in all_runs(words)]
    assert found == sorted(expected, key=lambda x: (x[0], x[2]))


def test_runs_collapse_to_one_period(spark):
    rows = [(1, "say it  say it\nsay it say it now"), (1, "x x x x x"), (None, "x x x x x x"), (4, None), (5, ""), (6, " \n "),
            (7, "a b c d"), (8, "a " * 5000 + "b " * 7)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, runs string")
    found = {r.text: ([tuple(x) for x in r.runs], r.collapsed) for r in periods.collapse_runs(df).collect()}
    assert found == {rows[0][1]: ([(0, 8, 2)], "say it now"), rows[1][1]: ([], "x x x x x"), rows[2][1]: ([(0, 6, 1)], "x"),
                     None: ([], ""), "": ([], ""), " \n ": ([], ""), "a b c d": ([], "a b c d"),
                     rows[7][1]: ([(0, 5000, 1), (5000, 7, 1)], "a b")}
    assert periods.collapse_runs(df.limit(0)).count() == 0
