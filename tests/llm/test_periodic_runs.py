"""Runs against a search of all periods and places, on made-up texts."""

import random
import re

import numpy as np

from tidewater.llm import periodic_runs
from tidewater.llm import words as W


def runs_of(words, min_words=6, repeats=4):
    """Every run by definition: for each period, the longest stretches that keep it, unless a shorter period does."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            n = end - start
            if n >= max(min_words, repeats * q):
                unit = words[start:start + q]
                if not any(q % d == 0 and unit == unit[:d] * (q // d) for d in range(1, q)):
                    found.append((start, n, q))
            start = end - q + 1
    return sorted(found)


def texts():
    draw = random.Random(4)
    out = ["", " \n", "a a a a a a", "a b " * 4, "a a a a a", "x " + "a b c " * 5 + "a y", "é é " * 9, "A a " * 6 + "a a a a a a a"]
    for _ in range(300):
        words = [draw.choice("ab") for _ in range(draw.randrange(60))]
        for _ in range(draw.randrange(4)):
            at, q = draw.randrange(len(words) + 1), draw.randrange(1, 9)
            words[at:at] = words[at:at + q] * draw.randrange(2, 9)
        out.append(draw.choice([" ", "\n", "\t  "]).join(words))
    return out


def test_runs_and_collapsed_texts_equal_a_full_search(spark):
    rows = list(enumerate(texts())) + [(None, None), (7, "a " * 9), (7, "a " * 9)]
    docs = spark.createDataFrame(rows, "runs long, text string").repartition(3)  # a column named like a result
    for min_words, repeats in ((6, 4), (2, 2), (9, 3)):
        found = periodic_runs.collapse_runs(docs, ["runs", "text"], min_words=min_words, repeats=repeats).collect()
        assert len(found) == len(rows)
        for r in found:
            words = (r.row.text or "").split(" ") if " " in (r.row.text or "") else (r.row.text or "").split()
            words = [w for w in words if w]
            expected = runs_of(words, min_words, repeats)
            assert [tuple(x) for x in r.runs] == expected
            dropped = {i for s, n, q in expected for i in range(s + q, s + n)}
            assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.collapse_runs(docs.limit(0), ["runs"]).count() == 0


def test_a_very_long_repetition_is_one_run():
    unit = [f"w{i}" for i in range(1000)]
    for words, run in ((["same"] * 200_000, (0, 200_000, 1)), (["start"] + unit * 150, (1, 150_000, 1000))):
        data = np.frombuffer(" ".join(words).encode(), np.uint8)
        assert periodic_runs.find_runs(*W.word_hashes(data, np.array([0, len(data)]))) == {0: [run]}
