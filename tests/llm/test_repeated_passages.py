"""Removed words against a count of all windows."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from hailgrid.llm import repeated_passages as r


def brute_force(rows, window):
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[k:k + window]) for _, w in texts for k in range(len(w) - window + 1))
    for i, words in texts:
        gone = set()
        for k in range(len(words) - window + 1):
            if seen[tuple(words[k:k + window])] > 1:
                gone.update(range(k, k + window))
        yield i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


def check(spark, rows, window, schema="doc_id long, text string"):
    got = r.remove_repeats(spark.createDataFrame(rows, schema).repartition(7), window)
    got = sorted(((x.doc_id, x.n_words, x.n_removed, x.text) for x in got.collect()), key=str)
    assert got == sorted(brute_force(rows, window), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_texts_made_of_shared_pieces(spark, seed):
    rng = random.Random(seed)
    pieces = [[f"w{rng.randrange(40)}" for _ in range(rng.randrange(5, 90))] for _ in range(25)]
    rows = []
    for i in range(150):
        words = [w for _ in range(rng.randrange(0, 5)) for w in rng.choice(pieces)[rng.randrange(0, 9):]]
        if words and i % 3 == 0:
            words[rng.randrange(len(words))] = "edited"
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    check(spark, rows, 12)


def test_odd_rows(spark):
    long = " ".join(f"x{i}" for i in range(60))
    rows = [(1, None), (2, ""), (3, "same " * 5000), (4, long), (4, long), (None, long + " end"), (5, "same\x0bsame\x1csame"), (6, "y " * 34)]
    check(spark, rows, 35)
    assert r.remove_repeats(spark.createDataFrame([], "doc_id long, text string, n_words string")).count() == 0


def test_documents(spark, data_root):
    for name in ("sf0.001", "odd"):
        path = os.path.join(data_root, name)
        rows = [tuple(x) for x in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
        check(spark, rows, 35)


def test_words_that_equal_letter_sums_do_not_match():
    """Two words in which the letters a and b change places as they do in a Thue-Morse sequence."""
    bits = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    other = bits.translate(str.maketrans("ab", "ba"))
    first, last = np.array([0]), np.array([2])
    assert r.Words(f"x {bits} y").runs(first, last) != r.Words(f"x {other} y").runs(first, last)
    assert r.Words(f"x {bits} y").runs(first, last) == r.Words(f"z x {bits} y").runs(first + 1, last + 1)
