"""Own and inherited licences of small made-up trees, and the best statement of each text against a plain search."""

import math
import random
import re
from collections import Counter

import pytest

from hailgrid.llm import licences

FILLER = "the river and the stone are under a green light of paper"


def test_tree(spark):
    tree = {
        "LICENSE": "GNU General Public License\nversion 3", "a/x.txt": FILLER, "b/LICENSE.txt": f"{FILLER}\nReleased under the MIT License.\n{FILLER}",
        "b/c/d/y.txt": f"{FILLER}\n{FILLER}", "b/c/z.txt": "# licensed under the Apache License, version 2.0\ncode", "b/bb.txt": None,
        "bc/u.txt": "", "b/c/NOTICE": "nothing here", "b/k.txt": "Licensed under CC BY-NC 4.0.\r\nx",
    }
    rows = [(p, t, "own") for p, t in tree.items()] + [(f"f/{i}.txt", f"{FILLER} {i}", "own") for i in range(60)] + [(None, "MIT License", ""), ("a/x.txt", FILLER, "")]
    df = spark.createDataFrame(rows, "path string, text string, licence string")
    found = licences.scan_licences(df).collect()
    assert len(found) == len(rows)
    got = {r.path: (r.licence, r.licence_directory) for r in found}
    assert got["a/x.txt"] == got["bc/u.txt"] == got["f/3.txt"] == ("GPL-3.0", "")
    assert got["b/LICENSE.txt"] == ("MIT", None) and got["b/c/z.txt"] == ("Apache-2.0", None) and got["b/k.txt"] == ("CC-BY-NC-4.0", None)
    assert got["b/c/d/y.txt"] == got["b/bb.txt"] == got["b/c/NOTICE"] == ("MIT", "b")
    assert got[None] == (None, None)
    assert licences.scan_licences(df.limit(0)).count() == 0


def test_every_statement_is_found(spark):
    rows = [(f"{i}.txt", f"{FILLER}\n{text}") for i, (_, text) in enumerate(licences.STATEMENTS)] + [(f"f{i}.txt", FILLER) for i in range(200)]
    got = {r.path: r.own_licence for r in licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [got[f"{i}.txt"] for i in range(len(licences.STATEMENTS))] == [name for name, _ in licences.STATEMENTS]
    assert not any(got[f"f{i}.txt"] for i in range(200))


def test_words_around_a_statement_and_frequent_licences(spark):
    wrapped = "Copyright 2020 Jane. Released under\n * the MIT License. See LICENSE."
    rows = [(f"{i}.txt", wrapped if i % 3 == 0 else f"{FILLER} {i}") for i in range(300)]
    got = {r.path: r.own_licence for r in licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert all(got[path] == ("MIT" if text == wrapped else None) for path, text in rows)


def split(text):
    return re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", text.lower())


def best_statement(text, weight, similarity):
    """The cosine of every statement with every run of as many words."""
    words, found = split(text), []
    for licence, statement in licences.STATEMENTS:
        wanted = Counter(split(statement))
        for first in range(max(1, len(words) - wanted.total() + 1)):
            run = Counter(words[first:first + wanted.total()])
            lengths = [math.sqrt(sum((n * weight(w)) ** 2 for w, n in c.items())) for c in (wanted, run)]
            cosine = sum(n * run[w] * weight(w) ** 2 for w, n in wanted.items()) / math.prod(lengths) if run else 0
            found.append((round(cosine, 9), -first, licence))
    best = max(found)
    return (best[2], best[0]) if best[0] >= similarity else (None, None)


@pytest.mark.parametrize("similarity", [0.6, 0.75])
def test_equals_a_plain_search(spark, similarity):
    rng = random.Random(4)
    texts = []
    for i in range(150):
        words = rng.choices(FILLER.split() + ["license", "mit", "version"], k=rng.choice([0, 3, 40, 200]))
        for _ in range(rng.randrange(3)):
            statement = split(rng.choice(licences.STATEMENTS)[1])
            for _ in range(rng.randrange(4)):
                statement[rng.randrange(len(statement))] = rng.choice([*FILLER.split(), "license", "gnu"])
            at = rng.randrange(len(words) + 1)
            words[at:at] = statement
        texts.append(" ".join(words))
    held = Counter(w for t in texts for w in set(split(t)))
    known = {w for _, s in licences.STATEMENTS for w in split(s)}

    def weight(word):
        return 1 - math.log(max(held[word] / len(texts) if word in known else 0, licences.RAREST))

    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, text string")
    got = {r.path: (r.own_licence, r.similarity) for r in licences.scan_licences(rows, similarity).collect()}
    for i, text in enumerate(texts):
        licence, value = best_statement(text, weight, similarity)
        assert got[str(i)][0] == licence and got[str(i)][1] == (value and pytest.approx(value, abs=2e-9)), text
