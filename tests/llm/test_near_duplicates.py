"""Classes against all pairs of small tables."""

import os
import random

import pytest

from hailgrid.llm import near_duplicates as n


def groups(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """The smallest id of each row's class."""
    sets = [(i, groups(t)) for i, t in rows]
    above = list(range(len(sets)))

    def top(x):
        while above[x] != x:
            x = above[x]
        return x

    for x, (_, a) in enumerate(sets):
        for y in range(x):
            b = sets[y][1]
            if a and b and len(a & b) >= 0.8 * len(a | b):
                above[top(x)] = top(y)
    least = {}
    for x, (i, _) in enumerate(sets):
        least[top(x)] = min(i, least.get(top(x), i))
    return sorted((i, least[top(x)]) for x, (i, _) in enumerate(sets))


def classes(spark, rows):
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, class int").repartition(5)
    found = n.near_duplicates(df).collect()
    return sorted((r.doc_id, r.class_id) for r in found), {r.doc_id: r for r in found}


def test_chains_of_edits(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(30):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(40, 200))]
        for _ in range(rng.randrange(1, 12)):
            rows.append((len(rows), " ".join(words)))
            for _ in range(rng.randrange(0, 4)):
                words[rng.randrange(len(words))] = "edited"
    rng.shuffle(rows)
    assert classes(spark, rows)[0] == brute_force(rows)


def edited_copies(count):
    """Copies of one page with a few words changed, about half of them just similar enough."""
    rng = random.Random(7)
    page = [f"w{k}" for k in range(300)]
    rows = []
    for i in range(count):
        words = list(page)
        for k in range(rng.randrange(3, 9)):
            words[rng.randrange(300)] = f"edit{i}-{k}"
        rows.append((i, " ".join(words)))
    return rows


def test_many_copies_in_one_band(spark):
    rows = edited_copies(700)
    got, _ = classes(spark, rows)
    assert got == brute_force(rows)


def test_every_similar_text_is_counted(spark):
    rows = edited_copies(300)
    sets = [groups(t) for _, t in rows]
    similar = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    _, found = classes(spark, [*rows, (300, rows[0][1])])
    assert [found[i].n_links for i in range(301)] == [*similar, similar[0]]


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "  "), (4, "one two"), (5, "One  two"), (6, "one two three"), (7, "a b c d e f " * 9000), (7, "a b c d e f " * 9000), (8, "a b c d e f " * 30)]
    got, rest = classes(spark, rows)
    assert got == brute_force(rows) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, 6), (7, 7), (7, 7), (8, 7)]
    assert (rest[4].n_class, rest[4].n_links, rest[7].n_class) == (2, 0, 3)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in n.keep_one(df).collect()) == [1, 2, 3, 4, 6, 7]
    assert n.near_duplicates(df.limit(0)).count() == n.keep_one(df.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_documents(spark, data_root, name):
    path = os.path.join(data_root, name)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((r.doc_id, r.class_id) for r in n.document_classes(spark, path).collect()) == brute_force(rows)
