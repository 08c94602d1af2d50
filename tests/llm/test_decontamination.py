"""Benchmark items are found with and without edits, and nothing else is."""

import random

import pytest

from hailgrid.llm import decontamination as d

WORDS = "the of and river stone window carry quiet seven Ärger niño under paper light drawn green after house".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "s", "ing"]) for _ in range(n))


def edited(rng, text, share):
    letters = list(text)
    for _ in range(int(len(text.encode()) * share * 0.45)):
        at = rng.randrange(len(letters))
        rng.choice([lambda: letters.insert(at, "x"), lambda: letters.pop(at), lambda: letters.__setitem__(at, "q")])()
    return "".join(letters)


def distance(a, b):
    """Plain edit distance of ``a`` and the closest part of ``b``."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a):
        last, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
    return min(row)


def test_edit_distance_equals_the_table():
    rng = random.Random(1)
    for _ in range(400):
        a = bytes(rng.choices(b"abc", k=rng.randrange(1, 12)))
        b = bytes(rng.choices(b"abc", k=rng.randrange(0, 20)))
        want, got = distance(a, b), d.edit_distance_within(a, b, len(a))
        assert got[0] == want
        assert distance(a, b[got[1]:got[2]]) == want


@pytest.mark.parametrize("share, least", [(0, 1), (0.05, 0.97), (0.1, 0.9)])
def test_planted_passages_are_found(spark, share, least):
    rng = random.Random(2)
    items = [(i, sentence(rng, rng.randrange(14, 60))) for i in range(60)]
    docs, planted = [], set()
    for i in range(300):
        text = sentence(rng, rng.randrange(0, 120))
        if i % 2:
            item, passage = rng.choice(items)
            text = f"{text}\n{edited(rng, passage, share).replace(' ', rng.choice([' ', '  ', chr(10)]), 3)} {sentence(rng, 30)}"
            planted.add((i, item))
        docs.append((i, text, "own"))
    found = d.find_items(spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
                         spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert not {g for g in got - planted if g[0] % 2 == 0}
    assert len(got & planted) >= least * len(planted)
    texts, known = {i: t for i, t, _ in docs}, dict(items)
    if not share:
        for r in found:
            assert texts[r.doc_id][r.start:r.start + r.length].split() == known[r.item_id].split()


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, "one short item of words"), (1, "one short item of words"), (2, None), (3, " \n"), (None, "x")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "ONE  short item\nof words"), (3, "one short item of words"), (None, "one"),
                                  (5, "word " * 200_000 + "one short item of words")], "doc_id long, text string")
    rows = d.find_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.start) for r in rows) == [(3, 1, 0), (3, 1, 0), (5, 1, 1_000_000)]
    assert sorted(r.doc_id or 0 for r in d.drop_contaminated(docs, items).collect()) == [0, 1, 2]
    assert d.find_items(docs, items.limit(0)).count() == d.find_items(docs.limit(0), items).count() == 0


def test_recall_with_every_tenth_character_edited(spark):
    """The shortest common items, each edited as far as still counts."""
    rng = random.Random(6)
    items = [(i, sentence(rng, 40)[:100].strip()) for i in range(400)]
    docs = []
    for i, text in items:
        letters = list(text)
        for at in sorted(rng.sample(range(len(letters)), len(text.encode()) // 10), reverse=True):
            rng.choice([lambda: letters.insert(at, "x"), lambda: letters.pop(at) if letters[at].isascii() else None, lambda: letters.insert(at, "q")])()
        docs.append((i, f"{sentence(rng, rng.randrange(20, 40))} {''.join(letters)} {sentence(rng, 30)}"))
    found = d.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert found.where("doc_id = item_id").select("doc_id").distinct().count() >= 0.95 * len(items)


def test_many_items_are_searched_in_parts(spark, monkeypatch):
    rng = random.Random(7)
    items = [(i, sentence(rng, 20)) for i in range(40)]
    docs = spark.createDataFrame([(i, f"{sentence(rng, 9)} {t} {items[i - 1][1]}") for i, t in items], "doc_id long, text string")
    known = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(d.find_items(docs, known).collect())
    monkeypatch.setattr(d, "MOST_ITEM_BYTES", 2000)
    assert sorted(d.find_items(docs, known).collect()) == want and len(want) >= 80
