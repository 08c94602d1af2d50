"""All orders of the filters against a plain replay, document by document."""

import itertools
import random
import re

from hailgrid.llm import filter_audit


def replay(docs, labels):
    """The table of :func:`audit_filters`, by applying every order to every document."""
    first = {}
    for i, _, text in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    rows, total = {}, {}
    for i, part, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {letter for letter, fails in [
            ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)), ("D", re.search(r"[#$%&*|]", text)),
            ("E", i > first[text])] if fails}
        for order in itertools.permutations("ABCDE"):
            gone = False
            for step, letter in enumerate(order, 1):
                row = rows.setdefault((part or "", "".join(order), step), [0] * 6)
                here = not gone and letter in failed
                row[2] += gone and letter in failed
                gone = gone or here
                row[0] += not gone
                row[1] += here
                row[3] += failed == {letter}
                row[4] += here and i in good
                row[5] += here and i in toxic
                total[part or "", letter] = total.get((part or "", letter), 0) + here
    return {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_orders_equal_a_replay(spark):
    rng = random.Random(3)
    words = ["one", "Two", "TEN", "été", "a|b", " x", "100%"] + [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, weights=[w] * 7 + [1] * 300, k=k)) for w in (0, 1, 60) for k in (3, 199, 200, 260)]
    texts += [None, "", " \t\x0b", "\x1cA", "w " * 30_000]
    docs = [(i, rng.choice(["x", "y", "", None]), rng.choice(texts)) for i in range(120)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)]
    table = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, source string, text string, part string")
    got = filter_audit.audit_filters(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    want = replay(docs, labels)
    assert len(got) == len(want) == 600 * 3
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "s", "a"), (1, "s", "a"), (None, "s", "b"), (2, "s", "b")], "doc_id long, source string, text string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    row = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (2, 2, 1, 1)
    assert filter_audit.audit_filters(docs.limit(0), labels.limit(0)).count() == 0
