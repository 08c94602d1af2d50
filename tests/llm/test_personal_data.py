"""Identifiers against the plain patterns, and terms that give an identifier away.

All addresses and numbers here are made up for the test.
"""

import os
import random
import re
import time

from hailgrid.llm import personal_data as p

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def good(kind, value):
        d = [int(c) for c in value if c in "0123456789"]
        if kind == "card":
            return 14 <= len(d) <= 19 and sum(x if k % 2 == 0 else x * 2 - 9 * (x > 4) for k, x in enumerate(d[::-1])) % 10 == 0
        return {"email": True, "ip": all(int(x) <= 255 for x in value.split(".")) if kind == "ip" else 0, "phone": 10 <= len(d) <= 15}[kind]
    found = [(m.start(), k, m.end(), kind) for k, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if good(kind, m.group())]
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found)]


def base(df):
    return [[f"{p.KINDS[s.kind]}:{s.start}:{s.end}" for s in r.spans] for r in df.orderBy("doc_id").collect()]


def test_random_and_odd_texts(spark):
    rng = random.Random(6)
    pieces = ["a@b.c", "+d@e.f", "1.2.3.4", ".5", "256", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "@", "+", "-",
              " ", "é", "\U0001f600", "9", "x.y", "0000000000000", "\n", ".", "37828224631000", "5"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 14))) for _ in range(1500)]
    texts += [None, "", "7" * 60_000, "a" * 60_000, "1 " * 40_000, "a." * 30_000 + "@", "+" + "1-" * 30_000, "me@x.org " * 300]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert base(p.find_personal_data(df)) == [plain_spans(t) for t in texts]


def test_documents(spark, data_root):
    for name in ("sf0.01", "odd"):
        df = spark.read.parquet(os.path.join(data_root, name, "documents.parquet"))
        assert base(p.find_personal_data(df)) == [plain_spans(r.text) for r in df.orderBy("doc_id").collect()]


def test_disclosing_terms_are_replaced(spark):
    filler = "green paper light quiet house river stone"
    rows = [(i, f"{filler} {i * 17} {filler}", "s") for i in range(40)]
    rows += [(50, f"ask Zebulon at zeb@mail.example {filler}", "s"), (51, f"the river clerk Zebulon, zeb@mail.example wrote {filler}", "s"),
             (52, None, None), (53, "", None), (54, "me@x.example, me@x.example", None), (54, "me@x.example, me@x.example", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    clean = {r.doc_id: r.text for r in p.replace_personal_data(df).collect()}
    assert clean[50] == f"ask <term> at <email> {filler}"
    assert clean[51] == f"the river clerk <term>, <email> wrote {filler}"
    assert clean[52] is None and clean[53] == "" and clean[54] == "<email>, <email>"
    assert all(clean[i] == rows[i][1] for i in range(40))
    assert p.replace_personal_data(df).columns == df.columns and p.replace_personal_data(df).count() == len(rows)
    assert p.replace_personal_data(df.limit(0)).count() == 0


def test_disclosing_terms_are_replaced_wherever_they_stand(spark):
    filler = "green paper light quiet house river stone " * 3
    rows = [(i, f"{filler}{i}") for i in range(5000)]
    rows += [(6000, f"ask Zebulon at zeb@mail.example {filler}zebulon"), (6001, f"the clerk Zebulon, zeb@mail.example {filler}"),
             (6002, f"{filler}ZEBULON, Zebulons"), (6003, f"\U0001f600 Zebulon {filler}")]
    clean = {r.doc_id: r.text for r in p.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[6000] == f"ask <term> at <email> {filler}<term>"
    assert clean[6002] == f"{filler}<term>, Zebulons" and clean[6003] == f"\U0001f600 <term> {filler}"
    assert all(clean[i] == text for i, text in rows[:5000])


def test_copies_do_not_hide_disclosing_terms(spark):
    rows = [(i, f"green paper light quiet house {i}") for i in range(3000)]
    rows += [(4000 + i, "ask Zebulon at zeb@mail.example") for i in range(300)] + [(5000, "the clerk Zebulon, zeb@mail.example wrote")]
    clean = {r.doc_id: r.text for r in p.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {clean[4000 + i] for i in range(300)} == {"ask <term> at <email>"}
    assert clean[5000] == "the clerk <term>, <email> wrote"


def test_many_numbers_in_one_text(spark):
    # A made-up table of figures with one address in the middle.
    numbers = " ".join(f"{i % 255}.1.2.3" for i in range(25_000))
    table = spark.createDataFrame([(1, numbers + " ann@x.org " + numbers)], "doc_id long, text string")
    began = time.monotonic()
    text = p.replace_personal_data(table).first().text
    assert text == " ".join(["<ip>"] * 25_000 + ["<email>"] + ["<ip>"] * 25_000)
    assert time.monotonic() - began < 120
