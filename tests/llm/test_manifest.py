"""Digests, proofs and folded roots against a plain tree in Python."""

import hashlib

import pytest

from hailgrid.llm import manifest

COLUMNS = ["id", "part", "text"]
SCHEMA = "id long, part string, text string, levels string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest(record):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in record[:3]))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def proof(levels, place):
    for level in levels[:-1]:
        beside = place ^ 1
        yield beside < place, level[beside] if beside < len(level) else ""
        place //= 2


def plain(records, copy):
    """``(leaf, subroot, root, proof, folded root, verified)`` by record."""
    groups = sorted({r[1] for r in records}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in records if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, digest(r))) for g in groups}
    trees = {g: tree([digest(r) for r in members[g]]) for g in groups}
    top = tree([trees[g][-1][0] for g in groups])
    for n, g in enumerate(groups):
        for i, r in enumerate(members[g]):
            path = [*proof(trees[g], i), *proof(top, n)]
            node = min((digest(c) for c in copy if c[:2] == r[:2]), default=None)
            for left, other in path if node else ():
                node = sha(other + node if left else node + other)
            yield r[0], digest(r), trees[g][-1][0], top[-1][0], sha("".join(s for _, s in path)), node, node == top[-1][0]


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 1, "": 2, "a": 17, "é": 5, "b": 4, "z": 3}
    records = [(7 * i - 20, part, ["x", "é\n", None, "", "long " * 9_000][i % 5], "other") for part, n in sizes.items() for i in range(n)]
    copy = [(i, part, f"{text}!" if i % 3 == 0 else text, None) for i, part, text, _ in records if i != 1]
    got = manifest.check_copy(spark.createDataFrame(records, SCHEMA), spark.createDataFrame(copy, SCHEMA), "id", "part", COLUMNS)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain(records, copy), key=str)


def test_repeated_single_and_no_records(spark):
    records = [(1, "a", "x", None), (1, "a", "x", None), (None, "a", "y", None)]
    table = spark.createDataFrame(records, SCHEMA)
    rows = manifest.check_copy(table, table, "id", "part", COLUMNS).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(plain(records, records), key=str)
    one = manifest.check_copy(table.limit(1), table, "id", "part", COLUMNS).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.verified
    assert manifest.check_copy(table.limit(0), table, "id", "part", COLUMNS).count() == 0
