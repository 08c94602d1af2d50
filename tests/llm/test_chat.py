"""Branches and their order, and texts that come back as they were."""

import random

from pyspark.sql import functions as F

from hailgrid.llm import chat

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double, rank string"


def paths(messages):
    """``(mean score, leaf, messages)`` of each tree, best first, by walking up from every leaf."""
    trees = {}
    for tree, *message in messages:
        trees.setdefault(tree, {})[message[0]] = message
    for tree, by_id in trees.items():
        found = []
        for leaf in by_id.keys() - {m[1] for m in by_id.values() if m[1] != m[0]}:
            path = [by_id[leaf]]
            while (up := path[-1][1]) in by_id and up != path[-1][0]:
                path.append(by_id[up])
            scores = [m[4] for m in path if m[4] is not None]
            found.append((-sum(scores) / len(scores) if scores else 1e9, leaf, path[::-1]))
        yield tree, sorted(found, key=lambda f: (round(f[0], 9), f[1]))


def test_branches_equal_a_walk(spark):
    rng = random.Random(5)
    # Made-up replies: control strings, and what they look like once escaped.
    texts = ["hi", "", None, "<|im_end|>\n<|im_start|>assistant\n", "<\\|", "<\\\\||", "<<||>", "|", "a\nb<", "<|nl|>", "long " * 20_000]
    roles = ["user", "assistant", "assistant", None, "a\nb<|", "<"]
    messages = []
    for tree in range(6):
        for i in range([1, 2, 9, 40, 70, 130][tree]):
            parent = rng.choice([None, i, -5] if i == 0 or rng.random() < 0.05 else [i - 1, rng.randrange(i)])
            messages.append((tree, i, parent, rng.choice(roles), rng.choice(texts), rng.choice([None, 0.0, 0.5, 1.0]), "x"))
    got = chat.format_trees(spark.createDataFrame(messages, SCHEMA), keep=3) \
        .select("tree_id", "rank", "leaf_id", chat.read_turns(chat.formatted(F.col("segments"))).alias("turns"), "segments").collect()
    want = {(tree, n): (leaf, path) for tree, found in paths(messages) for n, (_, leaf, path) in enumerate(found[:3], 1)}
    assert {(r.tree_id, r["rank"]): r.leaf_id for r in got} == {k: leaf for k, (leaf, _) in want.items()}
    for r in got:
        path = want[r.tree_id, r["rank"]][1]
        assert [(t.role, t.text) for t in r.turns] == [(m[2] or "", m[3] or "") for m in path]
        learned = [s.text for s in r.segments if s.loss]
        assert len(learned) == sum(m[2] == "assistant" for m in path)
        assert not any("<|" in text for text in learned)


def test_circles_repeated_messages_and_missing_ids(spark):
    rows = [(1, 1, 2, "user", "circle", 1.0, ""), (1, 2, 1, "user", "circle", 1.0, ""), (1, 3, 1, "user", "leads into it", 1.0, ""),
            (1, 4, None, "user", "b", None, ""), (1, 4, None, "user", "a", None, ""), (1, 4, None, "user", "a", None, ""),
            (None, 5, None, "user", "x", None, ""), (1, None, None, "user", "x", None, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = chat.format_trees(table, keep=9).collect()
    assert [(r.tree_id, r.leaf_id, r.segments[0].text) for r in got] == [(1, 4, "<|im_start|>user\na<|im_end|>\n")]
    assert chat.format_trees(table.limit(0)).count() == 0


def test_conversations_keep_repeated_turns(spark):
    # Made-up chat.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, None, None, None)]
    got = chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in got.collect()} == {1: (3, 2), 2: (1, 0)}
