"""Training conversations from trees of replies.

A tree has one path from its first message to each message without replies.  Self-joins on message
ids find all of them: every join doubles the distance that a path has climbed, so a thread of a
thousand replies takes ten.  The best-scored paths of each tree are then joined with their texts and
formatted as one conversation each.

A message is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.
Inside roles and texts a backslash parts ``<`` from ``|``, so that they hold no control string, and
:func:`read_turns` takes it out again.

Everything is DataFrame functions.  Paths are written below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.session import work_dir

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|nl|>"
KEY = ["tree_id", "message_id"]


def escape(text: Column) -> Column:
    """``<|`` becomes ``<\\|``; what looks like that already gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def saved(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def reply_paths(links: DataFrame, folder: str) -> DataFrame:
    """``tree_id, leaf_id, message_id, height, score``: each message on the path up from each leaf, which has height 0.

    ``links`` has one row for each ``tree_id, message_id`` with ``parent_id, score``.
    """
    above = links.select("tree_id", F.col("message_id").alias("parent_id"), F.col("score").alias("up_score"))
    ups = saved(links.where("parent_id != message_id").drop("score").join(above, ["tree_id", "parent_id"])
                .select(*KEY, F.col("parent_id").alias("up"), "up_score"), f"{folder}/up-0")
    leaves = links.join(ups.select("tree_id", F.col("up").alias("message_id")), KEY, "left_anti")
    parts = [saved(leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("height"), "score"),
                   f"{folder}/paths-0")]
    longest = links.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < longest and not ups.isEmpty():
        number = len(parts)
        climbed = reduce(DataFrame.unionByName, parts).join(ups, KEY).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("height") + step).alias("height"), F.col("up_score").alias("score"))
        parts.append(saved(climbed, f"{folder}/paths-{number}"))
        further = ups.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("up_score").alias("next_score"))
        ups = saved(ups.join(further, ["tree_id", "up"]).select(*KEY, F.col("next").alias("up"), F.col("next_score").alias("up_score")),
                    f"{folder}/up-{number}")
        step *= 2
    # Whoever can still climb after as many steps as the largest tree has messages goes round in a circle.
    circling = ups.select("tree_id", F.col("message_id").alias("leaf_id"))
    return reduce(DataFrame.unionByName, parts).join(circling, ["tree_id", "leaf_id"], "left_anti")


def segments(role: Column, text: Column) -> Column:
    """The pieces of a formatted message, each with whether a model learns to write it."""
    def piece(value: Column, loss: bool) -> Column:
        return F.struct(value.alias("text"), F.lit(loss).alias("loss"))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    return F.when(role == "assistant", F.array(piece(head, False), piece(escape(text), True), piece(F.lit(END), False))) \
        .otherwise(F.array(piece(F.concat(head, escape(text), F.lit(END)), False)))


def format_trees(messages: DataFrame, keep: int = 1) -> DataFrame:
    """``tree_id, leaf_id, rank, score, segments`` of the ``keep`` best paths of each tree of ``messages``.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``; other columns are ignored.  The
    score of a path is the mean of its messages' scores, null if none has any; ties go to the smaller
    ``leaf_id``.  ``segments`` are the pieces of the conversation in order, ``text`` and ``loss``: the mask covers
    the texts of the assistant and nothing else.  Joined (:func:`formatted`) they are the conversation.

    A message whose parent is null, missing or itself is a first one.  Null roles and texts count as empty.
    Messages without ``tree_id`` or ``message_id`` are left out, and so are those whose parents form a circle.
    Of messages that share both ids the smallest parent, role and text counts.
    """
    folder = work_dir(messages.sparkSession, "threads")
    columns = [*KEY, "parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "score"]
    first = Window.partitionBy(*KEY).orderBy("parent_id", "role", "text", "score")
    messages = messages.dropna(subset=KEY).select(*columns).withColumn("copy", F.row_number().over(first)).where("copy = 1")
    paths = reply_paths(saved(messages.select(*KEY, "parent_id", "score"), f"{folder}/links"), folder)
    best = Window.partitionBy("tree_id").orderBy(F.desc_nulls_last("score"), "leaf_id")
    chosen = paths.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
    lines = paths.drop("score").join(chosen, ["tree_id", "leaf_id"]).join(messages.select(*KEY, segments(F.col("role"), F.col("text")).alias("pieces")), KEY)
    ordered = F.array_sort(F.collect_list(F.struct(F.negate("height").alias("depth"), "pieces")))
    return lines.groupBy("tree_id", "leaf_id", "rank", "score").agg(F.flatten(ordered["pieces"]).alias("segments"))


def formatted(pieces: Column) -> Column:
    """The conversation as one string."""
    return F.array_join(pieces["text"], "")


def read_turns(conversation: Column) -> Column:
    """The messages of a formatted conversation, an array of ``role`` and ``text``."""
    turns = F.split(conversation, r"<\|im_start\|>")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        text = F.substr(piece, F.length(head) + 2, F.length(piece) - F.length(head) - 1 - len(END))
        return F.struct(unescape(F.replace(head, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))
    return F.transform(F.slice(turns, 2, F.size(turns)), turn)


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id, turn, role, text``) as trees without branches, in order of turn, role and text."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return conversations.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text") \
        .withColumn("parent_id", F.col("message_id") - 1).withColumn("score", F.lit(None).cast("double"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (``conv_id, turn, role, text``) and digest what is read back from the result.

    One row for each ``conv_id``: ``n_turns``, ``turns_sha256`` (role and text of each turn, a line break after both),
    ``loss_chars`` and ``loss_sha256`` (the texts under the loss mask) and ``formatted_chars``.  Repeated turns all count.
    """
    messages = saved(reply_chains(conversations), work_dir(conversations.sparkSession, "conversations"))
    read = format_trees(messages).select(
        F.col("tree_id").alias("conv_id"), formatted(F.col("segments")).alias("conversation"),
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])).alias("learned"))
    read = read.select("conv_id", "conversation", read_turns(F.col("conversation")).alias("turns"), F.array_join("learned", "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("conversation").cast("long").alias("formatted_chars"))
