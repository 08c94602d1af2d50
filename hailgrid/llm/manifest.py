"""A Merkle manifest of a dataset: one digest for each record, group and the whole.

Records of a group stand in the order of their keys.  Every two digests in a row become the digest
of the next level, until one is left for the group; the groups' digests go on likewise to the root.

A level is kept as one string of digests for each aligned block of records.  Parents are digests of
its fixed-width substrings, and the substrings beside a node are its siblings.  The last digests of
the blocks are the records of the next, much smaller round.  Nothing but a group's blocks ever meets
in one place, so a group may hold any share of all records.

Everything is DataFrame functions.  Rounds are written below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.session import work_dir

# Levels within a block, which has 2 ** LEVELS digests of WIDTH hexadecimal digits.
LEVELS = 8
WIDTH = 64


def record_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the values one after the other, each ``-`` if null, else its length in bytes, ``:`` and itself."""
    values = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def saved(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def placed(nodes: DataFrame, folder: str) -> DataFrame:
    """Add ``position``, the place of each row of ``group, key, digest`` within its group, from 0.

    Rows are sorted over the cluster by ranges, so neither a group nor its count needs a task of its own.
    """
    row = F.monotonically_increasing_id()
    ordered = saved(nodes.repartitionByRange("group", "key", "digest").sortWithinPartitions("group", "key", "digest")
                    .withColumn("row", row).withColumn("range", F.shiftright("row", 33)), folder)
    # One row for each range and group in it.
    ranges = ordered.groupBy("group", "range").agg(F.count("*").alias("n"), F.min("row").alias("first")).withColumn(
        "before", F.expr("sum(n) OVER (PARTITION BY group ORDER BY range) - n")) \
        .select(F.col("group").alias("g"), F.col("range").alias("r"), "first", "before")
    return ordered.join(ranges, F.col("group").eqNullSafe(F.col("g")) & (F.col("range") == F.col("r"))) \
        .withColumn("position", F.col("before") + F.col("row") - F.col("first")).drop("g", "r", "first", "before", "row", "range")


def parents(level: Column) -> Column:
    """The next level of a string of digests; a last one without partner becomes its own digest."""
    pairs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (2 * WIDTH)).cast("int"))
    return F.array_join(F.transform(pairs, lambda i: F.sha2(F.substr(level, i * (2 * WIDTH) + 1, F.lit(2 * WIDTH)).cast("binary"), 256)), "")


def siblings(levels: Column, place: Column) -> Column:
    """For each level below the block's top, the digests left and right of the node above ``place``."""
    def beside(level: Column, height: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(2), height)).cast("int")
        odd = node % 2 == 1
        return F.struct(F.when(odd, F.substr(level, (node - 1) * WIDTH + 1, F.lit(WIDTH))).otherwise("").alias("left"),
                        F.when(odd, "").otherwise(F.substr(level, (node + 1) * WIDTH + 1, F.lit(WIDTH))).alias("right"))
    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def blocks(nodes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Blocks of ``group, position, digest, total``: their ``levels``, and the columns ``keep`` of each node in ``members``.

    A block that is a whole group ends at its single digest, all others after LEVELS levels.
    """
    block = F.shiftright("position", LEVELS)
    packed = nodes.groupBy("group", "total", block.alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", "digest", *keep))).alias("members"))
    only = F.col("total") <= 2 ** LEVELS
    height = F.when(F.col("total") == 1, 0).when(only, F.length(F.bin(F.col("total") - 1))).otherwise(LEVELS)
    bottom = F.array(F.array_join(F.col("members.digest"), ""))
    levels = F.aggregate(F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), height), bottom,
                         lambda done, _: F.array_append(done, parents(F.element_at(done, -1))))
    members = F.transform("members", lambda m: F.struct(*[m[k].alias(k) for k in keep])) if keep else F.lit(None).cast("string")
    return packed.select("group", "block", "total", levels.alias("levels"), members.alias("members"))


def grow(nodes: DataFrame, folder: str, keep: Sequence[str] = ()) -> list[DataFrame]:
    """The rounds of blocks over ``group, position, digest``, the first with members, the last with one block a group."""
    totals = nodes.groupBy("group").agg(F.count("*").alias("total")).withColumnRenamed("group", "g")
    nodes = nodes.join(totals, F.col("group").eqNullSafe(F.col("g"))).drop("g")
    rounds = [saved(blocks(nodes, keep), f"{folder}/0")]
    while not (above := rounds[-1].where(F.col("total") > 2 ** LEVELS)).isEmpty():
        nodes = above.select("group", F.col("block").alias("position"), F.element_at("levels", -1).alias("digest"),
                             F.shiftright(F.col("total") + (2 ** LEVELS - 1), LEVELS).alias("total"))
        rounds.append(saved(blocks(nodes), f"{folder}/{len(rounds)}"))
    return rounds


def with_paths(rounds: list[DataFrame], tops: DataFrame, folder: str) -> DataFrame:
    """The first round's blocks with ``path``: the siblings from a block's last digest up to the root.

    ``tops`` has the ``path`` of each group's own digest.  From the last round down, a block hands its path
    to the blocks that it was built of.
    """
    tops = tops.select(F.col("group").alias("g"), *[c for c in tops.columns if c != "group"])
    for number in range(len(rounds) - 1, -1, -1):
        # Groups that ended in this round take the path of the group, all others that of the block above.
        ended = rounds[number].where(F.col("total") <= 2 ** LEVELS).join(tops, F.col("group").eqNullSafe(F.col("g"))).drop("g")
        if number < len(rounds) - 1:
            ended = ended.unionByName(rounds[number].where(F.col("total") > 2 ** LEVELS).join(
                below, F.col("group").eqNullSafe(F.col("g")) & (F.col("block") == F.col("b"))).drop("g", "b"))
        if number == 0:
            return ended
        width = F.length(F.col("levels")[0]) / WIDTH
        places = F.sequence(F.lit(0), width.cast("int") - 1)
        below = saved(ended.select("group", "block", "levels", "path", *[c for c in tops.columns if c not in ("g", "path")],
                                   F.explode(places).alias("place"))
                      .select(F.col("group").alias("g"), (F.col("block") * 2 ** LEVELS + F.col("place")).alias("b"),
                              F.concat(siblings(F.col("levels"), F.col("place")), "path").alias("path"),
                              *[c for c in tops.columns if c not in ("g", "path")]), f"{folder}/down-{number}")


def check_copy(records: DataFrame, copy: DataFrame, key: str, group: str, columns: Sequence[str]) -> DataFrame:
    """The manifest of ``records``, and whether each record of ``copy`` still leads to its root.

    Result, one row for each row of ``records``: ``key``, its digest ``leaf``, the ``subroot`` of its group, the
    ``root``, ``proof_sha256`` (the digest of all siblings up to the root), ``folded_root`` (the root that the copy's
    record gives with these siblings) and ``verified``.

    Groups are ordered by their values and records by key, nulls first, then by digest.  A record that the copy
    lacks has no ``folded_root`` and isn't verified.  Where the copy has several records of one key and group,
    the one with the smallest digest counts.  Other columns are ignored.  No records give no rows.
    """
    folder = work_dir(records.sparkSession, "manifest")
    named = [F.col(f"`{group}`").alias("group"), F.col(f"`{key}`").alias("key"), record_digest(columns).alias("digest")]
    leaves = saved(records.select(*named), f"{folder}/leaves")
    copied = copy.select(*named).groupBy("group", "key").agg(F.min("digest").alias("copied")) \
        .select(F.col("group").alias("g"), F.col("key").alias("k"), "copied")
    nodes = placed(leaves, f"{folder}/ordered").join(
        copied, F.col("key").eqNullSafe(F.col("k")) & F.col("group").eqNullSafe(F.col("g")), "left").drop("g", "k")
    rounds = grow(nodes, f"{folder}/up", ("key", "copied"))

    last = [r.where(F.col("total") <= 2 ** LEVELS).select("group", F.element_at("levels", -1).alias("digest")) for r in rounds]
    subroots = last[0]
    for more in last[1:]:
        subroots = subroots.unionByName(more)
    # The groups are the records of one more tree, whose only group is the whole.
    whole = placed(subroots.select(F.lit(0).alias("group"), F.col("group").alias("key"), "digest"), f"{folder}/groups")
    tops = grow(whole, f"{folder}/top", ("key",))
    root = tops[-1].select(F.lit(0).alias("group"), F.element_at("levels", -1).alias("root"), F.expr(
        "CAST(array() AS ARRAY<STRUCT<left: STRING, right: STRING>>)").alias("path"))
    place = F.col("place")
    top = with_paths(tops, root, f"{folder}/top").select("root", "levels", "path", F.posexplode("members").alias("place", "m")).select(
        F.col("m.key").alias("group"), "root", F.substr(F.col("levels")[0], place * WIDTH + 1, F.lit(WIDTH)).alias("subroot"),
        F.concat(siblings(F.col("levels"), place), "path").alias("path"))
    paths = with_paths(rounds, saved(top, f"{folder}/paths"), f"{folder}/up")

    proved = paths.select("levels", "path", "root", "subroot", F.posexplode("members").alias("place", "m")).select(
        F.col("m.key").alias(key), F.substr(F.col("levels")[0], place * WIDTH + 1, F.lit(WIDTH)).alias("leaf"), "subroot", "root",
        F.col("m.copied").alias("copied"), F.concat(siblings(F.col("levels"), place), "path").alias("proof"))
    folded = F.aggregate("proof", F.col("copied"), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
    joined = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return proved.select(F.col(f"`{key}`"), "leaf", "subroot", "root", F.sha2(joined, 256).alias("proof_sha256"), folded.alias("folded_root")) \
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
