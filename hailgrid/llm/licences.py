"""Finding the licence of each file of a tree.

Licence statements are compared with every run of as many words in a file, across line
breaks, by the cosine of their TF-IDF vectors.  Words around a statement therefore change
nothing.  Weights follow the share of files that hold a word, so they do not depend on
the number of files, and the most frequent word still has one.  The best run above a
threshold gives a file its own licence.

A file without one inherits that of the nearest directory above it that has a licence
file.  Directories are joined with their ancestors by path; files only meet their own
directory's result.

Everything on Spark is DataFrame functions.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.session import work_dir

# Statements by which files and licence texts name their licence.
STATEMENTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
WORD = r"[a-z0-9]++(?:\.[0-9]++)*+"
SIMILARITY = 0.75
# A word held by a smaller share of the files, or by no statement, weighs as much as one with this share.
RAREST = 0.001
# Texts are cut into parts of so many words, which overlap by a statement's length.
PART = 64


def statement_vectors(counts: dict[str, int], files: int, similarity: float) -> tuple[list[dict], dict[str, float], float]:
    """Each statement's TF-IDF vector, the squared weight of every statement word and that of any other word.

    ``keys`` are a statement's rarest words: without any of them, a run of words cannot reach ``similarity``.
    """
    rarest = (1 - math.log(RAREST)) ** 2
    vectors, squares = [], {}
    for licence, text in STATEMENTS:
        words = Counter(re.findall(WORD, text.lower()))
        squares |= {w: (1 - math.log(max(counts.get(w, 0) / max(files, 1), RAREST))) ** 2 for w in words}
        parts = {w: n * n * squares[w] for w, n in words.items()}
        left = total = sum(parts.values())
        keys = []
        for word in sorted(parts, key=lambda w: (-squares[w], w)):
            if left < similarity ** 2 * total * (1 - 1e-9):
                break
            keys.append(word)
            left -= parts[word]
        vectors.append({"licence": licence, "length": words.total(), "norm": math.sqrt(total), "keys": keys, "parts": parts,
                        "products": {w: n * squares[w] for w, n in words.items()}})
    return vectors, squares, rarest


def own_licences(files: DataFrame, similarity: float) -> DataFrame:
    """``path, own_licence, similarity`` of the files (``path, text``) that state a licence."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    vocabulary = sorted({w for _, text in STATEMENTS for w in re.findall(WORD, text.lower())})
    # The empty word stands for the file itself.
    held = files.select(F.explode_outer(F.concat(F.array(F.lit("")), F.array_intersect(words, F.lit(vocabulary)))).alias("word"))
    counts = {r.word: r["count"] for r in held.groupBy("word").count().collect()}
    vectors, squares, rarest = statement_vectors(counts, counts.get("", 0), similarity)

    def table(values: dict[str, float]) -> Column:
        return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    keys = sorted({w for v in vectors for w in v["keys"]})
    longest = max(v["length"] for v in vectors)
    # Outer, as Spark would otherwise split each text a second time to look for empty lists.
    parts = files.select("path", words.alias("words")).select("path", F.explode_outer(F.filter(
        F.transform(F.sequence(F.lit(0), F.size("words"), F.lit(PART)), lambda at: F.struct(
            at.alias("at"), F.slice("words", at + 1, F.lit(PART + longest - 1)).alias("words"))),
        lambda part: F.exists(part["words"], lambda w: w.isin(keys)))).alias("part")).where("part IS NOT NULL").select("path", "part.*")

    statements = F.array(*[F.struct(
        F.lit(v["licence"]).alias("licence"), F.lit(v["length"]).alias("length"), F.lit(v["norm"]).alias("norm"),
        F.lit(list(v["parts"])).alias("terms"), table(v["parts"]).alias("parts"), table(v["products"]).alias("products")) for v in vectors])
    possible = parts.select("path", "at", "words", F.explode_outer(F.filter(statements, lambda s: total(F.transform(
        F.array_intersect(s["terms"], "words"), lambda w: s["parts"][w])) >= similarity ** 2 * s["norm"] ** 2 * (1 - 1e-9))).alias("s")).where("s IS NOT NULL")
    weighed = possible.select("path", "at", "words", "s.licence", "s.length", "s.norm",
                              F.transform("words", lambda w: F.coalesce(F.try_element_at("s.products", w), F.lit(0.0))).alias("products"),
                              F.transform("words", lambda w: F.coalesce(F.try_element_at(table(squares), w), F.lit(rarest))).alias("squares"))

    def cosine(first: Column, lengths: Column) -> Column:
        return total(F.slice("products", first, F.col("length"))) / F.col("norm") / F.sqrt(lengths)

    def run_squares(first: Column) -> Column:
        """The squared length of a run's vector: a word that stands there n times counts n times at each place."""
        run = F.slice("words", first, F.col("length"))
        return total(F.zip_with(run, F.slice("squares", first, F.col("length")),
                                lambda w, square: square * F.size(F.filter(run, lambda other: other == w))))

    # A text shorter than the statement is one run.
    last = F.least(F.size("words") - F.col("length") + 1, F.lit(PART))
    starts = F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).when(F.col("at") == 0, F.array(F.lit(1)))
    # Repeated words only lengthen a vector, so the shorter sum rules most runs out.
    near = F.filter(starts, lambda first: cosine(first, total(F.slice("squares", first, F.col("length")))) >= similarity * (1 - 1e-9))
    runs = weighed.select("path", "licence", "at", F.explode_outer(F.transform(near, lambda first: F.struct(
        first.alias("first"), F.round(cosine(first, run_squares(first)), 9).alias("similarity")))).alias("run")).where(F.col("run.similarity") >= similarity)
    best = F.max(F.struct("run.similarity", F.negate(F.col("at") + F.col("run.first")).alias("place"), "licence"))
    return runs.groupBy("path").agg(best.alias("b")).select("path", F.col("b.licence").alias("own_licence"), F.col("b.similarity").alias("similarity"))


def scan_licences(files: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``path, licence, own_licence, similarity, licence_directory`` of every row of ``files`` (``path, text``).

    ``licence`` is the file's own one, else that of the nearest directory above whose licence file states one;
    null if there is none.  If a directory has several, the alphabetically first counts.  Null texts and
    null paths have no licence; rows with the same path share what either states.  Of
    equally similar statements the first in the text counts.
    """
    folder = work_dir(files.sparkSession, "licences")
    own_licences(files.select("path", F.coalesce("text", F.lit("")).alias("text")).where("path IS NOT NULL"), similarity).write.parquet(f"{folder}/own")
    own = files.sparkSession.read.parquet(f"{folder}/own")
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    placed = files.select("path", directory.alias("directory"))
    granted = own.where(F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENCE_FILES)) \
        .groupBy(directory.alias("above")).agg(F.min("own_licence").alias("granted"))
    parts = F.split("directory", "/")
    above = placed.select("directory").distinct().where("directory IS NOT NULL").select("directory", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
    nearest = above.distinct().join(granted, "above").groupBy("directory") \
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "granted")).alias("g"))
    return placed.join(own, "path", "left").join(nearest, "directory", "left").select(
        "path", F.coalesce("own_licence", "g.granted").alias("licence"), "own_licence", "similarity",
        F.when(F.col("own_licence").isNull(), F.col("g.above")).alias("licence_directory"))
