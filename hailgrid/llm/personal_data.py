"""Finding and replacing personal data: identifiers, and the terms that give them away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their
form.  A name or a nickname has no form, but the corpus shows which terms betray an
identifier: those that stand near it in different places and hardly anywhere else.
The information that a term gives about an identifier (their pointwise mutual
information) is set against the identifier's own information; a term that discloses
more than a given share of it is treated like the identifier, wherever it stands.

Everything is DataFrame functions.  Texts are read for identifiers, to count words and
to find the disclosing ones; only texts that hold such a word are joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.llm.columns import free_name, own_columns
from hailgrid.session import work_dir

# Groups that repeat never give back what they took, which keeps long runs linear, and a run that failed from its
# start is not tried again from its middle.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
TERM = r"\p{L}{3,}+"
NEAR = 60
DISCLOSURE = 0.9
LEAST_PLACES = 2
# Finds gathered at a time, and characters in a piece of a text.
BLOCK = 1024
PAGE = 2048


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often and deep inside lambdas it stands."""
    return F.transform(F.array(value), use)[0]


def folded(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step`` finds for each of ``items`` (an ``array<kind>``) as it moves ``at`` through a text from 0.

    ``step`` takes ``at`` and an item and gives the new ``at`` and an array of finds.  Appending copies an array, so finds are
    gathered block by block; otherwise time would grow with the square of their number.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / BLOCK).cast("int")),
                         lambda n: F.slice(items, n * BLOCK + 1, F.lit(BLOCK)))

    def add(state: Column, item: Column) -> Column:
        at, found = step(state["at"], item)
        return F.struct(at.alias("at"), F.concat(state["found"], found).alias("found"))

    def add_block(state: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(state["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("found")), add)
        return bound(inner, lambda r: F.struct(r["at"].alias("at"), F.array_append(state["found"], r["found"]).alias("found")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("found"))
    return F.aggregate(blocks, start, add_block, lambda s: F.struct(s["at"].alias("at"), F.flatten(s["found"]).alias("found")))


def located(text: Column, pattern: str | Column) -> Column:
    """Every match as ``start, end, value``, in characters."""
    pattern = F.lit(pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)

    def add(at: Column, pair: Column) -> tuple[Column, Column]:
        begin = at + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        return end, F.array(F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value")))

    pairs = bound(matches, lambda m: F.zip_with(F.slice(gaps, 1, F.size(m)), m, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))))
    return bound(pairs, lambda p: folded(p, "struct<start:int,end:int,value:string>", add)["found"])


def pages_of(text: Column) -> Column:
    """A text in pieces of PAGE characters, for :func:`cut`."""
    last = F.floor(F.greatest(F.length(text) - 1, F.lit(0)) / PAGE).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda n: F.substr(text, n * PAGE + 1, F.lit(PAGE)))


def cut(pages: Column, begin: Column, end: Column) -> Column:
    """Characters ``begin`` to ``end`` (exclusive) of a text in pages, without reading it from its start."""
    first = F.floor(begin / PAGE).cast("int")
    # Most cuts touch one piece or two; a slice would look at all of them.
    two = F.concat(F.coalesce(F.get(pages, first), F.lit("")), F.coalesce(F.get(pages, first + 1), F.lit("")))
    more = F.array_join(F.slice(pages, first + 1, F.floor(end / PAGE).cast("int") - first + 1), "")
    held = F.when(end < (first + 2) * PAGE, two).otherwise(more)
    return F.substr(held, begin - first * PAGE + 1, end - begin)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits of a number, every second one from the right doubled, add up to a multiple of ten."""
    def share(place: Column) -> Column:
        digit = F.substr(number, F.length(number) - place, F.lit(1)).cast("int")
        return F.when(place % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), lambda total, place: total + share(place)) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda value: F.when(F.length(digits(value)).between(14, 19), passes_luhn(digits(value))).otherwise(False),
    "phone": lambda value: F.length(digits(value)).between(10, 15),
}
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}


def identifiers(text: Column) -> Column:
    """The identifiers of a text by start and then kind: ``start, kind (its number in KINDS), end, value``."""
    def of_kind(number: int, kind: str) -> Column:
        good = F.filter(located(text, PATTERNS[kind]), lambda m: VALID[kind](m["value"]))
        found = F.transform(good, lambda m: F.struct(m["start"], F.lit(number).alias("kind"), m["end"], m["value"]))
        return F.when(text.contains(NEEDS[kind]), found).otherwise(F.array().cast(SPANS))

    return F.array_sort(F.concat(*[of_kind(k, kind) for k, kind in enumerate(PATTERNS)]))


def words_of(text: str) -> Column:
    """The different words of a text column, in lower case."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))


def revealing_terms(found: DataFrame, texts: DataFrame, disclosure: float, least_places: int) -> DataFrame:
    """``term``: the terms near identifiers that give them away.

    ``found`` has ``copy, near`` of all texts, ``texts`` has ``copy, text``; copies of one text share ``copy``.
    Everything is counted over different texts, so copies neither hide a term nor betray one.  A term must
    also stand near the identifier in ``least_places`` different places, because copies may differ elsewhere.
    """
    near = found.where(F.size("near") > 0).dropDuplicates(["copy"]).select("copy", F.explode("near").alias("n")) \
        .select("copy", "n.entity", "n.place", "n.terms")
    total = found.select("copy").distinct().count()
    places = near.groupBy("entity").agg(F.count_distinct("copy").alias("n_entity"))
    both = near.select("copy", "entity", "place", F.explode("terms").alias("term")).groupBy("entity", "term") \
        .agg(F.count_distinct("copy").alias("n_both"), F.count_distinct("place").alias("n_places")).where(F.col("n_places") >= least_places)
    words = texts.dropDuplicates(["copy"]).select(F.explode(words_of("text")).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    own = F.log2(F.lit(float(max(total, 1))) / F.col("n_entity"))
    given = own + F.log2(F.col("n_both") / F.greatest("n_term", "n_both"))
    return both.join(places, "entity").join(words, "term").where((own > 0) & (given >= disclosure * own)).select("term").distinct()


def places_of(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """``key, terms`` (``start, kind, end, value``): where ``terms`` stand as whole words in ``texts`` (``key, text``)."""
    held = texts.select("key", F.explode(words_of("text")).alias("term")).join(terms, "term") \
        .groupBy("key").agg(F.array_sort(F.collect_set("term")).alias("held"))
    # Terms consist of letters, so they are patterns as they are.
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("held", "|"), F.lit(r")(?!\p{L})"))
    spans = F.transform(located(F.col("text"), pattern), lambda t: F.struct(
        t["start"], F.lit(KINDS.index("term")).alias("kind"), t["end"], F.lower(t["value"]).alias("value")))
    return texts.join(held, "key").dropDuplicates(["key"]).select("key", spans.alias("terms"))


def find_personal_data(documents: DataFrame, disclosure: float = DISCLOSURE, least_places: int = LEAST_PLACES) -> DataFrame:
    """``key, doc_id, spans, terms`` of every row: identifiers, and terms that disclose one (null if none).

    The key is a hash of id and text, so repeated rows share it.  A null text is an empty one.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumns({"key": F.xxhash64("doc_id", "text"), "copy": F.xxhash64("text")})
    text = F.col("text")

    def around(pages: Column, span: Column) -> Column:
        before = cut(pages, F.greatest(span["start"] - NEAR, F.lit(0)), span["start"])
        after = cut(pages, span["end"], span["end"] + NEAR)
        terms = F.concat(*[F.regexp_extract_all(part, F.lit(TERM), F.lit(0)) for part in (before, after)])
        return F.struct(F.concat_ws(":", span["kind"].cast("string"), F.lower(span["value"])).alias("entity"),
                        F.xxhash64(F.lower(before), F.lower(after)).alias("place"),
                        F.array_distinct(F.transform(terms, F.lower)).alias("terms"))

    folder = work_dir(documents.sparkSession, "personal-data")
    texts.select("doc_id", "key", "copy", "text", identifiers(text).alias("spans")) \
        .select("doc_id", "key", "copy", "spans", bound(pages_of(text), lambda pages: F.transform(
            "spans", lambda span: around(pages, span))).alias("near")).write.parquet(f"{folder}/found")
    found = documents.sparkSession.read.parquet(f"{folder}/found")
    # Written, the terms have a known size, and a small table of them meets the texts without a shuffle of all words.
    revealing_terms(found, texts.select("copy", "text"), disclosure, least_places).write.parquet(f"{folder}/terms")
    telling = documents.sparkSession.read.parquet(f"{folder}/terms")
    terms = places_of(telling, texts.select("key", "text"))
    # Terms are letters, and of the identifiers only addresses hold letters.
    lettered = F.filter("spans", lambda s: s["kind"] == KINDS.index("email"))
    own = bound(lettered, lambda spans: F.filter("terms", lambda t: ~F.exists(spans, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))))
    return found.drop("near", "copy").join(terms, "key", "left").withColumn("terms", own)


def replace_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with each identifier and each disclosing term replaced by its kind, such as ``<email>``.

    Rows and other columns stay as they are; a null text stays null.  Where finds overlap, the first is replaced.
    """
    key, spans = free_name(documents, "key"), free_name(documents, "spans")
    found = find_personal_data(documents).select(F.col("key").alias(key), F.array_sort(
        F.concat("spans", F.coalesce("terms", F.array().cast(SPANS)))).alias(spans))
    found = found.where(F.size(spans) > 0).dropDuplicates([key])
    text, names = F.col("text"), F.array(*[F.lit(f"<{kind}>") for kind in KINDS])

    def clean(pages: Column) -> Column:
        def put(at: Column, span: Column) -> tuple[Column, Column]:
            free = span["start"] >= at
            parts = F.array(F.concat(cut(pages, at, span["start"]), names[span["kind"]]))
            return F.when(free, span["end"]).otherwise(at), F.when(free, parts).otherwise(F.array().cast("array<string>"))
        return bound(folded(F.col(spans), "string", put), lambda s: F.concat(F.array_join(s["found"], ""), cut(pages, s["at"], F.length(text))))

    keyed = documents.withColumn(key, F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    return keyed.join(found, key, "left") \
        .withColumn("text", F.when(F.col(spans).isNull(), text).otherwise(bound(pages_of(text), clean))).select(*own_columns(documents))


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's identifiers: how many of each kind, a digest of their places, and all spans with disclosing terms."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")

    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)]
    terms = F.coalesce("terms", F.array().cast(SPANS))
    return found.select("doc_id", *counts, F.sha2(described(F.col("spans")), 256).alias("base_sha256"),
                        described(F.array_sort(F.concat("spans", terms))).alias("spans"))
