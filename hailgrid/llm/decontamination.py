"""Finding benchmark items inside documents, small edits included.

A random walk over the text turns edit distance into Hamming distance: at each
step it notes the character under its pointer and then moves on or stays, as a
random table says for that step and character.  Two texts that differ by few edits
soon walk in step again.  Some of the noted characters, drawn at random, form a
hash; several draws from several walks make a match likely wherever the texts
are close.  At least 95% of the passages of 100 characters with the full tenth of them
edited are found, nearly all longer ones, and every exact copy.

Walks start at every word of the items and at every second word of the
documents.  A shared hash places the whole item in the document, and an exact
edit distance decides.  The items go to every task, in several searches if
they are too large for one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.llm.columns import own_columns

# Items of so many bytes are searched for at once.
MOST_ITEM_BYTES = 64 << 20
SLICE_BYTES = 1 << 20
PIECE = 4
# Lower case for ASCII letters; every kind of ASCII white space becomes a space.
FOLD = bytes(32 if b in b"\t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


@dataclass(frozen=True)
class Walks:
    """How many walks, how long they are, how many hashes each gives and how many characters a hash takes."""

    walks: int = 2
    steps: int = 36
    draws: int = 3
    characters: int = 14
    stride: int = 2
    seed: int = 5

    def tables(self) -> Iterator[tuple[np.ndarray, list[list[tuple[int, np.ndarray]]]]]:
        """For each walk: its moves by step and character, and what each drawn step adds to a hash by character."""
        rng = np.random.default_rng(self.seed)
        for _ in range(self.walks):
            moves = rng.integers(0, 2, (self.steps, 256), np.int64)
            drawn: list[list[tuple[int, np.ndarray]]] = [[] for _ in range(self.steps)]
            for k in range(self.draws):
                for step in rng.choice(self.steps, self.characters, replace=False).tolist():
                    drawn[step].append((k, rng.integers(0, 2**64, 256, np.uint64)))
            yield moves, drawn

    def hashes(self, text: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """The hashes of the walks from each start; ``text`` has spare bytes behind the last start."""
        for moves, drawn in self.tables():
            at = starts.astype(np.int64)
            found = np.zeros((self.draws, len(starts)), np.uint64)
            for move, draws in zip(moves, drawn, strict=True):
                seen = text.take(at)
                for k, values in draws:
                    found[k] ^= values.take(seen)
                at += move.take(seen)
            yield from found


def word_starts(text: np.ndarray) -> np.ndarray:
    """Where a word starts in folded text."""
    gap = text == 32
    return np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))


def edit_distance_within(item: bytes, text: bytes, most: int) -> tuple[int, int, int] | None:
    """``distance, start, end`` of the part of ``text`` that is closest to ``item``, if at most ``most`` edits away."""
    if (at := text.find(item)) >= 0:
        return 0, at, at + len(item)

    def ends(pattern: bytes, within: bytes, anchored: bool) -> tuple[int, int]:
        # Each text character updates a whole column of the distance table, kept as two bit masks.
        masks: dict[int, int] = {}
        for i, c in enumerate(pattern):
            masks[c] = masks.get(c, 0) | 1 << i
        full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
        up, down, score, best = full, 0, len(pattern), (len(pattern), 0)
        for i, c in enumerate(within):
            equal = masks.get(c, 0)
            diagonal = (((equal & up) + up) ^ up) | equal | down
            right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
            score += bool(right_up & top) - bool(right_down & top)
            right_up, right_down = (right_up << 1 | anchored) & full, right_down << 1 & full
            up, down = right_down | (full & ~(diagonal | right_up)), right_up & diagonal
            best = min(best, (score, i + 1))
        return best

    distance, end = ends(item, text, False)
    if distance > most:
        return None
    _, back = ends(item[::-1], text[:end][::-1], True)
    return distance, end - back, end


class ItemIndex:
    """The hashes of all items, and the exact comparison that follows a match."""

    def __init__(self, items: list[tuple[int, str]], walks: Walks, edit_share: float):
        self.walks, self.edit_share = walks, edit_share
        self.ids = [i for i, _ in items]
        self.texts = [b" ".join(t.encode().translate(FOLD).split()) for _, t in items]
        joined = np.frombuffer(b" ".join(self.texts) + bytes(walks.steps + 1), np.uint8)
        first = np.cumsum([0] + [len(t) + 1 for t in self.texts[:-1]])
        starts = word_starts(joined[:-walks.steps - 1])
        owner = np.searchsorted(first, starts, "right") - 1
        ends = first[owner] + np.array([len(t) for t in self.texts])[owner] if len(starts) else starts
        # A walk that would leave the item says nothing about it, except from the start of a short one.
        kept = (ends - starts >= walks.steps * 3 // 4) | (starts == first[owner])
        starts, owner = starts[kept], owner[kept]
        # Short items have few starts to be met at, so documents are then searched from every word.
        self.stride = 1 if min(map(len, self.texts)) < 2 * walks.steps else walks.stride
        self.pieces = [[t[i:i + PIECE] for i in range(len(t) - PIECE + 1)] for t in self.texts]
        self.tables = []
        for keys in walks.hashes(joined, starts):
            order = np.argsort(keys, kind="stable")
            self.tables.append((keys[order], owner[order], (starts - first[owner])[order]))

    def matches(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """``start, item, offset in the item`` wherever a hash is shared."""
        found = [np.empty((0, 3), np.int64)]
        for (keys, owner, offset), own in zip(self.tables, self.walks.hashes(text, starts), strict=True):
            low = np.searchsorted(keys, own, "left")
            rows = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == own)
            sizes = np.searchsorted(keys, own[rows], "right") - low[rows]
            entry = np.repeat(low[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            found.append(np.stack([starts[np.repeat(rows, sizes)], owner[entry], offset[entry]], 1))
        return np.unique(np.concatenate(found), axis=0)

    def search(self, text: bytes, matches: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``item_id, distance, start, end`` in bytes of ``text``; each passage once, by its closest place."""
        found: list[tuple[int, int, int, int]] = []
        searched: dict[int, list[tuple[int, int]]] = {}
        for start, item, offset in matches.tolist():
            pattern = self.texts[item]
            most = int(len(pattern) * self.edit_share)
            low, high = max(0, start - offset - most), start - offset + len(pattern) + 2 * most + 1
            if any(a <= start - offset <= b for a, b in searched.get(item, ())):
                continue
            searched.setdefault(item, []).append((start - offset - most // 2, start - offset + most // 2))
            # An edit changes as many short pieces as a piece has characters, so a text within reach has all others.
            near, pieces = text[low:high], self.pieces[item]
            if sum(piece in near for piece in pieces) < len(pieces) - most * PIECE:
                continue
            hit = edit_distance_within(pattern, near, most)
            if hit:
                found.append((self.ids[item], hit[0], low + hit[1], low + hit[2]))
        best: list[tuple[int, int, int, int]] = []
        for hit in sorted(found, key=lambda f: f[1:]):
            if not any(hit[0] == b[0] and hit[2] < b[3] and b[2] < hit[3] for b in best):
                best.append(hit)
        return best


def find_items(documents: DataFrame, items: DataFrame, edit_share: float = 0.1, walks: Walks | None = None,
               id_column: str = "doc_id") -> DataFrame:
    """Where ``items`` (``item_id, text``) stand in ``documents``: ``doc_id, item_id, distance, start, length``.

    A passage counts when at most ``edit_share`` of the item's bytes are inserted, left out or changed;
    letter case in ASCII and the kind of white space do not count.  ``start`` and ``length`` are in
    characters of the text, with runs of white space as they stand there; an item that occurs more than
    once has a row for each place.  Null and empty texts hold nothing, and items without words are left out.
    """
    known = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // MOST_ITEM_BYTES) or 1
    return reduce(DataFrame.unionByName, [
        search_for(documents, known.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == n), edit_share, walks or Walks(), id_column)
        for n in range(parts)])


def search_for(documents: DataFrame, items: DataFrame, edit_share: float, plan: Walks, id_column: str) -> DataFrame:
    """:func:`find_items` for as many items as every task can hold."""
    rows = sorted((r.item_id, r.text) for r in items.collect() if r.text.encode().translate(FOLD).split())
    shared = documents.sparkSession.sparkContext.broadcast(rows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value, plan, edit_share) if shared.value else None
        for batch in batches:
            found: list[tuple] = []
            texts = [(i, t.encode()) for i, t in zip(*(c.to_pylist() for c in batch.columns), strict=True) if t]
            at = 0
            while index and at < len(texts):
                part, size = [], 0
                while at < len(texts) and (not part or size < SLICE_BYTES):
                    part.append(texts[at])
                    size += len(texts[at][1]) + 1
                    at += 1
                found.extend(search_slice(index, part))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                  ["doc_id", "item_id", "distance", "start", "length"])

    def search_slice(index: ItemIndex, part: list[tuple[int, bytes]]) -> Iterator[tuple]:
        folded = [b" ".join(text.translate(FOLD).split()) for _, text in part]
        joined = np.frombuffer(b" ".join(folded) + bytes(plan.steps + 1), np.uint8)
        first = np.cumsum([0] + [len(text) + 1 for text in folded])
        matches = index.matches(joined, word_starts(joined[:-plan.steps - 1])[::index.stride])
        owner = np.searchsorted(first, matches[:, 0], "right") - 1
        for d in np.unique(owner).tolist():
            doc_id, text = part[d]
            letters = np.flatnonzero(np.frombuffer(text.translate(FOLD), np.uint8) != 32)
            for item, distance, low, high in index.search(folded[d], matches[owner == d] - [first[d], 0, 0]):
                passage = folded[d][low:high]
                before = low - folded[d].count(b" ", 0, low)
                inside = len(passage) - passage.count(b" ")
                a, b = letters[before], letters[before + inside - 1] + 1
                yield doc_id, item, distance, len(text[:a].decode(errors="ignore")), len(text[a:b].decode(errors="ignore"))

    return documents.where(F.col("text").isNotNull()).select(F.col(id_column).cast("long"), "text") \
        .mapInArrow(search, "doc_id long, item_id long, distance long, start long, length long") \
        .withColumnRenamed("doc_id", id_column)


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of a document that is a benchmark item, give or take a tenth of its characters."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item; a document without an id stays."""
    held = find_items(documents, items).select("doc_id").distinct()
    return documents.join(held, "doc_id", "left_anti").select(*own_columns(documents))
