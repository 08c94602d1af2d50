"""Byte-level BPE encoding and decoding of whole texts.

The encoder finds every token inside a piece of text with an Aho-Corasick
automaton, lays the longest ones end to end and checks each neighbouring pair
against a compatibility table: two tokens are compatible when merging their
joined text by rank gives the same two tokens again.  A sequence whose
neighbours are all compatible is the exact merge result, so an incompatible
choice only needs a step back to a shorter token.  A position that was given up
is never tried again, which keeps the work linear in the length of the piece.

The decoder keeps all token bytes in one array with a table of offsets.

Both are Arrow UDFs on a column, so Spark partitions the texts and nothing is
shuffled.
"""

from __future__ import annotations

import json
import math
import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same split for texts of Latin letters, ASCII digits and ASCII marks only, for which the standard library is faster.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
LATIN_PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[0-9]+| ?[^\s0-9{LATIN}]+|\s+(?!\S)|\s+"

# A worker forgets its encoded pieces when it holds this many; they are then encoded anew.
PIECES_KEPT = 600_000


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file, mapped back to the byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token bytes, merge ranks and special tokens of a tokenizer file's text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, alphabet = spec["model"], byte_alphabet()
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("the tokenizer file must hold a byte-level BPE model without a normalizer")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = model["vocab"] | special
        self.special = special
        self.size = max(ids.values()) + 1
        self.token_bytes = [b""] * self.size
        for text, i in ids.items():
            self.token_bytes[i] = text.encode() if text in special else bytes(alphabet[c] for c in text)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(merges)}
        self.parts = {}
        for a, b in merges:
            self.parts.setdefault(ids[a + b], (ids[a], ids[b]))


class PieceEncoder(dict):
    """Maps a piece of text to its token ids as 32-bit integers, encoding it when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.rank, self.parts = vocabulary.rank, vocabulary.parts
        self.pairs: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.matcher = ahocorasick.Automaton()
        whole = {}
        for token in sorted(set(range(vocabulary.size)) - set(vocabulary.special.values()),
                            key=lambda t: self.rank.get(self.parts.get(t), -1)):
            left, right = self.parts.get(token, (None, None))
            whole[token] = left is None or (whole[left] and whole[right]
                                            and self._compatible(left, right, self.rank[left, right]))
            if whole[token] and (text := vocabulary.token_bytes[token]):
                self.matcher.add_word(text.decode("latin-1"), (len(text), token))
        self.matcher.make_automaton()

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one end of ``token`` while it is merged, each with the rank that ends it."""
        if (token, side) not in self.edges:
            found, until = [], math.inf
            at = token
            while True:
                found.append((at, until))
                if at not in self.parts:
                    break
                until = self.rank[self.parts[at]]
                at = self.parts[at][side]
            self.edges[token, side] = found
        return self.edges[token, side]

    def _compatible(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether no merge of a rank below ``before`` joins the two tokens' texts across their border.

        Equal ranks merge from the left, so the border pair loses to a merge
        inside the left token and wins over one inside the right token.
        """
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self.rank.get((a, b))
                if rank is not None and rank < before and rank < a_until and rank <= b_until:
                    return False
        return True

    def _fits(self, left: int, right: int) -> bool:
        pair = (left, right)
        if pair not in self.pairs:
            if len(self.pairs) >= PIECES_KEPT:
                self.pairs.clear()
            self.pairs[pair] = self._compatible(left, right)
        return self.pairs[pair]

    def encode(self, piece: str) -> list[int]:
        text = piece.encode().decode("latin-1")
        starts: list[list[tuple[int, int]]] = [[] for _ in text]
        for last, (size, token) in self.matcher.iter(text):
            starts[last + 1 - size].append((last + 1, token))
        pairs = self.pairs
        given_up = bytearray(len(text) + 1)
        tokens, trail, at = [], [], 0
        options = len(starts[0]) if text else 0
        while at < len(text):
            while options:
                options -= 1
                end, token = starts[at][options]
                if not given_up[end] and (not tokens or pairs.get((tokens[-1], token)) or self._fits(tokens[-1], token)):
                    tokens.append(token)
                    trail.append((at, options))
                    at = end
                    options = len(starts[at]) if at < len(text) else 0
                    break
            else:
                given_up[at] = 1
                tokens.pop()
                at, options = trail.pop()
        return tokens

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= PIECES_KEPT:
            self.clear()
        ids = array("i", self.encode(piece)).tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes whole texts: special tokens first, then pieces."""

    def __init__(self, definition: str):
        vocabulary = Vocabulary(definition)
        self.pieces = PieceEncoder(vocabulary)
        self.any_split, self.latin_split = regex.compile(PIECES).findall, re.compile(LATIN_PIECES).findall
        self.other = re.compile(rf"[^\t-\r -~{LATIN}]").search
        self.special = {t: np.array([i], np.int32).tobytes() for t, i in vocabulary.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split

    def split(self, text: str) -> list[str]:
        return self.any_split(text) if self.other(text) else self.latin_split(text)

    def __call__(self, text: str) -> bytes:
        ids = self.pieces.__getitem__
        if not any(s in text for s in self.special):
            return b"".join(map(ids, self.split(text)))
        return b"".join(self.special[part] if i % 2 else b"".join(map(ids, self.split(part)))
                        for i, part in enumerate(self.special_split(text)))


class Decoder:
    """Turns token ids into text through one byte array and a table of offsets."""

    def __init__(self, definition: str):
        token_bytes = Vocabulary(definition).token_bytes
        self.bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in token_bytes])])

    def __call__(self, ids: np.ndarray) -> str:
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ids) else 0) + np.repeat(starts - ends + sizes, sizes)
        return self.bytes[at].tobytes().decode(errors="replace")


@lru_cache(1)
def encoder(definition: str) -> Encoder:
    """The worker's encoder, built once and kept between batches and tasks."""
    return Encoder(definition)


@lru_cache(1)
def decoder(definition: str) -> Decoder:
    """The worker's decoder, built once and kept between batches and tasks."""
    return Decoder(definition)


def read_definition(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; the folder defaults to the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_text(text: Column | str, definition: str) -> Column:
    """Token ids (``array<int>``) of a text column; a null text has the ids of an empty one, which are none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        run = encoder(definition)
        parts = [run(t) if t else b"" for t in (x.as_py() for x in texts)]
        offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32)))

    return encode(text)


def decode_ids(ids: Column | str, definition: str) -> Column:
    """Text of a column of token ids; null or no ids give an empty text, bytes that are no UTF-8 give U+FFFD."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        run = decoder(definition)
        return pa.array([run(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in rows],
                        pa.string())

    return decode(ids)


def tokenize(df: DataFrame, definition: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of its ``text`` column; a column already named as ``ids`` is replaced."""
    return df.withColumn(ids, encode_text(text, definition))


def detokenize(df: DataFrame, definition: str, ids: str = "token_ids", text: str = "decoded_text") -> DataFrame:
    """``df`` with the text that its token ids stand for; a column already named as ``text`` is replaced."""
    return df.withColumn(text, decode_ids(ids, definition))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and of the decoded text."""
    definition = read_definition()
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    coded = detokenize(tokenize(documents, definition), definition)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))
