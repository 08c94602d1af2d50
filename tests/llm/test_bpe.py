"""The encoder and decoder agree with the tokenizers library on every text."""

import os
import random

import pytest
from tokenizers import Tokenizer

from hailgrid.llm import bpe

# Made-up texts with what is rare in prose: odd white space, broken words, marks, long runs.
ODD_TEXTS = [
    None, "", " ", "\n\n \t x", "a" * 5000, "0" * 999, " " * 777 + "end", "don't we'll I'M",
    "<|endoftext|>", "a<|endoftext|><|endoftext|> b<|endoftext", "\x1c\x1d\x85​᠎  x",
    "日本語のテキスト 한국어 العربية", "é \U0001f468‍\U0001f469‍\U0001f467", "½²³٣४", "\x00\x01",
    "supercalifragilisticexpialidocious antidisestablishmentarianism", "ñññññ éèê ççç ßßß", "=" * 300 + "-" * 301,
]


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def random_texts(n):
    rng = random.Random(7)
    letters = "aabcdeehilnorstu  'ABTé\n.0ñ"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 120))) for _ in range(n)]


def test_ids_equal_the_library(definition, library):
    encode = bpe.Encoder(definition)
    for text in [t or "" for t in ODD_TEXTS] + random_texts(3000):
        got = list(memoryview(encode(text)).cast("i")) if text else []
        assert got == library.encode(text, add_special_tokens=False).ids, text[:80]


def test_columns_round_trip(spark, definition, library):
    rows = [(i, t, "kept") for i, t in enumerate(ODD_TEXTS + ODD_TEXTS[-3:])]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    coded = bpe.detokenize(bpe.tokenize(df, definition), definition).orderBy("doc_id").collect()
    for (_, text, _), row in zip(rows, coded, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_ids_that_are_no_text(spark, definition, library):
    broken = [[128, 200, 64], [], None]
    df = spark.createDataFrame([(b,) for b in broken], "token_ids array<int>")
    got = [r.decoded_text for r in bpe.detokenize(df, definition).collect()]
    assert got == [library.decode(b or [], skip_special_tokens=False) for b in broken]


def test_empty_table(spark, definition):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.detokenize(bpe.tokenize(df, definition), definition).count() == 0
