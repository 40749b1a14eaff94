"""Token ids and decoded text against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from quotelake.llm.bpe import WordEncoder, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def odd_texts() -> list[str]:
    """Texts made up to hold unusual characters next to plain words."""
    draw = random.Random(5)
    alphabet = (["the", "ing", "'s", "'LL", " ", "  ", "\n", "\t", " ", "　", "\x1c", "\x85", "Σ", "ΑΣ", "İ", "ß",
                 "é", "é", "日本", "١", "²", "½", "😀", "👩‍👩‍👧", "​", "\x00", "_", "...", "!!", "-", "<|endoftext|>",
                 "<|startoftext|>", "<|", "|>", "z", "Q", "7", "42", "ǅ", "﻿", "한글", "̀", "क्षि"])
    return ["".join(draw.choices(alphabet, k=draw.randrange(1, 40))) for _ in range(3000)]


def test_equals_the_library(library):
    encoder = WordEncoder(open(FILE, encoding="utf-8").read())
    texts = [*odd_texts(), "a" * 5000, "ab" * 3000, "!" * 999, "lalala lala la", "naïve Ünïcode's it'll"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text
        assert " ".join(encoder.tokens[expected]) == library.decode(expected, skip_special_tokens=False)


def test_documents(spark, library):
    long_text = "The quick brown fox's naïve café! " * 20_000
    rows = [(1, "Hello there, world", 0), (1, "Hello there, world", 0), (2, None, 1), (3, "", 2), (None, " \n ", 3),
            (4, long_text, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    out = encode_texts(docs, open(FILE, encoding="utf-8").read()).collect()
    assert len(out) == len(rows) and out[0].asDict().keys() == {"doc_id", "text", "token_ids", "decoded"}
    for row in out:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), open(FILE, encoding="utf-8").read()).count() == 0
