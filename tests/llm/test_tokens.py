"""Token ids and counts against the tokenizers library on whole texts."""

from __future__ import annotations

import os
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.token_counts import count_tokens
from riskloom.llm.tokens import IdEncoder, encoder, vocabulary_path

PARTS = ["the", " ", "  ", "\n", " \n ", "don't", "’s", "<|endoftext|>", " <|endoftext|>", "é", "日本 語", "12.5",
         "\t", " ", " 　x", "a,", " b.", "...", "🙂", "ſ", "x" * 40, "\x1c", " \x85", "᠎"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(max_size=6)), max_size=12).map("".join))
def test_ids_equal_the_library_on_any_text(library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert encoder(vocabulary_path()).encode(text) == array("I", ids).tobytes()


def test_parts_of_different_pieces_are_merged_once(library):
    own = IdEncoder(vocabulary_path())
    text = " ".join(f"word{chr(97 + i)}.\nThen" for i in range(20))
    assert own.encode(text) == array("I", library.encode(text, add_special_tokens=False).ids).tobytes()
    # Of every piece, only its first word is new.
    assert own.part.cache_info().misses <= 20 + 4


def test_counts_of_odd_rows(spark, library):
    # Made-up texts: null, empty, repeated rows and ids, special strings, one long text.
    texts = [None, "", "one two", "one two", "a <|endoftext|>b  c", "word, " * 30000, "\n \n"]
    docs = spark.createDataFrame([(i // 2, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, N_Tokens int")
    for common in (0, 2, 1000):
        got = count_tokens(docs, common=common)
        assert got.columns == ["doc_id", "text", "n_bytes", "n_tokens"]
        expected = sorted((i // 2, t or "", len((t or "").encode()),
                           len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts))
        assert sorted((r.doc_id, r.text or "", r.n_bytes, r.n_tokens) for r in got.collect()) == expected


def test_no_rows(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
