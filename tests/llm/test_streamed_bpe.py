"""Streamed encoding and decoding against the tokenizers library on whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.streamed_bpe import (StreamingDecoder, StreamingEncoder, decode_ids, document_round_trips, encode_texts,
                                       readable_spellings, round_trip_digests, sufficient_lookahead, vocabulary_path)

PARTS = ["the", " ", "  ", "\n", "don't", "'re", "'", "''s", "'S", "I'LL", "’s", "<|endoftext|>", "<|startoftext|>x", "é", "é",
         "́", "日本 語", "12.5", "\t", "\xa0", "a,", " b.", "...", "🙂", "ſ", "Σ", "ΑΣ", "İ", "각", "\x1c", "\x85",
         "᠎", "K", "</w>", "x" * 40, "ো"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encoders():
    """With usual blocks, and with blocks so small that words are cut everywhere."""
    return [StreamingEncoder(vocabulary_path()), StreamingEncoder(vocabulary_path(), block=5, words_kept=3)]


def ids_of(encoder, text):
    return list(chain.from_iterable(encoder.stream(text)))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(max_size=6)), max_size=12).map("".join))
def test_ids_equal_the_library_on_any_text(library, encoders, text):
    for encoder in encoders:
        assert ids_of(encoder, text) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("letters", ["a", "ab", "hax", "theinrs", "etaoinshrdlu", "日本", "!?-", "Éa"])
def test_words_longer_than_the_lookahead(library, encoders, letters):
    draw = random.Random(letters)
    for size in (2000, 2669, 9000):
        word = "".join(draw.choice(letters) for _ in range(size))
        for encoder in encoders:
            assert ids_of(encoder, word + " b") == library.encode(word + " b", add_special_tokens=False).ids


def test_lookahead_of_small_merge_lists():
    assert sufficient_lookahead([("a", "b")]) == 1
    # Whether b and c merge decides whether a takes b, which decides whether z takes a.
    assert sufficient_lookahead([("b", "c"), ("a", "b"), ("z", "a")]) == 3


def test_characters_wait_for_their_last_byte():
    decoder = StreamingDecoder({0: "é".encode()[:1], 1: "é".encode()[1:], 2: b"x"})
    assert [decoder.push([0]), decoder.push([1]), decoder.push([0, 2, 9]), decoder.end()] == ["", "é", "�x", ""]
    assert decoder.push([]) == ""


def test_odd_rows(spark, library):
    # Made-up texts: null, empty, repeated rows, special strings, one long text and one long word.
    texts = [None, "", "One two", "One two", "a <|endoftext|>b  c", "word, " * 60000, "x" * 300000, "naïve 日本 🙂"]
    docs = spark.createDataFrame([(i // 2, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, N_Tokens int")
    got = round_trip_digests(docs)
    assert got.columns == ["doc_id", "text", "n_tokens", "ids_sha256", "decoded_sha256"]

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i // 2, text or "", len(ids), digest(" ".join(map(str, ids))),
                         digest(library.decode(ids, skip_special_tokens=False))))
    assert sorted((r.doc_id, r.text or "", *r[2:]) for r in got.collect()) == sorted(expected)
    encoded = encode_texts(docs, keep=["doc_id", "text"])
    back = {r.text: r.decoded for r in decode_ids(encoded).collect()}
    assert back["One two"] == "one two " and back["naïve 日本 🙂"] == "naïve 日本 🙂 " and back[None] == back[""] == ""
    assert back["a <|endoftext|>b  c"] == "a <|endoftext|>b c "


def test_no_rows(spark):
    assert round_trip_digests(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_every_document(spark, odd, library):
    got = {r.doc_id: r for r in document_round_trips(spark, odd).collect()}
    for row in spark.read.parquet(f"{odd}/documents.parquet").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert got[row.doc_id].n_tokens == len(ids)
        assert got[row.doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert readable_spellings(vocabulary_path())[320] == b"a "
