"""Packed sequences hold every token of every document once, without gaps and with little padding."""

from __future__ import annotations

import os
from array import array
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskloom.llm.packing import best_pattern, pack_documents, pack_histogram


def test_best_pattern_equals_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(20):
        prices, room = rng.random(5), 9
        best = max(sum(prices[i] * c for i, c in enumerate(counts)) for counts in np.ndindex(10, 5, 4, 3, 2)
                   if sum((i + 1) * c for i, c in enumerate(counts)) <= room)
        counts, worth = best_pattern(prices, room)
        assert abs(worth - best) < 1e-9 and (counts * np.arange(1, 6)).sum() <= room
        assert abs((counts * prices).sum() - best) < 1e-9


def test_histogram_is_packed_whole_and_tight():
    rng = np.random.default_rng(5)
    for size in (0, 1, 30, 5000):
        demand = np.bincount(rng.integers(0, 128, size), minlength=128)
        packed = pack_histogram(demand, 128)
        total = sum((times * pattern for times, pattern in packed), np.zeros(128, int))
        assert (total == demand).all()
        assert all((pattern * np.arange(1, 129)).sum() <= 128 for _, pattern in packed)
        if size == 5000:
            bins = sum(times for times, _ in packed)
            assert bins * 128 < 1.03 * (demand * np.arange(1, 129)).sum()


def test_every_id_has_one_place(spark):
    # Made-up texts: null, empty, repeated rows, one text of several sequences.
    texts = [None, "", "one two", "one two", "a b c " * 900] + [f"word{i} " * (i % 90) for i in range(300)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(2, "one two", 5)],
                                 "doc_id bigint, text string, length int")
    rows = pack_documents(docs, keep_ids=True).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert crc32(bytes(r.ids)) == r.ids_crc32 and len(r.ids) == 4 * r.length
        if r.doc_id != 2:
            ids[r.doc_id] = ids.get(r.doc_id, b"") + bytes(r.ids)
    assert sum(r.doc_id == 2 for r in rows) == 2
    for i, text in enumerate(texts):
        if i != 2:
            whole = library.encode(text or "", add_special_tokens=False).ids + [0]
            assert ids[i] == array("I", whole).tobytes()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 1024
    assert set(places) == set(range(len(places)))


@pytest.mark.parametrize("words", [0, 8, 70])
def test_short_documents_fill_their_sequences(spark, words):
    docs = spark.range(3000).selectExpr("id as doc_id", f"trim(repeat(' the', {words})) as text")
    row = pack_documents(docs).selectExpr("sum(length) as n", "count(distinct sequence_id) as sequences").first()
    assert row.n > 0.95 * 1024 * (row.sequences - 1)


def test_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
