"""Token files give back every id; damaged blocks are noticed."""

from __future__ import annotations

import zlib
from array import array

import numpy as np
import pytest

from riskloom.llm import id_coder
from riskloom.llm.id_coder import ID_LIMIT, decode_ids, encode_ids
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.llm.tokens import encoder, vocabulary_path


@pytest.mark.parametrize("size", [0, 1, 2047, 2048, 6000])
def test_any_ids_round_trip(size):
    rng = np.random.default_rng(size)
    for ids in (rng.integers(0, ID_LIMIT, size), rng.zipf(1.4, size).clip(0, 50_000), np.full(size, 7)):
        assert (decode_ids(encode_ids(ids.astype("uint32"))) == ids).all()


def test_smaller_than_packed_16_bit_ids():
    # Made-up ids: each is a common one by chance, or what always follows the one before.
    rng = np.random.default_rng(5)
    ids = rng.zipf(1.3, 300_000).clip(0, 40_000)
    again = np.flatnonzero(rng.random(len(ids) - 1) < 0.3) + 1
    ids[again] = (ids[again - 1] * 7 + 3) % 40_000
    coded = encode_ids(ids.astype("uint32"))
    assert len(coded) < len(zlib.compress(ids.astype("<u2").tobytes()))


@pytest.mark.parametrize("place", [20, 40, -100])
def test_damage_is_noticed(place):
    coded = bytearray(encode_ids(np.arange(5000, dtype="uint32")))
    coded[place] ^= 1
    with pytest.raises(ValueError):
        decode_ids(bytes(coded))


def test_more_blocks_than_are_coded_at_once(monkeypatch):
    monkeypatch.setattr(id_coder, "LANES", 2)
    ids = np.random.default_rng(1).zipf(1.4, 11_000).clip(0, 50_000).astype("uint32")
    assert (decode_ids(encode_ids(ids)) == ids).all()


def test_documents_round_trip_in_id_order(spark, scratch):
    # Made-up texts: null, empty, repeated rows.
    rows = [(i * 7 % 50, f"text {i} " * i) for i in range(50)] + [(100, None), (101, ""), (102, "same"), (102, "same")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/files")
    got = sorted(read_token_files(spark, f"{scratch}/files", keep_ids=True).collect(), key=lambda r: r.start)
    encode, at = encoder(vocabulary_path()).encode, 0
    for row, (number, text) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        assert (row.doc_id, row.start) == (number, at)
        assert bytes(row.ids) == encode(text) + array("I", [2]).tobytes() and row.n_tokens == len(row.ids) // 4
        at += row.n_tokens


def test_no_documents(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0
