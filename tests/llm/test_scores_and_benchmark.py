"""Benchmark passages against a word-by-word search; toxicity on held-out made-up texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from riskloom.llm.decontamination import find_contamination, without_spans
from riskloom.llm.toxicity import ToxicityModel, fit_machine, fit_toxicity, score_toxicity


def words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


@pytest.mark.parametrize("set_bytes", [64 << 20, 4000])
def test_hits_equal_a_plain_search(spark, set_bytes):
    # Made-up texts: passages of the items inside other words, odd rows, repeated rows.
    draw, known = random.Random(6), ["the", "Of", "é", "x1", "and", "to"]
    items = [(i, " ".join(draw.choices(known, k=draw.choice([3, 13, 15, 30])))) for i in range(12)] + [(12, None), (13, "--")]
    texts = [None, "", "?!"]
    for _ in range(60):
        body = items[draw.randrange(12)][1].split()
        cut = body[draw.randrange(3):]
        texts.append(", ".join(draw.choices(known, k=20) + cut + draw.choices(["zz", "the"], k=20)))
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_hit int")
    got = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), set_bytes=set_bytes).collect()
    expected = []
    for i, text in enumerate(texts):
        mine, hit, found = words(text), set(), set()
        for item, body in items:
            theirs = words(body)
            width = min(13, len(theirs))
            windows = {tuple(theirs[k:k + width]) for k in range(len(theirs) - width + 1)} if theirs else set()
            for k in range(len(mine) - width + 1):
                if tuple(mine[k:k + width]) in windows:
                    hit.update(range(k, k + width))
                    found.add(item)
        expected.append((i // 2, text or "", len(mine), len(hit), sorted(found)))
    assert sorted((r.doc_id, r.text or "", r.n_words, r.n_hit, sorted(r["items"])) for r in got) == sorted(expected)


def test_spans_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "Keep é, one TWO three! end"), (2, "clean"), (3, None)], "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame([(1, "one two three")], "item_id long, text string"))
    assert {r.doc_id: r.text for r in without_spans(found).collect()} == {1: "Keep é, ! end", 2: "clean", 3: None}


def test_toxic_terms_are_learned(spark):
    # Made-up insults among random words; texts from 600 on are never in the labels.
    draw, plain = random.Random(8), [f"word{i}" for i in range(300)]
    rows = [(i, " ".join(draw.choices(plain, k=30) + (["Nasty!"] if i % 4 == 0 else []))) for i in range(800)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(600, 800))
    assert 0 <= got[900] == got[901] < 0.5


def test_word_pairs_are_learned():
    # Made-up texts: each of the four words is as common in toxic as in clean texts, only their pairs tell.
    draw, texts, toxic = random.Random(3), [], []
    for _ in range(1200):
        first, second = draw.choice([b"vermin", b"lovely"]), draw.choice([b"northerners", b"kittens"])
        texts.append(sorted({*(b"word%d" % draw.randrange(300) for _ in range(30)), first, second}))
        toxic.append(float((first == b"vermin") == (second == b"northerners")))
    model = fit_machine([b" ".join(t) for t in texts[:900]], np.array(toxic[:900]), np.ones(900))
    assert ((model.scores(texts[900:]) >= 0.5) == np.array(toxic[900:])).mean() > 0.85


def test_stems_at_either_end_of_compounds_are_learned(spark):
    # Made-up compounds around a made-up insult, which begins or ends them.
    draw = random.Random(4)
    syllables = lambda: "".join(draw.choices(["ba", "do", "ki", "lu", "me", "ra", "so", "ti"], k=3))
    rows = [(i, " ".join([syllables() for _ in range(30)] + [("{}snarg", "snarg{}")[i // 4 % 2].format(syllables())] * (i % 4 == 0)))
            for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(900)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert sum((got[i] >= 0.5) == (i % 4 == 0) for i in range(900, 1200)) > 285


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= score_toxicity(docs, model).first().score <= 1


def test_fit_runs_outside_the_driver(spark, monkeypatch):
    # A stand-in for the fit that tells in which process it ran and on what; the texts are made up.
    monkeypatch.setattr("riskloom.llm.toxicity.fit_machine", lambda texts, toxic, weight: ToxicityModel(
        np.full((5, 2), float(texts == [b"a b", b"", b"c"] and toxic.tolist() == [1, 0, 0])), float(os.getpid())))
    docs = spark.createDataFrame([(3, "c"), (1, "b A b"), (2, None), (4, "unlabelled")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int"))
    assert model.bias != os.getpid() and (model.values == 1).all()
