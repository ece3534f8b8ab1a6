"""Collocations against plain counting of all phrases in Python integers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.phrases import Block, collocations, document_collocations

LONG = 10 ** 6


def plain_collocations(rows, support, longest, top):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        sizes[lang] += 0
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = [w for w in re.split("[ \t]", piece) if w]
            sizes[lang] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang, tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    found = {}
    frequent = {key: f for key, f in counts.items() if f >= support}
    inside = set()
    for (lang, phrase), f in frequent.items():
        for n in range(2, len(phrase)):
            for i in range(len(phrase) - n + 1):
                if f >= frequent[lang, phrase[i:i + n]]:
                    inside.add((lang, phrase[i:i + n]))
    for (lang, phrase), a in frequent.items():
        if len(phrase) > 1 and (lang, phrase) not in inside:
            score, _, l, r = min((1000 * a * sizes[lang] // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k,
                                  counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase)))
            found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return sorted((lang, rank, p.decode(), -a, l, r, sizes[lang], -s) for lang, some in found.items()
                  for rank, (s, a, p, l, r) in enumerate(sorted(some)[:top], 1))


@pytest.mark.parametrize("block_words, top", [(LONG, 5), (40, LONG), (300, LONG)])
def test_made_up_texts(spark, block_words, top):
    draw = random.Random(block_words)
    # Made-up texts of few words, so that many phrases repeat; odd rows beside them.
    word = lambda: draw.choice(["a", "B", "the", "The", "été", "É", "x-1", "\xa0", "日本", "new york city", "a a a"])
    rows = [(draw.choice(["en", "fr", None, "und"]), "".join(word() + draw.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "!"])
                                                             for _ in range(draw.randint(0, 60)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("de", None), ("fr", "..,  \n"), rows[0], rows[0], ("en", "the end " * 3000)]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, Phrase int").repartition(3)
    got = collocations(docs, support=7, top=top, block_words=block_words, map_bits=16)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = plain_collocations(rows, 7, 5, top)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 10


def test_phrases_that_share_a_key_are_told_apart(monkeypatch):
    monkeypatch.setattr("riskloom.llm.phrases.xxhash.xxh64_intdigest", lambda word, seed: 5)
    block = Block("en")
    block.add(b"a b a. b b a b")
    found = {phrase: n for _, phrases, counts in block.counted(2, np.full(8192, 255, "uint8")) for phrase, n in zip(phrases, counts)}
    assert found == {"a": 3, "b": 4, "a b": 2, "b a": 2, "b b": 1}


def test_stored_documents(spark, odd):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    assert sorted(map(tuple, document_collocations(spark, odd).collect())) == plain_collocations(rows, 100, 5, 2000)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_long_text_in_parts(spark, monkeypatch):
    monkeypatch.setattr("riskloom.llm.phrases.PART_BYTES", 50)
    from riskloom.llm.phrases import _parts
    text = b"one two three four, five six " * 20 + b"x" * 90
    parts = list(_parts(text))
    assert len(parts) > 5 and b",".join(parts) == text
