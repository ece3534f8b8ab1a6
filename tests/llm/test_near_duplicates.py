"""SimHash and vector groups against all-pairs comparison on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from riskloom.llm.embeddings import _leading, linked, near_duplicates
from riskloom.llm.simhash import connecting_links, fingerprint, fingerprint_links, simhash_groups
from riskloom.llm.components import component_roots


def smallest_reachable(ids, near):
    """Brute force: ids reachable through near(i, j), by repeated passes."""
    low = list(ids)
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            for j in range(len(ids)):
                if low[j] < low[i] and near(i, j):
                    low[i], changed = low[j], True
    return low


@pytest.mark.parametrize("block", [2048, 7])
def test_fingerprint_links_lose_nothing(spark, block):
    rng = np.random.default_rng(2)
    base = rng.integers(-2**63, 2**63 - 1, 60)
    flips = [int(b) ^ sum(1 << int(i) for i in rng.choice(63, rng.integers(0, 6), replace=False)) for b in np.repeat(base, 6)]
    prints = sorted(set(flips))
    got = {r.vertex: r.root for r in component_roots(spark, fingerprint_links(
        spark.createDataFrame([(p,) for p in prints], "print long"), block=block)).collect()}
    expected = smallest_reachable(prints, lambda i, j: ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4)
    assert [got.get(p, p) for p in prints] == expected


def test_groups_of_odd_texts(spark):
    draw, words = random.Random(1), [f"w{i}" for i in range(500)]
    texts = [" ".join(draw.choices(words, k=80)) for _ in range(20)]
    rows = [(i, t) for i, t in enumerate([None, "", " \n", "One two", "one\ttwo", *texts, *texts[:5]])] + [(3, "One two"), (None, "alone a b c d")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, Fingerprint string")
    got = simhash_groups(docs).collect()
    prints = [fingerprint(t.encode() if t else None) for _, t in rows]
    known = [i for i, r in enumerate(rows) if r[0] is not None]
    low = smallest_reachable([rows[i][0] for i in known], lambda i, j: (
        (prints[known[i]] ^ prints[known[j]]) & (2**64 - 1)).bit_count() <= 4)
    assert sorted((r.doc_id, r.component_id) for r in got if r.doc_id is not None) == sorted(
        (rows[i][0], c) for i, c in zip(known, low))
    assert sum(r.kept for r in got) == len(set(low)) + 1 and len(got) == len(rows)


def test_no_documents(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("tile", [2048, 16])
def test_vector_groups_equal_all_pairs(spark, tile):
    rng = np.random.default_rng(4)
    near = np.repeat(rng.normal(size=(25, 40)), 4, 0) + rng.normal(size=(100, 40)) * 0.32
    vectors = [*near.astype("float32").tolist(), near[3].tolist(), near[3].tolist(), None, [], [0.0] * 40,
               [float("nan")] * 40, [1.0, None], [2.0, 0.0], [1.0, 0.1]]
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n_links int")
    got = {r.vec_id: r for r in near_duplicates(rows, tile=tile).collect()}

    def link(i, j):
        a, b = vectors[i], vectors[j]
        if i == j or not a or not b or len(a) != len(b) or None in a + b:
            return False
        a, b = np.array(a), np.array(b)
        size = np.sqrt((a @ a) * (b @ b))
        return bool(np.isfinite(size) and size > 0 and a @ b / size >= 0.9)

    low = smallest_reachable(range(len(vectors)), link)
    for i in range(len(vectors)):
        assert got[i].n_links == sum(link(i, j) for j in range(len(vectors))), i
        assert got[i].component_id == low[i] and got[i].kept == (low[i] == i)


def test_leading_components_rule_out_most_pairs_and_no_link():
    rng = np.random.default_rng(6)
    a = rng.normal(size=(400, 64))
    b = np.vstack([a[:50] + 0.4 * rng.normal(size=(50, 64)), rng.normal(size=(300, 64))])
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (a, b))
    bound = _leading(a, np.eye(64)) @ _leading(b, np.eye(64)).T
    assert (bound >= a @ b.T - 1e-5).all() and (bound >= 0.9).mean() < 0.01
    i, j = linked(a, b, np.eye(64), 0.9)
    assert set(zip(i.tolist(), j.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(a @ b.T >= 0.9)))) and len(i) > 10


def test_no_vectors(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
