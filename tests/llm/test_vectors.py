"""Embedding operators against plain versions over all pairs, on made-up vectors."""

import math
import random

import numpy as np
import pytest

from ripplekit.llm import hard_negatives, vector_links

SCHEMA = "vec_id bigint, embedding array<float>, label int, n_links string, row string, tile string"
ODD = [None, [], [0.0] * 6, [None] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf, 1.0, 1.0, 1.0, 1.0, 1.0], [1.0, 2.0]]


def single(values):
    return [float(np.float32(v)) for v in values]


@pytest.fixture(scope="module")
def vectors():
    """Groups of near copies, exact copies, chains, and rows that can't be compared."""
    rng = random.Random(5)
    found = []
    for _ in range(12):
        centre = [rng.gauss(0, 1) for _ in range(6)]
        found += [single(c + rng.gauss(0, spread) for c in centre) for spread in (0, 0.05, 0.1, 0.3, 0.3, 0.5)]
    found += [found[0]] * 9 + ODD
    return [(3 * i + 1, v, i % 4 if i % 17 else None) for i, v in enumerate(found)]


def table(spark, rows):
    return spark.createDataFrame([(*r, "n", "r", "t") for r in rows], SCHEMA)


def comparable(vector):
    return bool(vector) and None not in vector and all(map(math.isfinite, vector))


def plain_groups(rows, cosine):
    root, links = {i: i for i, *_ in rows}, {i: 0 for i, *_ in rows}

    def find(i):
        return i if root[i] == i else find(root[i])

    used = [(i, np.array(v) / np.linalg.norm(v)) for i, v, _ in rows if comparable(v) and any(v)]
    for n, (i, a) in enumerate(used):
        for j, b in used[:n]:
            if len(a) == len(b) and a @ b >= cosine:
                links[i] += 1
                links[j] += 1
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return sorted((i, links[i], find(i), find(i) == i) for i in root)


@pytest.mark.parametrize("tile, cosine", [(10_000, 0.9), (20, 0.9), (20, 0.99)])
def test_vector_groups_equal_all_pairs(spark, vectors, tile, cosine):
    found = vector_links.vector_groups(table(spark, vectors), cosine, tile).collect()
    assert sorted(map(tuple, found)) == plain_groups(vectors, cosine)


def test_vectors_without_ids_and_empty_tables(spark):
    rows = [(None, [1.0, 0.0], 1), (7, [2.0, 0.0], 1), (7, [0.0, 1.0], 1), (None, [-1.0, 0.0], 1)]
    found = {tuple(r) for r in vector_links.vector_groups(table(spark, rows)).collect()}
    assert found == {(None, 1, 7, False), (7, 1, 7, True), (7, 0, 7, True), (None, 0, None, False)}
    assert vector_links.vector_groups(table(spark, [])).count() == 0


def test_quantised_products_lose_no_pair():
    """Also where one large component leaves the others a few steps of the grid."""
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(300, 16)) * np.where(rng.random((300, 16)) < 0.1, 40, 1)
    rows[150:] = rows[:150] + rng.normal(size=(150, 16)) * 3
    tile = vector_links.Quantised(rows)
    near = np.triu(tile.unit @ tile.unit.T >= 0.9, 1)
    found = np.zeros_like(near)
    for i, j in vector_links.linked_pairs(tile, tile, 0.9, True):
        found[i, j] = True
    assert near.any() and (found == near).all()


def plain_negatives(rows, anchors):
    used = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if comparable(v) and label is not None]
    found = []
    for place, (anchor, a, own) in enumerate(used):
        if anchor % anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, label) for n, (i, b, label) in enumerate(used)
                        if n != place and len(a) == len(b))
        for positive, i, _ in [s for s in scored if s[2] == own][:5]:
            near = [s for s in scored if s[2] != own and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            found += [(anchor, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("tile", [10_000, 25])
def test_hard_negatives_equal_a_full_search(spark, vectors, tile, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_TILE", 10 if tile == 25 else 4_096)
    rows = table(spark, vectors)
    found = hard_negatives.mine_hard_negatives(rows, rows.vec_id % 5 == 0, tile=tile).collect()
    assert found and sorted(map(tuple, found)) == plain_negatives(vectors, 5)


def test_hard_negatives_of_odd_tables(spark):
    assert hard_negatives.mine_hard_negatives(table(spark, [])).count() == 0
    assert hard_negatives.mine_hard_negatives(table(spark, [(50, [1.0], 1), (None, [1.0], 2), (51, [1e30], 1)])).count() == 0


def test_scores_are_exact():
    rng = np.random.default_rng(4)
    for largest in (3, 300, hard_negatives.LARGEST):
        anchors, rows = rng.integers(-largest, largest, (140, 13)), rng.integers(-largest, largest, (1_100, 13))
        for first, found in hard_negatives.scores(anchors, rows):
            assert (found == anchors[first:first + len(found)] @ rows.T).all()
