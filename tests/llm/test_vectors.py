"""Operators on vectors against brute force, odd rows included."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingframe.llm import vectors as blocks
from pingframe.llm.centroids import cluster_vectors
from pingframe.llm.negatives import mine_negatives
from pingframe.llm.neighbours import BITS, CERTAINTY, NEAR, Forest, chance, cosines, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, query string, rank string, cluster string"


def table(spark, rows):
    """Vectors with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(k, v, label, "x", None, "y") for k, v, label in rows], SCHEMA)


def made_up(count, components=6, spread=0.3, seed=3):
    """Vectors around a few centers, some of them repeated, with labels."""
    draw = np.random.default_rng(seed)
    centers = draw.normal(size=(5, components))
    rows = [(i, (centers[i % 5] + spread * draw.normal(size=components)).astype(np.float32).tolist(), int(draw.integers(3)))
            for i in range(count)]
    return [(k, rows[0][1] if k % 9 == 0 else v, label) for k, v, label in rows]


ODD = [(900, None, 1), (950, [], 1), (1000, [1.0, 2.0], 1), (1050, [None] * 6, 1), (1100, [float("nan")] * 6, 1),
       (1150, [float("inf")] * 6, 2), (None, None, None)]


@pytest.fixture(params=[False, True], ids=["one-block", "many-blocks"])
def in_blocks(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(blocks, "SHARD_ROWS", 70)
        monkeypatch.setattr(blocks, "BLOCK_QUERIES", 4)
        monkeypatch.setattr(blocks, "QUERIES_AT_ONCE", 3)


def steps(vector):
    return np.floor(256 * np.array(vector, dtype=np.float64)).astype(np.int64)


def test_clusters_equal_brute_force(spark):
    rows = made_up(400)
    found = {r.vec_id: r for r in cluster_vectors(table(spark, rows + ODD), clusters=12, components=6).collect()}
    x, keys = np.array([steps(v) for _, v, _ in rows]), [k for k, _, _ in rows]
    first = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"2:{keys[i]}".encode()).hexdigest())[:12]
    centroids = x[first]
    for step in range(6):
        distance = ((x[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if step < 5:
            centroids = np.array([x[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centroids[c]
                                  for c in range(12)])
    assert len(found) == len(rows)
    nearest = distance.min(axis=1)
    for i, key in enumerate(keys):
        digest = hashlib.sha256(",".join(map(str, centroids[cluster[i]])).encode()).hexdigest()
        assert tuple(found[key])[1:] == (cluster[i], nearest[i], nearest[cluster == cluster[i]].sum(), nearest.sum(), digest)


def test_clusters_of_few_and_repeated_vectors(spark):
    rows = [(7, [1.0, 0.0], 0), (7, [1.0, 0.0], 0), (None, [5.0, 5.0], 0), (8, [-3.0, 1.0], None)]
    found = cluster_vectors(table(spark, rows), components=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, 0), (7, 0), (7, 0), (8, 0)]
    assert cluster_vectors(table(spark, rows).limit(0), components=2).count() == 0


def brute_force_negatives(rows):
    rows = [(k, steps(v), label) for k, v, label in rows]
    result = set()
    for key, vector, label in rows:
        if key % 20:
            continue
        scored = sorted((-int(v @ vector), k, other) for k, v, other in rows if k != key)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            result |= {(key, positive, rank, k, -score, -s) for rank, (s, k, _) in enumerate(fitting, 1)}
    return result


@pytest.mark.parametrize("spread", [0.02, 0.3, 3.0])
def test_hard_negatives_equal_brute_force(spark, in_blocks, spread):
    rows = made_up(300, spread=spread)
    unlabelled = [(2000, [9.0] * 6, None)]
    found = mine_negatives(table(spark, rows + ODD + unlabelled), lambda key: key % 20 == 0, components=6).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force_negatives(rows)


def test_neighbours_are_exact_in_score_and_mostly_found(spark, in_blocks):
    rows = made_up(400, spread=1.0)
    found = {}
    for r in nearest_vectors(table(spark, rows + ODD + [(3000, [0.0] * 6, 1)]), lambda key: key % 20 == 0, components=6).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for key, vector, _ in rows[::20]:
        near = sorted((-np.dot(vector, v) / np.sqrt(np.dot(vector, vector) * np.dot(v, v)), k) for k, v, _ in rows if k != key)[:5]
        ranks, keys, scores = zip(*sorted(found[key]))
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        expected = {k: -s for s, k in near}
        hits += len(expected.keys() & set(keys))
        assert all(score == pytest.approx(expected[k], abs=1e-12) for k, score in zip(keys, scores) if k in expected)
    assert len(found) == 20 and hits >= 0.9 * 100


def ascended(forest, key, vector, most):
    """The nearest vectors by going up the trees one bit at a time."""
    differing = (forest.strings(vector[None]) ^ forest.strings(forest.vectors)).min(axis=1)
    near = forest.unit @ (vector / np.linalg.norm(vector))
    for length in range(BITS, -1, -1):
        found = np.flatnonzero((differing >> (BITS - length) == 0) & (forest.keys != key))
        if len(found) >= most:
            last = np.sort(near[found])[-most]
            if chance(last, length) >= CERTAINTY:
                found = found[near[found] >= last - NEAR]
                break
    exact = cosines(forest.vectors[found], vector)
    best = np.lexsort((forest.keys[found], -exact))[:most]
    return forest.keys[found[best]].tolist(), exact[best].tolist()


@pytest.mark.parametrize("count", [1, 4, 900])
def test_few_prefixes_of_a_query_are_looked_up(count):
    """Whatever their number of bits, among scattered, close and repeated vectors."""
    draw = np.random.default_rng(17)
    scattered = draw.normal(size=(300, 16))
    close = scattered[:1] + 0.05 * draw.normal(size=(300, 16))
    vectors = np.concatenate([scattered, close, scattered[:150], np.repeat(close[:1], 150, axis=0)])[:count]
    keys = np.concatenate([np.arange(600), np.arange(150), np.full(150, 700)])[:count]
    looked = []

    class Counted(Forest):
        def sharing(self, strings, length):
            looked.append(length)
            return super().sharing(strings, length)

    forest = Counted(keys, vectors)
    asked = np.arange(0, count, 7)
    query, found, score = forest.nearest(keys[asked], vectors[asked], 5)
    assert 0 < len(looked) <= 7 * len(asked)
    for i, row in enumerate(asked):
        assert (found[query == i].tolist(), score[query == i].tolist()) == ascended(forest, keys[row], vectors[row], 5)


def test_few_vectors_are_all_neighbours(spark):
    rows = [(k, [1.0, float(k)], None) for k in (0, 1, 2)] + [(4, [1.0, 2.0], None), (4, [1.0, 2.0], None)]
    found = nearest_vectors(table(spark, rows), lambda key: key == 0, components=2).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [1, 2, 4, 4]


def test_recall_on_landed_embeddings(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = stored.select("vec_id", "embedding").toPandas()
    x = np.array(rows["embedding"].tolist(), dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = nearest_vectors(stored, lambda key: key % 50 == 0).toPandas()
    hits = total = 0
    for i in np.flatnonzero(rows["vec_id"] % 50 == 0):
        scores = x @ x[i]
        scores[i] = -2
        true = set(rows["vec_id"].to_numpy()[np.argsort(-scores)[:5]])
        hits, total = hits + len(true & set(found[found["query_id"] == rows["vec_id"][i]]["vec_id"])), total + 5
    assert hits >= 0.9 * total


def test_empty_tables_have_no_matches(spark):
    empty = table(spark, ODD)
    assert mine_negatives(empty, lambda key: F.lit(True)).count() == 0
    assert nearest_vectors(empty, lambda key: F.lit(True)).count() == 0
