import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldpulse.llm import neighbours as module
from fieldpulse.llm.neighbours import embedding_neighbours, nearest_vectors, search_shard


def exact(ids, vectors, queries, k=5):
    norms = np.sqrt((vectors ** 2).sum(1))
    out = {}
    for q in queries:
        v = vectors[ids == q][0]
        s = (vectors * v).sum(1) / (norms * np.sqrt((v ** 2).sum()))
        others = np.flatnonzero(ids != q)
        out[int(q)] = [(int(ids[i]), s[i]) for i in others[np.lexsort((ids[others], -s[others]))][:k]]
    return out


def test_recall_on_clusters():
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 48))
    vectors = centres[rng.integers(0, 20, 6000)] + 0.6 * rng.standard_normal((6000, 48))
    ids = np.arange(6000)
    want = exact(ids, vectors, ids[::50])
    got = search_shard(vectors, ids, vectors[::50], ids[::50])
    hits = sum((v in {i for i, _ in want[q]}) for q, v, _ in got)
    assert hits / (5 * len(want)) >= 0.9


def test_whole_table(spark, sf_check):
    rows = spark.read.parquet(f"{sf_check}/embeddings.parquet").collect()
    ids = np.array([r.vec_id for r in rows])
    want = exact(ids, np.array([r.embedding for r in rows], np.float64), ids[ids % 50 == 0])
    got = {}
    for r in sorted(embedding_neighbours(spark, sf_check).collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    scores = {(q, v): s for q, found in want.items() for v, s in found}
    hits = [abs(scores[q, v] - s) < 1e-12 for q, found in got.items() for v, s in found if (q, v) in scores]
    assert all(hits) and len(hits) / len(scores) >= 0.9


def test_recall_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD", 100)
    monkeypatch.setattr(module, "QUERIES", 10)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 24))
    vectors = centres[rng.integers(0, 40, 3000)] + 0.15 * rng.standard_normal((3000, 24))
    vectors[::3] = centres[0] + 0.15 * rng.standard_normal((1000, 24))  # a third lies close together
    want = exact(np.arange(3000), vectors, range(0, 3000, 50))
    visits, search = [], module._search_cells
    monkeypatch.setattr(module, "_search_cells", lambda v, q: visits.append(q.count()) or search(v, q))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors(df, F.col("vec_id"), F.col("embedding"), F.col("vec_id") % 50 == 0).collect()
    assert len(found) == len({(r.query_id, r["rank"]) for r in found}) == 5 * len(want)
    assert sum(r.vec_id in {i for i, _ in want[r.query_id]} for r in found) / len(found) >= 0.9
    assert visits[0] == 60 and visits[1] < 60 * 31 / 2  # of 32 cells, most stay closed


@pytest.mark.parametrize("shard", [8192, 4])
def test_odd_vectors_and_ties(spark, monkeypatch, shard):
    monkeypatch.setattr(module, "SHARD", shard)
    rows = [(i, [1.0, 2.0]) for i in range(3, 40)] + [(0, [2.0, 1.0]), (0, [2.0, 1.0]), (1, None), (2, [0.0, 0.0]),
            (50, [1.0, None]), (100, [float("nan"), 1.0]), (150, [float("inf"), 1.0]), (None, [1.0, 2.0]), (200, []),
            (250, [1.0, 2.0]), (300, [1.0, 1.0, 1.0]), (301, [1.0, 1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    args = F.col("vec_id"), F.col("embedding"), F.col("vec_id") % 50 == 0
    got = {}
    for r in sorted(nearest_vectors(df, *args).collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {0: [3, 4, 5, 6, 7], 250: [3, 4, 5, 6, 7], 300: [301]}
    assert nearest_vectors(df.limit(0), *args).count() == 0
