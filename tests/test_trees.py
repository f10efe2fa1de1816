"""Tree ensembles against a plain recursive version, and laws of how they grow."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fieldpulse.ml import trees
from fieldpulse.ml.trees import Growth, fit_boosting, fit_forest


@pytest.fixture(scope="module")
def rows(spark):
    # Measures with 40 values each and a label that depends on three of them.
    x = [F.pmod(F.xxhash64(F.lit(i), "id"), F.lit(40)).cast("double") for i in range(4)]
    label = F.when(x[0] > 25, 0.0).when(x[1] + x[2] > 40, 1.0).otherwise(2.0)
    return spark.range(600).select("id", array_to_vector(F.array(*x)).alias("features"), label.alias("label"),
                                   (x[0] * 2 + x[3]).alias("value")).persist()


def arrays(rows, target):
    got = rows.select("features", target).collect()
    return np.array([r.features.toArray() for r in got]), np.array([r[target] for r in got])


def plain_tree(x, y, depth, leaf, min_split=2, min_leaf=1):
    """A regression tree by trying every cut; returns a function of one row."""
    best = None
    if depth and len(y) >= min_split:
        for f in range(x.shape[1]):
            for v in np.unique(x[:, f])[:-1]:
                low = x[:, f] <= v
                if min(low.sum(), (~low).sum()) < min_leaf:
                    continue
                gain = y[low].sum() ** 2 / low.sum() + y[~low].sum() ** 2 / (~low).sum() - y.sum() ** 2 / len(y)
                if gain > 1e-6 and (best is None or gain > best[0] + 1e-6):
                    best = gain, f, v, low
    if best is None:
        value = leaf(y)
        return lambda row: value
    _, f, v, low = best
    below, above = (plain_tree(x[m], y[m], depth - 1, leaf, min_split, min_leaf) for m in (low, ~low))
    return lambda row: below(row) if row[f] <= v else above(row)


def test_one_tree_equals_a_plain_one(rows):
    model = fit_forest(rows.withColumn("label", F.col("value")), 1, Growth(4, 5, 2), bootstrap=False)
    x, y = arrays(rows, "value")
    plain = plain_tree(x, y, 4, np.mean, 5, 2)
    assert np.allclose(model.scorer().values(x)[:, 0], [plain(r) for r in x], atol=1e-4)


def test_boosting_equals_a_plain_loop(rows):
    x, y = arrays(rows, "label")
    model = fit_boosting(rows, 12, 0.1, Growth(2), 3)
    scores = np.tile(np.log([np.mean(y == k) for k in range(3)]), (len(y), 1))
    for _ in range(12):
        share = np.exp(scores) / np.exp(scores).sum(1, keepdims=True)
        for k in range(3):
            rest = (y == k) - share[:, k]
            tree = plain_tree(x, rest, 2, lambda r: 2 / 3 * r.sum() / (np.abs(r) * (1 - np.abs(r))).sum())
            scores[:, k] += 0.1 * np.array([tree(r) for r in x])
    expected = np.exp(scores) / np.exp(scores).sum(1, keepdims=True)
    assert np.allclose(model.scorer().values(x), expected, atol=1e-4)


@pytest.mark.parametrize("fit", [
    lambda d: fit_forest(d, 4, Growth(6, 3, 1, features=2), classes=3),
    lambda d: fit_forest(d, 4, Growth(6, 3, 2, features=2, random_cuts=True), classes=3, bootstrap=False),
    lambda d: fit_forest(d.withColumn("label", F.col("value")), 3, Growth(5, 5, 2)),
    lambda d: fit_boosting(d, 3, 0.1, Growth(4), 3)])
def test_trees_do_not_depend_on_how_rows_are_spread(rows, fit, monkeypatch):
    whole = fit(rows).nodes
    # Nodes of more than 40 rows are now split from sums of several tasks.
    monkeypatch.setattr(trees, "TASK_ROWS", 40)
    monkeypatch.setattr(trees, "HISTOGRAM_BYTES", 50_000)
    spread = fit(rows.repartition(5)).nodes
    order = [np.lexsort((n["node"], n["tree"])) for n in (whole, spread)]
    for column in ("tree", "node", "feature", "threshold"):
        assert (whole[column][order[0]] == spread[column][order[1]]).all()
    assert np.allclose(whole["value"][order[0]], spread["value"][order[1]])


def test_small_nodes_are_not_split(rows):
    model = fit_forest(rows, 3, Growth(10, min_split=9, min_leaf=4, features=2), classes=3, bootstrap=False)
    x, _ = arrays(rows, "label")
    scorer, n = model.scorer(), model.nodes
    reached = {}
    for tree, at in zip(scorer.walk.trees, scorer.walk.ends(np.ascontiguousarray(x.T))):
        for node in scorer.walk.node[at]:
            while node:
                reached[tree, node] = reached.get((tree, node), 0) + 1
                node //= 2
    split = {(t, v): f >= 0 for t, v, f in zip(n["tree"], n["node"], n["feature"])}
    assert min(reached[k] for k, s in split.items() if s) >= 9
    assert min(reached.values()) >= 4


def test_model_survives_saving(spark, rows, tmp_path):
    model = fit_boosting(rows, 2, 0.1, Growth(3), 3)
    model.save(str(tmp_path))
    again = trees.TreeModel.load(spark, str(tmp_path))
    got = [m.transform(rows).select("id", "probability", "prediction").orderBy("id").collect() for m in (model, again)]
    assert got[0] == got[1]
    assert abs(sum(got[0][0].probability) - 1) < 1e-9
    assert abs(sum(model.importances) - 1) < 1e-9


def test_long_tables_send_sums_not_rows(spark, monkeypatch):
    rounds, begin = [], trees._Round.__init__

    def noted(self, now, *rest):
        rounds.append(now)
        begin(self, now, *rest)

    monkeypatch.setattr(trees._Round, "__init__", noted)
    data = spark.range(60_000).select("id", array_to_vector(F.array(*[(F.col("id") % k).cast("double") for k in (7, 11, 13, 17)]))
                                      .alias("features"), (F.col("id") % 11).cast("double").alias("label"))
    fit_forest(data, 2, Growth(2))
    assert all(large for now in rounds for _, node, large in now if node == 1)
    assert len(rounds) == 3


@pytest.mark.parametrize("classes", [0, 3])
def test_a_task_sends_few_numbers_per_bin(classes):
    growth = Growth(4, features=2 if classes else None, class_weights=(1.0,) * classes)
    job = trees._Round([(0, 1, True)], {0: trees._Path({})}, trees._Forest(42, True, classes > 0), growth, 4)
    batch = pa.RecordBatch.from_pydict({"id": pa.array(range(9)), "label": pa.array([0.0, 1.0, 2.0] * 3),
                                        "bins": pa.array([bytes([i, 1, 2, 3]) for i in range(9)], pa.binary())})
    sent, = job.send(iter([batch, batch]))
    assert len(sent.column("bins")[0].as_py()) == 8 * trees.BINS * (2 * classes if classes else 4 * 2)


def test_rows_are_stored_in_packs(rows):
    stored = trees._spread(rows, [[0.5]] * len(rows.first().features), rows.count())
    packs = stored.count()
    held = stored.mapInArrow(lambda b: (r.select(["id", "label"]) for r in trees._unpacked(b)), "id bigint, label double")
    assert packs <= rows.count() / 10
    assert sorted(held.collect()) == sorted(rows.select(F.col("id").cast("long"), F.col("label").cast("double")).collect())
    stored.unpersist()
