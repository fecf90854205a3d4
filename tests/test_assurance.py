"""Error bars, explanations, calibration and slimming, against plain Python."""

import numpy as np
import pytest

from strideflow.operators import bootstrap
from strideflow.operators import model as ML
from strideflow.plans import activity as A
from strideflow.plans import assurance as S
from strideflow.sources.tables import NARROW_FEATURES
from strideflow.workspace import fresh_path


def test_resampled_auc_counts_every_pair(spark):
    draw = np.random.default_rng(1)
    ids, label = np.arange(3000) * 7, draw.integers(0, 2, 3000)
    score = np.where(draw.random(3000) < 0.5, 1.5, (draw.standard_normal(3000) + label).round(1))  # half of them tie
    rows = spark.createDataFrame(list(zip(ids.tolist(), score.tolist(), label.tolist())), "id long, score double, label int")
    got = [r.auc for r in bootstrap.resampled_auc(rows.repartition(5), "id", "score", "label", 40).orderBy("resample").collect()]
    counts = bootstrap.draws(ids, 40)
    right = (score[label == 1][:, None] > score[label == 0]) + 0.5 * (score[label == 1][:, None] == score[label == 0])
    for r in range(40):
        p, n = counts[label == 1, r], counts[label == 0, r]
        assert abs(got[r] - p @ right @ n / p.sum() / n.sum()) < 1e-9
    assert abs(counts.mean() - 1) < 0.01 and abs(counts.var() - 1) < 0.03
    one = bootstrap.resampled_auc(rows.where("label = 1"), "id", "score", "label", 3).collect()
    assert [r.auc for r in one] == [None] * 3


def test_gain_comes_with_error_bars(spark, sf01):
    rows = {r.measure: r for r in S.confirm_model_gain(spark, sf01).collect()}
    assert rows["current"].value == pytest.approx(A.evaluate_saved_activity_model(spark, sf01).first()["auc"], abs=1e-12)
    assert rows["gain"].value == pytest.approx(rows["candidate"].value - rows["current"].value, abs=1e-12)
    assert all(r.lower <= r.value <= r.upper for r in rows.values())
    # for this many rows the limits are close to those of the usual normal approximation
    auc, n = rows["current"].value, rows["current"].test_rows / 2
    spread = np.sqrt((auc * (1 - auc) + (n - 1) * (auc / (2 - auc) + 2 * auc**2 / (1 + auc) - 2 * auc**2)) / n**2)
    assert (rows["current"].upper - rows["current"].lower) / (3.92 * spread) == pytest.approx(1, abs=0.35)


def test_explanations_follow_the_trees(spark, sf001):
    path = fresh_path(spark, "models", "explain-test")
    ML.save_model(spark, A.fit_activity_model(A.split_windows(spark, sf001)[0]), path)
    got = {r.window_id: r for r in S.explain_activity_predictions(spark, sf001, path).collect()}
    forest = ML.forest_stage(ML.load_model(path))
    nodes = {}
    for r in spark.read.parquet(f"{path}/stages/1_{forest.uid}/data").collect():
        nodes[r.treeID, r.nodeData.id] = r.nodeData
    share = lambda node: node.impurityStats[1] / sum(node.impurityStats)
    for w in A.labelled_windows(spark, sf001).where("usable").limit(50).collect():
        credits, base = np.zeros(12), 0.0
        for tree in range(20):
            node = nodes[tree, 0]
            base += share(node) / 20
            while node.leftChild >= 0:
                at = node.split.featureIndex
                below = w[NARROW_FEATURES[at]] <= node.split.leftCategoriesOrThreshold[0]
                child = nodes[tree, node.leftChild if below else node.rightChild]
                credits[at] += (share(child) - share(node)) / 20
                node = child
        r = got[w.window_id]
        assert np.allclose([r[f"credit_{c}"] for c in NARROW_FEATURES], credits, atol=1e-12) and abs(r.base - base) < 1e-12
    assert all(abs(r.base + sum(r[f"credit_{c}"] for c in NARROW_FEATURES) - r.probability_1) < 1e-9 for r in got.values())


def pooled(points):
    """The rising values closest to the labels at each score, in order, by pooling neighbours that fall."""
    blocks = []  # mean label, rows, scores
    for labels in points:
        blocks.append([np.mean(labels), len(labels), 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, m, i), (b, n, j) = blocks[-2:]
            blocks[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return [value for value, _, scores in blocks for _ in range(scores)]


def test_calibration_is_the_best_rising_one(spark, sf01):
    path = fresh_path(spark, "models", "calibration-test")
    got = S.calibrate_activity_model(spark, sf01, path).orderBy("probability_1").collect()
    assert all(a.calibrated_1 <= b.calibrated_1 + 1e-12 for a, b in zip(got, got[1:]))
    miss = lambda name: np.mean([(r[name] - r.activity) ** 2 for r in got])
    assert miss("calibrated_1") <= miss("probability_1") + 0.02
    known = ML.load_model(path).transform(A.labelled_windows(spark, sf01).where("usable AND bucket BETWEEN 70 AND 84")).collect()
    by_score = {}
    for r in known:
        by_score.setdefault(float(r.probability[1]), []).append(r)
    ordered = [by_score[s] for s in sorted(by_score)]
    assert np.allclose([rows[0].calibrated_1 for rows in ordered], pooled([[r.activity for r in rows] for rows in ordered]))


def test_slim_model_keeps_its_features(spark, sf001):
    path = fresh_path(spark, "models", "slim-test")
    rows = {r.num_features: r for r in S.slim_har_model(spark, sf001, path).collect()}
    chosen = [r for r in rows.values() if r.chosen]
    good = [k for k, r in rows.items() if not r.validation_rows or r.validation_accuracy >= rows[561].validation_accuracy - 0.02]
    assert len(chosen) == 1 and chosen[0].num_features == (min(good) if rows[561].validation_rows else 561)
    assert len(ML.feature_names(ML.load_model(path))) == chosen[0].num_features
    assert [r.test_accuracy is None for r in rows.values()] == [not r.chosen for r in rows.values()]
