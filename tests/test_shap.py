"""Tree Shapley values add up to the model's log-odds and equal exact subset enumeration."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from featurescreen.operators import model, shap


def subset_shap(trees, row):
    """Shapley values by definition: the worth of every subset of features, with the rest averaged by cover."""
    m = len(row)

    def worth(tree, present, node=0):
        left, right = int(tree.left[node]), int(tree.right[node])
        if left < 0:
            return tree.value[node]
        f = int(tree.feature[node])
        if present >> f & 1:
            return worth(tree, present, left if row[f] <= tree.threshold[node] else right)
        return (tree.cover[left] * worth(tree, present, left) + tree.cover[right] * worth(tree, present, right)) / tree.cover[node]

    worths = [sum(t.scale * worth(t, s) for t in trees) for s in range(2**m)]
    share = [math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m) for k in range(m)]
    return np.array([sum(share[s.bit_count()] * (worths[s | 1 << i] - worths[s]) for s in range(2**m) if not s >> i & 1) for i in range(m)])


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        a, b, c = rng.uniform(0, 10), rng.uniform(0, 5), rng.choice([0.0, 1.0, None])
        logit = 0.6 * a - 1.2 * b + (1.5 if c == 1.0 else 0.0) - 2
        t = 1 if rng.random() < 1 / (1 + math.exp(-logit)) else 0
        rows.append((i, a, b, c, t))
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, target int")
    params = {"max_depth": 3, "n_estimators": 5, "learning_rate": 0.3, "subsample": 1.0, "random_state": 7}
    fm = model.fit(df, ["a", "b", "c"], "target", params, -9999.0)
    model.save(fm, str(tmp_path_factory.mktemp("model") / "m"))
    return fm, df


def test_additivity_and_brute_force(spark, fitted):
    fm, df = fitted
    trees = shap.trees_from_rows([r.asDict() for r in model.tree_table(spark, fm).collect()])
    scored = model.score(fm, df, ["id"], -9999.0).join(df, "id").orderBy("id").limit(40).collect()
    x = np.array([[r["a"], r["b"], -9999.0 if r["c"] is None else r["c"]] for r in scored])
    phi, base = shap.shap_matrix(trees, x)
    for i, r in enumerate(scored):
        logit = math.log(r["score"] / (1 - r["score"]))
        assert base + phi[i].sum() == pytest.approx(logit, abs=1e-6)
    for i in range(5):
        assert phi[i] == pytest.approx(subset_shap(trees, x[i]), abs=1e-9)


def test_unused_feature_gets_zero(spark, fitted):
    fm, _ = fitted
    trees = shap.trees_from_rows([r.asDict() for r in model.tree_table(spark, fm).collect()])
    used = {int(f) for t in trees for f in t.feature[t.left >= 0]}
    x = np.array([[5.0, 2.0, 1.0], [1.0, 4.0, -9999.0]])
    phi, _ = shap.shap_matrix(trees, x)
    for j in range(3):
        if j not in used:
            assert np.all(phi[:, j] == 0)


def random_tree(rng, depth, n_features):
    """A full tree of the given depth with random splits; a path may split on a feature more than once."""
    n, inner = 2 ** (depth + 1) - 1, 2**depth - 1
    node = np.arange(n)
    left, right = (np.where(node < inner, 2 * node + k, -1) for k in (1, 2))
    cover = np.zeros(n)
    cover[inner:] = rng.integers(1, 50, n - inner)
    for j in range(inner - 1, -1, -1):
        cover[j] = cover[left[j]] + cover[right[j]]
    return shap.Tree(left, right, rng.integers(0, n_features, n), rng.random(n), rng.normal(size=n), cover, 0.7)


@pytest.mark.parametrize("depth,n_features", [(0, 2), (1, 1), (4, 3), (10, 9)])
def test_deep_trees_match_subset_enumeration(depth, n_features):
    rng = np.random.default_rng(depth)
    trees = [random_tree(rng, depth, n_features)]
    x = rng.random((3, n_features))
    phi, _ = shap.shap_matrix(trees, x)
    for row, got in zip(x, phi):
        assert got == pytest.approx(subset_shap(trees, row), abs=1e-10)


def test_cost_does_not_double_with_each_level_of_a_path():
    """A path of 60 different features has 2^60 cases of met conditions."""
    depth = 60
    n = 2 * depth + 1
    left, right = -np.ones(n, dtype=int), -np.ones(n, dtype=int)
    left[: 2 * depth : 2], right[: 2 * depth : 2] = np.arange(1, n, 2), np.arange(2, n, 2)
    cover = np.array([depth + 1 - (j + 1) // 2 if j % 2 == 0 else 1 for j in range(n)], dtype=float)
    tree = shap.Tree(left, right, np.arange(n) // 2, np.full(n, 0.5), np.arange(n, dtype=float), cover, 1.0)
    x = np.random.default_rng(1).random((200, depth))
    phi, base = shap.shap_matrix([tree], x)
    for row, got in zip(x, phi):
        node = 0
        while left[node] >= 0:
            node = left[node] if row[node // 2] <= 0.5 else right[node]
        assert base + got.sum() == pytest.approx(tree.value[node])


def test_rows_that_meet_the_same_conditions_are_worked_out_once(monkeypatch):
    widths, plain = [], shap.leaf_weights
    monkeypatch.setattr(shap, "leaf_weights", lambda zero, met: widths.append(met.shape[1]) or plain(zero, met))
    rng = np.random.default_rng(5)
    zero, met = rng.random(4), rng.random((4, 1000)) < 0.5
    found = shap.leaf_shares(zero, met)
    assert widths == [16]
    assert np.allclose(found, (met - zero[:, None]) * plain(zero, met.astype(float)), rtol=0, atol=1e-12)


def test_shallow_trees_are_worked_out_once_for_all_rows(monkeypatch):
    calls, plain = [], shap.leaf_shares
    monkeypatch.setattr(shap, "leaf_shares", lambda zero, met: calls.append(met.shape[1]) or plain(zero, met))
    rng = np.random.default_rng(6)
    trees = [random_tree(rng, depth, 6) for depth in (2, 4, 5)]
    x = rng.random((3 * shap.BLOCK, 6))
    phi, _ = shap.shap_matrix(trees, x)
    assert len(calls) == 4 + 16 + 32  # once a leaf, not once a leaf and block
    for k in (0, shap.BLOCK, len(x) - 1):
        assert phi[k] == pytest.approx(subset_shap(trees, x[k]), abs=1e-10)


def test_importance_is_summed_by_task():
    rng = np.random.default_rng(8)
    trees, names = [random_tree(rng, 3, 4)], list("abcd")
    rows = pd.DataFrame(rng.random((50, 4)), columns=names)
    (found,) = shap.shap_sizes(trees, names)(iter([rows[:20], rows[20:]]))
    assert found["n"].tolist() == [50] * 4
    assert found["total"].to_numpy() == pytest.approx(sum(abs(subset_shap(trees, r)) for r in rows.to_numpy()), abs=1e-9)
    assert not list(shap.shap_sizes(trees, names)(iter([rows[:0]])))
