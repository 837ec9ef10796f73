"""Path-dependent tree Shapley values for the boosted-tree model, computed on the executors.

The values are those of path-dependent TreeSHAP (Lundberg et al., 2020), with the training rows
reaching each node (``rawCount``) as its cover. The trees (trees x nodes, bounded by the tree count
and depth) travel to the tasks inside the function; rows stream through ``mapInPandas`` in Arrow
batches. On the way down a tree, each distinct feature of the path carries its share of the cover
and which rows meet its conditions. A leaf turns these into weights by a short exact quadrature, whose
cost grows with depth squared, however deep the trees are. In shallow trees that is done once for each
outcome of the splits, and rows look their values up.

The model's probability is ``1 / (1 + exp(-2 m))`` with ``m`` the weighted sum of tree outputs, so
log-odds are ``2 m``: every tree's values are scaled by twice its weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd

BLOCK = 4096  # rows scored together, which bounds memory
SPLITS = 9  # outcomes of so many splits are tabulated together


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    scale: float  # 2 x tree weight: converts tree output to log-odds

    @cached_property
    def tables(self) -> tuple[list[tuple[list[int], np.ndarray, np.ndarray]], set[int]]:
        return tabulate(self)

    def expected(self) -> float:
        leaves = self.left < 0
        return float(np.sum(self.cover[leaves] * self.value[leaves]) / self.cover[0])


def trees_from_rows(rows: list[dict]) -> list[Tree]:
    """Build trees from (tree, weight, node, left, right, feature, threshold, value, cover) rows."""
    by_tree: dict[int, list[dict]] = {}
    for r in rows:
        by_tree.setdefault(int(r["tree"]), []).append(r)
    out = []
    for t in sorted(by_tree):
        nodes = sorted(by_tree[t], key=lambda r: r["node"])
        n = max(r["node"] for r in nodes) + 1
        arr = {k: np.zeros(n) for k in ("threshold", "value", "cover")}
        left = -np.ones(n, dtype=np.int64)
        right = -np.ones(n, dtype=np.int64)
        feature = -np.ones(n, dtype=np.int64)
        for r in nodes:
            i = r["node"]
            left[i], right[i], feature[i] = r["left"], r["right"], r["feature"]
            arr["threshold"][i] = r["threshold"] if r["threshold"] is not None else 0.0
            arr["value"][i] = r["value"]
            arr["cover"][i] = r["cover"]
        out.append(Tree(left, right, feature, arr["threshold"], arr["value"], arr["cover"], 2.0 * float(nodes[0]["weight"])))
    return out


def leaf_weights(zero: np.ndarray, met: np.ndarray) -> np.ndarray:
    """Weight of every path feature at one leaf: (features, rows), for cover ratios ``zero`` and ``met`` conditions.

    Subsets of the other features count by their size, s!(k-1-s)!/k!, which is the integral of
    t^s (1-t)^(k-1-s). Their sum is thus the integral of a product with one factor per other feature,
    a polynomial that Gauss-Legendre nodes integrate exactly.
    """
    k = len(zero)
    nodes, weights = np.polynomial.legendre.leggauss((k + 1) // 2)
    t = ((nodes + 1) / 2)[:, None, None]
    factor = (1 - t) * zero[None, :, None] + t * met[None]
    others = np.ones_like(factor)
    others[:, 1:] = np.cumprod(factor[:, :-1], axis=1)
    others[:, :-1] *= np.cumprod(factor[:, :0:-1], axis=1)[:, ::-1]
    return np.tensordot(weights / 2, others, 1)


def leaf_shares(zero: np.ndarray, met: np.ndarray) -> np.ndarray:
    """Share of one leaf's value for every path feature and row; ``met`` holds which conditions a row meets.

    Rows that meet the same conditions have the same shares, so where there are fewer such sets than
    rows, each set is worked out once and looked up.
    """
    k, n = met.shape
    if k >= 16 or 1 << k >= n:
        return (met - zero[:, None]) * leaf_weights(zero, met.astype(float))
    bits = np.arange(k, dtype=np.uint16)[:, None]
    sets = (np.arange(1 << k) >> bits & 1).astype(float)
    number = np.bitwise_or.reduce(met.astype(np.uint16) << bits, axis=0)
    return ((sets - zero[:, None]) * leaf_weights(zero, sets))[:, number]


def add_leaves(tree: Tree, goes_left: Callable[[int], np.ndarray], total: np.ndarray, into: set[int]) -> None:
    """Add the Shapley values of the leaves among the nodes ``into`` to ``total`` (features, rows).

    ``goes_left`` says for a split which rows go left; ``into`` also holds all nodes above these leaves.
    """

    def walk(node: int, path: dict[int, tuple[float, np.ndarray]]) -> None:
        if tree.left[node] < 0:
            if path:
                zero = np.array([z for z, _ in path.values()])
                met = np.array([m for _, m in path.values()])
                total[list(path)] += tree.scale * tree.value[node] * leaf_shares(zero, met)
            return
        f = int(tree.feature[node])
        zero, met = path.get(f, (1.0, np.ones(total.shape[1], dtype=bool)))
        left = goes_left(node)
        for child, taken in ((int(tree.left[node]), left), (int(tree.right[node]), ~left)):
            if child in into:
                walk(child, path | {f: (zero * tree.cover[child] / tree.cover[node], met & taken)})

    walk(0, {})


def tabulate(tree: Tree) -> tuple[list[tuple[list[int], np.ndarray, np.ndarray]], set[int]]:
    """Tables of (splits, features, values) for every outcome of a few splits, and the nodes that have none.

    A row's values depend on the outcomes of a tree's splits alone. Leaves with at most `SPLITS` splits
    above and between them share a table; the rest lie too deep and are worked out for each row.
    """
    tables, deep = [], set()
    stack: list[tuple[int, list[int]]] = [(0, [])]
    while stack:
        node, above = stack.pop()
        below = [node]
        for n in below:  # grows while it is read; a large subtree needn't be listed whole
            if tree.left[n] >= 0 and len(below) <= 2 * SPLITS:
                below += [int(tree.left[n]), int(tree.right[n])]
        splits = above + [n for n in below if tree.left[n] >= 0]
        if len(splits) <= SPLITS:
            if splits:
                case, bit = np.arange(1 << len(splits)), {n: k for k, n in enumerate(splits)}
                values = np.zeros((int(tree.feature.max()) + 1, len(case)))
                add_leaves(tree, lambda n: (case >> bit[n] & 1).astype(bool), values, {*above, *below})
                features = np.unique(tree.feature[splits])
                tables.append((splits, features, values[features]))
        elif tree.left[node] < 0:
            deep |= {node, *above}
        else:
            stack += [(int(child), [*above, node]) for child in (tree.left[node], tree.right[node])]
    return tables, deep


def add_tree(tree: Tree, x: np.ndarray, total: np.ndarray) -> None:
    """Add one tree's log-odds Shapley values for the columns of ``x`` (features, rows) to ``total``."""
    tables, deep = tree.tables

    @cache
    def goes_left(node: int) -> np.ndarray:
        # Same rule as the learner: a value at or below the threshold goes left.
        return x[tree.feature[node]] <= tree.threshold[node]

    for splits, features, values in tables:
        case = np.zeros(x.shape[1], dtype=np.int64)
        for k, node in enumerate(splits):
            case += goes_left(node).astype(np.int64) << k
        total[features] += values.take(case, axis=1)
    if deep:
        add_leaves(tree, goes_left, total, deep)


def shap_matrix(trees: list[Tree], x: np.ndarray) -> tuple[np.ndarray, float]:
    """(rows x features) log-odds Shapley values and the base value for a batch of filled rows."""
    total = np.zeros((x.shape[1], x.shape[0]))
    for at in range(0, len(x), BLOCK):
        block = np.ascontiguousarray(x[at : at + BLOCK].T)
        for tree in trees:
            add_tree(tree, block, total[:, at : at + BLOCK])
    return total.T, sum(tree.scale * tree.expected() for tree in trees)


def shap_rows(trees: list[Tree], features: list[str], keep: list[str]):
    """A ``mapInPandas`` function: (keep..., features...) rows in, long (keep..., feature, value,
    shap, base_value) rows out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[features].to_numpy(dtype=float)
            phi, base = shap_matrix(trees, x)
            n, m = x.shape
            out = {k: np.repeat(pdf[k].to_numpy(), m) for k in keep}
            out["feature"] = np.tile(np.array(features, dtype=object), n)
            out["value"] = x.reshape(-1)
            out["shap"] = phi.reshape(-1)
            out["base_value"] = np.full(n * m, base)
            yield pd.DataFrame(out)

    return run


def shap_sizes(trees: list[Tree], features: list[str]):
    """A ``mapInPandas`` function: rows of features in, each feature's number of rows and sum of absolute values out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = 0, np.zeros(len(features))
        for pdf in batches:
            n += len(pdf)
            total += np.abs(shap_matrix(trees, pdf[features].to_numpy(dtype=float))[0]).sum(axis=0)
        if n:
            yield pd.DataFrame({"feature": features, "n": n, "total": total})

    return run
