"""Cross-validated accuracy of many tree settings from one tree per fold.

Stricter settings only cut a loosely grown tree short.  A fold's tree therefore
grows once, and every node knows which settings still reach it: those that stop
there label its held-out rows, and a node that no setting splits is not grown
any further.  While a node holds more rows than one task should, all tasks split
it together.  Its rows are then dealt by node, and each task finishes its nodes
alone, so that only one number per setting leaves it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.trees import _binned, _gini, candidate_thresholds, grow_tree

FINISH_ROWS = 200_000  # training rows of a node that one task takes over
CELLS = 500_000  # histogram cells that a task fills at once


def level_splits(bins: np.ndarray, label: np.ndarray, node: np.ndarray, counts: np.ndarray, cuts: np.ndarray,
                 total: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, bin and weighted impurity decrease of the best split of every node; -inf where none is possible.

    ``node`` numbers the training rows' nodes, ``counts`` holds their rows per
    label and ``cuts`` the number of thresholds per feature.
    """
    n_features, width = len(cuts), int(cuts.max(initial=0)) + 1
    feature, cut, gain = np.zeros(len(counts), dtype=int), np.zeros(len(counts), dtype=int), np.full(len(counts), -np.inf)
    order = np.argsort(node, kind="stable")
    ends = np.searchsorted(node[order], np.arange(len(counts) + 1))
    step = max(1, CELLS // (n_features * width))
    for low in range(0, len(counts), step):
        high = min(low + step, len(counts))
        rows = order[ends[low]:ends[high]]
        slot = ((node[rows] - low)[:, None] * n_features + np.arange(n_features)) * width + bins[rows]
        shape = (high - low, n_features, width)
        size = (high - low) * n_features * width
        both, ones = (np.bincount(s.ravel(), minlength=size).reshape(shape) for s in (slot, slot[label[rows] == 1]))
        left = np.stack([both - ones, ones], axis=-1).cumsum(axis=2)[:, :, :-1].astype(float)
        parent = counts[low:high, None, None, :]
        right = parent - left
        n_left, n_right, n = left.sum(axis=-1), right.sum(axis=-1), parent.sum(axis=-1)
        decrease = (n / total) * (_gini(parent) - (n_left * _gini(left) + n_right * _gini(right)) / n)
        decrease = np.where((n_left > 0) & (n_right > 0), decrease, -np.inf)
        for f in np.flatnonzero(cuts):
            at = decrease[:, f].argmax(axis=1)
            found = decrease[np.arange(high - low), f, at]
            better = found > gain[low:high] + 1e-15
            gain[low:high][better], feature[low:high][better], cut[low:high][better] = found[better], f, at[better]
    return feature, cut, gain


def setting_hits(bins: np.ndarray, label: np.ndarray, held: np.ndarray, reaching: np.ndarray, depth: int,
                 settings: np.ndarray, cuts: np.ndarray, total: float) -> np.ndarray:
    """Held-out rows below one node that each of ``settings`` labels right, for the settings ``reaching`` the node."""
    hits, node, reached = np.zeros(len(settings), dtype=np.int64), np.zeros(len(label), dtype=int), reaching[None, :]
    most_depth, least_rows, least_gain = settings.T
    while len(label):
        counts, asked = (np.bincount(2 * node[side] + label[side], minlength=2 * len(reached)).reshape(-1, 2)
                         for side in (~held, held))
        right = asked[np.arange(len(asked)), counts.argmax(axis=1)]
        splits = reached & (depth < most_depth) & (counts.sum(axis=1)[:, None] >= least_rows)
        tried = np.flatnonzero(splits.any(axis=1) & (counts.min(axis=1) > 0) & (asked.sum(axis=1) > 0))
        number = np.full(len(reached), -1)
        number[tried] = np.arange(len(tried))
        learning = ~held & (number[node] >= 0)
        found = level_splits(bins[learning], label[learning], number[node[learning]], counts[tried].astype(float), cuts, total)
        feature, cut, gain = np.zeros(len(reached), dtype=int), np.zeros(len(reached), dtype=int), np.full(len(reached), -np.inf)
        feature[tried], cut[tried], gain[tried] = found
        splits &= (gain[:, None] >= least_gain) & (gain[:, None] > -np.inf)
        hits += right @ (reached & ~splits)
        grown = splits.any(axis=1)
        number = np.cumsum(grown) - 1
        rows = np.flatnonzero(grown[node])
        bins, label, held, node = bins[rows], label[rows], held[rows], node[rows]
        node = 2 * number[node] + (bins[np.arange(len(rows)), feature[node]] > cut[node])
        reached, depth = np.repeat(splits[grown], 2, axis=0), depth + 1
    return hits


def grid_accuracies(df: DataFrame, features: Sequence[str], label: str, fold: str, folds: int,
                    settings: Sequence[tuple[int, int, float]], max_bins: int = 256, finish_rows: int = FINISH_ROWS) -> np.ndarray:
    """Mean held-out accuracy of each (depth, rows to split, impurity decrease) over ``folds`` folds.

    Features and the label, 0 or 1, must not be null.  A fold without held-out rows counts as 0.
    """
    features, grid = list(features), np.array(settings, dtype=float)
    hits, sizes = np.zeros((folds, len(grid))), np.zeros(folds)
    for row in df.groupBy(fold).count().collect():
        sizes[row[fold]] = row["count"]
    parts, plans = [], {}
    for k in range(folds):
        fit = df.where(F.col(fold) != k)
        thresholds, total = candidate_thresholds(fit, features, max_bins), sizes.sum() - sizes[k]
        cuts = np.array([len(t) for t in thresholds])
        rows = df.withColumns({"_held": F.col(fold) == k, "_label": F.col(label).cast("int"), "_fold": F.lit(k)})
        if total <= finish_rows:
            plans[k, 0] = np.ones(len(grid), dtype=bool), 0, cuts, total
            placed = _binned(rows, features, thresholds).withColumn("_node", F.lit(0).cast("long"))
        else:
            top = grow_tree(fit, features, label, max_depth=int(grid[:, 0].max()), min_samples_split=finish_rows + 1,
                            thresholds=thresholds)
            placed = top.with_leaf(_binned(rows, features, thresholds).drop("_bins"), "_node")
            placed = _binned(placed, features, thresholds)
            asked = {node: np.zeros(2) for node in top.nodes}
            for row in placed.where("_held").groupBy("_node", "_label").count().collect():
                node = row["_node"]
                while node >= 0:
                    asked[node][row["_label"]] += row["count"]
                    node = (node - 1) // 2 if node else -1
            reached = {0: np.ones(len(grid), dtype=bool)}
            for number, node in sorted(top.nodes.items()):
                if node.children is None:
                    plans[k, number] = reached[number], node.depth, cuts, total
                    continue
                splits = reached[number] & (node.depth < grid[:, 0]) & (node.n_rows >= grid[:, 1]) & (node.gain >= grid[:, 2])
                hits[k] += (reached[number] & ~splits) * asked[number][node.prediction]
                reached |= dict.fromkeys(node.children, splits)
        parts.append(placed.select("_fold", "_node", "_bins", "_label", "_held"))

    def finish(key: tuple, rows: pa.Table) -> pa.Table:
        reaching, depth, cuts, total = plans[key[0].as_py(), key[1].as_py()]
        bins = pc.list_flatten(rows["_bins"]).to_numpy().reshape(len(rows), -1)
        found = setting_hits(np.minimum(bins, cuts), rows["_label"].to_numpy(), rows["_held"].to_numpy(), reaching, depth,
                             grid, cuts, total)
        return pa.table({"fold": pa.array([key[0].as_py()], pa.int32()), "hits": pa.array([found.tolist()], pa.list_(pa.int64()))})

    dealt = reduce(DataFrame.unionAll, parts)
    for row in dealt.groupBy("_fold", "_node").applyInArrow(finish, "fold int, hits array<bigint>").collect():
        hits[row["fold"]] += row["hits"]
    return np.divide(hits, sizes[:, None], out=np.zeros_like(hits), where=sizes[:, None] > 0).sum(axis=0) / folds
