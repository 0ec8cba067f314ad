"""Gradient boosting of regression trees, for squared and for quantile (pinball) loss.

Spark's own boosting knows neither quantiles nor penalties on leaf values, so the rounds are run
here (Friedman, 2001): each tree is grown on the loss's gradient, over a share of the rows and
columns, and the leaves then get the loss's own optimum, drawn towards 0 by the penalties.

Features are cut into bins once, before the first round. The rows stay in blocks on the executors; a
level of a tree is one job, which adds up the gradient by node, feature and bin.

The fitted trees become a table of nodes. It gives hundreds of trees' estimates in one pass over
Arrow batches, in fitting as in scoring, so plans stay as short at the last round as at the first.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tabreg.functions.shipping import ship_by_value

SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")
#: Rows scored at once, so that rows x trees stay in a processor's cache.
ROWS_AT_ONCE = 512
#: Bins a feature, as in MLlib's trees.
BINS = 32
#: Most values that stand for a set of numbers when its quantiles are wanted.
SUMMARY = 4000
#: Results of more blocks than this are first merged on the executors.
BLOCKS_AT_DRIVER = 64


@dataclass(frozen=True)
class BoostSettings:
    rounds: int = 300
    learning_rate: float = 0.1
    max_depth: int = 3
    row_share: float = 0.8
    column_share: float = 0.8
    l1: float = 0.1
    l2: float = 1.0
    seed: int = 42


@dataclass
class BoostedTrees:
    """start + the value of each tree's leaf. Trees are complete: node i's children are 2i + 1 and 2i + 2.

    features, thresholds: one row of inner nodes a tree (x <= threshold goes left); leaves: one row
    of leaf values a tree, from left to right.
    """
    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def empty(cls, start: float, depth: int) -> "BoostedTrees":
        return cls(start, np.zeros((0, (1 << depth) - 1), np.int32), np.zeros((0, (1 << depth) - 1)), np.zeros((0, 1 << depth)))

    def add(self, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray) -> None:
        self.features = np.vstack([self.features, features])
        self.thresholds = np.vstack([self.thresholds, thresholds])
        self.leaves = np.vstack([self.leaves, leaves])

    def later(self, first: int) -> "BoostedTrees":
        """The trees from number `first` on, starting at 0."""
        return BoostedTrees(0.0, self.features[first:], self.thresholds[first:], self.leaves[first:])

    def predict(self, x: np.ndarray) -> np.ndarray:
        trees, inner = np.arange(len(self.leaves)), self.features.shape[1]
        out = np.full(len(x), self.start)
        for begin in range(0, len(x) if len(trees) else 0, ROWS_AT_ONCE):
            part = x[begin:begin + ROWS_AT_ONCE]
            rows, node = np.arange(len(part))[:, None], np.zeros((len(part), len(trees)), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (part[rows, self.features[trees, node]] > self.thresholds[trees, node])
            out[begin:begin + ROWS_AT_ONCE] += self.leaves[trees, node - inner].sum(1)
        return out


@dataclass
class GrownTree:
    """A tree as MLlib grew it, laid out as a complete one."""
    features: np.ndarray
    thresholds: np.ndarray
    #: For each bottom place, the number of MLlib's leaf, counted from left to right.
    leaf: np.ndarray
    means: list[float] = field(default_factory=list)


def grown_tree(description: str, depth: int) -> GrownTree:
    """The nodes of a fitted MLlib tree, from its `toDebugString`; places below a leaf repeat it."""
    lines = iter(line.strip() for line in description.splitlines()[1:] if line.strip())
    tree = GrownTree(np.zeros((1 << depth) - 1, np.int32), np.full((1 << depth) - 1, np.inf), np.zeros(1 << depth, int))

    def read(node: int, level: int) -> None:
        line = next(lines)
        split = SPLIT.match(line)
        if split:
            tree.features[node], tree.thresholds[node] = int(split[1]), float(split[2])
            read(2 * node + 1, level + 1)
            next(lines)  # the matching "Else"
            read(2 * node + 2, level + 1)
        else:
            width = 1 << (depth - level)
            first = (node + 1) * width - (1 << depth)
            tree.leaf[first:first + width] = len(tree.means)
            tree.means.append(float(line.removeprefix("Predict:")))

    read(0, 0)
    return tree


def leaf_value(centre: float, rows: int, l1: float, l2: float) -> float:
    """The leaf's optimum (mean or quantile of its residuals) drawn to 0 by the penalties."""
    total = centre * rows
    return float(np.sign(total) * max(abs(total) - l1, 0.0) / (rows + l2))


def matrix_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def summary(values: np.ndarray, weights: np.ndarray, size: int = SUMMARY) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order and their weights; of more than `size`, some at equal steps of weight.

    Each value that is kept then stands for itself and those between it and the one before.
    """
    order = np.argsort(values, kind="stable")
    values, weights = values[order], weights[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    if len(first):
        values, weights = values[first], np.add.reduceat(weights, first)
    if len(values) > size:
        ends = np.cumsum(weights)
        kept = np.unique(np.searchsorted(ends, np.arange(1, size + 1) * (ends[-1] / size)).clip(max=len(ends) - 1))
        values, weights = values[kept], np.diff(ends[kept], prepend=0)
    return values, weights


def merged(one: list, other: list) -> list:
    return [summary(*map(np.concatenate, zip(a, b))) for a, b in zip(one, other)]


def combined(parts: RDD, merge: Callable):
    return parts.treeReduce(merge, depth=1 if parts.getNumPartitions() <= BLOCKS_AT_DRIVER else 2)


def bin_limits(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Upper limits of a feature's bins but the last, halfway between two values; inf where there are fewer."""
    ends, limits = np.cumsum(weights), np.full(BINS - 1, np.inf)
    last = (np.arange(len(values)) if len(values) <= BINS else
            np.unique(np.searchsorted(ends, np.arange(1, BINS) * (ends[-1] / BINS))))
    last = last[last < len(values) - 1]
    limits[:len(last)] = (values[last] + values[last + 1]) / 2
    return limits


@dataclass
class Block:
    """Rows of a table: each feature's bin, the label, the random number and the estimate so far."""
    bins: np.ndarray
    y: np.ndarray
    draw: np.ndarray
    estimate: np.ndarray


def blocks_of(rows: DataFrame) -> RDD:
    """The features, labels and random numbers of `rows`, an Arrow batch at a time."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                found = [matrix_of(batch.column(0)), *(batch.column(i).to_numpy() for i in (1, 2))]
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in found], ["x", "y", "draw"])

    def opened(row):
        y = np.frombuffer(row.y)
        return np.frombuffer(row.x).reshape(len(y), -1), y, np.frombuffer(row.draw, np.int64)

    return rows.select("x", "y", "draw").mapInArrow(run, "x binary, y binary, draw binary").rdd.map(opened)


def drawn(draw: np.ndarray, turn: int, share: float) -> np.ndarray:
    """The places of the rows that a round uses."""
    draw = draw.astype(np.uint64) + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64))
    draw = (draw ^ draw >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    draw = (draw ^ draw >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return np.flatnonzero((draw >> np.uint64(11)).astype(float) / (1 << 53) < share)


def places(bins: np.ndarray, features: np.ndarray, cuts: np.ndarray, level: int) -> np.ndarray:
    """Each row's node of a level, counted from the left."""
    rows, node = np.arange(len(bins)), np.zeros(len(bins), np.int64)
    for _ in range(level):
        node = 2 * node + 1 + (bins[rows, features[node]] > cuts[node])
    return node - ((1 << level) - 1)


def gradient_sums(bins: np.ndarray, gradient: np.ndarray, place: np.ndarray, nodes: int) -> np.ndarray:
    """Rows and summed gradient by node, feature and bin. Most indicators are in bin 0, which gets what is left."""
    width = bins.shape[1]
    size = nodes * width * BINS
    found = np.zeros((2, size))
    for begin in range(0, len(bins), 8 * ROWS_AT_ONCE):
        part = slice(begin, begin + 8 * ROWS_AT_ONCE)
        flat = bins[part].ravel()
        at = np.flatnonzero(flat != 0)
        row = at // width
        keys = (place[part] - np.arange(len(place[part])))[row] * (width * BINS) + at * BINS + flat[at]
        found[0] += np.bincount(keys, minlength=size)
        found[1] += np.bincount(keys, gradient[part][row], size)
    found = found.reshape(2, nodes, width, BINS)
    whole = np.stack([np.bincount(place, weights, nodes) for weights in (None, gradient)])
    found[..., 0] = whole[..., None] - found.sum(3)
    return found


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node the feature and last bin to the left that lower the variance most; BINS where none does."""
    left = np.cumsum(sums, 3)
    whole = left[..., -1:]
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        before = np.nan_to_num(whole[1]**2 / whole[0])
        gain = left[1]**2 / left[0] + right[1]**2 / right[0] - before
    gain[~((left[0] > 0) & (right[0] > 0) & (gain > 1e-10 * (1 + before)))] = 0
    gain = gain.reshape(len(gain), -1)
    best = gain.argmax(1)
    return best // BINS, np.where(gain.max(1) > 0, best % BINS, BINS)


def fit_boosted(rows: DataFrame, settings: BoostSettings, quantile: float | None = None,
                store_every: int = 10) -> BoostedTrees:
    """Boosted trees for `y` from the feature array `x`, on every row of `rows`.

    rows: x, y and draw (a random long of the row, which decides the rounds that use it). With a
    `quantile` the pinball loss is minimised, else the squared loss. Every `store_every` rounds the
    estimates so far are stored with the rows, so a round never applies more trees.
    """
    centre = F.avg("y") if quantile is None else F.percentile_approx("y", quantile, 10_000)
    start = rows.agg(centre).first()[0]
    if start is None:
        raise ValueError("no rows to fit")
    model, known = (BoostedTrees.empty(value, settings.max_depth) for value in (float(start), 0.0))
    raw = blocks_of(rows)
    limits = np.array([bin_limits(*found) for found in combined(
        raw.map(lambda block: [summary(column, np.ones(len(column)), 32 * BINS) for column in block[0].T]), merged)])

    def binned(block):
        x, y, draw = block
        bins = np.stack([np.searchsorted(limit, column) for limit, column in zip(limits, x.T)], 1).astype(np.uint8)
        return Block(bins, y, draw, np.full(len(y), model.start))

    blocks, stored = raw.map(binned).persist(StorageLevel.MEMORY_AND_DISK), 0
    random = np.random.default_rng(settings.seed)
    used = max(1, round(settings.column_share * len(limits)))
    inner = (1 << settings.max_depth) - 1
    for turn in range(settings.rounds):
        if turn - stored == store_every:
            blocks, stored = with_trees(blocks, known.later(stored)), turn
        later, columns = known.later(stored), np.sort(random.choice(len(limits), used, replace=False))
        features, cuts = np.zeros(inner, np.int32), np.full(inner, BINS)

        def chosen(block, turn=turn, later=later):
            at = drawn(block.draw, turn, settings.row_share)
            bins = block.bins[at]
            return bins, block.y[at] - block.estimate[at] - later.predict(bins)

        for level in range(settings.max_depth):
            def level_sums(block):
                bins, r = chosen(block)
                gradient = r if quantile is None else np.where(r > 0, quantile, quantile - 1.0)
                return gradient_sums(bins[:, columns], gradient, places(bins, features, cuts, level), 1 << level)

            nodes = slice((1 << level) - 1, (2 << level) - 1)
            split, cuts[nodes] = best_splits(combined(blocks.map(level_sums), np.add))
            features[nodes] = columns[split]

        def leaf_residuals(block):
            bins, r = chosen(block)
            leaf = places(bins, features, cuts, settings.max_depth)
            if quantile is None:
                return np.stack([np.bincount(leaf, w, inner + 1) for w in (None, r)])
            return [summary(r[leaf == i], np.ones((leaf == i).sum())) for i in range(inner + 1)]

        if quantile is None:
            n, total = combined(blocks.map(leaf_residuals), np.add)
            centres = total / np.maximum(n, 1)
        else:
            found = combined(blocks.map(leaf_residuals), merged)
            n = [weights.sum() for _, weights in found]
            centres = [values[np.searchsorted(np.cumsum(weights), np.ceil(quantile * weights.sum()))] if len(values) else 0.0
                       for values, weights in found]
        leaves = settings.learning_rate * np.array([leaf_value(c, k, settings.l1, settings.l2) for c, k in zip(centres, n)])
        known.add(features, cuts, leaves)
        model.add(features, np.where(cuts < BINS - 1, limits[features, np.minimum(cuts, BINS - 2)], np.inf), leaves)
    blocks.unpersist()
    return model


def with_trees(blocks: RDD, trees: BoostedTrees) -> RDD:
    """The same blocks with the trees' values in their estimates; the old ones are let go."""
    new = blocks.map(lambda b: Block(b.bins, b.y, b.draw, b.estimate + trees.predict(b.bins))).persist(StorageLevel.MEMORY_AND_DISK)
    new.count()
    blocks.unpersist()
    return new


def with_estimates(rows: DataFrame, models: dict[str, BoostedTrees], x: str = "x") -> DataFrame:
    """All rows with one column for each model's estimate, in one narrow pass."""
    place = rows.columns.index(x)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                features = matrix_of(batch.column(place))
                yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(m.predict(features)) for m in models.values())],
                                                 [*batch.schema.names, *models])

    return rows.mapInArrow(run, T.StructType([*rows.schema, *(T.StructField(name, T.DoubleType()) for name in models)]))


TREES = "model string, start double, tree int, features array<int>, thresholds array<double>, leaves array<double>"


def save_boosted(spark: SparkSession, models: dict[str, BoostedTrees], path: str) -> None:
    """Write the models as one table, a row a tree."""
    rows = [(name, m.start, i, m.features[i].tolist(), m.thresholds[i].tolist(), m.leaves[i].tolist())
            for name, m in models.items() for i in range(len(m.leaves))]
    spark.createDataFrame(rows, TREES).coalesce(1).write.mode("overwrite").parquet(path)


def load_boosted(spark: SparkSession, path: str) -> dict[str, BoostedTrees]:
    rows = sorted(spark.read.schema(TREES).parquet(path).collect(), key=lambda r: (r["model"], r["tree"]))
    found: dict[str, list] = {}
    for row in rows:
        found.setdefault(row["model"], []).append(row)
    return {name: BoostedTrees(trees[0]["start"], np.array([t["features"] for t in trees], np.int32),
                               np.array([t["thresholds"] for t in trees]), np.array([t["leaves"] for t in trees]))
            for name, trees in found.items()}


ship_by_value(__name__)
