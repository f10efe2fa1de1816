"""Ensembles of decision trees, grown by Spark jobs on binned features.

MLlib has no multi-class boosting, no randomised cuts and no smallest size of
a node to split, so the forests and the boosted trees of this library grow here.

Features are cut once into at most ``BINS`` bins at their quantiles.  All
trees of a round then grow side by side.  A large node is split from
histograms: every task sums its own rows per bin, and one task per node adds
these sums up and picks the cut.  The rows of a small node go to one task,
packed, which grows everything below the node.  A node is large if it holds
more than ``TASK_ROWS`` rows, or if its rows take more bytes than the
histograms of all nodes below it.  So no task holds many more than
``TASK_ROWS`` rows at a time, what is sent is bounded by the number of nodes
however long the table, and a small training set needs one job per round
instead of one per level.

All chance comes from hashes of a row's id, the tree and the node, and
targets are rounded to a grid on which sums are exact.  The same rows
therefore give the same trees however they are partitioned, whatever
``TASK_ROWS`` is, and after a lost executor.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

BINS = 64
TASK_ROWS = 250_000
#: Nodes that one task splits together, and bytes of histograms that one task sums.
TOGETHER = 4096
HISTOGRAM_BYTES = 128 << 20
#: Boosting stages after which the scores of the rows are stored anew.
STORE_EVERY = 10

#: Rows that are hashed, or sent down a tree, at a time: their numbers stay in a processor's cache.
CACHED = 1 << 14

PACKED = "packed binary"
SENT = "slot int, bins binary, target binary, weight binary"
GROWN = ("tree int, node bigint, feature int, cut int, gain double, value array<double>, below bigint, "
         "above bigint")


@dataclass(frozen=True)
class Growth:
    """How a tree grows.  ``features`` of all features, drawn anew for each
    node, are tried (None: all).  ``class_weights`` is empty for a number as
    target.  ``steps`` is set for boosting: a leaf's value is then its Newton
    step for that many classes."""

    depth: int
    min_split: int = 2
    min_leaf: int = 1
    features: int | None = None
    random_cuts: bool = False
    class_weights: tuple[float, ...] = ()
    steps: int = 0
    seed: int = 42


def _hash(*parts) -> np.ndarray:
    """Well mixed 64-bit numbers from integers (arrays are broadcast)."""
    out = np.zeros(1, np.uint64)
    for part in parts:
        out = out ^ np.asarray(part).astype(np.uint64)
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
        out *= np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(29)
    return out


# Shares of rows that are drawn never, at most once, ... by Poisson draws with mean 1, as 53-bit numbers,
# and the number of draws by a number's first 16 bits (255: more bits are needed).
_SHARES = np.ceil(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])) * 2.0 ** 53).astype(np.uint64)
_FIRST = np.arange(1 << 16, dtype=np.uint64) << np.uint64(37)
_BY_FIRST = np.searchsorted(_SHARES, _FIRST, side="right").astype(np.uint8)
_BY_FIRST[np.searchsorted(_SHARES, _FIRST + np.uint64((1 << 37) - 1), side="right") != _BY_FIRST] = 255


def _draws(seed: int, tree: int, ids: np.ndarray) -> np.ndarray:
    """How often each row is drawn for a tree: Poisson with mean 1."""
    out = np.empty(len(ids), np.uint8)
    for i in range(0, len(ids), CACHED):
        chance = _hash(seed, tree, ids[i:i + CACHED])
        chance >>= np.uint64(11)
        drawn = _BY_FIRST[(chance >> np.uint64(37)).view(np.int64)]
        unclear = np.flatnonzero(drawn == 255)
        drawn[unclear] = np.searchsorted(_SHARES, chance[unclear], side="right")
        out[i:i + CACHED] = drawn
    return out


def _tried(g: Growth, tree: int, nodes: np.ndarray, features: int) -> np.ndarray:
    """The features tried at each node, one row per node."""
    if g.features is None or g.features >= features:
        return np.tile(np.arange(features), (len(nodes), 1))
    return np.argsort(_hash(g.seed, tree, nodes[:, None], np.arange(features)[None, :]), axis=1)[:, :g.features]


# Draws and rows are summed in one number: draws count this much, rows one.
_DRAW = float(1 << 26)


def _measured(target: np.ndarray, weight: np.ndarray | None, g: Growth) -> tuple[np.ndarray, np.ndarray | None]:
    """What ``_sums`` adds up for each row."""
    if weight is None:
        return target, None
    return target if g.class_weights else target * weight, weight * _DRAW + 1


def _added(cell: np.ndarray, cells: int, target: np.ndarray, counted: np.ndarray | None, g: Growth) -> list[np.ndarray]:
    """What ``_measured`` gives, added up per cell: one number for each class, or the target and one number."""
    if g.class_weights:
        return [np.bincount(cell * len(g.class_weights) + target, counted, cells * len(g.class_weights))]
    return [np.bincount(cell, target, cells), np.bincount(cell, counted, cells)]


def _parted(added: np.ndarray, drawn_apart: bool, g: Growth) -> np.ndarray:
    """Sums per cell from what ``_added`` gives (its arrays stand along the last axis but one): drawn rows per
    class, or target and drawn rows; then the number of rows, unless that is the same as the drawn rows."""
    if not drawn_apart:
        return np.moveaxis(added, -2, -1)
    both = added[..., -1, :].reshape(*added.shape[:-2], -1, len(g.class_weights) or 1)
    drawn = np.floor(both / _DRAW)
    rows = (both - drawn * _DRAW).sum(-1, keepdims=True)
    return np.concatenate([drawn, rows] if g.class_weights else [added[..., 0, :, None], drawn, rows], axis=-1)


def _sums(cell: np.ndarray, cells: int, target: np.ndarray, counted: np.ndarray | None, g: Growth) -> np.ndarray:
    return _parted(np.stack(_added(cell, cells, target, counted, g)), counted is not None, g)


def _purity(sums: np.ndarray, g: Growth) -> np.ndarray:
    """What a split should make larger: equal to the fall in Gini impurity, or in squared error."""
    if g.class_weights:
        weighted = sums[..., :-1] * np.array(g.class_weights)
        top, total = (weighted ** 2).sum(-1), weighted.sum(-1)
    else:
        top, total = sums[..., 0] ** 2, sums[..., 1]
    return np.divide(top, total, out=np.zeros_like(total), where=total > 0)


def _cuts(bins: np.ndarray, tree: int, nodes: np.ndarray, feature: np.ndarray, g: Growth):
    """The best cut of one feature per node from sums of shape (nodes, bins, sums): gain, cut, rows below."""
    below = np.cumsum(bins, axis=1)
    whole = below[:, -1:]
    above = whole - below
    gain = _purity(below, g) + _purity(above, g) - _purity(whole, g)
    allowed = (below[..., -1] >= g.min_leaf) & (above[..., -1] >= g.min_leaf)
    if g.random_cuts:
        held = bins[..., -1] > 0
        first, last = held.argmax(1), bins.shape[1] - 1 - held[:, ::-1].argmax(1)
        chosen = first + (_hash(g.seed, tree, nodes, feature, 1) % np.maximum(last - first, 1).astype(np.uint64)).astype(int)
        allowed &= np.arange(bins.shape[1]) == chosen[:, None]
    gain = np.where(allowed, gain, -1.0)
    cut = gain.argmax(1)
    at = np.arange(len(nodes))
    return gain[at, cut], cut, below[at, cut, -1]


def _step_size(target: np.ndarray) -> np.ndarray:
    size = np.abs(target)
    return np.round(size * (1 - size) * 2 ** 24) / 2 ** 24


def _value(sums: np.ndarray, curve: np.ndarray, g: Growth) -> np.ndarray:
    """Values of nodes: class shares, a mean, or a Newton step."""
    if g.class_weights:
        weighted = sums[..., :-1] * np.array(g.class_weights)
        return weighted / weighted.sum(-1, keepdims=True)
    if g.steps:
        step = np.divide(sums[..., 0], curve, out=np.zeros_like(curve), where=curve > 1e-9)
        return (step * (g.steps - 1) / g.steps)[..., None]
    return (sums[..., 0] / sums[..., 1])[..., None]


def _splittable(sums: np.ndarray, nodes: np.ndarray, g: Growth) -> np.ndarray:
    mixed = (sums[..., :-1] > 0).sum(-1) > 1 if g.class_weights else np.ones(len(nodes), bool)
    return mixed & (sums[..., -1] >= g.min_split) & (nodes < 1 << g.depth)


@dataclass
class _Grown:
    """Nodes of trees as columns."""

    parts: list[tuple] = field(default_factory=list)

    def add(self, tree, nodes, feature, cut, gain, value, below=None, above=None) -> None:
        zeros = np.zeros(len(nodes), int)
        self.parts.append((np.full(len(nodes), tree), nodes, feature, cut, gain, value,
                           zeros if below is None else below, zeros if above is None else above))

    def batch(self) -> pa.RecordBatch:
        tree, node, feature, cut, gain, value, below, above = (np.concatenate(c) for c in zip(*self.parts))
        width = value.shape[1]
        lists = pa.ListArray.from_arrays(np.arange(0, value.size + 1, width, dtype=np.int32), value.ravel())
        return pa.RecordBatch.from_arrays(
            [pa.array(tree, pa.int32()), pa.array(node, pa.int64()), pa.array(feature, pa.int32()),
             pa.array(cut, pa.int32()), pa.array(gain, pa.float64()), lists, pa.array(below, pa.int64()),
             pa.array(above, pa.int64())],
            ["tree", "node", "feature", "cut", "gain", "value", "below", "above"])


def _grow_below(tree: int, top: int, bins: np.ndarray, target: np.ndarray, weight: np.ndarray | None,
                g: Growth) -> _Grown:
    """Everything from node ``top`` down, from the rows that reach it (``bins`` has a row per feature)."""
    grown = _Grown()
    waiting = [(np.array([top]), np.arange(len(target)), np.zeros(len(target), int))]
    while waiting:
        nodes, rows, at = waiting.pop()
        if len(nodes) > TOGETHER:
            half = len(nodes) // 2
            low = at < half
            waiting += [(nodes[:half], rows[low], at[low]), (nodes[half:], rows[~low], at[~low] - half)]
            continue
        y = target[rows]
        summed, counted = _measured(y, None if weight is None else weight[rows], g)
        whole = _sums(at, len(nodes), summed, counted, g)
        curve = np.bincount(at, _step_size(y), len(nodes)) if g.steps else np.zeros(len(nodes))
        feature, cut, gain = np.full(len(nodes), -1), np.zeros(len(nodes), int), np.zeros(len(nodes))
        open_ = np.flatnonzero(_splittable(whole, nodes, g))
        if len(open_):
            place = np.full(len(nodes), -1)
            place[open_] = np.arange(len(open_))
            on = place[at] >= 0
            rows, at, summed, counted = rows[on], place[at[on]], summed[on], None if counted is None else counted[on]
            tried = _tried(g, tree, nodes[open_], len(bins))
            # A later feature must be better by more than rounding.
            least = 1e-9 * np.maximum(_purity(whole[open_], g), 1e-9)
            best, first = np.zeros(len(open_)), at * BINS
            for j in range(tried.shape[1]):
                f = tried[:, j]
                measure = bins[f[0]][rows] if g.features is None else bins[f[at], rows]
                sums = _sums(first + measure, len(open_) * BINS, summed, counted, g).reshape(len(open_), BINS, -1)
                found, where, _ = _cuts(sums, tree, nodes[open_], f, g)
                better = found > best + least
                best = np.where(better, found, best)
                feature[open_[better]], cut[open_[better]] = f[better], where[better]
            gain[open_] = best
        grown.add(tree, nodes, feature, cut, gain, _value(whole, curve, g))
        split = np.flatnonzero(feature[open_] >= 0)
        if len(split):
            place = np.full(len(open_), -1)
            place[split] = np.arange(len(split))
            on = place[at] >= 0
            rows, at = rows[on], at[on]
            above = bins[feature[open_][at], rows] > cut[open_][at]
            parents = nodes[open_[split]]
            waiting.append((np.stack([2 * parents, 2 * parents + 1], 1).ravel(), rows, 2 * place[at] + above))
    return grown


def _steps(feature: np.ndarray, cut: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Feature, cut and the place of the node below in one number for each node."""
    return feature.astype(np.int64) | cut.astype(np.int64) << 16 | below.astype(np.int64) << 32


def _follow(steps: np.ndarray, depth: int, at: np.ndarray, flat: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Where rows end that begin at nodes ``at``; their bins begin at ``start`` in ``flat``."""
    for _ in range(depth):
        step = steps[at]
        at = (step >> 32) + (flat[start + (step & 0xFFFF)] > (step >> 16 & 0xFFFF))
    return at


class Walk:
    """Trees as flat arrays to send rows down.  A leaf leads to itself."""

    def __init__(self, tree: np.ndarray, node: np.ndarray, feature: np.ndarray, threshold: np.ndarray):
        self.order = np.lexsort((node, tree))
        tree, self.node = tree[self.order].astype(np.int64), node[self.order].astype(np.int64)
        feature, threshold = feature[self.order], threshold[self.order]
        leaf = feature < 0
        key = (tree << 32) + self.node
        left = np.where(leaf, np.arange(len(key)), np.searchsorted(key, (tree << 32) + 2 * self.node))
        # Measures are compared by their place among a feature's thresholds, which no place at a leaf exceeds.
        self.edges = [np.unique(threshold[feature == f]) for f in range(max(feature.max(initial=-1), 0) + 1)]
        cut = np.full(len(key), 0xFFFF)
        for f, edges in enumerate(self.edges):
            cut[feature == f] = np.searchsorted(edges, threshold[feature == f])
        self.steps = _steps(np.where(leaf, 0, feature), cut, left)
        self.trees, self.roots = np.unique(tree, return_index=True)
        self.depths = [int(n).bit_length() - 1 for n in np.maximum.reduceat(self.node, self.roots)]

    def _places(self, measures: np.ndarray) -> np.ndarray:
        if measures.dtype == np.uint8:
            return np.stack([np.searchsorted(e, np.arange(256)).astype(np.uint16)[m] for e, m in zip(self.edges, measures)], 1)
        # NaN exceeds nothing.
        return np.stack([np.where(np.isnan(m), 0, np.searchsorted(e, m)).astype(np.uint16)
                         for e, m in zip(self.edges, measures)], 1)

    def ends(self, measures: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, where each row ends (``measures`` has a row per feature)."""
        flat = self._places(measures).ravel()
        start = np.arange(measures.shape[1]) * len(self.edges)
        for root, depth in zip(self.roots, self.depths):
            yield _follow(self.steps, depth, np.full(len(start), root), flat, start)


def _matrix(column: pa.Array, kind=np.uint8) -> np.ndarray:
    """A binary column of equally long values as a matrix with one row per value position."""
    ends, text = (np.frombuffer(b, k) for b, k in zip(column.buffers()[1:], (np.int32, np.uint8)))
    first, last = ends[column.offset], ends[column.offset + len(column)]
    return np.ascontiguousarray(text[first:last].view(kind).reshape(len(column), -1).T)


class _Path:
    """The part of a tree that is split so far, to send binned rows down."""

    def __init__(self, split: dict[int, tuple[int, int]]):
        self.node = np.array(sorted({1} | split.keys() | {child for n in split for child in (2 * n, 2 * n + 1)}))
        at = {n: i for i, n in enumerate(self.node.tolist())}
        # An end leads to itself: no bin exceeds 255.
        self.steps = _steps(*np.array([(*split[n], at[2 * n]) if n in split else (0, 255, i) for n, i in at.items()]).T)
        self.depth = int(self.node[-1]).bit_length() - 1

    def ends(self, flat: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Where rows end, by their bins, which begin at ``start`` in ``flat``."""
        out = np.zeros(len(start), np.int64)
        for i in range(0, len(start) if self.depth else 0, CACHED):
            out[i:i + CACHED] = _follow(self.steps, self.depth, out[i:i + CACHED], flat, start[i:i + CACHED])
        return out


@dataclass
class _Forest:
    """Rows of a forest's trees: drawn with replacement, or all."""

    seed: int
    bootstrap: bool
    classes: bool

    def begin(self, batch: pa.RecordBatch, bins: np.ndarray) -> Callable[[int], tuple]:
        ids = batch.column("id").to_numpy()
        target = batch.column("label").to_numpy()
        if self.classes:
            target = target.astype(np.int64)

        def view(tree: int):
            weight = _draws(self.seed, tree, ids) if self.bootstrap else np.ones(len(ids), np.uint8)
            rows = np.flatnonzero(weight > 0)
            return rows, target[rows], weight[rows]

        return view


@dataclass
class _Residuals:
    """Rows of the next boosting stage: what the trees so far leave unexplained of each class."""

    classes: int
    rate: float
    since: list[tuple] = field(default_factory=list)

    def scores(self, batch: pa.RecordBatch, bins: np.ndarray) -> np.ndarray:
        scores = _matrix(batch.column("scores"), np.float64).copy()
        for nodes in self.since:
            walk = Walk(*nodes[:4])
            value = nodes[4][walk.order]
            for tree, at in zip(walk.trees, walk.ends(bins)):
                scores[tree % self.classes] += self.rate * value[at]
        return scores

    def begin(self, batch: pa.RecordBatch, bins: np.ndarray) -> Callable[[int], tuple]:
        share = _softmax(self.scores(batch, bins))
        label = batch.column("label").to_numpy()
        rows = np.arange(len(label))

        def view(tree: int):
            k = tree % self.classes
            return rows, np.round(((label == k) - share[k]) * 2 ** 24) / 2 ** 24, None

        return view


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(0))
    return odds / odds.sum(0)


def _grow(rows: DataFrame, count: int, trees: list[int], source, g: Growth, features: int) -> dict[str, np.ndarray]:
    """Grow trees on the packed ``rows``; the nodes as columns."""
    spark = rows.sparkSession
    slots = spark.sparkContext.defaultParallelism
    width = len(g.class_weights) or 2
    node_bytes = (g.features or features) * BINS * width * 8
    row_bytes = features + (2 if g.class_weights else 9)
    senders = _tasks(spark, count)

    def large(node: int, n: int) -> bool:
        below = min(1 << max(g.depth + 1 - node.bit_length(), 0), n)
        return n > TASK_ROWS or n * row_bytes > below * node_bytes * senders

    waiting = {(t, 1): count for t in trees}
    done, split = [], {t: {} for t in trees}
    while waiting:
        now, used, sent = [], 0, 0
        for (t, node), n in sorted(waiting.items()):
            summed = large(node, n)
            used += node_bytes if summed and node < 1 << g.depth else 0
            if used > HISTOGRAM_BYTES and now:
                break
            sent += 0 if summed else n
            now.append((t, node, summed))
        # Trees as far as known, to find the node that each row has reached.
        paths = {t: _Path(split[t]) for t in {t for t, _, _ in now}}
        job = _Round(now, paths, source, g, features)
        tasks = min(len(now), max(3 * slots, sent // TASK_ROWS))
        found = rows.mapInArrow(lambda packed: job.send(_unpacked(packed)), SENT).repartitionById(tasks, "slot").sortWithinPartitions("slot") \
            .mapInArrow(job.finish, GROWN).toArrow()
        for t, n, _ in now:
            del waiting[t, n]
        for r in found.filter(pc.greater(found["below"], 0)).select(["tree", "node", "feature", "cut", "below", "above"]).to_pylist():
            split[r["tree"]][r["node"]] = (r["feature"], r["cut"])
            waiting[r["tree"], 2 * r["node"]] = r["below"]
            waiting[r["tree"], 2 * r["node"] + 1] = r["above"]
        done.append(found)
    table = pa.concat_tables(done).combine_chunks()
    value = table["value"].combine_chunks()
    out = {c: table[c].to_numpy() for c in ("tree", "node", "feature", "cut", "gain")}
    return {**out, "value": value.flatten().to_numpy().reshape(len(value), -1)}


@dataclass
class _Round:
    """One job: tasks send sums of large nodes and rows of small ones, and others split or finish the nodes."""

    now: list[tuple[int, int, bool]]
    paths: dict[int, _Path]
    source: object
    g: Growth
    features: int

    def _sent(self, slots, bins, target, weight) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(slots, pa.int32()), pa.array(bins, pa.binary()), pa.array(target, pa.binary()),
             pa.array(weight, pa.binary())], ["slot", "bins", "target", "weight"])

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, bool], tuple] = {}
        by_tree = [(t, *self._places(t, list(items))) for t, items in groupby(enumerate(self.now), key=lambda x: x[1][0])]
        for batch in _blocks(batches):
            bins = _matrix(batch.column("bins"))
            flat = bins.T.ravel()
            view = self.source.begin(batch, bins)
            for tree, summed, small in by_tree:
                rows, y, w = view(tree)
                at = self.paths[tree].ends(flat, rows * self.features)
                for ends, (slots, tops, place) in summed.items():
                    self._add(sums, tree, ends, tops, place[at], rows, y, w, bins, flat)
                if small:
                    yield from self._packed(tree, small, at, rows, y, w, bins)
        for tree, summed, _ in by_tree:
            for ends, (slots, _, _) in summed.items():
                if (tree, ends) in sums:
                    added, curve, weighed = sums.pop((tree, ends))
                    # Per node: features, then arrays of sums, then bins.
                    nodes = np.moveaxis(added.reshape(*added.shape[:2], len(slots), -1), 2, 0)
                    yield self._sent(slots, [n.tobytes() for n in nodes], [c.tobytes() for c in curve],
                                     [b"w" if weighed else b""] * len(slots))

    def _places(self, tree: int, items: list) -> tuple[dict, list]:
        """The large nodes of a tree, apart those at its greatest depth, and the
        small ones with their place in its path."""
        path, summed = self.paths[tree], {}
        for ends in (False, True):
            some = [(slot, top) for slot, (_, top, large) in items if large and (top >= 1 << self.g.depth) == ends]
            if some:
                slots, tops = np.array(some).T
                place = np.full(len(path.node), -1)
                place[np.searchsorted(path.node, tops)] = np.arange(len(tops))
                summed[ends] = slots, tops, place
        return summed, [(slot, np.searchsorted(path.node, top)) for slot, (_, top, large) in items if not large]

    def _add(self, sums: dict, tree: int, ends: bool, tops: np.ndarray, at: np.ndarray, rows: np.ndarray, y: np.ndarray,
             w: np.ndarray | None, bins: np.ndarray, flat: np.ndarray) -> None:
        """Add rows to the sums per feature tried, node and bin (one bin where nothing is split any more), and to curves."""
        if at.min(initial=0) < 0:
            on = np.flatnonzero(at >= 0)
            at, rows, y, w = at[on], rows[on], y[on], None if w is None else w[on]
        n, g = len(tops), self.g
        target, counted = _measured(y, w, g)
        tried = np.zeros((n, 1), int) if ends else _tried(g, tree, tops, self.features)
        first, start, width = (at, None, 1) if ends else (at * BINS, rows * self.features, BINS)
        if (tree, ends) not in sums:
            shape = (tried.shape[1], 1, n * width * len(g.class_weights)) if g.class_weights else (tried.shape[1], 2, n * width)
            sums[tree, ends] = np.zeros(shape), np.zeros(n), w is not None
        added, curve, _ = sums[tree, ends]
        if g.steps:
            curve += np.bincount(at, _step_size(y), n)
        for j in range(tried.shape[1]):
            if ends:
                cell = first
            else:
                cell = first + (bins[tried[0, j]][rows] if g.features is None else flat[start + tried[:, j][at]])
            for total, part in zip(added[j], _added(cell, n * width, target, counted, g)):
                total += part

    def _packed(self, tree: int, small: list, at: np.ndarray, rows: np.ndarray, y: np.ndarray, w: np.ndarray | None,
                bins: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The rows of small nodes."""
        # Only rows at small nodes are put in order, by numbers short enough to be sorted by their digits.
        number = np.zeros(len(self.paths[tree].node), np.uint16 if len(small) < 1 << 16 else np.int64)
        number[[place for _, place in small]] = np.arange(1, len(small) + 1)
        at = number[at]
        order = np.flatnonzero(at > 0)
        order = order[np.argsort(at[order], kind="stable")]
        ends, packed = np.cumsum(np.bincount(at, minlength=len(small) + 1)[1:]), []
        kind = np.uint8 if self.g.class_weights else np.float64
        for (slot, _), first, last in zip(small, [0, *ends], ends):
            mine = order[first:last]
            if len(mine):
                packed.append((slot, bins[:, rows[mine]].T.tobytes(), y[mine].astype(kind).tobytes(),
                               b"" if w is None else w[mine].tobytes()))
        if packed:
            yield self._sent(*zip(*packed))

    def finish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        grown = _Grown()
        for slot, parts in groupby(received, key=lambda row: row[0]):
            tree, top, large = self.now[slot]
            if large:
                self._split(grown, tree, top, parts)
                continue
            _, bins, target, weight = zip(*parts)
            y = np.frombuffer(b"".join(target), np.uint8 if self.g.class_weights else np.float64)
            w = np.frombuffer(b"".join(weight), np.uint8)
            bins = np.ascontiguousarray(np.frombuffer(b"".join(bins), np.uint8).reshape(len(y), -1).T)
            yield _grow_below(tree, top, bins, y.astype(int) if self.g.class_weights else y,
                              w.astype(float) if len(w) else None, self.g).batch()
        if grown.parts:
            yield grown.batch()

    def _split(self, grown: _Grown, tree: int, top: int, parts) -> None:
        g, node = self.g, np.array([top])
        ends = top >= 1 << g.depth
        tried = _tried(g, tree, node, self.features)[0]
        shape = (1 if ends else len(tried), 1 if g.class_weights else 2, -1)
        sums, curve = 0.0, 0.0
        for _, part, c, weighed in parts:
            sums = sums + _parted(np.frombuffer(part, np.float64).reshape(shape), weighed == b"w", g)
            curve += np.frombuffer(c, np.float64)[0]
        whole = sums[0].sum(0)[None]
        feature, cut, best, below = -1, 0, 0.0, 0
        least = 1e-9 * max(_purity(whole, g)[0], 1e-9)
        if _splittable(whole, node, g)[0]:
            for f, gain, where, rows in zip(tried, *_cuts(sums, tree, np.full(len(tried), top), tried, g)):
                if gain > best + least:
                    feature, cut, best, below = f, where, gain, int(rows)
        above = int(whole[0, -1]) - below if feature >= 0 else 0
        grown.add(tree, node, np.array([feature]), np.array([cut]), np.array([best]),
                  _value(whole, np.array([curve]), g), np.array([below]), np.array([above]))


def _edges(data: DataFrame, features: int) -> list[list[float]]:
    """Upper edges of each feature's bins; the last bin has none."""
    shares = F.lit([(i + 1) / BINS for i in range(BINS)])
    # The vector is opened once per row, not once per feature.
    row = data.select(vector_to_array("features").alias("x")).agg(
        *[F.percentile_approx(F.get("x", i), shares, F.lit(10_000)).alias(f"q{i}") for i in range(features)]).first()
    return [sorted(set(q or [0.0]))[:-1] for q in row]


def _binned(data: DataFrame, edges: list[list[float]], most: int, scores: bytes | None = None) -> DataFrame:
    """Rows with their bins, one byte per feature, and first scores, packed by up to ``most``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, len(edges))
            bins = np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)], 1).astype(np.uint8)
            columns = {"id": batch.column("id"), "label": batch.column("label"), "bins": pa.array([b.tobytes() for b in bins], pa.binary())}
            if scores is not None:
                columns["scores"] = pa.array([scores] * batch.num_rows, pa.binary())
            rows = pa.RecordBatch.from_pydict(columns)
            yield from (_packed(rows.slice(first, most)) for first in range(0, len(rows), most))

    return data.select(vector_to_array("features").alias("x"), "id", "label").mapInArrow(cut, PACKED)


def _packed(rows: pa.RecordBatch) -> pa.RecordBatch:
    """A batch as one row.  Growing reads all rows again and again, and Spark would take longer to hand
    them over one by one than it takes to sum them."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema) as stream:
        stream.write_batch(rows)
    return pa.RecordBatch.from_pydict({"packed": pa.array([out.getvalue().to_pybytes()], pa.binary())})


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column("packed"):
            yield from pa.ipc.open_stream(packed.as_buffer())


def _tasks(spark: SparkSession, count: int) -> int:
    """Tasks that ``count`` rows are worth.  Each sends sums of its own, so they don't grow with small steps."""
    return max(1, min(spark.sparkContext.defaultParallelism, count // 2000), count // (16 * TASK_ROWS))


def _spread(data: DataFrame, edges: list[list[float]], count: int, scores: bytes | None = None) -> DataFrame:
    """Packed rows over as many tasks as they are worth, stored."""
    tasks = _tasks(data.sparkSession, count)
    checkpoint_root(data.sparkSession)
    # Which rows are packed together depends on their order, so that is settled before they are dealt to tasks.
    return _binned(data, edges, max(1, count // (8 * tasks)), scores).checkpoint().repartition(tasks).persist()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``TASK_ROWS``."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= TASK_ROWS:
            yield pa.concat_batches(held)
            held, n = [], 0
    if n:
        yield pa.concat_batches(held)


class Scorer:
    """Predicts from rows of features, in any process."""

    def __init__(self, nodes: dict[str, np.ndarray], meta: dict):
        self.meta = meta
        self.walk = Walk(nodes["tree"], nodes["node"], nodes["feature"], nodes["threshold"])
        self.value = nodes["value"][self.walk.order]

    def values(self, x: np.ndarray) -> np.ndarray:
        """Class probabilities or the predicted value, one row per row of ``x``."""
        ends = self.walk.ends(np.ascontiguousarray(x.T))
        if self.meta["kind"] == "boosting":
            scores = np.repeat(np.array(self.meta["prior"])[:, None], len(x), 1)
            for tree, at in zip(self.walk.trees, ends):
                scores[tree % len(scores)] += self.meta["rate"] * self.value[at, 0]
            return _softmax(scores).T
        return sum(self.value[at] for at in ends) / len(self.walk.trees)


class TreeModel:
    """A fitted ensemble with the interface of an MLlib model: ``transform``
    adds ``probability`` (classes only) and ``prediction``."""

    def __init__(self, spark: SparkSession, nodes: dict[str, np.ndarray], meta: dict):
        self.spark, self.nodes, self.meta = spark, nodes, meta

    def scorer(self) -> Scorer:
        return Scorer(self.nodes, self.meta)

    @property
    def importances(self) -> list[float]:
        """Share of each feature in the gains of all splits, averaged over trees."""
        n, per_tree = self.nodes, np.zeros((self.nodes["tree"].max() + 1, self.meta["features"]))
        on = n["feature"] >= 0
        np.add.at(per_tree, (n["tree"][on], n["feature"][on]), n["gain"][on])
        total = per_tree.sum(1, keepdims=True)
        mean = np.divide(per_tree, total, out=np.zeros_like(per_tree), where=total > 0).mean(0)
        return (mean / (mean.sum() or 1.0)).tolist()

    def transform(self, df: DataFrame) -> DataFrame:
        shared = self.spark.sparkContext.broadcast(self.scorer())

        @F.arrow_udf("array<double>")
        def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for x in batches:
                if len(x):
                    out = shared.value.values(x.flatten().to_numpy().reshape(len(x), -1))
                    ends = np.arange(0, out.size + 1, out.shape[1], dtype=np.int32)
                    yield pa.ListArray.from_arrays(ends, out.ravel())
                else:
                    yield pa.array([], pa.list_(pa.float64()))

        out = df.withColumn("_p", predicted(vector_to_array("features")))
        if self.meta["kind"] == "values":
            return out.withColumn("prediction", F.get("_p", 0)).drop("_p")
        best = F.array_position("_p", F.array_max("_p")) - 1
        return out.withColumns({"probability": array_to_vector("_p"), "prediction": best.cast("double")}).drop("_p")

    def save(self, path: str) -> None:
        n = self.nodes
        table = pa.table({**{c: n[c] for c in ("tree", "node", "feature", "threshold", "gain")},
                          "value": pa.array(list(n["value"]))})
        self.spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/nodes")
        self.spark.createDataFrame([(json.dumps(self.meta),)], "meta string").coalesce(1).write.text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        table = spark.read.parquet(f"{path}/nodes").toArrow().combine_chunks()
        nodes = {c: table[c].to_numpy() for c in ("tree", "node", "feature", "threshold", "gain")}
        value = table["value"].combine_chunks()
        nodes["value"] = value.flatten().to_numpy().reshape(len(value), -1)
        return cls(spark, nodes, json.loads(spark.read.text(f"{path}/meta").first()[0]))


def _model(spark: SparkSession, nodes: dict[str, np.ndarray], edges: list[list[float]], meta: dict) -> TreeModel:
    feature, cut = nodes["feature"], nodes["cut"]
    threshold = np.array([edges[f][c] if f >= 0 else np.inf for f, c in zip(feature, cut)])
    return TreeModel(spark, {**nodes, "threshold": threshold}, {**meta, "features": len(edges)})


def fit_forest(data: DataFrame, trees: int, growth: Growth, classes: int = 0, bootstrap: bool = True,
               balanced: bool = True) -> TreeModel:
    """A forest on ``data`` (features vector, label double, id bigint).

    ``classes`` is the number of classes (labels 0, 1, ...), or 0 for a number
    as target.  Balanced classes weigh equally whatever their sizes."""
    if trees < 1:
        raise ValueError(f"a forest needs at least one tree, not {trees}")
    size = len(data.select("features").first()[0])
    edges = _edges(data, size)
    if classes:
        counts = dict(data.groupBy("label").count().collect())
        count = sum(counts.values())
        weights = tuple(count / (len(counts) * counts.get(float(k), count)) if balanced else 1.0 for k in range(classes))
        label = F.col("label")
    else:
        count, largest = data.agg(F.count("label"), F.max(F.abs("label"))).first()
        weights = ()
        # A grid fine enough for any measure, on which sums are exact.
        grid = 2.0 ** (np.ceil(np.log2(largest or 1.0)) - 24)
        label = F.rint(F.col("label") / grid) * grid
    rows = _spread(data.withColumn("label", label), edges, count)
    g = replace(growth, class_weights=weights)
    nodes = _grow(rows, count, list(range(trees)), _Forest(g.seed, bootstrap, bool(classes)), g, size)
    rows.unpersist()
    return _model(data.sparkSession, nodes, edges, {"kind": "classes" if classes else "values", "trees": trees})


def fit_boosting(data: DataFrame, stages: int, rate: float, growth: Growth, classes: int) -> TreeModel:
    """Gradient boosting for several classes: each stage adds one tree per
    class, fitted to what the stages before it leave unexplained."""
    size = len(data.select("features").first()[0])
    edges = _edges(data, size)
    counts = dict(data.groupBy("label").count().collect())
    count = sum(counts.values())
    prior = [float(np.log(max(counts.get(float(k), 0), 1e-9) / count)) for k in range(classes)]
    state = _spread(data, edges, count, np.array(prior).tobytes())
    source, grown = _Residuals(classes, rate), []
    g = replace(growth, steps=max(classes, 2))
    for stage in range(stages):
        nodes = _grow(state, count, list(range(stage * classes, (stage + 1) * classes)), source, g, size)
        grown.append(nodes)
        source.since.append((*[nodes[c] for c in ("tree", "node", "feature", "cut")], nodes["value"][:, 0]))
        if len(source.since) == STORE_EVERY and stage + 1 < stages:
            before, state = state, _advance(state, source)
            before.unpersist()
            source = _Residuals(classes, rate)
    state.unpersist()
    nodes = {c: np.concatenate([n[c] for n in grown]) for c in grown[0]}
    return _model(data.sparkSession, nodes, edges, {"kind": "boosting", "prior": prior, "rate": rate, "trees": stages})


def _advance(state: DataFrame, source: _Residuals) -> DataFrame:
    """The rows with their scores after the latest stages, without the jobs that led to them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _unpacked(batches):
            scores = source.scores(batch, _matrix(batch.column("bins")))
            at = batch.schema.names.index("scores")
            yield _packed(batch.set_column(at, "scores", pa.array([s.tobytes() for s in scores.T], pa.binary())))

    return state.mapInArrow(add, state.schema).checkpoint(eager=True)
