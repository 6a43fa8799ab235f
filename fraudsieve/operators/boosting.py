"""Histogram-based gradient boosting for large training sets.

A split depends only on the weight and gradient sums in each bin of each feature, so rows are binned
once and cached in blocks at one byte per value. One Spark job per tree level aggregates the histograms
over all rows, and only the histograms are sent to the driver, which selects the splits.

Sums use exact fixed-point arithmetic, so the trees do not depend on partitioning or row order.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT = 1

# Rows of a single class: (bin indices by feature, label of 1 or -1, weights, current margins).
# A scalar applies to every row in the block.
Block = tuple[np.ndarray, int, np.ndarray | np.int64, np.ndarray | float]

_TASK_ROWS = 5_000_000
# Below this row count, startup overhead takes up much of a task's runtime.
_WORTHWHILE_ROWS = 2_000_000
_MIN_TASKS = 4
_FAN_IN = 64
_TREES_BETWEEN_CACHES = 10
_BLOCK_ROWS = 2**17
_MOST_CELLS = 2**23
_LEAST_GAIN = 1e-18


@dataclass(frozen=True)
class Tree:
    """A regression tree that adds ``step`` times a leaf value to the margin. Node ``n`` has children ``2n`` and ``2n + 1``.

    ``splits`` maps each internal node to its feature, inclusive left threshold (bin or value) and variance reduction.
    """

    step: float
    splits: dict[int, tuple[int, float, float]]
    values: dict[int, float]
    weights: dict[int, float]


def find_split_points(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, bins: int
) -> np.ndarray:
    """Find thresholds that split a sample into equal-weight bins. As in Spark ML, missing weight is assigned to 0."""
    nonzero = values != 0
    unique_values, inverse_indices = np.unique(values[nonzero], return_inverse=True)
    value_weights = np.bincount(inverse_indices, weights[nonzero], len(unique_values))
    if (
        missing_weight := expected_weight - value_weights.sum()
    ) > 100 * sys.float_info.epsilon * nonzero.sum():
        zero_index = np.searchsorted(unique_values, 0.0)
        unique_values = np.insert(unique_values, zero_index, 0.0)
        value_weights = np.insert(value_weights, zero_index, missing_weight)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    points = []
    cumulative_weights = value_weights.cumsum().tolist()
    target = stride = expected_weight / bins
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(current_weight - target) < abs(next_weight - target):
            points.append(midpoint)
            target += stride
    return np.array(points)


@dataclass(frozen=True)
class BinnedRows:
    """Cached blocks of binned training rows, with per-feature split points and the fixed-point scale factor."""

    blocks: RDD
    points: Sequence[np.ndarray]
    scale: float
    row_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        points: Sequence[np.ndarray],
        row_count: int,
        total_weight: float,
    ) -> Self:
        """Bin and cache ``df``. Its columns must be the features, the label (1 or 0) and the weight, in that order."""
        # Gradients are bounded by 4, so every sum fits in 62 bits.
        scale = 2.0 ** (60 - math.frexp(total_weight)[1])
        bin_type = np.min_scalar_type(max(map(len, points)))
        packed = df.mapInArrow(
            partial(_pack_blocks, points, bin_type, scale),
            "bins binary, label long, weights binary",
        )
        parallelism = min(
            df.sparkSession.sparkContext.defaultParallelism,
            row_count // _WORTHWHILE_ROWS,
        )
        repartitioned_df = packed.repartition(
            max(_MIN_TASKS, parallelism, math.ceil(row_count / _TASK_ROWS))
        )
        blocks = repartitioned_df.rdd.map(partial(_unpack_block, len(points), bin_type))
        return cls(
            blocks.persist(StorageLevel.MEMORY_AND_DISK), points, scale, row_count
        )

    def boost(
        self,
        features: Sequence[int],
        rounds: int,
        depth: int,
        learning_rate: float,
        min_leaf_share: float,
    ) -> list[Tree]:
        """Train trees on the given feature indices. The first fits the labels; the rest fit logistic loss gradients."""
        widths = {feature: len(self.points[feature]) + 1 for feature in features}
        blocks = initial_blocks = self._merged(widths)
        trees, cached_tree_count = [], 0

        def unpersist_intermediates(*rdds: RDD) -> None:
            for rdd in set(rdds) - {self.blocks}:
                rdd.unpersist()

        try:
            for iteration in range(rounds):
                if iteration - cached_tree_count == _TREES_BETWEEN_CACHES:
                    if cached_tree_count:
                        unpersist_intermediates(blocks)
                    # Recompute from the initial blocks so the lineage does not grow with the number of rounds.
                    blocks, cached_tree_count = (
                        initial_blocks.map(partial(_update_margins, trees[:])).persist(
                            StorageLevel.MEMORY_AND_DISK
                        ),
                        iteration,
                    )
                tree = Tree(learning_rate if iteration else 1.0, {}, {}, {})
                self._grow(
                    tree,
                    blocks,
                    trees[cached_tree_count:],
                    widths,
                    depth,
                    min_leaf_share,
                    first=not iteration,
                )
                trees.append(tree)
        finally:
            unpersist_intermediates(blocks, initial_blocks)
        return trees

    def _merged(self, widths: Mapping[int, int]) -> RDD:
        """Pre-aggregate to one weighted row per cell (label and bin combination) if there are far fewer cells than rows."""
        cell_count = 2 * math.prod(widths.values())
        if cell_count > min(_MOST_CELLS, self.row_count // 2):
            return self.blocks
        partial_sums = self.blocks.mapPartitions(partial(_sum_cell_weights, widths))
        totals = partial_sums.reduceByKey(
            np.add, math.ceil(_MIN_TASKS * cell_count / _MOST_CELLS)
        )
        merged_blocks = totals.map(partial(_cells_to_block, widths, len(self.points)))
        return merged_blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def _grow(
        self,
        tree: Tree,
        blocks: RDD,
        recent: Sequence[Tree],
        widths: Mapping[int, int],
        depth: int,
        min_leaf_share: float,
        first: bool,
    ) -> None:
        """Grow an empty tree in place, level by level. ``recent`` holds trees not yet applied to the cached margins."""
        parent_histograms, active_nodes = {}, [ROOT]
        for _ in range(depth):
            sums = _sum_histograms(
                blocks.map(
                    partial(
                        _compute_histograms, recent, tree, active_nodes, widths, first
                    )
                )
            )
            histograms = dict(zip(active_nodes, sums))
            # Histogram subtraction: aggregate only the lower-weight child and derive its sibling from the parent.
            histograms |= {
                node ^ 1: parent_histograms[node // 2] - histograms[node]
                for node in active_nodes
                if node != ROOT
            }
            parent_histograms, active_nodes = histograms, []
            for node, histogram in histograms.items():
                if _try_split_node(
                    tree, node, histogram, widths, self.scale, min_leaf_share
                ):
                    active_nodes.append(
                        min(2 * node, 2 * node + 1, key=tree.weights.get)
                    )
            if not active_nodes:
                break


def staged_margins(
    trees: Sequence[Tree], stages: Sequence[int], features: Sequence[str]
) -> Column:
    """Return a struct with each stage's margin after ``n`` trees in ``after_<n>``. Trees must split on values, not bins."""
    stages = sorted(set(stages))
    field_names = [f"after_{stage}" for stage in stages]

    def predict_margins(*columns: pa.Array) -> pa.Array:
        block = (np.array([column.to_numpy() for column in columns]), 1, 1.0, 0.0)
        margins = []
        for start, stop in zip([0, *stages], stages):
            block = _update_margins(trees[start:stop], block)
            margins.append(block[-1])
        return pa.StructArray.from_arrays(margins, field_names)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    margins_udf = arrow_udf(
        predict_margins, ", ".join(f"{name} double" for name in field_names)
    ).asNondeterministic()
    return margins_udf(*(col(f"`{feature}`").cast("double") for feature in features))


def _sum_histograms(histograms: RDD) -> np.ndarray:
    reduce_depth = math.ceil(math.log(histograms.getNumPartitions(), _FAN_IN))
    return histograms.treeReduce(np.add, max(reduce_depth, 1))


def _try_split_node(
    tree: Tree,
    node: int,
    histogram: np.ndarray,
    widths: Mapping[int, int],
    scale: float,
    min_leaf_share: float,
) -> bool:
    """Apply the split with the largest variance reduction, if any. Ties go to the first feature and bin."""

    def set_node_stats(node_id: int, sums: np.ndarray) -> None:
        tree.weights[node_id], tree.values[node_id] = float(sums[0] / scale), float(
            sums[1] / sums[0]
        )

    feature_histograms = np.split(
        histogram, np.cumsum(list(widths.values()))[:-1], axis=1
    )
    left = np.hstack([sums.cumsum(axis=1) for sums in feature_histograms])
    total = left[:, -1]
    right = total[:, None] - left
    set_node_stats(node, total)
    min_child_weights = np.minimum(left[0], right[0])
    valid_indices = np.flatnonzero(
        (min_child_weights > 0)
        & (min_child_weights / scale >= min_leaf_share * tree.weights[ROOT])
    )
    left = left[:, valid_indices]
    right = right[:, valid_indices]
    gains = (
        (left[0] / total[0])
        * (right[0] / total[0])
        * (left[1] / left[0] - right[1] / right[0]) ** 2
    )
    if gains.max(initial=0.0) <= _LEAST_GAIN:
        return False
    best_index = gains.argmax()
    candidates = [
        (feature, split_bin)
        for feature, width in widths.items()
        for split_bin in range(width)
    ]
    tree.splits[node] = (
        *candidates[valid_indices[best_index]],
        float(gains[best_index]),
    )
    set_node_stats(2 * node, left[:, best_index])
    set_node_stats(2 * node + 1, right[:, best_index])
    return True


def _pack_blocks(
    points: Sequence[np.ndarray],
    bin_type: np.dtype,
    scale: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    _raise_malloc_thresholds()
    for table in _coalesce_batches(batches):
        *features, labels, weights = (column.to_numpy() for column in table.columns)
        bins = np.array(
            [
                np.searchsorted(thresholds, values)
                for thresholds, values in zip(points, features)
            ],
            bin_type,
        )
        for label in np.unique(labels).tolist():
            row_indices = np.flatnonzero(labels == label)
            scaled_weights = np.rint(weights[row_indices] * scale).astype(np.int64)
            scaled_weights = (
                scaled_weights[:1]
                if (scaled_weights == scaled_weights[0]).all()
                else scaled_weights
            )
            packed = (
                bins.take(row_indices, axis=1).tobytes(),
                2 * int(label) - 1,
                scaled_weights.tobytes(),
            )
            yield pa.record_batch(
                [[part] for part in packed], names=["bins", "label", "weights"]
            )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine consecutive record batches into tables up to the block size."""
    buffer, row_count = [], 0
    for batch in batches:
        if buffer and row_count + len(batch) > _BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
        buffer.append(batch)
        row_count += len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _unpack_block(
    feature_count: int, bin_type: np.dtype, packed: tuple[bytes, int, bytes]
) -> Block:
    bins = np.frombuffer(packed[0], bin_type)
    label = packed[1]
    weights = np.frombuffer(packed[2], np.int64)
    return (
        bins.reshape(feature_count, -1),
        label,
        weights if len(weights) > 1 else weights[0],
        0.0,
    )


def _sum_cell_weights(
    widths: Mapping[int, int], blocks: Iterable[Block]
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Sum the weights per bin combination, yielding chunks keyed by label and cell offset."""
    shape = tuple(widths.values())
    totals = {label: np.zeros(math.prod(shape), np.int64) for label in (-1, 1)}
    for bins, label, weights, _ in blocks:
        _add_at(
            totals[label],
            np.ravel_multi_index(tuple(bins[feature] for feature in widths), shape),
            weights,
        )
    for label, cell_weights in totals.items():
        for offset in range(0, len(cell_weights), _BLOCK_ROWS):
            yield (label, offset), cell_weights[offset : offset + _BLOCK_ROWS]


def _cells_to_block(
    widths: Mapping[int, int],
    feature_count: int,
    cells: tuple[tuple[int, int], np.ndarray],
) -> Block:
    (label, offset), weights = cells
    nonzero_indices = np.flatnonzero(weights)
    bins = np.zeros(
        (feature_count, len(nonzero_indices)),
        np.min_scalar_type(max(widths.values()) - 1),
    )
    bins[list(widths)] = np.unravel_index(
        offset + nonzero_indices, tuple(widths.values())
    )
    return bins, label, weights[nonzero_indices], 0.0


def _raise_malloc_thresholds() -> None:
    # Freeing one large array makes glibc retain smaller allocations for reuse. Otherwise page faults double the time per pass.
    np.empty(2**24, np.uint8)


def _add_at(
    totals: np.ndarray, cells: np.ndarray, values: np.ndarray | np.int64
) -> None:
    # An unpickled array has its own dtype instance, which bypasses NumPy's fast path; the view restores it.
    np.add.at(totals, cells, values.view(np.int64))


def _assign_leaf_indices(
    bins: np.ndarray, tree: Tree, nodes: Sequence[int]
) -> np.ndarray:
    """Return the 1-based index in ``nodes`` of each row's leaf, or 0 if the leaf is not in ``nodes``."""
    index_dtype = np.min_scalar_type(len(nodes))
    node_to_index = {node: index for index, node in enumerate(nodes, 1)}
    subtree_indices = {}
    for node, (feature, threshold, _) in sorted(tree.splits.items(), reverse=True):
        left, right = (
            subtree_indices.pop(child, node_to_index.get(child, 0))
            for child in (2 * node, 2 * node + 1)
        )
        # Arithmetic on bytes is several times faster than np.where.
        leaf_indices = (
            (bins[feature] > threshold).view(np.uint8).astype(index_dtype, copy=False)
        )
        leaf_indices *= np.subtract(right, left, dtype=index_dtype)
        leaf_indices += left
        subtree_indices[node] = leaf_indices
    return (
        subtree_indices[ROOT]
        if subtree_indices
        else np.full(bins.shape[1], node_to_index.get(ROOT, 0), index_dtype)
    )


def _update_margins(trees: Sequence[Tree], block: Block) -> Block:
    _raise_malloc_thresholds()
    bins, label, weights, margins = block
    margins = np.full(bins.shape[1], margins)
    for tree in trees:
        leaves = [node for node in tree.values if node not in tree.splits]
        leaf_outputs = np.array(
            [0.0, *(tree.step * tree.values[leaf] for leaf in leaves)]
        )
        margins += leaf_outputs.take(
            _assign_leaf_indices(bins, tree, leaves), mode="wrap"
        )
    return bins, label, weights, margins


def _compute_histograms(
    recent: Sequence[Tree],
    tree: Tree,
    nodes: Sequence[int],
    widths: Mapping[int, int],
    first: bool,
    block: Block,
) -> np.ndarray:
    """Sum a block's weights and weighted gradients per feature bin for each of ``nodes``."""
    bin_count, node_offsets = sum(widths.values()), 0
    if tree.splits:
        leaf_indices = _assign_leaf_indices(block[0], tree, nodes)
        row_indices = np.flatnonzero(leaf_indices > 0)
        node_offsets = (leaf_indices.take(row_indices).astype(np.intp) - 1) * bin_count
        block = tuple(
            part.take(row_indices, axis=-1, mode="wrap") if np.ndim(part) else part
            for part in block
        )
    bins, label, weights, margins = _update_margins(recent, block)
    targets = (
        np.full(len(margins), label)
        if first
        else 4 * label / (1 + np.exp(2 * label * margins))
    )
    gradients = (weights * targets).astype(np.int64)
    histograms = np.zeros((2, len(nodes) * bin_count), np.int64)
    offset = 0
    for feature, width in widths.items():
        cells = np.add(node_offsets, bins[feature], dtype=np.intp)
        if np.ndim(weights):
            _add_at(histograms[0, offset:], cells, weights)
        else:
            histograms[0, offset:] += weights * np.bincount(
                cells, minlength=histograms.shape[1] - offset
            )
        _add_at(histograms[1, offset:], cells, gradients)
        offset += width
    return histograms.reshape(2, len(nodes), bin_count).swapaxes(0, 1)
