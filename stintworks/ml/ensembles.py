"""Random forests and gradient-boosted trees. Each Spark job adds one level to all active trees.

Every job scans all rows. Tasks return only histograms, whose size depends on the trees and not
on the row count.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from stintworks.ml.binning import BLOCK_STORAGE, Block
from stintworks.ml.tasks import SEED, Candidate
from stintworks.ml.trees import (
    BinnedFeatures,
    TreeBuilder,
    RoutingTable,
    histogram,
    take_unchecked,
    tally,
)

ClassWeights = tuple[float, float] | None

# Above this many node histograms across all tasks, aggregate with a shuffle before collecting.
_MAX_COLLECTED_NODES = 2048
# Rebuild outputs in one step from those cached this many rounds earlier, to keep the lineage short.
_ROUNDS_PER_STEP = 16
# Rounds between cache updates. Re-caching outputs costs more than applying a tree on every pass.
_ROUNDS_PER_CACHE = 2
# Forest training batches blocks up to this many rows to amortize per-node overhead.
_FOREST_ROWS = 220_000
# Cap on the total possible leaves of forests trained together, which bounds histogram size.
_LEAVES_AT_ONCE = 80_000
# Just below the upper limit of glibc's dynamic mmap threshold.
_MALLOC_WARMUP_BYTES = 31 << 20
# Two counts below this value can be packed losslessly into one double.
_COUNT_PACKING_BASE = float(1 << 26)

# Each row gets a uniform random integer below this, which the lookup maps to a Poisson bootstrap count.
_RANDOM_RANGE = 1 << 16
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([_RANDOM_RANGE / math.e / math.factorial(k) for k in range(12)]),
    np.arange(_RANDOM_RANGE) + 0.5,
).astype(float)


class FitSpec(NamedTuple):
    """A candidate model and the index of the row subset to train it on."""

    candidate: Candidate
    subset: int


def train_random_forest(
    blocks: RDD, fit: FitSpec, class_weights: ClassWeights
) -> list[np.ndarray]:
    """Train a random forest and return each tree's nodes. Without class weights, fit a regressor."""
    return grow_forests(blocks, [fit], class_weights)[fit]


def grow_forests(
    blocks: RDD, fits: Sequence[FitSpec], class_weights: ClassWeights
) -> dict[FitSpec, list[np.ndarray]]:
    """Train several random forests. Consecutive fits on a subset share passes and bootstrap samples."""
    models = {fit: [] for fit in fits}
    for subset, subset_fits in groupby(models, key=lambda fit: fit.subset):
        for batch in _batch_by_size(subset_fits, _max_leaves, _LEAVES_AT_ONCE):
            trees = {
                (tree_idx, params): TreeBuilder(
                    params, tree_idx, params.min_leaf_rows, class_weights
                )
                for tree_idx in range(max(fit.candidate.trees for fit in batch))
                for params, _ in batch
                if tree_idx < params.trees
            }
            _grow_trees(
                blocks,
                trees,
                partial(_forest_histograms, subset, class_weights is not None),
            )
            for (_, candidate), tree in trees.items():
                models[candidate, subset].append(tree.nodes)
    return models


def train_boosted_trees(
    blocks: RDD, fits: Sequence[FitSpec], class_weights: ClassWeights
) -> dict[FitSpec, list[np.ndarray]]:
    """Train several boosted models in shared passes and return each tree's nodes per model.

    As in MLlib, the first tree is fitted to the labels and each later one to the negative gradient
    of the log loss or, without class weights, of the squared error.
    """
    models = {fit: [] for fit in fits}
    min_weight = min(class_weights or [1.0]) / 2
    # Store one subset's block per record, so a pass only needs one block in memory at a time.
    state = base = blocks.flatMap(
        lambda partition: [
            (*indexed_block, {}) for indexed_block in enumerate(partition)
        ]
    )
    pending = []
    applied_since_base = []
    stale_rdds = []
    try:
        for tree_idx in range(max((fit.candidate.trees for fit in fits), default=0)):
            active_fits = [fit for fit in fits if tree_idx < fit.candidate.trees]
            trees = {
                fit: TreeBuilder(fit.candidate, tree_idx, min_weight)
                for fit in active_fits
            }
            _grow_trees(
                state,
                trees,
                partial(_gradient_histograms, tree_idx, class_weights, pending),
            )
            while stale_rdds:
                stale_rdds.pop().unpersist()

            for fit, tree in trees.items():
                models[fit].append(tree.nodes)
                routes, leaf_values = tree.leaf_routes()
                pending.append(
                    (
                        fit,
                        routes,
                        leaf_values * boosting_weight(fit.candidate, tree_idx),
                    )
                )
            if (tree_idx + 1) % _ROUNDS_PER_STEP == 0:
                stale_rdds = [state, base]
                state = base = _update_cached_outputs(
                    base, applied_since_base + pending
                )
                pending, applied_since_base = [], []
            elif (tree_idx + 1) % _ROUNDS_PER_CACHE == 0:
                stale_rdds = [] if state is base else [state]
                state = _update_cached_outputs(state, pending)
                pending, applied_since_base = [], applied_since_base + pending
    finally:
        for cached_rdd in (*stale_rdds, state, base):
            cached_rdd.unpersist()
    return models


def boosting_weight(candidate: Candidate, tree: int) -> float:
    """Return a boosted tree's weight: 1 for the first tree and the learning rate for the rest."""
    return candidate.learning_rate if tree else 1.0


def _grow_trees(rdd: RDD, trees: Mapping[object, TreeBuilder], count: Callable) -> None:
    while active_trees := [
        (key, tree) for key, tree in trees.items() if tree.open.size
    ]:
        requests = [(key, tree.next_routes()) for key, tree in active_trees]
        histograms_rdd = rdd.mapPartitions(
            partial(_partition_histograms, count, requests)
        )
        num_nodes = sum(len(tree.counted) for _, tree in active_trees)
        if num_nodes * histograms_rdd.getNumPartitions() > _MAX_COLLECTED_NODES:
            num_tasks = min(len(active_trees), histograms_rdd.getNumPartitions())
            histograms_rdd = histograms_rdd.partitionBy(num_tasks).mapPartitions(
                _sum_histograms
            )
        for request_idx, total in _sum_histograms(histograms_rdd.collect()):
            active_trees[request_idx][1].deepen(total)


def _partition_histograms(
    count: Callable, wanted: Sequence[tuple], held: Iterable
) -> Iterable[tuple]:
    _prepare_worker()
    return _sum_histograms(count(wanted, held))


@cache
def _prepare_worker() -> None:
    # Workers run GC after each task, and scanning loaded modules takes longer than a short pass.
    gc.collect()
    gc.freeze()
    # Freeing an array this large raises glibc's mmap threshold, so smaller allocations get reused.
    # Otherwise their memory is returned to the OS, and remapping it costs more than the computation.
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)


def _sum_histograms(
    histograms: Iterable[tuple[int, np.ndarray]],
) -> Iterable[tuple[int, np.ndarray]]:
    totals = {}
    for request_idx, hist in histograms:
        totals[request_idx] = (
            totals[request_idx] + hist if request_idx in totals else hist
        )
    return totals.items()


def _forest_histograms(
    subset: int,
    classifies: bool,
    wanted: Sequence[tuple[tuple, RoutingTable]],
    held: Iterable,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the requested forest histograms for one partition.

    Trees with the same index share a bootstrap sample, so they share histograms while their
    routing tables match.
    """
    requests_by_tree = {}
    for request_idx, ((tree, _), routes) in enumerate(wanted):
        routing_key = routes.splits.tobytes(), routes.marks.tobytes()
        requests_by_tree.setdefault(tree, {}).setdefault(routing_key, []).append(
            request_idx
        )
    subset_blocks = (partition[subset] for partition in held)
    for blocks in _batch_by_size(
        subset_blocks, lambda block: len(block.labels), _FOREST_ROWS
    ):
        features = BinnedFeatures(np.hstack([block.bins for block in blocks]))
        labels = np.hstack([block.labels for block in blocks], dtype=float)
        row_stats = 1 + _COUNT_PACKING_BASE * labels if classifies else labels
        for tree, requests_by_routing in requests_by_tree.items():
            random_ints = np.concatenate(
                [_seeded_random_ints(block, tree) for block in blocks]
            )
            for request_indices in requests_by_routing.values():
                _, routes = wanted[request_indices[0]]
                hist = _bootstrap_histogram(
                    features, routes, random_ints, row_stats, classifies
                )
                yield from ((request_idx, hist) for request_idx in request_indices)


def _bootstrap_histogram(
    features: BinnedFeatures,
    routes: RoutingTable,
    random_ints: np.ndarray,
    row_stats: np.ndarray,
    classifies: bool,
) -> np.ndarray:
    node_slots = routes.follow(features)
    row_ids = np.flatnonzero(
        (node_slots > 0) & (random_ints >= round(_RANDOM_RANGE / math.e))
    )
    sample_counts = take_unchecked(
        _POISSON_LOOKUP, take_unchecked(random_ints, row_ids)
    )
    weighted_stats = sample_counts * take_unchecked(row_stats, row_ids)
    aggregate = partial(tally, features, row_ids, node_slots, int(routes.marks.max()))
    if not classifies:
        return histogram(*aggregate([sample_counts, weighted_stats]))
    (packed_counts,) = aggregate([weighted_stats])
    positives = np.floor(packed_counts / _COUNT_PACKING_BASE)
    return histogram(packed_counts - positives * _COUNT_PACKING_BASE, positives)


def _max_leaves(fit: FitSpec) -> int:
    return fit.candidate.trees << fit.candidate.max_depth


def _batch_by_size(items: Iterable, size_fn: Callable, max_size: int) -> Iterator[list]:
    """Batch consecutive items up to a total of ``max_size``. An oversized item gets its own batch."""
    batch = []
    for item in items:
        if batch and sum(map(size_fn, [*batch, item])) > max_size:
            yield batch
            batch = []
        batch.append(item)
    if batch:
        yield batch


def _gradient_histograms(
    tree: int,
    class_weights: ClassWeights,
    pending: Sequence[tuple],
    wanted: Sequence[tuple[FitSpec, RoutingTable]],
    held: Iterable,
) -> Iterator[tuple[int, np.ndarray]]:
    uses_subsampling = any(fit.candidate.row_share < 1 for fit, _ in wanted)
    for subset, block, outputs in held:
        features = BinnedFeatures(block.bins)
        random_ints = _seeded_random_ints(block, tree) if uses_subsampling else None
        for request_idx, (fit, routes) in enumerate(wanted):
            if fit.subset != subset:
                continue
            node_slots = routes.follow(features)
            row_mask = node_slots > 0
            if fit.candidate.row_share < 1:
                row_mask &= random_ints < round(fit.candidate.row_share * _RANDOM_RANGE)
            row_ids = np.flatnonzero(row_mask)
            predictions = (
                take_unchecked(
                    _ensemble_output(fit, outputs, pending, features), row_ids
                )
                if tree
                else None
            )
            stats = _gradients(
                take_unchecked(block.labels, row_ids), predictions, class_weights
            )
            yield request_idx, histogram(
                *tally(features, row_ids, node_slots, int(routes.marks.max()), stats)
            )


def _gradients(
    labels: np.ndarray, outputs: np.ndarray | None, class_weights: ClassWeights
) -> tuple[np.ndarray | None, np.ndarray]:
    """Return the row weights (``None`` for regression) and the weighted targets for the next tree."""
    labels = labels.astype(float, copy=False)
    if not class_weights:
        return None, labels if outputs is None else 2 * (labels - outputs)
    neg_weight, pos_weight = class_weights
    weights = neg_weight + (pos_weight - neg_weight) * labels
    targets = 2 * labels - 1
    if outputs is not None:
        targets = 4 * targets / (1 + np.exp(2 * targets * outputs))
    return weights, weights * targets


def _ensemble_output(
    fit: FitSpec, outputs: Mapping, trees: Sequence[tuple], features: BinnedFeatures
) -> np.ndarray:
    """Return the cached output of ``fit`` plus the predictions of the ``trees`` that belong to it."""
    output = outputs.get(fit, 0.0)
    for tree_fit, routes, leaf_values in trees:
        if tree_fit.subset == fit.subset and tree_fit == fit:
            output = output + take_unchecked(leaf_values, routes.follow(features))
    return output


def _update_cached_outputs(
    state: RDD, trees: Sequence[tuple[FitSpec, RoutingTable, np.ndarray]]
) -> RDD:
    """Apply ``trees`` and cache the updated outputs. Fits with no new trees are dropped as finished."""

    def apply_trees(record: tuple) -> tuple:
        _prepare_worker()
        subset, block, outputs = record
        features = BinnedFeatures(block.bins)
        fits = {fit for fit, *_ in trees if fit.subset == subset}
        return (
            subset,
            block,
            {fit: _ensemble_output(fit, outputs, trees, features) for fit in fits},
        )

    return state.map(apply_trees).persist(BLOCK_STORAGE)


def _seeded_random_ints(block: Block, tree: int) -> np.ndarray:
    """Return a random integer per row, stable across tree levels, task retries and cluster sizes."""
    rng = np.random.PCG64([SEED, tree, block.number + 1])
    num_rows = len(block.labels)
    return rng.random_raw(math.ceil(num_rows / 4)).view(np.uint16)[:num_rows]
