"""Exchange clustering of words into classes (Kneser and Ney, 1993), in parallel (Uszkoreit and Brants, 2008).

The objective is the likelihood of the training text under a class bigram model. Every distinct bigram is indexed once
under each of its units (vocabulary entries). A sweep processes the units in three rounds. In each round, tasks find
the class that would increase the likelihood most for each unit, and the moves are applied together. If they conflict,
only a subset is applied, so the likelihood never decreases. Class bigram counts are updated incrementally from the
bigrams of the moved units. The class assignments take one byte per unit. They are the model, so they are checked
against the model size limit before being broadcast.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from itertools import chain, repeat
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from pixelspark.functions.matrices import SparseRows, chunks
from pixelspark.llm.compact import (
    CompressedArray,
    compress_ints,
    compress_sorted_ints,
    unsqueeze,
    decompress_sorted_ints,
)
from pixelspark.llm.words import bounds, expand_runs
from pixelspark.models.weights import MAX_MODEL_BYTES
from pixelspark.operators.folding import serialise_summaries, deserialise_summaries
from pixelspark.operators.shards import CachedBlocks
from pixelspark.session import get_parallelism, checkpoint_df

log = logging.getLogger(__name__)

TURNS = 3
UNITS_PER_SHARD = 16_384
TOKENS_PER_SHARD = 1 << 19
PENDING_BIGRAMS = 1 << 21
UNITS_PER_BATCH = 512
TOKENS_PER_BATCH = 1 << 14
SHARDS_PER_TASK = 8
ROUNDING_TOLERANCE = 1e-3

# Coefficient of the upper bound (1 + x) ln(1 + x) - x <= SURGE * x ** 1.5.
SURGE = 0.53

# The lowest unit ids are the most frequent, and would oscillate between classes if they all moved at once.
HEAVY_UNITS = 4096

# Units with more than this fraction of the mean tokens per class stay fixed in the first sweep to seed the clusters.
ANCHOR_SHARE = 0.5

# Each unit has three adjacency rows: its successors, its predecessors, and its self-bigram.
SUCCESSORS, PREDECESSORS, REPEATS = range(3)


class ShardLayout(NamedTuple):
    """Partitioning of units into shards by ``unit % n_shards``.

    Within a shard, a bigram's key packs its adjacency row into the high bits and the neighbour unit into the low bits.
    """

    n_units: int
    n_shards: int

    @property
    def bits(self) -> int:
        return self.n_units.bit_length()

    def pieces(self, units: np.ndarray) -> pa.RecordBatch:
        """Count the bigrams in a sequence of units and return the partial counts by ``shard``."""
        shard_stride, keys = 3 * math.ceil(
            self.n_units / self.n_shards
        ) << self.bits, np.empty((2, len(units) - 1), np.int64)
        for chunk in chunks(len(units) - 1, TOKENS_PER_BATCH):
            chunk_units = units[chunk.start : chunk.stop + 1].astype(np.int64)
            local_idx = chunk_units // self.n_shards
            is_repeat = chunk_units[:-1] == chunk_units[1:]
            base_keys = (chunk_units - local_idx * self.n_shards) * shard_stride + (
                3 * local_idx << self.bits
            )
            keys[0, chunk] = (
                base_keys[:-1] + chunk_units[1:] + is_repeat * (REPEATS << self.bits)
            )
            keys[1, chunk] = np.where(
                is_repeat,
                -1,
                base_keys[1:] + chunk_units[:-1] + (PREDECESSORS << self.bits),
            )
        (keys := keys.ravel()).sort()
        shard_offsets = np.searchsorted(
            keys, shard_stride * np.arange(self.n_shards + 1)
        )

        def count_shard_keys(shard: int) -> tuple[CompressedArray, CompressedArray]:
            shard_keys = (
                keys[shard_offsets[shard] : shard_offsets[shard + 1]]
                - shard_stride * shard
            )
            run_starts = np.flatnonzero(np.diff(shard_keys, prepend=-1) > 0)
            return compress_sorted_ints(shard_keys[run_starts]), compress_ints(
                np.diff(run_starts, append=len(shard_keys))
            )

        shard_ids = np.flatnonzero(np.diff(shard_offsets))
        return pa.record_batch(
            {
                "shard": shard_ids.astype(np.int32),
                "summary": serialise_summaries(map(count_shard_keys, shard_ids)),
            }
        )


class BigramShard(NamedTuple):
    """A shard's delta-encoded bigrams, which can be read per unit without decoding all preceding keys.

    ``lengths`` is the number of bigrams in each adjacency row. Neighbour ids are the cumulative sums of ``gaps``,
    masked with ``mask``. ``before`` holds that sum at the start of each unit's rows.
    """

    units: slice
    mask: int
    lengths: CompressedArray
    before: CompressedArray
    gaps: CompressedArray
    counts: CompressedArray

    @classmethod
    def of(
        cls,
        layout: ShardLayout,
        shard_id: int,
        keys: CompressedArray,
        counts: CompressedArray,
    ) -> BigramShard:
        units = slice(shard_id, None, layout.n_shards)
        mask = (1 << layout.bits) - 1
        keys = decompress_sorted_ints(keys)
        lengths = np.bincount(
            keys >> layout.bits, minlength=3 * len(range(layout.n_units)[units])
        )
        neighbour_ids = np.insert(keys & mask, 0, 0)
        base_ids = neighbour_ids[bounds(lengths)[:-1:3]]
        return cls(
            units,
            mask,
            compress_ints(lengths),
            compress_ints(base_ids),
            compress_ints(np.diff(neighbour_ids) & mask),
            counts,
        )

    def bigrams_of(
        self, local_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the adjacency row, neighbour id and count of each bigram of the units at these shard-local indices.

        Rows are renumbered from 0 across the selected units.
        """
        lengths = unsqueeze(self.lengths)
        row_lengths = lengths.reshape(-1, 3)[local_idx]
        unit_idx, offsets = expand_runs(sizes := row_lengths.sum(axis=1))
        positions = bounds(lengths)[3 * local_idx][unit_idx] + offsets
        prefix_sums = bounds(unsqueeze(self.gaps, positions))
        neighbour_ids = (
            prefix_sums[1:]
            + (unsqueeze(self.before, local_idx) - prefix_sums[bounds(sizes)[:-1]])[
                unit_idx
            ]
        ) & self.mask
        return (
            np.repeat(np.arange(row_lengths.size), row_lengths.ravel()),
            neighbour_ids,
            unsqueeze(self.counts, positions),
        )

    def neighbours(
        self, classes: np.ndarray, n_classes: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield ``(slice, counts)`` per batch of units: successors and predecessors by class, then self-bigrams."""
        unit_classes = classes[self.units]
        lengths = unsqueeze(self.lengths)
        base_ids = unsqueeze(self.before)
        gaps = unsqueeze(self.gaps, dtype=None)
        counts = unsqueeze(self.counts, dtype=None)
        starts = bounds(lengths)[::3]
        # A self-bigram's neighbour class is the unit's own, so subtract it to put all such counts in the last column.
        row_offsets = (2 * n_classes + 1) * (
            np.arange(len(unit_classes))[:, None] % UNITS_PER_BATCH
        ) + n_classes * np.arange(3)
        row_offsets[:, REPEATS] -= unit_classes
        for batch in chunks(len(unit_classes), UNITS_PER_BATCH):
            bigram_slice = slice(
                starts[batch.start], starts[min(batch.stop, len(unit_classes))]
            )
            neighbour_ids = gaps[bigram_slice].astype(np.intp)
            neighbour_ids[:1] += base_ids[batch.start]
            np.bitwise_and(
                np.cumsum(neighbour_ids, out=neighbour_ids),
                self.mask,
                out=neighbour_ids,
            )
            cell_idx = np.repeat(
                row_offsets[batch], lengths[3 * batch.start : 3 * batch.stop]
            )
            cell_idx += classes.take(neighbour_ids)
            yield batch, np.bincount(
                cell_idx,
                counts[bigram_slice],
                unit_classes[batch].size * (2 * n_classes + 1),
            ).reshape(unit_classes[batch].size, -1)


class Bigrams(NamedTuple):
    filing: ShardLayout
    shards: DataFrame


def build_bigram_shards(
    df: DataFrame,
    extract_sequences: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    n_units: int,
    n_tokens: int,
) -> Bigrams:
    """Count the bigrams in the unit sequences extracted from ``df`` and checkpoint them as shards.

    ``n_tokens`` is the approximate total length of the sequences.
    """
    if n_units > MAX_MODEL_BYTES:
        raise ValueError(
            f"the classes of {n_units} units are too large to send to every task; raise the least count"
        )
    layout = ShardLayout(
        n_units,
        TURNS
        * math.ceil(
            max(n_units / UNITS_PER_SHARD, n_tokens / TOKENS_PER_SHARD) / TURNS
        ),
    )

    def merge_counts(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge partial counts incrementally, so a frequent word's shard buffers little beyond its distinct bigrams."""
        pending = []
        for batch in batches:
            pending += [
                (decompress_sorted_ints(keys), unsqueeze(counts))
                for keys, counts in deserialise_summaries(batch["summary"])
            ]
            if sum(len(keys) for keys, _ in pending[1:]) > max(
                PENDING_BIGRAMS, len(pending[0][0])
            ):
                pending = [_sum_counts_by_key(pending)]
        keys, counts = _sum_counts_by_key(pending)
        summary = serialise_summaries(
            [(compress_sorted_ints(keys), compress_ints(counts))]
        )
        yield pa.record_batch({"shard": pa.repeat(group_key[0], 1), "summary": summary})

    partials_df = df.mapInArrow(
        lambda batches: map(layout.pieces, extract_sequences(batches)),
        "shard int, summary binary",
    )
    shards_per_round = layout.n_shards // TURNS
    parallelism = get_parallelism(df.sparkSession)
    n_tasks = min(
        shards_per_round,
        parallelism * math.ceil(shards_per_round / parallelism / SHARDS_PER_TASK),
    )
    partitioned_df = partials_df.withColumn(
        "task", expr(f"int(shard div {TURNS})")
    ).repartitionById(n_tasks, "task")
    return Bigrams(
        layout,
        checkpoint_df(
            partitioned_df.groupBy("shard", "task").applyInArrow(
                merge_counts, partials_df.schema
            )
        ),
    )


def exchange_classes(
    bigrams: Bigrams, n_classes: int, tolerance: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run exchange clustering and return the class of each unit and the class bigram counts.

    Unit 0 marks text boundaries and is the only member of class 0. A unit moves only for a positive gain, and ties go
    to the lowest class id. Iteration stops once a sweep's total predicted gain is at most ``tolerance`` nats per token.
    """
    (layout, shards), rng = bigrams, np.random.default_rng(seed)
    broadcast = shards.sparkSession.sparkContext.broadcast
    initial_classes = np.resize(
        np.arange(1, n_classes, dtype=np.min_scalar_type(n_classes)), layout.n_units - 1
    )
    classes, table = broadcast(np.insert(initial_classes, 0, 0)), np.zeros(
        (n_classes, n_classes)
    )

    def load_shard(row: Row) -> tuple:
        return tuple(BigramShard.of(layout, row.shard, *pickle.loads(row.summary)))

    def count_bigrams(shard: BigramShard, assignments: Broadcast) -> np.ndarray:
        unit_classes = assignments.value[shard.units]
        one_hot = np.eye(n_classes)
        total = np.zeros((n_classes, n_classes))
        for batch, counts in shard.neighbours(assignments.value, n_classes):
            total += one_hot[unit_classes[batch]].T @ counts[:, :n_classes] + np.diag(
                counts[:, -1] @ one_hot[unit_classes[batch]]
            )
        return total

    def propose_moves(
        shard: BigramShard, state: tuple[Broadcast, np.ndarray, float]
    ) -> list[tuple]:
        return [(shard.units, *_best_classes(shard, state[0].value, *state[1:]))]

    def compute_delta(
        shard: BigramShard, state: tuple[Broadcast, Broadcast]
    ) -> np.ndarray:
        return _class_bigram_delta(shard, state[0].value, state[1].value, n_classes)

    def fold_shards(group: CachedBlocks, summarise: Callable, state: object):
        # Cache plain tuples so that executors can deserialise them without this package installed.
        return group.fold(
            lambda fields, task_state: summarise(BigramShard(*fields), task_state),
            add,
            state,
        )

    with ExitStack() as stack:
        shard_groups = (
            shards.filter(col("shard") % TURNS == group) for group in range(TURNS)
        )
        shard_groups = [
            stack.enter_context(CachedBlocks(df.rdd.map(load_shard)))
            for df in shard_groups
            if not df.isEmpty()
        ]
        table = sum(
            (fold_shards(group, count_bigrams, classes) for group in shard_groups),
            table,
        )
        for max_tokens in chain(
            [ANCHOR_SHARE * table.sum() / n_classes], repeat(math.inf)
        ):
            predicted_gain, prev_table = 0.0, table
            for group in shard_groups:
                targets, proposals = classes.value.copy(), fold_shards(
                    group, propose_moves, (classes, table, max_tokens)
                )
                for units, best, _ in proposals:
                    targets[units] = best
                predicted_gain += math.fsum(gain for *_, gain in proposals)
                for units_to_move in _iter_move_candidates(
                    np.flatnonzero(targets != classes.value), rng
                ):
                    new_classes = classes.value.copy()
                    new_classes[units_to_move] = targets[units_to_move]
                    trial = broadcast(new_classes)
                    if log_likelihood(
                        new_table := table
                        + fold_shards(group, compute_delta, (classes, trial))
                    ) > log_likelihood(table):
                        classes.destroy()
                        classes, table = trial, new_table
                        break
                    trial.destroy()
            log.info(
                "a sweep promised %g nats and gained %g",
                predicted_gain,
                log_likelihood(table) - log_likelihood(prev_table),
            )
            if max_tokens == math.inf and (
                predicted_gain <= tolerance * table.sum() or table is prev_table
            ):
                break
    return classes.value, table


def log_likelihood(table: np.ndarray) -> float:
    """Compute the class-dependent part of the training log-likelihood from the class bigram counts."""
    return _n_log_n(table).sum() - 2 * _n_log_n(table.sum(axis=1)).sum()


class GainBound(NamedTuple):
    """A cheap upper bound on the gain from `best_class`, used to prune the many units that will not move.

    Changing a count T by d changes T ln T by at least ``d * (ln T + 1)``. A decrease adds at most ``d * d / T`` to
    that. An increase adds at most half as much, and at most ``SURGE * d * sqrt(d / T)``, which is tighter for small T.
    The sums use single precision, so each token adds `ROUNDING_TOLERANCE` to the bound.
    """

    slopes: np.ndarray
    curvatures: np.ndarray
    surges: np.ndarray

    @classmethod
    def of(cls, table: np.ndarray) -> GainBound:
        cells = np.maximum(table, 1)
        log_sizes = np.log(np.maximum(table.sum(axis=1), 1))
        diagonal, n_classes = cells.diagonal(), len(table)
        slopes = np.vstack(
            [
                np.log(cells.T) - 2 * log_sizes,
                np.log(cells),
                np.log(diagonal) - 2 * log_sizes,
            ]
        )
        # Three of a unit's counts contribute to a diagonal cell, and (a + b + c)^2 <= 3 * (a^2 + b^2 + c^2).
        weights = np.vstack(
            [
                1 + 2 * np.eye(n_classes),
                1 + 2 * np.eye(n_classes),
                np.full(n_classes, 3),
            ]
        )
        curvatures = weights / np.vstack([cells.T, cells, diagonal])
        return cls(
            np.float32(slopes),
            np.float32(curvatures / 2),
            np.float32(SURGE * np.sqrt(curvatures)),
        )

    def at_most(self, unit_classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Bound each unit's gain from any move, given its concatenated successor, predecessor and repeat counts."""

        def max_insertion_gain(
            insertion_gains: np.ndarray, unit_classes: np.ndarray
        ) -> np.ndarray:
            row_idx = np.arange(len(unit_classes))
            insertion_gains[:, 0] = insertion_gains[row_idx, unit_classes] = -np.inf
            return insertion_gains[row_idx, insertion_gains.argmax(axis=1)]

        counts = counts.astype(np.float32)
        current_idx = (np.arange(len(unit_classes)), unit_classes)
        linear = counts @ self.slopes
        quadratic = np.square(counts) @ self.curvatures
        removal_gain = (
            2 * quadratic[current_idx]
            - linear[current_idx]
            + counts @ np.full(len(self.slopes), ROUNDING_TOLERANCE, np.float32)
        )
        bound = removal_gain + max_insertion_gain(linear + quadratic, unit_classes)
        (unpruned,) = np.nonzero(bound > 0)
        power_term = (counts[unpruned] * np.sqrt(counts[unpruned])) @ self.surges
        bound[unpruned] = removal_gain[unpruned] + max_insertion_gain(
            linear[unpruned] + np.minimum(quadratic[unpruned], power_term),
            unit_classes[unpruned],
        )
        return bound


def best_class(
    table: np.ndarray,
    old_class,
    successors: np.ndarray,
    predecessors: np.ndarray,
    repeats,
):
    """Return the best class for a unit and the gain from moving it there, given its neighbour counts by class.

    Also accepts one row of counts per unit, in which case each unit is evaluated as if it were the only one to move.
    """
    shape = np.shape(old_class)
    old_class = np.atleast_1d(old_class)
    repeats = np.atleast_1d(repeats)
    successors = np.atleast_2d(successors)
    predecessors = np.atleast_2d(predecessors)
    row_idx = np.arange(len(old_class))
    unit_counts = successors.sum(axis=1) + repeats
    class_sizes = table.sum(axis=1)

    # Compute each count's effect on every class, once per distinct (count, column) pair: most are small and recur.
    counts = np.column_stack([successors, predecessors, repeats, unit_counts])
    cells = np.vstack([table.T, table, table.diagonal(), class_sizes])
    (nonzero_idx,), width = np.nonzero(counts.ravel() > 0), counts.shape[1]
    encoded_pairs = pa.array(
        counts.ravel()[nonzero_idx].astype(np.int64) * width + nonzero_idx % width
    ).dictionary_encode()
    increments, column = np.divmod(encoded_pairs.dictionary.to_numpy(), width)
    effects = (
        _n_log_n_delta(cells[column], increments[:, None])
        * np.where(column == width - 1, -2, 1)[:, None]
    )
    lengths = np.bincount(nonzero_idx // width, minlength=len(old_class))
    gains = SparseRows(
        lengths, encoded_pairs.indices.to_numpy(), np.ones(len(nonzero_idx))
    ).times(effects)

    # If the unit has neighbours in the new class, the cells between the old and new class get two interacting updates.
    has_neighbours = (successors > 0) | (predecessors > 0)
    has_neighbours[row_idx, old_class] = False
    (unit, new_class), to_old, from_old = (
        np.nonzero(has_neighbours),
        successors[row_idx, old_class],
        predecessors[row_idx, old_class],
    )
    to_new = successors[has_neighbours]
    from_new = predecessors[has_neighbours]
    old_to_new = table[old_class[unit], new_class]
    new_to_old = table[new_class, old_class[unit]]
    diagonal = table.diagonal()[new_class]
    inter_class = _interaction_term(
        old_to_new, from_old[unit], -to_new
    ) + _interaction_term(new_to_old, to_old[unit], -from_new)
    intra_class = _interaction_term(diagonal, to_new, from_new) + _interaction_term(
        diagonal, to_new + from_new, repeats[unit]
    )
    gains[has_neighbours] += inter_class + intra_class

    removal_gain = np.bincount(
        unit,
        _n_log_n_delta(old_to_new, -to_new) + _n_log_n_delta(new_to_old, -from_new),
        len(old_class),
    )
    removal_gain = (
        removal_gain
        + _n_log_n_delta(table[old_class, old_class], -to_old - from_old - repeats)
        - 2 * _n_log_n_delta(class_sizes[old_class], -unit_counts)
    )
    gains += removal_gain[:, None]
    gains[:, 0] = gains[old_class == 0] = gains[row_idx, old_class] = -np.inf
    best = gains.argmax(axis=1)
    gain = np.maximum(gains[row_idx, best], 0)
    return (
        np.where(gain > 0, best, old_class).reshape(shape)[()],
        gain.reshape(shape)[()],
    )


def _best_classes(
    shard: BigramShard, classes: np.ndarray, table: np.ndarray, max_tokens: float
) -> tuple[np.ndarray, float]:
    """Return the best class for each unit in a shard and the total gain. Units above ``max_tokens`` do not move."""
    unit_classes = classes[shard.units].copy()
    bound = GainBound.of(table)
    candidates = []
    candidate_counts = []
    n_classes = len(table)
    for batch, counts in shard.neighbours(classes, n_classes):
        (unpruned,) = np.nonzero(bound.at_most(unit_classes[batch], counts) > 0)
        candidates.append(batch.start + unpruned)
        candidate_counts.append(counts[unpruned])
    successors, predecessors, repeats = np.hsplit(
        np.vstack(candidate_counts), [n_classes, 2 * n_classes]
    )
    best, gains = best_class(
        table,
        unit_classes[candidates := np.concatenate(candidates)],
        successors,
        predecessors,
        repeats.ravel(),
    )
    unit_classes[candidates] = np.where(
        successors.sum(axis=1) > max_tokens, unit_classes[candidates], best
    )
    return unit_classes, gains.sum()


def _class_bigram_delta(
    shard: BigramShard, old_classes: np.ndarray, new_classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Compute the change in class bigram counts caused by a shard's moves.

    If both units of a bigram moved, it is counted only under the first to avoid double counting.
    """
    (moved,) = np.nonzero(old_classes[shard.units] != new_classes[shard.units])
    row_idx, neighbour_ids, counts = shard.bigrams_of(moved)
    is_second = np.tile(np.arange(3) == PREDECESSORS, len(moved))[row_idx]
    old_neighbour_classes = old_classes[neighbour_ids]
    new_neighbour_classes = new_classes[neighbour_ids]
    counts, row_offset = (
        counts * (~is_second | (old_neighbour_classes == new_neighbour_classes)),
        n_classes * is_second,
    )
    before, after = (
        _count_class_bigrams(
            row_offset + classes[shard.units][moved].repeat(3)[row_idx],
            neighbour_classes,
            counts,
            2 * n_classes,
        )
        for classes, neighbour_classes in (
            (old_classes, old_neighbour_classes),
            (new_classes, new_neighbour_classes),
        )
    )
    successor_delta, predecessor_delta = np.split((after - before)[:, :n_classes], 2)
    return successor_delta + predecessor_delta.T


def _count_class_bigrams(
    first: np.ndarray, second: np.ndarray, counts: np.ndarray, size: int
) -> np.ndarray:
    return np.bincount(first * np.intp(size) + second, counts, size * size).reshape(
        size, size
    )


def _sum_counts_by_key(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ``(keys, counts)`` pairs into the distinct keys and their total counts."""
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(np.diff(keys := keys[order], prepend=-1) > 0)
    return keys[run_starts], np.add.reduceat(counts[order], run_starts)


def _iter_move_candidates(
    candidates: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield sets of units to try moving: all rare and half the frequent ones, then repeatedly halved down to one."""
    frequent, rare = np.split(candidates, [np.searchsorted(candidates, HEAVY_UNITS)])
    shuffled = rng.permutation(np.concatenate([rng.permutation(frequent)[::2], rare]))
    return (
        shuffled[: len(shuffled) >> shift]
        for shift in range(len(shuffled).bit_length())
    )


def _interaction_term(
    cells: np.ndarray, delta_a: np.ndarray, delta_b: np.ndarray
) -> np.ndarray:
    """Return the change in n ln n from applying both deltas together, minus the sum of their separate effects."""
    interaction, (nonzero_idx,) = np.zeros(len(cells)), np.nonzero(
        delta_a * delta_b != 0
    )
    interaction[nonzero_idx] = _n_log_n_delta(
        cells[nonzero_idx] + delta_a[nonzero_idx], delta_b[nonzero_idx]
    ) - _n_log_n_delta(cells[nonzero_idx], delta_b[nonzero_idx])
    return interaction


def _n_log_n_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + delta) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
