"""Exact inner-product search in an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised to the nearest codeword in that half's codebook, and the two codewords identify its
cell. A codeword's radius is the maximum distance to a subvector assigned to it. Scores in a cell are bounded above by
the sum of ``query . codeword + |query| * radius`` over both halves. A multi-sequence heap yields cells in descending
order of this bound, and traversal stops once no remaining cell can improve any of the query's score windows.

Cells are stored once, in order, in shards of bounded size; a large cell spans several shards. Each query first probes
its most promising shard. Those results narrow its windows, and shards whose bounds are below all of them are pruned.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    row_number,
    xxhash64,
)

from pixelspark.functions.matrices import chunks
from pixelspark.llm.words import bounds, expand_runs
from pixelspark.operators.folding import serialise_summaries, deserialise_summaries
from pixelspark.operators.splits import draw, uniform
from pixelspark.session import get_parallelism, checkpoint_df, use_small_arrow_batches

LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1
LLOYD_ITERATIONS = 10
MIN_SHARD_ROWS = 1024
QUERIES_PER_BATCH = 1024
SCORES_PER_BATCH = 1 << 19
INITIAL_STRIDE = 4

# Relative margin added to the upper bounds, far larger than any floating-point rounding error.
ROUNDING_TOLERANCE = 1e-9

QUERY_COLUMNS = ("query_id", "label", "vector", "lows", "highs")


@dataclass(frozen=True)
class MultiIndexConfig:
    """Performance settings for a `MultiIndex`. None of them affects search results.

    Each half's codebook has ``codewords`` entries, fitted on a seeded sample of at most ``sample_rows`` vectors. Cells
    and radii cover all vectors. ``shard_entries`` is a soft limit on the vector components in a shard or the sample.
    """

    codewords: int = 32
    sample_rows: int = 20_000
    shard_entries: int = 1 << 23
    seed: int = 42


def multi_sequence(
    first: list[float], second: list[float]
) -> Iterator[tuple[float, int, int]]:
    """Lazily yield every ``(first[i] + second[j], i, j)`` by descending sum. Both lists must be sorted descending."""
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        neg_sum, i, j = heapq.heappop(heap)
        yield -neg_sum, i, j
        if j + 1 < len(second):
            heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


@dataclass(frozen=True)
class Codebooks:
    """Codebooks for the two vector halves.

    Row i of ``centres`` concatenates codeword i of both halves. Cell (i, j) has id ``i * size + j``.
    """

    centres: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> Codebooks:
        """Run Lloyd's k-means on each half, initialised from the first rows of a shuffled sample."""
        centres = np.resize(sample, (size, sample.shape[1])).astype(float)
        for points, half_centres in zip(_split_halves(sample), _split_halves(centres)):
            for _ in range(LLOYD_ITERATIONS):
                members = (
                    _nearest_centroids(points, half_centres) == np.arange(size)[:, None]
                )
                non_empty = members.any(axis=1)
                half_centres[non_empty] = (
                    members[non_empty]
                    / members[non_empty].sum(axis=1, keepdims=True)
                    @ points
                )
        return cls(centres)

    @property
    def size(self) -> int:
        return len(self.centres)

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        return _to_padded_matrix(vectors, self.centres.shape[1])

    def assign(self, matrix: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each vector's cell id and the distance from each of its halves to the nearest codeword."""
        cells, distances = 0, []
        for points, centres in zip(_split_halves(matrix), _split_halves(self.centres)):
            codes = _nearest_centroids(points, centres)
            cells = cells * self.size + codes
            distances.append(np.linalg.norm(points - centres[codes], axis=1))
        return cells, distances

    def radii(self, encoded: pa.Table) -> np.ndarray:
        """Return the maximum distance per half and codeword from ``(cell, first, second)`` rows, or -1 if unused."""
        radii = np.full((2, self.size), -1.0)
        for half_radii, codes, half in zip(
            radii, np.divmod(encoded["cell"].to_numpy(), self.size), ("first", "second")
        ):
            np.maximum.at(half_radii, codes, encoded[half].to_numpy())
        return radii

    def half_bounds(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield upper bounds on each half's contribution to the score, indexed by query and codeword."""
        for points, centres, half_radii in zip(
            _split_halves(queries), _split_halves(self.centres), radii
        ):
            padded_radii = half_radii + ROUNDING_TOLERANCE * (
                half_radii + np.linalg.norm(centres, axis=1)
            )
            yield points @ centres.T + np.linalg.norm(
                points, axis=1, keepdims=True
            ) * padded_radii


@dataclass(frozen=True)
class Directory:
    """Shard routing metadata: the non-empty ``cells`` and their row offsets, ``starts``.

    Its size scales with the codebooks, not the data.
    """

    codebooks: Codebooks
    radii: np.ndarray
    cells: np.ndarray
    starts: np.ndarray
    shard_rows: int

    def by_shard(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` into one partition per ``shard`` value."""
        return rows.repartitionById(
            max(1, math.ceil(self.starts[-1] / self.shard_rows)),
            col("shard").cast("int"),
        )

    def shard_within(self, cell_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """For each index into ``cells``, select one of that cell's shards by hash."""
        return (
            self.starts[cell_indices] + hashes % np.diff(self.starts)[cell_indices]
        ) // self.shard_rows

    def cell_bounds(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        codes = np.divmod(self.cells, self.codebooks.size)
        return sum(
            half[:, half_codes]
            for half, half_codes in zip(
                self.codebooks.half_bounds(queries, radii), codes
            )
        )

    def home(self, vectors: pa.Array, hashes: pa.Array) -> pa.Array:
        """Return each query's home shard: one of the shards of the cell whose codewords score highest."""
        scores = self.cell_bounds(
            self.codebooks.matrix(vectors), np.zeros_like(self.radii)
        )
        return pa.array(self.shard_within(scores.argmax(axis=1), hashes.to_numpy()))

    def reachable(self, vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
        """Return, for each query, the shards with a cell whose upper bound is at least the query's minimum score."""
        is_candidate = (
            self.cell_bounds(self.codebooks.matrix(vectors), self.radii)
            >= min_scores.to_numpy()[:, None]
        )
        shard_offsets = np.arange(0, self.starts[-1], self.shard_rows)
        begin = np.searchsorted(self.starts, shard_offsets, "right") - 1
        end = np.searchsorted(self.starts[:-1], shard_offsets + self.shard_rows)
        prefix_sums = map(bounds, is_candidate)
        return pa.array(
            [np.flatnonzero(sums[end] > sums[begin]) for sums in prefix_sums],
            pa.list_(pa.int64()),
        )


@dataclass(frozen=True)
class MultiIndex:
    """A `Directory` and a checkpointed ``(shard, packed)`` DataFrame of the serialised vectors."""

    directory: Directory
    shards: DataFrame

    @classmethod
    def build(
        cls, rows: DataFrame, settings: MultiIndexConfig = MultiIndexConfig()
    ) -> MultiIndex:
        """Index ``(vec_id, label, vector)`` rows with unique ids, string labels, integer vectors and no nulls.

        Shorter vectors are zero-padded. ``rows`` is scanned three times, so it should be materialised.
        """
        use_small_arrow_batches(rows.sparkSession)
        n_rows, width = rows.agg(
            count("*"), greatest(F.max(F.size("vector")), lit(2))
        ).first()
        max_rows = max(1, settings.shard_entries // width)
        n_samples = min(settings.sample_rows, max_rows)
        random_key = uniform(settings.seed, "vec_id")
        sample = (
            rows.filter(random_key * n_rows < n_samples)
            .orderBy(random_key)
            .limit(n_samples)
            .select("vector")
            .toArrow()
        )
        codebooks = Codebooks.fit(
            _to_padded_matrix(sample["vector"].combine_chunks(), width),
            settings.codewords,
        )

        @arrow_udf("struct<cell: long, first: double, second: double>")
        def encode(vectors: pa.Array) -> pa.Array:
            cells, distances = codebooks.assign(codebooks.matrix(vectors))
            return pa.StructArray.from_arrays(
                [cells, *distances], ["cell", "first", "second"]
            )

        encoded = checkpoint_df(
            rows.withColumn("code", encode("vector")).select(
                "vec_id", "label", "vector", "code.*"
            )
        )
        max_distances = (F.max(half).alias(half) for half in ("first", "second"))
        cells = (
            encoded.groupBy("cell")
            .agg(count("*").alias("n"), *max_distances)
            .toArrow()
            .sort_by("cell")
        )
        shard_rows = min(
            max_rows,
            max(MIN_SHARD_ROWS, math.ceil(n_rows / get_parallelism(rows.sparkSession))),
        )
        starts = bounds(cells["n"].to_numpy())
        directory = Directory(
            codebooks,
            codebooks.radii(cells),
            cells["cell"].to_numpy(),
            starts,
            shard_rows,
        )

        @arrow_udf("long")
        def assign_shard(cell: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(
                directory.shard_within(
                    np.searchsorted(directory.cells, cell.to_numpy()), hashes.to_numpy()
                )
            )

        def serialise_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if buffered := list(batches):
                shard_data = Shard.stored(pa.Table.from_batches(buffered), codebooks)
                yield pa.record_batch(
                    {
                        "shard": buffered[0]["shard"][:1],
                        "packed": serialise_summaries([shard_data]),
                    }
                )

        sharded = directory.by_shard(
            encoded.withColumn(
                "shard", assign_shard("cell", draw(settings.seed, "vec_id"))
            )
        )
        return cls(
            directory,
            checkpoint_df(
                sharded.mapInArrow(serialise_shard, "shard long, packed binary")
            ),
        )

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return ``(query_id, window, rank, vec_id, score)`` for the top ``k`` vectors per query and score window.

        ``queries`` must have `QUERY_COLUMNS` and at least one window per query. Window w covers scores from
        ``lows[w]`` to ``highs[w]``. Results are ranked by descending score, then ascending id. Matches must share the
        query's label if ``same_label`` is true, and have a different one otherwise. The query's own id is excluded.
        """
        home_udf = arrow_udf(self.directory.home, "long")
        reachable_udf = arrow_udf(self.directory.reachable, "array<long>")
        queries = queries.select(*QUERY_COLUMNS).filter(
            lit(len(self.directory.cells) > 0)
        )
        home_probes = queries.withColumn(
            "shard", home_udf("vector", xxhash64("query_id"))
        )
        home_results = checkpoint_df(self._visit(home_probes, k, same_label))
        other_shards = array_remove(
            reachable_udf("vector", array_min("lows")), col("shard")
        )
        other_results = self._visit(
            home_results.select(*QUERY_COLUMNS, explode(other_shards).alias("shard")),
            k,
            same_label,
        )

        matches = home_results.union(other_results).select("query_id", inline("found"))
        rank = row_number().over(
            Window.partitionBy("query_id", "window").orderBy(desc("score"), "vec_id")
        )
        return matches.select(
            "query_id", "window", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def _visit(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Probe each query's ``shard``, adding the matches as ``found`` and tightening its ``lows``.

        Each task loads its shard first and then streams the queries, so their number is unbounded.
        """
        codebooks = self.directory.codebooks

        def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_data in deserialise_summaries(batch["packed"].drop_null()):
                    shard = Shard(codebooks, *shard_data)
                query_batch = batch.filter(batch["packed"].is_null()).drop_columns(
                    "packed"
                )
                for chunk in chunks(len(query_batch), QUERIES_PER_BATCH):
                    yield shard.search(query_batch[chunk], k, same_label)

        combined = queries.unionByName(self.shards, allowMissingColumns=True)
        partitioned = self.directory.by_shard(combined).sortWithinPartitions(
            isnull("packed")
        )
        found_ddl = "found array<struct<window: long, vec_id: long, score: long>>"
        return partitioned.mapInArrow(
            search_shard, f"{partitioned.drop('packed').schema.toDDL()}, {found_ddl}"
        )


class Shard:
    """A contiguous range of the inverted lists, with local radii that are tighter than the global ones."""

    @staticmethod
    def stored(encoded: pa.Table, codebooks: Codebooks) -> tuple:
        rows = encoded.sort_by("cell")
        matrix = codebooks.matrix(rows["vector"].combine_chunks())
        labels = rows["label"].combine_chunks()
        downcast = matrix.astype(np.min_scalar_type(-1 - np.abs(matrix).max()))
        cells, sizes = np.unique(rows["cell"].to_numpy(), return_counts=True)
        return (
            codebooks.radii(rows),
            cells,
            sizes,
            rows["vec_id"].to_numpy(),
            labels.dictionary_encode(),
            downcast,
        )

    def __init__(
        self,
        codebooks: Codebooks,
        radii,
        cells,
        sizes,
        ids,
        labels: pa.DictionaryArray,
        vectors,
    ):
        self.codebooks = codebooks
        self.radii = radii
        self.ids = ids
        self.vectors = vectors
        self.lists = dict(zip(cells.tolist(), pairwise(bounds(sizes).tolist())))
        self.label_names = labels.dictionary
        self.labels = labels.indices.to_numpy()
        self.largest = float(np.abs(vectors).max())

    def search(
        self, queries: pa.RecordBatch, k: int, same_label: bool
    ) -> pa.RecordBatch:
        """Traverse each query's cell heap in growing strides, batch-scoring the queries that probe the same cell."""
        matrix = self.codebooks.matrix(queries["vector"])
        ids = queries["query_id"].to_numpy()
        labels = (
            pc.index_in(queries["label"], self.label_names).fill_null(-1).to_numpy()
        )
        windows = _TopKWindows(queries, k)
        cell_iters = dict(enumerate(self._walks(matrix)))
        stride = INITIAL_STRIDE
        # Doubles are much faster than integers, and still exact as long as every sum stays below 2 ** 53.
        matrix = (
            matrix.astype(float)
            if self.largest * np.abs(matrix).sum(axis=1).max() < 2**53
            else matrix
        )
        while cell_iters:
            for cell, cell_queries in self._advance(
                cell_iters, windows.floors.tolist(), stride
            ).items():
                cell_queries, (start, end) = np.array(cell_queries), self.lists[cell]
                for offset in range(
                    start, end, step := SCORES_PER_BATCH // len(cell_queries)
                ):
                    rows = slice(offset, min(offset + step, end))
                    scores = (
                        matrix[cell_queries] @ self.vectors[rows].T.astype(matrix.dtype)
                    ).astype(np.int64)
                    query_pos, row_pos = np.nonzero(
                        scores >= windows.floors[cell_queries, None]
                    )
                    query = cell_queries[query_pos]
                    row = offset + row_pos
                    eligible = ((self.labels[row] == labels[query]) == same_label) & (
                        self.ids[row] != ids[query]
                    )
                    windows.offer(
                        query[eligible],
                        self.ids[row[eligible]],
                        scores[query_pos, row_pos][eligible],
                    )
            windows.settle()
            stride *= 4
        return windows.answer(queries)

    def _walks(self, queries: np.ndarray) -> Iterator[Iterator[tuple[float, int]]]:
        """Return a ``(bound, cell)`` iterator per query, by descending bound, over the codewords this shard uses."""

        def iter_cells(
            first: list, first_codes: list, second: list, second_codes: list
        ) -> Iterator[tuple[float, int]]:
            size = self.codebooks.size
            return (
                (bound, first_codes[i] * size + second_codes[j])
                for bound, i, j in multi_sequence(first, second)
            )

        sequences = []
        for half_bounds, radii in zip(
            self.codebooks.half_bounds(queries, self.radii), self.radii
        ):
            used_codes = np.flatnonzero(radii >= 0)
            codes = used_codes[np.argsort(-half_bounds[:, used_codes], axis=1)]
            sequences += [
                np.take_along_axis(half_bounds, codes, axis=1).tolist(),
                codes.tolist(),
            ]
        return map(iter_cells, *sequences)

    def _advance(
        self, cell_iters: dict[int, Iterator], min_scores: list[int], stride: int
    ) -> dict[int, list[int]]:
        """Advance each iterator by up to ``stride`` cells and return the queries grouped by cell to probe.

        An iterator is removed once it is exhausted or its bound drops below the query's minimum score.
        """
        queries_by_cell = {}
        for query, cell_iter in list(cell_iters.items()):
            steps = list(
                islice(
                    takewhile(
                        lambda step, cutoff=min_scores[query]: step[0] >= cutoff,
                        cell_iter,
                    ),
                    stride,
                )
            )
            for _, cell in steps:
                if cell in self.lists:
                    queries_by_cell.setdefault(cell, []).append(query)
            if len(steps) < stride:
                del cell_iters[query]
        return queries_by_cell


class _TopKWindows:
    """Running top-k matches per query and score window. A full window's lower bound is raised to its k-th score."""

    def __init__(self, queries: pa.RecordBatch, k: int):
        self.k = k
        self.per_query = pc.max(queries["lows"].value_lengths()).as_py()
        self.lows = _to_padded_matrix(queries["lows"], self.per_query, HIGHEST)
        self.highs = _to_padded_matrix(queries["highs"], self.per_query, LOWEST)
        self.lows[self.lows > self.highs] = HIGHEST
        self.floors, self.last_ids = self.lows.min(axis=1), np.full(
            self.lows.shape, HIGHEST
        )
        self.kept = np.empty((3, 0), np.int64)
        self.offered = []
        self.n_offered = 0

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.offered.append((query_idx, ids, scores))
        self.n_offered += len(query_idx)
        if self.n_offered > SCORES_PER_BATCH:
            self.settle()

    def settle(self) -> None:
        if not self.offered:
            return
        query_idx, ids, scores = map(np.concatenate, zip(*self.offered))
        lows = self.lows[query_idx]
        score = scores[:, None]
        meets_threshold = (score > lows) | (score == lows) & (
            ids[:, None] <= self.last_ids[query_idx]
        )
        hits, window = np.nonzero(meets_threshold & (score <= self.highs[query_idx]))
        entries = np.hstack(
            [
                self.kept,
                [query_idx[hits] * self.per_query + window, ids[hits], scores[hits]],
            ]
        )
        entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
        rank = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
        full_windows, self.last_ids.flat[full_windows], self.lows.flat[full_windows] = (
            entries[:, rank == self.k - 1]
        )
        self.floors, self.kept, self.offered, self.n_offered = (
            self.lows.min(axis=1),
            entries[:, rank < self.k],
            [],
            0,
        )

    def answer(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        query_idx, window = np.divmod(self.kept[0], self.per_query)
        matches = pa.StructArray.from_arrays(
            [window, *map(np.array, self.kept[1:])], ["window", "vec_id", "score"]
        )
        offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1)).astype(
            np.int32
        )
        updated = queries.set_column(
            queries.schema.get_field_index("lows"), "lows", pa.array(list(self.lows))
        )
        return updated.append_column(
            "found", pa.ListArray.from_arrays(offsets, matches)
        )


def _to_padded_matrix(lists: pa.Array, width: int, fill_value: int = 0) -> np.ndarray:
    """Convert integer lists to matrix rows, truncated or padded to ``width``."""
    row_idx, col_idx = expand_runs(lists.value_lengths().to_numpy())
    matrix = np.full((len(lists), width), fill_value, np.int64)
    in_bounds = col_idx < width
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = lists.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _split_halves(matrix: np.ndarray) -> list[np.ndarray]:
    return np.array_split(matrix, 2, axis=1)


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(axis=1) / 2 - points @ centres.T).argmin(axis=1)
