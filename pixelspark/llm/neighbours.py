"""Nearest-neighbour search by cosine similarity over a persisted collision-counting index.

The sign bits of a vector's first projections determine its cell. Each cell is one shard, or several if it is large.
Each shard's sorted arrays are built once and written to Parquet, along with each array's min/max range.

A query first probes its home shard, the one it would be indexed in, with expanding windows. The k-th best distance
there sets its search radius. It then probes only the other shards whose ranges overlap its windows, and they return
only vectors within that radius. Queries are streamed against each shard, so task memory is independent of the size
of both tables. The index is shuffled twice per search unless there are more queries than vectors.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from pixelspark.llm.collisions import (
    CollisionCountingConfig,
    SortedProjections,
    cosine_to_distance,
    project,
    rescale_rows,
)
from pixelspark.operators.lookup import LookupTable
from pixelspark.session import (
    checkpoint_df,
    unique_shared_path,
    estimate_shuffle_partitions,
    use_small_arrow_batches,
)

SIGN_BITS = 32
SHARDS_PER_PAGE = 1024
SHARD_SCHEMA = "shard long, cell long, n_rows long, length int, low array<double>, high array<double>, arrays binary"
RESULT_SCHEMA = "query_id long, vec_id long, score double"

# Takes a stored value and returns a handler that processes request batches against it.
HandlerFactory = Callable[[pa.Scalar], Callable[[pa.RecordBatch], pa.RecordBatch]]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: CollisionCountingConfig = CollisionCountingConfig(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` matches found per query, by cosine similarity.

    Both inputs need ``(vec_id, embedding)``; other columns are ignored. Ties go to the smaller id. A query never
    matches its own id and is compared only with vectors of the same dimension. Rows are dropped if the id is null or
    the vector is null, empty, all zeros or contains a null or non-finite value. Rows are deduplicated by id, keeping
    the smallest vector. Empty input gives empty output. Reuse a `NeighbourIndex` to search the same vectors again.
    """
    return NeighbourIndex.build(vectors, settings=settings).search(queries, k)


class SearchPlan(NamedTuple):
    """Home-shard results, plus a ``(key, vec_id, embedding, floor)`` row per remaining probe of shard ``key``."""

    at_home: DataFrame
    visits: DataFrame
    n_queries: int


class NeighbourIndex:
    """An index written to ``path`` by `build`, in this or an earlier session. Its settings are stored with it."""

    def __init__(self, spark: SparkSession, path: str):
        self.shards = spark.read.parquet(path)
        self.settings = CollisionCountingConfig(**self.shards.schema["arrays"].metadata)
        self._cells = LookupTable(
            self.shards.groupBy("cell").agg(
                F.sum("n_rows").alias("n_rows"), count("*").alias("n")
            )
        )
        self.n_shards, self.n_rows = (
            self._cells.frame.coalesce(1)
            .agg(F.sum("n"), F.sum("n_rows"))
            .fillna(0)
            .first()
        )

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str | None = None,
        settings: CollisionCountingConfig = CollisionCountingConfig(),
    ) -> NeighbourIndex:
        """Index the valid rows of ``vectors`` into the new directory ``path``, by default under the shared one."""
        spark = vectors.sparkSession
        hashed = _with_sign_bits(vectors, settings)
        n_rows = hashed.count()
        df = hashed.withColumn("cell", _cell_id(n_rows, settings))
        cell_sizes = LookupTable(df.groupBy("cell").agg(count("*").alias("n_rows")))
        df = cell_sizes.join(df, ["cell"]).select(
            "vec_id", "embedding", "cell", _shard_id(settings).alias("shard")
        )
        by_shard = df.repartition(
            2 * (n_rows // settings.rows_per_task) + 1, "shard"
        ).groupBy("shard")

        def build_shard(shard: pa.Table) -> pa.Table:
            return _build_sorted_shard(shard, settings)

        path = path or unique_shared_path(spark, "neighbour_index")
        shards = by_shard.applyInArrow(build_shard, SHARD_SCHEMA).withMetadata(
            "arrays", asdict(settings)
        )
        shards.write.option("maxRecordsPerFile", 1).parquet(path)
        return cls(spark, path)

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return the top ``k`` matches per query, as described in `nearest_neighbours`."""
        home_results, probes, n_queries = self.plan(queries, k)
        matches = home_results.unionByName(self._search_shards(probes, k, n_queries))
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )

    def plan(self, queries: DataFrame, k: int = 5) -> SearchPlan:
        """Search each query's home shard and list the other shards it must probe.

        Count ``visits`` to estimate the search cost. A query with fewer than ``k`` matches in its home shard probes
        every shard of its dimension.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        hashed = _with_sign_bits(queries, self.settings).withColumn(
            "cell", _cell_id(self.n_rows, self.settings)
        )
        n_queries = hashed.count()
        home_shard = _shard_id(self.settings).alias("home")
        assigned = self._cells.join(hashed, ["cell"], "left").select(
            "vec_id", "embedding", home_shard
        )
        home_probes = assigned.select(
            col("home").alias("key"),
            "vec_id",
            "embedding",
            lit(-math.inf).alias("floor"),
        )
        home_results = checkpoint_df(self._search_shards(home_probes, k, n_queries))

        kth_score = when(count("*") == k, F.min("score")).alias("floor")
        min_scores = home_results.groupBy(col("query_id").alias("vec_id")).agg(
            kth_score
        )
        bounded_queries = assigned.join(min_scores, "vec_id", "left").fillna(
            {"floor": -math.inf}
        )
        return SearchPlan(
            home_results, self._route(bounded_queries, n_queries), n_queries
        )

    def _route(self, queries: DataFrame, n_queries: int) -> DataFrame:
        """Route queries to shards whose ranges overlap their windows, checked in pages of about `SHARDS_PER_PAGE`."""
        n_pages = self.n_shards // SHARDS_PER_PAGE + 1
        ranges = collect_list(struct("shard", "length", "low", "high")).alias("stored")
        pages = self.shards.groupBy(pmod("shard", lit(n_pages)).alias("key")).agg(
            ranges
        )
        requests = queries.withColumn(
            "key", explode(sequence(lit(0), lit(n_pages - 1)))
        )
        n_salts = min(
            estimate_shuffle_partitions(queries.sparkSession),
            n_queries // self.settings.rows_per_task + 1,
        )
        embedding_type = queries.schema["embedding"].dataType.simpleString()
        schema = (
            f"vec_id long, embedding {embedding_type}, floor double, shards array<long>"
        )
        routed = _process_requests_by_key(
            pages,
            requests,
            partial(_open_page, settings=self.settings),
            schema,
            n_pages,
            n_salts,
        )
        return routed.select(
            explode("shards").alias("key"), "vec_id", "embedding", "floor"
        )

    def _search_shards(self, probes: DataFrame, k: int, n_queries: int) -> DataFrame:
        stored = self.shards.select(
            col("shard").alias("key"), col("arrays").alias("stored")
        )
        n_salts = max(
            1, math.ceil(n_queries / max(self.n_rows, self.settings.rows_per_task))
        )
        handler_factory = partial(_open_shard, k=k, settings=self.settings)
        return _process_requests_by_key(
            stored, probes, handler_factory, RESULT_SCHEMA, self.n_shards, n_salts
        )


def _process_requests_by_key(
    stored: DataFrame,
    requests: DataFrame,
    handler_factory: HandlerFactory,
    schema: str,
    n_keys: int,
    n_salts: int,
) -> DataFrame:
    """Process ``requests`` in batches against the matching ``(key, stored)`` row, dropping unmatched requests.

    Each key's requests are salted by ``vec_id`` to spread them across ``n_salts`` tasks.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, handler = None, None
        for batch in batches:
            keys = batch["key"].to_numpy()
            is_stored = batch["stored"].is_valid().to_numpy(zero_copy_only=False)
            boundaries = (
                np.flatnonzero((keys[1:] != keys[:-1]) | is_stored[1:] | is_stored[:-1])
                + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
                if is_stored[start] and keys[start] != current_key:
                    current_key = keys[start]
                    handler = handler_factory(batch["stored"][start])
                elif not is_stored[start] and keys[start] == current_key:
                    yield handler(batch.slice(start, end - start))

    replicated = stored.withColumn("lane", explode(sequence(lit(0), lit(n_salts - 1))))
    combined = replicated.unionByName(
        requests.withColumn("lane", pmod(F.hash("vec_id"), lit(n_salts))), True
    )
    partitioned = combined.repartition(max(1, n_keys * n_salts), "key", "lane")
    return partitioned.sortWithinPartitions("key", col("stored").isNull()).mapInArrow(
        process_partition, schema
    )


def _build_sorted_shard(rows: pa.Table, settings: CollisionCountingConfig) -> pa.Table:
    """Build one index row, serialising the ids, vectors, prior duplicate counts and per-projection sort order."""
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    points = _matrix(rows["embedding"].combine_chunks())
    projected = project(rescale_rows(points), settings.directions(points.shape[1]))
    index_dtype = np.min_scalar_type(len(ids))
    with io.BytesIO() as buffer:
        for array in (
            ids,
            points,
            _count_prior_duplicates(points).astype(index_dtype),
            np.argsort(projected, axis=1).astype(index_dtype),
        ):
            np.save(buffer, array)
        columns = {
            "n_rows": [len(ids)],
            "length": pa.array([points.shape[1]], pa.int32()),
            "low": [projected.min(axis=1)],
            "high": [projected.max(axis=1)],
            "arrays": [buffer.getvalue()],
        }
    return pa.table({"shard": rows["shard"][:1], "cell": rows["cell"][:1], **columns})


def _open_shard(
    stored: pa.Scalar, k: int, settings: CollisionCountingConfig
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    with io.BytesIO(stored.as_py()) as buffer:
        ids, points, prior_duplicates, order = (np.load(buffer) for _ in range(4))
    # A vector with more than k prior duplicates cannot make the top k, even if one of them is the query itself.
    if not (eligible := prior_duplicates <= k).all():
        order = (np.cumsum(eligible) - 1)[order[eligible[order]]].reshape(
            len(order), -1
        )
    index = SortedProjections(
        ids[eligible], rescale_rows(points[eligible]), settings, order
    )

    def search_batch(probes: pa.RecordBatch) -> pa.RecordBatch:
        query_ids = probes["vec_id"].to_numpy()
        queries = zip(
            rescale_rows(_matrix(probes["embedding"])),
            query_ids,
            probes["floor"].to_pylist(),
        )
        matches, scores = zip(
            *(
                index.search(point, query_id, k, min_score)
                for point, query_id, min_score in queries
            )
        )
        columns = [
            np.repeat(query_ids, list(map(len, matches))),
            np.concatenate(matches),
            np.concatenate(scores),
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    return search_batch


def _open_page(
    stored: pa.Scalar, settings: CollisionCountingConfig
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    shards, lengths = (
        stored.values.field(name).to_numpy() for name in ("shard", "length")
    )
    lows, highs = (_matrix(stored.values.field(name)) for name in ("low", "high"))

    def route_batch(queries: pa.RecordBatch) -> pa.RecordBatch:
        home_shards = queries["home"].to_numpy()
        min_scores = queries["floor"].to_pylist()
        targets = [None] * len(queries)
        for rows, length, projected in _project_by_length(
            queries["embedding"], settings
        ):
            candidate_shards, low, high = (
                values[lengths == length] for values in (shards, lows, highs)
            )
            for row, centres in zip(rows.tolist(), projected.T):
                overlaps = settings.reaches(
                    centres, cosine_to_distance(min_scores[row]), low, high, length
                )
                targets[row] = candidate_shards[
                    overlaps & (candidate_shards != home_shards[row])
                ]
        routes = pa.array(targets, pa.list_(pa.int64()))
        return queries.select(["vec_id", "embedding", "floor"]).append_column(
            "shards", routes
        )

    return route_batch


def _with_sign_bits(df: DataFrame, settings: CollisionCountingConfig) -> DataFrame:
    """Drop invalid rows, deduplicate by id, add ``signs`` and checkpoint the result.

    ``signs`` packs the sign bits of a vector's first projections, starting at the least significant bit.
    """

    @arrow_udf("long")
    def compute_sign_bits(embeddings: pa.Array) -> pa.Array:
        bits = np.zeros(len(embeddings), np.int64)
        for rows, _, projected in _project_by_length(embeddings, settings, SIGN_BITS):
            bits[rows] = (1 << np.arange(len(projected))) @ (projected > 0)
        return pa.array(bits)

    use_small_arrow_batches(df.sparkSession)
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = df.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding")
    )
    # Spark orders NaN above all other numbers, so the maximum magnitude detects both non-finite and zero vectors.
    magnitude = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_null = array_contains("embedding", lit(math.inf).cast("float")).isNotNull()
    valid_df = df.filter(
        col("vec_id").isNotNull()
        & has_no_null
        & (magnitude > 0)
        & (magnitude < math.inf)
    )
    deduped_df = valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return checkpoint_df(deduped_df.withColumn("signs", compute_sign_bits("embedding")))


def _cell_id(n_rows: int, settings: CollisionCountingConfig) -> Column:
    """Build a cell id from a vector's dimension and sign bits.

    Uses enough bits for each cell to fit in one shard, assuming ``n_rows`` uniformly distributed vectors.
    """
    n_bits = min((n_rows // settings.rows_per_task).bit_length(), SIGN_BITS)
    return shiftleft(size("embedding").cast("long"), SIGN_BITS) + col("signs") % (
        1 << n_bits
    )


def _shard_id(settings: CollisionCountingConfig) -> Column:
    """Return the shard id of a row in a ``cell`` of size ``n_rows``.

    Large cells are hash-partitioned by id, which also spreads duplicate vectors across shards.
    """
    n_shards = ceil(coalesce("n_rows", lit(1)) / settings.rows_per_task)
    return xxhash64("cell", pmod(xxhash64("vec_id"), n_shards))


def _project_by_length(
    embeddings: pa.Array,
    settings: CollisionCountingConfig,
    n_projections: int | None = None,
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Group vectors by length and yield each group's row indices, length and first ``n_projections`` projections."""
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield rows, length, project(
            rescale_rows(_matrix(embeddings.take(rows))),
            settings.directions(length)[:n_projections],
        )


def _count_prior_duplicates(points: np.ndarray) -> np.ndarray:
    """Count the identical rows that precede each row."""
    row_bytes = (
        np.ascontiguousarray(points).view(np.dtype((np.void, points[0].nbytes))).ravel()
    )
    order = np.argsort(row_bytes, kind="stable")
    sorted_rows = row_bytes[order]
    positions = np.arange(len(row_bytes))
    run_starts = np.maximum.accumulate(
        positions * np.append(True, sorted_rows[1:] != sorted_rows[:-1])
    )
    return (positions - run_starts)[np.argsort(order)]


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)
