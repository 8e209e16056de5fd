"""Build a prefix trie of conversations by bottom-up aggregation (truncation peeling).

Conversations with a common prefix can share the computation for those turns. Starting at the maximum depth, each step
merges the conversations that end at that depth with the nodes rolled up from below, truncates their last turn, and
regroups them one level up. This produces every node and its subtree aggregates in a single pass.

Shuffling once per level could trigger hundreds of jobs for one long conversation. Instead, conversations are sorted once
by their turns, so every subtree is a contiguous run of rows, and each task aggregates all levels of its range partition.
Frequent prefixes span many partitions, which avoids skew. Only nodes on a partition's first and last paths can cross its
boundaries. Their partial aggregates are merged in a final pass.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pixelspark.llm.corpus import text_or_empty
from pixelspark.operators.lookup import LookupTable
from pixelspark.session import checkpoint_df, use_small_arrow_batches

DIGEST_BYTES = 16
IDS_PER_CHUNK_BITS = 14
DIGESTS_PER_BATCH = 10_000

SUM_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
PARTIAL_COLUMNS = ("path", "sizes", "on_border", "conv_id", *SUM_COLUMNS)
AGGREGATED_SCHEMA = pa.schema(
    {
        "node_id": pa.binary(),
        "parent_id": pa.binary(),
        "path": pa.binary(),
        "sizes": pa.list_(pa.int64()),
        "on_border": pa.bool_(),
        **dict.fromkeys(
            ("depth", "parent_conv_id", "conv_id", *SUM_COLUMNS), pa.int64()
        ),
    }
)


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has one row per distinct prefix, and ``ends`` maps each ``conv_id`` to its terminal ``node_id``.

    A node covers the ``n_convs`` conversations that share its prefix of ``depth`` turns, and ``n_ends`` of them end
    there. ``conv_id`` is their minimum id and can be used to recover the prefix. The root has depth 0 and null
    ``parent_id`` and ``parent_conv_id``. ``n_leaves`` counts the leaves in the subtree, including the node itself if it
    is a leaf. ``saved_tokens`` is the total size of the subtree's turns that can be reused from an earlier conversation.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, size: str | None = None
) -> PrefixTrie:
    """Build a trie from ``(conv_id, turn, role, text)`` rows. ``conversations`` may add ids that have no turns.

    Turns are compared by a 128-bit truncated SHA-256 of their role and full text, so no text is shuffled. ``size`` names
    the turn size column, which must depend only on role and text. It defaults to the text's length in UTF-8 bytes.

    A null role or text is treated as empty and a null size as 0. A null ``turn`` sorts first. Duplicate rows count as
    repeated turns, and turns with the same number are ordered by digest. Rows with a null ``conv_id`` and extra columns
    are ignored. Empty input produces no nodes. The digests of a single conversation must fit in task memory.
    """
    paths = checkpoint_df(_build_paths(turns, conversations, size))
    initial_counts = {
        name: lit(int(name in ("n_convs", "n_ends"))).cast("long")
        for name in SUM_COLUMNS
    }
    partials = paths.withColumns(initial_counts | {"on_border": lit(False)})
    aggregated = _aggregate_partitions(
        partials.repartitionByRange("path", "conv_id"), has_neighbours=True
    )
    boundary_nodes = _aggregate_partitions(
        aggregated.where("node_id IS NULL").repartition(1), has_neighbours=False
    )

    nodes = aggregated.where("node_id IS NOT NULL").union(boundary_nodes)
    boundary_parents = LookupTable(
        nodes.where("on_border").selectExpr(
            "node_id AS parent_id", "conv_id AS late_conv_id"
        )
    )
    nodes = boundary_parents.join(nodes, ["parent_id"], "left").selectExpr(
        "node_id",
        "parent_id",
        "conv_id",
        "depth",
        "coalesce(parent_conv_id, late_conv_id) AS parent_conv_id",
        *SUM_COLUMNS,
    )
    return PrefixTrie(
        nodes, paths.select("conv_id", unhex(_hex_digest(col("path"))).alias("node_id"))
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-separated ids of conversations ending there.

    Ids are sorted and serialised in parallel in bounded chunks. Each node's chunks are then hashed incrementally.
    """

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compute_digest(node_id: bytes, chunks: Iterator[dict]) -> dict:
            hasher = hashlib.sha256(next(chunks)["ids"].encode())
            for chunk in chunks:
                hasher.update(f",{chunk['ids']}".encode())
            return {"node_id": node_id, "ends_sha256": hasher.digest()}

        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            compute_digest(*group) for group in groupby(rows, itemgetter("node_id"))
        )
        return map(
            pa.RecordBatch.from_pylist,
            iter(lambda: list(islice(digests, DIGESTS_PER_BATCH)), []),
        )

    serialised_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).alias("ids")
    chunks = trie.ends.groupBy(
        "node_id", shiftright("conv_id", IDS_PER_CHUNK_BITS).alias("piece")
    ).agg(serialised_ids)
    sorted_chunks = (
        chunks.repartition("node_id")
        .sortWithinPartitions("node_id", "piece")
        .drop("piece")
    )
    digests = sorted_chunks.mapInArrow(
        hash_chunks, "node_id binary, ends_sha256 binary"
    )
    nodes = trie.nodes.join(digests.hint("merge"), "node_id", "left")
    return nodes.withColumn(
        "ends_sha256", coalesce(lower(F.hex("ends_sha256")), sha2(lit(""), 256))
    )


def _hex_digest(value: Column) -> Column:
    return substring(sha2(value, 256), 1, 2 * DIGEST_BYTES)


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, size: str | None
) -> DataFrame:
    """Return ``(conv_id, path, sizes)``, where ``path`` concatenates the turn digests in order."""
    role = text_or_empty("role")
    text = text_or_empty("text")
    step = struct(
        "turn",
        _hex_digest(concat_ws(":", length(role), role, text)).alias("digest"),
        (coalesce(size, lit(0)) if size else octet_length(text))
        .cast("long")
        .alias("size"),
    )
    steps = turns.select(col("conv_id").cast("long"), step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(col("conv_id").cast("long")), allowMissingColumns=True
        )
    grouped = (
        steps.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("all"))
    )
    return grouped.selectExpr(
        "conv_id", "unhex(array_join(all.digest, '')) AS path", "all.size AS sizes"
    )


@dataclass
class _Node:
    """A path prefix of ``depth`` turns with partial or final aggregates. ``ids`` holds the node id of each prefix."""

    ids: list[bytes]
    depth: int
    path: bytes
    sizes: list[int]
    on_border: bool
    conv_id: int
    n_convs: int
    n_ends: int
    n_children: int
    n_leaves: int
    saved_tokens: int

    @classmethod
    def at_end_of(cls, row: dict) -> _Node:
        hasher, path = hashlib.sha256(), row["path"]
        ids = [hasher.digest()[:DIGEST_BYTES]]
        for start in range(0, len(path), DIGEST_BYTES):
            hasher.update(path[start : start + DIGEST_BYTES])
            ids.append(hasher.digest()[:DIGEST_BYTES])
        return cls(ids, len(ids) - 1, **row)

    def absorb(self, other: _Node) -> None:
        self.on_border |= other.on_border
        self.conv_id = min(self.conv_id, other.conv_id)
        for name in SUM_COLUMNS:
            setattr(self, name, getattr(self, name) + getattr(other, name))

    def complete(self) -> None:
        """Add the node's own contribution once all its conversations and children have been merged."""
        self.n_leaves += self.n_children == 0
        self.saved_tokens += (
            (self.n_convs - 1) * self.sizes[self.depth - 1] if self.depth else 0
        )

    def stripped(self) -> _Node:
        """Return the partial aggregate that this completed node contributes to its parent."""
        sums = self.n_convs, 0, 1, self.n_leaves, self.saved_tokens
        return _Node(
            self.ids, self.depth - 1, self.path, self.sizes, False, self.conv_id, *sums
        )

    def as_node(self, parent_conv_id: int | None) -> dict:
        id_fields = {
            "node_id": self.ids[self.depth],
            "parent_id": self.ids[self.depth - 1] if self.depth else None,
        }
        return (
            vars(self)
            | id_fields
            | {"parent_conv_id": parent_conv_id, "path": None, "sizes": None}
        )

    def as_part(self) -> dict:
        return vars(self) | {
            "path": self.path[: DIGEST_BYTES * self.depth],
            "sizes": self.sizes[: self.depth],
        }


def _aggregate_nodes(
    partials: Iterable[_Node], boundary_ids: set[bytes]
) -> tuple[list[dict], list[_Node]]:
    """Aggregate bottom-up, returning rows for completed nodes and partial aggregates for those in ``boundary_ids``."""
    partials_by_depth, rows, pending, completed = defaultdict(list), [], [], []
    for partial in partials:
        partials_by_depth[partial.depth].append(partial)
    for depth in range(max(partials_by_depth, default=-1), -1, -1):
        level = {}
        for partial in [
            *partials_by_depth.pop(depth, ()),
            *(child.stripped() for child in completed),
        ]:
            if (node := level.setdefault(partial.ids[depth], partial)) is not partial:
                node.absorb(partial)
        for child in completed:
            rows.append(
                child.as_node(
                    None
                    if child.ids[depth] in boundary_ids
                    else level[child.ids[depth]].conv_id
                )
            )
        completed = []
        for node_id, node in level.items():
            if node_id in boundary_ids:
                node.on_border = True
                pending.append(node)
            else:
                node.complete()
                completed.append(node)
    return rows + [root.as_node(None) for root in completed], pending


def _aggregate_partitions(partials: DataFrame, has_neighbours: bool) -> DataFrame:
    """Aggregate each partition batch by batch. A null ``node_id`` marks a partial aggregate at a partition boundary."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_ids, last_ids, pending = [], [], []
        for batch in filter(len, batches):
            batch_nodes = [_Node.at_end_of(row) for row in batch.to_pylist()]
            first_ids = (first_ids or batch_nodes[0].ids) if has_neighbours else []
            last_ids = batch_nodes[-1].ids
            rows, pending = _aggregate_nodes(
                pending + batch_nodes, {*first_ids, *last_ids}
            )
            yield pa.RecordBatch.from_pylist(rows, AGGREGATED_SCHEMA)
        rows = (
            [node.as_part() for node in pending]
            if has_neighbours
            else _aggregate_nodes(pending, set())[0]
        )
        yield pa.RecordBatch.from_pylist(rows, AGGREGATED_SCHEMA)

    use_small_arrow_batches(partials.sparkSession)
    sorted_partials = partials.select(*PARTIAL_COLUMNS).sortWithinPartitions("path")
    return checkpoint_df(
        sorted_partials.mapInArrow(
            aggregate_partition, from_arrow_schema(AGGREGATED_SCHEMA)
        )
    )
