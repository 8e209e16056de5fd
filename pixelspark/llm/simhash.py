"""Near-duplicate detection using SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints within Hamming distance d differ by at most d // 2 bits in one of their two halves. Each fingerprint is
therefore indexed in one table per half, and probes the small Hamming ball around that half. Candidate pairs are
verified on all 64 bits. Identical fingerprints are searched once, and only spanning edges are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from pixelspark.llm.components import connected_components, merge_roots
from pixelspark.llm.corpus import encode_text_utf8, row_digest, texts
from pixelspark.llm.joins import KeyCounts
from pixelspark.llm.words import WHITESPACE_BYTE_CLASSES, Words, expand_runs
from pixelspark.session import checkpoint_df

COMPARISONS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    Buckets with more than ``crowd`` fingerprints are re-indexed on the remaining bits, without losing any matches.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    crowd: int = 1024


def compute_fingerprints(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, setting each bit that is set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts. A text shorter than
    the shingle size forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_idx, hashes = _shingle_hashes(
                Words(batch["text"], WHITESPACE_BYTE_CLASSES), settings
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": _bitwise_majority(doc_idx, hashes, len(batch)),
                }
            )

    return encode_text_utf8(texts(docs)).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, grouping near-duplicates into connected components.

    ``component_id`` is the smallest id in the component. Texts are hashed in full; null and empty texts count as
    duplicates of each other. Duplicate rows each appear in the output. Rows with a null id and extra columns are
    ignored. Empty input produces empty output.
    """
    return group_fingerprints(
        checkpoint_df(compute_fingerprints(docs, settings)), settings
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each near-duplicate group.

    If several rows share that id, the smallest content hash breaks the tie, so the result is independent of row order.
    """
    canonical_ids = (
        near_duplicate_groups(docs, settings)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    hashed_docs = docs.select(
        "doc_id", row_digest(docs).alias("digest"), struct("*").alias("doc")
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy("digest"))
    return (
        hashed_docs.join(canonical_ids, "doc_id", "left_semi")
        .withColumn("place", row_num)
        .filter("place = 1")
        .select("doc.*")
    )


def group_fingerprints(
    fingerprints: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``component_id`` to a materialised table of ``(doc_id, fingerprint)``."""
    summary = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), count("*").alias("n_rows")
    )
    counts = KeyCounts(summary, "fingerprint")
    buckets = (
        _buckets(counts.table, settings)
        .repartition("bucket")
        .sortWithinPartitions("bucket", desc("filed"))
    )
    edges = buckets.mapInArrow(
        partial(_spanning_links, settings.max_distance), "node long, other long"
    )
    components = counts.table.join(connected_components(edges), "node", "left")
    components = components.select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    return counts.join(fingerprints, spread="doc_id", side=components).select(
        "doc_id", "fingerprint", "component_id"
    )


def _shingle_hashes(
    words: Words, settings: SimHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    shingle_size = settings.shingle_words
    seed = settings.seed
    hash_fn = xxhash.xxh64_intdigest
    doc_idx, offsets = expand_runs(
        np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    )
    first_word = words.first[doc_idx] + offsets
    text, starts = words.spaced()
    ends = starts[np.minimum(first_word + shingle_size, words.first[doc_idx + 1])] - 1
    hashes = (
        hash_fn(text[start:end], seed)
        for start, end in zip(memoryview(starts[first_word]), memoryview(ends))
    )
    return doc_idx, np.fromiter(hashes, "<u8", len(doc_idx))


def _bitwise_majority(
    doc_idx: np.ndarray, hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using a histogram for each of the eight byte positions."""
    byte_to_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    bit_counts = [
        np.bincount(256 * doc_idx + byte, minlength=256 * n_texts).reshape(n_texts, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts) > np.bincount(doc_idx, minlength=n_texts)[:, None]
    )
    return np.packbits(majority_bits, axis=1).view("<i8").ravel()


def _buckets(distinct_fingerprints: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return ``(bucket, filed, fingerprint, node)`` for every bucket that a fingerprint is indexed in or probes.

    Oversized buckets are subdivided by applying the same scheme to the bits not yet used in the bucket key.
    """
    rows = distinct_fingerprints.select("fingerprint", "node").withColumns(
        {"bucket": lit(0), "filed": lit(True), "open_bits": col("fingerprint")}
    )
    finalised_dfs = []
    for width in (32, 16, 8):
        halves = _split_halves(rows, width)
        probe = partial(
            _generate_probes,
            width=width,
            radius=settings.max_distance // 2,
            one_way=width == 32,
        )
        rows = probe(halves).withColumn("filed", col("filed") & (col("flip") == 0))
        if width == 8:
            break
        hot_segments = (
            halves.groupBy("bucket", "half", "segment")
            .count()
            .filter(col("count") > settings.crowd)
        )
        hot_buckets = KeyCounts(
            probe(hot_segments).groupBy("bucket").agg(F.sum("count").alias("n_rows")),
            "bucket",
        )
        if hot_buckets.table.isEmpty():
            break
        finalised_dfs.append(hot_buckets.look_up(rows, "node", "left_anti"))
        rows = hot_buckets.look_up(rows, "node", "left_semi")
    return reduce(DataFrame.unionByName, [*finalised_dfs, rows]).select(
        "bucket", "filed", "fingerprint", "node"
    )


def _split_halves(df: DataFrame, width: int) -> DataFrame:
    low = col("open_bits").bitwiseAND((1 << width) - 1)
    high = shiftrightunsigned("open_bits", width)
    half_structs = [
        struct(
            lit(half).alias("half"),
            segment.alias("segment"),
            remaining_bits.alias("open_bits"),
        )
        for half, (segment, remaining_bits) in enumerate([(low, high), (high, low)])
    ]
    return df.select(
        "bucket", "filed", "fingerprint", "node", inline(array(*half_structs))
    )


def _generate_probes(
    halves: DataFrame, width: int, radius: int, one_way: bool
) -> DataFrame:
    """Generate one row per bucket in each segment's Hamming ball.

    When all rows are indexed, ``one_way`` probes each pair in only one direction to avoid duplicate comparisons.
    """
    masks = [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(width), size)
    ]
    probes = halves.withColumn("flip", explode(lit(masks).cast("array<long>")))
    probed_segment = col("segment").bitwiseXOR(col("flip"))
    if one_way:
        probes = probes.filter(probed_segment <= col("segment"))
    return probes.withColumn("bucket", xxhash64("bucket", "half", probed_segment))


def _spanning_links(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each row with those indexed in its bucket, and emit an edge only to its smallest reachable node."""
    for batch in _rebatch_by_bucket(batches):
        buckets, is_indexed, fingerprints, nodes = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        _, starts, sizes = np.unique(buckets, return_index=True, return_counts=True)
        first_indexed = np.repeat(starts, sizes)
        n_indexed = np.repeat(np.add.reduceat(is_indexed, starts, dtype=int), sizes)
        nodes, row_to_node = np.unique(nodes, return_inverse=True)
        roots = np.arange(len(nodes))
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(n_indexed) // COMPARISONS_PER_BATCH)) + 1
        )
        for rows in np.split(np.arange(len(batch)), split_points):
            row_idx, offsets = expand_runs(n_indexed[rows])
            left = rows[row_idx]
            right = first_indexed[rows[row_idx]] + offsets
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            merge_roots(
                roots, row_to_node[left[is_match]], row_to_node[right[is_match]]
            )
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no bucket is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
            yield pa.concat_batches([*pending, batch.slice(0, last_bucket_start)])
            pending = []
        pending.append(batch.slice(last_bucket_start))
    if pending:
        yield pa.concat_batches(pending)
