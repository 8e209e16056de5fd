"""Detect benchmark contamination in training text by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum k-gram hash in every run of ``window`` words is kept as a fingerprint, so texts that share such a run also
share a fingerprint at the same offset within it. Documents are joined to benchmark items on the fingerprint, and each
match is extended word by word in both directions, so hash collisions never cause false positives.

Each fingerprint is stored with its surrounding words, so full texts are read once and never shuffled. A fixed-size
Bloom filter removes nearly all non-matching fingerprints before the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from pixelspark.llm.corpus import (
    encode_text_utf8,
    drop_null_doc_ids,
    text_or_empty,
    texts,
)
from pixelspark.llm.spans import merge_overlapping_spans
from pixelspark.llm.words import ALPHANUMERIC_BYTE_CLASSES, Words, ngram_hashes
from pixelspark.operators.lookup import BROADCAST_BYTES, salted_join
from pixelspark.session import checkpoint_df

BLOOM_FILTER_CELLS = 1 << 20
MAX_BROADCAST_IDS = 1_000_000
TEXT_KEY = ["doc_id", "wording"]
CONTEXT_SCHEMA = (
    "fingerprint long, position long, before array<binary>, onward array<binary>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A match is at least ``window`` consecutive words shared with a benchmark item. A document is contaminated if the
    fraction of its words covered by matches is at least ``share``.
    """

    window: int = 13
    share: float = 0.05


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, spans, contaminated)`` for each document row.

    ``benchmark`` has columns ``(item_id, text)``. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. An item shorter than the window must match in full, and an item with no words never matches.
    ``spans`` holds the zero-based ranges of matched words. ``item_ids`` holds the distinct matched ids as sorted
    strings, with a null id reported as ''.

    Rows that share a ``doc_id`` are evaluated independently. Texts are searched in full, and null text has no words.
    Rows with a null ``doc_id`` and any extra columns are ignored. Empty ``docs`` gives an empty result, and an empty
    ``benchmark`` gives no matches.
    """
    return _compute_contamination(docs, benchmark, rule).drop("wording")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the uncontaminated rows with all their columns.

    The contaminated keys are broadcast to avoid a shuffle if there are at most `MAX_BROADCAST_IDS` of them.
    """
    contaminated_keys = checkpoint_df(
        _compute_contamination(docs, benchmark, rule)
        .filter("contaminated")
        .select(*TEXT_KEY)
    )
    if contaminated_keys.count() <= MAX_BROADCAST_IDS:
        contaminated_keys = broadcast(contaminated_keys)
    keyed_docs = drop_null_doc_ids(docs).select(
        "doc_id", _text_hash(), struct("*").alias("doc")
    )
    return keyed_docs.join(contaminated_keys, TEXT_KEY, "left_anti").select("doc.*")


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items_df = checkpoint_df(_item_fingerprints(benchmark, rule.window))
    scanned_df = checkpoint_df(_scan_for_candidates(docs, items_df, rule.window))
    joined_df = _join_items(scanned_df.select(*TEXT_KEY, inline("suspects")), items_df)
    start = col("position") - _common_prefix_length("before", "item_before")
    end = col("position") + _common_prefix_length("onward", "item_onward")
    extended_df = joined_df.select(
        *TEXT_KEY, "item_id", "needed", start.alias("start"), end.alias("end")
    )
    matches_df = (
        extended_df.filter(col("end") - col("start") >= col("needed"))
        .groupBy(*TEXT_KEY)
        .agg(
            collect_set("item_id").alias("item_ids"),
            collect_set(struct("start", "end")).alias("spans"),
        )
        .select(
            *TEXT_KEY,
            sort_array("item_ids").alias("item_ids"),
            merge_overlapping_spans(col("spans")).alias("spans"),
        )
    )
    doc_matches_df = scanned_df.select(*TEXT_KEY, "n_words").join(
        matches_df, TEXT_KEY, "left"
    )
    doc_matches_df = doc_matches_df.withColumns(
        {name: coalesce(name, array()) for name in ("item_ids", "spans")}
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    threshold = Fraction(rule.share).limit_denominator()
    meets_threshold = threshold.denominator * col("n_hit") >= threshold.numerator * col(
        "n_words"
    )
    result_df = doc_matches_df.select(
        *TEXT_KEY, "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
    )
    return result_df.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def _text_hash() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return xxhash64(text_or_empty()).alias("wording")


def winnow(
    words: Words, word_hashes: np.ndarray, guarantee: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of the k-grams with the minimum hash in some run of ``guarantee`` words."""
    window_starts = words.gram_starts(guarantee)
    k = guarantee // 2 + 1
    hashes = ngram_hashes(word_hashes, k)
    is_selected = np.zeros(len(hashes), bool)
    if len(window_starts):
        min_offsets = np.lib.stride_tricks.sliding_window_view(
            hashes, guarantee - k + 1
        ).argmin(axis=1)
        is_selected[window_starts + min_offsets[window_starts]] = True
    return np.flatnonzero(is_selected), hashes[is_selected].view(np.int64)


def _item_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    """Compute the fingerprints of the benchmark items, with their context.

    For items shorter than the window, the guarantee threshold is the item length rounded down to a power of two. This
    limits the number of winnowing passes over the documents.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch["text"], ALPHANUMERIC_BYTE_CLASSES)
            hashes = words.hashes()
            min_match_lengths = np.clip(words.counts, 1, window)
            guarantees = np.where(
                min_match_lengths == window,
                window,
                1 << np.log2(min_match_lengths).astype(int),
            )
            for guarantee in np.unique(guarantees).tolist():
                positions, fingerprints = winnow(words, hashes, guarantee)
                mask = guarantees[words.owner[positions]] == guarantee
                item_idx = words.owner[positions[mask]]
                context = _extract_contexts(
                    words, positions[mask], fingerprints[mask], window
                )
                columns = [
                    batch["item_id"].take(item_idx),
                    min_match_lengths[item_idx],
                    guarantees[item_idx],
                    context,
                ]
                yield pa.record_batch(
                    columns, ["item_id", "needed", "guarantee", "context"]
                )

    items_df = encode_text_utf8(
        benchmark.select(
            text_or_empty("item_id").alias("item_id"), text_or_empty().alias("text")
        )
    )
    schema = (
        f"item_id string, needed long, guarantee long, context struct<{CONTEXT_SCHEMA}>"
    )
    return (
        items_df.mapInArrow(fingerprint_batches, schema)
        .select("*", "context.*")
        .drop("context", "position")
        .distinct()
    )


def _scan_for_candidates(
    docs: DataFrame, items_df: DataFrame, window: int
) -> DataFrame:
    """Return each document's word count and the fingerprints that pass the benchmark's Bloom filter (``suspects``)."""
    guarantees = [
        row.guarantee for row in items_df.select("guarantee").distinct().collect()
    ] or [window]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items_df)
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch["text"], ALPHANUMERIC_BYTE_CLASSES)
            hashes = words.hashes()
            positions, fingerprints = map(
                np.concatenate,
                zip(*(winnow(words, hashes, size) for size in guarantees)),
            )
            cell_idx, bits = _bloom_filter_bits(fingerprints)
            passed = np.flatnonzero(bloom_filter.value[cell_idx] & bits == bits)
            passed = passed[np.argsort(positions[passed])]
            offsets = np.searchsorted(positions[passed], words.first).astype(np.int32)
            candidates = pa.ListArray.from_arrays(
                offsets,
                _extract_contexts(
                    words, positions[passed], fingerprints[passed], window
                ),
            )
            key_columns = {name: batch[name] for name in TEXT_KEY}
            yield pa.record_batch(
                key_columns | {"n_words": words.counts, "suspects": candidates}
            )

    schema = f"doc_id long, wording long, n_words long, suspects array<struct<{CONTEXT_SCHEMA}>>"
    return encode_text_utf8(texts(docs).select("*", _text_hash())).mapInArrow(
        scan_batches, schema
    )


def _join_items(suspects: DataFrame, items_df: DataFrame) -> DataFrame:
    """Join candidate fingerprints to the benchmark items.

    Broadcast the items if their measured size allows. Otherwise salt the join, since a common passage can cause skew.
    """
    context_bytes = aggregate(
        concat("before", "onward"),
        lit(0),
        lambda total, word: total + length(word) + 16,
    )
    (size_bytes,) = items_df.agg(
        F.sum(context_bytes + octet_length("item_id") + 96)
    ).first()
    lookup_df = items_df.drop("guarantee").withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return suspects.join(broadcast(lookup_df), "fingerprint")
    return salted_join(suspects, lookup_df, ["fingerprint"])


def _extract_contexts(
    words: Words, positions: np.ndarray, fingerprints: np.ndarray, window: int
) -> pa.StructArray:
    """Return each fingerprint with up to one window of context on either side.

    ``before`` holds the preceding words, nearest first, and ``onward`` holds the words starting at the fingerprint.
    """
    text_starts = words.first[words.owner[positions]]
    text_ends = words.first[words.owner[positions] + 1]
    before = [
        words.between(start, pos)[::-1]
        for start, pos in zip(
            np.maximum(positions - window + 1, text_starts), positions
        )
    ]
    onward = [
        words.between(pos, stop)
        for pos, stop in zip(positions, np.minimum(positions + window, text_ends))
    ]
    contexts = [pa.array(side, pa.list_(pa.binary())) for side in (before, onward)]
    return pa.StructArray.from_arrays(
        [fingerprints, positions - text_starts, *contexts],
        ["fingerprint", "position", "before", "onward"],
    )


def _build_bloom_filter(items_df: DataFrame) -> np.ndarray:
    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_bloom_filter_bits(batch["fingerprint"].to_numpy())),
                ["cell", "bits"],
            )

    bitmasks_df = items_df.select("fingerprint").mapInArrow(
        compute_bitmasks, "cell long, bits long"
    )
    nonzero_cells = (
        bitmasks_df.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(BLOOM_FILTER_CELLS, np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom_filter


def _bloom_filter_bits(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map each fingerprint to a Bloom filter cell and a mask of three bits in that cell.

    The fingerprint's high bits are not used, because those of a minimum hash are biased towards zero.
    """
    bit1, bit2, bit3 = (1 << ((fingerprints >> shift) & 63) for shift in (32, 38, 44))
    return fingerprints % BLOOM_FILTER_CELLS, bit1 | bit2 | bit3


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return array_position(array_append(is_equal, False), False) - 1
