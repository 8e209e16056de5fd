"""Select high-quality documents by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted, one to target examples and one to the whole
corpus. A document's importance weight is the ratio of its probabilities under the two. Adding Gumbel noise to the
log weights and taking the top k gives a weighted sample of k documents without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, greatest, lit, log, struct

from pixelspark.llm.corpus import (
    encode_text_utf8,
    drop_null_doc_ids,
    text_or_empty,
    texts,
)
from pixelspark.llm.words import WORD_PUNCT_BYTE_CLASSES, Words, ngram_hashes
from pixelspark.operators.folding import add_entries, fold
from pixelspark.operators.ranking import (
    with_row_number,
    compute_quantile_boundaries,
    with_range_id,
)
from pixelspark.operators.splits import uniform
from pixelspark.session import checkpoint_df, use_small_arrow_batches


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for importance resampling.

    The target model is fitted on a seeded sample of at most ``max_examples`` documents, and the raw model on the whole
    corpus. Both add a pseudocount of ``smoothing``, on the scale of that sample, to each of the ``buckets`` features.
    Text similar to the examples can still score slightly below 0 by chance; ``tolerance`` is the allowed margin, in
    nats per n-gram.
    """

    buckets: int = 1 << 16
    smoothing: float = 8.0
    tolerance: float = 0.2
    max_examples: int = 250_000
    seed: int = 42


def fit_log_ratios(
    docs: DataFrame,
    examples: DataFrame,
    settings: ResamplingConfig = ResamplingConfig(),
) -> np.ndarray:
    """Compute each feature's log ratio of target to raw probability in one pass over the corpus.

    ``examples`` lists the ``doc_id`` of each target document. If none contains a word, all ratios are 1 (log ratio 0).
    """
    distinct_ids = examples.select(col("doc_id").cast("long")).dropna().distinct()
    random_key = uniform(settings.seed, lit("example"), "doc_id")
    sampled_ids = distinct_ids.filter(
        random_key * distinct_ids.count() < 2 * settings.max_examples
    )
    example_ids = (
        sampled_ids.orderBy(random_key)
        .limit(settings.max_examples)
        .toArrow()["doc_id"]
        .to_numpy()
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            row_indices, bucket_ids = _extract_features(batch["text"], settings.buckets)
            in_example = np.isin(batch["doc_id"].to_numpy(), example_ids)[row_indices]
            yield [
                np.bincount(ids, minlength=settings.buckets)
                for ids in (bucket_ids, bucket_ids[in_example])
            ]

    counts = fold(
        encode_text_utf8(texts(docs)),
        count_features,
        add_entries,
        summary_bytes=16 * settings.buckets,
    )
    raw_counts, target_counts = counts or np.zeros((2, settings.buckets))
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log(
        (target_counts + settings.smoothing) / (expected_counts + settings.smoothing)
    )


def importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``(doc_id, n_grams, log_weight)`` for each row. Text without words has a log weight of 0."""
    return (
        texts(docs)
        .select("doc_id", _importance_weight_struct(docs, log_ratios).alias("weighed"))
        .select("doc_id", "weighed.*")
    )


def gumbel_top_k(
    weights: DataFrame, k: int, seed: int = 42, margin: Column | float = 0.0
) -> DataFrame:
    """Return ``(doc_id, log_weight)`` with a ``sampling_key``, a 1-based ``rank`` and a ``keep`` flag for the top ``k``.

    The key is the sum of the log weight, ``margin`` and Gumbel noise. The noise is derived from a hash of the id, so the
    sample is deterministic across reruns and task retries. Ties go to the smaller id.
    """
    key = col("log_weight") + margin + _gumbel_noise(seed)
    keyed = weights.select("doc_id", "log_weight", key.alias("sampling_key"))
    ordered = keyed.withColumn("order", -col("sampling_key"))
    (boundaries,) = compute_quantile_boundaries(ordered, ["order"])
    ranked = with_row_number(
        with_range_id(ordered, "order", boundaries), ["order", "doc_id"], "place"
    )
    return ranked.select(
        *keyed.columns,
        (col("place") + 1).alias("rank"),
        (col("place") < k).alias("keep"),
    )


def resample(
    docs: DataFrame,
    examples: DataFrame,
    k: int | None = None,
    settings: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return ``(doc_id, log_weight, sampling_key, rank, keep)`` for each id, using the lowest key for duplicate ids.

    By default, ``k`` is the number of documents that are at least as likely under the target model as under the raw
    model, within the tolerance. This drops about as many documents as are unlike the examples, and none from a clean
    corpus. The keys then include the tolerance too; otherwise a long text well within it would rank below short,
    low-quality text. As a result, ``rank`` among the kept documents mostly reflects length. An explicit ``k`` samples
    by weight alone.

    Texts are scored in full, and null text is treated as empty. Rows with a null id and extra columns are ignored.
    Empty input produces empty output.
    """
    return _draw(docs, fit_log_ratios(docs, examples, settings), k, settings)


def keep_resampled(
    docs: DataFrame,
    examples: DataFrame,
    k: int | None = None,
    settings: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows selected by `resample` with all their columns. Rows that share an id are scored independently.

    Each key is compared with the last selected key, because rescoring the texts is cheaper than shuffling them.
    """
    log_ratios = fit_log_ratios(docs, examples, settings)
    cutoff = (
        _draw(docs, log_ratios, k, settings)
        .filter("keep")
        .orderBy(desc("rank"))
        .first()
    )
    if cutoff is None:
        return docs.limit(0)
    weight = _importance_weight_struct(docs, log_ratios)
    key = (
        weight["log_weight"]
        + _log_weight_margin(weight["n_grams"], k, settings)
        + _gumbel_noise(settings.seed)
    )
    sort_key = struct(-key, col("doc_id").cast("long"))
    return drop_null_doc_ids(docs).filter(
        sort_key <= struct(lit(-cutoff.sampling_key), lit(cutoff.doc_id).cast("long"))
    )


def _draw(
    docs: DataFrame, log_ratios: np.ndarray, k: int | None, settings: ResamplingConfig
) -> DataFrame:
    margin = _log_weight_margin(col("n_grams"), k, settings)
    min_weight = F.min(
        struct((col("log_weight") + margin).alias("margin"), "log_weight", "n_grams")
    )
    by_id = importance_weights(docs, log_ratios).groupBy("doc_id")
    weights = checkpoint_df(
        by_id.agg(min_weight.alias("row")).select("doc_id", "row.*")
    )
    return gumbel_top_k(
        weights,
        weights.filter("margin >= 0").count() if k is None else k,
        settings.seed,
        margin,
    )


def _log_weight_margin(
    n_grams: Column, k: int | None, settings: ResamplingConfig
) -> Column:
    """Return how far a log weight may fall below 0 within the tolerance, or 0 if ``k`` is given."""
    return n_grams * (settings.tolerance if k is None else 0.0)


def _importance_weight_struct(docs: DataFrame, log_ratios: np.ndarray) -> Column:
    """Compute ``struct<n_grams, log_weight>`` from the ``text`` column."""

    @arrow_udf("struct<n_grams long, log_weight double>")
    def compute_weights(batch: pa.Array) -> pa.Array:
        row_indices, bucket_ids = _extract_features(batch, len(log_ratios))
        n_grams = np.bincount(row_indices, None, len(batch))
        weights = np.bincount(row_indices, log_ratios[bucket_ids], len(batch))
        return pa.StructArray.from_arrays(
            [n_grams, weights.astype(float)], ["n_grams", "log_weight"]
        )

    use_small_arrow_batches(docs.sparkSession)
    return compute_weights(text_or_empty().cast("binary"))


def _gumbel_noise(seed: int) -> Column:
    return -log(
        -log(greatest(uniform(seed, col("doc_id").cast("long")), lit(2.0**-54)))
    )


def _extract_features(
    batch_texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram. Runs of punctuation also count as tokens.

    All bigrams of two identical tokens map to one feature, so repetition is detected regardless of the word.
    """
    words = Words(batch_texts, WORD_PUNCT_BYTE_CLASSES)
    unigrams = words.hashes()
    starts = words.gram_starts(2)
    bigrams = (ngram_hashes(unigrams, 2) * (unigrams[:-1] != unigrams[1:]))[starts]
    hashes = np.concatenate([unigrams, bigrams])
    return np.concatenate([words.owner, words.owner[starts]]), (
        hashes % np.uint64(n_buckets)
    ).view(np.int64)
