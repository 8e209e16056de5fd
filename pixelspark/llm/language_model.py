"""Text scoring with a class-based bigram model (Brown et al., 1992).

The probability of a token is P(class | previous class) * P(token | class), with add-one smoothing on both factors.
Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended to each text. Exact counts of
all training words are stored in a distributed table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pixelspark.llm.compact import unsqueeze
from pixelspark.llm.exchange import exchange_classes, build_bigram_shards
from pixelspark.llm.lexicon import Lexicon, iter_blocks
from pixelspark.llm.words import bounds
from pixelspark.operators.folding import add_entries, fold, deserialise_summaries


@dataclass(frozen=True)
class ClassBigramConfig:
    """Clustering settings. Words seen at least ``min_count`` times are clustered individually, with no vocabulary cap.

    A word seen once would overfit to its two neighbours, so rare words are hashed by their last three bytes into
    ``endings`` suffix buckets, each clustered as a unit. These buckets also provide classes for out-of-vocabulary
    words. ``tolerance`` is the convergence threshold for clustering, in nats per token.
    """

    classes: int = 48
    min_count: int = 2
    endings: int = 1024
    tolerance: float = 1e-3
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """The class assignments (``classes``) of the lexicon's units and the class bigram probabilities.

    ``step[a, b]`` is the log10 probability of an unseen token of class b following class a. A token seen n times in
    training is n + 1 times as likely. ``n_tokens`` and ``n_types`` include the end token.
    """

    lexicon: Lexicon
    classes: np.ndarray
    step: np.ndarray
    n_texts: int
    n_tokens: int
    n_types: int


def fit_language_model(
    docs: DataFrame, settings: ClassBigramConfig = ClassBigramConfig()
) -> LanguageModel:
    """Count words and bigrams, then cluster. Duplicate rows are all counted; empty input gives a uniform model."""
    return _fit(
        *Lexicon.learn(docs, lit(True), settings.min_count, settings.endings), settings
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, unigram_score, score, perplexity)`` for each row, including duplicates.

    ``score`` is the model's log10 probability of the whole text, and ``unigram_score`` is an add-one unigram baseline.
    ``n_known`` counts the tokens seen in training. A null or empty text consists of only the end token.
    Rows with a null ID and extra columns are ignored. Empty input gives an empty result.
    """
    return _score_encoded(model.lexicon.encode(docs), model)


def fit_and_score(
    docs: DataFrame, is_train: Column, settings: ClassBigramConfig = ClassBigramConfig()
) -> tuple[LanguageModel, DataFrame]:
    """Run `fit_language_model` on rows matching ``is_train`` and `score_texts` on all rows, reading each text once."""
    lexicon, encoded_df = Lexicon.learn(
        docs, is_train, settings.min_count, settings.endings
    )
    model = _fit(lexicon, encoded_df, settings)
    return model, _score_encoded(encoded_df, model)


def _fit(
    lexicon: Lexicon, encoded_df: DataFrame, settings: ClassBigramConfig
) -> LanguageModel:
    def iter_training_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        return (block.chain(block.trains) for block in iter_blocks(batches))

    bigrams = build_bigram_shards(
        encoded_df,
        iter_training_sequences,
        lexicon.n_units,
        encoded_df.agg(F.sum("n")).first()[0] or 0,
    )
    classes, bigram_counts = exchange_classes(
        bigrams, settings.classes, settings.tolerance, settings.seed
    )

    def count_types(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        shards = (
            shard
            for batch in batches
            for shard in deserialise_summaries(batch["piece"])
        )
        return (
            [np.bincount(classes[unsqueeze(units)], minlength=settings.classes)]
            for units, _, _ in shards
        )

    (type_counts,) = fold(lexicon.stored, count_types, add_entries) or [
        np.zeros(settings.classes)
    ]
    token_counts = bigram_counts.sum(axis=1)
    log_probs = np.log10(
        (bigram_counts + 1)
        / (token_counts + settings.classes)[:, None]
        / (token_counts + type_counts + 1)
    )
    n_texts = int(token_counts[0])
    return LanguageModel(
        lexicon,
        classes,
        log_probs,
        n_texts,
        int(token_counts.sum()),
        int(type_counts.sum()) + (n_texts > 0),
    )


def _score_encoded(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    classes, log_probs = model.classes, model.step

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            sub_block
            for full_block in iter_blocks(batches)
            for sub_block in full_block.parts()
        ):
            class_ids, offsets = (
                classes[block.chain(np.ones_like(block.trains))],
                bounds(block.lengths + 1)[:-1],
            )
            counts = np.insert(block.counts[block.codes], np.cumsum(block.lengths), 0)
            token_stats = (
                np.minimum(counts, 1),
                np.log10(counts + 1),
                log_probs[class_ids[:-1], class_ids[1:]],
            )
            doc_totals = (np.add.reduceat(values, offsets) for values in token_stats)
            column_names = "doc_id", "n_tokens", "n_known", "log_counts", "log_steps"
            yield pa.record_batch(
                [block.doc_ids, block.lengths + 1, *doc_totals], column_names
            )

    totals_df = encoded_df.mapInArrow(
        score_partition,
        "doc_id long, n_tokens long, n_known long, log_counts double, log_steps double",
    )
    log_counts = col("log_counts") + math.log10(model.n_texts + 1)
    return totals_df.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + int(model.n_texts > 0)).alias("n_known"),
        (
            log_counts
            - col("n_tokens") * math.log10(model.n_tokens + model.n_types + 1)
        ).alias("unigram_score"),
        (log_counts + col("log_steps")).alias("score"),
    ).withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
