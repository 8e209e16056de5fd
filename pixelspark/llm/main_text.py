"""Main text extraction from web pages with a recurrent block labeller (Leonhardt, Anand and Khosla, 2020).

A page is represented as a sequence of text leaves, each a sparse vector of its tag path and hashed words. A
bidirectional LSTM scores every leaf in the context of the whole page, and a block is kept if the length-weighted mean
of its leaf logits is positive. The model is fitted on a bounded sample. Extraction then takes a single scan of the
pages, with no shuffle.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit, octet_length

from pixelspark.functions.matrices import SparseRows
from pixelspark.llm import lstm
from pixelspark.llm.corpus import text_or_empty
from pixelspark.llm.html_blocks import Block, Leaf, parse_blocks
from pixelspark.llm.page_examples import RandomLayout, extract_text_from_markup
from pixelspark.llm.words import WORD_PUNCT_BYTE_CLASSES, Words
from pixelspark.models.layers import Weights
from pixelspark.models.training import TrainingState, adam_step
from pixelspark.models.weights import check_model_size
from pixelspark.operators.folding import serialise_summaries, deserialise_summaries
from pixelspark.operators.splits import draw
from pixelspark.session import get_parallelism, use_small_arrow_batches

MARKER_BUCKETS = 1 << 30
WORD_BITS = 12
WORD_BUCKETS = 1 << WORD_BITS
MAX_GRADIENT_NORM = 1.0


@dataclass(frozen=True)
class LabellerConfig:
    """Training settings for the block labeller.

    Training uses a seeded sample of at most ``sample_pages`` pages of up to ``sample_bytes`` each, labelled examples
    under the same limits, and ``layouts`` synthetic pages. ``width`` is the size of the embeddings and of each
    direction's hidden state. ``word_decay`` is the weight decay for word embeddings, as most words are uninformative.
    """

    sample_pages: int = 256
    sample_bytes: int = 1 << 17
    layouts: int = 4096
    width: int = 24
    epochs: int = 3
    batch_pages: int = 16
    learning_rate: float = 0.015
    word_decay: float = 5e-4
    seed: int = 42


class LeafBatch(NamedTuple):
    """A batch of leaves: features, leaf count per page, and each leaf's block index and share of the block's text."""

    features: SparseRows
    per_page: np.ndarray
    block: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]]) -> LeafBatch:
        blocks = list(chain.from_iterable(pages))
        leaves = [leaf for block in blocks for leaf in block.leaves]
        block_ids = np.repeat(
            np.arange(len(blocks)),
            np.array([len(block.leaves) for block in blocks], int),
        )
        leaves_per_page = np.array(
            [sum(len(block.leaves) for block in page) for page in pages], int
        )
        lengths = np.array([len(leaf.text) for leaf in leaves])
        return cls(
            _extract_features(leaves),
            leaves_per_page,
            block_ids,
            lengths / np.bincount(block_ids, lengths)[block_ids],
        )


@dataclass(frozen=True)
class BlockLabeller:
    """The network's ``weights``, with one embedding per feature hash in the sorted ``known`` array."""

    known: np.ndarray
    weights: Weights

    def restrict(self, features: SparseRows) -> SparseRows:
        """Map feature hashes to embedding indices. Features not seen in training get zero weight."""
        indices = np.searchsorted(self.known[:-1], features.columns).astype(
            np.min_scalar_type(len(self.known))
        )
        return SparseRows(
            features.lengths,
            indices,
            features.values * (self.known[indices] == features.columns),
        )

    def main_texts(self, html_docs: Iterable[str]) -> list[str]:
        pages = [list(parse_blocks(html)) for html in html_docs]
        leaves = LeafBatch.of(pages)
        logits, _ = lstm.run(
            self.weights, self.restrict(leaves.features), leaves.per_page
        )
        keep_mask = iter(
            (np.bincount(leaves.block, leaves.share * logits) > 0).tolist()
        )
        return [
            "\n".join(
                block.text
                for block in compress(page, list(islice(keep_mask, len(page))))
            )
            for page in pages
        ]


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller | None = None
) -> DataFrame:
    """Replace ``html`` with a ``text`` column containing the article's blocks in page order, one per line.

    If ``labeller`` is omitted, one is fitted on these pages. Pages are parsed in full, even if long or malformed. Null
    or empty pages and pages without an article give an empty text. Blocks with a logit of exactly 0 are dropped. Every
    row is preserved, including duplicates. Other columns pass through, but an existing ``text`` column is overwritten.
    """
    labeller = labeller or fit_block_labeller(pages)
    check_model_size([labeller.known, *labeller.weights])
    broadcast_model = pages.sparkSession.sparkContext.broadcast(
        (labeller.known, labeller.weights)
    )

    @arrow_udf("string")
    def extract_text(html_docs: pa.Array) -> pa.Array:
        return pa.array(
            BlockLabeller(*broadcast_model.value).main_texts(html_docs.to_pylist()),
            pa.string(),
        )

    use_small_arrow_batches(pages.sparkSession)
    return pages.withColumn("text", extract_text(text_or_empty("html"))).drop("html")


def fit_block_labeller(
    pages: DataFrame,
    labelled_pages: DataFrame | None = None,
    settings: LabellerConfig = LabellerConfig(),
) -> BlockLabeller:
    """Fit a labeller on unlabelled ``pages (page_id, html)`` and optional ``labelled_pages (page_id, html, text)``.

    In a labelled page, the lines of ``text`` are the blocks to keep. Training batches are generated and encoded on the
    executors. The result depends only on the rows and the seed. With empty input, training uses synthetic words.
    """
    spark = pages.sparkSession
    n_batches = math.ceil(settings.layouts / settings.batch_pages)
    samples = [_sample_pages(pages.withColumn("text", lit(None)), settings)]
    samples += (
        [] if labelled_pages is None else [_sample_pages(labelled_pages, settings)]
    )
    broadcast_sample = spark.sparkContext.broadcast(
        pa.concat_tables(samples).to_pylist()
    )

    @arrow_udf("binary")
    def build_batches(batch_ids: pa.Array) -> pa.Array:
        return serialise_summaries(
            _build_training_batch(broadcast_sample.value, batch_id, n_batches, settings)
            for batch_id in batch_ids.to_pylist()
        )

    batch_table = (
        spark.range(n_batches, numPartitions=get_parallelism(spark))
        .select(build_batches("id"))
        .toArrow()
    )
    return _train(list(deserialise_summaries(batch_table[0])), settings)


def _sample_pages(pages: DataFrame, settings: LabellerConfig) -> pa.Table:
    """Sample the ``(html, text)`` rows with the lowest random keys, collecting IDs first so the scan can skip others."""
    sample_key = draw(settings.seed, "page_id").alias("lot")
    page_ids = [
        row.page_id
        for row in pages.select("page_id")
        .dropna()
        .orderBy(sample_key)
        .limit(settings.sample_pages)
        .collect()
    ]
    columns = (
        sample_key,
        text_or_empty("html").alias("html"),
        col("text").cast("string"),
    )
    candidates_df = pages.filter(col("page_id").isin(page_ids)).select(*columns)
    within_limit_df = candidates_df.filter(
        greatest(octet_length("html"), octet_length("text")) <= settings.sample_bytes
    )
    sample_df = within_limit_df.orderBy(*candidates_df.columns).limit(
        settings.sample_pages
    )
    return (
        sample_df.toArrow()
        .drop_columns("lot")
        .cast(pa.schema({"html": pa.string(), "text": pa.string()}))
    )


def _build_training_batch(
    sample: list[dict], batch_id: int, n_batches: int, settings: LabellerConfig
) -> tuple:
    """Build one batch of sampled and synthetic pages, returning its `LeafBatch` fields and a label for each block.

    The label is 1 to keep and -1 to drop. It is 0 (ambiguous) for article text with extra copies elsewhere on the page.
    """
    examples = []
    for row in sample[batch_id::n_batches]:
        page = list(parse_blocks(row["html"]))
        if (
            text := (
                extract_text_from_markup(page) if row["text"] is None else row["text"]
            )
        ) is not None:
            examples.append((page, text))
    source_blocks = parse_blocks(
        sample[batch_id % len(sample)]["html"] if sample else ""
    )
    words = [word for block in source_blocks for word in block.text.split()]
    for layout_id in range(batch_id, settings.layouts, n_batches):
        synthetic_page = RandomLayout(
            words, settings.seed * settings.layouts + layout_id
        )
        examples.append((list(parse_blocks(synthetic_page.html)), synthetic_page.text))

    labels = []
    for page, text in examples:
        article_counts, page_counts = Counter(text.split("\n")), Counter(
            block.text for block in page
        )
        labels += [
            (article_counts[block.text] >= page_counts[block.text])
            - (block.text not in article_counts)
            for block in page
        ]
    features, *rest = LeafBatch.of([page for page, _ in examples])
    return tuple(features), *rest, np.array(labels)


def _train(batches: list[tuple], settings: LabellerConfig) -> BlockLabeller:
    """Minimise the per-block logistic loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    feature_hashes = np.unique(
        np.concatenate([np.unique(columns) for (_, columns, _), *_ in batches])
    )
    initial_model = BlockLabeller(
        feature_hashes, lstm.init_weights(len(feature_hashes), settings.width, rng)
    )
    batches = [
        (initial_model.restrict(SparseRows(*features)), *rest)
        for features, *rest in batches
    ]
    word_rows = slice(np.searchsorted(feature_hashes, WORD_BUCKETS))
    state = TrainingState(initial_model.weights)
    batch_order = np.concatenate([rng.permutation(len(batches))] * settings.epochs)
    for batch_id, lr in zip(
        batch_order,
        np.linspace(
            settings.learning_rate, 0, len(batch_order), endpoint=False
        ).tolist(),
    ):
        features, leaves_per_page, block_ids, leaf_weights, labels = batches[batch_id]
        logits, backward = lstm.run(state.weights, features, leaves_per_page)
        margins = labels * np.bincount(block_ids, leaf_weights * logits)
        gradients = backward(
            leaf_weights
            * (labels * (np.tanh(margins / 2) - 1) / (2 * len(labels)))[block_ids]
        )
        gradients[0][word_rows] += settings.word_decay * state.weights[0][word_rows]
        norm = math.sqrt(sum(np.vdot(grad, grad) for grad in gradients))
        state = adam_step(
            state, [grad / max(1, norm / MAX_GRADIENT_NORM) for grad in gradients], lr
        )
    return BlockLabeller(feature_hashes, state.weights)


def _extract_features(leaves: Sequence[Leaf]) -> SparseRows:
    """Build a sparse row per leaf: hashed structural markers, then hashed words. The word weights sum to 1."""
    words = Words(
        pa.array([leaf.text.encode() for leaf in leaves], pa.binary()),
        WORD_PUNCT_BYTE_CLASSES,
    )
    marker_keys = [
        (*leaf[1:], count.bit_length())
        for leaf, count in zip(leaves, words.counts.tolist())
    ]
    hashes_by_key = {key: _marker_hashes(*key) for key in set(marker_keys)}
    n_markers = np.array([len(hashes_by_key[key]) for key in marker_keys], int)
    is_marker = np.repeat(
        np.tile([True, False], len(leaves)),
        np.column_stack([n_markers, words.counts]).ravel(),
    )
    columns = np.empty(len(is_marker), np.int32)
    values = np.ones(len(is_marker), np.float32)
    columns[is_marker] = np.fromiter(
        chain.from_iterable(map(hashes_by_key.get, marker_keys)), np.int32
    )
    columns[~is_marker], values[~is_marker] = (
        words.buckets(WORD_BITS),
        (1 / np.maximum(words.counts, 1))[words.owner],
    )
    return SparseRows(n_markers + words.counts, columns, values)


def _marker_hashes(
    path: Sequence[str],
    block_tag: str,
    n_closed: int,
    n_opened: int,
    length_bucket: int,
) -> list[int]:
    layout_markers = (
        f"in {block_tag}",
        f"closed {min(n_closed, 4)}",
        f"opened {min(n_opened, 4)}",
        f"length {min(length_bucket, 7)}",
    )
    return [
        WORD_BUCKETS + zlib.crc32(marker.encode()) % MARKER_BUCKETS
        for marker in (*path, *layout_markers)
    ]
