"""Exact corpus word counts, and encoding of texts with the counts and unit IDs of their words.

Texts are tokenised once into dictionary-encoded blocks. Only the dictionaries are hash-partitioned by word into shards
(``lanes``), so even the most frequent word is shuffled once per block. Each shard sums its counts, assigns unit IDs
and responds to each block's lookup request. The full vocabulary is never collected in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from pixelspark.functions.matrices import chunks
from pixelspark.llm import compact
from pixelspark.llm.corpus import encode_text_utf8, drop_null_doc_ids, text_or_empty
from pixelspark.llm.words import WHITESPACE_BYTE_CLASSES, Words, bounds
from pixelspark.operators.folding import serialise_summaries, deserialise_summaries
from pixelspark.session import checkpoint_df

BLOCK_TOKENS = 1 << 21
LANE_TOKENS = 1 << 22
TEXTS_PER_BATCH = 256

# Sentinel block ID for the row that holds a shard's full vocabulary.
VOCABULARY = -1


class Block(NamedTuple):
    """Encoded texts: an ID, word count and training flag per text, a code per word, and a unit and count per code."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    trains: np.ndarray
    codes: np.ndarray
    units: np.ndarray
    counts: np.ndarray

    def chain(self, text_mask: np.ndarray) -> np.ndarray:
        """Return the unit ID sequence of the selected texts, with a boundary unit before, between and after them."""
        units = self.units[self.codes[np.repeat(text_mask, self.lengths)]]
        return np.insert(units, bounds(self.lengths[text_mask]), 0)

    def parts(self) -> Iterator[Block]:
        """Split the block into smaller blocks so that per-word arrays fit in the CPU cache."""
        offsets = bounds(self.lengths)
        for chunk in chunks(len(self.lengths), TEXTS_PER_BATCH):
            codes = self.codes[offsets[chunk.start] :][: self.lengths[chunk].sum()]
            yield Block(
                self.doc_ids[chunk],
                self.lengths[chunk],
                self.trains[chunk],
                codes,
                self.units,
                self.counts,
            )


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialise the blocks of encoded texts within a task."""
    for batch in batches:
        for (*text_fields, codes, n_codes), responses in zip(
            deserialise_summaries(batch["tokens"]), batch["answers"]
        ):
            units = np.empty(n_codes, np.int32)
            counts = np.empty(n_codes, np.int64)
            for compressed_codes, *compressed_values in deserialise_summaries(
                responses.values if responses.is_valid else ()
            ):
                shard_codes = compact.decompress_sorted_ints(compressed_codes)
                units[shard_codes], counts[shard_codes] = map(
                    compact.unsqueeze, compressed_values
                )
            yield Block(
                *text_fields, compact.unsqueeze(codes, dtype=np.int32), units, counts
            )


@dataclass(frozen=True)
class Lexicon:
    """The training vocabulary, split into ``lanes`` shards with one row each in ``stored``.

    Each word maps to one of ``n_units`` unit IDs. Unit 0 marks text boundaries. Unseen words and words seen fewer than
    ``min_count`` times are hashed by suffix into the next ``endings`` units. Every other word has its own unit.
    """

    min_count: int
    endings: int
    lanes: int
    n_units: int = 0
    stored: DataFrame | None = None

    @classmethod
    def learn(
        cls, docs: DataFrame, is_train: Column, min_count: int, endings: int
    ) -> tuple[Lexicon, DataFrame]:
        """Build a lexicon from the documents matching ``is_train`` and return it with all documents encoded."""
        blocks_df, n_shards = _build_blocks(docs, is_train)
        unfitted = cls(min_count, endings, n_shards)
        responses_df = checkpoint_df(
            unfitted._answers(
                unfitted._requests(blocks_df).withColumn("copy", lit(0)), n_shards
            )
        )
        vocabulary_df = responses_df.filter(col("block") == VOCABULARY)
        (last_unit,) = vocabulary_df.agg(
            greatest(F.max("last_unit"), lit(endings))
        ).first()
        return replace(
            unfitted, n_units=last_unit + 1, stored=vocabulary_df
        ), _encode_blocks(blocks_df, responses_df)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode new documents for `iter_blocks`, replicating shards if the input is larger than the training set."""
        blocks_df, n_partitions = _build_blocks(docs, lit(False))
        n_replicas = -(-n_partitions // self.lanes)
        vocabulary_df = self.stored.drop("last_unit").withColumn(
            "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        requests_df = self._requests(blocks_df).withColumn(
            "copy", pmod(F.hash("block"), lit(n_replicas))
        )
        return _encode_blocks(
            blocks_df,
            self._answers(
                requests_df.unionByName(vocabulary_df), n_replicas * self.lanes
            ),
        )

    def vocabulary(self) -> DataFrame:
        """Return ``(word, n, unit)`` for every training word."""

        def decode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for units, counts, words in deserialise_summaries(batch["piece"]):
                    numeric_columns = {
                        "n": compact.unsqueeze(counts),
                        "unit": compact.unsqueeze(units),
                    }
                    yield pa.record_batch(
                        {
                            "word": compact.decompress_words(words).to_arrow(),
                            **numeric_columns,
                        }
                    )

        return self.stored.select("piece").mapInArrow(
            decode_shards, "word binary, n long, unit long"
        )

    def _requests(self, blocks_df: DataFrame) -> DataFrame:
        """Build one lookup request per block and shard, containing dictionary codes, training counts and words."""
        n_shards = self.lanes

        def split_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, (counts, words) in zip(
                    batch["block"], deserialise_summaries(batch["dictionary"])
                ):
                    counts, words = compact.unsqueeze(counts), compact.decompress_words(
                        words
                    )
                    word_array, shard_ids = words.to_arrow(), (
                        words.hashes() % n_shards
                    ).astype(np.min_scalar_type(n_shards))
                    shard_order = np.argsort(shard_ids, kind="stable")
                    used_shards, offsets = np.unique(
                        shard_ids[shard_order], return_index=True
                    )
                    payloads = serialise_summaries(
                        (
                            compact.compress_sorted_ints(codes),
                            compact.compress_ints(counts[codes]),
                            compact.compress_words(shard_words),
                        )
                        for codes in np.split(shard_order, offsets[1:])
                        if len(shard_words := word_array.take(codes))
                    )
                    block_ids = pa.repeat(block_id, len(used_shards))
                    yield pa.record_batch(
                        {
                            "lane": used_shards.astype(np.int32),
                            "block": block_ids,
                            "piece": payloads,
                        }
                    )

        return blocks_df.select("block", "dictionary").mapInArrow(
            split_by_shard, "lane int, block long, piece binary"
        )

    def _answers(self, requests_df: DataFrame, n_partitions: int) -> DataFrame:
        """Resolve each request's codes to unit IDs and total counts, and emit a `VOCABULARY` row for each shard."""
        min_count = max(self.min_count, 1)
        endings = self.endings
        n_shards = self.lanes

        def resolve_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not (buffered_batches := list(batches)):
                return
            requests = pa.Table.from_batches(buffered_batches)
            shard_id, (codes, counts, compressed_words) = requests["lane"][
                0
            ].as_py(), zip(*deserialise_summaries(requests["piece"]))
            requested_words = pa.chunked_array(
                [
                    compact.decompress_words(chunk).to_arrow()
                    for chunk in compressed_words
                ]
            )
            encoded = requested_words.combine_chunks().dictionary_encode()
            words = encoded.dictionary
            word_indices = encoded.indices.to_numpy()
            totals = np.bincount(
                word_indices, np.concatenate(list(map(compact.unsqueeze, counts)))
            ).astype(np.int64)

            units = 1 + compact.as_words(words).endings(endings)
            frequent = pa.table(
                {"n": -totals, "word": words, "at": np.arange(len(words))}
            ).filter(totals >= min_count)
            frequent = frequent.sort_by([("n", "ascending"), ("word", "ascending")])[
                "at"
            ].to_numpy()
            units[frequent] = (
                1 + endings + shard_id + n_shards * np.arange(len(frequent))
            )

            lookups = zip(
                requests["block"].to_pylist(),
                codes,
                np.split(word_indices, np.cumsum([n for n, _ in counts])),
            )
            payloads = {
                block_id: (
                    block_codes,
                    compact.compress_ints(units[idx]),
                    compact.compress_ints(totals[idx]),
                )
                for block_id, block_codes, idx in lookups
            }
            is_seen = totals > 0
            last_unit = units.max(initial=0)
            seen_words = compact.compress_words(words.filter(is_seen))
            payloads[VOCABULARY] = (
                compact.compress_ints(units[is_seen]),
                compact.compress_ints(totals[is_seen]),
                seen_words,
            )
            shard_columns = {
                "lane": np.full(len(payloads), shard_id, np.int32),
                "last_unit": np.full(len(payloads), last_unit),
            }
            yield pa.record_batch(
                shard_columns
                | {
                    "block": list(payloads),
                    "piece": serialise_summaries(payloads.values()),
                }
            )

        partitioned_df = requests_df.repartitionById(
            n_partitions, col("copy") * n_shards + col("lane")
        )
        return partitioned_df.mapInArrow(
            resolve_requests, "lane int, last_unit long, block long, piece binary"
        )


def _build_blocks(docs: DataFrame, is_train: Column) -> tuple[DataFrame, int]:
    """Return checkpointed ``(block, tokens, dictionary)`` rows and the number of partitions their words require."""

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text_fields, word_arrays, n_tokens = [], [], 0
        for batch in batches:
            words = Words(batch["text"], WHITESPACE_BYTE_CLASSES)
            text_fields.append(
                (
                    batch["doc_id"].to_numpy(),
                    words.counts,
                    batch["trains"].to_numpy(zero_copy_only=False),
                )
            )
            word_arrays.append(words.to_arrow())
            if (
                n_tokens := n_tokens + len(batch) + len(word_arrays[-1])
            ) >= BLOCK_TOKENS:
                yield _block(text_fields, word_arrays, n_tokens)
                text_fields, word_arrays, n_tokens = [], [], 0
        if text_fields:
            yield _block(text_fields, word_arrays, n_tokens)

    columns = (
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        is_train.eqNullSafe(True).alias("trains"),
    )
    blocks_df = encode_text_utf8(drop_null_doc_ids(docs).select(*columns)).mapInArrow(
        tokenise_partition, "n long, tokens binary, dictionary binary"
    )
    checkpointed_df = checkpoint_df(
        blocks_df.withColumn("block", monotonically_increasing_id())
    )
    return (
        checkpointed_df,
        1 + (checkpointed_df.agg(F.sum("n")).first()[0] or 0) // LANE_TOKENS,
    )


def _block(
    text_fields: list[tuple], word_arrays: list[pa.Array], n_tokens: int
) -> pa.RecordBatch:
    """Dictionary-encode one block. More frequent words get smaller codes, which compress to fewer bytes."""
    doc_ids, lengths, is_train = map(np.concatenate, zip(*text_fields))
    encoded = pc.dictionary_encode(pa.chunked_array(word_arrays, pa.binary()))
    word_indices = pa.chunked_array(
        [chunk.indices for chunk in encoded.chunks], pa.int32()
    ).to_numpy()
    words = encoded.chunks[-1].dictionary if len(word_indices) else word_arrays[0]
    counts = np.zeros(len(words), np.int32)
    codes = np.empty(len(words), np.int32)
    np.add.at(counts, word_indices[np.repeat(is_train, lengths)], np.int32(1))
    codes[count_order := np.argsort(-counts, kind="stable")] = np.arange(len(words))
    tokens = (
        doc_ids,
        lengths,
        is_train,
        compact.compress_ints(codes[word_indices]),
        len(words),
    )
    dictionary = compact.compress_ints(counts[count_order]), compact.compress_words(
        words.take(count_order)
    )
    return pa.record_batch(
        {
            "n": [n_tokens],
            "tokens": serialise_summaries([tokens]),
            "dictionary": serialise_summaries([dictionary]),
        }
    )


def _encode_blocks(blocks_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    block_responses_df = responses_df.filter(col("block") != VOCABULARY)
    grouped_df = block_responses_df.groupBy("block").agg(
        collect_list("piece").alias("answers")
    )
    return checkpoint_df(
        blocks_df.drop("dictionary").join(grouped_df.hint("merge"), "block", "left")
    )
