"""Fuzzy matching of licence notices using a positional index of their rare words.

Template words are weighted by inverse document frequency (IDF) in the corpus. Only each template's highest-weighted
words have postings, so only a file's highest-IDF licence words are looked up. Each hit votes for a template start
offset. Where enough hits agree, the template is aligned with the text and its key phrases and coverage are verified.
The vote threshold is derived from the minimum score, so the index introduces no false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pixelspark.llm.corpus import encode_text_utf8, texts
from pixelspark.llm.licence_notices import TEMPLATES
from pixelspark.llm.words import ALPHANUMERIC_BYTE_CLASSES, Words, bounds, expand_runs
from pixelspark.operators.folding import add_entries, fold

MAX_TEMPLATE_CHARACTERS = 1 << 24
CELLS_PER_BATCH = 1 << 20
ROUNDING_TOLERANCE = 1e-9
MATCH_SCHEMA = "struct<label string, template long, start long, score double>"


@dataclass(frozen=True)
class LicenceScanConfig:
    """Scan settings. ``templates`` are ``(label, wording)`` pairs, each with at least one ``{key phrase}``.

    A template is aligned on its first key phrase. Its other words and key phrases may be shifted by up to ``slack``
    words. The score is the matched fraction of its weight and must be at least ``min_score``. The rarest words that
    make up ``indexed_share`` of the weight are indexed; this setting affects only speed.
    """

    templates: Sequence[tuple[str, str]] = TEMPLATES
    slack: int = 4
    min_score: float = 0.75
    indexed_share: float = 0.6


def scan_licences(
    docs: DataFrame, settings: LicenceScanConfig = LicenceScanConfig()
) -> DataFrame:
    """Return ``(doc_id, n_words, matches)`` for each row, including duplicates.

    Each match is ``(label, template, start, score)``, where ``start`` is the zero-based word offset of the first key
    phrase. Matches are sorted by ``start``, then by template index. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. Texts are searched in full, and a null text has no words. Rows with a
    null ID and extra columns are ignored. Empty input gives an empty result.
    """
    texts_df = encode_text_utf8(texts(docs))
    if sum(len(wording) for _, wording in settings.templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARACTERS} characters"
        )
    vocabulary = (
        _tokenise([wording for _, wording in settings.templates]).to_arrow().unique()
    )
    index = _TemplateIndex(vocabulary, _compute_idf(texts_df, vocabulary), settings)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch["text"], ALPHANUMERIC_BYTE_CLASSES)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "matches": index.search(words),
                }
            )

    return texts_df.mapInArrow(
        scan_partition, f"doc_id long, n_words long, matches array<{MATCH_SCHEMA}>"
    )


class _Template:
    """An encoded licence template: vocabulary codes, normalised IDF weights and key phrase spans."""

    def __init__(self, wording: str, vocabulary: pa.Array, idf: np.ndarray):
        segments = _tokenise(re.split("[{}]", wording))
        self.codes = _encode_words(segments, vocabulary)
        self.weights = idf[self.codes] / idf[self.codes].sum()
        self.phrases = [
            slice(start, end)
            for start, end in zip(segments.first[1::2], segments.first[2::2])
            if start < end
        ]
        if not self.phrases:
            raise ValueError(f"the template {wording[:60]!r} has no key phrase")

    def postings(self, indexed_share: float) -> tuple[np.ndarray, int]:
        """Return the positions to index (rarest words plus anchor) and the anchor, the first phrase's rarest word."""
        rarest_first = np.argsort(-self.weights, kind="stable")
        n_indexed = (
            np.searchsorted(np.cumsum(self.weights[rarest_first]), indexed_share) + 1
        )
        anchor = self.phrases[0].start + int(self.weights[self.phrases[0]].argmax())
        return np.union1d(rarest_first[:n_indexed], anchor), anchor

    def scores(
        self, codes: np.ndarray, template_starts: np.ndarray, slack: int
    ) -> np.ndarray:
        """Score the template against the encoded text at each start offset. A missing key phrase gives a score of 0."""
        shifts = np.arange(-slack, slack + 1)[:, None]
        is_match = (
            codes[template_starts[:, None, None] + shifts + np.arange(len(self.codes))]
            == self.codes
        )
        has_all_phrases = is_match[:, slack, self.phrases[0]].all(axis=1)
        for phrase in self.phrases[1:]:
            has_all_phrases &= is_match[:, :, phrase].all(axis=2).any(axis=1)
        return has_all_phrases * (
            1 - (~is_match.any(axis=1) * self.weights).sum(axis=1)
        )


class _TemplateIndex:
    def __init__(
        self, vocabulary: pa.Array, idf: np.ndarray, settings: LicenceScanConfig
    ):
        self.vocabulary = vocabulary
        self.slack = settings.slack
        self.min_score = settings.min_score
        self.labels = pa.array([label for label, _ in settings.templates])
        self.templates = [
            _Template(wording, vocabulary, idf) for _, wording in settings.templates
        ]
        self.margin = (
            max(len(template.codes) for template in self.templates) + settings.slack
        )
        postings = []
        for template_id, template in enumerate(self.templates):
            positions, anchor = template.postings(settings.indexed_share)
            min_weight = (
                settings.min_score
                - (1 - template.weights[positions].sum())
                - 1000 * ROUNDING_TOLERANCE
            )
            postings += [
                (
                    template.codes[pos],
                    template_id,
                    pos,
                    template.weights[pos],
                    pos == anchor,
                    min_weight,
                )
                for pos in positions
            ]
        self.postings = np.rec.fromrecords(
            sorted(postings), names="code,template,position,weight,is_anchor,needed"
        )
        self.n_postings = np.bincount(self.postings.code, minlength=len(vocabulary) + 1)

    def search(self, words: Words) -> pa.Array:
        """Return the list of matches for each text."""
        # Pad between texts so that a match cannot span two of them.
        text_starts = words.first + self.margin * np.arange(1, len(words.first) + 1)
        codes = np.full(text_starts[-1], len(self.vocabulary))
        codes[np.arange(len(words.owner)) + self.margin * (words.owner + 1)] = (
            _encode_words(words, self.vocabulary)
        )

        template_ids, template_starts = self._candidates(codes)
        phrase_starts = template_starts.copy()
        scores = np.zeros(len(template_starts))
        for template_id in np.unique(template_ids):
            template = self.templates[template_id]
            candidate_idx = np.flatnonzero(template_ids == template_id)
            phrase_starts[candidate_idx] += template.phrases[0].start
            n_cells = len(candidate_idx) * len(template.codes) * (2 * self.slack + 1)
            for batch_idx in np.array_split(
                candidate_idx, n_cells // CELLS_PER_BATCH + 1
            ):
                scores[batch_idx] = template.scores(
                    codes, template_starts[batch_idx], self.slack
                )

        match_idx = np.flatnonzero(
            (scores > 0) & (scores >= self.min_score - ROUNDING_TOLERANCE)
        )
        match_idx = match_idx[
            np.lexsort((template_ids[match_idx], phrase_starts[match_idx]))
        ]
        offsets = np.searchsorted(phrase_starts[match_idx], text_starts).astype(
            np.int32
        )
        relative_starts = phrase_starts[match_idx] - np.repeat(
            text_starts[:-1], np.diff(offsets)
        )
        fields = [
            self.labels.take(template_ids[match_idx]),
            template_ids[match_idx],
            relative_starts,
            scores[match_idx],
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["label", "template", "start", "score"]
        )
        return pa.ListArray.from_arrays(offsets, matches)

    def _candidates(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the template IDs and start offsets that have an anchor hit and enough vote weight within ``slack``."""
        positions, posting_idx = expand_runs(self.n_postings[codes])
        hits = self.postings[bounds(self.n_postings)[codes[positions]] + posting_idx]
        votes = hits.template * len(codes) + positions - hits.position
        order = np.argsort(votes)
        hits, votes = hits[order], votes[order]
        cum_weights = np.concatenate([[0], np.cumsum(hits.weight)])
        low = np.searchsorted(votes, votes - self.slack)
        high = np.searchsorted(votes, votes + self.slack, "right")
        return np.divmod(
            votes[
                hits.is_anchor & (cum_weights[high] - cum_weights[low] >= hits.needed)
            ],
            len(codes),
        )


def _compute_idf(texts_df: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each licence word's smoothed IDF over the corpus: 1 + ln((1 + documents) / (1 + document frequency))."""
    vocab_size = len(vocabulary)

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            words = Words(batch["text"], ALPHANUMERIC_BYTE_CLASSES)
            codes = _encode_words(words, vocabulary)
            doc_word_keys = np.unique(
                (words.owner * vocab_size + codes)[codes < vocab_size]
            )
            yield [
                len(batch),
                np.bincount(doc_word_keys % vocab_size, minlength=vocab_size),
            ]

    n_docs, doc_freqs = fold(
        texts_df.select("text"),
        count_doc_frequencies,
        add_entries,
        summary_bytes=8 * vocab_size,
    ) or (0, np.zeros(vocab_size))
    return 1 + np.log((1 + n_docs) / (1 + doc_freqs))


def _tokenise(template_texts: Sequence[str]) -> Words:
    return Words(pa.array(template_texts, pa.binary()), ALPHANUMERIC_BYTE_CLASSES)


def _encode_words(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or ``len(vocabulary)`` for out-of-vocabulary words."""
    return (
        pc.index_in(words.to_arrow(), vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
