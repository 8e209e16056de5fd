"""Test language model scores against direct counts, and clustering against a grammar with known word classes."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from pixelspark.llm import lexicon
from pixelspark.llm.exchange import GainBound, best_class, log_likelihood
from pixelspark.llm.language_model import (
    ClassBigramConfig,
    fit_language_model,
    score_texts,
)
from pixelspark.llm.queries import language_model_scores
from pixelspark.llm.words import WHITESPACE_BYTE_CLASSES, Words
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id, generate_text

END_TOKEN = b""
PARTS_OF_SPEECH = [
    ["the", "a", "this"],
    ["cat", "dog", "hen", "fox"],
    ["sees", "bites", "fears"],
]


def tokens_of(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def generate_sentence(rng):
    return " ".join(rng.choice(PARTS_OF_SPEECH[part]) for part in (0, 1, 2, 0, 1))


def test_unigram_scores_use_full_vocabulary_of_training_split_only(
    spark, corpus, folder
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 60, vocabulary=40) for seed in range(40)),
    ]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))
    ]
    counts = Counter(
        token
        for text, is_held_out in zip(texts, held_out)
        if not is_held_out
        for token in tokens_of(text)
    )
    actual = collect_by_id(
        language_model_scores(spark, folder(documents=corpus(texts)))
    )
    for doc_id, tokens in enumerate(map(tokens_of, texts)):
        n_known = sum(token in counts for token in tokens)
        assert actual[doc_id][1:5] == (
            held_out[doc_id],
            len(tokens),
            n_known,
            counts.total(),
        )
        expected = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert (
            actual[doc_id].base_score == pytest.approx(expected, rel=1e-9)
            and -math.inf < actual[doc_id].score < 0
        )
    assert any(held_out)


def test_class_scores_equal_transitions_times_emissions(corpus, monkeypatch):
    monkeypatch.setattr(lexicon, "LANE_TOKENS", 820)
    training = [generate_text(seed, 80, 500) for seed in range(30)] + [None]
    unseen = ["never seen w1x", "", generate_text(99, 50)]
    config = ClassBigramConfig(classes=5, endings=7, tolerance=0.01)
    model = fit_language_model(corpus(training), config)
    units = {END_TOKEN: 0} | {
        row.word: row.unit for row in model.lexicon.vocabulary().collect()
    }

    def get_class(token):
        if token in units:
            return model.classes[units[token]]
        return model.classes[
            1 + Words(pa.array([token]), WHITESPACE_BYTE_CLASSES).endings(7)[0]
        ]

    tokens = [END_TOKEN, *(token for text in training for token in tokens_of(text))]
    counts = Counter(tokens[1:])
    transitions = Counter(pairwise(map(get_class, tokens)))
    n_tokens = Counter(map(get_class, tokens[1:]))
    n_types = Counter(map(get_class, counts.keys() - {END_TOKEN}))

    def probability(prev_token, token):
        prev = get_class(prev_token)
        curr = get_class(token)
        return (
            (transitions[prev, curr] + 1)
            / (n_tokens[prev] + 5)
            * (counts[token] + 1)
            / (n_tokens[curr] + n_types[curr] + 1)
        )

    actual = collect_by_id(score_texts(corpus(training + unseen), model))
    for doc_id, text in enumerate(training + unseen):
        expected = sum(
            math.log10(probability(*bigram))
            for bigram in pairwise([END_TOKEN, *tokens_of(text)])
        )
        assert actual[doc_id].score == pytest.approx(expected)
        assert actual[doc_id].perplexity == pytest.approx(
            10 ** (-expected / len(tokens_of(text)))
        )


def test_move_gain_equals_change_in_log_likelihood():
    bigrams, classes = np.random.default_rng(0).integers(0, 30, (9, 9)), np.array(
        [0, 1, 2, 3, 1, 2, 3, 1, 1]
    )
    bigrams = bigrams + bigrams.T + 40 * np.roll(np.eye(9), 1, axis=1)

    def count_class_bigrams(unit, target):
        membership = np.eye(4)[np.where(np.arange(9) == unit, target, classes)]
        return membership.T @ bigrams @ membership

    for unit in range(1, 9):
        others, counts = np.eye(4)[classes] * (np.arange(9) != unit)[
            :, None
        ], count_class_bigrams(unit, classes[unit])
        gains = [
            log_likelihood(count_class_bigrams(unit, target)) - log_likelihood(counts)
            for target in (1, 2, 3)
        ]
        move = best_class(
            counts,
            classes[unit],
            bigrams[unit] @ others,
            bigrams[:, unit] @ others,
            bigrams[unit, unit],
        )
        assert move == pytest.approx((1 + np.argmax(gains), max(gains)), abs=1e-8)


def test_exchange_recovers_parts_of_speech_and_scores_grammatical_text_higher(corpus):
    rng = random.Random(0)
    model = fit_language_model(
        corpus([generate_sentence(rng) for _ in range(300)]),
        ClassBigramConfig(classes=4, endings=2),
    )
    class_ids = {
        row.word: model.classes[row.unit]
        for row in model.lexicon.vocabulary().collect()
    }
    assert sorted(
        tuple({class_ids[word.encode()] for word in part}) for part in PARTS_OF_SPEECH
    ) == [(1,), (2,), (3,)]
    correct, scrambled = sorted(
        score_texts(
            corpus(["a hen bites the fox", "hen the a fox bites"]), model
        ).collect()
    )
    assert correct.score > correct.unigram_score + 2 > scrambled.score + 4


def test_thousands_of_words_with_same_suffix_are_clustered_individually(corpus):
    texts = [
        f"{context} {tag}{n}ing"
        for n in range(2500)
        for context, tag in (("the", "noun"), ("is", "verb"))
    ]
    model = fit_language_model(
        corpus([*texts * 2, "the oneing"]), ClassBigramConfig(classes=12)
    )
    swapped = [
        f"{context} {tag}{n}ing"
        for n in range(2500)
        for context, tag in (("is", "noun"), ("the", "verb"))
    ]
    correct, incorrect = (
        collect_by_id(score_texts(corpus(batch), model)) for batch in (texts, swapped)
    )
    # With add-one smoothing, a bigram seen twice is three times as likely as an unseen one.
    assert all(
        correct[doc_id].score > incorrect[doc_id].score + math.log10(2.9)
        for doc_id in range(len(texts))
    )
    words = model.lexicon.vocabulary().collect()
    nouns, verbs = (
        {model.classes[row.unit] for row in words if row.word[:4] == tag}
        for tag in (b"noun", b"verb")
    )
    assert (
        not nouns & verbs
        and len({row.unit for row in words if row.unit > model.lexicon.endings}) == 5002
    )


def fraction_of_sequential_gain(corpus, seed):
    rng = random.Random(seed)

    def generate_markov_text(state):
        return " ".join(
            f"k{(state := (state + rng.choice([1, 1, 1, 3])) % 5)}w{rng.randrange(8)}"
            for _ in range(20)
        )

    texts = [generate_markov_text(i % 5) for i in range(100)]
    model = fit_language_model(
        corpus(texts), ClassBigramConfig(classes=7, endings=1, tolerance=1e-9)
    )
    units = {END_TOKEN: 0} | {
        row.word: row.unit for row in model.lexicon.vocabulary().collect()
    }
    unit_ids = np.array(
        [0, *(units[token] for text in texts for token in tokens_of(text))]
    )

    def likelihood(classes):
        return log_likelihood(
            np.bincount(
                7 * classes[unit_ids[:-1]] + classes[unit_ids[1:]], minlength=49
            ).reshape(7, 7)
        )

    def run_sequential_exchange(classes):
        score = -math.inf
        while score < (score := likelihood(classes)):
            for unit in range(1, len(classes)):
                candidates = (
                    np.where(np.arange(len(classes)) == unit, target, classes)
                    for target in range(1, 7)
                )
                classes = max(candidates, key=likelihood)
        return score

    initial = np.insert(np.resize(np.arange(1, 7), len(model.classes) - 1), 0, 0)
    actual = likelihood(model.classes)
    assert run_sequential_exchange(model.classes) == pytest.approx(actual)
    return (actual - likelihood(initial)) / (
        run_sequential_exchange(initial) - likelihood(initial)
    )


def test_clustering_is_locally_optimal_and_median_gain_matches_sequential_exchange(
    corpus,
):
    """Use the median because either algorithm converges to a worse local optimum on about 10% of these corpora."""
    assert (
        np.median([fraction_of_sequential_gain(corpus, seed) for seed in (1, 2, 3)])
        > 0.99
    )


@pytest.mark.parametrize("used", [6, 40])
def test_gain_never_exceeds_upper_bound(used):
    rng = np.random.default_rng(0)
    units = np.repeat(rng.zipf(1.2, 5000) % 900, rng.integers(1, 3, 5000))
    classes = rng.integers(1, used, 900)
    bigrams = np.zeros((900, 900))
    membership = np.eye(used + 1)[classes]
    np.add.at(bigrams, (units, np.roll(units, -1)), 1)
    table = membership.T @ bigrams @ membership
    diag = bigrams.diagonal()
    off_diag = bigrams * (1 - np.eye(900))
    _, gains = best_class(
        table, classes, off_diag @ membership, off_diag.T @ membership, diag
    )
    counts = np.hstack([off_diag @ membership, off_diag.T @ membership, diag[:, None]])
    assert (
        np.maximum(GainBound.of(table).at_most(classes, counts), 0) >= gains - 1e-9
    ).all() and gains.any()


def test_best_class_requires_positive_gain_and_breaks_ties_by_lowest_class():
    table = np.full((4, 4), 10.0)
    zero_counts = np.zeros(4)
    boundary_counts = np.array([3.0, 0, 0, 0])
    assert best_class(table, 2, zero_counts, zero_counts, 0) == (2, 0)
    assert best_class(table, 1, boundary_counts, boundary_counts, 0)[0] == 2


def test_handles_duplicate_rows_and_empty_training_set(corpus):
    docs = corpus([(1, "a b"), (1, "a b"), (None, "c")])
    model = fit_language_model(docs.limit(0), ClassBigramConfig(classes=10))
    assert (
        score_texts(docs, model).collect() == [pytest.approx((1, 3, 0, 0, -3, 10))] * 2
    )
    assert score_texts(docs.limit(0), model).collect() == []
