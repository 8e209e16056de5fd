"""Test importance weights against reference counts, the sampling distribution, and accuracy on held-out labels."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from pixelspark.llm.quality import (
    ResamplingConfig,
    fit_log_ratios,
    gumbel_top_k,
    importance_weights,
    keep_resampled,
    resample,
)
from pixelspark.llm.queries import good_examples, quality_selection
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id, generate_text


def ids(spark, doc_ids):
    return spark.createDataFrame(zip(doc_ids), "doc_id long")


def test_weights_match_smoothed_log_likelihood_ratios(spark, corpus):
    texts = [
        "Good text, good.",
        "more good text",
        "buy!! buy!! now now",
        "",
        "text text, more",
    ]
    tokens = [re.findall(r"\w+|[^\w\s]+", text.lower()) for text in texts]
    ngrams = [
        [
            *doc_tokens,
            *((a, b) if a != b else "stutter" for a, b in pairwise(doc_tokens)),
        ]
        for doc_tokens in tokens
    ]
    raw = Counter(sum(ngrams, []))
    target = Counter(ngrams[0] + ngrams[1])
    ratios = {
        ngram: (target[ngram] + 0.5) / (raw[ngram] * target.total() / raw.total() + 0.5)
        for ngram in raw
    }
    actual = collect_by_id(
        resample(
            corpus(texts),
            ids(spark, [0, 1, 1, None, 99]),
            2,
            ResamplingConfig(smoothing=0.5),
        )
    )
    expected = [
        sum(math.log(ratios[ngram]) for ngram in doc_ngrams) for doc_ngrams in ngrams
    ]
    assert [actual[doc_id].log_weight for doc_id in range(5)] == pytest.approx(expected)
    ranked = sorted(actual.values(), key=lambda row: -row.sampling_key)
    assert [(row.rank, row.keep) for row in ranked] == [
        (rank, rank <= 2) for rank in range(1, 6)
    ]


def test_documents_are_sampled_in_proportion_to_weight(spark):
    weights = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    sampled_ids = [
        row.doc_id for row in gumbel_top_k(weights, 1500).filter("keep").collect()
    ]
    assert len(sampled_ids) == 1500 and sum(
        doc_id % 2 for doc_id in sampled_ids
    ) / 1500 == pytest.approx(0.75, abs=0.04)
    assert {
        row.doc_id
        for row in gumbel_top_k(weights.repartition(5), 1500).filter("keep").collect()
    } == set(sampled_ids)


def test_sampling_key_ties_are_broken_by_lowest_doc_id(spark):
    # At this weight the Gumbel noise is lost to floating-point rounding, so all sampling keys tie.
    weights = (
        spark.range(40)
        .selectExpr("39 - id AS doc_id", "1e30D AS log_weight")
        .repartition(3)
    )
    ranked = gumbel_top_k(weights, 7).orderBy("rank").collect()
    assert len({row.sampling_key for row in ranked}) == 1
    assert [(row.doc_id, row.keep) for row in ranked] == [
        (doc_id, doc_id < 7) for doc_id in range(40)
    ]


def test_selection_agrees_with_held_out_quality_labels(spark, medium):
    docs, labels = (
        spark.read.parquet(f"{medium}/{name}.parquet")
        for name in ("documents", "labels")
    )
    selection_df = resample(
        docs, good_examples(spark, medium).filter("doc_id % 3 > 0")
    ).join(labels, "doc_id")
    held_out_df = selection_df.filter("doc_id % 3 = 0").selectExpr(
        "quality", "int(keep)"
    )
    keep_rates = dict(held_out_df.groupBy("quality").avg("keep").collect())
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_keeps_all_documents_in_clean_corpus(spark, corpus, folder):
    rows = [(doc_id, 1, None) for doc_id in range(20)] + [(30, None, 0)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    data_dir = folder(
        documents=corpus([generate_text(seed, 200) for seed in range(80)]),
        labels=labels,
    )
    assert quality_selection(spark, data_dir).filter("keep").count() == 80


def test_prefers_long_documents_within_tolerance_over_short_low_quality_documents(
    spark, medium
):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    examples = good_examples(spark, medium)
    weights = collect_by_id(importance_weights(docs, fit_log_ratios(docs, examples)))
    margins = {
        doc_id: row.log_weight + ResamplingConfig().tolerance * row.n_grams
        for doc_id, row in weights.items()
    }
    long_clean_ids = {
        doc_id
        for doc_id, margin in margins.items()
        if margin > 100 and weights[doc_id].n_grams > 3000
    }
    low_quality_ids = {doc_id for doc_id, margin in margins.items() if margin < -15}
    sampled_ids = collect_by_id(resample(docs, examples).filter("keep")).keys()
    assert (
        long_clean_ids - collect_by_id(examples.distinct()).keys() and low_quality_ids
    )
    assert (len(long_clean_ids - sampled_ids), len(low_quality_ids & sampled_ids)) == (
        0,
        0,
    )
    assert collect_by_id(keep_resampled(docs, examples)).keys() == sampled_ids


@pytest.mark.parametrize("k", [0, 17])
def test_filter_keeps_sampled_documents_without_shuffling_texts(
    spark, small, capsys, k
):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    examples = good_examples(spark, small)
    sampled_df = keep_resampled(docs, examples, k)
    assert (
        collect_by_id(sampled_df).keys()
        == collect_by_id(resample(docs, examples, k).filter("keep")).keys()
        and sampled_df.count() == k
    )
    sampled_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_keeps_edge_case_rows_when_no_target_examples_are_given(spark, corpus):
    docs = corpus([*EDGE_CASE_TEXTS, (3, "one"), (None, "no id")])
    sampled_df = keep_resampled(docs, ids(spark, []))
    assert sampled_df.columns == docs.columns and Counter(
        sampled_df.collect()
    ) == Counter(docs.dropna(subset="doc_id").collect())
    assert keep_resampled(docs.limit(0), ids(spark, [1])).collect() == []
