"""Test winnowing-based decontamination against a brute-force lookup of every benchmark n-gram."""

import hashlib
import random
import re

import pytest

from pixelspark.llm import decontamination
from pixelspark.llm.decontamination import drop_contaminated, find_contamination
from pixelspark.llm.queries import contamination_report
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

ITEMS_SCHEMA = "item_id long, text string"
PASSAGE = " ".join(f"p{i}" for i in range(13))


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_report(texts, items):
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(str(item_id))
    for doc_id, words in enumerate(map(words_of, texts)):
        hits, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hits.update(range(start, start + size))
                    matched_ids |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        yield doc_id, len(words), len(hits), len(matched_ids), digest, 0 < len(
            hits
        ) and 20 * len(hits) >= len(words)


@pytest.mark.parametrize(
    ("vocabulary", "broadcast"), [(3000, decontamination.BROADCAST_BYTES), (3, 0)]
)
def test_report_matches_brute_force(
    spark, corpus, folder, monkeypatch, vocabulary, broadcast
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast)
    rng = random.Random(6)
    items = [
        (length, generate_text(1000 + length, length, vocabulary))
        for length in [*range(3, 16), 25, 40, 40, 60]
    ]
    items += [
        (100, None),
        (101, "?!"),
        (102, "ONE"),
        (103, "two, words"),
        (104, "la " * 20),
        (105, items[-1][1]),
    ]
    texts = [*EDGE_CASE_TEXTS, "la " * 12, "la " * 300]
    for seed in range(120):
        sampled_items = [text.upper().split() for _, text in rng.sample(items[:17], 2)]
        prefix, suffix = (
            words[rng.randint(0, 1) :][: rng.randint(10, 30)] for words in sampled_items
        )
        filler = generate_text(seed, rng.choice([0, 5, 500]), vocabulary)
        texts.append(" ".join([", ".join(prefix), filler, "\n".join(suffix)]))
    data_dir = folder(
        documents=corpus(texts), benchmark=spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert sorted(contamination_report(spark, data_dir).collect()) == list(
        brute_force_report(texts, items)
    )


def test_contamination_threshold_is_five_percent_of_words(spark, corpus):
    at_threshold, below_threshold = (
        f"{'x ' * padding}{PASSAGE}" for padding in (247, 248)
    )
    docs = corpus(
        [
            (1, at_threshold),
            (1, at_threshold),
            (2, below_threshold),
            (2, below_threshold),
            (3, None),
            (None, "no id"),
        ]
    )
    benchmark = spark.createDataFrame([(None, PASSAGE)], ITEMS_SCHEMA).selectExpr(
        "*", "0 AS fingerprint"
    )
    assert min(find_contamination(docs, benchmark).collect()) == (
        1,
        260,
        13,
        [""],
        [(247, 260)],
        True,
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and sorted(
        row.doc_id for row in clean_docs.collect()
    ) == [2, 2, 3]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 5
    assert drop_contaminated(docs.limit(0), benchmark).collect() == []


def test_texts_with_duplicate_ids_are_checked_independently(spark, corpus):
    docs = corpus([(1, PASSAGE), (1, "clean")], wording=[0, 0])
    benchmark = spark.createDataFrame([(7, PASSAGE)], ITEMS_SCHEMA)
    actual = sorted(find_contamination(docs, benchmark).collect())
    assert actual == [(1, 1, 0, [], [], False), (1, 13, 13, ["7"], [(0, 13)], True)]
    assert [
        (row.text, row.wording) for row in drop_contaminated(docs, benchmark).collect()
    ] == [("clean", 0)]
