"""Test the positional index against brute-force matching of every licence template at every position."""

import math
import random
import re

import pytest

from pixelspark.llm.licence_notices import TEMPLATES
from pixelspark.llm.licences import LicenceScanConfig, scan_licences
from pixelspark.llm.queries import licence_report
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(words, idf):
    def matches_at(phrase, pos):
        return pos >= 0 and words[pos : pos + len(phrase)] == phrase

    def matches_near(phrase, pos):
        return any(matches_at(phrase, pos + shift) for shift in range(-4, 5))

    for template_id, (label, template) in enumerate(TEMPLATES):
        template_words = words_of(template)
        keys = [
            (words_of(key[0]), len(words_of(template[: key.start()])))
            for key in re.finditer("{.*?}", template)
        ]
        for start in range(len(words)):
            origin = start - keys[0][1]
            if matches_at(keys[0][0], start) and all(
                matches_near(phrase, origin + pos) for phrase, pos in keys
            ):
                matched_idf = sum(
                    idf[word]
                    for pos, word in enumerate(template_words)
                    if matches_near([word], origin + pos)
                )
                if (score := matched_idf / sum(map(idf.get, template_words))) >= 0.75:
                    yield start, template_id, label, pytest.approx(score)


@pytest.mark.parametrize("indexed_share", [0.3, 1.0])
def test_index_matches_brute_force_on_corrupted_notices(corpus, indexed_share):
    rng = random.Random(4)

    def corrupt_notice(template):
        """Randomly drop, replace or duplicate some words of a licence notice."""
        word_variants = (
            [word, "", "other", f"{word} {word}"] for word in template.split()
        )
        return " ".join(
            rng.choices(variants, [24, 1, 1, 2])[0] for variants in word_variants
        )

    texts = [
        "\n * ".join(
            corrupt_notice(template) for _, template in rng.sample(TEMPLATES, 3)
        )
        for _ in range(120)
    ]
    documents = list(map(words_of, texts))
    vocabulary = {word for _, template in TEMPLATES for word in words_of(template)}
    idf = {
        word: 1 + math.log(121 / (1 + sum(word in words for words in documents)))
        for word in vocabulary
    }
    actual = collect_by_id(
        scan_licences(corpus(texts), LicenceScanConfig(indexed_share=indexed_share))
    )
    for doc_id, words in enumerate(documents):
        matches = [
            (match.start, match.template, match.label, match.score)
            for match in actual[doc_id].matches
        ]
        assert matches == sorted(brute_force_matches(words, idf))
    assert sum(match.score < 1 for row in actual.values() for match in row.matches) > 20


def test_report_lists_licence_families_and_versions(spark, corpus, folder):
    texts = [
        "x MIT-License. Licensed under the Apache License, Version 2.0; mit\nlicense",
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under CC BY-NC 4.0.",
        "license mit licenses, general license public mit",
        "license",
        "mit license " * 30_000,
        None,
    ]
    assert sorted(
        licence_report(
            spark, folder(documents=corpus(texts).orderBy("doc_id").coalesce(1))
        ).collect()
    ) == [
        (0, 13, 3, 1, 11, "apache,mit", "apache,apache-2.0,mit", 1.0),
        (1, 12, 1, 7, 7, "gpl", "gpl,gpl-3.0", 1.0),
        (2, 7, 0, None, None, "", "cc-by-nc-4.0", 1.0),
        (3, 7, 0, None, None, "", "", 0.0),
        (4, 1, 0, None, None, "", "", 0.0),
        (5, 60_000, 30_000, 0, 59_998, "mit", "mit", 1.0),
        (6, 0, 0, None, None, "", "", 0.0),
    ]


def test_edge_case_rows_have_no_matches(corpus):
    docs = corpus([*EDGE_CASE_TEXTS, (3, "one"), (None, "MIT License")])
    expected = [
        (doc_id, len(words_of(text)), [])
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (3, "one")]
    ]
    assert sorted(scan_licences(docs).collect()) == sorted(expected)
    assert scan_licences(docs.limit(0)).collect() == []


def test_rejects_template_without_key_phrase(corpus):
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licences(corpus(["text"]), LicenceScanConfig([("own", "no braces")]))
