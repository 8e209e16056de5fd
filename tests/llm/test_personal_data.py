"""Test PII detectors against reference regexes, and disclosure risk on corpora with known term counts.

All names, addresses and numbers are synthetic test data.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from pixelspark.llm import joins, personal_data
from pixelspark.llm.personal_data import SanitisationConfig, sanitise
from pixelspark.llm.queries import personal_data_report
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def test_detectors_match_reference_regexes(spark, corpus, folder):
    fragments = [*"@.. -+_(\n1é\U0001f600", "a@b.c", "0255.", "256.", "1.2.3.4"]
    fragments += ["4111 1111-1111 1111", "+1 (555) 010-9999"]
    rng = random.Random(1)
    texts = ["a@b.c_d@e.f", "999.1.1.1.1", "9" * 400 + ".1.1.1", *EDGE_CASE_TEXTS[:-2]]
    texts += ["".join(rng.choices(fragments, k=14)) for _ in range(400)]
    actual = collect_by_id(personal_data_report(spark, folder(documents=corpus(texts))))
    for doc_id, text in enumerate(texts):
        spans = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in RULES.items()
        ]
        expected_spans = ",".join(sum(spans, []))
        assert actual[doc_id][1:6] == (
            *map(len, spans),
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        ), text
        assert actual[doc_id].spans.startswith(expected_spans)


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_identifying_terms_are_removed_or_generalised(
    corpus, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "HOT_ROWS", 4)
    monkeypatch.setattr(personal_data, "BROADCAST_BYTES", broadcast_rows)
    pii_texts = [
        f"note{n}: the Quillfeather of Larkmoor is q@example.org.{' so' * 60} QUILLFEATHER"
        for n in range(4)
    ]
    duplicates = ["the Oddname has o@example.org"] * 5
    unrelated = [
        "a walk in Larkmoor",
        *(f"so the end of day{n} is near" for n in range(90)),
    ]
    assert 0.8 < math.log((4 / 100) / (4 / 100 * 5 / 100)) / math.log(100 / 4) < 0.99

    actual = collect_by_id(sanitise(corpus(pii_texts + duplicates + unrelated)))
    assert actual[0].text == f"note0: the  of [EMAIL_RELATED] is [EMAIL].{' so' * 60} "
    detections = [
        (span.kind, pii_texts[0][span.start : span.end]) for span in actual[0].spans
    ]
    assert detections[:3] == [
        ("email", "q@example.org"),
        ("identifying", "Quillfeather"),
        ("email_related", "Larkmoor"),
    ]
    assert actual[4].text == "the Oddname has [EMAIL]"
    assert [
        (actual[doc_id].spans, actual[doc_id].text) for doc_id in range(9, 100)
    ] == [([], text) for text in unrelated]


def test_corpus_wide_sanitisation_matches_reference_pmi(corpus):
    rng, rows = random.Random(4), []
    for _ in range(400):
        person = rng.randrange(30)
        words = [f"word{rng.randrange(10**6)}" for _ in range(7)]
        words[1::2] = f"name{person}", f"town{person // 2}", f"common{rng.randrange(5)}"
        rows.append(
            (words, f"p{person}@example.org" if rng.random() < person / 24 else "")
        )
    term_counts = Counter(word for words, _ in rows for word in set(words))
    entity_counts = Counter(row[1] for row in rows)
    contexts = defaultdict(list)
    max_risk = defaultdict(float)
    for words, entity in rows:
        for word in set(words) if entity else ():
            contexts[word, entity].append(tuple(dict.fromkeys(words)))
    for (word, entity), pair_contexts in contexts.items():
        if len(set(pair_contexts)) >= 3:
            pmi = math.log(
                len(pair_contexts)
                * len(rows)
                / (term_counts[word] * entity_counts[entity])
            )
            max_risk[word] = max(
                max_risk[word], pmi / math.log(len(rows) / entity_counts[entity])
            )
    replacements = {
        word: "" if risk >= 0.99 else "[EMAIL_RELATED]"
        for word, risk in max_risk.items()
        if risk >= 0.8
    }
    assert len(set(replacements.values())) == 2 and any(
        replacements.keys() & words for words, entity in rows if not entity
    )

    actual = collect_by_id(
        sanitise(corpus([" ".join([*words, entity]) for words, entity in rows]))
    )
    expected = [
        [*(replacements.get(word, word) for word in words), entity and "[EMAIL]"]
        for words, entity in rows
    ]
    assert [actual[doc_id].text for doc_id in range(400)] == [
        " ".join(words) for words in expected
    ]


def test_links_surname_in_header_to_email_in_signature(corpus):
    letters = [
        f"Quillfeather on topic{n}:{' so' * 200} q@example.org" for n in range(3)
    ]
    actual = collect_by_id(
        sanitise(corpus(letters + [f"so on day{n}" for n in range(40)]))
    )
    assert [actual[n].text for n in range(3)] == [
        f" on topic{n}:{' so' * 200} [EMAIL]" for n in range(3)
    ]


def test_removes_all_names_from_long_staff_list(corpus):
    staff = " ".join(f"Name{n} p{n}@example.org" for n in range(20_000))
    editions = [f"edition{n} of {staff}" for n in range(3)]
    actual = collect_by_id(
        sanitise(corpus(editions + [f"news of day{n}" for n in range(100)])).drop(
            "spans"
        )
    )
    assert [actual[n].text for n in range(3)] == [
        f"edition{n} of{'  [EMAIL]' * 20_000}" for n in range(3)
    ]
    assert actual[3].text == "news of day0"


def test_entity_kind_tie_breaking_and_near_duplicate_discounting(corpus, monkeypatch):
    monkeypatch.setattr(personal_data, "ENTITIES_PER_SALT", 1)
    filler = " ".join(f"word{n}" for n in range(200))
    near_duplicates = [
        f"Larkmoor q@example.org 10.0.0.1 {filler} edit{n}" for n in range(4)
    ]
    docs = corpus([*near_duplicates, "a walk in Larkmoor", *[filler] * 95])
    discounted, undiscounted = (
        collect_by_id(sanitise(docs, SanitisationConfig(discount_near_copies=flag)))
        for flag in (True, False)
    )
    assert (
        discounted[0].text
        == undiscounted[0].text
        == f"[IP_RELATED] [EMAIL] [IP] {filler} edit0"
    )
    assert (discounted[4].text, undiscounted[4].text) == (
        "a walk in Larkmoor",
        "a walk in [IP_RELATED]",
    )


def test_handles_long_texts_many_matches_and_edge_case_rows(corpus):
    long_texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 100_000,
        "x@y" + ".z" * 100_000,
        "10.0.0.1, " * 5000,
    ]
    docs = corpus(
        [
            *long_texts,
            (9, "at 10.0.0.2"),
            (9, "at 10.0.0.2"),
            (None, "10.0.0.3"),
            (10, None),
        ]
    )
    expected = [
        *enumerate([*long_texts[:3], "[EMAIL]", "[IP], " * 5000]),
        (9, "at [IP]"),
        (9, "at [IP]"),
        (10, ""),
    ]
    assert sorted(sanitise(docs).select("doc_id", "text").collect()) == expected
    assert sanitise(docs.limit(0)).collect() == []
