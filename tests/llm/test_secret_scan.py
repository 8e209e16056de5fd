"""Test secret detectors against reference regexes, randomness score distributions, and false discovery rate control.

All passwords and keys are synthetic test data.
"""

import base64
import hashlib
import math
import random
import re
import string
import uuid

import numpy as np
import pytest
from pyspark.sql.functions import col

from pixelspark.llm.queries import secret_report
from pixelspark.llm.secret_scan import battery, p_value, redact_secrets, scan_secrets
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id

BASE_62 = string.digits + string.ascii_letters
RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
NAME_PARTS = "get set user account balance request handler factory item list default value stream buffer v2".split()


def keys(count, alphabet, length):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def generate_identifiers(count):
    rng = random.Random(5)
    for _ in range(count):
        parts = rng.sample(NAME_PARTS, rng.randint(5, 9))
        yield from (
            "".join(map(str.title, parts)),
            "_".join(parts),
            "/".join(parts),
            "".join(parts),
        )
        yield str(uuid.UUID(int=rng.getrandbits(128)))


def apply_to_tokens(spark, column_fn, tokens):
    df = spark.createDataFrame(zip(tokens), "token string")
    return [row[0] for row in df.select(column_fn(col("token"))).collect()]


def test_detectors_match_reference_regexes(spark, corpus, folder):
    fragments = [
        *"= :\"'\né\U0001f600",
        "ToKen",
        "api_key",
        "ſecret",
        "passwd=",
        "AKIA",
        "1234567",
        "0a" * 13,
        "0" * 29,
    ]
    rng = random.Random(2)
    texts = [
        "token=secret: abcdefghij",
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=16)) for _ in range(500)),
    ]
    actual = collect_by_id(secret_report(spark, folder(documents=corpus(texts))))
    for doc_id, text in enumerate(texts):
        spans = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text or "")
                if len(match[group]) >= min_length
            ]
            for kind, (pattern, group, min_length) in RULES.items()
        ]
        expected_spans = [
            "{}:{}:{}".format(*span)
            for span in sorted(sum(spans, []), key=lambda span: span[1])
        ]
        assert actual[doc_id][1:5] == (
            *map(len, spans),
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ), text
        assert (
            re.findall("(?:assign|access|hex)[:0-9]+", actual[doc_id].spans)
            == expected_spans
        )


def test_randomness_scores_match_manual_calculation(spark):
    (scores,) = apply_to_tokens(spark, battery, ["0f" * 8])
    p_same_pair = (10**2 + 6**2) / 16**2
    p_same_triple = (10**3 + 6**3) / 16**3
    runs_z = (
        15
        * p_same_pair
        / math.sqrt(
            15 * p_same_pair * (1 - p_same_pair) + 28 * (p_same_triple - p_same_pair**2)
        )
    )
    assert scores == pytest.approx(
        (
            (2 * 49 + 14 - 15) / math.sqrt(30 * 15 / 16),
            runs_z,
            -math.sqrt(15) * 56.25 / 21.25,
        )
    )


@pytest.mark.parametrize("alphabet", ["0123456789abcdef", BASE_62])
def test_random_key_scores_have_zero_mean_and_unit_variance(spark, alphabet):
    scores = np.array(apply_to_tokens(spark, battery, keys(1500, alphabet, 40)))
    assert scores.mean(axis=0) == pytest.approx(0, abs=0.1) and scores.std(
        axis=0
    ) == pytest.approx(1, abs=0.1)


def test_p_values_match_noncentral_chi_distribution(spark):
    tokens = keys(30, BASE_62, 20) + ["getUserAccountValue2"]
    null_distribution = np.linalg.norm(
        np.random.default_rng(0).normal(size=(1_000_000, 3)) + [0.9 * 20**0.5, 0, 0],
        axis=1,
    )
    expected = [
        (null_distribution <= np.linalg.norm(scores)).mean()
        for scores in apply_to_tokens(spark, battery, tokens)
    ]
    assert apply_to_tokens(spark, p_value, tokens) == pytest.approx(
        expected, rel=0.1, abs=5e-5
    )


def test_detects_keys_among_identifiers_using_benjamini_hochberg(spark, corpus):
    fake_keys = (
        keys(60, BASE_62, 24)
        + keys(60, BASE_62 + "+/", 44)
        + keys(30, "0123456789ABCDEF", 70)
    )
    tokens = sorted(
        {
            *fake_keys,
            *generate_identifiers(150),
            base64.b64encode(b"plain words, encoded. " * 30).decode(),
        }
    )
    actual = collect_by_id(
        scan_secrets(
            corpus([f"see {token} here" for token in tokens + tokens[:1] * 500])
        )
    )
    reported = {token for doc_id, token in enumerate(tokens) if actual[doc_id].spans}
    assert len(reported & set(fake_keys)) > 0.9 * len(fake_keys) and len(
        reported - set(fake_keys)
    ) <= 0.05 * len(reported)

    rounded_p_values = {
        token: 10 ** (math.ceil(20 * math.log10(max(p, 1e-15))) / 20)
        for token, p in zip(tokens, apply_to_tokens(spark, p_value, tokens))
        if p is not None and len(token) >= 20
    }
    expected = set()
    for length_bucket in range(12):
        candidates = [
            (p, token)
            for token, p in rounded_p_values.items()
            if len(token).bit_length() == length_bucket
        ]
        passing_ranks = [
            rank
            for rank, (p, _) in enumerate(sorted(candidates), 1)
            if p <= 0.05 * rank / len(candidates)
        ]
        expected |= {
            token for _, token in sorted(candidates)[: max(passing_ranks, default=0)]
        }
    assert reported == expected


def test_redaction_preserves_rows_and_columns(corpus):
    secret_row = (
        20,
        f'é token = "{keys(1, "0123456789abcdef", 40)[0]}" and {keys(1, BASE_62, 50_000)[0]}!',
    )
    docs = corpus([*EDGE_CASE_TEXTS, secret_row, secret_row, (None, "no id")])
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected = [*enumerate(EDGE_CASE_TEXTS), *[(20, 'é [SECRET]" and [SECRET]!')] * 2]
    assert sorted(redacted_df.select("doc_id", "text").collect()) == expected
    assert (
        redact_secrets(docs.limit(0)).collect()
        == scan_secrets(docs.limit(0)).collect()
        == []
    )
