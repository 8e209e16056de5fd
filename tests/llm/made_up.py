"""Synthetic test texts, including edge cases."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE École İstanbul straße\xa0x \U0001f600 a\x00b \x1c\x1f\u2028 \ufeffmark",
    "... !!! ???",
    "x" * 200_000,
    "ab " * 40_000,
]

# Names of the operators' intermediate columns, which may collide with input columns.
CONFLICTING_COLUMNS = "spans row fingerprint bucket node score rank keep n_words word size lane slot _salt".split()


def generate_text(seed, length, vocabulary=3000):
    """Generate a text of ``length`` words sampled from a Zipf distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}x" for _ in range(length))


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
