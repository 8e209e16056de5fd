"""Test the tokenisation and span helpers against Python regular expressions."""

import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, repeat

from pixelspark.llm.spans import find_all, merge_overlapping_spans, replace_spans
from pixelspark.llm.words import (
    WHITESPACE_BYTE_CLASSES,
    ALPHANUMERIC_BYTE_CLASSES,
    Words,
)

PATTERNS = {
    WHITESPACE_BYTE_CLASSES: rb"[^\x20\x09-\x0D]+",
    ALPHANUMERIC_BYTE_CLASSES: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aA\x00 \n.é\U0001f600", max_size=40) | st.text(max_size=9)),
    st.sampled_from(list(PATTERNS)),
)
def test_words_match_regex_and_map_one_to_one_to_hashes(texts, byte_classes):
    expected = [
        re.findall(PATTERNS[byte_classes], text.encode().lower()) for text in texts
    ]
    flattened = sum(expected, [])
    words = Words(pa.array(texts, pa.binary()), byte_classes)
    assert list(words.counts) == list(map(len, expected))
    assert words.to_arrow().to_pylist() == words.between(0, len(flattened)) == flattened
    assert words.spaced()[0] == b"".join(word + b" " for word in flattened)
    assert (
        len(set(zip(flattened, words.hashes(), words.endings(64))))
        == len(set(flattened))
        == len(set(words.hashes()))
    )


def test_match_offsets_are_in_code_points(spark):
    texts = ["", "12", "\U0001f600 1 é22\n333", "none", "7," * 5000]
    actual = (
        spark.createDataFrame(zip(texts), "text string")
        .select(find_all(col("text"), "[0-9]+"))
        .collect()
    )
    for text, (spans,) in zip(texts, actual):
        assert list(map(tuple, spans)) == [
            (*match.span(), match[0]) for match in re.finditer("[0-9]+", text)
        ]


def test_overlapping_spans_are_replaced_once(spark):
    rng = random.Random(0)
    text = "﻿ab\U0001f600d﻿fghijklmnopqrstuvwxyz"
    cases = [
        [(pos, pos + rng.randint(1, 6)) for pos in rng.choices(range(20), k=size)]
        for size in [0, *range(9)] * 5
    ]
    df = spark.createDataFrame(zip(cases), "spans array<struct<start int, end int>>")
    masked_col = replace_spans(
        lit(text),
        col("spans"),
        lambda span: repeat(lit("*"), span["end"] - span["start"]),
    )
    for spans, (masked, merged) in zip(
        cases, df.select(masked_col, merge_overlapping_spans(col("spans"))).collect()
    ):
        covered = sorted({pos for start, end in spans for pos in range(start, end)})
        assert masked == "".join(
            "*" if pos in covered else char for pos, char in enumerate(text)
        )
        assert [pos for start, end in merged for pos in range(start, end)] == covered
