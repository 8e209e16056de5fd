"""Column expressions that find, merge and replace text spans, inside the JVM and without a shuffle.

A span is a struct whose first fields are ``start`` and ``end``: zero-based code point offsets, with an exclusive end.
Runtime is roughly linear in the text length, regardless of the number of spans.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)


@dataclass(frozen=True)
class Detector:
    """Finds one kind of span: the leftmost non-overlapping matches of a Java regex that satisfy ``accepts``.

    Texts that do not contain the literal substring ``needs`` are skipped.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None
    needs: str = ""

    def find(self, text: Column) -> Column:
        """Return the matches as ``array<struct<start, end, value, kind>>``, ordered by position."""
        matches = find_all(text, self.pattern)
        if self.accepts:
            matches = F.filter(matches, lambda span: self.accepts(span["value"]))
        return when(text.contains(self.needs), with_kind(matches, self.kind)).otherwise(
            array()
        )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it at each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride avoids copying the array once per element."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(elements: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(elements), lit(1))).cast("int"))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2.0, exponent).cast("int")),
            elements,
            scan_step,
        )

    return let(values, scan)


def find_all(text: Column, pattern: str) -> Column:
    """Return all matches as ``array<struct<start, end, value>>``. The pattern must not match the empty string."""

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)), add
        )
        return when(size(values) > 0, zip_with(values, ends, build_span)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def with_kind(spans: Column, kind: str) -> Column:
    return transform(spans, lambda span: span.withField("kind", lit(kind)))


def merge_overlapping_spans(spans: Column) -> Column:
    """Sort the spans and replace each overlapping group with its first span, extended to the group's end."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        def starts_group(i: Column) -> Column:
            return coalesce(
                get(sorted_spans, i)["start"] >= get(max_ends, i - 1), lit(True)
            )

        first_spans = F.filter(sorted_spans, lambda _, i: starts_group(i))
        ends = F.filter(max_ends, lambda _, i: starts_group(i + 1))
        return zip_with(first_spans, ends, lambda span, end: span.withField("end", end))

    def merge_sorted(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        )

    return let(sort_array(spans), merge_sorted)


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(substring)``, where ``substring(start, end)`` slices the text without scanning from the start."""

    def make_slicer(utf32: Column) -> Callable[[Column, Column], Column]:
        # The decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
        bom = lit(codecs.BOM_UTF32_BE)
        return lambda start, end: decode(
            concat(bom, utf32.substr(4 * start + 1, 4 * (end - start))), "UTF-32"
        )

    return let(encode(text, "UTF-32"), lambda utf32: body(make_slicer(utf32)))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Merge the spans with `merge_overlapping_spans`, then replace each one in the text with ``replacement(span)``."""

    def build_text(
        merged: Column, substring: Callable[[Column, Column], Column]
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            return concat(
                substring(coalesce(get(merged, i - 1)["end"], lit(0)), span["start"]),
                replacement(span),
            )

        suffix = substring(element_at(merged, -1)["end"], length(text))
        return concat(array_join(transform(merged, build_segment), ""), suffix)

    def apply_replacements(merged: Column) -> Column:
        return when(
            size(merged) > 0,
            with_slicer(text, lambda substring: build_text(merged, substring)),
        ).otherwise(text)

    return let(merge_overlapping_spans(spans), apply_replacements)


def drop_span_values(spans: Column) -> Column:
    """Drop the ``value`` field from each span so that reports do not leak the matched text."""
    return transform(spans, lambda span: span.dropFields("value"))
