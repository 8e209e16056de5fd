"""Finding secrets by their form, and unlabelled keys by a battery of randomness tests.

Each long token is read in the smallest encoding that can spell it. Three tests compare it with uniform draws from
that alphabet: chi-squared on symbol counts, runs of character classes, and serial correlation. Their standard
scores stay near 0 for a random key, but grow with the square root of the length for anything that people write.
So the p-value of a token is the chance that written text of its length would look as random. Benjamini-Hochberg
over the corpus's distinct tokens, within bands of length, picks those to report. Only built-in functions are used.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    desc,
    exp,
    explode,
    floor,
    greatest,
    length,
    lit,
    log10,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from pixelspark.llm.corpus import drop_null_doc_ids, texts
from pixelspark.llm.spans import (
    Detector,
    find_all,
    let,
    with_kind,
    replace_spans,
    drop_span_values,
)

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
DETECTORS = (
    Detector(
        "assign",
        ASSIGNMENT_PATTERN,
        lambda match: length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= 8,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}", needs="AKIA"),
    Detector("hex", "[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"

# The character classes of each encoding, smallest alphabet first: hex, base 32 and base 36 in either case, base 62,
# and base 64 in its standard and URL forms.
ENCODINGS = (
    (digits, "abcdef"),
    (digits, "ABCDEF"),
    ("234567", ascii_lowercase),
    ("234567", ascii_uppercase),
    (digits, ascii_lowercase),
    (digits, ascii_uppercase),
    (digits, ascii_uppercase, ascii_lowercase),
    ("+/", digits, ascii_uppercase, ascii_lowercase),
    ("-_", digits, ascii_uppercase, ascii_lowercase),
)
CHAR_CLASS_RUN_PATTERN = "[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+"
NUMBER_OR_WORD_PATTERN = "^(?:[0-9_-]+|[A-Z_-]+|[A-Z]?[a-z_-]+)$"

LEVELS_PER_DECADE = 20
MAX_LEVEL = 15 * LEVELS_PER_DECADE
LENGTH_BANDS = 32


@dataclass(frozen=True)
class RandomnessTest:
    """Tokens of ``min_length`` characters or more are tested, unless they are plain numbers or words.

    Written text of length n is taken to lie ``written_deviation * sqrt(n)`` standard scores or more from random.
    On that premise, the expected share of written tokens among those reported is at most ``false_discovery_rate``.
    A token beyond ``max_deviation`` has failed the battery, however long it is.
    """

    min_length: int = 20
    written_deviation: float = 0.9
    max_deviation: float = 6.0
    false_discovery_rate: float = 0.05

    @property
    def token(self) -> str:
        return f"[A-Za-z0-9+/_-]{{{self.min_length},}}"


def scan_secrets(docs: DataFrame, test: RandomnessTest = RandomnessTest()) -> DataFrame:
    """``(doc_id, spans, text)`` per row: the redacted text, and spans ``(start, end, kind)`` in the original one.

    Spans are ordered by start, then by kind as in `DETECTORS`, with the battery's kind 'random' last; they may
    overlap. Repeated rows get equal results and, like any repeats of a token, do not shift the thresholds.
    Texts are searched whole, and a null one comes back empty. Rows without an id and other columns are ignored, and
    no rows give no rows.
    """
    found = texts(docs).select(
        "doc_id",
        _find_secret_spans(col("text"), compute_thresholds(docs, test), test).alias(
            "spans"
        ),
        "text",
    )
    return found.withColumn("text", _redact_spans(col("text"), col("spans")))


def redact_secrets(
    docs: DataFrame, test: RandomnessTest = RandomnessTest()
) -> DataFrame:
    """The rows with all their columns, and with ``[SECRET]`` for each secret in ``text``. A null text stays null."""
    text = col("text").cast("string")
    return drop_null_doc_ids(docs).withColumn(
        "text",
        _redact_spans(
            text, _find_secret_spans(text, compute_thresholds(docs, test), test)
        ),
    )


def compute_thresholds(
    docs: DataFrame, test: RandomnessTest = RandomnessTest()
) -> dict[int, int]:
    """For each band of lengths with discoveries, the least level of significance that is reported.

    P-values are rounded up to fixed levels. That keeps the procedure valid, and a histogram replaces a global sort.
    """
    tokens = texts(docs).select(
        explode(regexp_extract_all("text", lit(test.token), 0)).alias("token")
    )
    token = col("token")
    levels = tokens.distinct().select(
        _length_band(token).alias("band"),
        _significance_level(token, test).alias("level"),
    )
    histogram = levels.groupBy("band", "level").agg(count("level").alias("n"))
    band = Window.partitionBy("band")
    share_as_significant = try_divide(
        F.sum("n").over(band.orderBy(desc("level"))), F.sum("n").over(band)
    )
    passes = (
        F.pow(10.0, -col("level") / LEVELS_PER_DECADE)
        <= test.false_discovery_rate * share_as_significant
    )
    least = (
        histogram.withColumn("passes", passes)
        .filter("passes")
        .groupBy("band")
        .agg(F.min("level"))
    )
    return dict(least.collect())


def battery(token: Column) -> Column:
    """The standard scores ``(uniformity, runs, serial)`` of a token, or null if it is in no encoding."""

    def scores(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        tests = {
            "uniformity": _uniformity_z_score(token, alphabet),
            "runs": _runs_z_score(
                token, encoding["two_alike"], encoding["three_alike"]
            ),
            "serial": _serial_correlation_z_score(token, alphabet),
        }
        return when(
            encoding.isNotNull(),
            struct(*(score.alias(name) for name, score in tests.items())),
        )

    return let(_detect_encoding(token), scores)


def p_value(token: Column, test: RandomnessTest = RandomnessTest()) -> Column:
    """The chance that written text of this length deviates no more: a noncentral chi law with three degrees."""
    written = test.written_deviation * sqrt(length(token))

    def chance(deviation: Column) -> Column:
        near = deviation - written
        far = -deviation - written
        within = (
            _normal_cdf(near)
            - _normal_cdf(far)
            - (_normal_pdf(near) - _normal_pdf(far)) / written
        )
        return when(deviation > test.max_deviation, 1.0).otherwise(within)

    return let(
        let(
            battery(token),
            lambda z: sqrt(z["uniformity"] ** 2 + z["runs"] ** 2 + z["serial"] ** 2),
        ),
        chance,
    )


def _detect_encoding(token: Column) -> Column:
    """The alphabet, and the chances that two and that three of its symbols drawn at random share a class."""
    chosen = when(token.rlike(NUMBER_OR_WORD_PATTERN), None)
    for classes in ENCODINGS:
        alphabet = "".join(classes)
        two, three = (
            sum((len(members) / len(alphabet)) ** draws for members in classes)
            for draws in (2, 3)
        )
        facts = (
            lit(alphabet).alias("alphabet"),
            lit(two).alias("two_alike"),
            lit(three).alias("three_alike"),
        )
        chosen = chosen.when(
            token.rlike(f"^[{re.escape(alphabet)}]++$"), struct(*facts)
        )
    return chosen


def _uniformity_z_score(token: Column, alphabet: Column) -> Column:
    n, k = length(token), length(alphabet)
    squares = aggregate(
        split(alphabet, ""),
        lit(0.0),
        lambda total, symbol: total + (n - length(replace(token, symbol))) ** 2,
    )
    chi_squared = k * squares / n - n
    return (chi_squared - (k - 1)) / sqrt(2 * (k - 1) * (1 - 1 / n))


def _runs_z_score(token: Column, two_alike: Column, three_alike: Column) -> Column:
    steps = length(token) - 1
    changes = regexp_count(token, lit(CHAR_CLASS_RUN_PATTERN)) - 1
    variance = steps * two_alike * (1 - two_alike) + 2 * (steps - 1) * (
        three_alike - two_alike**2
    )
    return (changes - steps * (1 - two_alike)) / sqrt(variance)


def _serial_correlation_z_score(token: Column, alphabet: Column) -> Column:
    steps, k = length(token) - 1, length(alphabet)
    centred = transform(
        split(token, ""), lambda symbol: position(symbol, alphabet) - (k + 1) / 2
    )
    products = let(
        centred,
        lambda xs: zip_with(
            F.slice(xs, 1, steps), F.slice(xs, 2, steps), lambda a, b: a * b
        ),
    )
    return (
        aggregate(products, lit(0.0), lambda a, b: a + b)
        / ((k * k - 1) / 12)
        / sqrt(steps)
    )


def _normal_pdf(x: Column) -> Column:
    return exp(-x * x / 2) / math.sqrt(2 * math.pi)


def _normal_cdf(x: Column) -> Column:
    """The approximation of Börjesson and Sundberg, whose error stays below 0.3 % of the tail however far out."""
    tail = _normal_pdf(x) / (0.661 * F.abs(x) + 0.339 * sqrt(x * x + 5.51))
    return when(x < 0, tail).otherwise(1 - tail)


def _significance_level(token: Column, test: RandomnessTest) -> Column:
    def level(p: Column) -> Column:
        decades = -log10(greatest(p, lit(1e-300)))
        return when(
            p.isNotNull(), F.least(floor(LEVELS_PER_DECADE * decades), lit(MAX_LEVEL))
        )

    return let(p_value(token, test), level)


def _length_band(token: Column) -> Column:
    """Lengths with equally many binary digits form a band."""
    return length(F.bin(length(token)))


def _find_secret_spans(
    text: Column, least_levels: dict[int, int], test: RandomnessTest
) -> Column:
    needed = lit(
        [least_levels.get(band, MAX_LEVEL + 1) for band in range(LENGTH_BANDS)]
    )
    tokens = find_all(text, test.token)
    random = F.filter(
        tokens,
        lambda span: _significance_level(span["value"], test)
        >= needed[_length_band(span["value"])],
    )
    by_kind = drop_span_values(
        concat(
            *(detector.find(text) for detector in DETECTORS),
            with_kind(random, RANDOM_KIND),
        )
    )
    keyed = transform(
        by_kind, lambda span, at: struct(span["start"], at, span.alias("span"))
    )
    return sort_array(keyed)["span"]


def _redact_spans(text: Column, spans: Column) -> Column:
    return replace_spans(text, spans, lambda _: lit("[SECRET]"))
