"""Sanitise personal data (PII) and the terms that could disclose it (Sánchez and Batet, 2016).

Regular expressions detect protected entities: e-mail and IP addresses, card and phone numbers. Masking an entity is not
enough if a co-occurring surname or street name uniquely identifies it in the corpus. The disclosure score of a term and
an entity is their pointwise mutual information divided by the entity's information content, both estimated from
corpus-wide document frequencies. A score of 1 means the term fully discloses the entity. Only built-in Spark functions
are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_min,
    bit_xor,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    forall,
    format_string,
    get,
    inline,
    least,
    length,
    lit,
    log,
    log2,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from pixelspark.llm.corpus import texts
from pixelspark.llm.joins import KeyCounts
from pixelspark.llm.spans import (
    Detector,
    find_all,
    let,
    replace_spans,
    drop_span_values,
)
from pixelspark.operators.lookup import BROADCAST_BYTES
from pixelspark.session import checkpoint_df, estimate_shuffle_partitions

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
REMOVED_KIND = "identifying"
GENERALISED_SUFFIX = "_related"
ENTITIES_PER_SALT = 64


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_value(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_number(digits: Column) -> Column:
        checksum = aggregate(
            transform(split(reverse(digits), ""), luhn_value),
            lit(0),
            lambda a, b: a + b,
        )
        return length(digits).between(16, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), is_valid_number)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# Lookbehinds and possessive quantifiers do not affect matches. They avoid quadratic time and stack overflows on long runs.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
DETECTORS = (
    Detector("email", EMAIL_PATTERN, needs="@"),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, needs="+"),
)


@dataclass(frozen=True)
class SanitisationConfig:
    """Detectors and disclosure thresholds for PII sanitisation.

    A term and an entity co-occur if they appear anywhere in the same document. A pair must co-occur in at least
    ``min_contexts`` differently worded documents, so duplicates count once. Terms are generalised when their disclosure
    score reaches ``generalise_from`` and removed when it reaches ``remove_from``. Add a `Detector` to protect other
    entities, such as a list of names.

    Near-duplicates of a text correlate every rare word in it with the entity. With ``discount_near_copies``, documents
    without entities therefore have a term redacted only if its evidence comes from unrelated documents.
    """

    detectors: tuple[Detector, ...] = DETECTORS
    min_contexts: int = 3
    generalise_from: float = 0.8
    remove_from: float = 0.99
    discount_near_copies: bool = True


def sanitise(
    docs: DataFrame, settings: SanitisationConfig = SanitisationConfig()
) -> DataFrame:
    """Redact PII and revealing terms, returning ``(doc_id, spans, text)`` for each row.

    ``text`` is the sanitised text, and ``spans`` holds ``(start, end, kind)`` with offsets into the original text.
    Detected entities come first, ordered by kind and then position, and are replaced by a placeholder like ``[EMAIL]``.
    Revealing terms follow. Kind 'identifying' is removed; a kind such as 'email_related' is generalised to
    ``[EMAIL_RELATED]``. Ties in disclosure score go to the kind that sorts last.

    Duplicate rows count as separate documents and get identical results. Texts are scanned in full, and null text
    becomes an empty string. Rows with a null id and extra columns are ignored. Empty input produces empty output.
    """
    entity_spans = concat(
        *(detector.find(col("text")) for detector in settings.detectors)
    )
    masked_text = replace_spans(
        col("text"),
        col("spans"),
        lambda span: repeat(lit(" "), span["end"] - span["start"]),
    )
    docs = texts(docs)
    scanned = docs.withColumn("spans", entity_spans)
    pii_docs = scanned.filter(size("spans") > 0).select(
        "doc_id", "spans", masked_text.alias("rest")
    )
    pii_docs = checkpoint_df(pii_docs.withColumn("row", monotonically_increasing_id()))

    masked_corpus = (
        scanned.filter(size("spans") == 0).select("text").union(pii_docs.select("rest"))
    )
    revealing_terms = KeyCounts(
        _find_revealing_terms(pii_docs, masked_corpus, docs.count(), settings), "term"
    )
    kinds = _kinds_by_document(docs, pii_docs, revealing_terms)
    flagged = docs.join(kinds, "doc_id", "left").withColumn("spans", entity_spans)

    def with_kind(span: Column) -> Column:
        return span.withField(
            "kind",
            let(lower(span["value"]), lambda word: _lookup_kind(word, col("kinds"))),
        )

    def find_revealing_spans(text: Column) -> Column:
        return F.filter(
            transform(find_all(text, TERM_PATTERN), with_kind),
            lambda span: span["kind"].isNotNull(),
        )

    def get_replacement(span: Column) -> Column:
        return when(span["kind"] == REMOVED_KIND, "").otherwise(
            format_string("[%s]", upper(span["kind"]))
        )

    spans = when(col("kinds").isNull(), col("spans")).otherwise(
        concat("spans", let(masked_text, find_revealing_spans))
    )
    annotated = flagged.select("doc_id", drop_span_values(spans).alias("spans"), "text")
    return annotated.withColumn(
        "text", replace_spans(col("text"), col("spans"), get_replacement)
    )


def _lookup_kind(word: Column, kinds: Column) -> Column:
    """Binary search a sorted array of ``(word, kind)``. A Spark map would need a linear scan for every word."""

    def advance(index: Column, power: Column) -> Column:
        next_index = index + F.pow(2.0, power).cast("int")
        return when(get(kinds, next_index)["word"] <= word, next_index).otherwise(index)

    def get_matching_kind(index: Column) -> Column:
        return when(get(kinds, index)["word"] == word, get(kinds, index)["kind"])

    return aggregate(
        sequence(log2(size(kinds)).cast("int"), lit(0)),
        lit(0),
        advance,
        get_matching_kind,
    )


def _kinds_by_document(
    docs: DataFrame, pii_docs: DataFrame, revealing_terms: KeyCounts
) -> DataFrame:
    """Return ``(doc_id, kinds)`` for documents with revealing terms, where ``kinds`` holds sorted ``(word, kind)`` pairs.

    The result is broadcast if its measured size allows, to avoid shuffling document text in the join.
    """

    def match_terms(df: DataFrame, text: str) -> DataFrame:
        words = df.select("doc_id", explode(_extract_terms(col(text))).alias("word"))
        return revealing_terms.look_up(
            words.withColumn("term", xxhash64("word")), spread="doc_id"
        )

    by_document = (
        match_terms(pii_docs, "rest")
        .union(match_terms(docs, "text").filter("everywhere"))
        .groupBy("doc_id")
    )
    kinds = checkpoint_df(
        by_document.agg(sort_array(collect_set(struct("word", "kind"))).alias("kinds"))
    )
    (size_bytes,) = kinds.agg(
        F.sum(octet_length(col("kinds").cast("string")) + 32 * size("kinds") + 64)
    ).first()
    return broadcast(kinds) if (size_bytes or 0) <= BROADCAST_BYTES else kinds


def _find_revealing_terms(
    pii_docs: DataFrame,
    masked_corpus: DataFrame,
    n_docs: int,
    settings: SanitisationConfig,
) -> DataFrame:
    """Return ``(term, kind, n_rows, everywhere)`` for hashed terms whose maximum disclosure score reaches a threshold.

    Documents are unrelated if they share neither their minimum nor their maximum bigram hash. ``everywhere`` is true
    when most of a pair's documents, and at least ``min_contexts``, are unrelated. Pairs that cannot reach the threshold
    are pruned before counting, using the lower of the two document frequencies as an upper bound on co-occurrence.

    Entities, or terms, that occur in exactly the same documents have identical counts, so only one representative is
    joined. For example, the names and addresses in a staff list produce a single pair regardless of its length.
    """
    bigrams = transform("words", lambda word, i: xxhash64(word, get("words", i + 1)))
    sketches = {
        "context": xxhash64("words"),
        "low": array_min(bigrams),
        "high": array_max(bigrams),
    }
    tokenised = pii_docs.withColumn("words", _extract_terms(col("rest"))).withColumns(
        sketches
    )
    mentions = checkpoint_df(tokenised.select("row", "spans", *sketches)).select(
        "row", *sketches, inline(_extract_entities())
    )
    entity_counts = mentions.groupBy("entity", "kind").agg(
        count("*").alias("n_rows"),
        count_distinct("context").alias("contexts"),
        _row_set_hash().alias("rows"),
    )
    frequent_entities = entity_counts.filter(col("contexts") >= settings.min_contexts)
    representatives = frequent_entities.groupBy("kind", "n_rows", "rows").agg(
        F.min("entity").alias("entity")
    )
    entities = KeyCounts(representatives.select("entity", "n_rows"), "entity")
    mentions = entities.join(mentions, spread="row").withColumnRenamed(
        "n_rows", "with_entity"
    )

    def compute_disclosure(n_cooccurrences: Column) -> Column:
        information_content = log(n_docs / col("with_entity"))
        return try_divide(
            log(n_cooccurrences / col("n_rows")) + information_content,
            information_content,
        )

    salt_counts = mentions.groupBy("row").agg(
        ceil(count("*") / ENTITIES_PER_SALT).alias("salts")
    )
    doc_terms = pii_docs.join(salt_counts, "row").select(
        "row", "salts", _hashed_terms(col("rest"))
    )
    terms = _terms_by_group(doc_terms, masked_corpus, settings.min_contexts)
    representatives = KeyCounts(
        terms.groupBy("group", "n_rows").agg(F.min("term").alias("term")), "term"
    )
    doc_terms = representatives.look_up(doc_terms, spread="row")
    n_unrelated = least(count_distinct("low"), count_distinct("high")).alias(
        "unrelated"
    )
    is_independent = expr(
        f"unrelated >= {settings.min_contexts} AND 2 * unrelated > contexts"
    )
    scored_pairs = (
        _join_terms_to_entities(doc_terms, mentions.join(salt_counts, "row"))
        .filter(
            compute_disclosure(least("n_rows", "with_entity"))
            >= settings.generalise_from
        )
        .groupBy("entity", "kind", "with_entity", "group", "n_rows")
        .agg(
            count("*").alias("together"),
            count_distinct("context").alias("contexts"),
            n_unrelated,
        )
        .filter(col("contexts") >= settings.min_contexts)
        .withColumn(
            "everywhere", is_independent if settings.discount_near_copies else lit(True)
        )
        .withColumn("disclosure", compute_disclosure(col("together")))
    )
    max_scores = (
        scored_pairs.filter(col("disclosure") >= settings.generalise_from)
        .groupBy("group", "n_rows")
        .agg(
            F.max(struct("disclosure", "kind")).alias("worst"),
            bool_or("everywhere").alias("everywhere"),
        )
    )
    generalised_kind = concat("worst.kind", lit(GENERALISED_SUFFIX))
    kind = when(
        col("worst.disclosure") >= settings.remove_from, REMOVED_KIND
    ).otherwise(generalised_kind)
    return terms.join(max_scores, ["group", "n_rows"]).select(
        "term", kind.alias("kind"), "n_rows", "everywhere"
    )


def _terms_by_group(
    doc_terms: DataFrame, masked_corpus: DataFrame, min_count: int
) -> DataFrame:
    """Return ``(term, group, n_rows)`` for terms that occur at least ``min_count`` times in ``doc_terms``.

    Terms share a group if they co-occur with entities in exactly the same rows.
    """
    term_groups = doc_terms.groupBy("term").agg(
        count("*").alias("n_held"), _row_set_hash().alias("group")
    )
    doc_freqs = (
        masked_corpus.select(_hashed_terms(col("text")))
        .groupBy("term")
        .agg(count("*").alias("n_rows"))
    )
    frequent = term_groups.filter(col("n_held") >= min_count).join(
        doc_freqs.filter(col("n_rows") >= min_count), "term"
    )
    return checkpoint_df(frequent.select("term", "group", "n_rows"))


def _join_terms_to_entities(doc_terms: DataFrame, mentions: DataFrame) -> DataFrame:
    """Join terms to entities on ``row``, salting the join key to avoid skew from documents with many entities."""
    replicated_terms = doc_terms.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    ).drop("salts")
    salted_mentions = mentions.withColumn("salt", pmod("entity", "salts")).drop("salts")
    return replicated_terms.repartition(
        estimate_shuffle_partitions(doc_terms.sparkSession), "row", "salt"
    ).join(salted_mentions, ["row", "salt"])


def _row_set_hash() -> Column:
    return bit_xor(xxhash64("row"))


def _hashed_terms(text: Column) -> Column:
    return explode(transform(_extract_terms(text), lambda word: xxhash64(word))).alias(
        "term"
    )


def _extract_entities() -> Column:
    """Return the distinct hashed entities in the ``spans`` column, each with its kind."""

    def to_entity(span: Column) -> Column:
        is_number = span["kind"].isin("card", "phone")
        hashed = xxhash64(
            span["kind"],
            when(is_number, _extract_digits(span["value"])).otherwise(
                lower(span["value"])
            ),
        )
        return struct(hashed.alias("entity"), span["kind"].alias("kind"))

    def deduplicate_sorted(entities: Column) -> Column:
        return F.filter(
            entities, lambda entity, i: ~entity.eqNullSafe(get(entities, i - 1))
        )

    # Sort and drop adjacent duplicates, because ``array_distinct`` takes quadratic time on structs.
    return let(sort_array(transform("spans", to_entity)), deduplicate_sorted)


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))
