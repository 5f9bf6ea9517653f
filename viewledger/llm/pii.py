"""Information-theoretic sanitisation: redact PII and the terms that could re-identify it after masking.

The protected entities are addresses and numbers matched by regex. The *disclosure* of an entity ``c`` by a term
``t`` is their pointwise mutual information as a fraction of the entity's information content,
``log(p(c, t) / (p(c) p(t))) / -log p(c)``. It is 1 if the term occurs only in documents containing the entity
(Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016).
"""

from __future__ import annotations

import functools
import operator
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    forall,
    inline,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from viewledger.llm.corpus import nest_input_columns, unnest_input_columns
from viewledger.llm.skew import HotKeys
from viewledger.llm.spans import let, find_matches, replace_spans
from viewledger.operators.rows import with_pushdown_barrier
from viewledger.sources.storage import materialize

# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic backtracking
# and stack overflows on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

# Every match contains one of these characters, and prefiltering on them is much cheaper than running the regex.
_REQUIRED_CHARS = {
    "email": "@",
    "ip": string.digits,
    "card": string.digits,
    "phone": "+",
}
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, replacement: string>>"


def sanitise(
    docs: DataFrame, threshold: float = 0.9, min_texts: int = 1, stem_length: int = 3
) -> DataFrame:
    """Sanitise each row's ``text`` and add ``spans`` (start, end, kind, replacement) that index the original text.

    Entities are masked as ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``. A term is risky if it co-occurs, at any
    distance, with the same entity in at least ``min_texts`` distinct texts and its disclosure, computed from
    corpus-wide counts, is at least ``threshold``. In every text containing an entity, a risky term is generalised to
    its first ``stem_length`` characters plus ``*`` if that stem cannot reach the threshold, and is redacted otherwise.

    Texts with no entities, including null and empty texts, are unchanged and have no spans. Long texts are scanned in
    full. Ids do not affect the result and may be null. Duplicate rows each count as a document and are all returned.
    Spans are sorted by start, then by kind in the order above. Other columns pass through; an existing ``spans``
    column is overwritten. Empty input produces empty output.
    """
    mentions_df = with_pushdown_barrier(
        nest_input_columns(docs), "mentions", find_mentions(col("row.text"))
    )
    pii_df = materialize(
        mentions_df.filter(size("mentions") > 0).withColumn(
            "digest", unhex(sha2("row.text", 256))
        )
    )
    texts_df = materialize(_deduplicate_texts(pii_df))
    vocab_df = materialize(_build_vocabulary(docs, stem_length))
    hot_terms = HotKeys(vocab_df, "term", "with_term", piece=1000)

    num_docs = docs.count()
    entities_df = materialize(_count_entities(texts_df, num_docs, threshold))
    pairs_df = _count_cooccurrences(
        entities_df,
        _find_rare_terms(texts_df, entities_df, vocab_df, hot_terms),
        min_texts,
    )
    replacements_df = _build_replacements(pairs_df, vocab_df, num_docs, threshold)
    term_spans_df = (
        hot_terms.join(
            texts_df.select("digest", inline("words")), replacements_df, "digest"
        )
        .groupBy("digest")
        .agg(
            collect_list(
                struct("start", "end", lit(TERM_KIND).alias("kind"), "replacement")
            ).alias("terms")
        )
    )
    spans_df = HotKeys(texts_df, "digest", "copies").join(
        pii_df, term_spans_df, "row.doc_id", "left"
    )
    spans_df = spans_df.select(
        "row", _combine_spans(col("mentions"), col("terms")).alias("spans")
    )
    sanitised_text = replace_spans(
        col("row.text"), col("spans"), lambda span, _: span["replacement"]
    )
    no_pii_df = unnest_input_columns(
        mentions_df.filter(size("mentions") == 0), spans=array().cast(_SPANS_SCHEMA)
    )
    return unnest_input_columns(
        spans_df, text=sanitised_text, spans=col("spans")
    ).union(no_pii_df)


def find_mentions(text: Column) -> Column:
    """Return entity spans with ``kind`` and ``value``, sorted by start and then kind. Different kinds may overlap."""

    def find_by_kind(order: int, kind: str) -> Column:
        matches = when(
            functools.reduce(operator.or_, map(text.contains, _REQUIRED_CHARS[kind])),
            find_matches(text, PATTERNS[kind]),
        )
        return transform(
            F.filter(
                matches.otherwise(array()),
                lambda match: _is_valid(kind, match["value"]),
            ),
            lambda match: struct(
                match["start"].alias("start"),
                lit(order).alias("order"),
                match["end"].alias("end"),
                lit(kind).alias("kind"),
                match["value"].alias("value"),
            ),
        )

    return sort_array(
        concat(*(find_by_kind(order, kind) for order, kind in enumerate(PATTERNS)))
    )


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)
    if kind == "card":
        return let(
            _extract_digits(value),
            lambda digits: when(length(digits).between(12, 19), _passes_luhn(digits)),
        )
    if kind == "phone":
        return length(_extract_digits(value)).between(9, 15)
    return lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    weighted_digits = transform(
        split(reverse(digits), ""),
        lambda digit, i: when(i % 2 == 0, digit).otherwise(
            translate(digit, "0123456789", "0246813579")
        ),
    )
    return (
        aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit.cast("int"))
        % 10
        == 0
    )


def _hash_entity(mention: Column) -> Column:
    """Hash the normalised entity so that all of its formatting variants share one key."""
    normalised = when(
        mention["kind"].isin("card", "phone"), _extract_digits(mention["value"])
    )
    return xxhash64(mention["kind"], normalised.otherwise(lower(mention["value"])))


def _deduplicate_texts(pii_df: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its number of ``copies``, ``entities`` and non-entity ``words``."""

    def to_word_span(match: Column) -> Column:
        term = xxhash64(lower(match["value"]))
        return struct(
            match["start"].alias("start"), match["end"].alias("end"), term.alias("term")
        )

    masked_text = replace_spans(
        col("text"), col("mentions"), lambda _, width: repeat(lit(" "), width)
    )
    entities = transform(
        "mentions",
        lambda m: struct(m["start"].alias("start"), _hash_entity(m).alias("entity")),
    )
    words = let(
        masked_text,
        lambda text: transform(find_matches(text, _TERM_PATTERN), to_word_span),
    )
    return (
        pii_df.groupBy("digest")
        .agg(
            count("*").alias("copies"),
            first("row.text").alias("text"),
            first("mentions").alias("mentions"),
        )
        .select("digest", "copies", entities.alias("entities"), words.alias("words"))
    )


def _build_vocabulary(docs: DataFrame, stem_length: int) -> DataFrame:
    """Return the hash, stem and document frequency of every term in the corpus."""
    words = array_distinct(regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0))
    return (
        docs.select(explode(words).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("with_term"))
        .select(
            xxhash64("word").alias("term"),
            substring("word", 1, stem_length).alias("stem"),
            "with_term",
        )
    )


def _count_entities(texts_df: DataFrame, num_docs: int, threshold: float) -> DataFrame:
    """Return each text's entities with their document frequency, ``with_entity``, and the bound ``max_with_term``.

    The bound is the highest document frequency a disclosing term can have: a pair reaches the threshold if
    ``with_term <= with_both * (num_docs / with_entity) ^ (1 - threshold)``, and ``with_both`` is at most
    ``with_entity``. Entities that occur in exactly the same texts have the same co-occurrence counts, so only one
    representative is kept. This avoids a cross join of all names and addresses in a contact list.
    """
    text_entities_df = texts_df.select(
        "digest", "copies", explode(array_distinct("entities.entity")).alias("entity")
    )
    counts_df = materialize(
        text_entities_df.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            bit_xor(xxhash64("digest")).alias("text_set"),
        )
        .groupBy("text_set", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("text_set")
    )
    max_doc_freq = ceil(
        col("with_entity") * F.pow(num_docs / col("with_entity"), 1.0 - threshold)
    )
    return (
        HotKeys(counts_df, "entity", "with_entity")
        .join(text_entities_df, counts_df, "digest")
        .withColumn("max_with_term", max_doc_freq)
    )


def _find_rare_terms(
    texts_df: DataFrame, entities_df: DataFrame, vocab_df: DataFrame, hot_terms: HotKeys
) -> DataFrame:
    """Return each text's distinct terms rare enough to disclose one of its entities, with their document frequency."""
    bounds_df = entities_df.groupBy("digest").agg(
        F.max("max_with_term").alias("max_with_term")
    )
    terms_df = (
        texts_df.select("digest", array_distinct("words.term").alias("terms"))
        .join(bounds_df, "digest")
        .select("digest", "max_with_term", explode("terms").alias("term"))
    )
    return (
        hot_terms.join(terms_df, vocab_df, "digest")
        .filter("with_term <= max_with_term")
        .drop("max_with_term")
    )


def _count_cooccurrences(
    entities_df: DataFrame, terms_df: DataFrame, min_texts: int
) -> DataFrame:
    """Count the documents (``with_both``) in which an entity co-occurs with a term rare enough to disclose it."""
    return (
        entities_df.join(terms_df, "digest")
        .filter("with_term <= max_with_term")
        .groupBy("entity", "with_entity", "term", "stem", "with_term")
        .agg(F.sum("copies").alias("with_both"), count("*").alias("texts"))
        .filter(col("texts") >= min_texts)
    )


def _build_replacements(
    pairs_df: DataFrame, vocab_df: DataFrame, num_docs: int, threshold: float
) -> DataFrame:
    """Return each risky term with its ``replacement``.

    A stem discloses no more than its own information content, which is at most that of its most frequent term.
    """

    def information_content(count_col: str) -> Column:
        return log2(lit(float(num_docs)) / col(count_col))

    pmi = (
        information_content("with_entity")
        + information_content("with_term")
        - information_content("with_both")
    )
    pmi_threshold = threshold * information_content("with_entity")
    disclosing_df = pairs_df.filter((pmi >= pmi_threshold) & (pmi_threshold > 0))
    risky_terms_df = disclosing_df.groupBy("term", "stem").agg(
        F.min(pmi_threshold).alias("allowed")
    )
    stems_df = materialize(
        vocab_df.groupBy("stem").agg(
            F.max("with_term").alias("with_stem"), count("*").alias("terms")
        )
    )
    generalised = when(
        information_content("with_stem") < col("allowed"), concat("stem", lit("*"))
    )
    joined_df = HotKeys(stems_df, "stem", "terms", piece=1000).join(
        risky_terms_df, stems_df, "term"
    )
    return joined_df.select(
        "term", generalised.otherwise(REDACTION_PLACEHOLDER).alias("replacement")
    )


def _combine_spans(mentions: Column, term_spans: Column) -> Column:
    def to_masked_span(mention: Column) -> Column:
        label = concat(lit("["), upper(mention["kind"]), lit("]"))
        return struct(
            *(mention[name].alias(name) for name in ("start", "end", "kind")),
            label.alias("replacement"),
        )

    spans = concat(transform(mentions, to_masked_span), coalesce(term_spans, array()))
    return array_sort(spans, lambda a, b: a["start"] - b["start"])
