"""Test PII sanitisation against reference regexes and brute-force counts. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    create_text_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from viewledger.llm import pii, queries
from viewledger.llm.corpus import text_or_empty

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_mentions(text: str) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda m: m[1],
    )


def reference_spans(corpus: list[str], threshold: float = 0.9) -> list[list[tuple]]:
    """Compute the expected spans for each text from in-memory document frequencies and co-occurrence counts."""
    term_doc_freq = Counter(
        term for text in corpus for term in set(re.findall(r"[^\W_]+", text.lower()))
    )
    entity_doc_freq = Counter()
    cooccurrences = defaultdict(list)
    parsed = []
    for text in corpus:
        mentions, masked_text, entities = reference_mentions(text), text, []
        for kind, start, end in mentions:
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
            value = (
                re.sub(r"\D", "", text[start:end])
                if kind in ("card", "phone")
                else text[start:end].lower()
            )
            entities.append((start, (kind, value)))
        words = list(re.finditer(r"[^\W_]+", masked_text)) if mentions else []
        entity_doc_freq.update({entity for _, entity in entities})
        for entity, term in {
            (entity, w[0].lower()) for _, entity in entities for w in words
        }:
            cooccurrences[entity, term].append(text)
        parsed.append((mentions, words))

    n = len(corpus)
    disclosing_terms = {
        term
        for (entity, term), matching_texts in cooccurrences.items()
        if matching_texts
        and math.log(
            len(matching_texts) * n / entity_doc_freq[entity] / term_doc_freq[term]
        )
        >= threshold * math.log(n / entity_doc_freq[entity])
    }
    return [
        sorted(
            mentions
            + [("term", *w.span()) for w in words if w[0].lower() in disclosing_terms],
            key=lambda span: span[1],
        )
        for mentions, words in parsed
    ]


def format_spans(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def test_sample_matches_reference(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    expected = []
    for doc_id, spans in zip(docs["doc_id"], reference_spans(docs["text"])):
        kind_counts, formatted_mentions = Counter(
            span[0] for span in spans
        ), format_spans([span for span in spans if span[0] != "term"])
        digest = hashlib.sha256(formatted_mentions.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *(kind_counts[kind] for kind in REFERENCE_PATTERNS),
                digest,
                format_spans(spans),
                kind_counts["term"],
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        queries.personal_data(spark, sample).drop("sanitised_text"), expected
    )


def test_mentions_match_reference_patterns(spark):
    rng = random.Random(1)
    parts = [
        "a",
        "Z.b",
        "@",
        "x.yz",
        "_",
        ".",
        "-",
        " ",
        "+",
        "1",
        "25",
        "256",
        "007",
        "(",
        "😀",
        "é",
        "\n",
        "1.2",
    ]
    parts += ["4111 1111 1111 1111", "+44 20 7946 0000"]
    corpus = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    corpus += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3.99999999999",
        "0000000000001.2.3.4",
        "+4111111111111111",
    ]
    result = (
        create_text_df(spark, enumerate(corpus))
        .select("text", pii.find_mentions(text_or_empty()))
        .collect()
    )
    assert {mention.kind for _, mentions in result for mention in mentions} == set(
        REFERENCE_PATTERNS
    )
    for text, mentions in result:
        assert [
            (mention.kind, mention.start, mention.end) for mention in mentions
        ] == reference_mentions(text), text


def test_disclosing_terms_are_generalised_or_removed_only_in_documents_with_pii(spark):
    corpus = [
        "Write to Marzipanowski of Qxville at ann@example.org today",
        "Marzipanowski, Qxville: ANN@example.org is the one to write to",
        "Only once is Zebulon seen near 10.0.0.1 " + "today " * 20 + "Marzipanowski",
        *(f"write to the market at one of {i} today" for i in range(300)),
    ]
    sanitised = dict(
        pii.sanitise(create_text_df(spark, enumerate(corpus)), min_texts=2)
        .select("doc_id", "text")
        .collect()
    )
    assert sanitised == dict(enumerate(corpus)) | {
        0: "Write to mar* of [REMOVED] at [EMAIL] today",
        1: "mar*, [REMOVED]: [EMAIL] is the one to write to",
        2: "Only once is Zebulon seen near [IP] " + "today " * 20 + "mar*",
    }


def test_detects_disclosing_term_regardless_of_distance_from_entity(spark):
    # The messages and the surname are synthetic.
    body = "thanks for writing " * 20
    corpus = [f"Quillfeather {body}{i} ann@example.org" for i in range(3)]
    corpus += [f"{body}0 1 2"] * 100
    sanitised = dict(
        pii.sanitise(create_text_df(spark, enumerate(corpus)))
        .select("doc_id", "text")
        .collect()
    )
    assert sanitised == dict(enumerate(corpus)) | {
        i: f"[REMOVED] {body}{i} [EMAIL]" for i in range(3)
    }


@pytest.mark.parametrize("threshold", [0.55, 0.9])
def test_cooccurring_rare_and_common_entities_match_reference(spark, threshold):
    # The words and email addresses are synthetic.
    rng = random.Random(2)

    def generate_document() -> str:
        words = [f"w{int(3000 ** rng.random())}" for _ in range(40)]
        person_ids = [int(60 ** rng.random()) for _ in range(rng.choice([0, 0, 1, 3]))]
        return " ".join(
            words
            + [
                f"{mailbox}{person_id}@example.org"
                for person_id in person_ids
                for mailbox in ("home", "work")
            ]
        )

    corpus = [generate_document() for _ in range(300)]
    corpus += corpus[:41]
    spans_by_doc = dict(
        pii.sanitise(create_text_df(spark, enumerate(corpus)), threshold)
        .select("doc_id", "spans")
        .collect()
    )
    for doc_id, expected in enumerate(reference_spans(corpus, threshold)):
        assert [
            (span.kind, span.start, span.end) for span in spans_by_doc[doc_id]
        ] == expected


def test_edge_cases_long_character_runs_and_overlapping_pii_types(spark):
    contacts = "".join(f"😀 user{i}@example.org\n" for i in range(5000))
    long_runs = "a" * 200_000 + " @ " + "1 " * 100_000 + "b" + "2" * 100_000
    pii_cases = [
        (10, contacts, "😀 [EMAIL]\n" * 5000),
        (11, "<+4111 1111 1117>", "<[PHONE]>"),
    ] * 2
    pii_cases += [(None, "10.0.0.1@example.org", "[EMAIL]"), (12, long_runs, long_runs)]
    rows = [(doc_id, text, text) for doc_id, text in make_edge_case_rows()] + pii_cases
    result = pii.sanitise(
        with_conflicting_columns(create_text_df(spark, [row[:2] for row in rows]))
    )
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_rows_equal(
        result.select("doc_id", "text", "row"),
        [(doc_id, expected_text, "mine") for doc_id, _, expected_text in rows],
    )


def test_empty_table(spark):
    assert pii.sanitise(create_text_df(spark, [])).collect() == []
