"""Tests for PII detection and masking. All addresses and numbers here are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from regionlift.llm import queries, spans
from regionlift.llm.personal_data import (
    BASE_RECOGNISERS,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents,
    read_document_texts,
    values,
    with_clashing_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_listing(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return ",".join(entry for *_, entry in sorted(matches))


def detect_pii(spark, texts):
    detections = values(make_documents(spark, texts), find_personal_data("text"))
    return [[(span["kind"], span["score"]) for span in row] for row in detections]


def test_base_spans_match_regex_reference_on_random_texts(spark):
    fragments = [
        CARD_NUMBER,
        "a@b.c",
        "10.0.0.255",
        "256",
        "+44 20 7946 0000",
        "00",
        *"@.+- (x_1😀é\n",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    formatted_spans = spans.format_spans(find_personal_data("text", BASE_RECOGNISERS))
    assert values(make_documents(spark, texts), formatted_spans) == list(
        map(plain_listing, texts)
    )


def test_audit_matches_regex_reference_without_python_udfs(spark, sample_dir):
    audit_df = queries.personal_data_audit(spark, sample_dir)
    assert_no_python_udfs(audit_df)
    texts = read_document_texts(sample_dir)
    rows = audit_df.collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        expected = plain_listing(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            expected.count(kind) for kind in REFERENCE_RULES
        ]


def test_checksums_distinguish_valid_from_invalid_numbers(spark):
    pairs = {
        "card": (CARD_NUMBER, "4111 1111 1111 1112"),
        "iban": ("GB82 WEST 1234 5698 7654 32 EUR", "GB82 WEST 1234 5698 7654 33"),
        "nhs": ("patient 943 476 5919", "patient 943 476 5918"),
        "routing": ("routing 123456780", "routing 123456781"),
        "ssn": ("123-45-6789", "666-45-6789"),
    }
    detections = detect_pii(spark, [text for pair in pairs.values() for text in pair])
    assert [[kind for kind, _ in row] for row in detections[::2]] == [
        [kind] for kind in pairs
    ]
    assert not any(detections[1::2])


def test_context_words_adjust_score(spark):
    distant_context = "server" + " filler" * 20 + " 1.2.3.4"
    texts = [
        "1.2.3.4",
        "Server 1.2.3.4",
        "1.2.3.4 release",
        distant_context,
        "(020) 7946 0000",
        "call (020) 7946 0000",
    ]
    expected = [
        [("ip", 0.7)],
        [("ip", 1.0)],
        [("ip", 0.4)],
        [("ip", 0.7)],
        [],
        [("local_phone", 0.6)],
    ]
    assert detect_pii(spark, texts) == expected


def test_masking_covers_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        f"\ufeff😀 a@b.org,\ufeff{CARD_NUMBER}!",
        "x@10.0.0.1.example",
        "+1 4111 1111 1111 11 and 1.1.1.1",
    ]
    expected = ["\ufeff😀 <EMAIL>,\ufeff<CARD>!", "<EMAIL>", "<PHONE> and <IP>"]
    assert values(make_documents(spark, texts), mask_personal_data("text")) == expected


def test_edge_case_rows_are_unchanged(spark):
    docs_df = with_clashing_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "start", "kind", "value", "x"
    )
    assert values(docs_df, mask_personal_data("text")) == EDGE_CASE_TEXTS
    assert values(docs_df, find_personal_data("text")) == [[]] * len(EDGE_CASE_TEXTS)
    assert values(make_documents(spark, []), find_personal_data("text")) == []


def test_handles_long_repetitive_texts_and_many_spans(spark):
    docs_df = make_documents(
        spark,
        [
            "1 " * 100_000,
            "a" * 300_000 + "@",
            "a@b" + ".c" * 100_000,
            "é a@b.c " * 20_000,
        ],
    )
    assert values(docs_df, F.size(find_personal_data("text"))) == [0, 0, 1, 20_000]
    assert values(docs_df, mask_personal_data("text"))[2:] == [
        "<EMAIL>",
        "é <EMAIL> " * 20_000,
    ]
