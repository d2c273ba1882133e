"""Test that subtracting and peeling sketches recovers the exact paragraph diff of two synthetic texts."""

import random

import pytest
from pyspark.sql import functions as F

from regionlift.llm.fingerprints import (
    SKETCH_WIDTHS,
    diff_versions,
    compute_fingerprint,
    paragraph_digests,
    diff_fingerprints,
    build_version,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    table,
    with_clashing_columns,
)


def compare(spark, text_pairs):
    texts_df = table(
        spark,
        [(i, *pair) for i, pair in enumerate(text_pairs)],
        "id long, old string, new string",
    )
    versions_df = with_clashing_columns(
        texts_df, "index", "count", "digests", "left"
    ).withColumns({"before": build_version("old"), "after": build_version("new")})
    fingerprints = [compute_fingerprint(F.col(name)) for name in ("before", "after")]
    result_df = versions_df.select(
        "id",
        diff_versions(F.col("before"), F.col("after")).alias("found"),
        diff_fingerprints(*fingerprints).alias("stored"),
        F.array(*fingerprints).alias("prints"),
        F.array(paragraph_digests("old"), paragraph_digests("new")).alias("digests"),
    )
    assert_no_python_udfs(result_df)
    return sorted(result_df.collect())


def paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


@pytest.fixture(scope="module")
def edits(spark):
    rng = random.Random(7)
    sizes = [rng.choice([1, 3, 10, 40, 150]) for _ in range(150)] + [4000]
    set_pairs = [
        [set(rng.sample(range(2 * size), rng.randint(0, 2 * size))) for _ in "ab"]
        for size in sizes
    ]
    return list(
        zip(
            set_pairs,
            compare(spark, [tuple(map(paragraphs, pair)) for pair in set_pairs]),
        )
    )


def test_sketch_decoding_recovers_exact_diff(edits):
    for (old, new), row in edits:
        old_digests, new_digests = map(set, row.digests)
        assert row.found.complete
        assert (row.found.added, row.found.removed) == (
            sorted(new_digests - old_digests),
            sorted(old_digests - new_digests),
        )
        assert row.found.likeness == (
            len(old & new) / len(old | new) if old | new else 1.0
        )


def test_only_large_diffs_require_wider_sketch(edits):
    for (old, new), row in edits:
        assert row.stored.complete == (row.found.width == SKETCH_WIDTHS[0])
        if len(old ^ new) <= 3:
            assert row.stored[:3] == row.found[:3]
        if len(old ^ new) > 3 * SKETCH_WIDTHS[0]:
            assert row.found.width > SKETCH_WIDTHS[0] and set(row.stored.added) <= set(
                row.found.added
            )


def test_compact_fingerprint_recovers_small_diff_in_long_text(spark):
    (row,) = compare(spark, [(paragraphs(range(20_000)), paragraphs(range(2, 20_001)))])
    assert row.stored.complete and (len(row.stored.added), len(row.stored.removed)) == (
        1,
        2,
    )
    assert len(row.prints[0]) < 2200


def test_handles_edge_case_texts_and_empty_input(spark):
    text_pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, " \n"),
        ("a\nb\na", "b \r\n\na"),
        (None, "a"),
        ("a", ""),
    ]
    rows = compare(spark, text_pairs)
    assert [row.found.likeness for row in rows] == [1.0] * (len(text_pairs) - 2) + [
        0.0,
        0.0,
    ]
    assert [row.prints[0] == row.prints[1] for row in rows] == [True] * (
        len(text_pairs) - 2
    ) + [False, False]
    assert compare(spark, []) == []
