"""Tests for the vector index, validated against brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from regionlift.llm import queries
from regionlift.llm.dimension_scan import (
    TopKScanner,
    VectorBatch,
    build_column_blocks,
    compute_critical_ratios,
)
from regionlift.llm.neighbours import IndexSettings, SearchSettings, VectorIndex
from tests.llm.corpora import table, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def find_exact_neighbours(matrix, query_id, k):
    scores = (matrix.astype(float) * matrix[query_id].astype(float)).sum(axis=1)
    return [i for i in np.argsort(-scores, kind="stable") if i != query_id][:k]


def validate_and_compute_recall(rows, matrix, query_ids, k):
    hits_by_query = defaultdict(list)
    for row in sorted(rows):
        assert row.score == pytest.approx(
            matrix[row.query_id].astype(float) @ matrix[row.vec_id], rel=1e-12
        )
        hits_by_query[row.query_id].append(row)
    assert sorted(hits_by_query) == list(query_ids)
    for hits in hits_by_query.values():
        assert [row.rank for row in hits] == list(range(1, k + 1))
        assert hits == sorted(hits, key=lambda row: (-row.score, row.vec_id))
    return np.mean(
        [
            np.isin(
                find_exact_neighbours(matrix, query_id, k),
                [row.vec_id for row in hits_by_query[query_id]],
            )
            for query_id in hits_by_query
        ]
    )


def test_recall_on_sample_vectors(spark, large_sample_dir):
    embeddings = pq.read_table(f"{large_sample_dir}/embeddings.parquet").sort_by(
        "vec_id"
    )
    matrix = np.array(embeddings["embedding"].to_pylist(), np.float32)
    rows = queries.nearest_neighbours(spark, large_sample_dir).collect()
    assert (
        validate_and_compute_recall(rows, matrix, range(0, len(matrix), 20), 20) >= 0.93
    )


def test_handles_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(9)
    matrix = (rng.normal(size=(900, 24)) * rng.lognormal(0, 0.5, (900, 1))).astype(
        np.float32
    )
    matrix[::3] = 4 * matrix[0]
    vectors_df = table(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    index = VectorIndex.build(
        vectors_df,
        settings=IndexSettings(block_dimensions=8, page_rows=16, shard_rows=100),
    )
    shard_sizes = (
        index.pages.selectExpr("shard", "size(ids) n")
        .groupBy("shard")
        .sum("n")
        .collect()
    )
    assert max(size for _, size in shard_sizes) < 150

    queries_df = vectors_df.filter("vec_id % 10 = 0")
    neighbours_df = index.search(
        queries_df, 5, settings=SearchSettings(queries_per_task=40)
    )
    recall = validate_and_compute_recall(
        neighbours_df.collect(), matrix, range(0, 900, 10), 5
    )
    assert recall >= 0.9 and index.measure_recall(
        queries_df, neighbours_df, 5
    ) == pytest.approx(recall)
    assert [
        row.vec_id for row in sorted(neighbours_df.filter("query_id = 0").collect())
    ] == [3, 6, 9, 12, 15]


def test_prunes_most_candidates_before_full_comparison():
    rng = np.random.default_rng(10)
    matrix = rng.normal(size=(8000, 64))
    rotation = np.linalg.qr(rng.normal(size=(64, 64)))[0]

    def make_batch(start, stop):
        # Omit the last block so that only partial-distance pruning can avoid a full comparison.
        return VectorBatch(
            np.arange(start, stop),
            matrix[start:stop],
            build_column_blocks(matrix[start:stop], rotation, 16)[:3],
        )

    scanner = TopKScanner(make_batch(0, 40), 10, compute_critical_ratios(64, 16, 0.002))
    for start in range(0, len(matrix), 100):
        scanner.visit(make_batch(start, start + 100), np.arange(40))
    assert scanner.fully_compared < 0.25 * 40 * len(matrix)
    assert (
        np.mean(
            [
                np.isin(
                    find_exact_neighbours(matrix, query_id, 10), scanner.ids[query_id]
                )
                for query_id in range(40)
            ]
        )
        >= 0.99
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (2, [-3.0]),
        (3, [2.0, -1.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
    ]
    vectors_df = table(
        spark, [*valid_rows, *invalid_rows, (None, [9.0, 9.0])], VECTORS_SCHEMA
    )
    vectors_df = with_clashing_columns(vectors_df, "id", "vector", "list", "score")
    rows = sorted(
        map(tuple, VectorIndex.build(vectors_df).search(vectors_df, 20).collect())
    )
    assert rows[:4] == [(0, 1, 1, 2.0), (0, 2, 1, 2.0), (0, 3, 3, 2.0), (0, 4, 2, -3.0)]
    assert [row[0] for row in rows[4:]] == [1] * 3 + [2] * 4 + [3] * 4


def test_empty_tables(spark):
    single_row_df = table(spark, [(0, [1.0, 2.0])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert VectorIndex.build(empty_df).search(single_row_df, 3).collect() == []
    assert VectorIndex.build(single_row_df).search(empty_df, 3).collect() == []
