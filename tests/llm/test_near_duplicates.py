"""Test that the LSH join finds the same links and clusters as an all-pairs comparison of synthetic texts."""

import random

import numpy as np
import pytest

from regionlift.llm import near_duplicates, queries, statements
from regionlift.llm.minhash import (
    LshBanding,
    find_consensus_cluster,
    jaccard,
    hash_shingles,
)
from regionlift.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.comparing import assert_same_table, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    run_sql_on_documents,
    table,
    with_clashing_columns,
)


def cluster_brute_force(texts):
    tokenized_texts = [(text or "").lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_texts
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if len(a & b) / (len(a) + len(b) - len(a & b)) >= 0.8
        ]
        for a in shingle_sets
    ]
    cluster_ids = list(range(len(texts)))
    while cluster_ids != (
        updated_ids := [
            min(cluster_ids[j] for j in neighbours) for neighbours in adjacency
        ]
    ):
        cluster_ids = updated_ids
    return [(i, cluster_ids[i], len(adjacency[i]) - 1) for i in range(len(texts))]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    base_words = generate_words(0, 120)
    chain_words = generate_words(1, 400)
    threshold_words = generate_words(2, 15)

    def make_variant():
        words = list(base_words)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
        return words

    sliding_windows = [chain_words[start : start + 100] for start in range(0, 200, 8)]
    threshold_cases = [threshold_words[:14], threshold_words[:12], threshold_words[3:]]
    long_pair = [generate_words(3, 30_000), generate_words(3, 29_000)]
    short_pair = [["two", "words"], ["TWO\n", "words"]]
    word_lists = [
        *(make_variant() for _ in range(150)),
        *sliding_windows,
        *threshold_cases,
        *long_pair,
        *short_pair,
    ]
    corpus = [
        *map(" ".join, word_lists),
        *(" ".join(generate_words(seed, 40)) for seed in range(10, 60)),
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(), SimilaritySettings(block_sets=16, block_shingles=10_000)],
)
def test_links_and_clusters_match_brute_force_regardless_of_block_size(
    spark, texts, similarity
):
    docs_df = with_clashing_columns(
        make_documents(spark, texts), "id", "digest", "block", "class_id"
    )
    assert sorted(
        map(tuple, near_duplicate_classes(docs_df, similarity=similarity).collect())
    ) == cluster_brute_force(texts)


def test_dedup_keeps_min_id_per_cluster_when_groups_span_many_blocks(spark, texts):
    deduped_df = drop_near_duplicates(
        make_documents(spark, texts),
        similarity=SimilaritySettings(block_sets=3, block_shingles=10_000),
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {cluster_id for _, cluster_id, _ in cluster_brute_force(texts)}
    )


@pytest.fixture
def tiles_verified(monkeypatch):
    tile_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    return tile_counts


def make_near_duplicates(num_texts, num_words, edits):
    rng = random.Random(num_texts)
    base_words = generate_words(4, num_words)
    edit_positions = (
        rng.sample(range(num_words), rng.choice(edits)) for _ in range(num_texts)
    )
    return [
        " ".join(
            f"edit{n}" if i in positions else word for i, word in enumerate(base_words)
        )
        for n, positions in enumerate(edit_positions)
    ]


def test_counts_links_among_close_variants_without_pairwise_comparison(
    spark, tiles_verified
):
    docs_df = make_documents(spark, make_near_duplicates(1000, 150, edits=[1]) * 2)
    clusters_df = near_duplicate_classes(
        docs_df, similarity=SimilaritySettings(block_sets=25)
    )
    assert {(row.class_id, row.n_links) for row in clusters_df.collect()} == {(0, 1999)}
    assert tiles_verified == [0]


def test_loosely_connected_cluster_verifies_one_tile_per_block(spark, tiles_verified):
    # Every variant is linked to the unedited text, but edited variants are rarely linked to each other.
    texts = [
        f"{text} end{i}"
        for i, text in enumerate(make_near_duplicates(1000, 150, edits=[0, 2]))
    ]
    deduped_df = drop_near_duplicates(
        make_documents(spark, texts), similarity=SimilaritySettings(block_sets=32)
    )
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert tiles_verified == [32, 0]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_all_pairs_in_consensus_cluster_meet_threshold(threshold):
    shingle_sets = [
        hash_shingles(text, 5)
        for text in make_near_duplicates(300, 200, edits=range(8))
    ]
    members = np.flatnonzero(find_consensus_cluster(shingle_sets, threshold)[1])
    assert 0 < len(members) < len(shingle_sets)
    assert (
        jaccard(
            shingle_sets,
            np.repeat(members, len(members)),
            np.tile(members, len(members)),
        ).min()
        >= threshold
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql_on_documents(statements.NEAR_DUPLICATES, sample_dir)
    assert_same_table(queries.near_duplicates(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "threshold, recall", [(0.5, 0.99), (0.8, 0.9999), (0.95, 0.9), (1.0, 0.99)]
)
def test_banding_meets_target_recall_within_hash_budget(threshold, recall):
    banding = LshBanding(threshold, recall, 192)
    assert (
        banding.recall_at(threshold) >= recall and banding.rows * banding.bands <= 192
    )


def test_band_collision_rate_matches_theoretical_probability():
    banding = SimilaritySettings().banding()

    def compute_buckets(words):
        return banding.buckets(hash_shingles(" ".join(words), 5))

    band_matches = [
        compute_buckets(words) == compute_buckets(words[:84])
        for words in (generate_words(seed, 104) for seed in range(600))
    ]
    assert np.mean(band_matches) == pytest.approx(0.8**banding.rows, abs=0.015)
    assert np.any(band_matches, axis=1).all()


def test_dedup_keeps_one_row_per_cluster(spark):
    rows = [
        ("b", "same"),
        ("a", "same"),
        ("a", "same"),
        ("c", "one"),
        ("c", "other"),
        (None, "same"),
        ("d", None),
    ]
    docs_df = with_clashing_columns(
        table(spark, rows, "doc_id string, text string"), "id", "row", "turn"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [("a", "same"), ("c", "one"), ("d", None), (None, "same")]
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == expected


def test_dedup_with_few_duplicates_does_not_shuffle_text(spark):
    docs_df = spark.range(50).selectExpr(
        "id AS doc_id", "concat('text ', id % 40) AS text"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert "hashpartitioning" not in get_physical_plan(deduped_df)
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(40))


def test_skewed_id_is_partially_aggregated_before_shuffle(spark):
    docs_df = spark.range(300).selectExpr(
        "least(id, 5) AS doc_id", "nullif(concat('text ', id), 'text 77') AS text"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert "partial_min_by" in get_physical_plan(deduped_df)
    assert sorted(map(tuple, deduped_df.collect())) == [
        *((i, f"text {i}") for i in range(5)),
        (5, None),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
