"""Group near-duplicate documents into classes with a Jaccard self-join on word shingles, using MinHash LSH.

1. Deduplicate documents by shingle set, so any number of copies costs the same as one.
2. Shuffle the band hashes to find the buckets that contain more than one set.
3. Partition the sets in those buckets into blocks of bounded size, co-locating likely matches.
4. Where near-duplicates span many blocks, find their cores in one pass. A core is a group of sets proven to be
   pairwise linked or, if only classes are needed, to be in the same class. Each core gets its own blocks.
5. Form a tile from each pair of blocks that share a bucket but not a core. One task per tile verifies the pairs that
   collide in a band against the full sets. It returns a count and one link per set, never the pairs themselves.

Each pair belongs to one core or one tile no matter how many bands it collides in, and buckets are never truncated.
Join inputs are materialised first, so that Spark broadcasts the small ones and splits skewed keys otherwise.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlift.llm.batches import map_each_value, with_memory_release
from regionlift.llm.expressions import null_to_empty
from regionlift.llm.minhash import (
    LshBanding,
    find_consensus_cluster,
    jaccard,
    shingle_set_digest,
    hash_shingles,
)
from regionlift.operators.components import find_connected_components
from regionlift.operators.membership import bloom_filter_by_key
from regionlift.runtime import Stager, scratch, stage

# For groups with fewer blocks than this, searching for a core costs more than the tiles it could eliminate.
_LARGE_GROUP_BLOCKS = 3
_BLOCKS_PER_PARENT = 32


@dataclass(frozen=True)
class SimilaritySettings:
    """The criteria for linking two texts, and the target recall for pairs exactly at the threshold.

    The block limits bound per-task memory. They affect how the work is partitioned, but not the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_sets: int = 512
    block_shingles: int = 500_000

    def banding(self) -> LshBanding:
        return LshBanding(self.threshold, self.recall, self.max_hashes)

    def share(self) -> Column:
        """Return the fraction of a block's capacity that a set uses, based on its `shingles` count."""
        return F.greatest(
            F.col("shingles") / self.block_shingles, F.lit(1 / self.block_sets)
        )


def _compute_signatures(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    banding = similarity.banding()

    def compute_signature(text: str) -> tuple:
        shingles = hash_shingles(text, similarity.shingle_words)
        return shingle_set_digest(shingles), len(shingles), banding.buckets(shingles)

    signature = map_each_value(
        "text",
        lambda: compute_signature,
        "struct<digest binary, shingles long, buckets array<long>>",
    )
    return docs.select("id", signature.alias("signature")).select("id", "signature.*")


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per shingle set: its minimum `id`, `copies`, and a surrogate `key`, stable once materialised."""
    first_values = (F.first(name).alias(name) for name in ("shingles", "buckets"))
    sets = signatures.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *first_values
    )
    return sets.withColumn("key", F.monotonically_increasing_id())


def _find_shared_buckets(sets: DataFrame, keep: Stager) -> DataFrame:
    """Return the members of buckets with more than one set. A bucket's `anchor` is its minimum member hash."""
    members = sets.select(
        "key", F.hash("digest").alias("anchor"), F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("anchor").alias("anchor"), F.count("*").alias("members")
    )
    return members.drop("anchor").join(
        keep(buckets.filter(F.col("members") > 1).drop("members")), "bucket"
    )


def _find_candidates(sets: DataFrame, shared_buckets: DataFrame) -> DataFrame:
    """Return the sets that share a bucket with another set, each with the minimum `anchor` of those buckets."""
    return sets.drop("buckets").join(
        shared_buckets.groupBy("key").agg(F.min("anchor").alias("anchor")), "key"
    )


def _assign_blocks(
    candidates: DataFrame, similarity: SimilaritySettings, keep: Stager
) -> DataFrame:
    """Hash-partition each anchor's candidates into `parts` blocks, adding each candidate's `part` and `block`."""
    part_counts = candidates.groupBy("anchor").agg(
        F.ceil(F.sum(similarity.share())).alias("parts")
    )
    with_part_counts = candidates.join(
        keep(part_counts.filter(F.col("parts") > 1)), "anchor", "left"
    ).fillna({"parts": 1})
    partitioned = with_part_counts.withColumn(
        "part", F.pmod(F.xxhash64("digest"), "parts")
    )
    return keep(partitioned.withColumn("block", F.xxhash64("anchor", "part")))


def _build_block_pairs(
    shared_buckets: DataFrame, blocks: DataFrame, keep: Stager
) -> DataFrame:
    """Return the block pairs (`low`, `high`) that share a bucket but not a core, plus a self-pair per non-core block.

    A core's blocks form one `unit`. Blocks are only joined to other units, so intra-core pairs are never generated.
    """
    unit = (
        F.when(F.isnull("core"), F.col("block"))
        .otherwise(F.col("anchor"))
        .alias("unit")
    )
    bucket_blocks = keep(
        shared_buckets.join(blocks.select("key", unit, "block"), "key")
        .select("bucket", "unit", "block")
        .distinct()
    )
    bucket_units = bucket_blocks.select("bucket", "unit").distinct()
    block_unit_pairs = (
        bucket_blocks.toDF("bucket", "own", "low")
        .join(bucket_units, "bucket")
        .filter(F.col("own") < F.col("unit"))
    )
    cross_unit_pairs = block_unit_pairs.join(
        bucket_blocks.toDF("bucket", "unit", "high"), ["bucket", "unit"]
    ).select("low", "high")
    return keep(
        cross_unit_pairs.union(
            blocks.filter(F.isnull("core")).select("block", "block")
        ).distinct()
    )


def _join_texts(blocks: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each set to its `text`. A Bloom filter keeps nearly all other documents out of the shuffle."""
    return bloom_filter_by_key(docs, blocks, "id").join(
        blocks.select("key", "id", "digest", "copies", "block"), "id"
    )


def _compute_shingle_sets(
    rows: pa.Table, similarity: SimilaritySettings
) -> tuple[pa.Table, list[np.ndarray]]:
    """Return the rows from `_join_texts` sorted by id, along with their shingle sets.

    Joining on id can introduce duplicate rows or different texts with the same id. Both are dropped.
    """
    rows = rows.sort_by("id")
    sets = [
        hash_shingles(text, similarity.shingle_words)
        for text in rows["text"].to_pylist()
    ]
    digests = rows["digest"].to_pylist()
    valid_indices = sorted(
        {
            digest: i
            for i, digest in enumerate(digests)
            if digest == shingle_set_digest(sets[i])
        }.values()
    )
    return rows.take(valid_indices), [sets[i] for i in valid_indices]


def _verified(
    tiles: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Verify pairs per tile. Return each linked set's `key`, id `a`, minimum reachable id `b` and `links` count."""
    banding = similarity.banding()

    def verify_tile(rows: pa.Table) -> pa.Table:
        tile, sets = _compute_shingle_sets(rows, similarity)
        buckets = np.array([banding.buckets(shingles) for shingles in sets])
        low, high = (
            np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
            for side in ("low", "high")
        )
        collisions = (buckets[low, None] == buckets[None, high]).any(axis=2)
        low_indices, high_indices = np.nonzero(
            np.triu(collisions, 1) if len(low) == len(sets) else collisions
        )
        left, right = low[low_indices], high[high_indices]
        is_linked = jaccard(sets, left, right) >= similarity.threshold
        src = np.append(left[is_linked], right[is_linked])
        dst = np.append(right[is_linked], left[is_linked])

        link_counts = np.bincount(
            src, tile["copies"].to_numpy()[dst], len(sets)
        ).astype(np.int64)
        root_ids = tile["id"].take(_label_components(len(sets), src, dst))
        return pa.table(
            {"key": tile["key"], "a": tile["id"], "b": root_ids, "links": link_counts}
        ).filter(link_counts > 0)

    id_type = texts.schema["id"].dataType.simpleString()
    tile_blocks = tiles.withColumn(
        "block", F.explode(F.array_distinct(F.array("low", "high")))
    )
    texts_by_tile = texts.join(tile_blocks, "block").groupBy("low", "high")
    return texts_by_tile.applyInArrow(
        with_memory_release(verify_tile),
        f"key long, a {id_type}, b {id_type}, links long",
    )


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component. Edges must be given in both directions."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels


def _find_clique_cores(
    crowds: DataFrame, docs: DataFrame, similarity: SimilaritySettings, keep: Stager
) -> DataFrame:
    """Return the `key` of each set close to its block's consensus, with the consensus digest as its `core`.

    Blocks holding variants of one text all get that text as their consensus, so they share a core without being compared.
    """

    def find_block_core(rows: pa.Table) -> pa.Table:
        block, sets = _compute_shingle_sets(rows, similarity)
        consensus, in_core = find_consensus_cluster(sets, similarity.threshold)
        return pa.table(
            {"key": block["key"], "core": [shingle_set_digest(consensus)] * len(block)}
        ).filter(in_core)

    return keep(
        _join_texts(crowds, docs)
        .groupBy("block")
        .applyInArrow(with_memory_release(find_block_core), "key long, core binary")
    )


def _find_connected_cores(
    crowds: DataFrame, docs: DataFrame, similarity: SimilaritySettings, keep: Stager
) -> DataFrame:
    """Compare each large group's blocks along a tree. Return each linked set's `key` and minimum reachable id (`core`)."""
    parent = F.xxhash64("anchor", F.floor(F.col("part") / _BLOCKS_PER_PARENT))
    tree_tiles = keep(
        crowds.select(parent.alias("low"), F.col("block").alias("high")).distinct()
    )
    edges = keep(_verified(tree_tiles, _join_texts(crowds, docs), similarity))
    linked_sets = (
        edges.select("key", F.col("a").alias("node"))
        .distinct()
        .join(find_connected_components(edges, keep), "node", "left")
    )
    return keep(linked_sets.select("key", F.coalesce("root", "node").alias("core")))


def _regroup_by_core(
    candidates: DataFrame,
    cores: DataFrame,
    similarity: SimilaritySettings,
    keep: Stager,
) -> DataFrame:
    """Return all candidates. Those whose `core` fills a block get its minimum id (`least`), `members` and anchor."""
    aggregates = (
        F.min("id").alias("least"),
        F.sum("copies").alias("members"),
        F.sum(similarity.share()).alias("blocks"),
    )
    large_cores = (
        candidates.join(cores, "key")
        .groupBy("core")
        .agg(*aggregates)
        .filter(F.col("blocks") >= 1)
        .drop("blocks")
    )
    anchor = F.when(F.isnull("core"), F.col("anchor")).otherwise(F.xxhash64("core"))
    return candidates.join(
        cores.join(keep(large_cores), "core"), "key", "left"
    ).withColumn("anchor", anchor)


def _build_intra_core_links(blocks: DataFrame) -> DataFrame:
    """Return the links from each set to the rest of its core, with the same schema as `_verified`."""
    link_count = (F.col("members") - F.col("copies")).alias("links")
    return blocks.dropna(subset="core").select(
        "key", F.col("id").alias("a"), F.col("least").alias("b"), link_count
    )


def _compute_duplicate_classes(
    docs: DataFrame,
    text: str,
    doc_id: str,
    similarity: SimilaritySettings,
    count_links: bool,
) -> DataFrame:
    docs = docs.select(
        F.col(doc_id).alias("id"), null_to_empty(text).alias("text")
    ).dropna(subset="id")
    find_cores = _find_clique_cores if count_links else _find_connected_cores
    with scratch(docs.sparkSession, "near-duplicates") as keep:
        signatures = keep(_compute_signatures(docs, similarity))
        sets = keep(_deduplicate_sets(signatures))
        shared_buckets = keep(_find_shared_buckets(sets, keep))
        candidates = keep(_find_candidates(sets, shared_buckets))
        null_core_columns = dict.fromkeys(["core", "least", "members"], F.lit(None))
        blocks = _assign_blocks(candidates, similarity, keep).withColumns(
            null_core_columns
        )
        if not (
            large_groups := blocks.filter(F.col("parts") >= _LARGE_GROUP_BLOCKS)
        ).isEmpty():
            cores = find_cores(large_groups, docs, similarity, keep)
            blocks = _assign_blocks(
                keep(_regroup_by_core(candidates, cores, similarity, keep)),
                similarity,
                keep,
            )
        verified_edges = _verified(
            _build_block_pairs(shared_buckets, blocks, keep),
            _join_texts(blocks, docs),
            similarity,
        )
        edges = keep(verified_edges).unionByName(_build_intra_core_links(blocks))

        link_counts = edges.groupBy("key").agg(F.sum("links").alias("links"))
        roots = find_connected_components(edges, keep).withColumnRenamed("node", "id")
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        linked_sets = (
            sets.join(link_counts, "key", "left")
            .filter(n_links > 0)
            .join(roots, "id", "left")
        )
        classes = keep(
            linked_sets.select(
                "digest", F.coalesce("root", "id").alias("root"), n_links.alias("links")
            )
        )
        result = signatures.join(classes, "digest", "left").select(
            F.col("id").alias("doc_id"),
            F.coalesce("root", "id").alias("class_id"),
            F.coalesce("links", F.lit(0)).alias("n_links"),
        )
        return stage(result if count_links else result.drop("n_links"), "classes")


def near_duplicate_classes(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    similarity: SimilaritySettings = SimilaritySettings(),
) -> DataFrame:
    """Assign each row to a near-duplicate class, returning `doc_id`, `class_id` and `n_links`.

    `n_links` counts the other rows whose full-text similarity meets the threshold, including exact duplicates.
    `class_id` is the minimum id in the row's connected component. Blank and null texts count as duplicates
    of each other, as do repeated rows. Rows with a null id are dropped, and other columns are ignored.
    """
    return _compute_duplicate_classes(docs, text, doc_id, similarity, count_links=True)


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    similarity: SimilaritySettings = SimilaritySettings(),
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the minimum id in each class and preserving all columns.

    If several rows share that id, one whose text sorts first is kept. Rows with a null id are all kept. Texts are
    shuffled only if there are too many ids to drop for a broadcast join.
    """
    classes = _compute_duplicate_classes(
        docs, text, doc_id, similarity, count_links=False
    )
    id_flags = classes.groupBy(F.col("doc_id").alias("id")).agg(
        F.bool_or(F.col("doc_id") != F.col("class_id")).alias("surplus"),
        (F.count("*") > 1).alias("repeated"),
    )
    flagged_ids = stage(
        id_flags.filter(F.col("surplus") | F.col("repeated")), "surplus-ids"
    )
    rows = docs.select(F.col(doc_id).alias("id"), F.struct("*").alias("row"))
    deduplicated = rows.join(flagged_ids, "id", "left_anti")
    if not (tied_ids := flagged_ids.filter(~F.col("surplus"))).isEmpty():
        # Wrap the text in a struct so that min_by sorts nulls first instead of ignoring them.
        first_row = F.min_by("row", F.struct(F.col("row")[text])).alias("row")
        deduplicated = deduplicated.unionByName(
            rows.join(tied_ids, "id", "left_semi").groupBy("id").agg(first_row)
        )
    return deduplicated.select("row.*")
