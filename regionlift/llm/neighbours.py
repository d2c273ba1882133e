"""Approximate maximum inner product search over an inverted file (IVF) index.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and partitioned into
equal-sized shards, so large lists are split and small ones share a task. Each query is routed to the shards of its
nearest lists and scored by `dimension_scan`. The number of lists to probe is calibrated against brute-force search.

Only the training and calibration samples and one count per list are collected, all bounded by the settings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlift.llm.dimension_scan import (
    TopKScanner,
    VectorBatch,
    as_matrix,
    build_column_blocks,
    compute_critical_ratios,
    normalise_rows,
)
from regionlift.llm.expressions import int_array_literal
from regionlift.llm.sampling import sample_by_id
from regionlift.operators.ordering import top_n_per_group
from regionlift.runtime import Stager, scratch, stage

_PAGE_SCHEMA = (
    "shard long, list int, ids array<long>, originals binary, blocks array<binary>"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_ROWS_PER_CHUNK = 1024
_K_MEANS_ITERATIONS = 8


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. `max_training_rows` caps the centroid training sample, and therefore the number of lists.

    Shards hold at most `shard_rows` vectors, or fewer if that size would leave cores idle.
    """

    max_training_rows: int = 32_768
    training_rows_per_list: int = 8
    block_dimensions: int = 16
    page_rows: int = 256
    shard_rows: int = 8192


@dataclass(frozen=True)
class SearchSettings:
    """`recall` is the target fraction of true neighbours in the probed lists, measured on `calibration_queries` queries.

    `significance` is the probability that a single test wrongly prunes a candidate that barely belongs in the top k.
    """

    recall: float = 0.97
    significance: float = 0.002
    calibration_queries: int = 256
    queries_per_task: int = 1024


@dataclass(frozen=True)
class Quantiser:
    """The index's coarse quantiser: the rotation, centroids and settings that every task needs."""

    rotation: np.ndarray
    centroids: np.ndarray
    settings: IndexSettings

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, settings: IndexSettings
    ) -> Quantiser:
        """Generate a random rotation and fit centroids with spherical k-means."""
        rng = np.random.default_rng(0)
        unit_vectors = normalise_rows(sample)
        rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0].astype(
            np.float32
        )
        initial_centroids = (
            rng.permutation(np.unique(unit_vectors, axis=0))[:num_lists]
            if len(unit_vectors)
            else rotation[:1].copy()
        )
        quantiser = cls(rotation, initial_centroids, settings)
        for _ in range(_K_MEANS_ITERATIONS):
            sums = quantiser.centroids * 1e-3
            np.add.at(sums, quantiser.nearest_list(unit_vectors), unit_vectors)
            quantiser = cls(rotation, normalise_rows(sums), settings)
        return quantiser

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return as_matrix(vectors, len(self.rotation))

    def nearest_list(self, matrix: np.ndarray) -> np.ndarray:
        chunks = np.array_split(
            normalise_rows(matrix), len(matrix) // _ROWS_PER_CHUNK + 1
        )
        return np.concatenate(
            [(chunk @ self.centroids.T).argmax(axis=1) for chunk in chunks]
        ).astype(np.int32)

    def lists_by_nearness(self, matrix: np.ndarray) -> np.ndarray:
        return np.argsort(
            -(normalise_rows(matrix) @ self.centroids.T), axis=1, kind="stable"
        )

    def prepare(self, rows: pa.Table) -> VectorBatch:
        matrix = self.matrix(rows["vector"])
        blocks = build_column_blocks(
            matrix, self.rotation, self.settings.block_dimensions
        )
        return VectorBatch(rows["id"].to_numpy(), matrix, blocks)


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return rows.filter(
        F.isnotnull("id")
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )


def _read_pages(pages: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, VectorBatch]]:
    for list_id, ids, originals, blocks in zip(
        *(pages[name] for name in ("list", "ids", "originals", "blocks"))
    ):
        matrix = np.frombuffer(originals.as_py()).reshape(len(ids), -1)
        column_blocks = [
            np.frombuffer(block, np.float32).reshape(len(ids), -1)
            for block in blocks.as_py()
        ]
        yield list_id.as_py(), VectorBatch(ids.values.to_numpy(), matrix, column_blocks)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index over a table's valid vectors, stored as pages in the shared directory.

    Null or zero vectors, vectors with a null or non-finite component, and rows with a null id are excluded
    as both candidates and queries. Shorter vectors are zero-padded. Duplicate rows remain separate candidates,
    but queries are deduplicated by id, keeping the vector that sorts first. Other columns are ignored.
    """

    quantiser: Quantiser
    list_sizes: np.ndarray
    pages: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        settings: IndexSettings = IndexSettings(),
    ) -> VectorIndex:
        valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
        count, dimensions = valid_vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        sample = as_matrix(
            sample_by_id(valid_vectors, count, settings.max_training_rows).toArrow()[
                "vector"
            ],
            dimensions or 1,
        )
        num_lists = max(
            min(2 * math.isqrt(count), len(sample) // settings.training_rows_per_list),
            1,
        )
        rows_per_core = max(
            math.ceil(count / vectors.sparkSession.sparkContext.defaultParallelism),
            settings.page_rows,
        )
        settings = replace(settings, shard_rows=min(settings.shard_rows, rows_per_core))
        quantiser = Quantiser.fit(sample, num_lists, settings)

        @F.arrow_udf("int")
        def assign_list(batch: pa.Array) -> pa.Array:
            return pa.array(quantiser.nearest_list(quantiser.matrix(batch)))

        def build_pages(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by([("list", "ascending"), ("id", "ascending")])
            list_starts = np.unique(shard["list"].to_numpy(), return_index=True)[1]
            page_starts = np.union1d(
                list_starts, np.arange(0, len(shard), settings.page_rows)
            )
            pages = [
                quantiser.prepare(shard[start:end])
                for start, end in zip(page_starts, [*page_starts[1:], len(shard)])
            ]
            page_columns = {
                "ids": [page.ids for page in pages],
                "originals": [page.originals.tobytes() for page in pages],
                "blocks": [
                    [block.tobytes() for block in page.blocks] for page in pages
                ],
            }
            return pa.table(
                {
                    "shard": shard["shard"].take(page_starts),
                    "list": shard["list"].take(page_starts),
                    **page_columns,
                }
            )

        with scratch(vectors.sparkSession, "vector-lists") as keep:
            assigned_vectors = keep(
                valid_vectors.withColumn("list", assign_list("vector"))
            )
            sizes = np.zeros(len(quantiser.centroids), np.int64)
            for list_id, size in assigned_vectors.groupBy("list").count().collect():
                sizes[list_id] = size
            offset_in_list = F.pmod(
                F.xxhash64("id"), int_array_literal(sizes)[F.col("list")]
            )
            global_offset = (
                int_array_literal(np.cumsum(sizes) - sizes)[F.col("list")]
                + offset_in_list
            )
            shards = assigned_vectors.withColumn(
                "shard", F.floor(global_offset / settings.shard_rows)
            ).groupBy("shard")
            return cls(
                quantiser,
                sizes,
                stage(shards.applyInArrow(build_pages, _PAGE_SCHEMA), "vector-index"),
            )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        settings: SearchSettings = SearchSettings(),
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours, or all if there are fewer, excluding its own id.

        The output columns are `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision inner product
        of the original vectors. Ties are broken by the smaller id.
        """
        unique_queries = (
            _filter_valid_vectors(queries, id_col, vector_col)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        with scratch(queries.sparkSession, "search") as keep:
            staged_queries = keep(unique_queries)
            routed_queries = keep(
                self._visits(
                    staged_queries, self._probes_needed(staged_queries, k, settings), k
                )
            )
            return stage(
                _rank_top_k(self._scan(routed_queries, k, settings, keep), k),
                "neighbours",
            )

    def measure_recall(
        self,
        queries: DataFrame,
        results: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> float:
        """Return the recall@k of `results` against brute-force search, on a sample of up to 1,024 queries."""
        valid_queries = _filter_valid_vectors(queries, id_col, vector_col)
        ground_truth = self._brute_force(
            sample_by_id(
                valid_queries, valid_queries.count(), _ROWS_PER_CHUNK
            ).toArrow(),
            k,
        )
        hits = results.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
        recall = (
            ground_truth.join(hits, ["query_id", "vec_id"], "left")
            .agg(F.avg(F.coalesce("hit", F.lit(0))))
            .first()[0]
        )
        return 1.0 if recall is None else recall

    def _brute_force(self, sample: pa.Table, k: int) -> DataFrame:
        """Return the exact neighbours of a small query sample by scanning all lists without lossy pruning."""
        queries = self.quantiser.prepare(sample)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scanner = TopKScanner(queries, k, [1.0] * len(queries.blocks))
            for batch in batches:
                for _, page in _read_pages(batch):
                    scanner.visit(page, np.arange(len(queries.ids)))
            yield from scanner.results().to_batches()

        return _rank_top_k(self.pages.mapInArrow(scan_partition, _RESULT_SCHEMA), k)

    def _probes_needed(
        self, queries: DataFrame, k: int, settings: SearchSettings
    ) -> int:
        sample = (
            sample_by_id(queries, queries.count(), settings.calibration_queries)
            .toArrow()
            .sort_by("id")
        )
        list_members = self.pages.select("list", F.explode("ids").alias("vec_id"))
        ground_truth = list_members.join(
            F.broadcast(self._brute_force(sample, k)), "vec_id"
        )
        neighbour_lists = (
            ground_truth.select("query_id", "vec_id", "list").distinct().toArrow()
        )
        if not len(neighbour_lists):
            return 1
        list_ranks = np.argsort(
            self.quantiser.lists_by_nearness(self.quantiser.matrix(sample["vector"])),
            axis=1,
        )
        required_probes = (
            1
            + list_ranks[
                np.searchsorted(sample["id"], neighbour_lists["query_id"]),
                neighbour_lists["list"],
            ]
        )
        return int(np.quantile(required_probes, settings.recall, method="higher"))

    def _visits(self, queries: DataFrame, num_probes: int, k: int) -> DataFrame:
        """Route queries to shards, returning one row per query and shard with the `lists` to probe in that shard."""
        quantiser, sizes = self.quantiser, self.list_sizes
        list_ends = np.cumsum(sizes)
        shard_rows = quantiser.settings.shard_rows
        first_shards = (list_ends - sizes) // shard_rows
        shard_counts = np.where(
            sizes > 0, (list_ends - 1) // shard_rows - first_shards + 1, 0
        )

        def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            order = quantiser.lists_by_nearness(quantiser.matrix(batch["vector"]))
            # Probe additional lists until there are k candidates besides the query itself.
            should_probe = (np.arange(len(sizes)) < num_probes) | (
                np.cumsum(sizes[order], axis=1) - sizes[order] <= k
            )
            rows, list_ids = np.nonzero(
                np.take_along_axis(should_probe, np.argsort(order, axis=1), axis=1)
            )
            spans = shard_counts[list_ids]
            rows = np.repeat(rows, spans)
            list_ids = np.repeat(list_ids, spans)
            shards = (
                first_shards[list_ids]
                + np.arange(len(rows))
                - np.repeat(np.cumsum(spans) - spans, spans)
            )
            starts = np.flatnonzero(
                np.diff(rows, prepend=-1) | np.diff(shards, prepend=-1)
            )
            grouped_lists = pa.ListArray.from_arrays(
                np.append(starts, len(rows)), list_ids.astype(np.int32)
            )
            return (
                batch.take(rows[starts])
                .append_column("shard", shards[starts])
                .append_column("lists", grouped_lists)
            )

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunk_size = max(_ROWS_PER_CHUNK * 64 // int(shard_counts.sum() + 1), 1)
            for batch in batches:
                yield from (
                    route_batch(batch.slice(start, chunk_size))
                    for start in range(0, len(batch), chunk_size)
                )

        return queries.mapInArrow(
            route_partition, f"{queries.schema.toDDL()}, shard long, lists array<int>"
        )

    def _scan(
        self, routed_queries: DataFrame, k: int, settings: SearchSettings, keep: Stager
    ) -> DataFrame:
        """Return each query's top `k` candidates per shard. Hot shards are replicated across several tasks."""
        quantiser = self.quantiser
        critical_ratios = compute_critical_ratios(
            len(quantiser.rotation),
            quantiser.settings.block_dimensions,
            settings.significance,
        )

        def scan_shard(pages: pa.Table, queries: pa.Table) -> pa.Table:
            queries = queries.sort_by("id")
            scanner = TopKScanner(quantiser.prepare(queries), k, critical_ratios)
            probed_lists = queries["lists"].combine_chunks()
            list_ids = pc.list_flatten(probed_lists).to_numpy()
            query_indices = pc.list_parent_indices(probed_lists).to_numpy()
            for list_id, page in sorted(
                _read_pages(pages), key=lambda entry: (entry[0], entry[1].ids[0])
            ):
                scanner.visit(page, query_indices[list_ids == list_id])
            return scanner.results()

        task_counts = keep(
            routed_queries.groupBy("shard").agg(
                F.ceil(F.count("*") / settings.queries_per_task).alias("tasks")
            )
        )
        task = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))
        replicated_pages = (
            self.pages.join(task_counts, "shard").withColumn("task", task).drop("tasks")
        )
        salted_queries = (
            routed_queries.join(task_counts, "shard")
            .withColumn("task", F.pmod(F.xxhash64("id"), "tasks"))
            .drop("tasks")
        )
        return (
            replicated_pages.groupBy("shard", "task")
            .cogroup(salted_queries.groupBy("shard", "task"))
            .applyInArrow(scan_shard, _RESULT_SCHEMA)
        )
