"""Toxicity scoring: deobfuscate the text, then score it with a lexicon learned from labels.

The lexicon is a sparse logistic regression over the words and word stems in a text. Its weights are
non-negative, so benign words cannot offset an insult. Only text length can lower the score, since longer texts
contain more incidental matches.

Insults tend to co-occur, so a standard fit would learn only enough of them to explain the examples. Each toxic
example is therefore augmented with feature dropout, which makes every insult predictive on its own. See
Wager et al., "Altitude Training: Strong Bounds for Single-Layer Dropout" (2014). Duplicates and near-duplicates
of a text share the weight of one example; otherwise all its benign words would appear predictive.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Mapping, Set
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlift.llm.batches import map_each_value
from regionlift.llm.character_model import fit_character_model
from regionlift.llm.deobfuscation import Deobfuscator
from regionlift.llm.expressions import null_to_empty
from regionlift.llm.minhash import LshBanding, hash_shingles
from regionlift.llm.sampling import sample_by_id
from regionlift.runtime import scratch

THRESHOLD = 0.5
MAX_EXAMPLES = 30_000
STEM_LENGTHS = (3, 4, 5)
GROWTH_ROUNDS, FEATURES_PER_ROUND = 3, 500
LASSO, RIDGE = 0.2, 0.3
THINNED_VIEWS, HIDDEN_SHARE = 5, 0.4

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_TYPICAL_FEATURE_COUNT = 1000
_SHINGLE_WORDS = 5
_NEAR_COPIES = LshBanding(threshold=0.8, recall=0.99, max_hashes=64)
_ERROR_TOLERANCE = 0.01
_CONTINUITY_CORRECTION = 0.5
# Penalties are unscaled at this score statistic. They shrink above it, and grow below it until it hits the floor.
_NOTABLE_STATISTIC, _STATISTIC_FLOOR = 3.0, 0.5
_MAX_SWEEPS, _TOLERANCE = 100, 0.01


def extract_features(restored: str) -> set[str]:
    """Return the words and word prefixes in a deobfuscated text."""
    words = set(_WORD_PATTERN.findall(restored))
    return words.union(*([word[:length] for word in words] for length in STEM_LENGTHS))


def _logistic(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class Lexicon:
    weights: Mapping[str, float]
    intercept: float
    length_weight: float

    def chance(self, features: Set[str]) -> float:
        weight_sum = math.fsum(
            self.weights[feature] for feature in self.weights.keys() & features
        )
        log_length = math.log1p(len(features) / _TYPICAL_FEATURE_COUNT)
        return float(
            _logistic(self.intercept + self.length_weight * log_length + weight_sum)
        )


def _map_deobfuscated(
    text: Column | str,
    character_model: Broadcast,
    func: Callable[[str], Any],
    return_type: str,
) -> Column:
    def build_mapper() -> Callable[[str], Any]:
        deobfuscate = Deobfuscator(character_model.value).restore
        return lambda raw_text: func(deobfuscate(raw_text))

    return map_each_value(null_to_empty(text), build_mapper, return_type)


@dataclass(frozen=True)
class ToxicityModel:
    """A character model and a lexicon, both of bounded size. Inference requires no shuffle.

    Each result depends only on the full text of its row. Null text is treated as empty.
    """

    characters: Broadcast
    lexicon: Lexicon

    def restored(self, text: Column | str) -> Column:
        """Return the lowercased, deobfuscated text."""
        return _map_deobfuscated(text, self.characters, str, "string")

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Empty text scores like a short text with no matches."""
        lexicon = self.lexicon
        return _map_deobfuscated(
            text,
            self.characters,
            lambda restored: lexicon.chance(extract_features(restored)),
            "double",
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit the character model on all `docs`, and the lexicon on at most `max_examples` labelled documents.

    Examples are sampled by a hash of their id. Null labels, null ids and other columns are ignored. Rows with
    the same id are deduplicated by taking the maximum text and the maximum label. If there are no toxic
    examples, no text reaches `THRESHOLD`.
    """
    spark = docs.sparkSession
    character_model = spark.sparkContext.broadcast(fit_character_model(docs, text_col))
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("boolean").alias("toxic")
    ).dropna()
    sample = sample_by_id(
        valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic")),
        valid_labels.count(),
        max_examples,
    )
    labelled = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")
    ).join(F.broadcast(sample), "id")
    repartitioned = labelled.repartition(spark.sparkContext.defaultParallelism, "id")
    deduplicated = repartitioned.groupBy("id", "toxic").agg(F.max("text").alias("text"))
    features_and_buckets = _map_deobfuscated(
        "text",
        character_model,
        _extract_features_and_buckets,
        "struct<features array<string>, buckets array<long>>",
    )
    examples = deduplicated.select(
        F.xxhash64("id").alias("example"),
        "toxic",
        features_and_buckets.alias("described"),
    )
    flattened = examples.select("example", "toxic", "described.*").withColumn(
        "size", F.size("features")
    )
    with scratch(spark, "toxicity") as checkpoint:
        return ToxicityModel(character_model, _fit_lexicon(checkpoint(flattened)))


def _extract_features_and_buckets(restored: str) -> tuple[list[str], np.ndarray]:
    return list(extract_features(restored)), _NEAR_COPIES.buckets(
        hash_shingles(restored, _SHINGLE_WORDS)
    )


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Compute each example's sample weight (`share`) as 1 / the size of its largest same-label LSH bucket."""
    bucket_members = examples.select(
        "example", "toxic", "size", F.explode("buckets").alias("bucket")
    )
    bucket_counts = bucket_members.withColumn(
        "copies", F.count("*").over(Window.partitionBy("bucket", "toxic"))
    )
    return bucket_counts.groupBy("example", "toxic", "size").agg(
        (1 / F.max("copies")).alias("share")
    )


def _fit_lexicon(examples: DataFrame) -> Lexicon:
    """Fit the lexicon by forward feature selection.

    In each round, Spark finds the features that best explain the residuals, then all weights are refitted. The
    driver collects only one small row per example and the ids of the examples containing each candidate feature.
    """
    weighted_examples = _with_sample_weights(examples).toArrow().sort_by("example")
    ids, is_toxic, feature_counts, sample_weights = (
        weighted_examples[name].to_numpy()
        for name in ("example", "toxic", "size", "share")
    )
    model = _ElasticNetLogisticRegression(
        is_toxic, np.log1p(feature_counts / _TYPICAL_FEATURE_COUNT), sample_weights
    )
    for _ in range(GROWTH_ROUNDS):
        candidates = _select_top_features(examples, ids, model)
        if not candidates:
            break
        model.extend(
            {
                feature: np.sort(np.searchsorted(ids, matching_ids))
                for feature, matching_ids in candidates.items()
            }
        )
    return Lexicon(dict(model.weights), *map(float, model.baseline))


def _select_top_features(
    examples: DataFrame, ids: np.ndarray, model: _ElasticNetLogisticRegression
) -> dict[str, np.ndarray]:
    """Return the features with the highest score statistic under the current model, mapped to their example ids."""
    spark = examples.sparkSession
    probabilities = model.chances()
    example_stats = {
        "error": model.targets - probabilities,
        "variance": probabilities * (1 - probabilities),
        "share": model.shares,
    }
    residuals = pa.table({"example": ids, **example_stats})
    large_residuals = spark.createDataFrame(residuals).filter(
        F.abs("error") > _ERROR_TOLERANCE * bool(model.weights)
    )

    def explode_features(df: DataFrame) -> DataFrame:
        return df.withColumn("feature", F.explode("features"))

    grouped = explode_features(
        examples.join(F.broadcast(large_residuals), "example")
    ).groupBy("feature")
    feature_stats = grouped.agg(
        *(
            F.sum(F.col("share") * F.col(name)).alias(name)
            for name in ("error", "variance")
        )
    )
    statistic = F.round(
        (F.col("error") - _CONTINUITY_CORRECTION) / F.sqrt(F.col("variance") + 1), 6
    )
    top_features = (
        feature_stats.filter(statistic > 0)
        .orderBy(F.desc(statistic), "feature")
        .limit(FEATURES_PER_ROUND)
    )

    occurrences = explode_features(examples).join(
        F.broadcast(top_features.select("feature")), "feature"
    )
    inverted_index = (
        occurrences.groupBy("feature")
        .agg(F.collect_list("example").alias("examples"))
        .toArrow()
        .sort_by("feature")
    )
    return {
        name.as_py(): matching_ids.values.to_numpy()
        for name, matching_ids in zip(
            inverted_index["feature"], inverted_index["examples"]
        )
    }


@dataclass(frozen=True)
class _Feature:
    """The indices of the training views that contain a feature, and its penalty factor."""

    views: np.ndarray
    cost: float


class _ElasticNetLogisticRegression:
    """Non-negative, adaptive elastic-net logistic regression on binary features, fitted by coordinate descent.

    The training rows (views) are the original examples followed by dropout copies of the toxic ones. Each
    example's sample weight is split evenly across its views.
    """

    def __init__(
        self, is_toxic: np.ndarray, log_lengths: np.ndarray, sample_weights: np.ndarray
    ):
        self.targets = is_toxic.astype(float)
        self.shares = sample_weights
        self.weights: dict[str, float] = {}
        self._features: dict[str, _Feature] = {}
        self._toxic_rows = np.flatnonzero(is_toxic)
        source_rows = np.append(
            np.arange(len(is_toxic)), np.repeat(self._toxic_rows, THINNED_VIEWS)
        )
        self._labels = self.targets[source_rows]
        self._view_shares = sample_weights[source_rows] / (
            1 + THINNED_VIEWS * self._labels
        )
        self._design = np.column_stack(
            [np.ones(len(source_rows)), log_lengths[source_rows]]
        )
        self._prior = np.array(
            [
                math.log(
                    (sample_weights @ self.targets + 1)
                    / (sample_weights @ (1 - self.targets) + 10)
                ),
                0.0,
            ]
        )
        self.baseline = self._prior.copy()
        self._margins = self._design @ self.baseline

    def chances(self) -> np.ndarray:
        """Return the current predicted probability for each original example, without dropout."""
        return _logistic(self._margins[: len(self.targets)])

    def extend(self, rows_by_feature: Mapping[str, np.ndarray]) -> None:
        """Add features, given the row indices that contain each, then refit and prune zero-weight features."""
        self._features |= {
            name: self._feature(name, rows) for name, rows in rows_by_feature.items()
        }
        update_order = sorted(
            self._features, key=lambda name: (self._features[name].cost, name)
        )
        for _ in range(_MAX_SWEEPS):
            step_sizes = list(map(self._step_feature, update_order))
            if max(self._step_baseline(), *step_sizes) < _TOLERANCE:
                break
        self.weights = {
            name: weight for name, weight in self.weights.items() if weight > 0
        }
        self._features = {name: self._features[name] for name in self.weights}

    def _feature(self, name: str, rows: np.ndarray) -> _Feature:
        toxic_ranks = np.searchsorted(self._toxic_rows, rows[self.targets[rows] > 0])
        dropout_views = (
            len(self.targets)
            + THINNED_VIEWS * toxic_ranks[:, None]
            + np.arange(THINNED_VIEWS)
        )
        keep_mask = (
            np.random.default_rng(zlib.crc32(name.encode())).random(dropout_views.shape)
            >= HIDDEN_SHARE
        )
        base_rate = _logistic(self._prior[0])
        sample_weights = self.shares[rows]
        residual_sum = (
            sample_weights @ (self.targets[rows] - base_rate) - _CONTINUITY_CORRECTION
        )
        statistic = residual_sum / math.sqrt(
            sample_weights.sum() * base_rate * (1 - base_rate) + 1
        )
        return _Feature(
            np.append(rows, dropout_views[keep_mask]),
            _NOTABLE_STATISTIC / max(statistic, _STATISTIC_FLOOR),
        )

    def _errors_and_variances(
        self, views: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        sample_weights = self._view_shares[views]
        probabilities = _logistic(self._margins[views])
        return sample_weights * (
            self._labels[views] - probabilities
        ), sample_weights * probabilities * (1 - probabilities)

    def _step_feature(self, name: str) -> float:
        feature = self._features[name]
        weight = self.weights.get(name, 0.0)
        residuals, variances = self._errors_and_variances(feature.views)
        gradient = residuals.sum() - feature.cost * (LASSO + RIDGE * weight)
        step = float(
            max(
                min(gradient / (variances.sum() + feature.cost * RIDGE), 1.0),
                -1.0,
                -weight,
            )
        )
        if step:
            self.weights[name] = weight + step
            self._margins[feature.views] += step
        return abs(step)

    def _step_baseline(self) -> float:
        residuals, variances = self._errors_and_variances(slice(None))
        gradient = self._design.T @ residuals - (self.baseline - self._prior)
        step = np.linalg.solve(
            self._design.T * variances @ self._design + np.eye(2), gradient
        )
        step /= max(np.abs(step).max(), 1.0)
        self.baseline += step
        self._margins += self._design @ step
        return np.abs(step).max()
