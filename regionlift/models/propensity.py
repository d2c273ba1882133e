"""Predict a session's purchase probability from its acquisition and engagement features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlift.functions.numbers import total
from regionlift.operators.events import is_event_named
from regionlift.operators.marts import label_sessions
from regionlift.operators.sessions import SESSION_KEY, filter_known_visitors, roll_up
from regionlift.runtime import materialize

FEATURES = ("channel", "tv_region", "is_new_user", "device", "page_views", "item_views")
# Counts up to this value get their own bin; larger ones use power-of-two bins, which lets the
# model learn that hundreds of views indicate a bot rather than high purchase intent.
_MAX_EXACT_COUNT = 3
# Number of feature hashing buckets. Real exports have fewer than a hundred distinct feature values.
NUM_COEFFICIENTS = 1 << 16
# Precision of the zero-mean prior on each coefficient, which regularises rare feature values.
_PRIOR_PRECISION = 4.0


def session_features(events: DataFrame, territory_map: DataFrame) -> DataFrame:
    """Return known visitors' sessions with the model's categorical features and the `bought` label."""
    sessions = roll_up(
        events,
        F.max("device").alias("device"),
        _bin_count(F.count_if(is_event_named("page_view"))).alias("page_views"),
        _bin_count(F.count_if(is_event_named("view_item"))).alias("item_views"),
    )
    has_purchase = (F.col("transactions") > 0).cast("int").alias("bought")
    return filter_known_visitors(label_sessions(sessions, territory_map)).select(
        *SESSION_KEY, *FEATURES, has_purchase
    )


@dataclass(frozen=True)
class PropensityModel:
    """A logistic regression that predicts purchases from categorical feature values such as `device=mobile`."""

    base_rate: float
    regression: PipelineModel | None

    @classmethod
    def fit(
        cls, features: DataFrame, num_coefficients: int = NUM_COEFFICIENTS
    ) -> PropensityModel:
        """Fit on distinct feature and label combinations weighted by count, so the traffic is scanned only once."""
        training_data = materialize(
            features.groupBy(*FEATURES, "bought")
            .count()
            .withColumn("traits", _traits())
        )
        num_sessions, num_conversions = training_data.agg(
            total("count"), total(F.col("count") * F.col("bought"))
        ).first()
        base_rate = (num_conversions + 0.5) / (num_sessions + 1)
        if num_conversions in (0, num_sessions):
            return cls(base_rate, None)

        hasher = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=num_coefficients
        )
        classifier = LogisticRegression(
            labelCol="bought",
            weightCol="count",
            regParam=_PRIOR_PRECISION / num_sessions,
            standardization=False,
            tol=1e-4,
        )
        return cls(base_rate, Pipeline(stages=[hasher, classifier]).fit(training_data))

    def score(self, features: DataFrame) -> DataFrame:
        """Add each session's predicted purchase probability as `score`. Unseen feature values have no effect."""
        if self.regression is None:
            return features.withColumn("score", F.lit(self.base_rate))
        predictions = self.regression.transform(
            features.withColumn("traits", _traits())
        )
        return predictions.select(
            *features.columns, vector_to_array(F.col("probability"))[1].alias("score")
        )


def predict_daily_orders(features: DataFrame) -> DataFrame:
    """Fit a model on all `features` and return the expected number of converting sessions per date and territory.

    Predictions use every session rather than the few that converted, so they are far less noisy.
    """
    scored = PropensityModel.fit(features).score(features)
    return scored.groupBy(F.col("dt").alias("date"), "tv_region").agg(
        F.sum("score").alias("predicted_orders")
    )


def _bin_count(count: Column) -> Column:
    return F.when(count <= _MAX_EXACT_COUNT, count).otherwise(
        F.pow(2, F.floor(F.log2(count))).cast("long")
    )


def _encode_feature(name: str) -> Column:
    return F.concat_ws("=", F.lit(name), F.col(name).cast("string"))


def _traits() -> Column:
    return F.array(*map(_encode_feature, FEATURES))
