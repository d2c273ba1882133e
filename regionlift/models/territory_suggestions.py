"""Suggest territories for unmapped cities using label propagation over shared visitors."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlift.functions.numbers import safe_divide
from regionlift.operators.territories import PLACE, filter_known_home_cities
from regionlift.runtime import stage

_VISITOR_COLUMN = "user_pseudo_id"
# Rounds between checkpoints of the unlabelled visits, which truncate the query plan and shrink the input.
_WAVES_PER_COPY = 2


def suggest_territories(sessions: DataFrame, territory_map: DataFrame) -> DataFrame:
    """Suggest the most strongly linked territory for each unmapped place, with its support and confidence.

    Two places have one link per shared visitor. Mapped places provide the seed labels. In each round
    (`round_no`), places linked to labelled ones take the label with the highest support, until a round
    assigns no new labels. Places that are unreachable from any mapped place get nulls.
    """
    visits = stage(
        filter_known_home_cities(sessions).select(_VISITOR_COLUMN, *PLACE).distinct(),
        "visits",
    )
    labels = territory_map.select(*PLACE, "tv_region")
    unmapped = visits.select(*PLACE).distinct().join(labels, list(PLACE), "left_anti")

    labels_by_round = []
    unlabelled_visits = visits
    for round_no in count(1):
        labelled_visits = unlabelled_visits.join(labels, list(PLACE))
        unlabelled_visits = unlabelled_visits.join(labels, list(PLACE), "left_anti")
        if round_no % _WAVES_PER_COPY == 0:
            unlabelled_visits = stage(unlabelled_visits, "visits")
        new_labels = stage(
            _select_best_labels(labelled_visits, unlabelled_visits).withColumn(
                "round_no", F.lit(round_no)
            ),
            "labels",
        )
        labels_by_round.append(new_labels)
        if new_labels.isEmpty():
            break
        # Neighbours of previously labelled places are already labelled, so only the new labels can propagate.
        labels = new_labels.select(*PLACE, "tv_region")

    return unmapped.join(
        reduce(DataFrame.unionByName, labels_by_round), list(PLACE), "left"
    ).select(
        *PLACE,
        F.col("tv_region").alias("suggested_tv_region"),
        "round_no",
        "support",
        "confidence",
    )


def _select_best_labels(
    labelled_visits: DataFrame, unlabelled_visits: DataFrame
) -> DataFrame:
    """Select the label with the most links for each unlabelled place.

    Each visitor's labelled places are pre-aggregated by territory, so a bot seen everywhere adds one row
    per unlabelled place and territory rather than one per pair of places.
    """
    votes = labelled_visits.groupBy(_VISITOR_COLUMN, "tv_region").agg(
        F.count("*").alias("links")
    )
    support = (
        unlabelled_visits.join(votes, _VISITOR_COLUMN)
        .groupBy(*PLACE, "tv_region")
        .agg(F.sum("links").alias("support"))
    )
    return support.groupBy(*PLACE).agg(
        F.min_by("tv_region", F.struct(-F.col("support"), "tv_region")).alias(
            "tv_region"
        ),
        F.max("support").alias("support"),
        safe_divide(F.max("support"), F.sum("support")).alias("confidence"),
    )
