"""Marketing channel attribution using ordered rules on a session's first touch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlift.functions.numbers import total
from regionlift.functions.reuse import built_once
from regionlift.operators.sessions import SESSION_KEY

DIRECT = "Direct"
OTHER = "Other"
UNASSIGNED = "Unassigned"
# Maximum rulebook size (rules plus their list entries) to inline as a single expression.
INLINE_TERMS = 200


@dataclass(frozen=True)
class ChannelRule:
    """Assigns `channel` to a touch that meets every configured condition. Match values must be lowercase."""

    channel: str
    mediums: tuple[str, ...] = ()
    sources: tuple[str, ...] = ()
    source_words: tuple[str, ...] = ()
    needs_click_id: bool = False

    def matches(self, source: Column, medium: Column) -> Column:
        conditions = []
        if self.needs_click_id:
            conditions.append(F.col("gclid").isNotNull())
        if self.mediums:
            conditions.append(medium.isin(*self.mediums))
        if self.sources:
            conditions.append(source.isin(*self.sources))
        if self.source_words:
            conditions.append(reduce(or_, map(source.contains, self.source_words)))
        return reduce(and_, conditions) if conditions else F.lit(True)


# The mediums and sources that map to each channel, in order of precedence. Source words are matched
# as substrings of the source.
_PAID_SOCIAL_MEDIUMS = (
    "cpc",
    "ppc",
    "paid",
    "paid_social",
    "paidsocial",
    "paid-social",
)
STANDARD_RULES = (
    ChannelRule("Paid Search", needs_click_id=True),
    ChannelRule(
        "Paid Search",
        ("cpc", "ppc", "paidsearch"),
        source_words=("google", "bing", "yahoo", "duckduckgo"),
    ),
    ChannelRule(
        "Paid Social",
        _PAID_SOCIAL_MEDIUMS,
        source_words=(
            "facebook",
            "instagram",
            "meta",
            "pinterest",
            "tiktok",
            "snapchat",
        ),
    ),
    ChannelRule("Paid Social", _PAID_SOCIAL_MEDIUMS, sources=("fb", "ig")),
    ChannelRule("Display", ("display", "banner", "cpm", "interstitial")),
    ChannelRule("Organic Search", ("organic",)),
    ChannelRule("Organic Social", ("social", "social-network", "social-media", "sm")),
    ChannelRule(
        "Organic Social",
        source_words=(
            "facebook",
            "instagram",
            "pinterest",
            "tiktok",
            "linkedin",
            "twitter",
            "t.co",
            "youtube",
        ),
    ),
    ChannelRule("Email", ("email",)),
    ChannelRule("Email", source_words=("mail", "ometria")),
    ChannelRule("Affiliates", ("affiliate", "affiliates")),
    ChannelRule("Referral", ("referral",)),
)
DIRECT_SOURCE = "(direct)"

CHANNELS = (*dict.fromkeys(rule.channel for rule in STANDARD_RULES), DIRECT, OTHER)
# People who saw a TV advert tend to enter the URL directly or search for the brand.
HALO_CHANNELS = (DIRECT, "Organic Search")


def with_channel(
    sessions: DataFrame, rules: Sequence[ChannelRule] = STANDARD_RULES
) -> DataFrame:
    """Add `channel` from the first matching rule, defaulting to Direct for a null or direct source, else Other."""
    return _with_normalised_source_medium(sessions).select(
        *sessions.columns, _build_channel_column(tuple(rules))
    )


@built_once
def _build_channel_column(rules: tuple[ChannelRule, ...]) -> Column:
    is_direct = F.col("src").isNull() | (F.col("src") == DIRECT_SOURCE)
    return _first_matching_channel(
        rules, F.when(is_direct, DIRECT).otherwise(OTHER)
    ).alias("channel")


def _first_matching_channel(rules: Sequence[ChannelRule], default: Column) -> Column:
    source = F.col("_source")
    medium = F.col("_medium")
    return F.coalesce(
        *(F.when(rule.matches(source, medium), rule.channel) for rule in rules), default
    )


def with_rulebook_channel(
    sessions: DataFrame, rulebook: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return each session's `keep_cols` and the `new_channel` assigned by the `rulebook` table.

    A null list in a rule matches anything; an empty list matches nothing. A small rulebook is inlined as one
    expression, like the standard rules; a larger one is joined, which requires a shuffle.
    """

    def normalise_array(array_col: str) -> Column:
        return F.array_distinct(
            F.transform(F.array_compact(array_col), lambda entry: F.lower(entry))
        )

    array_cols = ("mediums", "source_words")
    can_match = reduce(and_, (~F.array_size(name).eqNullSafe(0) for name in array_cols))
    rules = rulebook.withColumns(
        {name: normalise_array(name) for name in array_cols}
    ).filter(can_match)
    term_count = 1 + sum(F.zeroifnull(F.array_size(name)) for name in array_cols)
    if rules.agg(total(term_count)).first()[0] > INLINE_TERMS:
        return _with_joined_rule(
            _with_normalised_source_medium(sessions), rules, keep_cols
        )

    sorted_rules = [
        ChannelRule(
            row.channel,
            tuple(row.mediums or ()),
            (),
            tuple(row.source_words or ()),
            row.needs_gclid,
        )
        for row in sorted(rules.collect(), key=lambda row: row.rule_no)
    ]
    return _with_normalised_source_medium(sessions).select(
        *keep_cols,
        _first_matching_channel(sorted_rules, F.lit(UNASSIGNED)).alias("new_channel"),
    )


def _with_joined_rule(
    sessions: DataFrame, rules: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Assign channels by joining on medium, so a session is checked only against rules for its medium or any medium."""
    any_medium = F.lit(None).cast("string")
    rules_by_medium = rules.select(
        F.struct("rule_no", "channel").alias("rule"),
        "needs_gclid",
        "source_words",
        F.explode(F.coalesce("mediums", F.array(any_medium))).alias("rule_medium"),
    )
    keyed_sessions = sessions.withColumn(
        "lookup", F.explode(F.array("_medium", any_medium))
    )
    join_condition = (
        F.col("lookup").eqNullSafe(F.col("rule_medium"))
        & (
            F.col("source_words").isNull()
            | F.exists("source_words", lambda word: F.col("_source").contains(word))
        )
        & (~F.col("needs_gclid") | F.col("gclid").isNotNull())
    )
    new_channel = F.coalesce(F.min("rule")["channel"], F.lit(UNASSIGNED)).alias(
        "new_channel"
    )
    matched = (
        keyed_sessions.join(rules_by_medium, join_condition, "left")
        .groupBy(*SESSION_KEY, *keep_cols)
        .agg(new_channel)
    )
    return matched.select(*keep_cols, "new_channel")


def _with_normalised_source_medium(sessions: DataFrame) -> DataFrame:
    return sessions.selectExpr(
        "*",
        "lower(coalesce(src, '')) AS _source",
        "lower(coalesce(med, '')) AS _medium",
    )
