"""Secret detection: credentials matching known patterns, and long tokens that pass randomness tests.

Randomness thresholds are fitted on the whole corpus, per encoding and length class, to limit false
positives from ordinary identifiers. Only texts containing a candidate token are sent to Python workers.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlift.llm import spans
from regionlift.llm.batches import map_each_value
from regionlift.llm.expressions import null_to_empty
from regionlift.llm.randomness import infer_encoding, randomness_p_value

Stratum = tuple[str, int]

# Secret formats that are always reported, as (candidate regex, validation regex).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]++""",
        r"""^[^:=]++[:=] *+["']?+.{6}""",
    ),
    "access": ("AKIA[A-Z0-9]{16,}+", ""),
    "hex": ("[0-9a-f]{24,}+", ""),
}
RANDOM_KIND = "random"
FALSE_DISCOVERY_RATE = 0.05
LENGTH_CLASSES = (16, 20, 24, 32, 48, 64, 128)
P_VALUE_LEVELS = (
    0.0001,
    0.0003,
    0.001,
    0.003,
    0.01,
    0.02,
    0.05,
    0.1,
    0.2,
    0.3,
    0.4,
    0.5,
)

_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
# A long run of key characters that is not a plain word or number. The regex behaves the same in Java and Python.
_CANDIDATE_PATTERN = f"(?<!{_KEY_CHAR_PATTERN})(?={_KEY_CHAR_PATTERN}{{{LENGTH_CLASSES[0]}}})(?={_KEY_CHAR_PATTERN}*?(?:[0-9]|[a-z][A-Z]))(?={_KEY_CHAR_PATTERN}*?[A-Za-z]){_KEY_CHAR_PATTERN}++"


def _score_token(token: str) -> tuple[str | None, int, float]:
    """Return a token's encoding, the lower bound of its length class, and its p-value."""
    encoding = infer_encoding(token)
    length_class = LENGTH_CLASSES[bisect_right(LENGTH_CLASSES, len(token)) - 1]
    return (
        encoding,
        length_class,
        randomness_p_value(token, encoding) if encoding else 0.0,
    )


def fit_thresholds(
    docs_df: DataFrame, text_col: str = "text", max_fdr: float = FALSE_DISCOVERY_RATE
) -> dict[Stratum, float]:
    """Fit the minimum p-value for reporting a token, per encoding and length class.

    Tokens are deduplicated across the corpus. Only a histogram is collected to the driver, and its size is
    bounded by the encodings, `LENGTH_CLASSES` and `P_VALUE_LEVELS`. Empty input yields no thresholds.
    """
    tokens_df = docs_df.select(
        F.explode(F.regexp_extract_all(text_col, F.lit(_CANDIDATE_PATTERN), 0)).alias(
            "token"
        )
    ).distinct()
    test_result = map_each_value(
        "token", lambda: _score_token, "struct<encoding string, length int, p double>"
    )
    p_value_bucket = F.array_max(
        F.filter(F.lit(list(P_VALUE_LEVELS)), lambda level: level <= F.col("test.p"))
    )
    histogram_df = (
        tokens_df.select(test_result.alias("test"))
        .groupBy("test.encoding", "test.length", p_value_bucket)
        .count()
    )

    counts_by_stratum: dict[Stratum, Counter] = defaultdict(Counter)
    for encoding, length_class, bucket, count in histogram_df.collect():
        if bucket is not None:
            counts_by_stratum[encoding, length_class][bucket] = count
    return {
        stratum: _select_threshold(counts, max_fdr)
        for stratum, counts in counts_by_stratum.items()
    }


def _select_threshold(counts: Counter, max_fdr: float) -> float:
    """Return the lowest p-value level whose estimated false discovery rate is at most `max_fdr`.

    P-values are uniform for random tokens and cluster near 0 for ordinary ones. The count above the highest
    level therefore estimates the number of random tokens (Storey, 2002), and any excess above a lower level
    counts as false positives. The estimate is raised by two standard errors so that sampling noise does not
    hide the keys in a small stratum.
    """
    top_bucket_count = counts[P_VALUE_LEVELS[-1]]
    estimated_random_count = (
        top_bucket_count + 2 * math.sqrt(top_bucket_count + 1)
    ) / (1 - P_VALUE_LEVELS[-1])

    def is_within_fdr(level: float) -> bool:
        num_reported = sum(count for bucket, count in counts.items() if bucket >= level)
        return (
            num_reported - estimated_random_count * (1 - level)
            <= max_fdr * num_reported
        )

    return min(filter(is_within_fdr, P_VALUE_LEVELS))


def find_secrets(text: Column | str, thresholds: Mapping[Stratum, float]) -> Column:
    """Return all spans containing secrets, sorted by start offset and then by `SECRET_PATTERNS` order.

    Pattern matches score 1. Random tokens score their p-value and are reported even if a pattern also matches
    them. Strata without a threshold default to the lowest p-value level. Null and empty texts return an empty
    array. Identical texts give identical results, regardless of other columns.
    """
    text = null_to_empty(text)

    def find_pattern_spans(kind: str, pattern: str, validation_pattern: str) -> Column:
        valid_matches = F.filter(
            spans.matches(text, pattern),
            lambda match: match["value"].rlike(validation_pattern),
        )
        return F.transform(
            valid_matches, lambda match: spans.make_span(match, kind, F.lit(1.0))
        )

    def find_random_spans(doc_text: str) -> list[tuple]:
        findings = []
        for token in re.finditer(_CANDIDATE_PATTERN, doc_text):
            encoding, length_class, p_value = _score_token(token[0])
            if p_value >= thresholds.get((encoding, length_class), P_VALUE_LEVELS[0]):
                findings.append((*token.span(), RANDOM_KIND, p_value))
        return findings

    random_spans = map_each_value(
        F.when(text.rlike(_CANDIDATE_PATTERN), text).otherwise(""),
        lambda: find_random_spans,
        spans.SPANS_SCHEMA,
    )
    return spans.sort_spans(
        F.concat(
            *(
                find_pattern_spans(kind, *patterns)
                for kind, patterns in SECRET_PATTERNS.items()
            ),
            random_spans,
        )
    )


def mask_secrets(
    docs_df: DataFrame, thresholds: Mapping[Stratum, float], text_col: str = "text"
) -> DataFrame:
    """Replace each secret with a placeholder such as `<ACCESS>`. Null texts and other columns are unchanged."""
    findings_df = docs_df.select(
        F.struct("*").alias("row"), find_secrets(text_col, thresholds).alias("found")
    )
    masked_row = F.col("row").withField(
        text_col, spans.mask_spans(F.col("row")[text_col], F.col("found"))
    )
    return findings_df.select(masked_row.alias("row")).select("row.*")
