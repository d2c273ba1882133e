"""Find, format and mask text spans using Spark built-in functions.

A span is `struct<start, end, kind, score>`. Offsets are zero-based code point indices, and the end is exclusive.
No step rescans the text from the start to locate an offset, so long texts with many spans stay cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionlift.llm.expressions import let, prefix_scan

SPANS_SCHEMA = "array<struct<start int, end int, kind string, score double>>"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each match has its `start`, `end` and `value`, and the text `before` and `after` it up to the adjacent match.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        match_structs = let(
            F.split(text, pattern), lambda gaps: build_match_structs(values, gaps)
        )
        return F.when(F.size(values) > 0, match_structs).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)


def make_span(match: Column, kind: str, score: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        score.alias("score"),
    )


def sort_spans(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable."""
    keyed_spans = F.transform(
        spans,
        lambda span, i: F.struct(
            span["start"].alias("start"), i.alias("i"), span.alias("span")
        ),
    )
    return F.sort_array(keyed_spans)["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def build_audit_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build audit columns that omit the matched text: a count per base kind, a digest of those spans, and all offsets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with `<KIND>`. Spans must be sorted by start offset. Null text stays null.

    Overlapping spans are merged and masked with the first span's kind.
    """

    def apply_masks(
        sorted_spans: Column, utf32_bytes: Column, running_max_end: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so locating an offset needs no scan. Prepending a BOM preserves a leading U+FEFF.
            return F.decode(
                F.concat(
                    F.lit(_BYTE_ORDER_MARK),
                    utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_masked_segment(span: Column, i: Column) -> Column:
            mask = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= running_max_end[i],
                F.concat(slice_text(running_max_end[i], span["start"]), mask),
            )

        suffix = slice_text(F.element_at(running_max_end, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_masked_segment), ""), suffix
        )

    def mask_if_nonempty(sorted_spans: Column) -> Column:
        running_max_end = F.concat(
            F.array(F.lit(0)),
            prefix_scan(sorted_spans["end"], lambda a, b: F.greatest(a, b)),
        )
        bindings = F.struct(
            F.encode(text, "UTF-32").alias("wide"), running_max_end.alias("covered")
        )
        masked_text = let(
            bindings,
            lambda bound: apply_masks(sorted_spans, bound["wide"], bound["covered"]),
        )
        return F.when(F.size(sorted_spans) > 0, masked_text).otherwise(text)

    return let(spans, mask_if_nonempty)
