"""Subtractable document fingerprints: invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each digest is inserted into one cell in each of three subtables. Subtracting the tables of two versions cancels
their shared paragraphs, and peeling pure cells (those holding a single digest) recovers the rest. See Eppstein
et al., "What's the Difference? Efficient Set Reconciliation without Prior Context" (2011).

A sketch is stored as a sorted array of non-empty cells, so the digest count bounds its size at any width.
All operations are row-level Column expressions: there is no shuffle and no dependency on other columns or rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionlift.llm.expressions import let, null_to_empty

NUM_SUBTABLES = 3
# Cells per subtable. Fingerprints use the first width, which can decode up to about 30 differing paragraphs.
SKETCH_WIDTHS = tuple(16 * 4**attempt for attempt in range(12))


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct 64-bit digests of a text's trimmed, non-blank lines. Null text yields an empty array."""
    paragraphs = F.transform(
        F.split(null_to_empty(text), "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    return F.array_distinct(
        F.transform(
            F.array_remove(paragraphs, ""), lambda paragraph: F.xxhash64(paragraph)
        )
    )


def _make_cell(
    index: Column, count: Column, digests: Column, checksum: Column
) -> Column:
    return F.struct(
        index.alias("index"),
        count.alias("count"),
        digests.alias("digests"),
        checksum.alias("check"),
    )


def _build_cell_updates(digest: Column, count: Column, width: Column) -> Column:
    """Build one cell update per subtable to insert (`count` = 1) or remove (`count` = -1) a digest."""
    indexes = (
        subtable * width + F.pmod(F.xxhash64(digest, F.lit(subtable)), width)
        for subtable in range(NUM_SUBTABLES)
    )
    return F.array(
        *(_make_cell(index, count, digest, F.xxhash64(digest)) for index in indexes)
    )


def _merge_cell_updates(updates: Column) -> Column:
    """Merge cell updates into a sketch by summing counts and XORing digests and checksums."""

    def merge_cells(a: Column, b: Column) -> Column:
        xor_fields = (a[field].bitwiseXOR(b[field]) for field in ("digests", "check"))
        return _make_cell(a["index"], a["count"] + b["count"], *xor_fields)

    def aggregate_by_cell(sorted_updates: Column) -> Column:
        def mark_group_end(update: Column, i: Column) -> Column:
            return F.when(
                F.get(sorted_updates, i + 1)["index"] == update["index"], 0
            ).otherwise(i + 1)

        def merge_group(start: Column, end: Column) -> Column:
            merged = F.aggregate(
                F.slice(sorted_updates, start + 2, end - start - 1),
                sorted_updates[start],
                merge_cells,
            )
            return F.when(end - start == 1, sorted_updates[start]).otherwise(merged)

        return let(
            F.array_remove(F.transform(sorted_updates, mark_group_end), 0),
            lambda ends: F.zip_with(
                F.slice(F.concat(F.array(F.lit(0)), ends), 1, F.size(ends)),
                ends,
                merge_group,
            ),
        )

    return F.filter(
        let(F.sort_array(updates), aggregate_by_cell),
        lambda cell: (cell["count"] != 0) | (cell["check"] != 0),
    )


def build_sketch(digests: Column, width: Column) -> Column:
    """Build a sketch from distinct digests, with `width` cells per subtable."""
    return _merge_cell_updates(
        F.flatten(
            F.transform(
                digests, lambda digest: _build_cell_updates(digest, F.lit(1), width)
            )
        )
    )


def subtract_sketches(new: Column, old: Column) -> Column:
    """Return the sketch of the symmetric difference of two equal-width sketches. Digests only in `old` count as -1."""
    negated = F.transform(
        old,
        lambda cell: _make_cell(
            cell["index"], -cell["count"], cell["digests"], cell["check"]
        ),
    )
    return _merge_cell_updates(F.concat(new, negated))


def decode_sketch(cells: Column, width: Column) -> Column:
    """Decode a difference sketch into `added` and `removed` digests, and report whether decoding is `complete`.

    Each round peels the digests of all pure cells. Any round that makes progress permanently empties a cell,
    so the number of cells bounds the number of rounds needed.
    """

    def make_state(remaining: Column, decoded: Column, is_stalled: Column) -> Column:
        return F.struct(
            remaining.alias("left"), decoded.alias("found"), is_stalled.alias("stuck")
        )

    def find_pure_digests(remaining: Column) -> Column:
        pure_cells = F.filter(
            remaining,
            lambda cell: (F.abs(cell["count"]) == 1)
            & (cell["check"] == F.xxhash64(cell["digests"])),
        )
        signed_digests = F.transform(
            pure_cells,
            lambda cell: F.struct(
                cell["digests"].alias("digest"), cell["count"].alias("sign")
            ),
        )
        return let(
            F.sort_array(signed_digests),
            lambda entries: F.filter(
                entries,
                lambda entry, i: ~entry["digest"].eqNullSafe(
                    F.get(entries, i - 1)["digest"]
                ),
            ),
        )

    def run_peeling_round(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            removals = F.flatten(
                F.transform(
                    pure_digests,
                    lambda entry: _build_cell_updates(
                        entry["digest"], -entry["sign"], width
                    ),
                )
            )
            next_state = make_state(
                _merge_cell_updates(F.concat(state["left"], removals)),
                F.concat(state["found"], pure_digests),
                F.lit(False),
            )
            return F.when(F.size(pure_digests) > 0, next_state).otherwise(
                make_state(state["left"], state["found"], F.lit(True))
            )

        return F.when(state["stuck"], state).otherwise(
            let(find_pure_digests(state["left"]), remove_digests)
        )

    def build_result(final_state: Column) -> Column:
        def get_digests_by_sign(sign: int) -> Column:
            return F.sort_array(
                F.filter(final_state["found"], lambda entry: entry["sign"] == sign)[
                    "digest"
                ]
            )

        return F.struct(
            get_digests_by_sign(1).alias("added"),
            get_digests_by_sign(-1).alias("removed"),
            (F.size(final_state["left"]) == 0).alias("complete"),
            width.alias("width"),
        )

    empty_digests = F.array().cast("array<struct<digest bigint, sign int>>")
    return let(
        cells,
        lambda sketch: F.aggregate(
            sketch,
            make_state(sketch, empty_digests, F.lit(False)),
            run_peeling_round,
            build_result,
        ),
    )


def build_version(text: Column | str) -> Column:
    """Build the struct used to diff a full text: its paragraph `digests` and their minimum-width `sketch`."""
    return let(
        paragraph_digests(text),
        lambda digests: F.struct(
            digests.alias("digests"),
            build_sketch(digests, F.lit(SKETCH_WIDTHS[0])).alias("sketch"),
        ),
    )


def diff_versions(old: Column, new: Column) -> Column:
    """Return the paragraph digests `added` and `removed` between two `build_version` structs, and their `likeness`.

    If decoding stalls, both sketches are rebuilt at four times the width until it is `complete`; `width` reports
    the width that succeeded. `likeness` is the Jaccard similarity of the paragraph sets, so order and duplicates
    are ignored. Two texts without paragraphs have a similarity of 1.
    """

    def compute_diff(versions: Column) -> Column:
        old_version = versions[0]
        new_version = versions[1]

        def retry_if_incomplete(result: Column, width: Column) -> Column:
            wider_sketch = subtract_sketches(
                build_sketch(new_version["digests"], width),
                build_sketch(old_version["digests"], width),
            )
            return F.when(result["complete"], result).otherwise(
                decode_sketch(wider_sketch, width)
            )

        def add_similarity(result: Column) -> Column:
            old_count = F.size(old_version["digests"])
            similarity = F.try_divide(
                old_count - F.size(result["removed"]),
                old_count + F.size(result["added"]),
            )
            return result.withField("likeness", F.coalesce(similarity, F.lit(1.0)))

        initial_result = decode_sketch(
            subtract_sketches(new_version["sketch"], old_version["sketch"]),
            F.lit(SKETCH_WIDTHS[0]),
        )
        return F.aggregate(
            F.lit(list(SKETCH_WIDTHS[1:])),
            initial_result,
            retry_if_incomplete,
            add_similarity,
        )

    return let(F.array(old, new), compute_diff)


def compute_fingerprint(version: Column) -> Column:
    """Serialise a version's sketch as a string of bounded length. Identical texts have identical fingerprints."""
    cells = F.transform(
        version["sketch"],
        lambda cell: F.concat_ws(
            ":",
            cell["index"],
            cell["count"],
            F.hex(cell["digests"]),
            F.hex(cell["check"]),
        ),
    )
    return F.concat_ws(" ", F.lit(f"{NUM_SUBTABLES}x{SKETCH_WIDTHS[0]}"), cells)


def diff_fingerprints(old_fingerprint: Column, new_fingerprint: Column) -> Column:
    """Diff two stored fingerprints without their source texts. Only incomplete results need `diff_versions`."""

    def parse_fingerprint(fingerprint: Column) -> Column:
        fields = F.transform(
            F.regexp_extract_all(fingerprint, F.lit(r" (\S+)")),
            lambda cell: F.split(cell, ":"),
        )
        return F.transform(
            fields,
            lambda f: _make_cell(
                f[0].cast("long"),
                f[1].cast("int"),
                *(F.conv(f[i], 16, -10).cast("long") for i in (2, 3)),
            ),
        )

    return decode_sketch(
        subtract_sketches(
            parse_fingerprint(new_fingerprint), parse_fingerprint(old_fingerprint)
        ),
        F.lit(SKETCH_WIDTHS[0]),
    )
