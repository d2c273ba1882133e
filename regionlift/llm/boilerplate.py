"""Boilerplate removal: drop lines that appear on too large a fraction of a site's pages.

Only line hashes are counted, and counts are partially aggregated in each task before the shuffle, so neither a
huge site nor a very common line causes skew. Regardless of its page count, a site has at most 1 / ratio times as
many frequent lines as its average page has lines. They therefore fit in one row, which is joined to each page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlift.llm.expressions import find_floor_index, let
from regionlift.runtime import Stager, scratch, stage

MAX_RATIO = 0.02
MIN_PAGES = 5


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without a leading `www.`, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null for a blank line."""
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int, stager: Stager
) -> DataFrame:
    """Return one row per `site` that has frequent lines, with their sorted hashes in `frequent`."""
    hashes = F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    page_lines = pages.select("site", F.explode(hashes).alias("line")).dropna()
    line_counts = (
        page_lines.groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    site_counts = stager(
        pages.groupBy("site")
        .agg(F.count("*").alias("site_pages"))
        .filter(F.col("site_pages") >= min_pages)
    )
    frequent_lines = line_counts.join(site_counts, "site").filter(
        F.col("pages") / F.col("site_pages") > max_ratio
    )
    return (
        stager(frequent_lines)
        .groupBy("site")
        .agg(F.sort_array(F.collect_list("line")).alias("frequent"))
    )


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines that appear on more than `max_ratio` of their host's pages.

    A line must also appear on at least `min_pages` pages, otherwise a small site would lose all its content.
    Lines are trimmed for comparison and counted once per page. Blank lines and lines exactly at the ratio are kept.

    All rows and columns are preserved. A `lines_dropped` column is added, replacing any column of that name.
    Every row counts as a page, including duplicates and rows with null text. Null text stays null, a page
    containing only boilerplate becomes empty, and pages without a host are unchanged.
    """
    site = F.xxhash64(host).alias("site")
    pages_with_host = pages.filter(F.isnotnull(host)).select(
        site, F.col(text).alias("text")
    )
    # Staged join inputs have a known size, so Spark broadcasts them if small and otherwise splits skewed partitions.
    with scratch(pages.sparkSession, "line-counts") as stager:
        frequent_lines = stage(
            _find_frequent_lines(pages_with_host, max_ratio, min_pages, stager),
            "frequent-lines",
        )

    def is_content_line(line: Column) -> Column:
        frequent_hashes = F.col("frequent")
        return let(
            _line_hash(line),
            lambda line_hash: ~frequent_hashes[
                find_floor_index(frequent_hashes, line_hash)
            ].eqNullSafe(line_hash),
        )

    def update_page(new_text: Column, num_dropped: Column) -> Column:
        return (
            F.col("page")
            .withField(text, new_text)
            .withField("lines_dropped", num_dropped)
        )

    def clean_page(lines: Column) -> Column:
        content_lines = F.filter(lines, is_content_line)
        return let(
            content_lines,
            lambda content: update_page(
                F.array_join(content, "\n"), F.size(lines) - F.size(content)
            ),
        )

    original_text = F.col("page")[text]
    passthrough = F.when(
        F.isnull("frequent") | F.isnull(original_text),
        update_page(original_text, F.lit(0)),
    )
    joined = pages.select(F.struct("*").alias("page"), site).join(
        frequent_lines, "site", "left"
    )
    return joined.select(
        passthrough.otherwise(let(F.split(original_text, "\n"), clean_page)).alias(
            "page"
        )
    ).select("page.*")
