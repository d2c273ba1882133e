"""Test removal of boilerplate lines that are frequent within a site. All pages are synthetic."""

from regionlift.llm import queries, statements
from regionlift.llm.boilerplate import drop_boilerplate, extract_host
from tests.comparing import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    run_sql_on_documents,
    table,
    with_clashing_columns,
)

PAGES_SCHEMA = "doc_id long, source string, text string"


def run_drop_boilerplate(pages_df, **kwargs):
    return [
        (row.text, row.lines_dropped)
        for row in drop_boilerplate(pages_df, **kwargs).orderBy("doc_id").collect()
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.without_boilerplate(spark, sample_dir).toArrow()
    assert any(result["lines_dropped"].to_pylist())
    assert_same_table(
        result, run_sql_on_documents(statements.WITHOUT_BOILERPLATE, sample_dir)
    )


def test_line_frequency_is_computed_per_site(spark):
    shop_texts = [
        "menu\none\n\n menu \r",
        "menu\nhalf",
        "menu",
        "half\nsolo\nsolo\nsolo",
    ]
    blog_texts = ["menu\na", "b", "c", "d"]
    rows = (
        [("shop", text) for text in shop_texts]
        + [("blog", text) for text in blog_texts]
        + [("tiny", "menu")]
    )
    pages_df = table(spark, [(i, *row) for i, row in enumerate(rows)], PAGES_SCHEMA)
    expected = [
        ("one\n", 2),
        ("half", 1),
        ("", 1),
        *((text, 0) for text in [shop_texts[3], *blog_texts, "menu"]),
    ]
    assert run_drop_boilerplate(pages_df, max_ratio=0.5, min_pages=2) == expected


def test_groups_by_host_extracted_from_url(spark):
    urls = [
        "https://WWW.shop.example/a",
        "http://shop.example:80/b?x=1",
        "https://blog.example/",
        "no address",
        None,
    ]
    pages_df = table(
        spark,
        [(i, url, f"menu\n{i}") for i, url in enumerate(urls)],
        "doc_id long, url string, text string",
    )
    assert [
        lines_dropped
        for _, lines_dropped in run_drop_boilerplate(
            pages_df, host=extract_host("url"), min_pages=2
        )
    ] == [1, 1, 0, 0, 0]


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "s", "menu\na"),
        (1, "s", "menu\na"),
        (1, "s", "b\nmenu"),
        (None, "s", "c\nd\nmenu"),
        (2, None, "menu"),
    ]
    pages_df = with_clashing_columns(
        table(spark, rows, PAGES_SCHEMA), "frequent", "page", "site", "lines_dropped"
    )
    result_df = drop_boilerplate(pages_df, min_pages=3)
    assert result_df.columns == pages_df.columns
    actual = sorted(
        (row.text, row.lines_dropped, row.frequent) for row in result_df.collect()
    )
    assert actual == [
        ("a", 1, "kept"),
        ("a", 1, "kept"),
        ("b", 1, "kept"),
        ("c\nd", 1, "kept"),
        ("menu", 0, "kept"),
    ]


def test_handles_edge_case_texts_long_texts_and_empty_input(spark):
    assert run_drop_boilerplate(make_documents(spark, EDGE_CASE_TEXTS)) == [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]
    boilerplate = "\n".join(map(str, range(20_000)))
    long_pages_df = make_documents(spark, [f"{boilerplate}\nown {i}" for i in range(5)])
    assert run_drop_boilerplate(long_pages_df) == [
        (f"own {i}", 20_000) for i in range(5)
    ]
    assert run_drop_boilerplate(make_documents(spark, [])) == []
