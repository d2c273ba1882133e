"""Tests for the pipeline stages on a synthetic corpus containing toxic text, boilerplate, duplicates and PII."""

import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from regionlift.llm import queries
from regionlift.llm.tables import SCHEMAS
from regionlift.llm.vocabularies import packed, get_tokenizer_path
from regionlift.runtime import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    table,
    with_clashing_columns,
)

DOCUMENT_BODIES = [" ".join(generate_words(seed, 80)) for seed in range(120)]
TOXIC_DOC_IDS = range(0, 120, 4)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [
        f"{body} idiot" if i in TOXIC_DOC_IDS else f"{body}\nAll about us"
        for i, body in enumerate(DOCUMENT_BODIES)
    ]
    texts += [
        DOCUMENT_BODIES[1],
        f"{DOCUMENT_BODIES[2]} too",
        f"{DOCUMENT_BODIES[0][:200]} 1d10t",
        "write to ann@mail.example now",
        None,
    ]
    labels = [(i, 1, int(i in TOXIC_DOC_IDS)) for i in range(len(DOCUMENT_BODIES))]
    path = tmp_path_factory.mktemp("corpus")
    make_documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    table(spark, labels, SCHEMAS["labels"]).write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))


def test_applies_all_stages(spark, folder, tokenizer):
    expected_texts = {
        i: body for i, body in enumerate(DOCUMENT_BODIES) if i not in TOXIC_DOC_IDS
    } | {123: "write to <EMAIL> now", 124: ""}
    checksums = [
        (i, zlib.crc32(packed([*tokenizer.encode(text).ids, 1])))
        for i, text in expected_texts.items()
    ]
    assert (
        sorted(
            (row.doc_id, row.ids_crc32)
            for row in corpus_pipeline.run(spark, folder).collect()
        )
        == checksums
    )


def run_pipeline_stages(spark, docs_df, data_dir):
    row_counts = []
    for name, transform in corpus_pipeline.STAGES:
        docs_df = stage(
            transform(
                spark,
                with_clashing_columns(docs_df, "score", "length", "lines_dropped"),
                data_dir,
            ),
            name,
        )
        rows = docs_df.collect()
        row_counts.append(len(rows))
        if name != "packing":
            assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
            assert all(
                row.n_chars == (None if row.text is None else len(row.text))
                for row in rows
            )
    return row_counts


def test_handles_edge_case_rows(spark, folder, tokenizer):
    null_id_df = table(spark, [(None, "no id", None, None, 5)], SCHEMAS["documents"])
    docs_df = make_documents(spark, EDGE_CASE_TEXTS)
    long_doc_chunk_count = len(tokenizer.encode(EDGE_CASE_TEXTS[-1]).ids) // 4096 + 1
    assert run_pipeline_stages(
        spark, docs_df.union(docs_df).union(null_id_df), folder
    ) == [19, 19, 6, 6, 5 + long_doc_chunk_count]


def test_handles_empty_table(spark, folder):
    assert run_pipeline_stages(spark, make_documents(spark, []), folder) == [0] * 5
