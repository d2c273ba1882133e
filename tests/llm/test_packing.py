"""Tests for document chunking and sequence packing, validated against `tokenizers` and best-fit decreasing."""

import bisect
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from regionlift.llm import queries
from regionlift.llm.packing import build_sequences, pack_pieces
from regionlift.llm.pieces import make_batch_encoder, split_into_pieces
from regionlift.llm.vocabularies import packed, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_document_texts,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(best_index) if best_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def validate_and_count_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def get_reference_chunks(tokenizer, text, capacity):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    return [ids[start : start + capacity] for start in range(0, len(ids), capacity)]


def make_chunks_df(spark, lengths):
    return table(spark, list(enumerate(lengths)), "id long, length long")


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_batch_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(5)
    fragments = [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'S",
        "'ll",
        "The",
        "ÉTÉ",
        "e\u0301",
        "ΟΣ",
        *"   \n\t\x1c\xa0.,!'-9ßİÿ😀",
    ]
    texts = [
        "".join(
            rng.choices([*fragments, chr(rng.randrange(256))], k=rng.randint(0, 12))
        )
        for _ in range(5000)
    ]
    actual = pa.chunked_array(
        make_batch_encoder(tokenizer_json)(pa.array(texts))
    ).to_pylist()
    assert actual == [
        packed(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]


def test_packs_sample_documents_losslessly_and_efficiently(spark, sample_dir, library):
    rows = queries.packed_documents(spark, sample_dir).collect()
    expected = [
        (doc_id, chunk_index, 4096 * chunk_index, len(ids), zlib.crc32(packed(ids)))
        for doc_id, text in read_document_texts(sample_dir).items()
        for chunk_index, ids in enumerate(get_reference_chunks(library, text, 4096))
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        validate_and_count_sequences(rows, 4096)
        <= best_fit_decreasing([row.length for row in rows], 4096) + 1
    )


def test_assigns_competing_chunks_longest_first(spark):
    rows = pack_pieces(make_chunks_df(spark, [70, 60, 55, 28, 27, 26]), 100).collect()
    sequence_ids = {row.length: row.sequence_id for row in rows}
    assert (sequence_ids[28], sequence_ids[27], sequence_ids[26]) == (
        sequence_ids[70],
        sequence_ids[60],
        sequence_ids[55],
    )


def test_packs_skewed_lengths_deterministically_across_ranges(spark):
    rng = random.Random(6)
    lengths = [17] * 1500 + [rng.randint(1, 100) for _ in range(1500)]
    rows = pack_pieces(
        make_chunks_df(spark, lengths), 100, rows_per_range=300
    ).collect()
    assert sorted(row.id for row in rows) == list(range(len(lengths)))
    assert validate_and_count_sequences(rows, 100) <= 1.02 * best_fit_decreasing(
        lengths, 100
    )
    assert sorted(rows) == sorted(
        pack_pieces(
            make_chunks_df(spark, lengths).coalesce(1), 100, rows_per_range=300
        ).collect()
    )


def test_handles_duplicates_nulls_and_column_name_collisions(spark):
    chunks_df = table(spark, [(None, 5)] * 4 + [(1, 10)], "id long, length long")
    rows = pack_pieces(
        with_clashing_columns(chunks_df, "size", "piece", "range", "row", "offset"), 10
    ).collect()
    assert (
        Counter(row.id for row in rows) == {None: 4, 1: 1}
        and validate_and_count_sequences(rows, 10) == 3
    )
    assert {(row.size, row.piece, row["odd.name"]) for row in rows} == {("kept",) * 3}


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(make_chunks_df(spark, [3, length]), 10)


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark, library):
    docs_df = with_clashing_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "ids", "all", "length"
    )
    chunks_df = split_into_pieces(
        docs_df, get_tokenizer_path(queries.WORD_TOKENIZER), 512, 1
    )
    actual = []
    for row in build_sequences(chunks_df, 512).collect():
        remaining = bytes(row.ids)
        for doc_id, length in zip(row.doc_ids, row.lengths):
            actual.append((doc_id, remaining[: 4 * length]))
            remaining = remaining[4 * length :]
        assert not remaining and sum(row.lengths) <= 512
    expected = [
        (i, packed(ids))
        for i, text in enumerate(EDGE_CASE_TEXTS)
        for ids in get_reference_chunks(library, text, 512)
    ]
    assert sorted(actual) == sorted(expected)
    assert build_sequences(chunks_df.limit(0), 512).collect() == []
