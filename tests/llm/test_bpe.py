"""Test that the dynamic-programming BPE encoder matches the tokenizers library and that decoding round-trips."""

import hashlib
import itertools
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from regionlift.llm import queries
from regionlift.llm.batches import PairCache
from regionlift.llm.bpe import BytePairCodec, Encoder, Vocabulary
from regionlift.llm.vocabularies import byte_symbols, packed, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_document_texts,
    table,
    values,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def definition():
    return json.loads(
        Path(get_tokenizer_path(queries.BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(json.dumps(definition))


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, get_tokenizer_path(queries.BYTE_TOKENIZER))


def get_reference_token_ids(tokenizer, text):
    return packed(tokenizer.encode(text or "", add_special_tokens=False).ids)


def assert_matches_reference_tokenizer(definition, texts):
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    encode = Encoder(Vocabulary.of(definition))
    # Cover both code paths: vectorised encoding for many words and sequential encoding for a few.
    for batch in (texts, *([text] for text in texts[::10])):
        assert pa.chunked_array(encode(pa.array(batch))).to_pylist() == [
            get_reference_token_ids(tokenizer, text) for text in batch
        ]


def test_token_ids_match_reference_on_fuzzed_texts(definition):
    fragments = [
        "<|endoftext|>",
        "<|end",
        "'s",
        "'ll",
        " the",
        "ing",
        "aaaa",
        "===",
        "0123",
        *" \n\t\r\x1c\x85\xa0\0.é😀日ß",
    ]
    rng = random.Random(3)
    texts = [
        "".join(rng.choices([*fragments, " ", chr(rng.randrange(0xD800))], k=n % 20))
        for n in range(8000)
    ]
    assert_matches_reference_tokenizer(definition, texts)


@pytest.mark.parametrize("seed", range(12))
def test_short_words_match_reference_with_random_merges(definition, seed):
    """Randomly generated merge rules cover self-overlapping merges and unreachable tokens."""
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choices(tokens, k=2)
        if "".join(pair) not in tokens and len("".join(pair)) <= 6:
            merges.append(pair)
            tokens.append("".join(pair))
    vocab = {token: i for i, token in enumerate(tokens[2:] + byte_symbols())}
    small_definition = definition | {
        "added_tokens": [],
        "model": definition["model"] | {"vocab": vocab, "merges": merges},
    }
    assert_matches_reference_tokenizer(
        small_definition, list(map("".join, itertools.product("ab", repeat=9)))
    )


def test_sample_documents_round_trip(spark, sample_dir, library):
    texts = read_document_texts(sample_dir)
    rows = queries.bpe_round_trip(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        packed_ids = get_reference_token_ids(library, texts[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (
            len(packed_ids) // 4,
            hashlib.sha256(packed_ids).hexdigest(),
        )
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )


def test_handles_edge_case_texts_and_empty_input(spark, codec, library):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000, "a<|endoftext|>b"]
    docs_df = with_clashing_columns(make_documents(spark, texts), "ids")
    assert values(docs_df, codec.encode("text")) == [
        get_reference_token_ids(library, text) for text in texts
    ]
    assert values(docs_df, codec.decode(codec.encode("text"))) == [
        text or "" for text in texts
    ]
    assert values(make_documents(spark, []), codec.encode("text")) == []


def test_decoding_arbitrary_token_ids_matches_reference(spark, codec, library):
    rng = random.Random(4)
    id_sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(51_000)]) for _ in range(n % 9)]
        for n in range(400)
    ]
    encoded_df = table(
        spark,
        [*enumerate(map(packed, id_sequences)), (400, None)],
        "doc_id long, ids binary",
    )
    assert values(encoded_df, codec.decode("ids")) == [
        *library.decode_batch(id_sequences, skip_special_tokens=False),
        "",
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, get_tokenizer_path(queries.WORD_TOKENIZER))


def test_pair_cache_handles_slot_collisions():
    cache = PairCache(lambda a, b: 100 * a + b, slots=7)
    for left_ids, right_ids in np.random.default_rng(0).integers(9, size=(20, 2, 30)):
        assert (cache(left_ids, right_ids) == 100 * left_ids + right_ids).all()
