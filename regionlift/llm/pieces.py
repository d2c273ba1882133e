"""Tokenise documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regionlift.llm.batches import (
    WORD_BATCH_BYTES,
    BatchFunction,
    encode_distinct_words,
    map_batches,
    iter_slices,
)
from regionlift.llm.expressions import null_to_empty
from regionlift.llm.vocabularies import ID_BYTES, byte_symbols, packed

# Config of a tokenizer that lowercases the text, drops whitespace and encodes each word independently.
_WORDWISE_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# For words matching this pattern, the config above only lowercases the letters and splits off trailing punctuation.
_PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:;?]*)$"


def make_batch_encoder(tokenizer_json: str) -> BatchFunction:
    """Build a function that encodes texts as packed token ids, given any `tokenizers` JSON definition.

    If the tokenizer is known to encode words independently, each distinct word in a batch is encoded only once.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize
    byte_to_symbol = byte_symbols()

    def encode_text(text: str) -> bytes:
        return packed(tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_letters(letters: str) -> bytes:
        byte_level_text = (
            letters
            if letters.isascii()
            else letters.encode().decode("latin-1").translate(byte_to_symbol)
        )
        return packed([token.id for token in tokenize(byte_level_text)])

    def encode_words(words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        encoded_letters = _encode_distinct(
            encode_letters, pc.utf8_lower(letters.fill_null(""))
        )
        return pc.binary_join_element_wise(
            encoded_letters,
            _encode_distinct(encode_text, pc.coalesce(punctuation, words)),
            b"",
        )

    def encode_batch_wordwise(batch: pa.Array) -> Iterator[pa.Array]:
        for texts in iter_slices(batch, WORD_BATCH_BYTES):
            yield from encode_distinct_words(
                pc.ascii_split_whitespace(texts), encode_words
            )

    if _is_wordwise_tokenizer(json.loads(tokenizer_json)):
        return encode_batch_wordwise
    return lambda batch: (
        _encode_distinct(encode_text, texts) for texts in iter_slices(batch)
    )


def _encode_distinct(encode: Callable[[str], bytes], texts: pa.Array) -> pa.Array:
    dict_array = texts.dictionary_encode()
    return pa.array(
        list(map(encode, dict_array.dictionary.to_pylist())), pa.binary()
    ).take(dict_array.indices)


def _is_wordwise_tokenizer(config: dict) -> bool:
    added_tokens_are_tags = all(
        re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
    )
    config_matches = all(
        config[key] == expected for key, expected in _WORDWISE_TOKENIZER_CONFIG.items()
    )
    return (
        added_tokens_are_tags and config_matches and not config["model"].get("dropout")
    )


def split_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_token_id: int,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Tokenise each document, append `eos_token_id`, and split the ids into pieces of `capacity` tokens.

    Only a document's last piece may be shorter. Each output row has the `doc_id`, the zero-based `piece` index,
    the `start` and `length` in tokens, and the packed `ids`. Null or empty text yields one piece containing
    only `eos_token_id`. Every input row is treated as a document, including duplicates and rows with a null
    id. Other columns are ignored.
    """
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    token_ids = map_batches(
        null_to_empty(text_col),
        lambda: make_batch_encoder(tokenizer_broadcast.value),
        "binary",
    )
    encoded_df = docs_df.select(
        F.col(id_col).alias("doc_id"),
        F.concat(token_ids, F.lit(packed([eos_token_id]))).alias("whole"),
    )
    bytes_per_piece = capacity * ID_BYTES
    start_positions = F.sequence(F.lit(1), F.length("whole"), F.lit(bytes_per_piece))
    pieces = F.transform(
        start_positions, lambda start: F.substring("whole", start, bytes_per_piece)
    )
    return encoded_df.select(
        "doc_id", F.posexplode(pieces).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )
