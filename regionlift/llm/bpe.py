"""Byte-level byte-pair encoding (BPE) using dynamic programming over prefixes, and the matching decoder.

A token sequence is a valid encoding of its text if and only if every adjacent pair is a valid encoding
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each prefix of a word therefore has exactly
one possible last token: the one that ends there and is compatible with the last token of the remaining prefix.
An automaton lists the tokens that end at each position, and the ids are recovered by backtracking from the end.
Merges are never applied explicitly, and the runtime is linear even for a word that is megabytes long.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession

from regionlift.llm.batches import (
    WORD_BATCH_BYTES,
    BatchFunction,
    PairCache,
    encode_distinct_words,
    map_batches,
    map_each_value,
    iter_slices,
)
from regionlift.llm.expressions import null_to_empty
from regionlift.llm.vocabularies import ID_BYTES, ID_TYPE, byte_symbols, packed
from regionlift.llm.word_splitting import character_classes, word_lengths

_NUM_BYTE_TOKENS = 256
# With fewer words than this remaining, the overhead of vectorisation outweighs its benefit.
_SMALL_BATCH_WORDS = 16


class MergeRules:
    """A vocabulary's merge rules. Tokens are indexed by rank: first the bytes, then one token per merge."""

    def __init__(self, merges: list[tuple[int, int]]):
        self._halves = [None] * _NUM_BYTE_TOKENS + merges
        self._merged = {
            pair: token for token, pair in enumerate(merges, _NUM_BYTE_TOKENS)
        }

    def compatible(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below `rank_limit` would cross the boundary between two tokens.

        The merges that produced the tokens are undone in reverse order. No pair exposed at the boundary may
        merge before one of its tokens is merged into its parent. Ties go to the leftmost merge.
        """
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def reachable(self) -> list[bool]:
        """Return whether each token's text encodes to that token. Unreachable tokens never appear in an encoding."""
        is_reachable = [True] * _NUM_BYTE_TOKENS
        for token, (left, right) in enumerate(
            self._halves[_NUM_BYTE_TOKENS:], _NUM_BYTE_TOKENS
        ):
            is_reachable.append(
                is_reachable[left]
                and is_reachable[right]
                and self.compatible(left, right, token)
            )
        return is_reachable


class SuffixAutomaton:
    """Automaton that tracks which tokens are suffixes of the bytes read so far (Aho and Corasick, 1975).

    `longest[state]` is the longest matching token, and `shorter[token]` is the next longest.
    """

    def __init__(self, tokens: dict[bytes, int], count: int):
        prefixes = {
            token_bytes[:end]
            for token_bytes in tokens
            for end in range(len(token_bytes) + 1)
        }
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        self._edges = {
            states[prefix[:-1]] * _NUM_BYTE_TOKENS + prefix[-1]: state
            for prefix, state in states.items()
            if prefix
        }
        self._links = [0] * len(states)
        self.longest = np.zeros(len(states), np.int32)
        self.shorter = np.zeros(count, np.int32)
        for prefix, state in states.items():
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            suffix_link = self._links[state] = states[suffix]
            self.longest[state] = tokens.get(prefix, self.longest[suffix_link])
            if prefix in tokens:
                self.shorter[tokens[prefix]] = self.longest[suffix_link]

    def advance(self, state: int, byte: int) -> int:
        while state * _NUM_BYTE_TOKENS + byte not in self._edges:
            state = self._links[state]
        return self._edges[state * _NUM_BYTE_TOKENS + byte]


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for encoding. `lengths` and `ids` are indexed by a token's rank in `rules`."""

    rules: MergeRules
    automaton: SuffixAutomaton
    lengths: np.ndarray
    ids: np.ndarray
    special: dict[str, int]
    classes: np.ndarray

    @classmethod
    def of(cls, config: dict) -> Vocabulary:
        """Build a vocabulary from a parsed tokenizer file."""
        _validate_byte_level_bpe(config)
        model = config["model"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        token_strings = byte_symbols() + [left + right for left, right in pairs]
        ranks = {
            token_string: token for token, token_string in enumerate(token_strings)
        }
        merges = [(ranks[left], ranks[right]) for left, right in pairs]
        if len(ranks) < len(token_strings) or any(
            max(pair) >= token for token, pair in enumerate(merges, _NUM_BYTE_TOKENS)
        ):
            raise ValueError(
                "Every merge must make a new token out of two earlier ones."
            )

        rules = MergeRules(merges)
        ids = np.array(
            [model["vocab"][token_string] for token_string in token_strings], ID_TYPE
        )
        tokens = zip(_token_bytes(config).take(ids).to_pylist(), range(len(ids)))
        automaton = SuffixAutomaton(dict(compress(tokens, rules.reachable())), len(ids))
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return cls(
            rules,
            automaton,
            np.array(list(map(len, token_strings))),
            ids,
            special_tokens,
            character_classes(),
        )


class Encoder:
    """Per-task encoder, vectorised across the distinct words of a batch one byte position at a time."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._advance = PairCache(vocabulary.automaton.advance)
        self._compatible = PairCache(vocabulary.rules.compatible)
        special_pattern = "|".join(
            map(re.escape, sorted(vocabulary.special, key=len, reverse=True))
        )
        self._special_cut = re.compile(f"({special_pattern or '(?!)'})")

    def __call__(self, batch: pa.Array) -> Iterator[pa.Array]:
        for texts in iter_slices(batch, WORD_BATCH_BYTES):
            yield from encode_distinct_words(
                pa.concat_arrays(list(map(self._split, iter_slices(texts)))),
                self._encode_words,
            )

    def _split(self, texts: pa.Array) -> pa.ListArray:
        special_tokens = self._vocabulary.special
        char_classes = self._vocabulary.classes

        def get_word_lengths(segment: str) -> np.ndarray:
            return (
                np.array([len(segment.encode())])
                if segment in special_tokens
                else word_lengths(segment, char_classes)
            )

        strings = texts.to_pylist()
        lengths = [
            np.concatenate(list(map(get_word_lengths, self._special_cut.split(text))))
            for text in strings
        ]
        words = _build_binary_array(
            "".join(strings).encode(), np.cumsum(np.concatenate(lengths))
        )
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, lengths)]), words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        vocabulary = self._vocabulary
        sizes = pc.binary_length(words).to_numpy()
        starts = np.cumsum(sizes) - sizes
        last_tokens = self._last_tokens(
            np.frombuffer(b"".join(words.to_pylist()), np.uint8), starts, sizes
        )

        is_token_end = np.zeros(len(last_tokens), bool)
        active_starts = starts
        positions = starts + sizes - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - vocabulary.lengths[last_tokens[positions]]
            active_starts, positions = (
                active_starts[positions >= active_starts],
                positions[positions >= active_starts],
            )
        ids = _build_binary_array(
            vocabulary.ids[last_tokens[is_token_end]],
            ID_BYTES * np.cumsum(is_token_end)[starts + sizes - 1],
        )

        special_ids = pa.array(
            [packed([id_]) for id_ in vocabulary.special.values()], pa.binary()
        )
        return pc.coalesce(
            special_ids.take(
                pc.index_in(words, pa.array(list(vocabulary.special), pa.binary()))
            ),
            ids,
        )

    def _last_tokens(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return, for each byte, the last token in the encoding of the word prefix ending at that byte."""
        automaton = self._vocabulary.automaton
        lengths = self._vocabulary.lengths
        last_tokens, states, offset = (
            np.zeros(len(data), np.int32),
            np.zeros(len(starts), np.int32),
            0,
        )
        while len(starts) >= _SMALL_BATCH_WORDS:
            positions = starts + offset
            states = self._advance(states, data[positions])
            last_tokens[positions] = automaton.longest[states]
            while len(
                positions := positions[lengths[last_tokens[positions]] <= offset]
            ):
                tokens = last_tokens[positions]
                positions = positions[
                    self._compatible(last_tokens[positions - lengths[tokens]], tokens)
                    == 0
                ]
                last_tokens[positions] = automaton.shorter[last_tokens[positions]]
            offset += 1
            starts, sizes, states = (
                values[sizes > offset] for values in (starts, sizes, states)
            )

        for start, size, state in zip(starts.tolist(), sizes.tolist(), states.tolist()):
            self._finish_alone(
                data[start : start + size],
                last_tokens[start : start + size],
                offset,
                state,
            )
        return last_tokens

    def _finish_alone(
        self, word: np.ndarray, last_tokens: np.ndarray, offset: int, state: int
    ) -> None:
        """Apply the `_last_tokens` recurrence to the rest of a single word, without vectorisation."""
        automaton = self._vocabulary.automaton
        lengths = self._vocabulary.lengths
        rules = self._vocabulary.rules
        for position in range(offset, len(word)):
            state = automaton.advance(state, word.item(position))
            token = automaton.longest.item(state)
            while (
                prev_end := position - lengths.item(token)
            ) >= 0 and not rules.compatible(last_tokens.item(prev_end), token):
                token = automaton.shorter.item(token)
            last_tokens[position] = token


def _build_binary_array(data: bytes | np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    offsets = np.append(0, end_offsets).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(end_offsets), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex")
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without normalising, added blanks or word markers is supported."
        )


def _token_bytes(config: dict) -> pa.Array:
    """Return the bytes of each token, indexed by token id."""
    symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    id_to_bytes = {
        id_: bytes(map(symbol_to_byte.get, token_string))
        for token_string, id_ in config["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
        pa.large_binary(),
    )


def _make_decoder(token_bytes: pa.Array) -> Callable[[bytes | None], str]:
    def decode(packed_ids: bytes | None) -> str:
        ids = np.frombuffer(packed_ids or b"", ID_TYPE)
        tokens = token_bytes.take(ids[ids < len(token_bytes)])
        return str(
            tokens.buffers()[2][: tokens.total_values_length], "utf-8", "replace"
        )

    return decode


class BytePairCodec:
    """Encodes and decodes columns, matching the output of the tokenizers library for the same file.

    The file is read once and its lookup tables, whose size depends only on the vocabulary, are broadcast.
    There is no shuffle, and each row's result is independent of other rows and columns.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        # Unlike the default broadcast pickling, cloudpickle serialises the class definitions too.
        self._vocabulary = spark.sparkContext.broadcast(
            cloudpickle.dumps(Vocabulary.of(config))
        )
        self._token_bytes = spark.sparkContext.broadcast(_token_bytes(config))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as packed token ids. Null or empty text yields no ids.

        Special tokens in the text are mapped to their ids, but none are added.
        """
        vocabulary = self._vocabulary
        return map_batches(
            null_to_empty(text),
            lambda: Encoder(cloudpickle.loads(vocabulary.value)),
            "binary",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids. Null yields empty text, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        token_bytes = self._token_bytes
        return map_each_value(ids, lambda: _make_decoder(token_bytes.value), "string")

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token `ids` and their `decoded` text, using one Python worker instead of two."""
        vocabulary = self._vocabulary
        token_bytes = self._token_bytes

        def make_batch_function() -> BatchFunction:
            encode = Encoder(cloudpickle.loads(vocabulary.value))
            decode = _make_decoder(token_bytes.value)

            def add_decoded_text(ids: pa.Array) -> pa.Array:
                decoded = pa.array(list(map(decode, ids.to_pylist())), pa.string())
                return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

            return lambda batch: map(add_decoded_text, encode(batch))

        return map_batches(
            null_to_empty(text),
            make_batch_function,
            "struct<ids binary, decoded string>",
        )
