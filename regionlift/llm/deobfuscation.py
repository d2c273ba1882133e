"""Deobfuscation of leetspeak, letter spacing and repeated characters with a noisy-channel model.

Each character of a suspect word has a few candidate replacements, each with a channel cost. The candidates form
a lattice, and the Viterbi algorithm finds the most likely path under the channel and character models.
Ordinary words have no alternatives worth searching, so a vectorised prefilter selects the suspect spans first.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

from regionlift.llm import character_model as lm

# Maps digits, symbols, and Cyrillic and Greek homoglyphs to the letters they can represent.
CHAR_SUBSTITUTIONS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "bg",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{
        "@": "a",
        "$": "s",
        "!": "il",
        "|": "il",
        "+": "t",
        "€": "e",
        "£": "l",
        "*": "aeiou",
    },
    **{
        "а": "a",
        "е": "e",
        "і": "i",
        "о": "o",
        "р": "p",
        "с": "c",
        "у": "y",
        "х": "x",
        "α": "a",
        "ι": "i",
        "ο": "o",
    },
}
# At the end of a word these are punctuation far more often than letters.
TRAILING_PUNCTUATION = "!|+*"
# Characters inserted between the letters of a word, including the soft hyphen and zero-width characters.
SEPARATORS = ".-_*~/\u00ad\u200b\u200c\u200d"

# Channel model costs, in nats.
SUBSTITUTION_COST = 1.0
LITERAL_IN_WORD_COST = 8.0
SEPARATOR_COST = 1.0
REPEAT_COST = 5.0
EXTRA_REPEAT_COST = 0.5
BEAM_THRESHOLD = 20.0

_LETTER, _STAND_IN, _WORD_END, _SEPARATOR, _SPACE = (1 << bit for bit in range(5))
_PADDING = " " * 6
_SPACED_LETTERS_PATTERN = re.compile(rf"(?<=\b\w)[ {re.escape(SEPARATORS)}]\w\b")
_IN_WORD_SUBSTITUTION_PATTERN = re.compile(
    f"[0-9$]|[{re.escape(''.join(CHAR_SUBSTITUTIONS))}][a-z]"
)


def _build_char_flags(symbol_table: np.ndarray) -> np.ndarray:
    """Build the lookup table from code point to character-class bit flags."""
    flags = np.where(
        symbol_table != lm.BOUNDARY,
        _LETTER,
        _SPACE * np.char.isspace(lm.all_characters()),
    ).astype(np.uint8)

    def set_flag(characters: Iterable[str], flag: int) -> None:
        flags[list(map(ord, characters))] |= flag

    set_flag(CHAR_SUBSTITUTIONS, _STAND_IN)
    set_flag(CHAR_SUBSTITUTIONS.keys() - set(TRAILING_PUNCTUATION), _WORD_END)
    set_flag(SEPARATORS, _SEPARATOR)
    return flags


class Deobfuscator:
    """Deobfuscates text using the log-probabilities of a character model."""

    def __init__(self, log_probs: np.ndarray):
        self._log_chances = log_probs
        self._symbols = lm.build_symbol_table()
        self._traits = _build_char_flags(self._symbols)

    def restore(self, text: str) -> str:
        """Return the full text in lowercase, with each suspect word replaced by its most likely decoding."""
        padded = _PADDING + lm.fold(text) + _PADDING
        parts, prev_end = [], len(_PADDING)
        for start, end in self._suspects(lm.to_code_points(padded)):
            parts += [padded[prev_end:start], self.decode(padded[start:end])]
            prev_end = end
        return "".join([*parts, padded[prev_end : -len(_PADDING)]])

    def _suspects(self, code_points: np.ndarray) -> list[tuple[int, int]]:
        """Find whitespace-delimited spans that look obfuscated. Spaced-out letters form a single span."""
        flags = self._traits.take(code_points)
        is_letter, is_substitute, can_end_word, is_separator, is_space = (
            flags & flag != 0
            for flag in (_LETTER, _STAND_IN, _WORD_END, _SEPARATOR, _SPACE)
        )
        is_latin = (code_points >= ord("a")) & (code_points <= ord("z"))
        is_word_char = is_letter | can_end_word
        is_isolated = is_word_char[1:-1] & ~(is_word_char[:-2] | is_word_char[2:])
        spaced_starts = 1 + np.flatnonzero(
            is_isolated[:-4] & is_isolated[2:-2] & is_isolated[4:]
        )
        suspect_positions = np.concatenate(
            [
                np.flatnonzero(is_substitute[:-1] & is_latin[1:]),
                np.flatnonzero(
                    is_latin[:-3]
                    & can_end_word[1:-2]
                    & ~(is_substitute[2:-1] & is_substitute[3:])
                ),
                np.flatnonzero(is_letter[:-2] & is_separator[1:-1] & is_letter[2:]),
                self._odd_repeats(code_points, is_letter),
                spaced_starts,
            ]
        )
        if not len(suspect_positions):
            return []
        gap_positions = np.concatenate([spaced_starts + 1, spaced_starts + 3])
        is_space[gap_positions[code_points[gap_positions] == ord(" ")]] = False
        boundaries = np.flatnonzero(is_space)
        end_indexes = np.unique(np.searchsorted(boundaries, suspect_positions))
        return list(
            zip(
                (boundaries[end_indexes - 1] + 1).tolist(),
                boundaries[end_indexes].tolist(),
            )
        )

    def _odd_repeats(
        self, code_points: np.ndarray, is_letter: np.ndarray
    ) -> np.ndarray:
        """Find positions of tripled letters, and of doubled letters that the model scores below an accidental repeat."""
        repeats = 1 + np.flatnonzero(
            (code_points[1:] == code_points[:-1]) & is_letter[1:]
        )
        window = [
            self._symbols[code_points[repeats - lag]]
            for lag in reversed(range(lm.ORDER))
        ]
        return repeats[
            (self._log_chances[lm.get_ngram_indexes(window)] < -REPEAT_COST)
            | (code_points[repeats] == code_points[repeats - 2])
        ]

    def decode(self, span: str) -> str:
        """Return the text of the best path through a span's lattice. Paths ending in the same context are merged."""
        paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for candidates in [*build_lattice(span), [(" ", 0.0)]]:
            beam_cutoff = max(score for score, _ in paths.values()) - BEAM_THRESHOLD
            next_paths: dict[int, tuple[float, tuple]] = {}
            for context, (score, backpointer) in paths.items():
                if score >= beam_cutoff:
                    for candidate, cost in candidates:
                        next_context, log_prob = self.advance(context, candidate)
                        if (
                            next_context not in next_paths
                            or score + log_prob - cost > next_paths[next_context][0]
                        ):
                            next_paths[next_context] = (
                                score + log_prob - cost,
                                (candidate, backpointer),
                            )
            paths = next_paths

        _, (_, backpointer) = paths[0]
        reversed_chars = []
        while backpointer:
            candidate, backpointer = backpointer
            reversed_chars.append(candidate)
        return "".join(reversed(reversed_chars))

    def advance(self, context: int, candidate: str) -> tuple[int, float]:
        """Return the model context after consuming a candidate, and that candidate's log-probability."""
        if not candidate:
            return context, 0.0
        symbol = self._symbols.item(ord(candidate))
        ngram = context * lm.SYMBOLS + symbol
        return (0 if symbol == lm.BOUNDARY else ngram % lm.NUM_CONTEXTS), (
            self._log_chances.item(ngram) if ngram else 0.0
        )


def build_lattice(span: str) -> list[list[tuple[str, float]]]:
    """Return the (candidate, cost) pairs for each character. An empty candidate deletes the character."""
    return [_get_char_candidates(span, i) for i in range(len(span))]


def _get_char_candidates(span: str, i: int) -> list[tuple[str, float]]:
    character = span[i]
    if _SPACED_LETTERS_PATTERN.match(span, i):
        # Between spaced-out letters, a separator is more likely to be inside a word than to end it.
        literal_cost = SEPARATOR_COST
        deletions = [("", 0.0)]
    elif character in SEPARATORS or character == " ":
        literal_cost = 0.0
        deletions = [("", SEPARATOR_COST)]
    else:
        cost = (
            EXTRA_REPEAT_COST
            if character * 3 in span[max(i - 2, 0) : i + 2]
            else REPEAT_COST
        )
        literal_cost = 0.0
        deletions = [("", cost)] if span.endswith(character, 0, i) else []
    if _IN_WORD_SUBSTITUTION_PATTERN.match(span, i):
        literal_cost = LITERAL_IN_WORD_COST
    return [
        (character, literal_cost),
        *(
            (letter, SUBSTITUTION_COST)
            for letter in CHAR_SUBSTITUTIONS.get(character, "")
        ),
        *deletions,
    ]
