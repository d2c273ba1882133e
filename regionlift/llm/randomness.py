"""Statistical tests for whether a token was drawn at random from the alphabet of its encoding."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Character classes of common key encodings, in order of increasing alphabet size.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}
# For each encoding, maps a character to (class index, position within the class).
_SYMBOL_CODES = {
    name: {
        symbol: (class_id, position)
        for class_id, chars in enumerate(classes)
        for position, symbol in enumerate(chars)
    }
    for name, classes in ENCODINGS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet containing every character of `token`, or None."""
    token_chars = set(token)
    return next(
        (name for name, codes in _SYMBOL_CODES.items() if token_chars <= codes.keys()),
        None,
    )


def run_randomness_tests(token: str, encoding: str) -> dict[str, float]:
    """Return each test's p-value for a token of four or more characters. Small values indicate non-randomness.

    One test checks the character class counts. The others are conditioned on those counts, which makes the
    four tests nearly independent.
    """
    class_sizes = [len(chars) for chars in ENCODINGS[encoding]]
    codes = [_SYMBOL_CODES[encoding][character] for character in token]
    class_ids = [class_id for class_id, _ in codes]
    return {
        "classes": _class_balance_p_value(class_ids, class_sizes),
        "symbols": _symbol_uniformity_p_value(codes, class_sizes),
        "runs": _class_runs_p_value(class_ids),
        "serial": _serial_correlation_p_value(codes, class_sizes),
    }


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the tests' p-values using Fisher's method. The result is close to uniform for random tokens."""
    p_values = run_randomness_tests(token, encoding).values()
    product = math.prod(p_values)
    return (
        chi_squared_tail(-2 * math.log(product), 2 * len(p_values)) if product else 0.0
    )


def chi_squared_tail(statistic: float, dof: float) -> float:
    """Return the chi-squared upper-tail probability, using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return (
        math.erfc((math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(2 * variance))
        / 2
    )


def _class_balance_p_value(
    class_ids: Sequence[int], class_sizes: Sequence[int]
) -> float:
    """Run Pearson's chi-squared test on the counts of digits, uppercase letters and lowercase letters."""
    expected_counts = [len(class_ids) * size / sum(class_sizes) for size in class_sizes]
    statistic = sum(
        (class_ids.count(class_id) - expected) ** 2 / expected
        for class_id, expected in enumerate(expected_counts)
    )
    return chi_squared_tail(statistic, len(class_sizes) - 1)


def _symbol_uniformity_p_value(
    codes: Sequence[tuple[int, int]], class_sizes: Sequence[int]
) -> float:
    """Run Pearson's chi-squared test on the symbol counts within each class.

    Most cells are empty, so the null distribution is fitted to three exact moments.
    """
    symbol_counts = Counter(codes)
    excess = variance = third_moment = 0.0
    for class_id, size in enumerate(class_sizes):
        counts = [
            count
            for (symbol_class, _), count in symbol_counts.items()
            if symbol_class == class_id
        ]
        if n := sum(counts):
            excess += size / n * sum(count * count for count in counts) - n - (size - 1)
            variance += 2 * (size - 1) * (n - 1) / n
            third_moment += 4 * (size - 1) * (n - 1) * (size + 2 * n - 6) / n**2
    dof = 8 * variance**3 / third_moment**2
    return chi_squared_tail(dof + excess * math.sqrt(2 * dof / variance), dof)


def _class_runs_p_value(class_ids: Sequence[int]) -> float:
    """Run the Wald-Wolfowitz runs test for any number of classes. Words and dates have too few runs."""
    n = len(class_ids)
    counts = Counter(class_ids).values()
    sum_squares, sum_cubes = (sum(count**power for count in counts) for power in (2, 3))
    variance = (
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3
    ) / (n * n * (n - 1))
    num_runs = 1 + sum(a != b for a, b in pairwise(class_ids))
    return (
        _two_tailed_p_value(
            (num_runs - (n + 1 - sum_squares / n)) / math.sqrt(variance)
        )
        if variance
        else 1.0
    )


def _serial_correlation_p_value(
    codes: Sequence[tuple[int, int]], class_sizes: Sequence[int]
) -> float:
    """Test for lag-1 autocorrelation in the symbols' positions within their classes."""
    z_scores = [
        (2 * position + 1 - class_sizes[class_id])
        / math.sqrt((class_sizes[class_id] ** 2 - 1) / 3)
        for class_id, position in codes
    ]
    return _two_tailed_p_value(
        sum(a * b for a, b in pairwise(z_scores)) / math.sqrt(len(z_scores) - 1)
    )


def _two_tailed_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
