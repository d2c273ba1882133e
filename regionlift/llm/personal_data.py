"""Personal data (PII) detection: regexes find candidates, validators check them, and context words adjust scores.

Everything is a Column expression, so a scan needs no shuffle and no Python worker. The patterns use possessive
quantifiers and lookbehinds, which keep Java's regex engine linear and avoid stack overflows on very long runs.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionlift.llm import spans
from regionlift.llm.expressions import let, null_to_empty

MIN_SCORE = 0.4
CONTEXT_GAIN, CONTEXT_LOSS = 0.35, 0.3
CHARACTERS_BEFORE, CHARACTERS_AFTER = 48, 24

# Country codes by IBAN length, from the public IBAN registry.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum `term_fn(digit, index)` over a string of digits."""
    terms = F.transform(
        F.split(digits, ""), lambda digit, i: term_fn(F.ascii(digit) - ord("0"), i)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, value: acc + value)


def passes_luhn(value: Column) -> Column:
    def compute_term(digit: Column, index_from_right: Column) -> Column:
        return (
            F.when(index_from_right % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _digit_sum(F.reverse(_extract_digits(value)), compute_term) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Validate the ISO 7064 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the value mod 97 must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = (
            F.position(character, F.lit(string.digits + string.ascii_uppercase)) - 1
        )
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & passes_luhn(value)


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


def _is_health_service_number(value: Column) -> Column:
    return (
        _digit_sum(_extract_digits(value), lambda digit, i: digit * (10 - i)) % 11 == 0
    )


def _is_routing_number(value: Column) -> Column:
    return _digit_sum(value, lambda digit, i: digit * F.lit([3, 7, 1])[i % 3]) % 10 == 0


@dataclass(frozen=True)
class Recogniser:
    """Detector for one kind of personal data.

    `score` is the base score of a validated match. `supporting` and `opposing` are space-separated context
    words that raise or lower it. `clue` is a cheap prefilter regex that every match contains; texts that do
    not match it are skipped.
    """

    kind: str
    pattern: str
    score: float
    confirms: Callable[[Column], Column]
    supporting: str = ""
    opposing: str = ""
    clue: str = "[0-9]"

    def find(self, text: Column) -> Column:
        valid_matches = F.filter(
            spans.matches(text, self.pattern),
            lambda match: self.confirms(match["value"]),
        )
        return F.transform(
            valid_matches,
            lambda match: spans.make_span(match, self.kind, self._score(match)),
        )

    def _score(self, match: Column) -> Column:
        context = F.concat_ws(
            " ",
            F.right(match["before"], F.lit(CHARACTERS_BEFORE)),
            F.left(match["after"], F.lit(CHARACTERS_AFTER)),
        )
        score = F.lit(self.score)
        for words, adjustment in (
            (self.supporting, CONTEXT_GAIN),
            (self.opposing, -CONTEXT_LOSS),
        ):
            if words:
                score += F.when(
                    context.rlike(rf"(?iU)\b(?:{'|'.join(words.split())})\b"),
                    adjustment,
                ).otherwise(0.0)
        return F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 2)


def _with_token_boundaries(pattern: str) -> str:
    """Wrap `pattern` so that it does not match inside a longer word or number."""
    return rf"(?<![A-Za-z0-9+-])(?<![0-9][ .])(?:{pattern})(?![A-Za-z0-9]|[ .-][0-9])"


def _build_iban_pattern() -> str:
    patterns = (
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}"
        for n, countries in IBAN_COUNTRIES.items()
    )
    return (
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join(patterns)})(?![A-Za-z0-9])"
    )


# These score at least `MIN_SCORE` even with an opposing context word.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        lambda value: value.isNotNull(),
        supporting="email mail contact write courriel correo",
        opposing="noreply unsubscribe",
        clue="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        _is_ip,
        supporting="ip address host server client login",
        opposing="version release build section firmware",
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        0.8,
        _is_card,
        supporting="card visa mastercard amex credit debit expires karte carte tarjeta",
        opposing="order invoice tracking serial isbn imei",
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _is_phone,
        supporting="phone call tel mobile fax telefon téléphone teléfono",
        opposing="total balance offset",
    ),
)
RECOGNISERS = (
    *BASE_RECOGNISERS,
    Recogniser(
        "iban",
        _build_iban_pattern(),
        0.85,
        passes_mod_97,
        "iban account bank transfer konto compte cuenta",
    ),
    Recogniser(
        "ssn",
        _with_token_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        0.5,
        _is_social_security_number,
        supporting="ssn social security taxpayer",
        opposing="part order invoice model sku",
    ),
    # The next three validators have many false positives, so their matches need a supporting context word.
    Recogniser(
        "nhs",
        _with_token_boundaries("[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}"),
        0.25,
        _is_health_service_number,
        "nhs patient",
    ),
    Recogniser(
        "routing",
        _with_token_boundaries("[0-9]{9}"),
        0.25,
        _is_routing_number,
        "routing aba transit",
    ),
    Recogniser(
        "local_phone",
        _with_token_boundaries(
            r"(?:\([0-9]{2,5}\)|[0-9]{2,5})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}"
        ),
        0.25,
        _is_phone,
        "phone call tel mobile fax telefon téléphone teléfono",
    ),
)


def find_personal_data(
    text: Column | str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return all spans scoring at least `min_score`, sorted by start offset and then by recogniser order.

    Each kind is matched independently, so spans of different kinds may overlap. A candidate that fails
    validation is dropped entirely. Null and empty texts return an empty array. The result depends only on the
    row's text, so other columns and duplicate rows have no effect.
    """
    text = null_to_empty(text)
    span_arrays = [
        F.when(
            text.rlike(prefilter),
            F.concat(*(recogniser.find(text) for recogniser in group)),
        ).otherwise(F.array())
        for prefilter, group in groupby(recognisers, lambda recogniser: recogniser.clue)
    ]
    return spans.sort_spans(
        F.filter(F.concat(*span_arrays), lambda span: span["score"] >= min_score)
    )


def mask_personal_data(
    text: Column | str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each detected span with a placeholder such as `<EMAIL>`. Null text stays null."""
    return let(
        text,
        lambda bound_text: spans.mask_spans(
            bound_text, find_personal_data(bound_text, recognisers, min_score)
        ),
    )
