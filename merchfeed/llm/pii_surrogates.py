"""Column expressions that derive candidate PII surrogates from a secret key."""

import hmac
from collections.abc import Iterable, Sequence
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

from merchfeed.llm.pii_detection import NAME_KIND
from merchfeed.llm.pii_lexicon import (
    ALPHANUMERIC,
    DIGITS,
    GENDERED_ENDINGS,
    HEXADECIMAL,
    SCRIPTS,
)

# After this many collisions, treat the format's value space as saturated and lengthen candidates.
FORMAT_PRESERVING_ATTEMPTS = 6


def build_given_name_mapping(
    key: bytes, groups: Iterable[Sequence[str]]
) -> dict[str, str]:
    """Map each lowercased given name one-to-one to a different name in the same group.

    Each group is sorted by HMAC and rotated by one. A name in several groups belongs to the first.
    """
    mapping = {}
    for group in groups:
        names = {name.lower() for name in group} - mapping.keys()
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), sha256)
        )
        if len(shuffled) > 1:
            mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return mapping


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute the hex-encoded HMAC-SHA-256 of a string column."""
    padded_key = (key if len(key) <= 64 else sha256(key).digest()).ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, digest), 256)


def generate_surrogate(
    kind: Column, value: Column, seed: Column, attempt: int
) -> Column:
    """Generate a value of the same kind, script and format from `seed`, ignoring check digits."""
    pad_count = max(attempt + 1 - FORMAT_PRESERVING_ATTEMPTS, 0)

    def randomize_between(
        prefix_pattern: str,
        suffix_pattern: str,
        char_classes: Sequence[tuple[str, str]],
    ) -> Column:
        prefix, body, suffix = (
            F.regexp_extract(
                value, f"^({prefix_pattern})(.+?)({suffix_pattern})$", group
            )
            for group in (1, 2, 3)
        )
        padded = F.concat(
            F.repeat(F.regexp_extract(body, r"[\p{L}\d]{1,2}", 0), pad_count), body
        )
        return F.concat(
            prefix, _randomize_characters(padded, seed, char_classes), suffix
        )

    return (
        F.when(
            kind == NAME_KIND,
            randomize_between("", f"(?:{'|'.join(GENDERED_ENDINGS)})?", SCRIPTS),
        )
        .when(kind == "email", randomize_between("", r"\.[^.]+", SCRIPTS))
        .when(kind == "ipv4", _randomize_ipv4(value, seed, keep_widths=not pad_count))
        .when(kind == "card", randomize_between(r"\d", "", DIGITS))
        .when(kind == "iban", randomize_between("....", "", ALPHANUMERIC))
        .when(value.rlike("^[0-9A-Fa-f:-]+$"), randomize_between("", "", HEXADECIMAL))
        .otherwise(randomize_between("", "", ALPHANUMERIC))
    )


def with_check_digits(kind: Column, value: Column, candidate: Column) -> Column:
    """Set check digits so an IBAN is valid and a card keeps the Luhn checksum of `value`."""
    luhn_digit = F.pmod(
        F.right(candidate, F.lit(1)).cast("int")
        + _compute_luhn_sum(value)
        - _compute_luhn_sum(candidate),
        F.lit(10),
    )
    card = F.concat(
        F.left(candidate, F.length(candidate) - 1), luhn_digit.cast("string")
    )
    country = F.left(candidate, F.lit(2))
    account = F.substr(candidate, F.lit(5))
    check_digits = 98 - _modulo_97(F.concat(account, country, F.lit("00")))
    iban = F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)
    return F.when(kind == "card", card).when(kind == "iban", iban).otherwise(candidate)


def _randomize_characters(
    value: Column, seed: Column, char_classes: Sequence[tuple[str, str]]
) -> Column:
    def randomize_character(character: Column, position: Column) -> Column:
        replacements = (
            F.when(
                character.rlike(pattern),
                F.substr(
                    F.lit(alphabet),
                    _seeded_random_int(seed, position, 1, len(alphabet)),
                    F.lit(1),
                ),
            )
            for pattern, alphabet in char_classes
        )
        return F.coalesce(*replacements, character)

    return F.array_join(F.transform(F.split(value, ""), randomize_character), "")


def _randomize_ipv4(value: Column, seed: Column, keep_widths: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        if not keep_widths:
            return _seeded_random_int(seed, position, 0, 255)
        return (
            F.when(F.length(octet) == 1, _seeded_random_int(seed, position, 1, 9))
            .when(F.length(octet) == 2, _seeded_random_int(seed, position, 10, 99))
            .otherwise(_seeded_random_int(seed, position, 100, 254))
        )

    return F.array_join(
        F.transform(F.split(value, r"\."), randomize_octet).cast("array<string>"), "."
    )


def _seeded_random_int(seed: Column, position: Column, low: int, high: int) -> Column:
    return (F.pmod(F.xxhash64(seed, position), F.lit(high - low + 1)) + low).cast("int")


def _compute_luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)


def _modulo_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    return F.aggregate(F.split(value, ""), F.lit(0), update_remainder)
