"""String helpers with source system semantics: empty strings are null; only U+0020 is padding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_as_null(F.trim(text))


def concat_non_null(*parts: Column | str) -> Column:
    """Concatenate the non-null parts, returning null if the result is empty."""
    return empty_as_null(F.concat_ws("", *parts))


def without_leading_zeros(number: Column | str) -> Column:
    """Strip leading zeros from a numeric string, returning null if it is all zeros."""
    return empty_as_null(F.ltrim(number, F.lit("0")))


def typed_number(text: Column | str) -> Column:
    """Parse a manually entered amount such as `$1,250.00` as a double, or null if invalid."""
    cleaned = F.regexp_replace(text, r"[$,\s\xA0]", "")
    return F.when(
        cleaned.rlike(r"\A-?[0-9]{1,15}(\.[0-9]*)?\z"), cleaned.cast("double")
    )


def normalize_word(text: Column | str) -> Column:
    """Lowercase a manually entered word and remove all whitespace, returning null if empty."""
    return empty_as_null(F.lower(F.regexp_replace(text, r"[\s\xA0]", "")))
