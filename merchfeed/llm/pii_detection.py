"""Detect PII in text using a single regular expression for all kinds.

A *mention* is a span of text. The entity it refers to is identified by its kind and normalized
value (see `normalize_mention`), which is independent of spacing and case.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from merchfeed.llm.pii_lexicon import TITLES

# Caseless scripts may not delimit words, so their letters can be adjacent to a mention.
_WORD = r"\p{LC}\p{M}\p{Nd}"
_START, _END = f"(?<![{_WORD}])", f"(?![{_WORD}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"
_CARD = r"\d{16}|(?:\d{4}[ -]){3}\d{4}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_COUNTRY_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
_IBAN_COUNTRY = "AT|BE|BG|CH|CY|CZ|DE|DK|EE|ES|FI|FR|GB|GR|HR|HU|IE|IT|LT|LU|LV|NL|NO|PL|PT|RO|SE|SK|TR"
_SECRET_LABEL = (
    r"""(?i:token|secret|password|(?:api|access|secret)[_-]?key)["']? ?[:=] ?["']?"""
)
_SECRET_PREFIX = "AKIA|gh[pousr]_|[sr]k_(?:live|test)_|sk-|xox[abps]-"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?[\p{Ll}\p{M}]{1,30}+(?:-?\p{Lu}[\p{Ll}\p{M}]{1,30}+)?"

# If two kinds match at the same position, the first listed takes precedence. Check digits are not
# validated, because a mistyped card or account number can still identify its owner.
PATTERNS = {
    "email": (
        rf"(?:[{_WORD}][{_WORD}._%+'-]{{0,63}}+"
        rf"|(?<!\p{{Lo}})\p{{Lo}}[\p{{Lo}}\p{{M}}\d._-]{{0,63}}+)"
        rf"@(?:[{_WORD}\p{{Lo}}-]{{1,63}}+\.){{1,8}}\p{{LC}}{{2,24}}"
    ),
    "ipv4": rf"(?=\d)(?<!\d\.){_IPV4}",
    "ipv6": (
        rf"{_HEXTET}:{_HEXTET}(?:(?::{_HEXTET}){{6}}|(?::{_HEXTET}){{0,4}}:(?::{_HEXTET}){{1,5}})"
    ),
    "card": rf"(?=\d)(?<!\d\.)(?:{_CARD})",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?=[+(\d])(?:(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        # International numbers vary in length, so stop the match before the next mention.
        rf"|\+[1-9](?:\)?(?:[.-]| (?!{_IPV4}|{_CARD}))?\(?\d){{8,14}})"
    ),
    "iban": rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_COUNTRY})\d\d(?: ?[A-Z\d]{{4}}){{3,7}}(?: ?\d{{1,3}})?",
    "secret": (
        rf"(?=[AaPpSsTtgrx])(?:{_SECRET_LABEL}(?=[\w+/-]{{0,256}}\d)[\w+/-]{{8,}}+"
        rf"|(?:{_SECRET_PREFIX})[\w-]{{16,}}+)"
    ),
}
NAME_KIND = "name"
# Mention prefixes that are not part of the entity and are preserved unchanged.
PREFIX_PATTERNS = {
    "phone": f"{_COUNTRY_CODE}|1-",
    "secret": f"(?:{_SECRET_LABEL})?(?:{_SECRET_PREFIX})?",
}
# Kinds normalized by stripping separators and by lowercasing, respectively.
GROUPED_KINDS = ("phone", "card", "national_id", "iban")
CASE_INSENSITIVE_KINDS = ("email", "ipv6", NAME_KIND)
SYMBOLS = "A-Z0-9"


def detect_person_names(text: Column, given_names: Iterable[str]) -> Column:
    """Extract the tokens of names that follow a title or begin with a known given name."""
    titles, given = (
        "|".join(map(re.escape, sorted(words))) for words in (TITLES, given_names)
    )
    initials = "".join(sorted({title[0] for title in TITLES if title[0].islower()}))
    person_pattern = (
        rf"(?=[\p{{Lu}}{initials}][\p{{Ll}}-]{{1,30}}+\.? \p{{Lu}}){_START}"
        rf"(?:(?:{titles})\.? (?:(?:{titles})\.? )?(?:{_NAME} ){{0,2}}"
        rf"|({given}) (?!\1{_END})(?:(?:{given}) )?)(?:\p{{Lu}}\. )?{_NAME}{_END}"
    )
    matched_names = F.array_join(
        F.regexp_extract_all(text, F.lit(person_pattern), 0), " "
    )
    return F.array_except(
        F.regexp_extract_all(matched_names, F.lit(_NAME), 0), F.lit(TITLES)
    )


def build_mention_pattern(names: Column) -> Column:
    """Build a regex matching all mentions in a text, given the `names` detected in it.

    Names match anywhere in the text, so a standalone surname is replaced as in the full name.
    """
    kind_patterns = F.array(F.lit("|".join(PATTERNS.values())))
    alternatives = F.array_join(
        F.concat(kind_patterns, F.sort_array(names, asc=False)), "|"
    )
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))


def classify_mention(mention: Column) -> Column:
    """Return the mention's PII kind, defaulting to `NAME_KIND`."""
    kinds = (
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in PATTERNS.items()
    )
    return F.coalesce(*kinds, F.lit(NAME_KIND))


def extract_prefix(kind: Column, mention: Column) -> Column:
    """Extract the mention prefix to preserve, such as a country code."""
    prefixes = (
        F.when(kind == name, F.regexp_extract(mention, f"^(?:{pattern})", 0))
        for name, pattern in PREFIX_PATTERNS.items()
    )
    return F.coalesce(*prefixes, F.lit(""))


def normalize_mention(kind: Column, body: Column) -> Column:
    """Return the canonical entity value for `body`, a mention without its prefix."""
    return (
        F.when(kind.isin(*GROUPED_KINDS), F.regexp_replace(body, f"[^{SYMBOLS}]", ""))
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), F.lower(body))
        .otherwise(body)
    )


def restore_format(kind: Column, body: Column, value: Column) -> Column:
    """Apply the separators or casing of `body` to `value`, inverting `normalize_mention`."""
    characters = F.split(value, "")
    spaced = F.zip_with(
        F.split(body, f"[{SYMBOLS}]"),
        characters,
        lambda sep, char: F.concat_ws("", sep, char),
    )
    cased = F.zip_with(
        F.split(body, ""),
        characters,
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return (
        F.when(kind.isin(*GROUPED_KINDS), F.array_join(spaced, ""))
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), F.array_join(cased, ""))
        .otherwise(value)
    )
