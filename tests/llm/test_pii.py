"""Tests for PII pseudonymization. All names, numbers and credentials here are synthetic."""

import hmac
import re
from ipaddress import ip_address

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from merchfeed.llm import queries
from merchfeed.llm.pii import pseudonymize_pii
from merchfeed.llm.pii_lexicon import GIVEN_NAMES
from merchfeed.llm.pii_surrogates import hmac_sha256
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    PYTHON_PLAN_NODES,
    create_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, forbidding

SECRET_KEY = b"made up for the test"
# Maps each PII mention to the regex that its surrogate must match.
PII_REPLACEMENT_PATTERNS = {
    "Jo.Doe+7@mail.example.org": r"[A-Z][a-z]\.[A-Z][a-z]{2}\+\d@[a-z]{4}\.[a-z]{7}\.org",
    "ÉÇA.34@EXAMPLE.COM": r"[A-Z]{3}\.\d\d@[A-Z]{7}\.COM",
    "иван@пример.рф": r"[а-я]{4}@[а-я]{6}\.рф",
    "+1 (017) 555-0113": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "017.555.0113": r"\d{3}\.\d{3}\.\d{4}",
    "+33 1 99 00 12 34": r"\+33 \d( \d\d){4}",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    "4111111111111112": r"4\d{15}",
    "000-12-3456": r"\d{3}-\d\d-\d{4}",
    "192.0.2.17": r"\d{3}\.\d\.\d\.\d\d",
    "2001:db8::8a2e:370": r"\d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{3}",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
    'TOKEN = "00AB11CD22EF"': r'TOKEN = "(\d\d[A-F]{2}){3}"',
    "ghp_madeUpForTheTest00": r"ghp_[a-z]{4}([A-Z][a-z]+){4}\d\d",
}
TEXTS_WITH_NAMES = (
    "Maria Schmidt met Mr. O'Neil. Schmidt thanked O'Neil, and Maria left.",
    "Dr. John Schmidt",
    "Ольга Петрова и Иван Петров",
)
TEXTS_WITHOUT_PII = (
    None,
    "",
    "Licensed under CC BY-NC 4.0, version 1.2.3.4.5, on 2024-07-01 12:30:45 for 1,299.00.",
    "Pi is 3.1415926535897932; 999.1.1.1 is no address, nor std::vector, nor @handle.",
    "The General Public License. Maria Maria Maria. The token: forgotten. A password = required",
)


def pseudonymize_texts(spark, texts, key: bytes = SECRET_KEY) -> list[str]:
    rows = pseudonymize_pii(create_documents(spark, texts), key).collect()
    return [row.text for row in sorted(rows)]


def compute_luhn_checksum(number: str) -> int:
    digits = re.sub(r"\D", "", number)[::-1]
    return (
        sum(sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits))
        % 10
    )


@pytest.fixture(scope="module")
def results(spark):
    texts = [
        *PII_REPLACEMENT_PATTERNS,
        " ".join(PII_REPLACEMENT_PATTERNS),
        "!! ".join(PII_REPLACEMENT_PATTERNS),
        *TEXTS_WITH_NAMES,
        *TEXTS_WITHOUT_PII,
    ]
    return dict(zip(texts, pseudonymize_texts(spark, texts)))


@pytest.mark.parametrize("mention", PII_REPLACEMENT_PATTERNS)
def test_surrogate_changes_value_and_preserves_format(results, mention):
    assert results[mention] != mention and re.fullmatch(
        PII_REPLACEMENT_PATTERNS[mention], results[mention]
    )


@pytest.mark.parametrize("text", TEXTS_WITHOUT_PII)
def test_text_without_pii_is_unchanged(results, text):
    assert results[text] == text


def test_surrogates_are_consistent_across_documents_and_formats(results):
    for separator in (" ", "!! "):
        assert results[separator.join(PII_REPLACEMENT_PATTERNS)] == separator.join(
            map(results.get, PII_REPLACEMENT_PATTERNS)
        )
    international, national = (
        re.sub(r"\D", "", results[phone])
        for phone in ("+1 (017) 555-0113", "017.555.0113")
    )
    assert international == f"1{national}"


def test_surrogates_preserve_card_iban_and_ip_validity(results):
    iban = results["DE89 3704 0044 0532 0130 00"].replace(" ", "")

    assert [
        compute_luhn_checksum(results[card])
        for card in ("4111 1111 1111 1111", "4111111111111112")
    ] == [0, 1]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ip_address(results["192.0.2.17"]) and ip_address(
        results["2001:db8::8a2e:370"]
    )


def test_name_surrogates_preserve_gender_script_and_coreference(results):
    story, doctor, couple = map(results.get, TEXTS_WITH_NAMES)
    story_pattern = (
        r"(\w+) (\w+) met Mr\. ([A-Z]'[A-Z]\w+)\. \2 thanked \3, and \1 left\."
    )
    given_name, surname, other_surname = re.fullmatch(story_pattern, story).groups()
    female_name, male_name = re.fullmatch(
        r"(\w+) [А-Я][а-я]+ова и (\w+) [А-Я][а-я]+ов", couple
    ).groups()

    assert given_name in GIVEN_NAMES["Latin", "female"]
    assert doctor in {f"Dr. {name} {surname}" for name in GIVEN_NAMES["Latin", "male"]}
    assert (
        female_name in GIVEN_NAMES["Cyrillic", "female"]
        and male_name in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert not {given_name, surname, other_surname, female_name, male_name} & set(
        re.findall(r"[\w']+", " ".join(TEXTS_WITH_NAMES))
    )


def test_surrogates_are_deterministic_and_depend_on_key(spark, results):
    assert pseudonymize_texts(spark, PII_REPLACEMENT_PATTERNS) == list(
        map(results.get, PII_REPLACEMENT_PATTERNS)
    )
    assert not set(
        pseudonymize_texts(spark, PII_REPLACEMENT_PATTERNS, b"another key")
    ) & set(results.values())


@pytest.mark.parametrize("key", [SECRET_KEY, SECRET_KEY * 9])
def test_hmac_sha256_matches_standard_library(spark, key):
    (digest,) = spark.range(1).select(hmac_sha256(key, F.lit("é"))).first()
    assert digest == hmac.new(key, "é".encode(), "sha256").hexdigest()


def test_surrogates_stay_unique_when_format_has_too_few_values(spark):
    addresses = [f"{user}@{host}.org" for user in range(10) for host in range(7)]
    surrogates = pseudonymize_texts(spark, addresses)

    assert len(set(surrogates) - set(addresses)) == len(addresses)
    assert all(
        re.fullmatch(r"[\d@]+\.org", surrogate) and surrogate.count("@") == 1
        for surrogate in surrogates
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_preserves_duplicate_rows_long_texts_and_extra_columns(spark, results):
    def make_rows(address: str) -> list[tuple]:
        long_text = f"{generate_text(30, 1)} {address}\n" * 5000
        return [*[(1, address)] * 200, (None, address), (2, long_text), (3, None)]

    docs_df = with_conflicting_columns(create_documents(spark, make_rows("192.0.2.17")))
    result_df = pseudonymize_pii(docs_df.withColumn("surrogates", F.lit(0)), SECRET_KEY)

    expected = to_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in make_rows(results["192.0.2.17"])
    )
    assert to_multiset(result_df.drop("surrogates")) == expected
    assert to_multiset(result_df.select(F.size("surrogates"))) == {
        (1,): 201,
        (5000,): 1,
        (0,): 1,
    }


def test_replaces_pii_in_realistic_documents_without_python_udfs(spark, medium_dir):
    pii_pattern = re.compile(
        r"\w\S*@[\w.]+\w|\(\d+\) [\d-]+|\d+(?:\.\d+){3}|[\da-fA-F]{16,}"
    )
    with forbidding(*PYTHON_PLAN_NODES) as check_plan:
        check_plan(result_df := queries.surrogate_texts(spark, medium_dir))
    texts_by_id = dict(result_df.select("doc_id", "text").collect())

    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        before = doc["text"]
        after = texts_by_id.pop(doc["doc_id"])
        assert pii_pattern.split(after) == pii_pattern.split(before)
        assert not set(pii_pattern.findall(after)) & set(pii_pattern.findall(before))
    assert not texts_by_id


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize_texts(spark, []) == []
