"""Decode the article characteristics that hold a counter instead of a value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchfeed.operators.counted import (
    COPIES,
    count_copies,
    join_counted,
    with_unit_copies,
    sum_copies,
)
from merchfeed.operators.listings import get_characteristic_values
from merchfeed.sources.tables import filter_by_source
from merchfeed.vocabulary import CODED_ATTRIBUTES, COUNTER_DIGITS, TEXT_LANGUAGE

DECODED_COLUMNS = ("matnr", "attribute_name", "attribute_value")


def filter_english_codes(codes: DataFrame) -> DataFrame:
    """Drop non-English value texts from the code lists."""
    return codes.filter((F.col("src") != "cawnt") | (F.col("spras") == TEXT_LANGUAGE))


def get_value_texts(codes: DataFrame) -> DataFrame:
    """Return counted `attribute_value` rows per `attribute_name` and `counter`, in all languages."""
    names = count_copies(filter_by_source(codes, "cabn"), "atinn", "atnam")
    counters = count_copies(filter_by_source(codes, "cawn"), "atinn", "atzhl")
    texts = count_copies(filter_by_source(codes, "cawnt"), "atinn", "atzhl", "atwtb")
    coded_names = names.filter(F.col("atnam").isin(*CODED_ATTRIBUTES))
    entries = join_counted(
        join_counted(texts, counters, ["atinn", "atzhl"]), coded_names, "atinn"
    )
    return entries.select("atnam", "atzhl", "atwtb", COPIES).toDF(
        "attribute_name", "counter", "attribute_value", COPIES
    )


def get_coded_values(characteristics: DataFrame) -> DataFrame:
    """Return coded characteristics with `counter` padded or truncated to the code list width."""
    return get_characteristic_values(characteristics, *CODED_ATTRIBUTES).select(
        "matnr",
        F.col("atinn").alias("attribute_name"),
        F.lpad("atzhl", COUNTER_DIGITS, "0").alias("counter"),
    )


def decode(characteristics: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the value texts of coded characteristics as counted rows; drop unmatched counters."""
    coded = with_unit_copies(get_coded_values(characteristics))
    decoded = join_counted(coded, get_value_texts(codes), ["attribute_name", "counter"])
    return decoded.select(*DECODED_COLUMNS, COPIES)


def distinct_values(characteristics: DataFrame, codes: DataFrame) -> DataFrame:
    """Aggregate `decode` output to one counted row per article, attribute and value."""
    return sum_copies(decode(characteristics, codes), *DECODED_COLUMNS)


def side_by_side(decoded: DataFrame) -> DataFrame:
    """Pivot to each attribute's minimum value per article, and count `ambiguous` attributes."""
    values = {
        column: F.when(F.col("attribute_name") == name, F.col("attribute_value"))
        for name, column in CODED_ATTRIBUTES.items()
    }
    conflict_flags = (F.min(value) != F.max(value) for value in values.values())
    ambiguous_count = sum(
        F.when(has_conflict, 1).otherwise(0) for has_conflict in conflict_flags
    )
    return decoded.groupBy("matnr").agg(
        *(F.min(value).alias(column) for column, value in values.items()),
        ambiguous_count.cast("bigint").alias("ambiguous"),
    )
