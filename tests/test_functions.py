"""Tests for text, tag, time and date expressions."""

from datetime import datetime

from pyspark.sql import functions as F

from merchfeed.functions import text, times
from merchfeed.operators.dates import rewrite_dates
from merchfeed.operators.staging import find_rows_sharing_tag
from merchfeed.session import changed_settings, create_small_dataframe
from tests.support import to_multiset

# Each case is (field name, raw value, expected value, expected outcome).
DATE_INPUT_CASES = [
    ("Note", "05-APR-24", "2024-04-05", "converted"),
    ("Note", " 1-jun-99", "2099-06-01", "converted"),
    (None, "29-Feb-00", "2000-02-29", "converted"),
    ("Note", "29-FEB-23", "29-FEB-23", "rejected"),
    ("Note", "1-ABC-24", "1-ABC-24", "rejected"),
    ("Note", "1-APR-24\n", "1-APR-24\n", "rejected"),
    ("Note", "S-M-L", "S-M-L", "rejected"),
    ("Note", "05-APR-24 ", "05-APR-24 ", "untouched"),
    ("Note", "4/5/2024", "4/5/2024", "untouched"),
    ("Date", "4/5/2024", "2024-04-05", "converted"),
    ("Date", " 4/5/2024 ", "2024-04-05", "converted"),
    ("Date", "10/10/1582", "1582-10-10", "converted"),
    ("Date", "1/2/0020", "0020-01-02", "converted"),
    ("Date", "12/31/2024, 1:02:03 PM", "2024-12-31", "converted"),
    ("Date", "1/2/20", "1/2/20", "rejected"),
    ("Date", "1/2/0000", "1/2/0000", "rejected"),
    ("Date", "13/1/2024", "13/1/2024", "rejected"),
    ("Date", "\u0664/5/2024", "\u0664/5/2024", "rejected"),
    ("Date", "4/5/2024\u00a0", "4/5/2024\u00a0", "rejected"),
    ("Date", "N/A", "N/A", "rejected"),
    ("Date", "10/12/2019 10:00", None, "nulled"),
    ("Date", ",1/2/2024 10:00", None, "nulled"),
    ("Date", "2024/04/05", "2024/04/05", "untouched"),
    ("Date", None, None, "untouched"),
]


def evaluate(spark, column_fn, values):
    df = create_small_dataframe(spark, "value string", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn("value")).collect()]


def test_dates_are_normalized_regardless_of_parser_settings(spark):
    values = [case[:2] for case in DATE_INPUT_CASES]
    raw_df = create_small_dataframe(
        spark, "sf_fieldname string, fieldvalue string", values
    )
    fields = [("Date", "Y"), ("Date", "N"), ("Date", "Y"), ("Note", "N"), (None, "Y")]
    field_map = create_small_dataframe(
        spark, "sf_fieldname string, text_date string", fields
    )
    columns = ("sf_fieldname", "raw_value", "fieldvalue", "outcome")
    lenient_settings = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.legacy.timeParserPolicy": "LEGACY",
    }

    assert to_multiset(rewrite_dates(raw_df, field_map), *columns) == to_multiset(
        DATE_INPUT_CASES
    )
    with changed_settings(spark, lenient_settings):
        assert to_multiset(rewrite_dates(raw_df, field_map), *columns) == to_multiset(
            DATE_INPUT_CASES
        )


def test_finds_all_row_keys_that_concatenate_to_same_tag(spark):
    max_bigint = 2**63 - 1
    row_keys = [(1, 203), (-1, 23), (4, -5), (0, 12), (max_bigint, max_bigint)]
    df = create_small_dataframe(
        spark, "magtemplates_id bigint, row_id bigint", row_keys * 2
    )
    workbook_ids = [
        (workbook_id,) for workbook_id in (1, 12, 120, -1, -12, 4, 0, max_bigint)
    ]
    matching_rows = find_rows_sharing_tag(
        df, create_small_dataframe(spark, "magtemplates_id bigint", workbook_ids)
    )

    assert to_multiset(matching_rows) == to_multiset([*row_keys, (120, 3), (-12, 3)])


def test_trim_strips_only_spaces(spark):
    assert evaluate(spark, text.trimmed, [" a ", "  ", "\ta\u00a0"]) == [
        "a",
        None,
        "\ta\u00a0",
    ]


def test_stripping_leading_zeros_returns_null_for_all_zeros(spark):
    assert evaluate(spark, text.without_leading_zeros, ["00120", "000"]) == [
        "120",
        None,
    ]


def test_concat_skips_nulls(spark):
    def concat_with_null(column):
        return text.concat_non_null(F.lit(None).cast("string"), column)

    assert evaluate(spark, concat_with_null, ["W", None]) == ["W", None]


def test_parses_user_entered_numbers(spark):
    raw_values = ["$1,250.50", " 7\u00a0", "NaN", "1e9", "tbd", None]
    assert evaluate(spark, text.typed_number, raw_values) == [
        1250.5,
        7.0,
        None,
        None,
        None,
        None,
    ]


def test_time_arithmetic_ignores_daylight_saving(spark):
    before_dst = datetime(2024, 3, 10, 1, 30)
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 900_000)
    start = times.timestamp_literal(before_dst)
    end = times.timestamp_literal(in_dst_gap)

    assert spark.range(1).select(end, times.seconds_between(start, end)).first() == (
        in_dst_gap,
        3600,
    )
