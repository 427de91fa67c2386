"""Normalize manually entered dates in records to year-month-day format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchfeed.functions import typed_dates
from merchfeed.operators.joins import add_match_flag

CONVERTED = "converted"
REJECTED = "rejected"
NULLED = "nulled"
UNTOUCHED = "untouched"
UNPARSEABLE_OUTCOMES = (REJECTED, NULLED)


def rewrite_dates(records: DataFrame, field_map: DataFrame) -> DataFrame:
    """Normalize dates in `fieldvalue`, keeping the original in `raw_value` and adding `outcome`.

    `05-APR-24` is parsed in any field, `4/5/2024` only in fields that the field map marks as
    dates. A date-like value that is invalid is left unchanged (rejected). A long slash-separated
    value with no comma terminating its date part is set to null (nulled).
    """
    date_fields = field_map.filter(F.col("text_date") == "Y").select("sf_fieldname")
    flagged = add_match_flag(records, date_fields, "_date_field")
    raw = F.col("raw_value")
    is_dashed, is_slashed, date_part, iso_date = map(
        F.col, ("_dashed", "_slashed", "_day", "_iso")
    )
    parsed = F.when(is_dashed, typed_dates.parse_dashed_date(raw)).otherwise(
        typed_dates.parse_slashed_date(date_part)
    )
    outcome = (
        F.when(typed_dates.is_valid_date(iso_date), CONVERTED)
        .when(is_slashed & date_part.isNull(), NULLED)
        .when(is_dashed | is_slashed, REJECTED)
        .otherwise(UNTOUCHED)
    )
    value = F.when(F.col("outcome") == CONVERTED, iso_date).when(
        F.col("outcome") != NULLED, raw
    )
    return (
        flagged.withColumnRenamed("fieldvalue", "raw_value")
        .withColumn("_dashed", typed_dates.looks_like_dashed_date(raw))
        .withColumn(
            "_slashed",
            F.col("_date_field")
            & ~is_dashed
            & typed_dates.looks_like_slashed_date(raw),
        )
        .withColumn("_day", F.when(is_slashed, typed_dates.strip_time_of_day(raw)))
        .withColumn("_iso", parsed)
        # The generator blocks predicate pushdown, so the outcome is evaluated only once.
        # A pushed-down filter would repeat the parsing in generated code too large to compile.
        .withColumn("outcome", F.explode(F.array(outcome)))
        .withColumn("fieldvalue", value)
        .selectExpr(*records.columns, "raw_value", "outcome")
    )
