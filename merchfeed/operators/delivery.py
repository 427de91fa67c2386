"""Views of staged records for downstream consumers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchfeed.functions.cells import ROW_KEY, is_record_kind
from merchfeed.functions.times import timestamp_literal
from merchfeed.operators.records import FLAG, RUN_TIME
from merchfeed.sources.schemas import STAGING_SCHEMA
from merchfeed.vocabulary import (
    ADDED,
    CHANGE_FLAG,
    CHOICE,
    DELETED,
    NAME,
    NEW,
    RecordType,
)

FIELD_KEY = (*ROW_KEY, "sf_fieldname")


def build_upsert_payloads(records: DataFrame) -> DataFrame:
    """Build one upsert payload per workbook row, with field names and values in export order.

    Records are deduplicated by field name, keeping the latest and breaking ties by greatest value,
    then greatest sort order. A payload therefore has at most one entry per export field name.
    """
    latest_records = (
        records.filter(F.col("sf_fieldname").isNotNull())
        .groupBy(*FIELD_KEY)
        .agg(
            F.max(F.struct("modified_date", "fieldvalue", "sort_order")).alias("winner")
        )
        .select(*FIELD_KEY, "winner.fieldvalue", "winner.sort_order")
    )

    def get_field_value(record_type: RecordType) -> Column:
        return F.max(F.when(is_record_kind(record_type), F.col("fieldvalue")))

    entry = F.struct(F.isnull("sort_order"), "sort_order", "sf_fieldname", "fieldvalue")
    payloads = latest_records.groupBy(*ROW_KEY).agg(
        get_field_value(NAME).alias("name"),
        get_field_value(CHANGE_FLAG).alias(FLAG),
        F.sort_array(F.collect_list(entry)).alias("fields"),
    )
    return payloads.withColumns(
        {
            "field_names": F.col("fields.sf_fieldname"),
            "field_values": F.col("fields.fieldvalue"),
        }
    ).drop("fields")


def control_totals(staging: DataFrame) -> DataFrame:
    """Compute control totals per segment for reconciliation between sender and receiver.

    The `checksum` covers every column of every record and is independent of row order.
    """
    row_totals = staging.groupBy("segment_count", "row_id").agg(
        F.count("*").alias("records"),
        F.count_if(F.isnull("fieldvalue")).alias("null_values"),
        F.sum(F.coalesce(F.length("fieldvalue"), F.lit(0))).alias("value_chars"),
        F.max("modified_date").alias("last_modified"),
        F.sum(F.hash(*STAGING_SCHEMA.names).cast("decimal(10, 0)")).alias("checksum"),
    )
    return row_totals.groupBy("segment_count").agg(
        F.sum("records").alias("records"),
        F.count("*").alias("recordsets"),
        F.sum("null_values").alias("null_values"),
        F.sum("value_chars").alias("value_chars"),
        F.max("last_modified").alias("last_modified"),
        F.sum("checksum").alias("checksum"),
    )


def compare_loads(
    archive: DataFrame, first_load: datetime, second_load: datetime
) -> DataFrame:
    """Compare two archived loads, returning record counts and the `difference` per row and field."""
    in_first, in_second = (
        F.col("backup_date") == timestamp_literal(load)
        for load in (first_load, second_load)
    )
    value_counts = (
        archive.filter(F.col("sf_fieldname").isNotNull() & (in_first | in_second))
        .groupBy(*FIELD_KEY, "fieldvalue")
        .agg(F.count_if(in_first).alias("first"), F.count_if(in_second).alias("second"))
    )
    in_both = (F.col("first") > 0) & (F.col("second") > 0)
    difference = (
        F.when(F.sum("second") == 0, "first_only")
        .when(F.sum("first") == 0, "second_only")
        .when(F.bool_and(in_both), "same")
        .otherwise("changed")
    )
    return value_counts.groupBy(*FIELD_KEY).agg(
        F.sum("first").alias("first_records"),
        F.sum("second").alias("second_records"),
        difference.alias("difference"),
    )


def build_value_history(archive: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per row and field, with the number of sends in each period.

    Each load contributes the value of its latest record, with ties broken by greatest value.
    Records are deduplicated before sorting, so a field's window has at most one row per load.
    """
    sent_values = (
        archive.filter(F.isnotnull("status") & F.isnotnull("sf_fieldname"))
        .groupBy(*FIELD_KEY, F.col("backup_date").alias("valid_from"))
        .agg(
            F.max(F.struct("modified_date", "fieldvalue"))["fieldvalue"].alias(
                "fieldvalue"
            )
        )
    )
    field_window = Window.partitionBy(*FIELD_KEY)
    ordered_window = field_window.orderBy("valid_from")
    loads = sent_values.withColumns(
        {
            "earlier": F.row_number().over(ordered_window) - 1,
            "all": F.count("*").over(field_window),
            "before": F.lag("fieldvalue").over(ordered_window),
        }
    )
    times_sent = F.coalesce(
        F.lead("earlier").over(ordered_window), F.col("all")
    ) - F.col("earlier")
    return loads.filter("earlier = 0 OR before IS DISTINCT FROM fieldvalue").select(
        *FIELD_KEY,
        "valid_from",
        F.lead("valid_from").over(ordered_window).alias("valid_to"),
        "fieldvalue",
        times_sent.alias("times_sent"),
    )


def summarize_runs(runs: DataFrame, staging: DataFrame | None) -> DataFrame:
    """Return each logged run's time window, record count and choice counts by change flag."""
    flags = {
        "new_choices": NEW,
        "added_choices": ADDED,
        "known_choices": None,
        "deleted_choices": DELETED,
    }
    summary = runs.select("runtime", "watermark", "records")
    if staging is None:
        return summary.withColumns(dict.fromkeys(flags, F.lit(0).cast("bigint")))
    flag = F.col(FLAG)
    counts = (
        staging.filter(is_record_kind(CHOICE))
        .groupBy(F.col(RUN_TIME).alias("runtime"))
        .agg(
            *(
                F.count_if(flag.eqNullSafe(value)).alias(name)
                for name, value in flags.items()
            )
        )
    )
    return summary.join(counts, "runtime", "left").fillna(0, list(flags))
