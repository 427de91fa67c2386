"""Build adoption export records and convert them to staging table rows.

A record is one value of one workbook row under its export name. Records stay narrow during a run:
the workbook context columns, which make up most of a staging row, are only joined at the end.
Each record carries a copy count and the `run_time` of the run that exports it, so multiple runs
can be staged in a single pass.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.cells import ROW_KEY, WORKBOOK_ID
from merchfeed.functions.times import timestamp_literal
from merchfeed.operators.counted import COPIES
from merchfeed.operators.joins import join_lookup
from merchfeed.operators.seasons import get_workbook_context
from merchfeed.sources.schemas import STAGING_SCHEMA
from merchfeed.vocabulary import (
    PENDING_DELIVERY,
    DELETE_PLACEHOLDERS,
    DELETED,
    RecordType,
)

RUN_TIME = "run_time"
FLAG = "new_add_delete"
# True for delete notices and records derived from them, which have no underlying workbook row.
VANISHED = "vanished"
CONTENT_COLUMNS = ("sf_fieldname", "fieldvalue", "sort_order")
DATE_COLUMNS = ("create_date", "modified_date")
STAGED_RECORD_COLUMNS = (*ROW_KEY, *CONTENT_COLUMNS, *DATE_COLUMNS, RUN_TIME, VANISHED)
# Workbook columns carried on choice records for downstream steps.
CHOICE_CONTEXT_COLUMNS = (
    "mag_name",
    "brand_id",
    "season_year",
    "season_name",
    "season_shortname",
)
# Placeholder staging values for a deleted row, as typed SQL literals.
PLACEHOLDER_EXPRS = {
    name: f"CAST('{value}' AS {STAGING_SCHEMA[name].dataType.simpleString()})"
    for name, value in DELETE_PLACEHOLDERS.items()
}


def build_content_columns(record_type: RecordType, value: Column) -> dict[str, Column]:
    """Build the `withColumns` mapping of content columns for a record of `record_type`."""
    return dict(
        zip(
            CONTENT_COLUMNS,
            (F.lit(record_type.name), value, F.lit(record_type.sort_order)),
        )
    )


def with_run_time(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the `run_time` column that assigns each row to a run."""
    return df.withColumn(RUN_TIME, timestamp_literal(run_time))


def to_records(cells: DataFrame, copies_expr: str = "1") -> DataFrame:
    """Project mapped cells of existing workbook rows to records with copy counts."""
    metadata_exprs = (f"false AS {VANISHED}", f"bigint({copies_expr}) AS {COPIES}")
    return cells.selectExpr(
        *ROW_KEY, *CONTENT_COLUMNS, *DATE_COLUMNS, RUN_TIME, *metadata_exprs
    )


def with_choice_context(records: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Add `CHOICE_CONTEXT_COLUMNS`, keeping only records that belong to `workbooks`."""
    context = get_workbook_context(workbooks).select(
        WORKBOOK_ID, *CHOICE_CONTEXT_COLUMNS
    )
    return join_lookup(records, context, WORKBOOK_ID)


def to_staging_rows(
    records: DataFrame, workbooks: DataFrame, like: DataFrame
) -> DataFrame:
    """Convert records to staging rows. `like` holds their source cells, for skew detection."""
    enriched = join_lookup(
        records, get_workbook_context(workbooks), WORKBOOK_ID, "left", like
    )
    context_columns = {
        name: F.expr(f"if({VANISHED}, {placeholder}, {name})")
        for name, placeholder in PLACEHOLDER_EXPRS.items()
    }
    return with_delivery_columns(enriched.withColumns(context_columns))


def with_delivery_columns(records: DataFrame) -> DataFrame:
    """Add the derived staging columns. Delete notices get a null status."""
    flag_expr = FLAG if FLAG in records.columns else "string(null)"
    return records.withColumns(
        {
            "segment_count": F.col(WORKBOOK_ID),
            "status": F.expr(
                f"if({flag_expr} = '{DELETED}', null, '{PENDING_DELIVERY}')"
            ),
            FLAG: F.expr(flag_expr),
        }
    )
