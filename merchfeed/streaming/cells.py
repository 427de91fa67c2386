"""Tables maintained incrementally using only the cell change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from merchfeed import vocabulary as v
from merchfeed.functions.cells import ROW_KEY, WORKBOOK_ID, filled, is_in_fields
from merchfeed.functions.times import get_time_bucket
from merchfeed.sources.state import State
from merchfeed.streaming.batches import StreamTarget
from merchfeed.streaming.running_table import IncrementalTable

# Milestones a row must reach for adoption, mapped to the fields that satisfy them.
MILESTONES = {
    "style_at": (v.STYLE_FIELD,),
    "color_at": (v.COLOR_FIELD,),
    "generic_at": (v.GENERIC_FIELD,),
    "stamp_at": v.STAMP_FIELDS,
}
SESSION_GAP = timedelta(minutes=30)

CURRENT_CELLS = IncrementalTable(
    "current_cells",
    """
    SELECT magtemplates_id, row_id, fields_id,
           winner.fieldvalue, winner.create_date, winner.modified_date, versions
    FROM (SELECT magtemplates_id, row_id, fields_id, sum(versions) AS versions,
                 max(struct(modified_date, fieldvalue, create_date)) AS winner
          FROM {parts} GROUP BY ALL)""",
)
ROW_STATES = IncrementalTable(
    "row_states",
    f"""
    SELECT *, if({" AND ".join(f"{name} IS NOT NULL" for name in MILESTONES)},
                 greatest({", ".join(MILESTONES)}), null) AS ready_at
    FROM (SELECT magtemplates_id, row_id, {", ".join(f"min({m}) AS {m}" for m in MILESTONES)}
          FROM {{parts}} GROUP BY ALL)""",
)
# Merge a workbook's edit intervals when they overlap or are within the session gap of each other.
EDIT_SESSIONS = IncrementalTable(
    "edit_sessions",
    f"""
    WITH paused AS (
        SELECT *, first_edit - max(last_edit) OVER (
            PARTITION BY magtemplates_id ORDER BY first_edit, last_edit
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pause
        FROM {{parts}}
    ), numbered AS (
        SELECT *, count_if(pause > INTERVAL {SESSION_GAP.seconds} SECONDS) OVER (
            PARTITION BY magtemplates_id ORDER BY first_edit, last_edit) AS session
        FROM paused
    )
    SELECT magtemplates_id, min(first_edit) AS first_edit, max(last_edit) AS last_edit,
           sum(edits) AS edits, sum(choice_edits) AS choice_edits
    FROM numbered GROUP BY magtemplates_id, session""",
)


def start_cell_upsert(cells: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain `CURRENT_CELLS`: the latest version and the version count of each cell.

    Versions are ranked by `modified_date`, then `fieldvalue`, then `create_date`, all descending.
    """
    versions_df = cells.withColumn("versions", F.lit(1).cast("bigint"))
    return target.start(CURRENT_CELLS.name, versions_df, CURRENT_CELLS.upsert)


def start_row_states(cells: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain `ROW_STATES`: when each row first reached each milestone and completed all of them.

    A stateful aggregation tracks each row's four timestamps across batches, so a batch writes the
    full state of only the rows it updated.
    """
    modified_at = F.col("modified_date")
    fields = [field for group in MILESTONES.values() for field in group]
    milestones_df = cells.filter(filled(*fields) & modified_at.isNotNull()).select(
        *ROW_KEY,
        *(
            F.when(is_in_fields(*group), modified_at).alias(name)
            for name, group in MILESTONES.items()
        ),
    )
    return target.start(
        ROW_STATES.name, ROW_STATES.merge(milestones_df), ROW_STATES.upsert, "update"
    )


def start_edit_sessions(cells: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain `EDIT_SESSIONS`: each workbook's edits, sessionized with a 30-minute gap.

    Edits in the same half-hour bucket always share a session, so they are pre-aggregated.
    This bounds the rows sorted per workbook by its time range, regardless of its edit count.
    """

    def process_batch(batch_df: DataFrame, state: State) -> None:
        time_bucket = get_time_bucket(
            F.col("modified_date"), int(SESSION_GAP.total_seconds())
        )
        intervals_df = batch_df.groupBy(WORKBOOK_ID, time_bucket.alias("slot")).agg(
            F.min("modified_date").alias("first_edit"),
            F.max("modified_date").alias("last_edit"),
            F.count("*").alias("edits"),
            F.count_if(is_in_fields(v.CHOICE_FIELD)).alias("choice_edits"),
        )
        EDIT_SESSIONS.upsert(intervals_df.drop("slot"), state)

    return target.start(
        EDIT_SESSIONS.name, cells.filter(F.isnotnull("modified_date")), process_batch
    )
