"""State tables and run commit logic shared by all jobs."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.times import timestamp_literal
from merchfeed.operators.joins import union_all
from merchfeed.operators.run_log import append_runs
from merchfeed.operators.seasons import with_stored_load_flags
from merchfeed.sources.state import State
from merchfeed.sources.tables import Tables

logger = logging.getLogger(__name__)

# Table names in the state directory.
STAGING_TABLE = "staging"
SEASON_LOAD_TABLE = "season_load"
ARCHIVE_TABLE = "archive"
NOTICE_TABLE = "delete_notices"
REJECT_TABLE = "date_rejects"
SNAPSHOT_TABLE = "reporting_snapshot"
LEDGER_TABLE = "adoption_ledger"
SEASON_TABLE = "seasons"
RUN_LOG_TABLE = "run_log"
ARTICLE_TABLE = "marketplace_articles"
CATALOG_TABLE = "marketplace_catalog"

# Selects the ledger entries that have no matching tombstone.
ACTIVE_ENTRIES_SQL = """
    SELECT magtemplates_id, planning_choice, date_created
    FROM {parts} GROUP BY ALL HAVING count(removed) = 0"""


def with_stored_state(tables: Tables, state: State) -> Tables:
    """Override the source ledger, run log and load flags with their stored versions, if present."""
    overrides = {
        name: state.read(name)
        for name in (LEDGER_TABLE, RUN_LOG_TABLE)
        if name in state
    }
    if SEASON_TABLE in state:
        overrides["seasons"] = with_stored_load_flags(
            tables.seasons, state.read(SEASON_TABLE)
        )
    return tables.replacing(**overrides)


def append_to_ledger(tables: Tables, state: State, entries: DataFrame) -> None:
    """Append entries to the stored ledger, seeding it from the source ledger on the first write."""
    is_stored = LEDGER_TABLE in state
    state.append(
        LEDGER_TABLE, entries if is_stored else tables.ledger.unionByName(entries)
    )


def amend_ledger(
    state: State, inserted_entries: DataFrame, removed_entries: DataFrame
) -> None:
    """Append inserts and tombstones to the stored ledger without rewriting other entries."""
    changes = union_all(
        inserted_entries, removed_entries.withColumn("removed", F.lit(True))
    )
    state.append(LEDGER_TABLE, changes, view=ACTIVE_ENTRIES_SQL)
    state.compact_small_parts(LEDGER_TABLE)


def read_archived_run(state: State, run_time: datetime) -> DataFrame:
    """Read one run's archived records without scanning the rest of the archive."""
    parts = state.read_runs(ARCHIVE_TABLE, run_time, run_time)
    return parts.filter(F.col("backup_date") == timestamp_literal(run_time))


def is_run_published(state: State, job: str, run_time: datetime) -> bool:
    """Return whether the job's last published run was at `run_time`, making a retry a no-op."""
    return state.marks.get(job) == run_time.isoformat()


@dataclass(frozen=True)
class PendingRun:
    """A run whose tables are written but not yet published. Discarding it is equivalent to a crash.

    `records` maps each run time to the number of rows written.
    """

    job: str
    tables: Tables
    state: State
    records: Mapping[datetime, int]

    def log(self) -> None:
        """Add this run to the run log, which advances the watermark once published."""
        self.state.replace(
            RUN_LOG_TABLE, append_runs(self.tables.run_log, self.job, self.records)
        )
        self.state.marks[self.job] = max(self.records).isoformat()
        logger.info("job %s wrote %d records", self.job, sum(self.records.values()))

    def finish(self) -> State:
        """Log the run and publish all of its tables atomically."""
        self.log()
        self.state.publish()
        return self.state
