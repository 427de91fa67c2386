"""Compute the adoption export's records and ledger changes, independently of output storage."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from merchfeed.functions.cells import is_record_kind
from merchfeed.functions.text import trimmed
from merchfeed.operators import enrichment, ledger, staging
from merchfeed.operators.classification import classify_changes
from merchfeed.operators.counted import COPIES, explode_copies_distributed
from merchfeed.operators.dates import rewrite_dates
from merchfeed.operators.joins import filter_by_keys, union_all
from merchfeed.operators.records import FLAG, STAGED_RECORD_COLUMNS
from merchfeed.operators.sizing import materialize_if_large
from merchfeed.plans.loads import Loads
from merchfeed.plans.working_sets import subset_articles_for_choices
from merchfeed.session import run_concurrently
from merchfeed.sources.workspace import materialize
from merchfeed.vocabulary import CHOICE


@dataclass(frozen=True)
class AdoptionPlan:
    """Lazily computed results of one adoption export pass over `loads`.

    Set `several_runs` when the changed cells span multiple run times, so that later runs see
    the ledger entries inserted by earlier ones.
    """

    loads: Loads
    several_runs: bool = False

    @cached_property
    def live(self) -> DataFrame:
        """The choices currently active in the tracked workbooks."""
        tables = self.loads.tables
        active_choices = ledger.get_active_choices(
            tables.cells, tables.workbooks, tables.seasons
        )
        return (
            materialize_if_large(active_choices)
            if self.loads.rules.clean_ledger
            else active_choices
        )

    @cached_property
    def watched_entries(self) -> DataFrame:
        """The ledger entries to check for staleness.

        The legacy rules first append new entries, but only those from the initial load.
        """
        tables = self.loads.tables
        if self.loads.rules.clean_ledger:
            return tables.ledger
        initial_entries = ledger.build_initial_entries(
            self.loads.choices, tables.seasons
        )
        return union_all(
            tables.ledger,
            explode_copies_distributed(initial_entries, together="planning_choice"),
        )

    @cached_property
    def gone(self) -> DataFrame:
        """The stale ledger entries, whose choice is no longer active."""
        return materialize(ledger.find_stale_entries(self.watched_entries, self.live))

    @cached_property
    def notices(self) -> DataFrame:
        """All delete notices, regardless of `deliver_deletes`."""
        return ledger.build_delete_notices(self.gone, self.loads.run_time)

    @cached_property
    def ledger_actions(self) -> DataFrame:
        """The ledger merge action for each choice under `clean_ledger`."""
        actions = ledger.compute_merge_actions(
            self.loads.tables.ledger, self.loads.choices, self.live
        )
        return materialize(actions) if self.several_runs else actions

    @cached_property
    def next_ledger(self) -> DataFrame:
        """The updated ledger for the next run."""
        if self.loads.rules.clean_ledger:
            return ledger.filter_by_action(
                self.ledger_actions, ledger.ACTION_KEPT, ledger.ACTION_INSERTED
            )
        return ledger.prune_stale_entries(self.watched_entries, self.gone)

    @cached_property
    def flagged_choices(self) -> DataFrame:
        """The staged choice records with their change flag and its reason."""
        tables = self.loads.working_tables
        inserted_entries = None
        if self.several_runs:
            inserted_entries = ledger.filter_by_action(
                self.ledger_actions, ledger.ACTION_INSERTED
            )
        return classify_changes(
            self.loads.choices,
            tables.cells,
            tables.seasons,
            tables.ledger,
            inserted_entries,
        )

    @cached_property
    def records(self) -> DataFrame:
        """The export records, with copy counts and the `raw_value` and `outcome` of date parsing."""
        tables = self.loads.working_tables
        rules = self.loads.rules
        flagged, style_records, notices = self._from_choices
        added_rows = staging.get_added_rows(flagged)
        choices = flagged if rules.deliver_deletes else union_all(flagged, notices)
        combined = union_all(
            _drop_choice_context(choices),
            self.row_content.filter("NOT superseded").drop("superseded"),
            staging.restage_rows(
                added_rows,
                tables.cells,
                tables.workbooks,
                tables.field_map,
                rules.exact_rows,
            ),
            *([style_records] if rules.keep_enrichment else []),
            enrichment.build_derived_records(choices, tables.codes),
            enrichment.build_lookup_records(
                choices, tables.reporting, like=tables.cells
            ),
            enrichment.build_size_run_records(choices, tables.reporting, tables.cells),
        )
        normalized = rewrite_dates(combined, tables.field_map)
        return (
            union_all(normalized, _drop_choice_context(notices))
            if rules.deliver_deletes
            else normalized
        )

    @cached_property
    def row_content(self) -> DataFrame:
        """The staged non-choice records of rows that have a Name, with a `superseded` flag."""
        loads, (flagged, style_records, _) = self.loads, self._from_choices
        staged = loads.records.filter(~is_record_kind(CHOICE).eqNullSafe(True))
        if not loads.rules.keep_enrichment:
            staged = union_all(staged, style_records)
        added_rows = staging.get_added_rows(flagged)
        exact_rows = loads.rules.exact_rows
        return staging.with_superseded_flag(
            staged, loads.names, added_rows, exact_rows, loads.tags
        )

    @cached_property
    def _from_choices(self) -> list[DataFrame]:
        """The flagged choices, style records and notices to export, computed concurrently."""
        choices = self.loads.choices
        return run_concurrently(
            choices.sparkSession,
            lambda: materialize(self.flagged_choices.drop("reason")),
            lambda: materialize(self._style_records(choices)),
            self._sent_notices,
        )

    def _style_records(self, choices: DataFrame) -> DataFrame:
        """Build fiber content and style description records, joining on the choice value."""
        tables = self.loads.tables
        choice_keys = choices.select("fieldvalue").toDF("planning_choice")
        reporting = tables.reporting
        if self.loads.is_sparse:
            tables = subset_articles_for_choices(tables, choice_keys)
            reporting = filter_by_keys(
                reporting, trimmed("planning_choice"), choice_keys
            )
        return union_all(
            enrichment.build_fiber_records(
                choices, tables.articles, tables.master, like=choice_keys
            ),
            enrichment.build_description_records(choices, reporting, like=choice_keys),
        )

    def _sent_notices(self) -> DataFrame:
        """Return the delete notices to export.

        Notices have no Name, so without `deliver_deletes` a notice is exported only if its
        placeholder row's tag collides with that of a real row. It is then treated like any choice.
        """
        rules = self.loads.rules
        if rules.deliver_deletes:
            return self.notices
        return materialize(
            staging.filter_named_records(
                self.notices, self.loads.names, rules.exact_rows
            )
        )


def _drop_choice_context(choices: DataFrame) -> DataFrame:
    """Drop the enrichment context columns from flagged choice records."""
    return choices.selectExpr(*STAGED_RECORD_COLUMNS, COPIES, FLAG)
