"""Feature flags that control export behavior."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Flags that each fix one known issue in the legacy exports. All are disabled by default.

    exact_rows: identify a workbook row by its composite key instead of the two concatenated IDs.
    bounded_window: defer cells modified after the run time to the next run.
    keep_enrichment: keep the fiber content and style descriptions of added rows.
    deliver_deletes: export delete notices, which are otherwise dropped for having no Name.
    unique_records: deduplicate exported records and article rows.
    clean_ledger: insert each staged choice into the ledger once and delete exactly the stale ones.
    english_attributes: decode article attributes in English only, not in every language.
    strict_dates: fail on an unparseable date instead of reporting it as a reject.
    """

    exact_rows: bool = False
    bounded_window: bool = False
    keep_enrichment: bool = False
    deliver_deletes: bool = False
    unique_records: bool = False
    clean_ledger: bool = False
    english_attributes: bool = False
    strict_dates: bool = False


LEGACY = Rules()
CORRECTED = Rules(
    exact_rows=True,
    bounded_window=True,
    keep_enrichment=True,
    deliver_deletes=True,
    unique_records=True,
    clean_ledger=True,
    english_attributes=True,
)
