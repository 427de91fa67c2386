"""Filter the input tables to the rows needed to process a small set of changed cells.

Each table is scanned once and filtered by a small key set, so the cost of downstream joins and
aggregations scales with the size of the change rather than the full history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchfeed.functions.cells import WORKBOOK_ID, filled, is_in_fields, hash_row_key
from merchfeed.functions.text import trimmed
from merchfeed.operators.fiber import get_article_specifications
from merchfeed.operators.joins import add_match_flag, filter_by_keys, materialize_subset
from merchfeed.operators.qualification import QUALIFYING_FIELDS
from merchfeed.session import run_concurrently
from merchfeed.sources.tables import Tables
from merchfeed.sources.workspace import materialize
from merchfeed.vocabulary import CHOICE_FIELD, STYLE_FIELD


def subset_for_qualification(tables: Tables, changed_cells: DataFrame) -> Tables:
    """Return the inputs that determine each changed row's adoption status and planning choice."""
    qualifying_cells = tables.cells.filter(filled(CHOICE_FIELD, *QUALIFYING_FIELDS))
    cells = materialize_subset(
        qualifying_cells, hash_row_key(), changed_cells.select(hash_row_key())
    )
    return tables.replacing(
        mat_cells=cells,
        workbooks=filter_by_keys(
            tables.workbooks, F.col("id"), cells.select(WORKBOOK_ID)
        ),
        stylecolors=filter_by_keys(
            tables.stylecolors,
            F.col("zz_plmid"),
            _select_field_values(cells, STYLE_FIELD),
        ),
    )


def subset_articles_for_choices(tables: Tables, choices: DataFrame) -> Tables:
    """Filter the articles and their specification records to the given planning choices."""
    article_keys = tables.articles.select("matnr", "zz_choiceid")
    articles = materialize_subset(article_keys, trimmed("zz_choiceid"), choices)
    master = get_article_specifications(tables.master, articles)
    return tables.replacing(articles=articles, master_records=master)


def subset_for_export(tables: Tables, changed_cells: DataFrame) -> Tables:
    """Return the inputs needed to export `changed_cells`.

    Assumes exact row matching and no seasons in initial mode. Choices and ledger entries are kept
    for the whole of each affected workbook so that removed choices are detected. The reporting
    view is read only once, so its subset also serves as a snapshot.
    """
    row_hashes, workbook_ids = run_concurrently(
        tables.spark,
        lambda: materialize(
            changed_cells.select(hash_row_key().alias("_row")).distinct()
        ),
        lambda: materialize(changed_cells.select(WORKBOOK_ID).distinct()),
    )

    def flag_changed_rows(df: DataFrame) -> DataFrame:
        return add_match_flag(
            df.withColumn("_row", hash_row_key()), row_hashes, "touched"
        )

    cells = flag_changed_rows(
        filter_by_keys(tables.cells, F.col(WORKBOOK_ID), workbook_ids)
    )
    cells, ledger = run_concurrently(
        tables.spark,
        lambda: materialize(
            cells.filter(F.col("touched") | is_in_fields(CHOICE_FIELD)).drop("_row")
        ),
        lambda: materialize_subset(tables.ledger, F.col(WORKBOOK_ID), workbook_ids),
    )
    changed_row_cells = cells.filter("touched")
    choices = materialize(
        _select_field_values(changed_row_cells, CHOICE_FIELD).toDF("_choice").distinct()
    )
    reporting = flag_changed_rows(tables.reporting).withColumn(
        "_choice", trimmed("planning_choice")
    )
    reporting = add_match_flag(reporting, choices, "chosen").filter("touched OR chosen")
    return subset_articles_for_choices(tables, choices).replacing(
        mat_cells=cells.drop("touched"),
        mat_reporting=materialize(reporting.select(*tables.reporting.columns)),
        adoption_ledger=ledger,
        workbooks=filter_by_keys(tables.workbooks, F.col("id"), workbook_ids),
        stylecolors=filter_by_keys(
            tables.stylecolors,
            F.col("zz_plmid"),
            _select_field_values(changed_row_cells, STYLE_FIELD),
        ),
    )


def _select_field_values(cells: DataFrame, field_id: int) -> DataFrame:
    return cells.filter(filled(field_id)).select("fieldvalue")
