"""Tests that compare every query with its reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from merchfeed.plans.loads import Loads
from merchfeed.queries import (
    articles,
    audits,
    enrichment,
    exports,
    ledger,
    loads,
    qualification,
    streams,
)
from merchfeed.sources.tables import Tables
from merchfeed.sources.workspace import materialize
from tests.support import assert_matches_definition, forbidding
from tests.tangled import generate_edge_case_tables
from tests.workbooks import RUN_TIME, make_cell, make_planning_tables

PACKAGES = (
    qualification,
    loads,
    enrichment,
    ledger,
    articles,
    audits,
    exports,
    streams,
)
DEFINED_QUERIES = {
    name: query
    for package in PACKAGES
    for name, query in inspect.getmembers(package, inspect.isfunction)
    if query.__module__ == package.__name__
    and Path(package.__file__).with_name(f"{name}.sql").exists()
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def tangled_checks(request, spark, tangled_dir):
    """Run the selected checks concurrently, since each uses only one core on tables this small."""

    def check_query(name: str) -> None:
        result = DEFINED_QUERIES[name](spark, tangled_dir)

        assert assert_matches_definition(result, name, tangled_dir)
        check_plan(result)

    tests = (
        item for item in request.session.items if "tangled_checks" in item.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in tests]
    with forbidding(*UNSCALABLE_OPERATORS) as check_plan, ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


def test_plans_of_materialized_tables_are_checked(spark):
    with forbidding(*UNSCALABLE_OPERATORS), pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


@pytest.mark.parametrize(
    "name", ["adoption_staging_run", "marketplace_article_export", "normalize_dates"]
)
def test_matches_reference_sql_on_realistic_tables(spark, sample_dir, name):
    assert assert_matches_definition(
        DEFINED_QUERIES[name](spark, sample_dir), name, sample_dir
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "adoption_staging_run",
        "marketplace_article_export",
        "changes_per_run",
        "ledger_reconciliation",
        "style_identity_groups",
    ],
)
def test_matches_reference_sql_with_salted_joins(spark, tangled_dir, name):
    assert assert_matches_definition(
        DEFINED_QUERIES[name](spark, tangled_dir), name, tangled_dir
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_export_matches_reference_sql_with_sparse_changes(spark, input_of):
    tables = generate_edge_case_tables(seed=3)
    tables["mat_cells"] += [
        make_cell(1, 1000 + offset, 41, "untouched") for offset in range(40_000)
    ]
    input_dir = input_of(**tables)

    assert Loads.since_last_run(Tables(spark, input_dir), RUN_TIME).is_sparse
    result = exports.adoption_staging_run(spark, input_dir)
    assert assert_matches_definition(result, "adoption_staging_run", input_dir)


@pytest.mark.parametrize(
    "name",
    [
        "nightly_exports",
        "adoption_funnel",
        "orphan_references",
        "style_identity_groups",
        "stream_cell_upsert",
    ],
)
def test_matches_reference_sql_on_empty_tables(spark, input_of, name):
    input_dir = input_of(run_log=make_planning_tables([])["run_log"])
    assert_matches_definition(DEFINED_QUERIES[name](spark, input_dir), name, input_dir)
