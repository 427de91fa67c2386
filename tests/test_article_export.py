"""Tests for the article export and catalog across runs and with heavily duplicated articles."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from merchfeed.plans.article_export import (
    ArticlePlan,
    prepare_article_export,
    run_article_export,
)
from merchfeed.plans.catalog import run_catalog_upsert
from merchfeed.queries import articles
from merchfeed.sources.state import State
from merchfeed.sources.tables import Tables
from merchfeed.vocabulary import CODED_ATTRIBUTES
from tests.support import to_multiset, count_shuffled_rows
from tests.workbooks import OLD_TIME, RECENT_TIME, RUN_TIME, WATERMARK

DAY = timedelta(days=1)


def make_price_row(article_number: str, amount: int) -> dict:
    active_price = {"src": "price", "vkorg": "1108", "status": "A"}
    return {**active_price, "matnr": article_number, "kbetr": Decimal(amount)}


def make_listed_article_tables(**article_specs) -> dict[str, list[dict]]:
    """Build input tables for listed articles, each given as article_number=(updated_at, price)."""
    return {
        "articles": [
            {
                "matnr": number,
                "attyp": "02",
                "zz_style": "style",
                "last_update_ts": updated_at,
            }
            for number, (updated_at, _) in article_specs.items()
        ],
        "article_chars": [
            {"objek": n, "atinn": "MARKETPLACE", "atwrt": "0001"} for n in article_specs
        ],
        "master_records": [
            *(
                {"src": source, "matnr": "style", "spras": "E"}
                for source in ("mamt", "makt")
            ),
            *(
                make_price_row(number, amount)
                for number, (_, amount) in article_specs.items()
            ),
        ],
        "run_log": [
            {"id": 1, "job": "articles", "runtime": RUN_TIME, "records": 0},
            {"id": 2, "job": "articles", "runtime": WATERMARK, "records": 0},
        ],
    }


def test_target_contains_only_last_completed_run(spark, input_of, state_dir):
    input_dir = input_of(
        **make_listed_article_tables(
            a=(WATERMARK, 1), b=(RECENT_TIME, 2), c=(RUN_TIME + DAY, 3)
        )
    )

    run_article_export(spark, input_dir, state_dir, RUN_TIME)
    prepare_article_export(
        Tables(spark, input_dir), State(spark, state_dir), RUN_TIME + DAY
    )
    retry_state = run_article_export(spark, input_dir, state_dir, RUN_TIME)
    assert to_multiset(
        retry_state.read("marketplace_articles"), "article"
    ) == to_multiset([("b",), ("c",)])

    next_state = run_article_export(spark, input_dir, state_dir, RUN_TIME + DAY)
    assert to_multiset(
        next_state.read("marketplace_articles"), "article"
    ) == to_multiset([("c",)])
    assert to_multiset(
        next_state.read("run_log").filter("id > 2"), "id", "records"
    ) == to_multiset([(3, 2), (4, 1)])


def test_catalog_upserts_changes_and_preserves_other_rows(spark, input_of, state_dir):
    next_run_time = RUN_TIME + DAY
    columns = ("matnr", "ticket_price", "loaded_at")
    run_catalog_upsert(
        spark,
        input_of(**make_listed_article_tables(a=(None, 1), b=(OLD_TIME, 2))),
        state_dir,
        RUN_TIME,
    )
    updated_dir = input_of(
        **make_listed_article_tables(
            a=(None, 9), b=(next_run_time, 5), c=(next_run_time, 3)
        )
    )
    expected = to_multiset(
        [("a", 1, WATERMARK), ("b", 5, next_run_time), ("c", 3, next_run_time)]
    )

    for _ in ("merge", "same merge again"):
        state = run_catalog_upsert(spark, updated_dir, state_dir, next_run_time)
        assert to_multiset(state.read("marketplace_catalog"), *columns) == expected


def test_fanout_and_catalog_avoid_join_explosion(spark, input_of):
    row_count = 20_000
    tables = make_listed_article_tables(a=(RECENT_TIME, 0))
    tables["article_chars"] *= row_count
    tables["article_chars"] += [
        {"objek": "a", "atinn": "STYLE_LIFECYCLE", "atwrt": f"stage {n}"}
        for n in range(row_count)
    ]
    tables["master_records"] += [
        make_price_row("a", amount) for amount in range(1, row_count)
    ]
    input_dir = input_of(**tables)

    assert to_multiset(articles.article_fanout(spark, input_dir)) == to_multiset(
        [("a", row_count, row_count**4, row_count**2)]
    )
    catalog = articles.marketplace_catalog_upsert(spark, input_dir)
    assert to_multiset(catalog, "style_lifecycle", "ticket_price") == to_multiset(
        [("stage 0", 0)]
    )


def with_coded_attribute_values(
    tables: dict, article_numbers: list[str], values: int
) -> dict:
    """Return the tables with `values` distinct values per coded attribute for each given article."""
    attribute_codes = [
        (name, f"{n:04}") for name in CODED_ATTRIBUTES for n in range(values)
    ]
    code_rows = [
        {"src": "cabn", "atinn": name, "atnam": name} for name in CODED_ATTRIBUTES
    ]
    code_rows += [
        {"src": source, "atinn": name, "atzhl": counter, "atwtb": f"{name} {counter}"}
        for source in ("cawn", "cawnt")
        for name, counter in attribute_codes
    ]
    characteristics = [
        {"objek": number, "atinn": name, "atzhl": n}
        for number in article_numbers
        for name, n in attribute_codes
    ]
    return {
        **tables,
        "code_lists": code_rows,
        "article_chars": tables["article_chars"] + characteristics,
    }


def test_attributes_of_unselected_articles_are_not_shuffled(spark, input_of):
    unselected_articles = [f"unknown {n}" for n in range(1000)]
    input_dir = input_of(
        **with_coded_attribute_values(
            make_listed_article_tables(a=(RECENT_TIME, 1)),
            unselected_articles,
            values=9,
        )
    )

    def run_export() -> None:
        assert to_multiset(
            articles.marketplace_article_export(spark, input_dir), "article"
        ) == to_multiset([("a",)])

    assert count_shuffled_rows(spark, run_export) < 1000


def test_attribute_combinations_of_one_article_are_spread_across_partitions(
    spark, input_of
):
    input_dir = input_of(
        **with_coded_attribute_values(
            make_listed_article_tables(a=(RECENT_TIME, 1)), ["a"], values=5
        )
    )
    df = ArticlePlan.changed_after(Tables(spark, input_dir), WATERMARK).unique_rows()
    partition_counts = to_multiset(df.select(F.spark_partition_id()))

    assert partition_counts.total() == df.distinct().count() == 5**6
    assert max(partition_counts.values()) < 0.25 * 5**6
