"""The nightly entry point for both exports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from merchfeed.plans.adoption_export import run_adoption_export
from merchfeed.plans.article_export import run_article_export
from merchfeed.plans.controls import publish_views
from merchfeed.plans.rules import LEGACY, Rules
from merchfeed.sources.state import State
from merchfeed.sources.tables import Source
from merchfeed.vocabulary import ADOPTION_JOB, ARTICLE_JOB

RUNNERS = {ADOPTION_JOB: run_adoption_export, ARTICLE_JOB: run_article_export}
JOBS = tuple(RUNNERS)


def run_nightly(
    spark: SparkSession,
    source: Source,
    state_dir: str,
    run_time: datetime,
    jobs: Sequence[str] = JOBS,
    rules: Rules = LEGACY,
    views_in: str | None = None,
) -> State:
    """Run the named exports, each from its own watermark, and return the published state.

    Each job validates its inputs, logs and publishes independently. A failed job publishes nothing
    and does not block the other; failures are raised as an `ExceptionGroup` at the end. If
    `views_in` is set, views of the results are published in that database.
    """
    if unknown_jobs := set(jobs) - RUNNERS.keys():
        raise ValueError(f"unknown jobs: {sorted(unknown_jobs)}")
    failures = {}
    for job in jobs:
        try:
            RUNNERS[job](spark, source, state_dir, run_time, rules)
        except Exception as exc:
            failures[job] = exc
    if views_in:
        publish_views(spark, state_dir, views_in)
    if failures:
        raise ExceptionGroup(
            f"failed exports: {', '.join(failures)}", list(failures.values())
        )
    return State(spark, state_dir)
