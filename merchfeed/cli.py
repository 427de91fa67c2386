"""Run a batch job from the command line."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from merchfeed.plans import controls, maintenance
from merchfeed.plans.catalog import run_catalog_upsert
from merchfeed.plans.catch_up import run_catch_up
from merchfeed.plans.handover import extract_new_runs
from merchfeed.plans.nightly import JOBS, run_nightly
from merchfeed.plans.rules import CORRECTED, LEGACY
from merchfeed.plans.season_load import run_season_load
from merchfeed.session import build_session
from merchfeed.sources.state import State
from merchfeed.sources.tables import Source, database_source

RULES = {"established": LEGACY, "corrected": CORRECTED}


class Command(NamedTuple):
    """A CLI subcommand. `job` is called with the SparkSession, then the values of `options`."""

    job: Callable[..., State | str]
    options: tuple[str, ...]
    summary: str


def zoneless_time(text: str) -> datetime:
    """Parse an ISO timestamp or `now`. Reject offsets, as the source systems are timezone-naive."""
    if text == "now":
        return datetime.now().replace(microsecond=0)
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise ValueError(f"{text} has a time zone")
    return timestamp


def input_source(text: str) -> Source:
    """Parse a directory path, or `catalog:<database>` for that database's tables and views."""
    database = text.removeprefix("catalog:")
    return text if database == text else database_source(database)


def _run_nightly_command(
    spark: SparkSession,
    source: Source,
    state_dir: str,
    run_time: datetime,
    jobs: Sequence[str],
    rules: str,
    strict_dates: bool,
    views_in: str | None,
) -> State:
    effective_rules = replace(RULES[rules], strict_dates=strict_dates)
    return run_nightly(
        spark, source, state_dir, run_time, jobs, effective_rules, views_in
    )


def _run_season_load_command(
    spark: SparkSession, source: Source, state_dir: str, run_time: datetime, rules: str
) -> State:
    return run_season_load(spark, source, state_dir, run_time, RULES[rules])


def _run_extract_command(spark: SparkSession, state_dir: str, outbox: str) -> str:
    return (
        "\n".join(extract_new_runs(spark, state_dir, outbox)) or "there is nothing new"
    )


def _list_unused_paths(spark: SparkSession, state_dir: str) -> str:
    return "\n".join(State(spark, state_dir).unused_paths())


OPTIONS = {
    "input": {
        "required": True,
        "type": input_source,
        "help": "folder of the input tables, or catalog:<database>",
    },
    "state": {"required": True, "help": "folder of the stored tables"},
    "output": {"required": True, "help": "folder that gets a subfolder for each run"},
    "run_time": {
        "type": zoneless_time,
        "default": "now",
        "help": "time up to which the input is complete, like 2024-07-01T00:00 (default: now)",
    },
    "jobs": {"nargs": "+", "choices": JOBS, "default": JOBS, "help": "default: both"},
    "rules": {
        "choices": RULES,
        "default": "established",
        "help": "default: established",
    },
    "strict_dates": {
        "action": "store_true",
        "help": "fail on a date that cannot be read",
    },
    "views_in": {"help": "database whose views are to show the results"},
    "database": {"required": True, "help": "database for the views"},
    "seasons": {
        "required": True,
        "nargs": "+",
        "type": int,
        "help": "ids of tracked seasons",
    },
    "job": {"required": True, "choices": JOBS},
    "to": {
        "required": True,
        "type": zoneless_time,
        "help": "the new, earlier watermark",
    },
}
PATH_OPTIONS = ("input", "state")
RUN_OPTIONS = (*PATH_OPTIONS, "run_time")
COMMANDS = {
    "nightly": Command(
        _run_nightly_command,
        (*RUN_OPTIONS, "jobs", "rules", "strict_dates", "views_in"),
        "run the exports",
    ),
    "catch-up": Command(
        run_catch_up, RUN_OPTIONS, "replay the nights that the adoption export missed"
    ),
    "load-seasons": Command(
        _run_season_load_command,
        (*RUN_OPTIONS, "rules"),
        "load newly tracked seasons in full",
    ),
    "reload-seasons": Command(
        controls.request_reload,
        (*PATH_OPTIONS, "seasons"),
        "have the next run send seasons in full",
    ),
    "rewind": Command(
        controls.rewind, (*PATH_OPTIONS, "job", "to"), "wind a job's watermark back"
    ),
    "extract": Command(
        _run_extract_command,
        ("state", "output"),
        "write each new run as verified CSV files",
    ),
    "publish-views": Command(
        controls.publish_views,
        ("state", "database"),
        "show the current tables as catalog views",
    ),
    "update-catalog": Command(
        run_catalog_upsert, RUN_OPTIONS, "merge changed articles into the catalog"
    ),
    "validate-cells": Command(
        maintenance.run_cell_validation, RUN_OPTIONS, "quarantine faulty cells"
    ),
    "clean-ledger": Command(
        maintenance.run_ledger_upsert, RUN_OPTIONS, "make the ledger exact"
    ),
    "prune-ledger": Command(
        maintenance.run_ledger_pruning, PATH_OPTIONS, "drop vanished choices"
    ),
    "rebuild-ledger": Command(
        maintenance.run_ledger_rebuild, PATH_OPTIONS, "recreate a lost ledger"
    ),
    "list-unused": Command(
        _list_unused_paths, ("state",), "list folders that no table still uses"
    ),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the subcommand and its options."""
    parser = ArgumentParser(prog="merchfeed", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=command.summary)
        for option in command.options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> str:
    """Run the selected subcommand and return its result message."""
    command = COMMANDS[args.command]
    result = command.job(spark, *(getattr(args, name) for name in command.options))
    if isinstance(result, State):
        return f"{result.folder} is at version {result.version}"
    return result


def main(argv: Sequence[str] | None = None) -> None:
    """Run the `merchfeed` CLI."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("merchfeed").setLevel(logging.INFO)
    with build_session(f"merchfeed {args.command}") as spark:
        message = run(spark, args)
    print(message)
