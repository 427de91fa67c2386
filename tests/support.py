"""Helpers for writing input tables and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from merchfeed.queries.definitions import definition
from merchfeed.sources.schemas import INPUT_SCHEMAS
from merchfeed.sources.tables import table_path


def write_parquet_file(path: Path | str, table_name: str, rows: list[dict]) -> None:
    """Write a table's rows to a single Parquet file, filling missing columns with nulls."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    assert all(row.keys() <= set(schema.names) for row in rows)
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(input_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table to `input_dir` and return its path. Omitted tables are empty."""
    assert rows_by_table.keys() <= INPUT_SCHEMAS.keys()
    for table_name in INPUT_SCHEMAS:
        write_parquet_file(
            table_path(str(input_dir), table_name),
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(input_dir)


def sql(input_dir: str, query: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the Parquet tables in `input_dir`."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.execute(query)


def to_multiset(rows, *columns: str) -> Counter:
    """Count the occurrences of each row in a DataFrame or iterable."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def assert_matches_definition(
    result_df: DataFrame, query_name: str, input_dir: str
) -> Counter:
    """Assert that a result matches its reference SQL, including duplicates, and return its rows."""
    expected = sql(input_dir, definition(query_name))
    assert result_df.columns == [column[0] for column in expected.description]
    actual_rows = to_multiset(result_df)
    assert actual_rows == to_multiset(expected.fetchall())
    return actual_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def forbidding(*steps: str) -> Iterator[Callable[[DataFrame], None]]:
    """Fail any Parquet write whose physical plan contains one of the operators in `steps`.

    Yields the check function so callers can also apply it to result DataFrames.
    """
    original_write = DataFrameWriter.parquet

    def check_plan(df: DataFrame) -> None:
        plan = get_physical_plan(df)
        assert not [operator for operator in steps if operator in plan]

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        check_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", check_and_write):
        yield check_plan


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total number of shuffle records written during `action`."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Return the metrics for each stage that the session runs during `action`."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        job_group_id = uuid4().hex
        spark.sparkContext.setJobGroup(job_group_id, "marks a place among the stages")
        spark.range(1, numPartitions=1).collect()
        jvm_context.clearJobGroup()
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return tracker.getJobInfo(*tracker.getJobIdsForGroup(job_group_id)).stageIds[0]

    first_stage_id = run_marker_stage()
    action()
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, run_marker_stage()),
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]
