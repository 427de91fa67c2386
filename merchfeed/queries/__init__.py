"""Entry points that run each job, step and report from a SparkSession and an input directory.

These are the quickest way to experiment with a set of tables. Queries that write tables use a new
state directory under the cluster's shared directory and never touch production state. Where a
result can be expressed in SQL, a DuckDB definition of the same name is in the function's package.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from merchfeed.sources.state import State
from merchfeed.sources.workspace import new_folder_path

# Default run times for queries.
RUN_TIME = datetime(2024, 7, 1)
EARLIER_RUN_TIME = datetime(2024, 6, 16)


def new_state_dir(spark: SparkSession) -> str:
    """Return a new state directory path for a single query."""
    return new_folder_path(spark, "state")


def publish_and_read(
    table_name: str, df: DataFrame, parent_dir: str | None = None
) -> DataFrame:
    """Publish `df` as a table in a new state directory and read it back."""
    state = State(
        df.sparkSession, new_folder_path(df.sparkSession, "state", parent_dir)
    )
    state.replace(table_name, df)
    state.publish()
    return reopen_state(state).read(table_name)


def reopen_state(state: State) -> State:
    """Reopen the state directory so that only published data is visible."""
    return State(state.spark, state.folder)
