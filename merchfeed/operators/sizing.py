"""Size estimates for choosing a cheap strategy for small inputs or a scalable one for large."""

from pyspark.sql import DataFrame

from merchfeed.sources.workspace import materialize

# Approximate ratio of in-memory size to Parquet size.
MEMORY_EXPANSION_FACTOR = 16
# Data that is small only on disk is still worth broadcasting to a table this many times larger.
BROADCAST_SIZE_RATIO = 64


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def largest_input_bytes(df: DataFrame) -> int:
    """Return the on-disk size of the largest input table of `df`.

    Spark's estimate for the result is unsuitable because it multiplies the sizes of joined
    tables. An input of unknown size is treated as very large.
    """
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def is_small(df: DataFrame) -> bool:
    """Whether every table behind `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    return largest_input_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def is_small_in_memory(df: DataFrame) -> bool:
    """Return whether every input's estimated in-memory size is within the broadcast threshold."""
    in_memory_bytes = largest_input_bytes(df) * MEMORY_EXPANSION_FACTOR
    return in_memory_bytes <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def may_fan_out(df: DataFrame) -> bool:
    """Return whether the plan has a join or generator that can make `df` larger than its inputs."""
    plan = df._jdf.queryExecution().analyzed()
    tree_pattern = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    fan_out_patterns = (
        tree_pattern.INNER_LIKE_JOIN,
        tree_pattern.OUTER_JOIN,
        tree_pattern.GENERATE,
    )
    return any(plan.containsPattern(pattern()) for pattern in fan_out_patterns)


def can_broadcast(df: DataFrame, to: DataFrame) -> bool:
    """Return whether `df` should be broadcast when joined with `to`.

    It must be known to be small in memory, or else be small on disk and much smaller than `to`,
    which would cost far more to shuffle.
    """
    if may_fan_out(df) or not is_small(df):
        return False
    if is_small_in_memory(df):
        return True
    return largest_input_bytes(df) * BROADCAST_SIZE_RATIO <= largest_input_bytes(to)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless its inputs are small enough to recompute cheaply."""
    return df if is_small(df) else materialize(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return _get_sql_conf(df).numShufflePartitions()


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks for `df`: one per core, or more for a large input."""
    num_splits = largest_input_bytes(df) // _get_sql_conf(df).filesMaxPartitionBytes()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, min(num_splits, get_shuffle_partitions(df)))
