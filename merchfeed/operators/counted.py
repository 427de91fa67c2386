"""Counted rows: the `copies` column holds each row's multiplicity, which is at least one.

The sources contain duplicate rows, and the exports preserve the resulting join fan-out. Joining
the duplicates directly would build every pair. Counted rows multiply their counts instead, and
are exploded only once, at the end of the pipeline.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchfeed.operators.joins import join_many
from merchfeed.operators.sizing import estimate_task_count

COPIES = "copies"
# Low-multiplicity rows of each partition are spread over this many tasks to reduce partition skew.
# It is prime, so that different partitions start at different tasks.
TASKS_PER_PARTITION = 7


def count_copies(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Group by `columns` and store each group's row count in `copies`."""
    return df.groupBy(*columns).agg(F.expr(f"count(*) AS {COPIES}"))


def sum_copies(counted: DataFrame, *columns: Column | str) -> DataFrame:
    """Group counted rows by `columns` and sum their `copies`."""
    return counted.groupBy(*columns).agg(F.expr(f"sum({COPIES}) AS {COPIES}"))


def with_unit_copies(df: DataFrame) -> DataFrame:
    """Set `copies` to 1 on every row."""
    return df.withColumn(COPIES, F.expr("1L"))


def join_counted(
    counted: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    lookup_like: DataFrame | None = None,
) -> DataFrame:
    """Join counted rows with `join_many`, multiplying `copies`. No match counts as one null row."""
    matches = lookup.withColumnRenamed(COPIES, "_matches")
    joined = join_many(counted, matches, on, how, like, lookup_like)
    product = F.expr(f"{COPIES} * coalesce(_matches, 1)")
    return joined.withColumn(COPIES, product).drop("_matches")


def explode_copies(counted: DataFrame) -> DataFrame:
    """Explode counted rows without a shuffle. Intended for small counts, as in a code list."""
    copies = F.expr(f"explode(array_repeat(0, int({COPIES})))")
    return counted.withColumn("_copy", copies).drop(COPIES, "_copy")


def explode_copies_distributed(
    counted: DataFrame, together: str = "row_id"
) -> DataFrame:
    """Explode counted rows of any multiplicity, distributing large counts across many tasks.

    Spark holds all the rows that one row explodes into in memory, so n copies are split into
    sqrt(n) chunks before the shuffle, and each chunk is exploded into sqrt(n) rows after it.

    Low-multiplicity rows of a partition stay colocated by the column `together`. Each task thus
    writes a few large shuffle blocks instead of many small ones, and output files compress well.
    """
    num_tasks = estimate_task_count(counted)
    sqrt_sql = f"int(sqrt({COPIES}))"
    num_chunks = F.expr(
        f"if({sqrt_sql} < {num_tasks}, {sqrt_sql}, {sqrt_sql} - {sqrt_sql} % {num_tasks})"
    )
    chunk_size = F.expr(f"{COPIES} div _pieces + int(_piece < {COPIES} % _pieces)")
    bucket_sql = f"pmod(hash({together}), {TASKS_PER_PARTITION})"
    task_id = F.expr(
        f"spark_partition_id() * {TASKS_PER_PARTITION} + {bucket_sql} + _piece"
    )
    chunks = (
        counted.withColumn("_pieces", num_chunks)
        .withColumn("_piece", F.expr("explode(sequence(0, _pieces - 1))"))
        .withColumns({COPIES: chunk_size, "_task": task_id})
        .drop("_pieces", "_piece")
    )
    return explode_copies(chunks.repartitionById(num_tasks, "_task").drop("_task"))
