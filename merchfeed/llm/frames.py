"""DataFrame helpers that the corpus operators share."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchfeed.sources.workspace import materialize

# Python works on about this much text at a time, which keeps its arrays in the processor's cache.
CHUNK_BYTES = 1 << 19


def map_chunks(
    values: Column,
    function: Callable[[pa.Array], pa.Array],
    returns: str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply `function` to a column of texts, bytes or arrays, a bounded amount at a time.

    A value is never divided, so a task needs memory in proportion to its longest value.
    """

    def apply(batch: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [function(chunk) for chunk in iter_chunks(batch, size)]
        )
        # Spark keeps idle workers, which would otherwise hold on to their scratch memory.
        pa.default_memory_pool().release_unused()
        return results

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, returns)(values)


def iter_chunks(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about `size` bytes or elements."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = measure(values).fill_null(0).to_numpy().astype(np.int64) + 256
    firsts = np.flatnonzero(np.diff(np.cumsum(sizes) // size, prepend=-1))
    return (values[start:end] for start, end in pairwise([*firsts, len(values)]))


def sanitize_text(text: Column | str) -> Column:
    """The text with null as empty, and with U+FFFD for bytes that are not UTF-8."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def sample_by_hash(rows: DataFrame, key: str, total: int, size: int) -> DataFrame:
    """The `size` rows, of `total`, whose keys hash lowest. Partitioning has no say in it."""
    draw = F.xxhash64(key, F.lit("sample"))
    likely = rows.filter(draw / 2.0**64 + 0.5 <= (2 * size + 100) / max(total, 1))
    return likely.orderBy(draw, *rows.columns).limit(size)


def deduplicate_by_id(rows: DataFrame, id_col: str) -> DataFrame:
    """Of rows that share an id, the one whose columns come last as text. Null ids all stay.

    Only the ids are shuffled, unless some do repeat.
    """
    counts = rows.groupBy(F.col(id_col).alias("id")).count()
    repeated = materialize(counts.filter("count > 1 AND id IS NOT NULL").select("id"))
    if repeated.isEmpty():
        return rows
    packed = rows.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    order = Window.partitionBy("id").orderBy(F.col("row").cast("string").desc())
    ranked = packed.join(repeated, "id", "semi").withColumn(
        "rank", F.row_number().over(order)
    )
    chosen = ranked.filter("rank = 1").select("row.*")
    return packed.join(repeated, "id", "anti").select("row.*").union(chosen)
