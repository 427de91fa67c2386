"""Replay stored tables through a streaming job to backfill its state or test restarts."""

from collections.abc import Callable, Sequence

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from merchfeed.sources import files
from merchfeed.sources.tables import Tables
from merchfeed.sources.workspace import get_working_folder, workspace
from merchfeed.streaming.batches import read_feed


def replay(
    tables: Tables,
    table_names: Sequence[str],
    start_query: Callable[..., StreamingQuery],
    num_deliveries: int,
) -> None:
    """Stream every row of the named tables, unchanged, to a job that stops once it has caught up.

    `start_query` takes one stream per table. Rows are hash-partitioned into deliveries, so they
    arrive out of event-time order. The job stops after each delivery and resumes from its
    checkpoint for the next.
    """
    spark = tables.spark
    with workspace(spark):
        root = get_working_folder(spark)
        for name in table_names:
            df = tables.read(name)
            assigned_df = df.withColumn(
                "delivery", F.pmod(F.hash(*df.columns), F.lit(num_deliveries))
            )
            assigned_df.write.partitionBy("delivery").parquet(f"{root}/waiting/{name}")
        for delivery in range(num_deliveries):
            for name in table_names:
                staging_path = f"{root}/waiting/{name}/delivery={delivery}"
                feed_path = f"{root}/feeds/{name}/{delivery}"
                if files.exists(spark, staging_path):
                    files.move(spark, staging_path, feed_path)
                else:
                    tables.read(name).filter(F.lit(False)).write.parquet(feed_path)
            feeds = (
                read_feed(spark, f"{root}/feeds/{name}", name) for name in table_names
            )
            start_query(*feeds).awaitTermination()
