"""Read a change feed and apply each micro-batch to a state directory exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from merchfeed.operators.run_log import read_watermark
from merchfeed.session import changed_settings
from merchfeed.sources.schemas import INPUT_SCHEMAS
from merchfeed.sources.state import State
from merchfeed.sources.tables import Tables, with_empty_as_null
from merchfeed.sources.workspace import workspace

MAX_BATCH_BYTES = 256 * 2**30

# Keyed state never expires here, so use RocksDB to keep it on executor disk instead of the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    table: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files under `feed_dir` using the declared schema of `table`."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_batch_bytes,
        # By default, Spark ignores files more than a week older than the newest file.
        maxFileAge="36500d",
    )
    return with_empty_as_null(reader.parquet(feed_dir), table)


@dataclass(frozen=True)
class StreamTarget:
    """Table and checkpoint location, and trigger settings, for a streaming job.

    Without an `interval` such as "5 minutes", the job processes all available data and stops.
    `clock` supplies the batch timestamp. `partitions` overrides the session's shuffle partition
    count, which is fixed permanently the first time a stateful job starts.
    """

    state_dir: str
    interval: str | None = None
    clock: Callable[[], datetime] = datetime.now
    partitions: int | None = None

    def start(
        self,
        job_name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, State], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume a job that calls `process_batch` to apply each batch to the state.

        The batch ID is committed together with the changes, which makes retries idempotent. If
        the job stops before Spark checkpoints the batch, the replayed batch is skipped.
        """
        last_batch_key = f"{job_name}.batch"

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            state = State(batch_df.sparkSession, self.state_dir)
            if batch_id <= state.marks.get(last_batch_key, -1):
                # Spark's state store only advances if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with workspace(batch_df.sparkSession):
                process_batch(batch_df, state)
            state.marks[last_batch_key] = batch_id
            state.publish()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.state_dir}/checkpoints/{job_name}")
            .trigger(**trigger)
            .foreachBatch(process_batch_once)
        )
        # A query captures the session config at startup, so jobs must start one at a time.
        with _query_start_lock, changed_settings(
            stream_df.sparkSession, self._settings(stream_df.sparkSession)
        ):
            return writer.start()

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        settings = {
            k: v for k, v in STATE_STORE_SETTINGS.items() if not spark.conf.get(k, None)
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        return settings


def get_starting_watermark(tables: Tables, state: State, job_name: str) -> datetime:
    """Return the run log watermark at the cutover from the nightly job to streaming.

    It is stored in the state and never advances: after the cutover, new rows are identified by
    arrival rather than by timestamp.
    """
    watermark_key = f"{job_name}.streamed_after"
    if watermark_key not in state.marks:
        state.marks[watermark_key] = read_watermark(
            tables.run_log, job_name
        ).isoformat()
    return datetime.fromisoformat(state.marks[watermark_key])
