"""A merge-on-read table that supports batch upserts without a full rewrite each time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from merchfeed.sources.files import size_in_bytes
from merchfeed.sources.state import State


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table whose `fold` SQL reduces `{parts}` to one row per key.

    The result must not depend on how rows are split into parts, so that a batch can be appended
    as a new part and merged by `State.read`. A part is compacted only once the newer parts total
    at least twice its size, which keeps both the part count and write amplification logarithmic.
    """

    name: str
    fold: str

    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce `df` to one row per key."""
        return df.sparkSession.sql(self.fold, parts=df)

    def upsert(self, df: DataFrame, state: State) -> None:
        """Upsert `df` into the table, compacting existing parts first if needed."""
        sizes = [size_in_bytes(state.spark, path) for path in state.paths(self.name)]
        compaction_candidates = [
            i for i, size in enumerate(sizes) if 2 * size <= sum(sizes[i + 1 :])
        ]
        if compaction_candidates:
            state.compact(self.name, compaction_candidates[0], through_view=True)
        state.append(self.name, self.merge(df), view=self.fold)
