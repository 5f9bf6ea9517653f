"""Base class for streaming jobs.

Exports can arrive weeks late and must never be dropped, so no job uses a watermark. Jobs whose state
is much smaller than their input keep it in Spark's state store and emit the keys that changed. Jobs
that need their input history persist it in stored tables, where each batch looks up only its own
keys. In both cases a batch writes only the keys it changes and is idempotent, since it may be
replayed after a restart.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewledger.jobs.notices import log
from viewledger.sources.storage import cached, join_path
from viewledger.sources.stored import PartitionSpec, Reducer, StoredTable
from viewledger.sources.tables import Tables

Options = Mapping[str, str] | None

CHANNEL_BUCKETS = 8
BATCHES_PER_COMPACTION = 100


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``location`` and resumes from there on restart.

    Tables partitioned by channel have ``buckets`` partitions, a count that must not change between runs.
    Tables are compacted every ``compact_every`` batches.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        buckets: int = CHANNEL_BUCKETS,
        compact_every: int = BATCHES_PER_COMPACTION,
    ):
        self.spark = spark
        self.location = location
        self.buckets = buckets
        self.compact_every = compact_every

    @abstractmethod
    def stored(self) -> list[StoredTable]:
        """Return the tables that the job maintains."""

    @abstractmethod
    def source(self, reader: Tables, options: Options) -> DataFrame:
        """Build the streaming DataFrame to process in micro-batches."""

    @abstractmethod
    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result as of the latest batch."""

    def start(
        self,
        reader: Tables,
        options: Options = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. Poll at ``trigger_interval`` (e.g. '10 minutes') if given, or process available files and stop.

        ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the batch size.
        """
        return (
            self.source(reader, options)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self.location, "checkpoint"))
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self._process)
            .start()
        )

    def catch_up(self, reader: Tables, options: Options = None) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(reader, options).awaitTermination()
        return self.current()

    def compact(self) -> list[str]:
        """Compact the job's tables between batches, and return the directories that may be deleted."""
        return [path for table in self.stored() for path in table.compact()]

    def _table(
        self,
        name: str,
        schema: str,
        layout: PartitionSpec,
        reducer: Reducer,
        families: Sequence[str] = (),
    ) -> StoredTable:
        return StoredTable(
            self.spark,
            join_path(self.location, name),
            schema,
            layout,
            reducer,
            families,
        )

    def _process(self, rows: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, compacting the tables periodically.

        Stateful batches are cached because each action would otherwise reload and update the state.
        Stateless batches are cheaper to read twice.
        """
        with nullcontext() if self.output_mode == "append" else cached(rows):
            self.apply(rows, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            log.info(
                "batch %d: compaction has left %d folders that may be deleted",
                batch_id,
                len(self.compact()),
            )
