"""Base class for streaming jobs, with checkpointing and idempotent table writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stemwood.session import is_local, get_unset_defaults, settings_in_force
from stemwood.sources.ownership import OwnFiles
from stemwood.sources.versioned import VersionedTable
from stemwood.workspace import checkpoint, releasing_intermediates, run_concurrently

# Rows can arrive arbitrarily late, so state cannot be evicted by a watermark. Keep it on disk in
# RocksDB rather than on the heap, and use changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Streaming disables adaptive query execution, but micro-batch joins rely on it to handle skew.
_BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


def _get_unset_state_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return get_unset_defaults(spark, defaults)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``output_dir``.

    When restarted on the same directory, it resumes from the first unfinished batch.
    """

    output_mode = "append"

    # Reading a stateful batch commits its state, so it must be read in full and exactly once.
    keeps_state = False

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.tables: list[VersionedTable] = []

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. May be called again for the same batch after a restart."""

    def free_space(self, owned_files: OwnFiles) -> None:
        """Delete superseded table versions written by this run."""
        for table in self.tables:
            for version_dir in table.superseded():
                owned_files.remove_from(version_dir)

    def start(
        self, stream_df: DataFrame, interval: str | None = None, reclaim: bool = False
    ) -> StreamingQuery:
        """Start the query with a trigger interval, e.g. ``1 minute``, or ``availableNow`` if unset.

        With ``reclaim``, every batch ends with `free_space`, so storage and file listings stay
        bounded. Readers that started before a batch finished may then need to retry.
        """
        run_with_cleanup = partial(self._run_batch_and_free, OwnFiles(self.spark))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .foreachBatch(run_with_cleanup if reclaim else self._run_batch)
            .trigger(**trigger)
        )
        with settings_in_force(self.spark, _get_unset_state_defaults(self.spark)):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input, blocking until the query terminates."""
        self.start(stream_df).awaitTermination()

    def _table(
        self, name: str, schema: StructType | str, keys: Sequence[str] = ()
    ) -> VersionedTable:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        self.tables.append(
            VersionedTable(self.spark, f"{self.output_dir}/{name}", schema, keys)
        )
        return self.tables[-1]

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            settings_in_force(batch_df.sparkSession, _BATCH_SETTINGS),
            releasing_intermediates(self.spark),
        ):
            self.store(checkpoint(batch_df) if self.keeps_state else batch_df, batch_id)
        run_concurrently(self.spark, *(table.fold_if_needed for table in self.tables))

    def _run_batch_and_free(
        self, owned_files: OwnFiles, batch_df: DataFrame, batch_id: int
    ) -> None:
        with owned_files.recording():
            self._run_batch(batch_df, batch_id)
        self.free_space(owned_files)
