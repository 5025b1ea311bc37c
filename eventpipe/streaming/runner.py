"""Run streaming queries and write their micro-batches to tables."""

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventpipe.session import default_settings
from eventpipe.sources.keyed import KeyedTable
from eventpipe.sources.tables import Batch

logger = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, Batch], None]

_SECONDS_BETWEEN_REPORTS = 10

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB state for queries started in this block, unless the session overrides it."""
    return default_settings(spark, _ROCKSDB_STATE_CONF)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query.

    By default the query processes all available messages and stops. Set ``every`` to an interval,
    such as ``"30 seconds"``, to trigger micro-batches until the query is stopped. Each job needs
    its own ``checkpoint`` directory and must reuse it on restart.
    """

    checkpoint: str
    every: str | None = None

    def execute(self, writer: DataStreamWriter) -> None:
        """Start the query and block until it terminates, logging each micro-batch."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
        try:
            _monitor_query(query, self.checkpoint)
        finally:
            query.stop()

    def for_each_batch(
        self, stream_df: DataFrame, write: BatchWriter, mode: str = "append"
    ) -> None:
        """Run the query, calling ``write`` on each micro-batch. Batches may be replayed."""
        spark = stream_df.sparkSession

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            write(
                batch_df,
                Batch(
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )

        self.execute(stream_df.writeStream.outputMode(mode).foreachBatch(write_batch))

    def maintain(
        self, agg_df: DataFrame, key_cols: Sequence[str], path: str
    ) -> KeyedTable:
        """Sync a streaming aggregate to a table by upserting each batch's changed groups."""
        table = KeyedTable.create(
            agg_df.sparkSession, path, dict(agg_df.dtypes), key_cols
        )
        self.for_each_batch(agg_df, table.upsert, mode="update")
        return table

    def publish(
        self, agg_df: DataFrame, key_cols: Sequence[str], path: str
    ) -> KeyedTable:
        """Sync a small streaming aggregate to a table by overwriting the table on each batch."""
        table = KeyedTable.create(
            agg_df.sparkSession, path, dict(agg_df.dtypes), key_cols
        )
        self.for_each_batch(agg_df, table.replace, mode="complete")
        return table


def _monitor_query(query: StreamingQuery, name: str) -> None:
    terminated, last_logged_batch_id = False, -1
    while not terminated:
        terminated = query.awaitTermination(_SECONDS_BETWEEN_REPORTS)
        if not logger.isEnabledFor(logging.INFO):
            continue
        for progress in query.recentProgress:
            # An idle query also reports progress, using the ID of a batch that has not run yet.
            if (
                progress.batchId > last_logged_batch_id
                and "addBatch" in progress.durationMs
            ):
                last_logged_batch_id = progress.batchId
                logger.info(
                    "%s, batch %d: %d rows in %.1f s, %d in state, %d dropped as late",
                    name,
                    progress.batchId,
                    progress.numInputRows,
                    progress.batchDuration / 1000,
                    sum(state.numRowsTotal for state in progress.stateOperators),
                    sum(
                        state.numRowsDroppedByWatermark
                        for state in progress.stateOperators
                    ),
                )
