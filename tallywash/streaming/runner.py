"""Start streaming queries with exactly-once semantics and await their termination."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywash.operators.joins import null_safe_join
from tallywash.sources import files
from tallywash.sources.scratch import checkpoint
from tallywash.sources.store import Replace, Store, Write

# Keep state on disk in RocksDB rather than on the heap, unless the application overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Tables that grow with every batch are compacted each time they gain this many directories.
COMPACT_AFTER = 64

BatchTransform = Callable[[DataFrame], Mapping[str, Write]]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger interval. With no interval, process all available files and stop."""

    files_per_batch: int = 1000
    interval: str | None = None


CATCH_UP = TriggerConfig()


def append_to_files(
    rows: DataFrame, output: str, table: str, pace: TriggerConfig
) -> StreamingQuery:
    """Append a stream to `<output>/<table>` through Spark's exactly-once Parquet sink."""
    writer = rows.writeStream.format("parquet").option("path", f"{output}/{table}")
    return _start(rows.sparkSession, writer, f"{output}/_progress/{table}", pace)


def read_appended(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read the committed rows of a table written by `append_to_files`."""
    return spark.read.parquet(f"{output}/{table}")


def commit_batches(
    rows: DataFrame,
    store: Store,
    transform: BatchTransform,
    pace: TriggerConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Apply `transform` to each micro-batch and commit its writes together with the batch id.

    Spark may replay the last batch after a restart; the stored id makes the commit idempotent.
    """
    checkpoint_dir = f"{store.root}/_progress/batches"
    if "last_batch" in store.notes and not files.list_matching(
        store.spark, checkpoint_dir, "offsets"
    ):
        raise RuntimeError(
            f"{store.root} holds batches, but the stream's progress is gone"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get("last_batch", -1):
            store.commit(transform(batch), notes={"last_batch": batch_id})
            logger.info("committed batch %d to %s", batch_id, store.root)
            store.compact(COMPACT_AFTER)
        else:
            # Stateful operators save their state only if the batch is consumed.
            batch.write.format("noop").mode("append").save()

    writer = rows.writeStream.outputMode(mode).foreachBatch(commit_batch)
    return _start(rows.sparkSession, writer, checkpoint_dir, pace)


def upsert_batches(
    totals: DataFrame,
    store: Store,
    table: str,
    keys: Sequence[str],
    pace: TriggerConfig,
) -> StreamingQuery:
    """Materialize a streaming aggregate in `table` by upserting each batch's updated rows."""

    def upsert(batch: DataFrame) -> Mapping[str, Write]:
        if table in store:
            # Reading the batch twice would run its stateful operators twice.
            updates = checkpoint(batch)
            unchanged = null_safe_join(
                store.read(table), updates.select(*keys), keys, "left_anti"
            )
            batch = unchanged.unionByName(updates).hint("rebalance")
        return {table: Replace(batch)}

    return commit_batches(totals, store, upsert, pace, mode="update")


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def _start(
    spark: SparkSession, writer: DataStreamWriter, progress: str, pace: TriggerConfig
) -> StreamingQuery:
    """Start a query with `STATE_SETTINGS` as defaults and `progress` as its checkpoint location.

    The query copies the session config on start, so the original config is restored afterwards.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        return writer.option("checkpointLocation", progress).trigger(**trigger).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
