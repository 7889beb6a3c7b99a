"""Log streaming query progress for each micro-batch."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

# Listener events are asynchronous, so the last progress event can arrive after the query ends.
_TERMINATION_TIMEOUT_SECONDS = 10

logger = logging.getLogger(__name__)


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log the progress of streaming queries that are started and awaited within the context."""
    listener = _ProgressLogListener()
    spark.streams.addListener(listener)
    try:
        yield
        for termination_event in listener.ended.values():
            termination_event.wait(_TERMINATION_TIMEOUT_SECONDS)
    finally:
        spark.streams.removeListener(listener)


class _ProgressLogListener(StreamingQueryListener):
    def __init__(self) -> None:
        self.ended: dict[UUID, Event] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self.ended[event.runId] = Event()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        label = f"batch {progress.batchId} of stream {progress.id}"
        logger.info(
            "%s read %d rows in %d ms",
            label,
            progress.numInputRows,
            progress.batchDuration,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId in self.ended:
            self.ended[event.runId].set()
