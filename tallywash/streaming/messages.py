"""Deduplication and late-message detection shared by all consumers of the order feed.

Lateness is derived from a message's own two timestamps rather than a watermark, so results do not
depend on the order in which files are read, and no message is lost for arriving late. The
trade-off is that processed message ids are retained indefinitely in the on-disk state store.
"""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATENESS_THRESHOLD = timedelta(hours=24)


def is_late() -> Column:
    """Return whether the arrival delay exceeds `LATENESS_THRESHOLD`; null without an event time."""
    # A one-day interval would vary with daylight saving transitions in the session time zone.
    delay_micros = F.unix_micros("received_at") - F.unix_micros("event_time")
    return delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)


def drop_nearby_duplicates(feed: DataFrame) -> DataFrame:
    """Drop duplicate messages in the same or consecutive Arrow batches of an input partition.

    Stateful deduplication has no map-side step, so a burst of redeliveries of one message would
    otherwise be shuffled to a single task and cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_ids = np.empty(0, np.int64)
        for batch in batches:
            ids, first_indices = np.unique(
                batch["message_id"].to_numpy(), return_index=True
            )
            yield batch.take(
                first_indices[~np.isin(ids, previous_ids, assume_unique=True)]
            )
            previous_ids = ids

    return feed.mapInArrow(deduplicate_batches, feed.schema)


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by `message_id`, keeping the first delivery."""
    return drop_nearby_duplicates(feed).dropDuplicates(["message_id"])
