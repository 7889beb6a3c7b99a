"""Merge a change data capture (CDC) log of upserts and deletes into a stored table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywash.operators.changes import ChangeLogSpec
from tallywash.operators.duplicates import drop_duplicate_rows
from tallywash.sources.store import (
    REMOVED_COLUMN,
    Append,
    Replace,
    Store,
    Upsert,
    Write,
)


@dataclass(frozen=True)
class MergedTable:
    """A table holding the latest change per key, or the initial rows for keys with no changes.

    A batch writes only the rows that it changes, and the table is current once it is committed.
    `applied` tracks the versions merged so far, including deletes, so an out-of-order change cannot
    overwrite a newer one. `shape` maps raw records with a sequence number to the stored schema,
    including the partition columns, and must preserve `REMOVED_COLUMN`.
    """

    name: str
    log: ChangeLogSpec
    partition_by: Sequence[str]
    shape: Callable[[DataFrame], DataFrame]

    def create(self, store: Store, records: DataFrame) -> None:
        """Create the table from the distinct records with a non-null key, unless it exists."""
        if self.name not in store:
            deduplicated = drop_duplicate_rows(records.dropna(subset=[self.log.key]))
            cdc_defaults = {
                self.log.sequence: F.lit(None).cast("bigint"),
                REMOVED_COLUMN: F.lit(False),
            }
            snapshot = self.shape(deduplicated.withColumns(cdc_defaults)).drop(
                REMOVED_COLUMN
            )
            key, row_count = [self.log.key], records.count()
            initial_write = Replace(
                snapshot, self.partition_by, key=key, expected_rows=row_count
            )
            store.commit({self.name: initial_write})

    def merge(self, store: Store, batch: DataFrame) -> dict[str, Write]:
        """Return the writes that merge one batch.

        Changes with a null key or timestamp are appended to `set_aside`.
        """
        latest = self.log.winners(batch, store.get("applied")).rows
        updates = self.shape(latest.withColumn(REMOVED_COLUMN, self.log.removes))
        return {
            self.name: Upsert(updates, self.partition_by, key=[self.log.key]),
            "applied": Append(self.log.versions(latest)),
            "set_aside": Append(batch.filter(~self.log.usable)),
        }
