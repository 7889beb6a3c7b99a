"""Change data capture (CDC) logs with late, out-of-order or duplicate events."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.operators.joins import MeasuredTable, key_bounds, filter_by_keys, measure

# Event time stored as epoch microseconds. The timestamps that Spark writes by default have no
# Parquet statistics, so filtering on them would not skip old files.
MICROS = "micros"


@dataclass(frozen=True)
class ChangeLogSpec:
    """Describes a change log, where each `key` is versioned by `time` with `sequence` as tiebreaker.

    A change whose `kind` equals `removal` is a delete; any other is an upsert of the full record.
    """

    key: str
    time: str
    sequence: str
    removal: str

    @property
    def usable(self) -> Column:
        """Whether a change has a non-null key and event time."""
        return F.col(self.key).isNotNull() & F.col(self.time).isNotNull()

    @property
    def removes(self) -> Column:
        """Whether a change is a delete."""
        return F.col("kind").eqNullSafe(self.removal)

    @property
    def micros(self) -> Column:
        """The event time in microseconds since the Unix epoch."""
        return F.unix_micros(self.time)

    @property
    def version(self) -> Column:
        """An (event time, sequence) struct that orders changes from oldest to newest."""
        return F.struct(self.micros.alias(MICROS), self.sequence)

    def versions(self, changes: DataFrame) -> DataFrame:
        """Select the key and version columns needed to detect stale changes in later batches."""
        return changes.select(self.key, self.micros.alias(MICROS), self.sequence)

    def latest(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key. Map-side aggregation reduces hot keys before the shuffle."""
        latest_change = F.max_by(F.struct(*changes.columns), self.version)
        valid_df = changes.filter(self.usable)
        return (
            valid_df.groupBy(self.key)
            .agg(latest_change.alias("winner"))
            .select("winner.*")
        )

    def winners(self, changes: DataFrame, applied: DataFrame | None) -> MeasuredTable:
        """Return the latest change per key, unless `applied` has the same or a newer version.

        `applied` is scanned only from the earliest of these changes onward. The result includes
        the `key_bounds` metrics.
        """
        bounds = key_bounds(self.key)
        latest = measure(self.latest(changes), oldest=F.min(self.micros), **bounds)
        if applied is None or latest.count == 0:
            return latest
        recent_df = applied.filter(F.col(MICROS) >= latest.facts["oldest"])
        applied_versions_df = (
            filter_by_keys(recent_df, latest, [self.key])
            .groupBy(F.col(self.key).alias("_key"))
            .agg(F.max(F.struct(MICROS, self.sequence)).alias("_version"))
        )
        is_stale = (F.col(self.key) == F.col("_key")) & (
            self.version <= F.col("_version")
        )
        return measure(
            latest.rows.join(applied_versions_df, is_stale, "left_anti"), **bounds
        )
