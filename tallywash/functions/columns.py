"""Row-level expressions and helpers for using single-row results as columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. An empty input evaluates to true."""
    return reduce(and_, conditions, F.lit(True))


def all_null(columns: Iterable[str]) -> Column:
    """Return true for rows where all the given columns are null."""
    return all_of(F.isnull(name) for name in columns)


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns that, unlike plain `xxhash64`, reflects null positions."""
    return F.xxhash64(
        *(expr for name in columns for expr in (F.isnull(name), F.col(name)))
    )


def row_fingerprint(columns: Iterable[str]) -> Column:
    """Return a 128-bit hash of the columns, with negligible collision risk even on large tables."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))


def as_scalar_columns(single_row_df: DataFrame) -> dict[str, Column]:
    """Return a single-row DataFrame's values by name, for use in another DataFrame's expressions.

    The columns share one scalar subquery, so the row is computed once, lazily and without a join.
    """
    row = single_row_df.select(F.struct(*single_row_df.columns)).scalar()
    return {name: row[name] for name in single_row_df.columns}
