"""Helpers for publishing output tables and run reports at the end of each batch job."""

import json
import logging
from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.operators.casting import conform_to_schema
from tallywash.sources.store import Replace, Store, Write
from tallywash.sources.tables import Fields

Report = dict[str, Any]

logger = logging.getLogger(__name__)


class RejectionThresholdError(RuntimeError):
    """Raised when too many records fail validation for the input to be trusted."""


def check_rejections(report: Report, max_rejected_share: float) -> None:
    """Raise `RejectionThresholdError` if the rejection rate exceeds `max_rejected_share`.

    This stops the few valid rows of a broken delivery from overwriting good output. The rate is
    computed over distinct, non-empty records.
    """
    rejected = report["invalid_removed"]
    total = report["invalid_removed"] + report["final_rows"]
    if total and rejected / total > max_rejected_share:
        raise RejectionThresholdError(
            f"{rejected} of {total} records rejected: {json.dumps(report)}"
        )


def publish(store: Store, writes: Mapping[str, Write], report: Report) -> Report:
    """Commit a job's tables together with its report, which is stored in `notes["report"]`."""
    store.commit(writes, notes={"report": report})
    logger.info(
        "published %s to %s: %s", ", ".join(writes), store.root, json.dumps(report)
    )
    return report


def publish_tables(
    spark: SparkSession,
    output: str,
    tables: Mapping[str, DataFrame],
    file_format: str = "parquet",
    **report_fields: Any,
) -> Report:
    """Overwrite the tables in one commit. The report has `report_fields`, then the table names."""
    writes = {name: Replace(df, file_format=file_format) for name, df in tables.items()}
    return publish(
        Store(spark, output), writes, report_fields | {"tables": list(tables)}
    )


def union_published_tables(store: Store, name_column: str, fields: Fields) -> DataFrame:
    """Union all published tables, conformed to `fields`, with the table name in `name_column`."""
    conformed_tables = (
        conform_to_schema(store.read(name), fields).select(
            F.lit(name).alias(name_column), "*"
        )
        for name in store.tables
    )
    return reduce(DataFrame.union, conformed_tables)
