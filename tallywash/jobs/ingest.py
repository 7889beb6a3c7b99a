"""Ingest the lines of delivered files into typed tables, quarantining those that fail to parse.

Ingestion is incremental and idempotent, so it can be rerun after a failure or on a growing source.
Lines in a source table are keyed by file name and `line_id`. With `text_files`, the source is a
directory of text files, whose names and sizes are tracked in the `files` table. Lines appended to
a file are loaded by the next run.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallywash.jobs.arrivals import read_new_files, filter_new_lines
from tallywash.jobs.publishing import Report, publish
from tallywash.sources.lines import BAD_VALUE, MALFORMED, OK, parse_csv, parse_json
from tallywash.sources.scratch import new_scratch_path
from tallywash.sources.store import AppendStaged, Append, Store
from tallywash.sources.tables import (
    EMPLOYEE_CSV_LINES,
    ORDER_JSON_LINES,
    TYPED_EMPLOYEE_FIELDS,
    TYPED_ORDER_FIELDS,
    Table,
)


def run_employees(
    spark: SparkSession, source: str, output: str, text_files: bool = False
) -> Report:
    """Load employee CSV lines into `records` and `quarantine`; count the new lines by status."""
    parse = partial(parse_csv, fields=TYPED_EMPLOYEE_FIELDS)
    return _ingest(Store(spark, output), EMPLOYEE_CSV_LINES, source, text_files, parse)


def run_orders(
    spark: SparkSession, source: str, output: str, text_files: bool = False
) -> Report:
    """Load JSON order lines into `records` and `quarantine`; count the new lines by status."""
    parse = partial(parse_json, fields=TYPED_ORDER_FIELDS)
    return _ingest(Store(spark, output), ORDER_JSON_LINES, source, text_files, parse)


def read_ingested_lines(store: Store) -> DataFrame:
    """Return every loaded or quarantined line with its status and successfully parsed values."""
    records = store.read("records").withColumn("status", F.lit(OK))
    return store.read("quarantine").drop("line_text").unionByName(records)


def _ingest(
    store: Store,
    table: Table,
    source: str,
    text_files: bool,
    parse: Callable[[DataFrame], DataFrame],
) -> Report:
    """Append the new lines to the store's tables, parsing and writing each only once."""
    if "records" in store and text_files != ("files" in store):
        raise ValueError(
            f"{store.root} cannot take both plain files and tables of lines"
        )
    writes = {}
    processed_lines = read_ingested_lines(store) if "records" in store else None
    if text_files:
        new_files, lines = read_new_files(
            store.spark, source, store.get("files"), processed_lines
        )
        writes["files"] = Append(new_files)
    else:
        lines = filter_new_lines(table.read(store.spark, source), processed_lines)

    status = F.col("status")
    observation = Observation()
    staging_dir = store.draft_folder()
    parsed = parse(lines).withColumn(
        "line_text", F.when(status != OK, F.col("line_text"))
    )
    status_counts = (
        F.count_if(status == name).alias(name) for name in (OK, BAD_VALUE, MALFORMED)
    )
    flagged = parsed.withColumn("fits", status == OK).observe(
        observation, *status_counts
    )
    flagged.write.partitionBy("fits").parquet(staging_dir)
    writes["records"] = AppendStaged(
        parsed.drop("status", "line_text"), folder=f"{staging_dir}/fits=true"
    )
    writes["quarantine"] = AppendStaged(parsed, folder=f"{staging_dir}/fits=false")
    return publish(store, writes, observation.get)


def employee_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered employee files and return each line with its parse status."""
    output = new_scratch_path(spark, "ingest-employees")
    run_employees(spark, EMPLOYEE_CSV_LINES.path(data_dir), output)
    return read_ingested_lines(Store(spark, output))


def order_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered order files and return each line with its parse status."""
    output = new_scratch_path(spark, "ingest-orders")
    run_orders(spark, ORDER_JSON_LINES.path(data_dir), output)
    return read_ingested_lines(Store(spark, output))
