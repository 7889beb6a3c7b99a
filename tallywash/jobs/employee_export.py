"""Export employee records to CSV and verify that the round trip is lossless."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.columns import row_hash
from tallywash.jobs.publishing import Report
from tallywash.sources.scratch import new_scratch_path
from tallywash.sources.store import Replace, Store
from tallywash.sources.tables import EMPLOYEES


class LossyExportError(RuntimeError):
    """Raised when the exported files do not match the source rows."""


def run(spark: SparkSession, source: str, output: str) -> Report:
    """Export all rows as CSV to `<output>/employees`, replacing the previous export.

    If the data read back differs from the source, the job fails and the previous export stays current.
    """
    employees = EMPLOYEES.read(spark, source)
    expected = Observation()
    metrics = fingerprint(employees.columns)

    def verify_export(written_df: DataFrame) -> None:
        if (actual := written_df.agg(*metrics).first().asDict()) != expected.get:
            raise LossyExportError(f"exported {expected.get} but read back {actual}")

    store = Store(spark, output)
    observed_df = employees.observe(expected, *metrics)
    store.commit(
        {"employees": Replace(observed_df, file_format="csv", check=verify_export)}
    )
    return {"rows": expected.get["rows"], "folder": store.folders("employees")[0]}


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return row count and checksum aggregates for comparing datasets without shuffling rows."""
    checksum = F.sum(row_hash(columns).cast("decimal(28,0)"))
    return [F.count("*").alias("rows"), checksum.alias("checksum")]


def employee_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the employee table and return the rows read back from the CSV files."""
    output = new_scratch_path(spark, "export-employees")
    run(spark, EMPLOYEES.path(data_dir), output)
    return Store(spark, output).read("employees")
