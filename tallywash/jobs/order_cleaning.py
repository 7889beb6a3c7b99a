"""Clean raw orders into a table for analysis and a quarantine table with rejection reasons."""

from pyspark.sql import DataFrame, SparkSession

from tallywash.jobs.publishing import Report, check_rejections, publish
from tallywash.plans.sales.cleaning import DEFAULT_LABEL, clean_orders
from tallywash.sources.scratch import new_scratch_path
from tallywash.sources.store import Replace, Store
from tallywash.sources.tables import SALES_ORDERS


def run(
    spark: SparkSession,
    source: str,
    output: str,
    default_label: str = DEFAULT_LABEL,
    repair_dates: bool = False,
    max_rejected_share: float = 1.0,
    require: str | None = None,
) -> Report:
    """Clean orders into `orders` and `quarantine`; the report accounts for every input row.

    `repair_dates` also parses order dates in alternative formats. If the rejection rate exceeds
    `max_rejected_share`, the job fails and leaves the previous output in place. `require` is an
    extra validation rule: a SQL predicate evaluated after null filling and normalization.
    """
    cleaned = clean_orders(
        SALES_ORDERS.read(spark, source), default_label, repair_dates, require
    )
    check_rejections(cleaned.counts, max_rejected_share)
    writes = {"orders": Replace(cleaned.valid), "quarantine": Replace(cleaned.rejected)}
    return publish(Store(spark, output), writes, cleaned.counts)


def sales_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order cleaning job and return the clean table."""
    output = new_scratch_path(spark, "clean-orders")
    run(spark, SALES_ORDERS.path(data_dir), output)
    return Store(spark, output).read("orders")
