"""Profile raw tables to inform cleaning decisions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.operators.dependencies import dependencies
from tallywash.operators.duplicates import drop_duplicate_rows
from tallywash.operators.profile import profile_columns, date_layouts, null_counts
from tallywash.plans.employees.cleaning import distinct_rows
from tallywash.sources.tables import EMPLOYEES, SALES_ORDERS


def clean_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column and NaN salaries in the raw employee table."""
    return null_counts(EMPLOYEES.load(spark, data_dir))


def clean_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, distinct, blank and padded values in each raw employee and order column."""
    profiles = (
        profile_columns(table.load(spark, data_dir)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in (EMPLOYEES, SALES_ORDERS)
    )
    return reduce(DataFrame.unionByName, profiles)


def clean_date_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of join and order dates to show which are worth repairing."""
    format_profiles = (
        date_layouts(table.load(spark, data_dir), column).select(
            F.lit(column).alias("column_name"), "*"
        )
        for table, column in ((EMPLOYEES, "join_date"), (SALES_ORDERS, "order_date"))
    )
    return reduce(DataFrame.unionByName, format_profiles)


def clean_dependency_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functional dependencies in distinct raw rows to guide key selection and imputation."""
    tables = {
        EMPLOYEES.name: distinct_rows(EMPLOYEES.load(spark, data_dir)),
        SALES_ORDERS.name: drop_duplicate_rows(SALES_ORDERS.load(spark, data_dir)),
    }
    table_dependencies = (
        dependencies(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, table_dependencies)
