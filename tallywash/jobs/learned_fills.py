"""Publish model-based imputations for salaries and categories, with evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from tallywash.jobs.publishing import Report, publish
from tallywash.models.categories import accuracy, known_categories, suggest_categories
from tallywash.models.salaries import predict_salaries, prediction_errors
from tallywash.plans.employees.cleaning import deduplicate_records
from tallywash.sources.scratch import checkpoint, new_scratch_path
from tallywash.sources.store import Replace, Store
from tallywash.sources.tables import EMPLOYEES, SALES_ORDERS


def run_salaries(spark: SparkSession, source: str, output: str) -> Report:
    """Publish `employees` with predicted salaries; report the error against a constant baseline."""
    predictions = predict_salaries(deduplicate_records(EMPLOYEES.read(spark, source)))
    report = prediction_errors(predictions).first().asDict()
    return publish(Store(spark, output), {"employees": Replace(predictions)}, report)


def run_categories(spark: SparkSession, source: str, output: str) -> Report:
    """Publish `products` with predicted categories; report the accuracy on unseen products."""
    products = checkpoint(
        suggest_categories(known_categories(SALES_ORDERS.read(spark, source)))
    )
    report = accuracy(products).first().asDict()
    return publish(Store(spark, output), {"products": Replace(products)}, report)


def learned_salary_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated employee records with predicted and imputed salaries."""
    output = new_scratch_path(spark, "predict-salaries")
    run_salaries(spark, EMPLOYEES.path(data_dir), output)
    return Store(spark, output).read("employees")


def learned_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its known, predicted and imputed category."""
    output = new_scratch_path(spark, "suggest-categories")
    run_categories(spark, SALES_ORDERS.path(data_dir), output)
    return Store(spark, output).read("products")
