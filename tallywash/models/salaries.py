"""Impute missing salaries from department, age and years of service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.functions.dates import lenient_date
from tallywash.functions.numbers import zero_if_null
from tallywash.functions.text import letters_only
from tallywash.models.regression import predict_out_of_fold
from tallywash.plans.employees.cleaning import DEFAULT_POLICY
from tallywash.sources.scratch import checkpoint

# Join dates outside these years are placeholders or typos, and are treated as missing.
PLAUSIBLE_YEARS = (1950, 2050)
# Log predictions are clipped to this magnitude so that exp() stays finite and positive.
_LOG_LIMIT = 700.0


def predict_salaries(records: DataFrame) -> DataFrame:
    """Add `predicted_salary` and `filled_salary` (the actual salary, else the prediction).

    The model is linear in log salary, which makes raises proportional and keeps a misplaced decimal
    point from dominating the fit. All records with the same id share a fold, so neither a record
    nor another version of it leaks into its own prediction.
    """
    join_date = F.col("joined")
    scaled_age = F.when(DEFAULT_POLICY.in_range["age"], (F.col("age") - 40) / 10)
    join_year = F.year(join_date) + F.dayofyear(join_date) / 366
    scaled_join_year = F.when(
        F.year(join_date).between(*PLAUSIBLE_YEARS), (join_year - 2015) / 10
    )
    features = _curve_features("age", scaled_age) | _curve_features(
        "start", scaled_join_year
    )
    features_df = records.withColumn("joined", lenient_date("join_date")).withColumns(
        features | {"team": letters_only("department"), "log_salary": F.log("salary")}
    )
    fold_key = F.coalesce("emp_id", F.xxhash64("name", "age", "join_date"))
    predictions = predict_out_of_fold(
        checkpoint(features_df), "team", list(features), "log_salary", fold_key
    )
    clipped = F.greatest(F.least("prediction", F.lit(_LOG_LIMIT)), F.lit(-_LOG_LIMIT))
    return predictions.select(
        *records.columns, F.exp(clipped).alias("predicted_salary")
    ).withColumn("filled_salary", F.coalesce("salary", "predicted_salary"))


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row comparing the out-of-fold median absolute error with a median baseline."""
    salary = F.col("salary")
    labelled = predictions.filter(salary > 0)
    median_salary = labelled.agg(F.percentile_approx(salary, 0.5)).scalar()
    errors = labelled.select(
        F.abs(salary - F.col("predicted_salary")).alias("model"),
        F.abs(salary - median_salary).alias("constant"),
    )
    return errors.agg(
        F.count("*").alias("known_salaries"),
        F.percentile_approx("model", 0.5).alias("median_error"),
        F.percentile_approx("constant", 0.5).alias("median_error_of_constant_guess"),
    )


def _curve_features(name: str, decades: Column) -> dict[str, Column]:
    """Build linear and quadratic features plus a missing-value indicator."""
    return {
        f"{name}_linear": zero_if_null(decades),
        f"{name}_squared": zero_if_null(decades * decades),
        f"{name}_unknown": decades.isNull().cast("double"),
    }
