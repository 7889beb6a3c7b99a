"""Data profiling operators for inspecting a table before cleaning."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.functions.dates import iso_date, lenient_date
from tallywash.functions.numbers import zero_if_null
from tallywash.functions.text import layout
from tallywash.operators.casting import conform_to_schema
from tallywash.operators.voting import commonest

PROFILE_FIELDS = {
    "column_name": "string",
    "total_rows": "bigint",
    "missing": "bigint",
    "distinct_values": "bigint",
    "blank": "bigint",
    "padded": "bigint",
    "max_length": "int",
    "top_value": "string",
    "top_count": "bigint",
}

_FLOAT_TYPES = ("float", "double")


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row with `total_rows`, null counts as `<column>` and NaN counts as `<column>_nan`."""
    float_columns = [name for name, dtype in df.dtypes if dtype in _FLOAT_TYPES]
    return df.agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(F.isnull(name)).alias(name) for name in df.columns),
        *(F.count_if(F.isnan(name)).alias(f"{name}_nan") for name in float_columns),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with missing and distinct counts, plus string quality metrics and mode.

    Columns of the same type are unpivoted and their values counted. Every metric is an exact
    aggregate over those counts.
    """
    profiles = (
        _value_counts(df, dtype)
        .groupBy("column_name")
        .agg(*_profile_aggregates(is_text=dtype == "string"))
        for dtype in dict.fromkeys(dtype for _, dtype in df.dtypes)
    )
    return reduce(
        DataFrame.union,
        (conform_to_schema(profile, PROFILE_FIELDS) for profile in profiles),
    )


def _value_counts(df: DataFrame, dtype: str) -> DataFrame:
    """Count each `value` per `column_name` as `times`, for columns of `dtype`. NaN is treated as null."""
    columns = [name for name, column_dtype in df.dtypes if column_dtype == dtype]
    unpivoted_df = df.unpivot([], columns, "column_name", "value")
    if dtype in _FLOAT_TYPES:
        unpivoted_df = unpivoted_df.withColumn("value", F.nanvl("value", F.lit(None)))
    counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("times")
    )
    # Add a zero-count row per column so that an empty table still gets a profile.
    zero_counts_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(columns)), F.lit(None), F.lit(0)
    )
    return counts_df.union(zero_counts_df)


def _profile_aggregates(is_text: bool) -> list[Column]:
    """Build the aggregate expressions that profile a column from its value counts."""
    value, frequency = F.col("value"), F.col("times")

    def count_rows_where(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, frequency)))

    metrics = {
        "total_rows": F.sum(frequency),
        "missing": count_rows_where(value.isNull()),
        "distinct_values": F.count(value),
    }
    if is_text:
        trimmed = F.trim(value)
        metrics |= {
            "blank": count_rows_where(trimmed == ""),
            "padded": count_rows_where((trimmed != "") & (trimmed != value)),
            "max_length": F.max(F.length(value)),
            "top_value": commonest("value", "times"),
            "top_count": F.max(F.when(value.isNotNull(), frequency)),
        }
    return [metric.alias(name) for name, metric in metrics.items()]


def date_layouts(df: DataFrame, column: str) -> DataFrame:
    """Return row counts, parse outcomes and an unparseable example per date format (`layout`).

    `ok` rows parse as ISO dates, `repairable` rows need lenient parsing, and `lost` rows do not parse.
    Each distinct string is parsed once, regardless of its frequency. Nulls are excluded.
    """
    counts_df = (
        df.dropna(subset=[column]).groupBy(column).agg(F.count("*").alias("_times"))
    )
    is_iso = iso_date(column).isNotNull()
    is_unparseable = lenient_date(column).isNull()
    outcomes = {
        "ok": is_iso,
        "repairable": ~is_iso & ~is_unparseable,
        "lost": is_unparseable,
    }
    return (
        counts_df.withColumns(outcomes)
        .groupBy(layout(column).alias("layout"))
        .agg(
            F.sum("_times").alias("total_rows"),
            *(
                zero_if_null(F.sum(F.when(F.col(name), F.col("_times")))).alias(name)
                for name in outcomes
            ),
            F.min(F.when(F.col("lost"), F.col(column))).alias("lost_example"),
        )
    )


def profile_partitions(df: DataFrame) -> DataFrame:
    """Return one row with the partition count, partition size statistics and skew.

    Empty partitions are included. `skew` is the maximum partition size over the mean; 1 means no skew.
    """
    num_partitions = F.lit(df.rdd.getNumPartitions())
    sizes_df = df.groupBy(F.spark_partition_id()).agg(F.count("*").alias("size"))
    total_rows = zero_if_null(F.sum("size"))
    num_empty = num_partitions - F.count("*")
    return sizes_df.agg(
        num_partitions.alias("partitions"),
        num_empty.cast("int").alias("empty_partitions"),
        total_rows.alias("total_rows"),
        zero_if_null(F.when(num_empty == 0, F.min("size"))).alias("min_rows"),
        zero_if_null(F.max("size")).alias("max_rows"),
        F.try_divide(total_rows, num_partitions).alias("mean_rows"),
        F.try_divide(F.max("size") * num_partitions, total_rows).alias("skew"),
    )
