"""Impute missing numeric values with means or medians, preserving column types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallywash.functions.columns import as_scalar_columns
from tallywash.operators.joins import null_safe_join, measure
from tallywash.operators.quantiles import compute_medians


def column_means(
    df: DataFrame,
    decimal_places: Mapping[str, int],
    conditions: Mapping[str, Column] | None = None,
) -> list[Column]:
    """Return a mean aggregate for each named column, rounded half-even to its `decimal_places`.

    A column with an entry in `conditions` is averaged only over the values that satisfy it.
    """
    return [
        _cast_to_column_type(
            df, name, F.bround(F.avg(_mask_unusable(name, conditions)), scale)
        )
        for name, scale in decimal_places.items()
    ]


def column_medians(
    df: DataFrame,
    columns: Sequence[str],
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row with the exact median of each column's valid values. Reads `df` once."""
    numeric_df = df.withColumns(
        {name: _mask_unusable(name, conditions).cast("double") for name in columns}
    )
    medians_df = compute_medians(
        numeric_df.unpivot([], list(columns), "column", "value"), ["column"], "value"
    )
    return medians_df.agg(
        *(
            _cast_to_column_type(
                df, name, F.max(F.when(F.col("column") == name, F.col("median")))
            )
            for name in columns
        )
    )


def fill_nulls(df: DataFrame, fill_values: Mapping[str, Column]) -> DataFrame:
    """Replace nulls with each column's fill value and flag imputed rows in `<column>_filled`."""
    flags = {
        f"{name}_filled": F.isnull(name) & value.isNotNull()
        for name, value in fill_values.items()
    }
    imputed_cols = {
        name: F.coalesce(name, value) for name, value in fill_values.items()
    }
    return df.withColumns(flags).withColumns(imputed_cols)


def fill_with_group_mean(
    df: DataFrame, key: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Impute each named column with the group mean of the values that satisfy its condition.

    Rows with a null key, or whose group has no such value, fall back to the overall mean.
    `<column>_source` is 'given', the key's name, 'overall' or 'none'. Reads `df` twice.
    """
    aggregates = []
    for name, condition in conditions.items():
        value = F.when(condition, F.col(name).cast("double"))
        aggregates += [
            F.sum(value).alias(f"_sum_{name}"),
            F.count(value).alias(f"_count_{name}"),
        ]
    group_stats = measure(df.groupBy(key).agg(*aggregates))
    overall_means = as_scalar_columns(
        group_stats.rows.agg(
            *(
                F.try_divide(F.sum(f"_sum_{name}"), F.sum(f"_count_{name}")).alias(name)
                for name in conditions
            )
        )
    )

    source_cols, imputed_cols = {}, {}
    for name in conditions:
        group_mean = F.when(
            F.col(key).isNotNull(), F.try_divide(f"_sum_{name}", f"_count_{name}")
        )
        imputed_cols[name] = F.coalesce(
            name,
            _cast_to_column_type(df, name, F.coalesce(group_mean, overall_means[name])),
        )
        source_cols[f"{name}_source"] = (
            F.when(F.col(name).isNotNull(), "given")
            .when(group_mean.isNotNull(), key)
            .when(overall_means[name].isNotNull(), "overall")
            .otherwise("none")
        )
    joined_df = null_safe_join(df, group_stats.lookup, [key])
    return (
        joined_df.withColumns(source_cols)
        .withColumns(imputed_cols)
        .select(*df.columns, *source_cols)
    )


def _mask_unusable(name: str, conditions: Mapping[str, Column] | None) -> Column:
    return (
        F.when(conditions[name], F.col(name))
        if conditions and name in conditions
        else F.col(name)
    )


def _cast_to_column_type(df: DataFrame, name: str, value: Column) -> Column:
    """Cast and alias `value` to match column `name`, rounding half-even for integral types."""
    dtype = df.schema[name].dataType
    rounded = F.bround(value) if isinstance(dtype, IntegralType) else value
    return rounded.cast(dtype).alias(name)
