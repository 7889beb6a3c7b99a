"""Cast columns to their target types without failing the job on invalid values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.functions.dates import iso_date, lenient_date
from tallywash.functions.numbers import finite


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns. Invalid values become null; date strings must be yyyy-MM-dd."""
    source_types = dict(df.dtypes)
    return df.withColumns(
        {name: _cast(name, source_types[name], types[name]) for name in types}
    )


def cast_with_losses(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Apply `cast_columns` and add `lost`, a comma-separated list of columns whose cast failed."""
    typed_df = cast_columns(df.withColumn("_raw", F.struct(*types)), types)
    failed_cols = (
        F.when(F.col("_raw")[name].isNotNull() & F.isnull(name), name) for name in types
    )
    return typed_df.select(*df.columns, F.concat_ws(",", *failed_cols).alias("lost"))


def repair_dates(df: DataFrame, text_col: str, date_col: str) -> DataFrame:
    """Parse `text_col` into `date_col` and add `status`: 'ok', 'repaired', 'missing' or 'invalid'."""
    status = (
        F.when(F.coalesce(F.trim(text_col), F.lit("")) == "", "missing")
        .when(iso_date(text_col).isNotNull(), "ok")
        .when(F.col(date_col).isNotNull(), "repaired")
        .otherwise("invalid")
    )
    return df.withColumn(date_col, lenient_date(text_col)).withColumn("status", status)


def conform_to_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in `types`, filling any missing from `df` with null."""
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_cols.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in types.items()
        )
    )


def _cast(name: str, source_type: str, target_type: str) -> Column:
    if (source_type, target_type) == ("string", "date"):
        return iso_date(name)
    value = F.col(name).try_cast(target_type)
    # A cast to float overflows to infinity instead of failing.
    return finite(value) if target_type == "float" else value
