"""Detect distribution drift in a source by comparing new data with a baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.functions.numbers import zero_if_null
from tallywash.sources.scratch import checkpoint_with_metrics


def column_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return drift metrics per `column_name`. Both inputs need the same columns, all of one type.

    `old_missing` and `new_missing` are the null rates, and `unseen` is the fraction of new rows
    with a value absent from the old rows. `shift` is the total variation distance, with null
    treated as a value: the fraction of new rows that must change for the distributions to match.
    Fractions of an empty table are null. All metrics are exact and share one value count.
    """
    columns = old_df.columns
    combined_df = old_df.withColumn("_new", F.lit(False)).unionByName(
        new_df.withColumn("_new", F.lit(True))
    )
    counts_df, cell_counts = checkpoint_with_metrics(
        combined_df.unpivot("_new", columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count_if(~F.col("_new")).alias("old"), F.count_if("_new").alias("new")),
        *(zero_if_null(F.sum(side)).alias(side) for side in ("old", "new")),
    )
    row_counts = {
        side: F.lit(count // len(columns)) for side, count in cell_counts.items()
    }

    def fraction_where(side: str, condition: Column) -> Column:
        return F.try_divide(
            zero_if_null(F.sum(F.when(condition, F.col(side)))), row_counts[side]
        )

    is_null = F.isnull("value")
    frequency_increased = F.try_divide("new", row_counts["new"]) > F.try_divide(
        "old", row_counts["old"]
    )
    return counts_df.groupBy("column_name").agg(
        fraction_where("old", is_null).alias("old_missing"),
        fraction_where("new", is_null).alias("new_missing"),
        fraction_where("new", ~is_null & (F.col("old") == 0)).alias("unseen"),
        (
            fraction_where("new", frequency_increased)
            - fraction_where("old", frequency_increased)
        ).alias("shift"),
    )
