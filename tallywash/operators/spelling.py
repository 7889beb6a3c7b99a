"""Correct rare label spellings by fuzzy matching against frequent values in the same column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.sources.scratch import checkpoint


def correct_spellings(df: DataFrame, column: str, one_in: int = 200) -> DataFrame:
    """Return each non-null `spelling` with its row count (`records`), corrected value and `status`.

    A spelling with a relative frequency of at least 1 / `one_in` is 'common'. Any other is
    'corrected' to the most frequent common spelling at edit distance 1, or left 'unmatched'. There
    are at most `one_in` common spellings, so they are sent to every task as one small array.
    """
    spelling = F.col("spelling")
    counts_df = checkpoint(
        df.dropna(subset=[column])
        .groupBy(F.col(column).alias("spelling"))
        .agg(F.count("*").alias("records"))
    )
    flagged_df = counts_df.withColumn(
        "is_common",
        F.col("records") * one_in >= counts_df.agg(F.sum("records")).scalar(),
    )
    sorted_by_frequency = F.array_sort(
        F.collect_list(F.struct(-F.col("records"), spelling))
    )
    common_spellings = (
        flagged_df.filter("is_common").agg(sorted_by_frequency["spelling"]).scalar()
    )

    def is_one_edit_away(candidate: Column) -> Column:
        return F.levenshtein(candidate, spelling, 1) == 1

    correction = F.when(
        ~F.col("is_common"), F.get(F.filter("common", is_one_edit_away), 0)
    )
    status = (
        F.when(F.col("is_common"), "common")
        .when(F.col("correction").isNotNull(), "corrected")
        .otherwise("unmatched")
    )
    return (
        flagged_df.withColumn("common", common_spellings)
        .withColumn("correction", correction)
        .select(
            spelling,
            "records",
            F.coalesce("correction", spelling).alias(column),
            status.alias("status"),
        )
    )
