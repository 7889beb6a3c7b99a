"""Predict a product's category from the words in its title.

Each word votes for categories in proportion to the other products that use it. A specific word such
as 'kettle' votes for one category, while 'classic' splits its vote across many. The model is a
table of counts, so a product's own label can be subtracted, which makes every prediction a
leave-one-out prediction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.functions.text import normalize_text_columns
from tallywash.operators.joins import join_lookup
from tallywash.operators.partitions import spread
from tallywash.operators.voting import commonest
from tallywash.plans.sales.orders import with_normalized_labels
from tallywash.sources.scratch import checkpoint

WORD = r"[\p{L}\p{M}\p{N}]+"


def known_categories(orders: DataFrame) -> DataFrame:
    """Return each product with `known_category`, its most frequent category, if any."""
    return (
        with_normalized_labels(orders, "product")
        .withColumns(normalize_text_columns("category"))
        .groupBy("product", "category")
        .count()
        .groupBy("product")
        .agg(commonest("category", "count").alias("known_category"))
    )


def suggest_categories(products: DataFrame) -> DataFrame:
    """Add `predicted_category` and `filled_category` (the known category, else the prediction)."""
    products = checkpoint(products)
    title_words = F.array_distinct(F.regexp_extract_all("product", F.lit(WORD), 0))
    words = spread(products).withColumn("word", F.explode(title_words))
    word_counts = (
        words.dropna()
        .groupBy("word", F.col("known_category").alias("category"))
        .count()
    )
    model = word_counts.join(
        word_counts.groupBy("word").agg(F.sum("count").alias("all_uses")), "word"
    )

    loo_count = F.col("count") - F.col("category").eqNullSafe(
        F.col("known_category")
    ).cast("int")
    loo_total = F.col("all_uses") - F.col("known_category").isNotNull().cast("int")
    # Adding 1 down-weights rare words. Decimals keep the sum independent of aggregation order.
    vote = (loo_count / (loo_total + 1)).cast("decimal(8,7)")
    predictions = (
        join_lookup(words, model, ["word"], "inner")
        .filter(loo_count > 0)
        .groupBy("product", "category")
        .agg(F.sum(vote).alias("votes"))
        .groupBy("product")
        .agg(commonest("category", "votes").alias("elected"))
    )
    return (
        _with_most_frequent_category(products)
        .join(predictions, "product", "left")
        .select(
            *products.columns,
            F.coalesce("elected", "commonest").alias("predicted_category")
        )
        .withColumn(
            "filled_category", F.coalesce("known_category", "predicted_category")
        )
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the product count, labelled product count and prediction accuracy."""
    correct_count = F.count_if(F.col("predicted_category") == F.col("known_category"))
    return predictions.agg(
        F.count("*").alias("products"),
        F.count("known_category").alias("labelled"),
        F.try_divide(correct_count, F.count("known_category")).alias("accuracy"),
    )


def _with_most_frequent_category(products: DataFrame) -> DataFrame:
    """Add `commonest`, the most frequent category of the other products, as a fallback prediction.

    It is used for titles with only unseen words. Leaving one product out can only swap the top two
    categories, so only those two are needed.
    """
    category_counts = (
        products.dropna().groupBy(F.col("known_category").alias("category")).count()
    )
    top_categories = category_counts.orderBy(F.desc("count"), "category").limit(2)

    def build_leave_one_out_key(candidate: Column) -> Column:
        own_count = (
            candidate["category"].eqNullSafe(F.col("known_category")).cast("int")
        )
        loo_count = candidate["count"] - own_count
        return F.when(
            loo_count > 0, F.struct(-loo_count, candidate["category"].alias("category"))
        )

    return (
        products.withColumn(
            "leaders", top_categories.agg(F.collect_list(F.struct("*"))).scalar()
        )
        .withColumn(
            "commonest",
            F.array_min(F.transform("leaders", build_leave_one_out_key))["category"],
        )
        .drop("leaders")
    )
