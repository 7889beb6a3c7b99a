"""Demand models: price elasticity and k-means product segmentation."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.actions import run_concurrently
from tallywash.plans.sales.orders import filter_purchases, with_normalized_labels
from tallywash.sources.scratch import cached, checkpoint_with_metrics
from tallywash.sources.tables import SALES_ORDERS

NUM_SEGMENTS = 5
SEGMENT_FEATURES = ("avg_price", "orders", "avg_quantity")

# A standard deviation this small is rounding error, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def price_elasticity(orders: DataFrame) -> DataFrame:
    """Estimate each category's within-product slope of log quantity on log price.

    Only price variation within a product is used, so bulk purchases of cheap products are not
    mistaken for price sensitivity. The elasticity is null if no product's price varied.
    """
    x, y = F.log("price"), F.log("quantity")
    price_varies = F.min("price") < F.max("price")
    return (
        with_normalized_labels(filter_purchases(orders), "category")
        .groupBy("category", "product")
        .agg(
            F.count("*").alias("orders"),
            F.when(price_varies, F.regr_sxy(y, x)).alias("xy"),
            F.when(price_varies, F.regr_sxx(y, x)).alias("xx"),
        )
        .groupBy("category")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("*").alias("products"),
            F.try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity"),
        )
    )


def product_segments(
    orders: DataFrame, num_segments: int = NUM_SEGMENTS, restarts: int = 3
) -> DataFrame:
    """Return each product's order count, mean price, mean quantity and k-means `segment`.

    The features are log-transformed and standardised. Segments are numbered from 0 by ascending
    price. K-means can converge to a poor local optimum, so the best of several restarts is kept.
    """
    log_features = {name: F.log(name) for name in SEGMENT_FEATURES}
    products, moments = checkpoint_with_metrics(
        _compute_product_features(orders),
        F.count("*").alias("products"),
        *(
            F.avg(feature).alias(f"{name}_mean")
            for name, feature in log_features.items()
        ),
        *(
            F.stddev_pop(feature).alias(f"{name}_deviation")
            for name, feature in log_features.items()
        ),
    )
    if moments["products"] == 0:
        return products.withColumn("segment", F.lit(0))
    features = [
        _z_score(feature, moments[f"{name}_mean"], moments[f"{name}_deviation"])
        for name, feature in log_features.items()
    ]
    features_df = products.select(array_to_vector(F.array(*features)).alias("features"))
    return products.withColumn(
        "segment",
        _nearest_centroid(
            features, _fit_centroids(features_df, num_segments, restarts)
        ),
    )


def _compute_product_features(orders: DataFrame) -> DataFrame:
    return (
        filter_purchases(orders)
        .groupBy("product")
        .agg(
            F.count("*").alias("orders"),
            F.avg("price").alias("avg_price"),
            F.avg("quantity").alias("avg_quantity"),
        )
    )


def _z_score(value: Column, mean: float, stddev: float) -> Column:
    return (value - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)


def _fit_centroids(features_df: DataFrame, k: int, restarts: int) -> list[list[float]]:
    """Fit k-means `restarts` times and return the lowest-cost centroids in ascending order."""
    # The default block solver fails if there are fewer distinct points than centroids.
    kmeans = partial(KMeans, k=k, initSteps=k, maxIter=50, tol=0.005, solver="row")
    with cached(features_df):
        fit_tasks = (
            partial(kmeans(seed=seed).fit, features_df) for seed in range(restarts)
        )
        models = run_concurrently(features_df.sparkSession, fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    """Return the index of the centroid nearest to the feature vector."""
    distances = (
        F.struct(
            sum(
                (value - coord) ** 2
                for value, coord in zip(features, centroid, strict=True)
            ),
            F.lit(index).alias("number"),
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*distances))["number"]


def learned_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return price_elasticity(SALES_ORDERS.load(spark, data_dir))


def learned_product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into five segments by order count, mean price and mean quantity."""
    return product_segments(SALES_ORDERS.load(spark, data_dir))
