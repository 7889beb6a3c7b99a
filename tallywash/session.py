"""SparkSession configuration for these jobs. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, a task building sketches falls back to sort-based aggregation above 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A single merge batch needs more codegen cache entries than the default allows.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Clean up checkpoint files once their DataFrames are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression is slow for plans with many columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and parallelism come from spark-submit.

    In local mode, shuffles default to one partition per core. With Spark's default of 200, a
    streaming query would spend most of each micro-batch opening and committing state stores.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map=SETTINGS | dict(settings or {})
    )
    spark = builder.getOrCreate()
    context = spark.sparkContext
    if (
        context.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS_SETTING, context.defaultParallelism)
    return spark
