"""Test the physical plan properties that queries need to scale to large inputs."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallywash.operators import changes
from tallywash.operators.joins import (
    BROADCAST_SETTING,
    join_lookup,
    join_skewed_lookup,
    filter_by_keys,
    measure,
)
from tallywash.operators.ordering import (
    RANGE_COLUMN,
    with_range_id,
    with_running_totals,
)
from tallywash.plans.dashboard import widgets
from tallywash.plans.employees import cleaning, salaries, steps
from tallywash.plans.logs import ORDER_LOG
from tallywash.plans.sales import analyses
from tallywash.sources.tables import ORDER_FEED
from tests.building import at, make_df, make_message, values


def executed_plan(df):
    """Run the query and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 30_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (analyses.sales_summary, "ReadSchema: struct<price:int,quantity:int>"),
        (
            widgets.dash_channel_mix,
            "ReadSchema: struct<order_date:string,channel:string>",
        ),
        (steps.clean_valid_rows, "GreaterThanOrEqual(age,18)"),
        (analyses.sales_top_products, "TakeOrderedAndProject"),
        (widgets.dash_product_share, "row_number(), 6, Partial"),
        (widgets.dash_category_share, "ReusedExchange"),
        (widgets.dash_quarter_growth, "ReusedExchange"),
        (salaries.clean_impute_mean, "ReusedExchange"),
        (cleaning.clean_report, "ReusedExchange"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_plans_use_column_pruning_pushdown_and_exchange_reuse(
    spark, small_dir, query, expected
):
    plan = executed_plan(query(spark, small_dir))
    assert expected in plan
    assert not any(
        node in plan for node in ("EvalPython", "NestedLoopJoin", "CartesianProduct")
    )


def test_small_lookup_is_broadcast_without_a_shuffle(spark, hot):
    plan = executed_plan(join_lookup(hot, spark.range(5).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_with_few_rows_but_long_strings_is_not_broadcast(spark, configure, hot):
    configure({BROADCAST_SETTING: "1000"})
    lookup_df = (
        spark.range(1, 3).toDF("key").withColumn("text", F.repeat(F.lit("x"), 600))
    )
    assert "Broadcast" not in executed_plan(join_lookup(hot, lookup_df, ["key"]))


def test_large_lookup_uses_aqe_skew_join(as_if_large, configure, hot):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    assert "skew=true" in executed_plan(
        join_lookup(hot, hot.groupBy("key").count(), ["key"])
    )


def test_size_estimate_counts_only_selected_key_columns(configure, hot):
    configure({BROADCAST_SETTING: "500000"})
    measured = measure(hot.withColumn("text", F.repeat(F.lit("x"), 100)))
    assert (measured.count, measured.is_small, measured.select("key").is_small) == (
        30_000,
        False,
        True,
    )


def test_hot_keys_bypass_the_shuffle_in_large_lookup_join(configure, hot):
    configure({BROADCAST_SETTING: "1000"})
    df = hot.withColumn("key", F.nullif("key", F.lit(1)))
    counts_df = df.filter("id != 2").groupBy("key").count()
    joined_df = join_skewed_lookup(
        df, counts_df, ["key"], weight="count", heavy_keys=10
    )
    assert "LeftAnti, BuildRight" in executed_plan(joined_df)
    assert values(joined_df) == values(join_lookup(df, counts_df, ["key"]))


def test_cube_explodes_product_rows_only_after_their_last_shuffle(spark, small_dir):
    post_explode_plan = executed_plan(widgets.dash_filter_cube(spark, small_dir)).split(
        "Generate"
    )[0]
    assert post_explode_plan.count("Exchange") == 1


def test_batch_min_timestamp_is_pushed_down_to_version_scan(spark, output):
    log_df = make_df(
        spark, ORDER_FEED, [make_message(1, 0), make_message(2, 10, order_id=2)]
    )
    ORDER_LOG.versions(log_df).write.parquet(output)
    batch_df = make_df(
        spark, ORDER_FEED, [make_message(3, 5), make_message(4, 6, order_id=2)]
    )
    with mock.patch.object(changes, "measure", wraps=measure) as measure_spy:
        latest_changes = ORDER_LOG.winners(batch_df, spark.read.parquet(output))
    assert values(latest_changes.rows, "message_id") == [3]
    pushed_filter = f"GreaterThanOrEqual(micros,{at(5).timestamp() * 1e6:.0f})"
    assert pushed_filter in executed_plan(*measure_spy.call_args.args)


def test_batch_key_ranges_are_pushed_down_to_scan(spark, configure, output):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    spark.range(100).toDF("order_id").write.parquet(output)
    batch_df = make_df(
        spark, ORDER_FEED, [make_message(n, 0, order_id=n) for n in (3, 90, 91)]
    )
    matched_df = filter_by_keys(
        spark.read.parquet(output), ORDER_LOG.winners(batch_df, None), ["order_id"]
    )
    assert values(matched_df, "order_id") == [3, 90, 91]
    format_filter = (
        "And(GreaterThanOrEqual(order_id,{}),LessThanOrEqual(order_id,{}))".format
    )
    assert f"Or({format_filter(3, 3)},{format_filter(90, 91)})" in executed_plan(
        matched_df
    )


def test_range_partitioning_splits_a_hot_key(as_if_large, hot):
    sizes = values(
        with_range_id(hot, ["key"], ["id"]).groupBy(RANGE_COLUMN).count(), "count"
    )
    assert max(sizes) < 1.5 * sum(sizes) / 8


def test_running_totals_use_balanced_partitions(as_if_large, hot):
    totals_df = with_running_totals(hot, ["key"], ["id"], {"ids": F.col("id")})
    sizes_df = totals_df.groupBy(F.spark_partition_id()).agg(
        F.count("ids_before").alias("size")
    )
    assert max(values(sizes_df, "size")) < 1.5 * hot.count() / 8


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (analyses.sales_high_value, "revenue"),
        (analyses.sales_by_channel, "total_revenue"),
        (analyses.sales_by_category, "total_revenue"),
        (analyses.sales_by_region, "total_revenue"),
        (analyses.sales_top_products, "total_revenue"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_rankings_are_sorted_descending(spark, as_if_large, small_dir, query, column):
    actual = [row[column] for row in query(spark, small_dir).collect()]
    assert actual == sorted(actual, key=lambda value: (value is None, -(value or 0)))


def test_monthly_and_sql_results_are_sorted(spark, as_if_large, small_dir):
    months = [row.month for row in analyses.sales_by_month(spark, small_dir).collect()]
    assert months == [None, *range(1, 13)]
    rows = analyses.sales_category_region_sql(spark, small_dir).collect()
    sort_keys = [
        (category is not None, category, revenue is None, -(revenue or 0))
        for category, _, _, revenue, _ in rows
    ]
    assert sort_keys == sorted(sort_keys)
