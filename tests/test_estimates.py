"""Check sketches and samples against exact results, within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tallywash.jobs.distinct_counts import approx_distinct_counts
from tallywash.plans.sales.distributions import (
    approx_frequent_products,
    approx_order_value_percentiles,
    frequent_products,
    sales_preview_sample,
)
from tallywash.plans.sales.duckdb_sql import SALES
from tallywash.sources.tables import SALES_ORDERS
from tests.building import write_next_file, order, values
from tests.comparing import run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(SALES + sql, data_dir).to_pylist()]


def assert_frequent_within_bounds(result_rows, exact_counts):
    total = exact_counts.total()
    estimates = {row.product: row.estimated_orders for row in result_rows}
    assert {row.total_rows for row in result_rows} == {total}
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for name, estimate in estimates.items():
        assert exact_counts[name] >= 0.004 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total


def test_approx_percentiles_are_within_rank_error_bounds(spark, data_dir):
    groups = fetch_sql_rows(
        """SELECT date_trunc('month', day)::DATE, region, list(amount ORDER BY amount)
        FROM sales WHERE day IS NOT NULL AND amount IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimates = {
        row[:2]: row
        for row in approx_order_value_percentiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for month, region, amounts in groups:
        row, group_size = estimates[month, region], len(amounts)
        assert row.orders == group_size
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert value in amounts
            assert bisect_left(amounts, value) + 1 <= math.ceil(
                (quantile + 0.005) * group_size
            )
            assert bisect_right(amounts, value) >= math.floor(
                (quantile - 0.005) * group_size
            )


def test_distinct_counts_roll_up_without_double_counting(spark, data_dir):
    exact_counts = fetch_sql_rows(
        """SELECT period, count(*), count(DISTINCT order_id), count(DISTINCT product)
        FROM (SELECT *, unnest([order_date[:7], order_date[:4], 'all']) AS period
              FROM sales WHERE day IS NOT NULL) GROUP BY period""",
        data_dir,
    )
    estimates = {
        row.period: row for row in approx_distinct_counts(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for period, row_count, *distinct_counts in exact_counts:
        assert estimates[period].total_rows == row_count
        assert list(estimates[period][2:]) == pytest.approx(distinct_counts, rel=0.05)


def test_frequent_products_are_within_error_bounds(spark, data_dir):
    sql = "SELECT product, count(*) FROM sales WHERE product NOTNULL GROUP BY 1"
    exact_counts = fetch_sql_rows(sql, data_dir)
    result_rows = approx_frequent_products(spark, data_dir).collect()
    assert_frequent_within_bounds(result_rows, Counter(dict(exact_counts)))


def test_frequent_products_when_long_tail_exceeds_sketch_capacity(spark):
    names = ["hot"] * 30_000 + [""] * 500 + ["just short"] * 399
    names += [f"tail {n}" for n in range(100_000 - len(names))]
    random.Random(1).shuffle(names)
    sales_df = spark.createDataFrame(
        [(name,) for name in [*names, None]], "product string"
    )
    assert_frequent_within_bounds(
        frequent_products(sales_df.coalesce(2)).collect(), Counter(names)
    )


def test_preview_sample_is_a_representative_subset_of_exact_size(spark, data_dir):
    orders = fetch_sql_rows("SELECT * FROM sales_orders", data_dir)
    sample = sales_preview_sample(spark, data_dir).collect()
    assert not Counter(row[:-1] for row in sample) - Counter(orders)
    category_sizes = Counter(row[1] for row in orders)
    sample_sizes = Counter(row.category for row in sample)
    assert sample_sizes == {
        category: math.ceil(size / 100) for category, size in category_sizes.items()
    }
    assert all(
        row.weight == category_sizes[row.category] / sample_sizes[row.category]
        for row in sample
    )
    for region, count in Counter(row[5] for row in orders).items():
        weighted_count = sum(row.weight for row in sample if row.region == region)
        assert abs(weighted_count - count) / len(orders) <= 2.5 / math.sqrt(len(sample))


def test_preview_sample_is_independent_of_partitioning(spark, configure, tmp_path):
    for region in ("Coast", "Hills", "Plain"):
        rows = [order(region=region)] * 1000 + [order(n) for n in range(1000)]
        write_next_file(SALES_ORDERS.path(str(tmp_path)), SALES_ORDERS, rows)
    sample = values(sales_preview_sample(spark, str(tmp_path)))
    assert 20 <= [row[0] for row in sample].count(1) <= 40
    configure(
        {"spark.sql.files.maxPartitionNum": "1", "spark.sql.shuffle.partitions": "3"}
    )
    assert values(sales_preview_sample(spark, str(tmp_path))) == sample
