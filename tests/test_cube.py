"""The filter cube scales its partition count, not partition size, with product cardinality."""

import re

from tallywash.plans.dashboard import widgets
from tallywash.plans.sales.orders import to_sales
from tallywash.sources.tables import SALES_ORDERS
from tests.building import make_df, order, values


def test_partition_count_scales_with_aggregate_row_count(spark, monkeypatch):
    monkeypatch.setattr(widgets, "CUBE_TOTALS_PER_TASK", 10)
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    rows = [order(n, product=str(n)) for n in range(10 * num_partitions)]
    cube_df = widgets.filter_cube(to_sales(make_df(spark, SALES_ORDERS, rows + rows)))
    assert values(cube_df, "orders", "products") == [(2 * len(rows), len(rows))] * 16
    plan = cube_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        rf"hashpartitioning\(product#\d+, {num_partitions}\), REPARTITION_BY_NUM", plan
    )
