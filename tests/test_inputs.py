"""Jobs read rows consistently from every input format, raw text files and upstream job outputs."""

import json

import pytest
from py4j.protocol import Py4JJavaError

from tallywash.jobs import file_gate, ingest, order_cleaning, sales_analysis
from tallywash.sources import csv_files
from tallywash.sources.store import Store
from tallywash.sources.tables import SALES_ORDERS
from tallywash.streaming import live_dashboard
from tallywash.streaming.runner import await_queries
from tests.building import make_df, order, values


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_edge_case_orders_round_trip_in_every_format(
    spark, odd_dir, tmp_path, output, file_format
):
    orders_df = SALES_ORDERS.load(spark, odd_dir)
    path = str(tmp_path / f"orders.{file_format}")
    options = csv_files.write_options() if file_format == "csv" else {}
    orders_df.write.save(path, file_format, **options)
    assert values(SALES_ORDERS.read(spark, path)) == values(orders_df)

    await_queries(live_dashboard.start(spark, path, output))
    total_df = Store(spark, output).read("totals").filter("dimension = 'total'")
    assert values(total_df, "orders") == [orders_df.count()]


def test_rejects_csv_with_reordered_columns(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text(
        "order_id,category,product,quantity,price,region,order_date,channel\n1,a,b,2,3,c,d,e\n"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        SALES_ORDERS.read(spark, str(path)).collect()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_renamed_column_raises_instead_of_reading_nulls(
    spark, tmp_path, output, file_format
):
    path = str(tmp_path / f"orders.{file_format}")
    orders_df = make_df(spark, SALES_ORDERS, [order()])
    orders_df.withColumnsRenamed({"price": "cost", "region": "REGION"}).write.save(
        path, file_format
    )
    with pytest.raises(ValueError, match="sales_orders: price$"):
        sales_analysis.run(spark, path, output)


def test_crlf_line_endings_are_stripped_from_last_column(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_bytes(
        f"{','.join(SALES_ORDERS.fields)}\r\n1,a,b,2,3,c,d,Web\r\n".encode()
    )
    assert values(SALES_ORDERS.read(spark, str(path)), "channel") == ["Web"]


def test_chained_jobs_process_incremental_files_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    validated_dir, ingested_dir, cleaned_dir, analysis_dir = (
        str(tmp_path / step) for step in "abcd"
    )
    # The malformed lines are synthetic.
    lines_by_file = {
        "monday": [
            json.dumps(order(1)),
            json.dumps(order(1)),
            json.dumps(order(2, price="ten")),
        ],
        "tuesday": [json.dumps(order(3, price=5)), "{"],
        "wednesday": [json.dumps(order(4, price=7, category=" TOYS"))],
    }
    for file_name, lines in lines_by_file.items():
        (input_dir / file_name).write_text("\n".join(lines))
        file_gate.run(spark, str(input_dir), validated_dir, text_files=True)
        ingest.run_orders(spark, f"{validated_dir}/published", ingested_dir)

    assert (
        order_cleaning.run(spark, f"{ingested_dir}/records", cleaned_dir)[
            "original_rows"
        ]
        == 3
    )
    sales_analysis.run(spark, f"{cleaned_dir}/orders", analysis_dir)
    category_df = Store(spark, analysis_dir).read("category")
    assert values(category_df, "category", "orders", "revenue") == [("toys", 2, 17)]


def test_lines_appended_to_text_file_are_ingested_or_quarantined_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    validated_dir, ingested_dir = (str(tmp_path / step) for step in "ab")
    for batch in ({"a": [1, 2], "empty": []}, {"a": [3], "b": [4], "empty": [5]}, {}):
        for file_name, order_ids in batch.items():
            with (input_dir / file_name).open("a") as file:
                file.writelines(
                    f"{json.dumps(order(order_id))}\n" for order_id in order_ids
                )
        file_gate.run(spark, str(input_dir), validated_dir, text_files=True)
        ingest.run_orders(spark, str(input_dir), ingested_dir, text_files=True)

    assert values(Store(spark, ingested_dir).read("records"), "order_id") == [
        1,
        2,
        3,
        4,
        5,
    ]
    validation_store = Store(spark, validated_dir)
    assert values(validation_store.read("verdicts"), "lines") == [1, 1, 2]
    assert values(validation_store.read("published"), "line_id") == [1, 1, 1, 2]
    assert values(validation_store.read("held_back"), "line_id", "fault") == [
        (3, "after_verdict")
    ]


def test_text_files_are_ingested_exactly_once(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for emp_id in (1, 2):
        (input_dir / f"{emp_id}.csv").write_text(f"{emp_id},Orla Venn,30,,5,,\r\n")
        assert (
            ingest.run_employees(spark, str(input_dir), output, text_files=True)["ok"]
            == 1
        )
    assert values(Store(spark, output).read("records"), "emp_id") == [1, 2]
    with pytest.raises(ValueError, match="both plain files and tables"):
        ingest.run_employees(spark, str(input_dir), output)
