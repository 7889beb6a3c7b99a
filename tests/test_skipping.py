"""Test partition pruning and incremental loads: jobs read only new or requested data.

The tests corrupt files that a job should skip, so any unnecessary read causes a failure.
"""

import gzip
import json
import os
from pathlib import Path

import pytest

from tallywash import cli
from tallywash.jobs import (
    dashboard_refresh,
    distinct_counts,
    file_gate,
    ingest,
    order_table,
)
from tallywash.sources.store import Store
from tallywash.sources.tables import ORDER_JSON_LINES, SALES_ORDERS
from tests.building import write_next_file, make_line_rows, order, values


def corrupt_file(path):
    """Simulate corruption by overwriting a file with zeros, preserving its size and timestamps."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def write_compressed_file(path, text, mtime):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress(text.encode()))
    os.utime(path, (mtime, mtime))
    return path


@pytest.fixture
def readable_in_2024(spark, tmp_path):
    rows = [
        order(1, order_date="2023-03-05"),
        order(2, price=777),
        order(3, order_date="soon"),
    ]
    store_path = str(tmp_path / "stored")
    order_table.run(
        spark, write_next_file(tmp_path / "raw", SALES_ORDERS, rows), store_path
    )
    for partition_dir in Store(spark, store_path).folders(
        "orders", [(2023, 3), (None, None)]
    ):
        corrupt_file(*Path(partition_dir).glob("*.parquet"))
    return f"{store_path}/orders"


def test_dashboard_reads_only_partitions_for_requested_year(
    spark, readable_in_2024, output
):
    dashboard_refresh.run(spark, readable_in_2024, output, 2024)
    assert values(Store(spark, output).read("region")) == [("Coast", 777)]


def test_sql_command_prunes_partitions(readable_in_2024, capsys):
    cli.main(
        ["sql", readable_in_2024, "SELECT sum(revenue) FROM sales WHERE year = 2024"]
    )
    assert "777" in capsys.readouterr().out


def test_refresh_month_preserves_other_monthly_sketches(
    spark, readable_in_2024, tmp_path, output
):
    order_dates = {2: "2023-12-31", 4: "2024-04-01", 5: "2024-03-01", 6: "2024-03-31"}
    rows = [
        order(order_id, order_date=order_date)
        for order_id, order_date in order_dates.items()
    ]
    distinct_counts.run(
        spark, write_next_file(tmp_path / "before", SALES_ORDERS, rows), output
    )
    distinct_counts.refresh_month(spark, readable_in_2024, output, 2024, 3)

    def get_counts(start_month, end_month):
        return list(
            distinct_counts.count_span(spark, output, start_month, end_month).values()
        )

    assert get_counts("2023-12", "2024-03") == [2, 1, 1]
    assert get_counts("2023-01", "2024-12") == [3, 2, 1]
    assert get_counts("2020-01", "2020-12") == [0, 0, 0]
    with pytest.raises(ValueError):
        get_counts("2024-3", "2024-12")


@pytest.mark.parametrize(
    ("job", "table"), [(ingest.run_orders, "records"), (file_gate.run, "published")]
)
def test_skips_processed_files_and_loads_backdated_file(
    spark, tmp_path, output, job, table
):
    input_dir = tmp_path / "in box"
    line = json.dumps(order())

    def run_and_list_files():
        job(spark, str(input_dir), output, text_files=True)
        return [
            Path(name).name
            for name in values(Store(spark, output).read(table), "file_name")
        ]

    old_files = [
        write_compressed_file(input_dir / "a.gz", line, 100),
        write_compressed_file(input_dir / "0.gz", "\n", 50),
    ]
    write_compressed_file(input_dir / "b.gz", line, 300)
    assert run_and_list_files() == ["a.gz", "b.gz"]
    for path in old_files:
        corrupt_file(path)
    write_compressed_file(input_dir / "c.gz", line, 200)
    assert run_and_list_files() == run_and_list_files() == ["a.gz", "b.gz", "c.gz"]


@pytest.mark.parametrize(
    ("job", "table"), [(ingest.run_orders, "records"), (file_gate.run, "published")]
)
def test_loads_new_line_ids_below_and_above_processed_range(
    spark, tmp_path, output, job, table
):
    for batch in ({"a": 5}, {"b": 1, "c": 9}):
        for file_name, line_id in batch.items():
            lines = make_line_rows([json.dumps(order())], file_name, first_id=line_id)
            source = write_next_file(tmp_path / "lines", ORDER_JSON_LINES, lines)
        job(spark, source, output)
    assert values(Store(spark, output).read(table), "line_id") == [1, 5, 9]


@pytest.mark.parametrize("job", [ingest.run_orders, file_gate.run])
def test_empty_initial_run_does_not_block_later_loads(spark, tmp_path, output, job):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    assert sum(job(spark, str(input_dir), output, text_files=True).values()) == 0
    write_compressed_file(input_dir / "a.gz", json.dumps(order()), 100)
    assert sum(job(spark, str(input_dir), output, text_files=True).values()) == 1
