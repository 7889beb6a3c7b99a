"""Tests for batch job reports, outputs and rerun behaviour."""

import json
import math
import os
from datetime import date
from pathlib import Path

import pytest

from tallywash import cli
from tallywash.jobs import (
    dashboard_refresh,
    duckdb_sql,
    employee_cleaning,
    employee_export,
    file_gate,
    ingest,
    order_cleaning,
    order_delivery,
    order_table,
    sales_analysis,
)
from tallywash.jobs.publishing import RejectionThresholdError
from tallywash.plans.employees.cleaning import CleaningPolicy, clean
from tallywash.session import SHUFFLE_PARTITIONS_SETTING, build_session
from tallywash.sources import csv_files
from tallywash.sources.store import Store
from tallywash.sources.tables import (
    EMPLOYEE_CSV_LINES,
    EMPLOYEE_FIELDS,
    EMPLOYEES,
    ORDER_FEED,
    ORDER_JSON_LINES,
    SALES_ORDERS,
    TYPED_EMPLOYEE_FIELDS,
)
from tests.building import (
    write_next_file,
    employee,
    make_message,
    make_line_rows,
    order,
    values,
)
from tests.comparing import assert_matches_sql
from tests.stopping import SimulatedCrash, stop_at_commit


@pytest.fixture
def staff(tmp_path):
    rows = [
        *[employee(1, name=" Orla Venn ", department=" R&D", age=20)] * 3,
        employee(2, age=None, salary=math.nan, gender=None, join_date="soon"),
        employee(3, age=102, salary=-1.0),
        employee(None, age=40, salary=2.0),
        {},
        {},
    ]
    return write_next_file(tmp_path / "staff", EMPLOYEES, rows)


def test_cleaning_report_accounts_for_every_row(spark, staff, output):
    report = employee_cleaning.run(spark, staff, output)
    store = Store(spark, output)
    assert store.notes["report"] == report
    assert report.pop("schema") == TYPED_EMPLOYEE_FIELDS
    assert (
        report.pop("null_counts").items()
        >= {"emp_id": 3, "salary": 2, "salary_nan": 1}.items()
    )
    assert report == {
        "original_rows": 8,
        "duplicates_removed": 3,
        "all_null_removed": 1,
        "salary_fill": 333.67,
        "age_fill": 54,
        "bad_salary": 1,
        "bad_age": 1,
        "missing_id": 1,
        "invalid_removed": 2,
        "final_rows": 2,
        "bad_dates": 1,
    }
    assert values(store.read("employees")) == [
        (1, "Orla Venn", 20, "female", 1000.0, "Rd", date(2020, 5, 4)),
        (2, "Orla Venn", 54, "Unknown", pytest.approx(333.67), "Fleet", None),
    ]
    assert values(clean(EMPLOYEES.read(spark, staff))) == values(
        store.read("employees")
    )
    assert values(store.read("quarantine"), "reasons") == [
        "bad_salary,bad_age",
        "missing_id",
    ]
    csv_paths = Path(store.folders("employees")[0]).glob("*.csv")
    assert {path.read_text().splitlines()[0] for path in csv_paths} == {
        ",".join(EMPLOYEE_FIELDS)
    }


@pytest.mark.parametrize(("valid_fills", "salary"), [(False, 15.0), (True, 20.0)])
def test_policy_imputes_medians_and_repairs_dates(
    spark, tmp_path, output, valid_fills, salary
):
    rows = [
        employee(emp_id, salary=pay)
        for emp_id, pay in enumerate([-5.0, 10.0, 20.0, 1e6])
    ]
    rows.append(employee(8, salary=None, join_date="31/01/2020"))
    rows.append(employee(9, salary=None, join_date="soon"))
    source = write_next_file(tmp_path / "staff", EMPLOYEES, rows)
    policy = CleaningPolicy(
        median_fills=True, valid_fills=valid_fills, repair_dates=True
    )
    report = employee_cleaning.run(spark, source, output, policy)
    cleaned_df = Store(spark, output).read("employees")
    assert (report["salary_fill"], report["bad_dates"]) == (salary, 1)
    assert (8, salary, date(2020, 1, 31)) in values(
        cleaned_df, "emp_id", "salary", "join_date"
    )
    assert values(clean(EMPLOYEES.read(spark, source), policy)) == values(cleaned_df)


def test_requirement_uses_normalized_employees_in_every_output(spark, staff, output):
    policy = CleaningPolicy(require="department = 'Rd' AND year(join_date) = 2020")
    report = employee_cleaning.run(spark, staff, output, policy)
    store = Store(spark, output)
    assert (report["unmet_requirement"], report["final_rows"]) == (3, 1)
    assert values(store.read("employees"), "emp_id") == [1]
    assert values(store.read("quarantine"), "emp_id", "reasons") == [
        (None, "missing_id,unmet_requirement"),
        (2, "unmet_requirement"),
        (3, "bad_salary,bad_age,unmet_requirement"),
    ]


def test_requirement_uses_imputed_prices(spark, tmp_path, output):
    rows = [order(1, price=2), order(2, price=6), order(3, price=None)]
    source = write_next_file(tmp_path / "a", SALES_ORDERS, rows)
    cli.main(["clean-orders", source, output, "--require", "coalesce(price, 0) < 4"])
    store = Store(spark, output)
    assert values(store.read("orders"), "order_id") == [1]
    assert values(store.read("quarantine"), "reasons") == ["unmet_requirement"] * 2


def test_cleaning_rerun_after_crash_is_idempotent(spark, staff, output):
    employee_cleaning.run(spark, staff, output)
    with pytest.raises(SimulatedCrash), stop_at_commit():
        employee_cleaning.run(spark, staff, output)
    assert Store(spark, output).read("employees").count() == 2
    employee_cleaning.run(spark, staff, output)
    assert Store(spark, output).read("employees").count() == 2


def test_all_null_salary_column_rejects_all_rows(spark, tmp_path, output):
    source = write_next_file(tmp_path / "staff", EMPLOYEES, [employee(salary=None)])
    report = employee_cleaning.run(spark, source, output)
    assert (report["salary_fill"], report["bad_salary"], report["final_rows"]) == (
        None,
        1,
        0,
    )


@pytest.mark.parametrize(
    ("job", "table", "record"),
    [(employee_cleaning, EMPLOYEES, employee), (order_cleaning, SALES_ORDERS, order)],
    ids=["employees", "orders"],
)
def test_exceeding_rejection_threshold_preserves_previous_output(
    spark, tmp_path, output, job, table, record
):
    source = write_next_file(
        tmp_path / "raw", table, [record(1), record(None), record(None), {}]
    )
    report = job.run(spark, source, output, max_rejected_share=0.5)
    invalid_source = write_next_file(tmp_path / "broken", table, [record(None)])
    with pytest.raises(RejectionThresholdError, match="1 of 1"):
        job.run(spark, invalid_source, output, max_rejected_share=0.5)
    assert Store(spark, output).notes["report"] == report


def test_lossy_export_fails_and_preserves_previous_export(
    spark, staff, output, monkeypatch
):
    for _ in range(2):
        report = employee_export.run(spark, staff, output)
        assert (
            report["rows"] == spark.read.csv(report["folder"], header=True).count() == 8
        )
    monkeypatch.setattr(csv_files, "write_options", lambda: {"header": "true"})
    with pytest.raises(employee_export.LossyExportError):
        employee_export.run(spark, staff, output)
    assert (
        values(Store(spark, output).read("employees"), "name").count(" Orla Venn ") == 3
    )


def test_ingest_loads_each_line_once(spark, tmp_path, output):
    # The corrupt lines are synthetic test data.
    texts = [",".join(EMPLOYEE_FIELDS), "1,a,30,,5,,", "2,b,old,,5,,", '3,"c', ""]
    source = write_next_file(
        tmp_path / "lines", EMPLOYEE_CSV_LINES, make_line_rows(texts)
    )
    with pytest.raises(SimulatedCrash), stop_at_commit():
        ingest.run_employees(spark, source, output)
    assert ingest.run_employees(spark, source, output) == {
        "ok": 1,
        "bad_value": 1,
        "malformed": 1,
    }
    write_next_file(
        source, EMPLOYEE_CSV_LINES, make_line_rows(["1,a,30,,5,,"], "b", first_id=10)
    )
    assert ingest.run_employees(spark, source, output) == {
        "ok": 1,
        "bad_value": 0,
        "malformed": 0,
    }
    store = Store(spark, output)
    assert values(store.read("records"), "line_id") == [1, 10]
    assert values(store.read("quarantine"), "file_name", "line_text", "status") == [
        ("a", "2,b,old,,5,,", "bad_value"),
        ("a", '3,"c', "malformed"),
    ]


def test_file_validation_routes_whole_files_exactly_once(spark, tmp_path, output):
    valid_lines = ['{"order_id": 1}']
    rows = make_line_rows(valid_lines * 19 + ["{}"], "at limit")
    rows += make_line_rows(valid_lines * 18 + ["{", ""], "over", first_id=50)
    source = write_next_file(tmp_path / "lines", ORDER_JSON_LINES, rows)
    with pytest.raises(SimulatedCrash), stop_at_commit():
        file_gate.run(spark, source, output)
    assert file_gate.run(spark, source, output) == {
        "accepted_files": 1,
        "refused_files": 1,
    }
    assert file_gate.run(spark, source, output) == {
        "accepted_files": 0,
        "refused_files": 0,
    }
    store = Store(spark, output)
    assert values(store.read("published"), "file_name") == ["at limit"] * 19
    assert values(store.read("quarantine"), "fault") == ["missing_id"]
    assert values(store.read("held_back"), "file_name") == ["over"] * 20
    assert values(store.read("verdicts"), "accepted") == [False, True]


def test_reload_month_leaves_other_partitions_unchanged(spark, tmp_path, output):
    dates = ["2024-01-05", "2024-02-05", "2024-03-05", "soon"]
    initial_source = write_next_file(
        tmp_path / "a", SALES_ORDERS, [order(1, order_date=day) for day in dates]
    )
    dates = ["2024-01-06", "2024-02-06", "2024-02-31"]
    reload_source = write_next_file(
        tmp_path / "b", SALES_ORDERS, [order(2, order_date=day) for day in dates]
    )
    order_table.run(spark, initial_source, output)
    other_partitions = [(2024, 1), (None, None)]
    paths_before = Store(spark, output).folders("orders", other_partitions)
    order_table.reload_month(spark, reload_source, output, 2024, 2)
    order_table.reload_month(spark, reload_source, output, 2024, 3)
    store = Store(spark, output)
    assert store.folders("orders", other_partitions) == paths_before
    assert values(store.read("orders"), "month", "order_id") == [
        (None, 1),
        (1, 1),
        (2, 2),
    ]


def test_order_cleaning_keeps_raw_values_in_quarantine(spark, tmp_path, output):
    rows = [
        *[order(1, price=2)] * 2,
        order(2, price=3, product=" KITE"),
        order(3, price=None, region=" "),
        order(None, product="", quantity=0, order_date="soon"),
        {},
    ]
    report = order_cleaning.run(
        spark, write_next_file(tmp_path / "a", SALES_ORDERS, rows), output
    )
    assert list(report.values()) == [6, 1, 1, 1, 3]
    store = Store(spark, output)
    assert values(store.read("orders").filter("price_filled"), "price", "region") == [
        (2, "Unknown")
    ]
    assert values(store.read("quarantine"), "order_date", "reasons") == [
        ("soon", "missing_product,missing_id,bad_quantity,bad_date")
    ]


def test_order_cleaning_can_repair_dates(spark, tmp_path, output):
    rows = [order(1, order_date="31/01/2024"), order(2, order_date="soon")]
    source = write_next_file(tmp_path / "a", SALES_ORDERS, rows)
    cli.main(["clean-orders", source, output, "--repair-dates"])
    assert values(Store(spark, output).read("orders"), "order_date") == [
        date(2024, 1, 31)
    ]


def test_sales_job_publishes_each_analysis_and_a_view(spark, tmp_path, output):
    rows = [
        order(1, price=50_000),
        order(2, price=2**31 - 1, quantity=4),
        order(None, price=None),
    ]
    report = sales_analysis.run(
        spark, write_next_file(tmp_path / "a", SALES_ORDERS, rows), output
    )
    assert report == {"input_rows": 3, "high_value_orders": 1, "input_partitions": 1}
    assert len(Store(spark, output).tables) == 9
    assert spark.sql("SELECT max(revenue), max(month) FROM sales").first() == (
        4 * (2**31 - 1),
        3,
    )


def test_sales_job_respects_top_products_limit(spark, tmp_path, output):
    source = write_next_file(
        tmp_path / "a", SALES_ORDERS, [order(), order(product="Harp", price=99)]
    )
    cli.main(["analyse-sales", source, output, "--top", "1"])
    assert values(Store(spark, output).read("top_products"), "product") == ["Harp"]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_edge_case_results_match_across_file_formats(
    spark, odd_dir, tmp_path, file_format
):
    source = SALES_ORDERS.path(odd_dir)
    widgets_dir = str(tmp_path / "a")
    analyses_dir = str(tmp_path / "b")
    dashboard_refresh.run(spark, source, widgets_dir, 2024, file_format)
    sales_analysis.run(spark, source, analyses_dir, file_format=file_format)
    assert {path.suffix for path in tmp_path.rglob("part-*")} == {f".{file_format}"}
    for job, output, sql in [
        (dashboard_refresh, widgets_dir, duckdb_sql.DASHBOARD_REFRESH_JOB),
        (sales_analysis, analyses_dir, duckdb_sql.SALES_ANALYSIS_JOB),
    ]:
        assert_matches_sql(job.stacked(Store(spark, output)), sql, odd_dir)


def test_crashed_refresh_preserves_all_previous_widgets(spark, tmp_path, output):
    rows = [
        order(order_date="2023-07-01"),
        order(product="Lamp", order_date="2024-07-01"),
    ]
    source = write_next_file(tmp_path / "a", SALES_ORDERS, rows)
    dashboard_refresh.run(spark, source, output, year=2023)
    rows_before = values(dashboard_refresh.stacked(Store(spark, output)))
    with pytest.raises(SimulatedCrash), stop_at_commit():
        dashboard_refresh.run(spark, source, output, year=2024)
    assert values(dashboard_refresh.stacked(Store(spark, output))) == rows_before
    dashboard_refresh.run(spark, source, output, year=2024)
    assert values(Store(spark, output).read("product"), "label") == ["Lamp"]


def test_cli_passes_policy_and_shows_output(spark, staff, output, capsys):
    cli.main(["clean-employees", staff, output, "--min-age", "21", "--valid-fills"])
    report = json.loads(capsys.readouterr().out)
    assert (report["age_fill"], report["salary_fill"], report["final_rows"]) == (
        40,
        501.0,
        1,
    )
    cli.main(["show", output, "employees"])
    assert "salary: float" in capsys.readouterr().out
    cli.main(["show", output, "quarantine", "--rows", "1", "--order-by", "age DESC"])
    assert "bad_salary,bad_age" in capsys.readouterr().out
    cli.main(["describe", output])
    assert set(json.loads(capsys.readouterr().out)["tables"]) == {
        "employees",
        "quarantine",
    }


def test_cli_runs_streams_and_sql(spark, tmp_path, output, capsys):
    feed_dir = write_next_file(
        tmp_path / "feed", ORDER_FEED, [make_message(1, 0, product="Harp")]
    )
    cli.main(
        ["alerts", feed_dir, output, "--high-value", "9", "--files-per-batch", "1"]
    )
    cli.main(["show", output, "alerts"])
    assert "Harp" in capsys.readouterr().out
    orders_dir = write_next_file(
        tmp_path / "orders", SALES_ORDERS, [order(price=111, quantity=7)]
    )
    cli.main(["sql", orders_dir, "SELECT sum(revenue) FROM sales"])
    assert "777" in capsys.readouterr().out


def test_cli_logs_batches_and_keeps_late_messages(spark, tmp_path, output, caplog):
    for i, minute in enumerate([600_000, 600_001, 0]):
        feed_dir = write_next_file(
            tmp_path / "feed", ORDER_FEED, [make_message(i, minute, price=60_000)]
        )
        os.utime(max(Path(feed_dir).iterdir()), (i, i))
    cli.main(["alerts", feed_dir, output, "--files-per-batch", "1"])
    assert values(spark.read.parquet(f"{output}/alerts"), "message_id") == [0, 1, 2]
    assert caplog.text.count("read 1 rows") == 3


@pytest.mark.parametrize("job", [employee_export, employee_cleaning])
def test_plain_csv_reader_finds_each_row_once_at_stable_path(
    spark, tmp_path, output, job
):
    def read_published_ids():
        csv_df = spark.read.csv(f"{output}/employees", header=True)
        assert csv_df.columns == list(EMPLOYEE_FIELDS)
        return values(csv_df, "emp_id")

    source = write_next_file(tmp_path / "staff", EMPLOYEES, [employee(1), employee(2)])
    job.run(spark, source, output)
    job.run(spark, source, output)
    write_next_file(source, EMPLOYEES, [employee(3)])
    for after_commit in (False, True):
        with pytest.raises(SimulatedCrash), stop_at_commit(after=after_commit):
            job.run(spark, source, output)
        assert read_published_ids() == ["1", "2"]
        assert Store(spark, output).read("employees").count() == 2 + after_commit
    job.run(spark, source, output)
    assert read_published_ids() == ["1", "2", "3"]


def test_lines_arriving_after_file_validation_are_held_back_once(
    spark, tmp_path, output
):
    for line_id in (0, 1):
        lines = make_line_rows([json.dumps(order())], first_id=line_id)
        source = write_next_file(tmp_path / "lines", ORDER_JSON_LINES, lines)
        file_gate.run(spark, source, output)
    file_gate.run(spark, source, output)
    store = Store(spark, output)
    assert values(store.read("verdicts"), "lines", "accepted") == [(1, True)]
    assert values(store.read("held_back"), "line_id", "fault") == [(1, "after_verdict")]


def test_delivery_loads_new_orders_once_and_records_rejection_reasons(
    spark, tmp_path, output
):
    orders_dir = write_next_file(
        tmp_path / "orders", SALES_ORDERS, [order(1), order(None, price=None)]
    )
    incoming = [
        order(1),
        order(2, quantity=0),
        order(2, price=1500),
        order(2),
        order(3, category=5),
    ]
    # The corrupt lines are synthetic test data.
    lines = make_line_rows([*map(json.dumps, incoming), "", "{"])
    lines += make_line_rows(["{}", json.dumps(order(4))], "b", first_id=10)
    source = write_next_file(tmp_path / "lines", ORDER_JSON_LINES, lines)
    with pytest.raises(SimulatedCrash), stop_at_commit(after=True):
        order_delivery.run(spark, source, orders_dir, output, max_bad_share=0.2)
    order_delivery.run(spark, source, orders_dir, output, max_bad_share=0.2)
    write_next_file(
        source,
        ORDER_JSON_LINES,
        make_line_rows([json.dumps(order(3))], "c", first_id=20),
    )
    assert order_delivery.run(spark, source, orders_dir, output, currency_sign="$") == {
        "total_orders": 4,
        "loaded_orders": 2,
        "total_revenue": "$1,520",
        "average_order": "$507",
        "largest_order": "$1,500",
    }
    store = Store(spark, output)
    assert values(SALES_ORDERS.read(spark, f"{output}/orders"), "order_id") == [
        None,
        1,
        2,
        3,
    ]
    assert values(store.read("monthly")) == [
        (date(2024, 3, 1), None, 1, 10, 1, 10),
        (date(2024, 3, 1), "toys", 3, 1510, 1, 1500),
    ]
    assert values(store.read("set_aside"), "line_id", "reason") == [
        (0, "already_stored"),
        (1, "bad_quantity"),
        (3, "repeated_order"),
        (6, "malformed"),
        (10, "refused_file"),
        (11, "refused_file"),
        (20, "already_stored"),
    ]


def test_quarantine_records_per_file_line_numbers(spark, configure, tmp_path, output):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    (tmp_path / "inbox").mkdir()
    for file_name, corrupt_line_no in {"a.jsonl": 1, "b.jsonl": 77}.items():
        # The corrupt lines are synthetic test data.
        lines = [
            "{" if i == corrupt_line_no else json.dumps(order()) for i in range(1, 101)
        ]
        (tmp_path / "inbox" / file_name).write_text("\n".join(lines))
    ingest.run_orders(spark, str(tmp_path / "inbox"), output, text_files=True)
    assert values(Store(spark, output).read("quarantine"), "line_id") == [1, 77]


def test_local_session_defaults_shuffle_partitions_to_core_count(spark, configure):
    configure({SHUFFLE_PARTITIONS_SETTING: "77"})
    assert build_session("again").conf.get(SHUFFLE_PARTITIONS_SETTING) == "77"
    spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)
    cores = spark.sparkContext.defaultParallelism
    assert build_session("again").conf.get(SHUFFLE_PARTITIONS_SETTING) == str(cores)
