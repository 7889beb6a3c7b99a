"""Test that streaming results are independent of batching, input order and restarts."""

import random
import shutil
from datetime import timedelta
from functools import partial, partialmethod
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallywash.jobs import dashboard_refresh
from tallywash.sources.store import Store
from tallywash.sources.tables import (
    EMPLOYEE_CHANGES,
    EMPLOYEES,
    ORDER_FEED,
    SALES_ORDERS,
)
from tallywash.streaming import (
    alerts,
    cancellations,
    change_cleaning,
    employee_merge,
    feed_quality,
    history,
    hourly_revenue,
    live_dashboard,
    monthly_totals,
    order_merge,
    runner,
    top_products,
)
from tallywash.streaming import duckdb_sql as sql
from tallywash.streaming.runner import (
    STATE_SETTINGS,
    TriggerConfig,
    read_appended,
    await_queries,
)
from tests.building import (
    at,
    change,
    write_next_file,
    employee,
    make_message,
    order,
    values,
    write,
)
from tests.comparing import assert_matches_sql
from tests.stopping import stop_at_commit

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
MINUTES_PER_DAY = 24 * 60


def stored(table):
    return lambda spark, output: Store(spark, output).read(table)


def appended(table):
    return partial(read_appended, table=table)


def merged_orders(spark, output):
    return order_merge.read_current_orders(spark, output).drop("year", "month")


# Job name -> (start function, input tables, result reader, reference SQL).
# The streaming source is the last input table.
JOBS = {
    "employee merge": (
        employee_merge.start,
        [EMPLOYEES, EMPLOYEE_CHANGES],
        employee_merge.current_employees,
        sql.EMPLOYEE_CHANGES_MERGE,
    ),
    "order merge": (
        order_merge.start,
        [SALES_ORDERS, ORDER_FEED],
        merged_orders,
        sql.ORDER_FEED_MERGE,
    ),
    "history": (
        history.start,
        [EMPLOYEE_CHANGES],
        history.read_history,
        sql.EMPLOYEE_HISTORY,
    ),
    "monthly totals": (
        monthly_totals.start,
        [SALES_ORDERS, ORDER_FEED],
        stored("totals"),
        sql.SALES_MONTHLY_INCREMENTAL,
    ),
    "top products": (
        top_products.start,
        [ORDER_FEED],
        stored("ranking"),
        sql.STREAM_TOP_PRODUCTS,
    ),
    "dashboard": (
        live_dashboard.start,
        [SALES_ORDERS],
        stored("totals"),
        sql.STREAM_LIVE_DASHBOARD,
    ),
    "hourly revenue": (
        hourly_revenue.start,
        [ORDER_FEED],
        stored("hourly_revenue"),
        sql.STREAM_HOURLY_REVENUE,
    ),
    "quality": (
        feed_quality.start,
        [ORDER_FEED],
        stored("feed_quality"),
        sql.STREAM_FEED_QUALITY,
    ),
    "alerts": (
        alerts.start,
        [ORDER_FEED],
        appended("alerts"),
        sql.STREAM_HIGH_VALUE_ALERTS,
    ),
    "cancellations": (
        cancellations.start,
        [ORDER_FEED],
        appended("quick_cancellations"),
        sql.STREAM_QUICK_CANCELLATIONS,
    ),
    "cleaning": (
        change_cleaning.start,
        [EMPLOYEES, EMPLOYEE_CHANGES],
        appended("employees"),
        sql.STREAM_EMPLOYEE_CLEANING,
    ),
}


def remove_checkpoint_commit(output, batch_id):
    """Simulate a crash after a batch writes its output but before its checkpoint commit."""
    commit_files = list(Path(output).glob(f"_progress/*/commits/*{batch_id}*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.fixture
def never_rewritten(monkeypatch):
    """Prevent compaction from merging upserts into the base files, as for a large table."""
    monkeypatch.setattr(
        Store, "compact", partialmethod(Store.compact, rewrite_share=1e9)
    )
    monkeypatch.setattr(runner, "COMPACT_AFTER", 3)


UPSERT_JOBS = ["employee merge", "order merge", "history", "top products"]


@pytest.mark.parametrize(
    ("job", "rewriting"),
    [*((job, True) for job in JOBS), *((job, False) for job in UPSERT_JOBS)],
)
def test_shuffled_batches_match_sql_after_restart_and_replay(
    spark, request, odd_dir, tmp_path, output, job, rewriting
):
    if not rewriting:
        request.getfixturevalue("never_rewritten")
    start, inputs, read_result, expected_sql = JOBS[job]
    *static_tables, stream_table = inputs
    rows = pq.read_table(stream_table.path(odd_dir)).to_pylist()
    random.Random(1).shuffle(rows)
    source = write_next_file(tmp_path / "source", stream_table, rows[0::3])
    write_next_file(source, stream_table, rows[1::3])
    run = partial(
        start, spark, *(table.path(odd_dir) for table in static_tables), source, output
    )

    await_queries(run(ONE_FILE_PER_BATCH))
    remove_checkpoint_commit(output, 1)
    write_next_file(source, stream_table, rows[2::3])
    await_queries(run(ONE_FILE_PER_BATCH))
    assert_matches_sql(read_result(spark, output), expected_sql, odd_dir)


@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_is_applied_exactly_once_after_crash(
    spark, tmp_path, output, after_commit
):
    source = write_next_file(tmp_path / "orders", SALES_ORDERS, [order()])
    await_queries(live_dashboard.start(spark, source, output))
    write_next_file(source, SALES_ORDERS, [order()])
    with pytest.raises(StreamingQueryException), stop_at_commit(after=after_commit):
        await_queries(live_dashboard.start(spark, source, output))
    write_next_file(source, SALES_ORDERS, [order()])
    await_queries(live_dashboard.start(spark, source, output))
    assert set(values(Store(spark, output).read("totals"), "orders")) == {3}


def test_interval_trigger_processes_new_files(spark, tmp_path, output):
    duplicates = [make_message(1, 0, price=60_000)] * 25_000
    feed = write_next_file(tmp_path / "feed", ORDER_FEED, duplicates)
    staged_file = write(
        tmp_path / "later.parquet",
        ORDER_FEED,
        [*duplicates, make_message(2, 0, price=70_000)],
    )
    (query,) = alerts.start(
        spark, feed, output, TriggerConfig(interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        Path(feed, "later.parquet").hardlink_to(staged_file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(read_appended(spark, output, "alerts"), "message_id") == [1, 2]


def test_missing_checkpoint_raises_error(spark, tmp_path, output):
    source = write_next_file(tmp_path / "orders", SALES_ORDERS, [order()])
    await_queries(live_dashboard.start(spark, source, output))
    output_copy = shutil.copytree(
        output, tmp_path / "copy", ignore=shutil.ignore_patterns("_progress")
    )
    with pytest.raises(RuntimeError, match="progress"):
        await_queries(live_dashboard.start(spark, source, str(output_copy)))


@pytest.mark.parametrize("size", [2, 1000])
def test_late_upsert_does_not_restore_deleted_employee(spark, tmp_path, output, size):
    employees = write_next_file(
        tmp_path / "staff", EMPLOYEES, [employee(n + 1) for n in range(size)]
    )
    changelog = write_next_file(
        tmp_path / "log", EMPLOYEE_CHANGES, [change(1, 10, "delete", emp_id=1)]
    )
    write_next_file(
        changelog, EMPLOYEE_CHANGES, [change(2, 5, emp_id=1), change(3, 5, emp_id=None)]
    )
    await_queries(
        employee_merge.start(spark, employees, changelog, output, ONE_FILE_PER_BATCH)
    )
    assert values(EMPLOYEES.read(spark, f"{output}/employees"), "emp_id") == [
        *range(2, size + 1)
    ]
    assert values(Store(spark, output).read("set_aside"), "change_id") == [3]


def test_amended_order_moves_partition_without_rewriting_others(
    spark, tmp_path, output
):
    rows = [order(1, order_date="2024-01-05"), order(2, order_date="2024-02-05")]
    orders = write_next_file(tmp_path / "orders", SALES_ORDERS, rows)
    feed = write_next_file(
        tmp_path / "feed",
        ORDER_FEED,
        [make_message(1, 0, "amend", order_date="2024-03-05")],
    )
    await_queries(order_merge.start(spark, orders, feed, output))
    store = Store(spark, output)
    assert values(store.read("orders"), "month", "order_id") == [(2, 2), (3, 1)]
    assert not store.folders("orders", [(2024, 1)])
    assert "release=v1-" in store.folders("orders", [(2024, 2)])[0]


def test_dashboard_reads_single_row_upsert_from_running_merge(spark, tmp_path, output):
    january_orders = [
        order(order_id, order_date="2024-01-05") for order_id in range(1000)
    ]
    orders = write_next_file(tmp_path / "orders", SALES_ORDERS, january_orders)
    amendment = make_message(
        1, 0, "amend", order_date="2024-03-05", region="Hills", price=777
    )
    feed = write_next_file(tmp_path / "feed", ORDER_FEED, [amendment])
    (query,) = order_merge.start(
        spark, orders, feed, output, TriggerConfig(interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        dashboard_refresh.run(
            spark, f"{output}/orders", str(tmp_path / "dashboard"), 2024
        )
    finally:
        query.stop()
    regions_df = Store(spark, str(tmp_path / "dashboard")).read("region")
    assert values(regions_df) == [("Coast", 9990), ("Hills", 777)]

    store = Store(spark, output)
    assert store.read("orders", [(2024, 1)]).count() == 999
    assert values(store.read("orders", [(2024, 3)]), "order_id") == [1]
    rows_before_compaction = values(store.read("orders"))
    store.compact(min_folders=2, rewrite_share=0)
    assert values(store.read("orders")) == rows_before_compaction
    assert spark.read.parquet(*store.folders("orders", [(2024, 1)])).count() == 999


@pytest.mark.parametrize("job", [*UPSERT_JOBS, "monthly totals"])
def test_small_batch_does_not_rewrite_existing_files(spark, tmp_path, output, job):
    start, inputs, read_result, expected_sql = JOBS[job]
    row_factories = {
        EMPLOYEES.name: employee,
        SALES_ORDERS.name: order,
        EMPLOYEE_CHANGES.name: lambda n: change(n, n, emp_id=n % 2000, salary=float(n)),
        ORDER_FEED.name: lambda n: make_message(
            n, n, order_id=n % 2000, product=str(n), price=n % 2500
        ),
    }
    paths = [table.path(str(tmp_path)) for table in inputs]
    for table, path in zip(inputs, paths, strict=True):
        write_next_file(path, table, list(map(row_factories[table.name], range(2000))))
    await_queries(start(spark, *paths, output))
    existing_files = set(Path(output).rglob("*.parquet"))

    write_next_file(
        paths[-1], inputs[-1], list(map(row_factories[inputs[-1].name], [2003, 3999]))
    )
    await_queries(start(spark, *paths, output))
    new_files = set(Path(output).rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) < 20
    assert_matches_sql(read_result(spark, output), expected_sql, str(tmp_path))


def test_compaction_between_batches_preserves_orders(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_AFTER", 2)
    for row in (
        make_message(1, 0),
        make_message(2, 0, order_id=2, price=7),
        make_message(3, 5, "cancel"),
    ):
        feed = write_next_file(tmp_path / "feed", ORDER_FEED, [row])
    await_queries(top_products.start(spark, feed, output, ONE_FILE_PER_BATCH))
    store = Store(spark, output)
    assert len(store.folders("ledger")) == 2
    assert values(store.read("ranking"), "orders", "revenue") == [(1, 7)]


def test_late_changes_split_and_merge_validity_periods(spark, tmp_path, output):
    def apply_and_read_periods(*changes):
        await_queries(
            history.start(
                spark,
                write_next_file(tmp_path / "log", EMPLOYEE_CHANGES, changes),
                output,
            )
        )
        rows = (
            history.read_history(spark, output)
            .orderBy("valid_from")
            .toArrow()
            .to_pylist()
        )
        return [(row["valid_from"], row["valid_to"], row["salary"]) for row in rows]

    single_period = [(at(0), None, 1000.0)]
    assert apply_and_read_periods(change(1, 0), change(2, 20)) == single_period
    assert apply_and_read_periods(change(3, 10, salary=5.0)) == [
        (at(0), at(10), 1000.0),
        (at(10), at(20), 5.0),
        (at(20), None, 1000.0),
    ]
    assert (
        apply_and_read_periods(change(4, 10), change(3, 10, salary=5.0))
        == single_period
    )


def test_batch_skips_older_unaffected_history_partitions(spark, tmp_path, output):
    changelog = EMPLOYEE_CHANGES.path(str(tmp_path))
    salary_changes = [
        change(month, month * 31 * MINUTES_PER_DAY, salary=float(month))
        for month in range(5)
    ]
    await_queries(
        history.start(
            spark, write_next_file(changelog, EMPLOYEE_CHANGES, salary_changes), output
        )
    )
    (old_partition_dir,) = Store(spark, output).folders("history", [(202502,)])
    (old_file,) = Path(old_partition_dir).glob("*.parquet")
    original_bytes = old_file.read_bytes()

    # Corrupt the file deliberately so the batch fails if it reads it.
    old_file.write_bytes(bytes(len(original_bytes)))
    write_next_file(
        changelog,
        EMPLOYEE_CHANGES,
        [change(5, 100 * MINUTES_PER_DAY, "delete"), change(6, 110 * MINUTES_PER_DAY)],
    )
    write_next_file(changelog, EMPLOYEE_CHANGES, [change(7, 0, emp_id=None)])
    await_queries(history.start(spark, changelog, output, ONE_FILE_PER_BATCH))
    old_file.write_bytes(original_bytes)
    assert_matches_sql(
        history.read_history(spark, output), sql.EMPLOYEE_HISTORY, str(tmp_path)
    )


def test_history_matches_sql_with_out_of_order_changes(
    spark, as_if_large, configure, odd_dir, tmp_path, output
):
    rng = random.Random(2)
    rows = pq.read_table(EMPLOYEE_CHANGES.path(odd_dir)).to_pylist()
    rows.sort(
        key=lambda row: row["changed_at"] + timedelta(days=rng.choice([0, 0, 0, 9, 30]))
    )
    time_zones = ["UTC", "America/Lima", "Asia/Tokyo", "America/Lima"]
    for offset, time_zone in zip(range(0, len(rows), 100), time_zones, strict=True):
        configure({"spark.sql.session.timeZone": time_zone})
        changelog = write_next_file(
            tmp_path / "log", EMPLOYEE_CHANGES, rows[offset : offset + 100]
        )
        await_queries(history.start(spark, changelog, output))
    assert_matches_sql(
        history.read_history(spark, output), sql.EMPLOYEE_HISTORY, odd_dir
    )


def test_fill_values_are_reused_after_employee_table_changes(spark, tmp_path, output):
    employees = write_next_file(tmp_path / "staff", EMPLOYEES, [employee(salary=10.0)])
    changelog = write_next_file(
        tmp_path / "log", EMPLOYEE_CHANGES, [change(1, 0, salary=None)]
    )
    await_queries(change_cleaning.start(spark, employees, changelog, output))
    write_next_file(employees, EMPLOYEES, [employee(salary=90.0)])
    write_next_file(
        changelog, EMPLOYEE_CHANGES, [change(2, 0, salary=None), change(3, 0, age=7)]
    )
    await_queries(change_cleaning.start(spark, employees, changelog, output))
    assert values(read_appended(spark, output, "employees"), "salary") == [10.0, 10.0]
    assert values(read_appended(spark, output, "quarantine"), "reasons") == ["bad_age"]


def test_hourly_revenue_uses_utc_and_quarantines_invalid_creates(
    spark, configure, tmp_path, output
):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    rows = [
        make_message(1, 45, received_at=at(45 + MINUTES_PER_DAY)),
        make_message(2, 45, received_at=at(46 + MINUTES_PER_DAY)),
        make_message(3, 45, event_time=None),
    ]
    await_queries(
        hourly_revenue.start(
            spark, write_next_file(tmp_path / "feed", ORDER_FEED, rows), output
        )
    )
    assert Store(spark, output).read("hourly_revenue").toArrow().to_pylist() == [
        {"hour_start": at(0), "region": "Coast", "orders": 1, "revenue": 10}
    ]
    quarantined_df = read_appended(spark, output, "set_aside")
    assert values(quarantined_df, "message_id", "reason") == [
        (2, "too_late"),
        (3, "missing_time"),
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_cancellation_join_distributes_skewed_key_across_tasks(spark, tmp_path, output):
    rows = [make_message(n, 1) for n in range(400)] + [
        make_message(-n, 2, "cancel") for n in range(1, 51)
    ]
    await_queries(
        cancellations.start(
            spark, write_next_file(tmp_path / "feed", ORDER_FEED, rows), output
        )
    )
    files = Path(output, "quick_cancellations").glob("*.parquet")
    rows_per_task = [pq.read_metadata(path).num_rows for path in files]
    assert (
        sum(rows_per_task) == 400 * 50 and max(rows_per_task) < sum(rows_per_task) / 2
    )
