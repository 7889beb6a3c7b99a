"""Command-line interface for the jobs: `python -m tallywash <command> --help`.

Each command's arguments are derived from its function signature to keep the two in sync. Required
parameters are positional; optional parameters and config dataclass fields become options.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallywash.jobs import (
    dashboard_refresh,
    distinct_counts,
    employee_cleaning,
    employee_export,
    employee_reports,
    file_gate,
    ingest,
    learned_fills,
    order_cleaning,
    order_delivery,
    order_reports,
    order_table,
    sales_analysis,
)
from tallywash.plans.sales.analyses import register_sales_view
from tallywash.plans.sales.orders import read_orders
from tallywash.session import build_session
from tallywash.sources.store import Store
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
    top_products,
)
from tallywash.streaming.progress import logged_progress
from tallywash.streaming.runner import read_appended, await_queries


def show(
    spark: SparkSession,
    output: str,
    table: str,
    rows: int = 20,
    order_by: str | None = None,
) -> None:
    """Print a published table's schema and first rows, optionally sorted, e.g. 'revenue DESC'."""
    store = Store(spark, output)
    df = store.read(table) if table in store else read_appended(spark, output, table)
    if order_by:
        df = spark.sql(f"FROM {{published}} ORDER BY {order_by}", published=df)
    df.printSchema()
    df.show(rows, truncate=False)


def ask(spark: SparkSession, source: str, statement: str, rows: int = 20) -> None:
    """Register the orders as the `sales` view, run a SQL query and print the first rows."""
    register_sales_view(read_orders(spark, source))
    spark.sql(statement).show(rows, truncate=False)


def describe(spark: SparkSession, output: str) -> dict:
    """List an output's current directories per table, its notes and its superseded directories."""
    store = Store(spark, output)
    tables = {table: store.folders(table) for table in store.tables}
    return {"tables": tables, "notes": store.notes, "superseded": store.superseded()}


def compact(spark: SparkSession, output: str) -> None:
    """Compact all upserts into an output's data directories, for tools that read them directly.

    The library itself never needs this. Do not run it while a job is writing to the output.
    """
    Store(spark, output).compact(min_folders=2, rewrite_share=0)


COMMANDS: dict[str, Callable] = {
    "ingest-employees": ingest.run_employees,
    "audit-employees": employee_reports.audit,
    "clean-employees": employee_cleaning.run,
    "resolve-identities": employee_reports.resolve_identities,
    "predict-salaries": learned_fills.run_salaries,
    "report-workforce": employee_reports.report_workforce,
    "report-turnover": employee_reports.report_turnover,
    "export-employees": employee_export.run,
    "gate-orders": file_gate.run,
    "ingest-orders": ingest.run_orders,
    "deliver-orders": order_delivery.run,
    "audit-deliveries": order_reports.audit_deliveries,
    "audit-orders": order_reports.audit,
    "audit-feed": order_reports.audit_feed,
    "clean-orders": order_cleaning.run,
    "store-orders": order_table.run,
    "reload-month": order_table.reload_month,
    "suggest-categories": learned_fills.run_categories,
    "sample-orders": order_reports.sample,
    "sketch-orders": distinct_counts.run,
    "sketch-month": distinct_counts.refresh_month,
    "count-distinct": distinct_counts.count_span,
    "estimate-orders": order_reports.estimate,
    "analyse-sales": sales_analysis.run,
    "analyse-products": order_reports.analyse_products,
    "analyse-trends": order_reports.analyse_trends,
    "forecast-orders": order_reports.forecast,
    "refresh-dashboard": dashboard_refresh.run,
    "build-cube": order_reports.build_cube,
    "sql": ask,
    "show": show,
    "describe": describe,
    "compact": compact,
}
STREAMING_COMMANDS: dict[str, Callable] = {
    "merge-employees": employee_merge.start,
    "clean-changes": change_cleaning.start,
    "employee-history": history.start,
    "merge-orders": order_merge.start,
    "monthly-totals": monthly_totals.start,
    "live-dashboard": live_dashboard.start,
    "hourly-revenue": hourly_revenue.start,
    "top-products": top_products.start,
    "alerts": alerts.start,
    "quick-cancellations": cancellations.start,
    "feed-quality": feed_quality.start,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Batch jobs print a JSON report; streaming jobs block until termination."""
    parsed_args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallywash").setLevel(logging.INFO)
    command = parsed_args["command"]
    job = (COMMANDS | STREAMING_COMMANDS)[command]
    spark = build_session(f"tallywash {command}")
    kwargs = _build_kwargs(job, parsed_args)
    if command in STREAMING_COMMANDS:
        with logged_progress(spark):
            await_queries(job(spark, **kwargs))
    elif (result := job(spark, **kwargs)) is not None:
        print(json.dumps(result, indent=2))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallywash")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in (COMMANDS | STREAMING_COMMANDS).items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=parameter.annotation)
            elif dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        converter = arg_type if arg_type in (int, float) else str
        parser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )


def _build_kwargs(job: Callable, parsed_args: dict) -> dict:
    def resolve_value(parameter: inspect.Parameter) -> object:
        if not dataclasses.is_dataclass(parameter.default):
            return parsed_args[parameter.name]
        fields = {
            field.name: parsed_args[field.name]
            for field in dataclasses.fields(parameter.default)
        }
        return dataclasses.replace(parameter.default, **fields)

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_job_parameters(job)
    }


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]
