"""Test data factories: build rows with default values, as DataFrames or Parquet files."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def employee(emp_id=1, **values):
    """Return a valid synthetic employee record, with `values` overriding the defaults."""
    return {
        "emp_id": emp_id,
        "name": "Orla Venn",
        "age": 30,
        "gender": "female",
        "salary": 1000.0,
        "department": "Fleet",
        "join_date": "2020-05-04",
    } | values


def order(order_id=1, **values):
    """Return a valid order record, with `values` overriding the defaults."""
    return {
        "order_id": order_id,
        "category": "Toys",
        "product": "Kite",
        "price": 10,
        "quantity": 1,
        "region": "Coast",
        "order_date": "2024-03-05",
        "channel": "Web",
    } | values


def at(minutes):
    return START_TIME + timedelta(minutes=minutes)


def change(change_id, minute, kind="upsert", **values):
    return {"change_id": change_id, "changed_at": at(minute), "kind": kind} | employee(
        **values
    )


def make_message(message_id, minute, kind="create", **values):
    timestamps = {"event_time": at(minute), "received_at": at(minute)}
    return {"message_id": message_id, "kind": kind} | timestamps | order() | values


def make_line_rows(texts, file_name="a", first_id=0):
    return [
        {"line_id": line_id, "file_name": file_name, "line_text": text}
        for line_id, text in enumerate(texts, first_id)
    ]


def make_df(spark, table, rows):
    """Create a DataFrame with the table's schema; missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def write(path, table, rows):
    """Write the rows as one Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)
    return str(path)


def write_next_file(directory, table, rows):
    """Write the rows to the next numbered Parquet file in a directory and return the directory."""
    file_index = len(list(Path(directory).glob("*.parquet")))
    write(Path(directory) / f"{file_index:03d}.parquet", table, rows)
    return str(directory)


def values(df, *columns):
    """Collect rows as tuples, or as scalars if one column is named, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _to_arrow_table(table, rows):
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in table.fields.items()
    )
    return pa.Table.from_pylist(rows, schema)
