"""Discover the paths and types in delivered JSON lines and compare them to the declared schema.

Spark's schema inference widens each field to a single type and treats very large integers as
fractional, which hides the rare values that would be lost on load. Instead, tasks traverse each
line and Spark aggregates the results.
"""

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallywash.operators.partitions import spread
from tallywash.sources.tables import ORDER_FIELDS, ORDER_JSON_LINES, Fields

# The non-null JSON types that load losslessly into each declared type.
_COMPATIBLE_JSON_TYPES = {
    "int": ["integer"],
    "bigint": ["integer"],
    "double": ["integer", "number"],
    "string": ["string"],
}
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
    float: "number",
}
_SHAPES_SCHEMA = pa.schema(
    {
        "paths": pa.list_(pa.struct({"path": pa.binary(), "json_type": pa.string()})),
        "file_name": pa.string(),
        "lines": pa.int64(),
        "first_line_id": pa.int64(),
    }
)


def discover_schema(lines: DataFrame, fields: Fields) -> DataFrame:
    """Return `lines`, `files`, `first_line_id` and a `declared` flag per `path` and `json_type`.

    Paths look like `$.gift.note` and `$.price[]`. Only lines containing exactly one JSON object are
    counted. For duplicate keys, the last value is used.
    """

    def infer_shape(text: str | None) -> frozenset[tuple[bytes, str]]:
        try:
            # Only a number's type matters. `int` rejects NaN and Infinity, which are invalid JSON.
            root = json.loads(text or "", parse_int=len, parse_constant=int)
        except (ValueError, RecursionError):
            return frozenset()
        path_types = set()
        stack = [("$", root)] if isinstance(root, dict) else []
        while stack:
            path, value = stack.pop()
            if path != "$":
                path_types.add(
                    (path.encode(errors="replace"), _JSON_TYPES[type(value)])
                )
            if isinstance(value, dict):
                stack += ((f"{path}.{key}", member) for key, member in value.items())
            elif isinstance(value, list):
                stack += ((f"{path}[]", element) for element in value)
        return frozenset(path_types)

    def count_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = defaultdict(list)
            for line_id, file_name, text in zip(
                *batch.to_pydict().values(), strict=True
            ):
                groups[infer_shape(text), file_name].append(line_id)
            rows = [
                ([*shape], file, len(ids), min(ids))
                for (shape, file), ids in groups.items()
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_SHAPES_SCHEMA))
            )

    declared = [
        f"$.{name} {json_type}"
        for name, data_type in fields.items()
        for json_type in [*_COMPATIBLE_JSON_TYPES[data_type], "null"]
    ]
    return (
        spread(lines.select("line_id", "file_name", "line_text"))
        .mapInArrow(count_shapes, from_arrow_schema(_SHAPES_SCHEMA))
        .select("*", F.inline("paths"))
        .groupBy(F.col("path").cast("string").alias("path"), "json_type")
        .agg(
            F.sum("lines").alias("lines"),
            F.count_distinct("file_name").alias("files"),
            F.min("first_line_id").alias("first_line_id"),
        )
        .withColumn("declared", F.concat_ws(" ", "path", "json_type").isin(declared))
    )


def order_json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed schema of the delivered order files."""
    return discover_schema(ORDER_JSON_LINES.load(spark, data_dir), ORDER_FIELDS)
