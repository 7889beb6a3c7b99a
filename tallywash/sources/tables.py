"""Input tables and their declared schemas. Schemas are never inferred from the data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.sources import csv_files, files
from tallywash.sources.store import Store

# Maps field names to Spark SQL types, in column order.
Fields = dict[str, str]

EMPLOYEE_FIELDS: Fields = {
    "emp_id": "bigint",
    "name": "string",
    "age": "bigint",
    "gender": "string",
    "salary": "double",
    "department": "string",
    "join_date": "string",
}
ORDER_FIELDS: Fields = {
    "order_id": "bigint",
    "category": "string",
    "product": "string",
    "price": "int",
    "quantity": "int",
    "region": "string",
    "order_date": "string",
    "channel": "string",
}
LINE_FIELDS: Fields = {
    "line_id": "bigint",
    "file_name": "string",
    "line_text": "string",
}

# Schemas after cleaning or ingestion.
TYPED_EMPLOYEE_FIELDS = EMPLOYEE_FIELDS | {
    "age": "int",
    "salary": "float",
    "join_date": "date",
}
TYPED_ORDER_FIELDS = ORDER_FIELDS | {"order_date": "date"}


def read_published_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the table a job published at `<output>/<table>`, or return None for any other path."""
    folder, _, name = path.rstrip("/").rpartition("/")
    if "." in name or name not in (store := Store(spark, folder or ".")):
        return None
    return store.read(name)


def to_ddl(fields: Fields) -> str:
    """Format the fields as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


@dataclass(frozen=True)
class Table:
    """An input table, stored as a single file or a folder of files."""

    name: str
    fields: Fields

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return to_ddl(self.fields)

    def path(self, data_dir: str) -> str:
        """Return the table's Parquet path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read `path` with the declared schema.

        The format is inferred from the extension, such as `.csv`, and defaults to Parquet. The path
        may also be a published table at `<output>/<table>`, so jobs can be chained. Columns missing
        from Parquet or ORC files raise an error, since Spark would silently read them as nulls.
        """
        if (published := read_published_table(spark, path)) is not None:
            return published.select(
                *(
                    F.col(name).cast(data_type)
                    for name, data_type in self.fields.items()
                )
            )
        file_format, options = _infer_format(path.rstrip("/").rpartition("/")[2])
        if file_format in ("parquet", "orc"):
            file_cols = {
                column.lower() for column in spark.read.load(path, file_format).columns
            }
            if missing := [column for column in self.fields if column not in file_cols]:
                raise ValueError(
                    f"{path} lacks columns of {self.name}: {', '.join(missing)}"
                )
        return spark.read.load(path, file_format, self.schema, **options).select(
            *self.fields
        )

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from its Parquet path under `data_dir`."""
        return (
            spark.read.schema(self.schema)
            .parquet(self.path(data_dir))
            .select(*self.fields)
        )

    def stream(self, spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
        """Read `path` as a stream that processes files as they arrive, oldest first."""
        folder, separator, name = path.rstrip("/").rpartition("/")
        if files.is_file(spark, path):
            # The file source accepts only folders and globs, so match a single file with a glob.
            path = f"{folder}{separator}{{{name}}}"
        file_format, options = _infer_format(name)
        reader = spark.readStream.options(maxFilesPerTrigger=files_per_batch, **options)
        return reader.load(path, file_format, self.schema).select(*self.fields)


def _infer_format(name: str) -> tuple[str, dict[str, str]]:
    """Infer the format and reader options from the extension. Malformed records fail the read."""
    match name.removesuffix(".gz").rpartition(".")[2]:
        case "csv":
            return "csv", csv_files.read_options()
        case "json" | "jsonl":
            return "json", {"mode": "FAILFAST"}
        case "orc":
            return "orc", {}
    return "parquet", {}


EMPLOYEES = Table("employees", EMPLOYEE_FIELDS)
EMPLOYEE_CHANGES = Table(
    "employee_changes",
    {"change_id": "bigint", "changed_at": "timestamp", "kind": "string"}
    | EMPLOYEE_FIELDS,
)
EMPLOYEE_CSV_LINES = Table("employee_csv_lines", LINE_FIELDS)
SALES_ORDERS = Table("sales_orders", ORDER_FIELDS)
ORDER_FEED = Table(
    "order_feed",
    {
        "message_id": "bigint",
        "event_time": "timestamp",
        "received_at": "timestamp",
        "kind": "string",
    }
    | ORDER_FIELDS,
)
ORDER_JSON_LINES = Table("order_json_lines", LINE_FIELDS)
