"""Strict parsing of delivered CSV and JSON lines against a declared schema.

Spark's parsers are permissive: they pad short records, ignore content after a JSON object and read
numbers as strings. Here they only split lines into fields, and extra validation assigns a status:

- 'ok': every value matches its declared type.
- 'bad_value': at least one value does not; it is set to null and the others are kept.
- 'malformed': the line cannot be parsed as a record; every field is null.

Both parsers take rows with a `line_text` column and add `status` and the declared fields.
"""

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.functions.columns import ColumnOrName, all_of
from tallywash.functions.dates import iso_date
from tallywash.functions.numbers import finite
from tallywash.sources.tables import Fields, to_ddl

OK = "ok"
BAD_VALUE = "bad_value"
MALFORMED = "malformed"
# Struct column holding a line's raw fields before casting.
RECORD_COLUMN = "_record"

# Possessive quantifiers prevent backtracking on long lines.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_INTEGER_PATTERN = r"\A-?\d++\z"
_DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?\z"

_STRING_MARKER = "~"
_CORRUPT_COLUMN = "_corrupt"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_COLUMN,
}


def parse_csv(lines: DataFrame, fields: Fields) -> DataFrame:
    """Parse one RFC 4180 record per line. Skips empty lines and headers; empty fields are null."""
    text = F.col("line_text")
    is_well_formed = text.rlike(
        rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{len(fields) - 1}}}\z"
    )
    # Prepend a dummy field so the parser does not strip a byte order mark from the first real one.
    record = F.from_csv(
        F.concat(F.lit(","), text), _string_schema(["_lead", *fields]), {"escape": '"'}
    )
    data_lines = lines.filter(~text.isin("", ",".join(fields)))
    return _to_typed_records(
        data_lines.withColumn(RECORD_COLUMN, F.when(is_well_formed, record)),
        fields,
        _parse_text_value,
    )


def parse_json(lines: DataFrame, fields: Fields) -> DataFrame:
    """Parse one JSON object per line. Empty lines are skipped and unknown keys are ignored.

    "5" and 5 are indistinguishable when read as strings, so a marker is inserted after the opening
    quote of every JSON string, including keys, before parsing.
    """
    marked_text = F.regexp_replace("line_text", _JSON_STRING, f'"{_STRING_MARKER}$1')
    keys = [_STRING_MARKER + name for name in fields]
    records = extract_json_fields(
        lines.filter(F.col("line_text") != ""), keys, marked_text
    )
    return _to_typed_records(
        records, fields, _parse_json_value, key_prefix=_STRING_MARKER
    )


def extract_json_fields(
    lines: DataFrame, keys: Iterable[str], text: ColumnOrName = "line_text"
) -> DataFrame:
    """Extract `keys` as strings into `RECORD_COLUMN`, null unless the line is exactly one object.

    Spark ignores trailing content after an object. To detect it, the line is parsed as the first
    element of an array, followed by a sentinel object with a random key. The sentinel is the second
    element only if the line has no trailing content.
    """
    sentinel = uuid4().hex
    wrapped = F.concat(
        F.lit(f'{{"{sentinel}":['), text, F.lit(f',{{"{sentinel}":""}}]}}')
    )
    schema = to_ddl(
        {
            sentinel: f"array<struct<{_string_schema([*keys, sentinel])}>>",
            _CORRUPT_COLUMN: "string",
        }
    )
    elements = F.col(RECORD_COLUMN)[sentinel]
    is_well_formed = (
        F.col(RECORD_COLUMN)[_CORRUPT_COLUMN].isNull()
        & F.get(elements, 1)[sentinel].isNotNull()
    )
    parsed = lines.withColumn(RECORD_COLUMN, F.from_json(wrapped, schema, _STRICT_JSON))
    return parsed.withColumn(RECORD_COLUMN, F.when(is_well_formed, F.get(elements, 0)))


def _string_schema(names: Iterable[str]) -> str:
    return to_ddl(dict.fromkeys(names, "string"))


def _parse_text_value(text: Column, kind: str) -> Column:
    """Parse `text` as the data type `kind`, returning null for invalid values."""
    match kind:
        case "string":
            return text
        case "date":
            return iso_date(text)
        case "int" | "bigint":
            return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind))
        case "float" | "double":
            return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast(kind)))
    raise ValueError(f"cannot read {kind} from CSV lines")


def _parse_json_value(value: Column, kind: str) -> Column:
    """Parse a marked JSON value as `kind`. Strings and dates must be quoted, numbers unquoted."""
    if kind in ("string", "date"):
        unmarked = F.substr(value, F.lit(len(_STRING_MARKER) + 1))
        return F.when(
            value.startswith(_STRING_MARKER), _parse_text_value(unmarked, kind)
        )
    return _parse_text_value(value, kind)


def _to_typed_records(
    records: DataFrame,
    fields: Fields,
    parse: Callable[[Column, str], Column],
    key_prefix: str = "",
) -> DataFrame:
    """Replace `RECORD_COLUMN` with `status` and the typed fields.

    A non-null raw value that parses to null counts as a bad value.
    """
    raw_values = {name: F.col(RECORD_COLUMN)[key_prefix + name] for name in fields}
    typed_values = {
        name: parse(raw_values[name], data_type) for name, data_type in fields.items()
    }
    is_valid = all_of(
        F.col(name).isNotNull() | raw_values[name].isNull() for name in fields
    )
    status = (
        F.when(F.isnull(RECORD_COLUMN), MALFORMED)
        .when(is_valid, OK)
        .otherwise(BAD_VALUE)
    )
    passthrough_cols = [name for name in records.columns if name != RECORD_COLUMN]
    return records.withColumns(typed_values).select(
        *passthrough_cols, status.alias("status"), *fields
    )
