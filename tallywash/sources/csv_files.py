"""Options for lossless reads and writes of CSV files with a header.

Quoting follows RFC 4180. Nulls are written as empty fields and empty strings as `""`.
"""

from uuid import uuid4

# Multiline CSV files are not splittable in Spark, so limit the size of each file.
ROWS_PER_FILE = 2_000_000

_DIALECT = {"header": "true", "escape": '"'}


def write_options() -> dict[str, str]:
    """Return CSV writer options, with Spark's default whitespace trimming disabled."""
    return _DIALECT | {
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": str(ROWS_PER_FILE),
    }


def read_options() -> dict[str, str]:
    """Return CSV reader options.

    Spark reads any field equal to `nullValue` as null, which by default includes `""`. Using a
    random sentinel ensures that only unquoted empty fields become null.
    """
    return _DIALECT | {
        "multiLine": "true",
        "mode": "FAILFAST",
        # Validate the header against the schema instead of relying on column position.
        "enforceSchema": "false",
        "nullValue": uuid4().hex,
    }
