"""Date parsing that returns null for invalid input instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywash.functions.columns import ColumnOrName, as_column

# Patterns accepted by `lenient_date`, each mapped to its year-month-day replacement.
KNOWN_DATE_FORMATS = {
    r"\A(\d{4})-(\d\d?)-(\d\d?)\z": "$1-$2-$3",
    r"\A(\d{4})/(\d\d)/(\d\d)\z": "$1-$2-$3",
    r"\A(\d{4})(\d\d)(\d\d)\z": "$1-$2-$3",
    r"\A(\d\d)/(\d\d)/(\d{4})\z": "$3-$2-$1",
    r"\A(\d{4})-(\d\d)-(\d\d) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z": "$1-$2-$3",
}


def iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if invalid.

    A cast validates the digits and calendar date, but also accepts padding, short fields, a time
    and year 0. Checking a few bytes rejects those far more cheaply than a regex or a formatter.
    """
    text = as_column(text)
    year_sep, month_sep, last_byte = (
        F.substring(text.cast("binary"), pos, 1) for pos in (5, 8, 10)
    )
    is_iso_format = (
        (F.octet_length(text) == len("yyyy-MM-dd"))
        & (text >= "0001")
        & (year_sep == b"-")
        & (month_sep == b"-")
        & last_byte.between(b"0", b"9")
    )
    return F.when(is_iso_format, text.try_cast("date"))


def lenient_date(text: ColumnOrName) -> Column:
    """Parse trimmed text as a date in any of `KNOWN_DATE_FORMATS`, returning null if invalid."""
    trimmed = F.trim(text)
    candidates = (
        F.when(trimmed.rlike(pattern), F.regexp_replace(trimmed, pattern, replacement))
        for pattern, replacement in KNOWN_DATE_FORMATS.items()
    )
    date = F.coalesce(*candidates).try_cast("date")
    return F.coalesce(iso_date(text), F.when(F.year(date) >= 1, date))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (24 * 60 * 60)).cast("int")
    )


def month_index(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return months since January of year 0, so consecutive months differ by one across years."""
    return as_column(year) * 12 + as_column(month) - 1


def quarter_index(year: ColumnOrName, quarter: ColumnOrName) -> Column:
    """Return the number of quarters since the start of year 0."""
    return as_column(year) * 4 + as_column(quarter) - 1


def quarter_of_month(month: ColumnOrName) -> Column:
    """Return the quarter (1-4) for a month number (1-12)."""
    return F.ceil(as_column(month) / 3).cast("int")
