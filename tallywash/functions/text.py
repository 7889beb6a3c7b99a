"""Text normalization expressions. A "space" is U+0020 unless a function specifies otherwise."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywash.functions.columns import ColumnOrName

# Characters removed from a lowercased label: everything except ASCII letters and whitespace.
INVALID_LABEL_CHAR_PATTERN = r"[^a-z\s]"
# One or more ASCII whitespace characters or non-breaking spaces.
WHITESPACE_PATTERN = r"[\s\xA0]+"


def fold(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase the text for use as a grouping key, returning null if empty."""
    return F.lower(F.nullif(F.trim(text), F.lit("")))


def fold_spacing(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace or non-breaking spaces to one space, then apply `fold`."""
    return fold(F.regexp_replace(text, WHITESPACE_PATTERN, " "))


def letters_only(text: ColumnOrName) -> Column:
    """Build a lowercase match key that ignores non-letters, returning null if no letters remain."""
    return fold(F.regexp_replace(text, r"\P{L}", ""))


def layout(text: ColumnOrName) -> Column:
    """Build a format mask by replacing every digit with 9: '1/3/24' becomes '9/9/99'."""
    return F.translate(text, string.digits, "9" * len(string.digits))


def normalize_text_columns(*columns: str) -> dict[str, Column]:
    """Return a `DataFrame.withColumns` mapping that applies `fold` to each column."""
    return {name: fold(name) for name in columns}


def tidy_label(text: ColumnOrName) -> Column:
    """Capitalised words of plain letters: ' FIELD service' is 'Field Service', 'R&D' is 'Rd'."""
    return F.initcap(
        F.regexp_replace(F.lower(F.trim(text)), INVALID_LABEL_CHAR_PATTERN, "")
    )
