"""The column expressions of this package in DuckDB's SQL.

Every package with queries has a `duckdb_sql` module that states their results a second time, as
plainly as possible and for another engine. The tests compare the two.
"""


def normalize_text(text: str) -> str:
    """Lower case without outer spaces, null if empty."""
    return f"nullif(lower(trim({text}, ' ')), '')"


def layout(text: str) -> str:
    """The text with every digit as 9."""
    return f"regexp_replace({text}, '[0-9]', '9', 'g')"


def clean_label(text: str) -> str:
    """Capitalised words of plain letters."""
    letters = rf"regexp_replace(lower(trim({text}, ' ')), '[^a-z\s\v]', '', 'g')"
    return f"array_to_string([upper(w[1]) || w[2:] FOR w IN string_split({letters}, ' ')], ' ')"


def iso_date(text: str) -> str:
    """The date, if written exactly yyyy-MM-dd."""
    shape = rf"regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') AND {text} >= '0001'"
    return f"(CASE WHEN {shape} THEN try_cast({text} AS DATE) END)"


def lenient_date(text: str) -> str:
    """The date, if written in any of the known layouts."""
    bare = f"trim({text}, ' ')"
    found = rf"""(CASE
        WHEN {bare} SIMILAR TO '\d{{4}}-\d\d?-\d\d?' THEN try_strptime({bare}, '%Y-%m-%d')
        WHEN {bare} SIMILAR TO '\d{{4}}/\d\d/\d\d' THEN try_strptime({bare}, '%Y/%m/%d')
        WHEN {bare} SIMILAR TO '\d{{8}}' THEN try_strptime({bare}, '%Y%m%d')
        WHEN {bare} SIMILAR TO '\d\d/\d\d/\d{{4}}' THEN try_strptime({bare}, '%d/%m/%Y')
        WHEN {bare} SIMILAR TO '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
            THEN try_strptime({bare}[:10], '%Y-%m-%d')
        END)::DATE"""
    return f"(CASE WHEN year({found}) >= 1 THEN {found} END)"


def finite(number: str) -> str:
    """The number, or null for NaN and the infinities."""
    return f"(CASE WHEN isfinite({number}) THEN {number} END)"


def total(number: str) -> str:
    """The sum as a 64-bit integer, 0 without values."""
    return f"coalesce(sum({number}), 0)::BIGINT"


def rounded_ratio(part: str, whole: str, places: int) -> str:
    """The ratio of whole numbers, rounded half away from zero by integer arithmetic."""
    top = f"({part})::HUGEINT"
    bottom = f"nullif({whole}, 0)::HUGEINT"
    steps = f"(2 * {10**places} * abs({top}) + abs({bottom})) // (2 * abs({bottom}))"
    return f"((sign({top}) * sign({bottom}) * ({steps}))::DOUBLE / {10**places})"


def percent(part: str, whole: str) -> str:
    """A percentage to one place."""
    return rounded_ratio(f"100 * ({part})::HUGEINT", whole, 1)


def magnitude_bucket(whole: str) -> str:
    """The sign and number of digits of a whole number, as text."""
    return f"(sign({whole}) * length(abs(({whole})::HUGEINT)::VARCHAR))::VARCHAR"
