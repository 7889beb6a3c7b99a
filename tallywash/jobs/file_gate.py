"""File-level quality gate that accepts or rejects each order file before it is published.

A high ratio of invalid lines suggests a broken upstream export, so the valid lines are suspect too.
Each file is validated only once; a corrected file must be delivered under a new name.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.jobs.arrivals import read_new_files, filter_new_lines
from tallywash.jobs.publishing import Report, publish
from tallywash.operators.joins import MeasuredTable, join_lookup, measure
from tallywash.sources.lines import RECORD_COLUMN, extract_json_fields
from tallywash.sources.scratch import checkpoint, new_scratch_path
from tallywash.sources.store import Append, Store
from tallywash.sources.tables import LINE_FIELDS, ORDER_JSON_LINES

MAX_INVALID_RATIO = 0.05
AFTER_VERDICT = "after_verdict"


def run(
    spark: SparkSession,
    source: str,
    output: str,
    max_bad_share: float = MAX_INVALID_RATIO,
    text_files: bool = False,
) -> Report:
    """Validate the files that have no entry in `verdicts` yet.

    For accepted files, valid lines go to `published` and the rest to `quarantine`. All lines of
    rejected files go to `held_back`, as do lines that arrive after their file was validated
    ('after_verdict'). With `text_files`, the source is a directory of text files, whose sizes are
    tracked in `files`.
    """
    store, writes = Store(spark, output), {}
    if text_files:
        new_files, lines = read_new_files(
            spark, source, store.get("files"), _read_processed_lines(store)
        )
        writes["files"] = Append(new_files)
    else:
        lines = filter_new_lines(
            ORDER_JSON_LINES.read(spark, source), _read_processed_lines(store)
        )
    validated, new_verdicts = validate_files(
        lines, store.get("verdicts"), max_bad_share
    )
    is_accepted = F.col("accepted")
    is_valid = F.isnull("fault")
    writes |= {
        "verdicts": Append(new_verdicts.rows),
        "published": Append(
            validated.filter(is_accepted & is_valid).select(*LINE_FIELDS)
        ),
        "quarantine": Append(
            validated.filter(is_accepted & ~is_valid).select(*LINE_FIELDS, "fault")
        ),
        "held_back": Append(
            validated.filter(~is_accepted).select(*LINE_FIELDS, "fault")
        ),
    }
    accepted_count = new_verdicts.rows.filter(is_accepted).count()
    report = {
        "accepted_files": accepted_count,
        "refused_files": new_verdicts.count - accepted_count,
    }
    return publish(store, writes, report)


def validate_files(
    lines: DataFrame, previous_verdicts: DataFrame | None, max_bad_share: float
) -> tuple[DataFrame, MeasuredTable]:
    """Return the lines with `fault` and `accepted` added, and the verdicts for new files."""
    validated = checkpoint(
        _flag_late_lines(with_validation_errors(lines), previous_verdicts)
    )
    on_time_lines = validated.filter(~F.col("fault").eqNullSafe(AFTER_VERDICT))
    new_verdicts = measure(verdicts(on_time_lines, max_bad_share))
    joined = validated.join(
        new_verdicts.select("file_name", "accepted").lookup, "file_name", "left"
    )
    return joined.fillna(False, ["accepted"]), new_verdicts


def with_validation_errors(lines: DataFrame) -> DataFrame:
    """Add a `fault` column: 'empty', 'malformed', 'missing_id', or null for a valid line."""
    error = (
        F.when(F.col("line_text") == "", "empty")
        .when(F.isnull(RECORD_COLUMN), "malformed")
        .when(F.col(RECORD_COLUMN)["order_id"].isNull(), "missing_id")
    )
    return extract_json_fields(lines, ["order_id"]).select(
        *lines.columns, error.alias("fault")
    )


def verdicts(
    validated: DataFrame, max_bad_share: float = MAX_INVALID_RATIO
) -> DataFrame:
    """Count non-empty and invalid lines per file, accepting files within `max_bad_share`."""
    error = F.col("fault")
    return (
        validated.groupBy("file_name")
        .agg(
            F.count_if(~error.eqNullSafe("empty")).alias("lines"),
            F.count_if(error == "malformed").alias("malformed"),
            F.count_if(error == "missing_id").alias("missing_id"),
        )
        .withColumn(
            "bad_share", F.try_divide(F.col("malformed") + F.col("missing_id"), "lines")
        )
        .withColumn(
            "accepted", F.coalesce(F.col("bad_share") <= max_bad_share, F.lit(False))
        )
    )


def _read_processed_lines(store: Store) -> DataFrame | None:
    """Return all lines written by previous runs, or None on the first run."""
    if "verdicts" not in store:
        return None
    tables = (store.read(name) for name in ("published", "quarantine", "held_back"))
    return reduce(DataFrame.union, (table.select(*LINE_FIELDS) for table in tables))


def _flag_late_lines(
    validated: DataFrame, previous_verdicts: DataFrame | None
) -> DataFrame:
    """Set `fault` to 'after_verdict' for lines whose file already has a verdict."""
    if previous_verdicts is None:
        return validated
    processed_files = previous_verdicts.select(
        "file_name", F.lit(AFTER_VERDICT).alias("late")
    )
    flagged = join_lookup(validated, processed_files, ["file_name"])
    return flagged.withColumn("fault", F.coalesce("late", "fault")).drop("late")


def order_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on the delivered order files and return each file's verdict."""
    output = new_scratch_path(spark, "gate-orders")
    run(spark, ORDER_JSON_LINES.path(data_dir), output)
    return Store(spark, output).read("verdicts")
