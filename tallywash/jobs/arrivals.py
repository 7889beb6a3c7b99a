"""Detect new data in deliveries incrementally, without rereading earlier deliveries.

Detection uses only file names, file sizes and line ids. The new data's modification time or line id
range is then used to prune the scan, so late-arriving data widens the scan but is never missed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.operators.joins import join_lookup, key_bounds, filter_by_keys, measure
from tallywash.operators.partitions import spread
from tallywash.sources.deliveries import list_files, read_files


def read_new_files(
    spark: SparkSession,
    source_dir: str,
    ingested_files: DataFrame | None,
    ingested_lines: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the `file_name` and `length` of new or resized plain files, and their new lines.

    Files are matched to `ingested_files` on both columns. A file that has grown is reread, and only
    the lines after its last entry in `ingested_lines` are returned.
    """
    files = list_files(spark, source_dir)
    if ingested_files is not None:
        files = files.join(ingested_files, ["file_name", "length"], "left_anti")
    new_files = measure(files, oldest=F.min("modified")).select("file_name", "length")
    lines = spread(read_files(spark, source_dir, new_files.facts["oldest"]))
    lines = filter_by_keys(lines, new_files, ["file_name"])
    if (
        ingested_files is not None
        and not filter_by_keys(ingested_files, new_files, ["file_name"]).isEmpty()
    ):
        existing_lines = filter_by_keys(ingested_lines, new_files, ["file_name"])
        last_line_ids = existing_lines.groupBy("file_name").agg(
            F.max("line_id").alias("last")
        )
        joined_df = join_lookup(lines, last_line_ids, ["file_name"])
        lines = joined_df.filter("last IS NULL OR line_id > last").drop("last")
    return new_files.rows, lines


def filter_new_lines(lines: DataFrame, ingested_lines: DataFrame | None) -> DataFrame:
    """Return the lines whose (`line_id`, `file_name`) key is not in `ingested_lines`."""
    if ingested_lines is None:
        return spread(lines)
    keys = ["line_id", "file_name"]
    new_keys = measure(
        lines.select(*keys).join(ingested_lines, keys, "left_anti"),
        **key_bounds("line_id")
    )
    return filter_by_keys(spread(lines), new_keys, keys)
