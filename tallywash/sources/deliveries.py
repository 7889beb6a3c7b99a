"""List delivered text files and read their lines. `file_name` is always the full path."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywash.operators.joins import join_lookup


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's `file_name`, `length` and `modified` (microseconds) without opening it."""
    listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return listing.select(
        _file_name(), "length", _modification_time().alias("modified")
    )


def read_files(
    spark: SparkSession, folder: str, modified_since: int | None
) -> DataFrame:
    """Read `line_id`, `file_name` and `line_text` from files modified at or after `modified_since`.

    Older files are not opened, and passing None returns no rows. `line_id` is the 1-based line
    number within the file. Large files are split into blocks across tasks, so a first pass counts
    the lines in each block.
    """
    lines = spark.read.text(folder, recursiveFileLookup=True)
    lines = lines.filter(_modification_time() >= F.lit(modified_since)).select(
        F.monotonically_increasing_id().alias("read_as"),
        _file_name(),
        F.col("_metadata.file_block_start").alias("block", metadata={}),
        F.col("value").alias("line_text"),
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offset = (running_count - F.max("read_as")).alias("shift")
    block_keys = ["file_name", "block"]
    with_offsets = join_lookup(lines, lines.groupBy(block_keys).agg(offset), block_keys)
    return with_offsets.selectExpr(
        "read_as + shift AS line_id", "file_name", "line_text"
    )


def _file_name() -> Column:
    return F.col("_metadata.file_path").alias("file_name", metadata={})


def _modification_time() -> Column:
    return F.unix_micros("_metadata.file_modification_time")
