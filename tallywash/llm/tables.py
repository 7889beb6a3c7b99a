"""Load the corpus tables from a directory that stores each as `<table>.parquet`.

- `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
- `labels`: `doc_id`, `quality` (0 or 1), `toxic` (0 or 1), for a subset of the documents
- `pages`: `page_id`, `url`, `html`
- `embeddings`: `vec_id`, `embedding` (array of floats or doubles)
"""

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with all its columns, since curation passes unused columns through."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
