"""Entity resolution: merge conflicting records per id and link ids of the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.dates import iso_date
from tallywash.functions.text import fold, normalize_text_columns
from tallywash.operators.components import connected_components
from tallywash.operators.joins import join_lookup
from tallywash.operators.similarity import find_pairs_within_one_edit
from tallywash.operators.voting import merge_by_majority_vote
from tallywash.plans.employees.cleaning import (
    DEFAULT_POLICY,
    CleaningPolicy,
    distinct_rows,
)
from tallywash.sources.scratch import checkpoint
from tallywash.sources.tables import EMPLOYEES


def golden_records(
    employees: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build one record per id from each column's most frequent valid value across its versions."""
    cleaned_columns = normalize_text_columns("name", "gender", "department") | {
        "age": F.when(policy.in_range["age"], F.col("age").try_cast("int")),
        "salary": F.when(policy.in_range["salary"], F.col("salary")),
        "join_date": iso_date("join_date"),
    }
    versions = (
        distinct_rows(employees)
        .filter(F.col("emp_id").isNotNull())
        .withColumns(cleaned_columns)
    )
    return merge_by_majority_vote(checkpoint(versions), "emp_id")


def near_duplicates(employees: DataFrame) -> DataFrame:
    """Find pairs of ids with the same join date and names within edit distance 1."""
    return find_pairs_within_one_edit(
        _match_keys(employees), "emp_id", "join_date", "name"
    )


def identity_clusters(employees: DataFrame) -> DataFrame:
    """Cluster ids by person, returning each id with its cluster's lowest id and size.

    Ids that share a name and join date match, and matches are transitive. Linking each id to the
    lowest id with the same match key yields the same connected components as linking all pairs.
    """
    match_keys = _match_keys(employees)
    shared_keys = (
        match_keys.groupBy("name", "join_date")
        .agg(F.min("emp_id").alias("lowest"), F.max("emp_id").alias("highest"))
        .filter(F.col("lowest") < F.col("highest"))
        .drop("highest")
    )
    edges = join_lookup(match_keys, shared_keys, ["name", "join_date"], "inner").select(
        "emp_id", "lowest"
    )
    return cluster_ids(employees, edges)


def cluster_ids(employees: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign `person_id` and `id_count` to each id, given edges between ids of the same person."""
    components = connected_components(edges).withColumnRenamed("node", "emp_id")
    ids = employees.select("emp_id").dropna().distinct()
    return ids.join(components, "emp_id", "left").select(
        "emp_id",
        F.coalesce("component", "emp_id").alias("person_id"),
        F.coalesce("size", F.lit(1)).alias("id_count"),
    )


def _match_keys(employees: DataFrame) -> DataFrame:
    """Select the id, normalized name and parsed join date, dropping rows where any is null."""
    return employees.select(
        "emp_id", fold("name").alias("name"), iso_date("join_date").alias("join_date")
    ).dropna()


def clean_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge conflicting records into one golden record per employee id."""
    return golden_records(EMPLOYEES.load(spark, data_dir))


def employee_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate employees entered under different ids."""
    return near_duplicates(EMPLOYEES.load(spark, data_dir))


def employee_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all employee ids by person."""
    return identity_clusters(EMPLOYEES.load(spark, data_dir))
