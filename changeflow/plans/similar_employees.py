"""Employees who are probably in the master twice, under different ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.near_text import CROWDED, near_pairs
from changeflow.plans.ingest import job_ingest_all_feeds


def plain(text: Column) -> Column:
    """The text in lower case, without white space around it."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def similar_employees(master: DataFrame, distance: int = 1, crowded: int = CROWDED) -> DataFrame:
    """Pairs of ids whose names and emails are each at most ``distance`` edits apart.

    Columns: id_a (the smaller), id_b, name_distance, email_distance.  A NULL or
    blank name or email pairs with nothing.
    """
    rows = master.where(F.col("id").isNotNull()).select("id", plain(F.col("email")).alias("email"), plain(F.col("name")).alias("name"))
    pairs = near_pairs(rows, "id", "email", "name", distance, crowded)
    return pairs.select(F.col("key_a").alias("id_a"), F.col("key_b").alias("id_b"), F.col("second_distance").alias("name_distance"), F.col("first_distance").alias("email_distance"))


def same_employee_candidates(spark: SparkSession, data_dir: str, distance: int = 1) -> DataFrame:
    """Pairs of similar employees in the master after all loads."""
    return similar_employees(job_ingest_all_feeds(spark, data_dir), distance)
