"""Join master rows that stray blanks or letter case in the key have split.

Keys that are equal without surrounding white space and in upper case belong to one
row.  It gets that clean key, and each feed's columns whole from the last row that
the feed's loads had accepted under any of the keys.  The join is a correction with a
version of its own: a new snapshot of the master, and the clean keys in the key log.
The staging tables keep the keys as delivered, so a later load may split a row again,
and another join after it mends that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.lineage import derived_id
from changeflow.model import COMMIT_VERSION, EVENT_ID, GROUP_ID, LINEAGE_COLUMNS, FeedSpec
from changeflow.operators.sizing import broadcast_side
from changeflow.plans.corrections import all_feeds, refuse_after, withdrawn_loads
from changeflow.plans.ingest import LOAD_NO, IngestRun
from changeflow.sources import feeds, files

CLEAN, N_JOINED = "_clean", "n_joined"


def clean_key(key: str) -> Column:
    """The key without surrounding white space, in upper case."""
    return F.upper(F.regexp_replace(key, r"^\s+|\s+$", ""))


def split_rows(master: DataFrame, key: str = "id") -> DataFrame:
    """The rows of ``master`` that share their clean key with another, with ``_clean`` and ``n_joined``."""
    keyed = master.where(F.col(key).isNotNull()).withColumn(CLEAN, clean_key(key))
    shared = keyed.groupBy(F.col(CLEAN).alias("_shared")).agg(F.count(F.lit(1)).alias(N_JOINED)).where(F.col(N_JOINED) > 1)
    return keyed.join(shared, F.col(CLEAN) == F.col("_shared")).drop("_shared")


def last_accepted(run: IngestRun, feed: FeedSpec, keys: DataFrame) -> DataFrame:
    """Per ``_clean`` of ``keys`` (key, _clean): the values of the last row that the feed's loads had accepted.

    A key that a load lists more than once was not accepted from it.
    """
    loads = run.manifest.where((F.col("feed") == feed.name) & ~F.col(LOAD_NO).isin(withdrawn_loads(run))).select(LOAD_NO)
    rows = run.rows[feed.name].where(F.col(LOAD_NO) <= (run.committed() or 0)).join(F.broadcast(loads), LOAD_NO, "left_semi")
    listed = broadcast_side(keys.select(F.col(run.key).alias("_listed"), CLEAN))
    values = F.struct(*[F.col(c) for c in feed.value_columns])
    per_load = rows.join(listed, F.col(run.key) == F.col("_listed")).groupBy(LOAD_NO, "_listed", CLEAN).agg(
        F.count(F.lit(1)).alias("_n"), F.first(values).alias("_values"), F.first(feeds.LINE_NO).alias("_line"))
    accepted = per_load.where(F.col("_n") == 1)
    return accepted.groupBy(F.col(CLEAN).alias("_of")).agg(F.max_by("_values", F.struct(LOAD_NO, "_line")).alias(f"_last_{feed.name}"))


def joined_rows(run: IngestRun, members: DataFrame) -> DataFrame:
    """One row for each clean key of ``members``: the master's columns and ``n_joined``.

    A feed that never listed any of the keys leaves its columns as the master holds
    them, from the smallest key with a value in one of them.
    """
    held = []
    for feed in run.feeds:
        known = reduce(Column.__or__, [F.col(c).isNotNull() for c in feed.value_columns])
        held.append(F.min_by(F.struct(*feed.value_columns), F.when(known, F.col(run.key))).alias(f"_held_{feed.name}"))
    joined = members.groupBy(CLEAN).agg(F.first(N_JOINED).alias(N_JOINED), *held)
    owner: dict[str, str] = {}
    for feed in run.feeds:
        joined = joined.join(last_accepted(run, feed, members), F.col(CLEAN) == F.col("_of"), "left").drop("_of")
        owner |= {c: feed.name for c in feed.value_columns if c not in owner}

    def value(column: str) -> Column:
        if column == run.key:
            return F.col(CLEAN).alias(column)
        if column == GROUP_ID:
            return derived_id(run.token(), F.lit("joined keys"), F.lit(run.committed())).alias(column)
        if column == EVENT_ID:
            return derived_id(run.token(), F.lit("joined keys"), F.lit(run.committed()), CLEAN).alias(column)
        last, before = F.col(f"_last_{owner[column]}"), F.col(f"_held_{owner[column]}")
        return F.when(last.isNotNull(), last[column]).otherwise(before[column]).alias(column)

    return joined.select(*[value(c) for c in run.master_schema.fieldNames()], N_JOINED)


def join_split_keys(run: IngestRun) -> DataFrame:
    """Join the split rows of the run's master; returns the joined rows with ``n_joined``, the number of rows each replaced.

    A finished join is not repeated before another load was applied.
    """
    refuse_after(run, "release-")
    name = f"joined-keys-{run.applied_loads()}"
    finished = files.read_text(run.spark, run.path("corrections", f"{name}.done"))
    version = int(finished) if finished else run.begin_correction(name)
    folder = run.path("corrections", f"{COMMIT_VERSION}={version}")
    if not finished:
        before = run.master()
        if not run.done(version, "corrections"):
            split_rows(before, run.key).write.mode("overwrite").parquet(f"{folder}/split")
            joined_rows(run, run.spark.read.parquet(f"{folder}/split")).write.mode("overwrite").parquet(f"{folder}/joined")
            run.mark(version, "corrections")
        joined = run.spark.read.parquet(f"{folder}/joined")
        if not run.done(version, "master"):
            replaced = broadcast_side(run.spark.read.parquet(f"{folder}/split").select(F.col(run.key).alias("_replaced")))
            kept = before.join(replaced, F.col(run.key) == F.col("_replaced"), "left_anti")
            kept.unionByName(joined.drop(N_JOINED)).write.mode("overwrite").parquet(run.path("master", "snapshot", f"v={version}"))
            run.mark(version, "master")
        if not run.done(version, "key_log"):
            run.key_log.append(joined.select(run.key, *LINEAGE_COLUMNS), version=version)
            run.mark(version, "key_log")
        files.write_text(run.spark, run.path("corrections", f"{name}.done"), str(version))
        run.commit(version)
    return run.spark.read.parquet(f"{folder}/joined")


def job_merge_split_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all loads, then join the rows of employees whose id was written in several ways; returns the joined rows."""
    run = all_feeds(spark, data_dir)
    joined = join_split_keys(run)
    business = [c for c in run.master_schema.fieldNames() if c not in (run.key, *LINEAGE_COLUMNS)]
    return joined.select(run.key, N_JOINED, *business)
