"""Erase all stored data of some keys from an ingest run, older versions included.

The keys go from the staging tables, the master and the key log, and from everything
else that the run keeps: change feeds, rows set aside, earlier snapshots, and
corrections.  One message of type ``delete`` for each key of the master tells the
topic's consumers.  It is sent before anything is erased, so an erasure that was
interrupted is finished by calling it again.  No load may be applied meanwhile.

The landed feed tables are not changed.  A correction that replays their loads would
bring erased keys back.

A stored table is rewritten only if it holds one of the keys.  What stays is first
copied to ``<root>/erasing``.  Then the table is emptied and the copy's files move into
it, so no row is written twice; only the key log, one folder for each load, is written
from its copy.  The file ``<root>/_erasing.json`` names the tables whose copies are
complete, and a copy's marker ``_emptied`` says that its table was emptied, so that an
interrupted replacement goes on from the copy.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import messages as msg
from changeflow.model import CHANGE_TYPE, COMMIT_VERSION, DELETE, KEY_LOG_TABLE, MASTER_TABLE, schema_of
from changeflow.operators.quarantine import repeated_keys
from changeflow.operators.sizing import broadcast_side
from changeflow.plans.corrections import all_feeds
from changeflow.plans.ingest import IngestRun
from changeflow.plans.resync import publish_changes
from changeflow.session import new_run_dir
from changeflow.sources import files
from changeflow.sources.topics import TopicSink

REPORT_SCHEMA = schema_of("table_name string, id string, n_rows bigint")


@dataclass(frozen=True)
class Stored:
    """A folder of the run that holds keyed rows."""

    path: str
    schema: T.StructType
    key: str
    partition: str | None = None


def stored_tables(run: IngestRun) -> list[Stored]:
    """Every folder in which the run keeps keyed rows."""

    def versions(*parts: str) -> list[str]:
        return ["/".join([*parts, name]) for name in files.list_dirs(run.spark, run.path(*parts)) if "=" in name]

    found = [Stored("key_log", run.key_log.read().schema, run.key, COMMIT_VERSION)]
    found += [Stored(path, run.master_changes().schema, run.key) for path in versions("master", "changes")]
    found += [Stored(path, run.master_schema, run.key) for path in versions("master", "snapshot")]
    found += [Stored(path, run.master_flags().schema, "_k") for path in versions("master", "flags")]
    for feed in run.feeds:
        repeated = repeated_keys(run.rows[feed.name], feed.key).schema
        found += [Stored(path, repeated, run.key) for path in versions(feed.name, "repeated")]
        found += [Stored(path, run.stored_change_schema(feed), run.key) for path in versions(feed.name, "changes")]
        found += [Stored(path, run.quarantine(feed).schema, run.key) for path in versions(feed.name, "quarantine")]
        found += [Stored(path, feed.stored_schema, run.key) for path in versions(feed.name, "snapshot")]
    for version in versions("corrections"):
        for table in files.list_dirs(run.spark, run.path(version)):
            path = f"{version}/{table}"
            found.append(Stored(path, run.spark.read.parquet(run.path(path)).schema, run.key))
    return found


def _move_rows(run: IngestRun, copy: str, table: str) -> None:
    """Replace the table's files by those of the copy; after an interruption, move the files that are left."""
    if not files.exists(run.spark, f"{copy}/_emptied"):
        run.spark.createDataFrame([], run.spark.read.parquet(copy).schema).write.mode("overwrite").parquet(table)
        files.write_text(run.spark, f"{copy}/_emptied", "done")
    for name in files.list_files(run.spark, copy):
        if name.endswith(".parquet"):
            files.move_file(run.spark, f"{copy}/{name}", f"{table}/{name}")


def _replace(run: IngestRun) -> None:
    """Replace the tables whose copies are complete, and empty the copies."""
    text = files.read_text(run.spark, run.path("_erasing.json"))
    for place, (path, partition, emptied) in enumerate(json.loads(text) if text else []):
        copy = run.path("erasing", str(place))
        if partition:
            rows = run.spark.read.parquet(copy)
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(run.path(path))
            for value in emptied:
                rows.drop(partition).limit(0).write.mode("overwrite").parquet(run.path(path, f"{partition}={value}"))
        else:
            _move_rows(run, copy, run.path(path))
    files.write_text(run.spark, run.path("_erasing.json"), "[]")
    for name in files.list_dirs(run.spark, run.path("erasing")):
        run.spark.createDataFrame([], "nothing string").write.mode("overwrite").parquet(run.path("erasing", name))


def _erase_stored(run: IngestRun, listed: DataFrame) -> None:
    """Take the rows of the keys in ``_erased`` out of every stored table."""
    replaced = []
    for table in stored_tables(run):
        rows = run.spark.read.schema(table.schema).parquet(run.path(table.path))
        erased = rows.join(listed, F.col(table.key) == F.col("_erased"), "left_semi")
        values, emptied = [], []
        if table.partition:  # one value for each load, and whether it keeps rows
            marked = rows.join(listed, F.col(table.key) == F.col("_erased"), "left").groupBy(table.partition)
            counted = marked.agg(F.count("_erased").alias("n"), F.count(F.lit(1)).alias("n_rows")).where("n > 0").collect()
            values, emptied = [r[0] for r in counted], sorted(r[0] for r in counted if r["n"] == r["n_rows"])
            rows = rows.where(F.col(table.partition).isin(values))
        if not (values if table.partition else erased.limit(1).count()):
            continue
        copy = run.path("erasing", str(len(replaced)))
        rows.join(listed, F.col(table.key) == F.col("_erased"), "left_anti").write.mode("overwrite").parquet(copy)
        replaced.append((table.path, table.partition, emptied))
    files.write_text(run.spark, run.path("_erasing.json"), json.dumps(replaced))
    _replace(run)


def erase_keys(run: IngestRun, keys: DataFrame, sink: TopicSink, topic: str = msg.DEFAULT_TOPIC, batch_id: int = 0) -> DataFrame:
    """Erase the rows of ``keys`` (one column of exact keys; NULL matches nothing) from all that the run stored.

    Returns the rows that the current tables lost: table_name, id, n_rows.  This
    report and the list of keys are kept outside the run's folder.
    """
    _replace(run)
    folder = new_run_dir(run.spark, "erasure")
    keys.select(F.col(keys.columns[0]).alias("_erased")).where("_erased IS NOT NULL").distinct().write.parquet(f"{folder}/keys")
    listed = broadcast_side(run.spark.read.parquet(f"{folder}/keys"))  # counted once for all tables
    current = {feed.name: run.staging(feed) for feed in run.feeds} | {MASTER_TABLE: run.master(), KEY_LOG_TABLE: run.key_log.read()}
    for name, rows in current.items():
        held = rows.join(listed, F.col(run.key) == F.col("_erased"), "left_semi")
        counted = held.groupBy(F.col(run.key).alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
        counted.select(F.lit(name).alias("table_name"), "id", "n_rows").write.mode("append").parquet(f"{folder}/report")
    report = run.spark.read.schema(REPORT_SCHEMA).parquet(f"{folder}/report")
    gone = report.where(F.col("table_name") == MASTER_TABLE).select(F.col("id").alias(run.key), F.lit(DELETE).alias(CHANGE_TYPE))
    publish_changes(gone, sink, topic, run.key, batch_id)
    _erase_stored(run, listed)
    return report


def job_erase_former_employees(spark: SparkSession, data_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Apply all loads, then erase the given ids (default: employees who are no longer active); returns the rows erased per table."""
    run = all_feeds(spark, data_dir)
    former = run.master().where(~F.col("is_active")).select(run.key)
    keys = former if ids is None else spark.createDataFrame([(i,) for i in ids], "id string")
    return erase_keys(run, keys, TopicSink(spark, new_run_dir(spark, "topics")))
