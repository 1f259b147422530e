"""The key log: an append-only table of changed keys, read as a change feed.

Each append is one *version*.  Rows are stored partitioned by
``_commit_version`` so that reading from a version prunes whole folders, and a
version is written with dynamic partition overwrite: a retried append replaces
its own folder instead of adding the rows twice.  Reading the log gives the
change-feed layout: key, lineage, ``_change_type`` (always ``insert``, as the
log is append-only), ``_commit_version`` and ``_commit_timestamp``.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.model import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    EVENT_ID,
    GROUP_ID,
    INSERT,
)
from changeflow.sources import files

log = logging.getLogger(__name__)

# Properties stored with a key log when it is created.
KEY_LOG_PROPERTIES = {
    "change_feed_enabled": "true",
    "deleted_file_retention": "7 days",
    "log_retention": "30 days",
}
PROPERTIES_FILE = "_table_properties.json"


def log_schema(key: str = "id") -> T.StructType:
    """Stored layout of the key log; the version is the partition column."""
    return T.StructType(
        [
            T.StructField(key, T.StringType(), True),
            T.StructField(GROUP_ID, T.StringType(), True),
            T.StructField(EVENT_ID, T.StringType(), True),
            T.StructField(CHANGE_TYPE, T.StringType(), True),
            T.StructField(COMMIT_TIMESTAMP, T.TimestampType(), True),
            T.StructField(COMMIT_VERSION, T.LongType(), True),
        ]
    )


class KeyLog:
    """An append-only key log stored as Parquet under ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: str = "id"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key

    # -- lifecycle -------------------------------------------------------
    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.path}/{PROPERTIES_FILE}")

    def create(self, properties: dict | None = None) -> None:
        """Create an empty log with its properties, unless it exists already."""
        if self.exists():
            return
        empty = self.spark.createDataFrame([], log_schema(self.key))
        empty.write.mode("append").partitionBy(COMMIT_VERSION).parquet(self.path)
        self.set_properties(properties or KEY_LOG_PROPERTIES)

    def set_properties(self, properties: dict) -> None:
        current = self.properties()
        current.update({k: str(v) for k, v in properties.items()})
        files.write_text(self.spark, f"{self.path}/{PROPERTIES_FILE}", json.dumps(current, sort_keys=True))

    def properties(self) -> dict:
        text = files.read_text(self.spark, f"{self.path}/{PROPERTIES_FILE}")
        return json.loads(text) if text else {}

    # -- writes ----------------------------------------------------------
    def append(self, changes: DataFrame, version: int | Column | None = None,
               timestamp: Column | None = None) -> int:
        """Append key + lineage of each change as version ``version`` (or the
        rows' own ``_commit_version``); creates the log on first use.

        Returns the number of rows appended, observed during the write.
        """
        self.create()
        if version is None:
            version_col = F.col(COMMIT_VERSION)
        elif isinstance(version, int):
            version_col = F.lit(version)
        else:
            version_col = version
        reserved = {self.key, GROUP_ID, EVENT_ID, COMMIT_VERSION, COMMIT_TIMESTAMP, CHANGE_TYPE}
        extra = [c for c in changes.columns if c not in reserved]
        rows = changes.select(
            F.col(self.key),
            F.col(GROUP_ID),
            F.col(EVENT_ID),
            F.lit(INSERT).alias(CHANGE_TYPE),
            (timestamp if timestamp is not None else F.current_timestamp()).alias(COMMIT_TIMESTAMP),
            *extra,
            version_col.cast("bigint").alias(COMMIT_VERSION),
        )
        obs = Observation("key_log_append")
        observed = rows.observe(obs, F.count(F.lit(1)).alias("n"))
        if not isinstance(version, int):  # else each task would write a file for every version
            observed = observed.hint("rebalance", F.col(COMMIT_VERSION))
        (
            observed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(COMMIT_VERSION)
            .parquet(self.path)
        )
        n = int(obs.get.get("n", 0))
        log.info("appended %d rows to the key log at %s", n, self.path)
        return n

    # -- reads -----------------------------------------------------------
    def read(self, merge_schema: bool = False) -> DataFrame:
        """The whole log in change-feed layout."""
        reader = self.spark.read
        if merge_schema:
            df = reader.option("mergeSchema", "true").parquet(self.path)
        else:
            df = reader.schema(log_schema(self.key)).parquet(self.path)
        base = [self.key, GROUP_ID, EVENT_ID, CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP]
        extra = [c for c in df.columns if c not in base]
        return df.select(*base, *extra)

    def read_from(self, version: int) -> DataFrame:
        """Changes with ``_commit_version >= version`` (partition-pruned)."""
        return self.read().where(F.col(COMMIT_VERSION) >= F.lit(version))

    def versions(self) -> list[int]:
        """Stored versions, from the partition folders (no data scan)."""
        prefix = f"{COMMIT_VERSION}="
        out = []
        for name in files.list_dirs(self.spark, self.path):
            if name.startswith(prefix):
                try:
                    out.append(int(name[len(prefix):]))
                except ValueError:
                    continue
        return sorted(out)

    def latest_version(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None


def read_from_version(log: DataFrame, version: int) -> DataFrame:
    """Rows of a change-feed DataFrame from ``version`` on, inclusive, no end bound."""
    return log.where(F.col(COMMIT_VERSION) >= F.lit(version))


def latest_changes(log: DataFrame) -> DataFrame:
    """Only the rows of the newest version.

    The newest version comes from a global aggregate, which yields exactly one
    row; joining on it is an equi-join against a one-row table.
    """
    newest = log.agg(F.max(COMMIT_VERSION).alias("_latest"))
    return log.join(F.broadcast(newest), log[COMMIT_VERSION] == newest["_latest"], "inner").drop("_latest")
