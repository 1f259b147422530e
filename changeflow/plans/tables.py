"""Jobs over stored tables: scan by name, register, properties, schema sync, key log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.model import (
    COMMIT_VERSION,
    ENTITY_FEED,
    EVENT_ID,
    GROUP_ID,
    KEY_LOG_TABLE,
    LOCATION_FEED,
    MASTER_TABLE,
    key_log_schema,
    master_schema,
    type_name,
)
from changeflow.operators.merge import keep_change_types
from changeflow.plans import single_load
from changeflow.session import new_run_dir, read_table
from changeflow.sources.changelog import KEY_LOG_PROPERTIES, KeyLog
from changeflow.sources.tables import TableStore


def _master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emp_master").select(*master_schema().fieldNames())


def table_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the master as ``emp_global`` and read it back by name."""
    store = TableStore(spark, new_run_dir(spark, "tables"))
    store.write(MASTER_TABLE, _master_rows(spark, data_dir))
    return store.read(MASTER_TABLE)


def table_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register files stored at a location under ``emp_global``, replacing a stale entry."""
    store = TableStore(spark, new_run_dir(spark, "tables"))
    stale = f"{store.root}/stale_{MASTER_TABLE}"
    store.write(MASTER_TABLE, _master_rows(spark, data_dir).limit(0), location=stale)
    store.register(MASTER_TABLE, stale)
    location = f"{store.root}/landed_{MASTER_TABLE}"
    store.write(MASTER_TABLE, _master_rows(spark, data_dir), location=location)
    store.register(MASTER_TABLE, location)
    return store.read(MASTER_TABLE)


def table_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the key log with its change-capture and retention properties; read them back."""
    store = TableStore(spark, new_run_dir(spark, "tables"))
    store.create(KEY_LOG_TABLE, key_log_schema(), KEY_LOG_PROPERTIES)
    store.create(KEY_LOG_TABLE, key_log_schema(), KEY_LOG_PROPERTIES)  # a second sync changes nothing
    log = read_table(spark, data_dir, "key_log").select("id", GROUP_ID, EVENT_ID)
    log.write.mode("append").parquet(store.location(KEY_LOG_TABLE))
    return store.properties(KEY_LOG_TABLE)


def schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add declared master columns a stored table lacks; old rows read NULL in them."""
    store = TableStore(spark, new_run_dir(spark, "tables"))
    declared = master_schema()
    stored = _master_rows(spark, data_dir).drop("address2", "zip")
    store.write(MASTER_TABLE, stored)
    store.evolve(MASTER_TABLE, declared)
    store.evolve(MASTER_TABLE, declared)  # evolving again adds nothing
    return store.read(MASTER_TABLE).select(*declared.fieldNames())


def declared_tables() -> dict[str, T.StructType]:
    """The tables the employee jobs use and their declared schemas."""
    return {
        ENTITY_FEED.name: ENTITY_FEED.stored_schema,
        LOCATION_FEED.name: LOCATION_FEED.stored_schema,
        MASTER_TABLE: master_schema(),
        KEY_LOG_TABLE: key_log_schema(),
    }


def schema_sync(spark: SparkSession, store: TableStore) -> DataFrame:
    """Create missing tables, add missing declared columns, register every table,
    enable change capture on the key log; return (table, column, position, type, nullable)."""
    rows = []
    for name, declared in declared_tables().items():
        props = KEY_LOG_PROPERTIES if name == KEY_LOG_TABLE else None
        if not store.create(name, declared, props):
            store.evolve(name, declared)
            if props:
                store.set_properties(name, props)
        for pos, f in store.describe(name):
            rows.append((name, f.name, pos, type_name(f.dataType), True))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("position", T.IntegerType(), False),
            T.StructField("data_type", T.StringType(), False),
            T.StructField("nullable", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def job_schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the declared schemas with a store whose master holds the landed master rows."""
    store = TableStore(spark, new_run_dir(spark, "tables"))
    store.write(MASTER_TABLE, read_table(spark, data_dir, "emp_master"))
    schema_sync(spark, store)
    return schema_sync(spark, store)  # running twice gives the same result


def change_log_append(spark: SparkSession, data_dir: str, load_no: int | None = None,
                      version: int | None = None) -> DataFrame:
    """Seed a key log with the landed log, append one entity load's changes, read it back."""
    log = KeyLog(spark, new_run_dir(spark, "key_log"))
    existing = read_table(spark, data_dir, "key_log").select("id", GROUP_ID, EVENT_ID, COMMIT_VERSION)
    log.append(existing)
    if version is None:
        version = (log.latest_version() or 0) + 1000
    changes = keep_change_types(single_load.merge_change_capture(spark, data_dir, load_no), ("insert", "update_postimage"))
    log.append(changes.select("id", GROUP_ID, EVENT_ID), version=version)
    return log.read().select("id", GROUP_ID, EVENT_ID, COMMIT_VERSION)


def append_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows carrying a new column to a stored log; earlier rows read it as NULL."""
    path = new_run_dir(spark, "append")
    existing = read_table(spark, data_dir, "key_log").select("id", GROUP_ID, EVENT_ID, COMMIT_VERSION)
    existing.write.mode("append").partitionBy(COMMIT_VERSION).parquet(path)
    stored = spark.read.parquet(path)
    newest = stored.agg(F.max(COMMIT_VERSION).alias("_v"))
    batch = stored.join(F.broadcast(newest), stored[COMMIT_VERSION] == newest["_v"], "inner").select(
        "id", GROUP_ID, EVENT_ID, (F.col(COMMIT_VERSION) + 1).alias(COMMIT_VERSION), F.lit("emp").alias("feed")
    )
    batch.write.mode("append").partitionBy(COMMIT_VERSION).parquet(path)
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    return merged.select("id", GROUP_ID, EVENT_ID, F.col(COMMIT_VERSION).cast("bigint").alias(COMMIT_VERSION), "feed")


# Check SQL (DuckDB dialect) stating the expected result of the jobs above.
_MASTER_COLUMNS = ("id, name, email, age, salary, created_at, is_active, location, address1, address2, city, state, zip, "
                   "group_id, event_id")

TABLE_SNAPSHOT_SCAN_SQL = f"SELECT {_MASTER_COLUMNS} FROM emp_master"

TABLE_REGISTER_SQL = f"SELECT {_MASTER_COLUMNS} FROM emp_master"

SCHEMA_EVOLVE_SQL = """
SELECT id, name, email, age, salary, created_at, is_active, location, address1, CAST(NULL AS VARCHAR) AS address2,
       city, state, CAST(NULL AS VARCHAR) AS zip, group_id, event_id
FROM emp_master
"""

APPEND_MERGE_SCHEMA_SQL = """
SELECT id, group_id, event_id, _commit_version, CAST(NULL AS VARCHAR) AS feed FROM key_log
UNION ALL
SELECT id, group_id, event_id, _commit_version + 1, 'emp' FROM key_log
WHERE _commit_version = (SELECT max(_commit_version) FROM key_log)
"""

TABLE_PROPERTIES_SQL = """
SELECT * FROM (VALUES ('change_feed_enabled', 'true'), ('deleted_file_retention', '7 days'), ('log_retention', '30 days'))
AS t(property, value)
"""

JOB_SCHEMA_SYNC_SQL = """
WITH cols(table_name, column_name, position, data_type) AS (VALUES
  ('emp', 'id', 1, 'string'), ('emp', 'name', 2, 'string'), ('emp', 'email', 3, 'string'), ('emp', 'age', 4, 'int'),
  ('emp', 'salary', 5, 'double'), ('emp', 'created_at', 6, 'timestamp'), ('emp', 'is_active', 7, 'boolean'),
  ('emp', 'group_id', 8, 'string'), ('emp', 'event_id', 9, 'string'),
  ('emp_location', 'id', 1, 'string'), ('emp_location', 'location', 2, 'string'),
  ('emp_location', 'address1', 3, 'string'), ('emp_location', 'address2', 4, 'string'),
  ('emp_location', 'city', 5, 'string'), ('emp_location', 'state', 6, 'string'), ('emp_location', 'zip', 7, 'string'),
  ('emp_location', 'group_id', 8, 'string'), ('emp_location', 'event_id', 9, 'string'),
  ('emp_global', 'id', 1, 'string'), ('emp_global', 'name', 2, 'string'), ('emp_global', 'email', 3, 'string'),
  ('emp_global', 'age', 4, 'int'), ('emp_global', 'salary', 5, 'double'), ('emp_global', 'created_at', 6, 'timestamp'),
  ('emp_global', 'is_active', 7, 'boolean'), ('emp_global', 'location', 8, 'string'),
  ('emp_global', 'address1', 9, 'string'), ('emp_global', 'address2', 10, 'string'), ('emp_global', 'city', 11, 'string'),
  ('emp_global', 'state', 12, 'string'), ('emp_global', 'zip', 13, 'string'), ('emp_global', 'group_id', 14, 'string'),
  ('emp_global', 'event_id', 15, 'string'),
  ('emp_cdc', 'id', 1, 'string'), ('emp_cdc', 'group_id', 2, 'string'), ('emp_cdc', 'event_id', 3, 'string')
)
SELECT table_name, column_name, CAST(position AS INTEGER) AS position, data_type, true AS nullable FROM cols
"""


def main(argv: list[str] | None = None) -> int:
    """Sync the declared schemas into a table store: ``python -m changeflow.plans.tables --root DIR``."""
    import argparse
    import sys

    parser = argparse.ArgumentParser(prog="changeflow.plans.tables",
                                     description="Create missing tables and add missing declared columns.")
    parser.add_argument("--root", required=True, help="folder of the table store on shared storage")
    parser.add_argument("--database", default="changeflow", help="catalog database for the table names")
    parser.add_argument("--master", help="Parquet folder of an existing master to store first")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("changeflow-schema-sync").getOrCreate()
    store = TableStore(spark, args.root, args.database)
    if args.master and not store.stored(MASTER_TABLE):
        store.write(MASTER_TABLE, spark.read.parquet(args.master))
    schema_sync(spark, store).show(100, truncate=False)
    sys.stdout.flush()
    return 0


if __name__ == "__main__":
    import sys

    sys.exit(main())
