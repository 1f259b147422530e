"""Jobs over hand-delivered feed files and their raw lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.lineage import derived_id, new_id
from changeflow.model import ENTITY_FEED, EVENT_ID, GROUP_ID, FeedSpec
from changeflow.operators import replay as R
from changeflow.operators.sizing import broadcast_if_bounded
from changeflow.plans.ingest import change_schema
from changeflow.session import new_run_dir, read_table
from changeflow.sources import csv


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file's header checked against its feed's declared columns."""
    return csv.header_check(feed_lines(spark, data_dir))


def csv_parse_rejects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Entity data lines that do not fit the declared schema, with the reasons.

    The rejected lines (with their text) are set aside under a fresh folder,
    partitioned by file, and the stored copy is returned.
    """
    root = root or new_run_dir(spark, "rejected_lines")
    rejects = csv.parse_rejects(feed_lines(spark, data_dir), ENTITY_FEED, with_line=True)
    rejects.write.mode("overwrite").partitionBy("file_name").parquet(root)
    schema = T.StructType([T.StructField("line_no", T.IntegerType()), T.StructField("reason", T.StringType()),
                           T.StructField("line", T.StringType()), T.StructField("file_name", T.StringType())])
    return spark.read.schema(schema).parquet(root).select("file_name", "line_no", "reason")


def ingest_files(spark: SparkSession, typed: DataFrame, feed: FeedSpec = ENTITY_FEED,
                 root: str | None = None) -> DataFrame:
    """Apply each file as one load, in ascending file name order, to an empty
    staging table; write changes, quarantine and staging; return the staging table.

    ``typed`` holds the files' rows read with the declared schema plus ``file_name``.
    """
    root = root or new_run_dir(spark, "manual_files")
    token = uuid.uuid4().hex
    order = typed.select("file_name").distinct()
    order = broadcast_if_bounded(order.withColumn("load_no", F.row_number().over(Window.orderBy("file_name")).cast("bigint")))
    rows = typed.join(order, "file_name", "inner").select(
        "load_no", *feed.columns, derived_id(token, "file_name").alias(GROUP_ID), new_id().alias(EVENT_ID)
    )
    classified = R.classify_loads(rows, None, feed)
    changes_path = f"{root}/{feed.name}/changes"
    R.change_feed(classified.accepted, feed).write.mode("overwrite").partitionBy("_commit_version").parquet(changes_path)
    classified.rejected.write.mode("overwrite").partitionBy("load_no").parquet(f"{root}/{feed.name}/quarantine")
    changes = spark.read.schema(change_schema(feed)).parquet(changes_path)
    snapshot_path = f"{root}/{feed.name}/snapshot"
    R.next_snapshot(None, changes, feed).write.mode("overwrite").parquet(snapshot_path)
    return spark.read.schema(feed.stored_schema).parquet(snapshot_path)


# Check SQL (DuckDB dialect) stating the expected result of csv_header_check.
CSV_HEADER_CHECK_SQL = """
SELECT file_name,
       CASE WHEN starts_with(file_name, 'emp_location_') THEN 'emp_location' ELSE 'emp' END AS feed,
       line AS header,
       list_transform(string_split(line, ','), lambda x: lower(trim(x))) =
         CASE WHEN starts_with(file_name, 'emp_location_')
              THEN ['id', 'location', 'address1', 'address2', 'city', 'state', 'zip']
              ELSE ['id', 'name', 'email', 'age', 'salary', 'created_at', 'is_active'] END AS matches
FROM feed_lines WHERE line_no = 1
"""
