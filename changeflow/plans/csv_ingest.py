"""Ingest CSV feed files as loads into a stateful run: staging, master and key log.

Each file is one load.  New files get load numbers after the run's last
committed load, in file-name order, so a later call with more files continues
the same run.  Usage from the command line::

    python -m changeflow.plans.csv_ingest --feed emp --state STATE_DIR --master MASTER_DIR FILE...
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.model import FEEDS, GROUP_ID, FeedSpec, master_schema
from changeflow.operators.sizing import broadcast_side
from changeflow.plans.ingest import IngestRun
from changeflow.sources import csv, feeds, files


def files_as_loads(typed: DataFrame, feed: FeedSpec, first_load_no: int) -> tuple[DataFrame, DataFrame]:
    """(rows with load_no and line_no, manifest) for CSV rows read with ``file_name``.

    Load numbers follow file-name order from ``first_load_no``; the ranking
    runs over the distinct file names only (one row per file).
    """
    names = typed.select("file_name").distinct()
    numbered = names.withColumn(
        feeds.LOAD_NO, (F.row_number().over(Window.orderBy("file_name")) - 1 + first_load_no).cast("bigint")
    )
    numbered = broadcast_side(numbered)
    rows = typed.join(numbered, "file_name").select(
        feeds.LOAD_NO, F.lit(None).cast("int").alias(feeds.LINE_NO), *feed.columns
    )
    manifest = numbered.select(feeds.LOAD_NO, F.lit(feed.name).alias("feed"), F.lit(None).cast("string").alias(GROUP_ID))
    return rows, manifest


def ingest_csv_files(spark: SparkSession, paths, feed: FeedSpec, state: str,
                     initial_master: DataFrame | None = None) -> IngestRun:
    """Apply CSV files of ``feed`` as new loads of the run stored at ``state``.

    If an earlier call was interrupted, its files are finished first; when they
    are the files of this call, nothing is left to do.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    master = initial_master if initial_master is not None else empty_master(spark)
    probe = IngestRun(spark, state, [feed], {}, spark.createDataFrame([], "load_no long, feed string, group_id string"), master)
    begun = files.read_text(spark, f"{state}/_csv_files.json")
    begun = json.loads(begun) if begun else None
    committed = probe.committed() or 0
    if begun and committed < begun["first"]:
        run = _apply_files(spark, begun["paths"], feed, state, begun["first"], master)
        if begun["paths"] == paths:
            return run
        committed = run.committed() or committed
    files.write_text(spark, f"{state}/_csv_files.json", json.dumps({"first": committed + 1, "paths": paths}))
    return _apply_files(spark, paths, feed, state, committed + 1, master)


def _apply_files(spark: SparkSession, paths: list[str], feed: FeedSpec, state: str, first: int, master: DataFrame) -> IngestRun:
    rows, manifest = files_as_loads(csv.read_typed(spark, paths, feed), feed, first)
    run = IngestRun(spark, state, [feed], {feed.name: rows}, manifest, master)
    run.run()
    return run


def empty_master(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], master_schema())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="changeflow.plans.csv_ingest", description=__doc__.splitlines()[0])
    parser.add_argument("--feed", required=True, choices=sorted(FEEDS))
    parser.add_argument("--state", required=True, help="run folder on shared storage")
    parser.add_argument("--master", help="Parquet folder of the master to start from (first run only)")
    parser.add_argument("files", nargs="+")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("changeflow-csv-ingest").getOrCreate()
    master = spark.read.schema(master_schema()).parquet(args.master) if args.master else None
    run = ingest_csv_files(spark, args.files, FEEDS[args.feed], args.state, master)
    print(f"committed load {run.committed()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())


