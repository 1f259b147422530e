"""Feed loads as landed tables.

A load manifest (``feed_loads``) lists every landed file with its feed,
sequence number (``load_no``), configured group id and extract time.  The rows
of all loads of a feed live in one table ``<feed>_feed`` with ``load_no`` and
``line_no`` columns, already read with the feed's declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.model import ENTITY_FEED, GROUP_ID, FeedSpec
from changeflow.session import read_table

LOAD_NO = "load_no"
LINE_NO = "line_no"


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load manifest: one row per landed file."""
    return read_table(spark, data_dir, "feed_loads")


def feed_table(spark: SparkSession, data_dir: str, feed: FeedSpec) -> DataFrame:
    """All landed rows of one feed: load_no, line_no and the declared columns."""
    return read_table(spark, data_dir, f"{feed.name}_feed").select(LOAD_NO, LINE_NO, *feed.columns)


def feed_loads(spark: SparkSession, data_dir: str, feed: FeedSpec) -> DataFrame:
    """Manifest rows of one feed."""
    return manifest(spark, data_dir).where(F.col("feed") == feed.name)


def load_rows(spark: SparkSession, data_dir: str, feed: FeedSpec) -> DataFrame:
    """Rows of the feed's own loads (rows filed under unknown or foreign loads are left out)."""
    loads = feed_loads(spark, data_dir, feed).select(LOAD_NO)
    return feed_table(spark, data_dir, feed).join(loads, LOAD_NO, "left_semi")


# Loads probed one by one before falling back to one aggregate over the feed.
MAX_LOAD_PROBES = 8


def first_load_with_rows(spark: SparkSession, data_dir: str, feed: FeedSpec = ENTITY_FEED) -> int:
    """The smallest load_no of the feed that has rows.

    The manifest's loads are probed in ascending order with a filtered
    ``limit(1)``: the filter reaches the Parquet scan, whose row-group
    statistics skip everything but the matching rows, so the usual answer (the
    first load) costs almost no reading.  After a few empty loads it falls
    back to one aggregate over the load column.
    """
    rows = feed_table(spark, data_dir, feed).select(LOAD_NO)
    candidates = [r[0] for r in feed_loads(spark, data_dir, feed).select(LOAD_NO).orderBy(LOAD_NO)
                  .limit(MAX_LOAD_PROBES).collect()]
    for load_no in candidates:
        if rows.where(F.col(LOAD_NO) == load_no).limit(1).count():
            return int(load_no)
    value = load_rows(spark, data_dir, feed).agg(F.min(LOAD_NO)).first()[0]
    if value is None:
        raise ValueError(f"feed {feed.name} has no load with rows")
    return int(value)


def median_load(spark: SparkSession, data_dir: str, feed: FeedSpec = ENTITY_FEED) -> int:
    """The median load_no of the feed's manifest (lower middle when even)."""
    return median_value(feed_loads(spark, data_dir, feed), LOAD_NO)


def median_value(df: DataFrame, column: str) -> int:
    """Median of a column's values, the lower middle when the count is even."""
    value = df.selectExpr(f"percentile_disc(0.5) within group (order by {column})").first()[0]
    if value is None:
        raise ValueError(f"no values in {column}")
    return int(value)


def configured_group_id(spark: SparkSession, data_dir: str, load_no: int) -> str | None:
    """The group id configured for a load in the manifest, if any."""
    row = manifest(spark, data_dir).where(F.col(LOAD_NO) == load_no).select(GROUP_ID).first()
    return None if row is None else row[0]


def one_load(spark: SparkSession, data_dir: str, feed: FeedSpec, load_no: int) -> DataFrame:
    """The rows of one load, with the declared columns only."""
    return feed_table(spark, data_dir, feed).where(F.col(LOAD_NO) == load_no)
