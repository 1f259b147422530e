"""Account for every change of an ingest run, from the staging tables to the topic.

Each count comes from what its own stage stored: the staging change feeds, the key
log, and the JSON of the messages in the topic.  So a loss between two stages shows
as a difference in the load's row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import messages as msg
from changeflow.model import CHANGE_TYPE, COMMIT_VERSION, ENTITY_FEED, INSERT, LOCATION_FEED, UPDATE_POSTIMAGE
from changeflow.plans.ingest import LOAD_NO, IngestRun, run_for
from changeflow.sources.topics import TopicSink
from changeflow.streaming.publisher import ChangePublisher


def account_for_loads(run: IngestRun, sink: TopicSink, topic: str = msg.DEFAULT_TOPIC) -> DataFrame:
    """Per load that wrote staging rows: load_no, feed, n_changes, n_logged, n_null_keys, n_messages."""
    staged = [run.changes(f).where(F.col(CHANGE_TYPE).isin(INSERT, UPDATE_POSTIMAGE)).select(F.col(COMMIT_VERSION).alias(LOAD_NO), F.lit(f.name).alias("feed")) for f in run.feeds]
    changes = reduce(DataFrame.unionByName, staged).groupBy(LOAD_NO, "feed").agg(F.count(F.lit(1)).alias("n_changes"))
    logged = run.key_log.read().groupBy(F.col(COMMIT_VERSION).alias(LOAD_NO)).agg(
        F.count(F.lit(1)).alias("n_logged"), F.count_if(F.col(run.key).isNull()).alias("n_null_keys")
    )
    version = F.from_json("value", f"{COMMIT_VERSION} bigint")[COMMIT_VERSION]
    sent = sink.read(topic, "value string").select(version.alias(LOAD_NO)).groupBy(LOAD_NO).agg(F.count(F.lit(1)).alias("n_messages"))
    counts = ["n_logged", "n_null_keys", "n_messages"]
    return changes.join(logged, LOAD_NO, "left").join(sent, LOAD_NO, "left").select(
        LOAD_NO, "feed", "n_changes", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]
    )


def ingest_and_publish_all(spark: SparkSession, data_dir: str) -> tuple[IngestRun, TopicSink]:
    """Apply all loads of both feeds, then publish the key log that they wrote against the finished master."""
    run = run_for(spark, data_dir, [ENTITY_FEED, LOCATION_FEED])
    run.run()
    sink = TopicSink(spark, run.path("topics"))
    ChangePublisher(spark, run.key_log, run.master, sink, run.path("publisher")).run_available()
    return run, sink


def job_ingest_publish_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all loads, publish their changes, and return the counts of each stage per load."""
    return account_for_loads(*ingest_and_publish_all(spark, data_dir))
