"""Message topics: where published JSON messages go.

With the Kafka connector on the classpath a batch is written with
``format("kafka")`` and the caller's options.  Otherwise each topic is a
Parquet folder under a root, one sub-folder per batch id, written with
overwrite so that a retried batch replaces itself (at-least-once upstream,
idempotent per batch here).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class PublishError(RuntimeError):
    """A batch could not be written to its topic."""


class TopicSink:
    """Writes message batches to topics: Kafka, or one Parquet folder per topic and batch id."""
    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.fmt = fmt
        self.options = dict(options or {})

    def topic_path(self, topic: str) -> str:
        return f"{self.root}/{topic}"

    def publish(self, messages: DataFrame, topic: str, batch_id: int = 0) -> int:
        """Write ``messages`` (a ``value`` column, maybe more) to ``topic``; returns
        the row count observed during the write.  Failures raise."""
        obs = Observation(f"publish_{topic}_{batch_id}")
        observed = messages.observe(obs, F.count(F.lit(1)).alias("n"))
        try:
            if self.fmt == "kafka":
                (observed.select("value").write.format("kafka").options(**self.options)
                 .option("topic", topic).save())
            else:
                if self.root is None:
                    raise PublishError("a file topic needs a root folder")
                (observed.write.mode("overwrite").format(self.fmt).options(**self.options)
                 .save(f"{self.topic_path(topic)}/batch_id={batch_id}"))
        except PublishError:
            raise
        except Exception as exc:  # surfaced with the topic name, never swallowed
            raise PublishError(f"publishing to {topic} failed: {exc}") from exc
        return int(obs.get.get("n", 0))

    def read(self, topic: str, schema=None) -> DataFrame:
        """Everything written to a file topic so far."""
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.topic_path(topic))


class FailingSink(TopicSink):
    """A sink whose every write fails: exercises dead-letter routing."""

    def __init__(self, spark: SparkSession, message: str = "sink unavailable"):
        super().__init__(spark, None)
        self.message = message

    def publish(self, messages: DataFrame, topic: str, batch_id: int = 0) -> int:
        raise PublishError(self.message)
