"""Session helpers: where stateful jobs keep their files, and read-side defaults.

Stateful jobs (ingest runs, stream checkpoints, published topics) write under
the shared folder that the cluster names in ``spark.checkpoint.dir``.  It is
read from the session; nothing here invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: stateful jobs need a shared folder "
        "that every executor can reach"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a stateful job under the shared folder."""
    return f"{shared_dir(spark)}/changeflow/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
