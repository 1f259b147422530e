"""Connected components: of links within one task in numpy, and of whole link tables in Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked members, by index, the same label: the smallest index reachable.  Changes ``labels``."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != (up := labels[labels])).any():
            labels[:] = up


def components(links: DataFrame) -> DataFrame:
    """For each end of ``links`` (src, dst: long) that is not its component's smallest: id, component.

    Two steps alternate until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller ones do.  Each step is an
    aggregate and a join on the node, so no task holds a node's neighbours.
    """
    links = links.where("src <> dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
