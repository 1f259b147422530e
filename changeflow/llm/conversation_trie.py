"""The trie of conversation beginnings, found by peeling conversations from their ends.

A node is a distinct sequence of first turns; the root is the empty sequence.
Conversations become paths: one digest for each turn, in order.  Starting at the
greatest depth, the paths of that length are the nodes there, and equal ones are
merged.  Then all of them lose their last turn and meet the conversations that
end one turn earlier.  So each level finds its nodes and sums up their subtrees
at once.  There is one Spark job for each turn of the longest conversation.

Nodes that many conversations share are merged before they are shuffled.  The
ids of the conversations that end at a node are hashed as a stream, so that a
conversation which occurs very often needs no room for all its ids.  A path, 20
bytes for each turn, must fit into a row.

Null roles and texts count as empty.  Turns come in the order of their number,
null first; turns that share a number come in the order of role and text, and
repeated rows are turns of their own.  Rows without a conversation id are left
out.  An empty table has no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.common import limit_batches
from changeflow.operators.skew import join_unique_with_hot_keys
from changeflow.session import new_run_dir

TURN_BYTES = 20
ID_BLOCK_BITS = 12


def _turn_digest(role: Column, text: Column) -> Column:
    """16 bytes that stand for role and text, then the text's length in code points."""
    both = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.substring(F.unhex(F.sha2(both, 256)), 1, 16), F.unhex(F.lpad(F.hex(F.char_length(text)), 8, "0")))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turn digests in order, as one binary value: conv_id, path."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # The start of a text orders turns that share a number, without shuffling whole texts.
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", role.alias("r"), F.substring(text, 1, 32).alias("t"), _turn_digest(role, text).alias("digest")).alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    digests = F.transform("rows", lambda row: F.hex(row["digest"]))
    return ordered.select("conv_id", F.unhex(F.array_join(digests, "")).alias("path"))


def _key(path: Column) -> Column:
    return F.unhex(F.md5(path))


def _without_last(path: Column) -> Column:
    return F.substring(path, F.lit(1), F.length(path) - TURN_BYTES)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of each key, whose blocks arrive in order, one after the other."""
    key, digest = None, None
    for batch in batches:
        keys, hashes = [], []
        for new, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if new == key:
                digest.update(b"," + ids.encode())
                continue
            if key is not None:
                keys.append(key)
                hashes.append(digest.hexdigest())
            key, digest = new, hashlib.sha256(ids.encode())
        yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(hashes, pa.string())], ["end_key", "ends_sha256"])
    if key is not None:
        yield pa.record_batch([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["end_key", "ends_sha256"])


def hash_ends(paths: DataFrame) -> DataFrame:
    """For each path that is a whole conversation: SHA-256 of the ids of those conversations, ascending, comma-joined."""
    limit_batches(paths.sparkSession)
    ends = paths.select(_key(F.col("path")).alias("key"), F.shiftright("conv_id", ID_BLOCK_BITS).alias("block"), "conv_id")
    blocks = ends.groupBy("key", "block").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return blocks.repartition("key").sortWithinPartitions("key", "block").mapInArrow(_hash_ids, "end_key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id: long, turn, role, text), one row each.

    conv_id: smallest conversation that begins with the node's turns
    depth: number of these turns
    parent_conv_id: conv_id of the node without its last turn; null for the root
    n_convs: conversations that begin with these turns
    n_children, n_leaves: nodes one turn longer; childless nodes in the subtree, the node included
    saved_tokens: code points that need no second copy if texts are stored once per node, summed over the subtree
    ends_sha256: hash of the ids of the conversations that end here

    ``conversations`` may add conversations that have no turns (conv_id).
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "trie")
    paths = conversation_paths(turns, conversations)
    paths.withColumn("depth", (F.length("path") / TURN_BYTES).cast("int")).write.partitionBy("depth").parquet(f"{folder}/paths")
    paths = spark.read.schema("conv_id long, path binary, depth int").parquet(f"{folder}/paths")
    deepest = paths.agg(F.max("depth")).first()[0]
    text_length = F.conv(F.hex(F.substring("path", -4, 4)), 16, 10).cast("long")
    text_length = F.when(F.length("path") > 0, text_length).otherwise(0)
    peeled = None
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        none = F.lit(0).cast("long")
        met = paths.where(F.col("depth") == depth).select("path", "conv_id", F.lit(1).cast("long").alias("convs"), none.alias("nodes"), none.alias("leaves"), none.alias("saved"))
        if peeled is not None:
            met = met.unionByName(peeled)
        nodes = met.groupBy("path").agg(
            F.min("conv_id").alias("conv_id"), F.sum("convs").alias("n_convs"), F.sum("nodes").alias("n_children"),
            F.greatest(F.sum("leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved").alias("below"),
        )
        saved = F.col("below") + (F.col("n_convs") - 1) * text_length
        nodes.select("path", "conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens")).write.parquet(f"{folder}/nodes/depth={depth}")
        level = spark.read.parquet(f"{folder}/nodes/depth={depth}")
        peeled = level.select(
            _without_last(F.col("path")).alias("path"), "conv_id", F.col("n_convs").alias("convs"),
            F.lit(1).cast("long").alias("nodes"), F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"),
        )
    schema = "path binary, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, depth long"
    if peeled is None:
        nodes = spark.createDataFrame([], schema)
    else:
        nodes = spark.read.schema(schema).parquet(f"{folder}/nodes")
    parents = nodes.where("n_children > 0").select(_key(F.col("path")).alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    up = F.when(F.col("depth") > 0, _key(_without_last(F.col("path"))))
    keyed = nodes.select(_key(F.col("path")).alias("key"), up.alias("up"), *[c for c in nodes.columns if c != "path"])
    joined = join_unique_with_hot_keys(keyed, parents, "up", "parent_key", "left")
    joined = joined.join(hash_ends(paths), F.col("key") == F.col("end_key"), "left")
    nobody = hashlib.sha256(b"").hexdigest()
    return joined.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256")
    )
