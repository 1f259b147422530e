"""Exact deduplication of texts, ignoring the case of the letters A to Z.

Every partition counts its texts' fingerprints in a counting quotient filter.
The filters are cut into slices, and the slices that cover the same fingerprints
merge without loss.  Only texts whose fingerprint occurs more than once go on
to the byte comparison, where Spark groups them by the whole normalised text.

Null texts count as empty.  Of equal texts the row with the largest id stays.
Rows that repeat the id too stay or go together; a row without an id goes
whenever an equal text has one.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from changeflow.llm import quotient_filter as qf
from changeflow.llm.common import broadcast_if_small, fresh, limit_batches, text_buffer
from changeflow.session import read_table

GROUP_ROW_BYTES = 120


def _digests(texts: pa.Array) -> list[bytes]:
    """SHA-256 of each text with A to Z in lower case; null counts as empty."""
    data, offsets = text_buffer(texts)
    raw = data.tobytes().lower()
    return [hashlib.sha256(raw[a:b]).digest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


@F.arrow_udf(BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    return pa.array(_digests(texts), pa.binary())


def _count_partition(number: int):
    """Fill one quotient filter with the fingerprints of a partition's texts and return it in ``number`` slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [np.empty(0, np.uint64)]
        for batch in batches:
            raw = b"".join(d[:8] for d in _digests(batch.column(0)))
            seen.append(np.frombuffer(raw, ">u8").astype(np.uint64))
        parts = qf.slices(qf.build(np.concatenate(seen)), number)
        packed = [p.packed() for p in parts]
        yield pa.record_batch(
            [pa.array([p.first for p in parts], pa.int64()), *(pa.array([x[i] for x in packed], pa.binary()) for i in range(3))],
            ["first", "runs", "remainders", "counts"],
        )

    return run


def _repeated(group: pa.Table) -> pa.Table:
    """Merge the slices of one quotient range; return the fingerprints counted more than once."""
    merged = qf.merge([qf.unpack(*row) for row in zip(*(group.column(c).to_pylist() for c in ("first", "runs", "remainders", "counts")))])
    return pa.table({"fingerprint": merged.fingerprints()[merged.counts > 1].astype(np.int64)})


def repeated_fingerprints(texts: DataFrame, slices: int) -> DataFrame:
    """The first eight bytes, as a long, of every digest that occurs more than once in the one-column table of texts."""
    parts = texts.mapInArrow(_count_partition(slices), "first long, runs binary, remainders binary, counts binary")
    return parts.groupBy("first").applyInArrow(_repeated, "fingerprint long")


def _fingerprint(digest: Column) -> Column:
    """The digest's first eight bytes as a signed long."""
    high = F.conv(F.hex(F.substring(digest, 1, 4)), 16, 10).cast("long")
    low = F.conv(F.hex(F.substring(digest, 5, 4)), 16, 10).cast("long")
    return F.shiftleft(high, 32).bitwiseOR(low)


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each text that several rows share: digest, keep_id, group_size."""
    spark = docs.sparkSession
    limit_batches(spark)
    wanted = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = min(1 << qf.QUOTIENT_BITS, 1 << (wanted - 1).bit_length())
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("digest", text_digest("text"))
    repeated = repeated_fingerprints(rows.select("text"), slices).checkpoint()
    candidates = rows.withColumn("fingerprint", _fingerprint(F.col("digest"))).join(
        broadcast_if_small(repeated, 16), "fingerprint", "left_semi"
    )
    same_bytes = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return (
        candidates.groupBy("digest", same_bytes.alias("text"))
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("digest", "keep_id", "group_size")
    )


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", into: str = "copies") -> DataFrame:
    """``docs`` with a struct column ``into``: keep_id, group_size, kept, text_sha256.

    A column of that name in ``docs`` is replaced.
    """
    docs = docs.drop(into)
    groups = copy_groups(docs, id_column, text_column).checkpoint()
    digest, group = fresh(docs, "digest"), fresh(docs, "copy_group")
    groups = groups.select(F.col("digest").alias(digest), F.struct("keep_id", "group_size").alias(group))
    joined = docs.withColumn(digest, text_digest(text_column)).join(broadcast_if_small(groups, GROUP_ROW_BYTES), digest, "left")
    own = F.col(id_column)
    alone = F.col(group).isNull()
    keep = F.when(alone, own).otherwise(F.col(f"{group}.keep_id"))
    marks = F.struct(
        keep.alias("keep_id"),
        F.when(alone, F.lit(1).cast("long")).otherwise(F.col(f"{group}.group_size")).alias("group_size"),
        keep.eqNullSafe(own).alias("kept"),
        F.lower(F.hex(digest)).alias("text_sha256"),
    )
    return joined.select(*docs.columns, marks.alias(into))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with its columns."""
    marks = fresh(docs, "copy_marks")
    return mark_copies(docs, id_column, text_column, marks).where(F.col(marks)["kept"]).select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "copies.*")
