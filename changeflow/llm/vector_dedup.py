"""Near-duplicate vectors by cosine similarity, within the cells of spherical k-means.

Equal vectors are folded into one first.  Every vector belongs to the cell of
its nearest centre.  Two vectors above the threshold may lie on both sides of a
border, so a vector also visits each later cell whose border is within the
greatest distance that such a pair can have.  That makes the result complete,
whatever the centres are.  A cell's own vectors and its visitors are cut into
blocks of about ``CELL_ROWS``, and each pair of blocks is one task, so a crowded
cell is spread over many tasks.  Blocks are multiplied in single precision, and
products near the threshold are computed again in double.

The centres are fitted to ``SAMPLE_ROWS`` vectors of each length at most.  Only
vectors of equal length are compared, and a length with few vectors has one cell.
Vectors link with nothing if they are null, zero, or hold a null or non-finite
component.  Rows that repeat an id count as copies of each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import broadcast_if_small
from changeflow.llm.components import components, join_labels
from changeflow.operators.skew import join_unique_with_hot_keys
from changeflow.session import read_table

THRESHOLD = 0.95
CELL_ROWS = 4096
SAMPLE_ROWS = 20_000
MOST_CELLS = 1024
BLOCK = 512


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means on unit vectors; the first centres are spread evenly over the sample."""
    centres = sample[np.linspace(0, len(sample) - 1, cells).astype(int)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of one length as unit vectors in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _place(books: dict[int, np.ndarray], reach: float):
    """Send each vector to its own cell and, as a visitor, to later cells within ``reach``; ``books`` has the centres for each length."""
    gaps = {length: np.linalg.norm(centres[:, None] - centres[None], axis=2) for length, centres in books.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                if length in books:
                    near = _matrix(part.column("vector")) @ books[length].T
                    own = near.argmax(1)
                    visits = near.max(1, keepdims=True) - near <= reach * gaps[length][own] + 1e-9
                    visits &= np.arange(near.shape[1]) >= own[:, None]
                    row, cell = np.nonzero(visits)
                else:
                    row, cell, own = np.arange(len(part)), np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
                taken = part.take(pa.array(row))
                yield pa.record_batch([*taken.columns, pa.array(cell, pa.int32()), pa.array(own[row] == cell)], [*batch.schema.names, "cell", "own"])

    return run


def _compare(threshold: float):
    """Count the links within a block or between two, and label linked vectors with the smallest id of their group."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids, weights = group.column("id").to_numpy(), group.column("copies").to_numpy()
        mine = group.column("mine").to_numpy()
        exact = _matrix(group.column("vector"))
        single = exact.astype(np.float32)
        links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        own = np.flatnonzero(mine)
        within = group.column("first")[0] == group.column("second")[0]
        others = own if within else np.flatnonzero(~mine)
        for first in range(0, len(own), BLOCK):
            block = own[first : first + BLOCK]
            row, other = np.nonzero(single[block] @ single[others].T >= threshold - 1e-4)
            row, other = block[row], others[other]
            unsure = np.flatnonzero(row != other)
            close = np.concatenate(
                [np.einsum("ij,ij->i", exact[row[part]], exact[other[part]]) >= threshold for part in np.array_split(unsure, len(unsure) // 50_000 + 1)]
            )
            row, other = row[unsure[close]], other[unsure[close]]
            np.add.at(links, row, weights[other])
            if not within:
                np.add.at(links, other, weights[row])
            join_labels(labels, row, other)
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "label": ids[labels[found]]})

    return run


def _block_pairs(placed: DataFrame) -> DataFrame:
    """Deal each cell's vectors to blocks: a row for each pair of blocks that a vector takes part in.

    Own vectors fill the first blocks and visitors the others; visitors do not meet each other.
    """
    own, guests = (F.ceil(F.count_if(x) / CELL_ROWS) for x in (F.col("own"), ~F.col("own")))
    blocks = placed.groupBy("length", "cell").agg(own.alias("own_blocks"), guests.alias("guest_blocks")).where("own_blocks > 0")
    mix = F.xxhash64("id")
    home = F.when(F.col("own"), F.pmod(mix, "own_blocks")).otherwise(F.col("own_blocks") + F.pmod(mix, "guest_blocks"))
    met = F.col("own_blocks") + F.when(F.col("own"), F.col("guest_blocks")).otherwise(0)
    dealt = placed.join(broadcast_if_small(blocks.checkpoint(), 64), ["length", "cell"]).withColumn("home", home)
    spread = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), met - 1)))
    first, second = F.least("home", "other"), F.greatest("home", "other")
    return spread.select("length", "cell", first.alias("first"), second.alias("second"), "id", "copies", "vector", (first == F.col("home")).alias("mine"))


def _centres(classes: DataFrame, rows: int) -> np.ndarray:
    """Centres for ``rows`` vectors of one length."""
    picked = classes.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < SAMPLE_ROWS / rows * (1 << 30)).orderBy("id").limit(SAMPLE_ROWS)
    sample = picked.select("vector").toArrow().column(0)
    if not len(sample):
        sample = classes.select("vector").limit(1).toArrow().column(0)
    return fit_centres(_matrix(sample), min(MOST_CELLS, math.ceil(rows / CELL_ROWS), len(sample)))


def _vector_key(vector: str) -> Column:
    """96 bits that stand for a vector, so that joins need not carry it."""
    return F.concat_ws(" ", F.xxhash64(vector), F.hash(vector))


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links and components of a table of (id: long, vector: array): id, n_links, component_id.

    Rows without links are left out.  Copies of a vector link with each other.
    """
    usable = vectors.where(F.size("vector") > 0).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    )
    classes = usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).withColumn("length", F.size("vector")).checkpoint()
    # At most one in CELL_ROWS vectors has a length that needs centres.
    crowded = classes.groupBy("length").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > CELL_ROWS).collect()
    books = {r["length"]: _centres(classes.where(F.col("length") == r["length"]), r["rows"]) for r in crowded}
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    placed = classes.mapInArrow(_place(books, math.sqrt(2 - 2 * threshold)), f"{schema}, cell int, own boolean").checkpoint()
    tasks = _block_pairs(placed).groupBy("length", "cell", "first", "second")
    compared = tasks.applyInArrow(_compare(threshold), "id long, links long, label long").checkpoint()
    joined = components(compared.select(F.col("id").alias("src"), F.col("label").alias("dst")))
    totals = compared.groupBy("id").agg(F.sum("links").alias("links"))
    found = classes.join(totals, "id", "left").join(joined, "id", "left").where("copies > 1 or links is not null")
    found = found.select(
        _vector_key("vector").alias("found_key"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    keyed = usable.select("id", _vector_key("vector").alias("key"))
    return join_unique_with_hot_keys(keyed, found.checkpoint(), "key", "found_key").select("id", "n_links", "component_id")


def mark_duplicates(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """For each vector: its id, direct links, smallest id reachable by links, and whether it is the one kept."""
    vectors = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    linked = link_vectors(vectors.where("id is not null"), threshold).groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return vectors.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal vectors among all embeddings."""
    return mark_duplicates(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
