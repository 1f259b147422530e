"""Hard negatives for contrastive training, found exactly with an inverted multi-index.

An anchor's positives are its best-scoring partners of the same label.  The hard
negatives of a positive are the best-scoring rows of other labels whose score
lies between a share of the positive's score and that score.  A score is the
inner product of fixed-point vectors: each component x becomes floor(256 x).

Two codebooks, one for each half of the vector, cut the space into cells.  Spark
stores the rows in shards of neighbouring cells, and each task compares one
shard with one block of anchors.  For each anchor a heap visits the shard's cells
by the greatest score that they can hold: what the two half centres give, and
what the radii of the halves allow on top.  The visit ends as soon as no later
cell can change a window.  So the result does not depend on the codebooks, which
are fitted to ``SAMPLE_ROWS`` rows at most.  A crowded cell is spread over
several shards.

Rows take no part if the id or label is null, or if the vector is null, empty or
holds a null or non-finite component.  Vectors of different lengths have no
score.  Ties go to the smaller id.  Rows that repeat an id count each, but never
as their own partner; of repeated anchors one row counts.  Fixed-point components
are cut off where a score could exceed a long.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVES = 5
NEGATIVES = 5
LOWEST_SHARE = 80
SCALE = 256
SAMPLE_ROWS = 20_000
CELL_ROWS = 128
MOST_CODES = 256
SHARD_ROWS = 4096
ANCHOR_ROWS = 4096
VISIT_ROWS = 256


def fixed_point(vectors: pa.Array, length: int) -> np.ndarray:
    """Rows of ``length`` components as whole numbers in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    most = math.isqrt((1 << 62) // max(length, 1))
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(values * SCALE), -most, most)


def inner_products(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Exact products: in double precision where whole numbers stay exact, else in 64-bit integers."""
    if np.abs(rows).max(initial=0) * np.abs(vector).sum() < 2**53:
        return (rows @ vector).astype(np.int64)
    return rows.astype(np.int64) @ vector.astype(np.int64)


def fit_codes(sample: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of half vectors; the first ones are spread evenly over the sample."""
    centres = sample[np.linspace(0, len(sample) - 1, min(codes, len(sample))).astype(int)]
    for _ in range(rounds):
        nearest = nearest_code(sample, centres)
        sizes = np.bincount(nearest, minlength=len(centres))[:, None]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def nearest_code(halves: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * halves @ centres.T).argmin(1)


class Cells:
    """The cells of one shard: which rows each holds, and the greatest score that it can hold."""

    def __init__(self, rows: np.ndarray, first: np.ndarray, second: np.ndarray):
        middle = rows.shape[1] // 2
        self.parts, places = [], []
        for half, codes in ((rows[:, :middle], first), (rows[:, middle:], second)):
            names, place = np.unique(codes, return_inverse=True)
            sizes = np.bincount(place)[:, None]
            centres = np.zeros((len(names), half.shape[1]))
            np.add.at(centres, place, half)
            centres /= sizes
            radii = np.zeros(len(names))
            np.maximum.at(radii, place, np.linalg.norm(half - centres[place], axis=1))
            self.parts.append((centres, radii))
            places.append(place)
        cell = places[0] * len(self.parts[1][1]) + places[1]
        order = np.argsort(cell, kind="stable")
        borders = np.searchsorted(cell[order], np.arange(len(self.parts[0][1]) * len(self.parts[1][1]) + 1))
        self.order, self.borders, self.middle = order, borders.tolist(), middle

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Rows of the cells, a few hundred at a time, and a bound on the scores of all rows from these on.

        The heap holds the next cell of each row of the grid of half codes, both
        sorted by their bounds, so cells come in the order of the summed bounds.
        """
        bounds, codes = [], []
        for (centres, radii), half in zip(self.parts, (anchor[: self.middle], anchor[self.middle :])):
            reach = centres @ half + radii * np.linalg.norm(half)
            ranked = np.argsort(-reach)
            bounds.append(reach[ranked].tolist())
            codes.append(ranked.tolist())
        (one, two), width = bounds, len(bounds[1])
        heap, taken, count, top = [(-one[0] - two[0], 0, 0)], [], 0, one[0] + two[0]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if not count:
                top = -bound
            if j + 1 < width:
                heapq.heappush(heap, (-one[i] - two[j + 1], i, j + 1))
            if not j and i + 1 < len(one):
                heapq.heappush(heap, (-one[i + 1] - two[0], i + 1, 0))
            cell = codes[0][i] * width + codes[1][j]
            begin, end = self.borders[cell], self.borders[cell + 1]
            if end > begin:
                taken.append(self.order[begin:end])
                count += end - begin
            if count >= VISIT_ROWS or (count and not heap):
                yield top + 0.5 + abs(top) * 1e-9, np.concatenate(taken)
                taken, count = [], 0


def _best(scores: np.ndarray, ids: np.ndarray, number: int) -> np.ndarray:
    """Places of the ``number`` highest scores; ties go to the smaller id."""
    if len(scores) > 8 * number:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - number)[len(scores) - number])
        return near[np.lexsort((ids[near], -scores[near]))[:number]]
    return np.lexsort((ids, -scores))[:number]


def search_window(cells: Cells, rows: np.ndarray, ids: np.ndarray, fits: np.ndarray, anchor: np.ndarray, windows: list[tuple[float, float]], number: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores (lowest, highest): ids and scores of the best rows that fit."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
    needed = [low if low <= high else math.inf for low, high in windows]
    for bound, places in cells.visit(anchor):
        if all(bound < least for least in needed):
            break
        places = places[fits[places]]
        scores = inner_products(rows[places], anchor)
        for w, (low, high) in enumerate(windows):
            inside = (scores >= needed[w]) & (scores <= high)
            if not inside.any():
                continue
            new_ids, new_scores = np.concatenate([found[w][0], ids[places[inside]]]), np.concatenate([found[w][1], scores[inside]])
            best = _best(new_scores, new_ids, number)
            found[w] = new_ids[best], new_scores[best]
            if len(best) == number:
                needed[w] = max(low, found[w][1][-1])
    return found


def _search(number: int, lowest_share: int | None):
    """Compare a shard with a block of anchors: best rows of the same label, or of other labels in each positive's window."""

    def run(group: pa.Table) -> pa.Table:
        sought = group.column("anchor").to_numpy()
        label = group.column("label").combine_chunks().dictionary_encode()
        label = (label.combine_chunks() if isinstance(label, pa.ChunkedArray) else label).indices.to_numpy()
        ids, rows = group.column("id").to_numpy(), fixed_point(group.column("vector"), group.column("length")[0].as_py())
        windows = group.column("scores").to_pylist()
        stored, out = np.flatnonzero(~sought), []
        if len(stored):
            own_ids, own_rows, own_label = ids[stored], rows[stored], label[stored]
            cells = Cells(own_rows, group.column("first").to_numpy()[stored], group.column("second").to_numpy()[stored])
            for a in np.flatnonzero(sought):
                if lowest_share is None:
                    fits, ranges = (own_label == label[a]) & (own_ids != ids[a]), [(-math.inf, math.inf)]
                else:
                    fits, ranges = own_label != label[a], [(-(-lowest_share * s // 100), s) for s in windows[a]]
                if fits.any():
                    found = search_window(cells, own_rows, own_ids, fits, rows[a], ranges, number)
                    out += [(ids[a], place, *pair) for place, best in enumerate(found) for pair in zip(*best)]
        columns = list(zip(*out)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], ["anchor_id", "place", "id", "score"])

    return run


def _assign(books: tuple[np.ndarray, np.ndarray], length: int):
    """Name each vector's cell by the nearest codes of its halves; vectors of other lengths share one cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((2, batch.num_rows), np.int32)
            usual = np.flatnonzero(batch.column("length").to_numpy() == length)
            if len(usual):
                rows = fixed_point(batch.column("vector").take(pa.array(usual)), length)
                codes[0, usual] = nearest_code(rows[:, : length // 2], books[0])
                codes[1, usual] = nearest_code(rows[:, length // 2 :], books[1])
            yield pa.record_batch([*batch.columns, pa.array(codes[0]), pa.array(codes[1])], [*batch.schema.names, "first", "second"])

    return run


def build_index(rows: DataFrame) -> DataFrame:
    """Rows (id, label, vector, length, anchor) with their cell and their shard, stored."""
    usual = rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "length").first()
    length, total = (usual.length, usual.n) if usual else (1, 0)
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    picked = rows.where((F.col("length") == length) & (F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= share * (1 << 30)))
    sample = fixed_point(picked.orderBy("id").limit(SAMPLE_ROWS).select("vector").toArrow().column(0), length)
    codes = min(MOST_CODES, max(1, round(math.sqrt(total / CELL_ROWS))))
    sample = sample if len(sample) else np.zeros((1, length))
    books = tuple(fit_codes(half, codes) for half in (sample[:, : length // 2], sample[:, length // 2 :]))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    placed = rows.mapInArrow(_assign(books, length), f"{schema}, first int, second int").checkpoint()
    # At most MOST_CODES squared cells for the usual length, and one for each other length.
    sizes = placed.groupBy("length", "first", "second").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("first", "second")) - F.col("n")
    runs = sizes.select(
        F.col("length").alias("l"), F.col("first").alias("f"), F.col("second").alias("s"),
        F.floor(before / SHARD_ROWS).alias("shard"), F.ceil(F.col("n") / SHARD_ROWS).alias("pieces"),
    )
    same = (F.col("length") == F.col("l")) & (F.col("first") == F.col("f")) & (F.col("second") == F.col("s"))
    piece = F.pmod(F.xxhash64("id"), "pieces")
    return placed.join(F.broadcast(runs), same).withColumn("shard", F.col("shard") + piece).drop("l", "f", "s", "pieces").checkpoint()


def _meet(index: DataFrame, anchors: DataFrame, number: int, lowest_share: int | None) -> DataFrame:
    """Bring each block of anchors together with each shard of its vector length, one task for each pair."""
    blocks = math.ceil(anchors.count() / ANCHOR_ROWS)
    columns = ["length", "shard", "block", "id", "label", "vector", "first", "second", "anchor", "scores"]
    no_scores = F.lit(None).cast("array<bigint>")
    stored = index.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))), "anchor": F.lit(False), "scores": no_scores})
    shards = F.broadcast(index.select(F.col("length").alias("l"), "shard").distinct())
    sought = anchors.drop("shard").join(shards, F.col("length") == F.col("l")).withColumns({"block": F.pmod(F.hash("id"), F.lit(max(blocks, 1))), "anchor": F.lit(True)})
    both = stored.select(columns).unionByName(sought.select(columns))
    return both.groupBy("length", "shard", "block").applyInArrow(_search(number, lowest_share), "anchor_id long, place int, id long, score long")


def mine_negatives(
    rows: DataFrame, anchor: Column, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
    positives: int = POSITIVES, negatives: int = NEGATIVES, lowest_share: int = LOWEST_SHARE,
) -> DataFrame:
    """Hard negatives of the rows where ``anchor`` is true, for each of their positives.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.  A negative scores at least ``lowest_share`` percent of its
    positive's score and no more than that.  A positive without such rows has none.
    """
    usable = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).alias("vector"),
        F.size(vector_column).alias("length"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ).where("id is not null and label is not null and length > 0").where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    index = build_index(usable)
    anchors = index.where("anchor").dropDuplicates(["id"]).withColumn("scores", F.lit(None).cast("array<bigint>")).checkpoint()
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    partners = _meet(index, anchors, positives, None).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives).checkpoint()
    listed = partners.groupBy("anchor_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("scores"))
    searching = anchors.drop("scores").join(listed, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    window = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    found = _meet(index, searching.checkpoint(), negatives, lowest_share).withColumn("order", F.row_number().over(window)).where(F.col("order") <= negatives)
    named = partners.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("order").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
