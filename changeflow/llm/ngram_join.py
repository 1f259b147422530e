"""Join texts whose sets of word n-grams have a Jaccard similarity above a threshold.

The join finds every link, in these steps:

1. Texts with the same set fold into one, named by a hash of the set.
2. The sets that hold each n-gram are counted.  Linked sets must share one of the
   first ``(1 - threshold)`` of their n-grams in any order that holds for all
   texts.  The order here goes by these counts, so n-grams of one set come first
   and common passages last.  A set with many n-grams of its own is out at once.
   Sets that share one of the first n-grams, and are near enough in size, fall
   into one tile.
3. A tile with many n-grams is cut into bands of similar size and these into
   blocks.  Each pair of blocks in the same or the next band is one task, which
   compares only sets of different blocks.
4. Hashed bitmaps bound the overlap of two sets from above.  A first pass over
   the tiles ships bitmaps alone and splits the tiles into sets that could be
   linked.  Only these ship their sorted arrays, and only pairs that pass the
   bound and are not yet in one group have them intersected.

Texts with fewer words than ``length`` count as one n-gram; texts without words
(null ones too) link with nothing.  n-grams and sets are told apart by 64-bit
hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import broadcast_if_small, limit_batches, release_memory, text_chunks
from changeflow.llm.components import components, join_labels
from changeflow.llm.words import mix, shingle_sets, word_hashes
from changeflow.session import read_table

LENGTH = 5
PERCENT = 75
REPEATED_ROWS = 1 << 18
"""Most n-grams that count as frequent without a list of the sets that hold them; this affects speed and not the result."""
SLICE_NGRAMS = 1 << 20
"""N-grams whose holders one task counts."""
COUNTED_NGRAMS = 1 << 20
"""N-grams that a task holds while it looks for repeated ones, and while it deals them."""
MOST_SETS = 1 << 16
"""Most sets that a task deals in one run."""
BITMAP_NGRAMS = 1 << 23
ARRAY_NGRAMS = 1 << 20
"""N-grams in a block of sets when bitmaps are compared, and when sorted arrays are."""


def _sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """The sorted n-gram hashes of each text."""
    release_memory()
    return [s for _, _, data, offsets in text_chunks(texts) for s in shingle_sets(*word_hashes(data, offsets), length)]


def _name(ngrams: np.ndarray) -> int:
    """A signed 64-bit name of a set."""
    place = mix(np.arange(len(ngrams), dtype=np.uint64))
    return int(mix(np.array([(ngrams * (place | np.uint64(1))).sum() + np.uint64(len(ngrams))], np.uint64)).view(np.int64)[0])


def _describe(length: int):
    """Per text, its set's name and size; and the n-grams that several of a task's sets hold, counted in runs of bounded size."""
    names = ["id", "name", "size", "ngram"]

    def repeated(sets: dict[int, np.ndarray], kind: pa.DataType) -> pa.RecordBatch:
        ngrams, seen = np.unique(np.concatenate(list(sets.values())), return_counts=True)
        ngrams, seen = ngrams[seen > 2].view(np.int64), seen[seen > 2]
        return pa.record_batch([pa.nulls(len(ngrams), kind), pa.nulls(len(ngrams), pa.int64()), pa.array(seen, pa.int64()), pa.array(ngrams)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        different: dict[int, np.ndarray] = {}
        held, kind = 0, pa.int64()
        for batch in batches:
            kind = batch.column("id").type
            sets = _sets(batch.column("text"), length)
            own = [_name(s) if len(s) else None for s in sets]
            yield pa.record_batch([batch.column("id"), pa.array(own, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.nulls(len(sets), pa.int64())], names)
            different.update((name, s) for name, s in zip(own, sets) if name is not None)
            held += sum(map(len, sets))
            if held > COUNTED_NGRAMS:
                yield repeated(different, kind)
                different, held = {}, 0
        if different:
            yield repeated(different, kind)

    return run


def _frequent(counts: DataFrame) -> np.ndarray:
    """The most repeated n-grams, sorted; as many as fit ``REPEATED_ROWS``."""
    totals = counts.groupBy("ngram").agg(F.sum("size").alias("n")).checkpoint()
    level = F.floor(F.log2("n") * 4)
    least, rows = None, 0
    for row in totals.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        rows += row["count"]
        if rows > REPEATED_ROWS:
            break
        least = row["level"]
    if least is None:
        return np.empty(0, np.uint64)
    return np.sort(totals.where(level >= least).select("ngram").toArrow().column(0).to_numpy().view(np.uint64))


def _packed(rows: np.ndarray, owner: np.ndarray, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Order n-grams by ``rows`` and pack them: the order, the different rows, and for each its owners and n-grams.

    An owner is a set's place in its run, in two bytes; an n-gram has 40 bits.
    """
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]][: len(rows)])
    data = [owner[order].astype("<u2"), ngrams[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]]
    return order, rows[starts], [_cut(x, starts) for x in data]


def _cut(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of each run of ``values``."""
    return pa.array([values[i:j].tobytes() for i, j in zip(starts, np.r_[starts[1:], len(values)])], pa.binary())


def _unpacked(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, the owner and the n-gram of everything packed."""
    owners = [np.frombuffer(x.as_py(), "<u2") for x in group.column("owners")]
    ngrams = np.frombuffer(b"".join(group.column("ngrams").to_pylist()), np.uint8).reshape(-1, 5)
    wide = np.zeros((len(ngrams), 8), np.uint8)
    wide[:, :5] = ngrams
    return np.repeat(np.arange(len(owners)), [len(x) for x in owners]), np.concatenate([np.empty(0, "<u2"), *owners]), wide.view("<u8").ravel()


PACKED = ["slice", "home", "owners", "ngrams", "marks", "sets"]
PACKED_SCHEMA = "slice long, home long, owners binary, ngrams binary, marks binary, sets binary"
SET = np.dtype([("name", "<i8"), ("size", "<i4"), ("rest", "<i4")])


def _deal(length: int, percent: int, frequent, bits: int):
    """Deal the n-grams of each set to 2**``bits`` slices of the hash range.

    Frequent n-grams come last in the order, so a set deals them only if it has
    too few others.  ``rest`` is the number of first n-grams less those dealt.

    A task deals its sets in runs.  What is known of a run's sets goes out once,
    through any slice, so that an n-gram only carries the place of its set.
    """

    def dealt(home: int, sets: list[tuple[int, int, int]], ngrams: list[np.ndarray]) -> pa.RecordBatch:
        owner, ngrams = np.repeat(np.arange(len(sets)), [len(x) for x in ngrams]), np.concatenate(ngrams)
        part = (ngrams >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32) if bits else np.zeros(len(ngrams), np.uint16)
        _, slices, packed = _packed(part, owner, ngrams << np.uint64(bits) >> np.uint64(24))
        through = int(mix(np.array([home], np.uint64))[0]) % (1 << bits)
        columns = [pa.array([*slices.tolist(), through], pa.int64()), pa.array([home] * (len(slices) + 1), pa.int64())]
        columns += [pa.array([*x.to_pylist(), None], pa.binary()) for x in packed]
        columns += [pa.nulls(len(slices) + 1, pa.binary()), pa.array([None] * len(slices) + [np.array(sets, SET).tobytes()], pa.binary())]
        return pa.record_batch(columns, PACKED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = frequent.value, set()
        home, held, sets, ngrams = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            for s in _sets(batch.column("text"), length):
                if not len(s) or (name := _name(s)) in seen:
                    continue
                seen.add(name)
                taken = len(s) - -(-percent * len(s) // 100) + 1
                late = common[np.minimum(np.searchsorted(common, s), len(common) - 1)] == s if len(common) else np.zeros(len(s), bool)
                own = np.concatenate([s[~late], s[late][: max(0, taken - int((~late).sum()))]])
                sets.append((name, len(s), taken - len(own)))
                ngrams.append(own)
                held += len(own)
                if held >= COUNTED_NGRAMS or len(sets) == MOST_SETS:
                    yield dealt(home, sets, ngrams)
                    home, held, sets, ngrams = home + 1, 0, [], []
        if sets:
            yield dealt(home, sets, ngrams)

    return run


def _count_holders(frequent, bits: int):
    """Send the n-grams of a slice that several sets hold back to these sets, marked by how many do; frequent ones get the last mark.

    Copies of a text in different runs count as several sets.
    """

    def run(group: pa.Table) -> pa.Table:
        release_memory()
        known = group.filter(pc.is_valid(group.column("sets")))
        group = group.filter(pc.is_null(group.column("sets")))
        if not len(group):
            return known
        row, owner, ngrams = _unpacked(group)
        order = np.argsort(ngrams, kind="stable")
        row, owner, ngrams = row[order], owner[order], ngrams[order]
        starts = np.flatnonzero(np.r_[True, ngrams[1:] != ngrams[:-1]])
        holders = np.diff(np.r_[starts, len(ngrams)])
        marks = np.minimum(254, np.ceil(np.log2(holders) * 8)).astype(np.uint8)
        common = frequent.value
        here = int(group.column("slice")[0].as_py())
        common = common[common >> np.uint64(64 - bits) == here] if bits else common
        marks[np.isin(ngrams[starts], common << np.uint64(bits) >> np.uint64(24))] = 255
        several = np.repeat(holders > 1, holders)
        marks = np.repeat(marks, holders)[several]
        order, rows, packed = _packed(row[several], owner[several], ngrams[several])
        marked = _cut(marks[order], np.searchsorted(row[several][order], rows))
        homes = group.column("home").to_numpy()[rows]
        shared = pa.table([pa.array([here] * len(rows), pa.int64()), pa.array(homes, pa.int64()), *packed, marked, pa.nulls(len(rows), pa.binary())], PACKED)
        return pa.concat_tables([known.cast(shared.schema), shared])

    return run


def _first_ngrams(slices: int):
    """The first n-grams of the sets of one run, packed for ``_chain``: unique ones are gone, the others go by the number of their holders."""

    def run(group: pa.Table) -> pa.Table:
        release_memory()
        sets = np.frombuffer(b"".join(group.column("sets").drop_null().to_pylist()), SET)
        group = group.filter(pc.is_null(group.column("sets")))
        row, owner, ngrams = _unpacked(group)
        marks = np.frombuffer(b"".join(group.column("marks").to_pylist()), np.uint8)
        ngrams = group.column("slice").to_numpy().astype(np.uint64)[row] << np.uint64(40) | ngrams
        order = np.lexsort((ngrams, marks, owner))
        ngrams, owner = ngrams[order], owner[order]
        held = np.bincount(owner, minlength=len(sets))
        place = np.arange(len(owner)) - np.repeat(np.cumsum(held) - held, held)
        first = place < (sets["rest"] + held)[owner]
        ngrams, owner = ngrams[first], owner[first]
        part = (mix(ngrams) % np.uint64(slices)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        part, ngrams, owner = part[order], ngrams[order], owner[order]
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
        packed = [_cut(x, starts) for x in (ngrams, sets["name"][owner], sets["size"][owner])]
        return pa.table([pa.array(part[starts], pa.int64()), *packed], ["slice", "ngrams", "names", "sizes"])

    return run


def _chain(percent: int):
    """Link the sets that share an n-gram of their heads, each with the next larger one if near enough in size."""

    def run(group: pa.Table) -> pa.Table:
        release_memory()
        ngrams, names, sizes = (
            np.frombuffer(b"".join(group.column(c).to_pylist()), kind) for c, kind in (("ngrams", np.uint64), ("names", np.int64), ("sizes", np.int32))
        )
        order = np.argsort(ngrams, kind="stable")
        same = ngrams[order][1:] == ngrams[order][:-1]
        order = order[np.r_[same, False] | np.r_[False, same]] if len(order) > 1 else order[:0]
        order = order[np.lexsort((names[order], sizes[order], ngrams[order]))]
        ngrams, names, sizes = ngrams[order], names[order], sizes[order].astype(np.int64)
        linked = (ngrams[1:] == ngrams[:-1]) & (names[1:] != names[:-1]) & (100 * sizes[:-1] >= percent * sizes[1:])
        ids, index = np.unique(np.r_[names[:-1][linked], names[1:][linked]], return_inverse=True)
        labels = np.arange(len(ids))
        join_labels(labels, *np.split(index, 2))
        return pa.table({"src": ids, "dst": ids[labels]})

    return run


def _bitmap(ngrams: np.ndarray) -> np.ndarray:
    """A set's hashed bitmap, with at least four bits for each n-gram; the length is a power of two."""
    bits = np.zeros(max(512, 1 << (4 * len(ngrams) - 1).bit_length()), np.uint8)
    bits[(ngrams & np.uint64(len(bits) - 1)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.uint64)


def possible_pairs(sizes: np.ndarray, bitmaps: list[np.ndarray], labels: np.ndarray, percent: int, sides: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, in order of size, the later sets that could reach the threshold and have another label.

    Sets of side 0 or 1 meet only those of the other side; sets of side -1 meet all.

    A bit that only one set has stands for an n-gram that the other lacks, which
    bounds the overlap.  Bitmaps of twice the length are folded for the comparison.
    """
    widths = np.array([len(b) for b in bitmaps])
    for width in np.unique(widths):
        near = np.flatnonzero((widths == width) | (widths == 2 * width))
        table = np.stack([b if len(b) == width else b[:width] | b[width:] for b in map(bitmaps.__getitem__, near)])
        ends = np.searchsorted(sizes[near], 100 * sizes[near] // percent, side="right")
        for k in range(int((widths == width).sum())):
            i = near[k]
            later = near[k + 1 : ends[k]]
            at = k + 1 + np.flatnonzero((labels[later] != labels[i]) & ((sides[later] != sides[i]) | (sides[i] < 0)))
            others = near[at]
            only_one = np.bitwise_count(table[k] & ~table[at]).sum(1, dtype=np.int64)
            only_other = np.bitwise_count(table[at] & ~table[k]).sum(1, dtype=np.int64)
            most = np.minimum(sizes[i] - only_one, sizes[others] - only_other)
            others = others[100 * most >= percent * (sizes[i] + sizes[others] - most)]
            if len(others):
                yield int(i), others


def _labelled(names: np.ndarray, labels: np.ndarray) -> pa.Table:
    """A link to the group's first member for each other member."""
    joined = labels != np.arange(len(labels))
    return pa.table({"src": names[joined], "dst": names[labels[joined]]})


def _sift(percent: int):
    """Group the sets of one task that could be linked, by their bitmaps alone."""

    def run(group: pa.Table) -> pa.Table:
        release_memory()
        group = group.sort_by([("size", "ascending"), ("name", "ascending")])
        labels = np.arange(len(group))
        bitmaps = [np.frombuffer(b.as_py(), np.uint64) for b in group.column("signature")]
        for i, others in possible_pairs(group.column("size").to_numpy(), bitmaps, labels, percent, group.column("side").to_numpy()):
            join_labels(labels, np.full(len(others), i), others)
        return _labelled(group.column("name").to_numpy(), labels)

    return run


def _verify(percent: int):
    """Group the sets of one task by links, from their sorted arrays."""

    def run(group: pa.Table) -> pa.Table:
        release_memory()
        group = group.sort_by([("size", "ascending"), ("name", "ascending")])
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in group.column("signature")]
        sizes, labels = group.column("size").to_numpy(), np.arange(len(group))
        for i, others in possible_pairs(sizes, [_bitmap(s) for s in sets], labels, percent, group.column("side").to_numpy()):
            for j in others.tolist():
                if labels[j] != labels[i]:
                    at = np.minimum(np.searchsorted(sets[j], sets[i]), len(sets[j]) - 1)
                    shared = int((sets[j][at] == sets[i]).sum())
                    if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                        join_labels(labels, np.array([i]), np.array([j]))
        return _labelled(group.column("name").to_numpy(), labels)

    return run


def _signatures(length: int, sign):
    """What ``sign`` makes of each text's sorted n-grams, as bytes, with the set's name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in _sets(batch.column("text"), length) if len(s)]
            names, signed = pa.array([_name(s) for s in sets], pa.int64()), pa.array([sign(s).tobytes() for s in sets], pa.binary())
            yield pa.record_batch([names, signed], ["name", "signature"])

    return run


def _compare(texts: DataFrame, members: DataFrame, percent: int, signatures, block: int, compare) -> DataFrame:
    """Run ``compare`` on the members of each tile; return the components of the links found."""
    wanted = texts.join(broadcast_if_small(members.select("id").distinct(), 16), "id", "left_semi")
    signed = wanted.select("text").mapInArrow(signatures, "name long, signature binary")
    tasks = _tasks(members.select("name", "size", "tile"), percent, block).checkpoint()
    dealt = signed.join(broadcast_if_small(tasks, 64), "name")
    return components(dealt.groupBy("tile", "task").applyInArrow(compare, "src long, dst long"))


def _with_tiles(holders: DataFrame, joined: DataFrame) -> DataFrame:
    """The members of all components, with the component as their tile."""
    every = joined.unionByName(joined.select(F.col("component").alias("id"), "component").distinct())
    return holders.join(every.select(F.col("id").alias("name"), F.col("component").alias("tile")), "name").checkpoint()


def _tasks(members: DataFrame, percent: int, block: int) -> DataFrame:
    """Deal (name, size, tile) to tasks of about ``block`` n-grams: a row for each task that a set takes part in.

    ``side`` tells the two blocks of a task apart; it is -1 if there is only one.
    """
    width = math.log(100 / percent)
    banded = members.withColumn("band", F.floor(F.log("size") / width).cast("int"))
    whole = members.groupBy("tile").agg(F.sum("size").alias("total"))
    small = F.col("total") <= block
    blocks = banded.groupBy("tile", "band").agg(F.ceil(F.sum("size") / block).cast("int").alias("blocks"))
    around = [
        blocks.select("tile", (F.col("band") - step).alias("band"), F.col("blocks").alias(name))
        for step, name in ((0, "blocks"), (1, "above"), (-1, "below"))
    ]
    dealt = banded.join(whole, "tile")
    for side in around:
        dealt = dealt.join(side, ["tile", "band"], "left")
    own = F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int")

    def pairs(count: str, low: int) -> Column:
        """Tasks with each block of the same (0), next (1) or last (-1) band."""
        steps = F.sequence(F.lit(0), F.coalesce(count, F.lit(0)) - 1)
        band = F.col("band") + min(low, 0)

        def task(other: Column) -> Column:
            first, second = (own, other) if low > 0 else (other, own)
            side = F.lit(0 if low > 0 else 1)
            if low == 0:
                first, second = F.least(own, other), F.greatest(own, other)
                side = F.when(own == other, F.lit(-1)).otherwise((own > other).cast("int"))
            return F.struct(band.alias("band"), F.lit(abs(low)).alias("step"), first.alias("first"), second.alias("second"), side.alias("side"))

        return F.when(F.coalesce(count, F.lit(0)) > 0, F.transform(steps, task)).otherwise(F.array().cast("array<struct<band:int,step:int,first:int,second:int,side:int>>"))

    one = F.array(F.struct(*[F.lit(0).alias(c) for c in ("band", "step", "first", "second")], F.lit(-1).alias("side")))
    every = F.concat(pairs("blocks", 0), pairs("above", 1), pairs("below", -1))
    tasks = dealt.select("name", "size", "tile", F.explode(F.when(small, one).otherwise(every)).alias("task"))
    return tasks.select("name", "size", "tile", F.col("task").dropFields("side").alias("task"), "task.side")


def group_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, percent: int = PERCENT) -> DataFrame:
    """For each row of ``docs``: id, n_shingles, component_id.

    Two texts link when ``100 * shared >= percent * all`` of their n-grams;
    component_id is the smallest id that links lead to.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    described = texts.mapInArrow(_describe(length), f"id {kind}, name long, size long, ngram long").checkpoint()
    rows = described.where("ngram is null").select("id", "name", "size")
    frequent = spark.sparkContext.broadcast(_frequent(described.where("ngram is not null").select("ngram", "size")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(total, 1) / SLICE_NGRAMS)))
    dealt = texts.select("text").mapInArrow(_deal(length, percent, frequent, bits), PACKED_SCHEMA)
    shared = dealt.groupBy("slice").applyInArrow(_count_holders(frequent, bits), PACKED_SCHEMA)
    slices = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << bits)
    heads = shared.groupBy("home").applyInArrow(_first_ngrams(slices), "slice long, ngrams binary, names binary, sizes binary")
    joined = components(heads.groupBy("slice").applyInArrow(_chain(percent), "src long, dst long"))
    holders = rows.where("name is not null").groupBy("name").agg(F.min("id").alias("id"), F.first("size").alias("size"))
    members = _with_tiles(holders, joined)
    joined = _compare(texts, members, percent, _signatures(length, _bitmap), BITMAP_NGRAMS, _sift(percent))
    members = _with_tiles(holders, joined)
    joined = _compare(texts, members, percent, _signatures(length, np.asarray), ARRAY_NGRAMS, _verify(percent))
    named = rows.join(joined.withColumnRenamed("id", "name"), "name", "left").withColumn("group", F.coalesce("component", "name"))
    least = named.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return named.join(least, "group", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group; rows that repeat it stay together, as do rows without an id."""
    groups = group_texts(docs, id_column, text_column)
    dropped = groups.where(F.col("component_id") != F.col(id_column)).select(id_column).distinct().checkpoint()
    return docs.join(broadcast_if_small(dropped, 16), id_column, "left_anti").select(*docs.columns)


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents by five-word shingles, at a similarity of 0.75 or more."""
    return group_texts(read_table(spark, data_dir, "documents"))
