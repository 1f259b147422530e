"""Shards along a Hilbert curve, so that files can be skipped by several columns at once.

Each dimension is cut into equally filled ranges, which gives every row a cell
of a grid.  The rows are put in the order in which a Hilbert curve visits the
cells, and that order is cut into runs of equal length, one for each shard.
Rows near each other in all dimensions share a shard, so a reader can prune
files by the minimum and maximum of any of them.

A row's place in the order is the number of rows before its bucket plus its
place within the bucket.  A bucket is a slice of one cell, dealt by a hash of
the id; no task sorts more than that, even if one cell holds most rows.

Strings are ranged by their first six bytes.  Nulls share the lowest range.
Rows that repeat an id are told apart only by place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from changeflow.llm.common import whole_row
from changeflow.session import read_table

BITS = 3
SLICES = 256


def _gray(value: int) -> int:
    return value ^ value >> 1


def _flip_axis(cell: int, axes: int) -> int:
    """The axis along which the curve leaves sub-cell ``cell``: trailing ones of its number."""
    return (((cell + 1) & ~cell).bit_length() - 1) % axes


def curve_index(coordinates: list[Column], bits: int) -> Column:
    """Position of a grid cell on the Hilbert curve through ``2**bits`` ranges on each axis.

    From the coarsest bit down, the sub-cell is turned by the curve's entry
    corner and direction there; both follow from the sub-cell's own number.
    """
    axes = len(coordinates)
    corners = range(1 << axes)
    number = F.array(*(F.lit(next(w for w in corners if _gray(w) == c)) for c in corners))
    entry = F.array(*(F.lit(_gray((w - 1) // 2 * 2) if w else 0) for w in corners))
    turn = F.array(*(F.lit(0 if w == 0 else _flip_axis(w - 1 if w % 2 == 0 else w, axes)) for w in corners))
    full = F.lit((1 << axes) - 1)

    def left(value: Column, by: Column) -> Column:
        """``value`` with its axes rotated up by ``by`` places."""
        by = F.pmod(by, F.lit(axes))
        shifted = F.call_function("shiftleft", value, by)
        return shifted.bitwiseOR(F.call_function("shiftright", value, F.lit(axes) - by)).bitwiseAND(full)

    def step(state: Column, bit: Column) -> Column:
        corner = reduce(
            Column.bitwiseOR,
            (
                F.call_function("shiftleft", F.call_function("shiftright", c, bit).bitwiseAND(F.lit(1)), F.lit(i))
                for i, c in enumerate(coordinates)
            ),
        )
        turned = left(corner.bitwiseXOR(state["entry"]), -(state["axis"] + 1))
        cell = F.element_at(number, turned + 1)
        return F.struct(
            (state["index"] * (1 << axes) + cell).alias("index"),
            state["entry"].bitwiseXOR(left(F.element_at(entry, cell + 1), state["axis"] + 1)).alias("entry"),
            F.pmod(state["axis"] + F.element_at(turn, cell + 1) + 1, F.lit(axes)).alias("axis"),
        )

    start = F.struct(F.lit(0).alias("index"), F.lit(0).alias("entry"), F.lit(0).alias("axis"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), start, step, lambda s: s["index"])


def _as_number(df: DataFrame, column: str) -> Column:
    """A double that keeps the column's order; strings count by their first six bytes."""
    if isinstance(df.schema[column].dataType, StringType):
        return F.conv(F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 6)), 12, "0"), 16, 10).cast("double")
    return F.col(column).cast("double")


def curve_shards(rows: DataFrame, dimensions: list[str], id_column: str, shards: int, bits: int = BITS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: equal runs, at most one row apart, along the Hilbert curve.

    Columns of these names are replaced.  ``rows`` is stored once, so it should
    hold the metadata and not the texts.
    """
    numbers = [F.coalesce(_as_number(rows, c), F.lit(float("-inf"))).alias(f"number_{i}") for i, c in enumerate(dimensions)]
    fractions = [k / (1 << bits) for k in range(1, 1 << bits)]
    stored = rows.select(whole_row(rows, "shard", "slot").alias("row"), F.xxhash64(id_column).alias("mix"), F.col(id_column).alias("id"), *numbers).checkpoint()
    cuts = stored.agg(*(F.percentile_approx(f"number_{i}", fractions, 10_000).alias(f"cuts_{i}") for i in range(len(dimensions))))

    def cuts_below(i: int) -> Column:
        return F.size(F.filter(F.col(f"cuts_{i}"), lambda cut: cut < F.col(f"number_{i}"))).alias(f"range_{i}")

    ranges = [cuts_below(i) for i in range(len(dimensions))]
    ranged = stored.join(F.broadcast(cuts)).select("row", "mix", "id", *ranges)
    placed = ranged.select(
        "row",
        "mix",
        "id",
        curve_index([F.col(f"range_{i}") for i in range(len(dimensions))], bits).alias("cell"),
        F.pmod("mix", F.lit(SLICES)).alias("slice"),
    )
    sizes = placed.groupBy("cell", "slice").agg(F.count(F.lit(1)).alias("n"))
    cells = sizes.groupBy("cell").agg(F.sum("n").alias("n"))
    before_cell = cells.select(
        "cell", (F.sum("n").over(Window.orderBy("cell")) - F.col("n")).alias("cell_start"), F.sum("n").over(Window.partitionBy()).alias("total")
    )
    before_slice = sizes.select(
        "cell", "slice", (F.sum("n").over(Window.partitionBy("cell").orderBy("slice")) - F.col("n")).alias("slice_start")
    )
    starts = before_slice.join(before_cell, "cell")
    within = F.row_number().over(Window.partitionBy("cell", "slice").orderBy("mix", "id"))
    ranked = placed.withColumn("place", within - 1).join(starts, ["cell", "slice"])
    place = F.col("cell_start") + F.col("slice_start") + F.col("place")
    shard = F.expr(f"place * {shards} div total").cast("int")
    return (
        ranked.withColumn("place", place)
        .withColumn("shard", shard)
        .select("row.*", "shard", (F.col("place") - F.expr(f"(shard * total + {shards - 1}) div {shards}")).alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Put all documents into shards along source, language and size; shard sizes differ by one row at most."""
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select(
        "doc_id",
        "source",
        "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    placed = curve_shards(rows, ["source", "lang", "size"], "doc_id", shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )
