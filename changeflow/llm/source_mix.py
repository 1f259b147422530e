"""Mix sources to target weights by pivotal dependent rounding.

Every source has a target in words, and each of its documents should be taken
target / source size times.  The whole part is taken outright.  The fraction is
a probability, and dependent rounding settles it: two open documents exchange
probability, in inverse proportion to their sizes, until one of them is taken
or left.  The other goes on to the next document.  Each exchange keeps the
words expected, so a source ends within one document of its target.

The exchanges run as a tree.  Documents are settled in small groups, one
document of each group stays open, and these meet in the next level's groups.
All random numbers are hashes of the seed, the id and the level, so a rerun
takes the same documents.  Rows that repeat an id are settled alike a document
each.  A null source is a source of its own, sorted last; a null text has no
words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.common import broadcast_if_small, fresh, whole_row
from changeflow.session import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
GROUP_ROWS = 64
SURE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    Sources in code-point order take the weights in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source's
    size; what is cut off goes to the others by weight.  In order of cap per
    weight the capped sources come first, so one running sum finds the level.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))).withColumn(
        "cap", (F.col("source_size") * most).cast("double")
    )
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.encode("source", "UTF-8"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left_words = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    leveled = weighed.withColumn("level", left_words / left_weight).withColumn("place", F.row_number().over(filling))
    is_open = F.col("level") * F.col("weight") <= F.col("cap")
    first_open = F.min(F.when(is_open, F.struct("place", "level"))).over(everything)["level"]
    target = F.least("cap", F.coalesce(first_open, F.lit(float("inf"))) * F.col("weight"))
    return leveled.withColumn("target", target).select("source", "source_size", "target")


def _uniform(seed: int, *parts: Column) -> Column:
    """A number in [0, 1) that depends on nothing but its arguments."""
    return F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(1 << 52)) / float(1 << 52)


def _exchange(open_row: Column, row: Column) -> Column:
    """Let two documents exchange probability until one is settled: (settled row, open row)."""
    p, q = open_row["p"], row["p"]
    a, b = open_row["size"], row["size"]
    up = F.least((1 - p) * a, q * b)
    down = F.least(p * a, (1 - q) * b)
    moved = F.when(row["u"] * (up + down) < down, up).otherwise(-down)
    first, second = _set(open_row, p + moved / a), _set(row, q - moved / b)
    done = F.least(first["p"], 1 - first["p"]) <= F.least(second["p"], 1 - second["p"])
    return F.struct(F.when(done, first).otherwise(second).alias("settled"), F.when(done, second).otherwise(first).alias("open"))


def _set(row: Column, p: Column) -> Column:
    return F.struct(row["key"].alias("key"), row["u"].alias("u"), row["size"].alias("size"), p.alias("p"), row["row"].alias("row"))


def _settle(groups: DataFrame, schema: str) -> DataFrame:
    """Fold each group's array ``rows``: the settled ones, and the one that stays open."""
    start = F.struct(F.expr(f"cast(array() as array<{schema}>)").alias("settled"), F.col("rows")[0].alias("open"))

    def step(state: Column, row: Column) -> Column:
        pair = F.transform(F.array(F.struct(state["open"].alias("a"), row.alias("b"))), lambda x: _exchange(x["a"], x["b"]))[0]
        return F.transform(
            F.array(pair),
            lambda x: F.struct(F.concat(state["settled"], F.array(x["settled"])).alias("settled"), x["open"].alias("open")),
        )[0]

    rest = F.slice("rows", F.lit(2), F.greatest(F.size("rows") - 1, F.lit(0)))
    return groups.withColumn("state", F.aggregate(rest, start, step)).drop("rows")


def round_copies(rows: DataFrame, id_column: str, seed: int = 0) -> DataFrame:
    """Settle ``expected`` copies of each row to whole ones: ``rows`` with a column ``copies``.

    A column of that name is replaced.  ``rows`` has the columns source, size and expected.  It is stored once, so
    it should hold no texts.
    """
    whole = F.floor(F.col("expected") + SURE)
    stored = rows.select(
        whole_row(rows, "copies").alias("row"),
        F.col("source").alias("source"),
        whole.alias("whole"),
        F.greatest(F.col("expected") - whole, F.lit(0.0)).alias("p"),
        F.col("size").cast("double").alias("size"),
        F.xxhash64(F.lit(seed), id_column).alias("key"),
    ).checkpoint()
    is_open = (F.col("p") > SURE) & (F.col("size") > 0)
    done = stored.where(~is_open).select("row.*", F.col("whole").alias("copies"))
    level = stored.where(is_open)
    most = level.groupBy("source").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    depth, groups = 0, 1
    while groups * GROUP_ROWS < most:
        groups *= GROUP_ROWS // 2
    level = level.select(
        "source",
        F.struct("key", _uniform(seed, "key", F.lit(0)).alias("u"), "size", "p", F.struct("row", "whole").alias("row")).alias("one"),
        F.pmod("key", F.lit(groups)).alias("group"),
    )
    schema = level.schema["one"].dataType.simpleString()
    while True:
        grouped = level.groupBy("source", "group").agg(F.array_sort(F.collect_list("one")).alias("rows"))
        settled = _settle(grouped, schema).checkpoint()
        taken = F.inline(F.transform("state.settled", lambda x: F.struct(x["row"].alias("it"), F.round(x["p"]).cast("long").alias("more"))))
        done = done.unionByName(settled.select(taken).select("it.row.*", (F.col("it.whole") + F.col("more")).alias("copies")))
        one = F.col("state.open")
        if groups == 1:
            last = (_uniform(seed, one["key"], F.lit(-1)) < one["p"]).cast("long")
            return done.unionByName(settled.select(one["row"]["row"].alias("row"), (one["row"]["whole"] + last).alias("copies")).select("row.*", "copies"))
        depth, groups = depth + 1, max(groups // (GROUP_ROWS // 2), 1)
        renewed = F.struct(
            one["key"].alias("key"), _uniform(seed, one["key"], F.lit(depth)).alias("u"), one["size"].alias("size"), one["p"].alias("p"), one["row"].alias("row")
        )
        level = settled.select("source", renewed.alias("one"), F.pmod("group", F.lit(groups)).alias("group"))


def plan_mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 0) -> DataFrame:
    """How often the mix takes each document: id, source, size, source_size, target, copies."""
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    joined = rows.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select("r.*", "source_size", "target")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return round_copies(joined.withColumn("expected", expected), "id", seed).drop("expected")


def mix_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them.

    Rows that repeat an id are all taken as often as the one taken most.
    """
    plan = plan_mix(docs, id_column, text_column, source_column, seed)
    id_name, copies = fresh(docs, "mix_id"), fresh(docs, "mix_copies")
    taken = plan.where("copies > 0").groupBy(F.col("id").alias(id_name)).agg(F.max("copies").cast("int").alias(copies)).checkpoint()
    joined = docs.join(broadcast_if_small(taken, 24), F.col(id_column).eqNullSafe(F.col(id_name)))
    return joined.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes from every document, with its source's size and target."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
