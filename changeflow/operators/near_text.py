"""Find pairs of rows whose texts differ by a few characters, without comparing all pairs.

Two texts are at most ``d`` edits apart only if they become equal when up to ``d``
characters are deleted from each.  So rows with near texts share a *variant*: the
text with up to ``d`` characters left out.  Pairs are sought among rows that share
a variant of the first text.  If more than ``CROWDED`` rows do, as with a
placeholder address, they must share one of the second text as well.  Each pair
found is then measured.

A row has about as many variants as its text has characters, which size estimates
do not see.  Joins of variants are therefore always shuffled, never broadcast.  The
variants are made and shuffled once, with a number in place of the texts, as most of
them belong to one row only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CROWDED = 64
SHUFFLED = "merge"


def variants(text: Column, distance: int) -> Column:
    """Hashes of the text with up to ``distance`` characters left out, each once."""
    found = F.array(text)
    for _ in range(distance):
        shorter = F.transform(found, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t)))))
        found = F.array_union(found, F.flatten(shorter))
    return F.array_distinct(F.transform(found, lambda t: F.xxhash64(t)))


def near_pairs(rows: DataFrame, key: str, first: str, second: str, distance: int = 1, crowded: int = CROWDED) -> DataFrame:
    """Pairs of different keys whose ``first`` and ``second`` are both at most ``distance`` edits apart.

    Columns: key_a (the smaller), key_b, first_distance, second_distance.  Keys
    are unique.  Rows with a null or empty text are in no pair.
    """
    texts = rows.select(F.col(key).alias("key"), F.col(first).alias("first"), F.col(second).alias("second")).where("first <> '' and second <> ''")
    # Equal texts are compared once, whatever the number of keys that hold them.
    groups = texts.select("first", "second").distinct().withColumn("group", F.monotonically_increasing_id()).checkpoint()
    keyed = groups.select("group", F.explode(variants(F.col("first"), distance)).alias("variant"))
    sized = keyed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("variant"))).where("n > 1")
    shared = sized.hint(SHUFFLED).join(groups.hint(SHUFFLED), "group")
    others = F.when(F.col("n") > crowded, variants(F.col("second"), distance)).otherwise(F.array(F.lit(0).cast("long")))
    blocks = shared.select("variant", F.explode(others).alias("other"), "first", "second")
    sides = [blocks.select("variant", "other", F.col("first").alias(f"first_{s}"), F.col("second").alias(f"second_{s}")) for s in "ab"]
    both = sides[0].hint(SHUFFLED).join(sides[1].hint(SHUFFLED), ["variant", "other"])
    measured = [F.levenshtein(F.col(f"{c}_a"), F.col(f"{c}_b"), distance).alias(f"{c}_distance") for c in ("first", "second")]
    ordered = F.struct("first_a", "second_a") < F.struct("first_b", "second_b")
    names = ["first_a", "second_a", "first_b", "second_b"]
    close = both.where(ordered).select(*names, *measured).where("first_distance >= 0 and second_distance >= 0").distinct()
    turned = close.select(F.col("first_b").alias("first_a"), F.col("second_b").alias("second_a"), F.col("first_a").alias("first_b"), F.col("second_a").alias("second_b"), "first_distance", "second_distance")
    zero = F.lit(0)
    same = groups.select(F.col("first").alias("first_a"), F.col("second").alias("second_a"), F.col("first").alias("first_b"), F.col("second").alias("second_b"), zero.alias("first_distance"), zero.alias("second_distance"))
    links = close.unionByName(turned).unionByName(same)
    ends = [texts.select(F.col("key").alias(f"key_{s}"), F.col("first").alias(f"first_{s}"), F.col("second").alias(f"second_{s}")) for s in "ab"]
    pairs = links.join(ends[0].hint(SHUFFLED), ["first_a", "second_a"]).join(ends[1].hint(SHUFFLED), ["first_b", "second_b"])
    return pairs.where("key_a < key_b").select("key_a", "key_b", "first_distance", "second_distance")
