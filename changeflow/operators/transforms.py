"""Row transforms of the small batch jobs: the equality flag and the JSON collect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equality_flag(df: DataFrame, column: str = "base", flag: str = "base_flag") -> DataFrame:
    """Add ``flag``: true when ``column`` read as a number equals one exactly.

    The text may be a decimal or scientific number with surrounding blanks
    (``1``, ``1.00``, ``01``, ``1e0``, `` 1.0``).  It is read as a decimal with
    36 fractional digits, so ``1.0000001`` is not one; non-numeric text, NaN,
    empty text and NULL give false, never NULL.
    """
    as_decimal = F.expr(f"try_cast(trim(`{column}`) AS DECIMAL(38, 36))")
    return df.withColumn(flag, F.coalesce(as_decimal == F.lit(1), F.lit(False)))


def collect_json_by_key(df: DataFrame, key: str, fields: list[str], out: str = "to_json") -> DataFrame:
    """Per key, the sorted array of each row's compact JSON object of ``fields``.

    NULL fields are left out of each object (a row with all NULL gives ``{}``);
    repeated rows are kept; strings sort by code point, so the array does not
    depend on the shuffle order.
    """
    return df.groupBy(key).agg(F.sort_array(F.collect_list(F.to_json(F.struct(*fields)))).alias(out))
