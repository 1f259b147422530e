"""Change-aware upsert of one batch into a keyed table, and its change feed.

One join of the accepted source rows with their matching target rows
classifies every source row; the next snapshot and the change feed are both
projections of it, so lineage ids are evaluated once per row.

Actions (per joined row):

========== ====================================== ==============================
action     when                                   resulting row
========== ====================================== ==============================
insert     source key is NULL or not in target    source values and lineage
update     matched and any compared value differs source values, NULLs included,
                                                  and the new lineage
unchanged  matched, no compared value differs     target row, old lineage
retained   target row not matched by the source   target row
========== ====================================== ==============================

Keys match as exact text with ``=``, so a NULL key never matches: NULL-key
source rows are always inserted as new rows and NULL-key target rows are
always retained.  Source rows must have unique non-NULL keys (see
:mod:`changeflow.operators.quarantine`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.compare import changed
from changeflow.operators.sizing import CHECK, broadcast_side
from changeflow.model import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    UPDATE_POSTIMAGE,
    UPDATE_PREIMAGE,
)

ACTION = "_action"
INSERTED, UPDATED, UNCHANGED, RETAINED, REJECTED = "insert", "update", "unchanged", "retained", "rejected"
SRC, TGT = "_s", "_t"


def match_source(
    target: DataFrame,
    source: DataFrame,
    key: str,
    compare_cols: list[str],
    broadcast: str = CHECK,
) -> DataFrame:
    """Classify every source row against the target.

    Only target rows whose key occurs in the source are pulled (a semi join on
    the source's keys, broadcast when their count is bounded), so a large target
    is scanned but not shuffled for a small batch.  The output has ``_s`` (the
    source row as a struct), ``_t`` (the matching target row, NULL when none)
    and ``_action`` (insert, update or unchanged).
    """
    types = {f.name: f.dataType for f in source.schema.fields}
    keys = source.where(F.col(key).isNotNull()).select(F.col(key).alias("_mk")).distinct()
    keys = broadcast_side(keys, broadcast)
    matched = target.join(keys, target[key] == keys["_mk"], "left_semi")
    t = matched.select(F.col(key).alias("_tk"), F.struct(*target.columns).alias(TGT))
    s = source.select(F.col(key).alias("_sk"), F.struct(*source.columns).alias(SRC))
    joined = s.join(t, F.col("_sk") == F.col("_tk"), "left_outer")
    diff = changed(
        [F.col(SRC)[c] for c in compare_cols],
        [F.col(TGT)[c] for c in compare_cols],
        [types.get(c) for c in compare_cols],
    )
    action = (
        F.when(F.col(TGT).isNull(), F.lit(INSERTED))
        .when(diff, F.lit(UPDATED))
        .otherwise(F.lit(UNCHANGED))
    )
    return joined.select(TGT, SRC, action.alias(ACTION))


def _is_written(action: Column) -> Column:
    return action.isin(INSERTED, UPDATED)


def written_rows(joined: DataFrame, out_schema: T.StructType, write_cols: list[str]) -> DataFrame:
    """Inserted and updated rows as stored: written columns from the source, the
    target's other columns kept on update and NULL on insert."""
    write = {c.lower() for c in write_cols}
    cols = []
    for f in out_schema.fields:
        value = F.col(SRC)[f.name] if f.name.lower() in write else F.col(TGT)[f.name]
        cols.append(value.cast(f.dataType).alias(f.name))
    return joined.where(_is_written(F.col(ACTION))).select(*cols)


def apply_classified(
    target: DataFrame,
    joined: DataFrame,
    key: str,
    write_cols: list[str],
    broadcast: str = CHECK,
) -> DataFrame:
    """The target after a classified batch (see :func:`match_source`).

    ``write_cols`` are taken from the source on insert and update; the target's
    other columns are kept on update and are NULL on insert.  The result is
    ``target ANTI JOIN updated keys`` plus the written rows; the updated keys
    are a subset of the batch's keys and are broadcast under ``broadcast``.
    """
    written = written_rows(joined, target.schema, write_cols)
    updated = broadcast_side(joined.where(F.col(ACTION) == UPDATED).select(F.col(SRC)[key].alias("_uk")), broadcast)
    kept = target.join(updated, target[key] == updated["_uk"], "left_anti")
    return kept.unionByName(written)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    compare_cols: list[str],
    write_cols: list[str] | None = None,
    broadcast: str = CHECK,
) -> DataFrame:
    """Insert new keys, update matched rows whose compared columns changed, keep the rest.

    ``write_cols`` (default: every source column) are taken from the source on
    insert and update.  Source columns outside the target are dropped.
    """
    joined = match_source(target, source, key, compare_cols, broadcast)
    return apply_classified(target, joined, key, write_cols or source.columns, broadcast)


def change_rows(
    joined: DataFrame,
    out_schema: T.StructType,
    version: Column | int,
    timestamp: Column | None = None,
    write_cols: list[str] | None = None,
) -> DataFrame:
    """The change feed of a merge: ``insert`` rows, and an ``update_preimage`` /
    ``update_postimage`` pair for each updated row, with version and time."""
    write = {c.lower() for c in (write_cols or out_schema.fieldNames())}
    version = F.lit(version) if isinstance(version, int) else version
    timestamp = F.current_timestamp() if timestamp is None else timestamp

    def image(kind: str, new: bool) -> Column:
        fields = []
        for f in out_schema.fields:
            if new and f.name.lower() in write:
                v = F.col(SRC)[f.name]
            else:
                v = F.col(TGT)[f.name]
            fields.append(v.cast(f.dataType).alias(f.name))
        return F.struct(*fields, F.lit(kind).alias(CHANGE_TYPE))

    images = (
        F.when(F.col(ACTION) == INSERTED, F.array(image(INSERT, True)))
        .when(F.col(ACTION) == UPDATED, F.array(image(UPDATE_PREIMAGE, False), image(UPDATE_POSTIMAGE, True)))
    )
    return (
        joined.where(_is_written(F.col(ACTION)))
        .select(F.inline(images))
        .withColumns({COMMIT_VERSION: version.cast("bigint"), COMMIT_TIMESTAMP: timestamp})
    )


def keep_change_types(changes: DataFrame, types=(INSERT, UPDATE_POSTIMAGE, DELETE)) -> DataFrame:
    """Keep inserts, post-images and deletes; drop pre-images and NULL types."""
    return changes.where(F.col(CHANGE_TYPE).isin(*types))


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str, broadcast: str = CHECK) -> DataFrame:
    """Apply one version's filtered change feed to an older snapshot.

    Rows whose key has an ``update_postimage`` are replaced, ``insert`` rows are
    added (NULL-key inserts as new rows), ``delete`` rows remove their key and
    everything else is kept.  The changes of one version hold at most one row
    per non-NULL key.  Written as anti join + union so that a small change set
    is broadcast (under ``broadcast``) against a large snapshot.
    """
    cols = snapshot.columns
    touched = broadcast_side(
        changes.where(F.col(key).isNotNull()).select(F.col(key).alias("_ck")).distinct(), broadcast
    )
    kept = snapshot.join(touched, snapshot[key] == touched["_ck"], "left_anti")
    added = changes.where(F.col(CHANGE_TYPE).isin(INSERT, UPDATE_POSTIMAGE)).select(*cols)
    return kept.unionByName(added)


def action_counts(joined: DataFrame, target: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """(action, n) for every action that occurs.

    insert / update / unchanged count source rows, rejected counts rows set
    aside for repeated keys, and retained counts target rows (NULL keys
    included) that no accepted source row matched: all target rows minus the
    matched ones, computed in the same aggregate without a join.
    """
    parts = joined.select(F.col(ACTION).alias("action"), F.lit(1).alias("w")).unionByName(
        target.select(F.lit(RETAINED).alias("action"), F.lit(1).alias("w"))
    ).unionByName(
        joined.where(F.col(TGT).isNotNull()).select(F.lit(RETAINED).alias("action"), F.lit(-1).alias("w"))
    )
    if rejected is not None:
        parts = parts.unionByName(rejected.select(F.lit(REJECTED).alias("action"), F.lit(1).alias("w")))
    return (
        parts.groupBy("action")
        .agg(F.sum("w").cast("bigint").alias("n"))
        .where(F.col("n") > 0)
    )


