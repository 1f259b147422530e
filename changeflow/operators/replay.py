"""Apply many feed loads at once, with the result of applying them one by one.

Applying loads in order is, key by key, a fold: each accepted row of a key is
compared with the key's previous version.  Equivalence of rows (NULL-safe,
NaN = NaN, -0.0 = 0.0) is transitive, so a row changed the stored state
exactly when it differs from the previous *accepted* row of its key.  That
turns the sequential loop over loads into one window per key ordered by load
number: one shuffle of the batch's rows by key, whatever the number of loads,
instead of one full merge (and one snapshot rewrite) per load.

Per key, a window partition holds at most one row per load (repeated keys are
set aside per load before the window, with a map-side combined aggregate), so
even a key present in every load stays bounded by the number of loads.

The master is folded the same way.  For one feed, a staging *update* always
changes the master (the master's columns of that feed equal the staging row
it replaces), while a staging *insert* changes it only when its values differ
from the master's columns of that feed (NULL when the key has no master row).

Both folds mark, in the window that they need anyway, the change that leaves a
key's newest row.  The next tables are then read from the stored changes, with
no further shuffle or aggregate of whole rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.compare import changed
from changeflow.functions.lineage import new_id
from changeflow.model import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    EVENT_ID,
    INSERT,
    LINEAGE_COLUMNS,
    UPDATE_POSTIMAGE,
    UPDATE_PREIMAGE,
    FeedSpec,
)
from changeflow.operators.quarantine import REPEATED, mark_repeated
from changeflow.operators.sizing import BOUNDED, CHECK, PLANNER, broadcast_side, is_bounded

ACTION = "_action"
PRE = "_pre"
NEWEST = "_newest"
INSERTED, UPDATED, UNCHANGED, REJECTED = "insert", "update", "unchanged", "rejected"


@dataclass
class Classified:
    """Accepted rows with their action and pre-image, and the rejected rows."""

    accepted: DataFrame  # load, stored columns, _action, _pre, _newest
    rejected: DataFrame  # the input rows of repeated keys


def _nullable(dtype: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in dtype.fields])


def _stored(feed: FeedSpec) -> list[str]:
    return feed.columns + LINEAGE_COLUMNS


def classify_loads(
    rows: DataFrame,
    prior: DataFrame | None,
    feed: FeedSpec,
    load_col: str = "load_no",
    broadcast: str = CHECK,
    repeated: DataFrame | None = None,
) -> Classified:
    """Classify the rows of one or more loads of ``feed`` against a prior state.

    ``rows`` carry ``load_col``, the feed's columns and lineage.  Rows without an
    ``event_id`` get a new one after the shuffle, which need not carry it then.  ``prior`` is the
    staging table before the first of these loads (None when empty).  Each
    accepted row gets ``_action`` (insert, update, unchanged), ``_pre``, the
    stored row it replaces (NULL for inserts), and ``_newest``, whether it is the
    row that these loads leave for its key.  ``repeated`` may list the keys that
    repeat within a load (see :func:`mark_repeated`).
    """
    key = feed.key
    stored = _stored(feed)
    marked = mark_repeated(rows, key, load_col, broadcast=broadcast, repeated=repeated)
    accepted = marked.where(~F.col(REPEATED)).drop(REPEATED)
    rejected = marked.where(F.col(REPEATED)).drop(REPEATED)
    stamped = EVENT_ID in rows.columns
    if not stamped:
        accepted = accepted.withColumn(EVENT_ID, F.lit(None).cast("string"))
        rejected = rejected.withColumn(EVENT_ID, new_id())

    row_type = _nullable(accepted.select(F.struct(*stored).alias("_r")).schema["_r"].dataType)
    # A NULL key never matches, so such a row is always an insert; its event id or
    # values spread NULL-key rows over partitions in the same pass as the other rows.
    spread = F.col(EVENT_ID) if stamped else F.hash(*[F.col(c).cast("string") for c in feed.value_columns]).cast("string")
    seq = accepted.select(
        F.col(key).alias("_k"),
        F.when(F.col(key).isNull(), spread).alias("_nk"),
        F.col(load_col).alias("_load"),
        F.struct(*stored).cast(row_type).alias("_row"),
        F.lit(False).alias("_prior"),
    )
    if prior is not None:
        keys = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("_pk")).distinct()
        keys = broadcast_side(keys, broadcast)
        matched = prior.join(keys, prior[key] == keys["_pk"], "left_semi")
        seq = seq.unionByName(
            matched.select(
                F.col(key).alias("_k"), F.lit(None).cast("string").alias("_nk"),
                F.lit(None).cast(seq.schema["_load"].dataType).alias("_load"),
                F.struct(*stored).cast(row_type).alias("_row"), F.lit(True).alias("_prior"),
            )
        )

    if not stamped:
        seq = seq.repartition("_k", "_nk").withColumn(
            "_row", F.col("_row").withField(EVENT_ID, F.coalesce(F.col("_row")[EVENT_ID], new_id())))

    types = {f.name: f.dataType for f in feed.schema.fields}
    # Stored rows (NULL load) order before every load.
    w = Window.partitionBy("_k", "_nk").orderBy(F.col("_load").asc_nulls_first())
    with_prev = seq.withColumn("_prev", F.lag("_row").over(w))
    diff = changed(
        [F.col("_row")[c] for c in feed.value_columns],
        [F.col("_prev")[c] for c in feed.value_columns],
        [types[c] for c in feed.value_columns],
    )
    first_seen = F.col("_k").isNull() | F.col("_prev").isNull()
    action = F.when(first_seen, F.lit(INSERTED)).when(diff, F.lit(UPDATED)).otherwise(F.lit(UNCHANGED))
    step1 = with_prev.withColumn(ACTION, action)
    stored_version = F.when(F.col("_prior") | F.col(ACTION).isin(INSERTED, UPDATED), F.col("_row"))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    step2 = step1.withColumn(PRE, F.last(stored_version, ignorenulls=True).over(before))
    writes = F.when(F.col(ACTION).isin(INSERTED, UPDATED), F.col("_load"))
    last_write = F.max(writes).over(Window.partitionBy("_k", "_nk"))
    newest = F.col("_k").isNull() | F.coalesce(writes == last_write, F.lit(False))
    classified = step2.withColumn(NEWEST, newest).where(~F.col("_prior")).select(
        F.col("_load").alias(load_col), *[F.col("_row")[c].alias(c) for c in stored], ACTION,
        F.when(F.col(ACTION) == INSERTED, F.lit(None).cast(row_type)).otherwise(F.col(PRE)).alias(PRE), NEWEST,
    )
    return Classified(classified, rejected)


def written(classified: DataFrame) -> DataFrame:
    """Classified rows that were stored: inserts and updates."""
    return classified.where(F.col(ACTION).isin(INSERTED, UPDATED))


def change_feed(classified: DataFrame, feed: FeedSpec, load_col: str = "load_no",
                with_preimages: bool = True, mark_newest: bool = False) -> DataFrame:
    """Staging change feed: insert rows, update pre/post images, version = load.

    ``mark_newest`` adds ``_newest``, true for the change that leaves its key's newest row.
    """
    stored = _stored(feed)
    post = F.struct(*[F.col(c) for c in stored])

    def image(row: Column, kind: str, newest: Column) -> Column:
        return F.struct(*[row[c].alias(c) for c in stored], F.lit(kind).alias(CHANGE_TYPE), newest.alias(NEWEST))

    pair = [image(F.col(PRE), UPDATE_PREIMAGE, F.lit(False))] if with_preimages else []
    images = F.when(F.col(ACTION) == INSERTED, F.array(image(post, INSERT, F.col(NEWEST)))).otherwise(
        F.array(*pair, image(post, UPDATE_POSTIMAGE, F.col(NEWEST)))
    )
    return written(classified).select(F.col(load_col).cast("bigint").alias(COMMIT_VERSION), F.inline(images)).select(
        *stored, CHANGE_TYPE, COMMIT_VERSION, *([NEWEST] if mark_newest else [])
    )


def latest_per_key(changes: DataFrame, feed: FeedSpec, version_col: str = COMMIT_VERSION) -> DataFrame:
    """The state that a change feed (inserts and post-images) leaves: per non-NULL
    key its newest row, plus every NULL-key insert as its own row.

    A feed of one batch with ``_newest`` is only filtered; otherwise the newest
    rows are found by version.
    """
    stored = _stored(feed)
    if NEWEST in changes.columns:
        return changes.where(NEWEST).select(*stored)
    post = changes.where(F.col(CHANGE_TYPE).isin(INSERT, UPDATE_POSTIMAGE))
    keyed = post.where(F.col(feed.key).isNotNull())
    newest = keyed.groupBy(feed.key).agg(F.max_by(F.struct(*stored), version_col).alias("_n"))
    latest = newest.select(*[F.col("_n")[c].alias(c) for c in stored])
    return latest.unionByName(post.where(F.col(feed.key).isNull()).select(*stored))


def next_snapshot(prior: DataFrame | None, changes: DataFrame, feed: FeedSpec, broadcast: str = CHECK) -> DataFrame:
    """Staging table after a change feed: prior rows of untouched keys + newest rows."""
    latest = latest_per_key(changes, feed)
    if prior is None:
        return latest
    keys = (latest if NEWEST in changes.columns else changes).where(F.col(feed.key).isNotNull()).select(F.col(feed.key).alias("_tk"))
    touched = broadcast_side(keys if NEWEST in changes.columns else keys.distinct(), broadcast)
    kept = prior.join(touched, prior[feed.key] == touched["_tk"], "left_anti").select(*_stored(feed))
    return kept.unionByName(latest)


def action_counts(classified: Classified, feed_name: str, load_col: str = "load_no") -> DataFrame:
    """(load, feed, action, n) for every load and action with n > 0."""
    acc = classified.accepted.groupBy(load_col, F.col(ACTION).alias("action")).agg(F.count(F.lit(1)).alias("n"))
    rej = classified.rejected.groupBy(load_col).agg(F.count(F.lit(1)).alias("n")).select(
        load_col, F.lit(REJECTED).alias("action"), "n"
    )
    return acc.unionByName(rej).where(F.col("n") > 0).select(
        F.col(load_col).cast("bigint").alias(load_col), F.lit(feed_name).alias("feed"), "action",
        F.col("n").cast("bigint").alias("n"),
    )


# -- the shared master -----------------------------------------------------------
@dataclass
class MasterFold:
    """The master after a fold, the master rows each load changed, and the last change per key."""
    master: DataFrame   # the master after the loads
    changes: DataFrame  # load_no, id, _change_type (insert / update) per master row changed
    last_change: DataFrame  # id, load_no, feed of the last load that changed each master row


def flag_master_changes(
    master: DataFrame,
    staged: dict[FeedSpec, DataFrame],
    key: str = "id",
    broadcast: str = CHECK,
) -> DataFrame:
    """One row per staged change (inserts and post-images of several feeds) with
    what it does to the wide master, in load order.

    Columns: ``_k`` (key), ``_load``, ``_feed``, ``_stg`` (staging change type),
    ``_vals`` (the master's value columns, the other feeds' columns NULL),
    ``_lin`` (lineage), ``_m`` (the stored master row, with the key's first
    change; NULL when the key has none), ``_creates`` (the change inserts the
    master row), ``_mc`` (the change alters the master) and ``_now`` (the master
    row that all changes leave, with the last change that altered it).  In that
    row each value column comes from the last change that altered it, else from
    the stored row.  NULL-key changes always insert a new row.

    ``staged[feed]`` has the feed's stored columns, ``_change_type`` and the load
    in ``_commit_version``.  The staged keys are broadcast under the
    ``broadcast`` policy: ``check`` counts them (cheap when the changes are
    stored), ``planner`` joins the whole master, which avoids evaluating a
    derived change set twice.
    """
    mcols = master.columns
    value_cols = [c for c in mcols if c != key and c not in LINEAGE_COLUMNS]
    mtypes = {f.name: f.dataType for f in master.schema.fields}
    master_row = _nullable(master.select(F.struct(*mcols).alias("_m")).schema["_m"].dataType)

    parts = []
    for feed, rows in staged.items():
        own = {c.lower() for c in feed.value_columns}
        vals = F.struct(
            *[(F.col(c) if c.lower() in own else F.lit(None)).cast(mtypes[c]).alias(c) for c in value_cols]
        )
        parts.append(
            rows.select(
                F.col(key).alias("_k"), F.col(COMMIT_VERSION).cast("bigint").alias("_load"),
                F.lit(feed.name).alias("_feed"), F.col(CHANGE_TYPE).alias("_stg"), vals.alias("_vals"),
                F.struct(*LINEAGE_COLUMNS).alias("_lin"),
            )
        )
    changes = parts[0]
    for p in parts[1:]:
        changes = changes.unionByName(p)

    keyed = changes.where(F.col("_k").isNotNull())
    current = master
    if broadcast != PLANNER:
        keys = broadcast_side(keyed.select(F.col("_k").alias("_mk")).distinct(), broadcast)
        current = master.join(keys, master[key] == keys["_mk"], "left_semi")
    current = current.select(F.col(key).alias("_mk"), F.struct(*mcols).cast(master_row).alias("_m"))
    joined = keyed.join(current, F.col("_k") == F.col("_mk"), "left").drop("_mk")

    w = Window.partitionBy("_k").orderBy("_load")
    joined = joined.withColumn("_n", F.row_number().over(w))
    first = F.col("_n") == 1
    differs = None
    for feed in staged:
        cmp = changed(
            [F.col("_vals")[c] for c in feed.value_columns],
            [F.col("_m")[c] for c in feed.value_columns],
            [mtypes[c] for c in feed.value_columns],
        )
        differs = (F.when(F.col("_feed") == feed.name, cmp) if differs is None
                   else differs.when(F.col("_feed") == feed.name, cmp))
    creates = F.col("_m").isNull() & first
    master_changed = creates | (F.col("_stg") == UPDATE_POSTIMAGE) | ((F.col("_stg") == INSERT) & differs)
    flagged = joined.select("*", creates.alias("_creates"), master_changed.alias("_mc"))

    def row(value: Callable[[str], Column]) -> Column:
        columns = [F.col("_k") if c == key else F.col("_lin")[c] if c in LINEAGE_COLUMNS else value(c) for c in mcols]
        return F.struct(*[v.cast(mtypes[c]).alias(c) for c, v in zip(mcols, columns)]).cast(master_row)

    # A column's value is that of the last change by a feed that has the column.
    all_changes = Window.partitionBy("_k")
    owners = {c: tuple(f.name for f in staged if c.lower() in {v.lower() for v in f.value_columns}) for c in value_cols}
    places = {names: f"_of{i}" for i, names in enumerate(dict.fromkeys(names for names in owners.values() if names))}
    last = F.max(F.when(F.col("_mc"), F.struct("_load", "_lin", "_feed", "_n"))).over(all_changes)
    flagged = flagged.withColumns({"_last": last} | {
        place: F.max_by("_vals", F.when(F.col("_mc") & F.col("_feed").isin(*names), F.col("_load"))).over(all_changes)
        for names, place in places.items()
    })

    def newest(column: str) -> Column:
        if not owners[column]:
            return F.col("_m")[column]
        written_in = F.col(places[owners[column]])
        return F.when(written_in.isNotNull(), written_in[column]).otherwise(F.col("_m")[column])

    now = F.when(F.col("_mc") & (F.col("_n") == F.col("_last")["_n"]), row(newest)).alias("_now")
    earliest = F.col("_load") == F.min("_load").over(all_changes)
    flagged = flagged.select(*changes.columns, F.when(earliest, F.col("_m")).alias("_m"), "_creates", "_mc", now)
    null_rows = changes.where(F.col("_k").isNull()).select(
        "*", F.lit(None).cast(master_row).alias("_m"), F.lit(True).alias("_creates"), F.lit(True).alias("_mc"),
        row(lambda c: F.col("_vals")[c]).alias("_now"),
    )
    return flagged.unionByName(null_rows)


def apply_master_flags(
    master: DataFrame,
    flagged: DataFrame,
    key: str = "id",
    load_col: str = "load_no",
    broadcast_changed: bool = False,
) -> MasterFold:
    """The master after the flagged changes, the rows each load changed, and the
    last change per key.  ``broadcast_changed`` broadcasts the changed keys (when
    the caller proved them bounded) for the anti join that keeps untouched master
    rows.
    """
    final = flagged.where(F.col("_now").isNotNull())
    keyed = final.where(F.col("_k").isNotNull())
    changed_keys = keyed.select(F.col("_k").alias("_ck"))
    if broadcast_changed:
        changed_keys = F.broadcast(changed_keys)
    kept = master.join(changed_keys, master[key] == changed_keys["_ck"], "left_anti")
    new_master = kept.unionByName(final.select("_now.*"))

    master_changes = flagged.where(F.col("_mc")).select(
        F.col("_load").alias(load_col), F.col("_k").alias(key),
        F.when(F.col("_creates"), F.lit("insert")).otherwise(F.lit("update")).alias(CHANGE_TYPE),
    )
    last_change = keyed.select(F.col("_k").alias(key), F.col("_load").alias(load_col), F.col("_feed").alias("feed"))
    return MasterFold(new_master, master_changes, last_change)


def fold_into_master(
    master: DataFrame,
    staged: dict[FeedSpec, DataFrame],
    key: str = "id",
    load_col: str = "load_no",
    broadcast: str = CHECK,
) -> MasterFold:
    """Apply the staged changes (inserts and post-images) of several feeds, in load
    order, to the wide master; each feed compares and writes only its columns.

    The changed keys are a subset of the staged keys, so one size check covers
    both broadcasts.
    """
    small = is_bounded(staged_keys(staged, key), broadcast)
    flagged = flag_master_changes(master, staged, key, BOUNDED if small else PLANNER)
    return apply_master_flags(master, flagged, key, load_col, broadcast_changed=small)


def staged_keys(staged: dict[FeedSpec, DataFrame], key: str = "id") -> DataFrame:
    """Distinct non-NULL keys of the staged changes of all feeds."""
    parts = [rows.select(F.col(key).alias("_sk")) for rows in staged.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("_sk").isNotNull()).distinct()
