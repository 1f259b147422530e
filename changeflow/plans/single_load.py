"""Jobs over one feed load applied to the current master.

The source is one load of a feed, stamped with its lineage; rows whose key
repeats within the load are set aside; the rest is merged into the target by
the rules of :mod:`changeflow.operators.merge`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.lineage import stamp_lineage
from changeflow.model import (
    COMMIT_TIMESTAMP,
    ENTITY_FEED,
    EVENT_ID,
    GROUP_ID,
    LINEAGE_COLUMNS,
    LOCATION_FEED,
    FeedSpec,
    master_schema,
)
from changeflow.operators import merge as M
from changeflow.operators.quarantine import split_repeated
from changeflow.operators.sizing import BOUNDED, CHECK, DEFAULT_MAX_BROADCAST_ROWS
from changeflow.session import new_run_dir, read_table
from changeflow.sources import feeds


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored wide master, columns in declared order."""
    return read_table(spark, data_dir, "emp_master").select(*master_schema().fieldNames())


def feed_target(spark: SparkSession, data_dir: str, feed: FeedSpec) -> DataFrame:
    """The master seen as one feed's table: key, the feed's columns and lineage."""
    return read_table(spark, data_dir, "emp_master").select(*feed.columns, *LINEAGE_COLUMNS)


def resolve_load(spark: SparkSession, data_dir: str, feed: FeedSpec, load_no: int | None) -> int:
    """The given load number, else the feed's first load with rows."""
    return load_no if load_no is not None else feeds.first_load_with_rows(spark, data_dir, feed)


def group_id_for(spark: SparkSession, data_dir: str, load_no: int) -> str:
    """The load's configured group id, else a new one."""
    return feeds.configured_group_id(spark, data_dir, load_no) or str(uuid.uuid4())


def stamped_load(spark: SparkSession, data_dir: str, feed: FeedSpec, load_no: int) -> DataFrame:
    """All rows of one load with ``group_id`` and a fresh ``event_id`` per row."""
    rows = feeds.one_load(spark, data_dir, feed, load_no)
    return stamp_lineage(rows, group_id_for(spark, data_dir, load_no))


def load_policy(spark: SparkSession, data_dir: str, feed: FeedSpec, load_no: int) -> str:
    """Broadcast policy for key lists derived from one load: its row count, checked
    once, bounds every such list."""
    n = feeds.one_load(spark, data_dir, feed, load_no).limit(DEFAULT_MAX_BROADCAST_ROWS + 1).count()
    return BOUNDED if n <= DEFAULT_MAX_BROADCAST_ROWS else CHECK


def accepted_and_rejected(spark: SparkSession, data_dir: str, feed: FeedSpec, load_no: int, broadcast: str = CHECK):
    """(accepted rows with lineage, rejected rows) of one load."""
    stamped = stamped_load(spark, data_dir, feed, load_no)
    accepted, rejected = split_repeated(stamped, feed.key, load_col=None, broadcast=broadcast)
    return accepted.select(*feed.columns, *LINEAGE_COLUMNS), rejected


def classify_load(spark: SparkSession, data_dir: str, feed: FeedSpec, load_no: int | None = None,
                  target: DataFrame | None = None):
    """(target, joined, rejected, load_no, policy) for one load of ``feed`` against the master."""
    load_no = resolve_load(spark, data_dir, feed, load_no)
    policy = load_policy(spark, data_dir, feed, load_no)
    target = feed_target(spark, data_dir, feed) if target is None else target
    accepted, rejected = accepted_and_rejected(spark, data_dir, feed, load_no, policy)
    joined = M.match_source(target, accepted, feed.key, feed.value_columns, policy)
    return target, joined, rejected, load_no, policy


def entry_change_summary(spark: SparkSession, data_dir: str, load_no: int | None = None) -> DataFrame:
    """What one entity load would do to the master: (action, n) per action.

    insert + update + unchanged + rejected = rows of the load; retained counts
    master rows the load leaves untouched.
    """
    target, joined, rejected, _, _ = classify_load(spark, data_dir, ENTITY_FEED, load_no)
    return M.action_counts(joined, target, rejected)


def row_changed(spark: SparkSession, data_dir: str, load_no: int | None = None) -> DataFrame:
    """For each accepted source key that matches the master: did a business column change?"""
    _, joined, _, _, _ = classify_load(spark, data_dir, ENTITY_FEED, load_no)
    return joined.where(F.col(M.TGT).isNotNull()).select(
        F.col(M.SRC)["id"].alias("id"), (F.col(M.ACTION) == M.UPDATED).alias("changed")
    )


def merge_upsert(spark: SparkSession, data_dir: str, load_no: int | None = None) -> DataFrame:
    """The entity table (master's id, entity columns, lineage) after upserting one load."""
    target, joined, _, _, policy = classify_load(spark, data_dir, ENTITY_FEED, load_no)
    return M.apply_classified(target, joined, ENTITY_FEED.key, target.columns, policy)


def merge_change_capture(spark: SparkSession, data_dir: str, load_no: int | None = None) -> DataFrame:
    """The change feed of one entity upsert: inserts and update pre/post images."""
    target, joined, _, load_no, _ = classify_load(spark, data_dir, ENTITY_FEED, load_no)
    return M.change_rows(joined, target.schema, load_no)


def change_type_filter(spark: SparkSession, data_dir: str, load_no: int | None = None) -> DataFrame:
    """One load's change feed without update pre-images."""
    changes = merge_change_capture(spark, data_dir, load_no)
    return M.keep_change_types(changes).drop(COMMIT_TIMESTAMP)


def apply_changes_to_snapshot(spark: SparkSession, data_dir: str, load_no: int | None = None) -> DataFrame:
    """Rebuild the post-load entity snapshot from the old snapshot and the stored
    change feed, without re-reading the source."""
    target, joined, _, load_no, policy = classify_load(spark, data_dir, ENTITY_FEED, load_no)
    stored = f"{new_run_dir(spark, 'changes')}/{load_no}"
    M.keep_change_types(M.change_rows(joined, target.schema, load_no)).write.parquet(stored)
    return M.apply_changes(target, spark.read.parquet(stored), ENTITY_FEED.key, policy)


def merge_partial_master(spark: SparkSession, data_dir: str, load_no: int | None = None) -> DataFrame:
    """The wide master after upserting one location load, comparing and writing
    only the location columns and lineage; entity columns stay as they were."""
    feed = LOCATION_FEED
    target, joined, _, _, policy = classify_load(spark, data_dir, feed, load_no, target=master(spark, data_dir))
    return M.apply_classified(target, joined, feed.key, feed.columns + LINEAGE_COLUMNS, policy)


def lineage_stamp(spark: SparkSession, data_dir: str, load_no: int | None = None) -> DataFrame:
    """Every row of one entity load with the load's group id and a new event id per row."""
    load_no = resolve_load(spark, data_dir, ENTITY_FEED, load_no)
    return stamped_load(spark, data_dir, ENTITY_FEED, load_no).select(
        feeds.LOAD_NO, feeds.LINE_NO, *ENTITY_FEED.columns, GROUP_ID, EVENT_ID
    )


def merge_rerun_no_change(spark: SparkSession, data_dir: str, load_no: int | None = None) -> DataFrame:
    """Apply one entity load, then the same rows again with fresh lineage; return
    the second application's action counts (only NULL-key inserts, no updates)."""
    feed = ENTITY_FEED
    target, joined, _, load_no, policy = classify_load(spark, data_dir, feed, load_no)
    after_first = M.apply_classified(target, joined, feed.key, target.columns, policy)
    accepted, rejected_again = accepted_and_rejected(spark, data_dir, feed, load_no, policy)
    second = M.match_source(after_first, accepted, feed.key, feed.value_columns, policy)
    return M.action_counts(second, after_first, rejected_again)


# Check SQL (DuckDB dialect) stating the expected result for the first entity load against the master.
_FIRST_ENTITY_LOAD_SQL = """
WITH l AS (
  SELECT min(f.load_no) AS l FROM emp_feed f JOIN feed_loads m ON f.load_no = m.load_no WHERE m.feed = 'emp'
), src AS (
  SELECT f.* FROM emp_feed f JOIN l ON f.load_no = l.l
), rep AS (
  SELECT id FROM src WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
), acc AS (
  SELECT * FROM src WHERE id IS NULL OR id NOT IN (SELECT id FROM rep)
), cls AS (
  SELECT a.id, t.id AS tid,
         (a.name IS DISTINCT FROM t.name OR a.email IS DISTINCT FROM t.email OR a.age IS DISTINCT FROM t.age
          OR a.salary IS DISTINCT FROM t.salary OR a.created_at IS DISTINCT FROM t.created_at
          OR a.is_active IS DISTINCT FROM t.is_active) AS chg
  FROM acc a LEFT JOIN emp_master t ON a.id = t.id
)"""

ENTRY_CHANGE_SUMMARY_SQL = _FIRST_ENTITY_LOAD_SQL + """
, counts AS (
  SELECT CASE WHEN tid IS NULL THEN 'insert' WHEN chg THEN 'update' ELSE 'unchanged' END AS action, count(*) AS n
  FROM cls GROUP BY 1
  UNION ALL SELECT 'retained', (SELECT count(*) FROM emp_master) - (SELECT count(*) FROM cls WHERE tid IS NOT NULL)
  UNION ALL SELECT 'rejected', (SELECT count(*) FROM src WHERE id IN (SELECT id FROM rep))
)
SELECT action, CAST(n AS BIGINT) AS n FROM counts WHERE n > 0
"""

ROW_CHANGED_SQL = _FIRST_ENTITY_LOAD_SQL + """
SELECT id, chg AS changed FROM cls WHERE tid IS NOT NULL
"""

MERGE_RERUN_NO_CHANGE_SQL = _FIRST_ENTITY_LOAD_SQL + """
, counts AS (
  SELECT 'insert' AS action, (SELECT count(*) FROM acc WHERE id IS NULL) AS n
  UNION ALL SELECT 'unchanged', (SELECT count(*) FROM acc WHERE id IS NOT NULL)
  UNION ALL SELECT 'retained', (SELECT count(*) FROM emp_master) + (SELECT count(*) FROM cls WHERE tid IS NULL)
                               - (SELECT count(*) FROM acc WHERE id IS NOT NULL)
  UNION ALL SELECT 'rejected', (SELECT count(*) FROM src WHERE id IN (SELECT id FROM rep))
)
SELECT action, CAST(n AS BIGINT) AS n FROM counts WHERE n > 0
"""
