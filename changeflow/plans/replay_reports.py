"""Reports over the full replay of the feed loads, computed without storing it.

The replay (every load of a feed, in load order, starting from an empty
staging table) is evaluated as one set-based plan (see
:mod:`changeflow.operators.replay`); these jobs return projections of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.lineage import new_id, resolve_group_ids_derived
from changeflow.model import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    ENTITY_FEED,
    EVENT_ID,
    GROUP_ID,
    INSERT,
    LINEAGE_COLUMNS,
    LOCATION_FEED,
    UPDATE_POSTIMAGE,
    FeedSpec,
    master_schema,
)
from changeflow.operators import replay as R
from changeflow.operators.sizing import PLANNER
from changeflow.session import read_table
from changeflow.sources import feeds


def stamped_rows(spark: SparkSession, data_dir: str, feed: FeedSpec, token: str,
                 until: int | None = None, after: int | None = None) -> DataFrame:
    """Rows of the feed's own loads, stamped: group id per load (configured, else
    derived from ``token``) and a new event id per row."""
    loads = resolve_group_ids_derived(
        feeds.feed_loads(spark, data_dir, feed).select(feeds.LOAD_NO, GROUP_ID), token
    )
    rows = feeds.feed_table(spark, data_dir, feed)
    if until is not None:
        rows = rows.where(F.col(feeds.LOAD_NO) <= until)
        loads = loads.where(F.col(feeds.LOAD_NO) <= until)
    if after is not None:
        rows = rows.where(F.col(feeds.LOAD_NO) > after)
        loads = loads.where(F.col(feeds.LOAD_NO) > after)
    stamped = rows.join(loads, feeds.LOAD_NO, "inner")
    return stamped.select(feeds.LOAD_NO, feeds.LINE_NO, *feed.columns, GROUP_ID, new_id().alias(EVENT_ID))


def replay_feed(spark: SparkSession, data_dir: str, feed: FeedSpec, until: int | None = None,
                token: str | None = None) -> R.Classified:
    token = token or uuid.uuid4().hex
    rows = stamped_rows(spark, data_dir, feed, token, until=until)
    return R.classify_loads(rows, None, feed)


def changes_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity staging change feed of every load: inserts and post-images."""
    classified = replay_feed(spark, data_dir, ENTITY_FEED)
    return R.change_feed(classified.accepted, ENTITY_FEED, with_preimages=False)


def staging_state_as_of_load(spark: SparkSession, data_dir: str, load_no: int | None = None) -> DataFrame:
    """The entity staging table right after load ``load_no`` (default: median load)."""
    if load_no is None:
        load_no = feeds.median_load(spark, data_dir, ENTITY_FEED)
    classified = replay_feed(spark, data_dir, ENTITY_FEED, until=load_no)
    changes = R.change_feed(classified.accepted, ENTITY_FEED, with_preimages=False)
    return R.latest_per_key(changes, ENTITY_FEED)


def load_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load of both feeds: staging inserts, updates, unchanged and rejected rows."""
    out = None
    for feed in (ENTITY_FEED, LOCATION_FEED):
        classified = replay_feed(spark, data_dir, feed)
        counts = R.action_counts(classified, feed.name)
        out = counts if out is None else out.unionByName(counts)
    return out


def change_frequency_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-NULL key: entity inserts, updates and the version of its last change."""
    changes = changes_per_load(spark, data_dir).where(F.col("id").isNotNull())
    return changes.groupBy("id").agg(
        F.count_if(F.col(CHANGE_TYPE) == INSERT).alias("n_inserts"),
        F.count_if(F.col(CHANGE_TYPE) == UPDATE_POSTIMAGE).alias("n_updates"),
        F.max(COMMIT_VERSION).alias("last_version"),
    )


def top_churn_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most entity updates (ties by id), ranked 1..k."""
    freq = change_frequency_per_key(spark, data_dir)
    top = freq.orderBy(F.desc("n_updates"), F.asc("id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_updates"), F.asc("id"))))
    return ranked.select(F.col("rank").cast("int"), "id", "n_updates")


def _staged_all(spark: SparkSession, data_dir: str) -> dict:
    """Staged changes (inserts and post-images) of both feeds over the full replay."""
    token = uuid.uuid4().hex
    staged = {}
    for feed in (ENTITY_FEED, LOCATION_FEED):
        classified = R.classify_loads(stamped_rows(spark, data_dir, feed, token), None, feed)
        staged[feed] = R.change_feed(classified.accepted, feed, with_preimages=False)
    return staged


def _master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emp_master").select(*master_schema().fieldNames())


def _fold_all(spark: SparkSession, data_dir: str) -> R.MasterFold:
    return R.fold_into_master(_master(spark, data_dir), _staged_all(spark, data_dir), broadcast=PLANNER)


def master_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-NULL key: how many loads changed its master row, the first and last
    of them, and all of them in order (at most one entry per load)."""
    flagged = R.flag_master_changes(_master(spark, data_dir), _staged_all(spark, data_dir), broadcast=PLANNER)
    changes = flagged.where(F.col("_mc") & F.col("_k").isNotNull())
    return changes.groupBy(F.col("_k").alias("id")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.min("_load").alias("first_load"),
        F.max("_load").alias("last_load"),
        F.sort_array(F.collect_list("_load")).alias("loads"),
    )


def silent_changes_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: staged changes, master rows it changed, and staged changes that
    left the master as it was (still logged, so still published)."""
    flagged = R.flag_master_changes(_master(spark, data_dir), _staged_all(spark, data_dir), broadcast=PLANNER)
    return flagged.groupBy(F.col("_load").alias(feeds.LOAD_NO), F.col("_feed").alias("feed")).agg(
        F.count(F.lit(1)).alias("n_staged"),
        F.count_if(F.col("_mc")).alias("n_master_changed"),
        F.count_if(~F.col("_mc")).alias("n_silent"),
    )


def master_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load of the replay: the master rows it inserted or really updated."""
    return _fold_all(spark, data_dir).changes


def master_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per final master row (non-NULL id): the load and feed that last changed it."""
    fold = _fold_all(spark, data_dir)
    ids = fold.master.where(F.col("id").isNotNull()).select("id")
    return ids.join(fold.last_change, "id", "left").select("id", feeds.LOAD_NO, "feed")


def master_rebuild_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide master rebuilt from the two final staging tables (full outer join on key)."""
    finals = []
    for feed in (ENTITY_FEED, LOCATION_FEED):
        classified = replay_feed(spark, data_dir, feed)
        changes = R.change_feed(classified.accepted, feed, with_preimages=False)
        state = R.latest_per_key(changes, feed).where(F.col(feed.key).isNotNull())
        finals.append(state.select(*feed.columns))
    joined = finals[0].join(finals[1], "id", "full_outer")
    cols = [c for c in master_schema().fieldNames() if c not in LINEAGE_COLUMNS]
    return joined.select(*cols)


# Check SQL (DuckDB dialect) stating the expected result: the replay of each feed written as windows.
_REPLAY_SQL = """
WITH e AS (
  SELECT f.* FROM emp_feed f JOIN feed_loads m ON f.load_no = m.load_no AND m.feed = 'emp'
), e_rep AS (
  SELECT load_no, id FROM e WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
), e_acc AS (
  SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM e_rep r WHERE r.load_no = e.load_no AND r.id = e.id)
), e_cls AS (
  SELECT *, CASE WHEN id IS NULL OR lag(load_no) OVER w IS NULL THEN 'insert'
                 WHEN name IS DISTINCT FROM lag(name) OVER w OR email IS DISTINCT FROM lag(email) OVER w
                   OR age IS DISTINCT FROM lag(age) OVER w OR salary IS DISTINCT FROM lag(salary) OVER w
                   OR created_at IS DISTINCT FROM lag(created_at) OVER w
                   OR is_active IS DISTINCT FROM lag(is_active) OVER w THEN 'update'
                 ELSE 'unchanged' END AS action
  FROM e_acc WINDOW w AS (PARTITION BY id ORDER BY load_no)
), l AS (
  SELECT f.* FROM emp_location_feed f JOIN feed_loads m ON f.load_no = m.load_no AND m.feed = 'emp_location'
), l_rep AS (
  SELECT load_no, id FROM l WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
), l_acc AS (
  SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM l_rep r WHERE r.load_no = l.load_no AND r.id = l.id)
), l_cls AS (
  SELECT *, CASE WHEN id IS NULL OR lag(load_no) OVER w IS NULL THEN 'insert'
                 WHEN location IS DISTINCT FROM lag(location) OVER w OR address1 IS DISTINCT FROM lag(address1) OVER w
                   OR address2 IS DISTINCT FROM lag(address2) OVER w OR city IS DISTINCT FROM lag(city) OVER w
                   OR state IS DISTINCT FROM lag(state) OVER w OR zip IS DISTINCT FROM lag(zip) OVER w THEN 'update'
                 ELSE 'unchanged' END AS action
  FROM l_acc WINDOW w AS (PARTITION BY id ORDER BY load_no)
)"""

LOAD_ACTION_COUNTS_SQL = _REPLAY_SQL + """
SELECT load_no, 'emp' AS feed, action, count(*) AS n FROM e_cls GROUP BY 1, 3
UNION ALL SELECT load_no, 'emp', 'rejected', count(*) FROM e WHERE EXISTS
  (SELECT 1 FROM e_rep r WHERE r.load_no = e.load_no AND r.id = e.id) GROUP BY 1
UNION ALL SELECT load_no, 'emp_location', action, count(*) FROM l_cls GROUP BY 1, 3
UNION ALL SELECT load_no, 'emp_location', 'rejected', count(*) FROM l WHERE EXISTS
  (SELECT 1 FROM l_rep r WHERE r.load_no = l.load_no AND r.id = l.id) GROUP BY 1
"""

CHANGE_FREQUENCY_PER_KEY_SQL = _REPLAY_SQL + """
SELECT id, count(*) FILTER (WHERE action = 'insert') AS n_inserts, count(*) FILTER (WHERE action = 'update') AS n_updates,
       max(load_no) AS last_version
FROM e_cls WHERE id IS NOT NULL AND action IN ('insert', 'update') GROUP BY id
"""

TOP_CHURN_KEYS_SQL = _REPLAY_SQL + """
, f AS (
  SELECT id, count(*) FILTER (WHERE action = 'update') AS n_updates
  FROM e_cls WHERE id IS NOT NULL AND action IN ('insert', 'update') GROUP BY id
)
SELECT CAST(rank AS INTEGER) AS rank, id, n_updates FROM (
  SELECT row_number() OVER (ORDER BY n_updates DESC, id ASC) AS rank, id, n_updates FROM f
) WHERE rank <= 10
"""

MASTER_REBUILD_FROM_STAGING_SQL = _REPLAY_SQL + """
, ef AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_no DESC) AS rn
                 FROM e_cls WHERE id IS NOT NULL AND action IN ('insert', 'update')) WHERE rn = 1
), lf AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_no DESC) AS rn
                 FROM l_cls WHERE id IS NOT NULL AND action IN ('insert', 'update')) WHERE rn = 1
)
SELECT coalesce(ef.id, lf.id) AS id, ef.name, ef.email, ef.age, ef.salary, ef.created_at, ef.is_active,
       lf.location, lf.address1, lf.address2, lf.city, lf.state, lf.zip
FROM ef FULL JOIN lf ON ef.id = lf.id
"""

_MASTER_FOLD_SQL = _REPLAY_SQL + """
, c AS (
  SELECT 'emp' AS feed, load_no, id, action AS stg, name, email, age, salary, created_at, is_active,
         NULL::VARCHAR AS location, NULL::VARCHAR AS address1, NULL::VARCHAR AS address2, NULL::VARCHAR AS city,
         NULL::VARCHAR AS state, NULL::VARCHAR AS zip
  FROM e_cls WHERE action IN ('insert', 'update')
  UNION ALL
  SELECT 'emp_location', load_no, id, action, NULL, NULL, NULL, NULL, NULL, NULL,
         location, address1, address2, city, state, zip
  FROM l_cls WHERE action IN ('insert', 'update')
), j AS (
  SELECT c.feed, c.load_no, c.id, c.stg,
         m.id IS NULL AND row_number() OVER (PARTITION BY c.id ORDER BY c.load_no) = 1 AS creates,
         CASE WHEN c.feed = 'emp' THEN
                c.name IS DISTINCT FROM m.name OR c.email IS DISTINCT FROM m.email OR c.age IS DISTINCT FROM m.age
                OR c.salary IS DISTINCT FROM m.salary OR c.created_at IS DISTINCT FROM m.created_at
                OR c.is_active IS DISTINCT FROM m.is_active
              ELSE
                c.location IS DISTINCT FROM m.location OR c.address1 IS DISTINCT FROM m.address1
                OR c.address2 IS DISTINCT FROM m.address2 OR c.city IS DISTINCT FROM m.city
                OR c.state IS DISTINCT FROM m.state OR c.zip IS DISTINCT FROM m.zip END AS differs
  FROM c LEFT JOIN emp_master m ON c.id = m.id
  WHERE c.id IS NOT NULL
), mc AS (
  SELECT * FROM j WHERE creates OR stg = 'update' OR differs
)"""

MASTER_CHANGE_CAPTURE_SQL = _MASTER_FOLD_SQL + """
SELECT load_no, id, CASE WHEN creates THEN 'insert' ELSE 'update' END AS _change_type FROM mc
UNION ALL
SELECT load_no, NULL, 'insert' FROM c WHERE id IS NULL
"""

MASTER_LINEAGE_AUDIT_SQL = _MASTER_FOLD_SQL + """
, ids AS (SELECT id FROM emp_master WHERE id IS NOT NULL UNION SELECT id FROM mc)
, last AS (
  SELECT id, load_no, feed FROM (
    SELECT id, load_no, feed, row_number() OVER (PARTITION BY id ORDER BY load_no DESC) AS r FROM mc
  ) WHERE r = 1
)
SELECT ids.id, last.load_no, last.feed FROM ids LEFT JOIN last ON ids.id = last.id
"""

MASTER_ROW_HISTORY_SQL = _MASTER_FOLD_SQL + """
SELECT id, count(*) AS n_changes, min(load_no) AS first_load, max(load_no) AS last_load,
       list_sort(list(load_no)) AS loads
FROM mc GROUP BY id
"""

SILENT_CHANGES_PER_LOAD_SQL = _MASTER_FOLD_SQL + """
, flags AS (
  SELECT load_no, feed, creates OR stg = 'update' OR differs AS changed FROM j
  UNION ALL SELECT load_no, feed, true FROM c WHERE id IS NULL
)
SELECT load_no, feed, count(*) AS n_staged, count(*) FILTER (WHERE changed) AS n_master_changed,
       count(*) FILTER (WHERE NOT changed) AS n_silent
FROM flags GROUP BY load_no, feed
"""
