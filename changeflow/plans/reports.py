"""Reports over the landed feeds, the load manifest, the master and the key log.

All are declarative aggregates and joins.  Wherever a hot key can hold a large
share of the rows (a placeholder id), rows are pre-aggregated per key before
any join, so the hot key is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.model import (
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    ENTITY_FEED,
    EVENT_ID,
    GROUP_ID,
    LOCATION_FEED,
    decorate,
    type_name,
    union_schemas,
)
from changeflow.operators import batches
from changeflow.operators.quarantine import QUARANTINED, with_status
from changeflow.session import new_run_dir, read_table
from changeflow.sources import changelog, feeds


def key_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "key_log")


def master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL master ids, as ``_mk``."""
    return (
        read_table(spark, data_dir, "emp_master")
        .where(F.col("id").isNotNull())
        .select(F.col("id").alias("_mk"))
        .distinct()
    )


# -- key log -------------------------------------------------------------------
def batch_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows logged per key-log version."""
    return key_log(spark, data_dir).groupBy(COMMIT_VERSION).agg(F.count(F.lit(1)).alias("n"))


def median_version(log: DataFrame) -> int:
    """Median of the distinct versions of a change feed (lower middle when even)."""
    return feeds.median_value(log.select(COMMIT_VERSION).distinct(), COMMIT_VERSION)


def change_feed_read(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Key-log rows from ``version`` on (default: the median version), inclusive."""
    log = key_log(spark, data_dir)
    if version is None:
        version = median_version(log)
    return changelog.read_from_version(log, version)


def change_feed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the newest key-log version's rows."""
    return changelog.latest_changes(key_log(spark, data_dir))


def key_log_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-NULL key: its newest log entry (largest version, then latest time,
    then largest event id) and its number of entries."""
    log = key_log(spark, data_dir).where(F.col("id").isNotNull())
    newest = F.max(F.struct(COMMIT_VERSION, COMMIT_TIMESTAMP, EVENT_ID, GROUP_ID)).alias("_n")
    agg = log.groupBy("id").agg(newest, F.count(F.lit(1)).alias("n_changes"))
    return agg.select(
        "id",
        F.col("_n")[GROUP_ID].alias(GROUP_ID),
        F.col("_n")[EVENT_ID].alias(EVENT_ID),
        F.col("_n")[COMMIT_VERSION].alias(COMMIT_VERSION),
        "n_changes",
    )


def orphan_log_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged keys with no master row (plus NULL keys), which are never published."""
    per_key = key_log(spark, data_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(COMMIT_VERSION).alias("first_version"),
        F.max(COMMIT_VERSION).alias("last_version"),
    )
    keys = master_keys(spark, data_dir)
    return per_key.join(keys, per_key["id"] == keys["_mk"], "left_anti")


def messages_per_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version: rows logged and rows whose key has a master row (would be published)."""
    per_key = key_log(spark, data_dir).groupBy(COMMIT_VERSION, "id").agg(F.count(F.lit(1)).alias("n"))
    keys = master_keys(spark, data_dir)
    joined = per_key.join(keys, per_key["id"] == keys["_mk"], "left")
    return joined.groupBy(COMMIT_VERSION).agg(
        F.sum("n").cast("bigint").alias("n_logged"),
        F.coalesce(F.sum(F.when(F.col("_mk").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_published"),
    )


def validate_publish_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version (one micro-batch each): rows and rows with a NULL key.

    Versions with NULL keys are logged as warnings: those rows are logged but
    can never be published.  Only the flagged versions reach the driver.
    """
    report = batches.per_version_validation(key_log(spark, data_dir))
    for row in report.where(F.col("n_null_keys") > 0).collect():
        batches.log.warning("version %s has %d rows with a NULL key", row[COMMIT_VERSION], row["n_null_keys"])
    return report


def batch_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key-log row tagged with its micro-batch id, processing time and batch size."""
    tagged = batches.tag_batches(key_log(spark, data_dir).select(EVENT_ID, "id", COMMIT_VERSION))
    return tagged.select(
        EVENT_ID, "id", COMMIT_VERSION, "batch_id",
        F.current_timestamp().alias("processing_time"), "record_count",
    )


def error_envelope(spark: SparkSession, data_dir: str, message: str = "sink unavailable") -> DataFrame:
    """Each key-log row as part of a failed micro-batch: batch id, message, time."""
    tagged = batches.tag_batches(key_log(spark, data_dir).select(EVENT_ID, "id", COMMIT_VERSION))
    out = batches.error_envelope(tagged, F.col("batch_id"), message)
    return out.select(EVENT_ID, "id", COMMIT_VERSION, "error_batch_id", "error_message", "error_timestamp")


# -- feeds and manifest ----------------------------------------------------------
def _both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """feed, load_no, line_no, id of every landed row of both feeds."""
    parts = []
    for feed in (ENTITY_FEED, LOCATION_FEED):
        rows = feeds.feed_table(spark, data_dir, feed)
        parts.append(rows.select(F.lit(feed.name).alias("feed"), feeds.LOAD_NO, feeds.LINE_NO, "id"))
    return parts[0].unionByName(parts[1])


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per manifest load: rows, NULL-key rows, and whether it is empty."""
    counts = (
        _both_feeds(spark, data_dir)
        .groupBy("feed", feeds.LOAD_NO)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("id").isNull()).alias("n_null_keys"))
    )
    loads = feeds.manifest(spark, data_dir).select(feeds.LOAD_NO, "feed")
    joined = loads.join(counts, [feeds.LOAD_NO, "feed"], "left")
    report = joined.select(
        feeds.LOAD_NO,
        "feed",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_null_keys", F.lit(0)).cast("bigint").alias("n_null_keys"),
        (F.coalesce("n_rows", F.lit(0)) == 0).alias("is_empty"),
    )
    batches.check_load_report(report)  # empty loads are errors, NULL keys warn
    return report


def duplicate_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated within one load of either feed: rows, distinct versions, exact copies only?

    Rows are first combined per (load, key, values), so a placeholder key that
    repeats thousands of times per load shrinks map-side before the shuffle.
    """
    parts = []
    for feed in (ENTITY_FEED, LOCATION_FEED):
        rows = feeds.feed_table(spark, data_dir, feed).where(F.col("id").isNotNull())
        per_version = rows.groupBy(feeds.LOAD_NO, *feed.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = per_version.groupBy(feeds.LOAD_NO, "id").agg(
            F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_versions")
        )
        parts.append(per_key.where(F.col("n_rows") > 1).select(
            F.lit(feed.name).alias("feed"), feeds.LOAD_NO, "id", "n_rows", "n_versions",
            (F.col("n_versions") == 1).alias("exact_only"),
        ))
    return parts[0].unionByName(parts[1])


def feed_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every landed row of both feeds with status accepted / quarantined.

    The quarantined rows, with all their columns, are written aside under a
    fresh folder (``<root>/<feed>/load_no=N``); merges take only accepted rows.
    """
    root = root or new_run_dir(spark, "quarantine")
    parts = []
    for feed in (ENTITY_FEED, LOCATION_FEED):
        marked = with_status(feeds.feed_table(spark, data_dir, feed), "id", feeds.LOAD_NO)
        (marked.where(F.col("status") == QUARANTINED).drop("status")
         .write.mode("overwrite").partitionBy(feeds.LOAD_NO).parquet(f"{root}/{feed.name}"))
        parts.append(marked.select(
            F.lit(feed.name).alias("feed"), feeds.LOAD_NO, feeds.LINE_NO, "id", "status"))
    return parts[0].unionByName(parts[1])


def quarantine_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load of either feed: rows, rows set aside for repeated keys, and their share."""
    per_key = _both_feeds(spark, data_dir).groupBy("feed", feeds.LOAD_NO, "id").agg(F.count(F.lit(1)).alias("n"))
    set_aside = F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)
    per_load = per_key.groupBy("feed", feeds.LOAD_NO).agg(F.sum("n").alias("n_rows"), F.sum(set_aside).alias("n_quarantined"))
    return per_load.select(
        "feed", feeds.LOAD_NO, "n_rows", "n_quarantined",
        F.round(F.col("n_quarantined") / F.col("n_rows"), 6).alias("quarantined_share"),
    )


def late_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads whose extract is older than one already applied earlier for the same feed."""
    loads = feeds.manifest(spark, data_dir)
    w = Window.partitionBy("feed").orderBy(feeds.LOAD_NO).rowsBetween(Window.unboundedPreceding, -1)
    prior = loads.withColumn("newest_earlier_extract_ts", F.max("extract_ts").over(w))
    return prior.where(F.col("extract_ts") < F.col("newest_earlier_extract_ts")).select(
        feeds.LOAD_NO, "feed", "extract_ts", "newest_earlier_extract_ts"
    )


def load_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems between the manifest and the feed rows: empty, unknown_load, wrong_feed."""
    counts = _both_feeds(spark, data_dir).groupBy(F.col("feed").alias("row_feed"), feeds.LOAD_NO).agg(
        F.count(F.lit(1)).alias("n")
    )
    loads = feeds.manifest(spark, data_dir).select(feeds.LOAD_NO, F.col("feed").alias("load_feed"))
    joined = loads.join(counts, feeds.LOAD_NO, "full_outer")
    own = joined.groupBy(feeds.LOAD_NO, "load_feed").agg(
        F.sum(F.when(F.col("row_feed") == F.col("load_feed"), F.col("n"))).alias("own"),
        F.sum(F.when(F.col("load_feed").isNull(), F.col("n"))).alias("unknown"),
        F.sum(F.when(F.col("load_feed").isNotNull() & (F.col("row_feed") != F.col("load_feed")), F.col("n")))
        .alias("wrong"),
    )
    problems = F.array(
        F.when(F.col("load_feed").isNotNull() & F.col("own").isNull(),
               F.struct(F.lit("empty").alias("problem"), F.lit(0).cast("bigint").alias("n"))),
        F.when(F.col("unknown") > 0, F.struct(F.lit("unknown_load").alias("problem"), F.col("unknown").cast("bigint").alias("n"))),
        F.when(F.col("wrong") > 0, F.struct(F.lit("wrong_feed").alias("problem"), F.col("wrong").cast("bigint").alias("n"))),
    )
    return (
        own.select(feeds.LOAD_NO, F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
        .select(feeds.LOAD_NO, "p.problem", "p.n")
    )


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys only in the entity feed, only in the location feed, in both; and keys also in the master."""
    def keys(feed):
        return feeds.feed_table(spark, data_dir, feed).where(F.col("id").isNotNull()).select("id").distinct()

    ent = keys(ENTITY_FEED).withColumn("_e", F.lit(True))
    loc = keys(LOCATION_FEED).withColumn("_l", F.lit(True))
    both = ent.join(loc, "id", "full_outer")
    mk = master_keys(spark, data_dir).withColumn("_m", F.lit(True))
    tagged = both.join(mk, both["id"] == mk["_mk"], "left")
    cats = F.array(
        F.when(F.col("_e").isNotNull() & F.col("_l").isNull(), F.lit("entity_only"))
        .when(F.col("_e").isNull() & F.col("_l").isNotNull(), F.lit("location_only"))
        .otherwise(F.lit("both")),
        F.when(F.col("_m").isNotNull(), F.lit("in_master")),
    )
    return (
        tagged.select(F.explode(F.filter(cats, lambda c: c.isNotNull())).alias("category"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def near_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that differ only by surrounding blanks or letter case, across feeds, master and log."""
    sources = [
        feeds.feed_table(spark, data_dir, ENTITY_FEED).select("id"),
        feeds.feed_table(spark, data_dir, LOCATION_FEED).select("id"),
        read_table(spark, data_dir, "emp_master").select("id"),
        key_log(spark, data_dir).select("id"),
    ]
    ids = sources[0]
    for s in sources[1:]:
        ids = ids.unionByName(s)
    distinct_ids = ids.where(F.col("id").isNotNull()).distinct()
    normed = distinct_ids.withColumn("norm_id", F.upper(F.regexp_replace("id", r"^\s+|\s+$", "")))
    grouped = normed.groupBy("norm_id").agg(F.sort_array(F.collect_list("id")).alias("variants"))
    return grouped.where(F.size("variants") >= 2).select(
        "norm_id", "variants", F.size("variants").cast("int").alias("n_variants")
    )


def schema_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master's columns: ordered, first-wins union of both feeds' columns, then lineage.

    The feed schemas are taken from the landed feed tables' business columns.
    """
    ent = feeds.feed_table(spark, data_dir, ENTITY_FEED).select(*ENTITY_FEED.columns).schema
    loc = feeds.feed_table(spark, data_dir, LOCATION_FEED).select(*LOCATION_FEED.columns).schema
    schema = decorate(union_schemas(ent, loc))
    rows = [(i + 1, f.name, type_name(f.dataType)) for i, f in enumerate(schema.fields)]
    out = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, out)



# Check SQL (DuckDB dialect) stating the expected result for the reports above, over the tables by name.
BATCH_ROW_COUNT_SQL = "SELECT _commit_version, count(*) AS n FROM key_log GROUP BY 1"

CHANGE_FEED_READ_SQL = """
WITH v AS (SELECT quantile_disc(_commit_version, 0.5) AS v FROM (SELECT DISTINCT _commit_version FROM key_log))
SELECT k.* FROM key_log k, v WHERE k._commit_version >= v.v
"""

CHANGE_FEED_LATEST_SQL = "SELECT * FROM key_log WHERE _commit_version = (SELECT max(_commit_version) FROM key_log)"

KEY_LOG_LATEST_PER_KEY_SQL = """
SELECT id, group_id, event_id, _commit_version, n_changes FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _commit_version DESC, _commit_timestamp DESC, event_id DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS n_changes
  FROM key_log WHERE id IS NOT NULL
) WHERE rn = 1
"""

ORPHAN_LOG_KEYS_SQL = """
SELECT id, count(*) AS n_rows, min(_commit_version) AS first_version, max(_commit_version) AS last_version
FROM key_log WHERE id IS NULL OR id NOT IN (SELECT id FROM emp_master WHERE id IS NOT NULL)
GROUP BY id
"""

MESSAGES_PER_VERSION_SQL = """
SELECT k._commit_version, count(*) AS n_logged, count(m.id) AS n_published
FROM key_log k LEFT JOIN (SELECT DISTINCT id FROM emp_master WHERE id IS NOT NULL) m ON k.id = m.id
GROUP BY 1
"""

VALIDATE_PUBLISH_BATCHES_SQL = """
SELECT _commit_version, count(*) AS n_rows, count(*) FILTER (WHERE id IS NULL) AS n_null_keys FROM key_log GROUP BY 1
"""

VALIDATE_BATCH_SQL = """
WITH c AS (
  SELECT 'emp' AS feed, load_no, count(*) AS n, count(*) FILTER (WHERE id IS NULL) AS nn FROM emp_feed GROUP BY 2
  UNION ALL
  SELECT 'emp_location', load_no, count(*), count(*) FILTER (WHERE id IS NULL) FROM emp_location_feed GROUP BY 2
)
SELECT m.load_no, m.feed, coalesce(c.n, 0) AS n_rows, coalesce(c.nn, 0) AS n_null_keys, coalesce(c.n, 0) = 0 AS is_empty
FROM feed_loads m LEFT JOIN c ON m.load_no = c.load_no AND m.feed = c.feed
"""

DUPLICATE_SOURCE_KEYS_SQL = """
WITH v AS (
  SELECT 'emp' AS feed, load_no, id, count(*) AS n FROM emp_feed WHERE id IS NOT NULL
  GROUP BY load_no, id, name, email, age, salary, created_at, is_active
  UNION ALL
  SELECT 'emp_location', load_no, id, count(*) FROM emp_location_feed WHERE id IS NOT NULL
  GROUP BY load_no, id, location, address1, address2, city, state, zip
)
SELECT feed, load_no, id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions, count(*) = 1 AS exact_only
FROM v GROUP BY feed, load_no, id HAVING sum(n) > 1
"""

FEED_QUARANTINE_SQL = """
SELECT 'emp' AS feed, load_no, line_no, id,
       CASE WHEN id IS NOT NULL AND count(*) OVER (PARTITION BY load_no, id) > 1 THEN 'quarantined' ELSE 'accepted' END AS status
FROM emp_feed
UNION ALL
SELECT 'emp_location', load_no, line_no, id,
       CASE WHEN id IS NOT NULL AND count(*) OVER (PARTITION BY load_no, id) > 1 THEN 'quarantined' ELSE 'accepted' END
FROM emp_location_feed
"""

QUARANTINE_PER_LOAD_SQL = """
WITH s AS (""" + FEED_QUARANTINE_SQL.strip() + """)
SELECT feed, load_no, count(*) AS n_rows, count(*) FILTER (WHERE status = 'quarantined') AS n_quarantined,
       round(count(*) FILTER (WHERE status = 'quarantined') / count(*), 6) AS quarantined_share
FROM s GROUP BY feed, load_no
"""

LATE_LOAD_REPORT_SQL = """
SELECT load_no, feed, extract_ts, newest_earlier_extract_ts FROM (
  SELECT *, max(extract_ts) OVER (PARTITION BY feed ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS newest_earlier_extract_ts
  FROM feed_loads
) WHERE extract_ts < newest_earlier_extract_ts
"""

LOAD_MANIFEST_CHECK_SQL = """
WITH r AS (
  SELECT 'emp' AS feed, load_no FROM emp_feed UNION ALL SELECT 'emp_location', load_no FROM emp_location_feed
), c AS (SELECT feed, load_no, count(*) AS n FROM r GROUP BY 1, 2)
SELECT m.load_no, 'empty' AS problem, CAST(0 AS BIGINT) AS n FROM feed_loads m
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.load_no = m.load_no AND c.feed = m.feed)
UNION ALL
SELECT c.load_no, 'unknown_load', sum(n)::BIGINT FROM c WHERE c.load_no NOT IN (SELECT load_no FROM feed_loads) GROUP BY 1
UNION ALL
SELECT c.load_no, 'wrong_feed', sum(n)::BIGINT FROM c JOIN feed_loads m ON c.load_no = m.load_no AND c.feed <> m.feed
GROUP BY 1
"""

FEED_COVERAGE_SQL = """
WITH e AS (SELECT DISTINCT id FROM emp_feed WHERE id IS NOT NULL),
     l AS (SELECT DISTINCT id FROM emp_location_feed WHERE id IS NOT NULL),
     a AS (SELECT coalesce(e.id, l.id) AS id, e.id IS NOT NULL AS ie, l.id IS NOT NULL AS il FROM e FULL JOIN l ON e.id = l.id)
SELECT CASE WHEN ie AND NOT il THEN 'entity_only' WHEN il AND NOT ie THEN 'location_only' ELSE 'both' END AS category,
       count(*) AS n
FROM a GROUP BY 1
UNION ALL
SELECT 'in_master', count(*) FROM a WHERE id IN (SELECT id FROM emp_master WHERE id IS NOT NULL)
"""

NEAR_DUPLICATE_KEYS_SQL = """
WITH ids AS (
  SELECT id FROM emp_feed UNION SELECT id FROM emp_location_feed UNION SELECT id FROM emp_master UNION SELECT id FROM key_log
), n AS (
  SELECT id, upper(regexp_replace(id, '^\\s+|\\s+$', '', 'g')) AS norm_id FROM ids WHERE id IS NOT NULL
)
SELECT norm_id, list_sort(list(id)) AS variants, CAST(count(*) AS INTEGER) AS n_variants
FROM n GROUP BY 1 HAVING count(*) >= 2
"""

SCHEMA_UNION_SQL = """
SELECT * FROM (VALUES
  (1, 'id', 'string'), (2, 'name', 'string'), (3, 'email', 'string'), (4, 'age', 'int'), (5, 'salary', 'double'),
  (6, 'created_at', 'timestamp'), (7, 'is_active', 'boolean'), (8, 'location', 'string'), (9, 'address1', 'string'),
  (10, 'address2', 'string'), (11, 'city', 'string'), (12, 'state', 'string'), (13, 'zip', 'string'),
  (14, 'group_id', 'string'), (15, 'event_id', 'string')
) AS t(position, column_name, data_type)
"""
