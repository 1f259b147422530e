"""Correct the tables of an ingest run after the fact.

- ``withdraw_load`` takes a wrong load back, as if it had never arrived.
- ``repair_late_loads`` restores data that a late load overwrote with an older extract.
- ``release_quarantine`` applies the newest of the rows that were set aside for repeated keys.

The first two replay the loads in another way, but only for the keys that can
differ, and compare the result with what the run holds.  A correction has a
version of its own, right after the last load: new snapshots of the staging
tables and the master, and the corrected keys in the key log, so that a publisher
sends them on.  Corrections are stored under ``<root>/corrections/_commit_version=N``
before anything is derived from them.  An interrupted correction is finished by
calling it again, and calling a finished one again changes nothing.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.lineage import derived_id
from changeflow.model import CHANGE_TYPE, COMMIT_VERSION, ENTITY_FEED, EVENT_ID, GROUP_ID, LINEAGE_COLUMNS, LOCATION_FEED, FeedSpec, master_schema
from changeflow.operators import replay as R
from changeflow.operators.corrections import apply_corrections, corrections, of_keys
from changeflow.operators.quarantine import repeated_keys
from changeflow.operators.sizing import BOUNDED, CHECK, PLANNER, is_bounded
from changeflow.plans.ingest import LOAD_NO, IngestRun, run_for, run_together, store
from changeflow.sources import feeds, files

PLACE = "_place"


def replay_keys(run: IngestRun, keys: DataFrame, loads: DataFrame, folder: str, broadcast: str = CHECK) -> tuple[dict[FeedSpec, DataFrame], DataFrame]:
    """Staging rows and master rows of ``keys`` if only ``loads`` had come, in the order of their ``_place``.

    ``loads`` has load_no and _place.  Every load of the run is scanned, but only
    rows of the keys are shuffled.  The replayed changes are stored under ``folder``,
    as both the staging rows and the master rows come from them.  ``broadcast`` is
    the policy for ``keys``.
    """
    staged, replays = {}, []
    for feed in run.feeds:
        rows = of_keys(run.stamped(feed, None, run.committed()), keys, run.key, broadcast)
        placed = rows.join(F.broadcast(loads), LOAD_NO).drop(LOAD_NO)
        repeated = store(repeated_keys(placed, feed.key, PLACE), f"{folder}/repeated_{feed.name}")
        classified = R.classify_loads(placed, None, feed, load_col=PLACE, repeated=repeated)
        replayed = R.change_feed(classified.accepted, feed, load_col=PLACE, with_preimages=False, mark_newest=True)
        path = f"{folder}/replayed_{feed.name}"
        replays.append(partial(replayed.write.mode("overwrite").parquet, path))
        staged[feed] = (replayed.schema, path)
    run_together(run.spark, *replays)
    staged = {feed: run.spark.read.schema(schema).parquet(path) for feed, (schema, path) in staged.items()}
    staging = {feed: R.latest_per_key(rows, feed) for feed, rows in staged.items()}
    start = of_keys(run.initial_master, keys, run.key, broadcast)
    return staging, R.fold_into_master(start, staged, run.key, broadcast=PLANNER).master


def _stored(run: IngestRun, table: str, version: int, schema: T.StructType) -> DataFrame:
    with_type = T.StructType([*schema.fields, T.StructField(CHANGE_TYPE, T.StringType())])
    return run.spark.read.schema(with_type).parquet(run.path("corrections", f"{COMMIT_VERSION}={version}", table))


def _correct(run: IngestRun, name: str, keys: DataFrame, loads: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """Bring the run's tables to what ``loads`` would have left for ``keys``; returns the master's corrections.

    ``removed`` lists event ids of NULL-key rows that go as well.
    """
    schemas = {feed.name: feed.stored_schema for feed in run.feeds} | {"master": run.master_schema}
    finished = files.read_text(run.spark, run.path("corrections", f"{name}.done"))
    if finished:
        return _stored(run, "master", int(finished), run.master_schema)
    version = run.begin_correction(name)
    held = {feed.name: run.staging(feed) for feed in run.feeds} | {"master": run.master()}
    held = {table: rows if rows is not None else run.spark.createDataFrame([], schemas[table]) for table, rows in held.items()}
    if not run.done(version, "corrections"):
        folder = run.path("corrections", f"{COMMIT_VERSION}={version}")
        keys.write.mode("overwrite").parquet(f"{folder}/keys")  # found once, and used for every table
        keys = run.spark.read.schema(keys.schema).parquet(f"{folder}/keys")
        broadcast = BOUNDED if is_bounded(keys) else PLANNER
        staging, master = replay_keys(run, keys, loads, folder, broadcast)
        wanted = {feed.name: rows for feed, rows in staging.items()} | {"master": master}
        lineage = {GROUP_ID: derived_id(run.token(), F.lit(name)), EVENT_ID: derived_id(run.token(), F.lit(name), run.key)}
        found = {table: corrections(of_keys(held[table], keys, run.key, broadcast), rows, run.key).withColumns(lineage) for table, rows in wanted.items()}
        run_together(run.spark, *[partial(rows.write.mode("overwrite").parquet, f"{folder}/{table}") for table, rows in found.items()])
        run.mark(version, "corrections")
    for table, rows in held.items():
        if not run.done(version, table):
            after = apply_corrections(rows, _stored(run, table, version, schemas[table]), run.key)
            if removed is not None:
                gone = removed.select(F.col(EVENT_ID).alias("_gone"))
                unkeyed = after.where(F.col(run.key).isNull()).join(gone, F.col(EVENT_ID) == F.col("_gone"), "left_anti")
                after = after.where(F.col(run.key).isNotNull()).unionByName(unkeyed)
            after.write.mode("overwrite").parquet(run.path(table, "snapshot", f"v={version}"))
            run.mark(version, table)
    changes = _stored(run, "master", version, run.master_schema)
    if not run.done(version, "key_log"):
        run.key_log.append(changes.select(run.key, *LINEAGE_COLUMNS), version=version)
        run.mark(version, "key_log")
    files.write_text(run.spark, run.path("corrections", f"{name}.done"), str(version))
    run.commit(version)
    return changes


def withdrawn_loads(run: IngestRun) -> list[int]:
    """Loads that were taken back."""
    return [int(name.removeprefix("withdraw-").removesuffix(".done")) for name in files.list_files(run.spark, run.path("corrections")) if name.startswith("withdraw-")]


def refuse_after(run: IngestRun, *kinds: str) -> None:
    """Raise if a finished correction would be lost when the loads are replayed in their order."""
    lost = [name.removesuffix(".done") for name in files.list_files(run.spark, run.path("corrections")) if name.startswith(kinds)]
    if lost:
        raise RuntimeError(f"a replay of the loads would undo {', '.join(lost)}")


def withdraw_load(run: IngestRun, load_no: int) -> DataFrame:
    """Take a load back: the run's tables become what they would be without it.

    Returns the corrected master rows: update_postimage with the new values, or
    delete for keys that only this load brought.  Keys that the load does not
    list cannot change.  NULL-key rows that it inserted go too.
    """
    refuse_after(run, "release-", "late-loads-", "joined-keys-")
    listed = {r["feed"] for r in run.manifest.where(F.col(LOAD_NO) == load_no).collect()}
    feed = next((f for f in run.feeds if f.name in listed), None)
    if feed is None or load_no > (run.committed() or 0):
        raise ValueError(f"the run has applied no load {load_no}")
    keys = run.rows[feed.name].where((F.col(LOAD_NO) == load_no) & F.col(run.key).isNotNull()).select(run.key).distinct()
    others = run.manifest.where(~F.col(LOAD_NO).isin(load_no, *withdrawn_loads(run))).select(LOAD_NO, F.col(LOAD_NO).alias(PLACE))
    unkeyed = run.changes(feed).where((F.col(COMMIT_VERSION) == load_no) & F.col(run.key).isNull())
    return _correct(run, f"withdraw-{load_no}", keys, others, unkeyed.select(EVENT_ID))


def repair_late_loads(run: IngestRun, extracts: DataFrame) -> DataFrame:
    """Let each feed's newest extract win where a load landed late; returns the corrected master rows.

    ``extracts`` has load_no, feed and extract_ts.  Only keys of late loads can
    differ: those whose extract is older than one that their feed had applied.
    """
    refuse_after(run, "release-", "joined-keys-")
    applied = extracts.where(F.col(LOAD_NO) <= (run.committed() or 0)).where(~F.col(LOAD_NO).isin(withdrawn_loads(run)))
    before = Window.partitionBy("feed").orderBy(LOAD_NO).rowsBetween(Window.unboundedPreceding, -1)
    late = applied.withColumn("_newest", F.max("extract_ts").over(before)).where("extract_ts < _newest").select(LOAD_NO, "feed")
    keys = None
    for feed in run.feeds:
        listed = run.rows[feed.name].join(F.broadcast(late.where(F.col("feed") == feed.name)), LOAD_NO, "left_semi").select(run.key)
        keys = listed if keys is None else keys.unionByName(listed)
    order = Window.orderBy("extract_ts", LOAD_NO)  # over the manifest: one row for each load
    placed = applied.select(LOAD_NO, F.row_number().over(order).cast("long").alias(PLACE))
    return _correct(run, f"late-loads-{run.applied_loads()}", keys.where(F.col(run.key).isNotNull()).distinct(), placed)


def newest_set_aside(run: IngestRun, feed: FeedSpec) -> DataFrame:
    """Per key whose newest row was set aside: that row, with its lineage.

    A key's rows in one load are all accepted or all set aside, so the key is
    released unless a later load lists it too.
    """
    rows = run.quarantine(feed).where(~F.col(LOAD_NO).isin(withdrawn_loads(run)))
    newest = F.max_by(F.struct(*rows.columns), F.struct(LOAD_NO, feeds.LINE_NO, EVENT_ID)).alias("_row")
    held = rows.groupBy(F.col(run.key).alias("_k")).agg(newest)
    loads = run.manifest.where((F.col("feed") == feed.name) & ~F.col(LOAD_NO).isin(withdrawn_loads(run))).select(LOAD_NO)
    listed = of_keys(run.rows[feed.name].where(F.col(LOAD_NO) <= run.committed()), held.select("_k"), run.key).join(F.broadcast(loads), LOAD_NO, "left_semi")
    last = listed.groupBy(F.col(run.key).alias("_l")).agg(F.max(LOAD_NO).alias("_last"))
    return held.join(last, F.col("_k") == F.col("_l")).where(F.col("_row")[LOAD_NO] == F.col("_last")).select("_row.*")


def release_quarantine(run: IngestRun) -> None:
    """Apply the newest row of each key that was set aside, unless a later load of its feed lists the key.

    The released rows are applied like one more load, with the lineage that they
    were set aside with.
    """
    name = f"release-{run.applied_loads()}"
    if files.exists(run.spark, run.path("corrections", f"{name}.done")):
        return
    version = run.begin_correction(name)
    released = {feed.name: newest_set_aside(run, feed).withColumn(LOAD_NO, F.lit(version).cast("long")) for feed in run.feeds}
    manifest = run.spark.createDataFrame([(version, feed.name, None) for feed in run.feeds], f"{LOAD_NO} long, feed string, {GROUP_ID} string")
    load = IngestRun(run.spark, run.root, run.feeds, released, manifest, run.initial_master, run.key, run.broadcast)
    load.run(until=version, exact=True, validate=False, correction=name)
    files.write_text(run.spark, run.path("corrections", f"{name}.done"), str(version))


def all_feeds(spark: SparkSession, data_dir: str) -> IngestRun:
    """A run of both feeds with all loads applied."""
    run = run_for(spark, data_dir, [ENTITY_FEED, LOCATION_FEED])
    run.run()
    return run


def job_withdraw_load(spark: SparkSession, data_dir: str, load_no: int | None = None) -> DataFrame:
    """Apply all loads, then take one entity load back (default: the largest); returns the corrected master rows."""
    run = all_feeds(spark, data_dir)
    if load_no is None:
        sizes = feeds.load_rows(spark, data_dir, ENTITY_FEED).groupBy(LOAD_NO).agg(F.count(F.lit(1)).alias("n"))
        load_no = sizes.orderBy(F.desc("n"), LOAD_NO).first()[LOAD_NO]
    return withdraw_load(run, load_no).drop(*LINEAGE_COLUMNS)


def job_repair_late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all loads, then restore what late loads overwrote with older extracts; returns the corrected master rows."""
    run = all_feeds(spark, data_dir)
    changes = repair_late_loads(run, feeds.manifest(spark, data_dir).select(LOAD_NO, "feed", "extract_ts"))
    return changes.drop(*LINEAGE_COLUMNS, CHANGE_TYPE)


def job_release_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all loads, then the newest rows that they had set aside; returns the master."""
    run = all_feeds(spark, data_dir)
    release_quarantine(run)
    return run.master().select(*master_schema().fieldNames())
