"""Ingest feed loads into staging tables, the shared master and the key log.

A run keeps its state under one folder (on the cluster's shared storage)::

    <root>/_token                        seed of generated group ids
    <root>/_inflight.json                loads of the batch being applied
    <root>/_committed                    last load number fully applied
    <root>/_steps/<until>/<step>         one marker per finished step
    <root>/sizes/v=N/                          rows and NULL keys of each load
    <root>/<feed>/repeated/v=N/                keys that repeat within a load
    <root>/<feed>/changes/v=N/                 staging change feed (with pre-images)
    <root>/<feed>/quarantine/v=N/              rows set aside for repeated keys
    <root>/<feed>/counts/v=N/                  insert/update/unchanged/rejected counts
    <root>/<feed>/snapshot/v=N/                staging table after load N
    <root>/master/flags/v=N/                   each staged change and what it does to the master
    <root>/master/snapshot/v=N/                master after load N
    <root>/master/changes/v=N/                 master rows each load changed
    <root>/key_log/_commit_version=N/          changed keys, one version per load

Folders ``v=N`` belong to the batch that ended with load N and hold all of its
loads, so the number of files does not grow with the number of loads.

A corrected table has a snapshot under the version of its correction (see
:mod:`changeflow.plans.corrections`).  A table's state at version N is its newest
snapshot up to N.

All pending loads are applied as one batch by the set-based replay
(:mod:`changeflow.operators.replay`), which gives the result of applying them
one at a time in load order.  Changes are written first, and staging, master
and key log are derived from that stored copy, so random event ids are drawn
once.  Every step leaves a marker; a rerun finishes the batch in flight,
skipping finished steps, and never applies a committed load again.  A retried
step replaces its own output.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.lineage import resolve_group_ids_derived
from changeflow.model import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    ENTITY_FEED,
    EVENT_ID,
    GROUP_ID,
    INSERT,
    LOCATION_FEED,
    UPDATE_POSTIMAGE,
    FeedSpec,
    master_schema,
    schema_of,
)
from changeflow.operators import replay as R
from changeflow.operators.batches import check_load_report
from changeflow.operators.quarantine import repeated_keys
from changeflow.operators.sizing import BOUNDED, CHECK, PLANNER, is_bounded
from changeflow.session import new_run_dir, read_table
from changeflow.sources import feeds, files
from changeflow.sources.changelog import KeyLog

LOAD_NO = feeds.LOAD_NO


class LateLoadError(RuntimeError):
    """A load landed with a smaller number than one that is already applied."""


class StopRequested(RuntimeError):
    """Raised by a run asked to stop after a given step (to exercise restarts)."""


def change_schema(feed: FeedSpec) -> T.StructType:
    """Stored change-feed layout of a feed: its stored columns, change type and version."""
    return T.StructType(
        list(feed.stored_schema.fields)
        + [T.StructField(CHANGE_TYPE, T.StringType(), True), T.StructField(COMMIT_VERSION, T.LongType(), True)]
    )


COUNTS_SCHEMA = schema_of("feed string, action string, n bigint, load_no bigint")
MASTER_CHANGES_SCHEMA = schema_of("id string, _change_type string, load_no bigint")


def run_in_order(*steps: Callable[[], None]) -> None:
    for step in steps:
        step()


def run_together(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run independent steps side by side; small ones alone would leave most of the cluster idle.

    All steps end before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write rows that are used several times; returns the stored copy."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IngestRun:
    """Apply feed loads, in load order, to staging tables, the master and the key log."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed_specs: list[FeedSpec],
        rows: dict[str, DataFrame],
        manifest: DataFrame,
        initial_master: DataFrame,
        key: str = "id",
        broadcast: str = CHECK,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.feeds = list(feed_specs)
        self.rows = rows
        self.manifest = manifest.select(LOAD_NO, "feed", GROUP_ID)
        self.initial_master = initial_master
        self.master_schema = initial_master.schema
        self.key = key
        self.broadcast = broadcast  # policy for the key lists derived from the batch
        self.key_log = KeyLog(spark, f"{self.root}/key_log", key)

    # -- run state ---------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def token(self) -> str:
        """The run token that seeds generated group ids; created once and kept with the run."""
        path = self.path("_token")
        text = files.read_text(self.spark, path)
        if text:
            return text.strip()
        token = uuid.uuid4().hex
        files.write_text(self.spark, path, token)
        return token

    def committed(self) -> int | None:
        """The last load number fully applied, or None before the first batch."""
        text = files.read_text(self.spark, self.path("_committed"))
        return int(text) if text else None

    def _inflight(self) -> dict | None:
        """The batch or correction that was begun but not committed, if any."""
        text, committed = files.read_text(self.spark, self.path("_inflight.json")), self.committed()
        batch = json.loads(text) if text else None
        return batch if batch and (committed is None or batch["until"] > committed) else None

    def begin_correction(self, name: str) -> int:
        """The version of a correction, after that of the last load; the same again if the correction was interrupted.

        Loads that land later need greater numbers than a correction's version.
        """
        batch = self._inflight()
        if batch is None:
            committed = self.committed() or 0
            if self.manifest.where(F.col(LOAD_NO) == committed + 1).limit(1).count():
                raise RuntimeError(f"load {committed + 1} has the next version; apply it before a correction")
            batch = {"after": committed, "until": committed + 1, "correction": name}
            files.write_text(self.spark, self.path("_inflight.json"), json.dumps(batch))
        if batch.get("correction") != name:
            raise RuntimeError(f"{batch.get('correction', 'a batch of loads')} was interrupted; run it again before {name}")
        return batch["until"]

    def commit(self, version: int) -> None:
        """Make ``version`` the state that readers see."""
        files.write_text(self.spark, self.path("_committed"), str(version))

    def applied_loads(self) -> int | None:
        """The last load applied; the versions of corrections do not count."""
        last = self.committed()
        return None if last is None else self.manifest.where(F.col(LOAD_NO) <= last).agg(F.max(LOAD_NO)).first()[0]

    def done(self, until: int, step: str) -> bool:
        return files.exists(self.spark, self.path("_steps", str(until), step))

    def mark(self, until: int, step: str, stop_after: str | None = None) -> None:
        files.write_text(self.spark, self.path("_steps", str(until), step), "done")
        if stop_after == step:
            raise StopRequested(f"stopped after step {step} of the batch ending at load {until}")

    # -- stored tables -----------------------------------------------------------
    def _write_batch(self, rows: DataFrame, until: int, *parts: str) -> None:
        """Store the rows of the batch that ends with load ``until``."""
        rows.write.mode("overwrite").parquet(self.path(*parts, f"v={until}"))

    def _read_batches(self, schema: T.StructType, *parts: str, after: int | None = None) -> DataFrame:
        """The stored rows of all batches that hold loads after ``after``."""
        stored = [name for name in files.list_dirs(self.spark, self.path(*parts)) if name.startswith("v=")]
        paths = [self.path(*parts, name) for name in stored if after is None or int(name[2:]) > after]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _snapshot(self, table: str, version: int | None) -> str | None:
        """Folder of the table's newest snapshot up to ``version`` (default: last committed), if there is one."""
        version = self.committed() if version is None else version
        stored = [int(name[2:]) for name in files.list_dirs(self.spark, self.path(table, "snapshot")) if name.startswith("v=")]
        known = [v for v in stored if version is not None and v <= version]
        return self.path(table, "snapshot", f"v={max(known)}") if known else None

    def staging(self, feed: FeedSpec, version: int | None = None) -> DataFrame | None:
        """The feed's staging table after load ``version`` (default: last committed)."""
        path = self._snapshot(feed.name, version)
        return self.spark.read.schema(feed.stored_schema).parquet(path) if path else None

    def master(self, version: int | None = None) -> DataFrame:
        """The master after load ``version`` (default: last committed); the initial master before any batch."""
        path = self._snapshot("master", version)
        return self.spark.read.schema(self.master_schema).parquet(path) if path else self.initial_master

    def current_master(self) -> DataFrame:
        """The master as it stands: with the rows of the batch being applied, once they are written.

        Changes are logged after that point, so each logged key finds its row here.
        """
        batch = self._inflight()
        return self.master(batch["until"] if batch and self.done(batch["until"], "master") else None)

    def stored_change_schema(self, feed: FeedSpec) -> T.StructType:
        """The change feed as the run stores it: it also marks the change that leaves a key's newest row."""
        return T.StructType([*change_schema(feed).fields, T.StructField(R.NEWEST, T.BooleanType())])

    def _stored_changes(self, feed: FeedSpec, after: int | None) -> DataFrame:
        return self._read_batches(self.stored_change_schema(feed), feed.name, "changes", after=after)

    def changes(self, feed: FeedSpec, after: int | None = None, until: int | None = None) -> DataFrame:
        """The stored staging change feed of ``feed`` for versions in (after, until]."""
        df = self._stored_changes(feed, after).drop(R.NEWEST)
        if after is not None:
            df = df.where(F.col(COMMIT_VERSION) > after)
        if until is not None:
            df = df.where(F.col(COMMIT_VERSION) <= until)
        return df

    def counts(self) -> DataFrame:
        """Recorded (load_no, feed, action, n) of every applied load."""
        parts = [self._read_batches(COUNTS_SCHEMA, f.name, "counts") for f in self.feeds]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(LOAD_NO, "feed", "action", "n")

    def quarantine(self, feed: FeedSpec, after: int | None = None) -> DataFrame:
        """Rows set aside for repeated keys, with their lineage."""
        return self._read_batches(self._quarantine_schema(feed), feed.name, "quarantine", after=after)

    def master_changes(self) -> DataFrame:
        """Recorded (load_no, id, _change_type) of the master rows each load changed."""
        return self._read_batches(MASTER_CHANGES_SCHEMA, "master", "changes").select(LOAD_NO, self.key, CHANGE_TYPE)

    def master_flags(self) -> DataFrame:
        """Every staged change of the applied loads and what it did to the master (see ``flag_master_changes``)."""
        applied = [v for v in files.list_dirs(self.spark, self.path("master", "flags")) if int(v[2:]) <= (self.committed() or 0)]
        nothing = {f: self.changes(f).limit(0) for f in self.feeds}
        schema = R.flag_master_changes(self.initial_master.limit(0), nothing, self.key, PLANNER).schema
        if not applied:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.path("master", "flags", v) for v in applied])

    # -- applying loads ----------------------------------------------------------
    def stamped(self, feed: FeedSpec, after: int | None, until: int) -> DataFrame:
        """The rows of the loads in (after, until] with their group id; event ids are new ones unless the rows have some."""
        if EVENT_ID in self.rows[feed.name].columns:  # rows that were stamped before
            rows = self.rows[feed.name].where(F.col(LOAD_NO) <= until)
            return rows.select(LOAD_NO, feeds.LINE_NO, *feed.columns, GROUP_ID, EVENT_ID)
        loads = resolve_group_ids_derived(self.manifest.where(F.col("feed") == feed.name), self.token())
        loads = loads.where(F.col(LOAD_NO) <= until)
        rows = self.rows[feed.name].where(F.col(LOAD_NO) <= until)
        if after is not None:
            loads = loads.where(F.col(LOAD_NO) > after)
            rows = rows.where(F.col(LOAD_NO) > after)
        stamped = rows.join(loads.select(LOAD_NO, GROUP_ID), LOAD_NO, "inner")
        return stamped.select(LOAD_NO, feeds.LINE_NO, *feed.columns, GROUP_ID)

    def _refuse_late_loads(self) -> None:
        """Raise if a load landed after a load with a larger number was applied."""
        committed = self.committed()
        if committed is None:
            return
        applied = self.counts().select(LOAD_NO, "feed").distinct()
        for feed in self.feeds:
            numbers = self.manifest.where((F.col("feed") == feed.name) & (F.col(LOAD_NO) <= committed))
            missing = numbers.join(applied, [LOAD_NO, "feed"], "left_anti").select(LOAD_NO)
            rows = self.rows[feed.name].where(F.col(LOAD_NO) <= committed).select(LOAD_NO)
            late = sorted(r[0] for r in rows.join(missing, LOAD_NO, "left_semi").distinct().collect())
            if late:
                raise LateLoadError(f"{feed.name}: loads {late} landed after load {committed} was applied; give them new numbers")

    def _plan_batch(self, until: int | None, max_loads: int | None = None,
                    exact: bool = False, correction: str | None = None) -> tuple[int | None, int] | None:
        batch, committed = self._inflight(), self.committed()
        if batch:
            if batch.get("correction") != correction:
                raise RuntimeError(f"{batch.get('correction', 'a batch of loads')} was interrupted; run it again first")
            return batch["after"], batch["until"]
        if exact and until is not None:
            if committed is not None and until <= committed:
                self._refuse_late_loads()
                return None
            files.write_text(self.spark, self.path("_inflight.json"), json.dumps({"after": committed, "until": until}))
            return committed, until
        names = [f.name for f in self.feeds]
        pending = self.manifest.where(F.col("feed").isin(*names))
        if committed is not None:
            pending = pending.where(F.col(LOAD_NO) > committed)
        if until is not None:
            pending = pending.where(F.col(LOAD_NO) <= until)
        if max_loads is not None:
            pending = pending.select(LOAD_NO).orderBy(LOAD_NO).limit(max_loads)
        last = pending.agg(F.max(LOAD_NO)).first()[0]
        if last is None:
            return None
        files.write_text(self.spark, self.path("_inflight.json"), json.dumps({"after": committed, "until": int(last)}))
        return committed, int(last)

    def _load_counts(self, feed: FeedSpec, sizes: DataFrame, after: int | None, last: int) -> DataFrame:
        """Per load: inserts and updates (stored changes), rejected rows (stored
        quarantine) and unchanged rows (the rest of the load's size), without
        re-running the classification."""
        changes = self.changes(feed, after, last).where(F.col(CHANGE_TYPE).isin(INSERT, UPDATE_POSTIMAGE))
        written = changes.select(
            F.col(COMMIT_VERSION).alias(LOAD_NO),
            F.when(F.col(CHANGE_TYPE) == INSERT, F.lit("insert")).otherwise(F.lit("update")).alias("action"),
            F.lit(-1).alias("_sign"),
        )
        quarantine = self.quarantine(feed, after).where(F.col(LOAD_NO) <= last)
        if after is not None:
            quarantine = quarantine.where(F.col(LOAD_NO) > after)
        loads = self.manifest.where(F.col("feed") == feed.name).select(LOAD_NO)
        rows = sizes.where(F.col("feed") == feed.name).join(loads, LOAD_NO, "left_semi")
        parts = (
            written.unionByName(quarantine.select(LOAD_NO, F.lit("rejected").alias("action"), F.lit(-1).alias("_sign")))
            .unionByName(rows.select(LOAD_NO, F.lit("unchanged").alias("action"), F.col("n_rows").alias("_sign")))
        )
        per_load = parts.groupBy(LOAD_NO).agg(
            F.count_if(F.col("action") == "insert").alias("insert"),
            F.count_if(F.col("action") == "update").alias("update"),
            F.count_if(F.col("action") == "rejected").alias("rejected"),
            F.sum("_sign").alias("unchanged"),
        )
        long = per_load.select(
            LOAD_NO,
            F.explode(F.map_from_arrays(
                F.array(*[F.lit(a) for a in ("insert", "update", "rejected", "unchanged")]),
                F.array(*[F.col(a).cast("bigint") for a in ("insert", "update", "rejected", "unchanged")]),
            )).alias("action", "n"),
        )
        return long.where(F.col("n") > 0).select(F.lit(feed.name).alias("feed"), "action", "n", LOAD_NO)

    def _quarantine_schema(self, feed: FeedSpec) -> T.StructType:
        fields = [f for f in self.rows[feed.name].schema.fields if f.name not in (LOAD_NO, GROUP_ID, EVENT_ID)]
        return T.StructType(fields + [T.StructField(GROUP_ID, T.StringType()), T.StructField(EVENT_ID, T.StringType()),
                                      T.StructField(LOAD_NO, T.LongType())])

    def _load_sizes(self, after: int | None, last: int) -> DataFrame:
        """(load_no, n_rows, n_null_keys, feed) of each load in (after, last] that has rows."""
        parts = []
        for feed in self.feeds:
            rows = self.rows[feed.name].where(F.col(LOAD_NO) <= last)
            if after is not None:
                rows = rows.where(F.col(LOAD_NO) > after)
            parts.append(rows.groupBy(LOAD_NO).agg(
                F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(self.key).isNull()).alias("n_null_keys")
            ).withColumn("feed", F.lit(feed.name)))
        counts = parts[0]
        for p in parts[1:]:
            counts = counts.unionByName(p)
        return counts

    def _validate(self, sizes: DataFrame, after: int | None, last: int) -> None:
        """Log the batch's empty loads as errors and its NULL keys as warnings."""
        loads = self.manifest.where(F.col("feed").isin(*[f.name for f in self.feeds]) & (F.col(LOAD_NO) <= last))
        if after is not None:
            loads = loads.where(F.col(LOAD_NO) > after)
        report = loads.select(LOAD_NO, "feed").join(sizes, [LOAD_NO, "feed"], "left").select(
            LOAD_NO, "feed", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            F.coalesce("n_null_keys", F.lit(0)).alias("n_null_keys"),
            (F.coalesce("n_rows", F.lit(0)) == 0).alias("is_empty"),
        )
        check_load_report(report)

    def run(self, until: int | None = None, stop_after: str | None = None, max_loads: int | None = None,
            exact: bool = False, validate: bool = True, correction: str | None = None) -> int | None:
        """Apply every pending load (up to ``until``); returns the last load applied.

        With ``max_loads`` the loads are applied in batches of at most that many,
        which bounds a key's window (one row per load) during a long backfill.
        With ``exact`` the batch ends at ``until`` without looking it up in the
        manifest (the caller knows its newest load, as a stream does), and
        ``validate=False`` leaves load validation to a caller that already did it.
        ``correction`` names the correction whose rows this run applies as a load.
        """
        if not exact:
            self._refuse_late_loads()
        while True:
            batch = self._plan_batch(until, max_loads, exact, correction)
            if batch is None:
                return self.committed()
            self._apply_batch(*batch, stop_after, validate)
            if max_loads is None:
                return self.committed()

    def _apply_batch(self, after: int | None, last: int, stop_after: str | None, validate: bool = True) -> int:
        """Apply the loads in (after, last] as one set-based batch, step by step."""
        sizes = self._load_sizes(after, last)
        if validate:
            sizes = store(sizes, self.path("sizes", f"v={last}"))
            self._validate(sizes, after, last)
        together = partial(run_together, self.spark) if stop_after is None else run_in_order
        self.token()  # created before steps that run side by side ask for it
        together(*[partial(self._stage, feed, after, last, stop_after, together) for feed in self.feeds])
        tables = [step for feed in self.feeds for step in (
            partial(self._count, feed, sizes, after, last, stop_after), partial(self._next_staging, feed, after, last, stop_after))]
        staged = {
            f: self.changes(f, after, last).where(F.col(CHANGE_TYPE).isin(INSERT, UPDATE_POSTIMAGE))
            for f in self.feeds
        }
        together(*tables, partial(self._next_master, staged, after, last, stop_after, together))
        if not self.done(last, "key_log"):  # after the master, so that a publisher finds each logged key there
            logged = None
            for f, rows in staged.items():
                part = rows.select(self.key, GROUP_ID, EVENT_ID, COMMIT_VERSION)
                logged = part if logged is None else logged.unionByName(part)
            self.key_log.append(logged)
            self.mark(last, "key_log", stop_after)
        self.commit(last)
        return last

    def _stage(self, feed: FeedSpec, after: int | None, last: int, stop_after: str | None, together: Callable) -> None:
        """Store the batch's staging changes and the rows that it sets aside."""
        step = f"stage.{feed.name}"
        if not self.done(last, step):
            rows, repeated = self.stamped(feed, after, last), None
            if self.broadcast == CHECK:  # a small batch is read again sooner than its keys are stored
                repeated = store(repeated_keys(rows, feed.key), self.path(feed.name, "repeated", f"v={last}"))
            classified = R.classify_loads(rows, self.staging(feed, after), feed, broadcast=self.broadcast, repeated=repeated)
            together(partial(self._write_batch, R.change_feed(classified.accepted, feed, mark_newest=True), last, feed.name, "changes"),
                     partial(self._write_batch, classified.rejected, last, feed.name, "quarantine"))
            self.mark(last, step, stop_after)

    def _count(self, feed: FeedSpec, sizes: DataFrame, after: int | None, last: int, stop_after: str | None) -> None:
        step = f"counts.{feed.name}"
        if not self.done(last, step):
            self._write_batch(self._load_counts(feed, sizes, after, last), last, feed.name, "counts")
            self.mark(last, step, stop_after)

    def _next_staging(self, feed: FeedSpec, after: int | None, last: int, stop_after: str | None) -> None:
        step = f"snapshot.{feed.name}"
        if not self.done(last, step):
            snap = R.next_snapshot(self.staging(feed, after), self._stored_changes(feed, after), feed,
                                   broadcast=self.broadcast)
            self._write_batch(snap, last, feed.name, "snapshot")
            self.mark(last, step, stop_after)

    def _next_master(self, staged: dict[FeedSpec, DataFrame], after: int | None, last: int,
                     stop_after: str | None, together: Callable) -> None:
        """Store what the staged changes do to the master, and then the new master."""
        if self.done(last, "master"):
            return
        small = is_bounded(R.staged_keys(staged, self.key), self.broadcast)
        flagged = R.flag_master_changes(self.master(after), staged, self.key, BOUNDED if small else PLANNER)
        if not self.done(last, "master_flags"):
            self._write_batch(flagged, last, "master", "flags")
            self.mark(last, "master_flags", stop_after)
        stored = self.spark.read.schema(flagged.schema).parquet(self.path("master", "flags", f"v={last}"))
        fold = R.apply_master_flags(self.master(after), stored, self.key, broadcast_changed=small)
        together(partial(self._write_batch, fold.master, last, "master", "snapshot"),
                 partial(self._write_batch, fold.changes, last, "master", "changes"))
        self.mark(last, "master", stop_after)


def run_for(spark: SparkSession, data_dir: str, feed_specs: list[FeedSpec], root: str | None = None) -> IngestRun:
    rows = {f.name: feeds.feed_table(spark, data_dir, f) for f in feed_specs}
    master = read_table(spark, data_dir, "emp_master").select(*master_schema().fieldNames())
    return IngestRun(
        spark, root or new_run_dir(spark, "ingest"), feed_specs, rows, feeds.manifest(spark, data_dir), master
    )


def job_ingest_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every entity load to the entity staging table, the master and the key log;
    returns the final entity staging table."""
    run = run_for(spark, data_dir, [ENTITY_FEED])
    run.run()
    return run.staging(ENTITY_FEED)


def job_ingest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every location load; returns the final location staging table."""
    run = run_for(spark, data_dir, [LOCATION_FEED])
    run.run()
    return run.staging(LOCATION_FEED)


def job_ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both feeds' loads interleaved in load order; returns the final master."""
    run = run_for(spark, data_dir, [ENTITY_FEED, LOCATION_FEED])
    run.run()
    return run.master()


def job_ingest_rerun_after_stop(spark: SparkSession, data_dir: str, stop_after: str = "snapshot.emp") -> DataFrame:
    """Stop an ingest run after one step, run it again, and return the final master."""
    root = new_run_dir(spark, "ingest")
    first = run_for(spark, data_dir, [ENTITY_FEED, LOCATION_FEED], root)
    try:
        first.run(stop_after=stop_after)
    except StopRequested:
        pass
    second = run_for(spark, data_dir, [ENTITY_FEED, LOCATION_FEED], root)
    second.run()
    return second.master()
