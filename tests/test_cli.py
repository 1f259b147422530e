"""The command-line runner knows every library job and writes results."""

from __future__ import annotations

import inspect

from changeflow import cli


def test_every_job_takes_spark_and_a_data_folder():
    for name, job in cli.jobs().items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "data_dir"], name


def test_runs_a_job_to_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "flag")
    assert cli.main(["job_flag", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/base_input.parquet").count()


def test_schema_sync_command_is_idempotent(spark, sf001):
    from changeflow.plans import tables
    from changeflow.session import new_run_dir
    from changeflow.sources.tables import TableStore

    root = new_run_dir(spark, "test_sync")
    assert tables.main(["--root", root, "--database", "sync_test", "--master", f"{sf001}/emp_master.parquet"]) == 0
    store = TableStore(spark, root, "sync_test")
    first = {name: store.schema(name).simpleString() for name in tables.declared_tables()}
    assert tables.main(["--root", root, "--database", "sync_test"]) == 0
    assert {name: store.schema(name).simpleString() for name in tables.declared_tables()} == first
    assert store.read("emp_global").count() == spark.read.parquet(f"{sf001}/emp_master.parquet").count()


def test_publisher_command_bounded_run(spark):

    from changeflow.model import master_schema
    from changeflow.session import new_run_dir
    from changeflow.sources.changelog import KeyLog
    from changeflow.sources.topics import TopicSink
    from changeflow.streaming import publisher

    root = new_run_dir(spark, "test_publisher_cli")
    # made-up master and log rows for the test
    master = spark.createDataFrame([("a", "n") + (None,) * 11 + ("g", "e")],
                                   ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in master_schema().fields))
    master.write.parquet(f"{root}/master")
    KeyLog(spark, f"{root}/log").append(
        spark.createDataFrame([("a", "g1", "e1"), ("b", "g1", "e2")], "id string, group_id string, event_id string"),
        version=1)
    args = ["--key-log", f"{root}/log", "--master", f"{root}/master", "--checkpoint", f"{root}/ckpt",
            "--topics-root", f"{root}/topics", "--available-now"]
    assert publisher.main(args) == 0
    got = TopicSink(spark, f"{root}/topics").read("input-topic").select("change_event_id").collect()
    assert [r.change_event_id for r in got] == ["e1"]
    assert publisher.main(args) == 0  # a rerun publishes nothing new
    assert TopicSink(spark, f"{root}/topics").read("input-topic").count() == 1
