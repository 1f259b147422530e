"""CSV files applied as loads through a stateful run, then more files later."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changeflow.model import ENTITY_FEED
from changeflow.plans.csv_ingest import empty_master, ingest_csv_files
from changeflow.plans.ingest import IngestRun, LateLoadError, StopRequested
from changeflow.session import new_run_dir

HEADER = "id,name,email,age,salary,created_at,is_active\n"


def test_files_become_ordered_loads_and_later_files_continue(spark, tmp_path):
    # made-up employee rows for the test
    (tmp_path / "emp_1.csv").write_text(HEADER + "E1,Ann,a@x,30,10.0,2020-01-01,true\nE2,Bo,b@x,40,20.0,,false\n"
                                        "E3,Cy,c@x,1,1.0,,true\nE3,Cy,c@x,2,1.0,,true\n")
    (tmp_path / "emp_2.csv").write_text(HEADER + "E1,Ann,a@x,31,10.0,2020-01-01,true\nE2,Bo,b@x,40,20.0,,false\n")
    state = new_run_dir(spark, "test_csv_ingest")
    run = ingest_csv_files(spark, [str(tmp_path / "emp_1.csv"), str(tmp_path / "emp_2.csv")], ENTITY_FEED, state)
    assert run.committed() == 2
    staging = {r.id: r.age for r in run.staging(ENTITY_FEED).collect()}
    assert staging == {"E1": 31, "E2": 40}  # E3 repeats within its file and is quarantined
    counts = {(r.load_no, r.action): r.n for r in run.counts().collect()}
    assert counts == {(1, "insert"): 2, (1, "rejected"): 2, (2, "update"): 1, (2, "unchanged"): 1}
    later = tmp_path / "more"
    later.mkdir()
    (later / "emp_3.csv").write_text(HEADER + "E3,Cy,c@x,5,1.0,,true\n")
    run = ingest_csv_files(spark, str(later / "emp_3.csv"), ENTITY_FEED, state)
    assert run.committed() == 3
    assert {r.id for r in run.staging(ENTITY_FEED).collect()} == {"E1", "E2", "E3"}
    assert run.key_log.read().count() == 4
    assert {r.id for r in run.master().collect()} == {"E1", "E2", "E3"}


def test_an_interrupted_file_is_finished_before_later_files(spark, tmp_path, monkeypatch):
    # made-up employee rows for the test
    first, second = tmp_path / "emp_late_1.csv", tmp_path / "emp_2.csv"
    first.write_text(HEADER + "E1,Ann,a@x,30,10.0,2020-01-01,true\n")
    second.write_text(HEADER + "E2,Bo,b@x,40,20.0,,false\n")
    state, whole_run = new_run_dir(spark, "test_csv_ingest"), IngestRun.run
    monkeypatch.setattr(IngestRun, "run", lambda self: whole_run(self, stop_after="stage.emp"))
    with pytest.raises(StopRequested):
        ingest_csv_files(spark, str(first), ENTITY_FEED, state)
    monkeypatch.undo()
    run = ingest_csv_files(spark, str(second), ENTITY_FEED, state)
    assert {r.id for r in run.staging(ENTITY_FEED).collect()} == {"E1", "E2"}


def run_of(spark, state, numbers):
    rows = spark.createDataFrame([(n, None, f"E{n}") for n in numbers], "load_no long, line_no int, id string")
    missing = [f for f in ENTITY_FEED.schema.fields if f.name != "id"]
    rows = rows.select("load_no", "line_no", "id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
    manifest = spark.createDataFrame([(n, "emp", None) for n in numbers], "load_no long, feed string, group_id string")
    return IngestRun(spark, state, [ENTITY_FEED], {"emp": rows}, manifest, empty_master(spark))


def test_a_load_that_lands_late_is_refused(spark):
    state = new_run_dir(spark, "test_late")
    run_of(spark, state, [1, 3]).run()
    assert run_of(spark, state, [1, 3]).run() == 3
    with pytest.raises(LateLoadError, match="2"):
        run_of(spark, state, [1, 2, 3]).run()


def test_logged_keys_find_their_master_row_before_the_batch_ends(spark):
    run = run_of(spark, new_run_dir(spark, "test_visible"), [1, 2])
    with pytest.raises(StopRequested):
        run.run(stop_after="key_log")
    assert run.key_log.read().join(run.current_master(), "id", "left_anti").count() == 0
    assert run.key_log.read().count() == 2
