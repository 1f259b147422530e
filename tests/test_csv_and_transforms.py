"""CSV parsing rules, header checks, reject reasons, the equality flag and the JSON collect."""

from __future__ import annotations

import os
import tempfile

from changeflow.model import ENTITY_FEED, schema_of
from changeflow.operators.transforms import collect_json_by_key, equality_flag
from changeflow.sources import csv

FOUR = schema_of("id string, name string, age int, ok boolean")


def test_csv_rules(spark):
    # made-up lines for the test: quoted commas, doubled quotes, short, long and empty lines
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "emp_x.csv"), "w") as fh:
        fh.write('zz,yy,xx,ww\n001,"A ""B"", C",x,TRUE\n2,"",3,1\n3,,4\n4,d,5,false,extra\n\n')
    df = spark.read.schema(FOUR).options(**csv.READ_OPTIONS).csv(folder)
    assert [tuple(r) for r in df.collect()] == [
        ("001", 'A "B", C', None, True), ("2", None, 3, None), ("3", None, 4, None), ("4", "d", 5, False),
    ]


def test_csv_times_are_utc_whatever_the_session_zone(spark):
    # made-up employee rows for the test
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "emp_t.csv"), "w") as fh:
        fh.write("h\nE1,n,e,1,2.0,2020-01-02 03:04:05,true\nE2,n,e,1,2.0,2020-01-02,TRUE\n"
                 "E3,n,e,1,2.0,2020-01-02T03:04:05Z,False\nE4,n,e,1,2.0,01/02/2020,yes\n")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = csv.read_typed(spark, folder, ENTITY_FEED).selectExpr(
            "id", "cast(unix_timestamp(created_at) as bigint) as t", "is_active").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    got = {r.id: (r.t, r.is_active) for r in rows}
    assert got == {"E1": (1577934245, True), "E2": (1577923200, True), "E3": (1577934245, False), "E4": (None, None)}


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_header_check(spark):
    # made-up headers for the test
    df = lines(spark, [
        ("emp_a.csv", 1, "ID, Name ,EMAIL,age,salary,created_at,is_active"),
        ("emp_b.csv", 1, "id,name,email,age,salary,created_at,is_active,department"),
        ("emp_location_c.csv", 1, "id,location,address1,address2,city,state,zip"),
        ("emp_d.csv", 1, "is_active,created_at,salary,age,email,name,id"),
    ])
    got = {r.file_name: (r.feed, r.matches) for r in csv.header_check(df).collect()}
    assert got == {"emp_a.csv": ("emp", True), "emp_b.csv": ("emp", False),
                   "emp_location_c.csv": ("emp_location", True), "emp_d.csv": ("emp", False)}


def test_only_three_forms_of_times_are_read(spark):
    # made-up employee rows for the test, most with times that a feed may not have
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    times = ["2024", "2024-01", "10:20", "2024-01-05 10:20", "2024-13-05", "2024-01-05", "2024-01-05 10:20:30", "2024-01-05T10:20:30Z"]
    lines = [f"E{i},n,e,1,2.0,{time},true" for i, time in enumerate(times)]
    with open(os.path.join(folder, "emp_t.csv"), "w") as fh:
        fh.write("\n".join(["h", *lines]) + "\n")
    read = csv.read_typed(spark, folder, ENTITY_FEED).where("created_at is not null")
    assert sorted(r.id for r in read.collect()) == ["E5", "E6", "E7"]
    raw = spark.createDataFrame([("emp_t.csv", i + 2, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    rejects = csv.parse_rejects(raw, ENTITY_FEED).collect()
    assert sorted((r.line_no, r.reason) for r in rejects) == [(n, "bad_created_at") for n in range(2, 7)]


def test_parse_rejects(spark):
    # made-up, deliberately malformed lines for the test
    df = lines(spark, [
        ("emp_a.csv", 1, "id,name,email,age,salary,created_at,is_active"),
        ("emp_a.csv", 2, 'E1,"x, ""y""",e,41.5,1.0,2020-01-01,yes'),
        ("emp_a.csv", 3, "E2,n"),
        ("emp_a.csv", 4, "E3,n,e,30,abc,06/13/2020,true,extra"),
        ("emp_a.csv", 5, "E4,n,e,,,,"),
        ("emp_a.csv", 6, ""),
        ("emp_location_b.csv", 2, "L1,x"),
    ])
    got = sorted((r.line_no, r.reason) for r in csv.parse_rejects(df, ENTITY_FEED).collect())
    assert got == [(2, "bad_age"), (2, "bad_is_active"), (3, "short"), (4, "bad_created_at"), (4, "bad_salary"),
                   (4, "long")]


def test_equality_flag(spark):
    values = ["1", "1.0", "1.00", "01", "1e0", " 1.0", "1.0000001", "abc", "one", "NaN", "-1.0", "0.0", None, "", "10e-1"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, base string")
    got = [r.base_flag for r in equality_flag(df).orderBy("id").collect()]
    assert got == [True, True, True, True, True, True, False, False, False, False, False, False, False, False, True]


def test_collect_json(spark):
    # made-up values with quotes, tabs, line breaks and non-ASCII text
    rows = [(1, 2, 'say "hi"'), (1, 1, "tab\there"), (1, None, None), (1, 1, "tab\there"), (2, 3, "日本"), (None, 4, "n")]
    df = spark.createDataFrame(rows, "id long, sub_id long, value string")
    got = {r.id: r.to_json for r in collect_json_by_key(df, "id", ["sub_id", "value"]).collect()}
    assert got[1] == ['{"sub_id":1,"value":"tab\\there"}', '{"sub_id":1,"value":"tab\\there"}',
                      '{"sub_id":2,"value":"say \\"hi\\""}', "{}"]
    assert got[2] == ['{"sub_id":3,"value":"日本"}'] and got[None] == ['{"sub_id":4,"value":"n"}']
