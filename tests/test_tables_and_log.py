"""Stored tables (create, register, evolve, properties) and the key log."""

from __future__ import annotations

import pytest

from changeflow.model import master_schema, schema_of
from changeflow.session import new_run_dir
from changeflow.sources.changelog import KEY_LOG_PROPERTIES, KeyLog
from changeflow.sources.tables import TableNotFound, TableStore


def test_missing_table_raises(spark):
    store = TableStore(spark, new_run_dir(spark, "test_tables"))
    with pytest.raises(TableNotFound):
        store.read("never_stored")


def test_evolve_adds_columns_once_and_old_rows_read_null(spark):
    store = TableStore(spark, new_run_dir(spark, "test_tables"))
    store.write("t", spark.createDataFrame([("1", "a")], "id string, Name string"))
    declared = schema_of("id string, name string, age int, ok boolean")
    assert store.evolve("t", declared) == ["age", "ok"]
    assert store.evolve("t", declared) == []
    rows = store.read("t").collect()
    assert [tuple(r) for r in rows] == [("1", "a", None, None)]


def test_register_replaces_a_stale_entry_and_keeps_files(spark):
    store = TableStore(spark, new_run_dir(spark, "test_tables"))
    store.write("m", spark.createDataFrame([("old",)], "id string"), location=f"{store.root}/a")
    store.register("m", f"{store.root}/a")
    store.write("m", spark.createDataFrame([("new",)], "id string"), location=f"{store.root}/b")
    store.register("m", f"{store.root}/b")
    assert [r.id for r in store.read("m").collect()] == ["new"]
    assert [r.id for r in spark.read.parquet(f"{store.root}/a").collect()] == ["old"]


def test_properties_set_once(spark):
    store = TableStore(spark, new_run_dir(spark, "test_tables"))
    store.create("log", schema_of("id string"), KEY_LOG_PROPERTIES)
    store.create("log", schema_of("id string"), KEY_LOG_PROPERTIES)
    got = {r.property: r.value for r in store.properties("log").collect()}
    assert got == KEY_LOG_PROPERTIES


def test_key_log_append_read_and_retry(spark):
    log = KeyLog(spark, new_run_dir(spark, "test_log"))
    rows = spark.createDataFrame([("a", "g", "e1"), (None, "g", "e2")], "id string, group_id string, event_id string")
    assert log.append(rows, version=5) == 2
    assert log.append(rows, version=5) == 2  # a retried version replaces itself
    assert log.append(rows.limit(1), version=9) == 1
    assert log.read().count() == 3
    assert log.versions() == [5, 9] and log.latest_version() == 9
    assert log.read_from(6).select("id").collect()[0].id == "a"
    assert set(log.read().select("_change_type").distinct().toPandas()["_change_type"]) == {"insert"}


def test_master_schema_is_first_wins_union():
    names = master_schema().fieldNames()
    assert names[:7] == ["id", "name", "email", "age", "salary", "created_at", "is_active"]
    assert names[-2:] == ["group_id", "event_id"] and len(names) == 15 and names.count("id") == 1


def test_evolve_nested_types_and_name_clashes(spark):
    from pyspark.sql import types as T

    store = TableStore(spark, new_run_dir(spark, "test_tables"))
    created = store.create("n", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("AGE", T.IntegerType()),
    ]))
    assert created
    spark.createDataFrame([("1", ["a"], 3)], "id string, tags array<string>, AGE int").write.mode("append").parquet(
        store.location("n"))
    declared = T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("age", T.StringType()),  # same name in another case and type: kept as stored
        T.StructField("props", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("addr", T.StructType([T.StructField("city", T.StringType())])),
    ])
    assert store.evolve("n", declared) == ["props", "addr"]
    assert store.evolve("n", declared) == []
    df = store.read("n")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("id", "string"), ("tags", "array<string>"), ("AGE", "int"), ("props", "map<string,int>"),
        ("addr", "struct<city:string>"),
    ]
    assert [tuple(r) for r in df.collect()] == [("1", ["a"], 3, None, None)]


def test_schema_union_ignores_case_and_keeps_the_first_definition():
    from pyspark.sql import types as T

    from changeflow.model import union_schemas

    a = T.StructType([T.StructField("ID", T.StringType()), T.StructField("x", T.IntegerType())])
    b = T.StructType([T.StructField("id", T.LongType()), T.StructField("X", T.StringType()),
                      T.StructField("y", T.DoubleType())])
    merged = union_schemas(a, b)
    assert [(f.name, f.dataType.simpleString()) for f in merged.fields] == [("ID", "string"), ("x", "int"), ("y", "double")]


def test_first_load_with_rows_skips_empty_loads(spark, sf001, odd):
    from pyspark.sql import functions as F

    from changeflow.model import ENTITY_FEED, LOCATION_FEED
    from changeflow.sources import feeds

    for data_dir in (sf001, odd):
        for feed in (ENTITY_FEED, LOCATION_FEED):
            expected = feeds.load_rows(spark, data_dir, feed).agg(F.min("load_no")).first()[0]
            assert feeds.first_load_with_rows(spark, data_dir, feed) == expected


def test_each_logged_version_has_one_file(spark):
    log = KeyLog(spark, new_run_dir(spark, "test_log"))
    changes = spark.range(0, 400, 1, 8).selectExpr("concat('E', id) AS id", "'g' AS group_id", "string(id) AS event_id", "id % 10 AS _commit_version")
    assert log.append(changes) == 400
    assert log.versions() == list(range(10))
    assert len(log.read().inputFiles()) == 10
