"""Smaller library helpers: sources, sinks, layouts and array helpers (values made up for the tests)."""

import json
import tempfile

from pyspark.sql import functions as F

from casework.functions.text import pluck
from casework.operators import entities as E
from casework.session import apply_settings, recommended_settings
from casework.sources import sinks
from casework.sources.documents import case_objects, read_case_documents
from casework.sources.tables import scan_table
from tests.docs import award, document, files, value


def test_read_case_documents_from_json_files(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    one = document("P1", "A1", "C1")
    many = [document("P2", "A2", "C2"), None, document("P3", "A3", "C3")]
    with open(f"{folder}/one.json", "w", encoding="utf-8") as fh:
        json.dump(one, fh, indent=2)
    with open(f"{folder}/many.json", "w", encoding="utf-8") as fh:
        json.dump(many, fh)
    with open(f"{folder}/broken.json", "w", encoding="utf-8") as fh:
        fh.write('{"customerCaseSummary": ')  # made-up truncated upload
    got = read_case_documents(spark, folder).select("customer_case.customerCaseAgent.recordId").collect()
    assert sorted(r[0] for r in got) == ["C1", "C2", "C3"]


def test_relationships_and_first_compensation(spark):
    doc = document("P1", "A1", "C1", awards=[award("W1", "A1", [value(1, "USD", None)], compensationCaseId="C1")],
                   customerCaseRelationship=[{"contactId": "X", "role": "Parent"}])
    objs = case_objects(files(spark, [doc, document("P2", "A2", "C2", customerCaseRelationship=[])]))
    rel = E.relationships(objs).collect()
    assert len(rel) == 1 and json.loads(rel[0][0][0]) == {"contactId": "X", "role": "Parent"}
    assert [r[0] for r in E.first_compensation(objs).collect()] == ["C1"]


def test_conform_and_catalog_overwrite(spark):
    df = spark.createDataFrame([("a", 1)], "x string, n int")
    shaped = sinks.conform(df, [("id", "x"), ("kind", F.lit("K")), ("count", "n")])
    assert shaped.columns == ["id", "kind", "count"] and tuple(shaped.first()) == ("a", "K", 1)
    location = tempfile.mkdtemp(prefix="catalog-table-")
    spark.sql(f"CREATE TABLE shaped_rows (id STRING, kind STRING, count INT) USING parquet LOCATION '{location}'")
    try:
        sinks.insert_overwrite(shaped, "shaped_rows", ["id", "kind", "count"])
        sinks.insert_overwrite(shaped, "shaped_rows", ["id", "kind", "count"])
        assert [tuple(r) for r in scan_table(spark, "shaped_rows", ["id", "count"]).collect()] == [("a", 1)]
    finally:
        spark.sql("DROP TABLE shaped_rows")


def test_layout_check_rejects_missing_and_repeated_columns(spark):
    df = spark.createDataFrame([("a",)], "x string")
    for bad in (["x", "y"], ["x", "x"]):
        try:
            sinks.check_layout(df, bad)
        except ValueError:
            continue
        raise AssertionError(bad)


def test_pluck_nested_fields(spark):
    df = spark.createDataFrame([([{"a": {"b": 1}}, None],)], "x array<struct<a:struct<b:int>>>")
    assert df.select(pluck("x", "a.b")).first()[0] == [1, None]


def test_apply_settings(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        apply_settings(spark, recommended_settings(1 << 30, 4))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_command_line_runner_writes_result(spark, sf_small):
    from casework.__main__ import main

    out = tempfile.mkdtemp(prefix="cli-") + "/events"
    assert main(["casework.plans.history:top_routes_by_feedback", "--tables", sf_small, "--out", out, "--format", "orc"]) == 0
    assert spark.read.orc(out).count() == 20
