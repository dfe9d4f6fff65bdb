"""The inventory of JSON fields, and alarms for overdue awards (all rows are made up for the tests)."""

import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import types as T

from casework.operators.fields import field_inventory
from casework.plans import cases, streams
from tests.compare import duckdb_rows

SCHEMA = T.StructType().add("a", T.StructType().add("b", T.ArrayType(T.StringType()))).add("text", "string")


def inventory(spark, bodies):
    files = spark.createDataFrame(list(enumerate(bodies, 1)), "doc_seq long, body string").repartition(2)
    return {r.path: tuple(r)[1:] for r in field_inventory(files, SCHEMA).collect()}


def test_every_path_with_its_types(spark):
    found = inventory(spark, ['{"a": {"b": ["x", null, {"c": 1}]}, "new": true}', '[{"a": null}, {"a": {"b": []}}, 7]', '{"A": 1.5, "text": {"in": 2}}', "[]"])
    assert found == {
        "a": (["null", "object"], 3, 2, 1, True),
        "a.b": (["array"], 2, 2, 1, True),
        "a.b[]": (["null", "object", "string"], 3, 1, 1, True),
        "a.b[].c": (["number"], 1, 1, 1, True),
        "new": (["boolean"], 1, 1, 1, False),
        "A": (["number"], 1, 1, 3, False),
        "text": (["object"], 1, 1, 3, True),
        "text.in": (["number"], 1, 1, 3, True),
    }


def test_given_case_files(spark, data_root):
    """Against a walk over DuckDB's own list of all values."""
    tables = f"{data_root}/odd"
    sql = """SELECT doc_seq, t.fullkey, t.type FROM (SELECT * FROM case_documents WHERE json_valid(body)) c, json_tree(CAST(c.body AS JSON)) t
             WHERE json_type(CAST(body AS JSON)) IN ('OBJECT', 'ARRAY')"""
    paths = defaultdict(lambda: [0, set()])
    for doc_seq, key, _ in duckdb_rows(sql, tables)[1]:
        parts = [x for x in key.replace('"', "").replace("[", ".[").split(".")[1:]]
        if parts and parts[0].startswith("["):
            parts = parts[1:]
        path = "".join("[]" if x.startswith("[") else f".{x}" for x in parts).lstrip(".")
        if path and not path.startswith("[]"):
            paths[path][0] += 1
            paths[path][1].add(doc_seq)
    found = {r.path: (r.occurrences, r.files, r.first_doc_seq) for r in cases.case_field_inventory(spark, tables).collect()}
    assert found == {path: (n, len(files), min(files)) for path, (n, files) in paths.items()}


def write_versions(spark, path, rows):
    day = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(award, day + dt.timedelta(days=created), day + dt.timedelta(days=changed), status) for award, created, changed, status in rows]
    schema = "sfdc_comp_typ_id string, comp_crtd_ts timestamp, comp_lst_mdfd_ts timestamp, comp_stt_cd string"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_alarms_survive_a_restart(spark, tmp_path):
    table, out = str(tmp_path / "compensation_history.parquet"), str(tmp_path / "out")

    def alarms():
        rows = streams.overdue_award_alarms(spark, str(tmp_path), out, files_per_batch=1).collect()
        assert len({r[0] for r in rows}) == len(rows)
        return {r.sfdc_comp_typ_id: (r.alarm_ts.astimezone(dt.timezone.utc).timetuple().tm_yday - 1, r.status) for r in rows}

    write_versions(spark, table, [("open", 0, 0, " requested"), ("in time", 0, 0, "Requested"), ("in time", 0, 30, "Completed"), ("young", 20, 20, "Requested")])
    assert alarms() == {"open": (30, "REQUESTED")}
    assert alarms() == {"open": (30, "REQUESTED")}  # nothing new
    # A later file holds older rows, a repeated one, and one that closes an award too late.
    write_versions(spark, table, [("open", 0, 31, "Void"), ("open", 0, 10, "In-Progress"), ("young", 20, 20, "Requested"), ("clock", 60, 60, "Requested")])
    assert alarms() == {"open": (30, "IN-PROGRESS"), "young": (50, "REQUESTED")}
