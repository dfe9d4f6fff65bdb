"""Batch jobs: history staging, extracts, ingest targets and layouts."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from casework.operators import joins as J
from casework.operators import publish as P
from casework.plans import cases, history, ingest
from casework.sources.tables import read_case_files
from tests.docs import document, files


def test_stage_history_twice_leaves_same_folders(spark, sf_small):
    out = tempfile.mkdtemp(prefix="stage-")
    history.stage_history_extracts(spark, sf_small, out)
    first = {n: Counter(map(tuple, spark.read.orc(f"{out}/{n}").collect())) for n in ("stage/awards", "stage/bookings", "stage/tickets")}
    history.stage_history_extracts(spark, sf_small, out)
    for name, table in (("stage/awards", "compensation_history"), ("stage/bookings", "booking_history"), ("stage/tickets", "ticket_history")):
        again = Counter(map(tuple, spark.read.orc(f"{out}/{name}").collect()))
        assert again == first[name]
        assert again == Counter(map(tuple, spark.read.parquet(f"{sf_small}/{table}.parquet").collect()))


def test_padded_extract_keeps_long_values_whole(spark, tmp_path):
    sf = spark.createDataFrame(
        [("A" * 30, "Ground Transportation Voucher", 1234567890123.45)], "sfdc_comp_typ_id string, comp_typ_ds string, comp_amt double"
    ).selectExpr("*", "'USD' curr_cd_txt", "timestamp'2025-01-01 00:00:00' comp_lst_mdfd_ts")
    sf.selectExpr("* except (comp_amt)", "cast(comp_amt as decimal(18,2)) comp_amt").write.parquet(f"{tmp_path}/compensation_history.parquet")
    text = "SELECT concat(CASE WHEN length({0}) < 20 THEN rpad({0}, 20, ' ') ELSE {0} END, CAST(comp_amt AS STRING)) r FROM compensation_history"
    settings = [(1, "query5", "SELECT 1"), (2, "query5", text.format("comp_typ_ds"))]
    spark.createDataFrame(settings, "setting_seq long, setting_name string, setting_value string").write.parquet(f"{tmp_path}/extract_settings.parquet")
    for name in ("feedback_history", "booking_history", "ticket_history"):
        spark.range(1).write.parquet(f"{tmp_path}/{name}.parquet")
    assert history.padded_extract(spark, str(tmp_path)).first()["r"] == "Ground Transportation Voucher1234567890123.45"


def test_configured_extract_unknown_name_fails(spark, sf_small):
    history.register_history_views(spark, sf_small)
    try:
        history.configured_extract(spark, {"query1": "SELECT 1"}, "nope")
    except KeyError:
        pass
    else:
        raise AssertionError("expected KeyError")


def test_rollup_overwrites_target(spark, sf_small):
    target = tempfile.mkdtemp(prefix="legs-") + "/legs"
    first = history.rollup_flight_legs(spark, sf_small, target).count()
    second = history.rollup_flight_legs(spark, sf_small, target).count()
    assert first == second == spark.read.parquet(f"{sf_small}/feedback_history.parquet").select("sfdc_case_id").distinct().count()


def test_ingest_gate_closed_writes_nothing(spark):
    out = tempfile.mkdtemp(prefix="ingest-closed-")
    targets = ingest.IngestTargets.under(out)
    loaded = ingest.ingest_files(spark, files(spark, [document("P1", "A1", "C1", awards=[])]), targets)
    assert loaded is False
    assert not os.path.exists(targets.published) and not os.path.exists(targets.curated_compensation)


def test_ingest_from_json_files_equals_table_ingest(spark, sf_small):
    landing = tempfile.mkdtemp(prefix="json-landing-")
    for r in read_case_files(spark, sf_small).select("doc_seq", "body").collect():
        with open(f"{landing}/case_{r['doc_seq']}.json", "w", encoding="utf-8") as fh:
            fh.write(r["body"])
    a = ingest.IngestTargets.under(tempfile.mkdtemp(prefix="json-ingest-"))
    b = ingest.IngestTargets.under(tempfile.mkdtemp(prefix="table-ingest-"))
    assert ingest.ingest_json_files(spark, landing, a)
    assert ingest.ingest_files(spark, read_case_files(spark, sf_small), b)
    for path_a, path_b in ((a.published, b.published), (a.curated_bookings, b.curated_bookings)):
        assert Counter(map(tuple, spark.read.orc(path_a).collect())) == Counter(map(tuple, spark.read.orc(path_b).collect()))


def test_layout_widths(spark, sf_small):
    assert len(cases.curated_compensation(spark, sf_small).columns) == 111
    assert len(cases.published_detail(spark, sf_small).columns) == 100
    assert len(cases.publish_compensation_events(spark, sf_small).columns) == 45
    assert len(cases.curated_feedback(spark, sf_small).columns) == 15
    assert len(J.WIDE_COLUMNS) == 88 and len(J.J3_COLUMNS) == 75


def test_published_events_distinct_and_keyed(spark, sf_small):
    ev = cases.publish_compensation_events(spark, sf_small)
    assert ev.count() == ev.distinct().count()
    keyed = ev.where(F.col("tbl_row_id").isNotNull()).select("tbl_row_id", "comp_evt_id", "pcid").collect()
    assert all(r["tbl_row_id"].startswith(f"{r['pcid']}|") and r["tbl_row_id"].endswith(r["comp_evt_id"]) for r in keyed)
    assert all(r["comp_evt_id"].startswith(P.DEFAULT_SOURCE_TAG + "|") for r in keyed)


def test_recommended_settings_scale_with_input():
    from casework.session import recommended_settings

    small = recommended_settings(10 << 20, 8)
    big = recommended_settings(100 << 40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_configured_extract_binds_parameters(spark, sf_small):
    history.register_history_views(spark, sf_small)
    extracts = {"one_award": "SELECT * FROM compensation_history WHERE sfdc_comp_typ_id = :award"}
    some = spark.read.parquet(f"{sf_small}/compensation_history.parquet").select("sfdc_comp_typ_id").first()[0]
    got = history.configured_extract(spark, extracts, "one_award", {"award": some})
    assert got.count() >= 1 and {r[0] for r in got.select("sfdc_comp_typ_id").collect()} == {some}
