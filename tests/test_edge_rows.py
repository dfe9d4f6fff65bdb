"""Rows that real feeds contain now and then: joined documents, impossible numbers, empty batches."""

import datetime as dt
import json
import time

from pyspark.sql import functions as F

from casework.functions import rules
from casework.operators import quality, timeline
from casework.plans import cases, customers, ingest, streams, versions

CASE = {"customerCaseSummary": {"customer": {"persistentCustomerId": "1"}, "customerCase": {"customerCaseAgent": {"recordId": "c1"}}}}


def land(spark, folder, bodies, parts=1):
    """A table of made-up case files."""
    at = dt.datetime(2025, 1, 1)
    rows = [(i, f"f{i}", at, body) for i, body in enumerate(bodies)]
    files = spark.createDataFrame(rows, "doc_seq long, file_name string, arrived_ts timestamp, body string")
    files.repartition(parts).write.parquet(f"{folder}/case_documents.parquet")
    return str(folder)


def test_joined_or_trailing_documents_are_invalid(spark, tmp_path):
    one = json.dumps(CASE)
    bad = [one + one, one + " more", one + "]", f"[{one}] [{one}]", one[:-2], "7", "", one + ',"x":1']
    tables = land(spark, tmp_path, [one, f" [{one}]", *bad])
    quarantine = str(tmp_path / "quarantine")
    for _ in range(2):  # running again replaces the quarantined rows
        found = cases.invalid_case_files(spark, tables, quarantine)
        assert sorted(r.doc_seq for r in found.collect()) == list(range(2, 2 + len(bad)))
    assert {r.doc_seq for r in cases.case_document_scan(spark, tables).collect()} == {0, 1}


def test_array_with_a_stray_element_keeps_its_objects(spark, tmp_path):
    tables = land(spark, tmp_path, [json.dumps([CASE, 1, None, CASE])])
    assert sorted(r.elem_pos for r in cases.case_document_scan(spark, tables).collect()) == [0, 3]
    assert cases.invalid_case_files(spark, tables).count() == 0


def test_streams_read_a_folder_of_part_files(spark, tmp_path):
    award = {"customerCaseAgent": {"recordId": "a"}, "compensationValue": [{"compensationMilesCnt": 5}]}
    paid = json.loads(json.dumps(CASE))
    paid["customerCaseSummary"]["customerCase"]["customerCaseCompensation"] = [award]
    tables = land(spark, tmp_path, [json.dumps(paid)] * 5 + ["[1, 2]"], parts=3)
    assert streams.incremental_case_ingest(spark, tables, str(tmp_path / "out"), files_per_batch=1).count() == 5
    assert [r.doc_seq for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()] == [5]
    assert streams.streaming_resend_filter(spark, tables).count() == 2


def test_only_invalid_files_give_empty_tables_with_their_columns(spark, tmp_path):
    tables = land(spark, tmp_path, ["{"])
    assert versions.case_current_version(spark, tables).collect() == []
    assert streams.streaming_case_state(spark, tables).columns == ["case_sfdc_case_id", "doc_seq", "version_ts", "case_stt_nm"]
    assert len(ingest.ingest_case_documents(spark, tables).columns) == 45


def test_impossible_quantity_counts_as_none(spark):
    rows = spark.createDataFrame([("9000000000000000000",), ("99999999999999999999",), (" 3 ",), ("two",)], "q string")
    assert [float(r[0]) for r in rows.select(rules.unit_value("q", 10)).collect()] == [0, 0, 30, 0]


def test_identifiers_with_a_line_break_are_invalid(spark):
    bookings = spark.createDataFrame([("p", "c", "ABCDEF\n"), ("q", "c", "abcdef")], "sfdc_pnr_id string, sfdc_case_id string, pnr_rec_locr_id string")
    assert {r.sfdc_pnr_id: r.valid for r in quality.locator_validation(bookings).collect()} == {"p": False, "q": True}


def test_busy_customer_takes_time_in_proportion(spark):
    def seconds(n):
        events = spark.range(n).select(F.lit("busy").alias("k"), F.timestamp_seconds(F.col("id") * 10).alias("ts"))
        began = time.time()
        (row,) = timeline.max_in_window(events, "k", "ts", 30).collect()
        assert row.max_count == min(n, 259_201) and row.total == n
        return time.time() - began

    seconds(1000)
    assert seconds(80_000) < 4 * seconds(20_000) + 5


def test_flight_costs_add_up_to_paid_awards(spark, sf_mid):
    costs = customers.flight_compensation_cost(spark, sf_mid).groupBy("currency").agg(F.sum("cost").alias("cost"))
    flights = spark.read.parquet(f"{sf_mid}/feedback_history.parquet").where(
        "trim(flightnum) <> '' and sfdc_case_id is not null and (flightorigindate rlike '^[0-9]{4}-' or flightorigindate rlike '/')"
    )
    awards = customers.newest_values(spark.read.parquet(f"{sf_mid}/compensation_history.parquet"), ["sfdc_case_id", "comp_stt_cd", "comp_amt", "curr_cd_txt"])
    paid = awards.where("upper(trim(comp_stt_cd)) = 'COMPLETED'").join(flights, "sfdc_case_id", "left_semi")
    want = {r[0] or "(none)": float(r[1]) for r in paid.groupBy(F.upper(F.trim("curr_cd_txt"))).agg(F.sum("comp_amt")).where("`sum(comp_amt)` is not null").collect()}
    got = {r.currency: r.cost for r in costs.collect()}
    assert got.keys() == want.keys() and all(abs(got[c] - want[c]) < 0.01 for c in want)


def test_timeline_is_numbered_without_gaps(spark, sf_small):
    numbers = customers.case_timeline(spark, sf_small).groupBy("sfdc_case_id").agg(F.max("event_no").alias("last"), F.count("*").alias("n"))
    assert numbers.where("last <> n").count() == 0


def test_award_without_any_modification_time_is_kept(spark):
    rows = [("a1", None, "x"), ("a2", dt.datetime(2025, 1, 1), "old"), ("a2", None, "undated")]
    history = spark.createDataFrame(rows, "sfdc_comp_typ_id string, comp_lst_mdfd_ts timestamp, comp_stt_cd string")
    found = customers.newest_values(history, ["comp_stt_cd"]).collect()
    assert {r.sfdc_comp_typ_id: r.comp_stt_cd for r in found} == {"a1": "x", "a2": "old"}
