"""Streaming jobs over a landing folder: restarts read only new files and results equal batch runs."""

import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casework.sources.documents import invalid_case_files
from casework.streaming import jobs as S


def land(landing, table, start, stop, name):
    pq.write_table(table.slice(start, stop - start), f"{landing}/{name}.parquet")


@pytest.fixture()
def landing(sf_small):
    table = pq.read_table(f"{sf_small}/case_documents.parquet").sort_by("doc_seq")
    folder = tempfile.mkdtemp(prefix="landing-")
    n = table.num_rows
    land(folder, table, 0, n // 3, "a")
    land(folder, table, n // 3, 2 * n // 3, "b")
    return folder, table


def rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_incremental_ingest_restarts_without_loss_or_duplication(spark, landing, sf_small):
    folder, table = landing
    out = tempfile.mkdtemp(prefix="ingest-")

    def stream():
        return S.case_file_stream(spark, folder, files_per_batch=1)

    S.run_to_end(S.start_incremental_ingest(stream(), f"{out}/values", f"{out}/quarantine", f"{out}/ck"))
    first = spark.read.parquet(f"{out}/values")
    assert first.select("batch_id").distinct().count() == 2

    land(folder, table, 2 * table.num_rows // 3, table.num_rows, "c")
    # A made-up truncated upload, to be quarantined.
    truncated = pa.table({"doc_seq": [10**9], "file_name": ["inbound/test/truncated.json"],
                          "arrived_ts": pa.array([None], pa.timestamp("us", tz="UTC")), "body": ['{"customerCaseSummary": {']})
    pq.write_table(truncated.cast(table.schema), f"{folder}/d.parquet")
    S.run_to_end(S.start_incremental_ingest(stream(), f"{out}/values", f"{out}/quarantine", f"{out}/ck"))
    final = spark.read.parquet(f"{out}/values")
    assert final.select("batch_id").distinct().count() >= 3

    whole = spark.read.parquet(f"{sf_small}/case_documents.parquet")
    assert rows(final, S.INGEST_COLUMNS) == rows(S.file_award_values(whole), S.INGEST_COLUMNS)
    quarantine = spark.read.schema("doc_seq bigint, file_name string, batch_id int").parquet(f"{out}/quarantine")
    quarantined = Counter(r[0] for r in quarantine.select("doc_seq").collect())
    invalid = Counter(r[0] for r in invalid_case_files(whole).select("doc_seq").collect()) + Counter([10**9])
    assert quarantined == invalid


def test_replayed_batch_replaces_only_its_partition(spark):
    from casework.sources import sinks

    out = tempfile.mkdtemp(prefix="replay-")
    a = spark.createDataFrame([(1, "x", 0), (2, "y", 1)], "k int, v string, batch_id int")
    sinks.overwrite_partitions(a, out, ["batch_id"])
    sinks.overwrite_partitions(a.where("batch_id = 1"), out, ["batch_id"])
    assert sorted(tuple(r) for r in spark.read.parquet(out).select("k", "v", "batch_id").collect()) == [(1, "x", 0), (2, "y", 1)]


def test_hourly_intake_counts_survive_restart(spark, landing, sf_small):
    folder, table = landing
    out = tempfile.mkdtemp(prefix="hours-")
    for extra in (False, True):
        if extra:
            land(folder, table, 2 * table.num_rows // 3, table.num_rows, "c")
        q = S.start_hourly_intake(S.case_file_stream(spark, folder, files_per_batch=1), f"{out}/hours", f"{out}/ck")
        S.run_to_end(q)
    whole = spark.read.parquet(f"{sf_small}/case_documents.parquet")
    cols = ["hour_start", "files", "invalid_files", "case_objects"]
    assert rows(spark.read.parquet(f"{out}/hours"), cols) == rows(S.hourly_intake(whole), cols)


def test_resend_filter_and_case_state_equal_batch(spark, landing, sf_small):
    folder, table = landing
    out = tempfile.mkdtemp(prefix="state-")
    for extra in (False, True):
        if extra:
            land(folder, table, 2 * table.num_rows // 3, table.num_rows, "c")
        S.run_to_end(S.start_resend_filter(S.case_file_stream(spark, folder, files_per_batch=1), f"{out}/first", f"{out}/ck1"))
        S.run_to_end(S.start_case_state(S.case_file_stream(spark, folder, files_per_batch=1), f"{out}/cases", f"{out}/ck2"))
    whole = spark.read.parquet(f"{sf_small}/case_documents.parquet")
    want_first = S.first_copies(whole).select("f.doc_seq", "f.file_name", "f.arrived_ts")
    assert rows(S.passed_files(spark, f"{out}/first"), ["doc_seq", "file_name", "arrived_ts"]) == rows(
        want_first, ["doc_seq", "file_name", "arrived_ts"]
    )
    assert rows(spark.read.parquet(f"{out}/cases"), S.CASE_STATE_COLUMNS) == rows(S.latest_case_versions(whole), S.CASE_STATE_COLUMNS)
