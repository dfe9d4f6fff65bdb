"""Streaming queries run over everything landed so far (``availableNow``), returning their tables.

The case-file table is the landing area: its Parquet file(s) are the stream
source.  Each call uses a fresh checkpoint and output folder under the shared
folder; a scheduler that passes the same folders again resumes from the
checkpoint instead.  ``files_per_batch`` limits the files of a micro-batch; without it,
a batch takes all that has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casework.sources import sinks
from casework.sources.tables import read_table
from casework.streaming import jobs as S


def _stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None) -> DataFrame:
    """The case-file table as a stream source, be it one Parquet file or a folder of part files."""
    # The pattern matches just this name; a stream can't start from the path of a single file.
    return S.case_file_stream(spark, f"{tables_dir}/case_documents.parque[t]", files_per_batch=files_per_batch)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_documents")


def incremental_case_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Award values of every landed file, ingested as a stream; returns the output table."""
    base = out_dir or sinks.work_dir(spark, "incremental-ingest")
    q = S.start_incremental_ingest(_stream(spark, tables_dir, files_per_batch), f"{base}/values", f"{base}/quarantine", f"{base}/checkpoint")
    S.run_to_end(q)
    return sinks.read_keyed(spark, f"{base}/values", S.file_award_values(_files(spark, tables_dir)))


def hourly_file_intake_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Files, invalid files and case objects per arrival hour, kept by a streaming aggregation."""
    base = out_dir or sinks.work_dir(spark, "hourly-intake")
    S.run_to_end(S.start_hourly_intake(_stream(spark, tables_dir, files_per_batch), f"{base}/hours", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/hours")


def streaming_resend_filter(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Files passed by the streaming resend filter (first copy of each body)."""
    base = out_dir or sinks.work_dir(spark, "resend-filter")
    S.run_to_end(S.start_resend_filter(_stream(spark, tables_dir, files_per_batch), f"{base}/first-copies", f"{base}/checkpoint"))
    return S.passed_files(spark, f"{base}/first-copies")


def streaming_case_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The case state table maintained from the stream: latest version per case."""
    base = out_dir or sinks.work_dir(spark, "case-state-stream")
    S.run_to_end(S.start_case_state(_stream(spark, tables_dir, files_per_batch), f"{base}/cases", f"{base}/checkpoint"))
    return sinks.read_keyed(spark, f"{base}/cases", S.latest_case_versions(_files(spark, tables_dir))).select("case_sfdc_case_id", "doc_seq", "version_ts", "case_stt_nm")


def overdue_award_alarms(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """One alarm per award that was still open 30 days after its creation, from the stream of award versions."""
    base = out_dir or sinks.work_dir(spark, "award-progress")
    history = read_table(spark, tables_dir, "compensation_history", ["sfdc_comp_typ_id", "comp_crtd_ts", "comp_lst_mdfd_ts", "comp_stt_cd"])
    reader = spark.readStream.schema(history.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    S.run_to_end(S.start_award_progress(reader.parquet(f"{tables_dir}/compensation_history.parque[t]"), f"{base}/awards", f"{base}/checkpoint"))
    return S.overdue_awards(sinks.read_keyed(spark, f"{base}/awards", S.award_progress(history)))


def awards_without_case_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Awards whose case arrived in no file around the time of the award, found while both stream in."""
    base = out_dir or sinks.work_dir(spark, "orphan-awards")
    awards = read_table(spark, tables_dir, "compensation_history", ["sfdc_comp_typ_id", "sfdc_case_id", "comp_crtd_ts"])
    stream = spark.readStream.schema(awards.schema).parquet(f"{tables_dir}/compensation_history.parque[t]")
    S.run_to_end(S.start_orphan_awards(stream, _stream(spark, tables_dir, None), f"{base}/awards", f"{base}/checkpoint"))
    return spark.read.schema(awards.schema).parquet(f"{base}/awards").distinct()
