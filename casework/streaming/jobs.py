"""Streaming ingest, intake counts, resend filtering and case state.

Each ``start_*`` function takes a streaming DataFrame of case files and
returns a started :class:`StreamingQuery`; :func:`run_to_end` drives one over
everything available (``availableNow``), which is how a scheduled run works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casework.functions.text import trim_upper
from casework.operators import versions as V
from casework.schema import CASE_FILE_COLUMNS
from casework.sources import sinks
from casework.sources.documents import body_is_valid, case_objects, explode_case_objects, holds_only_objects, parse_case_files, parse_documents


def case_file_stream(
    spark: SparkSession, landing_dir: str, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream case-file rows from Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(CASE_FILE_COLUMNS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _writer(stream: DataFrame, checkpoint: str, available_now: bool):
    w = stream.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


# ----------------------------------------------------------- award values

INGEST_COLUMNS = ["doc_seq", "case_sfdc_case_id", "sfdc_comp_typ_id", "comp_stt_cd", "comp_amt", "curr_cd_txt", "sm_val_nb"]


_AWARD_BLOCKS = ["persistentCustomerId"], ["customerCaseAgent", "customerCaseCompensation"]


def file_award_values(files: DataFrame) -> DataFrame:
    """Award values of each file's case objects; equal rows within one file collapse."""
    return award_values(case_objects(files, *_AWARD_BLOCKS))


def award_values(objs: DataFrame) -> DataFrame:
    a = objs.select(
        "doc_seq",
        F.col("customer_case.customerCaseAgent.recordId").alias("case_sfdc_case_id"),
        F.explode("customer_case.customerCaseCompensation").alias("a"),
    ).where(F.col("a").isNotNull())
    v = a.select("*", F.explode("a.compensationValue").alias("v"))
    return v.select(
        "doc_seq",
        "case_sfdc_case_id",
        F.col("a.customerCaseAgent.recordId").alias("sfdc_comp_typ_id"),
        F.col("a.statusCode").alias("comp_stt_cd"),
        F.col("v.compensationAmt.currencyAmt").alias("comp_amt"),
        F.col("v.compensationAmt.currencyCode").alias("curr_cd_txt"),
        F.col("v.compensationMilesCnt").alias("sm_val_nb"),
    ).distinct()


def start_incremental_ingest(
    stream: DataFrame, output_dir: str, quarantine_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Ingest award values of newly landed files; quarantine invalid files.

    Both outputs are partitioned by ``batch_id`` and written with dynamic
    partition overwrite, so a replayed micro-batch replaces only its own
    partition.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        whole = batch.withColumn("whole", holds_only_objects(F.col("body")))
        # Written once: both outputs read the parsed files, not the bodies.
        parsed = sinks.stage(parse_case_files(whole, *_AWARD_BLOCKS, keep=("doc_seq", "file_name", "whole")), "parsed-batch")
        good = F.col("valid") & F.col("whole")
        bad = parsed.where(~good).select("doc_seq", "file_name", F.lit(batch_id).alias("batch_id"))
        sinks.overwrite_partitions(bad, quarantine_dir, ["batch_id"])
        values = award_values(explode_case_objects(parsed.where(good))).withColumn("batch_id", F.lit(batch_id))
        sinks.overwrite_partitions(values, output_dir, ["batch_id"])

    return _writer(stream, checkpoint, available_now).foreachBatch(load).start()


# ----------------------------------------------------------- hourly intake


def hourly_intake(files: DataFrame) -> DataFrame:
    """Files, invalid files and case objects per arrival hour (a windowed aggregation)."""
    valid = body_is_valid(F.col("body"))
    docs = parse_documents(F.col("body"), ["persistentCustomerId"], ["caseNum"])
    n_objects = F.coalesce(F.size(F.filter(docs, lambda d: d.isNotNull())), F.lit(0))
    rows = files.select(
        "arrived_ts", F.when(valid, 0).otherwise(1).alias("invalid"), F.when(valid, n_objects).otherwise(0).alias("objects")
    )
    counts = rows.groupBy(F.window("arrived_ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("invalid").cast("bigint").alias("invalid_files"),
        F.sum("objects").cast("bigint").alias("case_objects"),
    )
    return counts.select(F.col("window.start").alias("hour_start"), "files", "invalid_files", "case_objects")


def start_hourly_intake(stream: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-hour intake counts; the aggregation state lives in the checkpoint.

    Without a watermark every hour stays open, so late files still count in
    their own hour (one small state row per hour).  Complete output mode
    rewrites the hour table each micro-batch.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    return _writer(hourly_intake(stream), checkpoint, available_now).outputMode("complete").foreachBatch(load).start()


# ----------------------------------------------------------- resend filter


def first_copies(files: DataFrame) -> DataFrame:
    """Per body digest, the copy with the smallest doc_seq."""
    first = F.min(F.struct("doc_seq", "file_name", "arrived_ts"))
    return files.groupBy(V.body_digest().alias("digest")).agg(first.alias("f"))


def combine_first_copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.min("f").alias("f"))


def start_resend_filter(stream: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each body once: a keyed table of first copies, merged per micro-batch by digest."""

    def load(batch: DataFrame, batch_id: int) -> None:
        sinks.merge_by_key(batch.sparkSession, first_copies(batch), state_dir, "digest", combine_first_copies)

    return _writer(stream, checkpoint, available_now).foreachBatch(load).start()


def passed_files(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(state_dir).select("f.doc_seq", "f.file_name", "f.arrived_ts")


# -------------------------------------------------------------- case state

CASE_STATE_COLUMNS = ["case_sfdc_case_id", "doc_seq", "elem_pos", "version_ts", "case_stt_nm"]


def latest_case_versions(files: DataFrame) -> DataFrame:
    objs = case_objects(files, ["persistentCustomerId"], ["customerCaseAgent", "caseStatusCode", "customerCaseCompensation"])
    versions = V.case_versions(objs)
    return combine_case_versions(versions.select(*CASE_STATE_COLUMNS))


def combine_case_versions(rows: DataFrame) -> DataFrame:
    from casework.operators.latest import latest_by

    return latest_by(rows, ["case_sfdc_case_id"], V.version_order(), CASE_STATE_COLUMNS[1:])


def start_case_state(stream: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert the latest version of each case into the case state table per micro-batch.

    The merge keeps the newer version by (time, doc_seq, position), so an
    older version arriving later never replaces a newer one, and replaying a
    batch changes nothing.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        sinks.merge_by_key(batch.sparkSession, latest_case_versions(batch), state_dir, "case_sfdc_case_id", combine_case_versions)

    return _writer(stream, checkpoint, available_now).foreachBatch(load).start()


# ------------------------------------------------------------ overdue awards

CLOSED = ("COMPLETED", "FAILED", "VOID")


def award_progress(history: DataFrame) -> DataFrame:
    """Per award: when it was created and first closed, and the distinct times and statuses of its versions."""
    status = trim_upper("comp_stt_cd")
    return history.groupBy("sfdc_comp_typ_id").agg(
        F.min("comp_crtd_ts").alias("created"),
        F.min(F.when(status.isin(*CLOSED), F.col("comp_lst_mdfd_ts"))).alias("closed"),
        F.array_sort(F.collect_set(F.struct(F.col("comp_lst_mdfd_ts").alias("changed"), status.alias("status")))).alias("seen"),
    )


def combine_progress(rows: DataFrame) -> DataFrame:
    seen = F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen"))))
    return rows.groupBy("sfdc_comp_typ_id").agg(F.min("created").alias("created"), F.min("closed").alias("closed"), seen.alias("seen"))


def start_award_progress(stream: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep every award's progress while its versions stream in, in any order.

    Merging the same versions again changes nothing, so a batch that is replayed after a restart neither
    loses nor repeats an alarm.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        sinks.merge_by_key(batch.sparkSession, award_progress(batch), state_dir, "sfdc_comp_typ_id", combine_progress)

    return _writer(stream, checkpoint, available_now).foreachBatch(load).start()


def overdue_awards(progress: DataFrame, hours: int = 720) -> DataFrame:
    """One alarm for each award that was still open ``hours`` after its creation, by the newest time seen in any award."""
    now = progress.agg(F.max(F.element_at("seen", -1)["changed"])).first()[0]
    due = progress.withColumn("alarm_ts", F.col("created") + F.make_dt_interval(hours=F.lit(hours)))
    late = due.where((F.col("alarm_ts") <= F.lit(now).cast("timestamp")) & (F.col("closed").isNull() | (F.col("closed") > F.col("alarm_ts"))))
    before = F.array_max(F.filter("seen", lambda x: x["changed"] <= F.col("alarm_ts")))
    return late.select("sfdc_comp_typ_id", "alarm_ts", before["status"].alias("status"))


# ------------------------------------------------- awards without a case file


def start_orphan_awards(
    awards: DataFrame,
    files: DataFrame,
    output_dir: str,
    checkpoint: str,
    days_before: int = 90,
    days_after: int = 30,
    lateness: str = "30 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Report awards whose case arrived in no file from ``days_before`` days before the award to ``days_after`` after it.

    An outer join of two streams.  An award is reported once both streams have moved on so far that its
    case can no longer arrive in time; until then it waits in the checkpoint, as do the case ids of that
    span.  Rows more than ``lateness`` behind the newest of an earlier batch may be ignored.  An award
    without a case id has no case file; one without a creation time is never reported.
    """
    cases = case_objects(files, ["persistentCustomerId"], ["customerCaseAgent"], keep=("arrived_ts",)).select(
        "arrived_ts", F.col("customer_case.customerCaseAgent.recordId").alias("arrived_case_id")
    )
    made = awards.where("comp_crtd_ts is not null").select("sfdc_comp_typ_id", "sfdc_case_id", "comp_crtd_ts")
    # Literal intervals: from them Spark derives how long a row can still find a partner.
    in_time = F.expr(f"arrived_ts >= comp_crtd_ts - INTERVAL {days_before} DAYS AND arrived_ts <= comp_crtd_ts + INTERVAL {days_after} DAYS")
    joined = made.withWatermark("comp_crtd_ts", lateness).join(
        cases.withWatermark("arrived_ts", lateness), (F.col("sfdc_case_id") == F.col("arrived_case_id")) & in_time, "left_outer"
    )
    orphans = joined.where("arrived_case_id is null").select(made.columns)
    return _writer(orphans, checkpoint, available_now).format("parquet").start(output_dir)
