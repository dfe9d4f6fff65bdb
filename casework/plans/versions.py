"""Resends, late files, case and award versions, state tables, identity and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators import graph as G
from casework.operators import quality as Q
from casework.operators import versions as V
from casework.plans.cases import objects, staged_objects
from casework.sources import sinks
from casework.sources.tables import read_case_files, read_table


def duplicate_case_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies received two or more times, with their first and last copy."""
    return V.duplicate_case_files(read_case_files(spark, tables_dir, ["doc_seq", "arrived_ts", "body"]))


def late_case_files(spark: SparkSession, tables_dir: str, max_lag_seconds: int = V.DAY_SECONDS) -> DataFrame:
    """Files that landed more than a day after the newest case update they carry."""
    return V.late_case_files(read_case_files(spark, tables_dir), max_lag_seconds)


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per case object with a case id: version time, status and award count."""
    objs = objects(spark, tables_dir, ["persistentCustomerId"], ["customerCaseAgent", "caseStatusCode", "customerCaseCompensation"])
    return V.case_versions(objs)


def out_of_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases whose newer version arrived before an older one."""
    staged = sinks.work_dir(spark, "versions")
    _versions(spark, tables_dir).write.parquet(staged)
    return V.out_of_order_versions(spark.read.parquet(staged))


def case_current_version(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Merge the case versions of the files into the current-case table and return it.

    Versions go to a log keyed by case id; the current row of every touched
    case is rebuilt from its logged versions, so re-applying files changes
    nothing and ``versions_seen`` never double counts.
    """
    path = state_path or sinks.work_dir(spark, "case-state")
    versions = _versions(spark, tables_dir)
    sinks.merge_versions(spark, versions, f"{path}/versions", f"{path}/current", "case_sfdc_case_id", V.case_current_version)
    return sinks.read_keyed(spark, f"{path}/current", V.case_current_version(versions)).select(
        "case_sfdc_case_id", "doc_seq", "elem_pos", "version_ts", "case_stt_nm", "award_count", "versions_seen"
    )


def award_current_state(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Upsert award versions from history into the award state table and return it.

    Distinct history rows are logged per award; each touched award's state
    (newest version, first creation, version count) is rebuilt from its log.
    """
    path = state_path or sinks.work_dir(spark, "award-state")
    versions = read_table(spark, tables_dir, "compensation_history")
    sinks.merge_versions(spark, versions, f"{path}/versions", f"{path}/current", "sfdc_comp_typ_id", V.award_state)
    return sinks.read_keyed(spark, f"{path}/current", V.award_state(versions)).select(*V.AWARD_STATE_COLUMNS)


def award_state_merge(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Merge history and case-file award candidates into the award state table; newest wins."""
    path = state_path or sinks.work_dir(spark, "award-merge")
    hist = read_table(spark, tables_dir, "compensation_history", ["sfdc_comp_typ_id", "comp_stt_cd", "comp_lst_mdfd_ts"])
    objs = objects(spark, tables_dir, ["persistentCustomerId"], ["customerCaseAgent", "customerCaseCompensation"])
    updates = V.combine_award_candidates(V.award_state_candidates(hist, objs))
    sinks.merge_by_key(spark, updates, path, "sfdc_comp_typ_id", V.combine_award_candidates)
    return sinks.read_keyed(spark, path, updates).select("sfdc_comp_typ_id", "comp_stt_cd", "state_ts", "source")


def award_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Awards missing on one side or with different statuses in history and case files."""
    hist = read_table(spark, tables_dir, "compensation_history", ["sfdc_comp_typ_id", "comp_stt_cd", "comp_lst_mdfd_ts"])
    objs = objects(spark, tables_dir, ["persistentCustomerId"], ["customerCaseAgent", "customerCaseCompensation"])
    return V.award_reconciliation(hist, objs)


def risk_flagged_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Awards whose recipient account carries a fraud, no-fly or excessive-compensation flag."""
    customer = ["customerAgent", "fraud", "noFly", "excessiveCompensation"]
    objs = staged_objects(spark, tables_dir, "flag-objects", customer, ["customerCaseAgent", "customerCaseCompensation"])
    return V.risk_flagged_recipients(objs)


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of customer and account ids linked by ownership and award recipients."""
    objs = objects(spark, tables_dir, ["persistentCustomerId", "customerAgent"], ["caseNum"])
    owners = objs.select(F.col("customer.persistentCustomerId").alias("pcid"), F.col("customer.customerAgent.recordId").alias("acct"))
    awards = read_table(spark, tables_dir, "compensation_history", ["pcid", "comp_typ_acct_nb"]).select(
        "pcid", F.col("comp_typ_acct_nb").alias("acct")
    )
    return G.connected_components(G.identity_edges(owners, awards))


def _validated(spark: SparkSession, df: DataFrame, name: str, quarantine_dir: str | None) -> DataFrame:
    """Persist the validation result once, quarantine the invalid rows and return the full result."""
    path = sinks.work_dir(spark, name)
    df.write.parquet(path)
    result = spark.read.parquet(path)
    sinks.write_quarantine(result.where(~F.col("valid")), quarantine_dir or f"{path}-quarantine")
    return result


def locator_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Booking record locators normalised and validated; invalid rows quarantined."""
    bookings = read_table(spark, tables_dir, "booking_history")
    return _validated(spark, Q.locator_validation(bookings), "locators", quarantine_dir)


def ticket_number_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Ticket numbers normalised and validated; invalid rows quarantined."""
    tickets = read_table(spark, tables_dir, "ticket_history")
    return _validated(spark, Q.ticket_number_validation(tickets), "ticket-numbers", quarantine_dir)
