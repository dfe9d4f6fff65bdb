"""Care reports that combine case files with award history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions.text import hours_between, none_label, parse_utc, trim_upper
from casework.operators.latest import latest_by
from casework.operators.versions import version_order

CURRENT_CASE_VALUES = ["case_typ_nm", "created", "closed"]


def current_cases(objs: DataFrame) -> DataFrame:
    """The latest version of each case id: case type and parsed creation and closing times."""
    rows = objs.where(F.col("customer_case.customerCaseAgent.recordId").isNotNull()).select(
        F.col("customer_case.customerCaseAgent.recordId").alias("case_sfdc_case_id"),
        "doc_seq",
        "elem_pos",
        parse_utc(F.col("customer_case.customerCaseAgent.recordLastUpdatedUtcTs")).alias("version_ts"),
        F.col("customer_case.caseTypeDesc").alias("case_typ_nm"),
        parse_utc(F.col("customer_case.caseCreatedDate")).alias("created"),
        parse_utc(F.col("customer_case.caseClosedUtcTs")).alias("closed"),
    )
    return latest_by(rows, ["case_sfdc_case_id"], version_order(), CURRENT_CASE_VALUES)


def case_resolution_times(objs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per case type: closed and open cases and approximate median and 90th percentile hours to close."""
    cur = current_cases(objs)
    closed = F.col("closed").isNotNull()
    # A case closed before it was created, or without a creation time, is closed but has no duration.
    hours = F.when(F.col("closed") >= F.col("created"), hours_between("closed", "created"))
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    out = cur.groupBy(none_label("case_typ_nm").alias("case_typ_nm")).agg(
        F.count(F.when(closed, 1)).alias("closed_cases"),
        F.count(F.when(F.col("closed").isNull(), 1)).alias("open_cases"),
        q.alias("q"),
    )
    return out.select("case_typ_nm", "closed_cases", "open_cases", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))


def compensation_by_case_type(history: DataFrame, objs: DataFrame) -> DataFrame:
    """Current awards per case type (from the latest case file version) and currency, with paid totals.

    Awards whose case never arrived in a file are reported under '(unknown)'.
    Both sides are keyed by case id, so the join is an ordinary shuffle join
    that AQE may turn into a broadcast when the case side is small.
    """
    awards = latest_by(
        history, ["sfdc_comp_typ_id"], ["comp_lst_mdfd_ts", "comp_stt_cd"], ["sfdc_case_id", "comp_stt_cd", "curr_cd_txt", "comp_amt"]
    )
    types = current_cases(objs).select("case_sfdc_case_id", "case_typ_nm")
    j = awards.join(types, awards["sfdc_case_id"] == types["case_sfdc_case_id"], "left")
    paid = trim_upper("comp_stt_cd") == "COMPLETED"
    rows = j.select(
        F.when(F.col("case_sfdc_case_id").isNull(), F.lit("(unknown)")).otherwise(none_label("case_typ_nm")).alias("case_typ_nm"),
        none_label(trim_upper("curr_cd_txt")).alias("currency"),
        F.coalesce(paid, F.lit(False)).alias("paid"),
        "comp_amt",
    )
    return rows.groupBy("case_typ_nm", "currency").agg(
        F.count(F.lit(1)).alias("awards"),
        F.count(F.when(F.col("paid"), 1)).alias("paid_awards"),
        F.coalesce(F.sum(F.when(F.col("paid"), F.col("comp_amt"))), F.lit(0)).cast("decimal(28,2)").alias("paid_amt"),
        F.coalesce(F.sum("comp_amt"), F.lit(0)).cast("decimal(28,2)").alias("total_amt"),
    )
