"""Care reports over case files and award history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casework.operators import reports as RP
from casework.plans.cases import objects
from casework.sources.tables import read_table

CASE_FIELDS = ["customerCaseAgent", "caseTypeDesc", "caseCreatedDate", "caseClosedUtcTs"]


def case_resolution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed and open cases and approximate hours to close, per case type."""
    return RP.case_resolution_times(objects(spark, tables_dir, ["persistentCustomerId"], CASE_FIELDS))


def compensation_by_case_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current awards per case type and currency with paid and total amounts."""
    history = read_table(
        spark, tables_dir, "compensation_history", ["sfdc_comp_typ_id", "sfdc_case_id", "comp_stt_cd", "curr_cd_txt", "comp_amt", "comp_lst_mdfd_ts"]
    )
    return RP.compensation_by_case_type(history, objects(spark, tables_dir, ["persistentCustomerId"], CASE_FIELDS))
