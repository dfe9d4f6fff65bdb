"""Awards whose case file never arrives, from two streams."""

from pyspark.sql import functions as F

from casework.plans import streams
from casework.plans.cases import objects
from casework.sources.tables import read_table


def test_equals_the_batch_answer_up_to_the_watermark(spark, sf_mid, tmp_path):
    awards = read_table(spark, sf_mid, "compensation_history", ["sfdc_comp_typ_id", "sfdc_case_id", "comp_crtd_ts"])
    cases = objects(spark, sf_mid, ["persistentCustomerId"], ["customerCaseAgent"], keep=("arrived_ts",))
    cases = cases.select("arrived_ts", F.col("customer_case.customerCaseAgent.recordId").alias("case_id"))
    newest = min(awards.agg(F.max("comp_crtd_ts")).first()[0], read_table(spark, sf_mid, "case_documents", ["arrived_ts"]).agg(F.max("arrived_ts")).first()[0])
    in_time = F.expr("sfdc_case_id = case_id AND arrived_ts BETWEEN comp_crtd_ts - INTERVAL 90 DAYS AND comp_crtd_ts + INTERVAL 30 DAYS")
    settled = F.col("comp_crtd_ts") < F.lit(newest) - F.expr("INTERVAL 60 DAYS")
    want = {tuple(r) for r in awards.where(settled).join(cases, in_time, "left_anti").collect()}

    found = [tuple(r) for r in streams.awards_without_case_file(spark, sf_mid, str(tmp_path)).collect()]
    assert len(found) == len(set(found)) and set(found) == want and 0 < len(want) < awards.where(settled).distinct().count()
    # A restart finds nothing new and repeats nothing.
    assert {tuple(r) for r in streams.awards_without_case_file(spark, sf_mid, str(tmp_path)).collect()} == want
