"""Learned models over award history and complaint text, trained and scored with Spark ML.

Both models train on a deterministic split by a hash of the entity id (about
80% train, 20% held out), so reruns see the same split, and return their
predictions for the held-out rows so that accuracy can be measured on data the
model never saw.  Feature building, fitting and scoring are distributed
(Spark ML estimators aggregate over partitions); nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions import rules as R
from casework.functions.text import none_label, parse_utc, trim_upper
from casework.operators.latest import latest_by
from casework.plans.cases import objects
from casework.sources import sinks
from casework.sources.tables import read_table

HELD_OUT_BUCKETS = 2  # of 10


def held_out(id_col: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(10)) < HELD_OUT_BUCKETS


def _signed_log(column: str) -> Column:
    """log(1 + x) for amounts, mirrored for negative ones; a missing amount is 0."""
    value = F.coalesce(F.col(column).cast("double"), F.lit(0.0))
    return F.signum(value) * F.log1p(F.abs(value))


def award_outcomes(history: DataFrame) -> DataFrame:
    """Per award: features of its first version and whether its latest status is Failed or Void."""
    first = latest_by(
        history,
        ["sfdc_comp_typ_id"],
        [-F.unix_micros("comp_lst_mdfd_ts"), F.col("comp_stt_cd")],
        ["comp_typ_ds", "comp_rsn_txt", "curr_cd_txt", "comp_amt", "sm_val_nb"],
    )
    last = latest_by(history, ["sfdc_comp_typ_id"], ["comp_lst_mdfd_ts", "comp_stt_cd"], ["comp_stt_cd"])
    j = first.join(last, "sfdc_comp_typ_id")
    return j.select(
        "sfdc_comp_typ_id",
        none_label("comp_typ_ds").alias("award_type"),
        none_label(R.reason_category("comp_rsn_txt")).alias("reason"),
        none_label(trim_upper("curr_cd_txt")).alias("currency"),
        _signed_log("comp_amt").alias("log_amount"),
        _signed_log("sm_val_nb").alias("log_miles"),
        F.coalesce(trim_upper("comp_stt_cd").isin("FAILED", "VOID"), F.lit(False)).cast("double").alias("label"),
    )


def award_failure_estimator() -> Pipeline:
    cats = ["award_type", "reason", "currency"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["log_amount", "log_miles"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def award_failure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out awards with the predicted probability that they end Failed or Void."""
    data = sinks.stage(award_outcomes(read_table(spark, tables_dir, "compensation_history")), "award-outcomes")
    train, test = data.where(~held_out("sfdc_comp_typ_id")), data.where(held_out("sfdc_comp_typ_id"))
    model = award_failure_estimator().fit(train)
    scored = model.transform(test)
    return scored.select(
        "sfdc_comp_typ_id",
        "award_type",
        "reason",
        "currency",
        "label",
        "prediction",
        vector_to_array("probability")[1].alias("p_fail_or_void"),
    )


def case_texts(objs: DataFrame) -> DataFrame:
    """Complaint text per case id: the case's complaint description and summary, latest version first."""
    text = F.concat_ws(" ", F.col("customer_case.caseComplaintDesc"), F.col("customer_case.subjectDesc"))
    rows = objs.select(
        F.col("customer_case.customerCaseAgent.recordId").alias("case_id"),
        parse_utc(F.col("customer_case.customerCaseAgent.recordLastUpdatedUtcTs")).alias("updated"),
        "doc_seq",
        text.alias("text"),
    ).where(F.col("case_id").isNotNull() & (F.length("text") > 0))
    return latest_by(rows, ["case_id"], ["updated", "doc_seq"], ["text"])


def case_categories(history: DataFrame) -> DataFrame:
    """Per case id, the published reason category of its earliest award."""
    cat = history.select("sfdc_case_id", "sfdc_comp_typ_id", "comp_crtd_ts", R.reason_category("comp_rsn_txt").alias("category"))
    first = latest_by(cat, ["sfdc_case_id"], [-F.unix_micros("comp_crtd_ts"), F.col("sfdc_comp_typ_id")], ["category"])
    return first.withColumnRenamed("sfdc_case_id", "case_id")


def text_reason_estimator() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+", minTokenLength=2),
            StopWordsRemover(inputCol="tokens", outputCol="words"),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
        ]
    )


def complaint_text_reason_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out cases with the reason category suggested from their complaint text."""
    objs = objects(spark, tables_dir, ["persistentCustomerId"], ["customerCaseAgent", "caseComplaintDesc", "subjectDesc"])
    categories = case_categories(read_table(spark, tables_dir, "compensation_history"))
    data = sinks.stage(case_texts(objs).join(categories, "case_id"), "case-texts")
    train, test = data.where(~held_out("case_id")), data.where(held_out("case_id"))
    model = text_reason_estimator().fit(train)
    labels = model.stages[0].labels
    scored = IndexToString(inputCol="prediction", outputCol="suggested_category", labels=labels).transform(model.transform(test))
    return scored.select(
        "case_id",
        "category",
        "suggested_category",
        (F.col("category") == F.col("suggested_category")).alias("correct"),
    )
