"""Keyed state tables: merges are idempotent, order-free and equal a one-shot build."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from casework.operators import versions as V
from casework.plans import versions as plans
from casework.sources import sinks


def as_rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_award_state_in_parts_equals_whole_and_is_idempotent(spark, sf_mid):
    history = spark.read.parquet(f"{sf_mid}/compensation_history.parquet")
    whole = tempfile.mkdtemp(prefix="award-whole-")
    parts = tempfile.mkdtemp(prefix="award-parts-")
    key = "sfdc_comp_typ_id"
    sinks.merge_versions(spark, history, f"{whole}/log", f"{whole}/state", key, V.award_state)
    late = F.col("comp_lst_mdfd_ts") >= F.lit("2025-01-01").cast("timestamp")
    for part in (history.where(late), history.where(~late), history.where(late), history):
        sinks.merge_versions(spark, part, f"{parts}/log", f"{parts}/state", key, V.award_state)
    a = spark.read.parquet(f"{whole}/state").select(*V.AWARD_STATE_COLUMNS)
    b = spark.read.parquet(f"{parts}/state").select(*V.AWARD_STATE_COLUMNS)
    assert as_rows(a) == as_rows(b)
    assert a.count() == history.select(key).distinct().count()
    assert as_rows(a) == as_rows(V.award_state(history.distinct()))


def test_case_state_rerun_changes_nothing(spark, sf_small):
    path = tempfile.mkdtemp(prefix="case-state-") + "/state"
    first = as_rows(plans.case_current_version(spark, sf_small, path))
    again = as_rows(plans.case_current_version(spark, sf_small, path))
    assert first == again


def test_award_candidate_merge_rerun_changes_nothing(spark, sf_small):
    path = tempfile.mkdtemp(prefix="award-merge-") + "/state"
    first = as_rows(plans.award_state_merge(spark, sf_small, path))
    assert as_rows(plans.award_state_merge(spark, sf_small, path)) == first
