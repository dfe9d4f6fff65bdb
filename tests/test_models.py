"""Model estimators learn a planted signal and score held-out rows (training rows made up for the tests)."""

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from casework.plans import models


def test_award_failure_model_learns_planted_signal(spark):
    rng = random.Random(7)
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(1200):
        kind = rng.choice(["Check", "ECV", "SkyMiles", "Gift Basket", None])
        fails = kind == "Check" or (kind == "ECV" and rng.random() < 0.5)
        status = "Failed" if fails else rng.choice(["Completed", " completed", "Requested"])
        award_id = f"W{i}"
        amount = None if kind == "SkyMiles" else decimal.Decimal(f"{rng.uniform(5, 500):.2f}")
        rows.append((award_id, kind, "Medical", "usd ", amount, 100, "Requested", t0, t0))
        rows.append((award_id, kind, "Medical", "usd ", amount, 100, status, t0, t0 + dt.timedelta(days=3)))
    history = spark.createDataFrame(
        rows,
        "sfdc_comp_typ_id string, comp_typ_ds string, comp_rsn_txt string, curr_cd_txt string, comp_amt decimal(18,2), "
        "sm_val_nb bigint, comp_stt_cd string, comp_crtd_ts timestamp, comp_lst_mdfd_ts timestamp",
    )
    data = models.award_outcomes(history)
    train, test = data.where(~models.held_out("sfdc_comp_typ_id")), data.where(models.held_out("sfdc_comp_typ_id"))
    scored = models.award_failure_estimator().fit(train).transform(test)
    acc = scored.select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).collect()[0][0]
    assert test.count() > 100
    assert acc > 0.85


def test_text_reason_model_learns_planted_words(spark):
    rng = random.Random(11)
    words = {"Meal Service Issue": "meal dinner hungry", "Seat Issue": "seat legroom recline", "Medical Assist": "medical doctor ill"}
    filler = "flight delayed crew gate waited airport"
    rows = []
    for i in range(900):
        cat = rng.choice(list(words))
        text = " ".join(rng.sample(words[cat].split(), 2) + rng.sample(filler.split(), 3))
        rows.append((f"C{i}", text, cat))
    data = spark.createDataFrame(rows, "case_id string, text string, category string")
    train, test = data.where(~models.held_out("case_id")), data.where(models.held_out("case_id"))
    model = models.text_reason_estimator().fit(train)
    scored = model.transform(test)
    labels = model.stages[0].labels
    pred = scored.select("category", F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1).alias("p"))
    acc = pred.select(F.avg((F.col("category") == F.col("p")).cast("double"))).collect()[0][0]
    assert acc > 0.9


def test_models_score_every_held_out_row(spark, sf_mid):
    scored = models.award_failure_model(spark, sf_mid)
    probs = scored.select("p_fail_or_void").collect()
    assert probs and all(0.0 <= r[0] <= 1.0 for r in probs)
    text = models.complaint_text_reason_model(spark, sf_mid)
    assert text.where(F.col("suggested_category").isNull()).count() == 0
