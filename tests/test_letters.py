"""Reason suggestions for letters (all letters are made up for the tests)."""

import random

from pyspark.sql import functions as F

from casework.plans.letters import letter_reasons, letter_terms

ABOUT = {"Medical": "My medicine got too warm", "Employee Issue": "The clerk shouted at us", "Goodwill Gesture": "It was not a nice trip"}
NOISE = "seat please the came arrived waited agent review lounge for with hours".split()


def write_tables(spark, folder, answered=1500):
    rng = random.Random(4)
    letters, awards = [], []
    for i in range(answered + 300):
        reason = rng.choice([*ABOUT, "Goodwill Gesture"])
        text = [" ".join(rng.choices(NOISE, k=8)).capitalize() for _ in range(3)] + [ABOUT[reason]]
        rng.shuffle(text)
        awards.append((f"a{i}", reason, i))
        letters.append((i, f"a{i}" if i < answered else None, ". ".join(text) + "."))
    letters += [(9001, None, None), (9002, None, " \n"), (9003, "nobody", "The clerk shouted at us."), (9004, None, letters[-1][2].upper().replace(" ", "\n"))]
    spark.createDataFrame(letters, "letter_id long, sfdc_comp_typ_id string, letter_text string").write.parquet(f"{folder}/complaint_letters.parquet")
    history = spark.createDataFrame(awards, "sfdc_comp_typ_id string, comp_rsn_txt string, at long")
    history.select("sfdc_comp_typ_id", "comp_rsn_txt", F.timestamp_seconds("at").alias("comp_lst_mdfd_ts")).write.parquet(f"{folder}/compensation_history.parquet")
    return {i: reason for i, (_, reason, _) in enumerate(awards)}


def test_unanswered_letters_get_their_reason(spark, tmp_path):
    true = write_tables(spark, tmp_path)
    names = {"Medical": "Medical Assist", "Employee Issue": "Employee Behavior", "Goodwill Gesture": "Goodwill Gesture"}
    found = {r.letter_id: r.category for r in letter_reasons(spark, str(tmp_path), str(tmp_path / "report")).collect()}
    assert set(found) == {*range(1500, 1800), 9001, 9002, 9004}
    assert sum(found[i] == names[true[i]] for i in range(1500, 1800)) > 290
    assert found[9001] == found[9002] == "Goodwill Gesture"
    assert found[9004] == found[1799]
    report = spark.read.parquet(str(tmp_path / "report")).first()
    assert 200 < report["letters"] < 400 and report["accuracy"] > 0.95 > 0.6 > report["commonest"]


def test_without_answered_letters_all_get_the_usual_category(spark, tmp_path):
    write_tables(spark, tmp_path, answered=0)
    assert {r.category for r in letter_reasons(spark, str(tmp_path)).collect()} == {"Goodwill Gesture"}


def test_terms(spark):
    row = spark.createDataFrame([("Too\nLATE.  Again!",)], "t string").select(letter_terms(F.col("t"))).first()[0]
    assert set(row) == {"too", "late", "again", "too late", "late again", "too late.", "again."}


def test_given_letters_are_told_apart(spark, data_root, tmp_path):
    letter_reasons(spark, f"{data_root}/sf0.1", str(tmp_path / "report"))
    report = spark.read.parquet(str(tmp_path / "report")).first()
    assert report["accuracy"] > 0.8 > report["commonest"] + 0.1
