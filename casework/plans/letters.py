"""Suggest a reason category for customers' letters, learned from those that an award answered.

What a letter is about stands in a few sentences among many that say nothing.  So
the features are single words, pairs of words and whole sentences, and a naive Bayes model weighs how
typical each is of a category.  Letter case and white space are evened out first.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions import rules as R
from casework.operators.overrides import newest_values
from casework.plans.models import held_out
from casework.sources import sinks
from casework.sources.tables import read_table

log = logging.getLogger(__name__)


def letter_terms(text: Column) -> Column:
    """Words, pairs of neighbouring words and sentences of a text, in lower case; a null text has none."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " "))
    sentences = F.filter(F.split(plain, r"[.!?]+ ?"), lambda x: x != "")
    words = F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda x: x != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda x: x.isNotNull()), F.transform(sentences, lambda x: F.concat(x, F.lit(".")))))


def answered_letters(letters: DataFrame, history: DataFrame) -> DataFrame:
    """Letters (with their ``terms``) that a known award answered, and the category of its newest reason."""
    reasons = newest_values(history, ["comp_rsn_txt"]).select("sfdc_comp_typ_id", R.reason_category("comp_rsn_txt").alias("category"))
    return letters.join(reasons, "sfdc_comp_typ_id").select("letter_id", "terms", "category")


def reason_estimator() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),  # the commonest category comes first
            HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 17, binary=True),
            NaiveBayes(smoothing=0.1),
        ]
    )


def suggest(letters: DataFrame, learned: DataFrame) -> DataFrame:
    """``letters`` with ``suggestion``, learned from letters with a category.

    A letter without a word gets the commonest category; all do where there is nothing to learn from.
    """
    if learned.isEmpty():
        return letters.withColumn("suggestion", R.reason_category(F.lit(None).cast("string")))
    model = reason_estimator().fit(learned)
    names = model.stages[0].labels
    found = IndexToString(inputCol="prediction", outputCol="suggestion", labels=names).transform(model.transform(letters))
    return found.withColumn("suggestion", F.when(F.size("terms") == 0, F.lit(names[0])).otherwise(F.col("suggestion")))


def letter_accuracy(answered: DataFrame) -> DataFrame:
    """How many of a fifth of the answered letters, withheld from learning, get their true category.

    One row: ``letters`` withheld, ``accuracy``, and ``commonest``, the accuracy of always naming the
    category that is commonest among the other letters.
    """
    withheld, learned = answered.where(held_out("letter_id")), answered.where(~held_out("letter_id"))
    commonest = learned.groupBy("category").count().orderBy(F.desc("count"), "category").limit(1).select(F.col("category").alias("usual"))
    judged = suggest(withheld, learned).join(F.broadcast(commonest), how="left")
    share = [F.avg((F.col("category") == F.col(c)).cast("int")).alias(name) for c, name in (("suggestion", "accuracy"), ("usual", "commonest"))]
    return judged.agg(F.count(F.lit(1)).alias("letters"), *share)


def letter_reasons(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """A reason category for every unanswered letter.

    The accuracy on withheld letters is written to ``report_dir`` and logged.
    """
    letters = read_table(spark, tables_dir, "complaint_letters", ["letter_id", "sfdc_comp_typ_id", "letter_text"])
    letters = letters.withColumn("terms", letter_terms(F.col("letter_text")))
    history = read_table(spark, tables_dir, "compensation_history", ["sfdc_comp_typ_id", "comp_lst_mdfd_ts", "comp_rsn_txt"])
    staged = sinks.work_dir(spark, "answered-letters")
    answered_letters(letters, history).write.parquet(staged)
    answered = spark.read.parquet(staged)

    report = report_dir or sinks.work_dir(spark, "letter-accuracy")
    letter_accuracy(answered).write.mode("overwrite").parquet(report)
    log.info("accuracy on withheld letters: %s", spark.read.parquet(report).first())
    return suggest(letters.where("sfdc_comp_typ_id is null"), answered).select("letter_id", F.col("suggestion").alias("category"))
