"""Prepare a corpus for training: five stages, each over all that the one before kept.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which
:func:`run` writes as Parquet and reads again for the next stage.  All but the
last return the columns of ``documents``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm import decontamination, languages, pieces, secrets, similar
from casework.sources.sinks import work_dir
from casework.sources.tables import read_table


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage works on, and all others in one struct, where no name can clash."""
    return docs.select(*used, F.struct(*(F.col(c) for c in docs.columns if c not in used)).alias("others_of_row"))


def put_back(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from rows that :func:`set_aside` made, some of them changed."""
    others = rows.schema["others_of_row"].dataType.names
    return rows.select(*(changed.get(c, F.col("others_of_row")[c] if c in others else F.col(c)).alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set each document's language and drop documents in none (no text, or no letter in it).

    Repeated rows stay; without any labelled document, none stays.
    """
    model = languages.learn_languages(docs)
    found = languages.identify(set_aside(docs, "text"), model, keep=("text", "others_of_row"))
    return put_back(found.where(F.col("lang_pred") != languages.UNKNOWN), docs, lang=F.col("lang_pred"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Repeated rows give one.  Documents without a word or an id are no copies of anything.
    """
    groups = similar.near_copies(docs).select("id", "component_id").checkpoint()
    copies = groups.where("component_id < id").select(F.col("id").alias("doc_id"))
    repeated = groups.where("id is not null").groupBy(F.col("id").alias("doc_id")).count().where("count > 1").select("doc_id")
    first = docs.join(copies, "doc_id", "left_anti")
    once = first.join(repeated, "doc_id", "left_anti")
    return once.select(docs.columns).unionAll(first.join(repeated, "doc_id", "left_semi").select(docs.columns).distinct())


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a passage of a benchmark item; those without a text or an id stay."""
    found = decontamination.leaks(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
    return docs.join(found.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mark in place of every secret, and count the characters anew; a null text becomes empty."""
    located = secrets.fixed_secrets(set_aside(docs, "text"))
    ratios = secrets.learn_randomness(secrets.labelled_strings(located))
    clean = secrets.redact(secrets.find_secrets(located, ratios))
    return put_back(clean, docs, n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn the texts into piece ids, a row for each row; a null text has none."""
    return pieces.encode_texts(docs, pieces.default_model(), keep=("doc_id", "lang", "source"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        written = work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
