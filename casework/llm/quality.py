"""Judge texts by simple counts and by how much they read like trusted ones.

A text is cut into runs of letters and runs of other signs.  Single runs and
pairs of neighbours are hashed into buckets.  Two multinomials over the buckets
are learned, one from trusted documents and one from the whole corpus.  A
text's score is the mean log-likelihood ratio of its runs and pairs; texts
below a fixed threshold are rejected.

All of it is DataFrame expressions.  What the learned model sends through the
driver is one number per bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.sources.tables import read_table

BUCKETS = 1 << 13
#: The least mean log-likelihood ratio of a text that is kept.
THRESHOLD = -0.25
#: Most labelled documents that the trusted multinomial is learned from.
TRUSTED = 20_000

_SPACE = r"[\x20\x09-\x0D]+"
_RUNS = r"\p{L}+|[^\p{L}\x20\x09-\x0D]+"
_WINDOW = 5


def _pairs_with_next(hashes: Column) -> Column:
    return F.transform(F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))), lambda h, i: F.xxhash64(hashes[i], h))


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to each row; a null text counts as empty.

    n_dup_lines are lines with a word that equal an earlier line; n_repeat_words are words in
    five-word windows that the text has twice or more.  Columns named words, lines, hashes, windows,
    sorted or starts don't stay: pack them into a struct.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = docs.withColumn("words", F.array_remove(F.split(whole, _SPACE), ""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)
    counted = words.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long"),
            "lines": lines,
            "hashes": F.transform("words", lambda w: F.xxhash64(w)),
        }
    )
    n = F.greatest(F.size("hashes") - (_WINDOW - 1), F.lit(0))
    windows = F.transform(
        F.slice("hashes", 1, n), lambda h, i: F.xxhash64(h, *(F.col("hashes")[i + k] for k in range(1, _WINDOW)))
    )
    counted = counted.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).withColumn("windows", windows)
    # Most texts repeat no window; only the others are looked at closely.
    sorted_windows = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    )
    counted = counted.withColumn("sorted", sorted_windows)
    repeated = F.filter("sorted", lambda w, i: ((i > 0) & (F.get("sorted", i - 1)["h"] == w["h"])) | F.coalesce(F.get("sorted", i + 1)["h"] == w["h"], F.lit(False)))
    counted = counted.withColumn("starts", F.array_sort(F.transform(repeated, lambda w: w["i"])))
    covered = F.transform("starts", lambda at, i: F.least(F.lit(_WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(_WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return counted.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("words", "lines", "hashes", "windows", "sorted", "starts")


def ngram_buckets(text: str = "text", buckets: int = BUCKETS) -> tuple[Column, Column]:
    """Hashes of a text's runs, and a function of a column of them that gives the buckets of runs and pairs."""
    runs = F.transform(F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(_RUNS), F.lit(0)), lambda r: F.xxhash64(r))
    both = F.concat(F.col("runs"), _pairs_with_next(F.col("runs")))
    return runs, F.transform(both, lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def learn_ratios(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Each bucket's log ratio of its share among trusted documents to its share in the corpus.

    ``trusted`` holds ids; of a longer list, the TRUSTED ids with the least hash are taken.
    """
    chosen = trusted.select(F.col(id_column).alias("trusted_id")).distinct().orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(TRUSTED)
    runs, found = ngram_buckets(text, buckets)
    marked = docs.join(F.broadcast(chosen), F.col(id_column) == F.col("trusted_id"), "left")
    each = marked.select(runs.alias("runs"), F.col("trusted_id").isNotNull().alias("good")).select("good", F.explode(found).alias("bucket"))
    counts = each.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("n_good")).collect()
    table = np.ones((2, buckets))
    for row in counts:
        table[:, row["bucket"]] += row["n_good"], row["n"]
    share = np.log(table / table.sum(axis=1, keepdims=True))
    return share[0] - share[1]


def trust_score(docs: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``trust``, the mean log ratio of the text's runs and pairs; 0 for a text without any."""
    runs, found = ngram_buckets(text, len(ratios))
    weights = F.lit(ratios)
    summed = F.aggregate(found, F.lit(0.0), lambda total, b: total + F.get(weights, b))
    n = 2 * F.size("runs") - 1
    return docs.withColumn("runs", runs).withColumn("trust", F.when(n > 0, summed / n).otherwise(0.0)).drop("runs")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document; those labelled as good serve as trusted ones."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    good = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).where("quality = 1")
    judged = trust_score(text_counts(docs), learn_ratios(docs, good))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (~failed & (F.col("trust") >= THRESHOLD)).alias("kept"), "trust")
