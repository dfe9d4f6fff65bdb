"""Every stage of the corpus pipeline on odd rows (all texts, and the key in one, are made up for the tests)."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHES = ["score", "letters_", "ambiguous", "values", "pieces", "run", "matches", "hex", "secrets", "words", "id", "text_", "block"]
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    items = spark.createDataFrame([(1, prose("item", 30)), (2, None)], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def docs(spark):
    key = "0123456789abcdef" * 2
    rows = [(1, prose(1)), (2, prose(1)), (3, prose(3)), (3, prose(3)), (4, None), (5, ""), (6, "?!"), (7, f"{prose(7)} {key} end"), (None, prose(8))]
    rows += [(9, f"{prose(9)} {prose('item', 30)} {prose(10)}")]
    table = spark.createDataFrame([(i, x, "xx", "web", len(x or "")) for i, x in rows], "doc_id long, text string, lang string, source string, n_chars long")
    return table.select("*", *(F.lit(f"my {c}").alias(c) for c in CLASHES))


def ids(rows):
    return sorted((r.doc_id for r in rows), key=lambda x: (x is None, x))


@pytest.mark.parametrize(
    "stage, expected",
    [
        ("language", [1, 2, 3, 3, 7, 9, None]),
        ("near copies", [1, 3, 4, 5, 6, 7, 9, None]),
        ("benchmark", [1, 2, 3, 3, 4, 5, 6, 7, None]),
        ("secrets", [1, 2, 3, 3, 4, 5, 6, 7, 9, None]),
    ],
)
def test_stage_keeps_what_it_should_and_all_columns(spark, docs, tables, stage, expected):
    found = STAGES[stage](spark, docs, tables)
    assert found.columns == docs.columns
    rows = found.collect()
    assert ids(rows) == expected
    assert all(r[c] == f"my {c}" for r in rows for c in CLASHES)
    (seventh,) = [r for r in rows if r.doc_id == 7]
    assert ("[SECRET]" in seventh.text) == (stage == "secrets") and seventh.n_chars == len(seventh.text)


def test_pieces_give_a_row_for_each_row(spark, docs, tables):
    rows = STAGES["pieces"](spark, docs, tables).collect()
    assert ids(rows) == [1, 2, 3, 3, 4, 5, 6, 7, 9, None] and all(r.restored for r in rows)


@pytest.mark.parametrize("stage", STAGES)
def test_empty_table(spark, docs, tables, stage):
    assert STAGES[stage](spark, docs.limit(0), tables).collect() == []
