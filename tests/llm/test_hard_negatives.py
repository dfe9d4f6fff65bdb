"""Hard negatives against a comparison with all vectors, on vectors made up for the tests."""

import numpy as np
import pytest

from casework.llm.boxes import Boxes
from casework.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, part string, score int"


def plain(rows, k=5):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    result = []
    for a in np.flatnonzero(ids % 10 == 0):
        score = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:k]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            result += [(ids[a], ids[p], rank, ids[n], score[p], score[n]) for rank, n in enumerate(fits[:k], 1)]
    return sorted(result)


def mined(spark, rows, **options):
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    return sorted(map(tuple, hard_negatives(table, "vec_id % 10 = 0", **options).collect()))


@pytest.mark.parametrize("block_bytes", [64 << 20, 10_000])
def test_equals_all_pairs(spark, block_bytes):
    chance = np.random.default_rng(5)
    vectors = chance.normal(size=(700, 6)).round(1)
    vectors[350:] = vectors[:350]  # ties
    vectors /= 2
    labels = np.where(chance.random(700) < 0.4, 0, chance.integers(0, 5, 700))  # one common label
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, labels, strict=True))]
    expected = plain(rows)
    assert len(expected) > 1000
    assert mined(spark, rows, block_bytes=block_bytes) == expected


def test_odd_rows(spark):
    rows = [(i, [float(i % 7), 1.0 + i % 3], i % 2) for i in range(40)]
    odd = [(100, None, 1), (110, [], 1), (120, [1.0, None], 0), (130, [float("nan"), 1.0], 0), (140, [1.0, 1.0], None), (None, [6.0, 3.0], 1), (150, [9.0], 1)]
    assert mined(spark, rows + odd + rows) == plain(rows)


def test_no_negative_for_a_positive_below_zero(spark):
    assert mined(spark, [(0, [1.0], 0), (1, [-1.0], 0), (2, [-0.9], 1), (3, [-1.0], 1)]) == []


def test_empty_table(spark):
    assert mined(spark, []) == []


def test_boxes_far_from_the_window_are_not_read():
    chance = np.random.default_rng(6)
    vectors = np.repeat(np.arange(50.0), 100)[:, None] * [1, 1] + chance.random((5000, 2))
    boxes = Boxes.pack(np.arange(5000), np.zeros(5000, int), vectors)
    read = []
    boxes.vectors = type("Read", (), {"__getitem__": lambda _, rows: (read.append(len(rows)), vectors_packed[rows])[1]})()
    vectors_packed = vectors[boxes.ids]
    query = np.array([1.0, 1.0])
    (ids, scores), *_ = boxes.search(query, tuple(x[0] for x in boxes.bounds(query[None])), np.ones(len(boxes.label), bool), [0], [20], 5, -1)
    every = vectors @ query
    assert ids.tolist() == np.lexsort((np.arange(5000), -np.where(every <= 20, every, -1)))[:5].tolist() and scores.max() <= 20
    assert sum(read) < 1500
