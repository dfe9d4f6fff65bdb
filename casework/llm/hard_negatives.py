"""Mine hard negatives: for an anchor and a vector of its own label, those of other labels that score almost as high.

Vectors are dealt into blocks, each packed into an R-tree (:mod:`casework.llm.boxes`).
Every block is searched for all anchors, first for the positives, and then, once
their scores are known, for the negatives in a window below each.  A block
answers with a few rows for each window, and Spark keeps the best of all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.boxes import Boxes
from casework.llm.vectors import matrix, pack, unpack, usable
from casework.sources.sinks import work_dir

#: There are this many blocks at least, and more where one would hold more bytes of vectors.
BLOCKS = 8
BLOCK_BYTES = 64 << 20
#: Anchors that meet a block in one task, and whose bounds are computed at once.
ANCHORS = 65_536
_TOGETHER = 256

_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _build(table: pa.Table) -> pa.Table:
    ids, labels, vectors = table["id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"])
    if len(np.unique(ids)) < len(ids):  # of rows with one id the least counts
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        kept = order[np.append(True, ids[order][1:] != ids[order][:-1])]
        ids, labels, vectors = ids[kept], labels[kept], vectors[kept]
    boxes = pack(**vars(Boxes.pack(ids, labels, vectors)))
    return pa.table({"length": table["length"][:1], "block": table["block"][:1], "boxes": pa.array([boxes], pa.binary())})


def _search(anchors: pa.Table, tree: pa.Table, most: int, windows: Callable[[int], tuple[int, int]] | None) -> pa.Table:
    """The first vectors of one block for each anchor: of its own label, or of others in a window for each positive."""
    rows = []
    if anchors.num_rows and tree.num_rows:
        boxes = Boxes(**unpack(tree["boxes"][0].as_py()))
        ids, labels, queries = anchors["id"].to_pylist(), anchors["label"].to_pylist(), matrix(anchors["vector"])
        positives = anchors["positives"].to_pylist() if windows else [[{"id": None, "score": None}]] * len(ids)
        for start in range(0, len(ids), _TOGETHER):
            lower, upper = boxes.bounds(queries[start : start + _TOGETHER])
            for i in range(start, min(start + _TOGETHER, len(ids))):
                same = boxes.label == labels[i]
                spans = [windows(x["score"]) for x in positives[i]] if windows else [(-math.inf, math.inf)]
                low, high = np.array(spans, np.float64).T
                bounds = lower[i - start], upper[i - start]
                found = boxes.search(queries[i], bounds, ~same if windows else same, low, high, most, ids[i])
                for positive, hits in zip(positives[i], found, strict=True):
                    rows += [(ids[i], positive["id"], positive["score"], *x) for x in zip(*hits, strict=True)]
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    names = [x.split()[0] for x in _FOUND.split(", ")]
    return pa.table({name: pa.array(np.array(x, np.int64) if x and x[0] is not None else x, pa.int64()) for name, x in zip(names, columns, strict=True)})


def hard_negatives(
    vectors: DataFrame,
    anchor: Column | str,
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    high: int = 100,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The first ``negatives`` vectors of other labels for each anchor and positive.

    ``anchor`` is a condition on ``vectors``.  A component x becomes the whole number
    floor(``scale`` * x), and a score is an inner product of such vectors, exact below 2**53.
    Greater scores come first, of equal ones the smaller id.  An anchor's positives are its first
    ``positives`` other vectors of the same label.  A negative's score lies between ``low`` and
    ``high`` percent of the positive's, bounds included; for a positive below zero no score does.

    Returns anchor_id, positive_id, ``rank`` from 1, negative_id, positive_score and
    negative_score; no row where there is no negative.  Rows with a null id or label, or a vector
    that is null, empty, or has a null or non-finite component take no part.  Of rows with one id,
    one counts.  Vectors of different lengths have no score.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    given = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("long").alias("label"),
        F.when(usable(F.col(vector_column)), whole).alias("vector"),
        F.coalesce(F.expr(anchor) if isinstance(anchor, str) else anchor, F.lit(False)).alias("anchor"),
    )
    staged = work_dir(spark, "negatives-vectors")
    given.where("id is not null and label is not null and vector is not null").withColumn("length", F.size("vector")).write.parquet(staged)
    rows = spark.read.parquet(staged)
    size, count = rows.agg(F.sum(F.col("length") * 8), F.count_if("anchor")).first()
    blocks, parts = max(BLOCKS, math.ceil((size or 0) / block_bytes)), max(1, math.ceil(count / ANCHORS))

    trees = work_dir(spark, "negatives-boxes")
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).groupBy("length", "block")
    dealt.applyInArrow(_build, "length int, block int, boxes binary").write.parquet(trees)
    key = ["length", "block", "part"]
    packed = spark.read.parquet(trees).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).groupBy(*key)

    def search(anchors: DataFrame, most: int, windows: Callable[[int], tuple[int, int]] | None = None) -> DataFrame:
        """The first rows of all blocks, numbered for each anchor and positive."""
        placed = anchors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
        met = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy(*key)
        found = met.cogroup(packed).applyInArrow(lambda one, two: _search(one, two, most, windows), _FOUND)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    anchors = rows.where("anchor").select("id", "label", "vector", "length")
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "vector", "length")).alias("row")).select("id", "row.*")
    same = search(anchors, positives).groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")).checkpoint()

    def window(score: int) -> tuple[int, int]:
        return -(-low * score // 100), high * score // 100

    judged = anchors.join(same.withColumnRenamed("anchor_id", "id"), "id")
    return search(judged, negatives, window).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
