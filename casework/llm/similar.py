"""Find near copies: documents whose sets of word shingles overlap almost fully.

Take any order of all shingles, and of each set the first n - ceil(t n) + 1
shingles in that order.  Two sets with a Jaccard similarity of t or more share
one of these, whatever the order.  So a pair has to share one under each of
several orders before it is compared in full.  All orders put shingles of few
documents first, so text that everybody quotes doesn't bring pairs together.

How many documents have a shingle is looked up block by block (see
:mod:`casework.llm.blocks`).  That already settles most documents: one with too
many shingles of its own has no near copy.

Documents with equal sets are compared as one.  The others meet in groups: the
first document that has a shingle gathers all that have it among their firsts.
A large group is cut into chunks, and each chunk meets the gathering document.
Documents found to belong with it needn't be compared with each other any more;
only the group's other documents go on to meet all chunks.  So the work for a
text with very many near copies grows with their number, not its square.  In a
task, all pairs are checked at once by matrix products, and what leaves it are
not the pairs but which documents belong together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.blocks import ASKED, BLOCK_BYTES, Ranges, answer, answers, any_block, ask, block_count, total
from casework.llm.words import Words, find_words, mix, ngrams
from casework.operators.graph import connected_components
from casework.sources.sinks import work_dir
from casework.sources.tables import read_table

ORDERS = 3
#: Documents per chunk of a large group, and shingles that are compared at once.
CHUNK = 256
_COLUMNS = 4096

SIGNATURE = "id long, n long, sum_a long, sum_b long, firsts array<array<long>>, shingles array<long>"


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and key of each text's distinct shingles, by text; all words of a short text are one shingle."""
    keys, at = ngrams(words, size)
    text = words.text[at]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        key = np.full(len(short), n, np.uint64)
        for j in range(n):
            key = mix(key + words.key[words.first[short] + j])
        keys, text = np.concatenate((keys, key)), np.concatenate((text, short))
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return text[new], keys[new]


def _lists(text: np.ndarray, values: np.ndarray, texts: int) -> pa.Array:
    """A list for each text from values sorted by text."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)), pa.array(values.view(np.int64)))


def _signatures(docs: DataFrame, percent: int, size: int, block_bytes: int) -> DataFrame:
    """Set size of each document, and for those that can have a near copy their set and its firsts in each order."""
    blocks = block_count(docs, block_bytes=block_bytes)
    ranges = Ranges(blocks, 4)
    dealt = docs.withColumn("block", any_block(blocks, "id", "text")).groupBy("block")

    def question(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(ranges.short(_shingles(find_words(table["text"], lower=True), size)[1]), return_counts=True)
        return ask(table["block"][0].as_py(), keys, counts, ranges)

    def signatures(table: pa.Table, answered: pa.Table) -> pa.Table:
        text, key = _shingles(find_words(table["text"], lower=True), size)
        documents = answer(answered)[np.unique(ranges.short(key), return_inverse=True)[1]].astype(np.int64) if len(key) else np.zeros(0, np.int64)
        rows = table.num_rows
        n = np.bincount(text, minlength=rows).astype(np.int64)
        likely = 100 * np.bincount(text, documents > 1, rows) >= percent * n
        chosen = likely[text]
        text, key, documents = text[chosen], key[chosen], documents[chosen]
        first = np.searchsorted(text, np.arange(rows))
        length = n - (percent * n + 99) // 100 + 1
        firsts = []
        for k in range(ORDERS):
            rarity = documents if k == 0 else np.log2(documents).astype(np.int64)
            order = np.lexsort((mix(key + np.uint64(k)), rarity, text))
            taken = order[(np.arange(len(text)) - first[text] < length[text]) & (documents[order] > 1)]
            firsts.append(_lists(text[taken], key[taken], rows))
        sums = [np.zeros(rows, np.uint64) for _ in range(2)]
        np.add.at(sums[0], text, key)
        np.add.at(sums[1], text, mix(key ^ np.uint64(0x5851F42D4C957F2D)))
        each = pa.concat_arrays(firsts).take(pa.array(np.arange(ORDERS * rows).reshape(ORDERS, rows).T.ravel()))
        return pa.table(
            {
                "id": table["id"],
                "n": n,
                "sum_a": sums[0].view(np.int64),
                "sum_b": sums[1].view(np.int64),
                "firsts": pa.ListArray.from_arrays(pa.array(np.arange(0, ORDERS * rows + 1, ORDERS, dtype=np.int32)), each),
                "shingles": _lists(text, key, rows),
            }
        )

    counted = answers(dealt.applyInArrow(question, ASKED), ranges, total)
    return dealt.cogroup(counted.groupBy("block")).applyInArrow(signatures, SIGNATURE)


def _common(lists: pa.Array) -> np.ndarray:
    """How many values each two lists have in common."""
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    column, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)[1:]
    often = times > 1
    kept = often[column]
    row, column = row[kept], (np.cumsum(often) - 1)[column[kept]]
    common = np.zeros((len(lists), len(lists)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(often.sum()), _COLUMNS):
        a, b = np.searchsorted(column, (start, start + _COLUMNS))
        has = np.zeros((len(lists), _COLUMNS), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has @ has.T
    return common


def _link(table: pa.Table, percent: int) -> pa.Table:
    """The near copies in a table of documents: each with the first one that links lead to."""
    table = table.combine_chunks().sort_by("id")
    n = table["n"].to_numpy()
    paired = 100 * np.minimum.outer(n, n) >= percent * np.maximum.outer(n, n)
    np.fill_diagonal(paired, False)
    for k in range(ORDERS):
        paired &= _common(pc.list_element(table["firsts"].combine_chunks(), k)) > 0
    likely = np.flatnonzero(paired.any(axis=1))
    table, n, paired = table.take(pa.array(likely)), n[likely], paired[np.ix_(likely, likely)]
    if len(n):
        common = _common(table["shingles"].combine_chunks())
        paired &= 100 * common >= percent * (np.add.outer(n, n) - common)
    first, before = np.arange(len(n)), None
    while before is None or (first != before).any():
        before, first = first, np.minimum(first, np.where(paired, first, len(n)).min(axis=1, initial=len(n)))
        first = first[first]
    linked = pa.array(np.flatnonzero(first < np.arange(len(n))))
    ids = table["id"]
    return pa.table({"hub": table["hub"].take(linked), "src": ids.take(pa.array(first)).take(linked), "dst": ids.take(linked)})


def _links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) that join all near copies of each group; a group's ``hub`` has its least id."""

    def compare(met: DataFrame) -> DataFrame:
        tasks = met.join(sets.select("id", "n", "firsts", "shingles"), "id").groupBy("hub", "low", "high")
        return tasks.applyInArrow(lambda table: _link(table, percent), "hub long, src long, dst long")

    def chunk(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.greatest(F.col(count), F.lit(1))).cast("int")

    def chunks(size: Column) -> Column:
        return F.ceil(size / CHUNK).cast("int")

    sized = groups.join(groups.groupBy("hub").agg(chunks(F.count(F.lit(1))).alias("chunks")), "hub")
    own = F.when(F.col("id") == F.col("hub"), F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array(chunk("chunks")))
    near = compare(sized.select("hub", "id", F.explode(own).alias("low"), F.lit(0).alias("high"))).checkpoint()

    # In groups of several chunks: the documents that no link leads to the hub from are still open.
    settled = near.where("src = hub").select("hub", F.col("dst").alias("id"), F.lit(False).alias("open")).distinct()
    rest = sized.where("chunks > 1 and id <> hub").select("hub", "id").join(settled, ["hub", "id"], "left").fillna(True, "open")
    sides = rest.groupBy("hub").agg(chunks(F.count_if("open")).alias("opened"), chunks(F.count_if(~F.col("open"))).alias("closed")).where("opened > 0")
    # Chunks of open documents come first; each meets every chunk.
    placed = rest.join(sides, "hub").withColumn("own", F.when(F.col("open"), chunk("opened")).otherwise(F.col("opened") + chunk("closed")))
    others = F.sequence(F.lit(0), F.col("opened") + F.when(F.col("open"), F.col("closed")).otherwise(0) - 1)
    met = placed.select("hub", "id", "own", F.explode(others).alias("other"))
    far = compare(met.select("hub", "id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    return near.union(far).select("src", "dst").distinct()


def near_copies(
    docs: DataFrame,
    percent: int = 80,
    size: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns id, n_shingles (the set's size) and component_id, the smallest id that a chain of such
    links reaches.  Letters A to Z are lower-cased.  A text with fewer than ``size`` words is one
    shingle; one without words, or null, has none and is linked with nothing.  So is a document
    with a null id, whose component_id is null.  Repeated rows give a row each.  Other columns of
    ``docs`` are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    # Written once, as the steps below read different columns of it many times.
    staged = work_dir(spark, "near-copies")
    _signatures(docs, percent, size, block_bytes).write.parquet(staged)
    found = spark.read.parquet(staged)
    likely = found.where(F.col("id").isNotNull() & (F.size("shingles") > 0))

    # Equal sets are one node, the smallest id among them.
    equal = ["n", "sum_a", "sum_b"]
    nodes = likely.groupBy(*equal).agg(F.min("id").alias("node"))
    members = likely.select("id", *equal).join(nodes, equal).select("id", "node").distinct().checkpoint()
    sets = found.join(members.where("id = node").select("id"), "id", "left_semi")

    firsts = sets.select("id", F.explode(F.col("firsts")[0]).alias("shingle"))
    hubs = firsts.groupBy("shingle").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    groups = firsts.join(hubs, "shingle").select("hub", "id").distinct().checkpoint()

    components = connected_components(_links(groups, sets, percent).checkpoint()).select("node", "cluster_id")
    placed = members.join(components, "node", "left").select("id", F.coalesce("cluster_id", "node").alias("component_id"))
    return found.select("id", F.col("n").alias("n_shingles")).join(placed, "id", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return near_copies(docs, 85, 4).withColumnRenamed("id", "doc_id")
