"""Find passages of benchmark items in training documents, edited ones too.

Short word n-grams of the items serve as seeds.  A seed weighs the less, the more
items have it: a phrase that all items use says nothing about which one a text
copies, while copies of an item in the documents don't make its seeds weigh less.
A copy is expected to keep a tenth of its item's weight.  Seeds that couldn't bring
that much together, even all at once, are left out, the commonest first; a passage
of a document is joined to every item that it shares one of the others with.
Smith-Waterman alignment of the words then tells how much of the item the passage
has, in order and with few edits.

Only a bit table of fixed size, which most other n-grams fail, and the length
of the longest item go to all tasks; seeds and passages meet in joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.llm.blocks import slices
from casework.llm.words import find_words, ngrams
from casework.sources.sinks import work_dir
from casework.sources.tables import read_table

SEED_WORDS = 3
#: The least share of an item's best alignment score that counts as a leak.
SIMILARITY = 0.5
#: The share of an item's seeds, by weight, that a copy is expected to keep.
KEPT = 0.1
_MATCH, _MISS, _GAP = 2, -1, -1
_SIEVE_WORDS = 1 << 18
#: Cells of an alignment table row that are filled at once.
_CELLS = 1 << 18


def _lists(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """A list of values[first:last] for each pair of bounds."""
    size = last - first
    at = np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(size))).astype(np.int32)), pa.array(values[at].view(np.int64)))


def _item_words(items: DataFrame, seed_words: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = find_words(batch["text"], plain=True)
            keys, at = ngrams(words, seed_words)
            bounds = np.searchsorted(at, words.first)
            found = {"words": _lists(words.key, words.first[:-1], words.first[1:]), "seeds": _lists(keys, bounds[:-1], bounds[1:])}
            yield pa.record_batch({"item": batch["item"], **found})

    return items.mapInArrow(read, "item long, words array<long>, seeds array<long>")


def rare_seeds(item_seeds: DataFrame, kept: float = KEPT) -> DataFrame:
    """The (item, seed) rows without each item's commonest seeds, whose weight together is less than ``kept`` of all."""
    items = item_seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("items"))
    own = Window.partitionBy("item")
    weight = 1 / F.col("items")
    upto = F.sum(weight).over(own.orderBy(F.desc("items"), "seed").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    weighed = item_seeds.join(items, "seed").select("item", "seed", upto.alias("upto"), F.sum(weight).over(own).alias("whole"))
    return weighed.where(F.col("upto") >= kept * F.col("whole")).select("item", "seed")


def _sieve(seeds: DataFrame) -> np.ndarray:
    """A bit table of fixed size with a bit for each seed."""
    bit = F.col("seed").bitwiseAND((_SIEVE_WORDS << 6) - 1)
    word = F.shiftright(bit, 6).cast("int")
    mask = F.expr("shiftleft(1L, cast(seed & 63 as int))")
    table = np.zeros(_SIEVE_WORDS, np.int64)
    for row in seeds.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits")).toLocalIterator():
        table[row["word"]] = row["bits"]
    return np.unpackbits(table.view(np.uint8), bitorder="little")


def _passages(docs: DataFrame, sieve: np.ndarray, margin: int, seed_words: int) -> DataFrame:
    """The passages of each document within ``margin`` words of what may be a seed."""
    packed = np.packbits(sieve, bitorder="little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(packed, bitorder="little")
        for batch in batches:
            for part in slices(pa.Table.from_batches([batch]), "text"):
                words = find_words(part["text"], plain=True)
                keys, at = ngrams(words, seed_words)
                hit = bits[keys & np.uint64(len(bits) - 1)] > 0
                keys, at = keys[hit], at[hit]
                text = words.text[at]
                new = np.ones(len(at), bool)
                new[1:] = (text[1:] != text[:-1]) | (np.diff(at) > 2 * margin)
                begins = np.flatnonzero(new)
                ends = np.append(begins[1:], len(at))
                text = text[begins]
                first = np.maximum(at[begins] - margin, words.first[text])
                last = np.minimum(at[ends - 1] + seed_words + margin, words.first[text + 1]) if len(at) else first
                yield pa.record_batch(
                    {
                        "doc": part["doc"].combine_chunks().take(pa.array(text)),
                        "first": pa.array(first - words.first[text]),
                        "words": _lists(words.key, first, last),
                        "seeds": _lists(keys, begins, ends),
                    }
                )

    return docs.mapInArrow(cut, "doc long, first long, words array<long>, seeds array<long>")


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best Smith-Waterman score of each passage with its item, and the passage's word at which it ends."""
    score, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    order, done = np.argsort([len(x) for x in passages], kind="stable")[::-1], 0
    while done < len(order):
        width = max(1, len(passages[order[done]]))
        group = order[done : done + max(1, _CELLS // width)]
        done += len(group)
        text, item = np.zeros((len(group), width), np.int64), np.ones((max(len(items[i]) for i in group), len(group)), np.int64)
        for row, i in enumerate(group):
            text[row, : len(passages[i])] = passages[i]
            item[: len(items[i]), row] = items[i]
        slope = np.arange(width, dtype=np.int32) * -_GAP
        above = np.zeros((len(group), width + 1), np.int32)
        for words in item:
            cell = np.maximum(above[:, :-1] + np.where(text == words[:, None], _MATCH, _MISS).astype(np.int32), above[:, 1:] + _GAP)
            cell = np.maximum.accumulate(np.maximum(cell, 0) + slope, axis=1) - slope  # gaps in the item
            best = cell.max(axis=1)
            better = best > score[group]
            score[group[better]], end[group[better]] = best[better], cell[better].argmax(axis=1)
            above[:, 1:] = cell
    return score, end


def leaks(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    similarity: float = SIMILARITY,
    seed_words: int = SEED_WORDS,
) -> DataFrame:
    """Documents with a passage that aligns with a benchmark item, one row for each such pair.

    Returns doc, item, similarity (the alignment's score as a share of the item's with itself) and
    last_word (the place in the document where the aligned passage ends).  Words are compared in
    lower case without ASCII punctuation.  A passage without ``seed_words`` words in a row from an item
    doesn't match it, so one where every third word was changed is missed; null texts and shorter items match nothing.  Repeated documents or items give one row.  Other columns are ignored.
    """
    spark = docs.sparkSession
    binary = F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), binary)
    items = _item_words(items.select(F.col(item_column).cast("long").alias("item"), binary).distinct(), seed_words)
    work_dir(spark, "leaks")  # makes sure that the session has a checkpoint folder
    items = items.where(F.size("seeds") > 0).checkpoint()
    item_seeds = rare_seeds(items.select("item", F.explode("seeds").alias("seed")).distinct()).checkpoint()
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    staged = work_dir(spark, "passages")
    _passages(docs, _sieve(item_seeds), longest, seed_words).write.parquet(staged)
    passages = spark.read.parquet(staged)

    hits = passages.select("doc", "first", F.explode("seeds").alias("seed")).join(item_seeds, "seed")
    pairs = hits.select("doc", "first", "item").distinct()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passage, item = ([x.values.to_numpy() for x in batch[c]] for c in ("passage", "words"))
            best, end = align(passage, item)
            share = best / np.array([_MATCH * max(1, len(x)) for x in item])
            yield pa.record_batch({"doc": batch["doc"], "item": batch["item"], "similarity": share, "last_word": pa.array(batch["first"].to_numpy() + end)})

    both = pairs.join(passages.select("doc", "first", F.col("words").alias("passage")), ["doc", "first"]).join(items.drop("seeds"), "item")
    aligned = both.select("doc", "first", "item", "passage", "words").mapInArrow(score, "doc long, item long, similarity double, last_word long")
    best = aligned.where(F.col("similarity") >= similarity).groupBy("doc", "item").agg(F.max(F.struct("similarity", "last_word")).alias("best"))
    return best.select("doc", "item", "best.*")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, exactly or edited."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = leaks(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
    return found.withColumnsRenamed({"doc": "doc_id", "item": "item_id"})
