"""Tell the language of texts with error-correcting output codes.

Every language has a codeword of bits.  For each bit, a binary classifier over
hashed three-byte runs of lower-cased text tells the languages that have the
bit from those that haven't.  A text's language is the one whose codeword loses
least against the classifiers' margins, each bit weighted by how well it
separates its two groups.  A wrong bit or two don't change the nearest codeword;
if two codewords are about equally near, the answer is flagged as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.blocks import slices, squeeze, unsqueeze
from casework.llm.words import text_bytes
from casework.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 14
#: A text is ambiguous if its best language has less than this score.
SURE = 0.6

#: Lower-case letters stay, all other ASCII signs become a space, and other bytes stay.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = 32
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[65:91] = np.arange(97, 123)


def _runs(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all three-byte runs of each text, and where each text's runs start."""
    data, offsets = text_bytes(texts)
    data = _PLAIN[data].astype(np.uint32)
    found = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - int(math.log2(BUCKETS)))
    inside = np.ones(len(found), bool)
    for back in (1, 2):  # runs don't go across texts
        cut = offsets[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(found))]] = False
    inside &= (data[:-2] != 32) | (data[1:-1] != 32)
    return found[inside], np.concatenate(([0], np.cumsum(inside)))[np.minimum(offsets, len(inside))]


#: Tasks whose counts may meet in the second step.
_MET = 1000
_COUNTED = "lang string, place int, counts binary"


def codewords(languages: int) -> np.ndarray:
    """A codeword of +1 and -1 for each language, far from all others."""
    if languages < 3:
        return np.array([[1], [-1]])[:languages]
    if languages <= 5:  # every way to split them
        splits = np.arange(1, 1 << (languages - 1))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1)
    draw, bits = np.random.default_rng(1), 8 * math.ceil(math.log2(languages))
    tried = [np.where(draw.random((languages, bits)) < 0.5, 1, -1) for _ in range(50)]
    return max(tried, key=lambda code: -(code @ code.T - 2 * bits * np.eye(languages)).max())


@dataclass
class Languages:
    """Languages with their codewords, and each bit's classifier: a weight per bucket and the bit's own weight."""

    names: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest language of each row of margins, and its share among all."""
        loss = np.stack([(self.trust * np.logaddexp(0, -4 * word * margins)).sum(axis=1) for word in self.code], axis=1)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), 1 / share.sum(axis=1)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> Languages:
    """Learn from all rows that have a text and a language.

    What passes through the driver is one count per language and bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(pa.Table.from_batches([batch]), "text"):
                runs, starts = _runs(part["text"])
                lang = np.repeat(part["lang"].to_numpy(), np.diff(starts))
                for name in set(part["lang"].to_pylist()):
                    total[name] = total.get(name, 0) + np.bincount(runs[lang == name], minlength=BUCKETS)
        counts = [squeeze(x, "<i8") for x in total.values()]
        place = pa.array([TaskContext.get().partitionId() % _MET] * len(total), pa.int32())
        yield pa.record_batch({"lang": pa.array(list(total), pa.string()), "place": place, "counts": pa.array(counts, pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        counts = np.zeros(BUCKETS, np.int64)
        for packed in table["counts"].to_pylist():
            counts += unsqueeze(packed, "<i8")
        return pa.table({"lang": table["lang"][:1], "place": table["place"][:1], "counts": pa.array([squeeze(counts, "<i8")], pa.binary())})

    labelled = docs.select(F.col(text).cast("binary").alias("text"), F.col(lang).alias("lang")).dropna()
    # Each task sends one array for a language; they are added up in two steps, so that none gathers very many.
    partly = labelled.mapInArrow(count, _COUNTED).groupBy("lang", "place").applyInArrow(add, _COUNTED)
    found = partly.groupBy("lang").applyInArrow(add, _COUNTED)
    rows = sorted((row["lang"], unsqueeze(row["counts"], "<i8")) for row in found.toLocalIterator())
    names, code = [name for name, _ in rows], codewords(len(rows))
    share = np.array([(counts + 0.5) / (counts + 0.5).sum() for _, counts in rows]).reshape(len(rows), BUCKETS)
    weights, trust = [], []
    for bit in code.T if len(rows) > 1 else ():
        weight = np.log(share[bit > 0].mean(axis=0)) - np.log(share[bit < 0].mean(axis=0))
        usual = bit * (share @ weight)  # each language's margin to be expected
        weights.append(weight / usual.mean())
        trust.append(max(usual.min(), 0.0))
    return Languages(names, code[:, : len(weights)], np.array(weights).reshape(len(weights), BUCKETS), np.array(trust) / (max(trust, default=1) or 1))


def identify(docs: DataFrame, model: Languages, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with lang_pred, score (0 to 1) and ambiguous for every row.

    A null text or one without a letter is ``und`` with score 0, and so is every text if nothing was
    learned.  Whole texts are read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.names, UNKNOWN], object)
        for batch in batches:
            for part in slices(pa.Table.from_batches([batch]), "text_"):
                runs, starts = _runs(part["text_"])
                n = np.diff(starts)
                sums = [np.diff(np.concatenate(([0.0], np.cumsum(weight[runs])))[starts]) for weight in model.weights]
                margins = np.array(sums).reshape(len(sums), len(n)).T / np.maximum(n, 1)[:, None]
                spoken = part["letters_"].to_numpy() & bool(model.names)
                best, score = model.decode(margins) if model.names else (np.zeros(len(n), int), np.zeros(len(n)))
                score = np.where(spoken, score, 0.0)
                found = {"lang_pred": pa.array(names[np.where(spoken, best, -1)], pa.string()), "score": score, "ambiguous": score < SURE}
                yield from pa.table({**{c: part[c] for c in keep}, **found}).to_batches()

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(*keep, whole.cast("binary").alias("text_"), whole.rlike(r"\p{L}").alias("letters_"))
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return rows.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of two thirds of them."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    return identify(docs.drop("lang"), learn_languages(docs.where("not held_out")), keep=("doc_id", "held_out"))
