"""Look up n-grams of a whole corpus without a row for each.

Counting n-grams with one row per n-gram shuffles far more than the corpus
itself.  Here documents are dealt into blocks of a few megabytes.  Each block
sends its distinct keys, sorted and cut into ranges of the key space, as one
packed array per range (:func:`ask`).  The task of a range sees the keys of
all blocks, and answers each block in the order of its question
(:func:`answers`).  A common n-gram costs one key per block, not one per
occurrence, so no key gathers more rows than there are blocks.

Up to blocks x ranges arrays are shuffled, though never more than there are
keys.  So blocks grow with the corpus (:func:`blocks_for`): a terabyte makes four
million arrays.  A task needs memory for about 20 times its block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
#: Beyond so many blocks, larger ones are used, up to the largest size.
BLOCKS, LARGEST_BLOCK = 2000, 512 << 20


def blocks_for(size: int, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks, of at least ``block_bytes`` each, so many bytes of text fill."""
    return max(1, math.ceil(size / max(block_bytes, min(size / BLOCKS, LARGEST_BLOCK))))


def block_count(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks the texts fill."""
    return blocks_for(docs.agg(F.sum(F.octet_length(text))).first()[0] or 0, block_bytes)


def any_block(count: int, *columns: str) -> Column:
    """A block for each row, by a hash of the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(count)).cast("int")


def in_order(docs: DataFrame, count: int, column: str) -> DataFrame:
    """Add a block to each row so that a smaller value never lies in a later block; nulls come last.

    Equal values share a block.  Only the blocks' bounds pass through the driver.
    """
    docs = docs.withColumn("order", F.col(column).cast("double"))
    cuts = docs.agg(F.percentile_approx("order", [k / count for k in range(1, count)] or [0.5], 20 * count)).first()[0]
    bounds = [-math.inf, *sorted(set(cuts or [0.0])), math.inf]
    dealt = Bucketizer(splits=bounds, inputCol="order", outputCol="bucket", handleInvalid="keep").transform(docs)
    return dealt.withColumn("block", F.col("bucket").cast("int")).drop("order", "bucket")


class Ranges:
    """2**bits ranges of the 64-bit key space; keys are kept to ``width`` bytes beyond their range.

    A range holds about as many keys in a large corpus as in a small one, so the chance that two
    keys of a range agree doesn't grow with the corpus: for ``width`` 6 it is below 1 in 10**7.
    """

    def __init__(self, blocks: int, width: int = 6):
        self.bits, self.width = max(1, math.ceil(math.log2(max(2, blocks)))), width

    def short(self, keys: np.ndarray) -> np.ndarray:
        """The part of the keys that counts, the rest zero."""
        unused = max(0, 64 - self.bits - 8 * self.width)
        return keys >> np.uint64(unused) << np.uint64(unused)

    def cuts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges that sorted keys fall in, and where each starts, with the end of the last."""
        found, first = np.unique(keys >> np.uint64(64 - self.bits), return_index=True)
        return found, np.append(first, len(keys))

    def pack(self, keys: np.ndarray) -> bytes:
        rest = keys << np.uint64(self.bits) >> np.uint64(64 - 8 * self.width)
        return np.ascontiguousarray(rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.width]).tobytes()

    def unpack(self, packed: bytes) -> np.ndarray:
        rest = np.zeros((len(packed) // self.width, 8), np.uint8)
        rest[:, : self.width] = np.frombuffer(packed, np.uint8).reshape(-1, self.width)
        return rest.view("<u8").ravel().astype(np.uint64)


def squeeze(values: np.ndarray, kind: str = "<u4") -> bytes:
    """Integers, most of them small, compressed."""
    return zstandard.ZstdCompressor(1).compress(values.astype(kind).tobytes())


def unsqueeze(packed: bytes, kind: str = "<u4") -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), kind)


ASKED = "part int, block int, keys binary, counts binary"
ANSWERED = "block int, part int, counts binary"


def ask(block: int, keys: np.ndarray, counts: np.ndarray, ranges: Ranges, kind: str = "<u4") -> pa.Table:
    """A block's question: its distinct sorted keys, each with the block's own count (a number of type ``kind``)."""
    found, cuts = ranges.cuts(keys)
    rows = [(r, ranges.pack(keys[a:b]), squeeze(counts[a:b], kind)) for r, a, b in zip(found.tolist(), cuts, cuts[1:], strict=False)]
    return pa.table(
        {
            "part": pa.array([x[0] for x in rows], pa.int32()),
            "block": pa.array([block] * len(rows), pa.int32()),
            "keys": pa.array([x[1] for x in rows], pa.binary()),
            "counts": pa.array([x[2] for x in rows], pa.binary()),
        }
    )


Resolve = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def total(group: np.ndarray, counts: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Answer each key with its count over all blocks."""
    return np.bincount(group, counts)[group]


def answers(asked: DataFrame, ranges: Ranges, resolve: Resolve, kind: str = "<u4", asked_kind: str = "<u4") -> DataFrame:
    """Answer all blocks: ``resolve`` gets the group of equal keys, the count and the block of each asked key.

    ``kind`` is the number type of the answers, ``asked_kind`` that of the counts asked with.
    """

    def of_range(table: pa.Table) -> pa.Table:
        keys = [ranges.unpack(x) for x in table["keys"].to_pylist()]
        sizes = [len(x) for x in keys]
        counts = np.concatenate([unsqueeze(x, asked_kind) for x in table["counts"].to_pylist()])
        group = np.unique(np.concatenate(keys), return_inverse=True)[1]
        found = resolve(group, counts, np.repeat(table["block"].to_numpy(), sizes))
        return pa.table(
            {
                "block": table["block"],
                "part": table["part"],
                "counts": pa.array([squeeze(x, kind) for x in np.split(found, np.cumsum(sizes)[:-1])], pa.binary()),
            }
        )

    return asked.groupBy("part").applyInArrow(of_range, ANSWERED)


def answer(table: pa.Table, kind: str = "<u4") -> np.ndarray:
    """A block's answers, in the order of its sorted keys."""
    if not table.num_rows:
        return np.zeros(0, kind)
    parts = sorted(zip(table["part"].to_pylist(), table["counts"].to_pylist(), strict=True))
    return np.concatenate([unsqueeze(x, kind) for _, x in parts])


def slices(table: pa.Table | pa.RecordBatch, text: str, most: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """Consecutive parts of a table, each of at least one row and else of at most so many bytes of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(table[text]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    done = 0
    while done < table.num_rows:
        before = ends[done - 1] if done else 0
        upto = max(done + 1, int(np.searchsorted(ends, before + most, "right")))
        yield table.slice(done, upto - done)
        done = upto
