"""Deal rows into shards by descending a weighted hash tree.

Shards lie in racks and racks in regions.  A row starts at the top and at each
level draws a number for every child, -ln(u) / weight with u hashed from the
row's key and the child's name; the least draw wins.  So each child gets its
share by weight, and a changed weight only moves rows to or from that child:
rows stay put in all subtrees whose weights haven't changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.sources.tables import read_table

#: {region: {rack: {shard: weight}}}
Tree = dict[str, dict[str, dict[int, float]]]

#: Shards per rack and per region of an even tree.
RACK, REGION = 2, 4


def even_tree(shards: int) -> Tree:
    """Equal shards, two to a rack and four to a region.

    A shard that opens a new region takes rows only into itself.
    """
    tree: Tree = {}
    for shard in range(shards):
        region, rack = f"region{shard // REGION}", f"rack{shard // RACK}"
        tree.setdefault(region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _draw(key: Column, name: str, weight: float) -> Column:
    """A number from the exponential distribution with this rate, the same for the same key and name."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard (an int) that the key falls to; children without weight get nothing."""

    def descend(node: dict, path: str) -> Column:
        children = {name: child for name, child in node.items() if _weight(child) > 0}
        ends = {name: descend(child, f"{path}/{name}") if isinstance(child, dict) else F.lit(name) for name, child in children.items()}
        if len(children) == 1:
            return next(iter(ends.values()))
        draws = F.array(*(F.struct(_draw(key, f"{path}/{name}", _weight(child)), F.lit(i)) for i, (name, child) in enumerate(children.items())))
        least = F.array_min(draws)["col2"]
        return F.element_at(F.array(*ends.values()), least + 1)

    if not _weight(tree) > 0:
        raise ValueError("the tree has no shard with a weight")
    return descend(tree, "").cast("int")


def with_slots(rows: DataFrame, shard: str, order: list[str], parts: int) -> DataFrame:
    """Number the rows of each shard from 0 without gaps (column ``slot``).

    Rows are numbered within ``parts`` hashed parts of each shard, and the parts are then put one
    after the other, so a shard with most of the rows is numbered by many tasks.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(parts))
    rows = rows.withColumn("part", part)
    sizes = rows.groupBy(shard, "part").agg(F.count(F.lit(1)).alias("size"))
    before = F.expr(f"sum(size) over (partition by {shard} order by part) - size")
    starts = sizes.select(shard, "part", before.alias("start"))
    within = F.expr(f"row_number() over (partition by {shard}, part order by {', '.join(order)}) - 1")
    numbered = rows.withColumn("within", within)
    return numbered.join(starts, [shard, "part"]).withColumn("slot", F.col("start") + F.col("within")).drop("part", "start", "within")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard and its slot there, and the shard it would have if one more were added.

    The document's id and the number of shards decide.  A null text has no bytes.  Only a shard that opens
    a region takes rows solely into itself, so ``shards`` must fill whole regions.
    """
    if shards < 1 or shards % REGION:
        raise ValueError(f"the number of shards must be a multiple of {REGION}, not {shards}")
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), even_tree(shards)).alias("shard"),
        shard_of(F.col("doc_id"), even_tree(shards + 1)).alias("grown_shard"),
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = with_slots(sized, "shard", ["doc_id", "text_crc32"], parts)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
