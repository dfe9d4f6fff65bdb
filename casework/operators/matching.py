"""Find customers that were registered twice with different spellings.

Candidates come from sorting: customers are laid out in order of several keys
(name, birth date, email, telephone, address), and each is compared with the
next few in each order.  The work grows with the number of customers however
many share a name or a number, and no order is held by one task.

Each pair is compared field by field (equal, similar, different or missing).
How much a result speaks for the same person is learned from the data: how
often it occurs by chance from pairs in random order, and how often among true
pairs by expectation maximisation over the candidates.  All other pairs count as
different people, so where nobody is registered twice, hardly any pair is likely.
People of one household share a surname, a number and an address: a match also
needs evidence from the fields that are a person's own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.operators.graph import connected_components
from casework.sources.sinks import stage

FIELDS = ["first_name", "last_name", "birth_date", "email", "phone", "street", "postal_code"]
PERSONAL = ["first_name", "birth_date", "email"]
#: Orders in which copies come to lie side by side; customers without a first field are left out of that order.
ORDERS = [
    ["last_name", "first_name", "birth_date"],
    ["first_name", "birth_date", "last_name"],
    ["birth_date", "last_name"],
    ["email"],
    ["phone", "first_name"],
    ["postal_code", "street", "first_name"],
]
MISSING, DIFFERENT, SIMILAR, EQUAL = range(4)
#: What is expected of true pairs before any is seen (different, similar, equal), worth so many pairs.
EXPECTED, WORTH = np.array([0.1, 0.15, 0.75]), 20


def plain_fields(customers: DataFrame) -> DataFrame:
    """Lower-cased fields without outer spaces, telephone numbers as digits; empty ones become null."""
    plain = {f: F.lower(F.trim(F.col(f).cast("string"))) for f in FIELDS}
    plain["phone"] = F.regexp_replace(plain["phone"], "[^0-9]", "")
    return customers.select("id", *(F.when(c != "", c).alias(f) for f, c in plain.items()))


def followers(rows: DataFrame, order: list[str], window: int, chunk: int = 20_000) -> DataFrame:
    """Each row (struct ``a``) with each of the next ``window`` rows (struct ``b``) in the given order.

    Rows are sorted in ranges, numbered throughout and cut into chunks of equal size; the first rows
    of a chunk are also given to the one before.  ``order`` must tell rows apart, so that ranges stay even.
    """
    sorted_rows = stage(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "sorted-rows")
    sizes = sorted_rows.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    placed = sorted_rows.withColumn("within", within).join(starts, "part").withColumn("at", F.col("before") + F.col("within"))
    own = F.floor(F.col("at") / chunk)
    earliest = F.greatest(F.lit(0), F.floor((F.col("at") - window) / chunk))
    dealt = placed.select("at", F.struct(*rows.columns).alias("a"), F.explode(F.sequence(earliest, own)).alias("chunk"))
    following = F.collect_list("a").over(Window.partitionBy("chunk").orderBy("at").rowsBetween(1, window))
    pairs = dealt.withColumn("b", following).where(F.col("chunk") == F.floor(F.col("at") / chunk))
    return pairs.select("a", F.explode("b").alias("b"))


def agreement(a: Column, b: Column) -> Column:
    """How far two values agree; similar ones differ in at most a quarter of their letters."""
    near = F.levenshtein(a, b) * 4 <= F.greatest(F.length(a), F.length(b))
    return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL).when(near, SIMILAR).otherwise(DIFFERENT)


def compared(pairs: DataFrame) -> DataFrame:
    """Distinct pairs of different ids, the smaller one first, with the agreement of each field."""
    a, b = F.col("a"), F.col("b")
    ids = F.least(a["id"], b["id"]).alias("src"), F.greatest(a["id"], b["id"]).alias("dst")
    return pairs.where(a["id"] != b["id"]).select(*ids, *(agreement(a[f], b[f]).alias(f) for f in FIELDS)).distinct()


def _patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The combinations of agreements that occur (at most 4 to the number of fields), and how often each does."""
    found = pairs.groupBy(*FIELDS).count().collect()
    return np.array([r[: len(FIELDS)] for r in found], int).reshape(-1, len(FIELDS)), np.array([r["count"] for r in found], float)


def _shares(patterns: np.ndarray, counts: np.ndarray, expected: np.ndarray, worth: float) -> np.ndarray:
    """For each field, the share of pairs that differ, are similar and are equal, of those that have both values."""
    seen = np.array([[counts[patterns[:, f] == level].sum() for level in (DIFFERENT, SIMILAR, EQUAL)] for f in range(len(FIELDS))])
    return (seen + worth * expected) / (seen.sum(1, keepdims=True) + worth)


def learn_weights(candidates: DataFrame, by_chance: DataFrame, customers: int, rounds: int = 50) -> tuple[np.ndarray, float]:
    """The evidence of each field's agreement (log-odds, by field and agreement), and the log-odds of any pair of so many customers."""
    chance = _shares(*_patterns(by_chance), np.full(3, 1 / 3), 1)
    patterns, counts = _patterns(candidates)
    pairs = max(customers * (customers - 1) / 2, 2)
    true, share = np.tile(EXPECTED, (len(FIELDS), 1)), max(customers / 100, 1) / pairs
    for _ in range(rounds):
        weights = np.hstack([np.zeros((len(FIELDS), 1)), np.log(true / chance)])
        evidence = weights[np.arange(len(FIELDS)), patterns]
        own = evidence[:, [FIELDS.index(f) for f in PERSONAL]].sum(1) > 0
        matched = counts * own / (1 + np.exp(-evidence.sum(1) - np.log(share / (1 - share))))
        true = _shares(patterns, matched, EXPECTED, WORTH)
        share = (matched.sum() + 0.1) / (pairs + 1)
    return weights, float(np.log(share / (1 - share)))


def match_customers(customers: DataFrame, window: int = 8, least: float = 0.95) -> DataFrame:
    """Customers that are probably the same person as another: id, person_id, n_ids and probability.

    ``customers`` has an ``id`` and the columns of ``FIELDS``.  Each pair is a match if its probability
    is at least ``least``; matches of matches are the same person, whose ``person_id`` is the smallest id.
    ``probability`` is that of the customer's best match.  Rows without an id are ignored, missing
    values speak neither for nor against a match, and repeated rows change nothing.
    """
    plain = stage(plain_fields(customers.where(F.col("id").isNotNull())).distinct(), "plain-customers")
    keys = [F.when(F.col(o[0]).isNotNull(), F.struct(F.lit(i).alias("nth"), F.concat_ws("|", *o).alias("key"))) for i, o in enumerate(ORDERS)]
    in_orders = plain.withColumn("sorted", F.explode(F.array_compact(F.array(*keys)))).select("*", "sorted.*").drop("sorted")
    side_by_side = followers(in_orders, ["nth", "key", "id", *FIELDS], window).where("a.nth = b.nth")
    candidates = stage(compared(side_by_side), "customer-candidates")
    shuffled = followers(plain.withColumn("draw", F.xxhash64("id")), ["draw", "id", *FIELDS], window)
    weights, prior = learn_weights(candidates, compared(shuffled), plain.count())
    evidence = {f: F.element_at(F.array(*map(F.lit, w.tolist())), F.col(f) + 1) for f, w in zip(FIELDS, weights, strict=True)}
    probability = 1 / (1 + F.exp(-sum(evidence.values(), F.lit(prior))))
    own = sum((evidence[f] for f in PERSONAL), F.lit(0.0))
    matches = candidates.where((probability >= least) & (own > 0)).select("src", "dst", probability.alias("probability"))
    best = matches.select(F.explode(F.array("src", "dst")).alias("node"), "probability").groupBy("node").agg(F.max("probability").alias("probability"))
    people = connected_components(matches).join(best, "node")
    return people.select(F.col("node").alias("id"), F.col("cluster_id").alias("person_id"), F.col("cluster_size").alias("n_ids"), F.round("probability", 6).alias("probability"))
