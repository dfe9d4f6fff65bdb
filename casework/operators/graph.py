"""Connected components of an undirected graph, as iterated DataFrame joins.

Each node starts labelled with itself.  Every round a node takes the least
label among itself and its neighbours (min-label propagation) and then the
label of that label (pointer jumping), which halves the distance a label has
still to travel, so long chains converge in a number of rounds logarithmic in
their length.  A round is two joins and a partially aggregated ``min`` per
node, so a node with a huge degree (a corporate account) is reduced on every
task before its shuffle; the jump joins on the label, where one large
component is a hot key that AQE's skew-join splitting spreads.  Each round's
labels are checkpointed to the shared folder to cut lineage, and rounds stop
when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``edges`` (src, dst) -> (node, cluster_id, cluster_size); cluster_id is the least node."""
    from casework.sources.sinks import shared_dir

    shared_dir(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    for _ in range(max_rounds):
        offered = both.join(labels, both["src"] == labels["node"]).select(F.col("dst").alias("node"), "label")
        spread = offered.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        parents = spread.select(F.col("node").alias("p_node"), F.col("label").alias("p_label"))
        jumped = spread.join(parents, spread["label"] == parents["p_node"], "left").select(
            "node", F.least("label", F.coalesce("p_label", "label")).alias("label")
        )
        new = jumped.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("cluster_id"), "cluster_size")


def identity_edges(owner_links: DataFrame, award_links: DataFrame) -> DataFrame:
    """Edges 'P:'||pcid -- 'A:'||account from ownership and award recipients; NULL ends dropped."""

    def link(df: DataFrame) -> DataFrame:
        return df.where(F.col("pcid").isNotNull() & F.col("acct").isNotNull()).select(
            F.concat(F.lit("P:"), "pcid").alias("src"), F.concat(F.lit("A:"), "acct").alias("dst")
        )

    return link(owner_links).unionByName(link(award_links)).distinct()
