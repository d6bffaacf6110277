"""Connected components of records linked through shared values.

Records are linked when they share a value (an e-mail key, a phone). The
graph is kept bipartite, record to value, so a value shared by a third of
all records adds one edge per record instead of all pairs among them.

Labels start as each record's own id and only ever decrease to ids of
records in the same component. Each round: every value takes the
smallest label of its records and every record the smallest label of its
values (grouped aggregations with map-side partial minimums, so a hot
value collapses before the shuffle); then every record also takes the
label of the record its label names (pointer jumping), which lets long
chains converge in far fewer rounds than their length. Rounds stop when
no label changes; each round is checkpointed to keep the lineage short.

A component or value may hold a third of all records. The side that has one
row per label or value is therefore dealt out before each join, which lets
Spark split the other side's hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmframe.operators.lookup import dealt_out
from crmframe.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes``: column ``node``. ``edges``: columns ``node, value`` (one row
    per link from a node to a shared value; repeats are harmless). Output:
    ``node, component, size``. Raises if labels have not settled after
    ``max_rounds`` rounds, rather than return unfinished components.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    links = edges.where(F.col("value").isNotNull()).select("node", "value").distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    for _ in range(max_rounds):
        value_label = links.join(labels, "node").groupBy("value").agg(F.min("label").alias("vlabel"))
        offered = links.join(dealt_out(value_label), "value").groupBy("node").agg(F.min("vlabel").alias("offer"))
        spread = (labels.join(offered, "node", "left")
                  .select("node", F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label")))
        jump = spread.select(F.col("node").alias("_via"), F.col("label").alias("_far"))
        updated = (spread.join(dealt_out(jump), spread["label"] == jump["_via"], "left")
                   .select("node", F.least("label", F.coalesce("_far", "label")).alias("label"), "old")
                   .checkpoint())
        labels = updated.select("node", "label")
        if updated.where(F.col("label") < F.col("old")).limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(dealt_out(sizes), "label").select("node", F.col("label").alias("component"), "size")
