"""Roots and depths of parent-link forests by pointer jumping.

State per node: ``target`` (a node further up its path), ``hops`` (links
from the node to ``target``) and ``resolved`` (``target`` is the root).
A root starts resolved with itself as target and 0 hops; every other node
starts at its parent with 1 hop. Each round, every unresolved node takes
over its target's state: ``target <- target.target``, ``hops += target.hops``,
``resolved <- target.resolved``. Path lengths halve per round, so a chain
of depth d resolves in about log2(d) rounds.

Stopping: among unresolved nodes that do reach a root, the one nearest its
root always points at a resolved node, so it resolves in the next round.
A round that resolves nothing therefore leaves only nodes on, or leading
into, a cycle; they get no root. Resolved nodes never change, so they are
kept as append-only checkpointed parts and only the shrinking unresolved
set is rewritten each round; the lookup side of each round's join is the
union of those parts, and the unresolved side is usually small enough for
the optimizer to broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmframe.session import ensure_checkpoint_dir


def resolve_roots(links: DataFrame, node: str = "id", parent: str = "parent", max_rounds: int = 64) -> DataFrame:
    """Map each node to its ultimate root and the number of links followed.

    ``links`` has one row per node. A parent that is null or names no node
    ends the walk (the node is a root, depth 0). Nodes on or leading into
    a cycle get null root and null depth. Output: ``node, root, depth``.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = links.select(F.col(node).alias("node"), F.col(parent).alias("parent")).where(F.col("node").isNotNull())
    ids = nodes.select(F.col("node").alias("_id"))
    # A parent naming no node counts as no parent.
    # Nodes without a parent get keys of their own that match nothing, so they do not meet in one task.
    wanted = F.coalesce(nodes["parent"].cast("string"), F.concat(F.lit("\x00"), nodes["node"].cast("string")))
    known = nodes.join(ids, wanted == ids["_id"].cast("string"), "left").select(
        "node", F.when(F.col("_id").isNotNull(), F.col("parent")).alias("parent"))
    is_root = F.col("parent").isNull()
    start = known.select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("target"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("hops"),
        is_root.alias("resolved"),
    ).checkpoint()
    done = [start.where("resolved")]
    pending = start.where("NOT resolved")
    for _ in range(max_rounds):
        if pending.limit(1).count() == 0:
            break
        everything = reduce(DataFrame.unionByName, done + [pending])
        up = everything.select(F.col("node").alias("_t"), F.col("target").alias("_tt"),
                               F.col("hops").alias("_th"), F.col("resolved").alias("_tr"))
        moved = (pending.join(up, pending["target"] == up["_t"], "inner")
                 .select("node", F.col("_tt").alias("target"), (F.col("hops") + F.col("_th")).alias("hops"),
                         F.col("_tr").alias("resolved"))
                 .checkpoint())
        newly = moved.where("resolved")
        done.append(newly)
        pending = moved.where("NOT resolved")
        if newly.limit(1).count() == 0:
            break
    else:
        if pending.limit(1).count() > 0:
            raise RuntimeError(f"parent links did not resolve within {max_rounds} rounds")
    resolved = reduce(DataFrame.unionByName, done).select(
        "node", F.col("target").alias("root"), F.col("hops").cast("int").alias("depth"))
    cyclic = pending.select("node", F.lit(None).cast(start.schema["target"].dataType).alias("root"),
                            F.lit(None).cast("int").alias("depth"))
    return resolved.unionByName(cyclic)


def with_ancestors(links: DataFrame, node: str = "id", parent: str = "parent") -> DataFrame:
    """Every node with itself and all nodes above it, each once: ``node, ancestor``.

    ``links`` has one row per node. Parents that name no node end the walk;
    on a cycle every node is above every other. Each round joins the pairs
    found so far with themselves, which doubles the levels they reach, so a
    hierarchy of any depth takes few rounds.
    """
    ensure_checkpoint_dir(links.sparkSession)
    nodes = links.select(F.col(node).alias("node"), F.col(parent).alias("ancestor")).where("node IS NOT NULL")
    known = nodes.select(F.col("node").alias("ancestor"))
    pairs = nodes.join(known, "ancestor", "left_semi").select("node", "ancestor").union(nodes.selectExpr("node", "node AS ancestor")).distinct().checkpoint()
    found, before = pairs.count(), 0
    while found > before:
        above = pairs.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("next"))
        pairs = pairs.join(above, "ancestor").select("node", F.col("next").alias("ancestor")).distinct().checkpoint()
        found, before = pairs.count(), found
    return pairs
