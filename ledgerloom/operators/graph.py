"""Graph operators over DataFrames: connected components and tree closures.

All iterate a fixed step until nothing changes.  Each round's state is
checkpointed to the shared checkpoint folder, so lineage (and the recovery cost
after a lost executor) stays one round long however many rounds run, and
nothing stays in memory afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint a round's state reliably, cutting its lineage."""
    return df.checkpoint(eager=True)


def _cut_and_measure(pairs: DataFrame) -> tuple[DataFrame, dict]:
    """Checkpoint tree paths and, in the same job, count them and add up their depths."""
    seen = Observation()
    kept = _cut(pairs.observe(seen, F.count(F.lit(1)).alias("pairs"), F.sum("depth").alias("depths")))
    return kept, seen.get


def _settle_labels(labels: DataFrame, offers) -> DataFrame:
    """Lower the labels of ``n, label`` until every component carries its least node.

    ``offers(labels)`` returns the least label each node hears from its
    neighbours (``n, heard``).  In every round a node also passes a lower
    label on to the node that its old label names, and then takes over its
    label's own label.  Both shortcuts together make the number of rounds
    grow with the logarithm of the longest chain, not with its length.
    """
    while True:
        heard = (labels.join(offers(labels), "n", "left")
                 .select("n", "label", F.least("label", "heard").alias("low")))
        passed_on = heard.filter("low < label").select(F.col("label").alias("n"), F.lit(None).cast(heard.schema["label"].dataType).alias("label"), "low")
        lowered = heard.unionByName(passed_on).groupBy("n").agg(F.max("label").alias("old"), F.min("low").alias("label"))
        lowered = _cut(lowered)
        roots = lowered.select(F.col("n").alias("label"), F.col("label").alias("root"))
        jumped = _cut(lowered.join(roots, "label").select("n", F.col("root").alias("label"), (F.col("root") < F.col("old")).alias("moved")))
        labels = jumped.drop("moved")
        if jumped.filter("moved").isEmpty():
            return labels


def connected_components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Label nodes by the connected component of a node–group membership graph.

    Two nodes are linked when they share a group (a tax number, an e-mail,
    an account...).  Links are never expanded into node pairs: each round
    takes the least label of every group (a partially aggregated ``min``,
    so a group holding a third of all nodes costs no more than any other)
    and then the least label over each node's groups.  The label of a
    component is its least node id.  Returns ``node, component``; nodes
    without groups are their own component.
    """
    checkpoint_root(memberships.sparkSession)
    edges = _cut(memberships.select(F.col(node).alias("n"), F.col(group).alias("g"))
                 .filter(F.col("g").isNotNull()).distinct())
    labels = _cut(memberships.select(F.col(node).alias("n")).distinct().select("n", F.col("n").alias("label")))

    # A checkpoint keeps the size estimate of its source, and compressed files are far smaller than their
    # rows: without the hint every round would broadcast the edges.
    edges = edges.hint("merge")

    def offers(current: DataFrame) -> DataFrame:
        least = edges.join(current, "n").groupBy("g").agg(F.min("label").alias("least"))
        return edges.join(least, "g").groupBy("n").agg(F.min("least").alias("heard"))

    return _settle_labels(labels, offers).select(F.col("n").alias(node), F.col("label").alias("component"))


def linked_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Label the nodes of a table of links by their connected component.

    Returns ``node, component`` (the component's least node) for every node
    that has a link.
    """
    checkpoint_root(links.sparkSession)
    both = links.select(F.col(left).alias("n"), F.col(right).alias("m"))
    both = _cut(both.unionByName(both.select(F.col("m").alias("n"), F.col("n").alias("m"))).distinct())
    labels = both.groupBy("n").agg(F.min("m").alias("m")).select("n", F.least("n", "m").alias("label"))

    def offers(current: DataFrame) -> DataFrame:
        return (both.join(current.select(F.col("n").alias("m"), "label"), "m")
                .groupBy("n").agg(F.min("label").alias("heard")))

    return _settle_labels(_cut(labels), offers).select(F.col("n").alias("node"), F.col("label").alias("component"))


def hierarchy_closure(tree: DataFrame, node: str, parent: str, max_rounds: int = 64) -> DataFrame:
    """All (ancestor_id, descendant_id, depth) pairs of a parent-pointer tree.

    Path doubling: round k composes the pairs found so far with themselves,
    reaching ancestors up to 2^k steps away, so a tree of depth d needs about
    log2(d) rounds.  A NULL parent, or one naming no node, ends the path.
    Each pair keeps its smallest depth; pairs only grow and depths only
    shrink, so when a round changes neither the pair count nor the depth
    total it has converged — also when parent links form a cycle.
    """
    spark = tree.sparkSession
    checkpoint_root(spark)
    nodes = tree.select(F.col(node).alias("_id"), F.col(parent).alias("_parent")).dropDuplicates(["_id"])
    known = nodes.select(F.col("_id").alias("_parent"))
    links = nodes.join(known, "_parent", "left_semi")
    pairs = (nodes.select(F.col("_id").alias("ancestor_id"), F.col("_id").alias("descendant_id"), F.lit(0).alias("depth"))
             .unionByName(links.select(F.col("_parent").alias("ancestor_id"), F.col("_id").alias("descendant_id"),
                                       F.lit(1).alias("depth")))
             .groupBy("ancestor_id", "descendant_id").agg(F.min("depth").alias("depth")))
    pairs, state = _cut_and_measure(pairs)
    for _ in range(max_rounds):
        lower = pairs.select(F.col("ancestor_id").alias("_mid"), "descendant_id", F.col("depth").alias("_d1"))
        upper = pairs.select("ancestor_id", F.col("descendant_id").alias("_mid"), F.col("depth").alias("_d2"))
        composed = lower.join(upper, "_mid").select("ancestor_id", "descendant_id", (F.col("_d1") + F.col("_d2")).alias("depth"))
        pairs, new_state = _cut_and_measure(pairs.unionByName(composed).groupBy("ancestor_id", "descendant_id").agg(F.min("depth").alias("depth")))
        if new_state == state:
            break
        state = new_state
    else:
        raise RuntimeError("hierarchy closure did not converge")
    return pairs.withColumn("depth", F.col("depth").cast("int"))


def chain_ends(links: DataFrame, node: str, successor: str) -> DataFrame:
    """Follow every node's successors to the last one: ``node, end``.

    ``links`` has one row per node that has a successor.  Pointer jumping: in
    every round each node takes over its successor's successor, so a chain of
    n links ends after about log2(n) rounds.  ``end`` is NULL for nodes
    whose chain runs into a circle.
    """
    checkpoint_root(links.sparkSession)
    first = _cut(links.select(F.col(node).alias("node"), F.col(successor).alias("end")))
    jumps = first
    for _ in range(first.count().bit_length()):
        further = jumps.select(F.col("node").alias("end"), F.col("end").alias("next"))
        jumps = _cut(jumps.join(further, "end", "left").select("node", F.coalesce("next", "end").alias("end")))
    # A chain that has not ended after as many steps as there are links never does.
    unfinished = first.select(F.col("node").alias("end"), F.lit(True).alias("endless"))
    return jumps.join(unfinished, "end", "left").select("node", F.when(F.col("endless").isNull(), F.col("end")).alias("end"))
