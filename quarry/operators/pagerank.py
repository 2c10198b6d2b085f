"""PageRank: a node counts for much when nodes that count for much link to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.tables import materialize

DAMPING = 0.85
# Steps along the links between two written tables.
STEPS = 5
# Largest relative error of a rank.
TOLERANCE = 0.002


def page_rank(links: DataFrame) -> DataFrame:
    """One row per node at either end of a link: node, rank, n_linking.

    ``links`` has source and target.  Repeated links count once; links from a node
    to itself or with a NULL end are dropped.  What nodes without links of their own
    would pass on is shared by all.  The ranks add up to 1; n_linking is the number
    of nodes that link to the node.

    Every node starts with a weight of 1 and passes DAMPING of it on in equal shares.
    What arrives is added to the weight and passed on again.  What nodes without
    links keep would raise all weights in proportion, so dividing by the sum at the
    end accounts for it.  The gains of a round are never negative: once each is at
    most q times the one before, all later ones together are at most q / (1 - q) of
    the last, which tells when to stop.
    """
    known = materialize(links.where("source != target").select("source", "target").distinct(), "links")
    own = F.col("source") == F.col("target")
    nodes = materialize(
        known.select(F.inline(F.array(
            F.struct(F.col("source").alias("node"), F.lit(1).alias("n_links"), F.lit(0).alias("n_linking")),
            F.struct(F.col("target").alias("node"), F.lit(0).alias("n_links"), F.lit(1).alias("n_linking")))))
        .groupBy("node").agg(F.sum("n_links").alias("n_links"), F.sum("n_linking").alias("n_linking")), "nodes")
    # A node's link to itself carries its own figures through a step.
    shares = materialize(
        known.join(nodes.select(F.col("node").alias("source"), "n_links"), "source")
        .select("source", "target", (DAMPING / F.col("n_links")).alias("share"))
        .unionByName(nodes.select(F.col("node").alias("source"), F.col("node").alias("target"),
                                  F.lit(0.0).alias("share"))), "shares")

    state = nodes.select("node", F.lit(1.0).alias("flow"), F.lit(1.0).alias("weight"),
                         F.lit(None).cast("double").alias("gain"))
    while True:
        state = state.select("node", "flow", "weight", F.col("gain").alias("gain_before"), F.lit(0.0).alias("gain"))
        for _ in range(STEPS):
            state = (shares.join(state, F.col("source") == F.col("node"))
                     .groupBy(F.col("target").alias("node"))
                     .agg(F.sum(F.col("share") * F.col("flow")).alias("flow"),
                          *[F.sum(F.when(own, F.col(c))).alias(c) for c in ("weight", "gain_before", "gain")])
                     .withColumn("gain", F.col("gain") + F.col("flow")))
        state = materialize(state.withColumn("weight", F.col("weight") + F.col("gain")), "weights")
        seen = state.agg(
            F.sum("weight").alias("whole"), F.max(F.col("gain") / F.col("weight")).alias("gain"),
            F.max(F.when(F.col("gain") > 0, F.col("gain") / F.col("gain_before"))).alias("q"),
            F.max("gain").alias("largest")).first()
        if not seen["largest"] or (seen["q"] is not None and seen["q"] < 1
                                   and seen["gain"] * seen["q"] / (1 - seen["q"]) <= TOLERANCE):
            break
    return state.join(nodes, "node").select(
        "node", (F.col("weight") / F.lit(seen["whole"])).alias("rank"), "n_linking")
