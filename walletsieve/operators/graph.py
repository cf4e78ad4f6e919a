"""Operator clusters and fund-flow ranking over relay and bridge transfers.

A relay or bridge item names a recipient wallet first in its parameters.  Each
such item links its sender to the recipient.  Connected components of these
links group wallets run by one operator; PageRank over the directed links finds
wallets that collect funds from many others.

Both are iterative jobs on DataFrames.  Each round is a join and an aggregate
with partial aggregation, and results are checkpointed into the shared
checkpoint folder between rounds, so lineage stays short and a lost executor
only costs the rounds since the last checkpoint.  Neither stops early: they run until the result is stable.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import stored
from .common import checkpoint_lineage
from .history import wallet_items

# PageRank damping and the largest relative error that a rank may have.
DAMPING = 0.85
RANK_TOLERANCE = 1e-7
# Relative changes below this are rounding.
ROUNDING = 1e-13
# Rounds planned as one Spark job between checkpoints.
ROUNDS_PER_JOB = 8


def transfer_links(items_with_recipient: DataFrame) -> DataFrame:
    """Directed links ``src -> dst`` with ``weight`` = number of items; self-links dropped."""
    return (
        wallet_items(items_with_recipient)
        .where(F.col("recipient").isNotNull() & (F.col("recipient") != F.col("wallet")))
        .groupBy(F.col("wallet").alias("src"), F.col("recipient").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def component_labels(links: DataFrame) -> DataFrame:
    """``v, label`` for every end of the links ``a, b``; the label is the smallest vertex reachable.

    Alternates two contractions until the links no longer change.  First every
    vertex hands its larger neighbours to the smallest vertex it knows, then its
    smaller ones.  Each keeps the components and never adds links, and what is
    left is one star per component around its smallest vertex.  The smallest
    neighbour comes from an aggregate that combines before the shuffle and is
    joined back, so adaptive execution can split a hub's links over tasks.
    Links with a null end are ignored; a self-link only labels its vertex.
    """
    links = links.where("a is not null and b is not null")
    # written before it is split, so that what the links come from is computed once
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    alone = links.where("a = b").select(F.col("a").alias("v"))
    links = links.where("a != b")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        outward = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = outward.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(inward.union(least).distinct(), "components")
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    labels = links.select(F.col("a").alias("v"), F.col("b").alias("label"))
    roots = links.select(F.col("b").alias("v")).union(alone.join(labels, "v", "left_anti")).distinct()
    return labels.union(roots.select("v", F.col("v").alias("label")))


def connected_components(links: DataFrame) -> DataFrame:
    """``wallet, cluster, size`` for every address in a component of two or more.

    The cluster id is the smallest address of the component.
    """
    pairs = links.where("src != dst").select(F.col("src").alias("a"), F.col("dst").alias("b"))
    labels = stored(component_labels(pairs), "components")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("v").alias("wallet"), F.col("label").alias("cluster"), "size")


def cluster_summary(clusters: DataFrame, senders: DataFrame, candidates: DataFrame, listed: DataFrame) -> DataFrame:
    """Per cluster: members, members seen as senders, candidates and blacklisted members.

    ``senders``, ``candidates`` and ``listed`` each hold one column ``wallet``
    with distinct values.
    """
    flags = (
        clusters.join(senders.withColumn("is_sender", F.lit(True)), "wallet", "left")
        .join(candidates.withColumn("is_candidate", F.lit(True)), "wallet", "left")
        .join(listed.withColumn("is_listed", F.lit(True)), "wallet", "left")
    )
    return flags.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.count_if(F.coalesce("is_sender", F.lit(False))).alias("senders"),
        F.count_if(F.coalesce("is_candidate", F.lit(False))).alias("candidates"),
        F.count_if(F.coalesce("is_listed", F.lit(False))).alias("blacklisted"),
    )


def blacklist_spread(clusters: DataFrame, candidates: DataFrame, listed: DataFrame) -> DataFrame:
    """Candidates sharing a cluster with at least one blacklisted wallet."""
    per_cluster = (
        clusters.join(listed, "wallet", "left_semi").groupBy("cluster").agg(F.count(F.lit(1)).alias("blacklisted_members"))
    )
    return (
        clusters.join(candidates, "wallet", "left_semi")
        .join(per_cluster, "cluster")
        .select("wallet", "cluster", "blacklisted_members")
    )


def pagerank(links: DataFrame, damping: float = DAMPING, tolerance: float = RANK_TOLERANCE) -> DataFrame:
    """PageRank ``wallet, rank`` over weighted directed links; ranks sum to 1.

    rank(v) = (1 - d) / N + d * (sum over u -> v of rank(u) * w(u, v) / W(u) + D / N),
    where W(u) is u's out-weight and D the rank held by vertices without out-links.
    The teleport and dangling terms add one common constant to every vertex, so
    rank = y / sum(y) with y = 1 + d * P^T y.  That iteration needs no global
    value per round and is exact after (longest path + 1) rounds on an acyclic
    graph.  ``ROUNDS_PER_JOB`` rounds are planned together and then checkpointed.

    Values only rise, and each job's rises follow from the last one's by the same
    linear map.  So if every rise is at most c < 1 times the vertex's rise before,
    all rises to come add up to at most c / (1 - c) times the present one.  All
    vertices together can't rise by more than the damping allows either.  Rounds
    end when the smaller of these bounds is within ``tolerance``.
    """
    links = links.where(F.col("src") != F.col("dst"))
    out_weight = links.groupBy("src").agg(F.sum("weight").alias("w_out"))
    # edges by source and values by vertex share one hash layout, so a round
    # shuffles only the aggregated inflow
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = checkpoint_lineage(
        links.join(out_weight, "src")
        .select(F.col("src").alias("v"), "dst", (F.lit(damping) * F.col("weight") / F.col("w_out")).alias("share"))
        .repartition(parts, "v")
    )
    vertices = links.select(F.col("src").alias("v")).union(links.select(F.col("dst").alias("v"))).distinct()
    y = checkpoint_lineage(vertices.select("v", F.lit(1.0).alias("y"), F.lit(0.0).alias("rise")).repartition(parts, "v"))

    def one_round(cur: DataFrame) -> DataFrame:
        inflow = (
            shares.join(cur.select("v", "y"), "v")
            .groupBy(F.col("dst").alias("v"))
            .agg(F.sum(F.col("y") * F.col("share")).alias("inflow"))
            .repartition(parts, "v")
        )
        return cur.join(inflow, "v", "left").select("v", (F.lit(1.0) + F.coalesce("inflow", F.lit(0.0))).alias("y"), "start", "before")

    shrink = damping**ROUNDS_PER_JOB
    moving = F.col("rise") > ROUNDING * F.col("y")
    while True:
        new = y.select("v", "y", F.col("y").alias("start"), F.col("rise").alias("before"))
        for _ in range(ROUNDS_PER_JOB):
            new = one_round(new)
        new = checkpoint_lineage(new.withColumn("rise", F.col("y") - F.col("start")))
        ratio = F.coalesce(F.try_divide("rise", "before"), F.lit(float("inf")))
        growth, largest, risen, total = new.agg(
            F.max(F.when(moving, ratio)), F.max(F.when(moving, F.col("rise") / F.col("y"))), F.sum("rise"), F.sum("y")
        ).first()
        y = new.select("v", "y", "rise")
        if largest is None:
            break
        to_come = shrink / (1 - shrink) * risen
        if growth < 1:
            to_come = min(to_come, growth / (1 - growth) * largest)
        if to_come <= tolerance:
            break
    return y.select(F.col("v").alias("wallet"), (F.col("y") / F.lit(total)).alias("rank"))
