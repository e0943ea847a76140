"""The member friend graph: edges, connected groups and influence rank.

Both algorithms iterate joins and aggregations over DataFrames. The edge list and each
round's result are checkpointed to the cluster's shared checkpoint folder. A round reads
the previous one several times, so without the cut its plan would grow geometrically
with the number of rounds; with it, every round plans a fixed-size query, and a lost
executor is recovered from the last written round instead of from the start. The driver
only receives one number per round (a change count or a largest change).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.parsing import friend_links
from revlens.session import ensure_checkpoint_dir, materialize


def friend_graph(reviewers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the undirected friend graph.

    Nodes are the distinct user ids. A listed friend that is itself a node links the two
    in both directions; self-links and unknown ids are ignored, and the rows of a member
    delivered twice add their links together. ``edges`` holds (src, dst) once per
    direction.
    """
    nodes = reviewers.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    links = friend_links(reviewers).select(F.col("user_id").alias("src"), F.col("friend").alias("dst"))
    links = links.join(nodes.withColumnRenamed("id", "dst"), "dst", "left_semi")
    edges = (links.select("src", "dst")
             .unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
             .distinct())
    return nodes, edges


def business_affinity(reviewers: DataFrame, reviews: DataFrame) -> DataFrame:
    """(user_id, business_id, friend_count, rank): what a member's friends reviewed and the member did not.

    ``friend_count`` is the number of such friends; ``rank`` is 1 plus the number of the member's
    businesses with more of them. What friends and members reviewed is dealt by member once;
    counting, leaving out the member's own businesses and ranking all happen where it arrives.
    """
    _, friends = friend_graph(reviewers)
    reviewed = (reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
                .select("user_id", "business_id").distinct())
    reviewed = materialize(reviewed)
    by_friends = (friends.join(reviewed.withColumnRenamed("user_id", "dst"), "dst")
                  .select(F.col("src").alias("user_id"), "business_id", F.lit(1).alias("friend")))
    own = reviewed.select("user_id", "business_id", F.lit(0).alias("friend"))
    counts = (by_friends.union(own).repartition("user_id").groupBy("user_id", "business_id")
              .agg(F.sum("friend").alias("friend_count"), F.min("friend").alias("others_only"))
              .where("others_only = 1"))
    most = Window.partitionBy("user_id").orderBy(F.desc("friend_count"))
    return counts.select("user_id", "business_id", "friend_count", F.rank().over(most).alias("rank"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(id, component): the smallest id reachable from each node, itself included.

    Each round lowers every label to the smallest label among its neighbours, then jumps
    each label to its own label's label, which shortens long chains quickly. Labels only
    ever name nodes of the same component and only decrease, so the fixed point labels
    each component with its smallest id.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    edges = materialize(edges)
    labels = materialize(nodes.select("id", F.col("id").alias("label")))
    for _ in range(max_rounds):
        offers = (edges.join(labels.withColumnRenamed("id", "src"), "src")
                  .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("offer")))
        lowered = (labels.join(offers, "id", "left")
                   .select("id", F.col("label").alias("old"),
                           F.least("label", F.coalesce("offer", "label")).alias("label")))
        # Written before it is joined with itself: the edges are read once, and the label of
        # a giant component can be split over several tasks.
        lowered = materialize(lowered)
        parent = lowered.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = (lowered.join(parent, "label", "left")
                  .select("id", "old", F.least("label", F.coalesce("grand", "label")).alias("label")))
        nxt = materialize(jumped)
        changed = nxt.where(F.col("label") != F.col("old")).limit(1).count()
        labels = nxt.select("id", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return labels.select("id", F.col("label").alias("component"))


def friend_graph_components(reviewers: DataFrame) -> DataFrame:
    """(user_id, component, component_size) for every member."""
    nodes, edges = friend_graph(reviewers)
    comp = connected_components(nodes, edges)
    sizes = materialize(comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")))
    return comp.join(sizes, "component").select(F.col("id").alias("user_id"), "component", "component_size")


def influence_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
                   tolerance: float = 2e-5, max_rounds: int = 500) -> DataFrame:
    """(id, rank): PageRank with uniform teleport and dangling mass spread evenly.

    rank(v) = (1 - d)/N + d * (sum over neighbours u of rank(u)/degree(u) + D/N), with D
    the rank held by nodes without links. Ranks are positive and sum to 1. Iteration stops
    once the equation moves no rank by more than ``tolerance`` relative to itself, which leaves
    every rank within about ``tolerance / (1 - d)`` of the fixed point.

    Links go both ways, so the equation has real eigenvalues between -d and d, and Chebyshev
    steps, which also look at the ranks before the last, need a third of the rounds of plain
    ones. Nodes are numbered and the links dealt by source once; a round only moves ranks.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    nodes = materialize(nodes.select("id", F.monotonically_increasing_id().alias("node")))
    links = (edges.join(nodes.select(F.col("id").alias("src"), F.col("node").alias("a")), "src")
             .join(nodes.select(F.col("id").alias("dst"), F.col("node").alias("b")), "dst"))
    links = links.select("a", "b").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "a").persist()
    try:
        degree = materialize(links.groupBy(F.col("a").alias("node")).agg(F.count("*").cast("double").alias("deg")))
        linked, total_degree = degree.agg(F.count("*"), F.sum("deg")).first()
        # All nodes without links have the same rank, which is also what every other node has
        # besides the shares of its neighbours.
        base = (1.0 - damping) / (n - damping * (n - linked))
        # A walk without teleport settles on degree, so this start is close to the fixed point.
        held = 1.0 - base * (n - linked)
        ranks = degree.select("node", "deg", F.lit(0.0).alias("before"),
                              (F.lit(base) + F.col("deg") * F.lit(damping * held / (total_degree or 1.0))).alias("rank"))
        weight = 1.0
        for turn in range(max_rounds if linked else 0):
            share = ranks.select(F.col("node").alias("a"), (F.col("rank") / F.col("deg")).alias("share"))
            incoming = links.join(share, "a").groupBy(F.col("b").alias("node")).agg(F.sum("share").alias("incoming"))
            moved = F.lit(base) + F.lit(damping) * F.col("incoming")
            ranks = materialize(ranks.join(incoming, "node").select(
                "node", "deg", F.col("rank").alias("before"),
                (F.lit(weight) * (moved - F.col("before")) + F.col("before")).alias("rank"),
                (F.abs(moved - F.col("rank")) / moved).alias("move")))
            if ranks.agg(F.max("move")).first()[0] < tolerance:
                break
            weight = 1 / (1 - damping ** 2 * weight / (4 if turn else 2))
        else:
            if linked:
                raise RuntimeError(f"influence rank did not converge in {max_rounds} rounds")
    finally:
        links.unpersist()
    return nodes.join(ranks, "node", "left").select("id", F.coalesce("rank", F.lit(base)).alias("rank"))


def reviewer_influence_rank(reviewers: DataFrame) -> DataFrame:
    """(user_id, rank) over the friend graph."""
    nodes, edges = friend_graph(reviewers)
    return influence_rank(nodes, edges).select(F.col("id").alias("user_id"), "rank")
