"""Graph jobs on DataFrames: identity clusters (connected components) and page rank.

Both iterate joins and aggregations until they converge.  Every few rounds the
working table is checkpointed to the shared folder, so lineage stays short and a
lost executor only costs the rounds since the last checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.keys import surrogate_key
from clickstar.functions.urls import page_of, url_host
from clickstar.operators.traffic import signed_in
from clickstar.session import stored

SHOP_HOST = "shop.example.com"


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, label) with label the smallest node of its component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its label,
    which halves long chains.  Stops when no label changes; raises if that takes
    more than ``max_rounds`` rounds rather than return unfinished labels.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_rounds):
        offers = both.join(labels, both["src"] == labels["node"]).select(F.col("dst").alias("node"), "label")
        step = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        hop = step.select(F.col("node").alias("_via"), F.col("label").alias("_hop"))
        jumped = (step.join(hop, step["label"] == hop["_via"], "left")
                  .select("node", F.least("label", F.coalesce("_hop", "label")).alias("label"))
                  .checkpoint())
        unchanged = (jumped.join(labels.withColumnRenamed("label", "_old"), "node")
                     .filter(F.col("label") != F.col("_old")).isEmpty())
        labels = jumped
        if unchanged:
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def identity_clusters(views: DataFrame) -> DataFrame:
    """Devices and signed-in users linked by shared events, grouped into clusters."""
    links = (views.filter(F.col("device_id").isNotNull() & signed_in(F.col("user_id_db")))
             .select(F.concat(F.lit("d:"), F.col("device_id")).alias("src"),
                     F.concat(F.lit("u:"), surrogate_key(F.col("user_id_db")).cast("string")).alias("dst"))
             .distinct())
    nodes = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node"))).distinct()
    labels = connected_components(links)
    assigned = (nodes.join(labels, "node", "left")
                .select("node", F.coalesce("label", "node").alias("cluster_id")))
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster_id").select("node", "cluster_id", "cluster_size")


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-13,
              max_rounds: int = 400, check_every: int = 10) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, weight).

    Teleport is uniform and the rank of nodes without out-edges is spread over
    all nodes, so ranks sum to 1.  Both terms are uniform, so the ranks are
    proportional to the fixed point of ``x = 1 + damping * P^T x``; iterating that
    needs no global sum per round, and the result is normalised at the end.

    A round passes on only what the round before added to ``x``, so nodes that
    nothing reaches any more cost nothing.  Convergence (relative L1 change below
    ``tolerance``) is tested at each checkpoint, every ``check_every`` rounds;
    raises if ``max_rounds`` rounds are not enough.
    """
    weighted = stored(edges.groupBy("src", "dst").agg(F.sum("weight").alias("w")), "page-links")
    out = weighted.groupBy("src").agg(F.sum("w").alias("_out"))
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    norm = (weighted.join(out, "src")
            .select("src", "dst", (F.lit(damping) * F.col("w") / F.col("_out")).alias("p"))
            .repartition(partitions, "src").persist())
    nodes = stored(weighted.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
                   .select("node", F.lit(1.0).alias("x")), "pages")
    added, gains, rounds, total = nodes, [nodes], [], nodes.count()
    try:
        for i in range(1, max_rounds + 1):
            added = (added.withColumnRenamed("node", "src").join(norm, "src")
                     .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("x") * F.col("p")).alias("x"))).persist()
            rounds.append(added)
            if i % check_every == 0 or i == max_rounds:
                added = added.checkpoint()
                gains.append(_summed(rounds).checkpoint())
                for r in rounds:
                    r.unpersist()
                rounds = []
                delta = added.agg(F.sum("x")).first()[0] or 0.0
                total += gains[-1].agg(F.sum("x")).first()[0] or 0.0
                if delta <= tolerance * total:
                    break
        else:
            raise RuntimeError(f"page rank did not converge in {max_rounds} rounds")
    finally:
        for r in (norm, *rounds):
            r.unpersist()
    return _summed(gains).select(F.col("node").alias("page"), (F.col("x") / F.lit(float(total))).alias("rank"))


def _summed(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).groupBy("node").agg(F.sum("x").alias("x"))


def navigation_pagerank(views: DataFrame, host: str = SHOP_HOST) -> DataFrame:
    """PageRank of the shop's pages over internal referrer-to-page navigation."""
    internal = views.filter((url_host(F.col("referrer_url")) == host) & (url_host(F.col("current_url")) == host))
    edges = internal.select(page_of(F.col("referrer_url")).alias("src"), page_of(F.col("current_url")).alias("dst"),
                            F.lit(1.0).alias("weight"))
    return page_rank(edges)
