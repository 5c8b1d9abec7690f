"""Graph analytics over completed transfers: connected components and PageRank.

Both are iterative DataFrame jobs. Each round is a join of the edge list with
the current per-node values and an aggregation by node; hub accounts with
huge degree are handled by partial aggregation (their incoming messages are
combined map-side) and by AQE's skew-join splitting. Every few rounds the
state is checkpointed to ``spark.checkpoint.dir`` so the lineage stays short
and a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.columns import completed
from paymart.workspace import checkpoint_root

CHECKPOINT_EVERY = 4


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    checkpoint_root(df.sparkSession)


def transfer_links(operations: DataFrame) -> DataFrame:
    """Distinct (src, dst) account pairs of completed transfers to a receiver above 0."""
    s, r = F.col("account_number_from"), F.col("account_number_to")
    return (
        operations.where(completed() & (r > 0))
        .select(s.alias("src"), r.alias("dst"))
        .distinct()
    )


def connected_components(operations: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(account, component, size): component = smallest account id of the
    connected component, ignoring direction; a self-transfer adds its account.

    Minimum-label propagation with pointer jumping: each round every node
    takes the smallest label among itself and its neighbours, then the label of
    its label. It stops when no label changes, which is exact, not a fixed
    number of rounds.
    """
    _ensure_checkpoint_dir(operations)
    links = transfer_links(operations)
    edges = (
        links.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("nbr")).union(
        edges.select(F.col("b").alias("node"), F.col("a").alias("nbr"))
    )
    both = both.checkpoint()
    nodes = links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    for round_no in range(1, max_rounds + 1):
        offers = both.join(labels.withColumnRenamed("node", "nbr"), "nbr").select("node", "label")
        step = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        jump = (
            step.alias("x")
            .join(step.alias("y"), F.col("x.label") == F.col("y.node"))
            .select(F.col("x.node").alias("node"), F.least("x.label", "y.label").alias("label"))
        )
        new = jump.checkpoint() if round_no % CHECKPOINT_EVERY == 0 else jump.cache()
        changed = (
            new.alias("n")
            .join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .count()
        )
        labels.unpersist()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    sizes = labels.groupBy(F.col("label").alias("component")).agg(F.count(F.lit(1)).alias("size"))
    return labels.select(F.col("node").alias("account"), F.col("label").alias("component")).join(
        sizes, "component"
    ).select("account", "component", "size")


def pagerank(
    operations: DataFrame, damping: float = 0.85, tol: float = 1e-5, max_rounds: int = 500
) -> DataFrame:
    """(account, pagerank) at the fixed point of PageRank with uniform
    teleport and dangling mass spread over all nodes; ranks sum to 1.

    Power iteration until the largest change of any rank in one round,
    relative to its value, is below ``tol``. The iteration contracts by
    ``damping`` per round, so the distance to the fixed point is then at most
    about ``tol * damping / (1 - damping)`` (6e-5 for the defaults), well inside
    a 1e-3 relative bound.
    """
    _ensure_checkpoint_dir(operations)
    links = transfer_links(operations).where(F.col("src") != F.col("dst"))
    nodes = links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct()
    outdeg = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    nodes = nodes.join(outdeg, "node", "left").checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("account"), F.lit(0.0).alias("pagerank"))
    edges = links.checkpoint()
    ranks = nodes.select("node", "deg", F.lit(1.0 / n).alias("pr")).checkpoint()
    previous = None
    for round_no in range(1, max_rounds + 1):
        dangling = ranks.where(F.col("deg").isNull()).agg(F.sum("pr")).first()[0] or 0.0
        sent = edges.join(ranks.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), (F.col("pr") / F.col("deg")).alias("share")
        )
        got = sent.groupBy("node").agg(F.sum("share").alias("incoming"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(got, "node", "left").select(
            "node",
            "deg",
            (F.lit(base) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))).alias("pr"),
            F.col("pr").alias("old"),
        )
        new = new.checkpoint() if round_no % CHECKPOINT_EVERY == 0 else new.cache()
        delta = new.agg(F.max(F.abs(F.col("pr") - F.col("old")) / F.col("pr"))).first()[0]
        if previous is not None:
            previous.unpersist()
        previous = new
        ranks = new.select("node", "deg", "pr")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"pagerank did not converge within {max_rounds} rounds")
    return ranks.select(F.col("node").alias("account"), F.col("pr").alias("pagerank"))
