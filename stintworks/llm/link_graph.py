"""Personalised PageRank on the host link graph, implemented as iterative Spark joins.

Trust propagates forward from trusted seeds, since good sites rarely link to bad ones (Gyöngyi,
Garcia-Molina and Pedersen, 2004). Distrust propagates backward from blocked seeds, since linking
to a bad site is suspicious, whereas a site has no control over its inbound links.
"""

import math
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.llm.corpus import salted_join, materialize_and_free_shuffles
from stintworks.operators.sizing import shuffle_partitions

SIGNALS = ("trust", "distrust")
# Hosts with more edges than this are split across multiple tasks to limit skew.
EDGES_PER_PART = 10_000

_NODE_KEY = ["signal", "host"]


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    edges_per_part: int = EDGES_PER_PART,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` scores for every ``host`` reachable from a seed.

    ``links`` has ``source`` and ``target``; ``seeds`` has ``host`` and a ``signal`` in ``SIGNALS``.
    Links and seeds are deduplicated; self-links and rows with nulls are ignored. Random walks
    restart at the seeds when they reach a dangling node. Each signal's scores sum to its number of
    seeds, so thresholds are independent of graph size: a seed without links scores 1.

    Each iteration propagates only the previous iteration's score delta, and is materialized.
    Iteration stops once each signal's delta is at most ``tolerance`` times its initial mass.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    valid_seeds = (
        seeds.select(*_NODE_KEY)
        .dropna()
        .filter(F.col("signal").isin(*SIGNALS))
        .distinct()
    )
    deltas = [
        materialize_and_free_shuffles(
            valid_seeds.withColumn("score", F.lit(1.0)), "seeds"
        )
    ]
    masses = [_sum_scores_by_signal(deltas[0])]
    fanout, edges = _partition_edges(links, edges_per_part)
    try:
        for _ in range(math.ceil(math.log(tolerance, damping))):
            if all(
                masses[-1][signal] <= tolerance * masses[0][signal]
                for signal in SIGNALS
            ):
                break
            deltas.append(
                materialize_and_free_shuffles(
                    _propagate_step(deltas[-1], fanout, edges, damping), "scores"
                )
            )
            masses.append(_sum_scores_by_signal(deltas[-1]))
    finally:
        edges.unpersist()

    def normalized_score(signal: str):
        scale = masses[0][signal] / (sum(mass[signal] for mass in masses) or 1)
        return F.sum(
            F.when(F.col("signal") == signal, F.col("score") * scale).otherwise(0.0)
        )

    all_deltas = reduce(DataFrame.unionByName, deltas)
    return all_deltas.groupBy("host").agg(
        *(normalized_score(signal).alias(signal) for signal in SIGNALS)
    )


def _partition_edges(
    links: DataFrame, edges_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Return each node's degree and part count, and the edges partitioned by node and part.

    The edges are partitioned once and cached for all iterations. The cache is backed by
    materialized tables, from which a lost partition can be recomputed.
    """
    cross_host_links = links.select("source", "target").filter(
        F.col("source") != F.col("target")
    )
    edges = materialize_and_free_shuffles(
        cross_host_links.distinct(), "links"
    ).selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) AS (signal, host, receiver)"
    )
    degrees = edges.groupBy(*_NODE_KEY).agg(F.count("*").alias("degree"))
    fanout = materialize_and_free_shuffles(
        degrees.withColumn("parts", F.ceil(F.col("degree") / edges_per_part)), "fanout"
    )
    salted_edges = salted_join(edges, fanout, _NODE_KEY, by="receiver").select(
        *_NODE_KEY, F.pmod(F.xxhash64("receiver"), "parts").alias("part"), "receiver"
    )
    repartitioned = salted_edges.repartition(
        shuffle_partitions(links.sparkSession), *_NODE_KEY, "part"
    )
    return fanout, repartitioned.persist(StorageLevel.DISK_ONLY)


def _propagate_step(
    delta: DataFrame, fanout: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    contributions = delta.join(fanout, _NODE_KEY).select(
        *_NODE_KEY,
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        (F.col("score") * damping / F.col("degree")).alias("share"),
    )
    return (
        edges.join(contributions, [*_NODE_KEY, "part"])
        .groupBy("signal", F.col("receiver").alias("host"))
        .agg(F.sum("share").alias("score"))
    )


def _sum_scores_by_signal(scores: DataFrame) -> dict[str, float]:
    return dict.fromkeys(SIGNALS, 0.0) | dict(
        scores.groupBy("signal").sum("score").collect()
    )
