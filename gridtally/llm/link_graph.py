"""Trust and distrust spread over the links between hosts, with built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from gridtally.operators.sets import union_all
from gridtally.scratch import broadcast_if_small, materialize
from gridtally.session import configure


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 0.01
) -> DataFrame:
    """Score hosts by personalised PageRank from trusted seeds, and in reverse from blocked ones.

    `edges` has `source` and `target`; repeats count once, and loops and nulls not at all. `seeds`
    has `host` and the boolean `trusted`. Trust flows along links. Distrust flows against them, as
    a host answers for where it links to, but not for who links to it.

    Each seed starts with one unit, so that scores do not shrink as the graph grows. At each step a
    host divides `damping` of what it has just received among its neighbours. The walk ends when
    less than `tolerance` is still moving, or the damping has left less than that of each unit.
    Returns `host`, `trust` and `distrust` for the hosts reached.
    """
    configure(edges.sparkSession)
    moves = materialize(_build_transitions(edges))
    starts = seeds.select("host", "trusted").dropna().distinct()
    arrivals = [materialize(starts.withColumn("mass", lit(1.0)))]
    while (
        damping ** len(arrivals) >= tolerance and _total_mass(arrivals[-1]) >= tolerance
    ):
        passed = moves.join(broadcast_if_small(arrivals[-1]), ["host", "trusted"])
        received = passed.groupBy(col("neighbour").alias("host"), "trusted").agg(
            F.sum(damping * col("mass") / col("degree")).alias("mass")
        )
        arrivals.append(materialize(received))

    mass, trusted = col("mass"), col("trusted")
    return (
        union_all(arrivals)
        .groupBy("host")
        .agg(
            F.round(F.sum(when(trusted, mass).otherwise(0.0)), 9).alias("trust"),
            F.round(F.sum(when(trusted, 0.0).otherwise(mass)), 9).alias("distrust"),
        )
    )


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Each link forwards for trust and backwards for distrust, with the degree of its start.

    Degrees are summed before the shuffle, and adaptive execution splits the joins of a hub.
    """
    links = (
        edges.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )
    both_ways = materialize(links).selectExpr(
        "stack(2, source, target, true, target, source, false) AS (host, neighbour, trusted)"
    )
    degrees = materialize(
        both_ways.groupBy("host", "trusted").agg(count("*").alias("degree"))
    )
    return both_ways.join(broadcast_if_small(degrees), ["host", "trusted"])


def _total_mass(arrivals: DataFrame) -> float:
    return arrivals.agg(F.sum("mass")).first()[0] or 0.0
