"""Groups of linked rows: connected components, and links found through shared keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedframe.session import new_run_dir, write_table


def _stars(edges: DataFrame) -> DataFrame:
    """One round of re-hanging: neighbours of a node are tied to its smallest neighbour.

    The first half ties larger neighbours, the second half the others; both
    keep what is connected connected, and trees flatten to stars.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
             .where("a > b").distinct())
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    tied = large.join(least, "a")
    return (tied.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).where("a > b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); component is the smallest node.

    Each round is a few joins and partial aggregations over the remaining
    edges, written to the shared working folder; their number of rounds grows
    with the logarithm of the longest chain.
    """
    run = new_run_dir(edges.sparkSession, "components")
    edges = write_table(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), f"{run}/0")
    seen = None
    for step in range(1, 100):
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = write_table(_stars(edges), f"{run}/{step}")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def linked_groups(keyed: DataFrame, verify: Callable[[DataFrame], DataFrame], traits: DataFrame | None = None,
                  likely: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Components of the rows that share a key and pass ``verify``.

    ``keyed`` has the columns key and node; ``verify`` gets distinct pairs
    (a, b) and returns those that are truly linked.  All pairs that share a key
    are settled, but not all are compared: first every node is compared with
    two nodes of each of its keys, the smallest and one drawn by a hash of the key.
    This joins a group of copies of any size by comparisons in proportion to its members,
    and a node that is too far from one of them meets others under its other keys.  Then
    only keys that still hold several components are opened, and only pairs
    across components are compared, each under the smallest key that it shares.
    ``traits`` (node, trait) and ``likely`` can rule out such pairs by a small column
    before they are listed.
    """
    run = new_run_dir(keyed.sparkSession, "links")
    keyed = keyed.repartition("key")  # one shuffle serves both the choice of two nodes and the join with them
    mask = F.xxhash64("key")
    chosen = (keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("_high"),
                                       F.max(F.col("node").bitwiseXOR(mask)).bitwiseXOR(mask).alias("drawn"))
              .where("low < _high").drop("_high"))
    shared = write_table(keyed.join(chosen, "key"), f"{run}/shared")
    to_chosen = (shared.select(F.col("low").alias("a"), F.col("node").alias("b"))
               .union(shared.select(F.least("node", "drawn").alias("a"), F.greatest("node", "drawn").alias("b"))))
    to_chosen = to_chosen.where("a < b").repartition("b").distinct()
    links = write_table(verify(to_chosen).select("a", "b"), f"{run}/to-chosen")
    known = connected_components(links)
    labelled = write_table(shared.join(known, "node", "left")
                           .withColumn("component", F.coalesce("component", "node")), f"{run}/labelled")
    split = (labelled.groupBy("key").agg(F.min("component").alias("c"), F.max("component").alias("d"))
             .where("c < d").select("key"))
    inner = (labelled.where("node != low and node != drawn").join(split, "key")
             .groupBy("node").agg(F.first("component").alias("component"), F.collect_set("key").alias("keys")))
    inner = inner.withColumn("trait", F.lit(None)) if traits is None else inner.join(traits, "node")
    inner = write_table(inner.withColumn("trait", F.col("trait").cast("array<long>")), f"{run}/open")
    opened = inner.withColumn("key", F.explode("keys"))
    other = opened.select("key", F.col("node").alias("other"), F.col("component").alias("foreign"),
                          F.col("trait").alias("other_trait"), F.col("keys").alias("other_keys"))
    possible = F.lit(True) if likely is None else likely(F.col("trait"), F.col("other_trait"))
    first_met = F.col("key").eqNullSafe(F.array_min(F.array_intersect("keys", "other_keys")))
    across = (opened.join(other, "key").where((F.col("component") < F.col("foreign")) & possible & first_met)
              .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")))
    stars = known.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(stars.union(verify(across).select("a", "b")))
