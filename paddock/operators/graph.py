"""Iterative graph algorithms as DataFrame loops.

Each loop stores its state after every iteration (in the session's shared
checkpoint folder, which survives executor loss and cuts the lineage) and
computes a few scalars that tell how far it has converged.  No edge list of
all pairs is ever built: race orderings are handled with suffix and prefix
sums over each race's distinct places, and group membership with a
bipartite (member, group) table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import checkpoint_root, stored


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _race_entries(entries: DataFrame) -> DataFrame:
    """Entries with what stays the same in every iteration, stored once: how many
    entries are ahead in the race, how many share the place, and whether it is the last."""
    last = Window.partitionBy("race")
    same = Window.partitionBy("race", "place")
    ahead = Window.partitionBy("race").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    shaped = (entries.select("race", "node", "place").repartition("race")
              .withColumn("ahead", F.count(F.lit(1)).over(ahead))
              .withColumn("at_place", F.count(F.lit(1)).over(same))
              .withColumn("is_last", F.col("place") == F.max("place").over(last)))
    return stored(shaped, "race-entries")


def _mixing_weights(products: np.ndarray) -> np.ndarray:
    """Weights with sum 1 for which the weighted sum of some vectors is shortest, from
    the vectors' inner products."""
    scale = 1 / np.sqrt(np.diag(products))
    weights = scale * np.linalg.lstsq(products * np.outer(scale, scale), scale, rcond=1e-13)[0]
    return weights / weights.sum()


def fixed_point(nodes: DataFrame, start: float, update: Callable[[DataFrame], DataFrame],
                distance: Callable[[Column], Column], tol: float, max_iter: int, depth: int = 8) -> DataFrame:
    """(node, value): the values that ``update`` no longer changes.

    ``update`` takes ``nodes`` with a column ``value`` and returns (node, updated).
    ``distance`` aggregates the nodes' changes to one number; the values of the
    first update whose distance is below ``tol`` are returned.

    Most of the work is in the updates, so few should be needed.  Each one
    therefore starts from a mix of the last ``depth`` results, weighted so that
    their changes cancel out best (Anderson mixing).  The results are kept with
    their node and only the changes' inner products reach the driver.  Where a
    mix leads away from the solution, it begins anew from the last result.
    """
    def past(name: str, i: int) -> Column:
        return F.col(name)[i]

    columns = nodes.columns
    none = F.array().cast("array<double>")
    current = nodes.select(*columns, F.lit(start).alias("value"), none.alias("results"), none.alias("changes"))
    products, least = np.zeros((0, 0)), np.inf
    for _ in range(max_iter):
        change = F.col("updated") - F.col("value")
        kept = len(products[:depth - 1])
        current = stored(
            current.join(update(current.select(*columns, "value")), "node").select(
                *columns, *[F.concat(F.array(newest), F.slice(name, 1, kept)).alias(name)
                            for name, newest in (("results", F.col("updated")), ("changes", change))]),
            "iteration")
        newest = past("changes", 0)
        moved, *row = current.agg(distance(newest), *[F.sum(newest * past("changes", i)) for i in range(kept + 1)]).first()
        if moved is None or moved < tol:  # None: no nodes
            return current.select("node", past("results", 0).alias("value"))
        products = np.block([[np.array([[row[0]]]), np.array([row[1:]])],
                             [np.array([row[1:]]).T, products[:kept, :kept]]])
        if row[0] > 4 * least:
            products = products[:1, :1]
        least = min(least, row[0])
        mix = sum(past("results", i) * float(w) for i, w in enumerate(_mixing_weights(products)))
        current = current.withColumn("value", mix)
    raise RuntimeError(f"values did not settle within {max_iter} updates")


def pagerank_over_places(entries: DataFrame, damping: float = 0.85, tol: float = 1e-9,
                         max_iter: int = 2000) -> DataFrame:
    """PageRank where, in every race, each placed entry links to every entry
    placed strictly ahead of it (weight 1 per race).

    ``entries`` has columns (race, node, place), one row per placed node per
    race.  A node's out-weight is the number of entries ahead of it over all
    its races; its in-flow from one race is the sum of score / out-weight
    over entries placed strictly behind it there -- a range-frame window
    over the race, so links are never listed.  Nodes are those with at
    least one link end.  Returns (node, score), scores summing to 1, once one
    update's summed absolute change is below ``tol`` (see ``fixed_point``).
    """
    linked = _race_entries(entries).where((F.col("ahead") > 0) | ~F.col("is_last"))
    nodes = stored(linked.groupBy("node").agg(F.sum("ahead").cast("double").alias("out_weight")), "nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    behind = Window.partitionBy("race").orderBy(F.col("place").desc()).rangeBetween(
        Window.unboundedPreceding, -1)

    def update(current: DataFrame) -> DataFrame:
        dangling = (current.where(F.col("out_weight") == 0)
                    .select(F.coalesce(F.sum("value"), F.lit(0.0))).scalar())
        flow = F.when(F.col("out_weight") > 0, F.col("value") / F.col("out_weight")).otherwise(0.0)
        return (linked.select("race", "node", "place").join(current.select("node", flow.alias("flow")), "node")
                .withColumn("inflow", F.coalesce(F.sum("flow").over(behind), F.lit(0.0)))
                .groupBy("node").agg(F.sum("inflow").alias("inflow"))
                .select("node", ((1 - damping) / n + damping * (F.col("inflow") + dangling / n)).alias("updated")))

    scores = fixed_point(nodes, 1.0 / n, update, lambda change: F.sum(F.abs(change)), tol, max_iter)
    return scores.withColumnRenamed("value", "score")


def plackett_luce(entries: DataFrame, prior: float = 1.0, tol: float = 1e-7, max_iter: int = 2000) -> DataFrame:
    """Plackett-Luce strengths from race orderings by the MM algorithm.

    ``entries`` has (race, node, place).  Each race is a sequence of choices:
    the entries at each distinct place are picked from everyone placed at or
    behind it.  One MM update is gamma_i = (prior + wins_i) /
    (prior + sum over i's races of sum over non-last places up to i's of
    1 / (strength at or behind that place)), where wins_i counts i's races
    in which someone is placed behind i; the prior (a Gamma prior) keeps
    drivers who never beat anyone finite.  Both sums are range-frame
    windows over the race's entries.  The fit works on the strengths' logarithms
    and ends when an update changes no strength by more than the share ``tol``
    (see ``fixed_point``).  Returns (node, strength, races).
    """
    rows = _race_entries(entries)
    totals = stored(rows.groupBy("node").agg(
        F.count(F.when(~F.col("is_last"), True)).alias("wins"),
        F.countDistinct("race").alias("races")), "nodes")
    # One term per distinct place: each of the place's entries carries 1/at_place of it.
    shares = rows.select("race", "node", "place",
                         F.when(F.col("is_last"), 0.0).otherwise(1 / F.col("at_place")).alias("share"))
    at_or_behind = Window.partitionBy("race").orderBy(F.col("place").desc()).rangeBetween(
        Window.unboundedPreceding, 0)
    up_to = Window.partitionBy("race").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)

    def update(current: DataFrame) -> DataFrame:
        exposure = (shares.join(current.select("node", F.exp("value").alias("gamma")), "node")
                    .withColumn("pool", F.sum("gamma").over(at_or_behind))
                    .withColumn("acc", F.sum(F.col("share") / F.col("pool")).over(up_to))
                    .groupBy("node").agg(F.sum("acc").alias("acc")))
        return current.join(exposure, "node").select(
            "node", F.log((prior + F.col("wins")) / (prior + F.col("acc"))).alias("updated"))

    fitted = fixed_point(totals.select("node", "wins"), 0.0, update, lambda change: F.max(F.abs(change)), tol, max_iter)
    return totals.join(fitted, "node").select("node", F.exp("value").alias("strength"), "races")


def min_label_components(membership: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Connected components of nodes linked by sharing a group.

    ``membership`` has (node, group).  Every node starts with its own id as
    label; each round a node takes the smallest label found in any of its
    groups, then jumps to its label's label (pointer jumping), so labels
    travel doubling distances.  Stops when no label changes.  Returns
    (node, component) with component = smallest node id reachable.
    """
    members = _checkpointed(membership.select("node", "group").distinct())
    labels = _checkpointed(members.select("node").distinct().select("node", F.col("node").alias("label")))
    for _ in range(max_rounds):
        group_min = (members.join(labels, "node").groupBy("group").agg(F.min("label").alias("m")))
        spread = (members.join(group_min, "group").groupBy("node").agg(F.min("m").alias("spread")))
        hop = labels.select(F.col("node").alias("spread"), F.col("label").alias("hop"))
        updated = (labels.join(spread, "node", "left")
                   .withColumn("spread", F.least("label", F.coalesce("spread", "label")))
                   .join(hop, "spread", "left")
                   .select("node", F.least("spread", F.coalesce("hop", "spread")).alias("new_label"),
                           "label"))
        updated = _checkpointed(updated)
        changed = updated.where(F.col("new_label") != F.col("label")).limit(1).count()
        labels = updated.select("node", F.col("new_label").alias("label"))
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    return labels.select("node", F.col("label").alias("component"))
