"""K-core decomposition within communities.

Each vertex's estimate starts at its degree and is iteratively lowered to the h-index of its
neighbors' estimates: the largest h such that h neighbors have an estimate of at least h. The
estimates converge to the core numbers; see Montresor, De Pellegrini and Miorandi, "Distributed
k-core decomposition" (2013).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.operators.components import intra_community_components
from coterie.operators.graph import symmetrize_edges, neighbor_counts
from coterie.operators.state import intra_community_edges
from coterie.plans.adjacency import Adjacency
from coterie.plans.joins import lookup, lookup_endpoints
from coterie.plans.numbering import IdIndex
from coterie.plans.scratch import save

CHECKPOINT_INTERVAL = 4
ESTIMATE_BYTES = 4


def community_core_numbers(
    pairs: DataFrame, membership: DataFrame, *, shortcut_every: int = 10
) -> DataFrame:
    """Return ``id, community, core_number, in_core``, using only intra-community pairs.

    ``in_core`` marks the members with their community's highest core number, if that is above 0.
    Decrements propagate one hop per iteration, so every ``shortcut_every`` checkpoints the
    pending cascades are applied in bulk to speed up convergence.
    """
    cores = _core_numbers(
        intra_community_edges(pairs, membership).drop("community"), shortcut_every
    )
    members = membership.join(cores, "id", "left").selectExpr(
        "id", "community", "int(coalesce(estimate, 0)) AS core_number"
    )
    max_cores = members.groupBy("community").agg(expr("max(core_number) AS tightest"))
    return lookup(members, max_cores, "community").selectExpr(
        *members.columns, "core_number > 0 AND core_number = tightest AS in_core"
    )


def _core_numbers(pairs: DataFrame, shortcut_every: int) -> DataFrame:
    edges = save(pairs, "pairs", pairs="count(*)")
    estimates = save(
        neighbor_counts(edges.rows).toDF("id", "estimate"),
        "estimates",
        vertices="count(*)",
    )
    degrees = estimates
    vertex_count = estimates.metrics["vertices"]
    id_index = IdIndex(
        degrees.rows.select("id"), vertex_count, value_bytes=ESTIMATE_BYTES
    )
    indexed_edges = id_index.numbered(edges.rows, "src", "dst")
    rows = id_index.numbered(degrees.rows, "id")
    adjacency = Adjacency(
        symmetrize_edges(indexed_edges).unionByName(
            rows.selectExpr("id", "id AS neighbor")
        ),
        vertex_count=vertex_count,
        link_count=2 * edges.metrics["pairs"] + vertex_count,
        value_bytes=ESTIMATE_BYTES,
        packed=id_index.packed,
    )

    def update_estimates(state: DataFrame) -> DataFrame:
        messages = state.selectExpr("id AS neighbor", "int(estimate) AS estimate")
        return adjacency.summarize(messages, _lower)

    with id_index, adjacency:
        for checkpoint_number in count(1):
            if checkpoint_number % shortcut_every == 0:
                rows = _propagate_core_decrements(
                    indexed_edges, rows.select("id", "estimate")
                )
            rows = adjacency.iterate(
                rows,
                [update_estimates] * (CHECKPOINT_INTERVAL if adjacency.compact else 1),
            )
            previous, estimates = estimates, save(
                rows, "estimates", drops="count_if(dropped)"
            )
            if previous is not degrees:
                previous.discard()
            if not estimates.metrics["drops"]:
                break
            rows = estimates.rows
        cores = id_index.named(estimates.rows.select("id", "estimate"), "id")
    edges.discard()
    degrees.discard()
    return cores


def _lower(received: DataFrame) -> DataFrame:
    # The window runs over a vertex's distinct estimates. These are bounded by the degrees, so
    # even a hub's window partition has at most about 2 * sqrt(pairs) rows.
    histogram = received.groupBy("id", "estimate").agg(
        expr("count_if(id <> neighbor) AS neighbors"),
        expr("max(id = neighbor) AS is_own"),
    )
    cumulative_counts = histogram.selectExpr(
        "*", "sum(neighbors) OVER (PARTITION BY id ORDER BY estimate DESC) AS at_least"
    )
    current = "max(IF(is_own, estimate, 0))"
    h_index = "max(least(estimate, at_least))"
    return cumulative_counts.groupBy("id").agg(
        expr(f"least({current}, {h_index}) AS estimate"),
        expr(f"{h_index} < {current} AS dropped"),
    )


def _propagate_core_decrements(pairs: DataFrame, estimates: DataFrame) -> DataFrame:
    """Apply cascading decrements to the core estimates in bulk.

    A vertex's support is the number of neighbors with an equal or higher estimate. A vertex with
    no surplus support must be decremented whenever a neighbor with the same estimate is, so a
    whole connected component of such vertices is decremented if any has insufficient support.
    """
    support = (
        lookup_endpoints(pairs, estimates)
        .selectExpr(
            "stack(2, src, src_estimate, dst_estimate, dst, dst_estimate, src_estimate)"
            " AS (id, estimate, other)"
        )
        .groupBy("id", "estimate")
        .agg(expr("count_if(other >= estimate) - estimate AS spare"))
    )
    critical_vertices = save(support.filter("spare <= 0"), "support").rows
    by_estimate = critical_vertices.selectExpr("id", "estimate AS community")
    components = critical_vertices.join(
        intra_community_components(pairs, by_estimate), "id"
    )
    deficient_components = components.filter("spare < 0").select("component").distinct()
    decrements = lookup(components, deficient_components, "component").selectExpr(
        "id", "1 AS fall"
    )
    return estimates.join(decrements, "id", "left").selectExpr(
        "id", "estimate - coalesce(fall, 0) AS estimate"
    )
