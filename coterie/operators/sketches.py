"""Approximate aggregations using mergeable sketches, whose size is bounded for any group size."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    hll_sketch_estimate,
    hll_union,
    lit,
    percentile_approx,
    when,
)

from coterie.operators.graph import symmetrize_edges
from coterie.plans.adjacency import Adjacency
from coterie.plans.joins import lookup, lookup_counted, lookup_endpoints
from coterie.plans.scratch import SavedTable, save, short_lived_shuffles
from coterie.plans.sizing import can_broadcast


def community_reach(
    edges: DataFrame, membership: DataFrame, *, precision: int = 13
) -> DataFrame:
    """Estimate each community's distinct external neighbours: ``community, members, reach``.

    The HyperLogLog sketch has a standard error of about ``2 ** (-precision / 2)``. It ignores
    duplicates, so the edges do not need to be deduplicated first.
    """
    external_neighbors = (
        lookup_endpoints(edges, membership, "left")
        .filter("NOT src_community <=> dst_community")
        .selectExpr(
            "stack(2, src_community, dst, dst_community, src) AS (community, outsider)"
        )
        .filter("community IS NOT NULL")
    )
    return (
        external_neighbors.unionByName(
            membership.select("community"), allowMissingColumns=True
        )
        .groupBy("community")
        .agg(
            expr("count_if(outsider IS NULL) AS members"),
            expr(
                f"hll_sketch_estimate(hll_sketch_agg(outsider, {precision})) AS reach"
            ),
        )
    )


def community_quantiles(
    members: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    *,
    accuracy: int = 1000,
) -> DataFrame:
    """Return ``community, n`` and one column per named quantile of the non-null values.

    Each estimate is an actual member value, with a rank error of at most ``n / accuracy``.
    """
    estimates = percentile_approx(column, list(quantiles.values()), accuracy)
    return (
        members.dropna(subset=column)
        .groupBy("community")
        .agg(expr("count(*) AS n"), estimates.alias("estimates"))
        .select(
            "community",
            "n",
            *(
                get("estimates", index).alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def hop_reach(pairs: DataFrame, *, hops: int = 3, precision: int = 10) -> DataFrame:
    """Return ``id, within_1, ..., within_<hops>``: the number of other vertices within k hops.

    ``within_1`` is exact. For later hops, each vertex keeps a sketch of its neighbourhood
    (``ball``) and merges it with its neighbours' sketches once per hop (Boldi, Rosa and Vigna,
    "HyperANF", 2011). The cost is linear in the number of edges, even when a hub puts nearly all
    vertices within two hops of each other.

    If the sketches are too large to broadcast, they have to be shuffled along the links. In that
    case they are sent only where they add to the neighbourhood of the highest-degree hub.
    """
    edges = save(pairs, "pairs", pairs="count(*)")
    links = symmetrize_edges(edges.rows)
    sketch = f"hll_union(hll_sketch_agg(neighbor, {precision}), hll_sketch_agg(id, {precision}))"
    first_hop = save(
        links.groupBy("id").agg(expr("count(*) AS size"), expr(f"{sketch} AS ball")),
        "balls",
        vertices="count(*)",
        hub="max(struct(size, id)).id",
    )
    vertex_count = first_hop.metrics["vertices"]
    if not vertex_count or can_broadcast(
        pairs.sparkSession, vertex_count, 2**precision
    ):
        sizes = _expand_neighborhoods(
            links, 2 * edges.metrics["pairs"], first_hop, hops, 2**precision
        )
    else:
        sizes = _expand_neighborhoods_with_hub(links, first_hop, hops, 2**precision)
    reach = first_hop.rows.selectExpr("id", "size AS within_1")
    for hop, hop_sizes in enumerate(sizes, 2):
        reachable_count = f"least(size, {vertex_count}) - 1"
        reach = reach.join(hop_sizes, "id").selectExpr(
            *reach.columns,
            f"greatest({reachable_count}, within_{hop - 1}) AS within_{hop}",
        )
    edges.discard()
    return reach


def _expand_neighborhoods(
    links: DataFrame, link_count: int, first: SavedTable, hops: int, sketch_bytes: int
) -> Iterator[DataFrame]:
    """Yield ``id, size`` for hops 2 through ``hops``, propagating sketches along every link."""
    sketches = first.rows
    vertex_count = first.metrics["vertices"]
    with Adjacency(
        links,
        vertex_count=vertex_count,
        link_count=link_count,
        value_bytes=sketch_bytes,
    ) as adjacency:
        for hop in range(2, hops + 1):
            # The neighbours' sketches already cover the vertex's own, so it need not be merged in.
            merged = (
                adjacency.gather(sketches.selectExpr("id AS neighbor", "ball"))
                .groupBy("id")
                .agg(expr("hll_union_agg(ball) AS ball"))
                .withColumn("size", expr("hll_sketch_estimate(ball)"))
            )
            sketches = save(merged if hop < hops else merged.drop("ball"), "balls").rows
            yield sketches.select("id", "size")


def _expand_neighborhoods_with_hub(
    links: DataFrame, first: SavedTable, hops: int, sketch_bytes: int
) -> Iterator[DataFrame]:
    """Like :func:`_expand_neighborhoods`, with identical sketch registers but less shuffled data.

    At hop h, the neighbourhood of a vertex at distance d from the hub contains the hub's own
    neighbourhood of *radius* h - d. That part is neither stored nor sent. The *depth* of the
    remaining sketch is the smallest radius at which merging it leaves the hub's sketch unchanged.
    It is sent only to neighbours whose radius is less than that depth.
    """
    is_hub = col("id") == lit(first.metrics["hub"])
    distances = _bfs_distances(links, first.rows.filter(is_hub), hops - 1)
    # Treat the hub as distance 1: like its neighbours, it inherits the hub's previous sketch.
    distance = expr(f"greatest(coalesce(distance, {hops}), 1)")
    joined = lookup_counted(
        links,
        distances.rows,
        "id",
        "left",
        count=distances.metrics["n"],
        value_bytes=16,
    )
    far_links = save(
        joined.withColumn("distance", distance).filter("distance > 1"), "links"
    )

    sketches, hub_sketches = first.rows, []
    for hop in range(2, hops + 1):
        hub_sketches.append(_union_sketches(sketches.filter(is_hub), hub_sketches[-1:]))
        covering_radii = (
            when(hll_union(hub_sketch, "ball") == hub_sketch, radius)
            for radius, hub_sketch in enumerate(hub_sketches, 1)
        )
        depth = coalesce(*covering_radii, lit(hop)).alias("depth")
        senders = sketches.select(col("id").alias("neighbor"), "ball", depth)
        outgoing = save(senders, "balls", news=f"count_if(depth = {hop})")
        uncovered = outgoing.rows.filter(f"depth = {hop}")
        covered = outgoing.rows.filter(f"depth < {hop}")
        size_hints = {"count": outgoing.metrics["news"], "value_bytes": sketch_bytes}
        uncovered_msgs = lookup_counted(links, uncovered, "neighbor", **size_hints)
        covered_msgs = lookup(far_links.rows, covered, "neighbor").filter(
            f"depth > {hop} - distance"
        )
        messages = uncovered_msgs.select("id", "ball").union(
            covered_msgs.select("id", "ball")
        )
        merged = messages.groupBy("id").agg(expr("hll_union_agg(ball) AS ball"))
        implied_sketch = get(array(*hub_sketches), hop - distance - 1)
        full_sketch = coalesce(hll_union(implied_sketch, "ball"), "ball")
        estimates = merged.join(
            distances.rows.hint("shuffle_hash"), "id", "left"
        ).select("id", "ball", hll_sketch_estimate(full_sketch).alias("size"))
        with short_lived_shuffles(links.sparkSession):
            sketches = save(
                estimates if hop < hops else estimates.drop("ball"), "balls"
            ).rows
        outgoing.discard()

        implied_size = get(
            array(*map(hll_sketch_estimate, hub_sketches)), hop - distance - 1
        )
        yield distances.rows.join(sketches, "id", "full").select(
            "id", coalesce("size", implied_size).alias("size")
        )
    far_links.discard()


def _bfs_distances(links: DataFrame, start: DataFrame, steps: int) -> SavedTable:
    """Save ``id, distance`` for all vertices within ``steps`` hops of a vertex in ``start``."""
    distances = save(start.selectExpr("id", "0 AS distance"), "distances", n="count(*)")
    for step in range(steps):
        frontier = distances.rows.filter(f"distance = {step}").selectExpr(
            "id AS neighbor"
        )
        size_hints = {"count": distances.metrics["n"], "value_bytes": 8}
        frontier_links = lookup_counted(
            links, frontier, "neighbor", "left_semi", **size_hints
        )
        visited = distances.rows.union(frontier_links.select("id", lit(step + 1)))
        min_distances = visited.groupBy("id").agg(expr("min(distance) AS distance"))
        previous = distances
        distances = save(min_distances, "distances", n="count(*)")
        previous.discard()
    return distances


def _union_sketches(sketches: DataFrame, others: list[Column]) -> Column:
    """Merge ``sketches`` and ``others`` into one literal column. Both inputs should be small."""
    df = sketches.select("ball")
    for other in others:
        df = df.union(sketches.sparkSession.range(1).select(other))
    # A self-union normalises the sketch's representation so that it is stable under later unions.
    merged = df.selectExpr("hll_union_agg(ball) AS ball").selectExpr(
        "hll_union(ball, ball)"
    )
    return lit(merged.first()[0])
