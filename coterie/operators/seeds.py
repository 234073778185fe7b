"""Local community detection around many seed vertices at once.

A random walk from each seed ranks nearby vertices, and a sweep cut over that ranking selects the
community (Spielman and Teng, "A local clustering algorithm for massive graphs", 2013). A vertex
pushes its residual mass only if the mass per neighbour meets a threshold. This bounds the work per
seed regardless of the graph, and means hubs absorb mass instead of propagating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from coterie.plans.fanout import Fanout
from coterie.plans.ordering import top_per_group
from coterie.plans.scratch import SavedTable, save, temporary_tables

# Walk mass is stored as fixed-point integers so that sums do not depend on row order.
TOTAL_WALK_MASS = 10**15
DAMPING_PERCENT = 85


def local_communities(
    pairs: DataFrame,
    seeds: DataFrame,
    *,
    max_size: int = 200,
    steps: int = 6,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return ``seed, id, size, conductance`` for the members of each seed's community.

    ``pairs`` must be distinct and have no self-loops. ``seeds`` has an ``id`` column; duplicates,
    nulls and isolated vertices are ignored. Each community contains its seed, is connected, and is
    independent of the other seeds. Its conductance is exact and uses the full degree of hubs.

    The walk runs for ``steps`` iterations, each traversing at most ``1 / tolerance`` links per
    seed. A seed with more neighbours than that is returned as a singleton.
    """
    if max_size < 1 or not 0 < tolerance <= 1:
        raise ValueError(
            "max_size must be at least 1, and tolerance above 0 and at most 1"
        )
    min_mass = f"{int(tolerance * TOTAL_WALK_MASS)}D * degree"
    with temporary_tables(pairs.sparkSession) as keep:
        fanout = Fanout(pairs, local=True)
        scores = _personalized_pagerank(fanout, seeds, steps, min_mass).filter(
            f"id = seed OR visits >= {min_mass}"
        )
        order = [expr("id <> seed"), expr("-visits / degree"), col("id")]
        ranked = top_per_group(scores, "seed", order, max_size, "rank").drop(
            "visits", "waiting"
        )
        ranked = save(ranked, "ranked", volume="coalesce(sum(degree), 0)")
        return keep(save(_sweep_cut(fanout, ranked), "communities")).rows


def _personalized_pagerank(
    fanout: Fanout, seeds: DataFrame, steps: int, min_mass: str
) -> DataFrame:
    """Return ``seed, id, degree``, accumulated mass ``visits`` and residual mass ``waiting``."""
    can_push = f"waiting >= {min_mass}"
    volume = f"coalesce(sum(IF({can_push}, degree, 0) + 1), 0)"
    initial_state = fanout.vertices.join(
        seeds.select("id").distinct(), "id"
    ).selectExpr(
        "id AS seed",
        "id",
        "degree",
        f"{TOTAL_WALK_MASS} AS visits",
        f"{TOTAL_WALK_MASS} AS waiting",
    )
    push_mass = f"waiting * {DAMPING_PERCENT} DIV (100 * degree)"
    walk = save(initial_state, "walk", volume=volume)
    for _ in range(steps):
        grouped = fanout.spread(
            walk.rows, "seed", can_push, walk.metrics["volume"]
        ).groupBy(
            "seed",
            expr("coalesce(neighbor, id) AS id"),
            expr("coalesce(neighbor_degree, degree) AS degree"),
        )
        next_state = grouped.agg(
            expr(f"sum(IF(neighbor IS NULL, visits, {push_mass})) AS visits"),
            expr(
                f"sum(IF(neighbor IS NULL, IF({can_push}, 0, waiting), {push_mass})) AS waiting"
            ),
        )
        previous = walk
        walk = save(next_state, "walk", volume=volume)
        previous.discard()
    return walk.rows


def _sweep_cut(fanout: Fanout, ranked: SavedTable) -> DataFrame:
    """Sweep each seed's vertices in rank order and return the lowest-conductance community.

    Vertices not adjacent to an existing member are skipped. A community's volume is capped at half
    of all links so that it remains the smaller side of the cut.
    """
    # A seed's links are already in one partition, so a window finds endpoint ranks without a join.
    neighbor_rank = (
        "max(IF(neighbor = id, rank, NULL)) OVER (PARTITION BY seed, neighbor)"
    )
    sorted_candidates = (
        fanout.spread(ranked.rows, "seed", "rank > 1", ranked.metrics["volume"])
        .withColumn("neighbor", coalesce("neighbor", "id"))
        .withColumn("neighbor_rank", expr(neighbor_rank))
        .filter("neighbor_rank <= rank")
        .groupBy("seed", "rank", "id", "degree")
        .agg(
            expr(
                "collect_list(neighbor) FILTER (WHERE neighbor_rank < rank) AS earlier"
            )
        )
        .groupBy("seed")
        .agg(
            expr("sort_array(collect_list(struct(rank, id, degree, earlier))) AS near")
        )
    )
    volume = "(so_far.volume + next.degree)"
    cut = "(so_far.cut + next.degree - 2 * size(array_intersect(so_far.members, next.earlier)))"
    candidate_cut = (
        f"struct({cut} / {volume} AS conductance, size(so_far.members) + 1L AS size)"
    )
    sweep_expr = f"""aggregate(
        near,
        struct(cast(array() AS array<bigint>) AS members, 0L AS volume, 0L AS cut,
               struct(2D AS conductance, 0L AS size) AS best),
        (so_far, next) -> IF(
            (next.rank = 1 OR arrays_overlap(so_far.members, next.earlier))
                AND 2 * {volume} <= {fanout.link_count},
            struct(array_append(so_far.members, next.id) AS members, {volume} AS volume,
                   {cut} AS cut, least(so_far.best, {candidate_cut}) AS best),
            so_far))"""
    return sorted_candidates.selectExpr(
        "seed", f"inline(array({sweep_expr}))"
    ).selectExpr(
        "seed",
        "explode(slice(members, 1, int(best.size))) AS id",
        "best.size",
        "best.conductance",
    )
