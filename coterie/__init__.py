"""Detect, score and profile communities in large graphs with Spark DataFrames."""

from coterie.jobs.output import Output
from coterie.jobs.report import report_on_run
from coterie.operators.contraction import (
    community_edges,
    community_internal_weights,
    contract_graph,
)
from coterie.operators.gains import (
    best_community,
    modularity_gain,
    neighbor_communities,
)
from coterie.operators.graph import (
    Graph,
    build_graph,
    degrees,
    directed_degrees,
    merge_parallel_edges,
    neighbor_pairs,
    weighted_degrees,
)
from coterie.operators.hierarchy import Hierarchy, Level, flatten_hierarchy, louvain
from coterie.operators.moves import local_moving, move_vertices
from coterie.operators.profile import (
    attach_attributes,
    attribute_counts,
    attribute_shares,
    community_sizes,
)
from coterie.operators.quality import modularity, vertex_modularity
from coterie.operators.seeds import local_communities
from coterie.operators.state import (
    community_totals,
    init_communities,
    labeled_edges,
    labeled_state,
    total_weight,
)
from coterie.settings import Settings
from coterie.sources.exports import (
    read_attributes_by_position,
    read_edges,
    read_vertices,
)
from coterie.sources.runs import RunFolder

__all__ = [
    "Graph",
    "Hierarchy",
    "Level",
    "Output",
    "RunFolder",
    "Settings",
    "attach_attributes",
    "attribute_counts",
    "attribute_shares",
    "best_community",
    "build_graph",
    "community_edges",
    "community_internal_weights",
    "community_sizes",
    "community_totals",
    "contract_graph",
    "degrees",
    "directed_degrees",
    "flatten_hierarchy",
    "init_communities",
    "labeled_edges",
    "labeled_state",
    "local_communities",
    "local_moving",
    "louvain",
    "merge_parallel_edges",
    "modularity",
    "modularity_gain",
    "move_vertices",
    "neighbor_communities",
    "neighbor_pairs",
    "read_attributes_by_position",
    "read_edges",
    "read_vertices",
    "report_on_run",
    "total_weight",
    "vertex_modularity",
    "weighted_degrees",
]
