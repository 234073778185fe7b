"""Graph operators on DataFrames.

The operators share four schemas:

* edges: ``src, dst, weight``
* pairs: ``src, dst`` with ``src < dst``, deduplicated
* membership: ``id, community``
* state: ``id, community, community_total, self_weight, degree``

``self_weight`` is twice the weight of a vertex's self-loops and ``degree`` the weight of its other
edges. Their sum is the vertex's *strength*; ``community_total`` sums it over the community.
"""
