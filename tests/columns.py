"""Expected schemas for the queries that have no reference SQL."""

STATE_SCHEMA = (
    "level int, id bigint, community bigint, community_total double, self_weight double, "
    "degree double"
)
MEMBERSHIP_SCHEMA = "id bigint, community bigint, size bigint"
SHARES_SCHEMA = "members bigint, size bigint, percent bigint"
