"""Detect near-duplicate documents by the similarity of their word shingle sets.

Candidates come from LSH with tensored banding (Andoni and Indyk, "Near-optimal hashing algorithms",
2006; Christiani, "Fast locality-sensitive hashing frameworks", 2019). Each set gets ``m`` left and
``m`` right half keys, and every left-right combination forms a bucket key. This gives ``m * m``
hash tables for the MinHash cost of ``m``.

Buckets are neither capped in size nor expanded into all pairs. Instead, each member is compared
with the bucket's pivot, its most representative member. If that leaves a bucket disconnected, an
exact similarity join finds the remaining links.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from coterie.llm.arrays import to_list_array
from coterie.llm.prefix_filter import find_cross_component_pairs
from coterie.llm.rows import ROW_KEY_BYTES, deduplicate_groups, packed, row_key
from coterie.llm.shingles import ShingleSets
from coterie.llm.tasks import ColumnArrays, annotate
from coterie.operators.components import component_labels
from coterie.operators.graph import Graph
from coterie.operators.state import label_endpoints, relabel
from coterie.plans.joins import lookup, lookup_counted, lookup_endpoints
from coterie.plans.scratch import SavedTable, save, temporary_tables


@dataclass(frozen=True)
class Similarity:
    """Criteria for linking two documents as near duplicates.

    Attributes:
        shingle_words: The number of words per shingle.
        percent: The minimum Jaccard similarity of the two shingle sets, as a percentage.
        miss_chance: The false negative rate: the probability that a pair exactly at ``percent``
            shares no bucket key. It falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def halves(self) -> int:
        """The number of half keys per side. A pair is missed if either side has no match."""
        if self.percent == 100:
            return 1
        return math.ceil(
            math.log(self.miss_chance / 2) / math.log1p(-((self.percent / 100) ** 2))
        )


DEFAULT_SIMILARITY = Similarity()


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Every link is verified on the
    complete shingle sets of the full texts. ``component_id`` is the smallest id in the row's
    connected component, and ``kept`` is true if that is the row's own id.

    A null or blank text has no shingles and no links; any other text shorter than a shingle forms
    a single shingle. Null ids sort last. Duplicate rows get the same result, and different texts
    with the same id are handled separately. Other columns are ignored, and empty input gives empty
    output.
    """
    signatures, groups = _find_duplicate_groups(docs, similarity)
    component_id_sql = "coalesce(first_id, row_key.doc_id)"
    return lookup(signatures, groups, "digest", "left").selectExpr(
        "row_key.doc_id",
        "size AS n_shingles",
        f"{component_id_sql} AS component_id",
        f"row_key.doc_id <=> {component_id_sql} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Deduplicate each group from :func:`find_near_duplicates` to one row with the smallest id.

    All columns are unchanged. Rows without words belong to no group and are always kept.
    """
    signatures, groups = _find_duplicate_groups(docs, similarity)
    members = lookup(signatures, groups, "digest").select("row_key", "group").distinct()
    grouped_docs = _join_on_row_key(
        packed(docs, row_key=row_key()), _save_with_count(members, "groups"), "left"
    )
    min_id_row_sql = "min_by(row, struct(isnull(row.doc_id), row_key))"
    return deduplicate_groups(
        grouped_docs, "group IS NOT NULL", "group", min_id_row_sql
    )


def _find_duplicate_groups(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return ``row_key, size, digest`` per row, and ``digest, group, first_id`` per shingle set.

    The second DataFrame only includes sets whose group has more than one row.
    """

    def compute_signatures(texts: pa.Array) -> ColumnArrays:
        shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
        return (
            shingle_sets.sizes,
            shingle_sets.digests(),
            shingle_sets.paired_minhashes(2 * similarity.halves),
        )

    texts = docs.select(row_key().alias("row_key"), "text")
    signature_schema = "size bigint, digest binary, halves array<bigint>"
    signatures = save(
        annotate(texts, ["row_key"], signature_schema, compute_signatures), "signatures"
    ).rows
    # Deduplicate identical sets. Saving the table keeps their generated ids stable.
    distinct_sets = (
        signatures.filter("size > 0")
        .groupBy("digest", "halves")
        .agg(
            expr("min(row_key) AS row_key"),
            expr("min(row_key.doc_id) AS first_id"),
            expr("count(*) AS copies"),
        )
    )
    sets = save(
        distinct_sets.withColumn("id", monotonically_increasing_id()), "sets"
    ).rows
    with temporary_tables(docs.sparkSession) as keep:
        label_mappings = _find_components(texts, sets, similarity)
        components = [
            keep(save(labels, "components")).rows for labels in label_mappings
        ]
    members = _with_components(sets, components).selectExpr(
        "digest", "component AS group", "first_id", "copies"
    )
    groups = members.groupBy("group").agg(
        expr("min(first_id) AS first_id"), expr("sum(copies) AS copies")
    )
    return signatures, lookup(
        members.select("digest", "group"), groups.filter("copies > 1"), "group"
    )


def _find_components(
    texts: DataFrame, sets: DataFrame, similarity: Similarity
) -> list[DataFrame]:
    """Return ``id, community`` tables that, applied in order, map each set to its component."""
    candidates = _find_candidates(sets, similarity.halves)
    shingles = _build_candidate_shingles(texts, candidates, similarity.shingle_words)
    pivot_pairs = _verify_pairs(
        _pair_with_pivots(candidates.rows), shingles, similarity.percent
    ).rows
    components = [component_labels(Graph(pivot_pairs.filter("is_link")))]

    # A bucket needs no further search if every member links to its pivot or it has only two members.
    pivot_status = pivot_pairs.groupBy("dst").agg(
        expr("count(*) > 1 AND NOT every(is_link) AS is_divided")
    )
    unresolved_ids = lookup(
        pivot_pairs, pivot_status.filter("is_divided"), "dst"
    ).selectExpr("src AS id")
    unresolved_sets = (
        _with_components(unresolved_ids, components).distinct().join(shingles, "id")
    )
    candidate_pairs = find_cross_component_pairs(unresolved_sets, similarity.percent)
    verified_pairs = _verify_pairs(candidate_pairs, shingles, similarity.percent)
    if verified_pairs.metrics["links"]:
        labeled_edges = label_endpoints(
            verified_pairs.rows.filter("is_link"), components[0]
        )
        component_edges = labeled_edges.selectExpr(
            "src_community AS src", "dst_community AS dst"
        )
        components.append(component_labels(Graph(component_edges)))
    return components


def _find_candidates(sets: DataFrame, keys_per_side: int) -> SavedTable:
    """Save the sets that could share a bucket key, with their shared left and right half keys.

    A half key is shared if another set also has it. A set's ``typicality`` grows with the number of
    sets that share its half keys, so the least edited of a group of near duplicates scores highest.
    """
    half_keys = sets.selectExpr("id", "posexplode(halves) AS (place, half)")
    shared_keys = half_keys.groupBy("half").count().filter("count > 1")
    candidates = (
        lookup(half_keys, shared_keys, "half")
        .groupBy("id")
        .agg(
            expr(f"collect_list(half) FILTER (WHERE place < {keys_per_side}) AS lefts"),
            expr(
                f"collect_list(half) FILTER (WHERE place >= {keys_per_side}) AS rights"
            ),
            expr("ln(sum(count)) + hash(id) * 1e-15 AS typicality"),
        )
        .filter("size(lefts) > 0 AND size(rights) > 0")
    )
    return _save_with_count(
        candidates.join(sets.select("id", "row_key"), "id"), "candidates"
    )


def _pair_with_pivots(candidates: DataFrame) -> DataFrame:
    """Build the LSH bucket keys and pair each set ``src`` with its buckets' pivots ``dst``."""
    bucket_keys = (
        candidates.selectExpr("*", "explode(lefts) AS left_half")
        .selectExpr("*", "explode(rights) AS right_half")
        .selectExpr("id AS src", "typicality", "xxhash64(left_half, right_half) AS key")
    )
    buckets = bucket_keys.groupBy("key").agg(
        expr("max_by(src, typicality) AS dst"), expr("count(*) AS members")
    )
    members = lookup(bucket_keys, buckets.filter("members > 1"), "key")
    return members.filter("src <> dst").select("src", "dst").distinct()


def _build_candidate_shingles(
    texts: DataFrame, candidates: SavedTable, shingle_words: int
) -> DataFrame:
    """Recompute ``id, shingles`` from text for candidates only, as most sets are never needed."""

    def compute_shingles(batch: pa.Array) -> ColumnArrays:
        shingle_sets = ShingleSets.of(batch, shingle_words)
        return [to_list_array(shingle_sets.hashes.view("int64"), shingle_sets.offsets)]

    candidate_texts = (
        _join_on_row_key(texts, candidates, "inner")
        .select("id", "text")
        .dropDuplicates(["id"])
    )
    return save(
        annotate(candidate_texts, ["id"], "shingles array<bigint>", compute_shingles),
        "shingles",
    ).rows


def _verify_pairs(
    pairs: DataFrame, shingles: DataFrame, threshold_percent: int
) -> SavedTable:
    """Save the pairs with ``is_link``: whether the exact Jaccard similarity meets the threshold."""
    intersection_size_sql = "bigint(size(array_intersect(src_shingles, dst_shingles)))"
    total_size_sql = "(bigint(size(src_shingles)) + size(dst_shingles))"
    verified_pairs = lookup_endpoints(pairs, shingles).selectExpr(
        "* EXCEPT (src_shingles, dst_shingles)",
        f"100 * {intersection_size_sql} >= {threshold_percent} * ({total_size_sql} - {intersection_size_sql}) AS is_link",
    )
    return save(verified_pairs, "links", links="count_if(is_link)")


def _with_components(sets: DataFrame, components: list[DataFrame]) -> DataFrame:
    """Add each set's ``component``, defaulting to its own id if it has no links."""
    sets = sets.withColumn("community", col("id"))
    for labels in components:
        sets = relabel(sets, labels, keep_unmatched=True)
    return sets.withColumnRenamed("community", "component")


def _save_with_count(df: DataFrame, purpose: str) -> SavedTable:
    return save(df, purpose, count="count(*)")


def _join_on_row_key(docs: DataFrame, table: SavedTable, how: str) -> DataFrame:
    row_count = table.metrics["count"]
    return lookup_counted(
        docs, table.rows, "row_key", how, count=row_count, value_bytes=ROW_KEY_BYTES
    )
