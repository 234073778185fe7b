"""Order documents by id and pair each one with its successor."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lead,
    lit,
    posexplode_outer,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from coterie.llm.arrays import counts_to_offsets, concat_ranges, to_list_array
from coterie.llm.tasks import ship_package, sanitize_text
from coterie.plans.joins import lookup

DOCUMENT_KEY_COLUMNS = ["position", "variant"]
ROWS_PER_BLOCK = 50
# Approximate cap, as each block's first key is sent to every task. Past it, blocks grow instead.
MAX_BLOCKS = 100_000


def with_sort_keys(docs: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``doc_id, position, variant, text``, and whether the ids are unique.

    ``position`` and ``variant`` form the sort key: by id with nulls last, then by a hash to order
    different texts that share an id. Rows with the same id and text count as one document. Ids must
    be integers.
    """
    id_type = docs.select("doc_id").schema[0].dataType
    if not isinstance(id_type, IntegralType):
        raise TypeError(
            f"doc_id gives the order and must be an integer, not {id_type.simpleString()}"
        )
    position = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).alias("position")
    has_unique_ids = docs.groupBy(position).count().filter("count > 1").isEmpty()
    variant = (
        lit(0).cast("bigint") if has_unique_ids else xxhash64("doc_id", sanitize_text())
    )
    columns = (
        "doc_id",
        position,
        variant.alias("variant"),
        sanitize_text().alias("text"),
    )
    return docs.select(*columns), has_unique_ids


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text, next_id, next_text`` per row; the last document wraps to the first.

    See :func:`with_sort_keys` for null and duplicate ids. Null texts are treated as empty, other
    columns are ignored, and empty input gives empty output. Documents are range-partitioned into
    small blocks to spread the sort evenly across tasks. Texts are shuffled once if ids are unique.
    """
    keyed_docs, has_unique_ids = with_sort_keys(docs)
    if has_unique_ids:
        return _with_successors(keyed_docs).drop(*DOCUMENT_KEY_COLUMNS)
    paired_docs = _with_successors(keyed_docs.dropDuplicates(DOCUMENT_KEY_COLUMNS))
    return lookup(
        keyed_docs.select(DOCUMENT_KEY_COLUMNS), paired_docs, DOCUMENT_KEY_COLUMNS
    ).drop(*DOCUMENT_KEY_COLUMNS)


def _with_successors(docs: DataFrame) -> DataFrame:
    """Add ``next_id`` and ``next_text`` using a window over blocks with hash-sampled boundaries.

    Each block's first document is copied to the previous block so that its last row has a successor.
    """
    ship_package(docs.sparkSession)
    num_docs, min_key = docs.agg(
        count("*"), F.min(struct(*DOCUMENT_KEY_COLUMNS))
    ).first()
    sample_fraction = min(1 / ROWS_PER_BLOCK, MAX_BLOCKS / (num_docs + 1))
    sampled_keys = docs.select(DOCUMENT_KEY_COLUMNS).filter(
        xxhash64(*DOCUMENT_KEY_COLUMNS) < int((2 * sample_fraction - 1) * 2**63)
    )
    boundaries = np.array(
        sorted({tuple(min_key or (0, 0)), *map(tuple, sampled_keys.collect())}),
        "i8, i8",
    )

    def assign_blocks(positions, variants):
        keys = np.rec.fromarrays(
            [positions.to_numpy(), variants.to_numpy()], boundaries.dtype
        )
        block_ids = np.searchsorted(boundaries, keys, "right") - 1
        counts = 1 + (boundaries[block_ids] == keys)
        return to_list_array(
            -concat_ranges(-block_ids, counts) % len(boundaries),
            counts_to_offsets(counts),
        )

    blocks = arrow_udf(assign_blocks, "array<bigint>")(*DOCUMENT_KEY_COLUMNS)
    block_window = Window.partitionBy("block").orderBy("visit", *DOCUMENT_KEY_COLUMNS)
    lead_columns = {"next_id": "doc_id", "next_text": "text"}
    return (
        docs.select("*", posexplode_outer(blocks).alias("visit", "block"))
        .withColumns(
            {
                name: lead(column).over(block_window)
                for name, column in lead_columns.items()
            }
        )
        .filter("visit = 0")
        .drop("visit", "block")
    )
