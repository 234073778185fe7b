"""An inverted index from aligned token id pairs to the documents that contain them.

Documents are numbered in blocks. Each posting covers one pair in one block and stores per-document
link counts as a bit-sliced index, with one bitmap per bit (O'Neil and Quass, "Improved query
performance with variant indexes", 1997). The union of these bit planes gives the document count,
and their weighted popcounts give the link count. Even a pair that occurs in every document needs
only one small posting per block.

When two tokens end at the same position, one is a suffix of the other, so the number of pairs is
bounded by the two vocabularies regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from coterie.llm import arrays, bitmaps
from coterie.llm.alignment import ID_BITS
from coterie.llm.bitmaps import BLOCK_SIZE
from coterie.llm.parcels import generate_bundle_ids
from coterie.llm.tasks import (
    ColumnArrays,
    map_batches,
    quoted_col,
    check_column_conflicts,
)
from coterie.plans.joins import lookup_counted
from coterie.plans.scratch import SavedTable, save

POSTING_FIELDS = "serial bigint, pair bigint, block bigint, planes array<binary>"
SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
# A text has fewer than 2 ** 31 links.
MAX_PLANES = 32


@dataclass(frozen=True)
class LinkIndex:
    """The inverted index built by :func:`index_links`.

    Attributes:
        rows: The ``serial`` number and passthrough columns of each document.
        kept: The names of the passthrough columns.
        postings: The bit ``planes`` for each ``pair`` and ``block``.
        counts: The ``documents`` and ``links`` counts and the ``is_best`` flag of each ``pair``.
    """

    rows: DataFrame
    kept: Sequence[str]
    postings: DataFrame
    counts: SavedTable

    def pair_counts(self) -> DataFrame:
        """Return ``a, b, documents, links, is_best``. A best pair has the most links for its b."""
        id_exprs = (
            f"int(shiftright(pair, {ID_BITS})) AS a",
            f"int(pair % {1 << ID_BITS}) AS b",
        )
        return self.counts.rows.selectExpr(*id_exprs, "documents", "links", "is_best")

    def documents_linking(self, a: int, b: int) -> DataFrame:
        """Return the passthrough columns and ``n_links`` of documents that link ``a`` to ``b``."""
        postings = self.postings.filter(col("pair") == (a << ID_BITS | b))
        matched_df = self.rows.join(_sum_by_document(postings, n_links="1L"), "serial")
        return matched_df.drop("serial").toDF(*self.kept, "n_links")

    def scores(self) -> DataFrame:
        """Return the passthrough columns and ``n_links, n_best, count_sum`` of every document.

        ``n_best`` counts the links whose pair is flagged ``is_best``, and ``count_sum`` sums the
        corpus-wide link count of each link's pair. Low values indicate unusual texts.
        """
        size_hints = {"value_bytes": 32, **self.counts.metrics}
        joined_df = lookup_counted(
            self.postings, self.counts.rows, "pair", **size_hints
        )
        sums = _sum_by_document(
            joined_df, **dict(zip(SCORE_COLUMNS, ("1L", "bigint(is_best)", "links")))
        )
        scored_df = self.rows.join(sums, "serial", "left").fillna(
            0, list(SCORE_COLUMNS)
        )
        return scored_df.drop("serial").toDF(*self.kept, *SCORE_COLUMNS)


def index_links(aligned: DataFrame, *, keep: Sequence[str] = ("doc_id",)) -> LinkIndex:
    """Index the ``pairs`` and ``links`` produced by :func:`align_tokens` in a single pass.

    Each row is a separate document, so duplicate rows are counted each time and ids may be null.
    Rows without links score 0. Only the ``keep`` columns are stored with the index. Empty input
    produces an empty index.
    """
    check_column_conflicts(keep, SCORE_COLUMNS)
    aliased_cols = [quoted_col(name).alias(f"kept{i}") for i, name in enumerate(keep)]
    input_df = aligned.select("pairs", "links", *aliased_cols)
    schema = StructType(
        input_df.schema.fields[2:] + StructType.fromDDL(POSTING_FIELDS).fields
    )
    index_df = save(map_batches(input_df, schema, _build_postings), "postings").rows
    postings = index_df.filter("pair IS NOT NULL").select("pair", "block", "planes")

    counts = (
        map_batches(
            postings.drop("block"),
            "pair bigint, documents bigint, links bigint",
            _count_postings,
        )
        .groupBy("pair")
        .agg(F.expr("sum(documents) AS documents"), F.expr("sum(links) AS links"))
    )
    max_links = F.max("links").over(Window.partitionBy(col("pair") % (1 << ID_BITS)))
    counts = save(
        counts.withColumn("is_best", col("links") == max_links),
        "pairs",
        count="count(*)",
    )
    rows = index_df.filter("serial IS NOT NULL").select("serial", *input_df.columns[2:])
    return LinkIndex(rows, keep, postings, counts)


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of roughly equal size. Spark already limits batch size in bytes."""
    for batch in batches:
        size = -(-len(batch) // -(-len(batch) // BLOCK_SIZE))
        yield from (batch[start : start + size] for start in range(0, len(batch), size))


def _build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each block's rows with their serial numbers, followed by its postings."""
    for block_id, rows in zip(
        generate_bundle_ids(), _split_into_blocks(filter(len, batches))
    ):
        passthrough_cols = dict(zip(rows.schema.names[2:], rows.columns[2:]))
        yield {
            "serial": block_id * BLOCK_SIZE + np.arange(len(rows)),
            **passthrough_cols,
        }

        pairs, offsets = arrays.from_list_array(rows["pairs"])
        links = arrays.from_list_array(rows["links"])[0].to_numpy()
        entries = pairs.to_numpy() * (
            MAX_PLANES * BLOCK_SIZE
        ) + arrays.offsets_to_row_indices(offsets)
        set_bits = []
        while len(entries):
            set_bits.append(entries[links & 1 > 0])
            entries = entries[links > 1] + BLOCK_SIZE
            links = links[links > 1] >> 1
        if not set_bits:
            continue
        entries = np.sort(np.concatenate(set_bits))
        run_ends = np.flatnonzero(
            np.roll(arrays.run_start_mask(entries // (MAX_PLANES * BLOCK_SIZE)), -1)
        )
        distinct_pairs, top_planes = np.divmod(
            entries.take(run_ends) // BLOCK_SIZE, MAX_PLANES
        )
        plane_starts = entries.searchsorted(
            arrays.concat_ranges(distinct_pairs * MAX_PLANES, top_planes + 1)
            * BLOCK_SIZE
        )
        planes = bitmaps.compress(
            entries % BLOCK_SIZE, np.append(plane_starts, len(entries))
        )
        yield {
            "pair": distinct_pairs,
            "block": np.full(len(distinct_pairs), block_id),
            "planes": arrays.to_list_array(
                planes, arrays.counts_to_offsets(top_planes + 1)
            ),
        }


def _extract_bit_planes(
    postings: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the flattened bit planes, per-posting offsets, and each plane's power-of-two weight."""
    planes, offsets = arrays.from_list_array(postings["planes"])
    return (
        planes,
        offsets,
        1 << arrays.concat_ranges(np.zeros(len(postings), int), np.diff(offsets)),
    )


def _count_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
    for postings in batches:
        planes, offsets, weights = _extract_bit_planes(postings)
        bitsets = bitmaps.to_bitsets(planes)
        doc_counts = bitmaps.popcounts(np.bitwise_or.reduceat(bitsets, offsets[:-1]))
        link_counts = np.add.reduceat(
            weights * bitmaps.popcounts(bitsets), offsets[:-1]
        )
        yield postings["pair"], doc_counts, link_counts


def _sum_by_document(postings: DataFrame, **exprs: str) -> DataFrame:
    """Return ``serial`` and the sum of each per-posting SQL expression over a document's links."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnArrays]:
        for batch in batches:
            planes, offsets, weights = _extract_bit_planes(batch)
            row_indices, (plane_indices, members) = arrays.offsets_to_row_indices(
                offsets
            ), bitmaps.to_members(planes)
            block_ids, block_indices = np.unique(
                batch["block"].to_numpy(), return_inverse=True
            )
            doc_indices = (
                block_indices.take(row_indices).take(plane_indices) * BLOCK_SIZE
                + members
            )
            has_links = np.zeros(len(block_ids) * BLOCK_SIZE, bool)
            has_links[doc_indices] = True
            linked_docs = np.flatnonzero(has_links)
            output_indices = (np.cumsum(has_links) - 1).take(doc_indices)
            sums = np.zeros((len(exprs), len(linked_docs)), np.int64)
            for total, name in zip(sums, exprs):
                weighted_values = weights * batch[name].to_numpy().take(row_indices)
                np.add.at(total, output_indices, weighted_values.take(plane_indices))
            yield block_ids.take(
                linked_docs // BLOCK_SIZE
            ) * BLOCK_SIZE + linked_docs % BLOCK_SIZE, *sums

    values_df = postings.selectExpr(
        "block", "planes", *(f"{expr} AS {name}" for name, expr in exprs.items())
    )
    schema = ", ".join(f"{name} bigint" for name in ("serial", *exprs))
    partial_sums = map_batches(values_df, schema, compute_partial_sums)
    return partial_sums.groupBy("serial").agg(
        *(F.sum(name).alias(name) for name in exprs)
    )
