"""Distributed lookup of words or n-grams in a table of any size.

The most frequent keys (the head) are broadcast up to the size limit, along with a Bloom filter of
the remaining keys (the tail), which stay in a Spark table. Each bundle of texts sends the tail one
request per distinct key that passes the filter and receives the values in request order. Key
positions stay with the bundle, so a hot key costs no more than a key that occurs once per bundle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import accumulate
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from coterie.llm import parcels, tasks
from coterie.llm.arrays import (
    run_start_mask,
    from_list_array,
    counts_to_offsets,
    sort_hashes,
    to_bytes,
    to_list_array,
)
from coterie.llm.key_filter import BloomFilter
from coterie.llm.tasks import ColumnArrays, PassthroughColumns
from coterie.plans.scratch import (
    read_saved_tables,
    save,
    short_lived_shuffles,
    temporary_tables,
)
from coterie.plans.sizing import broadcast_limit

# Task memory per head key, excluding its values: the key itself plus two directory entries.
HEAD_KEY_BYTES = 16
# The head/tail cutoff falls between log-scale frequency bins, with this many bins per doubling.
BINS_PER_DOUBLING = 8
# Flush a bundle at this many unresolved keys. Each byte of text counts as a fraction of a key.
KEYS_PER_BUNDLE = 4_000_000
BYTES_PER_KEY = 32
# Sorted keys share their high bytes, which compress well when stored apart from the low bytes.
LOW_BYTES = 6
# Tail keys per bucket, and the number of requested keys per replica of a bucket.
TAIL_BUCKET_KEYS = 50_000
ASKED_BUCKET_KEYS = 2_000_000
# Number of tail keys that a task partitions into buckets at a time.
TAIL_KEYS_PER_BUNDLE = 2_000_000
# When saved requests outnumber the tail keys, they are processed in up to this many batches. Each
# batch reshuffles the tail, but only one batch's shuffle files are on disk at a time.
MAX_BATCHES = 3

# The NumPy type of each value column.
FieldTypes = dict[str, type]


class ExtractedKeys(NamedTuple):
    """Keys extracted from a batch of texts, each assigned to a slot that aggregates their values.

    Attributes:
        keys: The 64-bit hashes to look up.
        slots: The slot index of each key, numbered consecutively across all texts.
        offsets: The boundaries of each text's range of slots.
        notes: Auxiliary columns needed to compute each text's result.
    """

    keys: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray
    notes: ColumnArrays


class LookupProcessor(Protocol):
    """A two-phase text computation: extract keys before the lookup and build results after it.

    Attributes:
        note_fields: The DDL schema of the auxiliary columns in ``ExtractedKeys.notes``.
        result_fields: The DDL schema of the result.
        combine: The ufunc that aggregates a key's value into its slot, which starts at 0.
    """

    note_fields: str
    result_fields: str
    combine: np.ufunc

    def read(self, head: BroadcastHead, texts: pa.Array) -> ExtractedKeys:
        """Extract the lookup keys from ``texts``. Keys that ``head`` rules out may be omitted."""

    def conclude(
        self, totals: np.ndarray, offsets: np.ndarray, notes: ColumnArrays
    ) -> ColumnArrays:
        """Compute the result from ``totals``, which has one row of slots per value column."""


@dataclass(frozen=True)
class BroadcastHead:
    """The most frequent keys in sorted order, their value arrays, and the tail's Bloom filter."""

    keys: np.ndarray
    values: tuple[np.ndarray, ...]
    in_tail: BloomFilter

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that may be in the table, with no false negatives."""
        return (self._numbers_of(keys) >= 0) | self.in_tail.may_hold(keys)

    def settle(
        self, extracted: ExtractedKeys, combine: np.ufunc
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return slot totals from the head alone and the indices of keys needing a tail lookup."""
        indices = self._numbers_of(extracted.keys)
        hits = np.flatnonzero(indices >= 0)
        misses = np.flatnonzero(indices < 0)
        indices = indices.take(hits)
        slots = extracted.slots.take(hits)
        totals = np.zeros((len(self.values), extracted.offsets[-1]))
        for total, values in zip(totals, self.values):
            combine.at(total, slots, values.take(indices).astype(float, copy=False))
        return totals, misses[self.in_tail.may_hold(extracted.keys.take(misses))]

    def _numbers_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index, or -1 if absent. Uniform hashes keep linear probes short."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        targets = np.minimum(keys, self.keys[-1])
        indices = self._directory.take(
            parcels.assign_buckets(targets, len(self._directory))
        ).astype(int)
        probed_keys = self.keys.take(indices)
        pending = np.flatnonzero(probed_keys < targets)
        while len(pending):
            indices[pending] += 1
            probed_keys[pending] = next_keys = self.keys.take(indices.take(pending))
            pending = pending[next_keys < targets.take(pending)]
        return np.where(probed_keys == keys, indices, -1)

    @cached_property
    def _directory(self) -> np.ndarray:
        """The start offset in ``keys`` of each equal-width hash range, with two ranges per key."""
        num_ranges = 2 * len(self.keys)
        counts = np.zeros(num_ranges + 1, np.int32)
        np.add.at(
            counts, parcels.assign_buckets(self.keys, num_ranges) + 1, np.int32(1)
        )
        return np.cumsum(counts, out=counts)[:-1]


@dataclass(frozen=True)
class KeyTable:
    """A lookup table that maps 64-bit keys to numeric values.

    Attributes:
        head: The broadcast part of the table.
        tail: The remaining rows, with ``key`` and the value columns.
        tail_size: The number of rows in the tail.
        tail_count: The total number of occurrences of the tail keys.
    """

    head: BroadcastHead
    tail: DataFrame
    tail_size: int
    tail_count: int

    @classmethod
    def of(cls, df: DataFrame, min_count: int = 1) -> KeyTable:
        """Split a materialized table into a broadcast head and a distributed tail.

        ``df`` has a unique ``key``, a ``count`` of at least 1, and numeric value columns. The
        tail's Bloom filter may use up to half of the broadcast limit. Rows are binned by frequency,
        and the most frequent with at least ``min_count`` occurrences fill the rest as the head.
        """
        limit = broadcast_limit(df.sparkSession)
        value_cols = df.drop("key", "count").columns
        frequency_bin = expr(
            f"IF(count < {min_count}, -1, int({BINS_PER_DOUBLING} * log2(count)))"
        )
        histogram = sorted(
            df.groupBy(frequency_bin).agg(F.count("*"), F.sum("count")).collect()
        )[::-1]
        cumulative_sizes = list(
            accumulate((size for _, size, _ in histogram), initial=0)
        )
        head_budget = limit - BloomFilter.bytes_for(cumulative_sizes[-1], limit // 2)
        value_bytes = sum(
            f.type.byte_width for f in to_arrow_schema(df.select(value_cols).schema)
        )
        max_head_keys = head_budget // (HEAD_KEY_BYTES + value_bytes)
        num_head_bins = sum(
            row[0] >= 0 and size <= max_head_keys
            for row, size in zip(histogram, cumulative_sizes[1:])
        )
        in_head = (
            frequency_bin >= histogram[num_head_bins - 1][0]
            if num_head_bins
            else lit(False)
        )

        tail = df.where(~in_head).select("key", *value_cols)
        tail_size = cumulative_sizes[-1] - cumulative_sizes[num_head_bins]
        tail_filter = BloomFilter.of(tail, tail_size, limit // 2)
        head_table = df.where(in_head).select("key", *value_cols).toArrow()
        order = np.argsort(head_table["key"].to_numpy())
        keys, *values = (column.to_numpy().take(order) for column in head_table.columns)
        tail_count = sum(count for _, _, count in histogram[num_head_bins:])
        return cls(
            BroadcastHead(keys, tuple(values), tail_filter), tail, tail_size, tail_count
        )

    def annotate(
        self,
        docs: DataFrame,
        keep: Sequence[str],
        reader: LookupProcessor,
        *,
        passes: int = 1,
    ) -> DataFrame:
        """Return the ``keep`` columns and the result of ``reader`` for each row's full ``text``.

        Values default to 0 for missing keys. If the tail is empty, nothing is shuffled. Otherwise
        the rows are split across ``passes`` passes, each of which frees its storage before the next.
        """
        spark = docs.sparkSession
        head = spark.sparkContext.broadcast(self.head)
        if not self.tail_size:
            lookup_in_head = partial(read_from_head, head, reader)
            return tasks.annotate(docs, keep, reader.result_fields, lookup_in_head)

        passthrough = PassthroughColumns.of(docs, keep, reader.result_fields)
        saved_results = []
        partition_tail = partial(_partition_tail, self._buckets)
        fields = f"bucket int, key binary, {self._value_fields}"
        tail = save(tasks.map_batches(self.tail, fields, partition_tail), "tail")
        for pass_index in range(passes):
            pass_rows = passthrough.rows.where(
                f"{passes} = 1 OR pmod(xxhash64(text), {passes}) = {pass_index}"
            )
            with short_lived_shuffles(spark), temporary_tables(spark) as retain:
                for results in self._ask(
                    replace(passthrough, rows=pass_rows), head, tail.rows, reader
                ):
                    saved_results.append(retain(save(results, "results")))
        tail.discard()
        return passthrough.named(read_saved_tables(saved_results))

    def _ask(
        self,
        kept: PassthroughColumns,
        head: Broadcast,
        tail: DataFrame,
        reader: LookupProcessor,
    ) -> Iterator[DataFrame]:
        """Materialize all lookup requests, then yield the results for each batch of bundles."""
        request_schema = kept.schema_with(
            f"{reader.note_fields}, totals array<double>, {parcels.ROUTING_FIELDS}, "
            "low binary, high binary, slots binary, repeats binary"
        )
        build_requests = partial(
            _build_lookup_requests, head, reader, self._buckets, request_schema.names
        )
        key_count_sql = f"coalesce(sum(octet_length(low)), 0) DIV {LOW_BYTES}"
        bundles = save(
            tasks.map_slices(kept.rows, request_schema, build_requests),
            "questions",
            asked=key_count_sql,
        )
        num_requested = bundles.metrics["asked"]
        is_local = col("bucket") == parcels.LOCAL_BUCKET
        num_batches = min(
            num_requested // max(self.tail_size, ASKED_BUCKET_KEYS) + 1, MAX_BATCHES
        )
        finalize = partial(_finalize_bundle, reader, len(kept.names), self._value_kinds)
        batch_expr = expr(f"(bundle % {2**32} + bundle DIV {2**32}) % {num_batches}")
        for batch_index in range(num_batches):
            batch_rows = bundles.rows.where(batch_expr == batch_index)
            responses = self._answers(
                batch_rows.where(~is_local), num_requested // num_batches, tail
            )
            pending = batch_rows.where(is_local).drop("low", "high")
            yield tasks.map_groups(
                [pending, responses], ["bundle"], kept.schema, finalize
            )

    @property
    def _buckets(self) -> int:
        return parcels.choose_num_buckets(
            self.tail.sparkSession, self.tail_size, TAIL_BUCKET_KEYS
        )

    @property
    def _value_kinds(self) -> FieldTypes:
        fields = to_arrow_schema(self.tail.drop("key").schema)
        return {field.name: field.type.to_pandas_dtype() for field in fields}

    @property
    def _value_fields(self) -> str:
        return ", ".join(f"{name} binary" for name in self._value_kinds)

    def _answers(
        self, questions: DataFrame, num_requested: int, tail: DataFrame
    ) -> DataFrame:
        """Return a response for each request, replacing its keys with their values in ``tail``."""
        num_replicas = num_requested // (self._buckets * ASKED_BUCKET_KEYS) + 1
        cogroup_inputs = [
            questions.select("bundle", "bucket", "parcel", "low", "high").selectExpr(
                "*", f"pmod(hash(bundle), {num_replicas}) AS copy"
            ),
            tail.selectExpr("*", f"explode(sequence(0, {num_replicas - 1})) AS copy"),
        ]
        fields = f"{parcels.ROUTING_FIELDS}, {self._value_fields}"
        lookup_bucket = partial(_lookup_bucket, self._value_kinds)
        return tasks.map_groups(
            cogroup_inputs, ["bucket", "copy"], fields, lookup_bucket
        )


def read_from_head(
    head: Broadcast, reader: LookupProcessor, texts: pa.Array
) -> ColumnArrays:
    """Return the result of ``reader`` for a fully broadcast table, which has no tail."""
    extracted = reader.read(head.value, texts)
    totals, _ = head.value.settle(extracted, reader.combine)
    return reader.conclude(totals, extracted.offsets, extracted.notes)


@dataclass(frozen=True)
class _PendingSlice:
    """A slice of rows with partial totals from the head, plus unresolved keys and their slots."""

    columns: ColumnArrays
    keys: np.ndarray
    slots: np.ndarray
    slot_count: int
    text_bytes: int

    def __len__(self) -> int:
        return len(self.keys) + self.slot_count + self.text_bytes // BYTES_PER_KEY + 1


def _build_lookup_requests(
    head: Broadcast,
    reader: LookupProcessor,
    buckets: int,
    names: list[str],
    parts: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    """Yield each bundle's rows, its distinct unresolved keys, and the key-to-slot mapping.

    Only the keys are routed to tail buckets. The rest uses bucket -1 and stays with its bundle.
    """

    def resolve_head_keys(batch: pa.RecordBatch) -> _PendingSlice:
        extracted = reader.read(head.value, batch["text"])
        totals, unresolved = head.value.settle(extracted, reader.combine)
        partial_totals = to_list_array(
            totals.T.ravel(), extracted.offsets * len(totals)
        )
        return _PendingSlice(
            [*batch.columns[1:], *extracted.notes, partial_totals],
            extracted.keys.take(unresolved),
            extracted.slots.take(unresolved).astype(np.int32),
            int(extracted.offsets[-1]),
            batch.nbytes,
        )

    bundles = tasks.iter_bundles(map(resolve_head_keys, parts), KEYS_PER_BUNDLE)
    for bundle_id, slices in zip(parcels.generate_bundle_ids(), bundles):
        for part in slices:
            yield parcels.route_locally(bundle_id, len(part.columns[-1])) | dict(
                zip(names, part.columns)
            )
        slot_offsets = counts_to_offsets(
            np.array([part.slot_count for part in slices])
        ).tolist()
        slots = np.concatenate(
            [part.slots + offset for part, offset in zip(slices, slot_offsets)]
        )
        keys = np.concatenate([part.keys for part in slices])
        slices.clear()
        keys, order = sort_hashes(keys)
        slots = slots.take(order)
        del order
        run_starts = np.flatnonzero(run_start_mask(keys))
        slot_mapping = {
            "slots": slots,
            "repeats": np.diff(run_starts, append=len(keys)),
        }
        yield parcels.route_locally(bundle_id, 1) | {
            n: [parcels.compress_integers(v)] for n, v in slot_mapping.items()
        }
        keys = keys.take(run_starts)
        low, high = np.hsplit(parcels.raw(keys), [LOW_BYTES])
        yield parcels.partition_by_bucket(
            bundle_id, parcels.assign_buckets(keys, buckets), low=low, high=high
        )


def _partition_tail(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Partition the tail by bucket so Spark shuffles and sorts packed chunks, not single rows."""
    for bundle_id, buffered in enumerate(
        tasks.iter_bundles(batches, TAIL_KEYS_PER_BUNDLE)
    ):
        table = pa.Table.from_batches(buffered)
        keys, order = sort_hashes(table["key"].to_numpy())
        columns = {
            n: parcels.raw(table[n].to_numpy().take(order)) for n in table.column_names
        }
        yield parcels.partition_by_bucket(
            bundle_id, parcels.assign_buckets(keys, buckets), **columns
        )


def _lookup_bucket(
    kinds: FieldTypes, questions: pa.Table, tail: pa.Table
) -> Iterator[dict]:
    if not len(questions):
        return
    low, offsets = to_bytes(questions["low"].combine_chunks())
    high = parcels.raw(parcels.decode_binary_column(questions, "high", np.int16))
    keys = np.hstack([low.reshape(-1, LOW_BYTES), high]).view(np.int64).ravel()
    indices = pd.Index(parcels.decode_binary_column(tail, "key", np.int64)).get_indexer(
        keys
    )
    # A missing key has index -1, which selects the 0 appended as padding.
    values = {
        name: parcels.raw(
            np.pad(parcels.decode_binary_column(tail, name, dtype), (0, 1)).take(
                indices
            )
        )
        for name, dtype in kinds.items()
    }
    yield parcels.build_response(questions, offsets // LOW_BYTES, **values)


def _finalize_bundle(
    reader: LookupProcessor,
    kept: int,
    kinds: FieldTypes,
    bundle: pa.Table,
    answers: pa.Table,
) -> Iterator[ColumnArrays]:
    """Merge the lookup responses into a bundle's partial totals and yield the final results."""
    rows = bundle.filter(bundle["totals"].is_valid())
    slot_mapping = bundle.filter(bundle["slots"].is_valid())
    answers = answers.sort_by("parcel")
    partial_totals, offsets = from_list_array(rows["totals"].combine_chunks())
    totals = partial_totals.to_numpy().reshape(-1, len(kinds)).T.copy()
    slots, repeats = (
        parcels.expanded(slot_mapping[name][0].as_py()) for name in ("slots", "repeats")
    )
    for total, (name, dtype) in zip(totals, kinds.items()):
        values = parcels.decode_binary_column(answers, name, dtype).astype(
            float, copy=False
        )
        reader.combine.at(total, slots, np.repeat(values, repeats))
    columns = [
        rows[i].combine_chunks() for i in range(rows.column_names.index("totals"))
    ]
    yield [
        *columns[:kept],
        *reader.conclude(totals, offsets // len(totals), columns[kept:]),
    ]
