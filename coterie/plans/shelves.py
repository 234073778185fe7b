"""Packed-array storage of links and vertex values, for iterative algorithms that use NumPy.

Joining and grouping the links of a large graph row by row costs at least a microsecond per link per
iteration. A *block* stores the links, or one value column, of up to ``BLOCK_SLOTS`` densely indexed
vertices in a single row, keyed by ``_shelf``. Vertices are assigned to blocks round-robin, so hubs
with adjacent ids land in different blocks. A vertex's *position* is its block id times
``BLOCK_SLOTS`` plus its slot. Weighted pairs are shuffled as *edge chunks*: each row packs many
pairs that belong to the same size-bounded *bucket*, keyed by ``part``.

Link blocks are partitioned once and cached. In each iteration, the value blocks are broadcast as
*side inputs* and joined to placeholder rows, keyed by ``inlet``, at the start of every partition,
which avoids a shuffle. The caller must keep the values within the broadcast limit, which also
bounds the degree of a hub.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coterie.plans.numbering import BLOCK_SLOTS
from coterie.plans.shipping import ship_package
from coterie.plans.sizing import partitions_for

EDGE_CHUNK_SCHEMA = "part int, firsts binary, seconds binary, weights binary"
LINK_BLOCK_SCHEMA = (
    "_shelf int, counts binary, neighbors binary, weights binary, carried binary"
)
WEIGHT_TYPES = {1: np.uint8, 2: np.uint16, 4: np.float32, 8: np.float64}
BATCH_BYTES = 4_000_000
# Approximate number of pairs that a task packs at once, and the target size of a bucket.
PAIRS_PER_BATCH = 500_000
# Every task unpacks all values, so use few tasks, each with at most this many links.
MAX_TASK_LINKS = 32_000_000
# Bytes per block in one broadcast, so a block of doubles is split across two broadcasts.
PAYLOAD_BYTES = 4 * BLOCK_SLOTS
# Placeholder rows at the start of each partition passed to visit(), one per side input.
NUM_SIDE_INPUTS = 5

Batches = Iterator[pa.RecordBatch]
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LinkBlock:
    """The deserialized links of one block, sorted by destination slot.

    ``neighbors`` holds vertex positions. ``carried`` has one row of ``BLOCK_SLOTS`` values per
    vertex attribute.
    """

    number: int
    slots: np.ndarray
    neighbors: np.ndarray
    weights: np.ndarray
    carried: np.ndarray

    @classmethod
    def of(cls, row: tuple) -> LinkBlock:
        """Deserialize a row of cached links."""
        block_id, counts, neighbors, weights, packed_attrs = row
        slots = np.arange(BLOCK_SLOTS).repeat(np.frombuffer(counts, np.int32))
        attrs = np.frombuffer(packed_attrs, np.float64).reshape(-1, BLOCK_SLOTS)
        return cls(
            block_id,
            slots,
            np.frombuffer(neighbors, np.int32),
            _decode_weights(weights, slots),
            attrs,
        )


@dataclass(frozen=True)
class BlockLayout:
    """The block layout of a graph with ``numbers`` vertex indices and ``links`` links.

    Methods that take ``id_blocks`` expect the result of :meth:`pack_ids`.
    """

    numbers: int
    links: int

    @property
    def count(self) -> int:
        """The number of blocks."""
        return max(1, math.ceil(self.numbers / BLOCK_SLOTS))

    def numbers_on(self, block_ids: pa.Array) -> np.ndarray:
        """Return the vertex index of each slot in the given blocks, one row per block."""
        return (
            block_ids.to_numpy()[:, None]
            + np.arange(BLOCK_SLOTS, dtype=np.int32) * self.count
        )

    def pack(
        self, df: DataFrame, dtype: type, fill_value: int, **exprs: str
    ) -> DataFrame:
        """Pack each SQL expression in ``exprs`` into ``dtype`` blocks keyed by ``_shelf``.

        The ``id`` column holds the vertex index. Slots without a row are set to ``fill_value``.
        """

        def pack_partition(batches: Batches) -> Iterator[tuple]:
            for indices, *columns in _rebatch_as_arrays(batches, math.inf):
                for block_id, row_idx in _group_indices(indices % self.count):
                    packed = np.full((len(columns), BLOCK_SLOTS), fill_value, dtype)
                    packed[:, indices[row_idx] // self.count] = [
                        col[row_idx] for col in columns
                    ]
                    yield block_id, *(row.tobytes() for row in packed)

        num_tasks = partitions_for(df.sparkSession, self.numbers)
        projected = df.selectExpr(
            "id", *(f"{sql} AS {name}" for name, sql in exprs.items())
        )
        partitioned = projected.repartitionById(
            num_tasks, expr(f"id % {self.count} % {num_tasks}")
        )
        return _map_packed(
            partitioned,
            "_shelf int" + "".join(f", {c} binary" for c in exprs),
            pack_partition,
        )

    def pack_ids(self, id_mapping: DataFrame) -> DataFrame:
        """Pack the ids of an ``id, number`` mapping into int32 blocks of high and low bits."""
        df = id_mapping.select("number", "id").toDF("id", "name")
        low = "int(shiftright(shiftleft(bigint(name), 32), 32))"
        return self.pack(
            df, np.int32, 0, high="int(shiftright(bigint(name), 32))", low=low
        )

    def cache_links(
        self, edges: DataFrame, vertices: DataFrame, id_blocks: DataFrame
    ) -> DataFrame:
        """Build and cache link blocks that store each ``src, dst, weight`` edge in both directions.

        The first column of ``vertices`` is the vertex index; the others are stored in the blocks as
        vertex attributes. The caller must unpersist the result.
        """

        def serialize_edges(batches: Batches) -> Iterator[tuple]:
            for src, dst, weights in _rebatch_as_arrays(batches, PAIRS_PER_BATCH):
                yield np.concatenate([src, dst]).tobytes(), _downcast_weights(
                    weights
                ).tobytes()

        def emit_links(
            rows: Iterable[tuple], vertex_ids: np.ndarray
        ) -> Iterator[tuple]:
            for endpoints, packed_weights in rows:
                src, dst = _find_indices(
                    np.frombuffer(endpoints, np.int64), vertex_ids
                ).reshape(2, -1)
                is_matched = (src >= 0) & (dst >= 0)
                weights = np.tile(_decode_weights(packed_weights, src)[is_matched], 2)
                positions = self._places(
                    np.concatenate([src[is_matched], dst[is_matched]])
                )
                yield from emit_chunks(
                    positions, np.roll(positions, len(positions) // 2), weights
                )

        def emit_attrs(batches: Batches) -> Iterator[tuple]:
            # Encode each vertex attribute as the weight of a link to a negative position.
            for indices, *columns in _rebatch_as_arrays(batches, PAIRS_PER_BATCH):
                for i, column in enumerate(columns):
                    yield from emit_chunks(
                        self._places(indices), np.full(len(indices), ~i), column
                    )

        def emit_chunks(positions: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple]:
            return _pack_edge_chunks(
                positions // BLOCK_SLOTS % num_buckets, positions, *arrays
            )

        def build_blocks(batches: Batches) -> Iterator[tuple]:
            for positions, all_neighbors, all_weights in _unpack_edge_chunks(batches):
                for block_id, row_idx in _group_indices(positions, BLOCK_SLOTS):
                    slots = positions[row_idx] % BLOCK_SLOTS
                    neighbors = all_neighbors[row_idx]
                    weights = all_weights[row_idx]
                    is_link = neighbors >= 0
                    attrs = np.zeros((num_attrs, BLOCK_SLOTS))
                    attrs[~neighbors[~is_link], slots[~is_link]] = weights[~is_link]
                    counts = np.bincount(slots[is_link], minlength=BLOCK_SLOTS).astype(
                        np.int32
                    )
                    arrays = (
                        counts,
                        neighbors[is_link],
                        _downcast_weights(weights[is_link]),
                        attrs,
                    )
                    yield block_id, *(array.tobytes() for array in arrays)

        num_attrs = len(vertices.columns) - 1
        num_tasks, num_buckets = self._tasks_and_parts(edges)
        valid_edges = edges.selectExpr(
            "bigint(src)", "bigint(dst)", "double(weight)"
        ).dropna()
        packed_edges = _map_packed(
            valid_edges,
            "ends binary, weights binary",
            serialize_edges,
            with_inlets=True,
        )
        chunks = self.visit_with_ids(
            packed_edges, id_blocks, EDGE_CHUNK_SCHEMA, emit_links
        ).union(_map_packed(vertices, EDGE_CHUNK_SCHEMA, emit_attrs))
        cached = _map_packed(
            _shuffle_edge_chunks(chunks, num_tasks),
            LINK_BLOCK_SCHEMA,
            build_blocks,
            with_inlets=True,
        )
        cached.persist().write.format("noop").mode("append").save()
        return cached

    def visit(
        self,
        links: DataFrame,
        values: Sequence[tuple[DataFrame, type, int]],
        schema: str,
        func: Callable[..., Iterable[tuple | pa.RecordBatch]],
        deltas: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each partition of the cached ``links`` and return the rows it yields.

        Each entry of ``values`` is a DataFrame of ``_shelf, packed`` blocks, its dtype, and the
        fill value for missing vertices. ``func`` receives the partition's rows, followed by one
        array per entry with one row per block. If ``deltas`` (blocks from :func:`encode_delta`) is
        given, it also receives a copy of the first array with the deltas applied.
        """
        columns = links.drop("inlet").columns
        array_specs = [spec for _, *spec in values]
        slices = [
            (index, start)
            for index, (dtype, _) in enumerate(array_specs)
            for start in range(0, np.dtype(dtype).itemsize * BLOCK_SLOTS, PAYLOAD_BYTES)
        ]
        for input_id, (index, start) in enumerate(slices):
            payload_sql = f"substring(packed, {start + 1}, {PAYLOAD_BYTES})"
            links = _join_side_input(links, input_id, values[index][0], payload_sql)
        if has_deltas := deltas is not None:
            links = _join_side_input(links, len(slices), deltas, "packed")

        def process_partition(batches: Batches) -> Iterable[tuple | pa.RecordBatch]:
            arrays = [
                np.full((self.count, BLOCK_SLOTS), fill, dtype)
                for dtype, fill in array_specs
            ]
            delta_rows = []
            for batch in batches:
                for input_id, (index, start) in enumerate(slices):
                    side_input = _read_side_input(batch, input_id)
                    target = arrays[index].view(np.uint8)[
                        :, start : start + PAYLOAD_BYTES
                    ]
                    target.view(np.int32)[side_input[0].to_numpy()] = unpacked(
                        side_input[1], np.int32
                    )
                if has_deltas:
                    delta_rows.extend(_rows([_read_side_input(batch, len(slices))]))
                if num_data_rows := batch["inlet"].null_count:
                    if has_deltas:
                        arrays.append(_apply_delta(arrays[0], delta_rows))
                    data_batches = chain(
                        [batch.slice(len(batch) - num_data_rows)], batches
                    )
                    return func(_rows(b.select(columns) for b in data_batches), *arrays)
            return ()

        return _map_packed(links, schema, process_partition)

    def sum_pairs(
        self,
        links: DataFrame,
        values: Sequence[tuple[DataFrame, type, int]],
        id_blocks: DataFrame,
        extract_pairs: Callable[..., Pairs],
    ) -> DataFrame:
        """Sum weights per vertex pair across all blocks, returning ``src, dst, weight`` by id.

        ``extract_pairs`` receives a :class:`LinkBlock` and the arrays from :meth:`visit`, and
        returns weighted pairs of vertex indices.
        """

        def emit_partial_sums(
            rows: Iterable[tuple], *arrays: np.ndarray
        ) -> Iterator[tuple]:
            block_pairs = (extract_pairs(LinkBlock.of(row), *arrays) for row in rows)
            for pairs in _concat_chunks(block_pairs, PAIRS_PER_BATCH):
                src, dst, weights = sum_by_pair(*pairs, self.numbers)
                # Bucket by a hash of both endpoints to avoid skew from hubs.
                yield from _pack_edge_chunks(
                    ((src * 0x9E3779B1 >> 16) + dst) % num_buckets, src, dst, weights
                )

        def merge_sums(batches: Batches) -> Iterator[tuple]:
            for pairs in _unpack_edge_chunks(batches):
                src, dst, weights = sum_by_pair(*pairs, self.numbers)
                yield np.concatenate(
                    [src, dst], dtype=np.int32
                ).tobytes(), weights.tobytes()

        def restore_ids(rows: Iterable[tuple], vertex_ids: np.ndarray) -> Batches:
            for endpoints, weights in rows:
                src, dst = vertex_ids[np.frombuffer(endpoints, np.int32)].reshape(2, -1)
                yield pa.record_batch(
                    {"src": src, "dst": dst, "weight": np.frombuffer(weights)}
                )

        num_tasks, num_buckets = self._tasks_and_parts(links)
        chunks = _shuffle_edge_chunks(
            self.visit(links, values, EDGE_CHUNK_SCHEMA, emit_partial_sums), num_tasks
        )
        sums = _map_packed(
            chunks, "ends binary, weights binary", merge_sums, with_inlets=True
        )
        return self.visit_with_ids(
            sums, id_blocks, "src bigint, dst bigint, weight double", restore_ids
        )

    def visit_with_ids(
        self,
        df: DataFrame,
        id_blocks: DataFrame,
        schema: str,
        func: Callable,
        values: Sequence[tuple[DataFrame, type, int]] = (),
    ) -> DataFrame:
        """Like :meth:`visit`, but the first array passed to ``func`` maps vertex indices to ids."""

        def call_with_ids(rows: Iterable[tuple], *arrays: np.ndarray) -> Iterable:
            high, low, *value_arrays = arrays
            vertex_ids = high.T.astype(np.int64, order="C")
            vertex_ids <<= 32
            vertex_ids |= low.T.view(np.uint32)
            return func(rows, vertex_ids.ravel()[: self.numbers], *value_arrays)

        halves = [
            id_blocks.selectExpr("_shelf", f"{half} AS packed")
            for half in ("high", "low")
        ]
        return self.visit(
            df,
            [*((half, np.int32, 0) for half in halves), *values],
            schema,
            call_with_ids,
        )

    def _tasks_and_parts(self, df: DataFrame) -> tuple[int, int]:
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_waves = math.ceil(self.links / MAX_TASK_LINKS / num_cores)
        num_tasks = max(2, min(num_waves * num_cores, self.links // PAIRS_PER_BATCH))
        return num_tasks, num_tasks * max(1, self.links // PAIRS_PER_BATCH // num_tasks)

    def _places(self, indices: np.ndarray) -> np.ndarray:
        slots, block_ids = np.divmod(indices, self.count)
        return block_ids * BLOCK_SLOTS + slots


def unpacked(packed: pa.Array, dtype: type | np.dtype) -> np.ndarray:
    """Deserialize a column of value blocks into an array with one row per block."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(-1, BLOCK_SLOTS)


def encode_delta(before: np.ndarray, after: np.ndarray) -> bytes:
    """Encode the changes to one block as a bitmask of changed slots followed by the new values."""
    is_changed = after != before
    return np.packbits(is_changed).tobytes() + after[is_changed].tobytes()


def _apply_delta(values: np.ndarray, deltas: Iterable[tuple[int, bytes]]) -> np.ndarray:
    updated = values.copy()
    mask_bytes = BLOCK_SLOTS // 8
    for block_id, packed in deltas:
        is_changed = np.unpackbits(np.frombuffer(packed, np.uint8, mask_bytes)).view(
            bool
        )
        updated[block_id][is_changed] = np.frombuffer(packed[mask_bytes:], values.dtype)
    return updated


def _join_side_input(
    links: DataFrame, input_id: int, blocks: DataFrame, payload_sql: str
) -> DataFrame:
    """Broadcast-join ``payload_sql`` of all ``blocks`` to one placeholder row per partition."""
    # A literal key would be constant-folded, turning the hash join into a nested loop join.
    join_key = f"IF(_shelf >= 0, {input_id}, NULL) AS inlet"
    side_input = blocks.selectExpr(
        join_key, f"_shelf AS shelf{input_id}", f"{payload_sql} AS packed{input_id}"
    )
    return links.join(broadcast(side_input), "inlet", "left")


def _read_side_input(batch: pa.RecordBatch, input_id: int) -> pa.RecordBatch:
    return batch.select([f"shelf{input_id}", f"packed{input_id}"]).drop_null()


def sum_by_pair(
    src: np.ndarray, dst: np.ndarray, weights: np.ndarray, upper_bound: int
) -> Pairs:
    """Sum weights per distinct ``(src, dst)`` pair. ``dst`` must be less than ``upper_bound``."""
    bits = upper_bound.bit_length()
    keys, order = _sort_with_indices(src.astype(np.int64, copy=False) << bits | dst)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    sums = np.bincount(is_first.cumsum(), weights.take(order))[1:]
    keys = keys.take(np.flatnonzero(is_first))
    return keys >> bits, keys & (2**bits - 1), sums


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative ``keys`` and return them with their original indices."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Pack the index into the low bits: a plain sort is several times faster than argsort.
    packed_keys = keys.astype(np.int64, copy=False) << bits
    packed_keys |= np.arange(len(keys))
    packed_keys.sort()
    order = packed_keys & (2**bits - 1)
    packed_keys >>= bits
    return packed_keys, order


def _group_indices(
    keys: np.ndarray, width: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """Group by ``keys // width`` and yield each group's value and row indices, sorted by key."""
    keys, order = _sort_with_indices(keys)
    keys //= width
    starts = np.flatnonzero(np.diff(keys, prepend=-1)).tolist()
    for start, stop in pairwise([*starts, len(keys)]):
        yield int(keys[start]), order[start:stop]


def _find_indices(keys: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_values``, or -1 if it is missing."""
    # Searching in sorted order improves CPU cache locality.
    order = np.argsort(keys)
    idx = np.searchsorted(sorted_values, keys[order])
    result = np.empty(len(keys), np.int32)
    result[order] = np.where(
        sorted_values.take(idx, mode="clip") == keys[order], idx, -1
    )
    return result


def _pack_edge_chunks(bucket_ids: np.ndarray, *pairs: np.ndarray) -> Iterator[tuple]:
    src, dst, weights = pairs
    for bucket_id, row_idx in _group_indices(bucket_ids):
        endpoints = (
            endpoint[row_idx].astype(np.int32).tobytes() for endpoint in (src, dst)
        )
        yield bucket_id, *endpoints, _downcast_weights(weights[row_idx]).tobytes()


def _shuffle_edge_chunks(chunks: DataFrame, num_tasks: int) -> DataFrame:
    return chunks.repartitionById(
        num_tasks, F.col("part") % num_tasks
    ).sortWithinPartitions("part")


def _unpack_edge_chunks(chunks: Batches) -> Iterator[Pairs]:
    """Deserialize edge chunks and yield their pairs, one bucket at a time."""

    def decode_chunk(row: tuple) -> Pairs:
        src, dst = (np.frombuffer(endpoint, np.int32) for endpoint in row[1:3])
        return src, dst, _decode_weights(row[3], src)

    for _, rows in groupby(_rows(chunks), itemgetter(0)):
        yield from _concat_chunks(map(decode_chunk, rows), math.inf)


def _downcast_weights(weights: np.ndarray) -> np.ndarray:
    """Downcast ``weights`` to the smallest dtype that represents them losslessly."""
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (weights.astype(dtype) for dtype in WEIGHT_TYPES.values())
        return next(
            (cast for cast in candidates if np.array_equal(cast, weights)), weights
        )


def _decode_weights(packed: bytes, endpoints: np.ndarray) -> np.ndarray:
    """Decode one downcast weight per endpoint, inferring the dtype from the buffer size."""
    return np.frombuffer(
        packed, WEIGHT_TYPES[len(packed) // len(endpoints) if len(endpoints) else 1]
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        tuple(cell.as_py() for cell in row)
        for batch in batches
        for row in zip(*batch.columns)
    )


def _rebatch_as_arrays(
    batches: Batches, min_rows: float
) -> Iterator[tuple[np.ndarray, ...]]:
    arrays = (
        [column.to_numpy(zero_copy_only=False) for column in b.columns] for b in batches
    )
    return _concat_chunks(arrays, min_rows)


def _concat_chunks(
    chunks: Iterable[Sequence[np.ndarray]], min_rows: float
) -> Iterator[tuple]:
    """Concatenate columnar chunks into batches of at least ``min_rows`` rows, except the last."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += len(chunk[0])
        if num_rows >= min_rows:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, num_rows = [], 0
    if num_rows:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _map_packed(
    df: DataFrame,
    ddl: str,
    func: Callable[[Batches], Iterable[tuple | pa.RecordBatch]],
    *,
    with_inlets: bool = False,
) -> DataFrame:
    """Apply ``func`` to each partition. It may yield packed rows or batches of unpacked rows."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(f"{ddl}, inlet int" if with_inlets else ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        nulls = [None] * (len(arrow_schema) - 1)
        buffer = [(*nulls, i) for i in range(NUM_SIDE_INPUTS) if with_inlets]
        num_bytes = 0
        for row in func(batches):
            if isinstance(row, pa.RecordBatch):
                yield row
                continue
            buffer.append((*row, None) if with_inlets else row)
            num_bytes += sum(len(cell) for cell in row if isinstance(cell, bytes))
            if num_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, num_bytes = [], 0
        if num_bytes:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)
