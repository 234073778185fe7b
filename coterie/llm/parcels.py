"""Pack many small keys into a few array-valued rows for shuffling.

A task reads a batch of texts (a *bundle*) and hash-partitions their distinct keys into *buckets*.
Each bucket's keys are shuffled in chunks (*parcels*), each a row with an array of keys. Keys are
deduplicated within a bundle before the shuffle, which avoids skew from hot keys. The bucket count
scales with the key count, so neither bundle size nor bucket size grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from coterie.llm.arrays import run_start_mask, from_bytes, to_bytes, to_list_array
from coterie.plans.sizing import partitions_for

KEYS_PER_PARCEL = 1024
KEYS_PER_BUCKET = 500_000
ROUTING_FIELDS = "bundle bigint, bucket int, parcel int"
# Sentinel bucket for rows that skip bucketing and are later grouped with their bundle's responses.
LOCAL_BUCKET = -1


def choose_num_buckets(
    spark: SparkSession, num_keys: int, keys_per_bucket: int = KEYS_PER_BUCKET
) -> int:
    """Return a bucket count that keeps the cluster busy, with up to about ``keys_per_bucket`` each."""
    return max(partitions_for(spark, num_keys), -(-num_keys // keys_per_bucket))


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return the bucket of each signed 64-bit hash. The mapping preserves sort order."""
    return (((hashes >> 32) + 2**31) * num_buckets >> 32).astype(np.int32)


def bucket_column(hash_column: str, num_buckets: int) -> Column:
    """Return the Spark column expression equivalent to :func:`assign_buckets`."""
    return expr(
        f"int(shiftright((shiftright({hash_column}, 32) + {2**31}L) * {num_buckets}, 32))"
    )


def generate_bundle_ids() -> Iterator[int]:
    """Generate bundle ids for the current task that are unique across partitions."""
    return count(TaskContext.get().partitionId() << 32)


def partition_by_bucket(
    bundle: int, bucket_ids: np.ndarray, **columns: np.ndarray | pa.Array
) -> dict:
    """Split ``columns``, already sorted by ``bucket_ids``, into parcels with routing columns.

    Within each parcel, numbers form an array; byte strings and :func:`raw` values are concatenated.
    """
    is_parcel_start = run_start_mask(bucket_ids)
    is_parcel_start[::KEYS_PER_PARCEL] = True
    starts = np.flatnonzero(is_parcel_start)
    offsets = np.append(starts, len(bucket_ids))
    return {
        "bundle": np.full(len(starts), bundle),
        "bucket": bucket_ids.take(starts),
        "parcel": np.arange(len(starts), dtype=np.int32),
        **{
            name: _split_by_offsets(values, offsets) for name, values in columns.items()
        },
    }


def _split_by_offsets(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    if not isinstance(values, np.ndarray):
        data, byte_offsets = to_bytes(values)
        return from_bytes(data, byte_offsets.take(offsets))
    if values.ndim == 2:
        return from_bytes(values.ravel(), offsets * values.shape[1])
    return to_list_array(values, offsets)


def raw(numbers: np.ndarray) -> np.ndarray:
    """View each number as a row of bytes. Spark copies binary in bulk, but arrays per element."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize)


def decode_binary_column(
    parcels: pa.Table, column: str, dtype: np.dtype | type
) -> np.ndarray:
    """Decode a binary column of :func:`raw` numbers into a flat array, in row order."""
    return np.frombuffer(b"".join(parcels[column].to_pylist()), dtype)


def route_locally(bundle: int, num_rows: int) -> dict:
    """Return routing columns that assign ``num_rows`` rows of a bundle to ``LOCAL_BUCKET``."""
    return {
        "bundle": np.full(num_rows, bundle),
        "bucket": np.full(num_rows, LOCAL_BUCKET, np.int32),
    }


def build_response(
    parcels: pa.Table, offsets: np.ndarray, **columns: np.ndarray
) -> dict:
    """Build one response per parcel: its routing columns plus ``columns`` split at ``offsets``."""
    routing_columns = {
        name: parcels[name].to_numpy() for name in ("bundle", "bucket", "parcel")
    }
    return routing_columns | {
        name: _split_by_offsets(values, offsets) for name, values in columns.items()
    }


def contents(parcels: pa.Table, column: str) -> np.ndarray:
    """Flatten an array column into a NumPy array, in row order."""
    return pc.list_flatten(parcels[column]).to_numpy()


def compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers, grouping bytes by significance for a better ratio."""
    downcast = values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    )
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def expanded(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_integers`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return (
        np.stack(list(byte_planes), axis=1)
        .view(f"<u{packed[0]}")
        .ravel()
        .astype(np.int64)
    )
