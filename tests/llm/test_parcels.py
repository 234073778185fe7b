"""Tests for sorting hashes and partitioning numeric arrays into binary chunks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coterie.llm import parcels
from coterie.llm.arrays import sort_hashes

# Include small values: they differ only in the low bits, which the sort replaces with the index.
hashes = st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-9, 9), max_size=70)


@settings(deadline=None)
@given(hashes)
def test_hashes_are_sorted_stably_even_if_only_low_bits_differ(values):
    sorted_values, indices = sort_hashes(np.array(values, np.int64))
    assert sorted_values.tolist() == sorted(values)
    assert indices.tolist() == sorted(range(len(values)), key=values.__getitem__)


@pytest.mark.parametrize("kind", [np.int8, np.int32, np.float64])
@pytest.mark.parametrize("size", [0, 1, 5000])
def test_raw_values_round_trip_through_bucket_partitioning(kind, size):
    keys = np.sort(np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size))
    values = (keys % 100).astype(kind)
    buckets = parcels.assign_buckets(keys, 3)
    partitioned = pa.table(
        parcels.partition_by_bucket(0, buckets, value=parcels.raw(values))
    )
    for bucket in range(3):
        bucket_rows = partitioned.filter(partitioned["bucket"].to_numpy() == bucket)
        assert np.array_equal(
            parcels.decode_binary_column(bucket_rows, "value", kind),
            values[buckets == bucket],
        )
    max_bytes = parcels.KEYS_PER_PARCEL * values.itemsize
    assert all(len(chunk) <= max_bytes for chunk in partitioned["value"].to_pylist())
