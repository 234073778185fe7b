"""Locality-sensitive digests for measuring text similarity.

Byte triplets from a sliding window are hashed into buckets, and the digest records the quartile of
each bucket's count. An edit moves few buckets to another quartile, so similar texts have similar
digests (Oliver, Cheng and Chen, "TLSH: a locality sensitive hash", 2013).

A digest is 68 bytes: a checksum, the logarithm of the length, the ratios of the first and second
quartiles to the third, and two bits for each of the 256 buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from coterie.llm.arrays import mix64, to_bytes
from coterie.llm.tasks import (
    ColumnArrays,
    PassthroughColumns,
    annotate,
    apply_to_text,
    map_slices,
    ship_package,
    sanitize_text,
)

NUM_BUCKETS = 256
WINDOW_SIZE = 5
# Count triplets in blocks of this size so the working set stays in the CPU cache.
BLOCK_BYTES = 1 << 16
# Each triplet combines the window's newest byte with two older ones and has its own hash function.
WINDOW_INDEX_PAIRS = list(combinations(range(WINDOW_SIZE - 1), 2))
MULTIPLIERS = (
    mix64(np.arange(1, len(WINDOW_INDEX_PAIRS) + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)
CHECKSUM_WEIGHTS = mix64(np.arange(1, NUM_BUCKETS + 1, dtype=np.uint64))
HEADER_BYTES = 4
DIGEST_BYTES = HEADER_BYTES + NUM_BUCKETS // 4
LENGTH_STEP = 1.3
RATIO_STEPS = 16

# Distance added when a bucket's quartile codes differ by 0, 1, 2 or 3.
QUARTILE_COSTS = np.array([0, 1, 2, 6], np.uint8)
# A header field that differs by one step costs 1; each additional step costs this much.
HEADER_STEP_COST = 12
# Unrelated texts of the same length have a digest distance of about 420.
MAX_DISTANCE = 512


def fingerprint_documents(
    docs: DataFrame, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``fingerprint`` of each row's full ``text``.

    Identical texts have identical fingerprints. Null is treated as the empty string, which has a
    valid digest. Rows are processed independently, so duplicate rows and null IDs are preserved and
    empty input gives an empty result. Other columns are ignored. No shuffle is required, and a
    task's memory usage is about 5 times the size of its longest text.
    """
    return annotate(docs, keep, "fingerprint string", lambda texts: [digests_of(texts)])


def compare_texts(
    rows: DataFrame, prefixes: Sequence[str], *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compare each row's ``text`` with its ``<prefix>_text`` column for each of ``prefixes``.

    Returns the ``keep`` columns, ``fingerprint``, each ``<prefix>_fingerprint`` and each
    :func:`likeness` score as ``near_<prefix>``. Edge cases are handled as in
    :func:`fingerprint_documents`.
    """
    fields = [
        "fingerprint string",
        *(f"{prefix}_fingerprint string" for prefix in prefixes),
    ]
    fields += [f"near_{prefix} double" for prefix in prefixes]
    other_texts = (sanitize_text(f"{prefix}_text") for prefix in prefixes)
    passthrough = PassthroughColumns.of(rows, keep, ", ".join(fields), *other_texts)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for text, *columns in (batch.columns for batch in batches):
            reference, *digests = map(digests_of, [text, *columns[len(keep) :]])
            scores = (
                1 - compute_digest_distances(reference, other).to_numpy() / MAX_DISTANCE
                for other in digests
            )
            yield *columns[: len(keep)], reference, *digests, *scores

    return passthrough.named(
        map_slices(passthrough.rows, passthrough.schema, compare_batches)
    )


def fingerprint(text: Column | str) -> Column:
    """Return the hex digest of a text column, as in :func:`fingerprint_documents`."""
    return apply_to_text(text, "string", digests_of)


def likeness(first: Column | str, second: Column | str) -> Column:
    """Return fingerprint similarity from 0 (unrelated) to 1 (equal); null if either is invalid."""
    ship_package(SparkSession.active())
    distance_udf = arrow_udf(
        lambda left, right: compute_digest_distances(left, right), "bigint"
    )
    return 1 - distance_udf(first, second) / MAX_DISTANCE


def digests_of(texts: pa.Array) -> pa.Array:
    """Return the hex digest of each text."""
    counts = _compute_bucket_counts(texts)
    quartiles = np.sort(counts)[:, NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    digests = np.column_stack(
        [
            (counts.astype(np.uint64) @ CHECKSUM_WEIGHTS >> 56).astype(np.int64),
            (
                np.log1p(pc.binary_length(texts).to_numpy()) // np.log(LENGTH_STEP)
            ).astype(np.int64),
            RATIO_STEPS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], RATIO_STEPS),
            codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1],
        ]
    )
    return pa.array(
        [digest.tobytes().hex() for digest in digests.astype(np.uint8)], pa.string()
    )


def compute_digest_distances(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return the distance between each pair of digests, from 0 to ``MAX_DISTANCE``."""
    (left, left_valid), (right, right_valid) = _parse_digests(first), _parse_digests(
        second
    )
    header_diffs = np.abs(left[:, 1:HEADER_BYTES] - right[:, 1:HEADER_BYTES])
    distances = np.maximum(header_diffs, HEADER_STEP_COST * (header_diffs - 1)).sum(
        axis=1
    )
    distances += left[:, 0] != right[:, 0]
    for shift in (0, 2, 4, 6):
        codes = [digests[:, HEADER_BYTES:] >> shift & 3 for digests in (left, right)]
        distances += QUARTILE_COSTS[np.abs(codes[0] - codes[1])].sum(
            axis=1, dtype=np.int64
        )
    return pa.array(
        np.minimum(distances, MAX_DISTANCE), mask=~(left_valid & right_valid)
    )


def _compute_bucket_counts(texts: pa.Array) -> np.ndarray:
    # Padding lets the window slide past both ends of each text, so even a single byte is counted.
    padding = bytes(WINDOW_SIZE - 1)
    data, offsets = to_bytes(texts, before=padding)
    counts = np.zeros((len(texts), NUM_BUCKETS), np.int64)
    for start in range(0, len(data), BLOCK_BYTES):
        size = min(BLOCK_BYTES, len(data) - start)
        block = np.pad(
            data[start : start + size + len(padding)], (0, len(padding))
        ).astype(np.uint32)
        window = [block[i : i + size] for i in range(WINDOW_SIZE)]
        newest = window[-1] << 16 | 1 << 24
        first_row, end_row = np.searchsorted(offsets, [start + 1, start + size]) - [
            1,
            0,
        ]
        bytes_per_row = np.diff(
            np.clip(offsets[first_row : end_row + 1], start, start + size)
        )
        bucket_offsets = np.repeat(
            np.arange(end_row - first_row) * NUM_BUCKETS, bytes_per_row
        )
        flat_counts = counts[first_row:end_row].ravel()
        for (older, newer), multiplier in zip(WINDOW_INDEX_PAIRS, MULTIPLIERS):
            hashes = (newest | window[newer] << 8 | window[older]) * multiplier
            hashes ^= hashes >> 15
            hashes *= multiplier
            flat_counts += np.bincount(
                bucket_offsets + (hashes >> 24), minlength=len(flat_counts)
            )
    return counts


def _parse_digests(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    is_valid = pc.match_substring_regex(
        digests, f"^[0-9a-f]{{{2 * DIGEST_BYTES}}}$"
    ).fill_null(False)
    hex_string = "".join(pc.if_else(is_valid, digests, "00" * DIGEST_BYTES).to_pylist())
    values = np.frombuffer(bytes.fromhex(hex_string), np.uint8).reshape(
        -1, DIGEST_BYTES
    )
    return values.astype(np.int16), is_valid.to_numpy(zero_copy_only=False)
