"""Word shingle sets and their MinHash signatures."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from coterie.llm import arrays
from coterie.llm.words import LOWERCASE_TABLE, split_words


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, deduplicated 64-bit shingle hashes for each text in a batch."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build shingle sets from ASCII-lowercased texts.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        words = split_words(texts, LOWERCASE_TABLE)
        widths = np.minimum(words.counts, shingle_words)
        counts = words.counts - widths + (widths > 0)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        hashes = arrays.hash_spans(
            words.hashes, starts, starts + np.repeat(widths, counts)
        )
        offsets = arrays.counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = arrays.run_start_mask(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(hashes[is_first], arrays.counts_to_offsets(is_first).take(offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit hash of each set."""
        bounds = pairwise(self.offsets.tolist())
        return [xxhash.xxh3_128_digest(self.hashes[start:end]) for start, end in bounds]

    def minhashes(self, num_hashes: int) -> np.ndarray:
        """Return one MinHash signature row per set, using ``num_hashes`` 32-bit permutations."""
        values = (self.hashes >> 32).astype(np.uint32) | 1
        multipliers = (
            arrays.mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minima = (
            arrays.reduce_rows(np.minimum, values * m, self.offsets)
            for m in multipliers
        )
        return np.column_stack(list(minima))

    def paired_minhashes(self, num_bands: int) -> pa.Array:
        """Return ``num_bands`` LSH keys per set, each hashing its band index and two MinHash values.

        Two sets with Jaccard similarity ``s`` match on each key with probability ``s ** 2``.
        """
        band_salts = np.arange(num_bands, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
        keys = arrays.mix64(self.minhashes(2 * num_bands).view(np.uint64) + band_salts)
        return arrays.to_list_array(
            keys.view(np.int64).ravel(), np.arange(len(self.offsets)) * num_bands
        )
