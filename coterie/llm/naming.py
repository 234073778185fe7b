"""Assign a corpus-wide integer id to each distinct byte string, in rounds of Spark jobs.

In each round, every bundle (a batch of texts) saves its state and shuffles its distinct strings to
buckets. Each bucket compares them byte for byte, counts and dictionary-encodes them, and returns
the ids. The bundle then resumes from its saved state. Hashes are used only for partitioning, so a
hash collision never gives different strings the same id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coterie.llm import parcels
from coterie.llm.arrays import from_bytes, from_list_array, counts_to_offsets, to_bytes
from coterie.llm.tasks import BatchData, map_groups

# An id modulo this value is its frequency grade: 0 for one occurrence, plus 1 for each doubling.
NUM_GRADES = 8
REQUEST_FIELDS = (
    f"{parcels.ROUTING_FIELDS}, strings binary, lengths array<int>, counts array<tinyint>, "
    "state array<binary>"
)


class IdRequest(NamedTuple):
    """A bundle's request for global string ids.

    Attributes:
        state: Integer arrays to pass back along with the ids. The second array holds an index into
            ``strings`` wherever a string occurs, and larger values elsewhere.
        strings: The distinct strings.
        hashes: Their hashes, in ascending order.
    """

    state: list[np.ndarray]
    strings: pa.Array
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Each string's count in the bundle, capped once it reaches the top frequency grade."""
        counts = np.bincount(self.state[1], minlength=len(self.strings))[
            : len(self.strings)
        ]
        return np.minimum(counts, 2 ** (NUM_GRADES - 2) + 1).astype(np.int8)


@dataclass(frozen=True)
class IdAssignmentRound:
    """Id assignment round ``number`` (zero-based) of ``rounds``. Ids are unique across rounds."""

    number: int
    rounds: int
    buckets: int

    def rows(self, bundle_id: int, request: IdRequest) -> Iterator[BatchData]:
        """Serialize a bundle's request to rows with the ``REQUEST_FIELDS`` schema."""
        state = [
            parcels.compress_integers(values.view(np.uint64))
            for values in request.state
        ]
        yield parcels.route_locally(bundle_id, 1) | {"state": [state]}
        yield parcels.partition_by_bucket(
            bundle_id,
            parcels.assign_buckets(request.hashes, self.buckets),
            strings=request.strings,
            lengths=np.diff(to_bytes(request.strings)[1]).astype(np.int32),
            counts=request.counts,
        )

    def answer(
        self,
        requests: DataFrame,
        output_schema: str,
        callback: Callable[[int, list[np.ndarray], np.ndarray], Iterable[BatchData]],
    ) -> DataFrame:
        """Resolve the saved ``requests``; call ``callback(bundle_id, state, ids)`` per bundle."""

        def resume_bundle(
            bundle_state: pa.Table, responses: pa.Table
        ) -> Iterable[BatchData]:
            state = list(map(parcels.expanded, bundle_state["state"][0].as_py()))
            ids = parcels.contents(responses.sort_by("parcel"), "names")
            return callback(bundle_state["bundle"][0].as_py(), state, ids)

        is_local = col("bucket") == parcels.LOCAL_BUCKET
        request_rows = requests.filter(~is_local).drop("state")
        state_rows = requests.filter(is_local)
        response_schema = f"{parcels.ROUTING_FIELDS}, names array<bigint>"
        responses = map_groups(
            [request_rows], ["bucket"], response_schema, self._name_bucket
        )
        return map_groups(
            [state_rows.select("bundle", "state"), responses],
            ["bundle"],
            output_schema,
            resume_bundle,
        )

    def names_of(
        self, bucket: int, strings: pa.Array, counts: np.ndarray
    ) -> np.ndarray:
        """Return the global id of each string in a bucket, given each entry's occurrence count."""
        indices = strings.dictionary_encode().indices.to_numpy()
        total_counts = np.bincount(indices, counts)
        grades = np.minimum(np.ceil(np.log2(total_counts)), NUM_GRADES - 1).astype(
            np.int64
        )
        base_ids = np.arange(1, len(total_counts) + 1) * self.buckets + bucket
        return ((base_ids * self.rounds + self.number) * NUM_GRADES + grades).take(
            indices
        )

    def _name_bucket(self, requests: pa.Table) -> Iterator[BatchData]:
        # Ids depend on input order, so sort to keep them deterministic across task retries.
        requests = requests.sort_by([("bundle", "ascending"), ("parcel", "ascending")])
        lengths, offsets = from_list_array(requests["lengths"].combine_chunks())
        data, _ = to_bytes(requests["strings"].combine_chunks())
        strings = from_bytes(data, counts_to_offsets(lengths))
        counts = parcels.contents(requests, "counts")
        ids = self.names_of(requests["bucket"][0].as_py(), strings, counts)
        yield parcels.build_response(requests, offsets, names=ids)
