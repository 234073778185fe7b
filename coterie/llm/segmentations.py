"""SentencePiece segmentation sampling and decoding.

Training on several segmentations of a text (subword regularization) makes a model robust to
tokenization. The ``k`` lattice paths with the highest log-probability plus Gumbel noise form a
sample without replacement, and an A* search finds them without enumerating all paths (Maddison,
Tarlow and Minka, "A* sampling", 2014; Kool, van Hoof and Welling, "Stochastic beams and where to
find them", 2019).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from coterie.llm.arrays import (
    from_bytes,
    from_list_array,
    counts_to_offsets,
    to_bytes,
    to_list_array,
)
from coterie.llm.lattice import Lattice, PieceModel
from coterie.llm.tasks import ColumnArrays, PassthroughColumns, map_slices, ship_package
from coterie.llm.vocabulary import Vocabulary

SAMPLE_FIELDS = "sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"
# Keep slices small, because a lattice uses about 70 times the memory of its text.
LATTICE_SLICE_BYTES = 512 << 10
NO_EDGES = np.zeros(0, np.int32)
# Below this threshold, log(1 - exp(-exp(x))) equals x to machine precision.
SMALL_LOG_RATE_THRESHOLD = -40.0


def sample_segmentations(
    docs: DataFrame,
    model_path: str | None = None,
    *,
    samples: int = 2,
    sharpness: float = 0.5,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each ``text``, or all of them if it has fewer.

    Returns one row per segmentation: the ``key`` columns, ``sample`` (the zero-based draw order),
    the piece ``ids``, their ``log_prob`` among all segmentations, ``log_inclusion`` and
    ``round_trip`` (whether the ids decode back to the text). Weighting each sample by
    ``exp(log_prob - log_inclusion)`` gives an unbiased estimate of any mean over all segmentations.
    A higher ``sharpness`` favours fewer, more frequent pieces; 0 samples segmentations uniformly.

    The random seed is derived only from ``seed`` and the row's ``key``, so reruns and duplicate
    rows give identical results. Null keys are valid. A null or empty text has one segmentation with
    no ids. Texts are never truncated, other columns are ignored, empty input gives empty output,
    and there is no shuffle. A task needs about 70 times the memory of its longest text, or a few
    hundred times if that text has no repeated words. See :meth:`Vocabulary.load` for the model.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    sc = docs.sparkSession.sparkContext
    model = sc.broadcast(PieceModel(Vocabulary.load(model_path), sharpness))
    passthrough = PassthroughColumns.of(docs, key, SAMPLE_FIELDS)
    seeded_df = passthrough.rows.withColumn(
        "seed", xxhash64(lit(seed), *passthrough.rows.columns[1:])
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for texts, *keys, seeds in (batch.columns for batch in batches):
            text_indices, sample_indices, ids, *scores = sample_paths(
                model.value, texts, seeds, samples
            )
            decoded_texts = decode_ids(model.value.vocabulary, ids)
            round_trip = [
                text == decoded
                for text, decoded in zip(
                    texts.take(text_indices).to_pylist(), decoded_texts
                )
            ]
            yield *(
                column.take(text_indices) for column in keys
            ), sample_indices, ids, *scores, round_trip

    return passthrough.named(
        map_slices(seeded_df, passthrough.schema, encode, LATTICE_SLICE_BYTES)
    )


def decode_pieces(ids: Column | str, model_path: str | None = None) -> Column:
    """Decode a column of piece ids to text.

    Null decodes to an empty string, control symbols are dropped, out-of-vocabulary ids decode as
    the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    spark = SparkSession.active()
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(Vocabulary.load(model_path))

    def decode(id_lists):
        return pa.array(decode_ids(vocabulary.value, id_lists), pa.string())

    return arrow_udf(decode, "string")(ids)


def decode_ids(vocabulary: Vocabulary, id_lists: pa.Array) -> list[str]:
    """Decode each list of piece ids to text."""
    values, offsets = from_list_array(id_lists)
    ids = values.fill_null(vocabulary.unknown_id).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown_id
    )
    data, piece_offsets = to_bytes(vocabulary.surfaces.take(ids))
    texts = from_bytes(data, piece_offsets[offsets]).to_pylist()
    return [text.decode(errors="replace").removeprefix(" ") for text in texts]


def sample_paths(
    model: PieceModel, texts: pa.Array, seeds: pa.Array, samples: int
) -> ColumnArrays:
    """Return the text index, sample index, ids, log-probability and log-inclusion of each sample.

    The searches for all texts run in lockstep so that their paths can be completed in one batch.
    """
    lattice = Lattice(model, texts)
    searches = [
        _BestFirstSearch(lattice, seed % 2**64, samples) for seed in seeds.to_pylist()
    ]
    sizes = np.diff(lattice.offsets)
    for _ in range(samples):
        prefixes = [search.begin() for search in searches]
        draws = [
            search.random.random(size, np.float32)
            for search, size in zip(searches, sizes)
        ]
        for search, path in zip(
            searches, lattice.complete(prefixes, np.concatenate(draws))
        ):
            search.finish(path)
    results = [
        (text_index, sample_index, path, log_prob, search.log_inclusion(log_prob))
        for text_index, search in enumerate(searches)
        for sample_index, (path, log_prob) in enumerate(search.found)
    ]
    text_indices, sample_indices, paths, log_probs, log_inclusions = map(
        list, zip(*results)
    )
    offsets = counts_to_offsets(np.array([len(path) for path in paths]))
    ids = to_list_array(lattice.pieces.take(np.concatenate(paths)), offsets)
    return text_indices, sample_indices, ids, log_probs, log_inclusions


@dataclass(order=True)
class _Branch:
    """The set of paths that start with ``prefix`` and whose next edge is not in ``barred``.

    ``cost`` is the negated maximum perturbed log-probability of these paths.
    """

    cost: float
    prefix: np.ndarray = field(compare=False)
    barred: tuple[int, ...] = field(compare=False)


class _BestFirstSearch:
    """Best-first search over the lattice paths of one text.

    The maximum perturbed score of a set of paths is Gumbel-distributed with the set's total
    log-probability as its location, and the argmax path is an exact sample from the set. Removing
    that path partitions the rest into one branch per position where another path can diverge.
    """

    def __init__(self, lattice: Lattice, seed: int, samples: int) -> None:
        self.random = np.random.default_rng(seed)
        self.found: list[tuple[np.ndarray, float]] = []
        self._lattice = lattice
        self._samples = samples
        self._frontier = [_Branch(-self.random.gumbel(), NO_EDGES, ())]
        self._branch: _Branch | None = None

    def begin(self) -> np.ndarray:
        """Pop the best branch and return a path prefix whose completions all belong to it."""
        self._branch = branch = (
            heapq.heappop(self._frontier) if self._frontier else None
        )
        if branch is None or not branch.barred:
            return NO_EDGES
        allowed_edges = self._options(branch.barred)
        perturbed = self._lattice.log_probs[allowed_edges] + self.random.gumbel(
            size=len(allowed_edges)
        )
        return np.append(branch.prefix, allowed_edges[perturbed.argmax()])

    def finish(self, path: np.ndarray) -> None:
        """Record the current branch's best path and push its sub-branches onto the frontier."""
        if (branch := self._branch) is None:
            return
        edge_log_probs = self._lattice.log_probs.take(path)
        self.found.append((path, edge_log_probs.sum()))
        prefix_len = len(branch.prefix)
        if prefix_len == len(path):
            return
        excluded_at_fork = (*branch.barred, path[prefix_len])
        with np.errstate(divide="ignore"):
            exponential_noise = self.random.standard_exponential(len(path) - prefix_len)
            perturbed = np.log(
                np.abs(np.expm1(edge_log_probs[prefix_len:])) / exponential_noise
            )
        fork_log_prob = np.logaddexp.reduce(
            self._lattice.log_probs[self._options(excluded_at_fork)]
        )
        perturbed[0] = fork_log_prob + self.random.gumbel()
        perturbed += (np.cumsum(edge_log_probs) - edge_log_probs)[prefix_len:]
        # Keep only the top k branches, since the search ends before it can pop any more.
        top_k = min(self._samples, len(perturbed))
        for step in np.argpartition(perturbed, -top_k)[-top_k:]:
            if perturbed[step] > -np.inf:
                # Truncated Gumbel: condition the same noise on staying below this path's score.
                cost = np.logaddexp(branch.cost, -perturbed[step])
                excluded_edges = (
                    (path[prefix_len + step],) if step else excluded_at_fork
                )
                heapq.heappush(
                    self._frontier,
                    _Branch(cost, path[: prefix_len + step], excluded_edges),
                )

    def log_inclusion(self, log_prob: float) -> float:
        """Return the log-probability that a path's perturbed score exceeds the best unsampled one."""
        if not self._frontier:
            return 0.0
        log_rate = log_prob + self._frontier[0].cost
        if log_rate < SMALL_LOG_RATE_THRESHOLD:
            return log_rate
        return math.log(
            -math.expm1(-math.exp(min(log_rate, -SMALL_LOG_RATE_THRESHOLD)))
        )

    def _options(self, excluded_edges: tuple[int, ...]) -> list[int]:
        return [
            edge
            for edge in self._lattice.siblings(excluded_edges[0])
            if edge not in excluded_edges
        ]
