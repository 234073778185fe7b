"""Token alignment between two tokenizers.

Vocabulary transfer and cross-tokenizer distillation need to know which tokens cover the same bytes.
Tokenizer A is a byte-level BPE model and B is a SentencePiece model. A *group* ends wherever a
token from each ends at the same byte offset, and those two tokens are *linked*.

Neither tokenizer produces tokens that span a word and the following space. Texts are therefore
split into chunks at those boundaries, and each distinct chunk is encoded and aligned only once per
bundle of texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    lit,
    split,
    split_part,
    struct,
    transform,
)

from coterie.llm import arrays
from coterie.llm.tasks import (
    ROW_BYTES,
    ColumnArrays,
    PassthroughColumns,
    iter_bundles,
    map_slices,
)
from coterie.llm.vocabulary import DEFAULT_MODEL, SPACE_MARK, Vocabulary
from coterie.llm.words import SPACE

DEFAULT_BYTE_MODEL = "byte_bpe_50k.json"
ALIGNMENT_FIELDS = "n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, links array<int>"
# A pair of ids is packed into one integer, with B's id in the lowest ID_BITS bits.
ID_BITS = 20
# Bytes of text encoded per bundle, and number of chunks per tokenizer call.
BUNDLE_BYTES = 16 << 20
CHUNKS_PER_CALL = 4096


def align_tokens(
    docs: DataFrame,
    a_path: str | None = None,
    b_path: str | None = None,
    *,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``n_a, n_b, n_groups, groups, pairs, links`` for each row.

    Both tokenizers encode the full ``text`` with a leading space and no special tokens; see
    :meth:`TokenizerPair.load` for the model files. ``groups`` serializes the ids of each group,
    e.g. ``1,2|7;3|8,9``, and can be parsed with :func:`token_groups`. ``pairs`` holds the distinct
    linked id pairs, packed as ``a << ID_BITS | b``, and ``links`` holds their counts in the text.

    A text has no tokens if it is null or empty, or if either encoding fails to round-trip, e.g.
    when it contains U+2581. Rows are processed independently, so duplicates and null ids pass
    through and empty input gives empty output. Other columns are ignored. No shuffle is needed, and
    each task holds ``BUNDLE_BYTES`` of text at a time, or one full text if that is larger.
    """
    broadcast_pair = docs.sparkSession.sparkContext.broadcast(
        TokenizerPair.load(a_path, b_path)
    )
    passthrough = PassthroughColumns.of(docs, keep, ALIGNMENT_FIELDS)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for bundle in iter_bundles(
            batches, BUNDLE_BYTES, lambda b: b.nbytes + ROW_BYTES * len(b)
        ):
            for batch, alignment in zip(
                bundle, broadcast_pair.value.align([batch["text"] for batch in bundle])
            ):
                yield *batch.columns[1:], *alignment

    return passthrough.named(
        map_slices(passthrough.rows, passthrough.schema, align_batches)
    )


def token_groups(groups: Column | str) -> Column:
    """Parse ``groups`` from :func:`align_tokens` into an array of structs of id arrays ``a, b``."""

    def parse_ids(group: Column, side: int) -> Column:
        return split(split_part(group, lit("|"), lit(side)), ",").cast("array<int>")

    group_strings = array_remove(split(groups, ";"), "")
    return transform(
        group_strings,
        lambda g: struct(parse_ids(g, 1).alias("a"), parse_ids(g, 2).alias("b")),
    )


@dataclass(frozen=True)
class _TokenizedChunks:
    """One tokenizer's output: token ``ids``, per-chunk ``offsets`` and token ``ends`` in bytes.

    Chunks that fail to round-trip have no tokens.
    """

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, offsets: np.ndarray, surfaces: pa.Array, chunks: pa.Array
    ) -> _TokenizedChunks:
        data, ends = arrays.to_bytes(surfaces.take(ids))
        is_lossless = pc.equal(arrays.from_bytes(data, ends.take(offsets)), chunks)
        shifts = arrays.to_bytes(chunks)[1] - ends.take(offsets)
        token_ends = ends[1:] + np.repeat(shifts[:-1], np.diff(offsets))
        return cls(ids, offsets, token_ends).only(
            is_lossless.to_numpy(zero_copy_only=False)
        )

    def only(self, chunk_mask: np.ndarray) -> _TokenizedChunks:
        counts = np.diff(self.offsets)
        token_mask = np.repeat(chunk_mask, counts)
        return _TokenizedChunks(
            self.ids[token_mask],
            arrays.counts_to_offsets(counts * chunk_mask),
            self.ends[token_mask],
        )


@dataclass(frozen=True, repr=False)
class TokenizerPair:
    """Both serialized tokenizer models, and the surface bytes of each of B's token ids."""

    a_model: str
    b_model: bytes
    b_surfaces: pa.Array

    @classmethod
    def load(
        cls, a_path: str | None = None, b_path: str | None = None
    ) -> TokenizerPair:
        """Load both models, by default from the ``TOKENIZER_DIR`` directory.

        A is a ``tokenizers`` file that uses only the byte-level pre-tokenizer regex. See
        :meth:`Vocabulary.load` for B. Only the calling process needs access to the files.
        """
        a_path = a_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_BYTE_MODEL)
        b_path = b_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        a_model = Path(a_path).read_text("utf-8")
        b_surfaces = Vocabulary.load(b_path).surfaces
        config = json.loads(a_model)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        alphabet = tokenizers.pre_tokenizers.ByteLevel.alphabet()
        has_all_bytes = config["model"]["vocab"].keys() >= set(alphabet)
        if config.get("normalizer") or not (is_byte_level and has_all_bytes):
            raise ValueError(
                f"{a_path} is not a byte-level model without normalisation"
            )
        if max(len(config["model"]["vocab"]), len(b_surfaces)) >= 1 << ID_BITS:
            raise ValueError(f"a vocabulary must have fewer than {1 << ID_BITS} ids")
        return cls(a_model, Path(b_path).read_bytes(), b_surfaces)

    def align(self, text_batches: list[pa.Array]) -> Iterator[ColumnArrays]:
        """Yield the :func:`align_tokens` output columns for each batch of texts."""
        chunks, offsets = zip(*map(_split_into_chunks, text_batches))
        encoded = pa.chunked_array(chunks).combine_chunks().dictionary_encode()
        chunk_indices = encoded.indices.to_numpy()
        unique_chunks = encoded.dictionary
        bounds = arrays.counts_to_offsets(np.array(list(map(len, chunks))))
        del chunks
        starts = range(0, max(len(unique_chunks), 1), CHUNKS_PER_CALL)
        alignments = (
            self._align_chunks(unique_chunks[start : start + CHUNKS_PER_CALL])
            for start in starts
        )
        columns = [pa.concat_arrays(parts) for parts in zip(*alignments)]
        for batch_offsets, (low, high) in zip(offsets, pairwise(bounds)):
            yield _assemble_alignments(chunk_indices[low:high], batch_offsets, *columns)

    def _align_chunks(self, chunks: pa.Array) -> list[pa.Array]:
        """Return each chunk's token counts for A and B, serialized groups and linked pairs."""
        a = self._encode_by_a(chunks)
        b = self._encode_by_b(chunks)
        in_both = (np.diff(a.offsets) > 0) & (np.diff(b.offsets) > 0)
        a, b = a.only(in_both), b.only(in_both)
        boundaries, a_last, b_last = np.intersect1d(
            a.ends, b.ends, True, return_indices=True
        )

        # Serialize each group as its A ids and then its B ids, each followed by a delimiter.
        codes = np.empty(len(a.ids) + len(b.ids), np.int64)
        a_positions = (
            np.arange(len(a.ids))
            + np.append(0, b_last + 1)[boundaries.searchsorted(a.ends)]
        )
        b_positions = (
            np.arange(len(b.ids)) + a_last[boundaries.searchsorted(b.ends)] + 1
        )
        codes[a_positions], codes[b_positions] = 3 * a.ids, 3 * b.ids
        codes[a_positions[a_last]] += 1
        codes[b_positions[b_last]] += 2
        data, ends = arrays.to_bytes(self._marked_ids.take(codes))
        pairs = a.ids[a_last] << ID_BITS | b.ids[b_last]
        return [
            pa.array(np.diff(a.offsets)),
            pa.array(np.diff(b.offsets)),
            arrays.from_bytes(data, ends.take(a.offsets + b.offsets)),
            arrays.to_list_array(pairs, a_last.searchsorted(a.offsets)),
        ]

    def _encode_by_a(self, chunks: pa.Array) -> _TokenizedChunks:
        """Encode with A, concatenating chunks at word ends for speed, then split by byte offset."""
        data, boundaries = arrays.to_bytes(chunks)
        can_merge = _build_word_end_table()[
            data.take(boundaries[1:-1] - 2), data.take(boundaries[1:-1] - 1)
        ]
        merged = arrays.from_bytes(
            data, np.delete(boundaries, 1 + np.flatnonzero(can_merge))
        )
        texts = merged.cast(pa.large_string()).to_pylist()
        encoded = self._a.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encoded), np.int64
        )
        offsets = arrays.to_bytes(self._a_surfaces.take(ids))[1].searchsorted(
            boundaries
        )
        return _TokenizedChunks.of(ids, offsets, self._a_surfaces, chunks)

    def _encode_by_b(self, chunks: pa.Array) -> _TokenizedChunks:
        texts = (
            pc.binary_replace_slice(chunks, 0, 1, b"")
            .cast(pa.large_string())
            .to_pylist()
        )
        encoded = self._b.encode(texts, num_threads=1)
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        offsets = arrays.counts_to_offsets(np.fromiter(map(len, encoded), np.int64))
        return _TokenizedChunks.of(ids, offsets, self.b_surfaces, chunks)

    @cached_property
    def _a(self) -> tokenizers.Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self.a_model)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.b_model)

    @cached_property
    def _a_surfaces(self) -> pa.Array:
        """Surface bytes of A's ids. A stores non-printable bytes as code points from U+0100 up."""
        escaped_bytes = [
            byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
        ]
        to_byte = dict(enumerate(escaped_bytes, 256))
        tokens = map(self._a.id_to_token, range(self._a.get_vocab_size()))
        surfaces = (
            (token or "").translate(to_byte).encode("latin-1", "ignore")
            for token in tokens
        )
        return pa.array(surfaces, pa.large_binary())

    @cached_property
    def _marked_ids(self) -> pa.Array:
        ids = range(max(len(self._a_surfaces), len(self.b_surfaces)))
        return pa.array(
            [f"{token_id}{sep}" for token_id in ids for sep in ",|;"], pa.large_binary()
        )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each text and split where a space follows a word. Skip empty texts."""
    is_nonempty = pc.binary_length(texts).to_numpy() > 0
    data, text_offsets = arrays.to_bytes(texts.filter(is_nonempty), before=b" ")
    spaces = np.flatnonzero(data[2:] == SPACE)
    ends_word = _build_word_end_table()[data.take(spaces), data.take(spaces + 1)]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[ends_word] + 2] = is_boundary[text_offsets] = True
    # B adds the leading space only to non-empty input, so keep a trailing space with its word.
    is_boundary[text_offsets[1:] - 1] = False
    boundaries = np.flatnonzero(is_boundary)
    offsets = boundaries.searchsorted(text_offsets).take(
        arrays.counts_to_offsets(is_nonempty)
    )
    return arrays.from_bytes(data, boundaries), offsets


@cache
def _build_word_end_table() -> np.ndarray:
    """Map a character's last two bytes to whether both tokenizers treat it as non-whitespace."""
    table = np.ones((256, 256), bool)
    for character in (SPACE_MARK, *filter(str.isspace, map(chr, range(0x3001)))):
        *leading_bytes, last_byte = character.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = False
    return table


def _assemble_alignments(
    chunk_indices: np.ndarray,
    offsets: np.ndarray,
    a_lengths: pa.Array,
    b_lengths: pa.Array,
    groups: pa.Array,
    pairs: pa.Array,
) -> ColumnArrays:
    """Combine per-chunk alignments, looked up by ``chunk_indices``, into per-text results."""
    a_counts = a_lengths.to_numpy().take(chunk_indices)
    is_lossless = arrays.reduce_rows(np.minimum, a_counts, offsets) > 0
    n_a = arrays.reduce_rows(np.add, a_counts, offsets) * is_lossless
    n_b = (
        arrays.reduce_rows(np.add, b_lengths.to_numpy().take(chunk_indices), offsets)
        * is_lossless
    )
    sizes = np.diff(offsets)
    chunk_indices = chunk_indices[np.repeat(is_lossless, sizes)]
    offsets = arrays.counts_to_offsets(sizes * is_lossless)

    data, ends = arrays.to_bytes(groups.take(chunk_indices))
    serialized_groups = pc.binary_slice(
        arrays.from_bytes(data, ends.take(offsets)), 0, -1
    )
    pair_offsets = pairs.offsets.to_numpy()
    starts = pair_offsets.take(chunk_indices)
    counts = pair_offsets.take(chunk_indices + 1) - starts
    n_groups = arrays.reduce_rows(np.add, counts, offsets)
    row_prefixes = np.arange(len(sizes) + 1) << 2 * ID_BITS
    linked_pairs = pairs.values.to_numpy().take(arrays.concat_ranges(starts, counts))
    unique_keys, link_counts = np.unique(
        np.repeat(row_prefixes[:-1], n_groups) | linked_pairs, return_counts=True
    )
    row_offsets = unique_keys.searchsorted(row_prefixes)
    list_values = (unique_keys & (1 << 2 * ID_BITS) - 1, link_counts.astype(np.int32))
    return (
        n_a,
        n_b,
        n_groups,
        serialized_groups,
        *(arrays.to_list_array(values, row_offsets) for values in list_values),
    )
