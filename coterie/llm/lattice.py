"""Segmentation lattices: every way to split a text into pieces, weighted by probability.

A text is split into words between any two bytes that are never adjacent within a piece. Its lattice
is then the concatenation of its word lattices, so a batch needs only one lattice per distinct word.
Processing is vectorized across words, one byte position at a time. Long words, such as gene
sequences, are split into blocks, so the block size bounds the number of these steps for any text.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from coterie.llm.arrays import (
    from_bytes,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_bytes,
)
from coterie.llm.vocabulary import Vocabulary

# This byte never occurs in valid UTF-8, so no piece can match across it.
WORD_END = b"\xff"
NO_EDGE = -1
# Must exceed the length of the longest piece.
BLOCK_BYTES = 256
# BPE models do not store frequencies, so they are estimated from each piece's merge rank using
# Zipf's law with this offset.
ZIPF_OFFSET = 10


class PieceModel:
    """A unigram model that weights each segmentation by the product of its piece weights."""

    def __init__(self, vocabulary: Vocabulary, sharpness: float) -> None:
        self.vocabulary = vocabulary
        ranks = np.full(len(vocabulary.surfaces), len(vocabulary.surfaces))
        for piece, piece_id in vocabulary.pieces.items():
            ranks[piece_id] = vocabulary.ranks[piece]
        frequencies = 1 / (ranks + ZIPF_OFFSET)
        self.log_weights = sharpness * np.log(frequencies / frequencies.sum())
        self.lengths = np.diff(to_bytes(vocabulary.surfaces)[1]).astype(np.int32)

    def pieces_at(
        self, data: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces starting at each position, longest first, and the count per position.

        Falls back to the single-byte piece where nothing matches.
        """
        children, row_offsets, matches, offsets = self._trie
        deepest = np.zeros(len(positions), children.dtype)
        active = np.arange(len(positions))
        nodes = deepest.copy()
        while len(active):
            nodes = children.take(row_offsets.take(nodes) + data.take(positions))
            matched = np.flatnonzero(nodes != 0)
            active = active.take(matched)
            positions = positions.take(matched) + 1
            nodes = nodes.take(matched)
            deepest[active] = nodes
        counts = np.diff(offsets).take(deepest)
        return matches.take(concat_ranges(offsets.take(deepest), counts)), counts

    def joins(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that occur within at least one piece."""
        return self._neighbours.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    @cached_property
    def _neighbours(self) -> np.ndarray:
        table = np.zeros(1 << 16, bool)
        pieces = map(str.encode, self.vocabulary.pieces)
        table[list({a << 8 | b for piece in pieces for a, b in pairwise(piece)})] = True
        return table

    @cached_property
    def _trie(self) -> tuple[np.ndarray, ...]:
        """The byte transition table, each node's row offset, and its prefix matches with offsets.

        All leaves share one empty row.
        """
        ids = {
            piece.encode(): piece_id
            for piece, piece_id in self.vocabulary.pieces.items()
        }
        prefixes = {piece[:end] for piece in ids for end in range(len(piece) + 1)}
        prefixes = sorted(prefixes | {bytes([byte]) for byte in range(WORD_END[0])})
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = sorted({nodes[prefix[:-1]] for prefix in prefixes})
        row_offsets = np.zeros(len(nodes), np.int64)
        row_offsets[parents] = np.arange(1, len(parents) + 1) << 8
        children = np.zeros(len(parents) + 1 << 8, np.min_scalar_type(len(nodes)))
        matches, counts = [], [0]
        for prefix in prefixes[1:]:
            children[row_offsets[nodes[prefix[:-1]]] + prefix[-1]] = nodes[prefix]
            match_ids = [
                ids[prefix[:end]]
                for end in range(len(prefix), 0, -1)
                if prefix[:end] in ids
            ]
            matches += match_ids or [self.vocabulary.byte_ids[prefix[0]]]
            counts.append(len(match_ids) or 1)
        return (
            children,
            row_offsets,
            np.array(matches, np.int32),
            counts_to_offsets(np.array(counts)),
        )


class Lattice:
    """Segmentation lattices for a batch of texts.

    Attributes:
        offsets: The byte offsets of each text. Non-empty texts are prefixed with a space.
        pieces: The piece id of each edge.
        log_probs: The log-probability of taking each edge, conditional on reaching its start node.
    """

    def __init__(self, model: PieceModel, texts: pa.Array) -> None:
        prefixed = [
            text and b" " + text for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data, self.offsets = to_bytes(pa.array(prefixed, pa.large_binary()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~model.joins(data)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries).dictionary_encode()
        first_edges, dict_offsets = self._build(model, words.dictionary)
        dict_offsets = dict_offsets.take(words.indices.to_numpy())
        lengths = np.diff(boundaries)
        is_long = lengths > BLOCK_BYTES
        self._word_starts = boundaries[:-1][~is_long]
        self._word_edges = first_edges.take(dict_offsets[~is_long])
        self._long_places = concat_ranges(boundaries[:-1][is_long], lengths[is_long])
        self._long_edges = first_edges.take(
            concat_ranges(dict_offsets[is_long], lengths[is_long])
        )

    def siblings(self, edge: int) -> range:
        """Return all edges with the same start node as ``edge``, including itself."""
        node = np.searchsorted(self._node_edges, edge, "right")
        return range(*self._node_edges[node - 1 : node + 1])

    def complete(
        self, prefixes: list[np.ndarray], draws: np.ndarray
    ) -> list[np.ndarray]:
        """Sample a full path for each text, continuing from its given prefix of edges.

        ``draws`` holds one uniform random number per byte, used to sample the edge starting there.
        """
        path_edges = np.full(self.offsets[-1], NO_EDGE, np.int32)
        for start, edges in zip(self.offsets, prefixes):
            if len(edges):
                path_edges[start + counts_to_offsets(self._lengths[edges])[:-1]] = edges

        def sample_edges(positions: np.ndarray, first_edges: np.ndarray) -> np.ndarray:
            edges = first_edges.copy()
            candidates = first_edges
            active = np.arange(len(positions))
            residuals = draws.take(positions)
            while len(active):
                residuals -= self._shares.take(candidates)
                pending = np.flatnonzero(residuals >= 0)
                active = active.take(pending)
                residuals = residuals.take(pending)
                candidates = candidates.take(pending) + 1
                edges[active] = candidates
            fixed_edges = path_edges.take(positions)
            return np.where(fixed_edges == NO_EDGE, edges, fixed_edges)

        positions, edges = self._word_starts, self._word_edges
        while len(positions):
            path_edges[positions] = edges = sample_edges(positions, edges)
            next_edges = self._following.take(edges)
            pending = np.flatnonzero(next_edges != NO_EDGE)
            positions, edges = positions.take(pending) + self._lengths.take(
                edges.take(pending)
            ), next_edges.take(pending)
        # For long words, sample an edge at every byte, then find the positions the path visits.
        edges = sample_edges(self._long_places, self._long_edges)
        visited = _find_reachable_positions(self._lengths.take(edges))
        path_edges[self._long_places.take(visited)] = edges.take(visited)
        positions = np.flatnonzero(path_edges != NO_EDGE)
        return np.split(
            path_edges.take(positions), np.searchsorted(positions, self.offsets[1:-1])
        )

    def _build(
        self, model: PieceModel, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build lattices for distinct words. Return each byte's first edge and the word starts."""
        data, offsets = to_bytes(words, after=WORD_END)
        # Sort nodes by distance to the end of their block, so each distance is a contiguous slice.
        distances = np.repeat(offsets[1:] - 2, np.diff(offsets)) - np.arange(len(data))
        distances = (np.fmod(distances, BLOCK_BYTES) + 1).astype(np.uint16)
        nodes_per_distance = np.bincount(distances)
        nodes = np.argsort(distances, kind="stable")[len(words) :]

        self.pieces, counts = model.pieces_at(data, nodes)
        self._node_edges = edge_offsets = counts_to_offsets(counts)
        self._lengths = model.lengths.take(self.pieces)
        targets = np.repeat(nodes, counts) + self._lengths
        self.log_probs = model.log_weights.take(self.pieces)
        first_edges, edge_counts = np.full((2, len(data)), NO_EDGE, np.int32)
        first_edges[nodes], edge_counts[nodes] = edge_offsets[:-1], counts
        backward_log_weights = self._weigh_block_starts(
            offsets, first_edges, edge_counts
        )
        for low, high in pairwise(counts_to_offsets(nodes_per_distance[1:]).tolist()):
            edges = slice(edge_offsets[low], edge_offsets[high])
            self.log_probs[edges] += backward_log_weights.take(targets[edges])
            totals = np.logaddexp.reduceat(
                self.log_probs[edges], edge_offsets[low:high] - edge_offsets[low]
            )
            backward_log_weights[nodes[low:high]] = totals
        self.log_probs -= np.repeat(backward_log_weights.take(nodes), counts)
        self._shares = np.exp(self.log_probs, dtype=np.float32)
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._shares[edge_offsets[1:] - 1] = np.inf

        self._following = first_edges.take(targets)
        return first_edges, offsets[:-1]

    def _weigh_block_starts(
        self, offsets: np.ndarray, first_edges: np.ndarray, edge_counts: np.ndarray
    ) -> np.ndarray:
        """Return the log weight of all paths from each block entry position to the word's end.

        Blocks are numbered from the end of the word. Each is reduced independently to a small
        transfer matrix of path weights from its entry positions to those of the next block. These
        matrices are then chained.
        """
        log_weights = np.zeros(len(first_edges))
        blocks_per_word = (np.diff(offsets) - 2) // BLOCK_BYTES
        block_numbers = concat_ranges(np.ones_like(blocks_per_word), blocks_per_word)
        starts = (
            np.repeat(offsets[1:] - 1, blocks_per_word) - block_numbers * BLOCK_BYTES
        )
        if not len(starts):
            return log_weights
        longest_edges = first_edges.take(starts[:, None] + np.arange(BLOCK_BYTES))
        max_length = int(self._lengths.take(longest_edges).max())
        # Ring buffers hold each recent position's log weight and distribution over block exits.
        totals = np.zeros((len(starts), max_length))
        exit_probs = np.tile(
            np.roll(np.eye(max_length), BLOCK_BYTES, axis=0), (len(starts), 1, 1)
        )
        for pos in reversed(range(BLOCK_BYTES)):
            counts = edge_counts.take(starts + pos)
            edges = concat_ranges(first_edges.take(starts + pos), counts)
            targets = (
                offsets_to_row_indices(counts_to_offsets(counts)),
                (pos + self._lengths.take(edges)) % max_length,
            )
            path_log_weights = self.log_probs.take(edges) + totals[targets]
            total = np.logaddexp.reduceat(
                path_log_weights, counts_to_offsets(counts)[:-1]
            )
            edge_probs = np.zeros_like(totals)
            edge_probs[targets] = np.exp(path_log_weights - total.take(targets[0]))
            totals[:, pos % max_length] = total
            exit_probs[:, pos % max_length] = (edge_probs[:, None] @ exit_probs)[:, 0]
        with np.errstate(divide="ignore"):
            transfers = np.log(exit_probs) + totals[:, :, None]
        for start, transfer in zip(starts.tolist(), transfers):
            # The only exit from a word's last block is the word's end, where the log weight is 0.
            exit_weights = log_weights[
                start + BLOCK_BYTES : start + BLOCK_BYTES + max_length
            ]
            entry_weights = np.logaddexp.reduce(
                transfer[:, : len(exit_weights)] + exit_weights, axis=1
            )
            log_weights[start : start + max_length] = entry_weights
        return log_weights


def _find_reachable_positions(steps: np.ndarray) -> np.ndarray:
    """Return the positions reached from 0 by following ``steps``, using pointer doubling."""
    jumps = np.append(np.arange(len(steps)) + steps, len(steps))
    visited = np.zeros(1, np.int64)
    while visited[-1] < len(steps):
        visited = np.concatenate([visited, jumps.take(visited)])
        jumps = jumps.take(jumps)
    return visited[visited < len(steps)]
