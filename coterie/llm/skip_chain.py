"""Skip-chain CRF graphs for tagging personal data that has no fixed format.

Chain edges link adjacent tokens, and skip edges link identical or similar tokens in a document at
any distance (Sutton and McCallum, "Collective segmentation and labeling of distant entities in
information extraction", 2004). Skip edges form a star whose hub is the first mention that follows a
cue word, falling back to the first mention. The hub averages the messages from its repeats, so a
name introduced once is tagged everywhere, but frequency alone does not make a word a name.

A token becomes a variable if its shape is distinctive (such as a capital or digit), if it is next
to an assignment or joining symbol, if it is within two tokens after a cue word, or if it is
identical or similar to such a token in the same document, ignoring case.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa

from coterie.llm.arrays import run_start_mask, counts_to_offsets, offsets_to_row_indices
from coterie.llm.lexicon import (
    FREQUENCY_BAND_THRESHOLDS,
    LAST_CUE_CLASS,
    WORD_CLASSES,
    WordFrequencies,
    get_word_classes,
)
from coterie.llm.patterns import Span
from coterie.llm.random_field import UNLABELLED, FieldGraph, RandomField
from coterie.llm.words import ALPHANUMERIC_TABLE, Words, split_words

LABELS = ("other", "person", "secret", "identifier")
# Span kind for ambiguous annotations, which count as neither positive nor negative in training.
UNSURE = "unsure"

# Character-class bit flags for the bytes in a token and in the gap between two tokens.
LOWER, UPPER, DIGIT, WIDE = 1, 2, 4, 8
BLANK = 1
NEWLINE = 2
STOP = 4
ASSIGN = 8
JOIN = 16
OTHER = 32
GAP_BITS = {" \t": BLANK, "\n\r\v\f": NEWLINE, ".!?": STOP, ":=": ASSIGN, "-_/+@": JOIN}
# UTF-8 lead byte of typographic quotes, dashes, arrows and other symbols.
SIGNS_LEAD_BYTE = 0xE2
# A token's form combines its bit flags with an initial-capital flag.
FORMS, GAPS = 32, 64
# A token's coarse shape ("look") is one of: plain, has a capital, has a digit, or all non-ASCII.
PLAIN, LOOKS = 0, 4
LENGTH_BIN_EDGES = (1, 2, 3, 4, 6, 8, 12, 16, 24)
# Cardinality of each attribute. The last three are word classes of the token and the two before it.
ATTRIBUTE_CARDINALITIES = {
    "form": FORMS,
    "look": LOOKS,
    "next_look": LOOKS,
    "previous_look": LOOKS,
    "length": len(LENGTH_BIN_EDGES) + 1,
    "band": len(FREQUENCY_BAND_THRESHOLDS) + 1,
    "is_repeat": 2,
    "gap_before": GAPS,
    **dict.fromkeys(["own", "previous", "earlier"], len(WORD_CLASSES) + 1),
}
# Each template defines one feature per combination of its attribute values.
FEATURE_TEMPLATES = (
    ("is_repeat",),
    ("form", "length", "is_repeat"),
    ("look", "band", "is_repeat"),
    ("look", "own", "next_look"),
    ("look", "previous"),
    ("look", "previous", "previous_look"),
    ("look", "previous", "gap_before"),
    ("look", "previous", "length"),
    ("look", "previous", "earlier"),
    ("previous", "gap_before"),
)
# Three chain edge types by gap (blank, joining symbol, other) and two skip edge types (identical,
# similar). A blank between a plain and a non-plain token counts as other.
NUM_EDGE_TYPES = 5
MIN_REPEAT_BYTES = 3
# Tokens are similar if they share a prefix of this many bytes.
STEM_PREFIX_BYTES = 5


@dataclass(frozen=True)
class SkipChain:
    """The skip-chain graph for a batch of texts.

    Attributes:
        words: All tokens.
        tokens: The token index of each variable.
        owners: The text index of each variable.
        continues: Whether a variable can extend the previous variable's mention.
        graph: The variables and edges.
    """

    words: Words
    tokens: np.ndarray
    owners: np.ndarray
    continues: np.ndarray
    graph: FieldGraph

    @classmethod
    def of(cls, texts: pa.Array, frequencies: WordFrequencies) -> SkipChain:
        """Build the graph in time and space linear in the number of tokens."""
        words = split_words(texts, ALPHANUMERIC_TABLE)
        forms, gaps = _extract_forms_and_gaps(words)
        shapes = _get_coarse_shapes(forms)
        classes = get_word_classes(words.hashes)
        text_indices = offsets_to_row_indices(words.offsets)
        follows_cue = _follows_cue(classes, text_indices)
        is_linkable = words.ends - words.starts >= MIN_REPEAT_BYTES
        is_linkable &= classes <= LAST_CUE_CLASS
        has_adjacent_symbol = (
            (gaps[:-1] & ASSIGN > 0) | (gaps[:-1] == JOIN) | (gaps[1:] == JOIN)
        )
        is_candidate = (shapes != PLAIN) | has_adjacent_symbol | follows_cue
        tokens = _include_repeated_tokens(
            words, text_indices, is_candidate, is_linkable
        )
        text_indices = text_indices.take(tokens)

        gaps_before = gaps.take(tokens)
        is_chained = np.diff(tokens + text_indices, prepend=-2) == 1
        has_similar_shape = ~run_start_mask(shapes.take(tokens) == PLAIN)
        chain_types = np.select(
            [has_similar_shape & (gaps_before == BLANK), gaps_before == JOIN], [0, 1], 2
        )
        chain_targets = (
            np.flatnonzero(is_chained & (chain_types == edge_type))
            for edge_type in range(3)
        )
        chain_edges = [np.array([targets - 1, targets]) for targets in chain_targets]
        edge_weights = [np.ones(edges.shape[1]) for edges in chain_edges]
        skip_edges = _build_skip_edges(
            words, tokens, text_indices, is_linkable[tokens], follows_cue[tokens]
        )
        is_repeat = np.zeros(len(tokens), np.uint8)
        for hubs, repeats in skip_edges:
            edge_weights.append(1 / np.bincount(hubs).take(hubs))
            is_repeat[repeats] = ~follows_cue.take(tokens.take(repeats))

        attributes = _extract_local_attributes(
            words, tokens, text_indices, forms, gaps, classes
        )
        attributes |= {
            "band": frequencies.bands_of(words.hashes.take(tokens)),
            "is_repeat": is_repeat,
        }
        # Directly after a cue word, ignore the cue's shape and the token that precedes it.
        for name in ("previous_look", "earlier"):
            attributes[name][
                (attributes["previous"] > 0) & (attributes["previous"] < LAST_CUE_CLASS)
            ] = 0
        # A repeat without a cue gets its label from the other mentions, not from its local context.
        for name in (
            "next_look",
            "previous_look",
            "gap_before",
            "own",
            "previous",
            "earlier",
        ):
            attributes[name][is_repeat > 0] = 0
        graph = FieldGraph(
            _encode_features(attributes),
            np.concatenate(chain_edges + skip_edges, axis=1),
            counts_to_offsets(np.array(list(map(len, edge_weights)))),
            np.concatenate(edge_weights, dtype=np.float32),
        )
        return cls(words, tokens, text_indices, is_chained & (chain_types < 2), graph)

    def labels_from(self, spans: list[list[Span]]) -> np.ndarray:
        """Return the label of each variable, given the spans of each text."""
        starts, _ = self.words.spans(self.tokens)
        labels = np.zeros(len(self.tokens), np.int64)
        bounds = np.searchsorted(self.owners, np.arange(len(spans) + 1))
        for low, high, text_spans in zip(bounds, bounds[1:], spans):
            for span in text_spans:
                first, end = low + np.searchsorted(
                    starts[low:high], [span.start, span.end]
                )
                labels[first:end] = (
                    UNLABELLED if span.kind == UNSURE else LABELS.index(span.kind)
                )
        return labels

    def spans_from(self, marginals: np.ndarray, threshold: float) -> list[list[Span]]:
        """Return each text's spans of same-label tokens with probability at least ``threshold``."""
        confidences = marginals.max(axis=0)
        labels = np.where(confidences >= threshold, marginals.argmax(axis=0), 0)
        tagged = np.flatnonzero(labels)
        spans: list[list[Span]] = [[] for _ in self.words.counts]
        starts, ends = (
            bounds.tolist() for bounds in self.words.spans(self.tokens.take(tagged))
        )
        for variable, start, end in zip(tagged, starts, ends):
            text_spans = spans[self.owners[variable]]
            confidence = float(confidences[variable])
            if self.continues[variable] and labels[variable] == labels[variable - 1]:
                _, start, _, prev_confidence = text_spans.pop()
                confidence = min(confidence, prev_confidence)
            text_spans.append(Span(LABELS[labels[variable]], start, end, confidence))
        return spans


def create_uniform_field() -> RandomField:
    """Return a zero-weight CRF sized for this graph, in which all labels are equally likely."""
    num_features = sum(
        math.prod(ATTRIBUTE_CARDINALITIES[name] for name in template)
        for template in FEATURE_TEMPLATES
    )
    return RandomField(
        np.zeros((len(LABELS), num_features), np.float32),
        np.zeros((NUM_EDGE_TYPES, len(LABELS), len(LABELS)), np.float32),
    )


def _extract_forms_and_gaps(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's form, and the flags of the gap before each token and after the last."""
    boundaries = np.column_stack([words.starts, words.ends]).ravel()
    flags = np.bitwise_or.reduceat(
        _build_byte_flag_table().take(words.data), boundaries
    )
    is_capitalized = _build_uppercase_table().take(words.heads.astype(np.uint16))
    gaps = np.insert(flags[1::2], 0, NEWLINE)
    gaps[words.offsets] = NEWLINE
    forms = flags[0::2] + is_capitalized * np.uint8(FORMS // 2)
    forms[(forms == WIDE) & (words.heads.astype(np.uint8) == SIGNS_LEAD_BYTE)] = 0
    return forms, gaps


def _get_coarse_shapes(forms: np.ndarray) -> np.ndarray:
    all_forms = np.arange(FORMS)
    conditions = [
        all_forms & DIGIT > 0,
        (all_forms & UPPER > 0) | (all_forms >= FORMS // 2),
        all_forms == WIDE,
    ]
    return np.select(conditions, [2, 1, 3]).astype(np.uint8).take(forms)


def _follows_cue(classes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens within two positions after a cue word in the same text."""
    is_cue = (classes > 0) & (classes <= LAST_CUE_CLASS)
    follows_cue = np.zeros(len(classes), bool)
    for lag in (1, 2):
        follows_cue[lag:] |= is_cue[:-lag] & (text_indices[lag:] == text_indices[:-lag])
    return follows_cue


def _include_repeated_tokens(
    words: Words,
    text_indices: np.ndarray,
    is_candidate: np.ndarray,
    is_linkable: np.ndarray,
) -> np.ndarray:
    """Return the indices of candidate tokens and all tokens linked to them by skip edges."""
    linkable = np.flatnonzero(is_linkable)
    has_stem = (words.ends - words.starts).take(linkable) >= STEM_PREFIX_BYTES
    keys = np.where(
        has_stem, words.stems(linkable, STEM_PREFIX_BYTES), words.hashes.take(linkable)
    )
    groups, _ = pd.factorize(keys.view(np.int64) + text_indices.take(linkable))
    is_candidate[linkable] = (
        np.bincount(groups, is_candidate.take(linkable)).take(groups) > 0
    )
    return np.flatnonzero(is_candidate)


def _extract_local_attributes(
    words: Words,
    tokens: np.ndarray,
    text_indices: np.ndarray,
    forms: np.ndarray,
    gaps: np.ndarray,
    classes: np.ndarray,
) -> dict[str, np.ndarray]:
    """Return the attributes of each variable's token and its neighbours."""
    positions = tokens - words.offsets.take(text_indices)
    lengths = (words.ends - words.starts).take(tokens)
    gaps_before = gaps.take(tokens)
    gaps_after = gaps.take(tokens + 1)
    return {
        "form": forms.take(tokens),
        "look": _get_coarse_shapes(forms.take(tokens)),
        "next_look": _get_coarse_shapes(forms.take(tokens + 1, mode="clip"))
        * (gaps_after == BLANK),
        "previous_look": _get_coarse_shapes(forms.take(tokens - 1, mode="clip"))
        * (positions > 0),
        "length": np.searchsorted(LENGTH_BIN_EDGES, lengths),
        "gap_before": gaps_before,
    } | {
        name: classes.take(tokens - lag, mode="clip") * (positions >= lag)
        for lag, name in enumerate(["own", "previous", "earlier"])
    }


def _encode_features(attributes: dict[str, np.ndarray]) -> np.ndarray:
    features = np.empty((len(FEATURE_TEMPLATES), len(attributes["form"])), np.uint16)
    offset = 0
    for row, template in zip(features, FEATURE_TEMPLATES):
        shape = [ATTRIBUTE_CARDINALITIES[name] for name in template]
        row[:] = offset + np.ravel_multi_index(
            [attributes[name] for name in template], shape
        )
        offset += math.prod(shape)
    return features


def _build_skip_edges(
    words: Words,
    tokens: np.ndarray,
    text_indices: np.ndarray,
    is_linkable: np.ndarray,
    follows_cue: np.ndarray,
) -> list[np.ndarray]:
    """Link identical tokens to their hub, then link hubs that share a stem to a common hub."""

    def build_stars(
        variables: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        groups, _ = pd.factorize(keys.view(np.int64) + text_indices.take(variables))
        is_first = np.diff(np.maximum.accumulate(groups), prepend=-1) > 0
        hubs = variables[is_first]
        return hubs, np.array([hubs.take(groups[~is_first]), variables[~is_first]])

    ranked = np.concatenate(
        [np.flatnonzero(is_linkable & (follows_cue == flag)) for flag in (1, 0)]
    )
    hubs, exact_edges = build_stars(ranked, words.hashes.take(tokens.take(ranked)))
    hubs_with_stem = hubs[
        (words.ends - words.starts).take(tokens.take(hubs)) >= STEM_PREFIX_BYTES
    ]
    _, stem_edges = build_stars(
        hubs_with_stem, words.stems(tokens.take(hubs_with_stem), STEM_PREFIX_BYTES)
    )
    return [exact_edges, stem_edges]


@cache
def _build_byte_flag_table() -> np.ndarray:
    def classify_char(char: str) -> int:
        if not char.isascii():
            return WIDE
        if char.isalnum():
            return LOWER if char.islower() else UPPER if char.isupper() else DIGIT
        return next((bit for chars, bit in GAP_BITS.items() if char in chars), OTHER)

    return np.array([classify_char(chr(byte)) for byte in range(256)], np.uint8)


@cache
def _build_uppercase_table() -> np.ndarray:
    """Build a lookup table of one- and two-byte capitals, indexed by a token's first two bytes."""
    table = np.zeros((256, 256), bool)
    for letter in filter(str.isupper, map(chr, range(0x800))):
        first, *second = letter.encode()
        table[second or slice(None), first] = True
    return table.ravel()
