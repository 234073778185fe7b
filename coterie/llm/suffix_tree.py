"""A probabilistic suffix tree over words (Ron, Singer and Tishby, "The power of amnesia", 1996).

The tree is stored as n-gram tables, one layer per length. An n-gram has two roles: it stores the
conditional probability of its last word, and it may be a state, a context that the tree predicts
from. A state lists its frequent successors and backs off to the next shorter state for all other
words.

Both roles are also stored as deltas from the next shorter state. A text's log-probability is then
a plain sum over its n-grams, so lookups can run on any partition and in any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from coterie.llm.arrays import FIRST_MULTIPLIER, GOLDEN_RATIO_64, mix64
from coterie.plans.joins import lookup
from coterie.plans.scratch import save, temporary_tables

# Smoothing subtracts DISCOUNT from each successor's count and adds PRIOR_DRAWS pseudo-counts,
# distributed according to the shorter context.
DISCOUNT = 1.0
PRIOR_DRAWS = 8.0


@dataclass(frozen=True)
class NgramLayer:
    """The frequent n-grams of one length.

    Attributes:
        length: The number of words in each n-gram.
        size: The number of n-grams.
        sequences: Each n-gram's ``key`` and ``count``, the conditional probability of its last word
            (``chance``), and the ``depth`` of the state that predicts it.
        steps: Rows of ``key, count, gain, depth``: the deltas that each occurrence of an n-gram, or
            of a context that is a state, adds to a text's log10 probability and total depth.
    """

    length: int
    size: int
    sequences: DataFrame
    steps: DataFrame

    @classmethod
    def root(cls, word_counts: DataFrame, size: int, normaliser: int) -> NgramLayer:
        """Build the unigram layer from ``size`` rows of ``key, count``."""
        probability_sql = f"(count + 1) / {normaliser}D AS chance"
        sequences = word_counts.selectExpr(
            "key", "count", probability_sql, "0 AS depth"
        )
        steps = sequences.selectExpr("key", "count", "0D AS gain", "depth").limit(0)
        return cls(1, size, sequences, steps)

    def grown(self, ngrams: DataFrame, min_divergence: float) -> NgramLayer:
        """Build the next layer from its n-grams, given as ``key, context, suffix, count``.

        ``context`` is the key of an n-gram without its last word, ``suffix`` without its first.
        A context becomes a state if its count times its Kullback-Leibler divergence from its
        suffix is at least ``min_divergence`` per listed successor.
        """
        suffix_lookup = self.sequences.selectExpr(
            "key AS suffix", "chance AS inherited", "depth"
        )
        context_lookup = self.sequences.selectExpr("key AS context", "count AS total")
        smoothed_sql = f"(count - {DISCOUNT}D + {PRIOR_DRAWS}D * inherited) / (total + {PRIOR_DRAWS}D)"
        joined = lookup(
            lookup(ngrams, suffix_lookup, "suffix"), context_lookup, "context"
        )
        with temporary_tables(ngrams.sparkSession) as keep:
            candidates = save(
                joined.withColumn("smoothed", expr(smoothed_sql)),
                "listed",
                n="count(*)",
            )
            states = keep(
                save(self._states(candidates.rows, min_divergence), "states")
            ).rows
            backoffs = states.selectExpr("key AS context", "gain AS log_backoff")
            layer_df = lookup(candidates.rows, backoffs, "context", "left").selectExpr(
                "key",
                "count",
                "IF(log_backoff IS NULL, inherited, smoothed) AS chance",
                f"IF(log_backoff IS NULL, depth, {self.length}) AS depth",
                "log10(smoothed / inherited) - log_backoff AS gain",
            )
            layer_df = keep(save(layer_df, "layer")).rows
        successors = layer_df.filter("gain IS NOT NULL").selectExpr(
            "key", "count", "gain", "0 AS depth"
        )
        return NgramLayer(
            self.length + 1,
            candidates.metrics["n"],
            layer_df.drop("gain"),
            successors.union(states),
        )

    def _states(self, candidates: DataFrame, min_divergence: float) -> DataFrame:
        """Return the ``steps`` rows for the contexts that meet the divergence threshold."""
        contexts = candidates.groupBy("context", "total", "depth").agg(
            expr("count(*) AS successors"),
            expr("sum(count) AS covered"),
            expr("sum(count * ln(smoothed / inherited)) AS divergence"),
            expr("(1 - sum(smoothed)) / (1 - sum(inherited)) AS backoff"),
        )
        divergence = expr("divergence + (total - covered) * ln(backoff)")
        return contexts.filter(
            divergence >= col("successors") * min_divergence
        ).selectExpr(
            "context AS key",
            "total AS count",
            "log10(backoff) AS gain",
            f"{self.length} - depth AS depth",
        )


def iter_ngram_keys(
    tokens: np.ndarray, offsets: np.ndarray, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the key of the n-gram ending at each token and a validity mask.

    Every text ends with the end token, which also serves as the start token of the next text.
    N-grams never extend back past it.
    """
    keys = tokens
    is_valid = np.ones(len(tokens), bool)
    yield keys, is_valid
    for length in range(2, max_length + 1):
        keys = combine_ngram_keys(np.roll(keys, 1), keys)
        is_valid = extendable_mask(is_valid, offsets, length - 1)
        yield keys, is_valid


def extendable_mask(
    is_selected: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Flag the tokens where two consecutive selected n-grams of ``length`` form a longer one."""
    is_extendable = is_selected & np.roll(is_selected, 1)
    if length > 1:
        is_extendable[offsets[:-1]] = False
    return is_extendable


def combine_ngram_keys(context_keys: np.ndarray, suffix_keys: np.ndarray) -> np.ndarray:
    """Hash each n-gram's context key (without its last word) and suffix key (without its first)."""
    mixed_contexts = context_keys.view(np.uint64) * GOLDEN_RATIO_64 + FIRST_MULTIPLIER
    return mix64(mixed_contexts + suffix_keys.view(np.uint64)).view(np.int64)
