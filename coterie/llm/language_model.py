"""Score texts with a language model trained on n-gram counts from the full corpus.

The model is a probabilistic suffix tree on top of a unigram model with add-one smoothing. Both grow
with the corpus, so they are stored in a table and only the most frequent n-grams are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.llm import parcels
from coterie.llm.arrays import run_start_mask, offsets_to_row_indices, sort_hashes
from coterie.llm.key_filter import BloomFilter
from coterie.llm.key_table import BroadcastHead, KeyTable, ExtractedKeys
from coterie.llm.suffix_tree import (
    NgramLayer,
    extendable_mask,
    combine_ngram_keys,
    iter_ngram_keys,
)
from coterie.llm.tasks import (
    ColumnArrays,
    iter_bundles,
    count_keys,
    map_groups,
    map_slices,
    sanitize_text,
)
from coterie.llm.words import LOWERCASE_TABLE, split_words
from coterie.plans.scratch import (
    read_saved_tables,
    save,
    short_lived_shuffles,
    temporary_tables,
)
from coterie.plans.sizing import broadcast_limit

END_TOKEN = 0
# Number of n-grams a task pre-aggregates before emitting their partial counts to Spark.
SEQUENCES_PER_COUNT = 2_000_000
# Maximum n-grams shuffled per corpus token in one pass. If there could be more, each pass handles
# one hash range, which keeps the shuffle size close to the corpus size.
SEQUENCES_PER_TOKEN = 0.75
SEQUENCE_COLUMNS = {"context": np.int64, "suffix": np.int64, "count": np.int32}
# Values each n-gram occurrence adds to its text's totals. The first two apply only to unigrams.
WEIGHT_FIELDS = {
    "known": "tinyint",
    "log_count": "double",
    "gain": "double",
    "depth": "tinyint",
}


@dataclass(frozen=True)
class LanguageModel:
    """The ``WEIGHT_FIELDS`` of all n-grams, the maximum n-gram length, and corpus token counts."""

    weights: KeyTable
    longest: int
    tokens: int
    distinct_tokens: int

    @property
    def tail(self) -> DataFrame:
        """The n-grams that are too rare to be broadcast."""
        return self.weights.tail


def fit_language_model(
    docs: DataFrame,
    *,
    max_depth: int = 3,
    min_count: int = 5,
    min_divergence: float = 2.0,
    broadcast_share: float = 1e-6,
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row, in one or two passes per context length.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Each
    context of up to ``max_depth`` tokens stores the successors that follow it at least
    ``min_count`` times, regardless of corpus size. See :meth:`NgramLayer.grown` for
    ``min_divergence``. The most frequent n-grams are broadcast, provided they fit the broadcast
    limit and each account for at least ``broadcast_share`` of all tokens. This affects performance
    only, never scores.

    Null texts are treated as empty, and duplicate rows are counted each time. No other column is
    read. Empty input produces a model that maps every token to a single unknown token.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitize_text().alias("text"))
    is_frequent = f"count >= {min_count}"
    with short_lived_shuffles(spark), temporary_tables(spark) as retain:
        unigrams = save(
            count_keys(texts, lambda batch: tokenize_and_hash(batch["text"])[0]),
            "vocabulary",
            tokens="coalesce(sum(count), 0)",
            distinct_tokens="count(*)",
            frequent=f"count_if({is_frequent})",
        )
        num_tokens = unigrams.metrics["tokens"]
        vocab_size = unigrams.metrics["distinct_tokens"]
        normaliser = _normaliser(num_tokens, vocab_size)
        layer = NgramLayer.root(
            unigrams.rows.filter(is_frequent), unigrams.metrics["frequent"], normaliser
        )
        deltas = unigrams.rows.selectExpr(
            "*",
            "1 AS known",
            "log10(count + 1) AS log_count",
            "0D AS gain",
            "0 AS depth",
        )
        while layer.length <= max_depth and layer.size:
            layer = layer.grown(
                _count_next_ngrams(texts, layer, num_tokens, min_count), min_divergence
            )
            deltas = deltas.unionByName(layer.steps, allowMissingColumns=True)
        sums = (
            expr(f"{dtype}(coalesce(sum({name}), 0)) AS {name}")
            for name, dtype in WEIGHT_FIELDS.items()
        )
        weights = retain(
            save(
                deltas.repartition("key").groupBy("key", "count").agg(*sums), "weights"
            )
        )
        table = KeyTable.of(weights.rows, math.ceil(broadcast_share * num_tokens))
    return LanguageModel(table, layer.length, num_tokens, vocab_size)


def score_texts(
    docs: DataFrame, model: LanguageModel, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``n_tokens, n_known, base_score, score, mean_depth``.

    ``score`` is the log10 probability of the row's full ``text`` under the model, and
    ``base_score`` uses only the add-one smoothed unigram model. All out-of-vocabulary words map to
    one unknown token. ``n_known`` counts in-vocabulary tokens, and ``mean_depth`` is the mean
    context length used for prediction.

    A null or empty text consists of just the end token. Rows are scored independently, so duplicate
    rows and null ids pass through and empty input gives empty output. Other columns are ignored.
    """
    log_normaliser = math.log10(_normaliser(model.tokens, model.distinct_tokens))
    # Larger corpora have more n-grams in the tail. Each pass handles up to one per corpus token.
    num_passes = math.ceil(model.weights.tail_count / max(model.tokens, 1))
    return model.weights.annotate(
        docs, keep, _NgramScorer(model.longest, log_normaliser), passes=num_passes
    )


def tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets, with an end token appended to each text."""
    words = split_words(texts, LOWERCASE_TABLE)
    tokens = np.insert(words.hashes.view(np.int64), words.offsets[1:], END_TOKEN)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _normaliser(num_tokens: int, vocab_size: int) -> int:
    return num_tokens + vocab_size + 1


def _count_next_ngrams(
    texts: DataFrame, layer: NgramLayer, num_tokens: int, min_count: int
) -> DataFrame:
    """Return ``key, context, suffix, count`` of frequent n-grams one token longer than ``layer``."""
    spark = texts.sparkSession
    bloom_filter = BloomFilter.of(layer.sequences, layer.size, broadcast_limit(spark))
    filter_bc = spark.sparkContext.broadcast(bloom_filter)
    (occurrences,) = layer.sequences.selectExpr("sum(count)").first()
    num_passes = math.ceil(occurrences / num_tokens / SEQUENCES_PER_TOKEN)
    num_buckets = parcels.choose_num_buckets(spark, occurrences // num_passes)
    count_tables = []
    for pass_index in range(num_passes):
        partial_counts = _compute_partial_counts(
            texts, filter_bc, layer.length, num_buckets, pass_index, num_passes
        )
        count_tables.append(
            save(_aggregate_frequent_ngrams(partial_counts, min_count), "counts")
        )
    filter_bc.destroy()
    return read_saved_tables(count_tables)


def _compute_partial_counts(
    texts: DataFrame,
    filter_bc: Broadcast,
    length: int,
    num_buckets: int,
    pass_index: int,
    num_passes: int,
) -> DataFrame:
    """Return per-bundle counts of n-grams of ``length + 1`` tokens, packed by bucket.

    An n-gram cannot be more frequent than its prefix or suffix, so both must pass the Bloom filter
    ``filter_bc``. Each n-gram is hashed to one of ``num_passes`` passes, and only those assigned to
    ``pass_index`` are counted.
    """

    def extract_candidate_pairs(batch: pa.RecordBatch) -> np.ndarray:
        tokens, offsets = tokenize_and_hash(batch["text"])
        *_, (keys, is_valid) = iter_ngram_keys(tokens, offsets, length)
        ends = np.flatnonzero(
            extendable_mask(is_valid & filter_bc.value.may_hold(keys), offsets, length)
        )
        contexts = keys.take(ends - 1)
        suffixes = keys.take(ends)
        in_pass = parcels.assign_buckets(contexts + suffixes, num_passes) == pass_index
        return np.column_stack([contexts[in_pass], suffixes[in_pass]])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for bundle_id, chunks in enumerate(
            iter_bundles(map(extract_candidate_pairs, batches), SEQUENCES_PER_COUNT)
        ):
            pairs = np.concatenate(chunks)
            chunks.clear()
            keys, order, group_starts = _sort_and_group_keys(
                combine_ngram_keys(*pairs.T)
            )
            contexts, suffixes = pairs.take(order.take(group_starts), axis=0).T.copy()
            counts = np.diff(group_starts, append=len(pairs)).astype(np.int32)
            columns = dict(
                zip(SEQUENCE_COLUMNS, map(parcels.raw, (contexts, suffixes, counts)))
            )
            yield parcels.partition_by_bucket(
                bundle_id, parcels.assign_buckets(keys, num_buckets), **columns
            )

    return map_slices(
        texts,
        "bucket int, context binary, suffix binary, count binary",
        count_partition,
    )


def _aggregate_frequent_ngrams(partial_counts: DataFrame, min_count: int) -> DataFrame:
    """Sum the partial counts in each bucket and keep n-grams seen at least ``min_count`` times."""

    def aggregate_bucket(bucket: pa.Table) -> Iterator[ColumnArrays]:
        contexts, suffixes, counts = (
            parcels.decode_binary_column(bucket, name, dtype)
            for name, dtype in SEQUENCE_COLUMNS.items()
        )
        keys, order, group_starts = _sort_and_group_keys(
            combine_ngram_keys(contexts, suffixes)
        )
        totals = np.add.reduceat(counts.take(order), group_starts, dtype=np.int64)
        frequent = np.flatnonzero(totals >= min_count)
        first_rows = order.take(group_starts.take(frequent))
        yield keys.take(frequent), contexts.take(first_rows), suffixes.take(
            first_rows
        ), totals.take(frequent)

    schema = "key bigint, context bigint, suffix bigint, count bigint"
    return map_groups([partial_counts], ["bucket"], schema, aggregate_bucket)


def _sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the sort indices, and each group's start in sorted order."""
    keys, order = sort_hashes(keys)
    group_starts = np.flatnonzero(run_start_mask(keys))
    return keys.take(group_starts), order, group_starts


@dataclass(frozen=True)
class _NgramScorer:
    """Sums n-gram weights, using one aggregation slot per text."""

    longest: int
    log_normaliser: float

    note_fields = "n_tokens bigint"
    result_fields = "n_tokens bigint, n_known bigint, base_score double, score double, mean_depth double"
    combine = np.add

    def read(self, head: BroadcastHead, texts: pa.Array) -> ExtractedKeys:
        tokens, offsets = tokenize_and_hash(texts)
        row_indices = offsets_to_row_indices(offsets)
        layers = list(iter_ngram_keys(tokens, offsets, self.longest))
        return ExtractedKeys(
            np.concatenate([keys[is_valid] for keys, is_valid in layers]),
            np.concatenate([row_indices[is_valid] for _, is_valid in layers]),
            np.arange(len(offsets)),
            [pa.array(np.diff(offsets))],
        )

    def conclude(
        self, totals: np.ndarray, offsets: np.ndarray, metadata: ColumnArrays
    ) -> ColumnArrays:
        (known_counts, log_counts, gains, depths), token_counts = (
            totals,
            metadata[0].to_numpy(),
        )
        base_scores = log_counts - token_counts * self.log_normaliser
        return (
            token_counts,
            known_counts.astype(np.int64),
            base_scores,
            base_scores + gains,
            depths / token_counts,
        )
