"""Toxic passage detection and document-level toxicity scoring.

Each token is scored by the log-odds that it comes from a toxic text, smoothed by a Dirichlet prior
(Monroe, Colaresi and Quinn, "Fightin' words", 2008). A passage is a maximal-scoring segment. In a
clean text of ``n`` tokens, the number of segments that score ``S`` or more is about
``K * n * exp(-S)`` (Karlin and Altschul, 1990), so a passage's significance is its score in excess
of ``ln(K * n)``. A document's evidence is the sum of these excesses, and an extreme-value curve
fitted to the labels converts it to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from coterie.functions.numbers import double
from coterie.llm.arrays import (
    from_list_array,
    offsets_to_row_indices,
    reduce_rows,
    to_list_array,
)
from coterie.llm.key_table import BroadcastHead, KeyTable, ExtractedKeys, read_from_head
from coterie.llm.rows import packed
from coterie.llm.segments import find_maximal_segments
from coterie.llm.shingles import ShingleSets
from coterie.llm.tasks import (
    ColumnArrays,
    annotate,
    apply_to_text,
    count_keys,
    sanitize_text,
)
from coterie.llm.words import ALPHANUMERIC_TABLE, Words, split_words
from coterie.plans.scratch import SavedTable, save, temporary_tables

# Inflected forms share a prefix, so words are also indexed by prefixes of these byte lengths.
STEM_BYTES = (4, 5, 6, 7)
# Sentinel term emitted for every word; its counts are the sizes of the two classes.
ANY_WORD = 0
# Number of MinHash keys per example. Examples that share any key are near-duplicates.
FAMILY_KEYS = 6
FAMILY_SHINGLE_WORDS = 5
# Minimum toxicity log-odds for a term to be included in the lexicon.
MIN_LOG_ODDS = 1.0
MIN_PENALTY = 1e-3
# Cap the probability so that a single mislabelled example cannot distort the calibration.
MAX_PROBABILITY = 0.999


@dataclass(frozen=True)
class Calibration:
    """A Gumbel CDF that maps evidence to a probability of at least ``floor``."""

    floor: float = 0.0
    location: float = 5.0
    scale: float = 1.0

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """Return the probability that documents with this evidence are toxic."""
        cdf = np.exp(-np.exp((self.location - evidence) / self.scale))
        return self.floor + (MAX_PROBABILITY - self.floor) * cdf

    @classmethod
    def fit(cls, evidence: np.ndarray, is_toxic: np.ndarray) -> Calibration:
        """Return the maximum-likelihood curve found by grid search."""
        baseline_labels = is_toxic[evidence == 0]
        floor = min(
            (baseline_labels.sum() + 0.1) / (len(baseline_labels) + 1), MAX_PROBABILITY
        )
        values, bins = np.unique(
            np.minimum(evidence, 200).round(1), return_inverse=True
        )
        n_toxic, n_clean = (
            np.bincount(bins, is_toxic == label) for label in (True, False)
        )

        def log_likelihood(curve: Calibration) -> float:
            probs = curve.probability(values)
            return n_toxic @ np.log(probs) + n_clean @ np.log1p(-probs)

        grid = product(np.geomspace(0.5, 100, 80), np.geomspace(0.5, 32, 19))
        curves = [
            cls(floor),
            *(cls(floor, location, scale) for location, scale in grid),
        ]
        return max(curves, key=log_likelihood)


@dataclass(frozen=True)
class _HitCounter:
    """Counts lexicon hits. Each candidate token gets a slot with the maximum score of its terms."""

    note_fields = "tokens bigint, places array<int>, starts array<int>, ends array<int>"
    result_fields = "hits bigint, tokens bigint"
    combine = np.maximum

    def read(self, head: BroadcastHead, texts: pa.Array) -> ExtractedKeys:
        words = split_words(texts, ALPHANUMERIC_TABLE)
        candidates = []
        for tokens, terms in _iter_terms(words, np.arange(len(words.hashes))):
            indices = np.flatnonzero(head.may_hold(terms))
            candidates.append((tokens.take(indices), terms.take(indices)))
        tokens, terms = map(np.concatenate, zip(*candidates))
        tokens, slots = np.unique(tokens, return_inverse=True)
        offsets = np.searchsorted(tokens, words.offsets)
        positions = tokens - words.offsets.take(offsets_to_row_indices(offsets))
        lists = (
            to_list_array(c.astype(np.int32), offsets)
            for c in (positions, *words.spans(tokens))
        )
        return ExtractedKeys(terms, slots, offsets, [pa.array(words.counts), *lists])

    def conclude(
        self, totals: np.ndarray, offsets: np.ndarray, metadata: ColumnArrays
    ) -> ColumnArrays:
        return reduce_rows(np.add, totals[0] > 0, offsets), metadata[0]


@dataclass(frozen=True)
class PassageScorer(_HitCounter):
    """Finds and scores the statistically significant passages among a text's scored tokens.

    Attributes:
        toxic_rate: The fraction of tokens in toxic texts that match a term; also used as ``K``.
        clean_rate: The same fraction for clean texts.
        calibration: The mapping from evidence to toxicity probability.
    """

    toxic_rate: float = 0.0
    clean_rate: float = 0.0
    calibration: Calibration = Calibration()

    result_fields = (
        "score double, evidence double, "
        "passages array<struct<start: int, end: int, log_odds: double, p_value: double>>"
    )

    def conclude(
        self, totals: np.ndarray, offsets: np.ndarray, metadata: ColumnArrays
    ) -> ColumnArrays:
        """Return the probability, the evidence and the significant passages of each text."""
        hits = np.flatnonzero(totals[0])
        scores = totals[0].take(hits).tolist()
        positions, starts, ends = (
            from_list_array(c)[0].take(hits).to_pylist() for c in metadata[1:]
        )
        background = min(
            math.log((1 - self.toxic_rate) / (1 - self.clean_rate)), -MIN_PENALTY
        )
        thresholds = np.log1p(self.toxic_rate * metadata[0].to_numpy())
        evidence = np.zeros(len(thresholds))
        passages = [[] for _ in thresholds]
        for row, (low, high) in enumerate(
            pairwise(np.searchsorted(hits, offsets).tolist())
        ):
            hit_by_pos = dict(zip(positions[low:high], range(low, high)))
            for first, last, score in find_maximal_segments(
                zip(hit_by_pos, scores[low:high]), background
            ):
                if (excess := score - thresholds[row]) > 0:
                    evidence[row] += excess
                    span = starts[hit_by_pos[first]], ends[hit_by_pos[last]]
                    passages[row].append(
                        (*span, score, -math.expm1(-math.exp(-excess)))
                    )
        return self.calibration.probability(evidence), evidence, passages


@dataclass(frozen=True)
class ToxicityModel:
    """The ``log_odds`` of toxic words and stems, keyed by hash, and the fitted passage scorer."""

    terms: KeyTable
    assessor: PassageScorer


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    prior_weight: float = 4.0,
) -> ToxicityModel:
    """Fit a toxicity model on the full texts of the documents in ``labels`` (``doc_id, toxic``).

    Training uses the ``max_examples`` labelled ids with the lowest hashes and keeps every term that
    is significant in that sample. The prior adds ``prior_weight`` pseudo-counts per term, split in
    proportion to each class's word count. Exact and near-duplicates count once; otherwise the
    ordinary words of a heavily duplicated toxic text would also appear toxic.

    Label rows with nulls are ignored, and an id with conflicting labels is toxic. An id with
    several texts uses the lexicographically smallest; null or empty texts contribute no terms.
    Other columns are ignored. With no examples, or no toxic ones, the model flags nothing.
    """
    with temporary_tables(docs.sparkSession) as keep:
        examples = _select_training_examples(docs, labels, max_examples)
        terms = KeyTable.of(keep(_build_lexicon(examples, prior_weight)).rows)
        hits_by_label = terms.annotate(examples, ["is_toxic"], _HitCounter()).groupBy(
            "is_toxic"
        )
        rates = dict(hits_by_label.agg(expr("sum(hits) / (sum(tokens) + 1)")).collect())
        scorer = PassageScorer(rates.get(True, 0.0), rates.get(False, 0.0))
        scored = terms.annotate(examples, ["is_toxic"], scorer).select(
            "evidence", "is_toxic"
        )
        calibration = Calibration.fit(
            *(column.to_numpy() for column in scored.toArrow().columns)
        )
    return ToxicityModel(terms, replace(scorer, calibration=calibration))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``score, evidence, passages`` for each row's full ``text``.

    ``score`` is the toxicity probability. Each passage has code point offsets ``start`` and ``end``
    (exclusive), ``log_odds`` and ``p_value``. Tokens are runs of letters and digits with A-Z
    lowercased, and the score depends only on the text.

    A null or empty text has no evidence and gets the lowest score. Rows are independent, so
    duplicate rows and null ids are preserved and empty input gives empty output. Other columns are
    ignored. No shuffle is required if the terms fit within the broadcast limit; otherwise the rarer
    terms are looked up in their table, with identical scores.
    """
    return model.terms.annotate(docs, keep, model.assessor)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose :func:`score_toxicity` score is below ``threshold``, unchanged.

    Null and empty texts get the lowest score, duplicate rows are kept or dropped together, all
    columns are preserved regardless of name, and empty input gives empty output.
    """
    if model.terms.tail_size:
        scored = score_toxicity(packed(docs, text=col("text")), model, keep=["row"])
        return scored.where(col("score") < threshold).select("row.*")
    head = docs.sparkSession.sparkContext.broadcast(model.terms.head)
    scorer = model.assessor

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(read_from_head(head, scorer, texts)[0])

    return docs.where(apply_to_text("text", "double", score) < threshold)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text, is_toxic`` for up to ``max_examples`` documents, without near-duplicates."""
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(expr("max(boolean(toxic)) AS is_toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled.groupBy("doc_id", "is_toxic").agg(expr("min(text) AS text"))
    sample = save(deduplicated, "examples").rows

    def compute_minhashes(texts: pa.Array) -> ColumnArrays:
        return [
            ShingleSets.of(texts, FAMILY_SHINGLE_WORDS).paired_minhashes(FAMILY_KEYS)
        ]

    representative_ids = (
        annotate(sample, ["doc_id"], "keys array<bigint>", compute_minhashes)
        .selectExpr("doc_id", "explode(keys) AS key")
        .groupBy("key")
        .agg(expr("min(doc_id) AS doc_id"))
        .groupBy("doc_id")
        .count()
        .where(f"count = {FAMILY_KEYS}")
    )
    broadcast_ids = broadcast(save(representative_ids, "examples").rows)
    return sample.join(broadcast_ids, "doc_id", "left_semi").select("text", "is_toxic")


def _build_lexicon(examples: DataFrame, prior_weight: float) -> SavedTable:
    """Save ``key, count, log_odds`` for the terms significantly associated with toxic texts."""
    counts = save(
        count_keys(examples, _extract_labelled_terms)
        .selectExpr("key & -2 AS term", "(key & 1) * count AS toxic", "count")
        .groupBy("term")
        .agg(expr("sum(toxic) AS toxic"), expr("sum(count - toxic) AS clean"))
        .where(f"toxic > 1 OR term = {ANY_WORD}"),
        "terms",
        tested="count(*) + 1",
        share=f"max(IF(term = {ANY_WORD}, (toxic + 0.5D) / (toxic + clean + 1), NULL))",
    )
    base_rate = double(counts.metrics["share"] or 0.5)
    smoothed = [
        f"ln({count_col} / {class_rate} + {double(prior_weight)})"
        for count_col, class_rate in (
            ("toxic", base_rate),
            ("clean", f"(1 - {base_rate})"),
        )
    ]
    log_likelihood_ratio = f"""toxic * ln(toxic / (toxic + clean) / {base_rate})
        + IF(clean > 0, clean * ln(clean / (toxic + clean) / (1 - {base_rate})), 0)"""
    scored = counts.rows.selectExpr(
        "term AS key",
        "toxic + clean AS count",
        f"{' - '.join(smoothed)} AS log_odds",
        f"{log_likelihood_ratio} AS surprise",
    )
    # Multiple-testing correction: fewer than one tested term is expected to pass by chance.
    is_toxic = (
        f"log_odds >= {MIN_LOG_ODDS} AND surprise >= ln({counts.metrics['tested']})"
    )
    return save(scored.where(is_toxic).drop("surprise"), "terms")


def _extract_labelled_terms(part: pa.RecordBatch) -> np.ndarray:
    """Return the terms of each text's distinct words, with the text's label in the lowest bit."""
    words = split_words(part["text"], ALPHANUMERIC_TABLE)
    row_indices = offsets_to_row_indices(words.offsets)
    labels = part["is_toxic"].to_numpy(zero_copy_only=False).take(row_indices)
    distinct = np.flatnonzero(
        ~pd.Index(words.hashes.view(np.int64) + row_indices).duplicated()
    )
    labelled_terms = [
        terms | labels.take(tokens) for tokens, terms in _iter_terms(words, distinct)
    ]
    return np.concatenate(
        [ANY_WORD | labels.take(distinct).astype(np.int64), *labelled_terms]
    )


def _iter_terms(
    words: Words, tokens: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield token indices and hashes (lowest bit cleared) for words, then for each stem length."""
    yield tokens, words.hashes.take(tokens).view(np.int64) & -2
    lengths = words.ends - words.starts
    for length in STEM_BYTES:
        tokens = tokens[lengths.take(tokens) > length]
        yield tokens, words.stems(tokens, length).view(np.int64) & -2
