"""Detect and redact personal data (PII).

Regular expressions detect email addresses, IP addresses, card numbers and international phone
numbers. A skip-chain conditional random field (CRF) adds entities that can only be recognized from
context: names, secrets and other identifiers, including repeated mentions anywhere in the document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from coterie.llm.lexicon import WordFrequencies
from coterie.llm.patterns import Span, find_pattern_spans
from coterie.llm.random_field import RandomField
from coterie.llm.skip_chain import LABELS, UNSURE, SkipChain, create_uniform_field
from coterie.llm.surrogates import plant
from coterie.llm.tasks import ColumnArrays, annotate, map_groups, sanitize_text

SPAN_FIELD = (
    "spans array<struct<kind: string, start: int, end: int, confidence: double>>"
)
EXAMPLES_PER_SHARD = 300
EXAMPLES_PER_STEP = 50
TRAINING_STEPS = 240
REGULARIZATION = 0.01


@dataclass(frozen=True)
class Tagger:
    """Trained CRF weights and the word frequencies used to fit them."""

    field: RandomField
    frequencies: WordFrequencies


def planted_examples(docs: DataFrame, *, max_examples: int = 1200) -> DataFrame:
    """Generate synthetic ``text, spans`` training examples from unlabeled documents.

    Samples the ``max_examples`` ids with the lowest hashes and injects synthetic PII into each full
    text. If an id has several texts, the one that sorts first is used. Null is treated as a regular
    id. A null or empty text yields only the injected data, and empty input gives empty output.
    """
    texts = docs.select(xxhash64("doc_id").alias("draw"), sanitize_text().alias("text"))
    sample_keys = texts.select("draw").orderBy("draw").limit(max_examples).distinct()
    sampled_texts = texts.join(broadcast(sample_keys), "draw")
    deduplicated_texts = sampled_texts.groupBy("draw").agg(expr("min(text) AS text"))

    def inject_synthetic_pii(batch: pa.Array) -> ColumnArrays:
        return list(map(list, zip(*map(plant, batch.to_pylist()))))

    return annotate(
        deduplicated_texts, [], f"text string, {SPAN_FIELD}", inject_synthetic_pii
    )


def fit_tagger(
    examples: DataFrame, corpus: DataFrame | None = None, *, max_examples: int = 1200
) -> Tagger:
    """Train on the full texts of the ``max_examples`` ``text, spans`` rows with the lowest hashes.

    Each span has ``start`` and ``end`` code point offsets and a ``kind``: person, secret,
    identifier, or unsure to exclude it from training. Other kinds are ignored. Word frequencies are
    computed over all of ``corpus``, which defaults to the examples. Shards of the examples are
    fitted in parallel and their weights averaged (Mann et al., "Efficient large-scale distributed
    training of conditional maximum entropy models", 2009).

    Null or empty texts contribute nothing, null spans are treated as empty, duplicate rows each
    count, and other columns are ignored. With no examples, the tagger predicts no spans.
    """
    frequencies = WordFrequencies.of(examples if corpus is None else corpus)
    broadcast_frequencies = examples.sparkSession.sparkContext.broadcast(frequencies)
    num_shards = -(-max_examples // EXAMPLES_PER_SHARD)
    sharded_examples = (
        examples.select(
            sanitize_text().alias("text"), "spans", xxhash64("text").alias("draw")
        )
        .orderBy("draw")
        .limit(max_examples)
        .withColumn("shard", pmod("draw", lit(num_shards)))
        .repartition(4 * num_shards, "shard")
    )
    weights_schema = "unary array<float>, binary array<float>"
    shard_weights = map_groups(
        [sharded_examples],
        ["shard"],
        weights_schema,
        lambda shard: _fit_shard(shard, broadcast_frequencies.value),
    ).collect()
    broadcast_frequencies.destroy()
    crf = create_uniform_field()
    if shard_weights:
        unary, binary = (
            np.mean(weights, axis=0, dtype=np.float32)
            for weights in zip(*sorted(shard_weights))
        )
        crf = RandomField(
            unary.reshape(crf.unary.shape), binary.reshape(crf.binary.shape)
        )
    return Tagger(crf, frequencies)


def find_personal_data(
    docs: DataFrame,
    tagger: Tagger,
    *,
    threshold: float = 0.6,
    redact: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the PII ``spans`` found in each row's full ``text``.

    Each span has a ``kind``, code point offsets ``start`` and ``end`` (exclusive), and a
    ``confidence``. Spans are ordered by kind (email, ip, card, phone, person, secret, identifier),
    then by start. The first four kinds are regex matches and are always reported. The tagger adds
    spans with a probability of at least ``threshold``, unless they overlap a regex match. With
    ``redact``, a ``redacted`` column holds the text with each span replaced by its bracketed kind.

    Null text is treated as empty and has no spans. Rows are processed independently, so duplicate
    rows and null ids pass through, and empty input gives empty output. Other columns are ignored.
    There is no shuffle, and a task needs about 60 times the memory of its longest text.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def process_batch(batch: pa.Array) -> ColumnArrays:
        texts = batch.to_pylist()
        spans = detect_pii_spans(batch, broadcast_tagger.value, threshold)
        return [spans, list(map(redacted, texts, spans))] if redact else [spans]

    return annotate(
        docs, keep, SPAN_FIELD + ", redacted string" * redact, process_batch
    )


def detect_pii_spans(
    texts: pa.Array, tagger: Tagger, threshold: float
) -> list[list[Span]]:
    """Return the PII spans of each text, as described in :func:`find_personal_data`."""
    chain = SkipChain.of(texts, tagger.frequencies)
    tagged = chain.spans_from(tagger.field.marginals(chain.graph), threshold)
    return list(map(_merge_pattern_spans, texts.to_pylist(), tagged))


def redacted(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with its kind in brackets. Overlapping spans share one placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _merge_pattern_spans(text: str, tagged: list[Span]) -> list[Span]:
    pattern_spans = find_pattern_spans(text)
    is_matched = np.zeros(len(text), bool)
    for span in pattern_spans:
        is_matched[span.start : span.end] = True
    non_overlapping_spans = [
        span for span in tagged if not is_matched[span.start : span.end].any()
    ]
    return pattern_spans + sorted(
        non_overlapping_spans, key=lambda span: LABELS.index(span.kind)
    )


def _fit_shard(shard: pa.Table, frequencies: WordFrequencies) -> Iterator[ColumnArrays]:
    shard = shard.sort_by("draw")
    batches = []
    valid_kinds = (*LABELS, UNSURE)
    for row_indices in np.array_split(
        np.arange(len(shard)), -(-len(shard) // EXAMPLES_PER_STEP)
    ):
        examples = shard.take(row_indices)
        chain = SkipChain.of(examples["text"].combine_chunks(), frequencies)
        spans = [
            [
                Span(s["kind"], s["start"], s["end"])
                for s in labeled_spans or ()
                if s["kind"] in valid_kinds
            ]
            for labeled_spans in examples["spans"].to_pylist()
        ]
        batches.append((chain.graph, chain.labels_from(spans)))
    crf = create_uniform_field().fitted(batches, TRAINING_STEPS, REGULARIZATION)
    yield [crf.unary.ravel()], [crf.binary.ravel()]
