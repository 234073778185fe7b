"""Predefined queries over a corpus stored as a folder of Parquet tables.

``documents`` has ``doc_id, text, source`` and any other columns, ``labels`` has ``doc_id, toxic``,
and ``benchmark`` has ``item_id, text``.

Queries that can be expressed in plain SQL have an independent DuckDB reference implementation in
``sql/<name>.sql``, which the tests compare them against.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from coterie.llm.alignment import align_tokens
from coterie.llm.contamination import find_contamination
from coterie.llm.exact_duplicates import find_exact_duplicates
from coterie.llm.fingerprints import compare_texts, fingerprint_documents
from coterie.llm.language_model import fit_language_model, score_texts
from coterie.llm.link_index import index_links
from coterie.llm.mixing import Mix, plan_mix
from coterie.llm.near_duplicates import find_near_duplicates
from coterie.llm.patterns import PATTERN_KINDS
from coterie.llm.personal_data import find_personal_data, fit_tagger, planted_examples
from coterie.llm.repeats import remove_repeats
from coterie.llm.segmentations import sample_segmentations
from coterie.llm.spelling import group_spellings, word_occurrences
from coterie.llm.succession import with_next_text
from coterie.llm.token_counts import count_tokens
from coterie.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

CONTEXT_TOKENS = 4096
TRAINING_MIX = Mix(weights=(3, 1, 2), volume=1.5, max_copies=2)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for query ``name``, which runs against ``documents``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the 4096-token context window."""
    counts = count_tokens(read_documents(spark, folder))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a similarity fingerprint for each document, for detecting edited versions."""
    return fingerprint_documents(read_documents(spark, folder))


def likeness_to_next(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's similarity to the next one by ID, to detect adjacent versions."""
    pairs = with_next_text(read_documents(spark, folder))
    return compare_texts(pairs, ["next"], keep=["doc_id", "next_id"])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents that share at least 75% of their five-word shingles."""
    return find_near_duplicates(read_documents(spark, folder))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample two different tokenizations of each document and verify that both round-trip."""
    return sample_segmentations(read_documents(spark, folder))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text checksum and the canonical copy among its exact duplicates."""
    return find_exact_duplicates(read_documents(spark, folder), checksums=True)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated 20-word windows and checksum the remaining text."""
    cleaned = remove_repeats(read_documents(spark, folder), keep_spacing=False)
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans, with counts and a checksum of the pattern-based matches."""
    docs = read_documents(spark, folder)
    pii_spans = find_personal_data(docs, fit_tagger(planted_examples(docs), docs))
    spans_sql = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return pii_spans.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{k}'))) AS n_{k}"
            for k in PATTERN_KINDS
        ),
        f"sha2({spans_sql(f'filter(spans, s -> s.kind IN {PATTERN_KINDS})')}, 256) AS base_sha256",
        f"{spans_sql('spans')} AS spans",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a training mix 1.5 times the corpus size, cycling through source weights 3, 1 and 2."""
    return plan_mix(read_documents(spark, folder), TRAINING_MIX).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    docs = read_documents(spark, folder).select(
        "doc_id", "text", _is_held_out(2, folds=7)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return score_texts(docs, model, keep=["doc_id", "held_out"]).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
        "mean_depth",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a toxicity model trained on four of five folds."""
    docs = read_documents(spark, folder)
    return score_toxicity(docs, train_toxicity_model(docs, folder)).select(
        "doc_id",
        _is_held_out(0, folds=5),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        "evidence",
        size("passages").alias("n_passages"),
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizations of each document and score the links by corpus frequency."""
    checksum = expr("IF(groups = '', '', sha2(groups, 256))")
    aligned = align_tokens(read_documents(spark, folder)).withColumn(
        "groups_sha256", checksum
    )
    base_columns = ["doc_id", "n_a", "n_b", "n_groups"]
    scores = index_links(aligned, keep=[*base_columns, "groups_sha256"]).scores()
    return scores.select(
        *base_columns, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and the items matched."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    items_sql = "array_join(sort_array(cast(items AS array<string>)), ',')"
    return find_contamination(read_documents(spark, folder), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        f"sha2({items_sql}, 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each longer word to a much more frequent word that may be its correct spelling."""
    return group_spellings(word_occurrences(read_documents(spark, folder)))


def train_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on ``labels``, holding out one of five folds for evaluation."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet")
    return fit_toxicity(docs, labels.filter(~_is_held_out(0, folds=5)))


def _is_held_out(fold: int, *, folds: int) -> Column:
    """Return a boolean column marking rows in ``fold``. Rows with a null ID are in no fold."""
    return expr(f"crc32(string(doc_id)) % {folds} <=> {fold}").alias("held_out")
