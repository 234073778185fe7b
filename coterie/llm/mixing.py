"""Resample sources to target weights by entropy balancing, using only built-in Spark functions.

Among all sampling rates that meet each source's target word count, the mix uses those closest in
relative entropy to sampling every document once. These rates are exponential in document size, with
one multiplier per source, solved by Newton's method on the dual problem (Hainmueller, "Entropy
balancing for causal effects", 2012). As a result, downsampling a source never duplicates a
document, and upsampling never drops one.

Documents with the same source and size form a stratum and share a rate, so the solver iterates over
a histogram. Sources are never collected to the driver, so there may be any number of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from coterie.functions.numbers import double
from coterie.llm.rows import packed, row_key
from coterie.plans.joins import lookup, lookup_counted
from coterie.plans.literals import create_literal_table
from coterie.plans.ordering import with_rank
from coterie.plans.scratch import SavedTable, save

SIZE_SQL = r"bigint(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0)) AS size"
# Null-safe join key that sorts by code point, with the null source last.
SOURCE_SQL = "struct(isnull(source) AS is_null, string(source) AS name) AS source"
STRATUM_COLUMNS = ["source", "size"]
RELATIVE_TOLERANCE = 1e-5
MAX_ITERATIONS = 100
# Rounding tries this many offsets and keeps the one that brings the source closest to its target.
NUM_OFFSETS = 16
COPIES_PER_BATCH = 4096


@dataclass(frozen=True)
class Mix:
    """Configuration for mixing sources.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources get 0; or a list of
            weights assigned round-robin to the sources in code point order, nulls last.
        volume: The output word count, as a multiple of the input word count.
        max_copies: The maximum number of copies of a document. Each target is capped at this
            multiple of its source's size, and the excess is redistributed to the others by weight.
        size_tilt: Rates are exponential in this power of the size. At 1 the fewest documents are
            affected, and long ones the most; at 0 all documents in a source have the same rate.
        seed: Random seed that selects which documents with equal rates are rounded up.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 4
    size_tilt: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.volume, self.size_tilt) < 0
            or self.max_copies < 1
        ):
            raise ValueError(f"{self} is out of range")


def plan_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, rate, copies`` for each row.

    ``size`` is the word count of the full text, split on ASCII whitespace. Each source's sampled
    word count differs from its target by less than its longest document. Results are deterministic.

    A null or blank text has size 0 and gets no copies. Null is treated as a separate source and as
    a regular id. Duplicate rows are counted and sampled individually. Other columns are ignored,
    and empty input gives empty output.
    """
    return _build_sampling_plan(docs, mix).selectExpr(
        "row_key.doc_id",
        "source.name AS source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    )


def mix_sources(docs: DataFrame, mix: Mix) -> DataFrame:
    """Replicate each row by its copy count from :func:`plan_mix`, with all columns unchanged.

    Copy counts are derived from one cutoff per source and size. As long as the cutoff table fits
    within the broadcast limit, the texts are not shuffled, regardless of how many there are.
    """
    cutoffs = _compute_cutoffs(
        _build_sampling_plan(docs, mix).withColumn(
            "draw", _sampling_key(col("row_key"), mix)
        )
    )
    stratum_key = xxhash64(expr(SOURCE_SQL), expr(SIZE_SQL))
    keyed_docs = packed(
        docs, cell=stratum_key, draw=_sampling_key(row_key("source"), mix)
    )
    rows = lookup_counted(
        keyed_docs, cutoffs.rows, "cell", count=cutoffs.metrics["count"], value_bytes=48
    )
    mixed = _replicate_rows(rows, "IF(draw <= last_draw, most, fewest)")
    if not cutoffs.metrics["ties"]:
        return mixed
    tied_rows = rows.filter("extra > 0 AND draw = tied_draw").dropDuplicates(["cell"])
    return mixed.union(_replicate_rows(tied_rows, "extra"))


def _compute_cutoffs(plan: DataFrame) -> SavedTable:
    """Aggregate a sampling plan to one row per ``cell``, the hash of a stratum's source and size.

    Rows with a sampling key up to ``last_draw`` get ``most`` copies and the rest get ``fewest``.
    Duplicate rows share a key; if the cutoff splits them, ``tied_draw`` needs ``extra`` copies.
    """
    copies_by_key = plan.groupBy(xxhash64(*STRATUM_COLUMNS).alias("cell"), "draw").agg(
        expr("min(copies) AS copies"),
        expr("sum(copies) - count(*) * min(copies) AS extra"),
    )
    cutoffs = copies_by_key.groupBy("cell").agg(
        expr("min(copies) AS fewest"),
        expr("max(copies) AS most"),
        expr("max(struct(copies, draw)).draw AS last_draw"),
        expr("max(extra) AS extra"),
        expr("max(draw) FILTER (WHERE extra > 0) AS tied_draw"),
    )
    return save(cutoffs, "cuts", count="count(*)", ties="count(tied_draw)")


def _replicate_rows(rows: DataFrame, copies_sql: str) -> DataFrame:
    """Unpack and replicate each row ``copies_sql`` times, exploding in batches of bounded size."""
    return (
        rows.filter(f"{copies_sql} > 0")
        .selectExpr(
            "row",
            f"explode(sequence({copies_sql}, 1L, -{COPIES_PER_BATCH}L)) AS left_to_make",
        )
        .selectExpr(
            "row", f"explode(sequence(1L, least(left_to_make, {COPIES_PER_BATCH}L)))"
        )
        .select("row.*")
    )


def _build_sampling_plan(docs: DataFrame, mix: Mix) -> DataFrame:
    doc_sizes = docs.select(
        row_key("source").alias("row_key"), expr(SOURCE_SQL), expr(SIZE_SQL)
    )
    rows = save(doc_sizes, "sizes").rows
    strata = save(
        rows.groupBy(*STRATUM_COLUMNS).agg(expr("count(*) AS members")), "cells"
    ).rows
    rounded_rates = _round_sampling_rates(
        _solve_sampling_rates(
            strata, _with_targets(_compute_source_stats(strata, mix), mix), mix
        ),
        mix.seed,
    )
    ranked = with_rank(
        rows, STRATUM_COLUMNS, [_sampling_key(col("row_key"), mix), col("row_key")]
    )
    return lookup(ranked, rounded_rates, STRATUM_COLUMNS).selectExpr(
        "*", "floor(rate) + int(rank <= rounded_up) AS copies"
    )


def _sampling_key(key: Column, mix: Mix) -> Column:
    """Return a seeded hash of the row key. Each stratum's lowest-hash rows are rounded up."""
    return xxhash64(lit(mix.seed), key)


def _rate_feature_sql(mix: Mix) -> str:
    """Return SQL for the feature that the log sampling rate is proportional to."""
    return f"pow(size, {double(mix.size_tilt)})"


def _compute_source_stats(strata: DataFrame, mix: Mix) -> DataFrame:
    """Return each source's size and weight, and its rate feature's range and word-weighted mean."""
    sources = strata.groupBy("source").agg(
        expr("sum(members * size) AS source_size"),
        expr(f"min({_rate_feature_sql(mix)}) FILTER (WHERE size > 0) AS smallest"),
        expr(f"max({_rate_feature_sql(mix)}) AS largest"),
        expr(
            f"try_divide(sum(members * size * {_rate_feature_sql(mix)}), sum(members * size)) AS mean"
        ),
    )
    if isinstance(mix.weights, Mapping):
        rows = (
            {"source": name, "weight": weight} for name, weight in mix.weights.items()
        )
        weights = create_literal_table(
            strata.sparkSession, rows, "source string, weight double"
        )
        weighted = sources.join(
            weights.selectExpr(SOURCE_SQL, "weight"), "source", "left"
        )
        return weighted.fillna(0, "weight")
    weights_sql = f"array({', '.join(map(double, mix.weights))})"
    ranked = with_rank(sources, [], [col("source")])
    return ranked.selectExpr(
        *sources.columns, f"{weights_sql}[(rank - 1) % size({weights_sql})] AS weight"
    )


def _with_targets(sources: DataFrame, mix: Mix) -> DataFrame:
    """Add ``target``, raising the words per unit of weight until no more sources hit their cap."""
    saved_sources = save(sources, "sources", words="coalesce(sum(source_size), 0)")
    capacity_sql = f"{mix.max_copies} * source_size"
    words_per_weight = 0.0
    while True:
        is_capped_sql = f"{capacity_sql} <= {double(words_per_weight)} * weight"
        capped_words, uncapped_weight = saved_sources.rows.selectExpr(
            f"sum(IF({is_capped_sql}, {capacity_sql}, 0))",
            f"sum(IF({is_capped_sql}, 0, weight))",
        ).first()
        next_words_per_weight = (
            (mix.volume * saved_sources.metrics["words"] - capped_words)
            / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_words_per_weight <= words_per_weight:
            return saved_sources.rows.selectExpr(
                "*",
                f"least({capacity_sql}, {double(words_per_weight)} * weight) AS target",
            )
        words_per_weight = next_words_per_weight


def _solve_sampling_rates(strata: DataFrame, sources: DataFrame, mix: Mix) -> DataFrame:
    """Add ``source_size, target, rate`` to each stratum.

    Capping the rates makes the dual's gradient non-smooth, so a Newton step is accepted only if it
    stays within the interval that brackets the multiplier. Otherwise the solver uses bisection.
    """
    rate_sql = f"""CASE WHEN size = 0 OR target = 0 THEN 0
        WHEN target = {mix.max_copies} * source_size THEN {mix.max_copies}
        ELSE least({mix.max_copies}, exp(multiplier * {_rate_feature_sql(mix)})) END AS rate"""
    log_ratio_sql = "ln(try_divide(target, source_size))"
    state = sources.selectExpr(
        "source",
        "source_size",
        "target",
        f"{log_ratio_sql} / mean AS multiplier",
        f"least({log_ratio_sql} / smallest, {log_ratio_sql} / largest) AS low",
        f"greatest({log_ratio_sql} / smallest, {log_ratio_sql} / largest) AS high",
    )
    state_columns = state.columns
    previous_checkpoint = None
    for _ in range(MAX_ITERATIONS):
        expected_words_sql = "members * size * rate"
        source_totals = (
            lookup(strata, state, "source")
            .selectExpr("*", rate_sql)
            .groupBy(*state_columns)
            .agg(
                expr(f"sum({expected_words_sql}) AS taken"),
                expr(
                    f"sum(IF(rate < {mix.max_copies}, {expected_words_sql} * {_rate_feature_sql(mix)}, 0)) AS slope"
                ),
            )
        )
        checkpoint = save(
            _newton_step(source_totals), "multipliers", open="count_if(NOT is_met)"
        )
        if previous_checkpoint:
            previous_checkpoint.discard()
        state = checkpoint.rows.select(*state_columns)
        previous_checkpoint = checkpoint
        if not checkpoint.metrics["open"]:
            solved_strata = lookup(strata, state, "source")
            return solved_strata.selectExpr(
                *strata.columns, "source_size", "target", rate_sql
            )
    raise RuntimeError(f"the mix did not balance within {MAX_ITERATIONS} iterations")


def _newton_step(source_totals: DataFrame) -> DataFrame:
    """Update each ``multiplier`` from its expected word count, ``taken``, and the ``slope``."""
    # Round to single precision to mask differences in summation order, keeping steps deterministic.
    expected_words_sql = "double(float(taken))"
    slope_sql = "double(float(slope))"
    bracketed = source_totals.withColumns(
        {
            "is_met": expr(
                f"abs({expected_words_sql} - target) <= {double(RELATIVE_TOLERANCE)} * target"
            ),
            "low": expr(f"IF({expected_words_sql} < target, multiplier, low)"),
            "high": expr(f"IF({expected_words_sql} > target, multiplier, high)"),
            "step": expr(
                f"(ln(target) - ln({expected_words_sql})) * try_divide({expected_words_sql}, {slope_sql})"
            ),
        }
    )
    multiplier_sql = """CASE WHEN is_met THEN multiplier
        WHEN multiplier + step > low AND multiplier + step < high THEN multiplier + step
        ELSE sign(multiplier) * sqrt(low * high) END"""
    return bracketed.withColumn("multiplier", expr(multiplier_sql))


def _round_sampling_rates(rates: DataFrame, seed: int) -> DataFrame:
    """Add ``rounded_up``, the number of rows in each stratum that get ``floor(rate) + 1`` copies.

    Uses systematic sampling on the cumulative sum of each source's fractional rates, ordered by
    size, so rounding errors cancel between documents of similar size. Each window partition has one
    row per distinct size, which is fewer than the square root of twice the source's word count.
    """
    fractional_copies_sql = "members * (rate - floor(rate))"
    running_total_sql = f"sum({fractional_copies_sql}) OVER (PARTITION BY source ORDER BY size) AS running"
    cumulative_rates = save(rates.selectExpr("*", running_total_sql), "rates").rows
    offset_sql = (
        f"((trial + pmod(xxhash64({seed}, source), 1024) / 1024) / {NUM_OFFSETS})"
    )
    rounded_up_sql = f"(floor(running + {offset_sql}) - floor(running - {fractional_copies_sql} + {offset_sql}))"
    best_trials = (
        cumulative_rates.selectExpr(
            "*", f"explode(sequence(0, {NUM_OFFSETS - 1})) AS trial"
        )
        .groupBy("source", "target", "trial")
        .agg(expr(f"sum(size * (members * floor(rate) + {rounded_up_sql})) AS taken"))
        .groupBy("source")
        .agg(expr("min(struct(abs(taken - target), trial)).trial AS trial"))
    )
    return lookup(cumulative_rates, best_trials, "source").selectExpr(
        *rates.columns, f"{rounded_up_sql} AS rounded_up"
    )
