"""Corpus sampling that matches target token proportions across multiple dimensions.

Only DataFrame operations are used, so no Python runs on the executors.
"""

import logging
from collections.abc import Hashable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camtally.arguments import require_positive, require_fraction
from camtally.llm.texts import clean_text
from camtally.operators.joins import fits_broadcast, lookup_join
from camtally.sources.workspace import materialize_narrow, materialize_with_cleanup

logger = logging.getLogger(__name__)

_WORD_PATTERN = r"[^\s\p{Punct}]+"
_CONTENT_WORD_BYTES = 6
# Cap the sampling rate, which would otherwise diverge for a level with too few tokens.
_MAX_RATE = 1e6


class TemperatureSampling(NamedTuple):
    """Weight each level by ``tokens ** exponent``: 1 preserves proportions and 0 is uniform."""

    exponent: float


Target = Mapping[Hashable, float] | TemperatureSampling


def with_tokens_and_topic(docs: DataFrame, n_topics: int) -> DataFrame:
    """Set ``n_tokens`` to the word count and ``topic`` to a vocabulary-based cluster ID.

    Intended for corpora without topic labels. The cluster is derived from the MinHash of a text's
    long words, so the probability that two texts share a topic is at least the Jaccard similarity
    of those words. Texts with no long words, including null or empty ones, get a null topic.
    """
    require_positive("topics", n_topics)

    def hash_content_word(word: Column) -> Column:
        return F.when(F.octet_length(word) >= _CONTENT_WORD_BYTES, F.xxhash64(word))

    words = F.regexp_extract_all(F.lower(clean_text("text")), F.lit(_WORD_PATTERN), 0)
    topic = F.pmod(
        F.array_min(F.transform("words", hash_content_word)), F.lit(n_topics)
    ).cast("int")
    tokenized = docs.drop("n_tokens", "topic").select(
        F.struct("*").alias("row"), words.alias("words")
    )
    n_tokens = F.size("words").cast("long")
    return tokenized.select("row.*", n_tokens.alias("n_tokens"), topic.alias("topic"))


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 50,
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and an ``is_sampled`` flag to each document.

    ``targets`` maps each column to the target weights of its levels (distinct values). In
    expectation, the sample contains ``keep_share`` of the total ``n_tokens`` and meets all targets.

    The corpus is aggregated into cells, one per combination of levels. Iterative proportional
    fitting (raking) then adjusts the cells' sampling rates one column at a time, until a full sweep
    reallocates at most ``tolerance`` of the token budget. Sampling is without replacement, so a
    level with too few tokens is kept in full and falls short of its target. The random draw is a
    hash of ``doc_id`` and ``seed``, so it is deterministic across retries.

    Null is treated as a regular level, and levels omitted from explicit weights get zero weight. A
    null or negative ``n_tokens`` counts as 0, and the document is sampled at its cell's rate. Rows
    with the same ID, including null, get the same draw. Existing ``probability`` and ``is_sampled``
    columns are overwritten and others are preserved. Empty input gives empty output.
    """
    require_fraction("keep_share", keep_share)
    require_positive("max_sweeps", max_sweeps)
    if not targets:
        raise ValueError("targets must name at least one column")
    level_targets = {f"level_{i}": target for i, target in enumerate(targets.values())}
    rows = docs.drop("probability", "is_sampled").select(
        F.struct("*").alias("row"),
        F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("tokens"),
        # Wrap each level in an array to make the join keys null-safe.
        *(
            F.array(column).alias(level_col)
            for level_col, column in zip(level_targets, targets)
        ),
    )

    def fit_probabilities() -> DataFrame:
        cells = rows.groupBy(*level_targets).agg(F.sum("tokens").alias("tokens"))
        return _rake_probabilities(
            materialize_narrow(cells, "cells"),
            level_targets,
            keep_share,
            tolerance,
            max_sweeps,
        )

    probabilities = materialize_with_cleanup(
        docs.sparkSession, fit_probabilities, "probabilities"
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("row.doc_id", F.lit(seed)), 11) / 2**53
    )
    return lookup_join(rows, probabilities, list(level_targets)).select(
        "row.*",
        "probability",
        (uniform_draw < F.col("probability")).alias("is_sampled"),
    )


def _rake_probabilities(
    cells: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Compute each cell's sampling ``probability`` by iterative proportional fitting.

    A marginal never has more rows than ``cells``, so one broadcast size check covers them all.
    """
    can_broadcast = fits_broadcast(cells)
    [(total_tokens,)] = cells.agg(F.zeroifnull(F.sum("tokens"))).collect()
    budget = keep_share * total_tokens
    probability = F.least("rate", F.lit(1.0))
    expected_tokens = F.col("tokens") * probability

    def join_marginal(df: DataFrame, marginal: DataFrame, level_col: str) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(marginal), level_col)
        return materialize_narrow(
            lookup_join(df, marginal, level_col, strategy="merge"), "cells"
        )

    state = cells.withColumn("rate", F.lit(float(keep_share)))
    for level_col, target in targets.items():
        state = join_marginal(
            state, _allocate_token_budget(cells, level_col, target, budget), level_col
        )
    state = materialize_narrow(state, "cells")

    for _ in range(max_sweeps):
        # Coalesce a small cell table to one partition to avoid a shuffle for each marginal.
        state = (state.coalesce(1) if can_broadcast else state).withColumn(
            "before", expected_tokens
        )
        for level_col in targets:
            target_tokens = F.max(f"wanted_{level_col}")
            factor = F.coalesce(
                F.try_divide(target_tokens, F.sum(expected_tokens)),
                F.signum(target_tokens),
            )
            joined = join_marginal(
                state, state.groupBy(level_col).agg(factor.alias("factor")), level_col
            )
            rate = F.least(F.col("rate") * F.col("factor"), F.lit(_MAX_RATE))
            state = joined.withColumn("rate", rate).drop("factor")
        state = materialize_narrow(state, "cells")
        [(delta,)] = state.agg(
            F.zeroifnull(F.sum(F.abs(expected_tokens - F.col("before"))))
        ).collect()
        if delta <= tolerance * budget:
            break
    else:
        logger.warning("raking still moved %.0f tokens in sweep %d", delta, max_sweeps)
    return state.select(*targets, probability.alias("probability"))


def _allocate_token_budget(
    cells: DataFrame, level_col: str, target: Target, budget: float
) -> DataFrame:
    """Allocate the token budget across the levels present in the data."""
    if isinstance(target, TemperatureSampling):
        weight = F.pow("tokens", F.lit(float(target.exponent)))
    elif any(share < 0 for share in target.values()):
        raise ValueError(f"weights must not be negative: {target!r}")
    else:
        value = F.col(level_col)[0]
        cases = [
            F.when(value.eqNullSafe(level), float(share))
            for level, share in target.items()
        ]
        weight = F.coalesce(*cases, F.lit(0.0))
    totals = cells.groupBy(level_col).agg(F.sum("tokens").alias("tokens"))
    weights = totals.withColumn(
        "weight", F.when(F.col("tokens") > 0, weight).otherwise(0.0)
    )
    share = F.try_divide("weight", weights.agg(F.sum("weight")).scalar())
    return weights.select(
        level_col, (budget * F.zeroifnull(share)).alias(f"wanted_{level_col}")
    )
