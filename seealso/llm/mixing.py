"""Resample a corpus to target domain weights when documents have soft domain assignments."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seealso.llm.columns import unique_column_name, join_document_results
from seealso.llm.domains import DomainClassifier
from seealso.sources.scratch import materialize, release

_STEPS_PER_CHECKPOINT = 8
_DRAW_RANGE = 2**40

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Target share of tokens for each domain; unlisted domains have a target of zero.

    ``max_rate`` caps the expected number of copies of a document. Without ``total_tokens``, the
    mixture is as large as its scarcest domain allows, but no larger than the corpus. Fitting stops
    when every domain is within ``tolerance`` of its target, as a fraction of the total, or when
    progress stalls.
    """

    weights: Mapping[str, float]
    total_tokens: float | None = None
    max_rate: float = 1.0
    tolerance: float = 1e-3
    max_steps: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.weights.values(), default=0) < 0 or not any(self.weights.values()):
            raise ValueError("weights must not be negative, and one must be positive")


def fit_sampling_rates(
    docs: DataFrame, classifier: DomainClassifier, config: Mixture
) -> DataFrame:
    """Fit a sampling rate for each document to match the target mixture.

    Returns ``doc`` (a ``document_key``), ``n_tokens``, ``posteriors``, ``rate`` and ``copies``.
    A domain's expected token count is the sum of rate * tokens * posterior over all documents. The
    rates minimise the squared error between these sums and their targets. ``copies`` is the rate
    after stochastic rounding, with a draw that depends only on the document and the seed.

    Weights of domains unknown to the classifier are redistributed among the others. If all are
    unknown, or the corpus has no tokens, every rate is 1. Null text is treated as empty and a null
    id as an ordinary id. Rows with the same id and text share one result, but all their tokens are
    counted. Long texts are not truncated, and documents with equal posteriors get the same rate.
    Other columns are ignored, and empty input produces empty output.
    """
    scored = materialize(classifier.posteriors(docs))
    weights = [config.weights.get(domain, 0.0) for domain in classifier.domains]
    if unknown_domains := sorted(set(config.weights) - set(classifier.domains)):
        _log.warning("no labelled example belongs to %s", ", ".join(unknown_domains))

    rates = scored.withColumn("rate", F.lit(1.0))
    available_tokens = _expected_tokens(rates, len(weights))
    weights = [
        weight if tokens else 0.0 for weight, tokens in zip(weights, available_tokens)
    ]
    if any(weights):
        rates = _run_gradient_descent(
            scored,
            available_tokens,
            _compute_token_targets(weights, available_tokens, config),
            config,
        )

    uniform_draw = (
        F.pmod(F.xxhash64("doc", F.lit(config.seed)), F.lit(_DRAW_RANGE)) / _DRAW_RANGE
    )
    domain_names = F.lit(list(classifier.domains)).cast("array<string>")
    return rates.select(
        "doc",
        "n_tokens",
        F.map_from_arrays(domain_names, "posteriors").alias("posteriors"),
        "rate",
        F.floor(F.col("rate") + uniform_draw).alias("copies"),
    )


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by its ``copies`` from ``fit_sampling_rates``."""
    copies_col = unique_column_name(docs, "copies")
    with_copies = join_document_results(
        docs,
        rates.select("doc", "copies"),
        lambda result: F.struct(result["copies"].alias(copies_col)),
    )
    repeats = F.array_repeat(F.lit(0), F.col(copies_col).cast("int"))
    return with_copies.withColumn(copies_col, F.explode(repeats)).drop(copies_col)


def _compute_token_targets(
    weights: Sequence[float], available_tokens: Sequence[float], config: Mixture
) -> list[float]:
    shares = [weight / sum(weights) for weight in weights]
    total = config.total_tokens
    if total is None:
        limits = (
            config.max_rate * available / share
            for available, share in zip(available_tokens, shares)
            if share
        )
        total = min(sum(available_tokens), *limits)
    return [share * total for share in shares]


def _expected_tokens(rates: DataFrame, n_domains: int) -> list[float]:
    sums = (
        F.expr(f"sum(rate * n_rows * n_tokens * posteriors[{i}])")
        for i in range(n_domains)
    )
    return [total or 0.0 for total in rates.agg(F.count("*"), *sums).first()[1:]]


def _run_gradient_descent(
    scored: DataFrame,
    available_tokens: Sequence[float],
    targets: Sequence[float],
    config: Mixture,
) -> DataFrame:
    """Run accelerated projected gradient descent, starting from uniform rates.

    Each step costs one scan and one aggregation. Each domain's error is normalized by its available
    tokens and each document's step by its token count. The gradient then has Lipschitz constant 1,
    so a unit step size is safe and no line search is needed.
    """
    initial_rate = min(sum(targets) / sum(available_tokens), config.max_rate)
    checkpoint = scored
    rates = scored.withColumns(
        {"rate": F.lit(initial_rate), "previous": F.lit(initial_rate)}
    )
    totals = prev_totals = [initial_rate * available for available in available_tokens]
    abs_tol = config.tolerance * sum(targets)
    for step in range(config.max_steps):
        if (
            _max_abs_difference(totals, targets) <= abs_tol
            or step
            and _max_abs_difference(totals, prev_totals) <= abs_tol / 10
        ):
            break
        momentum = step / (step + 3)
        residuals = [
            (
                (current + momentum * (current - previous) - target) / available
                if available
                else 0.0
            )
            for current, previous, target, available in zip(
                totals, prev_totals, targets, available_tokens
            )
        ]
        rate = _next_rate(residuals, momentum, config.max_rate)
        rates = rates.withColumns({"rate": rate, "previous": F.col("rate")})
        if (step + 1) % _STEPS_PER_CHECKPOINT == 0:
            rates = materialize(rates)
            release(checkpoint)
            checkpoint = rates
        prev_totals, totals = totals, _expected_tokens(rates, len(available_tokens))
    if (max_error := _max_abs_difference(totals, targets)) > abs_tol:
        _log.warning(
            "the closest mixture found misses a target by %.0f tokens", max_error
        )
    return rates


def _next_rate(residuals: Sequence[float], momentum: float, max_rate: float) -> Column:
    lookahead = F.col("rate") + momentum * (F.col("rate") - F.col("previous"))
    gradient_terms = F.zip_with(
        "posteriors",
        F.lit(list(residuals)),
        lambda posterior, residual: posterior * residual,
    )
    updated_rate = F.aggregate(gradient_terms, lookahead, lambda acc, term: acc - term)
    return F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate)))


def _max_abs_difference(first: Sequence[float], second: Sequence[float]) -> float:
    return max(abs(a - b) for a, b in zip(first, second))
