"""Resample a corpus to target domain weights, given probabilistic domain membership.

Document ``i`` has ``t[i]`` tokens, posteriors ``p[i]`` and a sampling rate ``r[i] >= 0``. The rates minimize the
squared distance between the expected domain totals, ``sum(r[i] t[i] p[i])``, and the targets.

A projected-gradient step adds ``p[i] . step`` to every rate, where ``step`` has one value per domain, and clips it at
0. A rate can therefore be recomputed from the posteriors and the step history. Rates are never stored or shuffled, and
each step is one aggregation over the posteriors.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    explode,
    floor,
    from_json,
    greatest,
    lit,
    map_from_arrays,
    posexplode,
    transform,
    when,
    zip_with,
)

from viewledger.llm.corpus import (
    nest_input_columns,
    document_key,
    unnest_input_columns,
    deterministic_uniform,
)
from viewledger.llm.domains import DomainClassifier
from viewledger.sources.storage import materialize

_LOG = logging.getLogger(__name__)

# All these step sizes are evaluated in one pass. The plain gradient at step size 1 never increases the loss. Scaling
# the gradient using only documents with a positive rate usually converges much faster (Bertsekas's two-metric projection).
_PLAIN_LENGTHS = (1, 2, 5)
_SCALED_LENGTHS = (0.25, 0.5, 1, 2)
_MIN_PROGRESS = 1e-3
_MIN_EIGENVALUE = 1e-6


@dataclass(frozen=True)
class SamplingRates:
    """Sampling rates defined by a shared initial rate, ``start``, and a sequence of gradient ``steps``."""

    start: float
    steps: tuple[list[float], ...] = ()

    def of(self, posteriors: Column) -> Column:
        """Return the sampling rate for a document with the given posteriors."""
        steps = _steps_literal(self.steps)
        return aggregate(
            steps,
            lit(self.start),
            lambda rate, step: _apply_rate_step(rate, posteriors, step),
        )


def build_mixing_plan(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    budget: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``tokens``, ``posteriors`` by domain, ``rate`` and sampled ``copies`` for each input row.

    ``targets`` are relative domain weights, and ``budget`` is the target token count as a multiple of the input token
    count. Infeasible targets produce the closest mix and log a warning. The copy count is the rate rounded down, plus
    one with probability equal to its fractional part, determined by a hash of the document's id and text.

    Texts are not truncated. Null and empty texts have no tokens and get rate 0. Null ids get no special handling, and
    duplicate rows each count and get the same result. Extra columns are ignored. Empty input produces empty output.
    """
    posteriors_df = _compute_domain_posteriors(docs, classifier)
    rate = _sampling_rate(
        fit_rates(posteriors_df, _get_target_weights(classifier, targets), budget)
    )
    return posteriors_df.withColumn("rate", rate).select(
        "document.doc_id",
        "tokens",
        map_from_arrays(lit(classifier.domains), "posteriors").alias("posteriors"),
        "rate",
        _sample_copy_count(col("rate"), seed).alias("copies"),
    )


def mix(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    budget: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row, unchanged, per ``build_mixing_plan``. Texts are classified twice to avoid shuffling them."""
    rate = _sampling_rate(
        fit_rates(
            _compute_domain_posteriors(docs, classifier),
            _get_target_weights(classifier, targets),
            budget,
        )
    )
    classified_df = nest_input_columns(
        docs, document=document_key(), member=classifier.memberships()
    ).select("row", "document", "member.*")
    copies_array = array_repeat(
        lit(0), _sample_copy_count(col("rate"), seed).cast("int")
    )
    return unnest_input_columns(
        classified_df.withColumn("rate", rate).select("row", explode(copies_array))
    )


def fit_rates(
    df: DataFrame,
    weights: Sequence[float],
    budget: float = 1.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> SamplingRates:
    """Fit sampling rates to materialized ``tokens`` and ``posteriors``.

    The fit converges when no domain's residual exceeds ``tolerance`` times the total target token count. The loss
    weights residuals by the inverse Gram matrix of the posteriors, so that small and overlapping domains converge as
    fast as large ones.
    """
    num_domains = len(weights)
    posteriors = col("posteriors")
    gram = _expected_tokens(df, posteriors, num_domains, num_domains)
    target_tokens = budget * gram.sum() * np.array(weights) / sum(weights)
    rates = SamplingRates(float(budget))
    residual = target_tokens - budget * gram.sum(axis=0)
    metric = _pseudo_inverse(gram)

    while abs(residual).max() > tolerance * target_tokens.sum():
        rates_df = df.withColumn("rate", rates.of(posteriors))
        scaling = _pseudo_inverse(
            _expected_tokens(
                rates_df.filter("rate > 0"), posteriors, num_domains, num_domains
            )
        )
        steps = np.vstack(
            [
                np.outer(_PLAIN_LENGTHS, metric @ residual),
                np.outer(_SCALED_LENGTHS, scaling @ residual),
            ]
        )
        steps = steps.round(9).tolist()
        trial_rates = transform(
            _steps_literal(steps),
            lambda step: _apply_rate_step(col("rate"), posteriors, step),
        )
        trial_residuals = target_tokens - _expected_tokens(
            rates_df, trial_rates, len(steps), num_domains
        )
        losses = np.einsum("sd,de,se->s", trial_residuals, metric, trial_residuals)
        if (
            losses.min() >= (1 - _MIN_PROGRESS) * (residual @ metric @ residual)
            or len(rates.steps) == max_steps
        ):
            _LOG.warning(
                "the mix stays %s tokens short of its targets",
                residual.round().tolist(),
            )
            break
        rates = SamplingRates(rates.start, (*rates.steps, steps[losses.argmin()]))
        residual = trial_residuals[losses.argmin()]
    return rates


def _compute_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    classified_df = docs.select(
        document_key().alias("document"), classifier.memberships().alias("member")
    )
    return materialize(classified_df.select("document", "member.*"))


def _get_target_weights(
    classifier: DomainClassifier, targets: Mapping[str, float]
) -> list[float]:
    if (
        set(targets) - set(classifier.domains)
        or min(targets.values()) < 0
        or not sum(targets.values())
    ):
        raise ValueError(
            f"targets must be non-negative weights, not all 0, for some of {classifier.domains}"
        )
    return [targets.get(domain, 0.0) for domain in classifier.domains]


def _apply_rate_step(rate: Column, posteriors: Column, step: Column) -> Column:
    deltas = zip_with(
        posteriors, step, lambda posterior, domain_step: posterior * domain_step
    )
    return greatest(aggregate(deltas, rate, lambda acc, delta: acc + delta), lit(0.0))


def _steps_literal(steps: Sequence[list[float]]) -> Column:
    return from_json(lit(json.dumps(steps)), "array<array<double>>")


def _pseudo_inverse(gram: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(gram, _MIN_EIGENVALUE, hermitian=True)


def _expected_tokens(
    df: DataFrame, rates: Column, num_rates: int, num_domains: int
) -> np.ndarray:
    """Return the expected token count per domain for each of the ``num_rates`` entries in the ``rates`` array."""
    sums_df = (
        df.select("tokens", "posteriors", rates.alias("rates"))
        .select(
            "tokens", "rates", posexplode("posteriors").alias("domain", "posterior")
        )
        .groupBy("domain")
        .agg(
            *(
                F.sum(col("rates")[i] * col("tokens") * col("posterior"))
                for i in range(num_rates)
            )
        )
    )
    totals = np.zeros((num_rates, num_domains))
    for domain, *tokens_by_rate in sums_df.collect():
        totals[:, domain] = tokens_by_rate
    return totals


def _sampling_rate(rates: SamplingRates) -> Column:
    return when(col("tokens") > 0, rates.of(col("posteriors"))).otherwise(0.0)


def _sample_copy_count(rate: Column, seed: int) -> Column:
    return floor(rate + deterministic_uniform("document", lit(seed)))
