"""Resample a corpus to target domain weights using probabilistic domain labels.

A classifier assigns document ``d`` a probability ``p[d, k]`` for each domain ``k``. At sampling rate ``r[d]``, its
expected contribution to that domain is ``r[d] * tokens[d] * p[d, k]`` tokens. The rates are bounded by 0 and a maximum
rate, and minimise the squared errors of the per-domain token totals, each divided by the domain's available tokens.
This scaling makes a gradient step size of 1 always safe. Nesterov momentum speeds up convergence when domains overlap.

Each gradient step is defined by one value per domain, so any document's rate can be rebuilt from the step history.
Each iteration is a single read-only pass over a narrow materialised table that replays the steps and sums the totals.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    get,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ledgerloom.llm.batches import sizes_to_offsets, per_text, to_struct_array
from ledgerloom.llm.columns import document_key, unique_column_name
from ledgerloom.llm.hashing import Words
from ledgerloom.llm.naive_bayes import BUCKET_BITS, NaiveBayes, fit_naive_bayes
from ledgerloom.sources.scratch import materialise

MAX_RATE = 4.0
TOLERANCE = 1e-3


def _extract_word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = Words.of(texts)
    yield (words.hashes >> np.uint64(64 - BUCKET_BITS)).view(
        np.int64
    ), sizes_to_offsets(words.per_text)


def fit_domain_model(labelled_df: DataFrame, domain_col: str = "domain") -> NaiveBayes:
    """Train a bag-of-words domain classifier on the rows where ``text`` and ``domain_col`` are both non-null."""
    return fit_naive_bayes(labelled_df, domain_col, _extract_word_features)


def _to_posterior_matrix(posteriors: pa.ListArray, num_domains: int) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), num_domains)


def _momentum(iteration: int) -> float:
    return max(iteration - 1, 0) / (iteration + 2)


@dataclass(frozen=True)
class _SamplingRates:
    """Per-document sampling rates, represented as a shared initial rate and a history of gradient steps."""

    start: float
    largest: float
    steps: tuple[np.ndarray, ...] = ()

    def replay(
        self, token_counts: np.ndarray, posteriors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's rate and its absolute change in the last projected gradient step."""
        rates = prev_rates = lookahead = np.full(len(token_counts), self.start)
        for iteration, step in enumerate(self.steps):
            lookahead = rates + _momentum(iteration) * (rates - prev_rates)
            prev_rates = rates
            rates = np.clip(
                lookahead + (posteriors * step).sum(axis=1), 0, self.largest
            )
        return np.where(token_counts > 0, rates, 0.0), np.abs(rates - lookahead)

    def totals(
        self, scored_df: DataFrame, num_domains: int
    ) -> tuple[np.ndarray, float]:
        """Return the corpus-wide expected tokens per domain and the token-weighted rate change of the last step."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(num_domains + 1)
            for batch in batches:
                token_counts = batch["n_tokens"].to_numpy()
                posteriors = _to_posterior_matrix(batch["posteriors"], num_domains)
                rates, rate_deltas = self.replay(token_counts, posteriors)
                sums += [
                    *((rates * token_counts) @ posteriors),
                    rate_deltas @ token_counts,
                ]
            yield pa.record_batch({"sums": [sums]})

        partial_sums_df = scored_df.select("n_tokens", "posteriors").mapInArrow(
            sum_partition, "sums array<double>"
        )
        *expected, token_delta = partial_sums_df.selectExpr(
            *(f"nvl(sum(sums[{i}]), 0)" for i in range(num_domains + 1))
        ).first()
        return np.array(expected), token_delta


def _optimize_rates(
    scored_df: DataFrame, weights: np.ndarray, rates: _SamplingRates, tolerance: float
) -> tuple[_SamplingRates, np.ndarray]:
    """Iterate until the totals meet the targets or, if the bounds make that infeasible, the rates converge."""
    expected = prev_expected = rates.totals(scored_df, len(weights))[0]
    budget = expected.sum()
    if budget == 0 or weights.sum() == 0:
        return rates, expected
    target_tokens = budget * weights / weights.sum()
    available_tokens = np.maximum(expected / rates.start, 1)
    token_delta = budget
    while (
        np.abs(target_tokens - expected).max() > tolerance * budget
        and token_delta > tolerance * budget / 10
    ):
        lookahead = expected + _momentum(len(rates.steps)) * (expected - prev_expected)
        rates = replace(
            rates, steps=(*rates.steps, (target_tokens - lookahead) / available_tokens)
        )
        prev_expected, (expected, token_delta) = expected, rates.totals(
            scored_df, len(weights)
        )
    return rates, expected


def _sample_copy_count(rate: Column, doc_key: Column, seed: int) -> Column:
    """Stochastically round the rate to a copy count. The draw is hash-based, so task retries are deterministic."""
    return floor(rate + shiftrightunsigned(xxhash64(lit(seed), doc_key), 24) / 2**40)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. ``expected_tokens`` holds the per-domain totals for comparison with the targets."""

    model: NaiveBayes
    expected_tokens: Mapping[str, float]
    _rates: _SamplingRates
    _scored: DataFrame

    def report(self, seed: int = 0) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, top ``domain``, its ``posterior``, ``rate`` and ``copies``."""
        rates = self._rates
        num_domains = len(self.model.classes)

        @arrow_udf("double")
        def compute_rates(token_counts: pa.Array, posteriors: pa.Array) -> pa.Array:
            return pa.array(
                rates.replay(
                    token_counts.to_numpy(),
                    _to_posterior_matrix(posteriors, num_domains),
                )[0]
            )

        top_domain_idx = expr(
            "int(array_position(posteriors, array_max(posteriors))) - 1"
        )
        return self._scored.withColumn(
            "rate", compute_rates("n_tokens", "posteriors")
        ).select(
            "doc.doc_id",
            "n_tokens",
            get(
                lit(list(self.model.classes)).cast("array<string>"), top_domain_idx
            ).alias("domain"),
            array_max("posteriors").alias("posterior"),
            "rate",
            _sample_copy_count(col("rate"), col("doc"), seed).alias("copies"),
        )

    def sample(self, docs_df: DataFrame, seed: int = 0) -> DataFrame:
        """Replicate each row by its ``copies`` count from ``report``, numbering the copies from 1 in ``copy_no``.

        An existing ``copy_no`` column is overwritten. Rates are recomputed from the texts, which is cheaper than
        shuffling the texts for a join.
        """
        model = self.model
        rates = self._rates
        rate_col = unique_column_name(docs_df, "rate")

        def compute_rates(texts: pa.Array) -> pa.Array:
            return pa.array(rates.replay(*model.classify(texts))[0])

        copy_count = _sample_copy_count(col(rate_col), document_key(), seed)
        copy_numbers = explode(when(copy_count > 0, sequence(lit(1), copy_count)))
        return (
            docs_df.withColumn(rate_col, per_text(compute_rates, "double"))
            .withColumn("copy_no", copy_numbers)
            .drop(rate_col)
        )


def fit_mixture(
    docs_df: DataFrame,
    model: NaiveBayes,
    target_weights: Mapping[str, float],
    size: float = 1.0,
    max_rate: float = MAX_RATE,
    tolerance: float = TOLERANCE,
) -> Mixture:
    """Fit sampling rates that distribute tokens across the domains of ``model`` in proportion to ``target_weights``.

    Tokens are words. The mixture is ``size`` times the size of the corpus, and each document's expected copy count is
    at most ``max_rate``. ``tolerance`` is the allowed error per domain, as a fraction of the total token count.
    Infeasible targets get the closest least-squares fit.

    Domains without a target have weight 0, and targets unknown to the model are ignored. If the remaining weights sum
    to 0, as with an empty training set, all documents get the same rate. Null texts and texts without words get rate 0.
    Duplicate rows are each counted and get the same copy count. Ties between domains resolve to the first domain.
    Other columns are ignored.
    """
    if not 0 < size <= max_rate or any(
        weight < 0 for weight in target_weights.values()
    ):
        raise ValueError(
            "Weights must not be negative, and size must be above 0 and at most max_rate."
        )

    def score_batch(texts: pa.Array) -> pa.Array:
        token_counts, posteriors = model.classify(texts)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(model.classes)
        return to_struct_array(
            n_tokens=token_counts,
            posteriors=pa.ListArray.from_arrays(offsets, posteriors.ravel()),
        )

    domain_scores = per_text(score_batch, "n_tokens long, posteriors array<double>")
    scored_df = materialise(
        docs_df.select(document_key().alias("doc"), domain_scores.alias("of")).select(
            "doc", "of.*"
        )
    )
    weights = np.array([target_weights.get(domain, 0.0) for domain in model.classes])
    rates, expected = _optimize_rates(
        scored_df, weights, _SamplingRates(float(size), max_rate), tolerance
    )
    return Mixture(
        model,
        dict(zip(model.classes, expected.tolist(), strict=True)),
        rates,
        scored_df,
    )
