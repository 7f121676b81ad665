"""Compute sampling rates for a target domain mixture, given probabilistic domain membership."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    size,
    xxhash64,
)

from subtally.llm.features import extract_content_features
from subtally.llm.frames import sample_labelled_docs, materialize, prepare_docs
from subtally.llm.linear import Classifier
from subtally.llm.words import Words, rebatch_by_bytes

# Number of steps between materializations of the rates, which keep the query plan small.
CHECKPOINT_INTERVAL = 10

MAX_STEP_SIZE = 30.0


def mix_domains(
    docs: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    max_labelled: int = 4_000,
    seed: int = 0,
) -> DataFrame:
    """Assign each document (``doc_id``, ``text``) a sampling rate to match the domain ``weights``.

    A ``domain`` classifier is trained on up to ``max_labelled`` of the documents listed in
    ``labelled``. Each document's whitespace-delimited tokens are attributed to domains in
    proportion to its posteriors. Rates range from 0 to ``max_rate`` and are fitted so that each
    domain's expected token count equals its share of ``total_tokens``, which defaults to the
    largest total the scarcest domain can support at a rate of 1.

    Returns ``doc_id``, ``n_tokens``, ``posteriors`` by domain, the most likely ``domain`` (ties go
    to the first in ``weights``), ``rate``, and ``copies``: the rate after stochastic rounding, with
    a random draw that depends only on the id and ``seed``.

    Labelled domains missing from ``weights`` are merged into one class with a null ``domain`` and a
    target of zero. Weights of domains with no labelled examples are redistributed to the others; if
    no weighted domain has an example, every rate is 1. Null or empty text has zero tokens but still
    gets a rate from its posteriors. Rows with a null id are dropped and duplicate ids are counted
    once. Null labels are ignored, and conflicting labels resolve to the minimum value. Other
    columns are ignored.
    """
    if not weights or min(weights.values()) < 0 or max(weights.values()) == 0:
        raise ValueError(
            "weights must not be negative, and one of them must be positive"
        )
    docs = prepare_docs(docs)
    classifier, domains = _train_domain_classifier(
        docs, labelled, list(weights), max_labelled
    )
    memberships = materialize(
        _predict_domain_posteriors(docs, classifier), "memberships"
    )
    domain_weights = np.array([weights.get(domain, 0.0) for domain in domains])
    doc_rates = fit_sampling_rates(memberships, domain_weights, total_tokens, max_rate)

    posteriors = col("posteriors")
    domain_names = lit([domain for domain in domains if domain is not None]).cast(
        "array<string>"
    )
    uniform_draw = pmod(xxhash64("doc_id", lit(f"copies {seed}")), lit(2**32)) / 2**32
    return doc_rates.select(
        "doc_id",
        "n_tokens",
        map_from_arrays(domain_names, F.slice(posteriors, 1, size(domain_names))).alias(
            "posteriors"
        ),
        get(domain_names, array_position(posteriors, array_max(posteriors)) - 1).alias(
            "domain"
        ),
        "rate",
        floor(col("rate") + uniform_draw).cast("int").alias("copies"),
    )


def fit_sampling_rates(
    memberships: DataFrame,
    weights: np.ndarray,
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> DataFrame:
    """Add a ``rate`` column, fitted from ``n_tokens`` and ``posteriors`` (one entry per weight).

    Runs projected gradient descent on the squared errors between each domain's expected and target
    token counts, each divided by the domain's available tokens. Weighting rate changes by the
    tokens they affect makes 1 a safe step size; larger steps (Barzilai and Borwein, 1988) are
    accepted if they reduce the loss. Each step is one aggregation over all rows, and only
    per-domain totals are collected to the driver. Iteration stops once a step changes no total by
    more than ``tolerance * total_tokens``. Infeasible targets are matched as closely as possible.
    """
    expected_tokens = col("rate") * col("n_tokens")
    agg_exprs = [
        F.sum(expected_tokens * col("posteriors")[domain])
        for domain in range(len(weights))
    ]

    def collect_totals(df: DataFrame) -> np.ndarray:
        # Round off the last digits, which vary with task completion order.
        return np.array(
            [float(f"{total or 0:.10g}") for total in df.agg(*agg_exprs).first()]
        )

    doc_rates = memberships.withColumn("rate", lit(1.0))
    totals = available_tokens = collect_totals(doc_rates)
    is_active = (weights > 0) & (available_tokens > 0)
    if not is_active.any():
        return doc_rates
    target_shares = np.where(is_active, weights, 0) / weights[is_active].sum()
    if total_tokens is None:
        total_tokens = (available_tokens[is_active] / target_shares[is_active]).min()

    available_tokens = np.where(available_tokens > 0, available_tokens, 1)
    step_size = 1.0
    for step in range(1, max_steps + 1):
        residuals = (totals - target_shares * total_tokens) / available_tokens
        candidate_rates = doc_rates.withColumn(
            "rate", _apply_gradient_step(step_size * residuals, max_rate)
        )
        delta = collect_totals(candidate_rates) - totals
        linear_decrease = -residuals @ delta
        curvature = delta @ (delta / available_tokens)
        if 2 * linear_decrease < curvature and step_size > 1:
            step_size = max(step_size / 4, 1.0)
            continue
        doc_rates = candidate_rates
        totals = totals + delta
        if np.abs(delta).max() <= tolerance * total_tokens:
            break
        step_size = min(step_size * linear_decrease / curvature, MAX_STEP_SIZE)
        if step % CHECKPOINT_INTERVAL == 0:
            doc_rates = materialize(doc_rates, "rates")
    return doc_rates


def _apply_gradient_step(scaled_residuals: np.ndarray, max_rate: float) -> Column:
    gradient = sum(
        col("posteriors")[domain] * residual
        for domain, residual in enumerate(scaled_residuals.tolist())
    )
    return least(greatest(col("rate") - gradient, lit(0.0)), lit(float(max_rate)))


def _train_domain_classifier(
    docs: DataFrame, labelled: DataFrame, domain_names: list[str], max_labelled: int
) -> tuple[Classifier, list[str | None]]:
    """Return a trained classifier and each class's domain, with None (unlisted domains) last."""
    labels = labelled.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        F.min(col("domain").cast("string")).alias("domain")
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            features = extract_content_features(batch["text"]).to_arrow()
            yield batch.select(["doc_id", "domain"]).append_column("features", features)

    sample = sample_labelled_docs(docs, labels.dropna(), max_labelled)
    sample = sample.mapInArrow(
        featurize, "doc_id long, domain string, features array<int>"
    )
    sample = sample.toArrow().sort_by("doc_id")
    sample_domains = [
        domain if domain in domain_names else None
        for domain in sample["domain"].to_pylist()
    ]
    domains = [
        domain for domain in (*domain_names, None) if domain in sample_domains
    ] or [None]
    class_ids = np.array([domains.index(domain) for domain in sample_domains], int)
    return Classifier.fit(sample["features"], class_ids, len(domains)), domains


def _predict_domain_posteriors(docs: DataFrame, classifier: Classifier) -> DataFrame:
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            posteriors = np.exp(
                classifier.log_posteriors(extract_content_features(batch["text"]))
            )
            columns = [
                batch["doc_id"],
                Words.of(batch["text"]).counts(),
                posteriors.T.tolist(),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "posteriors"])

    return docs.mapInArrow(
        classify, "doc_id long, n_tokens long, posteriors array<double>"
    )
