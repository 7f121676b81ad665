from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from subtally.llm.mixing import fit_sampling_rates, mix_domains
from subtally.llm.queries import LANGUAGE_WEIGHTS, language_mix
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_tables, collect_rows


def select_doc_domains(docs):
    return docs.select("doc_id", col("lang").alias("domain"))


def expected_tokens(mixed: dict[int, dict]) -> Counter:
    totals = Counter()
    for row in mixed.values():
        totals.update(
            {
                domain: prob * row["rate"] * row["n_tokens"]
                for domain, prob in row["posteriors"]
            }
        )
    return totals


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = Random(1)
    languages = rng.choices(["en", "de", "fr"], [6, 2, 2], k=900)
    return [
        (doc_id, generate_text(rng, rng.randint(30, 90), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


def test_mixes_unlabelled_documents_by_true_language(spark, corpus):
    docs = documents(spark, corpus)
    mixed = collect_by_id(
        mix_domains(
            docs, select_doc_domains(docs).filter("doc_id < 150"), {"en": 1, "de": 1}
        )
    )
    assert all(
        mixed[doc_id]["domain"] == (None if lang == "fr" else lang)
        for doc_id, _, lang in corpus
    )
    sampled = Counter()
    for doc_id, text, lang in corpus:
        assert (
            mixed[doc_id]["n_tokens"] == len(text.split())
            and 0 <= mixed[doc_id]["rate"] <= 1
        )
        sampled[lang] += mixed[doc_id]["copies"] * len(text.split())
    assert (
        sampled["en"] == pytest.approx(sampled["de"], rel=0.2)
        and sampled["fr"] < 0.03 * sampled["de"]
    )


def test_upsamples_rare_domain_to_meet_token_budget(spark, corpus):
    docs = documents(spark, corpus)
    weights = {"en": 0.2, "de": 0.6, "fr": 0.2, "unseen": 5}
    mixed = collect_by_id(
        mix_domains(
            docs, select_doc_domains(docs), weights, total_tokens=50_000, max_rate=4
        )
    )
    target_tokens = {"en": 10_000, "de": 30_000, "fr": 10_000}
    assert dict(expected_tokens(mixed)) == pytest.approx(target_tokens, rel=0.005)
    assert all(abs(row["copies"] - row["rate"]) < 1 for row in mixed.values())
    assert max(row["copies"] for row in mixed.values()) == 3


@pytest.mark.parametrize("weights", [(0.25, 0.35, 0.4), (0.1, 0.6, 0.3)])
def test_sampling_rates_meet_targets_with_soft_assignments(spark, weights):
    rng = np.random.default_rng(2)
    tokens = rng.integers(0, 500, 400)
    posteriors = rng.dirichlet([0.6, 0.3, 0.3], 400)
    rows = list(zip(tokens.tolist(), posteriors.tolist()))
    posteriors_df = spark.createDataFrame(
        rows, "n_tokens long, posteriors array<double>"
    ).coalesce(1)
    rates_df = fit_sampling_rates(
        posteriors_df.cache(), np.array(weights), total_tokens=60_000, max_rate=10
    )
    tokens, posteriors, rates = map(np.array, zip(*collect_rows(rates_df)))
    assert rates.min() >= 0
    assert (rates * tokens) @ posteriors == pytest.approx(
        60_000 * np.array(weights), rel=0.02
    )


def test_sample_corpus_mix_matches_target_weights(spark, medium):
    mixed = collect_by_id(language_mix(spark, medium))
    totals = expected_tokens(mixed)
    shares = {domain: tokens / totals.total() for domain, tokens in totals.items()}
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.005)
    assert mixed.keys() == {
        row["doc_id"] for row in read_tables(medium, "documents")["documents"]
    }


def test_handles_edge_case_rows(spark, corpus):
    long_text = generate_text(Random(3), 200_000, "de")
    edge_cases = [
        (-1, None, "en"),
        (-2, "", None),
        (-3, long_text, None),
        (None, "the of", "en"),
        corpus[0],
    ]
    docs = with_conflicting_columns(
        documents(spark, corpus[:200] + edge_cases), "domain rate posteriors n_tokens"
    )
    mixed = collect_by_id(
        mix_domains(docs, select_doc_domains(docs), {"en": 1, "de": 1, "fr": 1})
    )
    assert len(mixed) == 203 and mixed[-1]["n_tokens"] == mixed[-2]["n_tokens"] == 0
    assert mixed[-1]["rate"] == mixed[-2]["rate"]
    assert (mixed[-3]["n_tokens"], mixed[-3]["domain"]) == (200_000, "de")


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b", None), (2, None, None)], [(1, "a b", "xx")]]
)
def test_keeps_all_documents_when_no_target_domain_is_labelled(spark, rows):
    docs = documents(spark, rows)
    mixed = mix_domains(docs, select_doc_domains(docs), {"en": 1})
    assert collect_rows(mixed, "domain", "rate", "copies") == [(None, 1.0, 1)] * len(
        rows
    )
