"""Tests for quality scoring. The low-quality and toxic examples are synthetic."""

from random import Random

import numpy as np
import pytest

from subtally.llm.quality import score_quality
from subtally.llm.queries import table
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import read_tables, collect_rows

INSULTS = ["nitwit", "dolt", "buffoon"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def corpus() -> list[tuple[tuple, tuple]]:
    """Return document rows paired with their ground-truth labels."""
    rng, rows = Random(1), []
    for doc_id in range(600):
        lang = rng.choice(["en", "de"])
        kind = rng.randrange(10)
        tokens = words(rng, rng.randint(40, 200), lang)
        tokens = {
            0: [f"{word.upper()}!!" for word in tokens],
            1: tokens[:2] * 40,
            2: [*tokens, *rng.sample(INSULTS, 2)],
        }.get(kind, tokens)
        rows.append(
            (
                (doc_id, " ".join(tokens), lang, "web"),
                (doc_id, int(kind > 1), int(kind == 2)),
            )
        )
    return rows


def test_classifies_held_out_documents_correctly(spark, corpus):
    rows, labels = zip(*corpus)
    scored = collect_by_id(
        score_quality(documents(spark, rows), make_labels_df(spark, labels[:300]))
    )
    for doc_id, quality, toxic in labels[300:]:
        assert (scored[doc_id]["score"] > 0.5, scored[doc_id]["toxicity"] > 0.5) == (
            quality,
            toxic,
        )
        assert scored[doc_id]["keep"] == (quality and not toxic)


def test_held_out_accuracy_on_sample_corpus(spark, large):
    train_labels = table(spark, large, "labels").filter("doc_id % 3 != 0")
    scored = collect_by_id(
        score_quality(table(spark, large, "documents"), train_labels)
    )
    held_out = [
        row for row in read_tables(large, "labels")["labels"] if row["doc_id"] % 3 == 0
    ]

    def get_keep_rate(quality: int, toxic: int) -> float:
        class_rows = [
            row
            for row in held_out
            if (row["quality"], row["toxic"]) == (quality, toxic)
        ]
        return np.mean([scored[row["doc_id"]]["keep"] for row in class_rows])

    assert (
        get_keep_rate(1, 0) > 0.99
        and get_keep_rate(0, 0) < 0.05
        and get_keep_rate(1, 1) < 0.1
    )


def test_co_training_learns_from_unlabelled_documents(spark):
    """Labelled spam is Spanish and from one source, whose unlabelled spam is French. The content
    view can only learn to flag French text from other sources via the page view's pseudo-labels.
    """
    rng = Random(2)
    lang_sources = (
        [("en", "news")] * 300
        + [("es", "farm")] * 300
        + [("fr", "farm"), ("en", "news")] * 150
    )
    lang_sources += [("fr", "elsewhere")] * 20
    rows = [
        (doc_id, generate_text(rng, 80, lang), None, source)
        for doc_id, (lang, source) in enumerate(lang_sources)
    ]
    docs = documents(spark, rows)
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id < 300), 0) for doc_id in range(600)]
    )
    scored_dfs = (
        score_quality(docs, labels, exchanges=n).filter("doc_id >= 900") for n in (0, 2)
    )
    baseline_score, co_trained_score = (
        np.mean(collect_rows(df, "content_score")) for df in scored_dfs
    )
    assert co_trained_score < 0.02 and co_trained_score < baseline_score / 3


def test_handles_edge_case_rows(spark, corpus):
    rows, labels = zip(*corpus[:300])
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, "spam eggs " * 200_000),
        (None, "the of"),
        rows[0],
        rows[0],
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *edge_cases]), "metadata junk toxic score keep pupil"
    )
    edge_case_labels = [
        (None, 0, 1),
        (-2, None, None),
        (-3, None, 0),
        (10**9, 0, 1),
        labels[1],
        (2, 0, 1),
    ]
    labels = with_conflicting_columns(
        make_labels_df(spark, [*labels, *edge_case_labels]), "text junk"
    )
    scored = collect_by_id(score_quality(docs, labels, exchanges=1))
    assert len(scored) == 303 and not scored[-3]["keep"]
    assert scored[-1] | {"doc_id": -2} == scored[-2]
    assert all(
        0 <= row["score"] <= 1 and 0 <= row["toxicity"] <= 1 for row in scored.values()
    )


@pytest.mark.parametrize("labels", [[], [(1, 1, 0), (2, 1, 0)], [(1, 0, 1)]])
def test_keeps_all_documents_with_empty_or_single_class_labels(spark, labels):
    scored = score_quality(
        documents(spark, [(1, "a b"), (2, None)]), make_labels_df(spark, labels)
    )
    assert collect_rows(scored, "score", "toxicity", "keep") == [(1.0, 0.0, True)] * 2


@pytest.mark.parametrize("count", [2, 3, 4])
def test_handles_single_minority_class_example(spark, count):
    docs = documents(
        spark,
        [
            (doc_id, generate_text(Random(doc_id), 30) if doc_id else "$$$")
            for doc_id in range(6)
        ],
    )
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id > 0), int(doc_id > 0)) for doc_id in range(count)]
    )
    assert len(collect_by_id(score_quality(docs, labels, exchanges=1))) == 6


def test_handles_empty_input(spark):
    labels = make_labels_df(spark, [(1, 1, 0), (2, 0, 1)])
    assert collect_by_id(score_quality(documents(spark, []), labels)) == {}
