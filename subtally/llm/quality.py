"""Document quality filter based on co-training (Blum and Mitchell, 1998).

Two classifiers score each document from separate views: one uses its content, the other only the
page metadata and layout. Each pseudo-labels unlabelled documents for the other, and their
calibrated predictions are combined into the final score.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    row_number,
    struct,
    xxhash64,
)

from subtally.llm.features import (
    FeatureSets,
    extract_content_features,
    extract_page_features,
)
from subtally.llm.frames import (
    sample_docs,
    growing,
    sample_labelled_docs,
    let,
    materialize,
    prepare_docs,
    sanitize_text,
)
from subtally.llm.linear import UNLABELLED, Blend, Classifier, sigmoid
from subtally.llm.words import rebatch_by_bytes
from subtally.operators.rows import union_all

VIEWS = ("content", "page")
METADATA_COLUMNS = ("source", "lang")

# Reasons to reject a document. A separate model is trained for each.
DEFECT_TYPES = ("junk", "toxic")

# Every Nth labelled document is held out from training and used for calibration.
CALIBRATION_SPLIT_MODULUS = 4

# Documents whose N lowest feature hashes match are treated as near duplicates.
SKETCH_FEATURES = 8


class DefectClassifier(NamedTuple):
    """Model for one defect type: a calibrated classifier per view, and a blend of the two."""

    classifiers: list[Classifier]
    calibrations: list[Blend]
    blend: Blend

    def chances(self, views: Sequence[FeatureSets]) -> np.ndarray:
        """Return three rows of defect probabilities: one per view, then the blend."""
        log_odds = np.array(
            [
                calibrate(_predict_log_odds(classifier, view))
                for classifier, calibrate, view in zip(
                    self.classifiers, self.calibrations, views
                )
            ]
        )
        return sigmoid(np.vstack([log_odds, self.blend(log_odds)]))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = METADATA_COLUMNS,
    **settings,
) -> DataFrame:
    """Score each ``doc_id``. See ``build_quality_expression`` for the arguments and output fields.

    Rows with a null id are dropped and the rest are deduplicated by id. Other columns are ignored.
    """
    docs = prepare_docs(docs, *(col(name).cast("string") for name in metadata))
    quality_expr = build_quality_expression(docs, labels, metadata, **settings)
    return docs.select("doc_id", quality_expr.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def build_quality_expression(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = METADATA_COLUMNS,
    max_labelled: int = 20_000,
    exchanges: int = 2,
    per_exchange: int = 250,
    confidence: float = 0.98,
    threshold: float = 0.5,
) -> Column:
    """Train on ``docs`` (``doc_id``, ``text``, ``metadata``) and return a scoring expression.

    ``labels`` has ``doc_id`` and the 0/1 labels ``quality`` and ``toxic`` for a subset of documents.
    At most ``max_labelled`` of them are used for training. In each of the ``exchanges`` co-training
    rounds, both views score all unlabelled documents, and each gives the other ``per_exchange``
    pseudo-labels per defect type and class, sampled from predictions that meet ``confidence``.

    The result is a struct of ``score``, the probability of good quality; the ``content_score`` and
    ``page_score`` it combines; ``toxicity``; and ``keep``, which is false if either defect's
    probability exceeds ``threshold``.

    Null text is treated as empty, and null metadata as a regular value. Null labels and labels for
    unknown documents are ignored; conflicting labels resolve to defective. A defect type missing
    positive or negative examples has probability 0, so without labels every document is kept.
    """
    metadata_hashes = (
        xxhash64(lit(name), col(name).cast("string")) for name in metadata
    )
    metadata_hashes = array(*metadata_hashes).cast("array<long>").alias("metadata")
    docs = prepare_docs(docs, metadata_hashes)
    models = co_train(
        docs,
        _to_defect_labels(labels),
        max_labelled,
        exchanges,
        per_exchange,
        confidence,
    )

    def build_scores(probs: Column) -> Column:
        return struct(
            (1 - probs["junk"]).alias("score"),
            (1 - probs["junk_content"]).alias("content_score"),
            (1 - probs["junk_page"]).alias("page_score"),
            probs["toxic"].alias("toxicity"),
            (greatest(*(probs[defect] for defect in DEFECT_TYPES)) <= threshold).alias(
                "keep"
            ),
        )

    return let(
        _predict_probabilities(models, sanitize_text("text"), metadata_hashes),
        build_scores,
    )


def co_train(
    docs: DataFrame,
    defect_labels: DataFrame,
    max_labelled: int,
    exchanges: int,
    per_exchange: int,
    confidence: float,
) -> dict[str, DefectClassifier]:
    """Co-train a model for each defect type that has labelled examples of both classes."""
    labelled = _collect_views(sample_labelled_docs(docs, defect_labels, max_labelled))
    trainable_defects = [
        defect
        for defect in DEFECT_TYPES
        if pc.count_distinct(labelled[defect]).as_py() == 2
    ]
    models = {
        defect: _fit_defect_classifier(defect, labelled, [])
        for defect in trainable_defects
    }
    pseudo_labelled = []
    labelled_ids = defect_labels.select("doc_id")
    for iteration in range(exchanges if models else 0):
        probs = _predict_probabilities(models, col("text"), col("metadata")).alias(
            "chances"
        )
        # Materialize first so the join is not pushed below scoring, where it would shuffle the text.
        predictions = materialize(docs.select("doc_id", probs), "opinions").select(
            "doc_id", "chances.*"
        )
        predictions = materialize(
            predictions.join(growing(labelled_ids), "doc_id", "left_anti"),
            "open-opinions",
        )
        pseudo_labels = union_all(
            sample_docs(
                _select_pseudo_labels(predictions, defect, student, label, confidence),
                per_exchange,
                iteration,
            )
            for defect, student, label in product(models, VIEWS, (0, 1))
        )
        pseudo_labels = materialize(pseudo_labels, "pseudo-labels")
        pseudo_labelled.append(
            _collect_views(docs.join(broadcast(pseudo_labels), "doc_id"))
        )
        labelled_ids = labelled_ids.union(pseudo_labels.select("doc_id"))
        models = {
            defect: _fit_defect_classifier(defect, labelled, pseudo_labelled)
            for defect in trainable_defects
        }
    return models


def _to_defect_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(
            F.max(col("quality").cast("int") == 0).cast("int").alias("junk"),
            F.max(col("toxic").cast("int") != 0).cast("int").alias("toxic"),
        )
        .dropna(how="all", subset=DEFECT_TYPES)
    )


def _select_pseudo_labels(
    predictions: DataFrame, defect: str, student: str, label: int, confidence: float
) -> DataFrame:
    """Select the other view's confident predictions, unless ``student`` confidently disagrees."""
    (teacher,) = set(VIEWS) - {student}
    teacher_prob, student_prob = (
        F.abs(1 - label - col(f"{defect}_{view}")) for view in (teacher, student)
    )
    return predictions.filter(
        (teacher_prob >= confidence) & (student_prob > 1 - confidence)
    ).select("doc_id", lit(student).alias("pupil"), lit(label).alias(defect))


def _fit_defect_classifier(
    defect: str, labelled: pa.Table, pseudo_labelled: list[pa.Table]
) -> DefectClassifier:
    """Train each view on true labels and pseudo-labels, then calibrate on held-out true labels."""
    y_true = _get_labels(labelled, defect)
    held_out = np.concatenate(
        [
            np.flatnonzero(y_true == label)[1::CALIBRATION_SPLIT_MODULUS]
            for label in (0, 1)
        ]
    )
    y_train = y_true.copy()
    y_train[held_out] = UNLABELLED

    classifiers, calibrations, log_odds = [], [], []
    for view in VIEWS:
        tables = [
            labelled,
            *(
                examples.filter(pc.field("pupil") == view)
                for examples in pseudo_labelled
            ),
        ]
        features = pa.concat_tables(table.select([view]) for table in tables)[view]
        labels = np.concatenate(
            [y_train, *(_get_labels(table, defect) for table in tables[1:])]
        )
        classifier = Classifier.fit(features, labels, classes=2)
        blocks = FeatureSets.in_blocks(labelled[view])
        raw_log_odds = np.hstack(
            [_predict_log_odds(classifier, block) for _, block in blocks]
        )[:, held_out]
        classifiers.append(classifier)
        calibrations.append(
            Blend(np.ones(1), 0).refitted(raw_log_odds, y_true[held_out])
        )
        log_odds.append(calibrations[-1](raw_log_odds))

    # Start by assuming independent views: sum their log odds and subtract the double-counted prior.
    initial_blend = Blend(
        np.ones(2), -np.log((y_true == 1).sum() / (y_true == 0).sum())
    )
    return DefectClassifier(
        classifiers,
        calibrations,
        initial_blend.refitted(np.array(log_odds), y_true[held_out]),
    )


def _get_labels(examples: pa.Table, defect: str) -> np.ndarray:
    return examples[defect].fill_null(UNLABELLED).to_numpy()


def _predict_log_odds(classifier: Classifier, view: FeatureSets) -> np.ndarray:
    return np.diff(classifier.log_posteriors(view), axis=0)


def _extract_views(batch: pa.RecordBatch) -> tuple[FeatureSets, FeatureSets]:
    return extract_content_features(batch["text"]), extract_page_features(
        batch["text"], batch["metadata"]
    )


def _collect_views(sample: DataFrame) -> pa.Table:
    """Collect a bounded sample to the driver, replacing text and metadata with both feature views.

    Near duplicates with the same labels are deduplicated, or all their words would look predictive.
    """
    passthrough_schema = sample.drop("text", "metadata").schema

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            views = [view.to_arrow() for view in _extract_views(batch)]
            yield pa.record_batch(
                batch.select(passthrough_schema.names).columns + views,
                [*passthrough_schema.names, *VIEWS],
            )

    fields = [
        f"{field.name} {field.dataType.simpleString()}" for field in passthrough_schema
    ]
    schema = ", ".join(fields + [f"{view} array<int>" for view in VIEWS])
    dedup_keys = [
        F.slice("content", 1, SKETCH_FEATURES),
        *set(passthrough_schema.names) - {"doc_id"},
    ]
    is_first = row_number().over(Window.partitionBy(*dedup_keys).orderBy("doc_id")) == 1
    featurized = sample.mapInArrow(featurize, schema).withColumn("is_first", is_first)
    return featurized.filter("is_first").orderBy("doc_id").toArrow()


def _predict_probabilities(
    models: dict[str, DefectClassifier], text: Column, metadata: Column
) -> Column:
    """Return a struct of blended (``<defect>``) and per-view (``<defect>_<view>``) probabilities."""
    names = [
        f"{defect}{suffix}"
        for defect in DEFECT_TYPES
        for suffix in ("_content", "_page", "")
    ]

    def predict_batch(batch: pa.RecordBatch) -> np.ndarray:
        views = _extract_views(batch)
        zero_probs = np.zeros((3, len(batch)))
        probs = [
            models[defect].chances(views) if defect in models else zero_probs
            for defect in DEFECT_TYPES
        ]
        return np.vstack(probs)

    @arrow_udf(", ".join(f"{name} double" for name in names))
    def predict_udf(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "metadata": hashes})
        return pa.StructArray.from_arrays(
            np.hstack(list(map(predict_batch, rebatch_by_bytes([batch])))), names
        )

    return predict_udf(text, metadata)
