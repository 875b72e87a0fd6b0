"""Semi-supervised document classifiers trained with co-training (Blum and Mitchell, 1998).

One classifier uses content features and the other metadata features. In each round both score all unlabelled documents,
and each view's confident predictions become pseudo-labels for the other. The two calibrated views are then blended,
with weights fitted on a labelled holdout set.

Scoring covers the whole corpus. Fitting runs on a bounded sample, in one task per target, and returns only weights.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowmill.llm.frames import sample_ids, utf8, with_computed_columns
from rowmill.llm.quality_views import (
    N_FEATURES,
    SparseLogistic,
    calibrate,
    content_features,
    metadata_features,
    sigmoid,
)
from rowmill.session import map_concurrently
from rowmill.sources.scratch import Workspace

VIEWS = ("content", "metadata")

# One in this many labelled texts is held out of training to calibrate and blend the views.
_HOLDOUT_MODULUS = 4

_CLASSIFIER_SCHEMA = (
    "views ARRAY<STRUCT<features: ARRAY<INT>, weights: ARRAY<DOUBLE>, bias: DOUBLE>>, "
    "blend ARRAY<DOUBLE>, n_pseudo_labels ARRAY<INT>"
)


@dataclass(frozen=True)
class Classifier:
    """Classifier for one target: a log-odds model per view, and their blend weights followed by an intercept."""

    views: tuple[SparseLogistic, ...]
    blend: np.ndarray
    n_pseudo_labels: tuple[int, ...]


@dataclass(frozen=True)
class CoTrainedModel:
    """One classifier per target, and the input columns of the metadata view."""

    classifiers: dict[str, Classifier]
    metadata: tuple[str, ...]


@dataclass(frozen=True)
class _Example:
    """A document's features and label (``lessons``) for each view. Missing labels are NaN."""

    features: tuple[np.ndarray, ...]
    lessons: np.ndarray


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    metadata: Sequence[str] = ("source", "lang"),
    *,
    rounds: int = 2,
    confidence: float = 0.98,
    max_labelled: int = 20_000,
    per_round: int = 4_000,
) -> CoTrainedModel:
    """Train a classifier for each of ``targets``, the 0/1 columns of ``labels``, joined to ``docs`` on ``doc_id``.

    Training starts from a random sample of at most ``max_labelled`` labelled documents. Each of the ``rounds`` adds
    at most ``per_round`` more, sampled from all unlabelled documents whose prediction in a view reaches ``confidence``.

    Labels that are null, not 0 or 1, or conflicting across duplicate rows are ignored. Examples are deduplicated by
    text. Null text is treated as empty, and null metadata as its own category. With a single class, no labels or no
    documents, the model predicts a constant probability, which is 0.5 if there is no training data.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("confidence must be at least one half and below 1")
    inputs = docs.select(
        "doc_id",
        utf8("text").alias("text"),
        _metadata_array(metadata).alias("metadata"),
    )
    with Workspace(docs.sparkSession, "co-training") as workspace:
        labelled = _consensus_labels(labels, targets).join(
            inputs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        labelled = workspace.store(labelled)
        examples = workspace.store(
            _sample_examples(inputs, sample_ids(labelled, max_labelled), 0)
        )
        classifiers = _fit_classifiers(examples, len(targets))
        for round_number in range(1, rounds + 1):
            scorer = _make_margin_scorer(
                [view for classifier in classifiers for view in classifier.views]
            )
            scored = with_computed_columns(
                inputs,
                lambda *row: (scorer(*row),),
                "odds ARRAY<DOUBLE>",
                *inputs.columns[1:],
            )
            unlabelled = workspace.store(
                scored.select("doc_id", "odds").join(labelled, "doc_id", "left_anti")
            )
            sampled = sample_ids(
                _pseudo_labels(unlabelled, confidence), per_round, round_number
            )
            new_examples, n_new = workspace.store_with(
                _sample_examples(inputs, sampled, round_number), F.count("*")
            )
            workspace.release(unlabelled)
            if not n_new:
                break
            examples = examples.union(new_examples)
            classifiers = _fit_classifiers(examples, len(targets))
    return CoTrainedModel(dict(zip(targets, classifiers)), tuple(metadata))


def score_documents(docs: DataFrame, model: CoTrainedModel) -> DataFrame:
    """Add blended and per-view probability columns for each target, such as ``p_quality`` and ``p_quality_content``.

    Rows are scored independently on their full text. Null text is treated as empty, null metadata as its own category.
    """
    classifiers = list(model.classifiers.values())
    scorer = _make_margin_scorer(
        [view for classifier in classifiers for view in classifier.views]
    )
    blend_weights = np.array([classifier.blend for classifier in classifiers])

    def score(text: bytes, metadata: list[str | None]) -> tuple[float, ...]:
        log_odds = scorer(text, metadata).reshape(-1, len(VIEWS))
        blended = (log_odds * blend_weights[:, :-1]).sum(axis=1) + blend_weights[:, -1]
        return tuple(sigmoid(np.column_stack([blended, log_odds])).ravel().tolist())

    suffixes = ["", *(f"_{view}" for view in VIEWS)]
    schema = ", ".join(
        f"`p_{target.lower()}{suffix}` DOUBLE"
        for target in model.classifiers
        for suffix in suffixes
    )
    return with_computed_columns(
        docs, score, schema, utf8("text"), _metadata_array(model.metadata)
    )


def _metadata_array(columns: Sequence[str]) -> Column:
    return F.array(
        *(F.make_valid_utf8(F.col(name).cast("string")) for name in columns)
    ).cast("array<string>")


def _consensus_labels(labels: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Collect each document's valid, non-conflicting labels into ``lessons``, repeating each once per view."""
    values = (F.col(target).cast("double") for target in targets)
    valid = [F.when(value.isin(0, 1), value) for value in values]
    consensus = [F.when(F.min(value) == F.max(value), F.min(value)) for value in valid]
    view_labels = F.array(*(label for label in consensus for _ in VIEWS))
    return (
        labels.groupBy("doc_id")
        .agg(view_labels.alias("lessons"))
        .where(F.exists("lessons", F.isnotnull))
    )


def _pseudo_labels(scored: DataFrame, confidence: float) -> DataFrame:
    """Return the ids of documents that a view classifies confidently, with pseudo-labels for the other view."""
    threshold = math.log(confidence / (1 - confidence))
    classes = F.transform(
        "odds",
        lambda log_odds: F.when(
            F.abs(log_odds) >= threshold, (log_odds > 0).cast("double")
        ),
    )
    swapped = F.transform("classes", lambda _, i: F.get("classes", i.bitwiseXOR(1)))
    confident = scored.withColumn("classes", classes).where(
        F.exists("classes", F.isnotnull)
    )
    return confident.groupBy("doc_id").agg(F.min(swapped).alias("lessons"))


def _sample_examples(
    docs: DataFrame, sampled_labels: DataFrame, round_number: int
) -> DataFrame:
    """Build one training example, with features and labels, for each id in a bounded sample."""
    df = docs.join(sampled_labels, "doc_id").groupBy("doc_id")
    df = df.agg(F.min(F.struct("text", "metadata", "lessons")).alias("first")).select(
        "doc_id", "first.*"
    )
    schema = ", ".join(f"{view}_features BINARY" for view in VIEWS)
    df = with_computed_columns(
        df,
        lambda *row: tuple(view.tobytes() for view in _extract_view_features(*row)),
        schema,
        "text",
        "metadata",
    )
    return df.withColumns(
        {"text_key": F.xxhash64("text"), "round": F.lit(round_number)}
    ).drop("text", "metadata")


def _fit_classifiers(examples: DataFrame, n_targets: int) -> list[Classifier]:
    """Fit one classifier per target on the first example of each distinct text. Round 0 has the ground-truth labels."""
    schema = to_arrow_schema(StructType.fromDDL(_CLASSIFIER_SCHEMA))

    def fit_partition(
        target: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        text_keys = table["text_key"].to_numpy()
        rounds = table["round"].to_numpy()
        order = np.lexsort([table["doc_id"].to_numpy(), rounds])
        training, pseudo_labelled, holdout = [], [], []
        for row in order[np.unique(text_keys[order], return_index=True)[1]].tolist():
            features = tuple(
                np.frombuffer(table[f"{view}_features"][row].as_buffer(), np.int32)
                for view in VIEWS
            )
            labels = np.array(table["lessons"][row].as_py(), float).reshape(
                -1, len(VIEWS)
            )
            split = (
                pseudo_labelled
                if rounds[row]
                else training if text_keys[row] % _HOLDOUT_MODULUS else holdout
            )
            split.append(_Example(features, labels[target]))
        yield pa.RecordBatch.from_pylist(
            [asdict(_fit_classifier(training, pseudo_labelled, holdout))], schema
        )

    def fit_target(target: int) -> Classifier:
        if (
            row := examples.coalesce(1)
            .mapInArrow(partial(fit_partition, target), _CLASSIFIER_SCHEMA)
            .first()
        ) is None:
            return _fit_classifier([], [], [])
        views = (
            SparseLogistic(np.array(ids, int), np.array(weights), bias)
            for ids, weights, bias in row["views"]
        )
        return Classifier(
            tuple(views), np.array(row["blend"]), tuple(row["n_pseudo_labels"])
        )

    return map_concurrently(examples.sparkSession, fit_target, range(n_targets))


def _fit_classifier(
    training: list[_Example], pseudo_labelled: list[_Example], holdout: list[_Example]
) -> Classifier:
    def get_view_data(
        examples: list[_Example], view: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        examples = [
            example for example in examples if not math.isnan(example.lessons[view])
        ]
        labels = np.array([example.lessons[view] for example in examples])
        return [example.features[view] for example in examples], labels

    models, log_odds = [], []
    for view in range(len(VIEWS)):
        model = SparseLogistic.fit(*get_view_data(training + pseudo_labelled, view))
        features, labels = get_view_data(holdout, view)
        weights = _dense_weights([model])[:, 0]
        margins = (
            np.array([weights[example].sum() for example in features]) + model.bias
        )
        slope, intercept = calibrate(margins, labels, start=np.array([1.0, 0.0]))
        models.append(model.scaled(slope, intercept))
        log_odds.append(slope * margins + intercept)
    # For conditionally independent views, sum the log odds and subtract the double-counted prior.
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    blend = calibrate(
        np.column_stack(log_odds), labels, start=np.array([1.0, 1.0, -prior])
    )
    return Classifier(
        tuple(models),
        blend,
        tuple(
            len(get_view_data(pseudo_labelled, view)[1]) for view in range(len(VIEWS))
        ),
    )


def _extract_view_features(
    text: bytes, metadata: list[str | None]
) -> tuple[np.ndarray, np.ndarray]:
    return content_features(text), metadata_features(text, metadata)


def _dense_weights(models: Sequence[SparseLogistic]) -> np.ndarray:
    weights = np.zeros((N_FEATURES, len(models)), np.float32)
    for column, model in enumerate(models):
        weights[model.features, column] = model.weights
    return weights


def _make_margin_scorer(
    models: Sequence[SparseLogistic],
) -> Callable[[bytes, list[str | None]], np.ndarray]:
    """Build a function that returns a document's margin under each model. ``models`` must alternate between views."""
    biases = np.array([model.bias for model in models])
    weight_tables = []

    def compute_margins(text: bytes, metadata: list[str | None]) -> np.ndarray:
        # The models are serialized in sparse form and converted to dense weights once per task.
        if not weight_tables:
            weight_tables.extend(
                _dense_weights(models[view :: len(VIEWS)]) for view in range(len(VIEWS))
            )
        views = _extract_view_features(text, metadata)
        sums = [
            table.take(view, axis=0).sum(axis=0, dtype=float)
            for table, view in zip(weight_tables, views)
        ]
        return np.column_stack(sums).ravel() + biases

    return compute_margins
