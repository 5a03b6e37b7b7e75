"""Weakly supervised quality classifier that requires no labelled data.

Heuristic labelling functions vote on every document in the corpus. A label model estimates their accuracies from the
vote pattern counts, and its posterior probabilities serve as soft labels for training a linear classifier on hashed
features. This lets the classifier score texts on which the labelling functions abstain or disagree.

Each row is scored independently on its full text, regardless of doc_id, so identical texts get identical scores. Null
texts and texts with no words score 0. A model fitted on empty input scores all other texts 0.5, which passes the
default threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cylmart.llm.arrays import from_binary, matrix_to_binary, owners, sum_rows, mix64
from cylmart.llm.features import Bags
from cylmart.llm.heuristics import (
    KINDS,
    LABELLING_FUNCTIONS,
    LabellingFunction,
    TextProfile,
)
from cylmart.llm.label_model import LabelModel, logit, sigmoid
from cylmart.llm.selection import sample_texts
from cylmart.llm.tasks import (
    Results,
    map_chunks,
    make_text_udf,
    iter_text_chunks,
    select_texts,
)
from cylmart.operators.grouping import aggregate_by
from cylmart.session import run_in_parallel

NUM_BUCKETS = 1 << 18
QUALITY_THRESHOLD = 0.5
QUANTIZATION_LEVELS = 10
TRAINING_STEPS = 600
TRAINING_BATCH_SIZE = 48
LEARNING_RATE = 1.0


def _build_label_matrix(
    profile: TextProfile, labelling_fns: Sequence[LabellingFunction]
) -> np.ndarray:
    return np.column_stack([labelling_fn(profile) for labelling_fn in labelling_fns])


def _extract_features(profile: TextProfile) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return hash buckets and per-text offsets for three feature groups: words, word shapes and quantized metrics."""
    shapes = (
        profile.first_kinds * len(KINDS) + profile.last_kinds
    ) * 2 + profile.repeats_previous
    shape_hashes = mix64(np.arange(2 * len(KINDS) ** 2, dtype=np.uint64) + (1 << 32))
    levels = np.ceil(
        np.column_stack(list(profile.measures.values())) * QUANTIZATION_LEVELS
    ).astype(np.uint64)
    levels += np.arange(levels.shape[1], dtype=np.uint64) * (QUANTIZATION_LEVELS + 1)
    feature_groups = [
        (profile.words.hashes, profile.words.bounds),
        (shape_hashes.take(shapes), profile.words.bounds),
        (mix64(levels.ravel()), np.arange(len(levels) + 1) * levels.shape[1]),
    ]
    return [
        (hashes.view(np.int64) & (NUM_BUCKETS - 1), offsets)
        for hashes, offsets in feature_groups
    ]


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier. A text's logit is the prior logit plus the mean weight of its features in each group."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        profile = TextProfile(texts)
        logits = logit(self.labels.good_share)
        for buckets, offsets in _extract_features(profile):
            logits = logits + sum_rows(
                self.weights.take(buckets), offsets, np.float64
            ) / np.maximum(np.diff(offsets), 1)
        return sigmoid(logits) * (profile.words.counts > 0)


def fit_label_model(
    documents: DataFrame,
    labelling_fns: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
) -> LabelModel:
    """Estimate labelling function accuracies from all documents, collecting only vote pattern counts to the driver."""

    def count_patterns(batch: pa.RecordBatch) -> Results:
        patterns, counts = np.unique(
            _build_label_matrix(TextProfile(batch["text"]), labelling_fns),
            axis=0,
            return_counts=True,
        )
        yield matrix_to_binary(patterns), counts

    partial_counts_df = map_chunks(
        select_texts(documents).select("text"),
        count_patterns,
        "pattern binary, texts bigint",
    )
    totals = (
        aggregate_by(partial_counts_df, ["pattern"], texts="sum(texts)")
        .toArrow()
        .sort_by("pattern")
    )
    patterns, _ = from_binary(totals["pattern"].combine_chunks(), np.int8)
    return LabelModel.fit(
        patterns.reshape(-1, len(labelling_fns)), totals["texts"].to_numpy()
    )


def _train(
    feature_groups: list[Bags], targets: np.ndarray, prior_logit: float, seed: int
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using mini-batch SGD with AdaGrad."""
    weights = np.zeros(NUM_BUCKETS)
    squared_grad_sums = np.full(NUM_BUCKETS, 1e-2)
    for batch_indices in np.random.default_rng(seed).integers(
        len(targets), size=(TRAINING_STEPS, TRAINING_BATCH_SIZE)
    ):
        bags = Bags.concatenate([group.take(batch_indices) for group in feature_groups])
        rows = bags.texts % len(batch_indices)
        errors = (
            sigmoid(
                prior_logit + np.bincount(rows, weights[bags.buckets] * bags.weights)
            )
            - targets[batch_indices]
        )
        active_buckets, inverse_indices = np.unique(bags.buckets, return_inverse=True)
        gradient = np.bincount(inverse_indices, errors[rows] * bags.weights)
        squared_grad_sums[active_buckets] += gradient**2
        weights[active_buckets] -= (
            LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[active_buckets])
        )
    return weights.astype(np.float32)


def fit_quality_model(
    documents: DataFrame,
    labelling_fns: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_size: int = 6000,
    sample_bytes: int = 16 << 20,
    seed: int = 0,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on up to `sample_size` texts and `sample_bytes` bytes."""
    label_model, sample = run_in_parallel(
        documents.sparkSession,
        lambda: fit_label_model(documents, labelling_fns),
        lambda: sample_texts(documents, F.lit("all"), sample_size, sample_bytes, seed),
    )
    if not sample.num_rows:
        return QualityModel(label_model, np.zeros(NUM_BUCKETS, np.float32))
    targets, chunk_features = [], []
    for profile in map(TextProfile, iter_text_chunks(sample["text"])):
        targets.append(
            label_model.posterior(_build_label_matrix(profile, labelling_fns))
        )
        chunk_features.append(
            [
                Bags.count(owners(offsets), buckets, np.diff(offsets))
                for buckets, offsets in _extract_features(profile)
            ]
        )
    feature_groups = [Bags.concatenate(group) for group in zip(*chunk_features)]
    return QualityModel(
        label_model,
        _train(
            feature_groups, np.concatenate(targets), logit(label_model.good_share), seed
        ),
    )


def _score_column(documents: DataFrame, model: QualityModel) -> Column:
    score_udf = make_text_udf(
        documents.sparkSession, lambda texts: pa.array(model.score(texts)), "double"
    )
    return score_udf(F.col("text").cast("string"))


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return one row per document: doc_id, `score` (0 to 1) and `kept` (true if the score is at least `threshold`)."""
    scored_df = documents.select(
        "doc_id", _score_column(documents, model).alias("score")
    )
    return scored_df.withColumn("kept", F.col("score") >= threshold)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter out documents that score below `threshold`, preserving all columns. Requires no shuffle."""
    return documents.filter(_score_column(documents, model) >= threshold)
