"""Language identification using averaged embeddings of hashed subwords and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). It is fitted to a bounded
sample of each language, and its probabilities are calibrated on a held-out part of that sample.
A text is rejected if the top prediction has low confidence, or if too few of its subwords were seen in training, as
happens with an unknown script.

Each row is classified independently, using only its full text. Ties go to the language whose name sorts first. Texts
that are null or have no letters are labelled 'und' with score 0 and rejected. Rows with a null language are excluded
from training. A model fitted to no text predicts 'und' for every text and rejects only those without letters.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cylmart.llm.arrays import lengths_to_offsets, owners, sum_rows
from cylmart.llm.features import Bags
from cylmart.llm.selection import sample_texts
from cylmart.llm.tasks import make_text_udf, iter_text_chunks

UNDETERMINED = "und"
BUCKET_BITS = 17
EMBEDDING_DIM = 16
MAX_SUBWORD_LENGTH = 4
CHARACTERS_AT_ONCE = 1 << 16
EPOCHS = 3
MIN_STEPS = 2000
LEARNING_RATE = 0.2
# Without smoothing, only mislabelled texts would keep updating the weights once the rest are classified correctly.
LABEL_SMOOTHING = 0.01
# Hold out every Nth sampled text for calibration.
CALIBRATION_STRIDE = 5
# Below this calibrated probability, a prediction is more often wrong than right.
MIN_CONFIDENCE = 0.5
# An odd number near 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    is_upper = np.strings.isupper(code_points.view("U1"))
    code_points[is_upper] = [
        ord(chr(code_point).lower()[0]) for code_point in np.flatnonzero(is_upper)
    ]
    return code_points * is_letter


def _hash_subwords(code_points: np.ndarray) -> list[np.ndarray]:
    """For each subword length, return the hash bucket at every position with room for a maximum-length subword.

    A subword lies within one word and may include its leading and trailing boundaries. Bucket 0 means no subword.
    """
    size = len(code_points) - MAX_SUBWORD_LENGTH + 1
    is_letter = code_points > 0
    hashes = np.ones(size, np.uint32)
    buckets_by_length = []
    for last in range(MAX_SUBWORD_LENGTH):
        hashes = (
            hashes * _HASH_MULTIPLIER + code_points[last : size + last]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        if last < 2:
            is_subword = is_letter[:size] | is_letter[last : size + last]
        else:
            is_subword = np.all(
                [is_letter[inner : size + inner] for inner in range(1, last)], axis=0
            )
        buckets_by_length.append(
            (((hashes >> (32 - BUCKET_BITS)) + 1) * is_subword).astype(np.intp)
        )
    return buckets_by_length


def _iter_subword_buckets(
    texts: pa.Array,
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield the subword buckets for each chunk of the concatenated texts, with the text offsets within that chunk."""
    decoded = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    offsets = lengths_to_offsets([len(text) + 1 for text in decoded])
    padded = " ".join(["", *decoded, " " * MAX_SUBWORD_LENGTH])
    for start in range(0, offsets[-1], CHARACTERS_AT_ONCE):
        size = min(CHARACTERS_AT_ONCE, offsets[-1] - start)
        chunk = np.frombuffer(
            padded[start : start + size + MAX_SUBWORD_LENGTH - 1].encode("utf-32-le"),
            np.uint32,
        )
        yield _hash_subwords(_build_lowercase_table().take(chunk)), np.clip(
            offsets - start, 0, size
        )


class Example(NamedTuple):
    """Features of one text: its subword buckets, their relative frequencies, and the total subword count."""

    buckets: np.ndarray
    weights: np.ndarray
    size: int


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Calibration:
    """Length-dependent temperature scaling, since an average over fewer subwords is less reliable."""

    scale: float = 1.0
    half_trust_size: float = 0.0

    def probabilities(self, logits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.scale * sizes / (sizes + self.half_trust_size))[:, None]
        )

    @classmethod
    def fit(
        cls, logits: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> "Calibration":
        """Maximise the likelihood by grid search. Labels are smoothed as in Platt scaling to avoid overconfidence."""
        smoothing = 1 / (len(labels) + 2)
        num_classes = logits.shape[1]
        targets = (
            np.eye(num_classes)[labels] * (1 - smoothing) + smoothing / num_classes
        )
        grid = (
            cls(*params)
            for params in product(np.geomspace(0.02, 20, 31), (0, 10, 30, 100, 300))
        )
        return min(
            grid,
            key=lambda candidate: -(
                targets * np.log(candidate.probabilities(logits, sizes) + 1e-300)
            ).sum(),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `embeddings` has one row per bucket seen in training, so the bucket count bounds its size."""

    languages: tuple[str, ...]
    seen_buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    calibration: Calibration = Calibration()
    min_familiar_share: float = 0.0

    @cached_property
    def _columns(self) -> np.ndarray:
        """Per-bucket lookup table: a seen-in-training flag, then the logits or the embedding, whichever is shorter.

        The model is linear, so averaging embeddings before or after applying `output` gives the same result.
        """
        values = (
            self.embeddings @ self.output
            if len(self.languages) <= EMBEDDING_DIM
            else self.embeddings
        )
        columns = np.zeros((1 + values.shape[1], 1 + (1 << BUCKET_BITS)), np.float32)
        columns[0, self.seen_buckets], columns[1:, self.seen_buckets] = 1, values.T
        return columns

    def predict(
        self, texts: pa.Array, min_confidence: float = MIN_CONFIDENCE
    ) -> pa.StructArray:
        sizes = np.zeros(len(texts))
        totals = np.zeros((len(self._columns), len(texts)))
        for buckets_by_length, offsets in _iter_subword_buckets(texts):
            sizes += sum_rows(
                sum((buckets > 0).view(np.uint8) for buckets in buckets_by_length),
                offsets,
            )
            totals += [
                sum_rows(sum(map(column.take, buckets_by_length)), offsets, np.float64)
                for column in self._columns
            ]
        predicted_labels = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        rejected = sizes == 0
        if self.languages:
            means = (totals / np.maximum(sizes, 1)).T
            logits = (
                means[:, 1:]
                if len(self.languages) <= EMBEDDING_DIM
                else means[:, 1:] @ self.output
            )
            probabilities = self.calibration.probabilities(logits, np.maximum(sizes, 1))
            predicted_labels = np.where(rejected, -1, probabilities.argmax(axis=1))
            scores = np.where(rejected, 0, probabilities.max(axis=1))
            rejected |= (scores < min_confidence) | (
                means[:, 0] < self.min_familiar_share
            )
        names = pa.array(
            np.array([*self.languages, UNDETERMINED], object)[predicted_labels],
            pa.string(),
        )
        return pa.StructArray.from_arrays(
            [names, scores, rejected], ["lang_pred", "score", "rejected"]
        )


def _train(
    examples: list[tuple[Example, int]], num_classes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train with SGD, one example per step. AdaGrad step sizes let rare subwords learn as fast as common ones."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 + (1 << BUCKET_BITS), EMBEDDING_DIM), np.float32)
    output = rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, num_classes)).astype(
        np.float32
    )
    squared_grads = np.full(len(embeddings), 1e-8, np.float32)
    output_squared_grads = 1.0
    epochs = max(EPOCHS, -(-MIN_STEPS // len(examples)))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    targets = (
        np.eye(num_classes, dtype=np.float32) * (1 - LABEL_SMOOTHING)
        + LABEL_SMOOTHING / num_classes
    )
    for index, lr in zip(
        order, np.linspace(LEARNING_RATE, 0, len(order), dtype=np.float32)
    ):
        (buckets, weights, _), label = examples[index]
        rows = embeddings.take(buckets, axis=0)
        hidden = weights @ rows
        errors = _softmax(hidden @ output) - targets[label]
        hidden_gradient = output @ errors
        output_gradient = np.outer(hidden, errors)
        squared_grads[buckets] += weights**2 * (hidden_gradient @ hidden_gradient)
        embeddings[buckets] = rows - np.outer(
            lr * weights / np.sqrt(squared_grads[buckets]), hidden_gradient
        )
        output_squared_grads += (output_gradient**2).sum()
        output -= lr * output_gradient / np.sqrt(output_squared_grads)
    return embeddings, output


def _iter_examples(texts: pa.ChunkedArray) -> Iterator[Example]:
    for chunk in iter_text_chunks(texts, CHARACTERS_AT_ONCE):
        subwords = [
            (buckets, owners(offsets))
            for by_length, offsets in _iter_subword_buckets(chunk)
            for buckets in by_length
        ]
        buckets, rows = np.hstack(
            [(buckets[buckets > 0], rows[buckets > 0]) for buckets, rows in subwords]
        )
        sizes = np.bincount(rows, minlength=len(chunk))
        bags = Bags.count(rows, buckets, sizes)
        yield from (Example(*bags[row], size) for row, size in enumerate(sizes))


def _fit_sample(sample: pa.Table, seed: int) -> LanguageModel:
    examples_by_language = defaultdict(list)
    for language, example in zip(
        sample["stratum"].to_pylist(), _iter_examples(sample["text"])
    ):
        if example.size:
            examples_by_language[language].append(example)
    languages = tuple(sorted(examples_by_language))
    training = []
    held_out = []
    if not languages:
        return LanguageModel(
            (),
            np.empty(0, np.intp),
            np.empty((0, EMBEDDING_DIM)),
            np.empty((EMBEDDING_DIM, 0)),
        )
    for label, language in enumerate(languages):
        for position, example in enumerate(examples_by_language[language], 1):
            (training if position % CALIBRATION_STRIDE else held_out).append(
                (example, label)
            )
    embeddings, output = _train(training, len(languages), seed)
    is_seen = np.zeros(len(embeddings), np.bool_)
    for example, _ in training:
        is_seen[example.buckets] = True
    calibration_set, labels = zip(*(held_out or training))
    logits = np.array(
        [ex.weights @ embeddings[ex.buckets] @ output for ex in calibration_set],
        np.float64,
    )
    calibration = Calibration.fit(
        logits, np.array([ex.size for ex in calibration_set]), np.array(labels)
    )
    median_coverage = np.median(
        [ex.weights @ is_seen[ex.buckets] for ex in calibration_set]
    )
    return LanguageModel(
        languages,
        np.flatnonzero(is_seen),
        embeddings[is_seen],
        output,
        calibration,
        median_coverage / 2,
    )


def fit_language_model(
    documents: DataFrame,
    sample_size: int = 1000,
    sample_bytes: int = 2 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Fit on the text and lang columns, using at most `sample_size` texts and `sample_bytes` bytes per language."""
    return _fit_sample(
        sample_texts(
            documents, F.col("lang").cast("string"), sample_size, sample_bytes, seed
        ),
        seed,
    )


def _prediction_column(
    documents: DataFrame, model: LanguageModel, min_confidence: float
) -> Column:
    result_type = "struct<lang_pred: string, score: double, rejected: boolean>"
    predict_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: model.predict(texts, min_confidence),
        result_type,
    )
    return predict_udf(F.col("text").cast("string"))


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return each document's doc_id, most likely language (lang_pred), its probability (score) and `rejected`."""
    predictions = documents.select(
        "doc_id",
        _prediction_column(documents, model, min_confidence).alias("prediction"),
    )
    return predictions.select("doc_id", "prediction.*")


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Drop the documents that `identify_languages` rejects, preserving all columns. Requires no shuffle."""
    return documents.filter(
        ~_prediction_column(documents, model, min_confidence)["rejected"]
    )
