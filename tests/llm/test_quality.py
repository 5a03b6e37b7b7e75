import numpy as np
import pyarrow as pa
import pytest

from cylmart.llm import queries
from cylmart.llm.corpus import read_table
from cylmart.llm.heuristics import TextProfile
from cylmart.llm.label_model import LabelModel
from cylmart.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = (
    lambda words: " ".join(f"{word.upper()}!!!" for word in words),
    lambda words: " ".join(f"{word}@#$" for word in words),
    lambda words: " > ".join(words),
    lambda words: " ".join(word for word in words[:5] for _ in range(20)),
)


def generate_good_and_bad_texts(
    first_seed: int, count: int
) -> tuple[list[str], list[str]]:
    seeds = range(first_seed, first_seed + count)
    good_texts = [
        generate_text(seed, 10 + seed % 200, language)
        for seed in seeds
        for language in SYLLABLES
    ]
    return good_texts, [
        TEXT_CORRUPTIONS[seed % len(TEXT_CORRUPTIONS)](generate_text(seed, 80).split())
        for seed in seeds
    ]


def test_label_model_recovers_accuracies_from_vote_agreement():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.6)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    is_good = true_labels[:, 0] > 0
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > np.mean((votes.sum(axis=1) > 0) == is_good) + 0.02
    )


def test_metrics_respect_text_boundaries():
    metrics = TextProfile(pa.array(["go go go GO! #", None, "# é."])).measures
    assert metrics["stutter"].tolist() == [2 / 5, 0, 0]
    assert metrics["commonest_word"].tolist() == [3 / 5, 0, 1 / 2]
    assert metrics["letters"].tolist() == [8 / 10, 0, 1 / 3]
    assert metrics["capitals"].tolist() == [2 / 8, 0, 0]


def test_drops_only_low_quality_texts_from_unseen_data(spark):
    model = fit_quality_model(
        documents(
            spark,
            enumerate(
                [*sum(generate_good_and_bad_texts(0, 100), []), *EDGE_CASE_TEXTS]
            ),
        )
    )
    good_texts, bad_texts = generate_good_and_bad_texts(1000, 40)
    good_texts, bad_texts = [*good_texts, "Ka ru.", generate_text(7, 90_000)], [
        *bad_texts,
        None,
        "",
        " \n",
        f"{generate_text(1, 50)} {'$$$ ' * 90_000}",
    ]
    corpus_df = documents(
        spark,
        [*enumerate(good_texts + bad_texts), (None, good_texts[0]), (0, good_texts[0])],
    )
    expected = [(None,), (0,), *((doc_id,) for doc_id in range(len(good_texts)))]
    scores_df = score_quality(corpus_df, model)
    assert collect_sorted_rows(scores_df.where("kept"), "doc_id") == expected
    assert (
        scores_df.where("score BETWEEN 0 AND 1").count()
        == len(good_texts + bad_texts) + 2
    )
    assert drop_low_quality(corpus_df, model).columns == corpus_df.columns
    assert collect_sorted_rows(drop_low_quality(corpus_df, model), "doc_id") == expected


def test_model_fit_on_empty_input_keeps_all_texts_with_words(spark):
    model = fit_quality_model(documents(spark, []))
    assert score_quality(documents(spark, []), model).count() == 0
    assert collect_sorted_rows(
        score_quality(documents(spark, [(1, "$$$"), (2, None)]), model)
    ) == [(1, 0.5, True), (2, 0, False)]


def test_query_agrees_with_held_out_labels(spark, sample_dir):
    labelled_df = queries.quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    retention_rate = labelled_df.toPandas().groupby("quality").kept.mean()
    assert retention_rate[1] > 0.99
    assert retention_rate[0] < 0.05
