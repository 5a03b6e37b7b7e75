import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cylmart.llm import queries
from cylmart.llm.corpus import read_table
from cylmart.llm.language import (
    EMBEDDING_DIM,
    Calibration,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    sort_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 3 + seed, language), language)
        for seed in range(40)
        for language in SYLLABLES
    ]
    unusable_rows = [(None, text, "north") for text in EDGE_CASE_TEXTS[:3]] + [
        (1, "123", "digits"),
        (2, "unlabelled", None),
    ]
    return fit_language_model(documents(spark, rows + unusable_rows))


def test_identifies_unseen_texts_and_rejects_unidentifiable_ones(spark, model):
    valid_rows = [
        (seed, generate_text(seed, 6, language), language)
        for seed in range(100, 130)
        for language in SYLLABLES
    ]
    valid_rows += [(None, generate_text(1, 9, "east").upper(), "east")]
    valid_rows += [
        (7, f"{generate_text(1, 2000)} {generate_text(2, 90_000, 'south')}", "south")
    ]
    corpus_df = documents(
        spark,
        [
            *valid_rows,
            (-1, None),
            (-2, ""),
            (-3, "12 + 3 😀"),
            (-4, "这是为测试编造的句子"),
        ],
    )
    predictions_df = identify_languages(corpus_df, model)
    assert model.languages == ("east", "north", "south")
    assert collect_sorted_rows(
        predictions_df.where("NOT rejected"), "doc_id", "lang_pred"
    ) == sort_rows(row[::2] for row in valid_rows)
    assert collect_sorted_rows(
        predictions_df.where("lang_pred = 'und'"), "doc_id", "score"
    ) == [(-3, 0), (-2, 0), (-1, 0)]
    assert predictions_df.where("score BETWEEN 0 AND 1").count() == len(valid_rows) + 4
    assert drop_unidentified(corpus_df, model).columns == corpus_df.columns
    assert collect_sorted_rows(
        drop_unidentified(corpus_df, model), "doc_id", "text", "lang"
    ) == sort_rows(valid_rows)


def test_predictions_are_independent_of_batching_and_chunk_boundaries(
    model, monkeypatch
):
    texts = pa.array(["ka", "да", *EDGE_CASE_TEXTS, "ço"])
    unbatched_predictions = [
        model.predict(texts[i : i + 1])[0].as_py() for i in range(len(texts))
    ]
    monkeypatch.setattr("cylmart.llm.language.CHARACTERS_AT_ONCE", 5)
    assert model.predict(texts).to_pylist() == [
        pytest.approx(prediction) for prediction in unbatched_predictions
    ]


def test_more_languages_than_dimensions(spark):
    # Each synthetic language maps the same text to a distinct alphabet.
    def generate_language_text(seed: int, language: int) -> str:
        return (
            generate_text(seed, 20)
            .lower()
            .translate({97 + n: 0x4E00 + 26 * language + n for n in range(26)})
        )

    languages = range(EMBEDDING_DIM + 4)
    language_model = fit_language_model(
        documents(
            spark,
            [
                (n, generate_language_text(n, lang), str(lang))
                for n in range(10)
                for lang in languages
            ],
        )
    )
    predictions = language_model.predict(
        pa.array([generate_language_text(99, lang) for lang in languages])
    )
    assert predictions.field("lang_pred").to_pylist() == list(map(str, languages))


def test_calibration_corrects_overconfident_probabilities():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    sizes = np.full(4000, 500)
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    probabilities = Calibration.fit(8 * logits, sizes, labels).probabilities(
        8 * logits, sizes
    )
    assert probabilities.max(axis=1).mean() == pytest.approx(
        np.mean(logits.argmax(axis=1) == labels), abs=0.03
    )


def test_model_fit_on_empty_input_rejects_only_texts_without_letters(spark):
    untrained_model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), untrained_model).count() == 0
    predictions_df = identify_languages(
        documents(spark, [(1, "word"), (2, "?")]), untrained_model
    )
    assert collect_sorted_rows(predictions_df) == [
        (1, "und", 0, False),
        (2, "und", 0, True),
    ]


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    corpus_df = read_table(spark, sample_dir, "documents")
    predictions_df = queries.document_languages(spark, sample_dir)
    joined_pdf = predictions_df.join(corpus_df, "doc_id").toPandas()
    assert joined_pdf.held_out.equals(
        joined_pdf.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1)
    )
    assert (joined_pdf.lang_pred == joined_pdf.lang)[joined_pdf.held_out].mean() > 0.98
    mislabelled_df = corpus_df.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 3 = 1, 'wrong', lang)")
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), predictions_df)
