import zlib

import pytest

from swimshed.llm.language import fit_language_model, identify_language
from swimshed.llm.queries import predicted_languages, table
from tests.llm.brute_force import kneser_ney_bits_per_char
from tests.llm.support import (
    create_documents_df,
    create_df,
    collect_sorted,
    generate_text,
)

TRAINING_TEXTS = {
    lang: [generate_text(seed, 30, lang) for seed in range(150)]
    for lang in ("aa", "bb")
}


def create_labelled_df(spark, rows):
    return create_df(spark, rows, lang="string", text="string")


@pytest.fixture(scope="module")
def training(spark):
    rows = [(lang, text) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    return create_labelled_df(
        spark, [*rows, (None, generate_text(0, 30, "cc")), ("dd", None), ("dd", "123")]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def test_predicts_language_of_held_out_documents(spark, data_dir):
    rows = (
        predicted_languages(spark, data_dir)
        .join(table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.lang_pred == row.lang and not row.rejected for row in rows if row.held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct) > 0


def test_cross_entropy_matches_kneser_ney_reference(spark, model):
    texts = [generate_text(900, 12), "Ein, 12 BERG-öl!", "kaki qx 泳"]
    for text, row in zip(
        texts,
        collect_sorted(identify_language(create_documents_df(spark, texts), model)),
        strict=True,
    ):
        bits_per_char, lang = min(
            (kneser_ney_bits_per_char(training_texts, text, model.order), lang)
            for lang, training_texts in TRAINING_TEXTS.items()
        )
        assert (row.lang_pred, row.cross_entropy) == (
            lang,
            pytest.approx(bits_per_char),
        )


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    texts = [
        None,
        "",
        "12 😀 !",
        generate_text(1, 40, "cc"),
        generate_text(901, 40, "bb"),
        generate_text(902, 50, "bb") + generate_text(903, 500_000),
    ]
    rows = collect_sorted(identify_language(create_documents_df(spark, texts), model))
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert [row.rejected for row in rows] == [True] * 4 + [False] * 2
    assert rows[3].lang_pred in TRAINING_TEXTS and [
        row.lang_pred for row in rows[4:]
    ] == ["bb", "aa"]


def test_pruned_model_respects_max_grams_and_predicts_correctly(spark, training):
    pruned_model = fit_language_model(training, max_grams=150)
    assert (
        sum(len(language.shares.hashes) for language in pruned_model.languages.values())
        == 150
    )
    rows = collect_sorted(
        identify_language(
            create_documents_df(
                spark, [generate_text(904, 9, lang) for lang in TRAINING_TEXTS]
            ),
            pruned_model,
        )
    )
    assert [row.lang_pred for row in rows] == list(TRAINING_TEXTS)


@pytest.mark.parametrize(
    "rows, expected", [([], "und"), ([("yy", "same text"), ("xx", "same text")], "xx")]
)
def test_handles_empty_training_set_and_tied_languages(spark, rows, expected):
    predictions_df = identify_language(
        create_documents_df(spark, ["same"]),
        fit_language_model(create_labelled_df(spark, rows)),
    )
    assert predictions_df.first().lang_pred == expected
