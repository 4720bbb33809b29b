import pytest

from tests.llm.support import documents, collect_sorted
from tests.support import assert_same_rows, collect_tuples
from tillbook.llm import queries
from tillbook.llm.language import fit_languages, identify_languages

TRAINING_TEXTS = {
    "en": "the singing and the walking of the king is nothing but talking to a schlung",
    "de": "die Zeitung und die Wohnung der Schlange sind schlecht",
    "ru": "мы читаем новую книгу",
    None: "ignored ignored",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        documents(spark, [*TRAINING_TEXTS.values(), None], lang=[*TRAINING_TEXTS, "fr"])
    )


def predicted(spark, model, texts):
    return [
        row.lang_pred
        for row in collect_sorted(identify_languages(documents(spark, texts), model))
    ]


def test_held_out_accuracy(spark, sample_folder):
    docs = queries.read_table(spark, sample_folder(0.01), "documents")
    held_out = (
        queries.document_languages(spark, sample_folder(0.01))
        .filter("held_out")
        .join(docs, "doc_id")
    )
    rows = collect_tuples(held_out, "lang", "lang_pred", "score")
    assert (
        sum(lang == lang_pred for lang, lang_pred, _ in rows) >= 0.98 * len(rows) > 200
    )
    assert all(0 <= score <= 1 for *_, score in rows)


def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(spark, model):
    assert model.languages == ["en", "de", "ru"]
    assert predicted(spark, model, ["SCHLUNG", "Leitung", "jumping", "ю"]) == [
        "en",
        "de",
        "en",
        "ru",
    ]


def test_handles_texts_without_known_features(spark, model):
    rows = collect_sorted(
        identify_languages(documents(spark, [None, "", "12 + 3 = ½ ́", "漢字"]), model)
    )
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert rows[3].lang_pred in model.languages and rows[3].score < 0.5


def test_long_text_is_not_truncated(spark, model):
    texts = ["the king " * 200_000 + "die Zeitung " * 300_000, "книгу" * 100_000]
    assert predicted(spark, model, texts) == ["de", "ru"]


def test_handles_duplicate_rows_and_column_name_collisions(spark, model):
    docs = documents(
        spark,
        ["die Wohnung"] * 2,
        [None] * 2,
        lang=["en"] * 2,
        lang_pred=[1] * 2,
        Score=["?"] * 2,
    )
    assert_same_rows(
        identify_languages(docs, model).select("doc_id", "lang", "lang_pred"),
        [(None, "en", "de")] * 2,
    )


def test_model_without_training_text_predicts_undetermined(spark):
    assert predicted(
        spark, fit_languages(documents(spark, ["123"], lang=["en"])), ["the"]
    ) == ["und"]


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_languages(documents(spark, ["a", "b"], lang=["a", "b"]), max_languages=1)
