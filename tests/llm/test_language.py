import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import plan_of
from veleta.llm import language, queries

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta re mi lo sun",
    "bb": "kro zuf pich ßo wyg",
    "cc": "жи да ну мо ле",
}


def mixed(**word_counts: int) -> str:
    return " ".join(
        generate_text(count, count, SYLLABLES[lang])
        for lang, count in word_counts.items()
    )


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    texts = [generate_text(-1, 2000, syllables) for syllables in SYLLABLES.values()]
    labels = [*SYLLABLES, None, "und", "no letters", "aa"]
    return language.train(
        documents(spark, [*texts, "ta", "ta", "123", None], lang=labels)
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_identifies_languages_and_their_proportions(spark, model):
    mixtures = [{"bb": 3}, {"aa": 300, "cc": 700}, {"aa": 50, "bb": 30, "cc": 20}]
    mixtures.append({"aa": 100_000, "bb": 300_000})
    texts = [mixed(**word_counts) for word_counts in mixtures]
    rows = sorted(language.identify(documents(spark, texts), model).collect())
    for word_counts, row in zip(mixtures, rows, strict=True):
        shares = {
            lang: count / sum(word_counts.values())
            for lang, count in word_counts.items()
        }
        assert dict(row.languages) == pytest.approx(shares, abs=0.01)
        assert (
            row.lang_pred
            == row.languages[0].lang
            == max(word_counts, key=word_counts.get)
        )
        assert row.score == pytest.approx(shares[row.lang_pred], abs=0.01)


def test_penalty_prevents_single_word_from_adding_language(spark, model):
    docs = documents(spark, [mixed(aa=40, bb=1)])
    assert len(language.identify(docs, model).first().languages) == 1
    assert len(language.identify(docs, model, penalty=0).first().languages) == 2


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    texts = [*EDGE_CASE_TEXTS, "Ⅻ ² \u0301 _", mixed(bb=9).upper()]
    predictions_df = language.identify(
        documents(spark, texts, **make_conflicting_columns(len(texts))), model
    )
    rows = sorted(predictions_df.collect())
    for text, row in zip(texts, rows, strict=True):
        has_letter = any(char.isalpha() for char in text or "")
        assert (
            (row.lang_pred != "und")
            == (0 < row.score <= 1)
            == bool(row.languages)
            == has_letter
        )
    assert rows[-1].lang_pred == "bb"
    assert_columns_preserved(predictions_df, "score")


def test_filter_drops_unknown_languages(spark, model):
    texts = [
        mixed(aa=30),
        mixed(aa=30),
        "未知 の 文字",
        mixed(aa=30, bb=30, cc=30),
        "42",
        None,
    ]
    docs = documents(spark, texts, [1, 1, 2, 3, 4, None], **make_conflicting_columns(6))
    filtered_df = language.filter_by_language_confidence(docs, model)
    assert [row.doc_id for row in filtered_df.collect()] == [1, 1, 3]
    assert (
        language.filter_by_language_confidence(docs, model, min_share=0.5).count() == 2
    )
    assert plan_of(filtered_df).count("per_text(") == 1
    assert_columns_preserved(filtered_df)


def test_training_on_empty_table_learns_no_languages(spark):
    empty_model = language.train(documents(spark, [], lang=[]))
    docs = documents(spark, ["word", "42"])
    assert [
        row.lang_pred for row in language.identify(docs, empty_model).collect()
    ] == ["und", "und"]
    assert [
        row.text
        for row in language.filter_by_language_confidence(docs, empty_model).collect()
    ] == ["word"]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir, sample_docs):
    rows = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == sample_docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(rows) == len(sample_docs) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert sum(is_correct) / len(is_correct) > 0.97
