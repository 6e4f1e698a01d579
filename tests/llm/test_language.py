import pytest

from swelter.llm.language import train_language_model
from swelter.llm.queries import document_languages
from swelter.llm.tables import read_corpus_table
from tests.llm.corpus import SYLLABLES, documents, generate_text, with_colliding_columns
from tests.rows import make_df, to_sorted_tuples

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def identify(spark):
    rows = [
        (lang, generate_text(400, seed, lang))
        for lang in SYLLABLES
        for seed in range(5)
    ]
    rows += [rows[0], (None, generate_text(50, 0)), ("aa", None), ("wordless", "123")]
    model = train_language_model(
        with_colliding_columns(make_df(spark, LABELLED_SCHEMA, rows))
    )
    assert model.languages == list(SYLLABLES)

    def predict(*texts: str | None) -> list[dict]:
        predictions = documents(spark, enumerate(texts)).withColumn(
            "found", model.identify("text")
        )
        return predictions.orderBy("doc_id").toArrow()["found"].to_pylist()

    return predict


def test_identifies_unseen_monolingual_texts_of_any_length(identify):
    cases = [(lang, num_words) for lang in SYLLABLES for num_words in (3, 50, 200_000)]

    predictions = identify(
        *(generate_text(num_words, 99, lang).upper() for lang, num_words in cases)
    )

    assert [row["mixture"] for row in predictions] == [
        [{"lang": lang, "share": 1}] for lang, _ in cases
    ]
    assert all(0.99 < row["score"] <= 1 for row in predictions)


def test_estimates_language_proportions_and_ignores_single_loanword(identify):
    parts = [
        generate_text(num_words, 7, lang)
        for lang, num_words in (("aa", 100), ("bb", 300), ("cc", 600))
    ]

    mixed, with_loanword = identify(
        " ".join(parts), f"{parts[1]} {generate_text(1, 1, 'cc')}"
    )

    shares = {entry["lang"]: entry["share"] for entry in mixed["mixture"]}
    assert shares == pytest.approx({"aa": 0.1, "bb": 0.3, "cc": 0.6}, abs=0.01)
    assert (mixed["lang"], mixed["score"]) == ("cc", pytest.approx(0.6, abs=0.01))
    assert with_loanword["mixture"] == [{"lang": "bb", "share": 1}]


def test_text_without_letters_is_undetermined(identify):
    assert (
        identify(None, "", "12 ½ ٣ € 😀")
        == [{"lang": "und", "score": 0, "mixture": []}] * 3
    )
    assert identify("漢")[0]["lang"] in SYLLABLES
    assert identify() == []


def test_predicts_undetermined_when_training_set_is_empty(spark):
    model = train_language_model(make_df(spark, LABELLED_SCHEMA, []))

    predictions = documents(spark, [(1, "word")]).select(model.identify("text")["lang"])

    assert to_sorted_tuples(predictions) == [("und",)]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")

    predictions = (
        document_languages(spark, sample_dir).where("held_out").join(docs, "doc_id")
    )

    assert predictions.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
