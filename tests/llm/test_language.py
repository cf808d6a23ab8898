import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from gridtally.llm import language
from gridtally.llm.language import (
    fit_language_model,
    identify_languages,
    infer_mixtures,
)
from gridtally.llm.queries import document_languages, read_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "abcdefgh", "bb": "ghijklmn", "cc": "абвгдежз"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture
def model(spark, random):
    rows = [
        (id, prose(random, 2000, ALPHABETS[lang]), lang)
        for id, lang in enumerate(ALPHABETS)
    ]
    edge_cases = [(None, None, "aa"), (8, "zzz zzz", None), (9, "123", "dd"), rows[0]]
    return fit_language_model(
        with_conflicting_columns(
            spark.createDataFrame(rows + edge_cases, LABELLED_SCHEMA)
        )
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    rows = (
        document_languages(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents").drop("text"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_estimates_language_proportions_in_mixed_text(spark, random, model):
    mixed = " ".join(
        prose(random, n, ALPHABETS[lang]) for lang, n in [("aa", 30), ("cc", 70)]
    )
    monolingual = prose(random, 100, ALPHABETS["bb"])
    unseen = prose(random, 100, "αβγδεζ")
    # The dominant language starts only after many thousands of characters.
    long_mixed = (
        prose(random, 20_000, ALPHABETS["aa"])
        + " "
        + prose(random, 30_000, ALPHABETS["bb"])
    )
    rows = identify_languages(
        make_documents(spark, [mixed, monolingual, unseen, long_mixed]), model
    ).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert dict(rows[0].languages) == pytest.approx({"cc": 0.7, "aa": 0.3}, abs=0.01)
    assert dict(rows[1].languages) == {"bb": 1.0}
    assert rows[2].lang_pred in ALPHABETS and rows[2].score == 0
    assert (rows[3].lang_pred, rows[3].score) == ("bb", pytest.approx(0.6, abs=0.01))


def test_adds_mixture_component_only_if_gain_exceeds_penalty():
    log_likelihoods = np.float32([[0] * 18 + [-8] * 2, [-8] * 18 + [0] * 2])
    lenient, strict = (
        infer_mixtures(log_likelihoods, np.array([20]), penalty)[0]
        for penalty in (1, 5)
    )
    assert lenient.ravel() == pytest.approx([0.9, 0.1], abs=0.001)
    assert strict.ravel().tolist() == [1, 0]


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, (None, "abc"), (None, "abc")])
    )
    rows = collect_sorted(
        identify_languages(docs_df, model), "doc_id", "text", "lang_pred", "score", "id"
    )
    assert rows[-1] == rows[-2] == (None, "abc", "aa", 1.0, "theirs")
    for _, text, predicted, score, _ in rows:
        assert (predicted == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (predicted != "und")


def test_handles_empty_tables(spark, model):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    assert identify_languages(empty_df, model).collect() == []
    predictions_df = identify_languages(
        make_documents(spark, ["abc"]), fit_language_model(empty_df)
    )
    assert collect_sorted(predictions_df, "lang_pred", "score") == [("und", 0.0)]


def test_breaks_language_ties_alphabetically(spark):
    tied_df = spark.createDataFrame(
        [(1, "abc", "zz"), (2, "abc", "yy")], LABELLED_SCHEMA
    )
    predictions_df = identify_languages(tied_df, fit_language_model(tied_df))
    assert collect_sorted(predictions_df, "lang_pred") == [("yy",), ("yy",)]


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            make_documents(spark, ["a", "b", "c"]).withColumn("lang", col("text"))
        )
