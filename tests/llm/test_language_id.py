from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    row_multiset,
    documents,
    generate_text,
)
from tillhouse.llm import queries
from tillhouse.llm.kneser_ney import (
    ORDER,
    NgramQuery,
    LetterNgramModel,
    extract_letter_ngrams,
)
from tillhouse.llm.language_id import LanguageIdentifier

SCHEMA = "doc_id long, text string, lang string"
LABELLED_ROWS = [
    (seed, generate_text(seed, 80, language), language)
    for language in SYLLABLES
    for seed in range(60)
]


@pytest.fixture(scope="module")
def identifier(spark):
    edge_cases = [
        (1, None, "north"),
        (2, "12345", "numbers"),
        (3, "no language given", None),
        LABELLED_ROWS[0],
    ]
    return LanguageIdentifier.fit(
        documents(spark, LABELLED_ROWS + edge_cases, ["aside", "count"], SCHEMA)
    )


def fit_letter_model(text):
    return LetterNgramModel(
        *np.unique(extract_letter_ngrams([text])[0], return_counts=True)
    )


@pytest.mark.parametrize("context", ["the", " th", "xqe", "xqz"])
def test_next_symbol_probabilities_sum_to_one(context):
    ngrams = np.uint64(int.from_bytes(context.encode("utf-16-be")) << 16) + np.arange(
        1 << 16, dtype=np.uint64
    )
    assert NgramQuery(ngrams).probabilities(
        fit_letter_model(generate_text(1, 500))
    ).sum() == pytest.approx(1)


def test_unseen_context_backs_off_to_continuation_counts():
    model = fit_letter_model("qqqu " * 50 + "ab cb db eb")
    prob_u, prob_b = NgramQuery(
        extract_letter_ngrams(["zzzu", "zzzb"])[0][[3, 8]]
    ).probabilities(model)
    assert prob_b > prob_u


def test_ngrams_are_independent_of_other_texts_in_batch():
    texts = ["One, two", "", "a", "?!", "Été 42 x"]
    assert extract_letter_ngrams(texts)[0].tolist() == [
        ngram for text in texts for ngram in extract_letter_ngrams([text])[0]
    ]


def test_identifies_unseen_short_texts_and_rejects_unknown_languages(spark, identifier):
    rows = [
        (doc_id, generate_text(doc_id + 500, 12, language))
        for doc_id, language in enumerate([*SYLLABLES] * 20)
    ]
    predictions = identifier.identify(
        documents(spark, [*rows, (99, "αυτό δεν είναι καμία από τις γνωστές γλώσσες")])
    )
    predictions = predictions.orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions[:-1]] == [*SYLLABLES] * 20
    assert (
        sum(row.rejected for row in predictions[:-1]) <= 2
        and predictions[-1].rejected
        and predictions[-1].lang_pred in SYLLABLES
    )


def test_prediction_uses_full_text(spark, identifier):
    text = f"{generate_text(1, 1000, 'north')} {generate_text(2, 9000, 'south')}"
    assert (
        identifier.identify(documents(spark, [(1, text)])).first().lang_pred == "south"
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = [*EDGE_CASE_ROWS, (7, "12 + 3 \N{COMBINING ACUTE ACCENT}")]
    predictions = identifier.identify(
        documents(spark, rows, ["score", "bits", "lang"])
    ).collect()
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, row.lang_pred == "und") for row in predictions) == expected
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_total_model_size_respects_max_grams(spark):
    capped_identifier = LanguageIdentifier.fit(
        documents(spark, LABELLED_ROWS, schema=SCHEMA), max_grams=600
    )
    assert (
        300 < sum(len(model.shares[ORDER]) for model in capped_identifier.models) <= 600
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, [], schema=SCHEMA)
    empty_identifier = LanguageIdentifier.fit(empty_df)
    assert row_multiset(
        empty_identifier.identify(documents(spark, [(1, "text")])), "lang_pred", "score"
    ) == Counter([("und", 0.0)])
    assert empty_identifier.identify(empty_df).count() == 0


def test_accuracy_on_held_out_sample_documents(spark, samples):
    corpus_dir = str(samples / "sf0.01")
    held_out_df = (
        queries.languages(spark, corpus_dir)
        .filter("held_out")
        .join(queries.read_documents(spark, corpus_dir), "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.97
    )
