from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, documents, generate_text
from tillhouse.llm import queries
from tillhouse.llm.toxicity import ToxicityClassifier, calibrate_thresholds

SCHEMA = "doc_id long, text string, lang string"


def insulting(seed, words=60):
    """Generate text with a variant of the synthetic insult 'blorg' in the middle."""
    return f"{generate_text(seed, words // 2)} blorg{generate_text(seed, 1).lower()} {generate_text(-seed - 5000, words // 2)}"


def fit_classifier(spark, count, **sample_limits):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 60) if doc_id % 5 else insulting(doc_id),
            "north",
        )
        for doc_id in range(count)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(count)]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (10**9, 1)] if count else []
    docs = documents(spark, rows + rows[:3], ["toxic", "score"], SCHEMA)
    labels = spark.createDataFrame(labels + edge_case_labels, "doc_id long, toxic int")
    return docs, ToxicityClassifier.fit(docs, labels, **sample_limits)


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_classifier(spark, 400)[1]


def test_detects_unseen_variants_anywhere_in_long_text(classifier):
    toxic_scores = classifier.network.score(
        [*map(insulting, range(1000, 1040)), f"{generate_text(1, 20_000)} Blorgish!"]
    )
    clean_scores = classifier.network.score(
        [generate_text(seed, 60) for seed in range(1000, 1040)]
    )
    assert toxic_scores.min() > 0.3 > clean_scores.max()


def test_batch_scores_match_individual_scores(classifier):
    texts = [insulting(2000), "", generate_text(2001, 40), "blorg", "a"]
    assert classifier.network.score(texts).tolist() == [
        classifier.network.score([text])[0] for text in texts
    ]


def test_scores_all_edge_case_rows(spark, classifier):
    docs = documents(
        spark,
        [(*row, None) for row in EDGE_CASE_ROWS],
        ["score", "threshold", "toxic"],
        SCHEMA,
    )
    scored_rows = classifier.flag(docs).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.score < row.threshold == 0.3 and not row.flagged for row in scored_rows
    )


def test_calibrated_thresholds_separate_classes_per_language(spark):
    rows = [
        ("high", 0.605, 0),
        ("high", 0.9, 1),
        ("low", 0.02, 0),
        ("low", 0.155, 1),
    ] * 10 + [("rare", 0.9, 1)]
    thresholds = calibrate_thresholds(
        spark.createDataFrame(rows, "lang string, score double, toxic int")
    )
    assert dict(thresholds.collect()) == {"high": 0.61, "low": 0.15}


def test_training_sample_respects_size_limits(spark):
    assert (
        10
        < fit_classifier(spark, 400, max_examples=100, max_bytes=8000)[
            1
        ].examples.count()
        <= 25
    )


@pytest.mark.parametrize("count", [0, 1])
def test_scores_are_constant_when_training_data_lacks_a_class(spark, count):
    docs, degenerate_classifier = fit_classifier(spark, count)
    assert degenerate_classifier.flag(docs).count() == docs.count()
    assert (
        len(
            set(
                degenerate_classifier.network.score(
                    ["", insulting(1), generate_text(1, 30)]
                )
            )
        )
        == 1
    )


def test_held_out_f1_score_exceeds_minimum(spark, samples):
    sample_dir = str(samples / "sf0.1")
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    predictions = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion = row_multiset(predictions, "toxic", "predicted")
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )
