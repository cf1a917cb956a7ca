import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    row_multiset,
    documents,
    generate_text,
    runs_python,
    read_sample_rows,
)
from tillhouse.llm import quality, queries
from tillhouse.llm.quality import (
    assess_quality,
    drop_low_quality,
    jensen_shannon_distance,
    fit_references,
)
from tillhouse.sources.scratch import materialize

SCHEMA = "doc_id long, text string, lang string"
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_ROWS = [
    (seed, generate_text(seed, 10 + 5 * seed, language), language)
    for seed, language in enumerate([*SYLLABLES] * 30)
]
# Deliberately low-quality text: symbol noise, all caps, a navigation menu, a keyword list and a table of numbers.
LOW_QUALITY_ROWS = [
    (1000, generate_text(1000, 200).replace(" ", "#$% "), "north"),
    (1001, generate_text(1001, 200, "east").upper(), "east"),
    (1002, " | ".join(generate_text(1002, 200).split()), None),
    (
        1003,
        " ".join(
            word for word in generate_text(1003, 900, "south").split() if len(word) > 4
        ),
        "south",
    ),
    (1004, " ".join(str(number**3) for number in range(200)), "unheard of"),
]


def brute_force(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols, base_failed = sum(char in "#*$%&|<>" for char in text), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(
        documents(spark, CLEAN_ROWS + LOW_QUALITY_ROWS, ["word", "count"], SCHEMA)
    )


def test_base_metrics_match_brute_force(spark, references):
    rng, fragments = random.Random(2), [
        "a ",
        "a ",
        "b ",
        "b\n",
        "a\t",
        "\n",
        " \r\n",
        "<#>",
        "É😀\xa0",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(150)
    ] + EDGE_CASE_ROWS
    assessed_df = assess_quality(
        documents(spark, rows, ["lang", "kept", "n_words"]), references
    )
    assert row_multiset(assessed_df, *BASE_COLUMNS) == Counter(
        brute_force(*row) for row in rows
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    cases = [
        ([3, 1], [0.75, 0.25]),
        ([5, 0], [0.0, 1.0]),
        ([2, 0], [0.5, 0.5]),
        ([0, 0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(
            *(
                jensen_shannon_distance(lit(counts), lit(probs))
                for counts, probs in cases
            )
        )
        .first()
    )
    assert (
        distances[:3] == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])
        and distances[3] is None
    )


def test_rejects_low_quality_text_that_passes_base_rules(spark, references):
    assessed_df = assess_quality(
        documents(spark, CLEAN_ROWS + LOW_QUALITY_ROWS, schema=SCHEMA), references
    )
    assert row_multiset(assessed_df, "doc_id", "base_failed", "kept") == Counter(
        (row[0], False, row in CLEAN_ROWS) for row in CLEAN_ROWS + LOW_QUALITY_ROWS
    )


def test_references_are_robust_to_long_spam_and_many_near_duplicates(spark):
    spam_rows = [
        (doc_id, f"BUY NOW AT THE LOWEST PRICES ANYWHERE, ONLY {doc_id} LEFT", "north")
        for doc_id in range(2000, 2090)
    ]
    docs = documents(
        spark,
        [*CLEAN_ROWS, *spam_rows, (3000, "spam " * 50_000, "south")],
        schema=SCHEMA,
    )
    assert row_multiset(drop_low_quality(docs)) == Counter(CLEAN_ROWS)


def test_wrong_or_missing_language_uses_nearest_reference(spark, references):
    docs = documents(
        spark,
        [(1, generate_text(1, 900, "south"), lang) for lang in ("east", None, "new")],
        schema=SCHEMA,
    )
    assert row_multiset(assess_quality(docs, references), "reference_lang", "kept") == {
        ("south", True): 3
    }


def test_falls_back_to_base_rules_without_references_and_preserves_columns(spark):
    docs = documents(
        spark,
        [CLEAN_ROWS[5], CLEAN_ROWS[5], (None, None, None), (2, "too short", "north")],
        ["kept"],
        SCHEMA,
    )
    assert row_multiset(drop_low_quality(docs)) == {(*CLEAN_ROWS[5], "noise"): 2}


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [], schema=SCHEMA)).count() == 0


def test_sample_corpus_matches_labels_without_python_udfs(spark, samples, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        quality,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    assessed_df = queries.quality_assessments(spark, str(samples / "sf0.01"))
    assert row_multiset(assessed_df, *BASE_COLUMNS) == Counter(
        brute_force(*row) for row in read_sample_rows(samples / "sf0.01")
    )
    labelled_df = assessed_df.filter("not base_failed").join(
        spark.read.parquet(f"{samples}/sf0.01/labels.parquet"), "doc_id"
    )
    confusion_matrix = row_multiset(labelled_df, "quality", "kept")
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
    assert not any(map(runs_python, [*materialized_dfs, assessed_df]))
