"""Helpers for small synthetic corpora, and edge-case rows that every operator must handle."""

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es ou ing".split(),
    "south": "ción ra os as ña do que ja ez mi ta ue ga bo".split(),
    "east": "ка ро ви на ст ол ми жу ще ты по да".split(),
}
FUNCTION_WORDS = {
    "north": "the of and to a in".split(),
    "south": "de la el y los".split(),
    "east": "и в не на".split(),
}

# Null and duplicate IDs, null and blank text, duplicate rows, non-Latin scripts, a huge word and a long repetitive text.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "x"),
    (904, "one row that is stored twice, word for word " * 6),
    (904, "one row that is stored twice, word for word " * 6),
    (905, "one id for two texts"),
    (905, "and this is the other text"),
    (None, "a row without an id"),
    (None, "a row without an id"),
    (None, None),
    (
        -1,
        "\N{ZERO WIDTH NO-BREAK SPACE}İstanbul ΟΔΟΣ naïve 😀 日本語 \x00 e\N{COMBINING ACUTE ACCENT}",
    ),
    (906, "z" * 30_000),
    (907, "again and " * 12_000),
]


def generate_text(seed, n_words, language="north"):
    """Generate sentences of random words in one of three synthetic languages."""
    rng = random.Random(seed)
    words = []
    starts_sentence = True
    for _ in range(n_words):
        content_word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        word = (
            rng.choice(FUNCTION_WORDS[language]) if rng.random() < 0.3 else content_word
        )
        ends_sentence = rng.random() < 0.1
        words.append(
            (word.capitalize() if starts_sentence else word) + "." * ends_sentence
        )
        starts_sentence = ends_sentence
    return " ".join(words)


def replace_random_words(text, seed, n_edits):
    """Return the text with up to `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def documents(spark, rows, extra_columns=(), schema="doc_id long, text string"):
    """Create a DataFrame from `rows`, adding dummy `extra_columns` to test for column name collisions."""
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .selectExpr("*", *(f"'noise' AS `{c}`" for c in extra_columns))
    )


def row_multiset(frame, *columns):
    """Collect a DataFrame into a Counter of row tuples for order-independent comparison."""
    return Counter(map(tuple, (frame.select(*columns) if columns else frame).collect()))


def run_duckdb_query(query, corpus_dir):
    """Run a DuckDB query against the documents in `corpus_dir` and return the rows as a Counter."""
    with duckdb.connect() as conn:
        conn.read_parquet(str(corpus_dir / "documents.parquet")).create_view(
            "documents"
        )
        return Counter(conn.sql(query).fetchall())


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def read_sample_rows(corpus_dir):
    """Read the documents in `corpus_dir` as (doc_id, text) tuples."""
    return list(
        zip(
            *pq.read_table(corpus_dir / "documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def runs_python(frame):
    return bool(
        re.search(
            "Python|Pandas|Arrow", frame._jdf.queryExecution().executedPlan().toString()
        )
    )
