from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    generate_text,
    read_sample_rows,
    tokenizer_path,
)
from tillhouse.llm import queries
from tillhouse.llm.token_counts import (
    PrefixTokenCounter,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)
from tillhouse.llm.vocabulary import read_vocabulary

VOCABULARY_FILE = "word_bpe_49k.json"
MARKS_AND_JAMO = map(chr, [0x301, 0x323, 0x338, 0x1100, 0x1161, 0x11A8, 0x212B, 0x958])
FRAGMENTS = [
    *"arevlSt' \n\t\x1c\x85!=<12İΣß日😀",
    *MARKS_AND_JAMO,
    "the",
    "ing",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.text(st.characters(max_codepoint=0x7FF)) | st.lists(
    st.sampled_from(FRAGMENTS), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def counter():
    return PrefixTokenCounter(read_vocabulary(VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARY_FILE))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@settings(max_examples=1000, deadline=None)
@given(TEXTS)
def test_prefix_counts_match_reference_tokenizer(counter, library_count, text):
    assert counter.table(text).tolist() == [
        library_count(text[:end]) for end in range(len(text) + 1)
    ]


def test_prefix_table_supports_token_budget_lookups(spark, library_count):
    text = generate_text(1, 60) + " we're unbelievable"
    counts = [library_count(text[:end]) for end in range(len(text) + 1)]
    expected_lengths = [
        max(end for end, count in enumerate(counts) if count <= budget)
        for budget in (40, 0, 77, 10**6)
    ]
    counts_df = count_tokens(
        documents(spark, [(1, text)]), VOCABULARY_FILE, 40, keep_table=True
    )
    prefix_table = col("prefix_tokens")
    length_cols = (
        longest_prefix_within(prefix_table, lit(budget)) for budget in (0, 77, 10**6)
    )
    count_cols = (tokens_in_prefix(prefix_table, lit(chars)) for chars in (33, 10**6))
    assert list(
        counts_df.select("fitting_chars", *length_cols, *count_cols).first()
    ) == [*expected_lengths, counts[33], counts[-1]]


def test_counts_bytes_and_tokens_for_edge_case_rows(spark, library_count):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS, ["n_tokens", "n_bytes"]), VOCABULARY_FILE
    )
    expected = Counter(
        (doc_id, len((text or "").encode()), library_count(text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert row_multiset(counts_df, "doc_id", "n_bytes", "n_tokens") == expected


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), VOCABULARY_FILE).count() == 0


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="supported"):
        PrefixTokenCounter(read_vocabulary("byte_bpe_50k.json"))


def test_sample_corpus_counts_match_reference_tokenizer(spark, samples, library_count):
    expected_counts = (
        (doc_id, len(text.encode()), library_count(text))
        for doc_id, text in read_sample_rows(samples / "sf0.01")
    )
    actual_df = queries.token_counts(spark, str(samples / "sf0.01")).drop(
        "fitting_chars"
    )
    assert row_multiset(actual_df) == Counter(
        (doc_id, n_bytes, n_tokens, n_tokens > 2048)
        for doc_id, n_bytes, n_tokens in expected_counts
    )
