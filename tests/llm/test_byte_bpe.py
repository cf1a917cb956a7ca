import codecs
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    sha256_hex,
    documents,
    read_sample_rows,
    tokenizer_path,
)
from tillhouse.llm import queries
from tillhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    Codec,
    MergeTransducer,
    StreamDecoder,
    decode,
    encode,
)
from tillhouse.llm.vocabulary import BoundedCache, read_vocabulary

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
FRAGMENTS = [
    *"ath 'se\n\t\x1c\x85\xa0-=.0ñ日😀",
    "the",
    "'ll",
    "ing",
    "    ",
    "<|endoftext|>",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join)


@pytest.fixture(scope="module")
def codec():
    return Codec(read_vocabulary(RANKS_FILE))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_transducer_token_ids_match_tiktoken(codec, library, text):
    batch = pa.record_batch({"doc_id": [1], "text": [text.encode()]})
    assert codec.encode_rows(batch)["ids"].to_pylist() == [
        library.encode_ordinary(text)
    ]


def test_lookahead_and_state_count_stay_bounded_on_long_input(codec):
    transducer = MergeTransducer(codec.ranks)
    for pattern in (b"a", b"-", b"thereafter"):
        transducer.run(pattern * 20_000)
    assert (
        len(transducer.transitions) < 500
        and max(map(len, transducer.transitions)) < 100
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.binary(max_size=6)
        | st.sampled_from([b"\xf0\x9f", b"\x98", b"\x80", b"\xe6", b"\xed", b"\xc3"])
    )
)
def test_streaming_decode_matches_one_shot_decode(codec, chunks):
    decoder = StreamDecoder(codec)
    parts = [
        decoder.feed(
            pa.array([codec.ranks[bytes([byte])] for byte in chunk], pa.int32())
        )
        for chunk in chunks
    ]
    assert "".join(parts) + decoder.finish() == codecs.decode(
        b"".join(chunks), errors="replace"
    )


def test_stream_decoder_buffers_multibyte_character_until_complete(codec):
    decoder = StreamDecoder(codec)
    assert [
        decoder.feed(pa.array([codec.ranks[bytes([byte])]])) for byte in "a😀".encode()
    ] == ["a", "", "", "", "😀"]


def test_edge_case_rows_round_trip(spark, library):
    encoded_df = encode(
        documents(spark, EDGE_CASE_ROWS, ["ids"]), tokenizer_path(RANKS_FILE)
    )
    actual = Counter(
        (row.doc_id, tuple(row.ids), row.text)
        for row in decode(encoded_df, RANKS_FILE).collect()
    )
    assert actual == Counter(
        (doc_id, tuple(library.encode_ordinary(text or "")), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_decode_replaces_null_and_unknown_token_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [None, -5, 10**6])], "doc_id long, ids array<int>"
    )
    assert row_multiset(decode(encoded_df, RANKS_FILE), "doc_id", "text") == Counter(
        [(1, ""), (2, "\N{REPLACEMENT CHARACTER}" * 3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert encode(documents(spark, []), RANKS_FILE).count() == 0


def test_bounded_cache_limits_entry_count_and_key_length():
    cache = BoundedCache(str.upper, entries=2, longest_key=3)
    assert [cache[word] for word in ("a", "b", "c", "long")] == [
        "A",
        "B",
        "C",
        "LONG",
    ] and list(cache) == ["c"]


def test_sample_corpus_matches_tiktoken(spark, samples, library):
    encoded_rows = (
        (doc_id, text, library.encode_ordinary(text))
        for doc_id, text in read_sample_rows(samples / "sf0.01")
    )
    expected = Counter(
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded_rows
    )
    assert (
        row_multiset(queries.byte_pair_encodings(spark, str(samples / "sf0.01")))
        == expected
    )
