import hashlib
import os.path
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
)
from tillhouse.llm import queries, repeats
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.suffix_array import build_lcp_array, build_suffix_array

RUNS = st.lists(
    st.tuples(
        st.sampled_from([b"\0", b"a", b"b", b"ab", b"\xfe", b"\xff"]), st.integers(1, 9)
    ),
    min_size=1,
)


def brute_force(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                removal_mask[i : i + width] = b"x" * width
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        ), retained_bytes


def collect_results(df):
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in df.collect()
    )


def make_repeated_span_rows():
    passage = generate_text(1, 70, "south")
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {passage[n % 7 * 20 :]} {generate_text(-n - 50, 30, 'east')}",
        )
        for n in range(2, 40)
    ]
    return (
        rows
        + [
            (100 + n, replace_random_words(generate_text(77, 1500), n, 20))
            for n in range(4)
        ]
        + EDGE_CASE_ROWS
    )


@settings(max_examples=400, deadline=None)
@given(
    st.binary(min_size=1)
    | RUNS.map(
        lambda runs: b"".join(pattern * n_repeats for pattern, n_repeats in runs)
    ),
    st.integers(1, 3),
)
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, n_repeats):
    text = pattern * n_repeats
    data = np.frombuffer(text, np.uint8)
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(data).tolist() == expected_order
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected_order, expected_order[1:])
    ]
    assert build_lcp_array(data, np.array(expected_order)).tolist() == [
        0,
        *expected_lcp,
    ]


@pytest.mark.parametrize("width", [1, 13, 200])
def test_remove_repeats_matches_brute_force(spark, width):
    rows = make_repeated_span_rows()
    docs = documents(spark, rows, ["id", "start", "kept", "spans"])
    assert collect_results(remove_repeats(docs, width)) == Counter(
        brute_force(rows, width)
    )


def test_finds_repeats_across_slices_of_oversized_shard(unbroadcast, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE_BYTES", 1500)
    rows = make_repeated_span_rows()
    assert collect_results(remove_repeats(documents(unbroadcast, rows))) == Counter(
        brute_force(rows, 200)
    )


def test_matches_require_min_length_and_do_not_cross_document_boundaries(spark):
    rows = [
        (1, "..abcde"),
        (2, "fgh--"),
        (3, "abcdefgh"),
        (4, "<123456>"),
        (5, "(123456)"),
    ]
    actual = {
        row.doc_id: bytes(row.kept)
        for row in remove_repeats(documents(spark, rows).coalesce(1), 6).collect()
    }
    assert actual == {1: b"..abcde", 2: b"fgh--", 3: b"abcdefgh", 4: b"<>", 5: b"()"}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short")]])
def test_input_shorter_than_window_is_unchanged(spark, rows):
    assert collect_results(remove_repeats(documents(spark, rows))) == Counter(
        brute_force(rows, 200)
    )


def test_sample_corpus_matches_brute_force(spark, samples):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force(
            read_sample_rows(samples / "sf0.001"), 200
        )
    )
    assert (
        row_multiset(queries.repeated_passages(spark, str(samples / "sf0.001")))
        == expected
    )
