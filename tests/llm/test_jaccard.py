import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
)
from tillhouse.llm import jaccard, queries, shingles
from tillhouse.llm.jaccard import (
    choose_size_boundary,
    drop_near_duplicates,
    find_similarity_components,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force(rows, width, threshold):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            if words
            else set()
        )
    neighbors = [[] for _ in shingle_sets]
    min_similarity = Fraction(str(threshold))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if len(left) < 4 * len(right) < 16 * len(left) and (
                overlap := len(left & right)
            ):
                if (
                    Fraction(overlap, len(left) + len(right) - overlap)
                    >= min_similarity
                ):
                    neighbors[i].append(j)
                    neighbors[j].append(i)
    expected = Counter()
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {k for j in frontier for k in neighbors[j]} - visited:
            visited |= frontier
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        expected[doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])] += 1
    return expected


def make_near_duplicate_rows():
    """Generate variants of short and long texts, a chain of sliding windows, and tiny texts with a three-word vocabulary."""
    rng, texts = random.Random(1), []
    for seed, length in enumerate([6, 12, 30, 60, 200, 900]):
        texts += [
            replace_random_words(
                generate_text(seed, length), variant, rng.randrange(length // 30 + 2)
            )
            for variant in range(25)
        ]
    source_words = generate_text(99, 400).split()
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 200, 5)]
    texts += [
        " ".join(rng.choices(["a", "B", "b", "c"], k=rng.randint(1, 9)))
        for _ in range(120)
    ]
    return list(zip(rng.sample(range(800), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"),
    [(4, 0.85, None), (5, 0.8, 0), (2, 0.5, 10**6), (2, 0.3, 6), (3, 1.0, 28)],
)
def test_links_and_components_match_brute_force_for_any_size_boundary(
    spark, width, threshold, boundary
):
    rows = make_near_duplicate_rows() + EDGE_CASE_ROWS
    docs = documents(spark, rows, ["size", "profile", "component_id", "text_hash"])
    assert row_multiset(
        find_similarity_components(docs, width, threshold, boundary), *RESULT_COLUMNS
    ) == brute_force(rows, width, threshold)


def test_skewed_candidate_groups_are_tiled_without_losing_links(
    unbroadcast, monkeypatch
):
    monkeypatch.setattr(jaccard, "SETS_PER_SIDE", 40)
    monkeypatch.setattr(shingles, "TEXT_BYTES_PER_BUCKET", 20_000)
    rows = [
        (i, replace_random_words(generate_text(7, 120), i, i % 4)) for i in range(260)
    ]
    assert row_multiset(
        find_similarity_components(documents(unbroadcast, rows)), *RESULT_COLUMNS
    ) == brute_force(rows, 5, 0.8)


def test_skipping_already_connected_pairs_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SETS_PER_SIDE", 6)
    rows = make_near_duplicate_rows() + [
        (1000 + i, replace_random_words(generate_text(7, 120), i, i % 4))
        for i in range(100)
    ]
    actual = row_multiset(
        find_similarity_components(documents(spark, rows), count_links=False),
        *RESULT_COLUMNS[:-1],
    )
    assert actual == Counter(row[:-1] for row in brute_force(rows, 5, 0.8))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    components_df = find_similarity_components(documents(spark, rows), 1, 0.85)
    assert sorted(row_multiset(components_df, "doc_id", "component_id")) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_documents_differing_only_by_unique_suffix_share_one_reduced_set(spark):
    docs = documents(
        spark, [(i, f"{generate_text(3, 80)} stamp{i}") for i in range(300)]
    )
    assert (
        shingles.build_reduced_sets(docs, 5, Fraction(4, 5))
        .select("profile")
        .distinct()
        .count()
        == 1
    )


def test_size_boundary_minimizes_total_cost():
    assert choose_size_boundary([(4, 1, 9), (8, 5, 4), (16, 2, 8), (32, 90, 3)]) == 16
    assert choose_size_boundary([(4, 9, 1)]) == choose_size_boundary([]) == 0


def test_drop_near_duplicates_keeps_one_row_per_component_and_all_columns(spark):
    text = generate_text(5, 200)
    rows = [
        (4, text),
        (4, text),
        (7, replace_random_words(text, 1, 1)),
        (None, text),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows, ["key", "row"]))
    assert deduped_df.columns == ["doc_id", "text", "key", "row"]
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(
        [(4, text), (None, "alone"), (8, None), (9, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_components(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, samples):
    expected = brute_force(read_sample_rows(samples / "sf0.001"), 4, 0.85)
    assert (
        row_multiset(queries.similar_documents(spark, str(samples / "sf0.001")))
        == expected
    )
