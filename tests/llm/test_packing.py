import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, isnotnull

from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, documents
from tillhouse.llm import packing, queries
from tillhouse.llm.packing import pack_sequences

SCHEMA = "doc_id long, source string, family long, size long"


def make_skewed_rows(n_rows):
    """Generate skewed rows: about half share one source, and about a third share one cluster (`family`)."""
    rng = random.Random(3)
    sources = ["hot"] * 4 + ["a", "b", "c", None]
    cluster_choices = lambda: [0, rng.randrange(40), None]
    return [
        (
            doc_id,
            rng.choice(sources),
            rng.choice(cluster_choices()),
            rng.randint(1, 100),
        )
        for doc_id in range(n_rows)
    ]


def brute_force(rows, capacity, max_per_source):
    bins = []
    for row in sorted(rows, key=lambda row: (-row[3], row[0])):
        _, source, cluster, size = row
        candidates = [
            (capacity - sum(other[3] for other in bin_rows), -bin_index)
            for bin_index, bin_rows in enumerate(bins)
            if sum(source is not None and other[1] == source for other in bin_rows)
            < max_per_source
            and not any(
                cluster is not None and other[2] == cluster for other in bin_rows
            )
        ]
        best_fit = min(
            (candidate for candidate in candidates if candidate[0] >= size),
            default=None,
        )
        bins.append([*bins.pop(-best_fit[1]), row] if best_fit else [row])
    return sorted([row[0] for row in bin_rows] for bin_rows in bins)


def collect_and_check_bins(packed_df, capacity, max_per_source):
    bins = defaultdict(list)
    for row in packed_df.filter(isnotnull("bin_id")).orderBy("offset").collect():
        assert (
            row.offset
            == sum(other.n_tokens for other in bins[row.bin_id])
            <= capacity - row.n_tokens
        )
        assert row.cluster is None or row.cluster not in [
            other.cluster for other in bins[row.bin_id]
        ]
        assert (
            row.source is None
            or [other.source for other in bins[row.bin_id]].count(row.source)
            < max_per_source
        )
        bins[row.bin_id].append(row)
    return sorted(bins.values(), key=lambda bin_rows: bin_rows[0].doc_id or 0)


@pytest.mark.parametrize("per_source", [1, 2, 1000])
def test_best_fit_packing_matches_brute_force(spark, per_source):
    rows = make_skewed_rows(500)
    packed_df = pack_sequences(
        documents(spark, rows, schema=SCHEMA),
        200,
        per_source,
        col("size"),
        col("family"),
    )
    actual = [
        [row.doc_id for row in bin_rows]
        for bin_rows in collect_and_check_bins(packed_df, 200, per_source)
    ]
    assert actual == brute_force(rows, 200, per_source)


def test_sharded_packing_uses_disjoint_bins_and_preserves_all_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 50)
    packed_df = pack_sequences(
        documents(spark, make_skewed_rows(400), schema=SCHEMA),
        200,
        2,
        col("size"),
        col("family"),
    )
    assert sorted(
        row.doc_id
        for bin_rows in collect_and_check_bins(packed_df, 200, 2)
        for row in bin_rows
    ) == list(range(400))


def test_splits_only_documents_exceeding_capacity(spark):
    docs = documents(
        spark,
        [(1, "a", 1, 25), (2, "a", 2, 10), (3, "a", 3, None), (4, "a", 4, 0)],
        schema=SCHEMA,
    )
    packed_df = pack_sequences(docs, 10, tokens=col("size"), cluster=col("family"))
    expected = [(1, 0, 10, True), (1, 10, 10, True), (1, 20, 5, True), (2, 0, 10, True)]
    expected += [(3, 0, 0, False), (4, 0, 0, False)]
    assert (
        sorted(
            row_multiset(packed_df, "doc_id", "start", "n_tokens", isnotnull("bin_id"))
        )
        == expected
    )


def test_packs_every_word_of_edge_case_rows(spark):
    packed_df = pack_sequences(
        documents(
            spark, EDGE_CASE_ROWS, ["source", "tokens", "cluster", "piece", "bin_id"]
        ),
        500,
    )
    n_words = sum(len((text or "").encode().split()) for _, text in EDGE_CASE_ROWS)
    assert (
        sum(
            row.n_tokens
            for bin_rows in collect_and_check_bins(packed_df, 500, 4)
            for row in bin_rows
        )
        == n_words
    )
    assert row_multiset(packed_df.filter("piece = 0"), "doc_id") == Counter(
        (doc_id,) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_sequences(documents(spark, [], ["source"])).count() == 0


def test_sample_corpus_has_high_bin_utilization(spark, samples):
    bins = collect_and_check_bins(
        queries.packed_sequences(spark, str(samples / "sf0.01")), 2048, 4
    )
    assert sum(
        row.n_tokens for bin_rows in bins for row in bin_rows
    ) > 0.97 * 2048 * len(bins)
