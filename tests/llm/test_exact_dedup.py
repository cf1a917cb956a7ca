from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import substring, unhex

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    run_duckdb_query,
    documents,
    generate_text,
)
from tillhouse.llm import exact_dedup, queries
from tillhouse.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    mark_duplicates,
    mark_duplicates_across,
)
from tillhouse.llm.fuse_filter import FuseFilter

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
ROWS = [
    (doc_id, generate_text(doc_id % 17, 9).replace(" ", " \n"[: doc_id % 3]))
    for doc_id in range(90)
] + EDGE_CASE_ROWS


def brute_force(rows):
    groups, expected = {}, Counter()
    for doc_id, text in rows:
        dedup_key = b"".join((text or "").encode().split())
        groups.setdefault(dedup_key, []).append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for group in map(sorted, groups.values()):
        expected.update(
            (member[2], group[0][2], len(group), rank == 0)
            for rank, member in enumerate(group)
        )
    return expected


@pytest.mark.parametrize("count", [0, 1, 2, 3, 50, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys = np.arange(count) * 7
    fuse_filter = FuseFilter.of(np.append(keys, keys[:5]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(-1 - np.arange(100_000)).mean() < 0.005
    assert len(fuse_filter.table) <= 1.2 * count + 128


@pytest.mark.parametrize("batches", [1, 3])
def test_duplicate_groups_match_brute_force_for_any_batch_count(
    unbroadcast, monkeypatch, batches
):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_TASK", 6)
    marked_df = mark_duplicates(
        documents(unbroadcast, ROWS, ["digest", "row", "KEPT", "a.b"]), batches
    )
    assert row_multiset(marked_df, *RESULT_COLUMNS) == brute_force(ROWS)
    assert marked_df.columns == [
        "doc_id",
        "text",
        "digest",
        "row",
        "a.b",
        *RESULT_COLUMNS[1:],
        "text_sha256",
    ]


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    full_digest = exact_dedup._digest
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda: unhex(substring(F.hex(full_digest()), 1, 1))
    )
    assert row_multiset(
        mark_duplicates(documents(spark, ROWS)), *RESULT_COLUMNS
    ) == brute_force(ROWS)


def test_deduplicates_new_batch_against_saved_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_TASK", 100)
    existing_rows = [(i, f"text {i}") for i in range(250)]
    new_rows = [(i + 1000, f"text\t{i}") for i in range(240, 900)]
    Snapshot.seal(documents(spark, existing_rows), str(tmp_path))
    history = Snapshot.open(documents(spark, existing_rows), str(tmp_path))
    batch = Snapshot.seal(documents(spark, new_rows))
    assert (
        history.known_digests(batch).count() == 10 <= history.screen(batch).count() < 20
    )
    assert row_multiset(
        mark_duplicates_across([history, batch]), *RESULT_COLUMNS
    ) == brute_force(existing_rows + new_rows)
    with pytest.raises(AnalysisException, match="already exists"):
        Snapshot.seal(documents(spark, new_rows), str(tmp_path))


def test_drop_exact_duplicates_preserves_input_columns(spark):
    deduped_df = drop_exact_duplicates(
        documents(
            spark,
            [(2, "a b"), (1, "ab"), (2, "a b"), (3, None)],
            ["kept", "others", "row"],
        )
    )
    assert deduped_df.columns == ["doc_id", "text", "kept", "others", "row"]
    assert row_multiset(deduped_df, "doc_id", "text", "kept") == Counter(
        [(2, "a b", "noise"), (3, None, "noise")]
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference_sql(spark, samples):
    corpus_dir = samples / "sf0.01"
    assert row_multiset(
        queries.exact_duplicates(spark, str(corpus_dir))
    ) == run_duckdb_query(queries.EXACT_DUPLICATES_SQL, corpus_dir)
