import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    replace_random_words,
    generate_text,
)
from tillhouse.sources.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows, extra_columns=()):
    rows_with_metadata = [
        (doc_id, text, "north" if text else None, None, len(text) if text else None)
        for doc_id, text in rows
    ]
    return documents(spark, rows_with_metadata, extra_columns, SCHEMA)


def test_each_stage_transforms_previous_stage_output(spark):
    # The email address is synthetic.
    clean_rows = [
        *((doc_id, generate_text(doc_id, 200)) for doc_id in range(20)),
        (20, f"{generate_text(20, 200)} zork@example.org"),
    ]
    dirty_rows = [
        (30, generate_text(30, 200).upper()),
        (31, clean_rows[1][1].replace(" ", "\t", 3)),
        (32, replace_random_words(clean_rows[2][1], 0, 1)),
    ]
    rows = [
        *clean_rows,
        *dirty_rows,
        clean_rows[3],
        (None, generate_text(40, 200)),
        *EDGE_CASE_ROWS,
    ]
    docs = table(spark, rows, ["kept", "digest", "spans", "key"])
    expected = {(doc_id,): 1 for doc_id in [*range(21), None]}
    duplicates_by_stage = [{(3,): 2, (31,): 1, (32,): 1}, {(32,): 1}, {}, {}]
    for (_, stage), remaining_duplicates in zip(
        corpus_pipeline.STAGES, duplicates_by_stage
    ):
        result_df = materialize(stage(spark, docs, "unused"))
        assert (
            result_df.dtypes == docs.dtypes
            and row_multiset(result_df, "doc_id") == expected | remaining_duplicates
        )
        docs = result_df
    redacted_text = f"{generate_text(20, 200)} [EMAIL]"
    assert sorted(row_multiset(docs.filter("doc_id <= 20"), "doc_id", "text")) == [
        *clean_rows[:20],
        (20, redacted_text),
    ]
    assert docs.filter("doc_id = 20").first().n_chars == len(redacted_text)
    assert (
        row_multiset(corpus_pipeline.STAGES[-1][1](spark, docs, "unused"), "doc_id")
        == expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 50)), (2, generate_text(1, 50)), (3, None)]]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        list(
            row_multiset(
                corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "n_tokens"
            )
        )
        == [(1, 50)][: len(rows)]
    )
