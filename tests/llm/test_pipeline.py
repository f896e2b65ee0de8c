"""End-to-end tests that each corpus pipeline stage transforms the previous stage's output."""

import corpus_pipeline
from strainscope.runtime import materialize
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_packing import unpack
from tests.llm.test_quality import generate_graded_text

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_produces_expected_output(spark, folder_of, encode):
    original = generate_text("original", 60)
    passage = generate_text("passage", 55)
    duplicate_rows = [(400, original), (401, original), (402, f"{original} th")]
    injected_rows = [
        *duplicate_rows,
        (403, f"a {passage}"),
        (404, f"{generate_text(1, 50)}\n{passage}"),
    ]
    rows = (
        [(n, generate_graded_text(n, n % 3)) for n in range(330)]
        + injected_rows
        + edge_case_rows()
    )
    labels = [(n, min(n % 3, 1), int(n % 3 == 1)) for n in range(300)] + [
        (None, 1, 0),
        (302, None, None),
    ]
    stage_dfs = [with_clashing_columns(create_documents_df(spark, rows))]
    input_dir = folder_of(labels=spark.createDataFrame(labels, LABELS_SCHEMA))
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    accepted, deduplicated, repeats_removed, mixed, packed = (
        df.collect() for df in stage_dfs[1:]
    )
    assert {row.doc_id for row in accepted} & set(range(405)) == {
        *range(2, 330, 3),
        *range(400, 405),
    }
    assert {row.doc_id for row in accepted} - {row.doc_id for row in deduplicated} == {
        401,
        402,
    }
    changed = {
        (row.doc_id, row.text, row.n_chars)
        for row in set(repeats_removed) - set(deduplicated)
    }
    assert len(repeats_removed) == len(deduplicated) and changed == {
        (404, f"{generate_text(1, 50)}\n", len(generate_text(1, 50)) + 1)
    }
    assert (
        mixed
        and set(mixed) <= set(repeats_removed)
        and sort_rows(mixed) != sort_rows(repeats_removed)
    )
    assert sort_rows(unpack(packed)) == sort_rows(
        (row.doc_id, encode(row.text)) for row in mixed
    )


def test_empty_corpus_returns_no_sequences(spark, folder_of):
    input_dir = folder_of(
        documents=create_documents_df(spark, []),
        labels=spark.createDataFrame([], LABELS_SCHEMA),
    )
    assert corpus_pipeline.run(spark, input_dir).collect() == []
