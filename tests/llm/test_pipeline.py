"""The documents and the email address in this module are synthetic test data."""

import pytest

from blotter.llm.queries import load_piece_model
from blotter.llm.tables import SCHEMAS
from blotter.operators.bounded import create_local_dataframe
from corpus_pipeline import STAGES, replace_personal_data, run
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [
        generate_text(0, 100),
        "too short",
        replace_random_words(generate_text(0, 100), 1, 0),
        f"{generate_text(1, 50)} {generate_text(9, 12)} {generate_text(2, 50)}",
        f"{generate_text(3, 60)} write to ann@example.com",
        # Filtered out as repetitive, so its near-duplicate is retained instead.
        f"{generate_text(4, 60)} {generate_text(4, 20)}",
        generate_text(4, 60),
    ]
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    create_local_dataframe(
        spark, [(1, generate_text(9, 30))], SCHEMAS["benchmark"]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    tokens = run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_outputs = [spark.read.parquet(f"{tmp_path}/out/{name}") for name, _ in STAGES]
    assert [collect_sorted_by_id(df, "doc_id") for df in stage_outputs] == [
        [0, 2, 3, 4, 6],
        [0, 3, 4, 6],
        *[[0, 4, 6]] * 3,
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs[:-1])
    first, pseudonymized, last = (
        load_piece_model().rebuild().decode_batch(collect_sorted_by_id(tokens, "ids"))
    )
    assert (first, last, len(pseudonymized)) == (
        texts[0],
        texts[6],
        len(texts[4]),
    ) and "ann@example" not in pseudonymized


def test_n_chars_is_updated_when_date_pseudonym_changes_length(spark, tiny_dir):
    texts = [f"Born on September {day}, 1984." for day in range(10, 20)]
    rows = (
        replace_personal_data(spark, documents(spark, [*texts, None]), tiny_dir)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        [row.n_chars for row in rows]
        == [len(row.text or "") for row in rows]
        != [*map(len, texts), 0]
    )


@pytest.mark.parametrize(("number", "n_rows"), list(enumerate([6, 8, 9, 9, 9])))
def test_each_stage_handles_edge_cases_and_empty_input(spark, tiny_dir, number, n_rows):
    docs, (_, run_stage) = make_edge_case_documents(spark), STAGES[number]
    result = run_stage(spark, docs, tiny_dir)
    assert result.toArrow().num_rows == n_rows
    assert number == len(STAGES) - 1 or result.dtypes == docs.dtypes
    assert run_stage(spark, documents(spark, []), tiny_dir).isEmpty()
