"""Validate queries on the test tables against equivalent SQL, held-out labels and reference implementations."""

import re
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

from blotter.llm import queries, queries_sql
from blotter.llm.examples import is_held_out
from blotter.llm.tables import SCHEMAS, read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.corpus import collect_sorted_by_id


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.repeated_passages,
        queries.near_duplicates,
    ],
)
def test_query_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(query(spark, small_dir).toArrow(), expected)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_recall_is_high_for_both_classes(spark, large_dir, query, label):
    rows = (
        query(spark, large_dir)
        .join(read_corpus_table(spark, large_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )

    def recall(target_class: int, predictions: list) -> float:
        hits = [
            row.predicted == target_class
            for row in predictions
            if row.held_out and row[label] == target_class
        ]
        return sum(hits) / len(hits)

    # Low-quality documents labelled toxic often have no toxic terms left, so no model can reach full recall.
    assert recall(0, rows) > 0.98 and recall(1, rows) > 0.88
    assert recall(1, [row for row in rows if row.quality == 1]) > 0.93


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_scores_ignore_held_out_labels_language_and_source(
    spark, tiny_dir, tmp_path, query
):
    flipped = {
        name: F.when(is_held_out(), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("toxic", "quality")
    }
    for name, overrides in (
        ("labels", flipped),
        ("documents", {"lang": F.lit("xx"), "source": F.lit("other")}),
    ):
        read_corpus_table(spark, tiny_dir, name).withColumns(overrides).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert collect_sorted_by_id(query(spark, str(tmp_path)), "score") == pytest.approx(
        collect_sorted_by_id(query(spark, tiny_dir), "score")
    )


def test_quality_rules_keep_good_documents_and_reject_most_low_quality_ones(
    spark, small_dir
):
    results_df = queries.quality_verdicts(spark, small_dir).join(
        read_corpus_table(spark, small_dir, "labels"), "doc_id"
    )
    rows = results_df.collect()
    assert all(row.kept != row.base_failed for row in rows if row.quality == 1)
    assert sum(row.kept for row in rows if row.quality == 0) < 0.05 * sum(
        row.quality == 0 for row in rows
    )


def test_base_license_phrase_positions_match_naive_search(spark, small_dir):
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    docs = read_corpus_table(spark, small_dir, "documents")
    for row in (
        queries.license_findings(spark, small_dir).join(docs, "doc_id").collect()
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", row.text.encode().lower().decode()
        )
        candidates = [
            (i, phrases.get(" ".join(words[i : i + size])))
            for i in range(len(words))
            for size in (3, 4)
        ]
        starts = {i for i, label in candidates if label}
        labels = sorted({label for _, label in candidates if label})
        first = min(starts, default=None)
        last = max(starts, default=None)
        assert row[1:6] == (len(words), len(starts), first, last, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )


def test_all_documents_pass_tokenizer_parity_and_round_trip_checks(spark, small_dir):
    assert (
        queries.tokenized_documents(spark, small_dir)
        .selectExpr("bool_and(parity AND round_trip)")
        .first()[0]
    )


def test_pii_is_replaced_and_documents_without_pii_are_unchanged(spark, small_dir):
    before = collect_sorted_by_id(
        read_corpus_table(spark, small_dir, "documents"), "text"
    )
    after = (
        queries.pseudonymized_documents(spark, small_dir).orderBy("doc_id").collect()
    )
    for text, row in zip(before, after, strict=True):
        assert not any(
            value in row.text
            for value in re.findall(r"\S+@\S+|\(\d+\) \d+-\d+|(?:\d+\.){3}\d+", text)
        )
        assert len(row.text) == len(text) and (row.text == text) == (
            row.n_replaced == 0
        )
