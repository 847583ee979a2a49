"""Tests for the toxicity and quality classifiers. All insults and low-quality texts are synthetic."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from blotter.llm.examples import labelled_sample
from blotter.llm.quality_classifier import SparseRows, fit_quality, margins_and_sums
from blotter.llm.toxicity import fit_toxicity
from blotter.operators.bounded import create_local_dataframe
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

INSULTS = ["nitwit", "blockhead", "dunce"]


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, verdict int")


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(n, 40)} {' '.join(rng.sample(INSULTS, 2 * (n % 4 == 0)))} {generate_text(-n, 40)}"
        for n in range(200)
    ]
    return fit_toxicity(
        documents(spark, texts),
        labels(spark, [(n, int(n % 4 == 0)) for n in range(200)]),
        "verdict",
    )


def test_detects_insults_regardless_of_case_inflection_or_position(
    spark, toxicity_model
):
    long_text = generate_text(999, 100_000)
    texts = [
        "NITWIT, Dunce!",
        "such blockheaded nitwits",
        f"{long_text} dunce nitwit",
        long_text,
        generate_text(998, 50),
        "",
        None,
    ]
    scores = collect_sorted_by_id(
        toxicity_model.score(documents(spark, texts)), "score"
    )
    assert min(scores[:3]) > 0.7 and max(scores[3:]) < 0.3 and scores[-1] == scores[-2]


def test_factorization_machine_margins_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(4, 20))
    features = rng.permutation(20)[:9]
    values = rng.normal(size=9)
    margins, _ = margins_and_sums(
        parameters, SparseRows(np.array([1, 8]), features, values)
    )
    terms = (parameters[:, features] * values).T
    pairwise_sum = sum(
        first[1:] @ second[1:] for first, second in itertools.combinations(terms[1:], 2)
    )
    assert margins == approx([terms[0, 0], terms[1:, 0].sum() + pairwise_sum])


def test_factorization_machine_learns_xor_interaction(spark):
    texts = [
        generate_text(n, 60).upper() if n % 2 else generate_text(n, 60)
        for n in range(600)
    ]
    docs = documents(spark, texts).withColumn(
        "source", F.expr("if(doc_id % 4 < 2, 'web', 'telegram')")
    )
    true_labels = [int(n % 4 in (0, 3)) for n in range(600)]
    train_labels = labels(spark, list(enumerate(true_labels[:400])))
    model = fit_quality(docs, train_labels, "verdict", metadata=["source"])
    assert (
        np.mean(
            np.round(collect_sorted_by_id(model.score(docs), "score"))[400:]
            == true_labels[400:]
        )
        > 0.97
    )
    refitted = fit_quality(
        docs.repartition(7), train_labels, "verdict", metadata=["source"]
    )
    assert np.array_equal(model.parameters, refitted.parameters)


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_handles_edge_case_documents_labels_and_empty_input(spark, fit):
    docs = make_edge_case_documents(spark)
    edge_case_labels = labels(
        spark, [(0, 0), (1, None), (2, 7), (3, 1), (5, 0), (5, 1), (None, 1), (99, 0)]
    )
    model = fit(docs, with_clashing_columns(edge_case_labels), "verdict")
    scores = collect_sorted_by_id(model.score(docs), "score")
    assert len(scores) == 9 and all(0 <= score <= 1 for score in scores)
    assert scores[1] == scores[2] and scores[5] == scores[6]
    assert model.score(documents(spark, [])).isEmpty()
    assert set(
        collect_sorted_by_id(
            fit(documents(spark, []), labels(spark, []), "verdict").score(docs), "score"
        )
    ) == {0.5}


def test_labelled_sample_respects_size_limit(spark):
    train_labels = labels(spark, [(n, n % 2) for n in range(50)])
    assert (
        labelled_sample(
            documents(spark, ["text"] * 50), train_labels, "verdict", 20
        ).count()
        == 20
    )
