"""Unit tests for operators, including code paths that run only on large inputs."""

import random
import re
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from blotter.errors import SizeLimitExceededError, VerificationError
from blotter.functions.dates import parse_portal_timestamp
from blotter.functions.numbers import chi_squared_tail, kolmogorov_tail
from blotter.operators import ordering, quantiles
from blotter.operators.bounded import collect_bounded, create_local_dataframe
from blotter.operators.components import connected_components
from blotter.operators.quantiles import exact_quantile
from blotter.operators.two_sample import kolmogorov_smirnov
from blotter.operators.verification import require_same_rows
from tests.settings import default_settings
from tests.brute_force import ks_statistic

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)
samples = st.lists(
    st.floats(-0.001, 0.001) | st.floats(-1e300, 1e300) | st.just(41.8),
    min_size=10,
    max_size=60,
)


@pytest.fixture
def many_partitions(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_parse_portal_timestamp_matches_strict_parser_on_malformed_dates(spark):
    def parse_strict(text: str) -> str | None:
        try:
            parsed = datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
        except ValueError:
            return None
        return (
            str(parsed)
            if re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d ..", text, re.ASCII)
            else None
        )

    # Synthetic corruption: replace, delete or expand up to three characters of a valid date.
    rng, texts = random.Random(0), []
    for _ in range(30_000):
        chars = list(rng.choice(["02/29/2024 12:00:00 AM", "10/31/1900 09:59:59 pm"]))
        for index in rng.sample(range(len(chars)), rng.randint(1, 3)):
            chars[index] = rng.choice([*"0123456789012 \t\n\x00+-.:/TZaP٣", "", "00"])
        texts.append("".join(chars))
    parsed_df = create_local_dataframe(spark, zip(texts), "text string").select(
        parse_portal_timestamp("text").cast("string")
    )
    assert parsed_df.toArrow()[0].to_pylist() == list(map(parse_strict, texts))


@few_examples
@given(
    groups=st.lists(samples, min_size=1, max_size=4),
    q=st.sampled_from([0.0, 0.5, 0.995, 1.0]),
)
def test_quantiles_are_exact(spark, groups, q):
    rows = [(key, value, 1) for key, values in enumerate(groups) for value in values]
    actual_df = exact_quantile(
        create_local_dataframe(spark, rows, "key int, value double, n bigint"),
        ["key"],
        q,
        "quantile",
    )
    assert dict(actual_df.collect()) == approx(
        {key: np.quantile(values, q) for key, values in enumerate(groups)}
    )


@few_examples
@given(past=samples, current=samples)
def test_ks_statistic_is_exact(spark, past, current):
    rows = [(0, value, 1, 0) for value in past] + [
        (0, value, 0, 1) for value in current
    ]
    counts_df = create_local_dataframe(
        spark, rows, "key int, value double, ref bigint, cur bigint"
    )
    assert kolmogorov_smirnov(counts_df, ["key"]).first().statistic == approx(
        ks_statistic(past, current)
    )


def test_tail_probabilities_match_published_critical_values(spark):
    p_values = (
        spark.range(1)
        .select(*[kolmogorov_tail(F.lit(x)) for x in (0.0, 0.16, 1.3581, 1.6276, 50.0)])
        .first()
    )
    assert list(p_values) == approx([1, 1, 0.05, 0.01, 0], abs=1e-5)
    critical_values = {1: 3.8415, 2: 5.9915, 23: 35.1725, 1000: 1074.679}
    assert [
        chi_squared_tail(value, dof) for dof, value in critical_values.items()
    ] == approx([0.05] * 4, abs=1e-5)


@pytest.mark.usefixtures("many_partitions")
def test_rows_are_numbered_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_HEAP_ROWS", 0)
    df = (
        spark.range(1_000)
        .selectExpr("id", "if(id < 900, 'hot', 'cold') AS key")
        .repartition(5)
    )
    indexed_rows = ordering.with_index_in_group(df, ["key"], "id", "place").collect()
    assert sorted((row.id, row.place) for row in indexed_rows) == [
        (i, i % 900) for i in range(1_000)
    ]
    assert ordering.row_at(df, ["key", F.desc("id")], 100).id == 899


def test_quantile_stays_exact_when_oversized_bucket_is_split(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_SORTED_ROWS", 50)
    values = np.concatenate(
        [np.random.default_rng(0).normal(41.80005, 1e-8, 900), np.linspace(41, 42, 100)]
    )
    counts_df = create_local_dataframe(
        spark,
        [("key", value, 1) for value in values],
        "key string, value double, n int",
    )
    contains_median = (F.col("n_before") <= 500) & (F.col("n_after") > 499)
    assert (
        quantiles.running_totals(counts_df, ["key"], ["n"], contains_median).count()
        <= 100
    )
    assert exact_quantile(
        counts_df, ["key"], 0.5, "median"
    ).first().median == np.median(values)


@pytest.mark.parametrize("merge_partitions", ["true", "false"])
def test_connected_components_of_path_and_star_graphs_are_independent_of_partitioning(
    spark, merge_partitions
):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(500, 600)],
        (700, 700),
    ]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merge_partitions}
    ):
        components = connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint").repartition(8)
        ).collect()
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in (*range(501, 600), 999)
    ]
    assert sorted(map(tuple, components)) == expected


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(5), 5, "rows").num_rows == 5
    with pytest.raises(SizeLimitExceededError):
        collect_bounded(spark.range(6), 5, "rows")


def test_verification_detects_null_vs_empty_string_and_swapped_values(spark):
    def make_df(*rows):
        return create_local_dataframe(spark, rows, "a string, b string")

    require_same_rows(
        make_df(("x", None), ("", "y")), make_df(("", "y"), ("x", None)), "the copy"
    )
    for changed_row in ((None, "x"), ("x", "")):
        with pytest.raises(VerificationError):
            require_same_rows(make_df(("x", None)), make_df(changed_row), "the copy")
