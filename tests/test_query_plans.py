"""Tests for query plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest
from pyspark.sql import functions as F

from blotter.operators import bounded
from blotter.operators.centres import with_nearest_centre_per_model
from blotter.operators.groups import first_per_group, prepare_for_skew_join
from blotter.operators.quantiles import exact_quantile, running_totals
from blotter.operators.recency import in_latest_n
from blotter.plans import inputs, reports
from blotter.sources.tables import read_table
from tests.settings import default_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_heatmap_reads_only_date_column_and_parses_it_once(spark, tiny_dir, plan_of):
    plan = plan_of(reports.weekday_hour_heatmap(spark, tiny_dir))
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<date:string>"]
    assert plan.count("try_cast") == 1


def test_cluster_assignment_pushes_down_filters_and_avoids_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(
        with_nearest_centre_per_model(
            inputs.read_city_incidents(spark, tiny_dir),
            inputs.load_geo_models(spark, tiny_dir),
        )
    )
    assert "GreaterThanOrEqual(latitude,41.6)" in plan
    assert "Exchange" not in plan and "Join" not in plan


def test_first_per_group_applies_partial_group_limit_before_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(
        first_per_group(
            read_table(spark, tiny_dir, "incidents"), ["case_number"], ["id"]
        )
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_latest_n_filter_avoids_shuffle(spark, tiny_dir, plan_of):
    incidents_df = inputs.with_timestamp(read_table(spark, tiny_dir, "incidents"))
    assert not re.search(
        "Exchange|TakeOrdered",
        plan_of(incidents_df.filter(in_latest_n(incidents_df, "ts", "id", 100))),
    )


def test_quantiles_sort_within_bands_instead_of_whole_groups(spark, plan_of):
    counts_df = spark.range(1_000).selectExpr(
        "id % 2 AS key", "id / 1e4 AS value", "1 AS n"
    )
    assert "partial_percentile(least(greatest(value" in plan_of(
        exact_quantile(counts_df, ["key"], 0.5, "median")
    )
    (window_node,) = re.findall(
        "Window .*", plan_of(running_totals(counts_df, ["key"], ["n"], F.lit(True)))
    )
    assert re.search(r"\[key#\w+, band#\w+\]", window_node)


@pytest.mark.parametrize(
    ("n_keys", "join"), [(10, "BroadcastHashJoin"), (100_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, plan_of, monkeypatch, n_keys, join
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 100_000)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lookup_df = bounded.materialize_lookup(
            spark.range(n_keys).withColumn("value", F.col("id"))
        )
        assert join in plan_of(spark.range(100).join(lookup_df, "id"))


def test_skew_join_splits_hot_key_when_joining_rows_to_their_aggregate(spark, plan_of):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with default_settings(spark, skew_join_conf):
        joined_df = skewed_df.join(
            prepare_for_skew_join(skewed_df.groupBy("key").count(), "key"), "key"
        )
        joined_df.toArrow()
        assert "skew=true" in plan_of(joined_df)
