"""Batch latency reports for the scoring service, at a higher resolution than the live histogram provides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.quantiles import exact_quantile
from blotter.operators.smoothing import density_curves
from blotter.operators.staging import materialize
from blotter.sources.tables import read_table

PERCENTILES = {"p50": 0.50, "p95": 0.95, "p99": 0.99}


def filter_successful_events(events_df: DataFrame) -> DataFrame:
    return events_df.filter("status = 200")


def filter_successful_with_latency(events_df: DataFrame) -> DataFrame:
    """Keep successful requests with a recorded latency. Redelivered events are not deduplicated."""
    valid_df = filter_successful_events(events_df).filter(
        "latency_s IS NOT NULL AND NOT isnan(latency_s)"
    )
    return valid_df.select("event_id", "served_at", "endpoint", "latency_s")


def approx_latency_percentiles(
    spark: SparkSession, data_dir: str, accuracy: int = 5_000
) -> DataFrame:
    """Estimate hourly latency percentiles per endpoint with a fixed-size sketch (relative rank error <= 1 / `accuracy`)."""
    events_df = filter_successful_with_latency(
        read_table(spark, data_dir, "serving_events")
    ).distinct()
    hourly_df = events_df.groupBy(
        "endpoint", F.date_trunc("hour", "served_at").alias("hour_start")
    ).agg(
        F.count("*").alias("n_events"),
        F.percentile_approx("latency_s", list(PERCENTILES.values()), accuracy).alias(
            "percentiles"
        ),
    )
    percentile_columns = [
        F.col("percentiles")[index].alias(name)
        for index, name in enumerate(PERCENTILES)
    ]
    return hourly_df.select("endpoint", "hour_start", "n_events", *percentile_columns)


def latency_density(
    spark: SparkSession, data_dir: str, cut_off: float = 0.995
) -> DataFrame:
    """Estimate latency density per endpoint, truncated at the exact `cut_off` quantile to exclude the long tail."""
    events_df = filter_successful_with_latency(
        read_table(spark, data_dir, "serving_events")
    ).drop("served_at")
    finite_df = events_df.filter(F.abs("latency_s") < float("inf")).distinct()
    counts_df = materialize(
        finite_df.groupBy("endpoint", F.col("latency_s").alias("value")).agg(
            F.count("*").alias("n")
        )
    )
    return density_curves(
        counts_df, "endpoint", exact_quantile(counts_df, ["endpoint"], cut_off, "top")
    )
