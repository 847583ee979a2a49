"""Streaming metrics for the scoring service: traffic, latency, model versions and drift alerts."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.groups import first_per_group, total
from blotter.operators.staging import materialize
from blotter.plans.latency import (
    PERCENTILES,
    filter_successful_events,
    filter_successful_with_latency,
)
from blotter.sources.append_table import AppendTable
from blotter.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamJob, StreamOptions
from blotter.streaming.sinks import HourlyLog, create_latest_per_key_table

# Inclusive upper bounds of the latency histogram's buckets, in seconds.
BUCKET_BOUNDS = (0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, math.inf)
CUMULATIVE_BUCKET_COLUMNS = [
    f"up_to_bucket_{index}" for index in range(len(BUCKET_BOUNDS))
]

# Requests with a latency above this threshold count as slow.
SLOW_REQUEST_SECONDS = 0.1

RATE_WINDOW_SECONDS = 60
RATE_SLIDE_SECONDS = 10
ALERT_WINDOW = "5 minutes"


def stream_request_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain running counts of successful predictions by endpoint and cluster."""
    job = StreamJob.open(spark, "request_counts", out_dir, options)
    keys = ["endpoint", "cluster_id"]
    served_at = F.col("served_at")
    columns = {
        "n_requests": F.lit(1).cast("bigint"),
        "first_served": served_at,
        "last_served": served_at,
    }
    aggs = {"n_requests": F.sum, "first_served": F.min, "last_served": F.max}
    return _maintain_running_aggregates(
        job, _read_prediction_events(job, data_dir), columns, keys, aggs
    )


def stream_request_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Compute predictions per second over a one-minute sliding window, by endpoint and cluster."""
    job = StreamJob.open(spark, "request_rate", out_dir, options)
    keys = ["window_start", "endpoint", "cluster_id"]
    window = F.window(
        "served_at", f"{RATE_WINDOW_SECONDS} seconds", f"{RATE_SLIDE_SECONDS} seconds"
    )
    columns = {"window_start": window.start, "n_requests": F.lit(1).cast("bigint")}
    counts = _maintain_running_aggregates(
        job,
        _read_prediction_events(job, data_dir),
        columns,
        keys,
        {"n_requests": F.sum},
    )
    return counts.withColumn("per_second", F.col("n_requests") / RATE_WINDOW_SECONDS)


def stream_latency_histogram(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Compute a cumulative latency histogram for each endpoint."""
    job = StreamJob.open(spark, "latency_histogram", out_dir, options)
    labels = F.lit(
        [str(bound) if math.isfinite(bound) else "+Inf" for bound in BUCKET_BOUNDS]
    )
    counts = _count_latency_buckets(job, data_dir, {"endpoint": F.col("endpoint")})
    return counts.select(
        "endpoint",
        F.explode(F.map_from_arrays(labels, F.array(*CUMULATIVE_BUCKET_COLUMNS))).alias(
            "le", "n_events"
        ),
    )


def stream_latency_quantiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Estimate latency percentiles from the histogram and count slow requests, per endpoint and minute."""
    job = StreamJob.open(spark, "latency_quantiles", out_dir, options)
    keys = {
        "window_start": F.date_trunc("minute", "served_at"),
        "endpoint": F.col("endpoint"),
    }
    cum_counts = list(map(F.col, CUMULATIVE_BUCKET_COLUMNS))
    return _count_latency_buckets(job, data_dir, keys).select(
        "window_start",
        "endpoint",
        cum_counts[-1].alias("n_events"),
        (cum_counts[-1] - cum_counts[BUCKET_BOUNDS.index(SLOW_REQUEST_SECONDS)]).alias(
            "n_slow"
        ),
        *[
            histogram_quantile(cum_counts, q).alias(name)
            for name, q in PERCENTILES.items()
        ],
    )


def histogram_quantile(cum_counts: Sequence[Column], q: float) -> Column:
    """Estimate quantile `q` by interpolating within the first bucket whose cumulative count reaches its rank.

    If the rank falls in the last, unbounded bucket, return that bucket's lower bound.
    """
    rank, estimates = cum_counts[-1] * q, []
    for lower, upper, n_lower, n_upper in zip(
        (0.0, *BUCKET_BOUNDS), BUCKET_BOUNDS[:-1], (0, *cum_counts), cum_counts
    ):
        estimates.append(
            F.when(
                n_upper >= rank,
                lower
                + F.try_divide((upper - lower) * (rank - n_lower), n_upper - n_lower),
            )
        )
    return F.coalesce(*estimates, F.lit(BUCKET_BOUNDS[-2]))


def stream_model_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Track the most recently used version per serving instance and model, to monitor rollouts."""
    job = StreamJob.open(spark, "model_versions", out_dir, options)
    keys = ["instance", "model_name"]
    events = job.read(data_dir, "serving_events").filter("model_version IS NOT NULL")
    versions = events.select(
        *keys, "model_version", F.col("served_at").alias("last_seen"), "event_id"
    )
    # Duplicates and arrival order do not affect which record is latest, so no deduplication state is needed.
    latest_first = [F.desc("last_seen"), F.desc("event_id")]
    table = AppendTable(
        job.workspace,
        "table",
        versions.schema,
        lambda df: first_per_group(df, keys, latest_first),
    )
    job.run(versions, table.append)
    return table.read().drop("event_id")


def stream_drift_increase(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Compute drift alerts per five-minute window and feature from sampled counters that reset on process restart.

    A late sample can fall between any two earlier ones, so samples are stored in a table partitioned by
    hour, and each batch recomputes only the affected windows.
    """
    job = StreamJob.open(spark, "drift_increase", out_dir, options)
    counters = job.read(data_dir, "drift_counters").filter("total IS NOT NULL")
    samples = counters.withColumn(
        "window_start", F.window("scraped_at", ALERT_WINDOW).start
    )
    log = HourlyLog(job.workspace, "samples", "window_start")
    keys = ["window_start", "feature"]
    table = create_latest_per_key_table(
        job.workspace, sum_counter_increases(samples).schema, keys
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        # Appending again on retry is safe because samples are deduplicated before aggregation.
        log.append(batch)
        history = log.read_hours_of(batch).join(
            batch.select("window_start").distinct(), "window_start", "semi"
        )
        table.append(
            sum_counter_increases(history).withColumn(
                "batch", F.lit(batch_id).cast("bigint")
            ),
            batch_id,
        )

    job.run(samples, write_batch)
    return table.read().drop("batch")


def sum_counter_increases(samples: DataFrame) -> DataFrame:
    """Sum counter increases across instances, per window and feature. A decrease is treated as a reset to zero."""
    series_keys = ["window_start", "feature", "instance"]
    current = F.col("total")
    previous = F.col("previous")
    with_previous = (
        samples.select(*series_keys, "scraped_at", current)
        .distinct()
        .withColumn(
            "previous",
            F.lag(current).over(Window.partitionBy(*series_keys).orderBy("scraped_at")),
        )
    )
    increase = total(F.when(current < previous, current).otherwise(current - previous))
    return with_previous.groupBy("window_start", "feature").agg(
        increase.alias("increase"),
        F.count_if(current < previous).alias("n_resets"),
        F.count_if(previous.isNull()).alias("n_instances"),
        (increase >= 1).alias("alert"),
    )


def _read_prediction_events(job: StreamJob, data_dir: str) -> DataFrame:
    events = filter_successful_events(job.read(data_dir, "serving_events")).filter(
        "cluster_id IS NOT NULL"
    )
    return events.select("event_id", "served_at", "endpoint", "cluster_id")


def _count_latency_buckets(
    job: StreamJob, data_dir: str, keys: Mapping[str, Column]
) -> DataFrame:
    """Compute the cumulative counts in `CUMULATIVE_BUCKET_COLUMNS`, grouped by `keys`."""
    bucket_flags = {
        name: (F.col("latency_s") <= bound).cast("bigint")
        for name, bound in zip(CUMULATIVE_BUCKET_COLUMNS, BUCKET_BOUNDS)
    }
    events = filter_successful_with_latency(job.read(data_dir, "serving_events"))
    return _maintain_running_aggregates(
        job,
        events,
        {**keys, **bucket_flags},
        list(keys),
        dict.fromkeys(CUMULATIVE_BUCKET_COLUMNS, F.sum),
    )


def _maintain_running_aggregates(
    job: StreamJob,
    events: DataFrame,
    columns: Mapping[str, Column],
    keys: Sequence[str],
    aggs: Mapping[str, Callable],
) -> DataFrame:
    """Deduplicate events, add the derived `columns` and maintain running `aggs` grouped by `keys`.

    The aggregates are sums, minima and maxima, so each batch writes partial aggregates that the table merges.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[agg_func(name).alias(name) for name, agg_func in aggs.items()]
        )

    table = AppendTable(
        job.workspace, "table", aggregate(events.withColumns(columns)).schema, aggregate
    )
    job.run_once_each(
        events,
        "event_id",
        "served_at",
        lambda df, batch_id: table.append(df.withColumns(columns), batch_id),
    )
    return table.read()
