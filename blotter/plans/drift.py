"""Data drift detection between recent incidents and the data the models were trained on."""

import uuid
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import parse_portal_timestamp
from blotter.functions.incident import in_city_bounds
from blotter.functions.literals import doubles_sql
from blotter.functions.numbers import chi_squared_tail, nan_to_null
from blotter.functions.text import parse_boolean
from blotter.operators.bounded import create_local_dataframe
from blotter.operators.groups import with_global_aggregates
from blotter.operators.ordering import with_row_index
from blotter.operators.recency import in_latest_fraction
from blotter.operators.sampling import sample_rows
from blotter.operators.staging import materialize, stage
from blotter.operators.two_sample import (
    MIN_VALUES,
    union_samples,
    chi_squared,
    kolmogorov_smirnov,
    rate_shift,
    count_values_by_sample,
)
from blotter.plans.features import FEATURE_TABLE
from blotter.plans.inputs import (
    filter_valid_dates,
    read_dated_incidents,
    read_feed_messages,
    read_valid_incidents,
)
from blotter.session import run_concurrently
from blotter.settings import COORDINATES
from blotter.sources.files import find_first_existing_path
from blotter.sources.tables import read_table
from blotter.sources.workspace import Workspace

# P-value thresholds below which drift is flagged and retraining is needed, respectively.
DRIFT_P_VALUE = 0.05
RETRAIN_P_VALUE = 0.01

# Arrest rate drift is flagged when the absolute change exceeds MAX_RATE_SHIFT.
RATE_FEATURE = "arrest_rate"
MAX_RATE_SHIFT = 0.05

# The current window is the most recent 1 / WINDOW_PARTS of the archive.
WINDOW_PARTS = 5

# Each snapshot is written to a separate table; the JSON document points to the active one.
SNAPSHOTS = "drift/snapshots"
SNAPSHOT_DOCUMENT = "drift/reference_snapshot.json"
SNAPSHOT_SIZE = 10_000

# Together these bound the error of each approximate CDF at 0.0007.
SKETCH_QUANTILES = 1_000
SKETCH_ACCURACY = 5_000


def location_features() -> dict[str, Column]:
    return {name: nan_to_null(name).cast("double") for name in COORDINATES}


def monitored_features(hour: Column) -> dict[str, Column]:
    """Return the features monitored for drift: coordinates, hour of day and a 0/1 arrest indicator."""
    return {
        **location_features(),
        "hour_of_day": hour.cast("double"),
        RATE_FEATURE: parse_boolean("arrest").cast("double"),
    }


def run_drift_tests(
    counts: DataFrame, keys: Sequence[str] = (), coarse: DataFrame | None = None
) -> DataFrame:
    """Run a rate shift test on the arrest rate and Kolmogorov-Smirnov tests on the other features.

    `counts` holds materialized value counts for the reference and current samples.
    `coarse` holds the same counts, partly or fully pre-aggregated by `bucket_totals`.
    """
    keys = [*keys, "feature"]
    is_rate = F.col("feature") == RATE_FEATURE
    coarse = coarse or counts
    results = kolmogorov_smirnov(counts, keys, coarse.filter(~is_rate)).union(
        rate_shift(coarse.filter(is_rate), keys)
    )
    # Round so that floating-point error cannot push a shift equal to the threshold above it.
    exceeds_threshold = F.round("statistic", 14) > MAX_RATE_SHIFT
    return results.withColumn(
        "drift_detected",
        F.when(is_rate, exceeds_threshold).otherwise(F.col("p_value") < DRIFT_P_VALUE),
    )


def round_test_results(results: DataFrame) -> DataFrame:
    return results.withColumns(
        {name: F.round(name, 4) for name in ("statistic", "p_value")}
    )


def overall_counts(samples: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Return materialized value counts per sample, including every feature even if the input is empty."""
    counts = count_values_by_sample(samples, features)
    zero_counts = create_local_dataframe(
        samples.sparkSession,
        [(name, 0, 0) for name in features],
        "feature string, ref bigint, cur bigint",
    )
    return materialize(counts.unionByName(zero_counts, allowMissingColumns=True))


def create_snapshot(
    records: DataFrame, workspace: Workspace, size: int = SNAPSHOT_SIZE
) -> str:
    """Write a deterministic sample of dated `records` to a new table and return its name. The baseline is unchanged."""
    projected = records.select(
        "id",
        *COORDINATES,
        "hour",
        parse_boolean("arrest").alias("arrest"),
        "primary_type",
    )
    table = f"{SNAPSHOTS}/{uuid.uuid4().hex}"
    workspace.write_table(table, sample_rows(projected, "id", size))
    return table


def promote_snapshot(table: str, workspace: Workspace) -> DataFrame:
    """Atomically set an existing snapshot as the baseline for later drift checks."""
    workspace.write_document(SNAPSHOT_DOCUMENT, {"table": table})
    return workspace.read_table(table)


def save_baseline_snapshot(
    records: DataFrame, workspace: Workspace, size: int = SNAPSHOT_SIZE
) -> DataFrame:
    return promote_snapshot(create_snapshot(records, workspace, size), workspace)


def reference_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = SNAPSHOT_SIZE,
) -> DataFrame:
    """Save a sample of valid incidents as the drift baseline and return the saved table."""
    return save_baseline_snapshot(
        read_valid_incidents(spark, data_dir), Workspace.open(spark, out_dir), size
    )


def drift_window_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index dated incidents chronologically, labeling the latest 20% as current and the rest as reference."""
    indexed = with_row_index(
        read_dated_incidents(spark, data_dir).select("id", "ts"),
        ["ts", "id"],
        "row_idx",
    )
    n_rows = indexed.count()
    is_current = F.col("row_idx") >= n_rows - n_rows // WINDOW_PARTS
    return indexed.withColumn(
        "side", F.when(is_current, "current").otherwise("reference")
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in location, hour and arrest rate between the latest 20% of incidents and the rest."""
    incidents = stage(
        read_dated_incidents(spark, data_dir).select(
            "id", "ts", "hour", "arrest", *COORDINATES
        )
    )
    return _build_drift_report(
        incidents.withColumn(
            "is_current", in_latest_fraction(incidents, "ts", "id", WINDOW_PARTS)
        )
    )


def snapshot_drift_report(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Report drift between valid live feed messages and the training baseline.

    The baseline defaults to the `drift_snapshot` table. With `models_dir`, it is the training snapshot saved there,
    falling back to the feature table. The archive is never read. Each row includes the test `method` and a `skipped`
    flag, set when either sample has too few values. A skipped test is inconclusive and does not rule out drift.
    """
    if models_dir:
        workspace = Workspace.open(spark, models_dir)
        snapshots = (
            [workspace.read_document(SNAPSHOT_DOCUMENT)["table"]]
            if workspace.has(SNAPSHOT_DOCUMENT)
            else []
        )
        baseline = spark.read.parquet(
            find_first_existing_path(
                spark, map(workspace.path, (*snapshots, FEATURE_TABLE))
            )
        )
    else:
        baseline = read_table(spark, data_dir, "drift_snapshot")
    feed = filter_valid_dates(
        read_feed_messages(spark, data_dir, "date", "arrest", *COORDINATES).filter(
            in_city_bounds()
        )
    )
    # Training stores coordinates as floats. Cast the feed to match, or a frequent address counts as two distinct values.
    coordinates = [
        F.col(name).cast(baseline.schema[name].dataType) for name in COORDINATES
    ]
    columns = [*coordinates, "hour", parse_boolean("arrest").alias("arrest")]
    is_rate = F.col("feature") == RATE_FEATURE
    method = F.when(is_rate, "rate_shift").otherwise("kolmogorov_smirnov")
    skipped = F.least("n_ref", "n_cur") < F.when(is_rate, 1).otherwise(MIN_VALUES)
    report = _build_drift_report(
        union_samples(baseline.select(*columns), feed.select(*columns))
    )
    return report.withColumns({"method": method, "skipped": skipped})


def _build_drift_report(samples: DataFrame) -> DataFrame:
    results = run_drift_tests(
        overall_counts(samples, monitored_features(F.col("hour")))
    )
    return with_global_aggregates(
        round_test_results(results),
        features_drifted=F.count_if("drift_detected").cast("int"),
    )


def district_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in coordinates and hour between the live feed and historical data for each district."""
    samples = _union_history_and_feed(
        spark, data_dir, ["district", "date", *COORDINATES]
    ).filter("district IS NOT NULL")
    features = {
        **location_features(),
        "hour_of_day": F.hour(parse_portal_timestamp("date")).cast("double"),
    }
    return round_test_results(
        run_drift_tests(
            materialize(count_values_by_sample(samples, features, ["district"])),
            ["district"],
        )
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare offence type and district distributions in the live feed and historical data using chi-squared tests."""
    features = {
        name: F.col(name).cast("string") for name in ("primary_type", "district")
    }
    results = chi_squared(
        overall_counts(_union_history_and_feed(spark, data_dir, features), features),
        ["feature"],
    )
    rows = [
        (*row, chi_squared_tail(row.statistic, row.dof)) for row in results.collect()
    ]
    report = create_local_dataframe(
        spark, rows, f"{results.schema.toDDL()}, p_value double"
    )
    return round_test_results(
        report.withColumn("drift_detected", F.col("p_value") < DRIFT_P_VALUE)
    )


def _union_history_and_feed(
    spark: SparkSession, data_dir: str, columns: Iterable[str]
) -> DataFrame:
    history = read_table(spark, data_dir, "incidents").select(*columns)
    return union_samples(history, read_feed_messages(spark, data_dir, *columns))


def approx_coordinate_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reuse_summary: bool = False,
) -> DataFrame:
    """Estimate each coordinate's KS statistic between the feed and historical data using quantile sketches.

    The historical sketches are saved; pass `reuse_summary` on later runs to load them instead of scanning the archive.
    """
    workspace = Workspace.open(spark, out_dir)
    summary_path = "drift/coordinate_summary.json"

    def summarize_history() -> dict:
        if not reuse_summary:
            workspace.write_document(
                summary_path,
                _compute_quantile_sketches(read_table(spark, data_dir, "incidents")),
            )
        return workspace.read_document(summary_path)

    history, feed = run_concurrently(
        spark,
        summarize_history,
        lambda: _compute_quantile_sketches(
            read_feed_messages(spark, data_dir, *COORDINATES)
        ),
    )
    rows = [
        (name, sketch["n"], feed[name]["n"], _approx_ks_statistic(sketch, feed[name]))
        for name, sketch in history.items()
    ]
    return create_local_dataframe(
        spark, rows, "feature string, n_ref bigint, n_cur bigint, statistic double"
    )


def _compute_quantile_sketches(records: DataFrame) -> dict[str, dict]:
    probabilities = F.expr(
        doubles_sql((np.arange(SKETCH_QUANTILES) + 0.5) / SKETCH_QUANTILES)
    )
    sketches = [
        F.struct(
            F.count(value).alias("n"),
            F.percentile_approx(value, probabilities, SKETCH_ACCURACY).alias(
                "quantiles"
            ),
        )
        for value in location_features().values()
    ]
    return records.agg(*sketches).toDF(*COORDINATES).first().asDict(recursive=True)


def _approx_ks_statistic(reference: dict, current: dict) -> float:
    if min(reference["n"], current["n"]) < MIN_VALUES:
        return 0.0
    eval_points = reference["quantiles"] + current["quantiles"]
    ref_ranks, cur_ranks = (
        np.searchsorted(sketch["quantiles"], eval_points, "right")
        for sketch in (reference, current)
    )
    return np.abs(ref_ranks - cur_ranks).max() / SKETCH_QUANTILES
