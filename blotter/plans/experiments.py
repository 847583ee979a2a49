"""Reports on training runs, read from the `experiment_runs` table or from the run log in `models_dir` if given."""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.errors import VerificationError
from blotter.functions.entries import logged_entries, logged_metric, logged_param
from blotter.functions.literals import map_lookup
from blotter.functions.text import parse_count
from blotter.operators.bounded import create_local_dataframe
from blotter.operators.groups import first_per_group, with_global_aggregates
from blotter.operators.staging import materialize, with_column_evaluated_once
from blotter.plans.reduction import N_COMPONENTS
from blotter.settings import SILHOUETTE_TARGET
from blotter.sources.run_log import RunLog
from blotter.sources.tables import read_table
from blotter.sources.workspace import Workspace

logger = logging.getLogger(__name__)

DEFAULT_RUN_NAME = "unknown"
NOT_AVAILABLE = "N/A"
MIN_RUNS = 6

# Maps each run name to the model it is a candidate for.
CANDIDATE_MODELS = {
    "geo_kmeans": "geo",
    "geo_dbscan": "geo",
    "geo_hierarchical": "geo",
    "temporal_kmeans": "temporal_kmeans",
    "pca": "pca",
}

# Maps each run name to the metric used to compare its runs.
PRIMARY_METRICS = {
    "geo_elbow": "best_k_silhouette",
    "geo_kmeans": "silhouette",
    "geo_dbscan": "silhouette",
    "geo_hierarchical": "silhouette",
    "temporal_elbow": "best_k_by_silhouette",
    "temporal_kmeans": "silhouette",
    "pca": "cumulative_variance",
    "tsne": "kl_divergence",
}

# Release criteria as (run name, metric, minimum, maximum). Bounds are inclusive.
ACCEPTED_RANGES = (
    ("geo_kmeans", "silhouette", 0.35, 0.55),
    ("geo_kmeans", "davies_bouldin", 0.5, 1.2),
    ("geo_kmeans", "n_clusters", 2, math.inf),
    ("geo_dbscan", "noise_fraction", 0, 0.10),
    ("geo_dbscan", "n_clusters", 2, math.inf),
    ("temporal_kmeans", "silhouette", 0.15, 0.45),
    ("temporal_kmeans", "n_clusters", 2, math.inf),
    ("pca", "cumulative_variance", 0.20, 0.80),
)
CHECKED_RUN_NAMES = sorted({run_name for run_name, *_ in ACCEPTED_RANGES})

# Default team for runs read from `models_dir`.
LOCAL_TEAM = "local"

REGISTRY_TABLE = "models/registry"


def _read_runs(spark: SparkSession, data_dir: str, models_dir: str | None) -> DataFrame:
    if models_dir:
        return RunLog(Workspace.open(spark, models_dir)).runs()
    return read_table(spark, data_dir, "experiment_runs")


def _latest_first_order() -> list[Column]:
    return [F.desc("start_time"), F.asc("run_id")]


def save_run_export(runs: DataFrame, workspace: Workspace) -> DataFrame:
    """Write `runs` as sorted JSON Lines. Metrics and params are saved as objects but returned as array columns."""
    entry_columns = ("metrics", "params")
    records = runs.fillna({"run_name": DEFAULT_RUN_NAME}).withColumns(
        {name: logged_entries(name) for name in entry_columns}
    )
    # Including run_id in the sort key lets the range partitioner split a skewed experiment across partitions.
    ordered = records.orderBy("experiment", "run_name", "run_id")
    map_columns = {name: F.map_from_entries(name) for name in entry_columns}
    saved = workspace.write_records("exports/runs", ordered.withColumns(map_columns))
    n_read, n_saved = runs.count(), saved.count()
    if n_saved != n_read:
        raise VerificationError(f"Read {n_read} runs but exported {n_saved}.")
    return records


def save_best_runs(runs: DataFrame, workspace: Workspace) -> DataFrame:
    """Select the best run per experiment and model, save them as JSON and register the temporal k-means runs."""
    selected_runs = materialize(_select_best_runs(runs))
    workspace.write_records("exports/best_models", selected_runs)
    _register_best_runs(
        selected_runs.filter("model = 'temporal_kmeans'").select(
            "experiment", "run_id"
        ),
        workspace,
    )
    return selected_runs


def _select_best_runs(runs: DataFrame) -> DataFrame:
    model = F.col("model")
    run_name = F.col("run_name")
    candidates = runs.filter(run_name.isin(*CANDIDATE_MODELS)).withColumn(
        "model", map_lookup(run_name, CANDIDATE_MODELS)
    )
    scored = with_column_evaluated_once(
        candidates, "score", logged_metric(map_lookup(run_name, PRIMARY_METRICS))
    )
    n_clusters = parse_count(F.coalesce(logged_param("k"), logged_param("n_clusters")))
    size = F.when(model == "pca", N_COMPONENTS).otherwise(n_clusters)
    eligible = scored.filter((model != "geo") | F.isnotnull("score")).select(
        "experiment",
        model,
        "run_id",
        run_name,
        "score",
        size.alias("size"),
        "start_time",
    )
    # Rank geographic runs by silhouette score and all other runs by recency.
    order = [F.when(model == "geo", F.col("score")).desc(), *_latest_first_order()]
    return first_per_group(eligible, ["experiment", "model"], order).drop("start_time")


def _register_best_runs(selected_runs: DataFrame, workspace: Workspace) -> None:
    """Append each run to the model registry as its experiment's next version, unless it is already the latest."""
    entries = selected_runs.withColumn("version", F.lit(1))
    if workspace.names_in(REGISTRY_TABLE):
        latest = first_per_group(
            workspace.read_table(REGISTRY_TABLE), ["experiment"], [F.desc("version")]
        )
        joined = selected_runs.join(
            latest.withColumnRenamed("run_id", "latest_run"), "experiment", "left"
        )
        changed = joined.filter("NOT run_id <=> latest_run")
        entries = changed.selectExpr(
            *selected_runs.columns, "coalesce(version, 0) + 1 AS version"
        )
    entries.write.mode("append").parquet(workspace.path_to_write(REGISTRY_TABLE))


def export_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Export every tracked run as a normalized JSON record for the dashboard."""
    return save_run_export(
        _read_runs(spark, data_dir, models_dir), Workspace.open(spark, out_dir)
    )


def best_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Save and return each experiment's best geographic, temporal and dimensionality reduction runs."""
    return save_best_runs(
        _read_runs(spark, data_dir, models_dir), Workspace.open(spark, out_dir)
    )


def best_model_cards(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the best runs with display names, formatted scores and truncated run IDs for the dashboard."""

    def format_label(column: str) -> Column:
        return F.initcap(F.translate(column, "_", " "))

    score = F.col("score")
    variance_label = F.format_string("Cumulative Variance: %.1f%%", score * 100)
    score_label = F.when(F.col("model") == "pca", variance_label).otherwise(
        F.format_string("Silhouette: %.4f", score)
    )
    return _select_best_runs(_read_runs(spark, data_dir, models_dir)).select(
        "run_id",
        format_label("experiment").alias("experiment_label"),
        format_label("model").alias("model_label"),
        F.when(score.isNotNull(), score_label)
        .otherwise(NOT_AVAILABLE)
        .alias("score_label"),
        F.coalesce(F.col("size").cast("string"), F.lit(NOT_AVAILABLE)).alias(
            "size_label"
        ),
        F.concat(F.left("run_id", F.lit(8)), F.lit("...")).alias("run_label"),
    )


def run_comparison(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the latest run per experiment and run name, with its primary metric."""
    runs = (
        _read_runs(spark, data_dir, models_dir)
        .fillna({"run_name": DEFAULT_RUN_NAME})
        .drop("params")
    )
    latest = first_per_group(runs, ["experiment", "run_name"], _latest_first_order())
    metric = map_lookup(F.col("run_name"), PRIMARY_METRICS)
    metric_columns = [metric.alias("metric"), logged_metric(metric).alias("value")]
    return latest.select(
        "experiment", "run_name", "run_id", "status", "start_time", *metric_columns
    )


def run_summary(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Summarize each experiment's runs and flag whether they meet the minimum run count and silhouette target."""
    n_runs = F.count("*")
    best_silhouette = F.max(logged_metric("silhouette"))
    experiments = (
        _read_runs(spark, data_dir, models_dir)
        .groupBy("experiment")
        .agg(
            n_runs.alias("n_runs"),
            F.count_if(F.col("status") == "FINISHED").alias("n_finished"),
            F.max("start_time").alias("last_start"),
            (n_runs >= MIN_RUNS).alias("enough_runs"),
            best_silhouette.alias("best_silhouette"),
        )
        .withColumn(
            "target_met",
            F.coalesce(F.col("best_silhouette") > SILHOUETTE_TARGET, F.lit(False)),
        )
    )
    return with_global_aggregates(
        experiments, total_runs=F.sum("n_runs"), n_experiments=F.count("*")
    )


def reproducibility_check(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    models_dir: str | None = None,
) -> DataFrame:
    """Validate each experiment's latest finished runs against the metric ranges accepted for release.

    Logs the number of failed checks. With `strict`, raises `VerificationError` if any check fails.
    """
    checks = materialize(
        _check_metric_ranges(_read_runs(spark, data_dir, models_dir), "experiment")
        .withColumn(
            "n_failed",
            F.count_if(~F.col("passed"))
            .over(Window.partitionBy("experiment"))
            .cast("int"),
        )
        .select(
            "experiment", "run_name", "metric", "run_id", "value", "passed", "n_failed"
        )
    )
    n_failed, n_checks = checks.agg(F.count_if(~F.col("passed")), F.count("*")).first()
    message = f"{n_failed} of {n_checks} release checks failed."
    if strict and n_failed:
        raise VerificationError(message)
    logger.log(logging.WARNING if n_failed else logging.INFO, message)
    return checks


def release_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    team: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Check each team's release criteria: all stages present, all metrics in range and the minimum run count met.

    The team is the experiment name up to its last underscore; all runs in `models_dir` belong to one team. Missing
    stages and failed checks are saved with their values and accepted ranges. If `team` is given, checks only that
    team and raises `VerificationError` listing the failures if it has no runs or is not releasable.
    """
    team_column = (
        F.lit(team or LOCAL_TEAM)
        if models_dir
        else F.regexp_replace("experiment", r"_[^_]*\z", "")
    )
    runs = _read_runs(spark, data_dir, models_dir).withColumn("team", team_column)
    checks = materialize(
        _build_release_checks(
            runs if team is None else runs.filter(F.col("team") == team)
        )
    )
    failures = Workspace.open(spark, out_dir).write_records(
        "release_gate", checks.filter("verdict != 'passed'")
    )
    if team is not None:
        _require_releasable(team, checks, failures)

    stages = checks.groupBy("team", "stage", "run_id").agg(
        # `absent` and `failed` sort before `passed`, so the minimum is `passed` only if every check passed.
        F.min("verdict").alias("verdict"),
        F.count_if(F.col("verdict") != "passed").cast("int").alias("n_failed"),
    )
    team_failures = F.sum("n_failed").over(Window.partitionBy("team")).cast("int")
    return stages.withColumn("team_failures", team_failures).withColumn(
        "releasable", F.col("team_failures") == 0
    )


def _check_metric_ranges(runs: DataFrame, group_key: str) -> DataFrame:
    """Validate the latest finished run per `group_key` and checked run name, returning one row per accepted range."""
    ranges = create_local_dataframe(
        runs.sparkSession,
        ACCEPTED_RANGES,
        "run_name string, metric string, low double, high double",
    )
    finished = runs.filter(
        (F.col("status") == "FINISHED") & F.col("run_name").isin(CHECKED_RUN_NAMES)
    )
    latest = first_per_group(finished, [group_key, "run_name"], _latest_first_order())
    # The cluster count is a k-means hyperparameter, so it is logged as a param rather than a metric.
    is_parameter = (F.col("metric") == "n_clusters") & F.col("run_name").endswith(
        "_kmeans"
    )
    value = F.when(is_parameter, parse_count(logged_param("k"))).otherwise(
        logged_metric(F.col("metric"))
    )
    metric_values = latest.join(ranges, "run_name").withColumn("value", value)
    return metric_values.withColumn(
        "passed", F.expr("(value BETWEEN low AND high) IS TRUE")
    )


def _build_release_checks(runs: DataFrame) -> DataFrame:
    """Return one `verdict` row per team for each checked metric, each missing stage and the run count."""
    verdict = F.when(F.col("passed"), "passed").otherwise("failed").alias("verdict")
    metrics = _check_metric_ranges(runs, "team").withColumnRenamed("run_name", "stage")
    metrics = metrics.select(
        "team", "stage", "run_id", "metric", "value", "low", "high", verdict
    )
    teams = runs.groupBy("team").agg(
        F.count("*").alias("value"), (F.count("*") >= MIN_RUNS).alias("passed")
    )
    run_counts = teams.select(
        "team",
        F.lit("total_runs").alias("stage"),
        "value",
        F.lit(MIN_RUNS).alias("low"),
        verdict,
    )
    expected_stages = teams.select(
        "team",
        F.explode(F.lit(CHECKED_RUN_NAMES)).alias("stage"),
        F.lit("absent").alias("verdict"),
    )
    missing_stages = expected_stages.join(metrics, ["team", "stage"], "anti")
    return metrics.unionByName(run_counts, allowMissingColumns=True).unionByName(
        missing_stages, allowMissingColumns=True
    )


def _require_releasable(team: str, checks: DataFrame, failures: DataFrame) -> None:
    if checks.isEmpty():
        raise VerificationError(f"Team {team} has no runs.")
    reasons = [
        (
            f"{row.stage} is absent"
            if row.verdict == "absent"
            else f"{row.stage} has {row.metric or 'a count of'} {row.value}, not {row.low} to {row.high or math.inf}"
        )
        for row in failures.collect()
    ]
    if reasons:
        raise VerificationError(
            f"Team {team} may not release: {'; '.join(sorted(reasons))}."
        )


def logged_elbow_curves(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Rebuild each sweep's elbow curve from its logged metrics, with one row per run and k."""
    sweeps = _read_runs(spark, data_dir, models_dir).filter(
        F.col("run_name").isin("geo_elbow", "temporal_elbow")
    )
    entries = sweeps.select(
        "run_id", "experiment", "run_name", F.inline(logged_entries("metrics"))
    )
    points = entries.filter(
        F.col("name").rlike(r"^(silhouette|inertia)_k[1-9]\d{0,3}\z")
    )
    k = F.substring_index("name", "_k", -1).try_cast("int").alias("k")
    aggregates = [
        F.expr(f"max(value) FILTER (WHERE name LIKE '{name}%') AS {name}")
        for name in ("silhouette", "inertia")
    ]
    return points.groupBy("run_id", k, "experiment", "run_name").agg(*aggregates)
