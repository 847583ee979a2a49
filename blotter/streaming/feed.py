"""Streaming jobs for the live incident feed: upserts, cleaning of new cases and drift monitoring."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.dates import parse_portal_timestamp
from blotter.functions.incident import in_city_bounds
from blotter.functions.text import parse_boolean, coalesce_unknown
from blotter.operators.bounded import materialize_lookup
from blotter.operators.groups import first_per_group
from blotter.operators.imputation import ImputationModel, fit_medians
from blotter.operators.quantiles import bucket_totals
from blotter.operators.staging import materialize
from blotter.operators.two_sample import unpivot_features
from blotter.plans.drift import (
    RATE_FEATURE,
    RETRAIN_P_VALUE,
    run_drift_tests,
    monitored_features,
    round_test_results,
)
from blotter.session import run_concurrently
from blotter.settings import COORDINATES
from blotter.sources.append_table import AppendTable
from blotter.sources.tables import INCIDENT_COLUMNS, read_table
from blotter.sources.workspace import Workspace
from blotter.streaming.key_index import KeyIndex
from blotter.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamJob, StreamOptions
from blotter.streaming.sinks import UpsertTable, create_latest_per_key_table

MONTHLY_REPORT_SCHEMA = "month_start date, feature string, n_ref bigint, n_cur bigint, statistic double, p_value double, action string"


def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert the feed's new and corrected records into a copy of the incident table.

    For each id, keep the most recently updated record, breaking ties by the latest `received_at`. Stale updates
    and replays therefore have no effect, and the result does not depend on arrival order.
    """
    job = StreamJob.open(spark, "current_incidents", out_dir, options)
    feed = job.read(data_dir, "incident_feed")
    precedence = [
        parse_portal_timestamp("updated_on").desc_nulls_last(),
        F.desc_nulls_last("received_at"),
        F.desc("message_id"),
    ]
    null_feed_columns = {
        "message_id": F.lit(None).cast("bigint"),
        "received_at": F.lit(None).cast("timestamp"),
    }
    archive = read_table(spark, data_dir, "incidents").withColumns(null_feed_columns)
    table = UpsertTable(job.workspace, archive, feed.schema, "id", precedence)
    job.run(feed, table.upsert)
    return table.read().select(*INCIDENT_COLUMNS)


def stream_clean_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Clean the first report of each new case as it arrives, imputing missing coordinates with historical medians.

    An invalid first report is stored but filtered out of the result, so a later report cannot replace it.
    Historical data is read only on the first run, to compute the medians and index its case numbers.
    """
    job = StreamJob.open(spark, "new_cases", out_dir, options)
    history = read_table(spark, data_dir, "incidents")
    imputer = _load_or_fit_medians(history, job.workspace)
    case_index = KeyIndex.built_once(job.workspace, history, "case_number")
    deduplicate_cases = partial(
        first_per_group, keys=["case_number"], order=["received_at", "message_id"]
    )
    reports = job.read(data_dir, "incident_feed").select(
        "message_id",
        "id",
        "case_number",
        parse_portal_timestamp("date").alias("ts"),
        *COORDINATES,
        coalesce_unknown("primary_type").alias("primary_type"),
        parse_boolean("arrest").alias("arrest"),
        "beat",
        "received_at",
    )
    table = AppendTable(job.workspace, "table", reports.schema, deduplicate_cases)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            imputer.apply(
                case_index.without_known(materialize(deduplicate_cases(batch_df)))
            ),
            batch_id,
        )

    job.run(reports, write_batch)
    return (
        table.read()
        .filter(F.isnotnull("ts") & in_city_bounds())
        .drop("beat", "received_at")
    )


def _load_or_fit_medians(history: DataFrame, workspace: Workspace) -> ImputationModel:
    """Load the saved medians, fitting them on the first run, so restarts are cheap and impute the same values."""
    if not workspace.has("overall_medians.json"):
        model = fit_medians(history, "beat", COORDINATES, count_filled=False)
        workspace.write_table("beat_medians", model.by_group)
        workspace.write_document("overall_medians.json", model.overall)
    beat_medians = materialize_lookup(workspace.read_table("beat_medians"))
    return ImputationModel(
        "beat", beat_medians, workspace.read_document("overall_medians.json")
    )


def stream_monthly_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Test each month of the feed for drift from the historical baseline, and recommend monitoring or retraining.

    Historical data is aggregated into value counts and bucket totals on the first run. The stream maintains one
    counts table per month, and each batch reads and retests only the months it contains.
    """
    job = StreamJob.open(spark, "monthly_drift", out_dir, options)
    features = monitored_features(F.hour(parse_portal_timestamp("date")))
    history = unpivot_features(
        read_table(spark, data_dir, "incidents"), features
    ).groupBy("feature", "value")
    baseline = job.workspace.table_built_once(
        "baseline", lambda: history.agg(F.count("value").alias("ref"))
    )
    baseline_buckets = job.workspace.table_built_once(
        "baseline_bands", lambda: bucket_totals(baseline, ["feature"], ["ref"])
    )
    reports = create_latest_per_key_table(
        job.workspace,
        StructType.fromDDL(MONTHLY_REPORT_SCHEMA),
        ["month_start", "feature"],
    )
    month_start = F.trunc("received_at", "month")

    def update_monthly_counts(
        month: date, messages: DataFrame, batch_id: int
    ) -> DataFrame:
        values = unpivot_features(messages.filter(month_start == month), features)
        counts = values.withColumn("cur", F.isnotnull("value").cast("bigint"))
        table = AppendTable(
            job.workspace, f"counts/{month:%Y-%m}", counts.schema, _sum_counts
        )
        table.append(counts, batch_id)
        return table.read_unmerged().withColumn("month_start", F.lit(month))

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        if months := messages.agg(F.collect_set(month_start)).first()[0]:
            counts = run_concurrently(
                spark,
                *[
                    partial(update_monthly_counts, month, messages, batch_id)
                    for month in months
                ],
            )
            batch_reports = _build_monthly_reports(
                baseline, baseline_buckets, reduce(DataFrame.union, counts), months
            )
            reports.append(
                batch_reports.withColumn("batch", F.lit(batch_id).cast("bigint")),
                batch_id,
            )

    feed = job.read(data_dir, "incident_feed").select(
        "message_id", "received_at", "date", "arrest", *COORDINATES
    )
    job.run_once_each(feed, "message_id", "received_at", write_batch)
    return reports.read().drop("batch")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feature", "value").agg(F.sum("cur").alias("cur"))


def _build_monthly_reports(
    baseline: DataFrame,
    baseline_buckets: DataFrame,
    current: DataFrame,
    months: list[date],
) -> DataFrame:
    def union_with_current(reference: DataFrame) -> DataFrame:
        monthly_reference = reference.withColumn(
            "month_start", F.explode(F.lit(months))
        )
        return monthly_reference.unionByName(current, allowMissingColumns=True).fillna(
            0, ["ref", "cur"]
        )

    test_results = run_drift_tests(
        union_with_current(baseline),
        ["month_start"],
        coarse=union_with_current(baseline_buckets),
    )
    is_severe = (F.col("feature") == RATE_FEATURE) | (
        F.col("p_value") < RETRAIN_P_VALUE
    )
    action = (
        F.when(~F.col("drift_detected"), "none")
        .when(is_severe, "retrain")
        .otherwise("monitor")
    )
    return round_test_results(test_results.withColumn("action", action))
