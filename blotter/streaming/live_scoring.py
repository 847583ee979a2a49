"""Score a stream of geographic requests, loading new model versions as they go live."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.literals import array_literal
from blotter.operators.centres import with_nearest_centre_for_model
from blotter.plans.releases import Releases
from blotter.plans.scoring import (
    accepted,
    parse_and_validate_requests,
    get_rejected_requests,
    with_coordinates,
    with_risk_profile,
)
from blotter.session import run_concurrently
from blotter.sources.append_table import AppendTable
from blotter.sources.workspace import Workspace
from blotter.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamJob, StreamOptions

SCORES_SCHEMA = "request_id bigint, model_version string, cluster_id bigint, status string, risk_level string"


def stream_score_with_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    models_dir: str | None = None,
) -> DataFrame:
    """Score each valid geographic request once, using the model version that was live when it was received.

    Each batch reloads the versions active in its time range from the model tables and the trained models
    published in `models_dir`, so a release takes effect without a restart. Invalid requests are quarantined.
    """
    job = StreamJob.open(spark, "live_scores", out_dir, options)
    model_workspace = Workspace.open(spark, models_dir) if models_dir else None
    parsed_requests = parse_and_validate_requests(
        job.read(data_dir, "api_requests").filter("endpoint = 'geographic'")
    )
    scores = AppendTable(job.workspace, "table", StructType.fromDDL(SCORES_SCHEMA))
    quarantine = AppendTable(
        job.workspace, "quarantine", get_rejected_requests(parsed_requests).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        time_range = batch_df.agg(F.min("received_at"), F.max("received_at")).toArrow()
        start_time, end_time = (column[0].as_py() for column in time_range.columns)
        if start_time is None:
            return
        releases = Releases.live_between(
            spark, data_dir, model_workspace, start_time, end_time
        )
        run_concurrently(
            spark,
            lambda: scores.append(
                _score_requests(accepted(batch_df), releases), batch_id
            ),
            lambda: quarantine.append(get_rejected_requests(batch_df), batch_id),
        )

    job.run_once_each(parsed_requests, "request_id", "received_at", write_batch)
    return scores.read()


def _score_requests(requests: DataFrame, releases: Releases) -> DataFrame:
    # A batch spans only a few releases, so the as-of join of requests to versions is done with a column expression.
    start_times = array_literal(
        (ts.isoformat() for ts in releases.live_from.values()), "string"
    ).cast("array<timestamp>")
    release_index = (
        F.size(F.filter(start_times, lambda start: start <= F.col("received_at"))) - 1
    )
    versioned = with_coordinates(requests).withColumn("release", release_index)
    versioned = versioned.withColumn(
        "model_version", F.get(array_literal(releases.live_from, "string"), "release")
    )
    clustered = with_nearest_centre_for_model(
        versioned, "release", list(releases.centres.values())
    )
    return with_risk_profile(clustered, releases.profiles)
