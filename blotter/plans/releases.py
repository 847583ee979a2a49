"""Geographic model releases, loaded from the model tables or published by training jobs."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.errors import MissingArtifactError
from blotter.operators.bounded import create_local_dataframe
from blotter.operators.centres import Centres
from blotter.plans.inputs import load_geo_models
from blotter.sources.tables import SCHEMAS, read_table
from blotter.sources.workspace import Workspace

# Holds one immutable JSON document per version, named by its go-live timestamp and version.
GEO_MODELS_DIR = "models/geographic"
FILENAME_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%fZ"

PROFILE_FIELDS = ("risk_level", "dominant_crime", "avg_severity_score", "arrest_rate")


@dataclass(frozen=True)
class Releases:
    """Cluster `centres` and go-live times by version, oldest first. `profiles` has the `served_profiles` schema."""

    centres: dict[str, Centres]
    live_from: dict[str, datetime]
    profiles: DataFrame

    @classmethod
    def live_between(
        cls,
        spark: SparkSession,
        data_dir: str,
        workspace: Workspace | None,
        start: datetime,
        end: datetime,
    ) -> "Releases":
        """Load the versions in the model tables and `workspace` that are live at any time in [`start`, `end`]."""
        centroids = read_table(spark, data_dir, "geo_centroids")
        release_times = centroids.groupBy("model_version").agg(
            F.min("live_from").alias("at")
        )
        live_at_start = (
            release_times.filter(F.col("at") <= start)
            .orderBy(F.desc("at"), F.desc("model_version"))
            .limit(1)
        )
        live_in_range = live_at_start.union(
            release_times.filter((F.col("at") > start) & (F.col("at") <= end))
        ).toArrow()
        served = dict(zip(*live_in_range.to_pydict().values()))
        timeline = sorted(
            (ts, version)
            for version, ts in (served | get_publication_times(workspace)).items()
            if ts <= end
        )
        n_released_by_start = sum(ts <= start for ts, _ in timeline)
        live_from = {
            version: ts for ts, version in timeline[max(n_released_by_start - 1, 0) :]
        }

        published = cls._published(spark, workspace, live_from)
        centres = (
            load_geo_models(spark, data_dir, served.keys() & live_from.keys())
            | published.centres
        )
        profiles = read_table(spark, data_dir, "served_profiles").filter(
            F.col("model_version").isin(list(served))
        )
        return cls(
            {version: centres[version] for version in live_from},
            live_from,
            profiles.union(published.profiles),
        )

    @classmethod
    def newest_published(cls, workspace: Workspace) -> "Releases":
        versions = list(get_publication_times(workspace))
        if not versions:
            raise MissingArtifactError(
                f"{workspace.path(GEO_MODELS_DIR)} has no model; train and publish one first."
            )
        return cls._published(workspace.spark, workspace, versions[-1:])

    @classmethod
    def _published(
        cls, spark: SparkSession, workspace: Workspace | None, versions: Collection[str]
    ) -> "Releases":
        live_from = {
            version: ts
            for version, ts in get_publication_times(workspace).items()
            if version in versions
        }
        models = {
            version: workspace.read_document(_model_path(version, ts))
            for version, ts in live_from.items()
        }
        rows = [
            (version, int(cluster_id), *[profile[name] for name in PROFILE_FIELDS])
            for version, model in models.items()
            for cluster_id, profile in model["profile"].items()
        ]
        centres = {
            version: Centres.from_document(model["centres"])
            for version, model in models.items()
        }
        return cls(
            centres,
            live_from,
            create_local_dataframe(spark, rows, SCHEMAS["served_profiles"]),
        )


def get_publication_times(workspace: Workspace | None) -> dict[str, datetime]:
    """Return each published version's go-live time, oldest first. Parses filenames without opening the files."""
    name_parts = (
        [
            name.removesuffix(".json").split("_", 1)
            for name in workspace.names_in(GEO_MODELS_DIR)
        ]
        if workspace
        else []
    )
    return {
        version: datetime.strptime(ts, FILENAME_TIMESTAMP_FORMAT).replace(tzinfo=UTC)
        for ts, version in name_parts
    }


def publish(
    workspace: Workspace, version: str, centres: Centres, profile: dict[int, dict]
) -> None:
    """Publish a model unless its version already exists. Centres and profile share one document to stay consistent."""
    if version not in get_publication_times(workspace):
        now = datetime.now(UTC)
        model = {
            "version": version,
            "live_from": now,
            "centres": centres.to_document(),
            "profile": profile,
        }
        workspace.write_document(_model_path(version, now), model)


def _model_path(version: str, live_from: datetime) -> str:
    return f"{GEO_MODELS_DIR}/{live_from.strftime(FILENAME_TIMESTAMP_FORMAT)}_{version}.json"
