"""Dimensionality reduction of the fourteen features to two or three dimensions for plotting."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.bounded import create_local_dataframe
from blotter.operators.centres import with_nearest_centre
from blotter.operators.moments import Moments, fit_moments, principal_axes
from blotter.operators.sampling import sample_rows
from blotter.operators.staging import materialize
from blotter.plans.features import MODEL_FEATURES, build_feature_matrix
from blotter.plans.inputs import load_geo_model, load_temporal_model
from blotter.settings import SEED
from blotter.sources.run_log import RunLog
from blotter.sources.workspace import Workspace

EXPERIMENT = "reduction"
N_COMPONENTS = 3
VARIANCE_TARGET = 0.70
SAMPLE_SIZE = 50_000

PROJECTION_TABLE = "reduction/projection"


@dataclass(frozen=True)
class Components:
    """A fitted PCA: the leading principal `axes` of the standardised features and their explained variance ratios."""

    moments: Moments
    axes: np.ndarray
    variance_ratios: np.ndarray

    @classmethod
    def fit(cls, features: DataFrame, count: int = N_COMPONENTS) -> "Components":
        moments = fit_moments(features, MODEL_FEATURES)
        variances, axes = principal_axes(moments.correlation)
        return cls(moments, axes[:count], variances[:count] / (variances.sum() or 1.0))

    def scores(self) -> list[Column]:
        """Return the score columns `pc1`, `pc2`, etc. Standardisation is built into the weights."""
        weights = self.axes * self.moments.scale
        return [
            self.moments.combine(axis).alias(f"pc{component}")
            for component, axis in enumerate(weights, 1)
        ]


def save_projection(features: DataFrame, run_log: RunLog) -> DataFrame:
    """Fit PCA on `features`, save the projection, a scatter plot sample and explained variance, and log the run."""
    components = Components.fit(features)
    workspace = run_log.workspace
    projection = workspace.write_table(
        PROJECTION_TABLE, features.select("id", *components.scores())
    )
    scatter_sample = sample_rows(
        projection.select("id", "pc1", "pc2"), "id", SAMPLE_SIZE, components.moments.n
    )
    workspace.write_table("reduction/scatter_sample", scatter_sample)
    explained_variance = float(components.variance_ratios.sum())
    params = {
        "n_components": N_COMPONENTS,
        "n_samples": components.moments.n,
        "variance_target": VARIANCE_TARGET,
    }
    metrics = {
        **{
            f"variance_pc{component}": ratio
            for component, ratio in enumerate(components.variance_ratios, 1)
        },
        "cumulative_variance": explained_variance,
        "variance_target_met": explained_variance >= VARIANCE_TARGET,
    }
    workspace.write_document("reduction/pca_metrics.json", params | metrics)
    run_log.record(EXPERIMENT, "pca", params, metrics)
    return projection


def pca_projection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the reduction job, projecting each usable incident onto the first three principal components."""
    return save_projection(
        build_feature_matrix(spark, data_dir), RunLog(Workspace.open(spark, out_dir))
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leading component's explained variance ratio and whether the cumulative ratio meets the target."""
    components = Components.fit(build_feature_matrix(spark, data_dir))
    ratios = components.variance_ratios
    rows = [
        (
            component,
            ratio,
            cumulative_ratio,
            cumulative_ratio >= VARIANCE_TARGET,
            components.moments.n,
        )
        for component, (ratio, cumulative_ratio) in enumerate(
            zip(ratios, ratios.cumsum()), 1
        )
    ]
    schema = "component int, variance_ratio double, cumulative_ratio double, target_met boolean, n_samples bigint"
    return create_local_dataframe(spark, rows if ratios.any() else [], schema)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's loading on each of the first three principal components."""
    axes = Components.fit(build_feature_matrix(spark, data_dir)).axes
    rows = [
        (component, *loading)
        for component, axis in enumerate(axes, 1)
        for loading in zip(MODEL_FEATURES, axis)
    ]
    loadings = create_local_dataframe(
        spark, rows, "component int, feature string, loading double"
    )
    return loadings.withColumn("loading", F.round("loading", 6))


def projection_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable incident's first two PCA scores and its geographic and temporal clusters, for plotting."""
    features = build_feature_matrix(spark, data_dir)
    scores = Components.fit(features, count=2).scores()
    models = {
        "geo_cluster": load_geo_model(spark, data_dir),
        "time_cluster": load_temporal_model(spark, data_dir),
    }
    for name, model in models.items():
        features = (
            with_nearest_centre(features, model)
            .withColumnRenamed("cluster_id", name)
            .drop("squared_distance")
        )
    return features.select("id", *scores, *models)


def embedding_input(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Sample the standardised features, rotate the sample onto its own principal axes and save it for embedding."""
    features = build_feature_matrix(spark, data_dir)
    workspace = Workspace.open(spark, out_dir)
    scaler = fit_moments(features, MODEL_FEATURES)
    standardised = features.withColumns(scaler.z_scores()).select("id", *MODEL_FEATURES)
    sample = materialize(sample_rows(standardised, "id", size, scaler.n))
    moments = fit_moments(sample, MODEL_FEATURES)
    variances, axes = principal_axes(moments.covariance)
    metadata = {
        "n_samples": moments.n,
        "random_state": SEED,
        "n_components": len(axes),
        "variance_retained": round(
            variances.sum() / (moments.covariance.trace() or 1.0), 6
        ),
    }
    workspace.write_document("reduction/embedding_input.json", metadata)
    rotated = sample.select(
        "id", F.array(*map(moments.combine, axes)).alias("components")
    )
    return workspace.write_table("reduction/embedding_input", rotated)
