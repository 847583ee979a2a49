import numpy as np
import pytest
from pytest import approx

from blotter.plans import reduction
from blotter.plans.features import MODEL_FEATURES, standardize_features
from blotter.plans.features_sql import STANDARDIZE_FEATURES
from blotter.plans.inputs_sql import (
    VALID_INCIDENTS,
    nearest_temporal_cluster_sql,
    served_geo_cluster_sql,
)
from tests.brute_force import distances, query
from tests.tables import make_incident, write_tables


@pytest.fixture(scope="module")
def z_scores(awkward_dir):
    return query(STANDARDIZE_FEATURES, awkward_dir).set_index("id").sort_index()


@pytest.fixture(scope="module")
def axes(z_scores):
    top_components = np.linalg.svd(z_scores, full_matrices=False).Vh[:3]
    return np.array([axis * np.sign(max(axis, key=abs)) for axis in top_components])


def to_matrix(df) -> np.ndarray:
    return df.toArrow().sort_by("id").drop_columns("id").to_pandas().to_numpy()


def test_pca_projection_matches_svd(spark, awkward_dir, z_scores, axes, tmp_path):
    projection_df = reduction.pca_projection(spark, awkward_dir, tmp_path)
    assert to_matrix(projection_df) == approx(z_scores.to_numpy() @ axes.T, abs=1e-8)
    assert spark.read.parquet(
        str(tmp_path / "reduction/scatter_sample")
    ).count() == len(z_scores)


def test_loadings_and_explained_variance(spark, awkward_dir, z_scores, axes):
    loadings = (
        reduction.pca_loadings(spark, awkward_dir)
        .toPandas()
        .pivot(index="component", columns="feature")
    )
    assert loadings.loading[list(MODEL_FEATURES)].to_numpy() == approx(axes, abs=1e-6)

    expected_ratios = (z_scores.to_numpy() @ axes.T).var(axis=0) / len(MODEL_FEATURES)
    explained_variance = reduction.pca_explained_variance(spark, awkward_dir).toPandas()
    assert explained_variance.variance_ratio.tolist() == approx(expected_ratios)
    assert explained_variance.cumulative_ratio.tolist() == approx(
        expected_ratios.cumsum()
    )
    assert set(explained_variance.n_samples) == {len(z_scores)}


def test_projection_includes_geo_and_temporal_clusters(
    spark, awkward_dir, z_scores, axes
):
    actual = to_matrix(reduction.projection_by_cluster(spark, awkward_dir))
    assert actual[:, :2] == approx(z_scores.to_numpy() @ axes[:2].T, abs=1e-8)
    for column_index, cluster_sql in (
        (2, served_geo_cluster_sql(VALID_INCIDENTS)),
        (3, nearest_temporal_cluster_sql(VALID_INCIDENTS)),
    ):
        assert (
            actual[:, column_index].tolist()
            == query(f"FROM {cluster_sql} ORDER BY id", awkward_dir).cluster_id.tolist()
        )


def test_constant_features_have_no_explained_variance(spark, tiny_dir, tmp_path):
    data_dir = write_tables(
        tiny_dir,
        tmp_path,
        incidents=[make_incident(incident_id) for incident_id in range(7)],
    )
    assert reduction.pca_explained_variance(spark, data_dir).isEmpty()
    assert not to_matrix(standardize_features(spark, data_dir)).any()


def test_embedding_input_is_a_rotation_of_the_sample(spark, awkward_dir, z_scores):
    sample = reduction.embedding_input(spark, awkward_dir, size=300).toPandas()
    rotated = np.stack(sample.components)
    original = z_scores.loc[sample.id].to_numpy()
    assert rotated.shape == (300, 14)
    assert np.allclose(distances(rotated, rotated), distances(original, original))
    assert np.allclose(
        rotated.T @ rotated / 300, np.diag(np.sort(rotated.var(axis=0))[::-1])
    )
