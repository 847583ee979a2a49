"""Job registry, in pipeline order."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from blotter.plans import (
    cleaning,
    drift,
    experiments,
    features,
    geo_clustering,
    ingest,
    latency,
    preparation,
    profiling,
    reduction,
    reports,
    scoring,
    time_patterns,
    training,
    zones,
)
from blotter.streaming import feed, live_scoring, serving

JOBS_BY_TOPIC = {
    "Ingest": (
        ingest.audit_export_files,
        ingest.quarantine_export_lines,
        ingest.ingest_exports,
        preparation.load_new_downloads,
        preparation.prepare_downloads,
        ingest.pick_export_source,
        ingest.csv_roundtrip,
    ),
    "Profiling": (
        profiling.diagnose_raw_columns,
        profiling.raw_value_counts,
        profiling.quality_expectations,
        profiling.approx_distinct_profile,
        profiling.parse_mixed_dates,
    ),
    "Cleaning": (
        cleaning.clean_incidents,
        cleaning.acquire_training_set,
        cleaning.cleaning_report,
        cleaning.recent_incidents,
        cleaning.recent_incidents_any_form,
        cleaning.dedupe_cases,
        cleaning.impute_coordinates,
        cleaning.impute_admin_areas,
        cleaning.approx_beat_medians,
        cleaning.category_codes,
    ),
    "Exploration": (
        reports.dashboard_kpis,
        reports.exploration_report,
        reports.top_categories,
        reports.type_share_top_ten,
        reports.weekday_hour_heatmap,
        reports.monthly_profile,
        reports.district_arrest_ranking,
        reports.type_rate_rankings,
        reports.severity_band_report,
        reports.hour_density_by_severity,
        reports.map_sample,
    ),
    "Features": (
        features.build_features,
        features.transform_feed_features,
        features.feature_checks,
        features.standardize_features,
        features.feature_correlations,
    ),
    "Clustering by place": (
        geo_clustering.train_geo_kmeans,
        geo_clustering.geo_hierarchical_clusters,
        geo_clustering.geo_density_clusters,
        geo_clustering.geo_model_comparison,
        geo_clustering.geo_elbow_sweep,
        geo_clustering.neighbour_counts,
        geo_clustering.density_hotspot_summary,
    ),
    "Released zones": (
        zones.assign_geo_clusters,
        zones.cluster_risk_profile,
        zones.hotspot_cards,
        zones.zone_map_points,
        zones.model_profile_sync,
        zones.geo_cluster_quality,
        zones.approx_geo_silhouette,
        zones.silhouette_plot_sample,
        zones.refit_geo_centroids,
    ),
    "Time patterns": (
        time_patterns.train_temporal_kmeans,
        time_patterns.temporal_elbow_sweep,
        time_patterns.temporal_cluster_quality,
        time_patterns.cluster_hour_profile,
        time_patterns.temporal_cluster_summary,
    ),
    "Reduction": (
        reduction.pca_projection,
        reduction.pca_explained_variance,
        reduction.pca_loadings,
        reduction.projection_by_cluster,
        reduction.embedding_input,
    ),
    "Training": (
        training.train_all_stages,
        training.retrain_on_drift,
    ),
    "Experiments": (
        experiments.export_runs,
        experiments.best_runs,
        experiments.best_model_cards,
        experiments.run_comparison,
        experiments.run_summary,
        experiments.reproducibility_check,
        experiments.release_gate,
        experiments.logged_elbow_curves,
    ),
    "Scoring": (
        scoring.validate_requests,
        scoring.score_geo_requests,
        scoring.score_temporal_requests,
    ),
    "Drift": (
        drift.reference_snapshot,
        drift.drift_window_split,
        drift.drift_report,
        drift.snapshot_drift_report,
        drift.district_drift,
        drift.category_drift,
        drift.approx_coordinate_drift,
    ),
    "Latency": (
        latency.approx_latency_percentiles,
        latency.latency_density,
    ),
    "Streams": (
        feed.stream_feed_upsert,
        feed.stream_clean_feed,
        feed.stream_monthly_drift,
        live_scoring.stream_score_with_reload,
        serving.stream_request_counts,
        serving.stream_request_rate,
        serving.stream_latency_histogram,
        serving.stream_latency_quantiles,
        serving.stream_model_versions,
        serving.stream_drift_increase,
    ),
}

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}
