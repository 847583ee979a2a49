"""Feature engineering: cyclical time encodings, scaled coordinates, severity, label-encoded categories and flags."""

from dataclasses import asdict, dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.errors import InputError, VerificationError
from blotter.functions.dates import CYCLICAL_FEATURES, TIME_FEATURES, cyclical_features
from blotter.functions.incident import in_city_bounds
from blotter.functions.numbers import min_max_scale
from blotter.operators.bounded import create_local_dataframe
from blotter.operators.encoding import fit_label_encoding, apply_label_encoding
from blotter.operators.moments import fit_moments
from blotter.operators.staging import materialize, stage
from blotter.plans.cleaning import CODE_COLUMNS
from blotter.plans.inputs import (
    FLAGS,
    read_city_incidents,
    filter_valid_dates,
    read_feed_messages,
    read_valid_incidents,
    with_severity,
)
from blotter.settings import COORDINATES
from blotter.sources.tables import read_whole_incidents
from blotter.sources.workspace import Workspace

POSITION_FEATURES = ("lat_norm", "lon_norm")
MODEL_FEATURES = (
    *POSITION_FEATURES,
    *TIME_FEATURES,
    "severity",
    *CODE_COLUMNS.values(),
    *FLAGS,
)

FEATURE_TABLE = "features/incidents"
BOUNDS_PATH = "features/bounds.json"
FITTED_BOUNDS_PATH = "feed_features/bounds.json"
FITTED_CODES_TABLE = "feed_features/codes"

UNIT_CIRCLE_TOLERANCE = 1e-5
HIGH_CORRELATION_THRESHOLD = 0.85


@dataclass(frozen=True)
class Bounds:
    """Coordinate bounds of the training data, used for min-max scaling. All fields are None if there were no points."""

    lat_min: float | None
    lat_max: float | None
    lon_min: float | None
    lon_max: float | None

    @classmethod
    def fit(cls, points: DataFrame) -> "Bounds":
        return cls(
            *points.agg(
                *[agg_fn(name) for name in COORDINATES for agg_fn in (F.min, F.max)]
            ).first()
        )

    def require_range(self) -> "Bounds":
        if self.lat_min is not None and (
            self.lat_min == self.lat_max or self.lon_min == self.lon_max
        ):
            raise InputError(f"Coordinates without a range cannot be scaled: {self}")
        return self

    def scaled_position(self) -> dict[str, Column]:
        if self.lat_min is None:
            return dict.fromkeys(POSITION_FEATURES, F.lit(None).cast("double"))
        return {
            "lat_norm": min_max_scale("latitude", self.lat_min, self.lat_max),
            "lon_norm": min_max_scale("longitude", self.lon_min, self.lon_max),
        }


def fit_bounds_and_codes(points: DataFrame) -> tuple[Bounds, DataFrame]:
    """Fit coordinate bounds and label encodings in one scan by aggregating min and max per category combination."""
    corners = F.array(
        *[
            F.struct(*[agg_fn(name).alias(name) for name in COORDINATES])
            for agg_fn in (F.min, F.max)
        ]
    )
    group_bounds = materialize(
        points.groupBy(*CODE_COLUMNS).agg(corners.alias("corners"))
    )
    return Bounds.fit(group_bounds.select(F.inline("corners"))), fit_label_encoding(
        group_bounds, CODE_COLUMNS
    ).drop("n")


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 model features for each valid incident, fitting the scaling and encodings on the same rows."""
    valid_incidents = read_valid_incidents(spark, data_dir)
    # Fit and transform take several passes; stage only the needed columns to avoid rereading the raw text each time.
    calendar_columns = ("hour", "day_of_week", "month", "is_weekend")
    incidents = stage(
        valid_incidents.select(
            "id", *COORDINATES, *calendar_columns, *CODE_COLUMNS, *FLAGS
        )
    )
    bounds, codes = fit_bounds_and_codes(incidents)
    encoded = apply_label_encoding(
        with_severity(incidents, data_dir), codes, CODE_COLUMNS
    )
    return encoded.withColumns(cyclical_features() | bounds.scaled_position()).select(
        "id", *COORDINATES, *MODEL_FEATURES
    )


def save_features(records: DataFrame, data_dir: str, workspace: Workspace) -> DataFrame:
    """Fit and save the coordinate bounds of dated `records`, then save the records with their features added.

    Features are computed from the reloaded bounds, which must exactly match the fitted bounds.
    """
    fitted = Bounds.fit(records).require_range()
    workspace.write_document(BOUNDS_PATH, asdict(fitted))
    bounds = Bounds(**workspace.read_document(BOUNDS_PATH))
    if bounds != fitted:
        raise VerificationError(f"Saved {fitted} but reloaded {bounds}.")
    features = with_severity(records, data_dir).withColumns(
        cyclical_features(decimals=6) | bounds.scaled_position()
    )
    return workspace.write_table(FEATURE_TABLE, features)


def build_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the feature table, including input columns. Return only the identifiers and derived features."""
    required_columns = ("id", "case_number", "date", "primary_type", *COORDINATES)
    incidents = read_whole_incidents(spark, data_dir, required_columns)
    saved = save_features(
        filter_valid_dates(incidents.filter(in_city_bounds())),
        data_dir,
        Workspace.open(spark, out_dir),
    )
    return saved.select(
        "id", "case_number", *TIME_FEATURES, *POSITION_FEATURES, "severity"
    )


def transform_feed_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save bounds and label encodings on historical data, then apply them to the live feed without refitting."""
    workspace = Workspace.open(spark, out_dir)
    bounds, codes = fit_bounds_and_codes(read_city_incidents(spark, data_dir))
    workspace.write_document(FITTED_BOUNDS_PATH, asdict(bounds.require_range()))
    workspace.write_table(FITTED_CODES_TABLE, codes)
    messages = with_severity(
        read_feed_messages(spark, data_dir, "id", *COORDINATES, *CODE_COLUMNS), data_dir
    )
    features = with_fitted_features(messages, workspace)
    return features.select(
        "message_id", "id", *POSITION_FEATURES, *CODE_COLUMNS.values(), "severity"
    )


def with_fitted_features(records: DataFrame, workspace: Workspace) -> DataFrame:
    """Scale and label-encode new records using the fitted state in `workspace`. Fails if no state has been saved."""
    bounds = Bounds(**workspace.read_document(FITTED_BOUNDS_PATH))
    return apply_label_encoding(
        records, workspace.read_table(FITTED_CODES_TABLE), CODE_COLUMNS
    ).withColumns(bounds.scaled_position())


def feature_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate feature ranges, the unit-circle identity and continuity of the hour encoding across midnight."""
    incidents = read_valid_incidents(spark, data_dir)
    feature_columns = cyclical_features() | Bounds.fit(incidents).scaled_position()
    features = with_severity(incidents, data_dir).withColumns(feature_columns)

    def on_unit_circle_sql(feature: str) -> str:
        sine, cosine = (
            f"{feature.partition('_')[0]}_{suffix}" for suffix in ("sin", "cos")
        )
        return (
            f"abs({sine} * {sine} + {cosine} * {cosine} - 1) <= {UNIT_CIRCLE_TOLERANCE}"
        )

    def build_check_sql(
        feature: str, min_expr: str, max_expr: str, mean_expr: str, passed_expr: str
    ) -> str:
        stats = f"round({min_expr}, 6) AS min_value, round({max_expr}, 6) AS max_value, round({mean_expr}, 6) AS mean_value"
        return f"struct('{feature}' AS feature, {stats}, {passed_expr} AS passed)"

    rules = {
        **{name: on_unit_circle_sql(name) for name in CYCLICAL_FEATURES},
        **{name: f"{name} BETWEEN 0 AND 1" for name in POSITION_FEATURES},
        "severity": "severity BETWEEN 1 AND 10",
    }
    checks = [
        build_check_sql(
            name,
            f"min({name})",
            f"max({name})",
            f"avg({name})",
            f"count_if({rule}) = count(*)",
        )
        for name, rule in rules.items()
    ]
    deltas = [
        f"avg(if(hour = 0, {name}, NULL)) - avg(if(hour = 23, {name}, NULL))"
        for name in ("hour_sin", "hour_cos")
    ]
    distance = f"hypot({', '.join(deltas)})"
    checks.append(
        build_check_sql(
            "midnight_gap", "NULL", "NULL", distance, f"({distance} < 1) IS TRUE"
        )
    )
    return features.agg(F.expr(f"array({', '.join(checks)}) AS checks")).select(
        F.inline("checks")
    )


def standardize_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return z-scores of the 14 model features for each valid incident, and save the means and standard deviations."""
    features = build_feature_matrix(spark, data_dir)
    moments = fit_moments(features, MODEL_FEATURES)
    scaler = {
        "features": MODEL_FEATURES,
        "means": moments.mean,
        "deviations": moments.deviation,
    }
    Workspace.open(spark, out_dir).write_document("features/scaler.json", scaler)
    return features.withColumns(moments.z_scores()).select("id", *MODEL_FEATURES)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariance and correlation to identify redundant features before clustering."""
    moments = fit_moments(build_feature_matrix(spark, data_dir), sorted(MODEL_FEATURES))
    correlations = moments.correlation
    has_variance = moments.deviation > 0
    pairs = []
    for (i, feature_a), (j, feature_b) in combinations(enumerate(moments.columns), 2):
        correlation = (
            correlations[i, j] if has_variance[i] and has_variance[j] else None
        )
        pairs.append(
            (
                feature_a,
                feature_b,
                moments.covariance[i, j],
                correlation,
                abs(correlations[i, j]) > HIGH_CORRELATION_THRESHOLD,
            )
        )
    schema = "feature_a string, feature_b string, covariance double, correlation double, is_high boolean"
    return create_local_dataframe(spark, pairs, schema)
