"""Cleaning jobs: deduplicate by case, impute missing values, encode categories and filter to the city bounds."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.errors import VerificationError
from blotter.functions.dates import calendar_fields
from blotter.functions.incident import in_city_bounds
from blotter.functions.numbers import nan_to_null
from blotter.operators.bounded import materialize_lookup, create_local_dataframe
from blotter.operators.encoding import fit_label_encoding, apply_label_encoding
from blotter.operators.groups import first_per_group, total
from blotter.operators.imputation import fit_medians, fit_modes
from blotter.operators.ordering import with_row_index
from blotter.operators.recency import in_latest_n
from blotter.operators.staging import materialize, stage
from blotter.operators.verification import require_same_rows
from blotter.plans.inputs import (
    FLAGS,
    with_boolean_flags,
    with_timestamp,
    with_mixed_format_timestamp,
)
from blotter.session import run_concurrently
from blotter.settings import COORDINATES, MIN_TRAINING_ROWS
from blotter.sources.csv_files import write_csv
from blotter.sources.tables import (
    INCIDENT_COLUMNS,
    RESERVED_COLUMNS,
    read_table,
    read_whole_incidents,
)
from blotter.sources.workspace import Workspace

ADMIN_AREA_COLUMNS = ("district", "ward", "community_area")
CODE_COLUMNS = {
    "primary_type": "primary_type_code",
    "location_description": "location_desc_code",
}
REPAIRED_COLUMNS = (*CODE_COLUMNS, *FLAGS, "beat", *ADMIN_AREA_COLUMNS, *COORDINATES)
DERIVED_COLUMNS = (
    "hour",
    "day_of_week",
    "month",
    "event_year",
    "season",
    "is_weekend",
    *CODE_COLUMNS.values(),
)
ADDED_COLUMNS = ("ts", *DERIVED_COLUMNS)
CRITICAL_COLUMNS = (*COORDINATES, *FLAGS, *ADDED_COLUMNS)

CLEANED_TABLE = "cleaned/incidents"
CLEANED_CODES = "cleaned/codes"


@dataclass(frozen=True)
class Cleaning:
    """Result of `clean`: the deduplicated `cases` used for fitting, the cleaned `rows` and the label `codes`."""

    cases: DataFrame
    rows: DataFrame
    codes: DataFrame


def newest_first() -> list[Column]:
    return [F.desc_nulls_last("ts"), F.asc("id")]


def clean(records_df: DataFrame, tie_breaks: Sequence[str] = ("id",)) -> Cleaning:
    """Clean raw records that already have a `ts` column. Timestamp ties are resolved by the smallest `tie_breaks`.

    A narrow projection is shuffled to find each case's latest record, and medians, modes and label encodings are
    fitted on it concurrently. Full-width rows are sorted only for cases with duplicates, and all are written once.
    Coordinate medians are fitted on all cases; area modes and encodings on those with a valid date. The city
    bounding box filter is applied last, and only then are the coordinates downcast to float.
    """
    cases_df = stage(_deduplicate_cases(records_df, tie_breaks))
    dated_cases_df = cases_df.filter("ts IS NOT NULL")
    coordinate_imputer, area_imputer, codes_df, duplicate_keys_df = run_concurrently(
        records_df.sparkSession,
        lambda: fit_medians(cases_df, "beat", COORDINATES),
        lambda: fit_modes(dated_cases_df, "beat", ADMIN_AREA_COLUMNS),
        lambda: fit_label_encoding(dated_cases_df, CODE_COLUMNS),
        lambda: materialize_lookup(
            dated_cases_df.filter("n_records > 1").selectExpr(
                "case_number AS repeated_case"
            )
        ),
    )
    dated_df = records_df.filter("ts IS NOT NULL")
    join_condition = F.expr("case_number <=> repeated_case")
    sort_order = [F.desc("ts"), *map(F.asc_nulls_last, tie_breaks)]
    deduplicated_df = first_per_group(
        dated_df.join(duplicate_keys_df, join_condition, "semi"),
        ["case_number"],
        sort_order,
    )
    latest_df = dated_df.join(duplicate_keys_df, join_condition, "anti").union(
        deduplicated_df
    )
    imputed_df = with_boolean_flags(
        area_imputer.apply(coordinate_imputer.apply(latest_df))
    ).withColumns(calendar_fields("ts"))
    in_bounds_df = apply_label_encoding(imputed_df, codes_df, CODE_COLUMNS).filter(
        in_city_bounds()
    )
    return Cleaning(
        cases_df,
        in_bounds_df.withColumns(
            {name: F.col(name).cast("float") for name in COORDINATES}
        ),
        codes_df,
    )


def _deduplicate_cases(records_df: DataFrame, tie_breaks: Sequence[str]) -> DataFrame:
    fit_columns = ["beat", *ADMIN_AREA_COLUMNS, *COORDINATES, *CODE_COLUMNS]
    # Tie-breakers are bitwise inverted, so the max struct has the latest timestamp and smallest non-null tie-breakers.
    latest_record = F.max(F.struct("ts", *map(F.bitwise_not, tie_breaks), *fit_columns))
    cases_df = records_df.groupBy(F.xxhash64("case_number"), "case_number").agg(
        latest_record.alias("kept"), F.count("*").alias("n")
    )
    return cases_df.selectExpr(
        "case_number",
        "n AS n_records",
        *[f"kept.{name}" for name in ("ts", *fit_columns)],
    )


def save_cleaned(
    records_df: DataFrame, workspace: Workspace, tie_breaks: Sequence[str] = ("id",)
) -> DataFrame:
    """Clean records that have a `ts` column, write the table, encodings and metadata, and return the saved table."""
    result = clean(records_df, tie_breaks)
    write_metrics = Observation()
    saved_df, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.write_table(
            CLEANED_TABLE,
            result.rows.observe(write_metrics, F.count("*").alias("n_rows")),
        ),
        lambda: workspace.write_records(CLEANED_CODES, result.codes),
    )
    metadata = _verify_saved_table(
        workspace.read_table(CLEANED_TABLE), result.rows.columns, write_metrics
    )
    known_columns = (*INCIDENT_COLUMNS, *RESERVED_COLUMNS)
    extra_columns = [name for name in saved_df.columns if name not in known_columns]
    workspace.write_document(
        "cleaned/metadata.json", {**metadata, "extra_columns": extra_columns}
    )
    return saved_df


def clean_archive(data_dir: str, workspace: Workspace) -> DataFrame:
    return save_cleaned(
        with_timestamp(read_whole_incidents(workspace.spark, data_dir)), workspace
    )


def _verify_saved_table(
    saved_df: DataFrame, expected_columns: list[str], write_metrics: Observation
) -> dict:
    """Verify row count, columns, case uniqueness and non-null critical columns, then return the table's metadata."""
    type_stats_df = saved_df.groupBy("primary_type").agg(
        F.count("*").alias("n"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.expr(f"count({', '.join(CRITICAL_COLUMNS)}) AS n_complete"),
    )
    stats_df = type_stats_df.agg(
        total("n").alias("n_records"),
        F.to_date(F.min("first")).alias("date_min"),
        F.to_date(F.max("last")).alias("date_max"),
        F.count("primary_type").alias("crime_types"),
        total("n_complete").alias("n_complete"),
    )
    cases_df = saved_df.select("case_number").distinct()
    stats, n_cases = run_concurrently(
        saved_df.sparkSession, stats_df.first, cases_df.count
    )
    metadata = stats.asDict()
    n_expected = write_metrics.get.get("n_rows", 0)
    if (
        saved_df.columns != expected_columns
        or not n_expected == stats.n_records == n_cases
    ):
        raise VerificationError(
            f"Cleaned {n_expected} cases in {len(expected_columns)} columns, but read back "
            f"{stats.n_records} rows of {n_cases} cases in {len(saved_df.columns)} columns."
        )
    if metadata.pop("n_complete") != n_expected:
        raise VerificationError(
            f"Nulls remain in some of {', '.join(CRITICAL_COLUMNS)}."
        )
    return {**metadata, "n_columns": len(saved_df.columns)}


def clean_incidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full cleaning job, producing one imputed, encoded, in-bounds row per case.

    The saved table keeps every raw column, including undeclared ones. The result has only the identifiers and the
    columns that cleaning modifies or adds.
    """
    saved_df = clean_archive(data_dir, Workspace.open(spark, out_dir))
    return saved_df.select(
        "id", "case_number", "ts", *REPAIRED_COLUMNS, *DERIVED_COLUMNS
    )


def acquire_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 500_000
) -> DataFrame:
    """Clean the latest `size` records in the archive, write them as gzipped CSV and return summary statistics."""
    workspace = Workspace.open(spark, out_dir)
    incidents_df = read_whole_incidents(spark, data_dir)
    n_raw = incidents_df.count()
    records_df = with_timestamp(incidents_df)
    result = clean(
        records_df.filter(in_latest_n(records_df, "ts", "id", size))
        if n_raw > size
        else records_df
    )
    write_metrics = Observation()
    observed_df = result.rows.observe(write_metrics, F.count("*").alias("n_rows"))
    saved_df, _ = run_concurrently(
        spark,
        lambda: write_csv(workspace, "training_set/incidents", observed_df),
        lambda: workspace.write_records("training_set/codes", result.codes),
    )
    metadata = {
        "n_raw": n_raw,
        "n_selected": min(n_raw, size),
        **_verify_saved_table(saved_df, observed_df.columns, write_metrics),
        "enough_rows": n_raw >= MIN_TRAINING_ROWS,
    }
    workspace.write_document("training_set/metadata.json", metadata)
    schema = (
        "n_raw bigint, n_selected bigint, n_records bigint, date_min date, date_max date, crime_types bigint, "
        "n_columns int, enough_rows boolean"
    )
    return create_local_dataframe(spark, [metadata.values()], schema).drop("n_columns")


def cleaning_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the number of rows dropped at each cleaning step and the missing value counts before and after."""
    incidents_df = read_whole_incidents(spark, data_dir)
    # For columns that cleaning does not modify, only a per-row missing value count needs to be carried through.
    passthrough_nulls = _count_missing_values(
        name for name in INCIDENT_COLUMNS if name not in REPAIRED_COLUMNS
    )
    records_df = incidents_df.select(
        "id",
        "case_number",
        "date",
        *REPAIRED_COLUMNS,
        passthrough_nulls.alias("other_gaps"),
    )
    result = clean(with_timestamp(records_df).drop("date"))
    row_count = F.count("*")
    null_count = total(_count_missing_values(REPAIRED_COLUMNS) + F.col("other_gaps"))
    (n_raw, nulls_before), (n_cases, n_dated), (n_clean, nulls_after) = (
        run_concurrently(
            spark,
            records_df.agg(row_count, null_count).first,
            result.cases.agg(row_count, F.count("ts")).first,
            result.rows.agg(row_count, null_count).first,
        )
    )
    report = {
        "rows_raw": n_raw,
        "duplicates_removed": n_raw - n_cases,
        "bad_dates_removed": n_cases - n_dated,
        "out_of_box_removed": n_dated - n_clean,
        "rows_clean": n_clean,
        "nulls_before": nulls_before,
        "nulls_after": nulls_after,
    }
    Workspace.open(spark, out_dir).write_document(
        "cleaned/report.json", {**report, "added_columns": ADDED_COLUMNS}
    )
    return create_local_dataframe(
        spark, [report.values()], ", ".join(f"{name} bigint" for name in report)
    )


def _count_missing_values(columns: Iterable[str]) -> Column:
    """Count the null or NaN values across `columns` in each row."""
    exprs = [
        f"nanvl({name}, NULL)" if name in COORDINATES else name for name in columns
    ]
    return F.expr(" + ".join(f"CAST({expr} IS NULL AS INT)" for expr in exprs))


def recent_incidents(
    spark: SparkSession, data_dir: str, size: int = 50_000
) -> DataFrame:
    """Return the latest `size` records, ranked from 1. Records without a valid date rank last."""
    return _rank_by_recency(
        with_timestamp(read_table(spark, data_dir, "incidents")), size
    )


def recent_incidents_any_form(
    spark: SparkSession, data_dir: str, size: int = 50_000
) -> DataFrame:
    """Return the latest `size` records, parsing all supported date formats rather than only the portal's."""
    return _rank_by_recency(
        with_mixed_format_timestamp(read_table(spark, data_dir, "incidents")), size
    )


def _rank_by_recency(records_df: DataFrame, size: int) -> DataFrame:
    latest_df = records_df.filter(in_latest_n(records_df, "ts", "id", size)).select(
        "id", "ts", "case_number", "primary_type"
    )
    ranked_df = with_row_index(materialize(latest_df), newest_first(), "place")
    return ranked_df.select(
        "id",
        (F.col("place") + 1).alias("recency_rank"),
        "ts",
        "case_number",
        "primary_type",
    )


def dedupe_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each case, with the case's record count before deduplication."""
    # The id is bitwise inverted, so the max struct has the latest timestamp and, on ties, the smallest id.
    latest_record = F.max(
        F.struct("ts", F.bitwise_not("id").alias("inverted_id"), "primary_type")
    )
    grouped_by_case = with_timestamp(read_table(spark, data_dir, "incidents")).groupBy(
        F.xxhash64("case_number"), "case_number"
    )
    return grouped_by_case.agg(
        latest_record.alias("kept"), F.count("*").alias("n_records")
    ).select(
        F.bitwise_not("kept.inverted_id").alias("id"),
        "case_number",
        "kept.ts",
        "kept.primary_type",
        "n_records",
    )


def impute_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates with the beat median, or else the overall median, and report each value's source."""
    incidents_df = read_table(spark, data_dir, "incidents").select(
        "id", "beat", *COORDINATES
    )
    imputed_df = fit_medians(incidents_df, "beat", COORDINATES).apply(
        incidents_df, with_sources=True
    )
    return imputed_df.selectExpr(
        "id",
        *COORDINATES,
        "latitude_source AS lat_source",
        "longitude_source AS lon_source",
    )


def impute_admin_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing beat, district, ward and community area values with the per-beat or overall mode."""
    columns = ("beat", *ADMIN_AREA_COLUMNS)
    null_count = _count_missing_values(columns)
    incidents_df = read_table(spark, data_dir, "incidents").select(
        "id", *columns, null_count.alias("gaps_before")
    )
    imputed_df = fit_modes(incidents_df, "beat", ADMIN_AREA_COLUMNS).apply(incidents_df)
    return imputed_df.select(
        "id", *columns, (F.col("gaps_before") - null_count).alias("n_filled")
    )


def approx_beat_medians(
    spark: SparkSession, data_dir: str, accuracy: int = 2_000
) -> DataFrame:
    """Estimate median coordinates per beat with a fixed-size sketch. Relative rank error is at most 1 / `accuracy`."""
    incidents_df = read_table(spark, data_dir, "incidents")
    geocoded_df = incidents_df.select(
        "beat", *[nan_to_null(name).alias(name) for name in COORDINATES]
    ).dropna()
    return geocoded_df.groupBy("beat").agg(
        F.count("*").alias("n"),
        F.percentile_approx("latitude", 0.5, accuracy).alias("median_lat"),
        F.percentile_approx("longitude", 0.5, accuracy).alias("median_lon"),
    )


def category_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit label encodings for offense and location types, write them as JSON and return the reloaded encodings."""
    codes_df = fit_label_encoding(
        read_table(spark, data_dir, "incidents"), CODE_COLUMNS
    )
    saved_df = Workspace.open(spark, out_dir).write_records("category_codes", codes_df)
    require_same_rows(codes_df, saved_df, "the saved codes")
    return saved_df
