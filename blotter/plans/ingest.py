"""Ingest the portal's CSV downloads, handling varying headers, column orders, encodings and malformed lines.

To avoid data skew, lines are never grouped by file. File metadata is joined to the lines instead, so parsing
stays parallel even when one file holds most of the data. If `folder` is given, the jobs read the raw download
files instead of the `export_files` and `export_lines` tables.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.errors import VerificationError
from blotter.functions.formats import (
    parse_csv_record,
    csv_text,
    decoded,
    field_count,
    is_utf8,
    strip_quoted_fields,
)
from blotter.functions.text import column_name, decimal_number
from blotter.operators.bounded import materialize_lookup
from blotter.operators.groups import with_global_aggregates
from blotter.operators.staging import materialize, with_column_evaluated_once
from blotter.operators.verification import observe_fingerprint, require_same_rows
from blotter.plans.inputs import with_timestamp
from blotter.session import run_concurrently
from blotter.settings import MIN_TRAINING_ROWS
from blotter.sources.csv_files import write_csv
from blotter.sources.downloads import Downloads
from blotter.sources.tables import (
    INCIDENT_COLUMNS,
    INCIDENT_TYPES,
    read_whole_incidents,
)
from blotter.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# File naming convention for portal downloads.
DOWNLOAD_PREFIX = "Crimes_"
GZIPPED_SUFFIX = ".csv.gz"
PLAIN_SUFFIX = ".csv"

LOADED_TABLE = "ingested/incidents.parquet"
QUARANTINE_TABLE = "ingested/quarantine"


@dataclass(frozen=True)
class Load:
    """An ingestion result: the file `audit`, typed `records` from valid files, and all `malformed` lines."""

    audit: DataFrame
    records: DataFrame
    malformed: DataFrame

    @classmethod
    def of(cls, downloads: Downloads) -> "Load":
        audit_df = materialize(_audit_files(downloads))
        return cls(
            audit_df,
            _parse_records(downloads.lines, audit_df.filter("verdict = 'ok'")),
            _find_malformed_lines(downloads),
        )

    @property
    def rejected(self) -> DataFrame:
        return self.audit.filter("verdict != 'ok'").drop("names")

    def save_refused(self, workspace: Workspace) -> None:
        run_concurrently(
            workspace.spark,
            lambda: workspace.write_table(QUARANTINE_TABLE, self.malformed),
            lambda: workspace.write_records("ingested/rejected_files", self.rejected),
        )


def audit_export_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate each download before loading, checking file type, emptiness, columns, encoding and row count."""
    return _audit_files(read_downloads(spark, data_dir, folder)).drop(
        "file_name", "names"
    )


def quarantine_export_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Quarantine lines with broken quoting or too many fields, preserving their raw bytes for repair."""
    malformed_df = _find_malformed_lines(read_downloads(spark, data_dir, folder))
    return (
        Workspace.open(spark, out_dir)
        .write_table(QUARANTINE_TABLE, malformed_df)
        .drop("line")
    )


def ingest_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load all valid downloads into one typed incident table.

    Rejected files are recorded with their verdict and malformed lines are quarantined. Short lines are padded
    with nulls, and values that cannot be cast become null. Reruns overwrite the table, so the job is
    idempotent. The saved table also keeps the raw date string, so `<out_dir>/ingested` can be cleaned next.
    """
    workspace = Workspace.open(spark, out_dir)
    load = Load.of(read_downloads(spark, data_dir, folder))
    loaded_df, _ = run_concurrently(
        spark,
        lambda: workspace.write_table(
            LOADED_TABLE, load.records.drop("line_id", "extras")
        ),
        lambda: load.save_refused(workspace),
    )
    return loaded_df.withColumn("date", F.col("ts")).drop("ts")


def pick_export_source(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Select one source file per drop folder, preferring gzip, and mark the first folder that has one as used."""
    downloads = read_downloads(spark, data_dir, folder)
    file_name = F.col("file_name")
    is_uncompressed = file_name.endswith(PLAIN_SUFFIX)
    is_candidate = file_name.startswith(DOWNLOAD_PREFIX) & (
        is_uncompressed | file_name.endswith(GZIPPED_SUFFIX)
    )
    sources_df = downloads.files.groupBy("folder").agg(
        F.count_if(is_candidate).cast("int").alias("n_candidates"),
        F.min(
            F.when(is_candidate, F.struct(is_uncompressed, file_name, "file_id"))
        ).alias("source"),
    )
    sources_df = sources_df.select(
        "folder", "n_candidates", "source.file_id", "source.file_name"
    )
    has_source = F.col("file_id").isNotNull()
    sources_df = with_global_aggregates(
        sources_df, used_folder=F.min(F.when(has_source, F.col("folder")))
    )
    if sources_df.filter(has_source).isEmpty():
        logger.warning(
            "No drop folder has a %s*%s or %s file.",
            DOWNLOAD_PREFIX,
            PLAIN_SUFFIX,
            GZIPPED_SUFFIX,
        )
    return sources_df.join(_compute_line_stats(downloads), "file_id", "left").select(
        "folder",
        "n_candidates",
        "file_id",
        "file_name",
        F.when(has_source, F.coalesce("n_lines", F.lit(0))).alias("n_lines"),
        F.col("folder").eqNullSafe(F.col("used_folder")).alias("is_used"),
    )


def csv_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all incidents as gzipped CSV, verify the round trip is lossless, and return the reloaded data."""
    incidents_df = read_whole_incidents(spark, data_dir)
    write_observation = Observation()
    read_observation = Observation()
    saved_df = write_csv(
        Workspace.open(spark, out_dir),
        "incidents_csv",
        observe_fingerprint(incidents_df, write_observation),
    )
    n_cases, n_saved_cases = run_concurrently(
        spark,
        incidents_df.select("case_number").distinct().count,
        observe_fingerprint(saved_df, read_observation)
        .select("case_number")
        .distinct()
        .count,
    )
    # Spark drops an observation from a plan that turns out to have no rows.
    require_same_rows(
        incidents_df,
        saved_df,
        "the CSV files",
        (write_observation, read_observation) if n_saved_cases else None,
    )
    if n_saved_cases != n_cases:
        raise VerificationError(
            f"The CSV files hold {n_saved_cases} cases instead of {n_cases}."
        )
    return saved_df


def read_downloads(spark: SparkSession, data_dir: str, folder: str | None) -> Downloads:
    return (
        Downloads.from_folder(spark, folder)
        if folder
        else Downloads.from_tables(spark, data_dir)
    )


def _compute_line_stats(downloads: Downloads) -> DataFrame:
    if downloads.figures is not None:
        return downloads.figures
    return downloads.lines.groupBy("file_id").agg(
        F.count_if(F.length("line") > 0).alias("n_lines"),
        F.bool_or(~is_utf8("line")).alias("is_latin_1"),
    )


def _audit_files(downloads: Downloads) -> DataFrame:
    """Return one row per file with its validation `verdict` and the column `names` from its header."""
    expected_columns = F.lit(list(INCIDENT_COLUMNS))
    header_columns = F.coalesce(
        F.transform(F.split("header", ","), column_name), F.array()
    )
    files_df = downloads.files.join(
        _compute_line_stats(downloads), "file_id", "left"
    ).withColumn("names", header_columns)
    n_lines = F.coalesce("n_lines", F.lit(0))
    missing_columns = F.array_except(expected_columns, "names")
    verdict = (
        F.when(~F.lower("file_name").contains(PLAIN_SUFFIX), "wrong_type")
        .when(F.col("header").isNull(), "empty_file")
        .when(n_lines == 0, "no_rows")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .otherwise("ok")
    )
    return files_df.select(
        "file_id",
        "file_name",
        "names",
        verdict.alias("verdict"),
        F.when(F.col("is_latin_1"), "latin-1").otherwise("utf-8").alias("encoding"),
        n_lines.alias("n_lines"),
        (n_lines >= MIN_TRAINING_ROWS).alias("enough_rows"),
        F.array_join(F.sort_array(missing_columns), ",").alias("missing_columns"),
        F.array_join(
            F.sort_array(F.array_except("names", expected_columns)), ","
        ).alias("extra_columns"),
    )


def _with_field_count(lines: DataFrame) -> DataFrame:
    """Add `n_fields`, the number of fields in each line's `text`, or null if its quoting is broken."""
    if "n_fields" in lines.columns:
        return lines
    stripped_df = with_column_evaluated_once(
        lines, "bare", strip_quoted_fields(F.col("text"))
    )
    return stripped_df.withColumn("n_fields", field_count(F.col("bare"))).drop("bare")


def _build_lookup_with_aggregate(
    df: DataFrame, agg_expr: Column
) -> tuple[DataFrame, int | None]:
    """Materialize `df` as a lookup table and compute `agg_expr` in the same pass."""
    observation = Observation()
    return materialize_lookup(
        df.observe(observation, agg_expr.alias("value"))
    ), observation.get.get("value")


def _find_malformed_lines(downloads: Downloads) -> DataFrame:
    files_with_header_df = downloads.files.filter("header IS NOT NULL")
    expected_counts_df = files_with_header_df.select(
        "file_id", F.size(F.split("header", ",")).alias("n_expected")
    )
    expected_counts_df, min_fields = _build_lookup_with_aggregate(
        expected_counts_df, F.min("n_expected")
    )
    # Commas and quotes are the same bytes in both encodings, and Latin-1 can decode any byte.
    text = decoded("line", is_latin_1=F.lit(True))
    field_counts_df = _with_field_count(
        downloads.lines.join(expected_counts_df, "file_id").withColumn("text", text)
    )
    if "n_fields" in downloads.lines.columns:
        # A literal bound enables predicate pushdown, so Parquet skips row groups where no line can have too many fields.
        field_counts_df = field_counts_df.filter(
            f"n_fields IS NULL OR n_fields > {min_fields or 0}"
        )
    reason = F.when(F.col("n_fields").isNull(), "broken_quoting").otherwise(
        "too_many_fields"
    )
    return field_counts_df.filter("n_fields IS NULL OR n_fields > n_expected").select(
        "line_id", "file_id", reason.alias("reason"), "n_fields", "n_expected", "line"
    )


def _parse_records(lines: DataFrame, files_df: DataFrame) -> DataFrame:
    """Parse the well-formed `lines` of the audited files into typed records, keeping extra columns in `extras`."""

    def get_column_index(name: Column) -> Column:
        return F.array_position("names", name).cast("int") - 1

    column_indices = F.transform(F.lit(list(INCIDENT_COLUMNS)), get_column_index)
    extra_indices = F.transform(
        extra_column_names(),
        lambda name: F.struct(
            name.alias("name"), get_column_index(name).alias("place")
        ),
    )
    layout_columns = {
        "width": F.size("names"),
        "places": column_indices,
        "extra_places": extra_indices,
    }
    layouts_df, max_fields = _build_lookup_with_aggregate(
        files_df.withColumns(layout_columns).select(
            "file_id", "encoding", *layout_columns
        ),
        F.max("width"),
    )

    text = decoded("line", is_latin_1=F.col("encoding") == "latin-1")
    decoded_df = lines.join(layouts_df, "file_id").withColumn("text", text)
    valid_df = _with_field_count(decoded_df.filter(F.length("line") > 0)).filter(
        "n_fields <= width"
    )
    parsed_df = with_column_evaluated_once(
        valid_df, "record", parse_csv_record(F.col("text"), max_fields or 1)
    )
    fields_df = parsed_df.withColumn("fields", F.array("record.*"))
    # Extract the fields in a Spark generator so the codegen method that casts them stays small enough to compile.
    fields_sql = ", ".join(
        f"get(fields, get(places, {index})) AS {name}"
        for index, name in enumerate(INCIDENT_COLUMNS)
    )
    extras = F.transform(
        "extra_places",
        lambda entry: F.struct(
            entry["name"], csv_text(F.get("fields", entry["place"]))
        ),
    )
    extras = extras.cast("array<struct<name: string, value: string>>")
    projected_df = fields_df.select(
        "line_id",
        "file_id",
        extras.alias("extras"),
        F.expr(f"inline(array(struct({fields_sql})))"),
    )
    return with_timestamp(projected_df).select(
        "line_id", "file_id", *map(_cast_column, INCIDENT_COLUMNS), "ts", "extras"
    )


def extra_column_names() -> Column:
    """Return an audited file's sorted, distinct header names that are not in the standard portal schema."""
    return F.sort_array(F.array_except("names", F.lit(["", *INCIDENT_COLUMNS])))


def _cast_column(name: str) -> Column:
    converters = {
        "string": csv_text,
        "double": decimal_number,
        "bigint": lambda field: field.try_cast("bigint"),
    }
    return converters[INCIDENT_TYPES[name]](F.col(name)).alias(name)
