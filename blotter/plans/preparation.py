"""Full and incremental loads of the portal's downloads into tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.bounded import collect_bounded, create_local_dataframe
from blotter.operators.staging import stage
from blotter.plans.cleaning import save_cleaned
from blotter.plans.features import POSITION_FEATURES, save_features
from blotter.plans.ingest import Load, extra_column_names, read_downloads
from blotter.session import run_concurrently
from blotter.settings import COORDINATES
from blotter.sources.append_table import AppendTable
from blotter.sources.downloads import Downloads, list_download_files
from blotter.sources.tables import INCIDENT_COLUMNS, normalize_extra_column_names
from blotter.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Exceeding this many extra columns suggests that some files are missing a header.
MAX_EXTRA_COLUMNS = 2_000

LOAD_MANIFEST_SCHEMA = "load_no int, file_id bigint, path string"


def prepare_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Run the full preparation pipeline: ingest, clean and add features, preserving any new portal columns.

    Both saved tables have a string column for each header beyond the standard 22, and each row lists its file's extra
    columns in `extras`. These do not affect cleaning or features. Returns selected columns of the feature table.
    """
    workspace = Workspace.open(spark, out_dir)
    load = Load.of(read_downloads(spark, data_dir, folder))
    extra_headers_df = (
        load.audit.filter("verdict = 'ok'")
        .select(F.explode(extra_column_names()).alias("name"))
        .distinct()
    )
    extra_headers = sorted(
        collect_bounded(extra_headers_df, MAX_EXTRA_COLUMNS, "added columns")[
            "name"
        ].to_pylist()
    )
    column_mapping = dict(
        zip(extra_headers, normalize_extra_column_names(extra_headers))
    )
    if column_mapping:
        logger.warning(
            "The downloads have further columns, which are kept: %s",
            ", ".join(column_mapping),
        )
    workspace.write_document("ingested/extra_columns.json", column_mapping)

    extra_columns = {
        name: F.try_element_at(F.map_from_entries("extras"), F.lit(header))
        for header, name in column_mapping.items()
    }
    records_df, _ = run_concurrently(
        spark, lambda: stage(load.records), lambda: load.save_refused(workspace)
    )
    cleaned_df = save_cleaned(
        records_df.withColumns(extra_columns), workspace, tie_breaks=["id", "line_id"]
    )
    features_df = save_features(cleaned_df, data_dir, workspace)
    output_columns = (
        "id",
        "case_number",
        "ts",
        "primary_type",
        "primary_type_code",
        "beat",
        *COORDINATES,
    )
    return features_df.select(
        "line_id", "file_id", *output_columns, *POSITION_FEATURES, "severity", "extras"
    )


def load_new_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load new plain and gzipped downloads under `data_dir` into the table in `out_dir`.

    Returns the full table, with each row's `load_no`. Files are tracked by path, so they must be complete when they
    appear. Rejected files and malformed records are stored per load. Each load records its files in a manifest before
    reading them; if it is interrupted, the next call resumes it first, so no rows are lost or duplicated.
    """
    workspace = Workspace.open(spark, out_dir)
    paths_df = create_local_dataframe(
        spark,
        [(path,) for path in list_download_files(spark, str(data_dir))],
        "path string",
    )
    manifest = AppendTable(
        workspace, "loads/files", StructType.fromDDL(LOAD_MANIFEST_SCHEMA)
    )
    last_load_no = manifest.last_batch() or 0
    if last_load_no and not workspace.has(f"loads/finished/{last_load_no}.json"):
        _run_load(workspace, manifest, last_load_no)

    new_paths = sorted(
        paths_df.join(manifest.read(), "path", "anti").toArrow()["path"].to_pylist()
    )
    new_files = [
        (last_load_no + 1, file_id, path) for file_id, path in enumerate(new_paths, 1)
    ]
    manifest.append(
        create_local_dataframe(spark, new_files, LOAD_MANIFEST_SCHEMA), last_load_no + 1
    )
    incidents_df = _run_load(workspace, manifest, last_load_no + 1)
    return incidents_df.withColumn("date", F.col("ts")).select(
        *INCIDENT_COLUMNS, "load_no"
    )


def _run_load(workspace: Workspace, manifest: AppendTable, load_no: int) -> DataFrame:
    """Idempotently load the manifest's files for `load_no` and return all stored records."""
    manifest_entries = (
        manifest.read().filter(F.col("load_no") == load_no).toArrow().sort_by("file_id")
    )
    load = Load.of(
        Downloads.from_files(workspace.spark, manifest_entries["path"].to_pylist())
    )

    def append_to_table(table_name: str, df: DataFrame) -> DataFrame:
        batch_df = df.withColumn("load_no", F.lit(load_no))
        table = AppendTable(workspace, f"loads/{table_name}", batch_df.schema)
        table.append(batch_df, load_no)
        return table.read()

    incidents_df, _, _ = run_concurrently(
        workspace.spark,
        lambda: append_to_table("incidents", load.records),
        lambda: append_to_table("quarantine", load.malformed),
        lambda: append_to_table("rejected_files", load.rejected),
    )
    workspace.write_document(
        f"loads/finished/{load_no}.json", {"n_files": manifest_entries.num_rows}
    )
    return incidents_df
