"""Tests for download folder ingestion and CSV output. All malformed lines and strings are synthetic."""

import gzip
import random
from dataclasses import replace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from blotter.errors import InputError, VerificationError
from blotter.operators import verification
from blotter.plans import cleaning, ingest, ingest_sql
from blotter.plans.cleaning_sql import CLEAN_INCIDENTS
from blotter.sources import csv_files
from blotter.sources.downloads import Downloads
from blotter.sources.tables import INCIDENT_COLUMNS
from tests.compare import assert_same_rows, run_sql
from tests.settings import default_settings
from tests.tables import make_incident, read_arrow_table, write_tables


@pytest.fixture(scope="module")
def downloads(small_dir, tmp_path_factory):
    """Rebuild the source files from the export tables and return their root directory."""
    folder = tmp_path_factory.mktemp("downloads")
    lines = read_arrow_table(small_dir, "export_lines").to_pandas()
    for file in read_arrow_table(small_dir, "export_files").to_pylist():
        path = folder / file["folder"] / file["file_name"]
        path.parent.mkdir(exist_ok=True)
        rows = (
            [
                file["header"].encode(),
                *lines.line[lines.file_id == file["file_id"]],
                b"",
            ]
            if file["header"]
            else []
        )
        content = b"\r\n".join(rows)
        path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(folder)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (ingest.ingest_exports, ingest_sql.INGEST_EXPORTS),
        (ingest.audit_export_files, ingest_sql.AUDIT_EXPORT_FILES),
    ],
    ids=["ingest", "audit"],
)
def test_file_input_matches_table_input_when_split_across_partitions(
    spark, small_dir, downloads, job, statement
):
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        actual = job(spark, small_dir, folder=downloads).drop("file_id").toArrow()
    assert_same_rows(actual, run_sql(statement, small_dir).drop_columns("file_id"))


def test_missing_folder_raises_input_error(spark, small_dir, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        ingest.ingest_exports(spark, small_dir, folder=str(tmp_path / "absent"))


def test_ingest_is_idempotent_and_records_rejected_input(spark, awkward_dir, tmp_path):
    counts = [
        ingest.ingest_exports(spark, awkward_dir, tmp_path).count() for _ in range(2)
    ]
    assert counts[0] == counts[1]
    lines_by_id = {
        row["line_id"]: row["line"]
        for row in read_arrow_table(awkward_dir, "export_lines").to_pylist()
    }
    quarantined = spark.read.parquet(str(tmp_path / "ingested/quarantine")).collect()
    assert quarantined and all(
        row.line == lines_by_id[row.line_id] for row in quarantined
    )
    verdicts = {
        row.verdict
        for row in spark.read.json(str(tmp_path / "ingested/rejected_files")).collect()
    }
    assert verdicts == {"wrong_type", "empty_file", "no_rows", "missing_columns"}


def test_ingested_table_can_be_cleaned(spark, tiny_dir, tmp_path):
    ingest.ingest_exports(spark, tiny_dir, tmp_path)
    cleaned = cleaning.clean_incidents(spark, str(tmp_path / "ingested")).toArrow()
    loaded = read_arrow_table(tmp_path / "ingested", "incidents").to_pylist()
    assert cleaned.num_rows
    assert_same_rows(
        cleaned,
        run_sql(
            CLEAN_INCIDENTS,
            write_tables(tiny_dir, tmp_path / "tables", incidents=loaded),
        ),
    )


def test_missing_export_source_is_logged(spark, tiny_dir, tmp_path, caplog):
    data_dir = write_tables(
        tiny_dir,
        tmp_path,
        export_files=[{"file_id": 1, "folder": "a", "file_name": "notes.txt"}],
    )
    assert ingest.pick_export_source(spark, data_dir).collect() == [
        ("a", 0, None, None, None, False)
    ]
    assert "No drop folder" in caplog.text


def random_texts(count: int, tokens: list[str]) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(count)]


def test_random_lines_are_loaded_or_quarantined_per_csv_quoting_rules(
    spark, tiny_dir, tmp_path
):
    texts = random_texts(
        5_000,
        [
            '"',
            '"',
            '""',
            ',"',
            '",',
            ",",
            "a",
            " ",
            "\\",
            "\t",
            "\r",
            "\n",
            "é",
            "\uffff",
        ],
    )
    data_dir = write_tables(
        tiny_dir,
        tmp_path,
        export_files=[
            {
                "file_id": 1,
                "folder": "a",
                "file_name": "a.csv",
                "header": ",".join(INCIDENT_COLUMNS),
            }
        ],
        export_lines=[
            {"line_id": i, "file_id": 1, "line": f"{i},,,{text}".encode()}
            for i, text in enumerate(texts)
        ],
    )
    assert_same_rows(
        ingest.ingest_exports(spark, data_dir).toArrow(),
        run_sql(ingest_sql.INGEST_EXPORTS, data_dir),
    )
    quarantined = ingest.quarantine_export_lines(spark, data_dir).toArrow()
    assert_same_rows(quarantined, run_sql(ingest_sql.QUARANTINE_EXPORT_LINES, data_dir))


def test_audit_of_random_files_matches_recount_without_rereading_lines(spark, tmp_path):
    texts = random_texts(3_000, ['"', '""', ',"', '",', ",", "a", "\r", "\n", "\r\n"])
    contents = [
        "",
        "\n",
        "é",
        "é\r\n\r\n",
        "é\na",
        "\r\r\né",
        'id\n"a\n\r\né\n"',
        "\n".join(texts),
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode("latin-1"))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        source = Downloads.from_folder(spark, str(tmp_path))
    recounted_audit_df = ingest.Load.of(Downloads(source.files, source.lines)).audit
    no_lines_audit_df = ingest.Load.of(
        replace(source, lines=source.lines.limit(0))
    ).audit
    assert_same_rows(
        no_lines_audit_df.drop("names").toArrow(),
        recounted_audit_df.drop("names").toArrow(),
    )


def test_csv_round_trip_preserves_random_strings(spark, tiny_dir, tmp_path):
    texts = random_texts(
        5_000,
        [
            '"',
            ",",
            "a",
            " ",
            "\\",
            "\t",
            "\r",
            "\n",
            "\x00",
            "#",
            "é",
            "\ufeff",
            "null",
        ],
    )
    rows = [
        make_incident(i, description=text, location=text)
        for i, text in enumerate(texts)
    ]
    data_dir = write_tables(tiny_dir, tmp_path, incidents=rows)
    assert_same_rows(
        ingest.csv_roundtrip(spark, data_dir).toArrow(),
        read_arrow_table(data_dir, "incidents"),
    )


def test_csv_round_trip_verification_scans_files_once(spark, tiny_dir, monkeypatch):
    def track_rows_read(module, reader_name: str):
        original_reader = getattr(module, reader_name)
        n_rows = spark.sparkContext.accumulator(0)
        count_udf = F.udf(
            lambda _: n_rows.add(1) or True, "boolean"
        ).asNondeterministic()
        monkeypatch.setattr(
            module,
            reader_name,
            lambda *args: original_reader(*args).where(count_udf("id")),
        )
        return n_rows

    table_counter = track_rows_read(ingest, "read_whole_incidents")
    csv_counter = track_rows_read(csv_files, "read_csv")
    ingest.csv_roundtrip(spark, tiny_dir)
    n_incidents = read_arrow_table(tiny_dir, "incidents").num_rows
    assert (table_counter.value, csv_counter.value) == (2 * n_incidents, n_incidents)


CASE_NUMBER_EDGE_CASES = [
    make_incident(1),
    make_incident(1),
    make_incident(2, case_number=None),
    make_incident(3, case_number=""),
    {"id": None},
]


@pytest.mark.parametrize("rows", [[], CASE_NUMBER_EDGE_CASES], ids=["empty", "odd"])
def test_csv_round_trip_preserves_nulls_duplicates_and_empty_table(
    spark, tiny_dir, tmp_path, rows
):
    data_dir = write_tables(tiny_dir, tmp_path, incidents=rows)
    assert_same_rows(
        ingest.csv_roundtrip(spark, data_dir).toArrow(),
        read_arrow_table(data_dir, "incidents"),
    )


@pytest.mark.parametrize(
    "damage",
    [lambda df: df.fillna("", "block"), lambda df: df.where("id < 0")],
    ids=["changed", "lost"],
)
def test_csv_round_trip_raises_on_data_mismatch(
    spark, tiny_dir, tmp_path, monkeypatch, damage
):
    read_csv = csv_files.read_csv
    monkeypatch.setattr(csv_files, "read_csv", lambda *args: damage(read_csv(*args)))
    with pytest.raises(VerificationError, match="differ from the 5 expected"):
        ingest.csv_roundtrip(
            spark, write_tables(tiny_dir, tmp_path, incidents=CASE_NUMBER_EDGE_CASES)
        )


def test_verification_tolerates_double_counted_observation(spark):
    df = spark.range(5)
    single_observation = Observation()
    doubled_observation = Observation()
    verification.observe_fingerprint(df, single_observation).count()
    verification.observe_fingerprint(df.union(df), doubled_observation).count()
    verification.require_same_rows(
        df, df, "the copy", (single_observation, doubled_observation)
    )
