"""Tests for ingesting downloaded files into tables. All records and malformed lines are synthetic."""

import csv
import gzip
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from blotter.plans import cleaning, features
from blotter.plans.cleaning_sql import CLEAN_INCIDENTS
from blotter.plans.ingest import Load, read_downloads
from blotter.plans.preparation import load_new_downloads, prepare_downloads
from blotter.sources.append_table import AppendTable
from blotter.sources.downloads import Downloads
from blotter.sources.tables import INCIDENT_COLUMNS
from tests.brute_force import query
from tests.settings import default_settings
from tests.tables import make_incident, read_arrow_table, write_tables

HEADER = ",".join(INCIDENT_COLUMNS)


def write_download(path, *lines: str, end: str = "\r\n") -> None:
    content = "".join(line + end for line in (HEADER, *lines)).encode()
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_parses_multiline_records_across_splits_and_quarantines_only_malformed_lines(
    spark, tmp_path, end
):
    texts = [
        "two\nlines",
        'a ""quote""\r\n\r\nand, more\r',
        "\n",
        ",\n,",
        "ends with a break\n",
        "é\n" * 40,
        "plain",
    ]
    lines = [f'{n},"{text}",,"{text}"' for n, text in enumerate(texts)]
    lines = ['90,"unclosed', "7,sound", '91,"unclosed too', *lines, '92,st"ray']
    write_download(tmp_path / "in/a [1].csv", *lines, end=end)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        rows = (
            load_new_downloads(spark, tmp_path / "in", tmp_path / "out")
            .orderBy("id")
            .collect()
        )
    expected = [(text.replace('""', '"'),) * 2 for text in texts] + [("sound", None)]
    assert [(row.case_number, row.block) for row in rows] == expected
    (quarantine_dir,) = (tmp_path / "out/loads/quarantine").glob("through-*")
    assert sorted(pq.read_table(quarantine_dir)["line"].to_pylist()) == [
        b'90,"unclosed',
        b'91,"unclosed too',
        b'92,st"ray',
    ]


def test_fields_are_not_recounted_and_quarantine_filter_is_pushed_down(
    spark, tmp_path, capsys
):
    write_download(tmp_path / "a.csv", "1,A", '2,"B')
    load = Load.of(Downloads.from_folder(spark, str(tmp_path)))
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        load.records.explain()
        load.malformed.explain()
    plans = capsys.readouterr().out
    assert "regexp_replace" not in plans
    assert f"GreaterThan(n_fields,{len(INCIDENT_COLUMNS)})" in plans


def test_validates_complete_records_using_each_files_header_and_encoding(
    spark, tmp_path
):
    excess_fields = "," * len(INCIDENT_COLUMNS)
    multiline_record = f'2,"first\n{excess_fields}\nsay ""hi""\nlast"'
    write_download(
        tmp_path / "a.csv",
        "1,A",
        "1,A",
        ",no id",
        "",
        multiline_record,
        f"3{excess_fields}",
        f'4,"x\ny"{excess_fields}',
    )
    (tmp_path / "b.csv").write_bytes(b'id,st"ray\n5,E\n6,F,G\n')
    (tmp_path / "c.csv").write_bytes(
        f'{HEADER},unit\n7{excess_fields}\n8,"é\né"\n9,"é'.encode("latin-1")
    )
    load = Load.of(Downloads.from_folder(spark, str(tmp_path)))
    assert load.audit.orderBy("file_id").select(
        "verdict", "encoding", "n_lines"
    ).collect() == [
        ("ok", "utf-8", 6),
        ("missing_columns", "utf-8", 2),
        ("ok", "latin-1", 3),
    ]
    assert load.records.select("id", "case_number").orderBy("id").collect() == [
        (None, "no id"),
        (1, "A"),
        (1, "A"),
        (2, f'first\n{excess_fields}\nsay "hi"\nlast'),
        (7, None),
        (8, "é\né"),
    ]
    assert sorted(
        load.malformed.select("file_id", "reason", "n_fields", "n_expected").collect()
    ) == [
        (1, "too_many_fields", 23, 22),
        (1, "too_many_fields", 24, 22),
        (2, "too_many_fields", 3, 2),
        (3, "broken_quoting", None, 23),
    ]


def test_incremental_load_reads_only_new_files_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    def run_load() -> list[tuple]:
        return sorted(
            load_new_downloads(spark, input_dir, tmp_path / "out")
            .select("id", "load_no")
            .collect()
        )

    input_dir = tmp_path / "in"
    original_append = AppendTable.append
    write_download(input_dir / "a.csv", "1,A")
    write_download(input_dir / "notes.txt", "9,Z")
    (input_dir / "empty.csv").touch()
    (input_dir / "short.csv").write_text("id\n8\n")
    assert run_load() == [(1, 1)]
    (rejected_dir,) = (tmp_path / "out/loads/rejected_files").glob("through-*")
    assert sorted(pq.read_table(rejected_dir)["verdict"].to_pylist()) == [
        "empty_file",
        "missing_columns",
        "wrong_type",
    ]

    def append_then_crash(table, rows, batch_id):
        original_append(table, rows, batch_id)
        if table.name == "loads/incidents":
            raise OSError("lost before the load was marked")

    write_download(input_dir / "a.csv", "5,changed after it was loaded")
    write_download(input_dir / "b.csv.gz", "2,B")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendTable, "append", append_then_crash)
        run_load()
    write_download(input_dir / "c.csv", "3,C")
    assert run_load() == run_load() == [(1, 1), (2, 2), (3, 3)]


def test_prepared_rows_match_cleaning_sql_and_keep_extra_columns(
    spark, small_dir, tmp_path
):
    prepared = (
        prepare_downloads(spark, small_dir, tmp_path).orderBy("line_id").collect()
    )
    loaded = Load.of(read_downloads(spark, small_dir, None)).records
    loaded = loaded.toArrow().sort_by([("id", "ascending"), ("line_id", "ascending")])
    # Reassign IDs in tie-break order so the archive's cleaning SQL can serve as the reference.
    renumbered = [row | {"id": index} for index, row in enumerate(loaded.to_pylist())]
    cleaned = query(
        CLEAN_INCIDENTS,
        write_tables(small_dir, tmp_path / "tables", incidents=renumbered),
    )
    cleaned = cleaned.assign(
        line_id=loaded["line_id"].take(cleaned.id.to_numpy()).to_numpy()
    ).sort_values("line_id")
    for column in ("line_id", "primary_type_code", "beat", "latitude", "longitude"):
        assert [row[column] for row in prepared] == cleaned[column].tolist()
    lat_offsets = cleaned.latitude.astype(float) - float(cleaned.latitude.min())
    assert [row.lat_norm for row in prepared] == approx(
        (lat_offsets / lat_offsets.max()).tolist()
    )

    headers = {
        file["file_id"]: file["header"]
        for file in read_arrow_table(small_dir, "export_files").to_pylist()
    }
    lines = {
        line["line_id"]: line["line"]
        for line in read_arrow_table(small_dir, "export_lines").to_pylist()
    }
    for row in prepared:
        columns = [
            column.strip().lower().replace(" ", "_")
            for column in headers[row.file_id].split(",")
        ]
        fields = dict(
            zip(
                columns, next(csv.reader([lines[row.line_id].decode(errors="replace")]))
            )
        )
        assert row.extras == [
            (column, fields.get(column) or None)
            for column in sorted({*columns} - {"", *INCIDENT_COLUMNS})
        ]
    assert any(row.extras for row in prepared)


def test_extra_columns_with_conflicting_or_irregular_names_are_kept_and_reported(
    spark, tiny_dir, tmp_path
):
    def make_export_line(
        line_id: int,
        incident_id: int | None,
        case_number: str,
        latitude: float,
        extra_fields: str,
    ) -> dict:
        record = make_incident(
            incident_id,
            case_number=case_number,
            latitude=latitude,
            longitude=latitude - 129.5,
        )
        text = ",".join(
            "" if record.get(column) is None else str(record[column])
            for column in INCIDENT_COLUMNS
        )
        return {
            "line_id": line_id,
            "file_id": 1,
            "line": f"{text},{extra_fields}".encode(),
        }

    files = [
        {
            "file_id": 1,
            "folder": "a",
            "file_name": "a.csv",
            "header": f"{HEADER},Severity,, Unit.No ,SEVERITY",
        }
    ]
    lines = [
        make_export_line(1, None, "A", 41.7, "x"),
        make_export_line(3, 5, "A", 41.7, "y"),
        make_export_line(2, 5, "A", 41.7, 'high,,"a,b",z'),
    ]
    lines.append(make_export_line(4, 6, "B", 41.9, ""))
    data_dir = write_tables(
        tiny_dir, tmp_path / "in", export_files=files, export_lines=lines
    )
    prepared = sorted(prepare_downloads(spark, data_dir, tmp_path).collect())
    assert [(row.line_id, row.lat_norm) for row in prepared] == [(2, 0), (4, 1)]
    assert [(extra.name, extra.value) for extra in prepared[0].extras] == [
        ("severity", "high"),
        ("unit.no", "a,b"),
    ]
    report = json.loads((tmp_path / "ingested/extra_columns.json").read_text())
    assert report == {"severity": "extra_severity", "unit.no": "unit_no"}
    for table in (cleaning.CLEANED_TABLE, features.FEATURE_TABLE):
        saved = pq.read_table(tmp_path / table).sort_by("line_id").to_pydict()
        assert (saved["extra_severity"], saved["unit_no"]) == (
            ["high", None],
            ["a,b", None],
        )


def test_new_archive_columns_propagate_to_cleaned_and_feature_tables(
    spark, tiny_dir, tmp_path, caplog
):
    incidents = read_arrow_table(tiny_dir, "incidents")
    with_new_columns = incidents.append_column(
        "Unit", pa.array(["north"] * len(incidents))
    ).append_column("hour", incidents["id"])
    pq.write_table(
        with_new_columns,
        f"{write_tables(tiny_dir, tmp_path, incidents=[])}/incidents.parquet/wider.parquet",
    )
    cleaning.clean_incidents(spark, str(tmp_path), tmp_path)
    features.build_features(spark, str(tmp_path), tmp_path)
    for table in (cleaning.CLEANED_TABLE, features.FEATURE_TABLE):
        saved = pq.read_table(tmp_path / table).to_pydict()
        assert (
            set(saved["unit"]) == {"north"}
            and saved["extra_hour"] == saved["id"]
            and max(saved["hour"]) == 23
        )
    assert json.loads((tmp_path / "cleaned/metadata.json").read_text())[
        "extra_columns"
    ] == ["unit", "extra_hour"]
    assert "Unit, hour" in caplog.text
