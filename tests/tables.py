"""Builders for test input tables. All records, requests and malformed lines are synthetic."""

import json
import random
from datetime import datetime, timedelta
from itertools import count, cycle
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from blotter.sources.tables import INCIDENT_COLUMNS, SCHEMAS

NOON = datetime(2026, 7, 6, 12)

EDGE_CASE_DATES = (
    "02/29/2024 12:00:00 AM",
    "02/29/2023 01:00:00 AM",
    "12/31/2025 11:59:59 pm",
    "03/10/2024 02:30:00 aM",
    "06/01/2024 12:00:00 PM",
    "06/01/2024 00:10:00 AM",
    "06/01/2024 13:10:00 PM",
    "06/01/2024 01:10:60 PM",
    "6/01/2024 01:10:00 PM",
    "06/01/0000 01:10:00 PM",
    "06/01/1969 01:10:00 PM",
    "06/01/2024 01:10:00 PM\n",
    " 06/01/2024 01:10:00 PM",
    "06/01/2024T01:10:00 PM",
    "06/01/2024 01:1:0.5 PM",
    "13/01/2024",
    "\t2024-02-29T23:59:59 ",
    "2024-01-05t10:00:00",
    "2024-02-30",
    "2024-01-01 24:00:00",
    "01/02/2024 23:59",
    "０６/01/2024",
    "",
    None,
)
EDGE_CASE_TEXTS = (
    "",
    " ",
    "UNKNOWN",
    "theft ",
    "Öffentlich",
    "\U0001f6a8",
    "～",
    'a "b", c\\',
    "two\r\nlines\r",
    None,
)
EDGE_CASE_FLAGS = (
    "true",
    "\tTRUE\r\n",
    "1",
    " 1 ",
    "1.0",
    "yes",
    "0",
    "False",
    " true",
    "",
    None,
)
EDGE_CASE_POSITIONS = (
    (41.6, -87.9),
    (42.0, -87.5),
    (41.5999999, -87.7),
    (nan, -87.7),
    (41.8, nan),
    (None, -87.6),
    (41.7, None),
    (None, None),
    (0.0, 0.0),
    (-87.7, 41.8),
    (41.85, -87.65),
    (41.75, -87.6),
    (41.9, -87.8),
)
EDGE_CASE_BODIES = (
    '{"lat": 0, "lat": 41.6, "lon": "-87.5", "hour": 99, "hour": 22.0, "day_of_week": "6", "month": 1.2e1}',
    '{"lat": 41.8, "lat": null, "lon": -87.7, "hour": 0, "day_of_week": 5, "month": 1, "is_weekend": "false"}',
    ' {"lat": 4.18E1, "lon": -87.7, "hour": -0.0, "day_of_week": 0, "month": 12, "is_weekend": null}\n',
    '{"lat": "41.8d", "lon": "NaN", "hour": true, "day_of_week": [1], "month": {"a": 1}, "is_weekend": 1}',
    '{"l\\u0061t": 41.8, "lon": -87.7, "hour": 1e99, "day_of_week": 1, "month": 1, "is_weekend": "True"}',
    '{"lat": 41.8, "lon": -87.7} trailing',
    '{"lat": 41.8, "lon": -87.7}{"lat": 41.9}',
    '{"lat": 41.8, "lon": -87.7},{"lat": 41.9}]',
    "{'lat': 41.8, 'lon': -87.7}",
    '{"lat": 041.8, "lon": -87.7}',
    '{"LAT": 41.8, "inner": {"lat": 41.8, "hour": 3}, "lon": -87.7}',
    '[{"lat": 41.8, "lon": -87.7}]',
    "{}",
    "null",
    "41.8",
    '"text"',
    " ",
)


def make_incident(incident_id: int, **fields) -> dict:
    """Return a valid raw incident with a case number derived from its ID, applying `fields` as overrides."""
    defaults = {
        "id": incident_id,
        "case_number": f"CASE{incident_id}",
        "date": "05/01/2024 11:42:00 AM",
        "primary_type": "SWINDLING",
        "location_description": "STREET",
        "arrest": "false",
        "domestic": "false",
        "beat": 1,
        "district": 1,
        "ward": 1,
        "community_area": 1,
        "year": 2024,
        "latitude": 41.8,
        "longitude": -87.7,
    }
    return defaults | fields


def write_part_file(
    folder: Path, table_name: str, rows: list[dict], schema: pa.Schema
) -> None:
    """Append a Parquet part file to a table atomically, so a running stream never reads a partial file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def read_arrow_table(folder: str | Path, table_name: str) -> pa.Table:
    return pq.read_table(Path(folder) / f"{table_name}.parquet")


def read_published_models(out_dir: Path) -> list[dict]:
    """Return the parsed JSON of all published geographic models, oldest first."""
    return [
        json.loads(path.read_text())
        for path in sorted((out_dir / "models/geographic").glob("*.json"))
    ]


def write_tables(source: str, folder: Path, **overrides: list[dict]) -> str:
    """Copy the tables from `source` to `folder`, replacing the rows of those named in `overrides`."""
    for name in SCHEMAS:
        table = read_arrow_table(source, name)
        write_part_file(
            folder, name, overrides.get(name, table.to_pylist()), table.schema
        )
    return str(folder)


def write_edge_case_tables(source: str, folder: Path) -> str:
    extra_rows = {
        "incidents": _make_edge_case_incidents(range(-150, 150))
        + _make_skewed_incidents(),
        "incident_feed": _make_edge_case_messages(),
        "export_files": _make_edge_case_files(),
        "export_lines": _make_edge_case_lines(),
        "severity_scores": [
            {"primary_type": "", "severity": 11},
            {"primary_type": "UNKNOWN", "severity": 9},
        ],
        "geo_centroids": _make_duplicate_centroids(),
        "served_profiles": [
            {"model_version": "V1", "cluster_id": 0},
            {"model_version": "v10", "cluster_id": 3},
        ],
        "api_requests": _make_edge_case_requests(),
        "serving_events": _make_edge_case_events(),
        "drift_counters": _make_edge_case_counter_samples(),
        "experiment_runs": _make_edge_case_runs(),
    }
    for name in SCHEMAS:
        table = read_arrow_table(source, name)
        rows = table.to_pylist() + extra_rows.get(name, [])
        random.Random(7).shuffle(rows)
        for part in range(3):
            write_part_file(folder, name, rows[part::3], table.schema)
    return str(folder)


def _make_edge_case_incidents(incident_ids: range) -> list[dict]:
    choice = random.Random(incident_ids.start).choice
    return [
        make_incident(
            incident_id,
            case_number=choice(
                [f"CASE{incident_id}"] * 6 + [None, "", "shared", "Shared", "shared "]
            ),
            date=choice(EDGE_CASE_DATES + EDGE_CASE_DATES[2:5] * 8),
            updated_on=choice(EDGE_CASE_DATES),
            latitude=latitude,
            longitude=longitude,
            **{
                name: choice(EDGE_CASE_TEXTS)
                for name in (
                    "primary_type",
                    "location_description",
                    "description",
                    "block",
                )
            },
            **{name: choice(EDGE_CASE_FLAGS) for name in ("arrest", "domestic")},
            **{
                name: choice([None, 9, 10, -1])
                for name in ("beat", "district", "ward", "community_area", "year")
            },
        )
        for incident_id, (latitude, longitude) in zip(
            incident_ids, cycle(EDGE_CASE_POSITIONS)
        )
    ]


def _make_skewed_incidents() -> list[dict]:
    """Build hot-key incidents so that a third of all rows share one beat, address and timestamp.

    Half of those also share a case number.
    """
    base_id = 2**53
    hot_rows = [
        make_incident(
            base_id + n, date="11/15/2025 03:00:00 PM", arrest="true" if n % 3 else "0"
        )
        for n in range(700)
    ]
    outlier = make_incident(
        base_id - 1, district=77, date=None, latitude=None, longitude=nan
    )
    return [
        outlier,
        *hot_rows[:350],
        *[record | {"case_number": "HOT"} for record in hot_rows[350:]],
    ]


def _make_edge_case_messages() -> list[dict]:
    records = _make_edge_case_incidents(range(100, 220)) + _make_edge_case_incidents(
        range(140, 200)
    )
    timestamps = cycle(
        [
            datetime(2026, 1, 31, 23, 59, 59, 999_999),
            datetime(2026, 2, 1),
            datetime(2026, 2, 1),
        ]
    )
    messages = [
        record | {"message_id": -n, "received_at": next(timestamps)}
        for n, record in enumerate(records, 1)
    ]
    outlier = make_incident(
        900, district=88, message_id=-900, received_at=datetime(2026, 12, 24)
    )
    return [outlier, *messages, *messages[:1] * 200]


def _make_edge_case_files() -> list[dict]:
    header = ",".join(INCIDENT_COLUMNS)
    return [
        {
            "file_id": 101,
            "folder": "Drop",
            "file_name": "Crimes_b.csv.bak",
            "header": f"{header}, ID ,,Ünit",
        },
        {
            "file_id": 102,
            "folder": "drop_",
            "file_name": "Crimes_a.csv",
            "header": header,
        },
        {"file_id": 103, "folder": "drop_", "file_name": "Crimes_a.csv", "header": ""},
    ]


def _make_edge_case_lines() -> list[dict]:
    lines = [
        b"",
        b" ",
        b'""',
        b"#1,comment?",
        b'1,"""",02/29/2024 12:00:00 am," a, ""b"" ",\\,"\\"',
        b'2,"line\r\nbreak",,bare\rreturn, padded ,nul\x00byte',
        b"3.0,caf\xc3\xa9" + b"," * 17 + b"4.18e1,NaN",
        b"99999999999999999999"
        + b"," * 10
        + b"+7,-7,007,1e3"
        + b"," * 6
        + b"41.8d,-.5",
        b'4,"' + b'x""' * 50_000 + b'"',
        b'5,in"side',
        b'6,"closed"early',
        b'7, "padded"',
        b'8,"unclosed',
        b"," * 21,
        b"," * 22,
        b"," * 25,
    ]
    ids = count(-1000)
    rows = [
        {"line_id": next(ids), "file_id": file_id, "line": line}
        for file_id in (101, 102, 103, 999)
        for line in lines
    ]
    return [*rows, {"line_id": next(ids), "file_id": 102, "line": b"9,caf\xe9"}]


def _make_duplicate_centroids() -> list[dict]:
    """Build centroids for two model versions with the same go-live time, one with duplicate coordinates."""
    coordinates = {"latitude": 41.8, "longitude": -87.7}
    return [
        {"model_version": "v10", "cluster_id": 5, "live_from": NOON, **coordinates},
        {
            "model_version": "v10",
            "cluster_id": 3,
            "live_from": NOON + timedelta(days=1),
            **coordinates,
        },
        {"model_version": "v09", "cluster_id": 0, "live_from": NOON, **coordinates},
    ]


def _make_edge_case_requests() -> list[dict]:
    ids = count(-1000)
    timestamps = cycle(
        [NOON, NOON - timedelta(microseconds=1), NOON - timedelta(days=1)]
    )
    requests = [
        {
            "request_id": next(ids),
            "received_at": next(timestamps),
            "endpoint": endpoint,
            "body": body,
        }
        for endpoint in ("geographic", "geographic", "temporal", "Geographic")
        for body in EDGE_CASE_BODIES
    ]
    return requests + requests[:1] * 200


def _make_edge_case_events() -> list[dict]:
    event = {
        "served_at": NOON,
        "instance": "odd",
        "status": 200,
        "cluster_id": 1,
        "model_name": "kmeans_geo",
    }
    events = [
        event
        | {
            "event_id": -n,
            "endpoint": "Temporal ",
            "latency_s": latency,
            "model_version": f"v{n}",
        }
        for n, latency in enumerate(
            [0.0, -0.5, 0.01, 0.1, 0.1000001, 2.5, 99.0, inf, nan, None], 1
        )
    ]
    return events + events[:1] * 250


def _make_edge_case_counter_samples() -> list[dict]:
    return [
        {
            "instance": "odd",
            "feature": "Latitude",
            "scraped_at": NOON + timedelta(seconds=60 * n),
            "total": total,
        }
        for n, total in enumerate(
            [5, 7, None, 2, 2, 9, None, None, None, None, None, 0]
        )
    ] * 20


def _make_edge_case_runs() -> list[dict]:
    def make_entries(prefix: str, *pairs) -> list[dict]:
        return [
            {"name": name and f"{prefix}.{name}", "value": value}
            for name, value in pairs
        ]

    metrics = [
        make_entries(
            "metrics",
            ("silhouette", 0.9),
            ("silhouette", nan),
            ("metrics.twice", 1.0),
            (None, 1.0),
        ),
        make_entries(
            "metrics",
            ("silhouette", None),
            ("silhouette", 0.55),
            ("Silhouette", 0.1),
            ("n_clusters", inf),
        ),
        make_entries(
            "metrics",
            ("silhouette_k02", 1.0),
            ("inertia_k2", 3.0),
            ("inertia_k12345", 1.0),
            ("", 2.0),
        ),
        make_entries(
            "metrics",
            ("silhouette_k3", 0.2),
            ("silhouette_k3", None),
            ("silhouette_k4\n", 0.3),
        )
        + [None],
        make_entries("params", ("silhouette", 0.7)),
        [],
        None,
    ]
    params = cycle(
        [
            make_entries("params", ("k", "8.0"), ("n_clusters", "5")),
            make_entries("params", ("k", "3"), ("k", None), ("n_clusters", "007")),
            make_entries("params", ("k", "1234567890"), ("note", "NaN")),
            None,
        ]
    )
    run_names = (
        "geo_kmeans",
        "geo_dbscan",
        "geo_elbow",
        "temporal_kmeans",
        "pca",
        "unknown",
        "PCA",
        None,
    )
    run = {"status": "FINISHED", "start_time": NOON}
    return [
        dict(
            run,
            run_id=f"odd{m}-{n}",
            experiment=f"odd{m // 2}",
            run_name=name,
            metrics=run_metrics,
            params=next(params),
        )
        for m, run_metrics in enumerate(metrics)
        for n, name in enumerate(run_names[m % 2 :])
    ]
