"""DuckDB reference queries for the density jobs, computed by enumerating all neighbour pairs."""

from blotter.plans.inputs_sql import CITY_INCIDENTS, mode_sql

_NEIGHBOUR_CTES = f"""
    points AS {CITY_INCIDENTS},
    pairs AS (
        SELECT a.id, b.id AS other
        FROM points a JOIN points b ON b.latitude BETWEEN a.latitude - 0.009 AND a.latitude + 0.009
        WHERE sqrt((a.latitude - b.latitude) ** 2 + (a.longitude - b.longitude) ** 2) <= 0.008),
    counts AS (SELECT id, count(*) AS n_neighbours, count(*) >= 100 AS is_core FROM pairs GROUP BY id)"""

_DBSCAN_CTES = f"""{_NEIGHBOUR_CTES},
    core AS (SELECT id FROM counts WHERE is_core),
    links AS (SELECT * FROM pairs WHERE id IN (FROM core) AND other IN (FROM core)),
    reached(id, root) AS (
        SELECT id, id FROM links GROUP BY id HAVING id = min(other)
        UNION
        SELECT other, root FROM reached JOIN links USING (id) WHERE other > root),
    numbered AS (
        SELECT id AS other, dense_rank() OVER (ORDER BY min(root)) - 1 AS cluster FROM reached GROUP BY id),
    joined AS (SELECT id, min(cluster) AS cluster FROM pairs JOIN numbered USING (other) GROUP BY id),
    labelled AS (
        SELECT points.*, if(is_core, 'core', if(cluster IS NULL, 'noise', 'border')) AS role,
               coalesce(cluster, -1)::INT AS cluster
        FROM points JOIN counts USING (id) LEFT JOIN joined USING (id))"""

NEIGHBOUR_COUNTS = f"WITH {_NEIGHBOUR_CTES} SELECT * FROM counts"

GEO_DENSITY_CLUSTERS = f"""
WITH RECURSIVE {_DBSCAN_CTES}
SELECT id, case_number, latitude, longitude, role, cluster FROM labelled"""

DENSITY_HOTSPOT_SUMMARY = f"""
WITH RECURSIVE {_DBSCAN_CTES}
SELECT cluster, count(*) AS crime_count, count(*) FILTER (role = 'core') AS n_core,
       avg(latitude) AS centre_lat, avg(longitude) AS centre_lon, {mode_sql("primary_type")} AS top_crime,
       (SELECT count(*) FROM labelled WHERE role = 'noise') AS noise_count,
       (SELECT avg((role = 'noise')::INT) FROM labelled) AS noise_fraction
FROM labelled WHERE role <> 'noise' GROUP BY cluster"""
