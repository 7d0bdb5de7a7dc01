"""DuckDB reference SQL for the clustering queries that do not use random initialization."""

from linkfield.plans.inputs_sql import (
    CENTERS,
    HOTSPOT_CENTERS,
    INCIDENT_RECORDS,
    LOCATIONS,
    POINTS,
    nearest_center_sql,
)


def _cluster_stats_sql(points: str, centers: str, key: str = "point_id") -> str:
    """Build a subquery of each center's point count, SSE, cluster mean and squared distance to that mean."""
    return f"""(
        SELECT c.*, coalesce(t.points, 0) AS points, coalesce(t.sse, 0) AS sse,
            coalesce(t.lat, c.lat) AS mean_lat, coalesce(t.lon, c.lon) AS mean_lon,
            (mean_lat - c.lat) ** 2 + (mean_lon - c.lon) ** 2 AS move
        FROM {centers} c LEFT JOIN (
            SELECT k, cluster_no, count(*) AS points, sum(sq_dist) AS sse,
                avg(lat) AS lat, avg(lon) AS lon
            FROM {nearest_center_sql(points, centers, key)} GROUP BY k, cluster_no
        ) t ON t.k = c.k AND t.cluster_no = c.cluster_no
    )"""


def _kmeans_fit_sql(points: str, key: str = "point_id") -> str:
    """Build the CTEs ``steps`` (centers after each iteration) and ``fitted`` (final centers for each k)."""
    return f"""
    steps(k, cluster_no, lat, lon, rounds, moved) AS (
        SELECT k, cluster_no, lat, lon, 0, 'infinity'::DOUBLE FROM centers
        UNION ALL
        SELECT k, cluster_no, mean_lat, mean_lon, rounds + 1, sum(move) OVER (PARTITION BY k)
        FROM {_cluster_stats_sql(points, "(FROM steps WHERE moved > 0.5)", key)}
    ),
    fitted AS (FROM steps WHERE moved <= 0.5)
    """


CLUSTER_COMPOSITION_JOB = f"""
WITH RECURSIVE {POINTS}, {HOTSPOT_CENTERS}, {_kmeans_fit_sql("points")}
SELECT cluster_no, lat, lon, points, sse, rounds FROM {_cluster_stats_sql("points", "fitted")}
"""

CLUSTER_MEMBERS = f"""
WITH RECURSIVE {POINTS}, {HOTSPOT_CENTERS}, {_kmeans_fit_sql("points")}
SELECT point_id, lat, lon, cluster_no, sq_dist FROM {nearest_center_sql("points", "fitted")}
"""

ELBOW_TABLE_JOB = f"""
WITH RECURSIVE {POINTS}, {CENTERS}, {_kmeans_fit_sql("points")}
SELECT k, rounds, sum(sse) AS sse, sum(sse) / nullif(lag(sum(sse)) OVER (ORDER BY k), 0) AS sse_ratio
FROM {_cluster_stats_sql("points", "fitted")} GROUP BY k, rounds
"""

INCIDENT_HOTSPOT_JOB = f"""
WITH RECURSIVE {LOCATIONS}, {HOTSPOT_CENTERS}, {_kmeans_fit_sql("locations", "line_id")}
SELECT cluster_no, lat, lon, points, sse FROM {_cluster_stats_sql("locations", "fitted", "line_id")}
"""

NEAREST_CENTER = f"""
WITH {POINTS}, {HOTSPOT_CENTERS}
SELECT point_id, cluster_no, sq_dist
FROM incident_points LEFT JOIN {nearest_center_sql("points", "centers")} USING (point_id)
"""

KMEANS_ROUND = f"""
WITH {POINTS}, {CENTERS}
SELECT k, cluster_no, points, sse, mean_lat AS lat, mean_lon AS lon, move AS moved
FROM {_cluster_stats_sql("points", "centers")}
"""

KMEANS_CONVERGENCE_TRACE = f"""
WITH RECURSIVE {POINTS}, {CENTERS}, {_kmeans_fit_sql("points")},
trace AS (SELECT rounds AS k, cluster_no, lat, lon, moved FROM steps WHERE steps.k = 5),
history AS (
    SELECT k + 1 AS round_no, sq_dist,
        cluster_no <> lag(cluster_no) OVER (PARTITION BY point_id ORDER BY k) AS has_switched
    FROM {nearest_center_sql("points", "trace")}
)
SELECT round_no, if(moved < 1e-9, 0, moved) AS moved, coalesce(sum(sq_dist), 0) AS sse,
    CASE WHEN round_no > 1 THEN count(*) FILTER (has_switched) END AS switched
FROM (SELECT DISTINCT k AS round_no, moved FROM trace WHERE k > 0) LEFT JOIN history USING (round_no)
GROUP BY round_no, moved
"""

KMEANS_HOLDOUT_SSE = f"""
WITH RECURSIVE {POINTS}, {CENTERS},
fitting AS (FROM points WHERE occurred_at < '2024-01-01'),
testing AS (FROM points WHERE occurred_at >= '2024-01-01'),
{_kmeans_fit_sql("fitting")}
SELECT k, f.rounds, sum(f.points)::BIGINT AS fit_points, sum(t.points)::BIGINT AS test_points,
    sum(f.sse) AS fit_sse, sum(t.sse) AS test_sse
FROM {_cluster_stats_sql("fitting", "fitted")} f JOIN {_cluster_stats_sql("testing", "fitted")} t USING (k, cluster_no)
GROUP BY k, f.rounds
"""

CLUSTER_SILHOUETTE = f"""
WITH {POINTS}, {CENTERS},
members AS {nearest_center_sql("points", "centers")},
shapes AS (
    SELECT k, cluster_no, count(*) AS size, avg(lat) AS lat, avg(lon) AS lon,
        var_pop(lat) + var_pop(lon) AS spread
    FROM members GROUP BY k, cluster_no
),
sums AS (
    SELECT k, point_id, m.cluster_no, size, m.cluster_no = s.cluster_no AS is_own,
        size * ((m.lat - s.lat) ** 2 + (m.lon - s.lon) ** 2 + spread) AS total
    FROM members m JOIN shapes s USING (k)
),
averages AS (
    SELECT k, cluster_no, min(total / nullif(size - 1, 0)) FILTER (is_own) AS a,
        min(total / size) FILTER (NOT is_own) AS b
    FROM sums GROUP BY k, cluster_no, point_id
)
SELECT k, cluster_no, count(*) AS points, avg(coalesce((b - a) / greatest(a, b), 0)) AS silhouette
FROM averages WHERE b IS NOT NULL GROUP BY k, cluster_no
"""

CLUSTER_OUTLIERS = f"""
WITH {POINTS}, {HOTSPOT_CENTERS}
SELECT point_id, cluster_no,
    (row_number() OVER (PARTITION BY cluster_no ORDER BY sq_dist DESC, point_id))::INTEGER AS place,
    sq_dist, sq_dist / nullif(sum(sq_dist) OVER (PARTITION BY cluster_no), 0) AS sse_share
FROM {nearest_center_sql("points", "centers")} QUALIFY place <= 20
"""

CLUSTER_OFFENCE_PROFILE = f"""
WITH {INCIDENT_RECORDS}, {HOTSPOT_CENTERS},
reports AS (
    SELECT report_no, lat, lon, lower(trim(f[5], ' ')) AS offence FROM records WHERE lat IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY report_no)
)
SELECT cluster_no, offence, count(*) AS reports,
    count(*) / sum(count(*)) OVER (PARTITION BY cluster_no) AS cluster_share
FROM {nearest_center_sql("reports", "centers", "report_no")} GROUP BY cluster_no, offence
"""
