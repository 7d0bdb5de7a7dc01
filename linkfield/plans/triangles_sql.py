"""The triangle queries in DuckDB SQL, as plain joins of every path with its closing edge."""

from linkfield.plans.inputs_sql import (
    EDGES_BEFORE_AND_AFTER,
    CYCLE_ROTATIONS,
    EDGE_ROWS,
    ENDPOINT_COLUMNS,
    SIMPLE_EDGES,
    TOKEN_EDGES,
)

WALKS = """
paths AS (SELECT a.src AS x, a.dst AS y, b.dst AS z FROM edges a JOIN edges b ON b.src = a.dst),
walks AS (SELECT x, y, z FROM paths JOIN edges ON src = z AND dst = x),
probed AS (FROM paths SEMI JOIN edges ON src = z AND dst = x)
"""

WALK_COUNT = """
SELECT (SELECT count(*) FROM edges) AS edges, count(*) AS closed_walks, count(*) // 3 AS triangles
FROM walks
"""

TRIANGLE_STAGED_JOB = f"""
WITH {TOKEN_EDGES}, {WALKS},
onward AS (SELECT DISTINCT * FROM paths WHERE x <> z)
SELECT (SELECT count(DISTINCT (src, dst)) FROM edges) AS edges,
    (SELECT count(*) FROM onward) AS paths, count(*) AS closed_paths, count(*) // 3 AS triangles
FROM (FROM onward INTERSECT SELECT y, z, x FROM onward INTERSECT SELECT z, x, y FROM onward)
"""

TRIANGLE_VOTE_JOB = f"""
WITH {TOKEN_EDGES}, {WALKS},
rotations AS (SELECT DISTINCT * FROM walks WHERE x <> y AND y <> z AND z <> x),
ballots AS (SELECT least([x, y, z], [y, z, x], [z, x, y]) AS t, count(*) AS votes FROM paths WHERE x <> z GROUP BY t)
SELECT t[1] AS x, t[2] AS y, t[3] AS z, votes,
    CASE WHEN r.x IS NULL THEN 'invented' WHEN votes = 3 THEN 'found' ELSE 'lost' END AS verdict
FROM ballots LEFT JOIN rotations r ON t = [r.x, r.y, r.z] WHERE votes = 3 OR r.x IS NOT NULL
"""

TRIANGLE_WALK_JOB = f"""
WITH edges AS (
    FROM (SELECT {ENDPOINT_COLUMNS} FROM (SELECT string_split(line, ',') AS fields FROM edge_lines))
    WHERE src IS NOT NULL AND dst IS NOT NULL
),
{WALKS} {WALK_COUNT}
"""

TRIANGLE_PROBE_JOB = f"""
WITH {TOKEN_EDGES}, {WALKS}
SELECT (SELECT count(*) FROM edges) AS edges, count(*) AS closed_paths, count(*) // 3 AS triangles
FROM probed
"""

TRIANGLE_COUNT_WALKS_SHUFFLE = f"WITH {EDGE_ROWS}, {WALKS} {WALK_COUNT}"

TRIANGLE_COUNT_WALKS_BROADCAST = TRIANGLE_COUNT_WALKS_SHUFFLE

TRIANGLE_RULE_COMPARISON = f"""
WITH {EDGE_ROWS}, {WALKS}, {CYCLE_ROTATIONS},
votes AS (SELECT unnest([[x, y, z], [y, z, x], [z, x, y]]) AS triple FROM paths WHERE x <> z)
SELECT rule, hits, hits // 3 AS triangles
FROM (
    SELECT 'simple' AS rule, count(*) AS hits FROM rotations
    UNION ALL SELECT 'walks', count(*) FROM walks
    UNION ALL SELECT 'exists', count(*) FROM probed
    UNION ALL SELECT 'rotation', count(*) FROM (SELECT 1 FROM votes GROUP BY triple HAVING count(*) = 3)
)
"""

ID_CEILING_PROFILE = f"""
WITH {EDGE_ROWS}, {WALKS},
ends AS (SELECT unnest([src, dst]) AS account, greatest(src, dst) AS highest FROM edges)
SELECT max_id,
    (SELECT count(*) // 2 FROM ends WHERE highest <= max_id) AS edges,
    (SELECT count(DISTINCT account) FROM ends WHERE highest <= max_id) AS accounts,
    (SELECT count(*) FROM paths WHERE x <> z AND greatest(x, y, z) <= max_id) AS paths,
    (SELECT count(*) // 3 FROM walks WHERE greatest(x, y, z) <= max_id) AS triangles
FROM (VALUES (1000), (20000), (40000), (9223372036854775807)) AS ceilings(max_id)
"""

TRIANGLE_LIST = f"WITH {CYCLE_ROTATIONS} FROM rotations WHERE x < y AND x < z"

TRIANGLES_PER_ACCOUNT = f"""
WITH {CYCLE_ROTATIONS},
counts AS (
    SELECT account_id,
        (
            SELECT count(*) FROM simple_edges a JOIN simple_edges b ON b.src = a.dst
            WHERE a.dst = account_id AND a.src <> b.dst
        ) AS paths,
        (SELECT count(*) FROM rotations WHERE y = account_id) AS triangles
    FROM (SELECT DISTINCT unnest([src, dst]) AS account_id FROM simple_edges)
)
SELECT *, triangles / nullif(paths, 0) AS closure FROM counts
"""

EDGE_TRIANGLE_SUPPORT = f"""
WITH {CYCLE_ROTATIONS}
SELECT src, dst, count(z) AS triangles
FROM simple_edges LEFT JOIN rotations ON x = src AND y = dst GROUP BY ALL
"""

TRIANGLE_SHAPE_CENSUS = f"""
WITH {SIMPLE_EDGES},
arcs AS (
    SELECT e.src, e.dst, if(back.src IS NULL, '>', '=') AS way
    FROM simple_edges e LEFT JOIN simple_edges back ON back.src = e.dst AND back.dst = e.src
),
sides AS (FROM arcs UNION ALL SELECT dst, src, '<' FROM arcs WHERE way = '>'),
circuits AS (
    SELECT list_sort([a.src, b.src, c.src]) AS accounts, a.way || b.way || c.way AS ways
    FROM sides a JOIN sides b ON b.src = a.dst JOIN sides c ON c.src = b.dst AND c.dst = a.src
)
SELECT shape, count(DISTINCT accounts) AS triples
FROM (
    VALUES ('cycle', '>>>'), ('transitive', '>><'), ('pair_followed', '=<>'),
        ('pair_following', '=><'), ('pair_mixed', '=>>'), ('two_mutual', '==>'), ('all_mutual', '===')
) AS shapes(shape, ways)
LEFT JOIN circuits USING (ways) GROUP BY shape
"""

TRIANGLE_CORE = f"""
WITH RECURSIVE {CYCLE_ROTATIONS},
peeled(x, y, z, is_stable) AS (
    SELECT x, y, z, false FROM rotations
    UNION ALL
    SELECT x, y, z, is_stable FROM (
        SELECT *, bool_and(holds) OVER () AS is_stable FROM (
            SELECT x, y, z, least(
                count(*) OVER (PARTITION BY x), count(*) OVER (PARTITION BY y),
                count(*) OVER (PARTITION BY z)
            ) >= 3 AS holds
            FROM peeled WHERE NOT is_stable
        )
    )
    WHERE holds
)
SELECT x AS account_id, count(*) AS triangles FROM peeled WHERE is_stable GROUP BY x
"""

TRIANGLE_CHANGES = f"""
WITH {EDGES_BEFORE_AND_AFTER}
SELECT a.src AS x, b.src AS y, c.src AS z, if(a.was AND b.was AND c.was, 'destroyed', 'created') AS status
FROM pairs a JOIN pairs b ON b.src = a.dst JOIN pairs c ON c.src = b.dst AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src AND b.src <> c.src
    AND (a.was AND b.was AND c.was) <> (a.is_now AND b.is_now AND c.is_now)
"""
