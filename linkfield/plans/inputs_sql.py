"""DuckDB common table expressions for the parsed inputs, shared by the SQL versions of the queries."""

# Regex patterns for numeric values and for the token delimiters in an edge line.
INTEGER_PATTERN = "[-+]?[0-9]+"
PLAIN_NUMBER_PATTERN = "[-+]?[0-9]*[.]?[0-9]+"
WHITESPACE_PATTERN = r"[ \t\r\n\f]+"

EDGE_ROWS = "edges AS (SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"

SIMPLE_EDGES = (
    "simple_edges AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst)"
)

ENDPOINT_COLUMNS = f"""
    CASE WHEN regexp_full_match(fields[1], '{INTEGER_PATTERN}') THEN try_cast(fields[1] AS BIGINT) END AS src,
    CASE WHEN regexp_full_match(fields[2], '{INTEGER_PATTERN}') THEN try_cast(fields[2] AS BIGINT) END AS dst
"""

TOKEN_EDGES = f"""
split_lines AS (
    SELECT *, list_filter(string_split_regex(line, '{WHITESPACE_PATTERN}'), lambda t: t <> '') AS parts
    FROM edge_lines
),
tokens AS (
    SELECT line_id, token_no, file_name, string_split(rtrim(token, ','), ',') AS fields
    FROM (SELECT *, unnest(parts) AS token, generate_subscripts(parts, 1) AS token_no FROM split_lines)
),
edges AS (
    FROM (SELECT line_id, token_no, file_name, {ENDPOINT_COLUMNS} FROM tokens WHERE len(fields) = 2)
    WHERE src IS NOT NULL AND dst IS NOT NULL
)
"""

DEGREES = """
degrees AS (
    SELECT account_id, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree
    FROM (SELECT dst, 1, 0 FROM edges UNION ALL SELECT src, 0, 1 FROM edges) AS t(account_id, i, o)
    GROUP BY account_id
)
"""

CYCLE_ROTATIONS = f"""
{SIMPLE_EDGES},
rotations AS (
    SELECT a.src AS x, b.src AS y, c.src AS z
    FROM simple_edges a
    JOIN simple_edges b ON b.src = a.dst
    JOIN simple_edges c ON c.src = b.dst AND c.dst = a.src
)
"""

CHANGES = """
changes AS (
    SELECT DISTINCT * FROM follow_changes
    WHERE src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL
        AND kind IN ('follow', 'unfollow')
),
winners AS (
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1
)
"""

EDGES_BEFORE_AND_AFTER = f"""
{EDGE_ROWS}, {CHANGES},
pairs AS (
    SELECT src, dst, change_id, was IS NOT NULL AS was, coalesce(kind = 'follow', true) AS is_now
    FROM (SELECT DISTINCT src, dst, true AS was FROM edges) FULL JOIN winners USING (src, dst)
)
"""

SAVED_STATE = """
valid_lines AS (
    FROM (
        SELECT line_id, try_cast(part.node AS BIGINT) AS node,
            try_cast(part.next AS BIGINT) AS next_node, try_cast(part.rank AS DOUBLE) AS pagerank
        FROM (
            SELECT line_id, regexp_extract(
                trim(line, ' ' || chr(9)),
                '^([0-9]{1,18})-V:([0-9]{1,18}),R:([0-9]+(?:[.][0-9]+)?(?:[eE][-+]?[0-9]+)?)$',
                ['node', 'next', 'rank']
            ) AS part
            FROM rank_state_lines
        )
    )
    WHERE node <> 0 AND isfinite(pagerank)
),
state_0 AS (
    SELECT node, next_node, pagerank FROM valid_lines
    QUALIFY line_id = max(line_id) OVER (PARTITION BY node)
)
"""

LOCATIONS = f"""
endings AS (
    SELECT line_id, fields[-2] AS first_text, fields[-1] AS second_text
    FROM (SELECT line_id, string_split(rtrim(line, ','), ',') AS fields FROM incident_lines)
    WHERE len(fields) >= 2 AND contains(fields[-1], ')')
),
locations AS (
    SELECT line_id, try_cast(lat AS DOUBLE) AS lat, try_cast(lon AS DOUBLE) AS lon
    FROM (
        SELECT line_id, trim(translate(first_text, '"()', ''), ' ') AS lat,
            trim(translate(second_text, '"()', ''), ' ') AS lon
        FROM endings
    )
    WHERE regexp_full_match(lat, '{PLAIN_NUMBER_PATTERN}') AND regexp_full_match(lon, '{PLAIN_NUMBER_PATTERN}')
)
"""

CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'
LOCATION = rf"^\( *({PLAIN_NUMBER_PATTERN}) *, *({PLAIN_NUMBER_PATTERN}) *\)$"

INCIDENT_RECORDS = f"""
records AS (
    SELECT try_cast(f[1] AS BIGINT) AS report_no, line_id, f,
        try_cast(regexp_extract(f[8], '{LOCATION}', 1) AS DOUBLE) AS lat,
        try_cast(regexp_extract(f[8], '{LOCATION}', 2) AS DOUBLE) AS lon
    FROM (
        SELECT line_id, list_transform(
            regexp_extract_all(line || ',', '{CSV_FIELD},', 1),
            lambda t: if(t LIKE '"%', replace(t[2:-2], '""', '"'), t)
        ) AS f
        FROM incident_lines
        WHERE regexp_full_match(line, '{CSV_FIELD}(,{CSV_FIELD}){{7}}')
    )
    WHERE regexp_full_match(f[1], '[0-9]{{1,18}}')
)
"""

POINTS = "points AS (FROM incident_points WHERE isfinite(lat) AND isfinite(lon))"

CENTERS = "centers AS (FROM start_centers WHERE isfinite(lat) AND isfinite(lon))"

HOTSPOT_CENTERS = (
    "centers AS (FROM start_centers WHERE k = 9 AND isfinite(lat) AND isfinite(lon))"
)


def nearest_center_sql(points: str, centers: str, point_key: str = "point_id") -> str:
    """Build a subquery that assigns each point to its nearest center for every k."""
    return f"""(
        SELECT p.*, c.k, c.cluster_no, (p.lat - c.lat) ** 2 + (p.lon - c.lon) ** 2 AS sq_dist
        FROM {points} p, {centers} c
        QUALIFY row_number() OVER (PARTITION BY c.k, p.{point_key} ORDER BY sq_dist, c.cluster_no) = 1
    )"""
