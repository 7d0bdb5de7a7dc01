"""DuckDB reference SQL for the ingestion queries in ``deliveries``."""

from linkfield.plans.inputs_sql import (
    EDGES_BEFORE_AND_AFTER,
    INCIDENT_RECORDS,
    LOCATIONS,
    PLAIN_NUMBER_PATTERN,
    SAVED_STATE,
    TOKEN_EDGES,
)

MAX_FILTER_JOB = (
    f"WITH {TOKEN_EDGES} SELECT src, dst FROM edges WHERE src <= 1000 AND dst <= 1000"
)

EDGE_FILE_VALIDATION = f"""
WITH {TOKEN_EDGES}
SELECT file_name, count(*) AS lines,
    count(*) FILTER (coalesce(len(parts), 0) = 0) AS blank_lines,
    (SELECT count(*) FROM edges e WHERE e.file_name = f.file_name) AS edges,
    (SELECT count(*) FROM tokens t WHERE t.file_name = f.file_name AND len(fields) <> 2) AS wrong_arity,
    (
        SELECT count(*) FROM tokens t ANTI JOIN edges USING (line_id, token_no)
        WHERE t.file_name = f.file_name AND len(fields) = 2
    ) AS bad_ids,
    file_name NOT IN (SELECT file_name FROM tokens ANTI JOIN edges USING (line_id, token_no)) AS is_clean
FROM split_lines f
GROUP BY file_name
"""

EDGE_TABLE_LOAD = f"""
WITH {TOKEN_EDGES} SELECT line_id, token_no::INTEGER AS token_no, file_name, src, dst FROM edges
"""

EDGE_COMPACTION = "SELECT src, dst, count(*) AS copies FROM follow_edges WHERE src <> dst GROUP BY ALL"

ACCOUNT_RENUMBERING_JOB = """
WITH edges AS (FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
numbers AS (
    SELECT id, row_number() OVER (ORDER BY count(*) DESC, id) AS number
    FROM (SELECT unnest([src, dst]) AS id FROM edges) GROUP BY id
)
SELECT a.number AS src_no, b.number AS dst_no, src, dst
FROM edges JOIN numbers a ON a.id = src JOIN numbers b ON b.id = dst
"""

FOLLOW_EDGES_MERGE = (
    f"WITH {EDGES_BEFORE_AND_AFTER} SELECT src, dst, change_id FROM pairs WHERE is_now"
)

FOLLOWER_COUNT_UPSERT = f"""
WITH {EDGES_BEFORE_AND_AFTER}
SELECT dst AS account_id,
    count(*) FILTER (was) AS followers_before,
    count(*) FILTER (is_now AND NOT was) AS gained,
    count(*) FILTER (was AND NOT is_now) AS lost,
    count(*) FILTER (is_now) AS followers_after
FROM pairs WHERE was OR is_now GROUP BY dst
"""

RANK_STATE_AUDIT = f"""
WITH {SAVED_STATE},
nodes AS (SELECT *, next_node NOT IN (SELECT node FROM state_0) AS dangles FROM state_0)
SELECT (SELECT count(*) FROM rank_state_lines) - (SELECT count(*) FROM valid_lines) AS rejected,
    (SELECT count(*) FROM valid_lines) - count(*) AS superseded,
    count(*) AS nodes,
    count(*) FILTER (next_node = 0) AS chain_ends,
    count(*) FILTER (dangles AND next_node <> 0) AS broken_links,
    coalesce(sum(pagerank), 0) AS total_rank,
    coalesce(sum(pagerank) FILTER (dangles), 0) AS dangling_mass
FROM nodes
"""

LOCATION_CLEANING_JOB = f"""
WITH {LOCATIONS}
SELECT line_id, trim(translate(first_text, '"(', ''), ' ') AS latitude,
    trim(translate(second_text, '")', ''), ' ') AS longitude
FROM endings
"""

INCIDENT_LOCATION_QUALITY = f"""
WITH {LOCATIONS}
SELECT file_name, count(*) AS lines,
    count(*) - count(second_text) AS no_location,
    count(second_text) - count(lat) AS unreadable,
    count(*) FILTER (lat = 0 AND lon = 0) AS placeholder,
    count(*) FILTER (abs(lat) > 90 OR abs(lon) > 180) AS out_of_range,
    count(*) FILTER ((lat <> 0 OR lon <> 0) AND abs(lat) <= 90 AND abs(lon) <= 180) AS usable
FROM incident_lines LEFT JOIN endings USING (line_id) LEFT JOIN locations USING (line_id)
GROUP BY file_name
"""

INCIDENT_TABLE_UPSERT = f"""
WITH {INCIDENT_RECORDS},
dated AS (
    SELECT *, list_transform(f[2:3], lambda t: CASE
        WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND t >= '0001'
        THEN try_cast(t AS DATE)
    END) AS days
    FROM records
)
SELECT report_no, line_id, days[1] AS reported_on, days[2] AS occurred_on,
    nullif(f[4], '') AS area, nullif(f[5], '') AS offence,
    nullif(f[6], '') AS address, nullif(f[7], '') AS notes, lat, lon
FROM dated
QUALIFY row_number() OVER (PARTITION BY report_no ORDER BY days[1] DESC NULLS LAST, line_id DESC) = 1
"""

NUMERIC_VECTOR_PARSE = f"""
WITH lines AS (
    SELECT line_id, string_split(rtrim(line, ','), ',') AS fields,
        list_filter(fields, lambda t: regexp_full_match(t, '{PLAIN_NUMBER_PATTERN}')) AS kept
    FROM point_lines
)
SELECT line_id, kept::DOUBLE[] AS coordinates, len(kept)::INTEGER AS dimension,
    (len(fields) - len(kept))::INTEGER AS removed
FROM lines WHERE len(kept) > 0
"""
