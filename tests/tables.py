"""Helpers for building small test tables and text inputs. All rows, including malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linkfield.frames import create_small_dataframe
from linkfield.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
INCIDENT_CSV_HEADER = (
    "report_no,reported_on,occurred_on,area,offence,address,notes,location"
)


def write_parquet(path: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    """Write rows to a single Parquet file using the named table's schema."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, ARROW_TYPES[data_type]) for name, data_type in columns)
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_tables(directory: Path, **tables: Iterable[Sequence]) -> str:
    for name, rows in tables.items():
        write_parquet(directory / f"{name}.parquet", name, rows)
    return str(directory)


def write_text(directory: Path, **files: str) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / f"{name}.txt").write_text(content)
    return str(directory)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in an output directory, in filename order."""
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def create_edges_df(spark, edges: Iterable[tuple]):
    return create_small_dataframe(spark, edges, SCHEMAS["follow_edges"])


def create_lines_df(spark, *lines: str | None):
    return create_small_dataframe(
        spark,
        [(i, "a.txt", line) for i, line in enumerate(lines, 1)],
        SCHEMAS["edge_lines"],
    )


def generate_random_edges(
    seed: int, num_accounts: int, num_edges: int
) -> list[tuple[int, int]]:
    """Generate random edges, allowing duplicates and self-loops. About a third point to account 0."""
    randrange = random.Random(seed).randrange
    return [
        (randrange(num_accounts), randrange(num_accounts) if randrange(3) else 0)
        for _ in range(num_edges)
    ]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all input tables, covering nulls, duplicates, hot keys, extreme values and malformed text."""
    edges = _edge_case_follow_edges()
    return {
        "follow_edges": edges,
        "follow_changes": _edge_case_changes(edges),
        "watched_accounts": [
            (0,),
            (0,),
            (3,),
            (7,),
            (None,),
            (500,),
            (LOWEST_ID,),
            (424242,),
        ],
        "chain_heads": [(-100,), (0,), (50,), (149,), (249,), (-1000,), (10**18,)],
        "edge_lines": _number_lines(_edge_case_follow_lines(), files=3),
        "rank_state_lines": _number_lines(_edge_case_state_lines()),
        "incident_lines": _number_lines(_edge_case_incident_lines(), files=2),
        "incident_points": _edge_case_points(),
        "point_lines": _number_lines(_edge_case_point_lines()),
        "start_centers": _edge_case_centers(),
        "k_lines": _number_lines(
            ["3", " 03 ", "1", "0", "-2", "2.5", "+4", "", None, "17", "9" * 30, "5000"]
        ),
        "embeddings": _edge_case_vectors(),
    }


def _number_lines(lines: list, files: int = 0) -> list[tuple]:
    if not files:
        return [(3 * i - 5, line) for i, line in enumerate(lines)]
    return [
        (3 * i - 5, f"file {i * files // len(lines)}", line)
        for i, line in enumerate(lines)
    ]


def _edge_case_follow_edges() -> list[tuple]:
    community_edges = generate_random_edges(1, 12, 150)
    followers = range(100, 190)
    hub_edges = [(src, hub) for src in followers for hub in (0, 500)] + [
        (500, dst) for dst in followers[::2]
    ]
    hub_edges += [(0, 500), (500, 0)] + [(src, src + 1) for src in followers]
    extreme_id_edges = [
        (LOWEST_ID, HIGHEST_ID),
        (HIGHEST_ID, -1),
        (-1, LOWEST_ID),
        (1000, 1001),
        (1001, 20000),
    ]
    peripheral_edges = [
        (40000, 40000),
        (40001, 40002),
        (40002, 40001),
        (40003, 40001),
        (7, 1000),
    ]
    return (
        community_edges
        + hub_edges
        + extreme_id_edges
        + peripheral_edges
        + [(1, 2)] * 300
        + [(None, 3), (600, None), (None, None)]
    )


def _edge_case_changes(edges: list[tuple]) -> list[tuple]:
    rng = random.Random(2)
    start_time = datetime(2024, 3, 14)
    changed_edges = (
        rng.sample(edges, 60)
        + generate_random_edges(3, 16, 120)
        + [(None, 1), (800, 801), (103, 101)]
    )
    change_types = ["follow"] * 5 + ["unfollow"] * 3 + ["FOLLOW", "mute", None]
    changes = []
    for change_id, edge in enumerate(changed_edges, start=-70):
        changed_at = start_time + timedelta(hours=12 * rng.randrange(8))
        received_at = changed_at + timedelta(
            seconds=rng.choice([-5, 0, 3600, 3601, 10**6])
        )
        timestamps = changed_at if change_id % 17 else None, received_at
        changes.append((change_id, *edge, rng.choice(change_types), *timestamps))
    return changes + changes[::3] + changes[5:6] * 90


def _edge_case_follow_lines() -> list[str | None]:
    malformed = [
        None,
        "",
        " \t",
        ",",
        ",,5",
        ",5",
        "5,",
        "10",
        "src,dst",
        "\ufeff1,2",
        "1, 2",
        "7.0,1",
    ]
    malformed += [
        "１,２",
        "1,\u00a02",
        '"1","2"',
        "1,NULL",
        "1,None",
        f"1,{2**63}",
        "5,6,7",
        "1,2\u0085",
    ]
    unusual = [
        "1,2 3,4\t2,3",
        "8,9,,",
        "2,3\r",
        "3,1\n",
        " +3,01\f-4,1000",
        "0" * 30 + "7,1001",
        "x 3,1",
    ]
    unusual += [
        f"{LOWEST_ID},{HIGHEST_ID}",
        " ".join(f"{follower},9" for follower in range(120)),
    ]
    return (
        malformed
        + unusual
        + [f"{src},{dst}" for src, dst in generate_random_edges(4, 14, 160)]
    )


def _edge_case_state_lines() -> list[str | None]:
    malformed = [
        None,
        "",
        "0-V:1,R:0.1",
        "1-v:2,r:0.1",
        "2-V:3",
        "3-V:4,R:NaN",
        "4-V:5,R:-0.1",
    ]
    malformed += [
        "5-V:6,R:1e999",
        "-6-V:7,R:0.1",
        "7-V:8,R:.5",
        "8-V:9,R:0.1\n",
        "9" * 19 + "-V:1,R:1",
    ]
    unusual = [
        " 01-V:001,R:4.25E-6\t",
        "2-V:0,R:3",
        "2-V:00,R:2e+1",
        "3-V:999,R:0.5",
        "4-V:2,R:0",
    ]
    return (
        malformed
        + unusual
        + [f"{node}-V:{node % 3 + 1},R:{node / 7000}" for node in range(10, 60)]
    )


def _edge_case_incident_lines() -> list[str | None]:
    rng = random.Random(5)
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2023-7-4",
        "",
        "2023-12-31",
        "0000-01-01",
        "0001-01-01",
    ]
    offences = ["THEFT", " theft ", '"THEFT, ""MINOR"""', "ÄRGER", "", '""', "NULL"]
    locations = ['"(0, 0)"', '"(-0.0,+0)"', '"( 95.5 , .5 )"']
    locations += ["", '"(1e1, 2)"', '"(, 2)"', '"1, 2"', '"(5., 1)"']
    lines = [
        INCIDENT_CSV_HEADER,
        "\ufeff" + INCIDENT_CSV_HEADER,
        None,
        "",
        "x)",
        "(1,2),,,",
        '1,2,"torn',
        'a,)("3,"(4)")',
        ",)",
    ]
    lines += [
        'R7,,,,,,,"(1, 2)"',
        '"007",,,,,,,"(1, 2)"',
        '8,,,a"b,,,,"(1, 2)"',
        '9,,,,,,,,"(1, 2)"',
    ]
    lines += [
        '99,,,,,,"' + 'long, ""quoted""\n' * 3000 + '","(3, 4)"',
        '98,,,,,,,"(1, 2)"\r',
        "97,,,,,,,",
    ]
    for _ in range(120):
        position = f'"({rng.uniform(0, 40):.2f}, {rng.uniform(-40, 0):.2f})"'
        location = rng.choice(locations) if rng.random() < 0.3 else position
        fields = (
            rng.choice([7, rng.randrange(70)]),
            *rng.choices(dates, k=2),
            "Area (East)",
        )
        lines.append(
            ",".join(map(str, [*fields, rng.choice(offences), " 1 ROW ", "", location]))
        )
    return lines


def _edge_case_points() -> list[tuple]:
    rng = random.Random(6)
    start_time = datetime(2023, 5, 1)
    positions = [
        (round(rng.uniform(0, 40), 1), round(rng.uniform(-40, 0), 1))
        for _ in range(200)
    ]
    positions += [(10.0, -10.0)] * 100 + [(0.0, 0.0), (-0.0, 0.0), (500.0, 500.0)]
    positions += [(None, 1.0), (nan, 1.0), (1.0, inf), (-inf, None)]
    timestamps = [None, datetime(2024, 1, 1), datetime(1969, 12, 31, 23, 59)]
    timestamps += [start_time + timedelta(hours=rng.randrange(9000)) for _ in range(20)]
    rows = [
        (rng.choice(["a", "a", "A", "", None]), rng.choice(timestamps), *position)
        for position in positions
    ]
    rows += [
        ("two", start_time, 1.0, 1.0),
        ("two", start_time, 1.0, 1.0),
        ("two", start_time, 2.0, 1.0),
    ]
    rows += [("one", start_time, 3.0, 3.0), ("none", start_time, nan, nan)]
    return [(2 * point_id - 9, *row) for point_id, row in enumerate(rows)]


def _edge_case_point_lines() -> list[str | None]:
    rng = random.Random(7)
    lines = [
        None,
        "",
        "Latitude,Longitude",
        "NaN,1",
        "1,Infinity",
        "1e999,1",
        "1d,2f",
        "0x1,2",
        "1°,2",
    ]
    lines += [
        " 1.5 , -2 ",
        "+.5,41.",
        "3e1,-1E+1",
        "007,8,,",
        "1,2,3",
        ",1,,x",
        "5",
        "1,2 3,4  5,6",
        "1,2\t",
    ]
    return (
        lines
        + ["5,5"] * 30
        + [f"{rng.uniform(0, 40):.3f},{rng.uniform(-40, 0):.3f}" for _ in range(60)]
    )


def _edge_case_centers() -> list[tuple]:
    rng = random.Random(8)
    k9_centers = [(9, 2 * i, rng.uniform(0, 40), rng.uniform(-40, 0)) for i in range(6)]
    k9_centers += [(9, 20, 10.0, -10.0), (9, 15, 10.0, -10.0), (9, 30, -900.0, -900.0)]
    k5_centers = [(5, i, 8.0 * i, -3.0 * i) for i in range(4)] + [(5, 4, 400.0, 400.0)]
    return [
        *k9_centers,
        *k5_centers,
        (1, 0, 0.0, 0.0),
        (2, 0, 1.0, 1.0),
        (2, 1, 1.0, 1.0),
    ]


def _edge_case_vectors() -> list[tuple]:
    rng = random.Random(9)
    vectors = [
        None,
        [],
        [1.0, nan, 0.0],
        [1.0, None, 0.0],
        [inf, 0.0, 0.0],
        [1.0],
        [1.0] * 5,
    ]
    vectors += [[0.5, 0.5, 0.5]] * 30 + [
        [rng.gauss(0, 1) for _ in range(3)] for _ in range(60)
    ]
    return list(enumerate(vectors))
