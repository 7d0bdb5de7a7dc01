"""Tests for readers and parsers. Malformed input lines are synthetic."""

import gzip
from datetime import date

import pytest

from linkfield.frames import create_small_dataframe
from linkfield.session import configured
from linkfield.sources import chains, edges, incidents, positions, rank_state
from linkfield.sources.lines import read_lines
from linkfield.storage.folders import Folder
from tests.tables import (
    INCIDENT_CSV_HEADER,
    create_lines_df,
    read_output_lines,
    collect_sorted_rows,
    write_text,
)


def test_text_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    long_file = [f"line {i}" for i in range(500)]
    folder = write_text(
        tmp_path, b="\n".join(long_file), a="first\r\n\r\nthird", empty=""
    )
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress(b"packed\n"))
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        numbered_lines = collect_sorted_rows(read_lines(spark, folder))
    assert [line for _, _, line in numbered_lines] == [
        "first",
        "",
        "third",
        *long_file,
        "packed",
    ]
    assert [line_id for line_id, _, _ in numbered_lines] == list(range(1, 505))
    assert {name for _, name, _ in numbered_lines} == {"a.txt", "b.txt", "c.txt.gz"}


def test_parses_valid_edge_tokens_and_flags_invalid_tokens(spark):
    lines_df = create_lines_df(
        spark, "1,2 3,4", "5,6,7", "8,9,", "10", "", None, f"+01,-2\tx,1 1,{2**63}"
    )
    assert collect_sorted_rows(edges.token_edges(lines_df)) == [
        (1, -2),
        (1, 2),
        (3, 4),
        (8, 9),
    ]
    errors_df = (
        edges.parse_edge_tokens(lines_df)
        .select("line_id", "token_no", "problem")
        .dropna()
    )
    assert collect_sorted_rows(errors_df) == [
        (2, 1, "wrong_arity"),
        (4, 1, "wrong_arity"),
        (7, 2, "bad_ids"),
        (7, 3, "bad_ids"),
    ]


def test_malformed_record_handling_for_each_edge_parser(spark):
    lines_df = create_lines_df(spark, "1,2", "3,2", "x", "4,5,6")
    assert collect_sorted_rows(edges.token_edges(lines_df).select("dst")) == [
        (2,),
        (2,),
    ]
    assert collect_sorted_rows(edges.parse_followee_lines(lines_df)) == [
        (None,),
        (None,),
        ("2",),
        ("2",),
    ]
    assert collect_sorted_rows(
        edges.parse_followee_tokens(lines_df).select("account")
    ) == [(None,), ("2",), ("2",), ("5",)]
    with pytest.raises(Exception, match="record too short: x"):
        edges.parse_followee_tokens(lines_df, strict=True).collect()


def test_locations_are_extracted_from_end_of_line(spark):
    lines_df = create_lines_df(
        spark, '90001,"(34.05, -118.24)"', "id,location", "", "x)", '"(, n/a)",,', None
    )
    assert collect_sorted_rows(incidents.extract_raw_locations(lines_df)) == [
        (1, "34.05", "-118.24"),
        (5, "", "n/a"),
    ]
    errors = [
        row["problem"]
        for row in incidents.parse_locations(lines_df).orderBy("line_id").collect()
    ]
    assert errors == [
        None,
        "no_location",
        "no_location",
        "no_location",
        "unreadable",
        "no_location",
    ]


def test_incident_records_follow_csv_quoting(spark):
    record = (
        '"07",2024-02-29,2023-02-29,"East, Upper", Theft ,,"said ""no""","( 1.5,-.5 )"'
    )
    lines_df = create_lines_df(
        spark,
        INCIDENT_CSV_HEADER,
        record,
        "x,,,,,,,",
        '1,,,a"b,,,,',
        "1,,,,,,,,",
        " ",
        None,
    )
    expected = (
        7,
        2,
        date(2024, 2, 29),
        None,
        "East, Upper",
        " Theft ",
        None,
        'said "no"',
        1.5,
        -0.5,
    )
    assert collect_sorted_rows(incidents.parse_incident_records(lines_df)) == [expected]
    assert dict(
        collect_sorted_rows(
            incidents.get_rejected_lines(lines_df).select("line_id", "problem")
        )
    ) == {
        3: "bad_report_no",
        4: "not_eight_fields",
        5: "not_eight_fields",
        6: "blank",
        7: "blank",
    }


def test_very_long_lines_are_parsed_without_truncation(spark):
    notes = 'a"' * 200_000
    lines_df = create_lines_df(
        spark,
        '1,,,,,,"' + notes.replace('"', '""') + '","(1, 2)"',
        "9" * 400_000 + "x,1",
    )
    assert collect_sorted_rows(
        incidents.parse_incident_records(lines_df).select("notes", "lon")
    ) == [(notes, 2.0)]
    assert collect_sorted_rows(positions.parse_point_lines(lines_df)) == []


def test_vector_parser_accepts_only_plain_decimals(spark):
    lines_df = create_lines_df(spark, "1,abc,-1.5,1e3,+.5,,007,5., 2,,", "abc", None)
    assert collect_sorted_rows(positions.parse_numeric_vectors(lines_df)) == [
        (1, [1.0, -1.5, 0.5, 7.0], 4, 5)
    ]


def test_parses_points_by_line_and_by_token(spark):
    lines_df = create_lines_df(
        spark, " 1e1 , 5. ,", "1,2 3,4", "NaN,1", "1e999,1", ".5,6"
    )
    assert collect_sorted_rows(positions.parse_point_lines(lines_df)) == [
        (1, 10.0, 5.0),
        (5, 0.5, 6.0),
    ]
    assert collect_sorted_rows(
        positions.parse_point_tokens(lines_df).select("lat", "lon")
    ) == [(0.5, 6.0), (1.0, 2.0), (3.0, 4.0)]


def test_filter_valid_vectors_breaks_ties_by_larger_dimension(spark):
    rows = [(1, [1.0]), (2, [1.0, 2.0]), (3, [float("nan")]), (4, []), (5, [])]
    vectors_df = create_small_dataframe(spark, rows, "id int, vector array<double>")
    assert collect_sorted_rows(
        positions.filter_valid_vectors(vectors_df, "vector")
    ) == [(2, [1.0, 2.0])]


def test_overlapping_chains_merge_and_adjacent_chains_stay_separate(spark):
    heads_df = create_small_dataframe(spark, [[1], [3], [6]], "head bigint")
    assert collect_sorted_rows(chains.build_chain_edges(heads_df, 3)) == [
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 5),
        (6, 7),
        (7, 8),
    ]


def test_non_numeric_chain_head_raises(spark, tmp_path):
    with pytest.raises(Exception, match="not a chain head: one"):
        chains.read_chain_heads(spark, write_text(tmp_path, heads="1\none\n")).collect()


def test_rank_state_round_trips_through_text_format(spark, tmp_path):
    state = [
        (-2, -1, 2.0**-10),
        (-1, 0, 5e-324),
        (0, None, 1 / 3),
        (2**63 - 1, None, 0.25),
    ]
    folder = Folder(spark, tmp_path / "state")
    state_df = create_small_dataframe(
        spark, state, "node bigint, next_node bigint, pagerank double"
    )
    rank_state.write_state(state_df, folder)
    assert collect_sorted_rows(rank_state.read_state(folder)) == state
    assert "-2-V:-1,R:9.765625E-4" in read_output_lines(tmp_path / "state")
